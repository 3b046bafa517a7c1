"""Feature-flux correlations with bootstrap confidence intervals for each origin's training set.

Materializing hundreds of resamples of dozens of expanding training sets would copy the rows
thousands of times. Instead, resamples are weights on shared blocks, and only sums are shuffled.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple, Self

import numpy as np
from pyspark.sql import DataFrame

from fluxweave import schemas
from fluxweave.config import FEATURES, SEED
from fluxweave.operators.array_rows import each_group, each_row, pack, unpack
from fluxweave.operators.forest_tasks import ORIGINAL, ModelReplicate
from fluxweave.operators.resampling import TrainingPools, set_lot
from fluxweave.operators.shared_blocks import SharedBlocks, training_rows
from fluxweave.sources.tables import conform_to_schema
from fluxweave.workspace import materialize

_ESTIMATES = ("correlation", "standard_error", "lower", "upper")
_INTERVALS_SCHEMA = schemas.struct(
    origin=schemas.DAY,
    pool=schemas.TEXT,
    feature=schemas.TEXT,
    n_train=schemas.LONG,
    **dict.fromkeys(_ESTIMATES, schemas.DOUBLE),
)


class _Moments(NamedTuple):
    """Weighted moments, with a row per resample and a column for the label and each feature.

    ``squares`` and ``products`` (cross products with the label) are sums centred on ``means``.
    """

    n: np.ndarray
    means: np.ndarray
    squares: np.ndarray
    products: np.ndarray

    def merged(self, other: Self) -> Self:
        """Combine the moments of two sets of rows (Chan, Golub and LeVeque 1983)."""
        n = self.n + other.n
        delta = other.means - self.means
        weight = other.n / n.clip(1)
        squares = self.squares + other.squares + self.n * weight * delta * delta
        products = (
            self.products + other.products + self.n * weight * delta * delta[:, :1]
        )
        return self._make([n, self.means + weight * delta, squares, products])


def correlation_intervals(
    pools: TrainingPools, replicates: int = 200, level: float = 0.9, seed: int = SEED
) -> DataFrame:
    """Compute the Pearson ``correlation`` with the observation per origin, pool and ``feature``.

    ``standard_error`` is its bootstrap standard deviation, and ``lower`` and ``upper`` bound the
    percentile interval at confidence ``level``. The first resamples match those used to train the
    forests. An estimate is null if a column is constant in the training set or, for the bootstrap
    estimates, in any resample. Rows are resampled independently, so the intervals ignore
    autocorrelation between days.
    """
    if replicates < 2 or not 0 < level < 1:
        raise ValueError("replicates must be at least 2, and level between 0 and 1")
    training_sets = pools.sizes().withColumn("set_lot", set_lot(seed))
    with SharedBlocks(pools.rows, FEATURES, training_sets) as blocks:
        moments_schema = schemas.extend_schema(
            blocks.sets.schema, moments=schemas.BYTES
        )
        moments = each_row(
            blocks.meet(blocks.sets),
            partial(_compute_block_moments, replicates),
            moments_schema,
        )
        intervals = each_group(
            moments, ["unit"], partial(_compute_intervals, level), _INTERVALS_SCHEMA
        )
        return conform_to_schema(materialize(intervals, "intervals"), _INTERVALS_SCHEMA)


def _compute_block_moments(replicates: int, block: dict) -> Iterator[dict]:
    start, labels, features = training_rows(block)
    # Subtract the first sample so that a constant column becomes exactly zero.
    values = np.vstack([labels, features])
    shifted = values - values[:, :1]
    terms = np.stack(
        [np.ones_like(shifted), shifted, shifted * shifted, shifted * shifted[0]]
    )
    models = (
        ModelReplicate(block["set_lot"], block["n_train"], n)
        for n in range(ORIGINAL, replicates + 1)
    )
    weighted_sums = [
        terms @ model.copies(start, start + len(labels))[1] for model in models
    ]
    n, sums, squares, products = np.stack(weighted_sums, axis=1)
    means = sums / n.clip(1)
    centred = squares - means * sums, products - means * sums[:, :1]
    yield block | {"moments": pack(n, values[:, 0] * (n > 0) + means, *centred)}


def _compute_intervals(level: float, blocks: Iterator[dict]) -> Iterator[dict]:
    first_block = next(blocks)
    block_moments = (
        _Moments(*unpack(block["moments"])) for block in chain([first_block], blocks)
    )
    *_, squares, products = reduce(_Moments.merged, block_moments)
    # Treat a column as constant if its variance is only floating-point error.
    norms = np.sqrt(np.where(squares > 1e-12 * squares[ORIGINAL], squares, np.nan))
    correlations = (products / norms / norms[:, :1]).clip(-1, 1)[:, 1:]
    resampled = correlations[ORIGINAL + 1 :]
    quantile_levels = [(1 - level) / 2, (1 + level) / 2]
    bootstrap_stats = resampled.std(axis=0, ddof=1), *np.quantile(
        resampled, quantile_levels, axis=0
    )
    for feature, *estimates in zip(FEATURES, correlations[ORIGINAL], *bootstrap_stats):
        yield first_block | dict(zip(_ESTIMATES, estimates), feature=feature)
