"""Exact bootstrap resampling (n draws from n rows), independent of input partitioning."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from fluxweave.functions.draws import random_bits, random_index
from fluxweave.operators.features import filter_before_origin, training_sizes
from fluxweave.operators.forest_tasks import ModelReplicate
from fluxweave.operators.multinomial import RUN_ROWS
from fluxweave.operators.ordering import number_rows
from fluxweave.operators.origins import OriginGrid
from fluxweave.session import group_row_limit, default_partition_count
from fluxweave.workspace import materialize_with_cleanup, materialize

TRAINING_SET_KEYS = ("origin", "pool")
RESAMPLE_KEYS = (*TRAINING_SET_KEYS, "boot_id")

# Draws are generated in chunks of this size to distribute a large resample across tasks.
_DRAWS_PER_RUN = 100_000


def with_replicates(df: DataFrame, n_replicates: int) -> DataFrame:
    """Explode each row into one row per ``boot_id`` from 1 to ``n_replicates``."""
    return df.withColumn("boot_id", explode(sequence(lit(1), lit(n_replicates))))


def set_lot(seed: int, keys: Sequence[str] = TRAINING_SET_KEYS) -> Column:
    """Derive the seed for the resamples and forests of the training set identified by ``keys``."""
    return random_bits(seed, "forest", *keys)


class Pools:
    """Labelled ``rows``, materialized once with a ``position`` per ``pool``, sorted by ``order``.

    A pool is the training data for one model. Rows are grouped into pools by the ``apart`` column
    (for example, the site), or form a single pool if ``apart`` is None.
    """

    def __init__(
        self, labelled: DataFrame, order: Sequence[str], apart: Column | None
    ) -> None:
        self.pooled = apart is None
        self.pool: Column = lit("all") if self.pooled else apart

        def number_pool_rows() -> DataFrame:
            pool_rows = materialize(labelled.withColumn("pool", self.pool), "pools")
            return number_rows(pool_rows, [] if self.pooled else ["pool"], order)

        self.rows = materialize_with_cleanup(
            labelled.sparkSession, number_pool_rows, "numbered"
        )


class TrainingPools(Pools):
    """Date-ordered pools that can be sampled for any origin in ``grid``.

    An origin's training set is the first ``n_train`` rows of a pool, so rows dated on or after
    the origin cannot affect its samples.
    """

    def __init__(
        self, labelled: DataFrame, grid: OriginGrid, per_site: bool = False
    ) -> None:
        pool_key = col("site_id") if per_site else None
        self._grid = grid
        super().__init__(
            filter_before_origin(labelled, grid.last),
            ["date", "site_id", "row_id"],
            pool_key,
        )

    def sizes(self) -> DataFrame:
        """Return ``n_train`` for each ``origin`` and ``pool`` with training rows."""
        return training_sizes(self.rows, self._grid, ["pool"])

    def weights(self, n_replicates: int, seed: int) -> DataFrame:
        """Return each origin's training rows per ``boot_id``, with the forest's sample ``weight``.

        The weight is the number of times the row was drawn, and may be 0. Weights are computed
        locally within each partition and sum to exactly ``n_train`` for each resample.
        """

        @arrow_udf("int")
        def compute_weights(*columns: pa.Array) -> pa.Array:
            *replicate_cols, positions = (column.to_numpy() for column in columns)
            keys_pdf = pa.table(
                [*replicate_cols, positions // RUN_ROWS],
                [*ModelReplicate._fields, "run"],
            ).to_pandas()
            weights = np.zeros(len(positions), np.int32)
            for (*replicate_key, _), idx in keys_pdf.groupby(
                list(keys_pdf)
            ).indices.items():
                start = positions[idx].min()
                stop = positions[idx].max() + 1
                weights[idx] = ModelReplicate(*map(int, replicate_key)).copies(
                    start, stop
                )[1][positions[idx] - start]
            return pa.array(weights)

        # The collected list is bounded: each pool has at most one origin per calendar day.
        origins = (
            self.sizes().groupBy("pool").agg(collect_list(struct("origin", "n_train")))
        )
        joined = self.rows.join(
            materialize(origins.toDF("pool", "origins"), "origins"), "pool"
        )
        training_rows = joined.select(*self.rows.columns, inline("origins")).where(
            "position <= n_train"
        )
        weight = compute_weights(
            set_lot(seed), "n_train", "boot_id", col("position") - 1
        )
        return with_replicates(training_rows, n_replicates).withColumn("weight", weight)

    def resample(self, sizes: DataFrame, seed: int) -> DataFrame:
        """Draw one resample per row of ``sizes``, which holds ``RESAMPLE_KEYS`` and ``n_train``.

        Returns one row per independent draw, for callers that need the draw order. These draws
        differ from those used by ``weights``. ``draw`` is a 1-based index, and repeated draws of
        a row have the same ``position``.
        """
        n_train, start = col("n_train"), col("start")
        chunk_starts = sequence(lit(1), n_train, lit(_DRAWS_PER_RUN))
        chunks = sizes.withColumn("start", explode(chunk_starts)).repartition(
            default_partition_count(sizes.sparkSession), *RESAMPLE_KEYS, "start"
        )
        draw_ids = sequence(start, least(start + (_DRAWS_PER_RUN - 1), n_train))
        draws = chunks.withColumn("draw", explode(draw_ids)).select(
            *RESAMPLE_KEYS,
            "draw",
            random_index(n_train, seed, "resample", *RESAMPLE_KEYS, "draw").alias(
                "position"
            ),
        )
        # Spark estimates the size of the draws from the input before the explode, and would
        # broadcast them. Choose the join strategy explicitly from the other side's row count.
        can_broadcast = self.rows.count() <= group_row_limit(sizes.sparkSession)
        return draws.join(
            self.rows.hint("broadcast" if can_broadcast else "merge"),
            ["pool", "position"],
        )
