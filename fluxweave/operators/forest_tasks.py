"""Task-side random forest training and prediction on a single block of rows.

Like ``trees``, this module is serialized into task closures, so its imports must not require Spark.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, starmap
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa

from fluxweave.operators import trees
from fluxweave.operators.multinomial import draw_counts
from fluxweave.operators.trees import SparseHistogram, NodeAssignment, TreeParams, Trees

LABEL = "observation"

# Labels are quantized to integers from 0 to this value, so their sums are exact in any order.
LABEL_STEPS = 2**26

# ID of the replicate that is fitted on the original training set, without resampling.
ORIGINAL = 0

# Approximate size of the deterministic training set sample used to compute bin edges.
_BIN_EDGE_SAMPLE_ROWS = 10_000

# (tree, row) pairs per NumPy call: enough to amortize call overhead while still fitting in cache.
_BATCH_PAIRS = 2**16
_GROW_BATCH_PAIRS = 2**17
_BITSET_BATCHES = 4
_TRAVERSAL_BATCH_ROWS = 2**14

# A sampled row's bag weight averages 1.6, so a chunk uses 40% of the packed label stats' capacity.
_CHUNK_ROWS = (trees.MAX_DRAWS + 1) // 4


class ForestSpec(NamedTuple):
    """The forests to fit on a training set: one per replicate, each evaluated at all ``depths``."""

    features: tuple[str, ...]
    shape: TreeParams
    replicates: tuple[int, ...]
    depths: tuple[int, ...]


class ModelReplicate(NamedTuple):
    """One bootstrap replicate of a training set. ``set_lot`` is the training set's 64-bit seed."""

    set_lot: int
    n_train: int
    boot_id: int

    @property
    def lot(self) -> int:
        """The seed for all random draws in this replicate."""
        return trees.lots(self.set_lot, np.array([self.boot_id])).item()

    def copies(self, start: int, stop: int) -> tuple[int, np.ndarray]:
        """Return the total draws before ``start`` and the per-row counts in ``[start, stop)``."""
        if self.boot_id == ORIGINAL:
            return start, np.ones(stop - start, np.int64)
        return draw_counts(self.lot, self.n_train, start, stop)

    def saplings(self, first: int, stop: int) -> Trees:
        """Initialize the untrained trees with indices in ``[first, stop)``."""
        return trees.saplings(trees.lots(self.lot, np.arange(first, stop)))


class RowBlock(NamedTuple):
    """Contiguous labelled rows at offset ``start``. ``features`` has shape (n_features, n_rows)."""

    start: int
    labels: np.ndarray
    features: np.ndarray

    def within(self, n_train: int, gap_start: int = 0, gap_size: int = 0) -> Self:
        """Filter to the pool's first ``n_train`` rows outside the gap, reindexed to skip it."""
        stop = self.start + len(self.labels)
        gap_stop = gap_start + gap_size
        if not gap_size or stop <= gap_start or gap_stop <= self.start:
            start = self.start - (gap_size if gap_stop <= self.start else 0)
            row_slice = slice(max(n_train - start, 0))
            return RowBlock(
                int(start), self.labels[row_slice], self.features[:, row_slice]
            )
        offsets = self.start + np.arange(len(self.labels)) - gap_start
        positions = gap_start + offsets - offsets.clip(0, gap_size)
        row_idx = np.flatnonzero(
            (positions < n_train) & ((offsets < 0) | (offsets >= gap_size))
        )
        return RowBlock(
            int(positions[0]), self.labels[row_idx], self.features.take(row_idx, axis=1)
        )

    def outline(self, n_train: int) -> list[np.ndarray]:
        """Return the label range and each feature's sampled values for ``TrainingSetMetadata``."""
        label_range = [
            self.labels.min(initial=np.inf),
            self.labels.max(initial=-np.inf),
        ]
        sampled = (
            trees.lots(0, self.start + np.arange(len(self.labels))) % n_train
            < _BIN_EDGE_SAMPLE_ROWS
        )
        return [np.array(label_range), *map(np.unique, self.features[:, sampled])]


class TrainingSetMetadata(NamedTuple):
    """The label range and bin edges shared by all blocks of a training set."""

    lowest: float
    highest: float
    cuts: np.ndarray

    @classmethod
    def around(cls, summaries: Iterable[list[np.ndarray]], bins: int) -> Self:
        """Merge block summaries, placing bin edges at quantiles of the distinct sampled values."""
        label_ranges, *samples = map(np.concatenate, zip(*summaries))
        bin_edges = np.full((len(samples), bins - 1), np.inf, np.float32)
        for feature_edges, distinct in zip(bin_edges, map(np.unique, samples)):
            feature_edges[:] = distinct[
                (np.arange(1, bins) * len(distinct) - 1) // bins
            ]
        return cls(label_ranges[::2].min(), label_ranges[1::2].max(), bin_edges)

    def deviations(self, residual_sums: Iterable[Sequence[int]]) -> list[float | None]:
        """Convert each (count, sum, sum of squares) to a sample standard deviation in label units."""
        step = (self.highest - self.lowest) / LABEL_STEPS
        return [
            (
                math.sqrt((n * sum_squares - total**2) / (n * (n - 1))) * step
                if n > 1
                else None
            )
            for n, total, sum_squares in residual_sums
        ]


def to_row_block(table: pa.Table, features: Sequence[str]) -> RowBlock:
    """Convert a table to a ``RowBlock``. ``position`` must be a contiguous, 1-based pool index."""
    table = table.sort_by("position")
    start = table["position"][0].as_py() - 1
    return RowBlock(
        start, table[LABEL].to_numpy(), np.array(table.select(features).columns)
    )


def traverse_trees(
    forest: Trees, bins: np.ndarray, depths: Sequence[int]
) -> Iterator[tuple]:
    """Yield batches of (roots, row slice, nodes per depth). ``depths`` must be ascending."""
    for roots, row_slice, assignments in _traverse_node_assignments(
        forest, bins, depths
    ):
        shape = len(roots), row_slice.stop - row_slice.start
        yield roots, row_slice, [
            np.broadcast_to(nodes.listed(), shape) for nodes in assignments
        ]


def _traverse_node_assignments(
    forest: Trees, bins: np.ndarray, depths: Sequence[int]
) -> Iterator[tuple]:
    """Like ``traverse_trees``, with a ``NodeAssignment`` per depth. Rows share one entry per root."""
    for start in range(0, len(bins), _TRAVERSAL_BATCH_ROWS):
        rows = slice(start, min(start + _TRAVERSAL_BATCH_ROWS, len(bins)))
        for roots, nodes, level in _head_starts(
            forest, bins[rows], min(depths[0], forest.levels)
        ):
            assignments = []
            for depth in depths:
                while level < min(depth, forest.levels):
                    nodes = nodes.below(forest, bins[rows])
                    level = level + 1
                assignments.append(nodes)
            yield roots, rows, assignments


def _head_starts(forest: Trees, bins: np.ndarray, depth: int) -> Iterator[tuple]:
    """Yield (roots, node assignment, level) batches to start traversal, with level <= ``depth``."""
    batch_size = _BATCH_PAIRS // len(bins)
    level = min(depth, trees.BitsetRouter.MOST_LEVELS)
    if not level or len(forest.roots) < batch_size:
        for first in range(0, len(forest.roots), batch_size):
            roots = forest.roots[first : first + batch_size]
            yield roots, NodeAssignment(roots[:, None]), 0
        return
    router = trees.BitsetRouter(forest, bins, level)
    offsets = np.arange(batch_size)[:, None] << level
    offsets = offsets.astype(np.min_scalar_type((batch_size << level) - 1))
    for first in range(0, len(forest.roots), batch_size):
        if not (start := first % (_BITSET_BATCHES * batch_size)):
            end_nodes, paths = router.paths(
                slice(first, first + _BITSET_BATCHES * batch_size)
            )
        batch_paths = paths[start : start + batch_size]
        indices = (batch_paths + offsets[: len(batch_paths)]).astype(np.int64)
        yield forest.roots[first : first + batch_size], NodeAssignment(
            indices, end_nodes[start : start + batch_size]
        ), level


class PredictionAccumulator:
    """Accumulate prediction ``sums`` per depth and row, counting contributing trees in ``votes``.

    Rows with identical bins, common among a day's ensemble members, traverse the trees only once.
    """

    def __init__(self, bins: np.ndarray, depths: Sequence[int]) -> None:
        (self._kinds, self._bins), self._depths = pd.factorize(bins), depths
        self._sums = np.zeros((len(depths), len(self._bins)), np.int64)
        self.votes = 0

    @property
    def sums(self) -> np.ndarray:
        """The prediction sums, with shape (n_depths, n_rows)."""
        return self._sums.take(self._kinds, axis=1)

    def add(self, forest: Trees) -> None:
        """Add the predictions of a batch of full or partial trees."""
        self.votes += int((forest.value[forest.roots] != trees.NO_VOTE).sum())
        values = forest.value.clip(0)
        for _, rows, assignments in _traverse_node_assignments(
            forest, self._bins, self._depths
        ):
            for sums, nodes in zip(self._sums, assignments):
                sums[rows] += nodes.of(values).sum(axis=0)

    def drop_first(self, n_rows: int) -> None:
        """Drop the first ``n_rows`` rows from the results."""
        self._kinds = self._kinds[n_rows:]

    def means(self) -> np.ndarray:
        """Return the current mean predictions in quantized label units."""
        return self.sums // max(self.votes, 1)


class TrainingBlock:
    """A block's rows sampled by one replicate, each stored once with its count in ``copies``.

    ``drawn`` holds their indices in the input block, and ``steps`` holds their quantized labels.
    """

    def __init__(
        self,
        rows: RowBlock,
        frame: TrainingSetMetadata,
        model: ModelReplicate,
        shape: TreeParams,
    ) -> None:
        draws_before, copies = model.copies(rows.start, rows.start + len(rows.labels))
        self.drawn = np.flatnonzero(copies)
        self.copies = copies[self.drawn]
        self.bins = trees.pack_bins(rows.features.take(self.drawn, axis=1), frame.cuts)
        normalized = (rows.labels[self.drawn] - frame.lowest) / (
            frame.highest - frame.lowest or 1
        )
        self.steps = np.rint(normalized * LABEL_STEPS).astype(np.int64)

        self._model, self._shape, self._unit_mass = (
            model,
            shape,
            trees.pack_label_stats(self.steps),
        )
        self._tree_lots = trees.lots(model.lot, np.arange(shape.trees))
        self._row_lots = trees.lots(~model.lot, rows.start + self.drawn)
        self._poisson = trees.poisson_table(self.copies.max(initial=0))
        self._draws_before = draws_before + np.append(0, self.copies.cumsum())

    def bags(self, tree_indices: np.ndarray, row_slice: slice) -> np.ndarray:
        """Return the bag weight of each row in ``row_slice`` for each of the given trees."""
        tree_seeds = self._tree_lots[tree_indices]
        if not self._shape.exact_bags:
            row_seeds = self._row_lots[row_slice]
            copies = self.copies[row_slice]
            return trees.bag_weights(tree_seeds, row_seeds, copies, self._poisson)
        offsets = self._draws_before[row_slice.start : row_slice.stop + 1]
        draw_args = self._model.n_train, int(offsets[0]), int(offsets[-1])
        per_draw = np.array(
            [draw_counts(seed, *draw_args)[1] for seed in tree_seeds.tolist()]
        )
        return np.add.reduceat(per_draw, offsets[:-1] - offsets[0], axis=1)

    def count(self, forest: Trees, first: int) -> SparseHistogram:
        """Compute this block's partial histograms for a batch of trees indexed from ``first``."""
        compacted = trees.compact_bins(self.bins, self._shape)

        def build_batch(
            roots: np.ndarray, rows: slice, assignments: list[NodeAssignment]
        ) -> tuple:
            return (
                assignments[0],
                compacted[rows],
                self.bags(first + roots, rows) * self._unit_mass[rows],
            )

        batches = (
            _traverse_node_assignments(forest, self.bins, [forest.levels])
            if len(forest.buds.node)
            else ()
        )
        chunks = groupby(batches, lambda batch: batch[1].start // _CHUNK_ROWS)
        return trees.count(
            forest, (starmap(build_batch, chunk) for _, chunk in chunks), self._shape
        )

    def grow(self) -> Iterator[tuple[int, Trees]]:
        """Fit a forest whose rows are all in this block, yielding (first index, trees) batches."""
        n_rows = len(self.bins)
        batch_size = max(1, _GROW_BATCH_PAIRS // n_rows)
        for first in range(0, self._shape.trees, batch_size):
            initial_trees = self._model.saplings(
                first, min(first + batch_size, self._shape.trees)
            )
            weights = self.bags(first + initial_trees.roots, slice(0, n_rows))
            pairs = np.flatnonzero(weights > 0)
            nodes = pairs // n_rows
            label_stats = weights.astype(np.int64) * self._unit_mass
            in_bag = nodes, pairs - nodes * n_rows, trees.pick(label_stats, pairs)
            yield first, trees.grow_to_completion(
                initial_trees, self.bins, in_bag, self._shape
            )


def residual_sums(
    labels: np.ndarray, copies: np.ndarray, fitted: np.ndarray
) -> list[list[int]]:
    """Return the exact count, sum and sum of squares of residuals for each row of ``fitted``."""
    sums = []
    half_bits = LABEL_STEPS.bit_length() // 2
    for residuals in labels - fitted:
        # Split into high and low bits so that the sums of squares do not overflow 64 bits.
        high, low = residuals >> half_bits, residuals & 2**half_bits - 1
        terms = (
            int(copies @ term) for term in (low * low, 2 * high * low, high * high)
        )
        sum_squares = sum(term << half_bits * power for power, term in enumerate(terms))
        sums.append([int(copies.sum()), int(copies @ residuals), sum_squares])
    return sums
