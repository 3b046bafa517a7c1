"""The three steps that grow regression trees by one level: count, split and descend.

Histograms are integer sums over individual rows, and every random choice is a function of a row's
or a node's seed (``lot``). Merged histograms therefore give the same splits however the rows are
partitioned. This module imports nothing from the package, because it is serialized in task closures.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, combinations, islice
from typing import NamedTuple, Self

import numpy as np
import pandas as pd

# A row's bins are packed into one integer: eight bits per feature, plus a carry bit.
MAX_FEATURES = 7
_FIELD_BITS = 9
_CARRY_MASK = sum(256 << _FIELD_BITS * feature for feature in range(MAX_FEATURES))

# Marks a node with no prediction: its bootstrap sample is empty, or its subtree is stored elsewhere.
NO_VOTE = -1

_DRAW_BITS = 12

# Packed label stats hold the sample count in the low bits and the sum of the 26-bit labels above.
_COUNT_BITS = 19
MAX_DRAWS = 2**_COUNT_BITS - 1

# With more histogram cells per row than this, sorting the rows is cheaper than scanning the cells.
_CELLS_PER_ROW = 64

# Rows that have reached a leaf are dropped only once active rows fall below this share of samples.
_GROWING_SHARE = 0.75

# From this many rows on, a linear scan over a few thresholds is faster than a binary search.
LARGE_BATCH_ROWS = 4096
_MAX_LINEAR_SEARCH_CUTS = 63

# Indexes are valid by construction, and this mode is several times faster than bounds checking.
pick = partial(np.ndarray.take, mode="wrap")


class TreeParams(NamedTuple):
    """The number of features, and the fields of ``ForestSettings``."""

    n_features: int
    trees: int
    max_depth: int
    features_per_split: int
    min_leaf_rows: int
    bins: int
    min_split_rows: int = 2
    exact_bags: bool = False


class FrontierNodes(NamedTuple):
    """The nodes that may still be split, each with its tree's root, seed, depth and sample count."""

    node: np.ndarray
    root: np.ndarray
    lot: np.ndarray
    depth: np.ndarray
    draws: np.ndarray

    def where(self, selection: np.ndarray) -> Self:
        """Return the selected frontier nodes."""
        return self._make(field[selection] for field in self)


class Trees(NamedTuple):
    """Trees stored as parallel node arrays, at most ``levels`` deep, with the frontier in ``buds``.

    A row moves from a node to ``child``, or to ``child + 1`` if adding ``rule`` to its packed bins
    sets a carry bit. A leaf is its own child. Internal nodes have a ``value`` too, so truncating a
    tree gives the same result as training it to a smaller depth.
    """

    roots: np.ndarray
    rule: np.ndarray
    child: np.ndarray
    value: np.ndarray
    levels: int
    buds: FrontierNodes

    def growing(self, selection: np.ndarray) -> Self:
        """Return the same trees with the frontier restricted to the selected nodes."""
        return self._replace(buds=self.buds.where(selection))


class SparseHistogram(NamedTuple):
    """The sample count (``draws``) and label sum (``total``) of each non-empty histogram cell.

    ``cell`` is a flat index over (frontier node, candidate feature, bin), in ascending order.
    """

    cell: np.ndarray
    draws: np.ndarray
    total: np.ndarray


class NodeAssignment(NamedTuple):
    """Assigns rows to ``nodes[places]``. Looking up the few nodes first saves a pass over rows."""

    places: np.ndarray
    nodes: np.ndarray | None = None

    def of(self, per_node: np.ndarray) -> np.ndarray:
        """Look up the ``per_node`` entry for each row's node."""
        return pick(
            per_node if self.nodes is None else pick(per_node, self.nodes), self.places
        )

    def listed(self) -> np.ndarray:
        """Return each row's node index."""
        return self.places if self.nodes is None else pick(self.nodes, self.places)

    def below(self, trees: Trees, bins: np.ndarray) -> Self:
        """Return the assignment after routing each row down one level."""
        next_nodes = self.of(trees.rule) + bins
        next_nodes &= _CARRY_MASK
        np.sign(next_nodes, out=next_nodes)
        next_nodes += self.of(trees.child)
        return NodeAssignment(next_nodes)


def lots(parents: np.ndarray | int, child_indices: np.ndarray) -> np.ndarray:
    """Derive a 64-bit seed from each parent seed and child index (SplitMix; Steele et al. 2014)."""
    steps = (child_indices + 1).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    bits = np.asarray(parents, np.int64).view(np.uint64) + steps
    bits = (bits ^ bits >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return (bits ^ bits >> np.uint64(31)).view(np.int64)


def saplings(tree_seeds: np.ndarray) -> Trees:
    """Create root-only trees. Each root is given the maximum sample count until it is counted."""
    roots = np.arange(len(tree_seeds))
    zeros = np.zeros(len(tree_seeds), np.int64)
    frontier = FrontierNodes(
        roots, roots, tree_seeds, zeros, zeros + np.iinfo(np.int64).max
    )
    return Trees(roots, zeros, roots, zeros + NO_VOTE, 0, frontier)


def pack_bins(columns: Iterable[np.ndarray], thresholds: np.ndarray) -> np.ndarray:
    """Pack each row's bins into one integer; a bin counts its feature's thresholds below the value."""
    bins = (
        _bins(np.asarray(column), edges)
        for edges, column in zip(thresholds, columns, strict=True)
    )
    return sum(
        feature_bins << _FIELD_BITS * feature
        for feature, feature_bins in enumerate(bins)
    )


def compact_bins(bins: np.ndarray, shape: TreeParams) -> np.ndarray:
    """Strip the unused bits from ``pack_bins`` output, which usually halves the bytes to scan."""
    width = (shape.bins - 1).bit_length()
    fields = (
        (bins >> _FIELD_BITS * n & 255) << width * n for n in range(shape.n_features)
    )
    return _downcast_unsigned(sum(fields), width * shape.n_features)


def poisson_table(max_copies: int) -> np.ndarray:
    """Build the Poisson quantile table for ``bag_weights``, for means from 0 to ``max_copies``."""
    means, counts = np.ogrid[: max_copies + 1, : 2 * max_copies + 12]
    pmf = np.exp(-means) * np.where(counts, means / counts.clip(1), 1).cumprod(axis=1)
    levels = (np.arange(2**_DRAW_BITS) + 0.5) / 2**_DRAW_BITS
    quantiles = np.array([row.cumsum().searchsorted(levels) for row in pmf])
    return quantiles.astype(np.min_scalar_type(quantiles.max()))


def bag_weights(
    tree_seeds: np.ndarray, row_seeds: np.ndarray, copies: np.ndarray, table: np.ndarray
) -> np.ndarray:
    """Draw a Poisson bootstrap weight per tree and row, with mean ``copies`` (Oza and Russell 2001)."""
    hashes = np.multiply.outer(tree_seeds | 1, row_seeds).view(np.uint64)
    hashes >>= np.uint64(64 - _DRAW_BITS)
    table_idx = hashes.view(np.int64)
    table_idx += copies << _DRAW_BITS
    return pick(table, table_idx)


def pack_label_stats(quantized_labels: np.ndarray) -> np.ndarray:
    """Pack each label with a count of one, so a single sum aggregates both counts and labels."""
    return quantized_labels << _COUNT_BITS | 1


def count(
    trees: Trees, batch_groups: Iterable[Iterable[tuple]], shape: TreeParams
) -> SparseHistogram:
    """Build the frontier histograms from batches of (``NodeAssignment``, compact bins, label stats).

    No group of batches may contribute more than ``MAX_DRAWS`` samples to one frontier node.
    """
    partials = (_nonempty_cells(trees, batches, shape) for batches in batch_groups)
    return _merge_histograms(
        (
            SparseHistogram(cell, *_unpack_label_stats(stats))
            for cell, stats in partials
        ),
        histogram_size(trees, shape),
    )


def histogram_size(trees: Trees, shape: TreeParams) -> int:
    """Return the number of cells in all frontier histograms, including empty cells."""
    return len(trees.buds.node) * shape.features_per_split * shape.bins


def split(trees: Trees, histogram: SparseHistogram, shape: TreeParams) -> Trees:
    """Apply to each frontier node the split that most reduces squared error, if any reduces it."""
    boundaries = _run_boundaries(histogram.cell // shape.bins)
    node_stats, left_stats = zip(
        *(_segmented_cumsum(sums.copy(), boundaries) for sums in histogram[1:])
    )
    return _split(trees, histogram.cell, boundaries, node_stats, left_stats, shape)


def descend(trees: Trees, nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Route each row down one level and return its new node."""
    return NodeAssignment(nodes).below(trees, bins).places


class BitsetRouter:
    """Routes many rows through the top levels of many trees at once, using bitsets.

    This is faster than ``descend`` while a level has no more nodes than a machine word has bits.
    """

    MOST_LEVELS = 6

    def __init__(self, trees: Trees, bins: np.ndarray, levels: int) -> None:
        self._n_rows = len(bins)
        end_nodes = trees.roots[None]
        internal_nodes = []
        for _ in range(levels):
            internal_nodes.append(end_nodes)
            left = pick(trees.child, end_nodes)
            end_nodes = np.concatenate([left, left + (left != end_nodes)])
        rule_codes, rules = pd.factorize(
            pick(trees.rule, np.concatenate(internal_nodes)).ravel()
        )
        self._ends = end_nodes.T.copy()
        self._rules = rule_codes.reshape(-1, len(trees.roots))
        self._passing = np.zeros((len(rules), (len(bins) + 7) // 8), np.uint8)
        for shift in range(0, int(rules.max()).bit_length(), _FIELD_BITS):
            feature_bins = (bins >> shift).astype(np.uint8)
            addends = (rules >> shift).astype(np.uint8)
            self._passing[addends > 0] = np.packbits(
                feature_bins > ~addends[addends > 0, None], axis=1
            )

    def paths(self, tree_slice: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return each path's end node and each row's path index, for a slice of the trees."""
        rules = self._rules[:, tree_slice]
        levels = len(rules).bit_length()
        bitset_shape = (rules.shape[1], self._passing.shape[1])
        node_masks, right_masks = (
            np.empty((n_masks, *bitset_shape), np.uint8)
            for n_masks in (2**levels, levels)
        )
        node_masks[0] = 255
        for level, width in enumerate(2**level for level in range(levels)):
            left = node_masks[:width]
            right = node_masks[width : 2 * width]
            pick(self._passing, rules[width - 1 : 2 * width - 1], axis=0, out=right)
            right &= left
            np.bitwise_or.reduce(right, axis=0, out=right_masks[level])
            if level < levels - 1:
                left ^= right
        paths = np.unpackbits(right_masks[-1])
        for right_mask in right_masks[-2::-1]:
            paths += paths
            paths += np.unpackbits(right_mask)
        return (
            self._ends[tree_slice],
            paths.reshape(bitset_shape[0], -1)[:, : self._n_rows],
        )


def frontier_indices(trees: Trees) -> np.ndarray:
    """Return each node's index in the frontier, or the frontier size for nodes outside it."""
    indices = np.full(len(trees.child), len(trees.buds.node))
    indices[trees.buds.node] = np.arange(len(trees.buds.node))
    return indices


def grow_to_completion(
    trees: Trees,
    bins: np.ndarray,
    samples: tuple[np.ndarray, np.ndarray, np.ndarray],
    shape: TreeParams,
) -> Trees:
    """Count, split and descend until the frontier is empty, given all of its ``samples``.

    For each (tree, row) pair, ``samples`` holds the node, the index into ``bins`` and the label stats.
    """
    nodes, rows, stats = samples
    bins, compacted = pick(bins, rows), pick(compact_bins(bins, shape), rows)
    n_samples = (stats & MAX_DRAWS).sum()
    while len(trees.buds.node):
        if n_samples > MAX_DRAWS or histogram_size(trees, shape) > _CELLS_PER_ROW * len(
            nodes
        ):
            trees = split(
                trees, _count_by_sorting(trees, nodes, compacted, stats, shape), shape
            )
        else:
            trees = _count_and_split(trees, nodes, compacted, stats, shape)
        if n_frontier := len(trees.buds.node):
            nodes = descend(trees, nodes, bins)
            if (n_active := trees.buds.draws.sum()) < _GROWING_SHARE * n_samples:
                active_idx, n_samples = (
                    pick(frontier_indices(trees) < n_frontier, nodes).nonzero()[0],
                    n_active,
                )
                nodes, bins, compacted, stats = (
                    pick(array, active_idx) for array in (nodes, bins, compacted, stats)
                )
    return trees


def depths_and_leaves(trees: Trees) -> tuple[np.ndarray, np.ndarray]:
    """Return each tree's depth and leaf count, excluding ``NO_VOTE`` leaves from the count."""
    depths, leaves = np.zeros((2, len(trees.roots)), np.int64)
    nodes = trees.roots
    tree_idx = np.arange(len(trees.roots))
    depth = 0
    while len(nodes):
        is_internal, depths[tree_idx] = trees.child[nodes] != nodes, depth
        np.add.at(leaves, tree_idx[~is_internal & (trees.value[nodes] != NO_VOTE)], 1)
        nodes = np.add.outer(trees.child[nodes[is_internal]], [0, 1]).ravel()
        tree_idx = tree_idx[is_internal].repeat(2)
        depth = depth + 1
    return depths, leaves


def _merge_histograms(
    partials: Iterator[SparseHistogram], n_cells: int
) -> SparseHistogram:
    """Sum partial histograms of the same frontier nodes."""
    if len(head := list(islice(partials, 2))) == 1:
        return head[0]
    counts, label_sums = np.zeros((2, n_cells), np.int64)
    for histogram in chain(head, partials):
        np.add.at(counts, histogram.cell, histogram.draws)
        np.add.at(label_sums, histogram.cell, histogram.total)
    nonempty = np.flatnonzero(counts > 0)
    return SparseHistogram(nonempty, pick(counts, nonempty), pick(label_sums, nonempty))


def _bins(column: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Count the thresholds below each value; NaN sorts above all numbers."""
    if len(column) < LARGE_BATCH_ROWS or len(thresholds) > _MAX_LINEAR_SEARCH_CUTS:
        return thresholds.searchsorted(column)
    thresholds = thresholds[~np.isnan(thresholds)]
    n_at_or_above = np.zeros(len(column), np.uint8)
    for threshold in thresholds:
        n_at_or_above += (column <= threshold).view(np.uint8)
    return len(thresholds) - n_at_or_above.astype(np.int64)


def _count_by_sorting(
    trees: Trees,
    nodes: np.ndarray,
    compacted: np.ndarray,
    stats: np.ndarray,
    shape: TreeParams,
) -> SparseHistogram:
    """Build histograms by sorting, for when they are sparse or would overflow the packed stats."""
    rows = np.arange(len(nodes))
    row_bits = len(nodes).bit_length()
    candidate_cells = _make_cell_indexer(trees, shape)(NodeAssignment(nodes), compacted)
    keys = np.sort(
        np.concatenate(
            [cells + offset << row_bits | rows for offset, cells in candidate_cells]
        )
    )
    keys = keys[: keys.searchsorted(histogram_size(trees, shape) << row_bits)]
    cells = keys >> row_bits
    sums = _unpack_label_stats(pick(stats, keys & 2**row_bits - 1))
    run_starts = _run_boundaries(cells)[:-1]
    return SparseHistogram(
        cells[run_starts], *(np.add.reduceat(array, run_starts) for array in sums)
    )


def _count_and_split(
    trees: Trees,
    nodes: np.ndarray,
    compacted: np.ndarray,
    stats: np.ndarray,
    shape: TreeParams,
) -> Trees:
    """Fuse ``count`` and ``split`` for samples so few that even the cumulative sums can stay packed."""
    cell, stats = _nonempty_cells(
        trees, [(NodeAssignment(nodes), compacted, stats)], shape
    )
    boundaries = _run_boundaries(
        _downcast_unsigned(cell, histogram_size(trees, shape).bit_length())
        // shape.bins
    )
    return _split(
        trees,
        cell,
        boundaries,
        *map(_unpack_label_stats, _segmented_cumsum(stats, boundaries)),
        shape,
    )


def _nonempty_cells(
    trees: Trees, batches: Iterable[tuple], shape: TreeParams
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-empty cells of the frontier histograms and their packed label stats."""
    size = histogram_size(trees, shape)
    iter_cells = _make_cell_indexer(trees, shape)
    sums = np.zeros(size + shape.features_per_split * shape.bins, np.int64)
    for assignment, compacted, stats in batches:
        for offset, cells in iter_cells(assignment, compacted):
            np.add.at(sums[offset:], cells.ravel(), stats.ravel())
    nonempty = (sums[:size] != 0).nonzero()[0]
    return nonempty, pick(sums, nonempty)


def _make_cell_indexer(trees: Trees, shape: TreeParams) -> Callable:
    """Return a function that yields, per candidate feature, an offset and row cells relative to it.

    Rows outside the frontier go to padding histograms after the last node's. Each row looks up one
    word, holding its frontier index and, in the lower bits, each candidate's shift in the compact bins.
    """
    width = (shape.bins - 1).bit_length()
    slots = shape.features_per_split
    shift_bits = (width * (shape.n_features - 1)).bit_length()
    words = np.arange(len(trees.buds.node) + 1)
    for features in _candidate_features(trees.buds, shape)[::-1]:
        words <<= shift_bits
        words[:-1] += features * width
    bits = len(words).bit_length() + max(
        slots * shift_bits, (slots * shape.bins).bit_length()
    )
    words = pick(_downcast_unsigned(words, bits), frontier_indices(trees))

    def iter_cells(
        assignment: NodeAssignment, compacted: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        word = assignment.of(words)
        start = word >> slots * shift_bits
        start *= slots * shape.bins
        for slot in range(slots):
            if slot:
                word >>= shift_bits
            cells = compacted >> (word & 2**shift_bits - 1)
            cells &= 2**width - 1
            cells += start
            yield slot * shape.bins, cells.astype(np.int64)

    return iter_cells


def _downcast_unsigned(array: np.ndarray, bits: int) -> np.ndarray:
    return array.astype(np.uint32 if bits <= 32 else np.uint64)


def _unpack_label_stats(stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack label stats into sample counts and label sums."""
    return stats & MAX_DRAWS, (stats.view(np.uint64) >> _COUNT_BITS).view(np.int64)


def _run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return is_boundary.nonzero()[0]


def _segmented_cumsum(
    values: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's sum and its cumulative sums, which overwrite ``values`` in place."""
    sums = np.add.reduceat(values, boundaries[:-1])
    np.subtract.at(values, boundaries[1:-1], sums[:-1])
    return sums, values.cumsum(out=values)


def _split(
    trees: Trees,
    cell: np.ndarray,
    boundaries: np.ndarray,
    node_stats: tuple,
    left_stats: tuple,
    shape: TreeParams,
) -> Trees:
    """Split frontier nodes, given the non-empty cells and the ``boundaries`` between histograms.

    ``node_stats`` has each histogram's count and label sum; ``left_stats`` has their running totals.
    """
    if not len(cell):
        return trees.growing(slice(0))
    # Every candidate feature's histogram covers all of a node's rows, so the first gives its totals.
    boundaries, counts, label_sums = (
        array[:: shape.features_per_split].copy() for array in (boundaries, *node_stats)
    )
    nonempty_idx = pick(cell, boundaries[:-1]) // (
        shape.features_per_split * shape.bins
    )
    split_idx, best = _find_best_splits(
        boundaries, (counts, label_sums), left_stats, shape.min_leaf_rows
    )
    parents = trees.buds.where(parent_idx := pick(nonempty_idx, split_idx))

    # Place the threshold midway through the empty bins between the two children.
    histogram_idx = (last_left_cell := pick(cell, best)) // shape.bins
    threshold = (
        last_left_cell + pick(cell, best + 1) - 1 >> 1
    ) - histogram_idx * shape.bins
    slots = histogram_idx - parent_idx * shape.features_per_split
    features = pick(
        _candidate_features(parents, shape), slots * len(best) + np.arange(len(best))
    )
    child_counts, child_sums = child_stats = np.empty((2, 2 * len(best)), np.int64)
    for child_stat, cumulative, sums in zip(
        child_stats, left_stats, (counts, label_sums)
    ):
        child_stat[::2] = left_stat = pick(cumulative, best)
        child_stat[1::2] = pick(sums, split_idx) - left_stat
    new_nodes = np.arange(len(trees.child), len(trees.child) + len(child_counts))
    rule = np.append(trees.rule, np.zeros_like(new_nodes))
    child = np.append(trees.child, new_nodes)
    rule[parents.node], child[parents.node] = (
        255 - threshold << _FIELD_BITS * features,
        new_nodes[::2],
    )
    value = np.append(trees.value, _rounded_mean(child_sums, child_counts))
    value[pick(trees.buds.node, nonempty_idx)] = _rounded_mean(label_sums, counts)

    has_min_samples = child_counts >= max(2 * shape.min_leaf_rows, shape.min_split_rows)
    active_idx = (
        has_min_samples & (parents.depth + 1 < shape.max_depth).repeat(2)
    ).nonzero()[0]
    root, seed, depth = (
        pick(array, active_idx >> 1)
        for array in (parents.root, parents.lot, parents.depth)
    )
    frontier = FrontierNodes(
        pick(new_nodes, active_idx),
        root,
        lots(seed, active_idx & 1),
        depth + 1,
        pick(child_counts, active_idx),
    )
    return Trees(trees.roots, rule, child, value, trees.levels + 1, frontier)


def _find_best_splits(
    boundaries: np.ndarray, node_stats: tuple, left_stats: tuple, min_leaf_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes (delimited by ``boundaries``) with positive gain, and each one's first best cell."""
    (counts, label_sums), (left_counts, left_sums) = node_stats, left_stats
    lengths = boundaries[1:] - boundaries[:-1]
    left_size = left_counts.astype(float)
    node_idx = np.arange(len(lengths)).repeat(lengths)
    gain = pick(label_sums / counts, node_idx)
    gain *= left_size
    gain -= left_sums
    gain *= gain
    denominator = pick(counts.astype(float), node_idx)
    denominator -= left_size  # Holds the right child's size until multiplied below.
    gain *= (left_size >= min_leaf_rows) & (denominator >= min_leaf_rows)
    denominator *= left_size
    gain /= np.maximum(denominator, 1, out=denominator)

    # Gains are never negative, so their bit patterns sort in the same order and compare faster.
    gain_bits = gain.view(np.int64)
    max_gain_bits = np.maximum(np.maximum.reduceat(gain_bits, boundaries[:-1]), 1)
    ties = (gain_bits == pick(max_gain_bits, node_idx)).nonzero()[0]
    best = pick(ties, _run_boundaries(pick(node_idx, ties))[:-1])
    return pick(node_idx, best), best


def _candidate_features(buds: FrontierNodes, shape: TreeParams) -> np.ndarray:
    """Return the candidate split features, with one column per frontier node."""
    subsets = np.array(
        list(combinations(range(shape.n_features), shape.features_per_split))
    )
    # In numpy, floor division by a constant is several times faster than modulo.
    return pick(subsets.T, buds.lot - buds.lot // len(subsets) * len(subsets), axis=1)


def _rounded_mean(total: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.rint(total / counts).astype(np.int64)
