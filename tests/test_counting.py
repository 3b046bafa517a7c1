"""Compare histograms that pack weights and labels into one integer with unpacked sums."""

import numpy as np
import pytest

from fluxweave.operators import trees
from fluxweave.operators.forest_tasks import (
    TrainingSetMetadata,
    ModelReplicate,
    RowBlock,
    TrainingBlock,
)


def random_block(n_rows, params):
    """Return a random training block and its initial trees.

    Most rows have the maximum label, and all rows fall into one bin of the first feature.
    """
    features = (
        np.random.default_rng(0)
        .normal(size=(params.n_features, n_rows))
        .astype(np.float32)
    )
    features[0] = 0
    rows = RowBlock(0, features.sum(axis=0, dtype=float).clip(max=-1), features)
    metadata = TrainingSetMetadata.around([rows.outline(n_rows)], params.bins)
    model = ModelReplicate(1, n_rows, 1)
    return TrainingBlock(rows, metadata, model, params), model.saplings(0, params.trees)


@pytest.mark.parametrize(
    ("n_rows", "n_features", "bins"),
    [(1, 2, 2), (900, 7, 256), (40_000, 6, 20), (700_000, 2, 32)],
)
def test_histograms_are_exact_across_row_and_bin_counts(n_rows, n_features, bins):
    params = trees.TreeParams(n_features, 5, 3, n_features, 1, bins)
    block, forest = random_block(n_rows, params)
    weights = block.bags(forest.roots, slice(0, n_rows)).astype(np.int64)
    nodes = np.broadcast_to(forest.roots[:, None], weights.shape)
    while len(forest.buds.node):
        expected = np.zeros((2, len(forest.buds.node) + 1, n_features, bins), np.int64)
        for feature in range(n_features):
            cells = trees.frontier_indices(forest)[nodes] * bins + (
                block.bins >> 9 * feature & 255
            )
            for sums, values in zip(
                expected[:, :, feature], (weights, weights * block.steps)
            ):
                sums.flat = np.bincount(cells.ravel(), values.ravel(), sums.size)
        expected = expected[:, :-1].reshape(2, -1)
        histogram = block.count(forest, 0)
        np.testing.assert_equal(histogram.cell, np.flatnonzero(expected[0]))
        np.testing.assert_array_equal(histogram[1:], expected[:, histogram.cell])
        forest = trees.split(forest, histogram, params)
        nodes = trees.descend(forest, nodes, block.bins)


def test_histogram_input_uses_four_byte_bins_and_eight_byte_packed_stats(monkeypatch):
    def get_item_sizes(_, batches, params):
        return {
            (bins.itemsize, stats.itemsize)
            for batch in batches
            for _, bins, stats in batch
        }

    monkeypatch.setattr(trees, "count", get_item_sizes)
    block, initial_forest = random_block(1_000, trees.TreeParams(6, 200, 8, 2, 3, 32))
    assert block.count(initial_forest, 0) == {(4, 8)}
