"""Test that rows with identical feature bins are deduplicated before tree traversal."""

import numpy as np

from fluxweave.operators import forest_tasks
from tests.test_trees import grow


def test_rows_with_identical_bins_traverse_trees_once(monkeypatch):
    features = np.random.default_rng(0).normal(size=(300, 3))
    _, fitted, predict = grow(features, features.sum(axis=1))
    original_head_starts = forest_tasks._head_starts
    traversed_row_counts = []

    def head_starts_spy(fitted_trees, bins, depth):
        traversed_row_counts.append(len(bins))
        return original_head_starts(fitted_trees, bins, depth)

    monkeypatch.setattr(forest_tasks, "_head_starts", head_starts_spy)
    row_indices = np.arange(5_000) % 10
    assert predict(features[row_indices]).tolist() == fitted[row_indices].tolist()
    assert traversed_row_counts == [10]
