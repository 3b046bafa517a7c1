"""Test forest feature sweeps against a separate prediction for each feature value."""

import numpy as np

from fluxweave.operators import rollout, sweeps


def test_feature_sweep_matches_per_value_predictions():
    rng = np.random.default_rng(0)
    node_ids = np.arange(5 * 63)
    is_internal = node_ids % 63 < 31
    children = np.column_stack(
        [node_ids + is_internal * (node_ids % 63 + side) for side in (1, 2)]
    )
    splits = rng.integers(3, size=len(node_ids)), rng.integers(
        9, size=len(node_ids)
    ).astype(float)
    forest = rollout.Nodes(
        node_ids[::63], *splits, children, rng.normal(size=len(node_ids)), 5, -0.5, 0.5
    )
    rows = rng.integers(-1, 10, (300, 3)).astype(float)
    values = np.array([1, 2.5, 3, 7])
    thresholds = sweeps.split_thresholds(forest, 3)
    for feature in range(3):
        modified_inputs = (
            np.where(np.arange(3) == feature, value, rows) for value in values
        )
        expected = [rollout._predict(forest, inputs) for inputs in modified_inputs]
        actual = sweeps.FeatureSweep(forest, thresholds, feature, values).predict(
            sweeps.bin_by_thresholds(thresholds, rows)
        )
        np.testing.assert_allclose(actual, expected, atol=1e-12)
