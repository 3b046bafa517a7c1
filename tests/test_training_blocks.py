"""Test the fast paths for preparing large training blocks against reference implementations."""

import numpy as np

from fluxweave.operators import trees
from fluxweave.operators.forest_tasks import LABEL_STEPS, residual_sums


def test_large_batch_binning_matches_searchsorted():
    edge_cases = [np.nan, np.inf, -np.inf, 0, 1]
    column = np.append(
        np.random.default_rng(0).normal(size=trees.LARGE_BATCH_ROWS), edge_cases
    )
    for thresholds in np.array(
        [[-1, 0, 0, 1, 2], [-np.inf, 0, np.inf, np.nan, np.nan]]
    ):
        np.testing.assert_equal(
            trees.pack_bins([column], thresholds[None]), thresholds.searchsorted(column)
        )


def test_residual_sums_are_exact_beyond_64_bits():
    quantized_labels, fitted = np.random.default_rng(0).integers(
        LABEL_STEPS + 1, size=(2, 50_000)
    )
    residuals = (quantized_labels - fitted).tolist()
    expected = [
        sum(3 * residual**power for residual in residuals) for power in range(3)
    ]
    assert expected[-1] > 2**64
    assert residual_sums(
        quantized_labels, np.full(len(quantized_labels), 3), fitted[None]
    ) == [expected]
