"""Compare single-task forest training with multi-pass, histogram-based training."""

import numpy as np
import pytest

from fluxweave.operators import trees
from tests.test_counting import random_block


@pytest.mark.parametrize(
    ("n_rows", "shape"),
    [
        (450, trees.TreeParams(6, 50, 10, 4, 3, 32)),
        (300, trees.TreeParams(7, 9, 99, 6, 1, 256, exact_bags=True)),
        (600_000, trees.TreeParams(2, 1, 2, 2, 3, 20)),
    ],
)
def test_single_task_training_matches_multi_pass_training(n_rows, shape):
    block, expected = random_block(n_rows, shape)
    while len(expected.buds.node):
        expected = trees.split(expected, block.count(expected, 0), shape)
    ((_, actual),) = block.grow()
    np.testing.assert_equal(actual, expected)


def test_rows_are_not_routed_after_final_split(monkeypatch):
    descend, levels = trees.descend, []
    monkeypatch.setattr(
        trees, "descend", lambda *args: levels.append(args[0].levels) or descend(*args)
    )
    ((_, forest),) = random_block(450, trees.TreeParams(6, 20, 4, 2, 3, 32))[0].grow()
    assert (levels, forest.levels) == ([1, 2, 3], 4)
