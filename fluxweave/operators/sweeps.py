"""A forest's predictions for all values of one feature at once, inside a task.

A row goes down each tree only once. At a split on the swept feature it takes both sides, and each
leaf that it reaches counts for the stretch of values that lead there.
"""

import numpy as np

from fluxweave.operators.rollout import Nodes
from fluxweave.operators.trees import pick

_BATCH_PAIRS = 2**14


def bin_by_thresholds(cuts: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    """Each row's place among the ``thresholds``, a byte per feature. No tree parts a cell."""
    return sum(own.searchsorted(rows[:, n]) << 8 * n for n, own in enumerate(cuts))


def split_thresholds(forest: Nodes, n_features: int) -> list[np.ndarray]:
    """Per feature, the ascending values at which any tree splits it: fewer than it has bins."""
    inner = forest.children[:, 0] != forest.children[:, 1]
    return [
        np.unique(forest.threshold[inner & (forest.feature == n)])
        for n in range(n_features)
    ]


class FeatureSweep:
    """A forest with its ``thresholds``, and the ascending ``values`` that one feature takes."""

    def __init__(
        self, forest: Nodes, cuts: list[np.ndarray], feature: int, values: np.ndarray
    ):
        self._forest, self._n_values = forest, len(values)
        self._masks = 255 << 8 * forest.feature.astype(np.int64)
        thresholds_as_rows = np.broadcast_to(
            forest.threshold, (len(cuts), len(forest.value))
        ).T
        self._limits = bin_by_thresholds(cuts, thresholds_as_rows) & self._masks

        # The values from ``first`` to before ``stop`` lead to a node.
        left, right = forest.children.T
        first = np.zeros(len(left), np.int64)
        stop = np.full(len(left), len(values))
        swept = (forest.feature == feature) & (left != right)
        nodes = forest.roots
        while len(nodes := nodes[left[nodes] != right[nodes]]):
            low, high = first[nodes], stop[nodes]
            middle = values.searchsorted(forest.threshold[nodes], "right").clip(
                low, high
            )
            first[left[nodes]], stop[left[nodes]] = low, np.where(
                swept[nodes], middle, high
            )
            first[right[nodes]], stop[right[nodes]] = (
                np.where(swept[nodes], middle, low),
                high,
            )
            nodes = forest.children[nodes].ravel()
        reached = first < stop
        self._first = first
        self._stop = stop
        self._right = right.copy()
        self._forks = swept & reached[left] & reached[right]
        onward = np.where(reached[left], left, right)
        self._children = np.where(
            swept[:, None], onward[:, None], forest.children
        ).ravel()

    def predict(self, cells: np.ndarray) -> np.ndarray:
        """The predictions for some cells, a line per value."""
        forest, n_cells = self._forest, len(cells)
        changes = np.zeros((self._n_values + 1) * n_cells)
        size = max(1, _BATCH_PAIRS // n_cells)
        for roots in np.split(forest.roots, range(size, len(forest.roots), size)):
            nodes = roots.repeat(n_cells)
            rows = np.tile(np.arange(n_cells), len(roots))
            for _ in range(forest.depth):
                forked = np.flatnonzero(pick(self._forks, nodes))
                exceeds = (pick(cells, rows) & pick(self._masks, nodes)) > pick(
                    self._limits, nodes
                )
                others = pick(self._right, pick(nodes, forked))
                nodes = np.concatenate(
                    [pick(self._children, nodes + nodes + exceeds), others]
                )
                rows = np.concatenate([rows, pick(rows, forked)])
            values = pick(forest.value, nodes)
            np.add.at(changes, pick(self._first, nodes) * n_cells + rows, values)
            np.subtract.at(changes, pick(self._stop, nodes) * n_cells + rows, values)
        sums = changes.reshape(-1, n_cells)[:-1].cumsum(axis=0)
        return (sums / len(forest.roots)).clip(forest.lowest, forest.highest)
