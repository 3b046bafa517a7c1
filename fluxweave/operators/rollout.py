"""Applying a fitted forest inside a task, for predictions that feed on the one before.

This module imports nothing from the package, because it travels inside task closures.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Nodes(NamedTuple):
    """A forest as parallel node arrays, with the range of the labels it learned.

    A row moves to the second of a node's ``children`` if its ``feature`` exceeds ``threshold``, and
    otherwise to the first. A leaf is both of its own children.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    depth: int
    lowest: float
    highest: float


def roll_forward(
    forest: Nodes, trajectories: pa.ListArray, lag_column: int
) -> pa.ListArray:
    """Predict lists of feature rows step by step, each prediction being the next row's lag."""
    lengths = trajectories.value_lengths().to_numpy()
    offsets = np.concatenate([[0], lengths.cumsum()])
    rows = (
        trajectories.flatten()
        .flatten()
        .to_numpy()
        .reshape(offsets[-1], -1)
        .astype(np.float32)
    )
    predictions = np.empty(len(rows))
    for step in range(lengths.max()):
        current = offsets[:-1][lengths > step] + step
        if step:
            rows[current, lag_column] = predictions[current - 1]
        predictions[current] = _predict(forest, rows[current])
    return pa.ListArray.from_arrays(offsets, predictions)


def _predict(forest: Nodes, rows: np.ndarray) -> np.ndarray:
    nodes = np.tile(forest.roots, (len(rows), 1))
    for _ in range(forest.depth):
        exceeds = (
            np.take_along_axis(rows, forest.feature[nodes], axis=1)
            > forest.threshold[nodes]
        )
        nodes = forest.children[nodes, exceeds.view(np.uint8)]
    return forest.value[nodes].mean(axis=1).clip(forest.lowest, forest.highest)
