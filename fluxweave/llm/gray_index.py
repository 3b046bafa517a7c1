"""A hierarchical index of 64-bit codes for Hamming-distance search (Tang et al. 2015).

In Gray order, adjacent codes differ in few bits. Each internal node stores the bits common to its
subtree, excluding those already stored by an ancestor. A search accumulates the Hamming distance
as it descends and prunes a subtree as soon as the distance exceeds the limit.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, call_function, lit

_FAN_OUT = 4
_MAX_PATHS = 2**16
_ALL_BITS = np.uint64(2**64 - 1)


def gray_rank(code: Column) -> Column:
    """Return a code's rank in the reflected Gray sequence, offset to sort as a signed integer."""
    rank = aggregate(
        lit([1, 2, 4, 8, 16, 32]),
        code,
        lambda acc, shift: acc.bitwiseXOR(
            call_function("shiftrightunsigned", acc, shift)
        ),
    )
    return rank.bitwiseXOR(lit(-(2**63)))


class GrayIndex:
    """An index over ``codes``, which must be sorted in Gray order.

    If given, ``masks`` marks the known bits of each code. An entry then represents a group that is
    indexed elsewhere, and distances to it are lower bounds.
    """

    def __init__(self, codes: np.ndarray, masks: np.ndarray | None = None) -> None:
        masks = _masks_or_default(masks, len(codes))
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        while len(codes) > 1:
            group_starts = np.arange(0, len(codes), _FAN_OUT)
            ones, zeros = (
                np.bitwise_and.reduceat(bits & masks, group_starts)
                for bits in (codes, ~codes)
            )
            shared_bits = ones | zeros
            self._levels.insert(
                0, (codes, masks & ~shared_bits.repeat(_FAN_OUT)[: len(codes)])
            )
            codes, masks = ones, shared_bits
        self._levels.insert(0, (codes, masks))

    def search(
        self,
        probes: np.ndarray,
        max_distance: int,
        exact_mask: int = 0,
        masks: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of probe and entry pairs within Hamming distance ``max_distance``.

        All bits in ``exact_mask`` must match. Pairs are yielded in batches of bounded size.
        """
        masks = _masks_or_default(masks, len(probes))
        zeros = np.zeros(len(probes), np.int64)
        stack = [(0, np.arange(len(probes)), zeros, zeros)]
        while stack:
            depth, *paths = stack.pop()
            if len(paths[0]) > _MAX_PATHS:
                stack.append((depth, *(values[_MAX_PATHS:] for values in paths)))
            probe, parent, distance = (
                values[:_MAX_PATHS].repeat(_FAN_OUT) for values in paths
            )
            codes, node_masks = self._levels[depth]
            node = parent * _FAN_OUT + np.arange(len(parent)) % _FAN_OUT
            compare_mask = node_masks.take(node, mode="clip") & masks[probe]
            diff_bits = (probes[probe] ^ codes.take(node, mode="clip")) & compare_mask
            distance += np.bitwise_count(diff_bits)
            is_match = (
                (node < len(codes))
                & (distance <= max_distance)
                & (diff_bits & np.uint64(exact_mask) == 0)
            )
            if depth + 1 == len(self._levels):
                yield probe[is_match], node[is_match]
            elif is_match.any():
                stack.append(
                    (depth + 1, probe[is_match], node[is_match], distance[is_match])
                )


def _masks_or_default(masks: np.ndarray | None, size: int) -> np.ndarray:
    return np.full(size, _ALL_BITS) if masks is None else masks
