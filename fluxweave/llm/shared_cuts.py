"""Aligning two tokenizations of the same bytes into minimal groups that cover identical spans.

A tokenization is represented by its *boundaries*: 0, followed by the end byte offset of each token.
An interval between two shared boundaries is split recursively at a shared boundary near its middle,
found by binary search. An interval with no shared boundary inside it is a group. The recursion is
vectorized: all intervals at the same depth are processed together.
"""

import numpy as np

from fluxweave.llm.rows import concat_ranges

# A group with more links than this has its token ids deduplicated before they are paired.
_MAX_ENUMERATED_LINKS = 256


def find_group_boundaries(
    a_offsets: np.ndarray, b_offsets: np.ndarray, initial_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token indices in A and in B where each group starts and the last one ends.

    ``initial_bounds`` lists the known group boundaries in A, in ascending order. It must include
    0 and the total number of tokens in A.
    """
    low = initial_bounds[:-1]
    high = initial_bounds[1:]
    is_boundary = np.zeros(len(a_offsets), bool)
    is_boundary[initial_bounds] = True
    while len(low):
        middle = _find_shared_boundary_near_middle(a_offsets, b_offsets, low, high)
        split_idx = np.flatnonzero(middle)
        low = low[split_idx]
        middle = middle[split_idx]
        high = high[split_idx]
        is_boundary[middle] = True
        low = np.column_stack([low, middle]).ravel()
        high = np.column_stack([middle, high]).ravel()
    a_bounds = np.flatnonzero(is_boundary)
    return a_bounds, b_offsets.searchsorted(a_offsets[a_bounds])


def build_group_links(
    a_ids: np.ndarray, b_ids: np.ndarray, a_bounds: np.ndarray, b_bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the token links within each group as arrays of group index, A id, B id and count.

    The same pair of ids may appear more than once. Large groups are pre-aggregated, because a long
    run of one character can form a single group with far too many links to enumerate.
    """
    a_sizes = np.diff(a_bounds)
    b_sizes = np.diff(b_bounds)
    is_large = a_sizes * b_sizes > _MAX_ENUMERATED_LINKS
    group_ids = np.arange(len(a_sizes)).repeat(a_sizes)
    fanout = np.where(is_large, 0, b_sizes)[group_ids]
    b_paired = b_ids[concat_ranges(b_bounds[group_ids], fanout)]
    links = [
        (
            group_ids.repeat(fanout),
            a_ids.repeat(fanout),
            b_paired,
            np.ones(len(b_paired), int),
        )
    ]
    for group in np.flatnonzero(is_large):
        a, a_counts = np.unique(
            a_ids[a_bounds[group] : a_bounds[group + 1]], return_counts=True
        )
        b, b_counts = np.unique(
            b_ids[b_bounds[group] : b_bounds[group + 1]], return_counts=True
        )
        counts = np.outer(a_counts, b_counts).ravel()
        links.append(
            (np.full(len(counts), group), a.repeat(len(b)), np.tile(b, len(a)), counts)
        )
    return links[0] if len(links) == 1 else tuple(map(np.concatenate, zip(*links)))


def _find_shared_boundary_near_middle(
    a_offsets: np.ndarray, b_offsets: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """For each interval in A, return the index of an interior boundary shared with B, or 0 if none.

    The search expands outwards from the middle, doubling its radius on each iteration.
    """
    boundaries = np.zeros_like(low)
    pending = np.flatnonzero(high - low > 1)
    n_probed = 0
    while len(pending):
        first, last = low[pending] + 1, high[pending] - 1
        attempts = np.arange(n_probed, 2 * n_probed + 1)
        steps = (attempts + 1) // 2 * np.where(attempts % 2, 1, -1)
        probes = ((first + last) // 2 + steps[:, None]).clip(first, last)
        offsets = a_offsets[probes]
        is_shared = b_offsets[b_offsets.searchsorted(offsets)] == offsets
        boundaries[pending] = hits = (probes * is_shared).max(axis=0)
        n_probed = 2 * n_probed + 1
        pending = pending[(hits == 0) & (last - first >= n_probed)]
    return boundaries
