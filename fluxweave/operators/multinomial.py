"""Multinomial counts for n draws with replacement from n rows, computed for any range of rows.

The rows are bisected recursively: a binomial number of draws goes to the first half, and the rest
to the second. Each split has its own random generator, seeded by its row range. Tasks that process
different ranges therefore agree on every split without coordination, and their counts sum to
exactly n.
"""

import numpy as np

# Ranges of at most this many rows are sampled directly instead of being split further.
RUN_ROWS = 8192


def draw_counts(seed: int, n: int, start: int, stop: int) -> tuple[int, np.ndarray]:
    """Return the total draws before row ``start`` and the per-row counts in ``[start, stop)``.

    Row indices are 0-based. The 64-bit ``seed`` determines the resample.
    """
    draws_before = 0
    chunks = [np.zeros(0, np.int64)]
    stack = [(0, n, n)]
    while stack:
        low, high, draws = stack.pop()
        if high <= start:
            draws_before += draws
        elif low < stop:
            rng = np.random.default_rng([seed % 2**64, low, high])
            size = high - low
            if size > RUN_ROWS:
                middle = low + size // 2
                left_draws = rng.binomial(draws, size // 2 / size)
                stack += [(middle, high, draws - left_draws), (low, middle, left_draws)]
            else:
                counts = np.bincount(rng.integers(size, size=draws), minlength=size)
                offset = max(start - low, 0)
                draws_before += int(counts[:offset].sum())
                chunks.append(counts[offset : stop - low])
    return draws_before, np.concatenate(chunks)
