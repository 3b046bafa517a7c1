"""Column-wise construction of the Burrows-Wheeler transform (BWT) and LCP array of a collection.

Each iteration prepends one symbol to every string, inserting one suffix per string into the sorted
order (Bauer, Cox, Rosone and Sciortino 2012). The partial BWT is stored in a file that is scanned
twice per iteration: once to rank the new suffixes, and once to merge them into the next file.
Only a few integers per string and one block of the file are held in memory.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyarrow import fs

# Sentinel that precedes the first symbol of a string. Real symbols are numbered from 1.
NO_SYMBOL = 0

# One entry per suffix: its preceding symbol, its longest common prefix (LCP) length with the
# previous suffix in sorted order, and its offset in the concatenated strings (-1 if it is empty).
ENTRY_DTYPE = np.dtype(
    [("before", np.int32), ("common", np.int32), ("position", np.int32)]
)

_UNBOUNDED = np.iinfo(np.int32).max


class SequentialFile:
    """A file-backed list of entries that supports only sequential scans and full rewrites."""

    def __init__(self, store: fs.FileSystem, folder: str, block_entries: int) -> None:
        self._store, self._folder = store, folder
        self._block_bytes = block_entries * ENTRY_DTYPE.itemsize
        self._version = 0

    def blocks(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(start_rank, block)`` for each block of entries, in order."""
        if not self._version:
            return
        with self._store.open_input_stream(f"{self._folder}/{self._version}") as stream:
            rank = 0
            while len(
                block := np.frombuffer(
                    stream.read_buffer(self._block_bytes), ENTRY_DTYPE
                )
            ):
                yield rank, block
                rank += len(block)

    def replace(self, blocks: Iterator[np.ndarray]) -> None:
        """Replace the contents with ``blocks``, which may lazily read the current version."""
        with self._store.open_output_stream(
            f"{self._folder}/{self._version + 1}"
        ) as stream:
            for block in blocks:
                stream.write(block.view(np.uint8))
        if self._version:
            self._store.delete_file(f"{self._folder}/{self._version}")
        self._version += 1


@contextmanager
def sequential_file(
    parent_uri: str, block_entries: int = 2**17
) -> Iterator[SequentialFile]:
    """Yield an empty file in a temporary directory under ``parent_uri``, deleted on exit."""
    store, folder = fs.FileSystem.from_uri(f"{parent_uri}/{uuid.uuid4().hex}")
    store.create_dir(folder)
    try:
        yield SequentialFile(store, folder, block_entries)
    finally:
        store.delete_dir(folder)


def build_bwt(symbols: np.ndarray, lengths: np.ndarray, index: SequentialFile) -> None:
    """Write one entry per suffix to ``index`` in sorted order, breaking ties by string order.

    ``symbols`` holds the concatenated strings, all of which must be non-empty.
    """
    ends = lengths.cumsum()
    string_ids = ranks = np.arange(len(lengths))
    index.replace(iter([_make_entries(symbols[ends - 1], 0, -1)]))
    first_column = np.zeros(0, symbols.dtype)

    for column in range(1, lengths.max() + 1):
        is_active = lengths[string_ids] >= column
        string_ids = string_ids[is_active]
        ranks = ranks[is_active]
        order = symbols[ends[string_ids] - column].argsort(kind="stable")
        string_ids = string_ids[order]
        ranks = ranks[order]
        positions = ends[string_ids] - column
        new_symbols = symbols[positions]

        # The sorted first symbols give the number of suffixes that start with a smaller symbol.
        first_column = np.insert(
            first_column, first_column.searchsorted(new_symbols), new_symbols
        )
        symbol_ranks, prev_lcps, next_lcps = _compute_ranks_and_lcps(
            index, new_symbols, ranks
        )
        ranks = len(lengths) + first_column.searchsorted(new_symbols) + symbol_ranks

        prev_symbols = np.where(
            lengths[string_ids] > column, symbols[positions - 1], NO_SYMBOL
        )
        new_entries = _make_entries(prev_symbols, prev_lcps, positions)
        index.replace(_merge_entries(index, new_entries, ranks, next_lcps))


def _make_entries(
    prev_symbols: np.ndarray, lcps: np.ndarray | int, positions: np.ndarray | int
) -> np.ndarray:
    entries = np.empty(len(prev_symbols), ENTRY_DTYPE)
    entries["before"], entries["common"], entries["position"] = (
        prev_symbols,
        lcps,
        positions,
    )
    return entries


def _compute_ranks_and_lcps(
    index: SequentialFile, symbols: np.ndarray, ranks: np.ndarray
) -> tuple:
    """Compute ranks and LCPs for prepending the sorted ``symbols`` to the suffixes at ``ranks``.

    Returns the number of lower-ranked suffixes preceded by the same symbol, and each new suffix's
    LCP with its predecessor and successor. Each LCP is one plus the minimum LCP over the range to
    the nearest suffix preceded by that symbol.
    """
    is_queried = np.zeros(symbols[-1] + 2, bool)
    is_queried[symbols] = True
    keys, min_lcps, carry_min = [], [], _UNBOUNDED
    for start_rank, block in index.blocks():
        matches = np.flatnonzero(is_queried.take(block["before"], mode="clip"))
        keys.append(
            block["before"][matches].astype(np.int64) << 32 | start_rank + matches
        )
        # Minimum LCP since the previous match; the last minimum carries over to the next block.
        padded = np.concatenate(
            [[carry_min], block["common"], [_UNBOUNDED]], dtype=np.int32
        )
        segment_minima = np.minimum.reduceat(padded, np.append(0, matches + 2))
        min_lcps.append(segment_minima[:-1])
        carry_min = segment_minima[-1]

    keys = np.concatenate(keys)
    min_lcps = np.concatenate(min_lcps)
    order = keys.argsort()
    keys = keys[order]
    symbol_keys = symbols.astype(np.int64) << 32
    key_idx = keys.searchsorted(symbol_keys | ranks)
    lcps = np.zeros(len(keys) + 1, np.int32)
    pair_idx = np.flatnonzero(keys[1:] >> 32 == keys[:-1] >> 32)
    lcps[pair_idx + 1] = 1 + _range_minima(
        min_lcps, order[pair_idx] + 1, order[pair_idx + 1] + 1
    )
    return key_idx - keys.searchsorted(symbol_keys), lcps[key_idx], lcps[key_idx + 1]


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries on ``values`` using windows of doubling width."""
    minima = np.empty(len(starts), values.dtype)
    pending = np.arange(len(starts))
    width = 1
    while len(pending):
        minima[pending] = np.minimum(
            values[starts[pending]], values[stops[pending] - width]
        )
        pending = pending[stops[pending] - starts[pending] > 2 * width]
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima


def _merge_entries(
    index: SequentialFile,
    new_entries: np.ndarray,
    ranks: np.ndarray,
    next_lcps: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield the blocks of ``index`` with ``new_entries`` at their ascending final ``ranks``."""
    insert_idx = ranks - np.arange(len(ranks))
    n_merged = 0
    raw_dtype = np.dtype((np.void, ENTRY_DTYPE.itemsize))
    for start_rank, block in index.blocks():
        in_block = slice(n_merged, insert_idx.searchsorted(start_rank + len(block)))
        inserted = new_entries[in_block].view(raw_dtype)
        merged = np.insert(
            block.view(raw_dtype), insert_idx[in_block] - start_rank, inserted
        ).view(ENTRY_DTYPE)
        merged["common"][ranks[in_block] - start_rank - n_merged + 1] = next_lcps[
            in_block
        ]
        n_merged = in_block.stop
        yield merged
    yield new_entries[n_merged:]
