"""Anchors: compact fingerprints (minimizers) shared by overlapping windows of a text.

A window's anchor is the minimum hash of the n-grams it contains (winnowing; Schleimer et al.
2003). It depends only on the window's content, so duplicate windows have the same anchor, and a
window occurs at most as often as its anchor. Adjacent windows usually share an anchor, which
makes anchors much cheaper to count than windows.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, sort_array

from fluxweave.llm.rows import (
    DOCUMENT_KEY,
    each,
    slice_by_bytes,
    utf8_bytes,
    with_document_key,
)
from fluxweave.session import default_partition_count

SPANS_TYPE = "array<struct<start: int, stop: int>>"
ARROW_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))

_CHUNK_BYTES = 5_000_000
_BLOCK_WINDOWS = 2**15
_POSITION_MASK = np.uint64(2**20 - 1)
_HASH_BASE = 0x9E3779B97F4A7C15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows ``[start, stop)`` that share an ``anchor`` at offset ``at``."""

    anchor: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    at: np.ndarray


class Winnower:
    """Finds the anchor n-gram (``ngram_size`` units) of each sliding window of ``window`` units."""

    def __init__(self, window: int, ngram_size: int) -> None:
        self.window, self._gram = window, ngram_size
        max_block_size = _BLOCK_WINDOWS + window
        self._powers = np.full(max_block_size, _HASH_BASE, np.uint64).cumprod()
        self._inverses = np.full(
            max_block_size, pow(_HASH_BASE, -1, 2**64), np.uint64
        ).cumprod()
        self._inverses *= np.uint64(_HASH_BASE)
        self._positions = np.arange(max_block_size, dtype=np.uint64)

    def runs(self, units: np.ndarray) -> AnchorRuns:
        """Compute anchor runs in cache-sized blocks. ``units`` must span at least one window."""
        blocks = [
            self._block_runs(
                units[offset : offset + _BLOCK_WINDOWS + self.window - 1], offset
            )
            for offset in range(0, len(units) - self.window + 1, _BLOCK_WINDOWS)
        ]
        return (
            blocks[0]
            if len(blocks) == 1
            else AnchorRuns(*map(np.concatenate, zip(*blocks)))
        )

    def _block_runs(self, units: np.ndarray, offset: int) -> AnchorRuns:
        prefix_sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(units * self._powers[: len(units)], out=prefix_sums[1:])
        hashes = prefix_sums[self._gram :] - prefix_sums[: -self._gram]
        hashes *= self._inverses[: len(hashes)]

        # Pack the position into the low bits so the sliding minimum also gives the argmin.
        minima = hashes & ~_POSITION_MASK | self._positions[: len(hashes)]
        width = 1
        ngrams_per_window = self.window - self._gram + 1
        while width < ngrams_per_window:
            step = min(width, ngrams_per_window - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step

        bounds = np.concatenate(
            [[0], (minima[1:] != minima[:-1]).nonzero()[0] + 1, [len(minima)]]
        )
        anchor_pos = (minima[bounds[:-1]] & _POSITION_MASK).view(np.int64)
        return AnchorRuns(
            hashes[anchor_pos].view(np.int64),
            bounds[:-1] + offset,
            bounds[1:] + offset,
            anchor_pos + offset,
        )


def validate_window(window: int) -> None:
    """Raise ``ValueError`` if ``Winnower`` does not support this window size."""
    if not 1 <= window <= int(_POSITION_MASK) - _BLOCK_WINDOWS:
        raise ValueError(f"a window of {window} is out of range")


def partition_by_document_key(docs: DataFrame) -> DataFrame:
    """Add the document key, replace ``text`` with ``content`` bytes and repartition by the key.

    All later joins on the document key reuse this shuffle.
    """
    keyed_df = with_document_key(docs).withColumn("content", utf8_bytes()).drop("text")
    return keyed_df.repartition(
        default_partition_count(docs.sparkSession), *DOCUMENT_KEY
    )


def join_marks(
    docs: DataFrame, marks_df: DataFrame, mark: Column, how: str
) -> DataFrame:
    """Add ``marks``, each document's sorted distinct values of ``mark`` in ``marks_df``."""
    marks_by_doc = marks_df.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_set(mark)).alias("marks")
    )
    return docs.join(marks_by_doc.hint("merge"), list(DOCUMENT_KEY), how)


def build_anchor_table(
    docs: DataFrame,
    to_units: Callable[[bytes], np.ndarray],
    window: int,
    ngram_size: int,
) -> DataFrame:
    """Return one row per run of consecutive windows in a document with the same ``anchor``.

    ``copies`` is the number of anchor occurrences found in the run.
    """

    def iter_runs(winnower: Winnower, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for row_idx, units in enumerate(map(to_units, each(batch["content"]))):
            if len(units) >= window:
                anchor, start, stop, _ = winnower.runs(units)
                yield np.array([np.full(len(anchor), row_idx), anchor, start, stop])

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        winnower = Winnower(window, ngram_size)
        for batch in rebatch_by_size(batches):
            if runs := list(iter_runs(winnower, batch)):
                row_idx, anchor, start, stop = np.concatenate(runs, axis=1)
                is_boundary = (row_idx[1:] != row_idx[:-1]) | (
                    anchor[1:] != anchor[:-1]
                )
                bounds = np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))
                first, last = bounds[:-1], bounds[1:] - 1
                key_cols = {
                    name: batch[name].take(row_idx[first]) for name in DOCUMENT_KEY
                }
                run_cols = {
                    "anchor": anchor[first],
                    "start": start[first],
                    "stop": stop[last],
                }
                yield pa.record_batch(key_cols | run_cols | {"copies": np.diff(bounds)})

    schema = "doc bigint, variant bigint, anchor bigint, start bigint, stop bigint, copies bigint"
    content_df = with_document_key(docs).select(
        *DOCUMENT_KEY, utf8_bytes().alias("content")
    )
    return content_df.mapInArrow(extract_anchors, schema)


def rebatch_by_size(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks of a few megabytes of ``content``."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_bytes(batch["content"], _CHUNK_BYTES)
    )


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans into sorted, disjoint intervals."""
    intervals: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if intervals and start <= intervals[-1][1]:
            intervals[-1] = (intervals[-1][0], max(intervals[-1][1], stop))
        else:
            intervals.append((start, stop))
    return intervals


def complement_slices(intervals: list[tuple[int, int]]) -> list[slice]:
    """Return the slices before, between and after the given sorted, disjoint intervals."""
    bounds = [0, *(bound for interval in intervals for bound in interval), None]
    return [slice(start, stop) for start, stop in zip(bounds[::2], bounds[1::2])]
