"""Removal of long byte strings that occur more than once, using suffix sorting.

A single Burrows-Wheeler transform (BWT) of the corpus would be rewritten once per byte of its
longest document. Instead, Spark splits the texts into *fragments*, each covering a run of windows
with the same anchor, and hash-partitions them into collections by anchor. All occurrences of a
window land in the same collection, whose task sorts the suffixes column by column
(``collection_bwt``) and finds duplicates from their longest common prefixes (LCP). Fragments whose
anchor occurs only once cannot contain a duplicate and are skipped.

A hot anchor would skew its collection. Its fragments are split into shorter ones, partitioned by a
hash of more of their bytes, and then processed by the same transforms.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    when,
)
from xxhash import xxh3_64_digest

from fluxweave.llm.anchors import (
    ARROW_SPANS_TYPE,
    SPANS_TYPE,
    Winnower,
    build_anchor_table,
    validate_window,
    rebatch_by_size,
    partition_by_document_key,
    merged,
    complement_slices,
    join_marks,
)
from fluxweave.llm.collection_bwt import build_bwt, sequential_file
from fluxweave.llm.rows import (
    DOCUMENT_KEY,
    PassthroughColumns,
    each,
    concat_ranges,
    slice_by_bytes,
    with_document_key,
)
from fluxweave.session import group_row_limit, default_partition_count
from fluxweave.sources.filesystem import Folder
from fluxweave.workspace import materialize, create_scratch_path

_FRAGMENT_SCHEMA = (
    "anchor bigint, lead int, fragment binary, copies int, "
    "doc bigint, variant bigint, start int, stop int"
)
_SPAN_SCHEMA = "doc bigint, variant bigint, start bigint, stop bigint"

# An anchor is hot if its fragments would exceed this fraction of a collection.
_HOT_ANCHOR_FRACTION = 0.1
_CHUNK_BYTES = 1_000_000

# Maps (anchor, anchor offset, fragment) to the location of each occurrence. A location is None if
# the occurrence only needs to be counted, not reported.
FragmentLocations = dict[tuple[int, int, bytes], list[tuple[int, int, int, int] | None]]


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 400,
    symbol_bytes: int = 16,
    collection_rows: int = 10_000,
) -> DataFrame:
    """Remove every run of ``length`` bytes that also occurs at any other position.

    All occurrences are removed, including the first; they may overlap or be in the same document.
    Every row is returned with ``kept`` (the remaining UTF-8 bytes), ``text`` (those bytes decoded,
    with a replacement character wherever a character was split), ``n_bytes``, ``n_removed`` and
    ``removed_spans`` (maximal zero-based, half-open byte ranges).

    Null texts are treated as empty, and long texts are not truncated. Ids may be null or repeated;
    identical rows are duplicates of each other. Empty input produces empty output.

    The last two arguments never change the result. Each BWT symbol is ``symbol_bytes`` bytes wide,
    which reduces both the number and the size of the rounds by that factor. A collection holds
    about ``collection_rows`` fragments.
    """
    validate_window(length)
    spark = docs.sparkSession
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    ngram_size = max(1, length // 3)
    anchor_spans = materialize(
        build_anchor_table(passthrough.rows, _to_byte_array, length, ngram_size),
        "anchors",
    )
    counts = anchor_spans.groupBy("anchor").agg(
        F.sum("copies").alias("n"), count("*").alias("rows")
    )
    counts = materialize(counts.where(col("n") > 1), "repeated_anchors")
    symbol_width = min(symbol_bytes, length)
    max_anchor_rows = math.ceil(_HOT_ANCHOR_FRACTION * collection_rows)

    def build_fragments(
        texts: DataFrame, spans: DataFrame, cell: int | None = None
    ) -> DataFrame:
        marked = join_marks(texts, spans, struct("start", "stop"), "inner")
        marked = marked.select(*DOCUMENT_KEY, "doc_id", "content", "marks")
        return marked.mapInArrow(
            partial(_extract_fragments, length, ngram_size, cell), _FRAGMENT_SCHEMA
        )

    texts = partition_by_document_key(passthrough.rows)
    within_limit = col("rows") <= max_anchor_rows
    fragments = build_fragments(
        texts, anchor_spans.join(counts.where(within_limit), "anchor")
    )
    n_fragments = coalesce(F.sum(when(within_limit, col("rows"))), lit(0))
    n_fragments, n_hot_anchors = counts.agg(
        n_fragments, count_if(~within_limit)
    ).first()
    if n_hot_anchors:
        hot_spans = materialize(
            _filter_by_keys(anchor_spans, counts.where(~within_limit).select("anchor")),
            "places",
        )
        hot_docs = _filter_by_keys(
            with_document_key(passthrough.rows),
            hot_spans.select(*DOCUMENT_KEY).distinct(),
        )
        hot_fragments = _thinned(
            build_fragments(
                partition_by_document_key(hot_docs), hot_spans, symbol_width
            ),
            length,
            max_anchor_rows,
        )
        fragments = fragments.unionByName(hot_fragments)
        n_fragments = n_fragments + hot_fragments.count()

    n_partitions = default_partition_count(spark)
    n_collections = max(2 * n_partitions, math.ceil(n_fragments / collection_rows))
    bucketed = fragments.withColumn(
        "collection", pmod(F.hash("anchor"), lit(n_collections))
    )
    folder = Folder(spark, create_scratch_path(spark, "transforms")).uri()

    def search_collection(rows: pa.Table) -> pa.Table:
        return _find_duplicate_spans(rows, length, symbol_width, folder)

    by_collection = bucketed.repartitionById(n_partitions, "collection").groupBy(
        "collection"
    )
    duplicate_spans = by_collection.applyInArrow(search_collection, _SPAN_SCHEMA)
    annotated = join_marks(texts, duplicate_spans, struct("start", "stop"), "left")

    @arrow_udf(f"kept binary, spans {SPANS_TYPE}")
    def remove_spans_udf(contents: pa.Array, marks: pa.Array) -> pa.Array:
        results = map(partial(_remove_byte_spans, length), each(contents), each(marks))
        return pa.array(
            results, pa.struct({"kept": pa.binary(), "spans": ARROW_SPANS_TYPE})
        )

    n_bytes = F.length("content").cast("bigint")
    return passthrough.result(
        annotated.withColumn("cut", remove_spans_udf("content", "marks")),
        text=make_valid_utf8(col("cut.kept").cast("string")),
        kept=col("cut.kept"),
        n_bytes=n_bytes,
        n_removed=n_bytes - F.length("cut.kept"),
        removed_spans=col("cut.spans"),
    )


def _filter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``df`` with ``keys``, broadcasting small key sets to avoid a shuffle."""
    keys = materialize(keys, "keys")
    can_broadcast = keys.count() <= group_row_limit(df.sparkSession)
    return df.join(
        keys.hint("broadcast" if can_broadcast else "merge"), keys.columns, "left_semi"
    )


def _to_byte_array(content: bytes) -> np.ndarray:
    return np.frombuffer(content, np.uint8)


def _extract_fragments(
    length: int, ngram_size: int, cell: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extract each batch's marked fragments, applying ``_split_fragments`` if ``cell`` is given."""
    winnower = Winnower(length, ngram_size)
    overlap = length - 1
    for batch in rebatch_by_size(batches):
        locations = defaultdict(list)
        columns = (each(batch[name]) for name in (*DOCUMENT_KEY, "content", "marks"))
        for doc, variant, content, marks in zip(*columns):
            for span_start, span_stop in merged(
                (mark["start"], mark["stop"]) for mark in marks
            ):
                segment = content[span_start : span_stop + overlap]
                for anchor, start, stop, anchor_position in np.array(
                    winnower.runs(_to_byte_array(segment))
                ).T.tolist():
                    key = (
                        anchor,
                        anchor_position - start,
                        segment[start : stop + overlap],
                    )
                    locations[key].append(
                        (doc, variant, span_start + start, span_start + stop)
                    )
        yield _to_record_batch(
            _split_fragments(locations, length, cell) if cell else locations
        )


def _thinned(parts: DataFrame, length: int, max_anchor_rows: int) -> DataFrame:
    """Split fragments whose anchor is still hot into single windows, then materialize all fragments.

    Anchors stay hot at the edges of a frequent passage, where occurrences differ by only a few bytes.
    """

    def split_into_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["fragment"], _CHUNK_BYTES):
                locations = defaultdict(list)
                columns = batch[chunk].to_pydict().values()
                for anchor, anchor_offset, fragment, copies, *location in zip(*columns):
                    locations[anchor, anchor_offset, fragment] += (
                        [location] if copies == 1 else [None, None]
                    )
                yield _to_record_batch(_split_fragments(locations, length, cell=1))

    parts = materialize(parts, "parts")
    hot_anchors = parts.groupBy("anchor").agg(
        count_if(F.length("fragment") > 0).alias("rows")
    )
    hot_anchors = materialize(
        hot_anchors.where(col("rows") > max_anchor_rows), "crowded_parts"
    )
    joined = parts.join(hot_anchors, "anchor", "left")
    skip_split = "rows IS NULL OR length(fragment) = 0"
    windows = (
        joined.where(f"NOT ({skip_split})")
        .drop("rows")
        .mapInArrow(split_into_windows, _FRAGMENT_SCHEMA)
    )
    grouped = (
        joined.where(skip_split)
        .drop("rows")
        .union(windows)
        .groupBy(parts.drop("copies").columns)
    )
    return materialize(
        grouped.agg(least(F.sum("copies"), lit(2)).alias("copies")), "parts"
    )


def _split_fragments(
    locations: FragmentLocations, length: int, cell: int
) -> FragmentLocations:
    """Split fragments into runs of up to ``cell`` windows, anchored by a hash of their shared bytes.

    Split points are at fixed offsets from the old anchor, so all occurrences of a window get the
    same new anchor.
    """
    split_locations = defaultdict(list)
    for (_, anchor_offset, fragment), occurrences in locations.items():
        n_windows = len(fragment) - length + 1
        for last in range(anchor_offset % cell, n_windows + cell - 1, cell):
            start = max(last - cell + 1, 0)
            stop = min(last + 1, n_windows)
            shared_bytes = fragment[last : last + length - cell + 1]
            anchor = int.from_bytes(xxh3_64_digest(shared_bytes), signed=True)
            run_occurrences = split_locations[
                anchor, anchor_offset - start, fragment[start : stop + length - 1]
            ]
            if len(occurrences) == 1:
                doc, variant, fragment_start, _ = occurrences[0]
                run_occurrences.append(
                    (doc, variant, fragment_start + start, fragment_start + stop)
                )
            else:
                # The first run inherits all locations; the others only need to count as duplicates.
                run_occurrences += [None, None] if start else occurrences
    return split_locations


def _to_record_batch(locations: FragmentLocations) -> pa.RecordBatch:
    """Build a batch with a row per fragment; ``lead`` is the byte offset of its first anchor.

    A row's windows start at document positions in ``[start, stop)``. A duplicated fragment is
    emitted once without a location, and its locations are emitted as separate rows without bytes.
    """
    types = [
        pa.int64(),
        pa.int32(),
        pa.binary(),
        pa.int32(),
        *[pa.int64()] * 2,
        *[pa.int32()] * 2,
    ]
    names = ["anchor", "lead", "fragment", "copies", *DOCUMENT_KEY, "start", "stop"]
    rows, duplicate_spans = [], defaultdict(list)
    for key, occurrences in locations.items():
        if len(occurrences) == 1:
            rows.append((*key, 1, *occurrences[0]))
            continue
        rows.append((*key, len(occurrences), 0, 0, 0, 0))
        for doc, variant, start, stop in filter(None, occurrences):
            duplicate_spans[doc, variant].append((start, stop))
    for (doc, variant), spans in duplicate_spans.items():
        rows += (
            (doc ^ variant, 0, b"", 2, doc, variant, *span) for span in merged(spans)
        )
    return pa.record_batch(list(map(pa.array, zip(*rows), types)), names)


def _find_duplicate_spans(
    rows: pa.Table, length: int, symbol_bytes: int, folder: str
) -> pa.Table:
    """Return the ranges of start positions of the duplicate windows in one collection."""
    docs, variants, starts, stops, anchor_offsets, copies = (
        rows[name].to_numpy()
        for name in (*DOCUMENT_KEY, "start", "stop", "lead", "copies")
    )
    encoded = rows["fragment"].combine_chunks().dictionary_encode()
    _, first_idx, fragment_ids = np.unique(
        encoded.indices, return_index=True, return_inverse=True
    )
    total_copies = np.bincount(fragment_ids, copies)
    distinct = rows["fragment"].take(first_idx)
    has_bytes = pc.binary_length(distinct).to_numpy() > 0

    # Rows without bytes hold the locations of fragments already known to be duplicates.
    row_idx = np.flatnonzero(~has_bytes[fragment_ids])
    start = starts[row_idx].astype(np.int64)
    stop = stops[row_idx].astype(np.int64)
    if has_bytes.any():
        collection = _FragmentCollection(
            distinct.filter(has_bytes),
            anchor_offsets[first_idx][has_bytes],
            symbol_bytes,
        )
        duplicate_mask = collection.repeated_windows(
            total_copies[has_bytes], length, folder
        )
        candidate_idx = np.flatnonzero(has_bytes[fragment_ids])
        origins = collection.origins[
            (has_bytes.cumsum() - 1)[fragment_ids[candidate_idx]]
        ]
        counts = stops[candidate_idx] - starts[candidate_idx]
        is_duplicate = duplicate_mask[concat_ranges(origins, counts)]
        runs = _find_consecutive_runs(
            candidate_idx.repeat(counts)[is_duplicate],
            concat_ranges(starts[candidate_idx], counts)[is_duplicate],
        )
        row_idx, start, stop = map(np.append, (row_idx, start, stop), runs)
    return pa.table(
        {
            "doc": docs[row_idx],
            "variant": variants[row_idx],
            "start": start,
            "stop": stop,
        }
    )


class _FragmentCollection:
    """Fragments split into multi-byte symbols, padded to align each anchor to a symbol boundary.

    All occurrences of a window have their anchor at the same offset, so they are split identically.
    """

    def __init__(
        self, fragments: pa.ChunkedArray, anchor_offsets: np.ndarray, width: int
    ) -> None:
        self._width = width
        self._sizes = pc.binary_length(fragments).to_numpy().astype(np.int64)
        left_padding = -anchor_offsets % width
        right_padding = -(left_padding + self._sizes) % width
        self._lengths = (left_padding + self._sizes + right_padding) // width
        self.origins = (self._lengths.cumsum() - self._lengths) * width + left_padding
        parts = zip(
            left_padding.tolist(), fragments.to_pylist(), right_padding.tolist()
        )
        padded = b"".join(
            bytes(left) + fragment + bytes(right) for left, fragment, right in parts
        )
        self._grid = np.frombuffer(padded + bytes(width), np.uint8).reshape(-1, width)

    def repeated_windows(
        self, copies: np.ndarray, length: int, folder: str
    ) -> np.ndarray:
        """Return a per-byte mask of duplicate window starts; fragments begin at their ``origins``."""
        width = self._width
        positions, lcp_bytes = self._sorted_suffixes(folder)
        weights = np.zeros(self._grid.size, np.int8)
        counts = self._sizes - length + 1
        weights[concat_ranges(self.origins, counts)] = (
            copies.clip(max=2).astype(np.int8).repeat(counts)
        )
        duplicate_mask = weights > 1

        # A window consists of the trailing bytes of one symbol and a prefix of the suffix after it.
        is_candidate = lcp_bytes > length - width
        is_candidate[:-1] |= is_candidate[1:]
        positions = positions[is_candidate]
        lcp_bytes = lcp_bytes[is_candidate]
        tail_ranks = np.zeros(len(positions), np.int64)
        for tail_length in range(min(width, length)):
            start = positions * width - tail_length
            if tail_length:
                tail_ranks = _dense_rank(tail_ranks << 8 | self._grid.ravel()[start])
            interval_ids = (lcp_bytes < length - tail_length).cumsum()
            is_valid = weights[start] > 0
            window_ids = _dense_rank((interval_ids << 32 | tail_ranks)[is_valid])
            duplicate_mask[start[is_valid]] |= np.bincount(window_ids)[window_ids] > 1
        return duplicate_mask

    def _sorted_suffixes(self, folder: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array and each suffix's LCP with its predecessor, in bytes."""
        raw_symbols = self._grid[:-1].view(f"S{self._width}").ravel()
        symbols = (_dense_rank(raw_symbols) + 1).astype(np.int32)
        with sequential_file(folder) as index:
            build_bwt(symbols, self._lengths, index)
            entries = np.concatenate([block for _, block in index.blocks()])[
                len(self._lengths) :
            ]
        positions = entries["position"].astype(np.int64)
        lcp_symbols = entries["common"]
        ends = self._lengths.cumsum().repeat(self._lengths)[positions]
        match_end = positions + lcp_symbols
        prev_match_end = np.roll(positions, 1) + lcp_symbols
        differs = self._grid[match_end] != self._grid[prev_match_end]
        extra_bytes = np.where(
            (match_end < ends) & (prev_match_end < np.roll(ends, 1)),
            differs.argmax(axis=1),
            0,
        )
        extra_bytes[0] = 0
        return positions, lcp_symbols * self._width + extra_bytes


def _dense_rank(values: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each value."""
    return np.unique(values, return_inverse=True)[1]


def _find_consecutive_runs(
    group_ids: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the group id, start and stop of each run of consecutive positions within a group."""
    is_boundary = np.ones(len(group_ids) + 1, bool)
    is_boundary[1:-1] = (group_ids[1:] != group_ids[:-1]) | (
        positions[1:] != positions[:-1] + 1
    )
    return (
        group_ids[is_boundary[:-1]],
        positions[is_boundary[:-1]],
        positions[is_boundary[1:]] + 1,
    )


def _remove_byte_spans(
    length: int, content: bytes, marks: list[dict] | None
) -> tuple[bytes, list]:
    removed_spans = merged(
        (mark["start"], mark["stop"] + length - 1) for mark in marks or ()
    )
    return (
        b"".join(content[segment] for segment in complement_slices(removed_spans)),
        removed_spans,
    )
