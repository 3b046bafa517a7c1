"""Removal of word windows that occur in an earlier document, using a count-min prefilter.

Grouping every window would shuffle several times the size of the corpus. Instead, the first pass
counts windows by anchor in a count-min sketch. Anchor and counter collisions can only inflate a
count, so the sketch never underestimates. The second pass takes only the candidate duplicates and
groups them by a 128-bit digest of their words.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, arrow_udf, col, explode, inline, struct
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from fluxweave.llm.anchors import (
    ARROW_SPANS_TYPE,
    SPANS_TYPE,
    build_anchor_table,
    validate_window,
    rebatch_by_size,
    partition_by_document_key,
    complement_slices,
    join_marks,
)
from fluxweave.llm.count_min import MAX_COUNT, CountMinSketch
from fluxweave.llm.rows import DOCUMENT_KEY, PassthroughColumns, each, concat_ranges
from fluxweave.session import default_partition_count
from fluxweave.workspace import materialize

_OCCURRENCE_SCHEMA = (
    "route bigint, doc bigint, variant bigint, later boolean, "
    "high array<bigint>, low array<bigint>, starts array<array<int>>"
)


def remove_repeated_windows(
    docs: DataFrame, window: int = 50, keys_per_block: int = 16
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Every row is returned with ``text`` (the remaining words, joined by single spaces), ``n_words``,
    ``n_removed`` and ``removed_spans`` (zero-based, half-open word ranges). Duplicates are detected
    on the input text, and repeats within a document are kept. A larger ``keys_per_block`` makes the
    sketch smaller and the second pass larger, but never changes the result.

    Null texts are treated as empty, and null ids sort last. Rows with equal ids, including
    identical rows, are not deduplicated against each other.
    """
    validate_window(window)
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    anchor_spans = build_anchor_table(
        passthrough.rows, _hash_words, window, max(1, 2 * window // 5)
    )
    anchor_spans = materialize(anchor_spans.drop("copies"), "anchors")
    sketch = CountMinSketch(anchor_spans, "anchor", keys_per_block=keys_per_block)
    candidates = sketch.with_estimate(anchor_spans).where(col("estimate") > 1)

    texts = partition_by_document_key(passthrough.rows)
    mark = struct(
        "start", "stop", "anchor", (col("estimate") == MAX_COUNT).alias("hot")
    )
    marked = join_marks(texts, candidates, mark, "inner")
    occurrences = marked.select(*DOCUMENT_KEY, "doc_id", "content", "marks").mapInArrow(
        partial(_preaggregate_occurrences, window), _OCCURRENCE_SCHEMA
    )
    annotated = join_marks(
        texts, _find_duplicate_windows(occurrences), col("start"), "left"
    )

    @arrow_udf(f"text binary, n_words bigint, n_removed bigint, spans {SPANS_TYPE}")
    def remove_windows_udf(contents: pa.Array, starts: pa.Array) -> pa.Array:
        count_fields = {"n_words": pa.int64(), "n_removed": pa.int64()}
        fields = {"text": pa.binary(), **count_fields, "spans": ARROW_SPANS_TYPE}
        return pa.array(
            map(partial(_remove_word_windows, window), each(contents), starts),
            pa.struct(fields),
        )

    return passthrough.result(
        annotated.withColumn("cut", remove_windows_udf("content", "marks")),
        text=col("cut.text").cast("string"),
        n_words=col("cut.n_words"),
        n_removed=col("cut.n_removed"),
        removed_spans=col("cut.spans"),
    )


def _find_duplicate_windows(occurrences: DataFrame) -> DataFrame:
    """Return the ``start`` of each window that also occurs in an earlier document.

    However frequent a window is, its group contains only one document per batch of the corpus.
    """
    partitioned = occurrences.repartition(
        default_partition_count(occurrences.sparkSession), "route"
    )
    exploded_windows = inline(arrays_zip("high", "low", "starts"))
    earliest = F.min("doc").over(Window.partitionBy("high", "low", "route"))
    grouped = partitioned.select(
        "route", *DOCUMENT_KEY, "later", exploded_windows
    ).withColumn("earliest", earliest)
    duplicates = grouped.where(col("later") | (col("doc") > col("earliest")))
    return duplicates.select(*DOCUMENT_KEY, explode("starts").alias("start"))


def _hash_words(content: bytes) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, content.split()), np.uint64)


def _preaggregate_occurrences(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate the marked windows in each batch before Spark groups them across batches.

    Each distinct window is emitted with its ``starts`` in the batch's earliest document containing
    it. Occurrences in later documents are known duplicates, so they are flagged ``later`` and
    emitted as one list per document. Adjacent windows with the same ``route`` share a row.
    """
    for batch in rebatch_by_size(batches):
        row_idx, start, partition_key, high, low = _hash_marked_windows(window, batch)
        docs, variants = (batch[name].to_numpy()[row_idx] for name in DOCUMENT_KEY)
        order = np.lexsort((docs, low, high))
        is_new_window = _change_mask(high[order]) | _change_mask(low[order])
        is_later = docs[order] > docs[order[is_new_window]][is_new_window.cumsum() - 1]

        earliest_idx = order[~is_later]
        later_idx = np.sort(order[is_later])
        for indices, is_group_start, later in (
            (earliest_idx, is_new_window[~is_later], False),
            (later_idx, False, True),
        ):
            offsets = np.flatnonzero(
                np.append(is_group_start | _change_mask(row_idx[indices]), True)
            )
            text_order = indices[offsets[:-1]].argsort()
            first_idx = indices[offsets[text_order]]
            starts = pa.ListArray.from_arrays(offsets, start[indices]).take(text_order)

            offsets = np.flatnonzero(
                np.append(
                    _change_mask(row_idx[first_idx])
                    | _change_mask(partition_key[first_idx]),
                    True,
                )
            )
            key_columns = [
                values[first_idx[offsets[:-1]]]
                for values in (partition_key, docs, variants)
            ]
            list_columns = [
                pa.ListArray.from_arrays(offsets, v)
                for v in (high[first_idx], low[first_idx], starts)
            ]
            names = ["route", *DOCUMENT_KEY, "later", "high", "low", "starts"]
            yield pa.record_batch(
                [*key_columns, np.full(len(offsets) - 1, later), *list_columns], names
            )


def _change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous one. The first is always true."""
    differs = np.ones(len(values), bool)
    differs[1:] = values[1:] != values[:-1]
    return differs


def _hash_marked_windows(window: int, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return the row index, start, partition key and digest halves of each window in ``marks``.

    The partition key (``route``) is normally the anchor, which colocates adjacent windows. For a
    hot anchor it is the high half of the digest, which spreads the windows across partitions.
    """
    marks = batch["marks"]
    span_start, span_stop, anchor, is_hot = (
        np.asarray(field) for field in marks.flatten().flatten()
    )
    counts = span_stop - span_start
    row_idx = np.arange(len(marks)).repeat(marks.value_lengths()).repeat(counts)
    start = concat_ranges(span_start, counts).astype(np.int32)
    digests = []
    starts_by_row = np.split(start, np.flatnonzero(_change_mask(row_idx))[1:])
    for content, row_starts in zip(each(batch["content"]), starts_by_row):
        normalized = b" ".join([b"", *content.split(), b""])
        space_offsets = np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" "))
        bounds = zip(
            space_offsets[row_starts].tolist(),
            space_offsets[row_starts + window].tolist(),
        )
        digests.append(
            b"".join(
                [xxh3_128_digest(normalized[left:right]) for left, right in bounds]
            )
        )
    high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
    return (
        row_idx,
        start,
        np.where(is_hot.repeat(counts), high, anchor.repeat(counts)),
        high,
        low,
    )


def _remove_word_windows(
    window: int, content: bytes, starts: pa.ListScalar
) -> tuple[bytes, int, int, list]:
    words, removed_spans = content.split(), []
    if starts.is_valid:
        positions = starts.values.to_numpy()
        is_boundary = np.concatenate([[True], np.diff(positions) > window, [True]])
        removed_spans = list(
            zip(
                positions[is_boundary[:-1]].tolist(),
                (positions[is_boundary[1:]] + window).tolist(),
            )
        )
    remaining_segments = [
        b" ".join(words[segment]) for segment in complement_slices(removed_spans)
    ]
    n_removed = sum(stop - start for start, stop in removed_spans)
    return (
        b" ".join(filter(None, remaining_segments)),
        len(words),
        n_removed,
        removed_spans,
    )
