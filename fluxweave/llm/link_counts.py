"""Compute document frequencies of linked token id pairs and use them to score each document.

A corpus has nearly as many links as bytes, so links are never exploded into rows. Each document's
distinct pairs are packed into one binary value, and tasks pre-aggregate them before the shuffle.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from fluxweave.llm.rows import PassthroughColumns, each, slice_by_bytes
from fluxweave.workspace import materialize

# A pair is packed into one integer: the A id in the high bits, the B id in this many low bits.
ID_BITS = 20

_ID_MASK = 2**ID_BITS - 1
_CHUNK_BYTES = 2_000_000
_SCORES = (
    "n_best bigint, count_sum bigint, rare array<struct<pair: bigint, repeats: bigint>>"
)


class _LinkBatch(NamedTuple):
    """Distinct ``pairs`` per document, their counts (``repeats``) and offsets (``firsts``)."""

    pairs: np.ndarray
    repeats: np.ndarray
    firsts: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-pair ``values`` by document."""
        return np.diff(np.append(0, values.cumsum())[self.firsts])


def pack_links(
    text_indices: np.ndarray,
    a_ids: np.ndarray,
    b_ids: np.ndarray,
    repeats: np.ndarray,
    n_texts: int,
) -> pa.Array:
    """Group links by ``text_indices`` and serialize them into one ``links`` value per text.

    Each value holds the integer width in bytes, followed by a compressed table of the text's sorted
    distinct pairs: the delta-encoded A id, the B id and the link count.
    """
    keys = (text_indices << ID_BITS | a_ids) << ID_BITS | b_ids
    unique_keys, counts = np.unique(keys, return_counts=True)
    repeated_indices = np.flatnonzero(repeats > 1)
    np.add.at(
        counts,
        unique_keys.searchsorted(keys[repeated_indices]),
        repeats[repeated_indices] - 1,
    )
    table = np.stack(
        [unique_keys >> ID_BITS & _ID_MASK, unique_keys & _ID_MASK, counts]
    )
    compressor = zstandard.ZstdCompressor(1)

    def encode_table(pair_table: np.ndarray) -> bytes:
        pair_table = pair_table.astype(
            np.min_scalar_type(pair_table.max(initial=0)), order="C"
        )
        pair_table[0, 1:] -= pair_table[0, :-1]
        return bytes([pair_table.itemsize]) + compressor.compress(pair_table.tobytes())

    offsets = unique_keys.searchsorted(np.arange(n_texts + 1) << 2 * ID_BITS)
    return pa.array(
        (encode_table(table[:, start:stop]) for start, stop in pairwise(offsets)),
        pa.binary(),
    )


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Aggregate the ``links`` from ``align_tokens`` into a translation table.

    Returns each linked ``a_id`` and ``b_id`` with ``n_documents``, the number of rows containing
    the pair, and ``best``, which is true if no pair with that A id has a higher count. Duplicate
    rows are counted separately.
    """
    pair = col("pair")
    return _count_pairs(aligned_df).select(
        shiftright(pair, ID_BITS).alias("a_id"),
        pair.bitwiseAND(_ID_MASK).alias("b_id"),
        "n_documents",
        "best",
    )


def score_links(
    aligned_df: DataFrame, max_broadcast_pairs: int = 2_000_000
) -> DataFrame:
    """Replace each row's ``links`` with scores based on ``count_links`` over all rows.

    ``n_best`` counts the row's links marked ``best``, including ties, and ``count_sum`` sums
    ``n_documents`` over its links. Rows with empty or null links get zeros. All columns are
    materialized, so drop or hash large ones first.

    Up to ``max_broadcast_pairs`` of the most frequent pairs are broadcast for a map-side lookup.
    The remaining pairs contain no hot keys and are joined. This split does not affect the result.
    """
    passthrough = PassthroughColumns(aligned_df, "links")
    links_df = materialize(
        passthrough.rows.withColumn("serial", monotonically_increasing_id()), "links"
    )
    counts_df = materialize(_count_pairs(links_df), "pair_counts")
    min_frequency = _find_frequency_threshold(counts_df, max_broadcast_pairs)
    is_frequent = col("n_documents") >= min_frequency
    frequent_pairs = counts_df.where(is_frequent).toArrow().sort_by("pair")
    broadcast_lookup = aligned_df.sparkSession.sparkContext.broadcast(
        [c.to_numpy() for c in frequent_pairs.columns]
    )

    @arrow_udf(_SCORES)
    def score_frequent_links_udf(links: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _score_known_links(chunk, *broadcast_lookup.value)
                for chunk in _unpack_links([links])
            ]
        )

    scored_df = links_df.withColumn("scores", score_frequent_links_udf("links")).select(
        "*", "scores.*"
    )
    scored_df = scored_df.drop("links", "scores")
    if min_frequency > 1:
        scored_df = _add_rare_link_scores(
            materialize(scored_df, "scores"), counts_df.where(~is_frequent)
        )
    return passthrough.result(scored_df, "n_best", "count_sum")


def _count_pairs(aligned_df: DataFrame) -> DataFrame:
    """Count documents per pair, returning ``pair``, ``n_documents`` and ``best``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _unpack_links(batch["links"] for batch in batches):
            yield pa.record_batch(
                pa.array(chunk.pairs).value_counts().flatten(), ["pair", "n"]
            )

    partial_counts_df = aligned_df.select("links").mapInArrow(
        count_partition, "pair bigint, n bigint"
    )
    counts_df = partial_counts_df.groupBy("pair").agg(F.sum("n").alias("n_documents"))
    counts_df = materialize(
        counts_df.withColumn("a_id", shiftright("pair", ID_BITS)), "pairs"
    )
    max_counts_df = counts_df.groupBy("a_id").agg(F.max("n_documents").alias("highest"))
    is_best = (col("n_documents") == col("highest")).alias("best")
    # Safe to broadcast: there is at most one row per vocabulary id.
    return counts_df.join(broadcast(max_counts_df), "a_id").select(
        "pair", "n_documents", is_best
    )


def _find_frequency_threshold(counts_df: DataFrame, max_pairs: int) -> int:
    """Return the smallest power-of-two frequency threshold met by at most ``max_pairs`` pairs."""
    histogram = counts_df.groupBy(length(F.bin("n_documents"))).count().collect()
    for bit_length, n_pairs in sorted(histogram, reverse=True):
        if (max_pairs := max_pairs - n_pairs) < 0:
            return 2**bit_length
    return 1


def _add_rare_link_scores(scored_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Join each row's ``rare`` links to their counts and add their contribution to its scores."""
    rare_df = scored_df.select("serial", inline("rare")).join(counts_df, "pair")
    repeats = col("repeats")
    contributions = {
        "n_best": when(col("best"), repeats),
        "count_sum": repeats * col("n_documents"),
    }
    sums = struct(
        *(
            F.sum(contribution).alias(name)
            for name, contribution in contributions.items()
        )
    )
    joined_df = scored_df.join(
        rare_df.groupBy("serial").agg(sums.alias("more")), "serial", "left"
    )
    return joined_df.withColumns(
        {name: col(name) + coalesce(f"more.{name}", lit(0)) for name in contributions}
    )


def _unpack_links(columns: Iterable[pa.Array]) -> Iterator[_LinkBatch]:
    """Deserialize ``links`` columns in chunks of bounded size."""
    decompressor = zstandard.ZstdDecompressor()

    def decode_table(packed: bytes) -> np.ndarray:
        if not packed:
            return np.zeros((3, 0), np.int64)
        pair_table = np.frombuffer(decompressor.decompress(packed[1:]), f"u{packed[0]}")
        pair_table = pair_table.reshape(3, -1).astype(np.int64)
        pair_table[0].cumsum(out=pair_table[0])
        return pair_table

    for column in (column.fill_null(b"") for column in columns):
        for chunk_slice in slice_by_bytes(column, _CHUNK_BYTES):
            tables = list(map(decode_table, each(column[chunk_slice])))
            a_ids, b_ids, repeats = np.concatenate(tables, axis=1)
            offsets = np.cumsum([0, *(table.shape[1] for table in tables)])
            yield _LinkBatch(a_ids << ID_BITS | b_ids, repeats, offsets)


def _score_known_links(
    links: _LinkBatch,
    known_pairs: np.ndarray,
    known_counts: np.ndarray,
    known_is_best: np.ndarray,
) -> pa.Array:
    """Score documents against ``known_pairs`` (ascending). Return unmatched links as ``rare``."""
    encoded = pa.array(links.pairs).dictionary_encode()
    unique_pairs = encoded.dictionary.to_numpy()
    pair_indices = encoded.indices.to_numpy()
    lookup_indices = known_pairs.searchsorted(unique_pairs)
    matched = np.flatnonzero(
        known_pairs.searchsorted(unique_pairs, "right") > lookup_indices
    )
    counts = np.zeros(len(unique_pairs), np.int64)
    is_best = np.zeros(len(unique_pairs), bool)
    counts[matched], is_best[matched] = (
        known_counts[lookup_indices[matched]],
        known_is_best[lookup_indices[matched]],
    )

    counts = counts[pair_indices]
    rare_indices = np.flatnonzero(counts == 0)
    rare_links = pa.record_batch(
        {"pair": links.pairs[rare_indices], "repeats": links.repeats[rare_indices]}
    )
    fields = {
        "n_best": links.totals(links.repeats * is_best[pair_indices]),
        "count_sum": links.totals(links.repeats * counts),
        "rare": pa.ListArray.from_arrays(
            rare_indices.searchsorted(links.firsts), rare_links.to_struct_array()
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
