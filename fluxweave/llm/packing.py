"""Pack documents into training sequences, ordered along a space-filling curve.

A document's tokens are feature-hashed into a vector, which a fixed random projection maps to a
low-dimensional point. Sorting by the points' Hilbert keys places similar documents together. The
documents are concatenated in that order and split at every multiple of the sequence length, so
only the final sequence needs padding.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    call_function,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
)

from fluxweave.llm.hilbert import hilbert_keys
from fluxweave.llm.rows import (
    DOCUMENT_KEY,
    PassthroughColumns,
    text_or_empty,
    with_document_key,
)
from fluxweave.llm.tokens import Encoder
from fluxweave.operators.ordering import number_rows, running_total
from fluxweave.workspace import materialize

_BUCKETS = 1024
_KEY_BITS = 60

# Half-width of the grid. Coordinates of a projected unit vector are standard normal.
_GRID_REACH = 4.0


def pack_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_length: int = 1024,
    separator: int = 0,
    dimensions: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each document, append the ``separator`` id, and split at sequence boundaries.

    Returns one row per piece, with its document's columns except ``text``, its token ``ids``, their
    ``length``, their ``start`` within the document's ``doc_tokens``, and its ``offset`` in sequence
    ``sequence_id``. Sequences are numbered from 0 along the curve, regardless of partitioning.

    Null text is treated as empty and yields only the separator. Document ids may be null or
    duplicated. Duplicate rows, such as those from mixing, are all packed and numbered by ``copy``
    from 1. Rows are sorted by copy number before curve key, to avoid placing a document next to
    its own duplicate in a sequence.
    """
    if sequence_length < 1 or not 1 <= dimensions <= _KEY_BITS:
        raise ValueError(
            f"sequence_length must be positive, and dimensions from 1 to {_KEY_BITS}"
        )
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    passthrough = PassthroughColumns(docs, "doc_id", "text")
    encoder = Encoder(tokenizer_json)
    if not 0 <= separator < encoder.vocabulary_size:
        raise ValueError(f"the separator {separator} is not an id of the tokenizer")
    curve = HilbertCurve(encoder.vocabulary_size, dimensions, seed)
    encoded = _encode_text(
        docs.sparkSession, tokenizer_json, encoder.dtype.type(separator), curve
    )
    tokenized = (
        with_document_key(passthrough.rows).withColumn("encoded", encoded).drop("text")
    )
    tokenized = tokenized.select(
        "*", "encoded.*", monotonically_increasing_id().alias("row")
    )
    tokenized = materialize(tokenized.drop("encoded"), "tokens")

    # Sort only the keys and counts, then join the resulting offsets back to the tokens.
    sort_keys = tokenized.select("row", *DOCUMENT_KEY, "curve_key", "doc_tokens")
    numbered = number_rows(sort_keys, DOCUMENT_KEY, ["row"], "copy")
    offsets = running_total(
        numbered, ["copy", "curve_key", *DOCUMENT_KEY], col("doc_tokens"), "end"
    )
    with_offsets = tokenized.join(
        offsets.select("row", "copy", "end").hint("merge"), "row"
    )

    doc_start = col("end") - col("doc_tokens")
    seq_length = lit(sequence_length)
    piece_tokens = _split_into_pieces(
        col("tokens"), doc_start, sequence_length, encoder.dtype
    )
    pieces = with_offsets.select("*", posexplode(piece_tokens).alias("piece", "ids"))
    sequence_id = call_function("div", doc_start, seq_length) + col("piece")
    piece_start = greatest(doc_start, sequence_id * seq_length)
    return passthrough.result(
        pieces,
        "copy",
        "curve_key",
        "doc_tokens",
        sequence_id=sequence_id,
        offset=piece_start % seq_length,
        start=piece_start - doc_start,
        length=size("ids").cast("bigint"),
        ids=col("ids"),
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, padding: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id``, with its padded ``ids`` and its pieces' ``lengths``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    ids = flatten("pieces.ids")
    padded = concat(ids, array_repeat(lit(padding), sequence_length - size(ids)))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id", padded.alias("ids"), col("pieces.length").alias("lengths")
    )


class HilbertCurve:
    """Maps documents to positions on a Hilbert curve based on their token counts."""

    def __init__(self, vocabulary_size: int, dimensions: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self._bucket = rng.integers(_BUCKETS, size=vocabulary_size, dtype=np.int16)
        projection = rng.standard_normal((dimensions, _BUCKETS))
        self._projection = projection - projection.mean(axis=1, keepdims=True)
        self._bits = min(_KEY_BITS // dimensions, 30)

    def point(self, ids: np.ndarray) -> np.ndarray:
        """Project the unit vector of square roots of a document's hashed token frequencies."""
        counts = np.bincount(self._bucket[ids], minlength=_BUCKETS)
        return self._projection @ np.sqrt(counts / len(ids))

    def keys(self, points: list[np.ndarray]) -> np.ndarray:
        """Return each point's position along the curve."""
        normalized = (np.array(points) + _GRID_REACH) / (2 * _GRID_REACH)
        return hilbert_keys(
            (normalized * 2**self._bits).clip(0, 2**self._bits - 1), self._bits
        )


def _encode_text(
    spark: SparkSession, tokenizer_json: str, separator: np.integer, curve: HilbertCurve
) -> Column:
    """Tokenize ``text`` into a struct of ``tokens`` as bytes, the token count and ``curve_key``."""
    tokenizer_bc = spark.sparkContext.broadcast({"definition": tokenizer_json})

    @arrow_udf("tokens binary, doc_tokens bigint, curve_key bigint")
    def encode(texts: pa.Array) -> pa.Array:
        # Workers keep broadcast values between tasks, so the encoder and its word cache are reused.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = Encoder(tokenizer_bc.value["definition"])
        documents = [
            np.append(ids, separator)
            for ids in tokenizer_bc.value["encoder"].encode(texts)
        ]
        fields = [
            pa.array((ids.tobytes() for ids in documents), pa.binary()),
            pa.array(map(len, documents), pa.int64()),
            curve.keys([curve.point(ids) for ids in documents]),
        ]
        return pa.StructArray.from_arrays(fields, ["tokens", "doc_tokens", "curve_key"])

    return encode(make_valid_utf8(text_or_empty()).cast("binary"))


def _split_into_pieces(
    tokens: Column, doc_start: Column, sequence_length: int, dtype: np.dtype
) -> Column:
    """Split a document's tokens at sequence boundaries, given its global offset ``doc_start``."""

    @arrow_udf("array<array<int>>")
    def split_tokens(token_bytes: pa.Array, doc_offsets: pa.Array) -> pa.Array:
        piece_starts, n_ids = [], 0
        for document, doc_offset in zip(
            documents := token_bytes.to_pylist(), doc_offsets.to_pylist()
        ):
            doc_length = len(document) // dtype.itemsize
            boundaries = np.arange(
                -(doc_offset % sequence_length), doc_length, sequence_length
            )
            piece_starts.append(n_ids + boundaries.clip(0))
            n_ids += doc_length
        ids = np.frombuffer(b"".join(documents), dtype).astype(np.int32)
        pieces = pa.ListArray.from_arrays(np.concatenate([*piece_starts, [n_ids]]), ids)
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, piece_starts)]), pieces)

    return split_tokens(tokens, doc_start)
