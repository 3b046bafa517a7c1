"""Token alignment between a byte-level tokenizer (A) and a SentencePiece model (B).

Both encode the same bytes, and their shared token boundaries split the tokens into groups
(``shared_cuts``). Each A token is *linked* to every B token in its group. No shuffle is required.
"""

import json
from collections.abc import Iterable, Iterator
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, try_validate_utf8
from sentencepiece import SentencePieceProcessor

from fluxweave.llm import shared_cuts
from fluxweave.llm.link_counts import ID_BITS, pack_links
from fluxweave.llm.rows import PassthroughColumns, each, slice_by_total_size
from fluxweave.llm.tokens import Encoder, cache_per_worker

_ALIGNMENT_FIELDS = {
    **dict.fromkeys(("n_a", "n_b", "n_groups", "n_links"), "bigint"),
    "groups": "string",
    "links": "binary",
}

# Align texts in chunks small enough for their arrays to fit in the CPU cache.
_CHUNK_BYTES = 60_000

# Delimiter after an id in ``groups``: within a side, end of A side, end of B side, end of text.
_DELIMITERS = (",", "|", ";", "")

# A byte-level vocabulary maps these bytes to themselves and the rest, in order, to U+0100 onward.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def align_tokens(
    docs: DataFrame, byte_level_path: str, sentencepiece_path: str
) -> DataFrame:
    """Add token alignment columns for ``text``, prepending a space for A to match the one B adds.

    ``groups`` lists the token ids in order, e.g. ``a1,a2|b1;a3|b2,b3``. ``n_a``, ``n_b``,
    ``n_groups`` and ``n_links`` are counts, and ``links`` holds the linked id pairs, packed for
    ``link_counts``. Special token strings are treated as plain text.

    Text that is null, empty, invalid UTF-8 or does not round-trip exactly through both tokenizers
    gets zero counts and empty ``groups``. Long texts are not truncated. Rows are aligned
    independently, regardless of id or duplicates, and empty input produces empty output.
    """
    models = (Path(path).read_bytes() for path in (byte_level_path, sentencepiece_path))
    passthrough = PassthroughColumns(docs, "text")
    get_aligner = cache_per_worker(docs.sparkSession, TokenAligner, *models)

    @arrow_udf(
        ", ".join(
            f"{name} {data_type}" for name, data_type in _ALIGNMENT_FIELDS.items()
        )
    )
    def align_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(get_aligner().align(texts)))

    text = coalesce(try_validate_utf8(col("text").cast("string")), lit(""))
    aligned_df = passthrough.rows.withColumn(
        "alignment", align_udf(text.cast("binary"))
    )
    return passthrough.result(
        aligned_df, **{name: col("alignment")[name] for name in _ALIGNMENT_FIELDS}
    )


class _TokenBatch(NamedTuple):
    """Flattened token ``ids``, byte offsets (``edges``) and per-text token offsets (``firsts``)."""

    ids: np.ndarray
    edges: np.ndarray
    firsts: np.ndarray


class _Vocabulary:
    """Lookup table from token id to token bytes."""

    def __init__(self, token_bytes: Iterable[bytes]) -> None:
        self._spellings = pa.array(token_bytes, pa.binary())
        self._sizes = pc.binary_length(self._spellings).to_numpy()

    def __len__(self) -> int:
        return len(self._spellings)

    def spelled(self, encodings: list[np.ndarray]) -> pa.Array:
        """Decode each text's token ids to bytes."""
        token_bytes = self._spellings.take(np.concatenate(encodings))
        tokens_by_text = pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, encodings)]), token_bytes
        )
        return pc.binary_join(tokens_by_text, b"")

    def tokens(
        self, encodings: list[np.ndarray], valid_mask: list[bool]
    ) -> _TokenBatch:
        """Build a token batch in which texts excluded by ``valid_mask`` have no tokens."""
        encodings = [
            ids if is_valid else ids[:0] for ids, is_valid in zip(encodings, valid_mask)
        ]
        ids = np.concatenate(encodings, dtype=np.int64)
        text_offsets = np.cumsum([0, *map(len, encodings)])
        return _TokenBatch(ids, np.append(0, self._sizes[ids].cumsum()), text_offsets)


class TokenAligner:
    """Aligns tokens between a ``tokenizers`` definition and a serialized SentencePiece model."""

    def __init__(self, definition: bytes, model: bytes) -> None:
        config = json.loads(definition)
        config["added_tokens"] = [
            token for token in config["added_tokens"] if not token["special"]
        ]
        self._encoder = Encoder(json.dumps(config))
        self._pieces = SentencePieceProcessor(model_proto=model)
        self._a = _Vocabulary(
            _decode_byte_level_vocab(config, self._encoder.vocabulary_size)
        )
        self._b = _Vocabulary(_decode_sentencepiece_vocab(self._pieces))
        if (n_ids := max(len(self._a), len(self._b))) > 2**ID_BITS:
            raise ValueError(f"a vocabulary may have at most {2**ID_BITS} ids")
        self._marked_ids = pa.array(
            f"{token_id}{delimiter}"
            for token_id in range(n_ids)
            for delimiter in _DELIMITERS
        )

    def align(self, texts: pa.Array) -> Iterator[pa.StructArray]:
        """Yield the ``align_tokens`` fields for valid UTF-8 texts, one chunk at a time."""
        prefixed = pc.binary_replace_slice(texts, 0, 0, b" ")
        encodings = self._encoder.encode(prefixed)
        for chunk in slice_by_total_size(
            pc.binary_length(prefixed).to_numpy(), _CHUNK_BYTES
        ):
            a_ids = list(islice(encodings, chunk.stop - chunk.start))
            b_ids = [
                np.array(self._pieces.encode(text), np.int32)
                for text in each(texts[chunk])
            ]
            text_versions = map(
                each, (prefixed[chunk], self._a.spelled(a_ids), self._b.spelled(b_ids))
            )
            valid_mask = [
                b" " != original == decoded_a == decoded_b
                for original, decoded_a, decoded_b in zip(*text_versions)
            ]
            yield self._aligned(
                self._a.tokens(a_ids, valid_mask), self._b.tokens(b_ids, valid_mask)
            )

    def _aligned(self, a: _TokenBatch, b: _TokenBatch) -> pa.StructArray:
        a_bounds, b_bounds = shared_cuts.find_group_boundaries(
            a.edges, b.edges, a.firsts
        )
        group_offsets = a_bounds.searchsorted(a.firsts)
        n_groups = np.diff(group_offsets)
        link_offsets = np.append(0, (np.diff(a_bounds) * np.diff(b_bounds)).cumsum())[
            group_offsets
        ]
        group_idx, *link_arrays = shared_cuts.build_group_links(
            a.ids, b.ids, a_bounds, b_bounds
        )
        text_idx = np.arange(len(n_groups)).repeat(n_groups)[group_idx]
        fields = [
            np.diff(a.firsts),
            np.diff(b.firsts),
            n_groups,
            np.diff(link_offsets),
            self._written(a, b, a_bounds, b_bounds),
            pack_links(text_idx, *link_arrays, len(n_groups)),
        ]
        return pa.StructArray.from_arrays(fields, list(_ALIGNMENT_FIELDS))

    def _written(
        self, a: _TokenBatch, b: _TokenBatch, a_bounds: np.ndarray, b_bounds: np.ndarray
    ) -> pa.Array:
        """Serialize each text's ``groups`` as delimited token ids in group order."""
        token_ids = np.empty(len(a.ids) + len(b.ids), np.int64)
        text_offsets = a.firsts + b.firsts
        token_ids[np.arange(len(a.ids)) + b_bounds[:-1].repeat(np.diff(a_bounds))] = (
            a.ids
        )
        token_ids[np.arange(len(b.ids)) + a_bounds[1:].repeat(np.diff(b_bounds))] = (
            b.ids
        )
        delimiter_idx = np.zeros(len(token_ids), np.int8)
        delimiter_idx[a_bounds[1:] + b_bounds[:-1] - 1] = _DELIMITERS.index("|")
        delimiter_idx[a_bounds[1:] + b_bounds[1:] - 1] = _DELIMITERS.index(";")
        delimiter_idx[text_offsets[text_offsets > 0] - 1] = _DELIMITERS.index("")
        delimited_ids = self._marked_ids.take(
            token_ids * len(_DELIMITERS) + delimiter_idx
        )
        return pc.binary_join(pa.ListArray.from_arrays(text_offsets, delimited_ids), "")


def _decode_byte_level_vocab(definition: dict, vocab_size: int) -> list[bytes]:
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    byte_decoder = dict(enumerate(non_printable, start=0x100))
    token_bytes = [b""] * vocab_size
    for token, token_id in definition["model"]["vocab"].items():
        token_bytes[token_id] = token.translate(byte_decoder).encode(
            "latin-1", "replace"
        )
    for token in definition["added_tokens"]:
        token_bytes[token["id"]] = token["content"].encode()
    return token_bytes


def _decode_sentencepiece_vocab(processor: SentencePieceProcessor) -> Iterator[bytes]:
    for token_id in range(processor.vocab_size()):
        piece = processor.id_to_piece(token_id)
        if processor.is_byte(token_id):
            yield bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
        else:
            yield piece.replace("▁", " ").encode()
