"""Batch tokenization from a ``tokenizers`` file, caching the token IDs of distinct words."""

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import batched, chain
from operator import sub
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fluxweave.llm.rows import WHITE_SPACE, each, slice_by_bytes

_CHUNK_BYTES = 8_000_000
_WORDS_PER_CALL = 32

# Tokenizer steps that process each whitespace-delimited word independently: the normalizers, and
# a pre-tokenizer that keeps contractions, letters, digits and runs of other symbols.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

_WHITESPACE_TO_SPACE = bytes.maketrans(WHITE_SPACE.encode(), b" " * len(WHITE_SPACE))
_CHAR_CLASS_TABLE = bytes.maketrans(
    f"{ascii_letters},".encode(), b"a" * 26 + b"A" * 26 + b"."
)


def resolve_tokenizer_path(file_name: str) -> str:
    """Resolve a file name against the directory in the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter that lazily builds ``factory(*args)``, such as an encoder, once per worker.

    Workers retain broadcast values between tasks, so an encoder's word cache is reused as well.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        if "made" not in broadcast_state.value:
            broadcast_state.value["made"] = factory(*broadcast_state.value["arguments"])
        return broadcast_state.value["made"]

    return get_or_create


class Encoder:
    """Encodes texts using a JSON tokenizer definition, without adding special tokens.

    A byte-level tokenizer always starts a new token at a word's leading space. Texts are split at
    those spaces and only uncached words are tokenized, which is several times faster. Other
    tokenizer types fall back to encoding whole texts.
    """

    _remembered_words = 600_000

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._opens_word = _word_start_mask(json.loads(definition))
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype("<u2" if self.vocabulary_size <= 2**16 else "<u4")
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.list_(pa.from_numpy_dtype(self.dtype)))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token IDs of each text. Texts must be valid UTF-8."""
        if self._opens_word is None:
            return (np.array(self._ids(text), self.dtype) for text in each(texts))
        return self._in_chunks(texts)

    def _in_chunks(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for chunk in slice_by_bytes(texts, _CHUNK_BYTES):
            yield from self._by_word(texts[chunk])

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by ID. Byte-level tokens use one character per byte."""
        byte_lengths = np.zeros(self.vocabulary_size, np.int32)
        for token, token_id in self._tokenizer.get_vocab().items():
            byte_lengths[token_id] = len(token)
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            byte_lengths[token_id] = len(token.content.encode())
        return byte_lengths

    def _ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )[0].ids

    def _by_word(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words, word_offsets = self._split(texts)
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary

        # Build the hash table from this chunk's words only, and probe it with the cached words.
        match_indices = pc.index_in(self._words, value_set=distinct_words)
        cache_indices = np.full(len(distinct_words), -1, np.int32)
        cache_indices[match_indices.drop_null()] = np.flatnonzero(
            match_indices.is_valid()
        )
        uncached_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        pa.default_memory_pool().release_unused()

        word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(uncached_words)]
        )
        if len(self._words) < self._remembered_words:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, uncached_words]),
                word_ids,
            )
        word_indices = pa.array(cache_indices[dict_encoded.indices])
        for start, end in zip(word_offsets, word_offsets[1:]):
            yield word_ids.take(word_indices[start:end]).values.to_numpy()

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all words, including their leading spaces, and each text's word offset."""
        data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
        text_offsets = np.append(0, pc.binary_length(texts).to_numpy().cumsum())
        split_mask = np.zeros(len(data) + 1, bool)
        split_mask[: max(0, len(data) - 1)] = (
            data[:-1] == ord(" ")
        ) & self._opens_word[data[1:]]
        split_mask[text_offsets] = True
        return _split_words(data, split_mask, text_offsets)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token IDs, batching space-prefixed words into one tokenizer call."""

        def iter_tokenizer_inputs() -> Iterator[bytes]:
            for start in range(0, len(words), 2**14):
                for batch in batched(
                    words[start : start + 2**14].to_pylist(), _WORDS_PER_CALL
                ):
                    can_concat = all(
                        len(w) > 1 and w[0] == 32 and is_word_start[w[1]] for w in batch
                    )
                    yield from [b"".join(batch)] if can_concat else batch

        is_word_start = self._opens_word.tolist()
        ids = np.fromiter(
            chain.from_iterable(map(self._ids, iter_tokenizer_inputs())), self.dtype
        )
        word_ends = pc.binary_length(words).to_numpy().cumsum()
        offsets = np.append(
            0, self._token_bytes[ids].cumsum().searchsorted(word_ends) + 1
        )
        return pa.ListArray.from_arrays(offsets, ids)


class WordEndEncoder(Encoder):
    """``Encoder`` for tokenizers that drop whitespace and use an end-of-word suffix."""

    _remembered_words = 1_500_000

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        suffix = self._tokenizer.model.end_of_word_suffix
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(self.vocabulary_size, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token IDs of each text. Texts must be valid UTF-8."""
        return self._in_chunks(texts)

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all words, each with one leading space, and each text's word offset.

        To reduce the number of distinct words, this applies two steps that the tokenizer would
        apply anyway: splitting a comma or period from the preceding letter, and lowercasing a
        word's initial capital unless a combining mark could follow.
        """
        joined = b" " + b" ".join(texts.to_pylist()).translate(_WHITESPACE_TO_SPACE)
        char_classes = np.frombuffer(joined.translate(_CHAR_CLASS_TABLE), np.uint8)
        is_space, is_upper, is_lower, is_punct = (
            char_classes == ord(char_class) for char_class in " Aa."
        )
        data = np.frombuffer(bytearray(joined), np.uint8)
        data[np.flatnonzero(is_space[:-2] & is_upper[1:-1] & is_lower[2:]) + 1] += ord(
            "a"
        ) - ord("A")
        split_mask = np.append(is_space, True)
        split_mask[1:-1] |= is_lower[:-1] & is_punct[1:]
        text_offsets = np.append(0, (pc.binary_length(texts).to_numpy() + 1).cumsum())
        return _split_words(data, split_mask, text_offsets)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token IDs. Alphabetic words are batched, then split by end suffix."""
        is_alpha = np.asarray(
            pc.utf8_is_alpha(pc.ascii_ltrim(words.cast(pa.string()), " "))
        )
        ids, token_counts = [], []
        for batch in batched(words.filter(is_alpha).to_pylist(), _WORDS_PER_CALL):
            batch_ids = self._ids(b"".join(batch))
            word_ends = np.flatnonzero(self._ends_word[batch_ids]).tolist()
            ids += batch_ids
            if len(word_ends) == len(batch):
                token_counts += map(sub, word_ends, [-1, *word_ends])
            else:
                token_counts += (len(self._ids(word)) for word in batch)
        for word_ids in map(self._ids, words.filter(~is_alpha).to_pylist()):
            ids += word_ids
            token_counts.append(len(word_ids))
        encoded = pa.ListArray.from_arrays(
            np.cumsum([0, *token_counts]), np.array(ids, self.dtype)
        )
        reorder_indices = (
            np.where(is_alpha, is_alpha.cumsum(), is_alpha.sum() + (~is_alpha).cumsum())
            - 1
        )
        return encoded.take(reorder_indices)


def encoder_for(definition: str) -> Encoder:
    """Return the fastest ``Encoder`` compatible with the tokenizer definition."""
    config = json.loads(definition)
    normalizer = config["normalizer"] or {}
    pre_tokenizer = config["pre_tokenizer"] or {}
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [None]
    is_wordwise = (
        config["model"].get("end_of_word_suffix")
        and not config["model"].get("dropout")
        and normalizer.get("normalizers") == _WORDWISE_NORMALIZERS
        and first_step == _WORDWISE_PRE_TOKENIZER
        and all(
            step["type"] == "ByteLevel" and not step["use_regex"]
            for step in remaining_steps
        )
        and all(
            re.fullmatch(r"<[^\s.,]+>", token["content"])
            for token in config["added_tokens"]
        )
    )
    return WordEndEncoder(definition) if is_wordwise else Encoder(definition)


def _split_words(
    data: np.ndarray, split_mask: np.ndarray, text_offsets: np.ndarray
) -> tuple:
    """Split ``data`` at ``split_mask`` and return the words and each text's word offset."""
    offsets = np.flatnonzero(split_mask).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return words, offsets.searchsorted(text_offsets)


def _word_start_mask(definition: dict) -> np.ndarray | None:
    """Return a mask of the byte values for which a preceding space always starts a token.

    Returns ``None`` if the tokenizer offers no such guarantee.
    """
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or definition["normalizer"])
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            token["rstrip"] or " " in token["content"] for token in added_tokens
        )
    )
    if not is_plain_byte_level:
        return None
    # Printable ASCII, plus the UTF-8 lead bytes that never start a whitespace character.
    mask = np.zeros(256, bool)
    mask[0x21:0x7F] = mask[0xC3:0xE1] = mask[0xE4:] = True
    mask[[token["content"].encode()[0] for token in added_tokens]] = False
    return mask
