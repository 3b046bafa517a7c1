"""Test token store round trips, file layout and corruption handling."""

import json
import random
from hashlib import sha256
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from fluxweave.llm import queries
from fluxweave.llm.token_store import MAGIC, TokenStore, write_token_store
from fluxweave.llm.tokens import WordEndEncoder, encoder_for, resolve_tokenizer_path
from tests.llm.corpus import assert_passes_columns_through, random_text, make_texts_df

SHORT_DOCS = [(n, random_text(random.Random(n), 25)) for n in range(1_500)]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return encoder_for(tokenizer.to_str())


def write(docs_df, path, **options):
    return write_token_store(
        docs_df, str(path), resolve_tokenizer_path(queries.WORD_TOKENIZER), 1, **options
    )


def reference_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


# Includes combining marks and a letter that Unicode normalization decomposes into a letter and a mark.
FRAGMENTS = [*"aJIΣ1.,'!<| \n\t\x0b\x1c\0\x85\xa0̌̇ क़é語😀"]
FRAGMENTS += ["'s", " Word", "<|endoftext|>", "<|Endoftext|>"]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_per_word_encoding_matches_full_text_tokenization(tokenizer, encoder, texts):
    assert isinstance(encoder, WordEndEncoder)
    actual = encoder.encode(pa.array([text.encode() for text in texts], pa.binary()))
    assert [[*ids, 1] for ids in actual] == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_store_token_ids_query_matches_tokenizer_output(spark, small_folder, tokenizer):
    expected, start = [], 0
    for row in (
        pq.read_table(f"{small_folder}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array(reference_token_ids(tokenizer, row["text"]), "<u4")
        expected.append((row["doc_id"], start, len(ids), crc32(ids)))
        start += len(ids)
    assert sorted(queries.store_token_ids(spark, small_folder).collect()) == expected


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tokenizer, tmp_path):
    long_text = random_text(random.Random(0), 60_000)
    docs = [
        (5, "b"),
        (5, "a"),
        (5, "a"),
        (None, "z"),
        (-3, None),
        (0, ""),
        (9, long_text),
        (7, " \n"),
    ]
    docs_df = make_texts_df(spark, docs).withColumn("original", col("text"))
    rows = write(docs_df, tmp_path / "a store").read().orderBy("start").collect()
    assert [row.doc_id for row in rows] == [-3, 0, 5, 5, 5, 7, 9, None]
    assert [row.ids for row in rows] == [
        reference_token_ids(tokenizer, row.original) for row in rows
    ]
    assert [row.start for row in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[
        :-1
    ].tolist()
    with pytest.raises(FileExistsError):
        write(docs_df, tmp_path / "a store")


def test_empty_input_creates_empty_store(spark, tmp_path):
    assert write(make_texts_df(spark, []), tmp_path).read().collect() == []


def test_extra_columns_pass_through(spark, tmp_path_factory):
    def round_trip(docs_df):
        return (
            write(docs_df, tmp_path_factory.mktemp("store"))
            .read()
            .drop("file", "shard", "offset")
        )

    assert_passes_columns_through(round_trip, make_texts_df(spark, SHORT_DOCS[:5]))


def test_dictionary_improves_compression_and_frames_decompress_independently(
    spark, tokenizer, tmp_path
):
    docs_df = make_texts_df(spark, SHORT_DOCS)
    entries = (
        write(docs_df, tmp_path / "with", dictionary_bytes=2**13).index().collect()
    )
    baseline_entries = (
        write(docs_df, tmp_path / "without", sample_rows=0).index().collect()
    )
    assert sum(row.n_bytes for row in entries) < 0.8 * sum(
        row.n_bytes for row in baseline_entries
    )

    manifest = json.loads((tmp_path / "with" / "manifest.json").read_text())
    data_dir = tmp_path / "with" / manifest["folder"]
    dictionary = (data_dir / "dictionary").read_bytes()
    assert sha256(dictionary).hexdigest() == manifest["dictionary_sha256"]
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    entries.sort(key=lambda row: (row.file, row.offset))
    for row, (doc_id, text) in zip(entries, SHORT_DOCS, strict=True):
        content = (data_dir / row.file).read_bytes()
        assert content.startswith(MAGIC + sha256(dictionary).digest())
        token_bytes = decompressor.decompress(content[row.offset :][: row.n_bytes])
        assert row.doc_id == doc_id
        assert np.frombuffer(
            token_bytes, manifest["id_type"]
        ).tolist() == reference_token_ids(tokenizer, text)


def test_corruption_is_detected_and_does_not_affect_other_documents(
    spark, tokenizer, tmp_path
):
    store = write(make_texts_df(spark, SHORT_DOCS), tmp_path, dictionary_bytes=2**13)
    data_dir = Path(tmp_path, store.manifest["folder"])
    corrupt_entry_df = store.index().where("doc_id = 7")
    entry = corrupt_entry_df.first()
    # Deliberately corrupt one frame, then the file header, then the dictionary.
    content = bytearray((data_dir / entry.file).read_bytes())
    content[entry.offset + entry.n_bytes // 2] ^= 0x55
    (data_dir / entry.file).write_bytes(content)
    intact_df = store.read(store.index().where("doc_id IN (5, 6, 8, 1400)")).select(
        "doc_id", "ids"
    )
    assert dict(intact_df.collect()) == {
        n: reference_token_ids(tokenizer, SHORT_DOCS[n][1]) for n in (5, 6, 8, 1400)
    }
    with pytest.raises(PythonException, match="ZstdError"):
        store.read(corrupt_entry_df).collect()

    (data_dir / entry.file).write_bytes(MAGIC + bytes(32) + content[len(MAGIC) + 32 :])
    with pytest.raises(PythonException, match="this store's dictionary"):
        intact_df.collect()
    (data_dir / "dictionary").write_bytes(b"another")
    with pytest.raises(ValueError, match="dictionary"):
        TokenStore(spark, str(tmp_path))
