"""Test sequence packing round trips, Hilbert curve ordering and token encoding."""

import random
from collections import defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fluxweave.llm.hilbert import hilbert_keys
from fluxweave.llm.packing import pack_into_pieces, assemble_sequences
from fluxweave.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.corpus import (
    assert_passes_columns_through,
    sort_rows,
    random_text,
    make_texts_df,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\xa0\u2003\x85\0aZ7.é漢😀<",
    "  ",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder_and_tokenizer(request):
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def edge_case_rows():
    rng = random.Random(7)
    rows = [(n, random_text(rng, rng.randint(1, 60))) for n in range(80)] + [
        (90, random_text(rng, 20_000))
    ]
    return rows + [
        (91, None),
        (92, ""),
        (None, "a"),
        (93, "b c"),
        (93, "b c"),
        (94, " <|endoftext|>"),
    ]


def test_packing_fills_sequences_and_round_trips_documents(spark, path):
    pieces_df = pack_into_pieces(
        make_texts_df(spark, edge_case_rows()), path, sequence_length=64
    )
    documents, token_stream = defaultdict(list), []
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        assert (piece.sequence_id, piece.offset) == divmod(len(token_stream), 64)
        assert 0 < piece.length == len(piece.ids) <= 64 - piece.offset
        doc_token_ids = documents[piece.doc_id, piece["copy"], piece.doc_tokens]
        assert piece.start == len(doc_token_ids)
        doc_token_ids += piece.ids
        token_stream += piece.ids

    tokenizer = Tokenizer.from_file(path)
    expected = [
        (n, [*tokenizer.encode(text or "").ids, 0]) for n, text in edge_case_rows()
    ]
    assert all(n_tokens == len(ids) for (_, _, n_tokens), ids in documents.items())
    assert sort_rows((key[0], ids) for key, ids in documents.items()) == sort_rows(
        expected
    )
    padded_ids = [
        n
        for row in assemble_sequences(pieces_df, 64).orderBy("sequence_id").collect()
        for n in row.ids
    ]
    assert padded_ids == token_stream + [0] * (-len(token_stream) % 64)

    repacked_df = pack_into_pieces(
        make_texts_df(spark, reversed(edge_case_rows())).repartition(5),
        path,
        sequence_length=64,
    )
    assert sort_rows(repacked_df.collect()) == sort_rows(pieces_df.collect())


def test_packing_groups_similar_documents_and_separates_duplicates(spark, path):
    rng = random.Random(1)
    topics = ["ka lo mi", "ru sa ve", "the and of", "ex ip ud"]
    rows = [(n, random_text(rng, 300, topics[n % 4])) for n in range(200)]
    first_pieces_df = pack_into_pieces(make_texts_df(spark, rows + rows), path).where(
        "start = 0"
    )
    doc_ids = [
        row.doc_id for row in first_pieces_df.orderBy("sequence_id", "offset").collect()
    ]
    assert sum(a % 4 == b % 4 for a, b in zip(doc_ids, doc_ids[1:])) > 360
    assert doc_ids[:200] == doc_ids[200:]


def test_large_document_is_not_copied_per_piece(spark, path):
    pieces_df = pack_into_pieces(
        make_texts_df(spark, [(1, " a" * 4_000_000)]), path, sequence_length=256
    )
    assert tuple(pieces_df.selectExpr("count(*)", "sum(size(ids))").first()) == (
        15_626,
        4_000_001,
    )


def test_empty_input_and_extra_columns(spark, path):
    assert pack_into_pieces(make_texts_df(spark, []), path).count() == 0
    assert_passes_columns_through(
        lambda df: pack_into_pieces(df, path), make_texts_df(spark, [(1, "a b")])
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 5), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_tokenization(encoder_and_tokenizer, texts):
    encoder, tokenizer = encoder_and_tokenizer
    actual = [ids.tolist() for ids in encoder.encode(pa.array(texts, pa.binary()))]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
