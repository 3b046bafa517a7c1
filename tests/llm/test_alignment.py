"""Tests for tokenizer alignment against a sequential reference implementation."""

import random
import re
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from fluxweave.llm import queries, shared_cuts
from fluxweave.llm.alignment import align_tokens
from fluxweave.llm.link_counts import count_links, score_links
from fluxweave.llm.tokens import resolve_tokenizer_path
from fluxweave.workspace import materialize
from tests.llm.corpus import (
    assert_passes_columns_through,
    sort_rows,
    random_text,
    make_texts_df,
)


def paths():
    return resolve_tokenizer_path(queries.TOKENIZER), resolve_tokenizer_path(
        queries.PIECE_TOKENIZER
    )


@cache
def tokenizers():
    a_tokenizer = Tokenizer.from_file(paths()[0])
    a_tokenizer.encode_special_tokens = True
    code_points = sorted(map(ord, pre_tokenizers.ByteLevel.alphabet()))
    remapped_bytes = iter(sorted(set(range(256)) - set(code_points)))
    char_to_byte = {
        chr(code): code if code < 256 else next(remapped_bytes) for code in code_points
    }
    return a_tokenizer, SentencePieceProcessor(model_file=paths()[1]), char_to_byte


def reference_groups(text):
    a_tokenizer, b_tokenizer, char_to_byte = tokenizers()
    if not text:
        return []
    a_encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text)
    a_bytes = [bytes(map(char_to_byte.get, token)) for token in a_encoding.tokens]
    b_bytes = [
        bytes.fromhex(piece[3:5]) if re.fullmatch("<0x..>", piece) else piece.encode()
        for piece in (
            b_tokenizer.id_to_piece(token_id).replace("▁", " ") for token_id in b_ids
        )
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return []
    end_offsets = [list(accumulate(map(len, side))) for side in (a_bytes, b_bytes)]
    shared_offsets = set(end_offsets[0]) & set(end_offsets[1])
    groups = [([], []) for _ in shared_offsets]
    for side, ids in enumerate((a_encoding.ids, b_ids)):
        group_idx = 0
        for token_id, end in zip(ids, end_offsets[side]):
            groups[group_idx][side].append(token_id)
            group_idx += end in shared_offsets
    return groups


def brute_force_alignment(docs):
    """Return the expected scored rows, including ``groups``, and the token translation table."""
    aligned = []
    doc_counts = Counter()
    max_counts = defaultdict(int)
    for doc_id, text in docs:
        groups, links = reference_groups(text), Counter()
        for a, b in (map(Counter, group) for group in groups):
            links.update({(x, y): a[x] * b[y] for x in a for y in b})
        aligned.append((doc_id, groups, links))
        doc_counts.update(links.keys())
    for (a, _), count in doc_counts.items():
        max_counts[a] = max(max_counts[a], count)
    rows = [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            links.total(),
            sum(
                n
                for pair, n in links.items()
                if doc_counts[pair] == max_counts[pair[0]]
            ),
            sum(n * doc_counts[pair] for pair, n in links.items()),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        )
        for doc_id, groups, links in aligned
    ]
    return rows, sorted(
        (a, b, n, n == max_counts[a]) for (a, b), n in doc_counts.items()
    )


@settings(deadline=None, database=None)
@given(st.sets(st.integers(1, 99)), st.sets(st.integers(1, 99)))
def test_group_boundaries_equal_shared_token_offsets(a, b):
    a_offsets, b_offsets = (np.array([0, *sorted(side), 100]) for side in (a, b))
    a_bounds, b_bounds = shared_cuts.find_group_boundaries(
        a_offsets, b_offsets, np.array([0, len(a) + 1])
    )
    assert (
        a_offsets[a_bounds].tolist()
        == b_offsets[b_bounds].tolist()
        == [0, *sorted(a & b), 100]
    )


def test_counts_links_in_large_group_without_enumerating_them():
    n = 300_000
    a_offsets = np.arange(n + 1) * 2
    b_offsets = np.array([0, *range(1, 2 * n, 2), 2 * n])
    boundaries = shared_cuts.find_group_boundaries(
        a_offsets, b_offsets, np.array([0, n])
    )
    assert [side.tolist() for side in boundaries] == [[0, n], [0, n + 1]]
    *_, link_counts = shared_cuts.build_group_links(
        np.arange(n) % 2, np.arange(n + 1) % 3, *boundaries
    )
    assert (len(link_counts), link_counts.sum()) == (6, n * (n + 1))


def test_query_matches_brute_force(spark, small_folder):
    docs = pq.read_table(f"{small_folder}/documents.parquet").to_pydict()
    rows, _ = brute_force_alignment(zip(docs["doc_id"], docs["text"]))
    expected = [
        (*row, groups and sha256(groups.encode()).hexdigest()) for *row, groups in rows
    ]
    assert sorted(queries.align_tokenizers(spark, small_folder).collect()) == sorted(
        expected
    )


@pytest.fixture(scope="module")
def odd(spark):
    rng = random.Random(3)
    docs = [(n, random_text(rng, 40)) for n in range(20)]
    docs += [
        docs[0],
        (None, "no id"),
        (3, "again"),
        (30, None),
        (31, ""),
        (32, " "),
        (33, "a▁b"),
    ]
    docs += [
        (34, "<s> <|endoftext|></s><0x41> <unk>"),
        (35, "  two  \t\r\n\n\0 ﬁ 語😀\xa0 "),
    ]
    docs += [
        (36, random_text(rng, 30_000)),
        *((40 + n, c * 30_001) for n, c in enumerate("al!(=")),
    ]
    return materialize(
        align_tokens(make_texts_df(spark, docs), *paths()), "aligned"
    ), brute_force_alignment(docs)


@pytest.mark.parametrize("broadcast_pairs", [0, 60, 1_000_000])
def test_edge_case_scores_are_independent_of_broadcast_limit(odd, broadcast_pairs):
    aligned_df, (expected, _) = odd
    assert max(n_links for _, _, _, _, n_links, *_ in expected) > 10_000_000
    scored_df = score_links(aligned_df.drop("text"), broadcast_pairs)
    actual = scored_df.select(*scored_df.drop("groups").columns, "groups").collect()
    assert sort_rows(actual) == sort_rows(expected)


def test_translation_table_matches_brute_force(odd):
    aligned_df, (_, expected) = odd
    assert sorted(count_links(aligned_df).collect()) == expected


def test_invalid_utf8_and_empty_input_produce_no_tokens(spark):
    # Synthetic bytes that are not valid UTF-8.
    invalid_df = spark.range(1).select(
        unhex(lit("61ff62")).cast("string").alias("text")
    )
    scored_df = score_links(align_tokens(invalid_df, *paths()).drop("text"))
    assert scored_df.collect() == [(0, 0, 0, 0, "", 0, 0)]
    assert score_links(align_tokens(make_texts_df(spark, []), *paths())).collect() == []


def test_extra_columns_pass_through(spark):
    docs_df = make_texts_df(spark, [(1, "some words"), (2, "some others")]).coalesce(1)
    assert_passes_columns_through(
        lambda df: score_links(align_tokens(df, *paths())), docs_df
    )
