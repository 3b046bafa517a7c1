"""Test byte-level deduplication and the Burrows-Wheeler transform (BWT) against brute force."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fluxweave.llm import suffix_dedup
from fluxweave.llm.collection_bwt import NO_SYMBOL, build_bwt, sequential_file
from fluxweave.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    assert_passes_columns_through,
    sort_rows,
    random_text,
    make_texts_df,
)


def brute_force(rows, length):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[i : i + length]
        for _, data in encoded_docs
        for i in range(len(data) - length + 1)
    )
    for doc_id, data in encoded_docs:
        is_removed = np.zeros(len(data) + 1, bool)
        for i in range(len(data) - length + 1):
            is_removed[i : i + length] |= counts[data[i : i + length]] > 1
        remaining_bytes = np.frombuffer(data, np.uint8)[~is_removed[:-1]].tobytes()
        yield doc_id, remaining_bytes, len(data), int(is_removed.sum()), int(
            (is_removed[:-1] & ~is_removed[1:]).sum()
        )


def edge_case_rows():
    rng = random.Random(3)
    passage = random_text(rng, 12)
    other_text = random_text(rng, 9)
    rows = [(n, "".join(rng.choices("ab\0", k=rng.randint(0, 60)))) for n in range(50)]
    rows += [
        (100 + n, f"{random_text(rng, n % 5)}{passage}{random_text(rng, n % 4)}")
        for n in range(90)
    ]
    rows += [(60, None), (61, ""), (62, "é" * 20_000), (63, random_text(rng, 8) * 2)]
    rows += [(64, random_text(rng, 7_000)), (65, passage[:20]), (66, passage[20:])]
    return rows + [
        (70, other_text),
        (70, other_text),
        (70, random_text(rng, 9)),
        (None, passage),
        (None, "ab"),
    ]


@pytest.mark.parametrize(
    ("length", "symbol_bytes", "collection_rows"),
    [(7, 1, 10_000), (30, 16, 10_000), (12, 5, 20)],
)
def test_byte_dedup_matches_brute_force(spark, length, symbol_bytes, collection_rows):
    deduped_df = remove_repeated_bytes(
        make_texts_df(spark, edge_case_rows()), length, symbol_bytes, collection_rows
    )
    actual_df = deduped_df.selectExpr(
        "doc_id", "kept", "n_bytes", "n_removed", "size(removed_spans)"
    )
    assert sort_rows(actual_df.collect()) == sort_rows(
        brute_force(edge_case_rows(), length)
    )


def test_frequent_passage_does_not_skew_collection_sizes(spark, monkeypatch):
    rng = random.Random(4)
    original_thinned = suffix_dedup._thinned
    captured_dfs = []
    passage = random_text(rng, 30)
    rows = [
        (n, f"{rng.randbytes(30).hex()}{passage}{rng.randbytes(30).hex()}")
        for n in range(600)
    ]

    def spy_thinned(*args):
        captured_dfs.append(original_thinned(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(suffix_dedup, "_thinned", spy_thinned)
    deduped_df = remove_repeated_bytes(
        make_texts_df(spark, rows), length=60, collection_rows=100
    )
    actual_df = deduped_df.selectExpr(
        "doc_id", "kept", "n_bytes", "n_removed", "size(removed_spans)"
    )
    assert sort_rows(actual_df.collect()) == sort_rows(brute_force(rows, 60))
    fragments = [row for row in captured_dfs[0].collect() if row.fragment]
    assert max(Counter(row.anchor for row in fragments).values()) <= 10
    assert min(len(row.fragment) for row in fragments) == 60


def test_default_min_duplicate_length_is_400_bytes(spark):
    rng = random.Random(2)
    short_text, long_text = (
        random_text(rng, 99, "ka lo mi ru sa")[:size] for size in (399, 400)
    )
    rows = [
        (1, f"1{short_text}2"),
        (2, f"3{short_text}4"),
        (3, f"5{long_text}6"),
        (4, f"78{long_text}9"),
    ]
    deduped_rows = (
        remove_repeated_bytes(make_texts_df(spark, rows)).orderBy("doc_id").collect()
    )
    assert [row.removed_spans for row in deduped_rows] == [
        [],
        [],
        [(1, 401)],
        [(2, 402)],
    ]
    assert [row.text for row in deduped_rows[2:]] == ["56", "789"]


def test_empty_input_and_extra_columns(spark):
    assert remove_repeated_bytes(make_texts_df(spark, [])).count() == 0
    docs_df = make_texts_df(spark, [(1, "abcé"), (2, "abcè")])
    assert_passes_columns_through(lambda df: remove_repeated_bytes(df, 3), docs_df)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(1, 3), min_size=1, max_size=9), min_size=1, max_size=7
    )
)
def test_bwt_matches_sorted_suffixes_and_cleans_up_temp_files(
    tmp_path_factory, strings
):
    temp_dir = tmp_path_factory.mktemp("transform")
    expected = []
    prev_suffix = []
    lengths = np.array([len(string) for string in strings])
    suffixes = [
        (s[offset:], n, offset)
        for n, s in enumerate(strings)
        for offset in range(len(s) + 1)
    ]
    for suffix, n, offset in sorted(suffixes):
        bwt_symbol = strings[n][offset - 1] if offset else NO_SYMBOL
        position = lengths[:n].sum() + offset
        lcp_length = len(os.path.commonprefix([prev_suffix, suffix]))
        expected.append((bwt_symbol, lcp_length, position if suffix else -1))
        prev_suffix = suffix

    with sequential_file(temp_dir.as_uri(), block_entries=4) as index:
        build_bwt(np.concatenate(strings).astype(np.int32), lengths, index)
        assert [
            entry for _, block in index.blocks() for entry in block.tolist()
        ] == expected
    assert not list(temp_dir.iterdir())
