"""Test removal of repeated word windows against a brute-force search."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fluxweave.llm.anchors import Winnower
from fluxweave.llm.count_min import MAX_COUNT, CountMinSketch
from fluxweave.llm.substring_dedup import remove_repeated_windows
from tests.llm.corpus import (
    assert_passes_columns_through,
    sort_rows,
    random_text,
    make_texts_df,
    split_words,
)


def brute_force_dedup(rows, window):
    def extract_windows(text):
        words = split_words(text)
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    ranked_rows = [
        (float("inf") if doc_id is None else doc_id, doc_id, text)
        for doc_id, text in rows
    ]
    min_ranks = {}
    for rank, _, text in ranked_rows:
        for key in extract_windows(text):
            min_ranks[key] = min(rank, min_ranks.get(key, rank))
    for rank, doc_id, text in ranked_rows:
        duplicate_starts = [
            i for i, key in enumerate(extract_windows(text)) if min_ranks[key] < rank
        ]
        removed_positions = {
            i for start in duplicate_starts for i in range(start, start + window)
        }
        remaining_words = [
            word
            for i, word in enumerate(split_words(text))
            if i not in removed_positions
        ]
        yield doc_id, " ".join(remaining_words), len(remaining_words) + len(
            removed_positions
        ), len(removed_positions)


def edge_case_rows():
    rng = random.Random(5)
    passage = random_text(rng, 30)
    other_text = random_text(rng, 20)
    rows = [(n, random_text(rng, rng.randint(0, 40), "a b")) for n in range(60)]
    rows += [
        (100 + n, f"{random_text(rng, n % 7)}\t{passage}\n{random_text(rng, n % 3)}")
        for n in range(200)
    ]
    rows += [(-4, None), (70, ""), (71, " \n"), (72, "x " * 70_000), (73, "x " * 9)]
    return rows + [
        (80, other_text),
        (80, other_text),
        (80, f"{other_text} y"),
        (None, other_text),
        (None, "z " * 30),
    ]


@pytest.mark.parametrize(("window", "keys_per_block"), [(5, 16), (2, 10**6)])
def test_window_dedup_matches_brute_force_regardless_of_sketch_load(
    spark, window, keys_per_block
):
    deduped_df = remove_repeated_windows(
        make_texts_df(spark, edge_case_rows()), window, keys_per_block
    )
    actual = deduped_df.select("doc_id", "text", "n_words", "n_removed").collect()
    assert sort_rows(actual) == sort_rows(brute_force_dedup(edge_case_rows(), window))


def test_default_min_duplicate_length_is_50_words(spark):
    words = random_text(random.Random(1), 60).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(["a", *words[:49]])),
        (3, " ".join(["b", *words[:50]])),
    ]
    deduped_df = remove_repeated_windows(make_texts_df(spark, rows)).orderBy("doc_id")
    assert [row.removed_spans for row in deduped_df.collect()] == [[], [], [(1, 51)]]


def test_empty_input_and_extra_columns(spark):
    assert remove_repeated_windows(make_texts_df(spark, [])).count() == 0
    docs_df = make_texts_df(spark, [(1, "a b c"), (2, "a b d")])
    assert_passes_columns_through(lambda df: remove_repeated_windows(df, 2), docs_df)


def test_count_min_sketch_never_underestimates_and_rarely_overestimates(spark):
    counts = Counter({key: 1 for key in range(5_000)} | {-1: 2, -2: 40, -3: 3_000})
    keys_df = make_texts_df(spark, [(key,) for key in counts.elements()], "key bigint")
    estimates = dict(
        CountMinSketch(keys_df, "key").with_estimate(keys_df.distinct()).collect()
    )
    assert all(estimates[key] >= min(count, MAX_COUNT) for key, count in counts.items())
    assert sum(estimates[key] > count for key, count in counts.items()) < 150


@given(st.lists(st.integers(0, 2), min_size=8, max_size=80), st.integers(1, 8))
def test_identical_windows_share_anchor_and_offset(symbols, ngram_size):
    seen = {}
    runs = Winnower(8, ngram_size).runs(np.array(symbols, np.uint8))
    assert [0, *runs.stop] == [*runs.start, len(symbols) - 7]
    for anchor, start, stop, anchor_pos in zip(*runs):
        for window_start in range(start, stop):
            anchor_key = anchor, anchor_pos - window_start
            assert (
                seen.setdefault(
                    tuple(symbols[window_start : window_start + 8]), anchor_key
                )
                == anchor_key
            )
