"""Tests for importance resampling against a pure-Python reference implementation."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fluxweave.llm import queries
from fluxweave.llm.importance import HashedNgrams, rank_by_importance, resample
from tests.llm.corpus import (
    assert_passes_columns_through,
    sort_rows,
    random_text,
    make_texts_df,
)


def reference_features(text, features):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    return len(words), [
        crc32(" ".join(words[start : start + n]).encode()) % features.buckets
        for n in range(features.shortest, features.longest + 1)
        for start in range(len(words) - n + 1)
    ]


def brute_force_ranking(docs, targets, features, percent=10, min_words=20):
    doc_features = [reference_features(text, features) for _, text in docs]
    source_counts = Counter(bucket for _, buckets in doc_features for bucket in buckets)
    target_counts = Counter(
        bucket for text in targets for bucket in reference_features(text, features)[1]
    )
    source_total = source_counts.total() + features.buckets
    target_total = target_counts.total() + features.buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    rows = []
    for (doc_id, _), (_, buckets) in zip(docs, doc_features):
        id_hash = int(
            sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8],
            16,
        )
        weight = sum(map(log_ratios.get, buckets))
        gumbel_noise = math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))
        rows.append([doc_id, len(buckets), weight, weight + gumbel_noise, None])
    eligible = [
        row for row, (n_words, _) in zip(rows, doc_features) if n_words >= min_words
    ]
    eligible.sort(key=lambda row: (-row[3], math.inf if row[0] is None else row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], start=1):
        row[4] = rank
    return sort_rows(rows)


def collect_ranking(spark, docs, targets, *args):
    target_df = make_texts_df(spark, [(text,) for text in targets], "text string")
    ranked_df = rank_by_importance(make_texts_df(spark, docs), target_df, *args)
    return sort_rows(ranked_df.drop("n_words").collect())


@settings(deadline=None, database=None)
@given(st.text("aZ09 \n\0_-@[`{\x7féÉ\xa0語😀"), st.integers(1, 3), st.integers(0, 2))
def test_scan_extracts_all_ngrams(text, min_n, extra_n):
    features = HashedNgrams(min_n, min_n + extra_n, 70_000)
    n_words, buckets = features.scan(text.encode())
    assert (n_words, buckets.tolist()) == reference_features(text, features)


def test_query_matches_brute_force(spark, medium_folder):
    docs, benchmark = (
        pq.read_table(f"{medium_folder}/{name}.parquet").to_pydict()
        for name in ("documents", "benchmark")
    )
    rows = list(zip(docs["doc_id"], docs["text"]))
    expected = brute_force_ranking(rows, benchmark["text"], HashedNgrams(1, 1, 10_000))
    assert (
        sort_rows(queries.resample_for_benchmark(spark, medium_folder).collect())
        == expected
    )


@pytest.mark.parametrize("targets", [[], [None, "", "kalo, Mika kalo"]])
def test_edge_cases_match_brute_force(spark, targets):
    rng = random.Random(1)
    docs = [(n, random_text(rng, 30)) for n in range(12)]
    docs += [
        docs[0],
        docs[0],
        (None, random_text(rng, 25)),
        (3, random_text(rng, 19)),
        (20, None),
        (21, ""),
    ]
    docs += [(22, "?! -"), (23, random_text(rng, 100_000)), (24, "x" * 200_000)]
    args = HashedNgrams(1, 3, 97), 90
    assert collect_ranking(spark, docs, targets, *args) == brute_force_ranking(
        docs, targets, *args
    )


def test_breaks_score_ties_by_lowest_doc_id(spark):
    docs = [(n, "same words") for n in range(600)]
    args = (HashedNgrams(), 50, 2)
    expected = brute_force_ranking(docs, ["words"], *args)
    assert len({score for *_, score, rank in expected if rank}) < 300
    assert collect_ranking(spark, docs, ["words"], *args) == expected


def test_empty_input_returns_no_rows(spark):
    assert collect_ranking(spark, [], ["some words"]) == []


def test_resample_selects_documents_similar_to_target(spark):
    rng = random.Random(2)
    target_syllables = "pa pe pi po"
    docs = [
        (
            n,
            (
                random_text(rng, 40, target_syllables)
                if n % 4 == 0
                else random_text(rng, 40)
            ),
        )
        for n in range(79)
    ]
    target_df = make_texts_df(spark, [(0, random_text(rng, 2_000, target_syllables))])
    sampled = resample(
        make_texts_df(spark, [*docs, docs[0]]), target_df, percent=26.25
    ).collect()
    assert sorted(row.rank for row in sampled) == list(range(1, 22))
    assert sorted((row.doc_id, row.text) for row in sampled) == [docs[0], *docs[::4]]


def test_extra_columns_pass_through(spark):
    docs_df = make_texts_df(
        spark, [(n, random_text(random.Random(n), 30)) for n in range(10)]
    )
    assert_passes_columns_through(lambda df: rank_by_importance(df, df), docs_df)
