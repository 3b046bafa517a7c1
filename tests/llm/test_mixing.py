"""Tests for source mixing: per-source targets, exponentially tilted sampling rates and rounding."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from fluxweave.llm import queries
from fluxweave.llm.mixing import assign_cyclic_weights, mix_documents, plan_mixture
from tests.llm.corpus import (
    assert_passes_columns_through,
    sort_rows,
    make_texts_df,
    split_words,
)
from tests.support import physical_plan

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def edge_case_rows():
    rng = random.Random(9)
    sources = (
        ["hot"] * 1_500
        + ["B"] * 800
        + ["a"] * 900
        + ["é"] * 600
        + [None] * 1_100
        + [""] * 4
    )
    rows = [
        (n, "w\t" * int(rng.lognormvariate(3, 1)), source)
        for n, source in enumerate(sources)
    ]
    rows += [
        (-1, None, "a"),
        (-2, " ", "blank"),
        (None, "x y", "a"),
        (-3, "w " * 9_000, "hot"),
    ]
    return rows + [(-4, "twice", "B")] * 2


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        words_per_weight = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        over_cap = [
            source
            for source, weight in uncapped_weights.items()
            if words_per_weight * weight > 2 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: words_per_weight * weight
                for source, weight in uncapped_weights.items()
            }
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            del uncapped_weights[source]


def reference_rates(sizes, target):
    low, high = -1.0, 1.0
    for _ in range(100):
        tilt = (low + high) / 2
        rates = np.exp(np.minimum(tilt * sizes, math.log(2)))
        low, high = (tilt, high) if rates @ sizes < target else (low, tilt)
    return rates


def build_mixture_plan(docs_df):
    return plan_mixture(docs_df, assign_cyclic_weights(docs_df, (3, 1, 2)), scale=1.5)


@pytest.fixture(scope="module")
def plan(spark):
    return build_mixture_plan(make_texts_df(spark, edge_case_rows(), DOCUMENTS_SCHEMA))


def test_sources_reach_targets_within_copy_limit(plan):
    rows = plan.collect()
    source_sizes = Counter()
    sampled_words = Counter()
    assert sort_rows(row[:3] for row in rows) == sort_rows(edge_case_rows())
    for row in rows:
        assert row.size == len(split_words(row.text))
        assert math.floor(row.rate) <= row.copies <= min(2, math.ceil(row.rate))
        source_sizes[row.source] += row.size
        sampled_words[row.source] += row.size * row.copies
    assert {row.source: row.source_size for row in rows} == source_sizes
    assert {row.source: row.target for row in rows} == pytest.approx(
        reference_targets(source_sizes)
    )
    assert sampled_words == pytest.approx(reference_targets(source_sizes), abs=5)


def test_rates_use_one_exponential_tilt_per_source_and_meet_target(plan):
    rows_by_source = defaultdict(list)
    for row in plan.where("size > 0").collect():
        rows_by_source[row.source].append(row)
    tilt_signs = set()
    for rows in rows_by_source.values():
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            rows[0].target, rel=1e-3
        )
        tilts = [math.log(row.rate) / row.size for row in rows if 0 < row.rate < 2]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        tilt_signs.update(tilt > 0 for tilt in tilts)
    assert tilt_signs == {False, True}


def test_query_matches_reference_targets_and_bisection_rates(spark, small_folder):
    sizes_by_source = defaultdict(dict)
    for doc in queries.read_table(spark, small_folder, "documents").collect():
        sizes_by_source[doc.source][doc.doc_id] = len(split_words(doc.text))
    targets = reference_targets(
        {
            source: sum(doc_sizes.values())
            for source, doc_sizes in sizes_by_source.items()
        }
    )
    mixed_pdf = queries.mix_sources(spark, small_folder).toPandas().set_index("doc_id")
    assert len(mixed_pdf) == sum(map(len, sizes_by_source.values()))
    for source, doc_sizes in sizes_by_source.items():
        source_pdf = mixed_pdf.loc[list(doc_sizes)]
        sizes = np.array(list(doc_sizes.values()))
        assert (source_pdf["size"] == sizes).all() and (
            source_pdf.taken <= 2 * sizes
        ).all()
        np.testing.assert_allclose(source_pdf.target, targets[source])
        np.testing.assert_allclose(
            source_pdf.rate, reference_rates(sizes, targets[source]), atol=1e-3
        )
        assert abs(source_pdf.taken.sum() - targets[source]) <= sizes.max() / 2


def test_plan_has_no_python_udfs_and_is_independent_of_partitioning(spark, plan):
    assert "EvalPython" not in physical_plan(plan)
    repartitioned_plan = build_mixture_plan(
        make_texts_df(spark, reversed(edge_case_rows()), DOCUMENTS_SCHEMA).repartition(
            7
        )
    )
    assert sort_rows(repartitioned_plan.collect()) == sort_rows(plan.collect())


def test_mix_upsamples_rows_and_drops_sources_without_weight(spark):
    docs_df = make_texts_df(
        spark,
        [(1, "a b", "x"), (2, "c d", "y"), (3, "e f", "z"), (4, "", "x")],
        DOCUMENTS_SCHEMA,
    )
    weights_df = make_texts_df(
        spark, [("x", 1.0), ("y", 0.0), ("absent", 5.0)], WEIGHTS_SCHEMA
    )
    assert (
        sort_rows(mix_documents(docs_df, weights_df).collect()) == [(1, "a b", "x")] * 2
    )


def test_single_document_source_rounds_to_nearest_copy_count(spark):
    docs_df = make_texts_df(
        spark, [(1, "w " * 10, "x"), (2, "w " * 10, "y")], DOCUMENTS_SCHEMA
    )
    weights_df = make_texts_df(spark, [("x", 9.0), ("y", 1.0)], WEIGHTS_SCHEMA)
    assert dict(
        plan_mixture(docs_df, weights_df).select("doc_id", "copies").collect()
    ) == {1: 2, 2: 0}


def test_short_documents_offset_rounding_error_from_long_document(spark):
    sizes = [2_000] + [1] * 2_000
    rows = [
        (n, f"{source} " * size, source)
        for source in "abcd"
        for n, size in enumerate(sizes)
    ]
    targets = {"a": 4_700.0, "b": 5_000.0, "c": 3_000.0, "d": 3_300.0}
    plan = plan_mixture(
        make_texts_df(spark, rows, DOCUMENTS_SCHEMA),
        make_texts_df(spark, targets.items(), WEIGHTS_SCHEMA),
    )
    sampled_words_df = (
        plan.selectExpr("source", "copies * size AS words")
        .groupBy("source")
        .sum("words")
    )
    assert dict(sampled_words_df.collect()) == pytest.approx(targets, abs=0.5)


def test_handles_empty_input_and_extra_columns(spark):
    assert build_mixture_plan(make_texts_df(spark, [], DOCUMENTS_SCHEMA)).count() == 0
    weights_df = make_texts_df(spark, [("x", 1.0)], WEIGHTS_SCHEMA)
    docs_df = make_texts_df(spark, [(1, "a", "x")], DOCUMENTS_SCHEMA)
    assert_passes_columns_through(lambda df: plan_mixture(df, weights_df), docs_df)
