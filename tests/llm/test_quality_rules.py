"""Test text metrics, quality rules and rule ordering. The low-quality texts are synthetic."""

import random
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from fluxweave.llm.quality_rules import (
    RULES,
    RuleProfile,
    QualityRule,
    TextMetrics,
    judge_quality,
    order_rules,
    profile_rules,
)
from tests.llm.corpus import (
    assert_passes_columns_through,
    sort_rows,
    random_text,
    make_texts_df,
    split_words,
)

CLEAN_TEXT = random_text(random.Random(0), 200, "ka lo mi ru sa ve")
LOW_QUALITY_TEXTS = {
    "too_short": CLEAN_TEXT[:100],
    "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "repeated_lines": CLEAN_TEXT + "\nmore" * 9,
    "symbols": CLEAN_TEXT.replace("a ", "a# "),
    "word_length": CLEAN_TEXT.replace(" ", "longlonglong "),
    "few_letters": " ".join([CLEAN_TEXT, *map(str, range(100, 300))]),
    "capitals": CLEAN_TEXT.upper(),
}


@given(st.text("ab é#|\n\r\x0b\x1c\xa0😀", max_size=60))
def test_text_metrics_match_reference_definitions(text):
    words = split_words(text)
    metrics = TextMetrics(text.encode())
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated_positions = {
        i + n
        for i, gram in enumerate(trigrams)
        if trigrams.count(gram) > 1
        for n in range(3)
    }
    assert (metrics.n_words, metrics.word_chars) == (len(words), len("".join(words)))
    assert metrics.n_symbols == sum(character in "#*$%&|<>" for character in text)
    assert metrics.n_dup_lines == sum(line in lines[:i] for i, line in enumerate(lines))
    assert metrics.n_repeat_words == len(repeated_positions)


def test_rules_reject_low_quality_texts_and_evaluate_edge_cases_per_row(spark):
    results = (
        judge_quality(make_texts_df(spark, enumerate(LOW_QUALITY_TEXTS.values())))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.rejected_by, row.kept) for row in results] == [
        (name, False) for name in LOW_QUALITY_TEXTS
    ]

    long_text = random_text(random.Random(1), 100_000)
    rows = [(1, CLEAN_TEXT), (1, CLEAN_TEXT), (None, long_text), (2, None), (3, "")]
    actual = (
        judge_quality(make_texts_df(spark, rows), sample_rows=2)
        .select("doc_id", "kept")
        .collect()
    )
    assert sort_rows(actual) == sort_rows((n, bool(text)) for n, text in rows)


def test_cheap_rule_with_high_rejection_rate_runs_first(spark):
    slow_rule = QualityRule(
        "slow", lambda metrics: sum(range(100_000)) > 0 and metrics.n_words < 9
    )
    rules = [
        slow_rule,
        QualityRule("never", lambda metrics: False),
        QualityRule("cheap", lambda metrics: metrics.n_words < 8),
    ]
    docs_df = make_texts_df(spark, [(n, "w " * (n % 10)) for n in range(100)])
    expected_outcomes = {
        frozenset(["slow", "cheap"]): 80,
        frozenset(["slow"]): 10,
        frozenset(): 10,
    }
    assert profile_rules(docs_df, rules, 1_000).outcomes == expected_outcomes
    rejection_counts = Counter(
        row.rejected_by for row in judge_quality(docs_df, rules).collect()
    )
    assert rejection_counts == {"cheap": 80, "slow": 10, None: 10}


def test_rule_ordering_ignores_already_rejected_rows():
    rules = [QualityRule(name, RULES[0].rejects) for name in "abcd"]
    profile = RuleProfile(
        {frozenset("ab"): 90, frozenset("c"): 5}, dict(a=20, b=10, c=50, d=1)
    )
    assert [rule.name for rule in order_rules(rules, profile)] == ["b", "c", "d", "a"]


def test_empty_input_and_extra_columns(spark):
    assert judge_quality(make_texts_df(spark, [])).count() == 0
    assert_passes_columns_through(
        judge_quality, make_texts_df(spark, [(1, CLEAN_TEXT)])
    )
