"""Tests for line deduplication and its suffix array against a brute-force reference."""

import os
import random
from collections import Counter

import pytest

from fluxweave.llm import queries, suffix_array
from fluxweave.llm.line_dedup import remove_repeated_lines
from fluxweave.session import GROUP_ROWS_KEY
from tests.llm.corpus import assert_passes_columns_through, sort_rows, make_texts_df

SYMBOLS_SCHEMA = "doc bigint, variant bigint, position int, symbol bigint, stop int"


def brute_force_dedup(rows, min_lines, min_bytes, min_copies):
    seen_suffixes = []
    line_counts = Counter(line.strip() for _, text in rows for line in text.split("\n"))
    for doc_id, text in sorted(rows):
        lines = [line.strip() for line in text.split("\n") if line.strip()]
        removed = set()
        for pos in range(len(lines)):
            run = max(
                (
                    os.path.commonprefix([lines[pos:], suffix])
                    for suffix in seen_suffixes
                ),
                key=len,
                default=[],
            )
            if len(run) >= min_lines or len("".join(run).encode()) >= min_bytes:
                removed.update(range(pos, pos + len(run)))
            if run and line_counts[lines[pos]] >= min_copies:
                removed.add(pos)
            seen_suffixes.append(lines[pos:])
        yield doc_id, [
            line for pos, line in enumerate(lines) if pos not in removed
        ], len(removed)


@pytest.mark.parametrize(
    "min_copies", [100, 10_000], ids=["some frequent", "none frequent"]
)
def test_runs_match_brute_force_across_small_blocks(spark, set_conf, min_copies):
    set_conf(GROUP_ROWS_KEY, "7")
    rng = random.Random(8)
    choices = ["a", "a", "a", " b\r", "b", "ç", "", "a-longer-line"]
    rows = []
    for doc_id in range(70):
        lines = rng.choices([*choices, f"only-in-{doc_id}"], k=rng.randint(0, 14))
        rows.append((doc_id, "\n".join(lines)))
    rows += [(100 + n, f"{rows[n][1]}\n{rows[n + 1][1]}") for n in range(8)] + [
        (200, rows[3][1])
    ]

    thresholds = {"min_lines": 5, "min_bytes": 27, "min_copies": min_copies}
    deduped = remove_repeated_lines(make_texts_df(spark, rows), **thresholds).collect()
    actual = [(row.doc_id, row.text.split(), row.n_removed) for row in deduped]
    assert sorted(actual) == list(brute_force_dedup(rows, **thresholds))


def test_keeps_frequent_short_footer_only_in_first_document(spark):
    # The footers are synthetic test data.
    rows = [(n, f"body {n}\nShare this") for n in range(30)]
    rows += [(n, f"Home\nLog in\nbody {n}") for n in range(30, 35)]
    rows += [(40, "Yes.\nShare this")] + [(41, "Yes.\nShare this")] * 6
    deduped = remove_repeated_lines(make_texts_df(spark, rows)).collect()
    actual = [
        (r.doc_id, r.text, r.n_removed, list(map(tuple, r.removed_runs)))
        for r in deduped
    ]
    expected = [(*rows[0], 0, []), (*rows[30], 0, [])]
    expected += [(n, f"body {n}", 1, [(1, 2)]) for n in range(1, 30)]
    expected += [(n, f"body {n}", 2, [(0, 2)]) for n in range(31, 35)]
    expected += [(n, "Yes.", 1, [(1, 2)]) for n in [40] + [41] * 6]
    assert sort_rows(actual) == sort_rows(expected)


def test_handles_edge_cases(spark):
    run = "one\ntwo\n\nthree"
    long_line = "x" * 500_000
    rows = [
        (1, f"top\n{run}"),
        (2, f"{run}\n\nend"),
        (None, run),
        (3, None),
        (4, ""),
        (5, "two"),
    ]
    rows += [
        (6, "p\nq\nr"),
        (6, "p\nq\nr"),
        (7, f"{long_line}\n{long_line}"),
        (8, "la\n" * 60),
    ]
    deduped_df = remove_repeated_lines(make_texts_df(spark, rows)).select(
        "doc_id", "text", "removed_runs"
    )
    actual = [
        (doc_id, text, list(map(tuple, runs)))
        for doc_id, text, runs in deduped_df.collect()
    ]
    expected = [
        (1, f"top\n{run}", []),
        (2, "end", [(0, 3)]),
        (None, "", [(0, 3)]),
        (3, None, []),
    ]
    expected += [(4, "", []), (5, "two", []), (6, "p\nq\nr", []), (6, "p\nq\nr", [])]
    expected += [(7, long_line, [(1, 2)]), (8, "la", [(1, 60)])]
    assert sort_rows(actual) == sort_rows(expected)


def test_removes_repeated_runs_of_100k_lines(spark):
    n_lines = 100_000
    numbered_text = "\n".join(f"line {i}" for i in range(n_lines))
    rows = [
        (1, numbered_text),
        (2, f"head\n{numbered_text}\ntail"),
        (3, "la\n" * n_lines),
    ]
    deduped = (
        remove_repeated_lines(make_texts_df(spark, rows)).orderBy("doc_id").collect()
    )
    actual = [(row.text, list(map(tuple, row.removed_runs))) for row in deduped]
    assert actual == [
        (numbered_text, []),
        ("head\ntail", [(1, n_lines + 1)]),
        ("la", [(1, n_lines)]),
    ]


def test_suffixes_of_hot_line_are_split_across_tasks(spark, set_conf, monkeypatch):
    set_conf(GROUP_ROWS_KEY, "6")
    original_walk = suffix_array._walk

    def walk_with_size_limit(block):
        if len(block) > 30:
            raise MemoryError(f"a task got {len(block)} suffixes")
        return original_walk(block)

    monkeypatch.setattr(suffix_array, "_walk", walk_with_size_limit)
    sequences = [(0, n + 1) for n in random.Random(2).sample(range(600), 600)]
    rows = [
        (n, n, pos, symbol, 2)
        for n, seq in enumerate(sequences)
        for pos, symbol in enumerate(seq)
    ]
    ranked = suffix_array.rank_suffixes(make_texts_df(spark, rows, SYMBOLS_SCHEMA))
    matches_df = suffix_array.find_longest_earlier_matches(ranked).select(
        "doc", "position", "match"
    )
    assert sorted(matches_df.where("match > 0").collect()) == [
        (n, 0, 1) for n in range(1, 600)
    ]


def test_query_matches_brute_force(spark, small_folder):
    rows = (
        queries.read_table(spark, small_folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = [
        (
            row.doc_id,
            [line.strip() for line in row.text.split("\n") if line.strip()],
            row.n_removed,
        )
        for row in queries.dedup_lines(spark, small_folder).collect()
    ]
    assert sorted(actual) == list(
        brute_force_dedup(rows, min_lines=3, min_bytes=40, min_copies=5)
    )


def test_suffix_array_is_sorted_with_correct_lcp_values(spark):
    rng = random.Random(4)
    sequences = [rng.choices([0, 0, 0, 1, 2], k=rng.randint(1, 20)) for _ in range(25)]
    sequences += [sequences[0], sequences[1] + [0]]
    rows = [
        (n, n, pos, symbol, len(seq))
        for n, seq in enumerate(sequences)
        for pos, symbol in enumerate(seq)
    ]
    suffix_array_df = suffix_array.suffix_array(
        suffix_array.rank_suffixes(make_texts_df(spark, rows, SYMBOLS_SCHEMA))
    )

    entries = suffix_array_df.orderBy("slot").collect()
    suffixes = sorted(
        {tuple(seq[pos:]) for seq in sequences for pos in range(len(seq))}
    )
    assert [
        tuple(sequences[entry.doc][entry.position :]) for entry in entries
    ] == suffixes
    expected_lcps = [
        len(os.path.commonprefix(pair)) for pair in zip([(), *suffixes], suffixes)
    ]
    assert [entry.lcp for entry in entries] == expected_lcps


def test_handles_empty_input_and_extra_columns(spark):
    assert remove_repeated_lines(make_texts_df(spark, [])).count() == 0
    docs_df = make_texts_df(spark, [(1, "a\nb"), (2, "a\nc")])
    assert_passes_columns_through(
        lambda df: remove_repeated_lines(df, min_lines=1), docs_df
    )
