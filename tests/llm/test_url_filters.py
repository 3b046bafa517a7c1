"""Test URL filter rules and learned path templates on synthetic URLs."""

import math
import random
import re
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from fluxweave.llm.queries import URL_RULES, filter_urls
from fluxweave.llm.url_filters import judge_urls, spam_word_label
from tests.llm.corpus import (
    assert_passes_columns_through,
    sort_rows,
    random_text,
    make_texts_df,
)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    deep_path = "/a" * 20_000
    expected = [
        (
            "https://WWW.Example.org/en/12?x=/es/",
            "www.example.org",
            "/en/12",
            "example.org/en/1",
        ),
        ("https://example.org/en/2#1", "example.org", "/en/2", "org/"),
        ("https://anexample.org/es/", "anexample.org", "/es/", "org/"),
        ("https://example.org?/es/", "example.org", "", None),
        ("x://É.COM/de/a://b", "É.com", "/de/a://b", "com/de/"),
        ("http://a.com/DE/", "a.com", "/DE/", None),
        ("http://a.com:80/fr/", "a.com:80", "/fr/", None),
        (f"http://a.net{deep_path}", "a.net", deep_path, None),
        *[("example.org/es/", "", "", None), ("", "", "", None), (None, "", "", None)]
        * 2,
    ]
    result_df = judge_urls(
        make_texts_df(spark, [row[:1] for row in expected], "url string"), URL_RULES
    )
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in URL_RULES}
    actual = result_df.select("url", "host", "path", "rule", "verdict").collect()
    assert sort_rows(actual) == sort_rows(
        (*row, verdict_by_rule.get(row[-1], "allow")) for row in expected
    )


@pytest.fixture(scope="module")
def learned(spark):
    usernames = "ann bob cid dot eve fay gus hal".split()
    rows = [(f"http://a.test/user/{name}/cart", True) for name in usernames]
    rows += [(f"http://a.test/user/{name}/blog", False) for name in usernames]
    rows += [(f"http://a.test/news/{n}.html", n == 0) for n in range(20)]
    # Neither of these two sections has enough labels under /print to be blocked by itself.
    for section in ("tag", "topic"):
        rows += [(f"http://b.test/{section}/{n}", True) for n in range(6)]
        rows += [
            (f"http://b.test/{section}/print/{n}", n < 2 or None) for n in range(4)
        ]
    rows += [(f"http://b.test/docs/{n}", None) for n in range(6)] + [
        ("http://c.test/1", True)
    ]
    unlabeled_paths = ["user/zoe/cart", "user/zoe/blog", "news/999.html"]
    rows += [(f"http://a.test/{path}", None) for path in unlabeled_paths] + [
        ("http://c.test/2", None)
    ]
    rows += [(f"http://d.test/{n}f3a9c{n}e7", None) for n in range(6)]
    result_df = judge_urls(
        make_texts_df(spark, rows, "url string, bad boolean"), bad=col("bad")
    )
    return {
        row.host + row.path: (row.template, row.purity, row.verdict)
        for row in result_df.collect()
    }


def test_templates_propagate_labels_to_unlabeled_urls(learned):
    assert learned["a.test/user/zoe/cart"][1:] == (9 / 10, "block")
    assert learned["a.test/user/zoe/blog"][1:] == (1 / 10, "allow")
    assert learned["a.test/user/zoe/cart"][0].endswith("/*/cart")
    assert learned["a.test/news/999.html"][1:] == (2 / 22, "allow")
    assert learned["d.test/1f3a9c1e7"] == ("/{id}", 0.5, "allow")


def test_labels_are_pooled_only_across_similar_branches(learned):
    assert learned["b.test/tag/print/3"] == (
        "/{tag|topic}/{print|{n}}/{n}",
        5 / 6,
        "block",
    )
    assert learned["b.test/docs/3"] == ("/docs/{n}", 0.5, "allow")


def test_single_bad_label_does_not_block_template(learned):
    assert learned["c.test/2"] == ("/*", 2 / 3, "allow")


def reference_path_tree(paths, template=""):
    """Map each path to its template and purity, given one host's ``(path, remaining_segments, label)`` tuples."""

    def count_labels(entries):
        labels = [label for *_, label in entries if label is not None]
        return sum(labels), len(labels)

    children = defaultdict(list)
    merge_groups = defaultdict(list)
    branches = defaultdict(list)
    for path, remaining_segments, label in paths:
        children[remaining_segments[0] if remaining_segments else None].append(
            (path, remaining_segments[1:], label)
        )
    n_bad, n_labeled = count_labels(terminal_paths := children.pop(None, []))
    results = {
        path: (template, (n_bad + 1) / (n_labeled + 2)) for path, *_ in terminal_paths
    }
    patterns = {
        segment: segment if len(child_paths) >= 5 else "*"
        for segment, child_paths in children.items()
    }
    for segment, child_paths in children.items():
        n_bad, n_labeled = count_labels(child_paths)
        if len(child_paths) >= 5 and n_labeled >= 3:
            merge_groups[2 * n_bad > n_labeled].append(segment)
    for group in (group for group in merge_groups.values() if len(group) > 1):
        total_bad, total_labeled = count_labels(
            [path for segment in group for path in children[segment]]
        )
        for segment in group:
            (n_bad, n_labeled), bad_rate = (
                count_labels(children[segment]),
                total_bad / total_labeled,
            )
            if abs(n_bad - n_labeled * bad_rate) <= 2 * math.sqrt(
                n_labeled * bad_rate * (1 - bad_rate)
            ):
                patterns[segment] = f"{{{min(group)}|{max(group)}}}"
    for segment, child_paths in children.items():
        branches[patterns[segment]] += child_paths
    for pattern, child_paths in branches.items():
        results |= reference_path_tree(child_paths, f"{template}/{pattern}")
    return results


def test_random_url_templates_match_reference_tree(spark):
    rng, rows, expected = random.Random(7), [], {}
    for host, size in (("a.test", 1_500), ("b.test", 200), ("c.test", 12)):
        labels = {}
        for _ in range(size):
            segments = [
                *"aabbcde",
                str(rng.randrange(99)),
                "".join(rng.choices("stuvw", k=3)),
            ]
            path = "/" + "/".join(rng.choices(segments, k=rng.randint(1, 4)))
            is_bad = rng.random() < (
                0.95 if "b" in path else 0.4 if "c" in path else 0.05
            )
            labels[path] = is_bad if rng.random() < 0.8 else None
        rows += [(f"http://{host}{path}", label) for path, label in labels.items()]
        paths = [
            (p, re.sub("[0-9]+", "{n}", p).split("/")[1:], is_bad)
            for p, is_bad in labels.items()
        ]
        for path, (template, purity) in reference_path_tree(paths).items():
            expected[host + path] = (
                template,
                purity,
                "block" if purity >= 0.8 else "allow",
            )
    results = judge_urls(
        make_texts_df(spark, rows, "url string, bad boolean"), bad=col("bad")
    ).collect()
    assert {
        r.host + r.path: (r.template, r.purity, r.verdict) for r in results
    } == expected
    assert {verdict for *_, verdict in expected.values()} == {"allow", "block"}


def test_filter_urls_blocks_template_with_low_quality_pages(spark, tmp_path):
    rng = random.Random(8)
    pages = [
        (f"http://valley.test/news/{n}", f"<p>{random_text(rng, 90)}") for n in range(9)
    ]
    pages += [(f"http://valley.test/tag/{n}", "<p>Nothing found.") for n in range(9)]
    pages += [
        (f"http://valley.test/{section}/99", None) for section in ("news", "tag")
    ] + [(None, "")]
    table = pa.table([range(len(pages)), *zip(*pages)], ["page_id", "url", "html"])
    pq.write_table(table, tmp_path / "pages.parquet")
    results = filter_urls(spark, str(tmp_path)).collect()
    assert len(results) == len(pages)
    assert all(
        (row.verdict == "block") == row.path.startswith("/tag/") for row in results
    )


def test_spam_words_match_only_whole_words(spark):
    urls_df = make_texts_df(
        spark,
        [("http://Casino-x.test/",), ("http://roads.test/",), (None,)],
        "url string",
    )
    assert [row.url for row in urls_df.where(spam_word_label()).collect()] == [
        "http://Casino-x.test/"
    ]


def test_empty_input_and_extra_columns(spark):
    assert judge_urls(make_texts_df(spark, [], "url string")).count() == 0
    assert_passes_columns_through(
        judge_urls, make_texts_df(spark, [("http://a.test/b",)], "url string")
    )
