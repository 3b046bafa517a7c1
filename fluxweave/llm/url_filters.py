"""URL filtering using explicit allow/block rules first, then a learned tree of path templates.

Each host has a tree with one level per path segment. Variable segments become wildcards, and
sibling branches with statistically indistinguishable labels are merged. Each URL thus maps to a
*template* that pools the labels of many URLs, and a template is blocked if its smoothed bad-label
rate is high enough. The trees for all hosts are built together, one level per pass, from counts
per distinct path shape rather than from individual pages.
"""

import string
from collections.abc import Sequence
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count_if,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    translate,
    try_divide,
    when,
)

from fluxweave.llm.html_extraction import extract_main_text
from fluxweave.llm.quality_rules import judge_quality
from fluxweave.llm.rows import PassthroughColumns, text_or_empty
from fluxweave.workspace import materialize_with_cleanup, materialize

# URL keywords that suggest spam, used as weak labels when no manual labels are available.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Eight or more hexadecimal digits and dashes, including at least one digit and one letter.
_IDENTIFIER_PATTERN = (
    r"(?i)(?<![0-9a-z-])(?=[a-f-]*+[0-9])(?=[0-9-]*+[a-f])[0-9a-f-]{8,}+(?![a-z])"
)
_COUNT_COLUMNS = ("n_paths", "n_labelled", "n_bad")
_NODE_KEY = ["host", "template"]


class UrlRule(NamedTuple):
    """Allow or block rule for the path prefix ``path`` on ``host`` and all of its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


class TreeSettings(NamedTuple):
    """Generalisation and blocking thresholds for the template tree.

    A segment with fewer than ``min_paths`` distinct paths becomes a wildcard. A branch with at
    least ``min_labels`` labels merges with its siblings if its bad-label rate is within
    ``merge_errors`` standard errors of their pooled rate. Purity is the bad-label rate after adding
    ``smoothing`` pseudo-counts to each class, and a purity of at least ``block_purity`` blocks the
    template. Everything after the first ``depth - 1`` path segments forms the last level.
    """

    min_paths: int = 5
    min_labels: int = 3
    merge_errors: float = 2.0
    smoothing: float = 1.0
    block_purity: float = 0.8
    depth: int = 6


def spam_word_label(url_col: str = "url") -> Column:
    """Return true (bad) if the URL contains any of ``SPAM_WORDS`` as a whole word, else null."""
    return when(
        col(url_col).rlike(rf"(?i)(?<![a-z])({'|'.join(SPAM_WORDS)})(?![a-z])"), True
    )


def label_by_content(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with a ``bad`` label, true if the page's main text fails the quality rules.

    ``judge_urls`` uses these labels to learn which templates lead to low-quality pages, so it can
    classify unfetched URLs. Those have a null ``html`` and stay unlabelled. The result is
    materialized.
    """
    passthrough = PassthroughColumns(pages, "html")

    def build_labels() -> DataFrame:
        articles_df = extract_main_text(passthrough.rows).withColumn(
            "fetched", col("html").isNotNull()
        )
        quality_df = judge_quality(materialize(articles_df.drop("html"), "articles"))
        return passthrough.result(quality_df, bad=when(col("fetched"), ~col("kept")))

    return materialize_with_cleanup(pages.sparkSession, build_labels, "labels")


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    bad: Column | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict``.

    The longest matching rule sets the verdict, with block taking precedence over allow on ties. If
    no rule matches, the template decides. Templates are learned from ``bad`` (true, false, or null
    for unlabelled), falling back to the rule verdict where it is null. Templates without labels
    are allowed.

    The host follows the first ``://``, with ASCII letters lowercased; the path ends at ``?`` or
    ``#``. A null URL, or one without ``://``, gets an empty host and path and is classified as
    usual. Rows with the same host and path count once, using their majority label, and get the
    same verdict. Paths may be of any length, and empty input produces empty output.
    """
    passthrough = PassthroughColumns(pages, "url")
    input_label = lit(None) if bad is None else bad
    urls_df = pages.select("*", input_label.cast("boolean")).toDF(
        *passthrough.rows.columns, "given"
    )
    host, path = (
        regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    urls_df = urls_df.withColumns(
        {
            "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )
    urls_df = urls_df.withColumns(
        {"ruling": _match_longest_rule(rules), "shape": _shape(col("path"))}
    )
    labelled_df = urls_df.withColumn(
        "bad", coalesce("given", col("ruling.verdict") == "block")
    )

    templates_df = _with_purity(
        _build_template_tree(_count_paths_by_shape(labelled_df), settings), settings
    )
    learned_verdict = when(col("purity") >= settings.block_purity, "block").otherwise(
        "allow"
    )
    return passthrough.result(
        urls_df.join(templates_df, ["host", "shape"]),
        "host",
        "path",
        rule=col("ruling.rule"),
        verdict=coalesce("ruling.verdict", learned_verdict),
        template=col("template"),
        purity=col("purity"),
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching rule, or null if none matches."""

    def build_rule_struct(rule: str | None, verdict: str | None) -> Column:
        fields = {"rule": rule, "verdict": verdict}
        return struct(
            *(lit(value).cast("string").alias(name) for name, value in fields.items())
        )

    dotted_host = concat(lit("."), "host")
    matched_rule = when(lit(False), build_rule_struct(None, None))
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    ):
        is_match = dotted_host.endswith(f".{rule.host.lower()}") & col(
            "path"
        ).startswith(rule.path)
        matched_rule = matched_rule.when(
            is_match, build_rule_struct(rule.host + rule.path, rule.verdict)
        )
    return matched_rule


def _shape(path: Column) -> Column:
    """Normalize a path by replacing hexadecimal IDs and numbers with placeholders."""
    return regexp_replace(
        regexp_replace(path, _IDENTIFIER_PATTERN, "{id}"), "[0-9]+", "{n}"
    )


def _count_paths_by_shape(urls_df: DataFrame) -> DataFrame:
    """Count the distinct, labelled and bad paths per host and shape."""
    majority_label = (avg(col("bad").cast("int")) > 0.5).alias("bad")
    paths_df = urls_df.groupBy("host", "shape", "path").agg(majority_label)
    counts = F.count("*"), F.count("bad"), count_if("bad")
    return paths_df.groupBy("host", "shape").agg(
        *(count.alias(name) for count, name in zip(counts, _COUNT_COLUMNS))
    )


def _build_template_tree(shapes_df: DataFrame, settings: TreeSettings) -> DataFrame:
    """Add each shape's ``template``, level by level. Fully processed shapes skip later passes."""
    segments = split("shape", "/", settings.depth + 1)
    shapes_df = shapes_df.withColumns({"segments": segments, "template": lit("")})
    completed_dfs, level = [], 1
    while True:
        shapes_df = materialize(shapes_df, "path_shapes")
        is_complete = size("segments") <= level
        completed_dfs.append(shapes_df.where(is_complete))
        pending_df = shapes_df.where(~is_complete).withColumn(
            "segment", get("segments", level)
        )
        if pending_df.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs)
        assigned_df = pending_df.join(
            _assign_branches(pending_df, settings), [*_NODE_KEY, "segment"], "left"
        )
        template = concat("template", lit("/"), coalesce("branch", lit("*")))
        shapes_df = assigned_df.withColumn("template", template).select(
            shapes_df.columns
        )
        level = level + 1


def _assign_branches(shapes_df: DataFrame, settings: TreeSettings) -> DataFrame:
    """Assign a ``branch`` to each non-wildcard segment.

    Labelled siblings are pooled by majority label. Those that a proportion test cannot distinguish
    from their pool are merged into one branch, named after the pool's first and last segments.
    """
    n_labelled = col("n_labelled")
    n_bad = col("n_bad")
    children_df = shapes_df.groupBy(*_NODE_KEY, "segment").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    majority_label = when(n_labelled >= settings.min_labels, 2 * n_bad > n_labelled)
    children_df = children_df.where(col("n_paths") >= settings.min_paths).withColumn(
        "leaning", majority_label
    )
    children_df = materialize(children_df, "branches")

    pool_name = concat(lit("{"), F.min("segment"), lit("|"), F.max("segment"), lit("}"))
    pools_df = children_df.dropna(subset="leaning").groupBy(*_NODE_KEY, "leaning")
    pools_df = pools_df.agg(
        try_divide(F.sum(n_bad), F.sum(n_labelled)).alias("share"),
        when(F.count("*") > 1, pool_name).alias("pool"),
    )
    bad_rate = col("share")
    std_error = sqrt(n_labelled * bad_rate * (1 - bad_rate))
    should_merge = (
        F.abs(n_bad - n_labelled * bad_rate) <= settings.merge_errors * std_error
    )
    pooled_df = children_df.join(
        materialize(pools_df, "pools"), [*_NODE_KEY, "leaning"], "left"
    )
    branch = coalesce(when(should_merge, col("pool")), "segment")
    return pooled_df.select(*_NODE_KEY, "segment", branch.alias("branch"))


def _with_purity(shapes_df: DataFrame, settings: TreeSettings) -> DataFrame:
    smoothed_bad = F.sum("n_bad") + settings.smoothing
    smoothed_total = F.sum("n_labelled") + 2 * settings.smoothing
    purity_df = shapes_df.groupBy(_NODE_KEY).agg(
        try_divide(smoothed_bad, smoothed_total).alias("purity")
    )
    return shapes_df.select(*_NODE_KEY, "shape").join(
        materialize(purity_df, "purities"), _NODE_KEY
    )
