"""Document quality rules, run as a cascade that short-circuits at the first rejection.

The best rule order depends on the corpus, so all rules are profiled on a bounded sample and then
ordered by how many of the remaining documents they reject per second (Babu et al. 2004).
The order affects the cost and which rule is reported, but never whether a document is kept.
"""

import string
import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from fluxweave.llm.rows import WHITE_SPACE, PassthroughColumns, each, utf8_bytes

# Characters that are common in markup and tables but rare in prose.
SYMBOLS = b"#*$%&|<>"

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_NOT_LETTERS = (string.digits + string.punctuation).encode()


class TextMetrics:
    """Metrics for one document, each computed lazily on first access."""

    def __init__(self, content: bytes) -> None:
        self.content = content

    @cached_property
    def words(self) -> list[bytes]:
        """The text split on ASCII whitespace."""
        return self.content.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.content.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        """The number of words."""
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The total number of code points in words."""
        return len(self.content) - self.count(
            WHITE_SPACE.encode() + _CONTINUATION_BYTES
        )

    @cached_property
    def n_symbols(self) -> int:
        """The number of characters that belong to ``SYMBOLS``."""
        return self.count(SYMBOLS)

    @cached_property
    def n_lettered_words(self) -> int:
        """The number of words with a character other than ASCII digits and punctuation."""
        return len(self.content.translate(None, _NOT_LETTERS).split())

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by repeated word trigrams, including first occurrences."""
        trigrams = list(zip(self.words, self.words[1:], self.words[2:]))
        counts = Counter(trigrams)
        if len(counts) == len(trigrams):
            return 0
        starts = [
            start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
        ]
        return 3 + sum(
            min(3, next_start - start) for start, next_start in zip(starts, starts[1:])
        )

    def count(self, byte_values: bytes) -> int:
        """Count the bytes of the text that appear in ``byte_values``."""
        return len(self.content) - len(self.content.translate(None, byte_values))


class QualityRule(NamedTuple):
    """A named predicate for rejecting a document."""

    name: str
    rejects: Callable[[TextMetrics], bool]


RULES = (
    QualityRule("too_short", lambda metrics: metrics.n_words < 50),
    QualityRule(
        "repeated_phrases", lambda metrics: 2 * metrics.n_repeat_words > metrics.n_words
    ),
    QualityRule(
        "repeated_lines", lambda metrics: 2 * metrics.n_dup_lines > len(metrics.lines)
    ),
    QualityRule("symbols", lambda metrics: 10 * metrics.n_symbols > metrics.n_words),
    QualityRule(
        "word_length",
        lambda metrics: not 2 * metrics.n_words
        <= metrics.word_chars
        <= 12 * metrics.n_words,
    ),
    QualityRule(
        "few_letters", lambda metrics: metrics.n_lettered_words < 0.7 * metrics.n_words
    ),
    QualityRule(
        "capitals",
        lambda metrics: 2 * metrics.count(string.ascii_uppercase.encode())
        > metrics.word_chars,
    ),
)


class RuleProfile(NamedTuple):
    """Sample document counts keyed by the set of failed rules, and each rule's total CPU time."""

    outcomes: Mapping[frozenset[str], int]
    nanoseconds: Mapping[str, int]


def judge_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    measures: Sequence[str] = (),
    sample_rows: int = 2_000,
) -> DataFrame:
    """Add a ``kept`` flag and ``rejected_by``, the first rule in the cascade to reject ``text``.

    ``measures`` lists ``TextMetrics`` counts to add as columns; these are computed for every row.
    Rules are ordered using about ``sample_rows`` documents, then applied to the full text of all
    documents. Null text is treated as empty, and therefore too short. Each row is evaluated
    independently, regardless of its id or any duplicates.
    """
    passthrough = PassthroughColumns(docs, "text")
    ordered_rules = order_rules(
        rules, profile_rules(passthrough.rows, rules, sample_rows)
    )
    fields = {"rejected_by": pa.string()} | dict.fromkeys(measures, pa.int64())

    def evaluate(metrics: TextMetrics) -> tuple:
        rejected_by = next(
            (rule.name for rule in ordered_rules if rule.rejects(metrics)), None
        )
        return rejected_by, *(getattr(metrics, name) for name in measures)

    @arrow_udf(
        ", ".join(["rejected_by string", *(f"{name} bigint" for name in measures)])
    )
    def evaluate_batch(contents: pa.Array) -> pa.Array:
        return pa.array(
            (evaluate(TextMetrics(content)) for content in each(contents)),
            pa.struct(fields),
        )

    # Mark the UDF nondeterministic, or predicate pushdown on its result would run the rules twice.
    evaluated = passthrough.rows.withColumn(
        "verdict", evaluate_batch.asNondeterministic()(utf8_bytes())
    )
    result_cols = {name: col("verdict")[name] for name in fields}
    return passthrough.result(
        evaluated, **result_cols, kept=result_cols["rejected_by"].isNull()
    )


def profile_rules(
    docs: DataFrame, rules: Sequence[QualityRule], sample_rows: int
) -> RuleProfile:
    """Profile each rule independently on a sample, on the executors, and aggregate the results."""
    names = [rule.name for rule in rules]
    if len(set(names)) < len(names):
        raise ValueError(f"rules need distinct names, not {names}")

    def profile_document(content: bytes) -> dict:
        failed_rules, durations = [], []
        for rule in rules:
            start_ns = time.thread_time_ns()
            failed_rules += [rule.name] if rule.rejects(TextMetrics(content)) else []
            durations.append(time.thread_time_ns() - start_ns)
        return {"rejecting": failed_rules, "times": durations}

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"rejecting": pa.list_(pa.string()), "times": pa.list_(pa.int64())}
        )
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(profile_document, each(batch[0]))), schema
            )

    sample = docs.select(utf8_bytes()).sample(
        min(1.0, sample_rows / max(1, docs.count())), seed=0
    )
    profiled = sample.mapInArrow(
        profile_batches, "rejecting array<string>, times array<bigint>"
    )
    total_durations = [F.sum(col("times")[index]) for index in range(len(rules))]
    groups = profiled.groupBy("rejecting").agg(F.count("*"), *total_durations).collect()
    return RuleProfile(
        {frozenset(failed_rules): count for failed_rules, count, *_ in groups},
        {
            name: sum(group[2 + index] for group in groups)
            for index, name in enumerate(names)
        },
    )


def order_rules(
    rules: Sequence[QualityRule], profile: RuleProfile
) -> list[QualityRule]:
    """Greedily order rules by rejections per unit cost, among documents that pass earlier rules.

    Rules that reject no additional documents come last, cheapest first.
    """
    pending_rules, ordered_rules, remaining = list(rules), [], dict(profile.outcomes)

    def score_rule(rule: QualityRule) -> tuple[float, int]:
        cost = max(1, profile.nanoseconds[rule.name])
        return (
            sum(count for names, count in remaining.items() if rule.name in names)
            / cost,
            -cost,
        )

    while pending_rules:
        ordered_rules.append(best := max(pending_rules, key=score_rule))
        pending_rules.remove(best)
        remaining = {
            names: count for names, count in remaining.items() if best.name not in names
        }
    return ordered_rules
