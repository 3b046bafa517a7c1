"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fluxweave.llm.rows import WORD_PATTERN

TEXTS_SCHEMA = "doc_id bigint, text string"

# Intermediate column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "anchor block bucket content copy counters cut doc encoded end first given group leader left "
    "lot marks node position priority rank repeats row ruling shape slice start stop symbol tile "
    "alignment buckets excluded frame framed more rare scan scores serial shortfall "
    "tilt tokens variant vector weight _carried0 _carried1 _slice a.b"
).split()


def make_texts_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = TEXTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with three partitions."""
    return spark.createDataFrame(list(rows), schema).repartition(3)


def split_words(text: str | None) -> list[str]:
    """Split text into words with ``WORD_PATTERN``, treating null as empty."""
    return re.findall(WORD_PATTERN, text or "")


def random_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi né ru sa tö ve zu"
) -> str:
    """Generate random words in which long n-grams are unlikely to repeat."""
    choices = syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order for comparison."""
    return sorted(map(tuple, rows), key=repr)


def assert_passes_columns_through(
    operator: Callable[[DataFrame], DataFrame], df: DataFrame
) -> None:
    """Assert extra columns don't affect results and are preserved unless an output replaces them."""
    baseline_df = operator(df)
    added_cols = [name for name in baseline_df.columns if name not in df.columns]
    extra_cols = [
        name for name in CONFLICTING_COLUMNS if name not in (*df.columns, *added_cols)
    ]
    wide_df = operator(
        df.select("*", *(lit(name).alias(name) for name in (*extra_cols, *added_cols)))
    )
    assert sorted(wide_df.columns) == sorted([*baseline_df.columns, *extra_cols])
    rows = wide_df.collect()
    assert all(row[name] == name for row in rows for name in extra_cols)
    assert sort_rows(
        [row[name] for name in baseline_df.columns] for row in rows
    ) == sort_rows(baseline_df.collect())
