"""Skew-tolerant row numbers, running totals and lags over groups of any size.

A window function sorts each group in a single task, which does not scale to a hot site or a pooled
training set. Groups are therefore counted first. Small groups use a plain window. Skewed groups
are range-partitioned into slices that are processed in parallel, and a small table of per-slice
totals carries results across slice boundaries. Both paths produce the same rows.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from fluxweave.session import group_row_limit, default_partition_count
from fluxweave.workspace import materialize

Transform = Callable[[DataFrame], DataFrame]

# Above this many skewed groups, filtering by key saves nothing, so all rows take the skewed path.
_MAX_COLLECTED_KEYS = 1_000


def crowded_groups(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return key hashes of groups too large for a task, in one job that reads only key columns."""
    sizes = df.groupBy(xxhash64(*keys).alias("group")).count()
    skewed = sizes.where(col("count") > group_row_limit(df.sparkSession))
    return [
        row.group
        for row in skewed.orderBy("group").limit(_MAX_COLLECTED_KEYS + 1).collect()
    ]


def apply_by_group_size(
    df: DataFrame, keys: Sequence[str], ordinary: Transform, crowded: Transform
) -> DataFrame:
    """Apply ``ordinary`` to groups that fit in a task and ``crowded`` to skewed groups."""
    skewed_hashes = crowded_groups(df, keys)
    if not skewed_hashes:
        return ordinary(df)
    if len(skewed_hashes) > _MAX_COLLECTED_KEYS:
        return crowded(df)
    is_skewed = xxhash64(*keys).isin(skewed_hashes)
    return ordinary(df.where(~is_skewed)).unionByName(crowded(df.where(is_skewed)))


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column] | None = None,
    lags: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running ``totals`` (including the current row) and one-row ``lags`` within each group.

    ``order_by`` must be unique within a group, and ``keys`` must not be null.
    """
    totals, lags = totals or {}, lags or {}
    return apply_by_group_size(
        df,
        keys,
        ordinary=lambda subset: subset.withColumns(
            _window_columns(keys, order_by, totals, lags)
        ),
        crowded=lambda subset: _scan_in_slices(subset, keys, order_by, totals, lags),
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str = "position"
) -> DataFrame:
    """Add a 1-based row number within each group, or across all rows if ``keys`` is empty."""
    if keys:
        return scan_in_order(df, keys, order_by, {name: lit(1)})
    return running_total(df, order_by, lit(1), name)


def running_total(
    df: DataFrame, order_by: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the cumulative sum of ``value`` over the whole table, including the current row."""
    single_group = df.withColumn("_all", lit(True))
    return _scan_in_slices(single_group, ["_all"], order_by, {name: value}, {}).drop(
        "_all"
    )


def _window_columns(
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column],
    lags: Mapping[str, Column],
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {
        **{name: F.sum(value).over(running_window) for name, value in totals.items()},
        **{name: lag(value).over(window) for name, value in lags.items()},
    }


def _scan_in_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, Column],
    lags: Mapping[str, Column],
) -> DataFrame:
    # Range boundaries are non-deterministic, so materialize the slices before reading them twice.
    n_partitions = default_partition_count(df.sparkSession)
    partitioned = df.repartitionByRange(n_partitions, *keys, *order_by)
    sliced = materialize(
        partitioned.withColumn("_slice", spark_partition_id()), "slices"
    )
    slice_keys = [*keys, "_slice"]

    summaries = sliced.groupBy(slice_keys).agg(
        *(F.sum(value).alias(name) for name, value in totals.items()),
        *(max_by(value, struct(*order_by)).alias(name) for name, value in lags.items()),
    )
    slice_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_struct = struct(
        *(
            coalesce(F.sum(name).over(preceding_window), lit(0)).alias(name)
            for name in totals
        ),
        *(lag(name).over(slice_window).alias(name) for name in lags),
    )
    carry_df = materialize(
        summaries.select(*slice_keys, carry_struct.alias("_carried")), "carries"
    )

    windowed = sliced.repartitionById(n_partitions, "_slice").withColumns(
        _window_columns(slice_keys, order_by, {**totals, "_row": lit(1)}, lags)
    )
    joined = windowed.join(carry_df, slice_keys)
    is_first_row = col("_row") == 1
    carry = col("_carried")
    return joined.select(
        *df.columns,
        *((col(name) + carry[name]).alias(name) for name in totals),
        *(
            when(is_first_row, carry[name]).otherwise(col(name)).alias(name)
            for name in lags
        ),
    )
