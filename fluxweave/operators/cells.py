"""Forecast cells: the ensemble members for one model, origin, site and target date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    try_divide,
)

from fluxweave.config import TARGET_VARIABLE
from fluxweave.functions.calendar import lead_time, utc_date
from fluxweave.operators.observations import observed_days
from fluxweave.operators.ordering import apply_by_group_size, scan_in_order
from fluxweave.workspace import materialize

CELL_KEYS = ("model_id", "reference_datetime", "site_id", "datetime")
SITE_DAY_KEYS = ["site_id", "datetime"]
FORECAST_FILE_KEYS = ("model_id", "origin", "site_id")

# Optional column on stored members of skewed groups: the index of a task-sized prediction range.
SLICE_COLUMN = "value_slice"


def truncate_to_dates(forecast: DataFrame) -> DataFrame:
    """Truncate both timestamp columns of a forecast or score table to UTC dates."""
    return forecast.withColumns(
        {name: utc_date(name) for name in ("reference_datetime", "datetime")}
    )


def flux_members(forecast: DataFrame, variable: str = TARGET_VARIABLE) -> DataFrame:
    """Filter a forecast to one flux variable and truncate its timestamps to dates."""
    return truncate_to_dates(forecast.where(col("variable") == variable))


def ground_truth(targets: DataFrame, variable: str = TARGET_VARIABLE) -> DataFrame:
    """Return one flux ``observation`` per ``SITE_DAY_KEYS``, so joins to it never fan out.

    The result ends in an aggregate on the join key, which prevents Spark from splitting hot keys.
    Materialize it before joining to member-level rows, as the members per day are unbounded.
    """
    return observed_days(targets, variable).withColumnRenamed("date", "datetime")


def with_observations(
    rows: DataFrame, observed: DataFrame, variable: str = TARGET_VARIABLE
) -> DataFrame:
    """Add ``observation`` from the ``ground_truth`` of one variable; other variables get null."""
    observed = observed.withColumn("variable", lit(variable))
    joined = rows.join(observed, [*SITE_DAY_KEYS, "variable"], "left")
    return joined.select(*rows.columns, "observation")


def member_errors(forecast: DataFrame, targets: DataFrame) -> DataFrame:
    """Return every forecast row with its lead time, observation and error."""
    return errors_against(
        truncate_to_dates(forecast), materialize(ground_truth(targets), "truth")
    )


def errors_against(
    members: DataFrame, observed: DataFrame, variable: str = TARGET_VARIABLE
) -> DataFrame:
    """Compute ``member_errors`` for daily members against the ``ground_truth`` of one variable."""
    members = members.select(
        *CELL_KEYS, "parameter", "variable", lead_time(), "prediction"
    )
    joined = with_observations(members, observed, variable)
    return joined.withColumn("error", col("prediction") - col("observation"))


def sorted_runs(
    members: DataFrame,
    keys: Sequence[str],
    observed: DataFrame | None = None,
    check_skew: bool = True,
    tasks: int | None = None,
) -> DataFrame:
    """Return each group's non-null predictions in ascending order, as one or more runs.

    Each entry in a run's ``values`` represents ``copies`` members, and ``below`` counts the members
    in earlier runs. ``n_members`` and ``centre`` (the mean) describe the whole group.
    A regular group is a single run. A skewed group is ranked across tasks and has one run per
    distinct value, so exact scores and quantiles never need it in a single partition.

    ``observed`` must be unique on the ``keys`` it contains. If given, it is inner-joined to keep
    only its dates and add its columns. The join is at group level, since joining to the runs would
    shuffle each skewed group back into one partition.
    Set ``check_skew`` to False to skip counting group sizes when no group is skewed.
    The count is also skipped if ``members`` has a ``SLICE_COLUMN``: each slice of a group is a run.
    If ``tasks`` is given, regular groups use that many partitions regardless of data size.
    """
    keys = list(keys)

    def with_observed(groups: DataFrame) -> DataFrame:
        if observed is None:
            return groups
        return groups.join(observed, [key for key in keys if key in observed.columns])

    def build_runs_by_group(rows: DataFrame) -> DataFrame:
        rows = rows.repartition(tasks, *keys) if tasks else rows
        groups = rows.groupBy(keys).agg(
            sort_array(collect_list("prediction")).alias("values"),
            count("prediction").alias("n_members"),
            avg("prediction").alias("centre"),
        )
        return with_observed(groups).withColumns({"below": lit(0), "copies": lit(1)})

    def build_runs_by_value(rows: DataFrame) -> DataFrame:
        value_counts = rows.groupBy(*keys, "prediction").agg(
            count("prediction").alias("copies")
        )
        value_counts = materialize(value_counts, "distinct_members")
        copies = col("copies")
        groups = value_counts.groupBy(keys).agg(
            F.sum(copies).alias("n_members"),
            try_divide(F.sum(copies * col("prediction")), F.sum(copies)).alias(
                "centre"
            ),
        )
        ranked = scan_in_order(
            value_counts, keys, ["prediction"], totals={"through": copies}
        )
        return ranked.select(
            *keys,
            array_compact(array("prediction")).alias("values"),
            (col("through") - copies).alias("below"),
            copies,
        ).join(materialize(with_observed(groups), "crowded_groups"), keys)

    def build_runs_by_slice(rows: DataFrame) -> DataFrame:
        slices = rows.groupBy(*keys, SLICE_COLUMN)
        group_window = Window.partitionBy(keys)
        n = col("n")
        totals = slices.agg(
            count("prediction").alias("n"), F.sum("prediction").alias("total")
        )
        slice_stats = totals.select(
            *keys,
            SLICE_COLUMN,
            (F.sum(n).over(group_window.orderBy(SLICE_COLUMN)) - n).alias("below"),
            lit(1).alias("copies"),
            F.sum(n).over(group_window).alias("n_members"),
            try_divide(
                F.sum("total").over(group_window), F.sum(n).over(group_window)
            ).alias("centre"),
        )
        runs = slices.agg(sort_array(collect_list("prediction")).alias("values"))
        return runs.join(
            with_observed(slice_stats).hint("merge"), [*keys, SLICE_COLUMN]
        ).drop(SLICE_COLUMN)

    if SLICE_COLUMN in members.columns:
        return build_runs_by_slice(members)
    members = members.select(*keys, "prediction")
    return (
        apply_by_group_size(members, keys, build_runs_by_group, build_runs_by_value)
        if check_skew
        else build_runs_by_group(members)
    )
