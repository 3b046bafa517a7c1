"""Cumulative multi-week carbon balance forecasts, computed from ensemble member trajectories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_add,
    explode,
    first,
    inline,
    lit,
    sequence,
    size,
    struct,
    when,
)

from fluxweave.config import TOLERANCE
from fluxweave.functions.calendar import lead_time
from fluxweave.operators.bands import run_quantile
from fluxweave.operators.cells import (
    FORECAST_FILE_KEYS,
    SITE_DAY_KEYS,
    flux_members,
    sorted_runs,
    ground_truth,
)
from fluxweave.operators.ordering import apply_by_group_size
from fluxweave.operators.scoring import run_crps
from fluxweave.session import group_row_limit, partition_count_for_rows
from fluxweave.workspace import materialize

_QUANTILE_LEVELS = {"total_q05": 0.05, "total_q50": 0.5, "total_q95": 0.95}


def cumulative_outlook(
    forecast: DataFrame, targets: DataFrame, spans: Sequence[int] = (7, 14, 21, 28, 35)
) -> DataFrame:
    """Compute quantiles and CRPS of the member totals for each forecast and ``n_days`` span.

    ``p_sink`` is the fraction of members with net carbon uptake. Observed and forecast totals are
    only computed when every day in the span has a value.
    """
    members = (
        flux_members(forecast)
        .dropna(subset="prediction")
        .withColumn("lead_time", lead_time())
    )
    members = members.where(col("lead_time").between(0, max(spans) - 1))
    members = members.withColumnRenamed("reference_datetime", "origin")
    spark = forecast.sparkSession
    n_rows = forecast.count()
    n_partitions = (
        partition_count_for_rows(spark, n_rows)
        if n_rows > group_row_limit(spark)
        else None
    )
    totals = _member_totals(members, spans, n_partitions)
    totals = materialize(totals.withColumnRenamed("total", "prediction"), "totals")

    lead_times = explode(sequence(lit(0), lit(max(spans) - 1)))
    spine = (
        totals.select("origin", "site_id")
        .distinct()
        .withColumn("lead_time", lead_times)
    )
    observations = spine.withColumn("datetime", date_add("origin", "lead_time")).join(
        ground_truth(targets), SITE_DAY_KEYS
    )
    observed_totals = _span_totals(
        observations.withColumnRenamed("observation", "value"),
        ["origin", "site_id"],
        spans,
    )

    keys = [*FORECAST_FILE_KEYS, "n_days"]
    runs = sorted_runs(totals, keys).join(
        materialize(observed_totals, "observed"), keys[1:], "left"
    )
    n_sinks = size(F.filter("values", lambda total: total < -TOLERANCE)) * col("copies")
    return runs.groupBy(*keys, "n_members").agg(
        *(run_quantile(level).alias(name) for name, level in _QUANTILE_LEVELS.items()),
        (F.sum(n_sinks) / col("n_members")).alias("p_sink"),
        first("total").alias("observed_total"),
        F.sum(run_crps(col("total"))).alias("crps"),
    )


def _member_totals(
    members: DataFrame, spans: Sequence[int], tasks: int | None
) -> DataFrame:
    """Average duplicate days, then compute ``_span_totals`` for each member trajectory.

    Duplicate days are rare, so map-side aggregation would not reduce the shuffle. Normal-sized
    forecast files are repartitioned by file key into ``tasks`` partitions, so both aggregations
    share one shuffle. Oversized files are shuffled across tasks for each aggregation. Pass
    ``tasks=None`` when the table fits in one task, to skip counting the rows per file.
    """
    trajectory_keys = [*FORECAST_FILE_KEYS, "parameter"]

    def aggregate_totals(df: DataFrame) -> DataFrame:
        daily = df.groupBy(*trajectory_keys, "lead_time").agg(
            avg("prediction").alias("value")
        )
        return _span_totals(daily, trajectory_keys, spans)

    def aggregate_by_file(df: DataFrame) -> DataFrame:
        return aggregate_totals(df.repartition(tasks, *FORECAST_FILE_KEYS))

    members = members.select(*trajectory_keys, "lead_time", "prediction")
    if tasks is None:
        return aggregate_totals(members)
    return apply_by_group_size(
        members, FORECAST_FILE_KEYS, aggregate_by_file, aggregate_totals
    )


def _span_totals(daily: DataFrame, keys: list[str], spans: Sequence[int]) -> DataFrame:
    """Sum ``value`` into ``total`` for each complete span, given one row per key and lead time."""
    span_aggs = []
    for n_days in spans:
        value = when(col("lead_time") < n_days, col("value"))
        total = when(count(value) == n_days, F.sum(value))
        span_aggs.append(struct(lit(n_days).alias("n_days"), total.alias("total")))
    aggregated = daily.groupBy(keys).agg(array(*span_aggs).alias("sums"))
    return aggregated.select(*keys, inline("sums")).where(col("total").isNotNull())
