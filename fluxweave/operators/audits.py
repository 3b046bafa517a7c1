"""Data quality checks for observations, weather data and forecast files."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    map_from_entries,
    min_by,
    percentile,
    row_number,
    sign,
    struct,
    timestamp_add,
    trim,
    try_element_at,
    upper,
    when,
)

from fluxweave import config
from fluxweave.config import HORIZON_DAYS, WEATHER_VARIABLES
from fluxweave.functions.calendar import (
    bitmask,
    in_horizon,
    lead_bitmask,
    lead_time,
    start_of_day,
    utc_date,
)
from fluxweave.operators.cells import FORECAST_FILE_KEYS
from fluxweave.operators.observations import (
    first_valid_observation,
    observed_days,
    series,
)
from fluxweave.operators.origins import OriginGrid, with_origin
from fluxweave.workspace import materialize

# Plausible range of surface air temperatures, in kelvin.
_COLDEST, _HOTTEST = 180, 340

# Median absolute value of a standard normal variable.
_NORMAL_QUARTILE = 0.6745


def find_duplicate_target_days(targets_df: DataFrame) -> DataFrame:
    """Return the days with duplicate rows per site and variable, and the range of their values."""
    value = col("observation")
    daily_df = targets_df.groupBy(
        "site_id", utc_date("datetime").alias("date"), "variable"
    ).agg(
        count("*").alias("n_rows"),
        count_if(value.isNull()).alias("n_missing"),
        count_distinct(value).alias("n_values"),
        F.min("row_id").alias("first_row_id"),
        first_valid_observation().alias("used_observation"),
        (F.max(value) - F.min(value)).alias("value_range"),
    )
    return daily_df.where(col("n_rows") > 1)


def find_observation_gaps(targets_df: DataFrame) -> DataFrame:
    """Return the date ranges with no flux value between two observed days at a site.

    The window has one row per site and day, so partition size is bounded by the number of days.
    """
    daily_df = (
        series(targets_df)
        .groupBy("site_id", "date")
        .agg(count("observation").alias("n_values"))
    )
    date_window = Window.partitionBy("site_id").orderBy("date")
    observed_df = daily_df.withColumn("place", row_number().over(date_window)).where(
        col("n_values") > 0
    )
    prev_date = lag("date").over(date_window)
    prev_row_number = lag("place").over(date_window)
    gaps_df = observed_df.select(
        "site_id",
        date_add(prev_date, 1).alias("gap_start"),
        date_sub("date", 1).alias("gap_end"),
        (datediff("date", prev_date) - 1).cast("bigint").alias("n_days"),
        (col("place") - prev_row_number - 1).cast("bigint").alias("n_missing_days"),
    ).where(col("n_days") > 0)
    return gaps_df.withColumn("n_absent_days", col("n_days") - col("n_missing_days"))


def find_observation_spikes(
    targets_df: DataFrame, n_deviations: float = 5.0, min_scale: float = 0.01
) -> DataFrame:
    """Return days whose flux is unusually far above or below both adjacent days for the site.

    A spike corrupts two training rows, once as a label and once as a lag feature. On the day before
    an origin, it is also the lag input for the whole forecast. ``usual_change`` is a robust standard
    deviation estimated from the site's median absolute day-to-day change, so spikes do not inflate
    it. To handle near-constant sites, it is at least 1% of the median absolute flux and at least
    ``min_scale``. Each window partition is bounded by the number of days.
    """
    site_window = Window.partitionBy("site_id")
    date_window = site_window.orderBy("date")
    value = col("observation")

    def diff_from_neighbour(offset: int) -> Column:
        is_adjacent = F.lead("date", offset).over(date_window) == date_add(
            "date", offset
        )
        return when(is_adjacent, value - F.lead(value, offset).over(date_window))

    daily_df = observed_days(targets_df).withColumns(
        {"up": diff_from_neighbour(-1), "down": diff_from_neighbour(1)}
    )
    prev_diff, next_diff = col("up"), col("down")
    median_abs_diff, median_abs_flux = (
        percentile(F.abs(column), 0.5).over(site_window)
        for column in (prev_diff, value)
    )
    robust_scale = greatest(
        median_abs_diff / _NORMAL_QUARTILE, median_abs_flux / 100, lit(min_scale)
    )
    jumps_df = daily_df.select(
        "site_id",
        "date",
        value,
        when(
            prev_diff * next_diff > 0,
            sign(prev_diff) * least(F.abs(prev_diff), F.abs(next_diff)),
        ).alias("jump"),
        robust_scale.alias("usual_change"),
    )
    return jumps_df.where(F.abs("jump") > n_deviations * col("usual_change"))


def find_site_id_variants(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts for site IDs that differ from a more common ID only in case or padding.

    IDs are matched exactly everywhere else, so these rows are silently excluded from their site's
    time series.
    """
    count_columns = {name: f"n_{name}" for name in tables}
    count_dfs = (
        df.groupBy("site_id").agg(
            count("*").alias(count_columns[name]), count("*").alias("n_rows")
        )
        for name, df in tables.items()
    )
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs
    )
    site_ids_df = union_df.groupBy(
        "site_id", upper(trim("site_id")).alias("plain_id")
    ).agg(*(F.sum(name).alias(name) for name in (*count_columns.values(), "n_rows")))
    site_ids_df = materialize(site_ids_df.fillna(0), "site_ids")
    canonical_id = min_by("site_id", struct(-col("n_rows"), "site_id")).alias(
        "usual_id"
    )
    id_mapping_df = site_ids_df.join(
        site_ids_df.groupBy("plain_id").agg(canonical_id), "plain_id"
    )
    variants_df = id_mapping_df.where(col("site_id") != col("usual_id"))
    return variants_df.select("site_id", "usual_id", *count_columns.values())


def summarize_weather_quality(history_df: DataFrame) -> DataFrame:
    """Summarize coverage and missing, duplicate and suspect values per site and model variable.

    A variable with no data at a site gets a row with zero counts.
    """
    variable = col("variable")
    value = col("prediction")
    # Group timestamps that differ only by hour and track the hours in a bitmask. This gives exact
    # distinct counts while shuffling only one row per ensemble member and day.
    hour = F.hour("datetime")
    group_exprs = {
        "variable": variable,
        "parameter": col("parameter"),
        "datetime": timestamp_add("HOUR", -hour, "datetime"),
    }
    # Other variables only show that their site exists, so they collapse to one group per site.
    is_model_variable = variable.isin(*WEATHER_VARIABLES)
    group_keys = [
        when(is_model_variable, expr).alias(name) for name, expr in group_exprs.items()
    ]
    readings_df = history_df.groupBy("site_id", *group_keys).agg(
        bit_count(bit_or(bitmask(hour))).alias("n_times"),
        count("*").alias("n_rows"),
        count_if(value.isNull()).alias("n_missing"),
        count_if(_is_invalid_for_unit(variable, value)).alias("n_suspect"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    count_metrics = {
        "n_rows": F.sum("n_rows"),
        "n_missing": F.sum("n_missing"),
        "n_repeated": F.sum(col("n_rows") - col("n_times")),
        "n_members": count_distinct("parameter"),
        "n_days": count_distinct(utc_date("datetime")),
        "n_suspect": F.sum("n_suspect"),
    }
    metrics = {
        **count_metrics,
        "min_value": F.min("min_value"),
        "max_value": F.max("max_value"),
    }
    metrics_df = readings_df.groupBy("site_id", "variable").agg(
        struct(*(metric.alias(name) for name, metric in metrics.items())).alias(
            "findings"
        )
    )
    map_entry = when(variable.isNotNull(), struct("variable", "findings"))
    sites_df = metrics_df.groupBy("site_id").agg(
        map_from_entries(collect_list(map_entry)).alias("found")
    )
    expected_df = sites_df.withColumn("variable", explode(lit(list(WEATHER_VARIABLES))))
    report_df = expected_df.withColumn("findings", try_element_at("found", "variable"))
    return report_df.select("site_id", "variable", "findings.*").fillna(
        0, list(count_metrics)
    )


def validate_forecast_files(forecast_df: DataFrame) -> DataFrame:
    """Count submission format violations per file. Absent days are allowed."""
    dated_df = with_origin(forecast_df).withColumn("date", utc_date("datetime"))
    lead = lead_time("date", "origin")
    has_valid_labels = (
        (col("project_id") == config.PROJECT_ID)
        & (col("duration") == config.DURATION)
        & (col("family") == config.FAMILY)
        & (col("variable") == config.TARGET_VARIABLE)
    )
    is_midnight = (col("datetime") == start_of_day("date")) & (
        col("reference_datetime") == start_of_day("origin")
    )
    violations = {
        "n_bad_label": ~has_valid_labels,
        "n_bad_time": ~is_midnight,
        "n_bad_lead": ~in_horizon(lead),
        "n_missing": col("prediction").isNull(),
    }
    # Track lead days in a bitmask, 64 per group, so a member's trajectory is shuffled as one row.
    trajectories_df = dated_df.groupBy(
        *FORECAST_FILE_KEYS, "parameter", "variable", floor(lead / 64)
    ).agg(
        count("*").alias("n_rows"),
        *(count_if(condition).alias(name) for name, condition in violations.items()),
        (count("*") - bit_count(bit_or(bitmask(lead)))).alias("n_repeated"),
        bit_or(lead_bitmask(lead)).alias("leads"),
    )
    files_df = trajectories_df.groupBy(*FORECAST_FILE_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("n_rows", *violations, "n_repeated")),
        (HORIZON_DAYS - bit_count(bit_or("leads")))
        .cast("bigint")
        .alias("n_absent_days"),
    )
    return files_df.withColumn("valid", greatest(*violations, "n_repeated") == 0)


def issue_day_offsets(forecast_df: DataFrame, grid: OriginGrid) -> DataFrame:
    """Return each model's issue dates with the nearest origin and the offset from it in days."""
    by_issue_date = forecast_df.groupBy(
        "model_id", utc_date("reference_datetime").alias("issue_date")
    )
    issue_dates_df = by_issue_date.agg(count_distinct("site_id").alias("n_sites"))
    origin = grid.nearest(col("issue_date"))
    offset = datediff("issue_date", origin)
    return issue_dates_df.select(
        "model_id",
        "issue_date",
        origin.alias("origin"),
        offset.alias("offset_days"),
        "n_sites",
    )


def _is_invalid_for_unit(variable: Column, value: Column) -> Column:
    """Flag values that are implausible as kelvin, percent or incoming radiation.

    A relative humidity of at most 1 is assumed to be a fraction rather than a percentage.
    """
    return (
        when(variable == config.AIR_TEMPERATURE, ~value.between(_COLDEST, _HOTTEST))
        .when(variable == config.RELATIVE_HUMIDITY, (value <= 1) | (value > 100))
        .when(variable == config.SHORTWAVE, value < 0)
    )
