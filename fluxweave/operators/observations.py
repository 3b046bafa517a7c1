"""Observation time series: lagged training data, daily deduplication and as-of lookups.

Duplicates for a site and day resolve to the non-null observation with the lowest ``row_id``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bitwise_not,
    col,
    date_sub,
    datediff,
    last,
    lead,
    max_by,
    min_by,
    struct,
    when,
)

from fluxweave.config import TARGET_VARIABLE
from fluxweave.functions.calendar import utc_date
from fluxweave.operators.ordering import scan_in_order
from fluxweave.operators.origins import OriginGrid

SERIES_ORDER = ("date", "row_id")


def series(targets: DataFrame, variable: str = TARGET_VARIABLE) -> DataFrame:
    """Select all rows of one variable with their UTC date, including null observations."""
    df = targets.where(col("variable") == variable)
    return df.select(
        "row_id", "site_id", utc_date("datetime").alias("date"), "observation"
    )


def drop_missing_observations(df: DataFrame) -> DataFrame:
    """Drop rows with a null observation."""
    return df.where(col("observation").isNotNull())


def lagged_series(targets: DataFrame, variable: str = TARGET_VARIABLE) -> DataFrame:
    """Return the flux rows with ``nee_lag1``, the observation in the site's previous row.

    The lag is row-based: it skips absent days and is null after a null observation.
    ``position`` is the running count of the site's non-null observations.
    """
    return scan_in_order(
        series(targets, variable),
        ["site_id"],
        SERIES_ORDER,
        totals={"position": col("observation").isNotNull().cast("int")},
        lags={"nee_lag1": col("observation")},
    )


def prepare_targets(targets: DataFrame, variable: str = TARGET_VARIABLE) -> DataFrame:
    """Return the rows of ``lagged_series`` that have a non-null observation."""
    columns = ("row_id", "site_id", "date", "position", "observation", "nee_lag1")
    return drop_missing_observations(lagged_series(targets, variable)).select(*columns)


def observed_days(targets: DataFrame, variable: str = TARGET_VARIABLE) -> DataFrame:
    """Deduplicate to one non-null flux ``observation`` per site and ``date``."""
    by_site_day = drop_missing_observations(series(targets, variable)).groupBy(
        "site_id", "date"
    )
    return by_site_day.agg(first_valid_observation().alias("observation"))


def first_valid_observation() -> Column:
    """Aggregate to the non-null observation with the lowest ``row_id``, or null if none exists."""
    return min_by("observation", when(col("observation").isNotNull(), col("row_id")))


def latest_row() -> Column:
    """Aggregate non-null rows to the latest one's ``date``, ``row_id`` and ``observation``."""
    recency = struct("date", bitwise_not("row_id"))
    return max_by(struct("date", "row_id", "observation"), recency)


def latest_observations(targets: DataFrame) -> DataFrame:
    """Return the latest non-null value per site and variable, and days behind the freshest site."""
    dated = drop_missing_observations(targets).withColumn("date", utc_date("datetime"))
    latest = dated.groupBy("site_id", "variable").agg(latest_row().alias("latest"))
    max_dates = latest.groupBy("variable").agg(F.max("latest.date").alias("newest"))
    return latest.join(max_dates, "variable").select(
        "site_id",
        "variable",
        "latest.*",
        datediff("newest", "latest.date").alias("days_behind"),
    )


def last_observation_before_origins(
    targets: DataFrame, grid: OriginGrid, variable: str = TARGET_VARIABLE
) -> DataFrame:
    """Return each site's last flux observation strictly before each origin, regardless of age.

    Only the last value between consecutive origins can match. Pre-aggregating to those values
    limits each site's window partition to one row per origin.
    """
    history = drop_missing_observations(series(targets, variable)).where(
        col("date") < grid.last
    )
    candidates = history.groupBy(
        "site_id", grid.next_after(col("date")).alias("known_from")
    ).agg(latest_row().alias("latest"))
    superseded_on = lead("known_from").over(
        Window.partitionBy("site_id").orderBy("known_from")
    )
    intervals = candidates.withColumn("known_until", date_sub(superseded_on, 1))
    return grid.expand(intervals, col("known_from"), col("known_until")).select(
        "origin",
        "site_id",
        col("latest.date").alias("last_date"),
        col("latest.observation").alias("nee_lag1"),
        datediff("origin", "latest.date").alias("age_days"),
    )


def last_observation_before(observed: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Look up the last prior ``observed_days`` value for arbitrary (``origin``, ``site_id``) pairs.

    Both sides have at most one row per site and day, so the date range bounds each site's window.
    """
    lookups = lookup_keys.select("site_id", col("origin").alias("date")).distinct()
    timeline = lookups.unionByName(observed, allowMissingColumns=True)
    # Lookup rows have a null observation, so they sort before any observation on the same day.
    running_window = (
        Window.partitionBy("site_id")
        .orderBy("date", asc_nulls_first("observation"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = timeline.withColumn(
        "nee_lag1", last("observation", ignorenulls=True).over(running_window)
    )
    return filled.where(
        col("observation").isNull() & col("nee_lag1").isNotNull()
    ).select(col("date").alias("origin"), "site_id", "nee_lag1")
