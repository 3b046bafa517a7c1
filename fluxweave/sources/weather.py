"""Read and write ensemble weather data: historical readings and forecasts by issue date."""

from collections.abc import Collection
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fluxweave import schemas
from fluxweave.config import HISTORY_END, HISTORY_START, WEATHER_VARIABLES
from fluxweave.functions.calendar import utc_date
from fluxweave.sources.archives import read_archive, write_archive
from fluxweave.sources.site_store import Sites, SiteStore
from fluxweave.sources.tables import Tables, conform_to_schema, filter_time_range

_ISSUE_PARTITION_COLUMN = "issue_date"


def get_history_between(
    tables: Tables,
    start: date | datetime = HISTORY_START,
    end: date | datetime = HISTORY_END,
    sites: Sites | None = None,
) -> DataFrame:
    """Return readings from ``start`` to ``end`` inclusive. Dates are treated as midnight UTC.

    ``sites`` only prunes history store partitions; it does not filter rows by site.
    """
    if tables.history_store:
        history_df = SiteStore(
            tables.spark, tables.history_store, schemas.WEATHER
        ).read(sites)
    else:
        history_df = tables.raw("weather_history")
    return conform_to_schema(
        filter_time_range(history_df, "datetime", start, end), schemas.WEATHER
    )


def add_to_history_store(
    readings_df: DataFrame, path: str, num_buckets: int = 256
) -> None:
    """Append readings to a store bucketed by site, for use as ``history_store`` in ``Tables``."""
    store = SiteStore(readings_df.sparkSession, path, schemas.WEATHER)
    store.append(
        conform_to_schema(readings_df, schemas.WEATHER),
        ["variable", "datetime"],
        num_buckets,
    )


def get_forecasts_issued_on(tables: Tables, *issue_dates: date) -> DataFrame:
    """Return the weather forecasts issued on the given dates."""
    if not issue_dates:
        return tables.spark.createDataFrame([], schemas.ISSUED_WEATHER).limit(0)
    if tables.issue_store:
        return _read_stored_issues(tables.spark, tables.issue_store, issue_dates)
    time_range = min(issue_dates), datetime.combine(max(issue_dates), time.max)
    issues_df = filter_time_range(
        tables.raw("weather_issues"), "reference_datetime", *time_range
    )
    return conform_to_schema(issues_df, schemas.ISSUED_WEATHER).where(
        utc_date("reference_datetime").isin(*issue_dates)
    )


def read_weather_history(
    spark: SparkSession,
    path: str,
    variables: Collection[str] = WEATHER_VARIABLES,
    start: date | datetime = HISTORY_START,
    end: date | datetime = HISTORY_END,
    sites: Collection[str] | None = None,
) -> DataFrame:
    """Read weather history filtered by variable, time range and, optionally, site."""
    history_df = filter_time_range(spark.read.parquet(path), "datetime", start, end)
    return _filter_readings(
        conform_to_schema(history_df, schemas.WEATHER), variables, sites
    )


def write_issue_store(issues_df: DataFrame, path: str) -> None:
    """Write forecasts partitioned by issue date, overwriting only the partitions in the input."""
    output_df = issues_df.withColumn(
        _ISSUE_PARTITION_COLUMN, utc_date("reference_datetime")
    )
    write_archive(output_df, path, [_ISSUE_PARTITION_COLUMN])


def read_weather_issue(
    spark: SparkSession,
    path: str,
    issue_date: date,
    variables: Collection[str] = WEATHER_VARIABLES,
    sites: Collection[str] | None = None,
) -> DataFrame:
    """Read one issue date written by ``write_issue_store``. Return no rows if it is missing."""
    return _filter_readings(
        _read_stored_issues(spark, path, [issue_date]), variables, sites
    )


def _read_stored_issues(
    spark: SparkSession, path: str, issue_dates: Collection[date]
) -> DataFrame:
    return read_archive(
        spark,
        path,
        schemas.ISSUED_WEATHER,
        {_ISSUE_PARTITION_COLUMN: list(map(str, issue_dates))},
    )


def _filter_readings(
    readings_df: DataFrame, variables: Collection[str], sites: Collection[str] | None
) -> DataFrame:
    readings_df = readings_df.where(col("variable").isin(*variables))
    return (
        readings_df if sites is None else readings_df.where(col("site_id").isin(*sites))
    )
