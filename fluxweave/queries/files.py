"""Queries that load, export and update stored data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fluxweave import schemas
from fluxweave.config import CASE_ORIGIN
from fluxweave.functions.calendar import clock_time
from fluxweave.operators.comparison import baseline_scores
from fluxweave.operators.origins import OriginGrid
from fluxweave.plans.stores import DailyMeanStore, ForecastStore, ObservationStore
from fluxweave.sources import archives, downloads, submissions, weather
from fluxweave.sources.csv_tables import read_csv_table, write_csv_table
from fluxweave.sources.tables import Tables
from fluxweave.workspace import create_scratch_path


def read_target_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the valid lines of the raw observation downloads into typed rows."""
    return downloads.get_valid_lines(
        downloads.validate_bodies(Tables(spark, folder).target_files)
    )


def quarantine_target_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid download lines with their rejection reasons, and read them back."""
    validated_lines = downloads.validate_bodies(Tables(spark, folder).target_files)
    quarantine = downloads.quarantine_table(
        spark, create_scratch_path(spark, "quarantine")
    )
    quarantine.append(downloads.get_invalid_lines(validated_lines))
    return quarantine.read()


def scan_weather_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the history of the model's weather variables over the backtest's time range."""
    return weather.read_weather_history(
        spark, Tables(spark, folder).path("weather_history")
    )


def scan_weather_issue(spark: SparkSession, folder: str) -> DataFrame:
    """Write all weather issues partitioned by day, then read only the case origin's partition."""
    store_path = create_scratch_path(spark, "weather_issues")
    weather.write_issue_store(Tables(spark, folder).weather_issues, store_path)
    return weather.read_weather_issue(spark, store_path, CASE_ORIGIN)


def scan_baseline_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all published forecasts, then read only the partitions of the two baselines."""
    archive_path = create_scratch_path(spark, "forecast_archive")
    forecasts = Tables(spark, folder).baseline_forecasts
    archives.write_archive(forecasts, archive_path, archives.FORECAST_PARTITION_COLUMNS)
    return archives.read_forecast_archive(spark, archive_path)


def scan_baseline_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the baselines' published scores for the weekly origins, with their lead times."""
    return baseline_scores(Tables(spark, folder).published_scores, OriginGrid().dates)


def write_site_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the stored forecasts as submission files, and list those files."""
    output = create_scratch_path(spark, "site_forecasts")
    submissions.write_site_forecasts(Tables(spark, folder).model_forecasts, output)
    return submissions.list_site_forecasts(spark, output)


def write_reforecast_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the stored forecasts as one CSV table, and read it back."""
    path = create_scratch_path(spark, "reforecast")
    write_csv_table(Tables(spark, folder).model_forecasts, path)
    return read_csv_table(spark, path, schemas.FORECAST)


def merge_target_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Store the observations, merge their revisions, and return the current values."""
    tables = Tables(spark, folder)
    store = ObservationStore(spark, create_scratch_path(spark, "observations"))
    store.load(tables.targets)
    store.merge(tables.target_revisions)
    return store.read()


def replace_rerun_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Store the forecasts, apply their reruns, and return the current rows."""
    tables = Tables(spark, folder)
    store = ForecastStore(spark, create_scratch_path(spark, "forecasts"))
    store.load(tables.model_forecasts)
    store.apply(tables.forecast_reruns)
    return store.read()


def refresh_daily_means(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily means of the weather loaded before the case origin, then merge later readings."""
    readings = Tables(spark, folder).read("weather_history", schemas.LOADED_WEATHER)
    loaded_before_origin = col("loaded_at") < clock_time(CASE_ORIGIN)
    store = DailyMeanStore(spark, create_scratch_path(spark, "daily_means"))
    store.add(readings.where(loaded_before_origin), load=1)
    store.add(readings.where(~loaded_before_origin), load=2)
    return store.read(since_load=2)
