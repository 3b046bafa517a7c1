"""Streaming queries. Each job runs until it has processed all available input files."""

from pyspark.sql import DataFrame, SparkSession

from fluxweave.config import CASE_ORIGIN
from fluxweave.sources.tables import Tables
from fluxweave.streaming import observations, scores, weather
from fluxweave.workspace import create_scratch_path


def stream_target_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest downloaded value for each site, day and variable."""
    job = observations.DownloadStream(spark, create_scratch_path(spark, "downloads"))
    return job.catch_up(Tables(spark, folder).stream("target_files"))


def stream_prepared_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Build the flux series and its lag feature, updating lags for late-arriving days."""
    job = observations.LaggedSeriesStream(spark, create_scratch_path(spark, "series"))
    return job.catch_up(Tables(spark, folder).stream("targets"))


def stream_latest_observation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid flux observation for each site."""
    job = observations.LatestObservationStream(
        spark, create_scratch_path(spark, "latest")
    )
    return job.catch_up(Tables(spark, folder).stream("targets"))


def stream_daily_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily weather features per site and member, with no cutoff for late data."""
    job = weather.DailyWeatherStream(spark, create_scratch_path(spark, "daily_weather"))
    return job.catch_up(Tables(spark, folder).stream("weather_history"))


def stream_issue_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each weather issue has enough data per site for a full forecast."""
    job = weather.IssueReadinessStream(spark, create_scratch_path(spark, "readiness"))
    return job.catch_up(Tables(spark, folder).stream("weather_issues"))


def stream_issue_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Predict flux with one stored forest for every weather issue from ``CASE_ORIGIN`` onward."""
    tables = Tables(spark, folder)
    job = weather.IssueForecastStream(
        tables, create_scratch_path(spark, "predictions"), CASE_ORIGIN
    )
    return job.catch_up(tables.stream("weather_issues"))


def stream_forecast_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Update scores as ensemble members and observations arrive on separate streams."""
    tables = Tables(spark, folder)
    job = scores.ForecastScoreStream(spark, create_scratch_path(spark, "scores"))
    return job.catch_up(tables.stream("model_forecasts"), tables.stream("targets"))


def stream_baseline_crps(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean published CRPS of each baseline model by lead time."""
    job = scores.BaselineScoreStream(
        spark, create_scratch_path(spark, "baseline_scores")
    )
    return job.catch_up(Tables(spark, folder).stream("published_scores"))
