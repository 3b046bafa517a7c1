"""Queries that turn raw observations and weather into training rows and forecast inputs."""

from pyspark.sql import DataFrame, SparkSession

from fluxweave.config import CASE_ORIGIN
from fluxweave.operators import features, observations, weather
from fluxweave.operators.origins import OriginGrid
from fluxweave.plans import backtest
from fluxweave.queries.shared import standard_daily_weather, standard_labelled_rows
from fluxweave.sources.tables import Tables


def prepare_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's ordered flux series with the lag-1 observation."""
    return observations.prepare_targets(Tables(spark, folder).targets)


def latest_observation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest non-missing observation for each site and variable."""
    return observations.latest_observations(Tables(spark, folder).targets)


def asof_last_observation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's last flux observation before each weekly origin."""
    return observations.last_observation_before_origins(
        Tables(spark, folder).targets, OriginGrid()
    )


def daily_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily weather features per site and ensemble member."""
    return standard_daily_weather(Tables(spark, folder))


def issued_daily_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily weather features for every issued weather forecast."""
    return weather.issued_daily_weather(Tables(spark, folder).weather_issues)


def member_mean_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily weather features per site, averaged over the ensemble members."""
    return weather.member_means(standard_daily_weather(Tables(spark, folder)))


def issued_weather_error(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the error of issued weather forecasts against the weather history, by lead time."""
    tables = Tables(spark, folder)
    issued = weather.issued_daily_weather(tables.weather_issues)
    return weather.issued_weather_error(issued, standard_daily_weather(tables))


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training rows dated before the case origin."""
    return features.filter_before_origin(
        standard_labelled_rows(Tables(spark, folder)), CASE_ORIGIN
    )


def expanding_training_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the expanding-window training set for every weekly origin."""
    labelled = standard_labelled_rows(Tables(spark, folder))
    return features.expanding_training_sets(labelled, OriginGrid())


def backtest_forecast_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Build the forecast inputs for each weekly origin, using historical weather."""
    tables = Tables(spark, folder)
    return features.backtest_inputs(
        tables.targets, standard_daily_weather(tables), OriginGrid()
    )


def live_forecast_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Build the live forecast inputs for each weather issue."""
    tables = Tables(spark, folder)
    return features.issued_inputs(tables.targets, tables.weather_issues)


def backtest_origin_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the training, input and output rows for each weekly origin."""
    grid = OriginGrid()
    return backtest.origin_sizes(
        backtest.backtest_rows(Tables(spark, folder), grid), grid
    )
