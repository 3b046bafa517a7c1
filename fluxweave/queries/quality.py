"""Data quality and forecast readiness checks on the input tables."""

from pyspark.sql import DataFrame, SparkSession

from fluxweave import schemas
from fluxweave.config import CASE_ORIGIN, HISTORY_END
from fluxweave.operators import audits, features
from fluxweave.operators.origins import OriginGrid
from fluxweave.plans import backtest, live
from fluxweave.queries.shared import CASE_CLOCK, standard_daily_weather
from fluxweave.sources.tables import Tables


def run_request_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each live forecast request with its date range and first failing check, if any."""
    return live.request_status(Tables(spark, folder), HISTORY_END)


def site_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per requested site at each stage of the live forecast."""
    tables = Tables(spark, folder)
    sites = live.requested_sites(tables.run_requests, CASE_CLOCK.date())
    return live.site_coverage(live.build_live_stages(tables, sites, CASE_ORIGIN))


def reforecast_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Report weekly backtest completion status for each model with stored forecasts."""
    tables = Tables(spark, folder)
    inputs = features.backtest_inputs(
        tables.targets, standard_daily_weather(tables), OriginGrid()
    )
    return backtest.reforecast_backlog(inputs, tables.model_forecasts)


def validate_forecast_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each stored forecast file against the submission format."""
    return audits.validate_forecast_files(Tables(spark, folder).model_forecasts)


def snap_to_weekly_origin(spark: SparkSession, folder: str) -> DataFrame:
    """Map each model's issue dates to the nearest weekly origin."""
    return audits.issue_day_offsets(Tables(spark, folder).model_forecasts, OriginGrid())


def weather_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report absent, null, duplicate and out-of-range weather readings per site and variable."""
    return audits.summarize_weather_quality(Tables(spark, folder).weather_history)


def repeated_target_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find the days with duplicate target rows for each site."""
    return audits.find_duplicate_target_days(Tables(spark, folder).targets)


def observation_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each site's flux time series."""
    return audits.find_observation_gaps(Tables(spark, folder).targets)


def observation_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find days whose flux is an outlier relative to both adjacent days."""
    return audits.find_observation_spikes(Tables(spark, folder).targets)


def site_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find case or whitespace variants of a more frequent site ID, with row counts per table."""
    tables = Tables(spark, folder)
    table_names = [
        name for name, schema in schemas.TABLES.items() if "site_id" in schema.names
    ]
    return audits.find_site_id_variants(
        {name: getattr(tables, name) for name in table_names}
    )


def training_row_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows before the case origin that are excluded from training, by site and reason."""
    tables = Tables(spark, folder)
    weather_df = standard_daily_weather(tables, end=CASE_ORIGIN)
    return features.training_row_attrition(tables.targets, weather_df, CASE_ORIGIN)
