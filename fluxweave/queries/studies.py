"""Downstream forecast and model queries: carbon budgets, blending, archiving and validation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fluxweave import schemas
from fluxweave.config import HISTORY_END, HISTORY_START, RunSettings
from fluxweave.operators import blending, leakage, outlook
from fluxweave.operators.origins import OriginGrid
from fluxweave.plans import budget, requests, score_archive, validation
from fluxweave.queries.shared import standard_daily_weather, standard_labelled_rows
from fluxweave.sources.tables import Tables, conform_to_schema, filter_time_range
from fluxweave.workspace import create_scratch_path

TRIAL = RunSettings(
    project_id="flux_trial",
    history_start=date(2022, 12, 20),
    horizon_days=30,
    delay_days=1,
)


def serve_forecast_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast carbon and heat flux for every request in the log, using the ``TRIAL`` settings."""
    tables = Tables(spark, folder)
    output_path = create_scratch_path(spark, "requests")
    return requests.serve_requests(
        tables, output_path, ["nee", "le"], run=TRIAL
    ).forecast


def build_score_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the scores of all current forecasts, joined with their published scores."""
    return score_archive.build_score_archive(
        Tables(spark, folder), create_scratch_path(spark, "archive")
    )


def gap_filled_carbon_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each site's gap-filled daily flux and its year-to-date total."""
    tables = Tables(spark, folder)
    output_path = create_scratch_path(spark, "budget")
    return budget.carbon_budget(
        tables.targets, standard_daily_weather(tables), output_path
    )


def blend_with_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether blending with both baselines, using the best past weights, improves each model."""
    tables = Tables(spark, folder)
    forecasts = tables.model_forecasts, tables.baseline_forecasts
    return blending.blend_with_baselines(*forecasts, tables.targets)


def unseen_site_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each labelled row using a pooled forest trained with that row's site held out."""
    labelled_df = standard_labelled_rows(Tables(spark, folder))
    return validation.validate_on_unseen_sites(
        labelled_df, create_scratch_path(spark, "validation")
    )


def backtest_leakage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the training rows per weekly origin that depend on weather loaded after that origin."""
    tables = Tables(spark, folder)
    history_df = filter_time_range(
        tables.raw("weather_history"), "datetime", HISTORY_START, HISTORY_END
    )
    readings_df = conform_to_schema(history_df, schemas.LOADED_WEATHER)
    return leakage.leakage_audit(tables.targets, readings_df, OriginGrid())


def cumulative_carbon_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stored forecast's cumulative carbon balance over the next one to five weeks."""
    tables = Tables(spark, folder)
    return outlook.cumulative_outlook(tables.model_forecasts, tables.targets)
