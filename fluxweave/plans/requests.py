"""Batch-process a log of forecast requests, covering many origins and variables in one job."""

import logging
import uuid
import zlib
from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, date_sub, lit, when

from fluxweave import schemas
from fluxweave.config import WEATHER_FEATURES, EnsembleSettings, RunSettings
from fluxweave.functions.calendar import start_of_day, seasonal_features, utc_date
from fluxweave.operators import features, observations, weather
from fluxweave.operators.ensemble import bootstrap_ensemble, format_forecast
from fluxweave.operators.origins import OriginGrid
from fluxweave.operators.resampling import TrainingPools
from fluxweave.plans.live import LiveForecast, daily_history, earliest_rows
from fluxweave.session import run_concurrently
from fluxweave.sources.csv_tables import csv_writer
from fluxweave.sources.submissions import write_site_forecasts
from fluxweave.sources.tables import Tables
from fluxweave.sources.weather import get_forecasts_issued_on
from fluxweave.workspace import materialize

log = logging.getLogger(__name__)

_REQUEST_KEYS = ["origin", "site_id"]
_SKIPPED_SCHEMA = "origin date, site_id string, variable string, stage string"


def serve_requests(
    tables: Tables,
    output_dir: str,
    variables: Sequence[str],
    settings: EnsembleSettings = EnsembleSettings(),
    run: RunSettings = RunSettings(),
) -> LiveForecast:
    """Run the live forecast of each of ``variables`` for every requested site and origin.

    Each origin and site gets one file in ``<output_dir>/site_forecasts`` with all of its variables.
    Runs that lack data are listed under ``<output_dir>/skipped_runs`` with their first empty stage,
    and requests with a null ``site_id`` under ``<output_dir>/unnamed_requests``.
    """
    spark = tables.spark
    run_id = uuid.uuid4().hex[:12]
    has_site = col("site_id").isNotNull()
    csv_writer(tables.run_requests.where(~has_site)).save(
        f"{output_dir}/unnamed_requests/{run_id}"
    )
    origin = date_sub(utc_date("requested_at"), run.delay_days).alias("origin")
    distinct_requests = materialize(
        tables.run_requests.where(has_site).select(origin, "site_id").distinct(),
        "calls",
    )
    origins = [
        day for (day,) in distinct_requests.select("origin").distinct().collect()
    ]
    if not (origins and variables):
        return LiveForecast(
            *(spark.createDataFrame([], s) for s in (schemas.FORECAST, _SKIPPED_SCHEMA))
        )

    issued = weather.issued_daily_weather(
        get_forecasts_issued_on(tables, *origins)
    ).join(distinct_requests, _REQUEST_KEYS, "semi")
    history, issued = run_concurrently(
        spark,
        lambda: daily_history(
            tables, run.history_start, max(origins), distinct_requests
        ),
        lambda: materialize(
            issued.select(*weather.ISSUED_MEMBER_DAY_KEYS, *WEATHER_FEATURES), "issued"
        ),
    )
    forecast_variable = partial(
        _serve_variable,
        tables.targets,
        distinct_requests,
        history,
        issued.withColumns(seasonal_features("date")),
        settings,
    )
    jobs = (
        partial(forecast_variable, replace(run, variable=name))
        for name in dict.fromkeys(variables)
    )
    forecast, skipped = (
        reduce(DataFrame.unionByName, dfs)
        for dfs in zip(*run_concurrently(spark, *jobs))
    )

    write_site_forecasts(forecast, f"{output_dir}/site_forecasts", portable=False)
    csv_writer(skipped).save(f"{output_dir}/skipped_runs/{run_id}")
    for stage, count in skipped.groupBy("stage").count().collect():
        log.warning("%d run(s) have no rows at stage %r", count, stage)
    return LiveForecast(forecast, skipped)


def _serve_variable(
    targets: DataFrame,
    calls: DataFrame,
    history: DataFrame,
    issued: DataFrame,
    settings: EnsembleSettings,
    run: RunSettings,
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized forecast and the skipped runs for one variable."""
    last_observation = observations.last_observation_before(
        observations.observed_days(targets, run.variable), calls
    )
    inputs = materialize(
        features.forecast_inputs(issued, last_observation, run.horizon_days), "inputs"
    )
    labelled = materialize(
        features.labelled_rows(targets, history, run.variable), "labelled"
    )

    min_origin, max_origin = inputs.agg(F.min("origin"), F.max("origin")).first()
    grid = OriginGrid(
        min_origin or run.history_start, max_origin or run.history_start, step_days=1
    )
    # Use a different seed per variable so that noise is independent across variables.
    variable_settings = replace(
        settings, seed=settings.seed + zlib.crc32(run.variable.encode())
    )
    members = bootstrap_ensemble(
        TrainingPools(labelled, grid, per_site=True), inputs, variable_settings
    )
    forecast = materialize(format_forecast(members, settings.model_id, run), "forecast")

    coverage = calls.join(
        earliest_rows(targets, history, labelled, run.variable), "site_id", "left"
    )
    for stage, df in (("issue", issued), ("inputs", inputs)):
        coverage = coverage.join(
            df.select(*_REQUEST_KEYS, lit(True).alias(stage)).distinct(),
            _REQUEST_KEYS,
            "left",
        )
    checks = {
        "targets": col("first_observed").isNotNull(),
        "history": col("first_reading") <= start_of_day("end_date"),
        "training": col("first_labelled") < col("origin"),
        "issue": col("issue"),
        "inputs": col("inputs"),
    }
    stage = coalesce(
        *(when(~condition.eqNullSafe(True), name) for name, condition in checks.items())
    )
    coverage = coverage.withColumn("end_date", date_add("origin", run.horizon_days))
    skipped = coverage.select(
        *_REQUEST_KEYS, lit(run.variable).alias("variable"), stage.alias("stage")
    )
    return forecast, materialize(skipped.dropna(), "skipped")
