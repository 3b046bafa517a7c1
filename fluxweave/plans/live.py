"""The live forecast: per-site forests trained on the history and applied to the latest weather."""

import logging
import uuid
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    col,
    date_add,
    date_sub,
    lit,
    min_by,
    when,
)

from fluxweave.config import WEATHER_FEATURES, EnsembleSettings, RunSettings
from fluxweave.functions import calendar
from fluxweave.operators import features, observations, weather
from fluxweave.operators.ensemble import bootstrap_ensemble, format_forecast
from fluxweave.operators.origins import OriginGrid, with_origin
from fluxweave.operators.resampling import TrainingPools
from fluxweave.session import run_concurrently
from fluxweave.sources.csv_tables import csv_writer
from fluxweave.sources.site_store import Sites, get_distinct_sites
from fluxweave.sources.submissions import write_site_forecasts
from fluxweave.sources.tables import Tables
from fluxweave.sources.weather import get_history_between, get_forecasts_issued_on
from fluxweave.workspace import materialize

log = logging.getLogger(__name__)

# A site gets a forecast only if it has rows at every one of these stages.
STAGES = (
    "targets",
    "history",
    "training",
    "last_observation",
    "issue",
    "inputs",
    "output",
)


class EmptyStageError(ValueError):
    """A requested site has no rows at some stage."""


@dataclass(frozen=True)
class LiveForecast:
    """The published ``forecast``, and the ``skipped`` sites with their first empty ``stage``."""

    forecast: DataFrame
    skipped: DataFrame


@dataclass(frozen=True)
class LiveStages:
    """The rows of the requested ``sites`` at each stage of one live forecast."""

    sites: DataFrame
    targets: DataFrame
    history: DataFrame
    training: DataFrame
    last_observation: DataFrame
    issue: DataFrame
    inputs: DataFrame


def build_live_stages(
    tables: Tables,
    sites: Sites,
    origin: date,
    run: RunSettings = RunSettings(),
    kept_days: DataFrame | None = None,
) -> LiveStages:
    """Build every stage that precedes model training, reading each weather table once.

    ``sites`` is a collection of ids or a table with a ``site_id``; nulls and duplicates are ignored.
    Pass the output of a ``DailyWeatherStream`` as ``kept_days`` to avoid re-aggregating the history.
    """
    # Materialize the sites so the optimizer has size statistics when planning joins.
    requested = materialize(get_distinct_sites(tables.spark, sites), "sites")

    def filter_sites(df: DataFrame) -> DataFrame:
        # A list is pushed down to the scans as a filter. A table is joined after aggregation, unless
        # Spark finds it small enough to broadcast; so raw readings are never shuffled.
        if isinstance(sites, DataFrame):
            return df.join(requested, "site_id", "left_semi")
        return df.where(col("site_id").isin(*sites))

    def aggregate_daily(readings: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        daily = weather.with_daily_features(
            filter_sites(weather.daily_sums(readings, keys))
        )
        materialized = materialize(
            daily.select(*keys, "n_readings", *WEATHER_FEATURES), "daily"
        )
        return materialized.withColumns(calendar.seasonal_features("date"))

    targets = filter_sites(tables.targets)
    end = origin + timedelta(days=run.horizon_days)

    def load_history() -> DataFrame:
        if kept_days is None:
            readings = get_history_between(tables, run.history_start, end, requested)
            return aggregate_daily(readings, weather.MEMBER_DAY_KEYS)
        daily = filter_sites(kept_days).where(
            col("date").between(run.history_start, end)
        )
        return daily.withColumns(calendar.seasonal_features("date"))

    history, weather_forecast = run_concurrently(
        tables.spark,
        load_history,
        lambda: aggregate_daily(
            with_origin(get_forecasts_issued_on(tables, origin)),
            weather.ISSUED_MEMBER_DAY_KEYS,
        ),
    )
    last_observation = observations.last_observation_before_origins(
        targets, OriginGrid.single(origin), run.variable
    )
    return LiveStages(
        sites=requested,
        targets=observations.drop_missing_observations(
            observations.series(targets, run.variable)
        ),
        history=history,
        training=features.filter_before_origin(
            features.labelled_rows(targets, history, run.variable), origin
        ),
        last_observation=last_observation,
        issue=weather_forecast,
        inputs=features.forecast_inputs(
            weather_forecast, last_observation, run.horizon_days
        ),
    )


def site_coverage(
    stages: LiveStages,
    replicates: int = EnsembleSettings.replicates,
    strict: bool = False,
) -> DataFrame:
    """Count ``n_rows`` for every site at each of the ``STAGES``, flagging non-zero counts as ``ok``.

    With ``strict``, an empty stage raises ``EmptyStageError`` instead.
    """
    one, n_readings = lit(1), col("n_readings")
    count_specs = {
        "targets": (stages.targets, one),
        "history": (stages.history, n_readings),
        "training": (stages.training, one),
        "last_observation": (stages.last_observation, one),
        "issue": (stages.issue, n_readings),
        "inputs": (stages.inputs, one),
    }
    stage_counts = (
        df.select("site_id", n.alias(stage)) for stage, (df, n) in count_specs.items()
    )
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    by_site = reduce(union, stage_counts, stages.sites).groupBy("site_id")
    counts = by_site.agg(*(F.sum(stage).alias(stage) for stage in count_specs))
    counts = counts.withColumn(
        "output", when(counts.training > 0, replicates * counts.inputs)
    )
    coverage = counts.fillna(0).unpivot("site_id", STAGES, "stage", "n_rows")
    coverage = coverage.withColumn("ok", col("n_rows") > 0)
    if strict and (
        failure := first_empty_stages(coverage).orderBy("step", "site_id").first()
    ):
        raise EmptyStageError(
            f"site {failure.site_id!r} has no rows at stage {failure.stage!r}"
        )
    return coverage


def first_empty_stages(coverage: DataFrame) -> DataFrame:
    """Return the first empty ``stage`` and its 1-based ``step`` for each site with no forecast."""
    step = array_position(lit(list(STAGES)), col("stage"))
    empty_by_site = coverage.where(~col("ok")).groupBy("site_id")
    return empty_by_site.agg(
        F.min(step).alias("step"), min_by("stage", step).alias("stage")
    )


def requested_sites(requests: DataFrame, day: date) -> DataFrame:
    """Return the sites requested on the given UTC day."""
    return (
        requests.where(calendar.in_date_range("requested_at", day))
        .select("site_id")
        .dropna()
    )


def run_live_forecast(
    tables: Tables,
    sites: Sites,
    run_time: datetime,
    output_dir: str,
    settings: EnsembleSettings = EnsembleSettings(),
    run: RunSettings = RunSettings(),
    kept_days: DataFrame | None = None,
) -> LiveForecast:
    """Forecast ``sites`` from the origin derived from ``run_time``, and publish one CSV per site.

    Files go to ``<output_dir>/site_forecasts``, where a rerun overwrites only its own sites' files.
    A site that lacks data is skipped without failing the others. Each run lists such sites in its
    own directory under ``<output_dir>/skipped_sites``, so runs for different sites may be concurrent.
    """
    if isinstance(sites, DataFrame):
        has_no_sites = sites.select("site_id").dropna().isEmpty()
    else:
        has_no_sites = all(site is None for site in sites)
    if has_no_sites:
        raise ValueError("a live forecast needs at least one site")

    origin = calendar.get_live_origin(run_time, run.delay_days)
    stages = build_live_stages(tables, sites, origin, run, kept_days)
    pools, inputs = run_concurrently(
        tables.spark,
        lambda: TrainingPools(
            stages.training, OriginGrid.single(origin), per_site=True
        ),
        lambda: materialize(stages.inputs, "inputs"),
    )

    def publish() -> DataFrame:
        members = bootstrap_ensemble(pools, inputs, settings)
        forecast = materialize(
            format_forecast(members, settings.model_id, run), "forecast"
        )
        write_site_forecasts(forecast, f"{output_dir}/site_forecasts", portable=False)
        return forecast

    def report_skipped() -> DataFrame:
        coverage = site_coverage(replace(stages, training=pools.rows, inputs=inputs))
        run_columns = (
            calendar.clock_time(run_time).alias("clock"),
            lit(origin).alias("origin"),
        )
        skipped = first_empty_stages(coverage).select(*run_columns, "site_id", "stage")
        skipped = materialize(skipped, "skipped")
        csv_writer(skipped).save(
            f"{output_dir}/skipped_sites/{origin}-{uuid.uuid4().hex[:12]}"
        )
        for stage, count in skipped.groupBy("stage").count().collect():
            log.warning(
                "origin %s: %d site(s) have no rows at stage %r", origin, count, stage
            )
        return skipped

    return LiveForecast(*run_concurrently(tables.spark, publish, report_skipped))


def request_status(
    tables: Tables, training_end: date = date.max, run: RunSettings = RunSettings()
) -> DataFrame:
    """Return the forecast window and the first failing check for every live forecast request.

    Data available before one origin is also available before all later ones. So each input is
    aggregated to its earliest day per site, and requests are never joined to raw rows. Retries are
    evaluated once. Weather after the midnight of ``training_end`` produces no training rows.
    """
    daily = daily_history(tables, run.history_start, training_end)
    labelled = features.labelled_rows(tables.targets, daily, run.variable)
    earliest_by_site = earliest_rows(tables.targets, daily, labelled, run.variable)

    # A training row implies an earlier observation, so the inputs check only needs complete weather.
    in_horizon = calendar.in_horizon(
        calendar.lead_time("date", "origin"), run.horizon_days
    )
    weather_forecasts = weather.issued_daily_weather(tables.weather_issues).groupBy(
        "origin", "site_id"
    )
    weather_forecasts = weather_forecasts.agg(
        bool_or(in_horizon & weather.has_weather()).alias("has_inputs")
    )

    origin = date_sub(calendar.utc_date("requested_at"), run.delay_days)
    requests = tables.run_requests.select(
        "request_id",
        "site_id",
        origin.alias("origin"),
        date_add(origin, run.horizon_days).alias("end_date"),
    )
    checks = {
        "no_targets": col("first_observed").isNotNull(),
        "no_history": col("first_reading") <= calendar.start_of_day("end_date"),
        "no_training": col("first_labelled") < col("origin"),
        "no_issue": col("has_inputs").isNotNull(),
        "no_inputs": col("has_inputs"),
    }
    failures = (
        when(~condition.eqNullSafe(True), status)
        for status, condition in checks.items()
    )
    join_keys = ["origin", "site_id"]
    distinct_requests = (
        requests.drop("request_id")
        .dropna()
        .distinct()
        .join(earliest_by_site, "site_id", "left")
    )
    statuses = distinct_requests.join(weather_forecasts, join_keys, "left").withColumn(
        "status", coalesce(*failures, lit("ok"))
    )
    with_status = requests.join(
        materialize(statuses.select(*join_keys, "status"), "statuses"),
        join_keys,
        "left",
    )
    return with_status.select(
        *requests.columns, coalesce("status", lit("no_site")).alias("status")
    )


def daily_history(
    tables: Tables, start: date, training_end: date, sites: DataFrame | None = None
) -> DataFrame:
    """Materialize daily weather per member, with each day's ``first_reading`` timestamp.

    Readings after the midnight of ``training_end`` contribute only to that timestamp. Pass a
    materialized table as ``sites`` to restrict the result to those sites.
    """
    in_training_period = col("datetime") <= calendar.clock_time(training_end)
    readings = get_history_between(tables, start, date.max, sites)
    readings = readings.withColumn(
        "prediction", when(in_training_period, col("prediction"))
    )
    sums = weather.daily_sums(readings, first_reading=F.min("datetime"))
    daily = weather.with_daily_features(
        sums.join(sites, "site_id", "left_semi") if sites else sums
    )
    return materialize(
        daily.select(*weather.MEMBER_DAY_KEYS, "first_reading", *WEATHER_FEATURES),
        "daily",
    )


def earliest_rows(
    targets: DataFrame, daily: DataFrame, labelled: DataFrame, variable: str
) -> DataFrame:
    """Return when each observed site has its first observation, weather reading and labelled row."""
    sources = {
        "first_observed": (
            observations.drop_missing_observations(
                observations.series(targets, variable)
            ),
            "date",
        ),
        "first_reading": (daily, "first_reading"),
        "first_labelled": (labelled, "date"),
    }
    earliest_dfs = (
        df.groupBy("site_id").agg(F.min(column).alias(name))
        for name, (df, column) in sources.items()
    )
    return reduce(lambda left, right: left.join(right, "site_id", "left"), earliest_dfs)
