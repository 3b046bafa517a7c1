"""Fit each site's ensemble once, and serve later forecast requests from the ensemble store."""

import logging
import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, lit, max_by, struct, when

from fluxweave.config import (
    FULLY_GROWN_FOREST,
    MODEL_ID,
    SEED,
    EnsembleSettings,
    RunSettings,
)
from fluxweave.functions.calendar import utc_date
from fluxweave.operators import features, weather
from fluxweave.operators.ensemble import MEMBER_KEYS, ensemble_members, format_forecast
from fluxweave.operators.many_forests import Learner
from fluxweave.operators.origins import OriginGrid
from fluxweave.operators.resampling import TRAINING_SET_KEYS, TrainingPools
from fluxweave.session import run_concurrently
from fluxweave.sources.csv_tables import csv_writer
from fluxweave.sources.ensemble_store import EnsembleStore
from fluxweave.sources.site_store import Sites, get_distinct_sites
from fluxweave.sources.submissions import write_site_forecasts
from fluxweave.sources.tables import Tables
from fluxweave.sources.weather import get_history_between, get_forecasts_issued_on
from fluxweave.workspace import materialize, short_lived_scratch

log = logging.getLogger(__name__)

_RUN_KEYS = ["origin", "site_id"]
_MEMBER = (*MEMBER_KEYS, "n_train", "nee_lag1", "point", "resid_sd", "prediction")


@dataclass(frozen=True)
class ServingResult:
    """The published ``members``, and the ``refused`` requests with their ``reason``."""

    members: DataFrame
    refused: DataFrame


def fit_ensembles(
    tables: Tables,
    sites: Sites,
    fit_day: date,
    store_path: str,
    settings: EnsembleSettings = EnsembleSettings(forest=FULLY_GROWN_FOREST),
    run: RunSettings = RunSettings(),
) -> None:
    """Fit each site's bootstrap forests on data before ``fit_day`` and save them to ``store_path``.

    Sites without training rows are skipped. If the weather history is partitioned by site, only
    the partitions of the requested sites are read.
    """
    with short_lived_scratch():
        requested_sites = materialize(get_distinct_sites(tables.spark, sites), "sites")
        daily_weather = weather.daily_weather(
            get_history_between(tables, run.history_start, fit_day, requested_sites)
        )
        filtered_dfs = (
            df.join(requested_sites, "site_id", "left_semi")
            for df in (tables.targets, daily_weather)
        )
        labelled = features.labelled_rows(*filtered_dfs, run.variable)
        pools = TrainingPools(labelled, OriginGrid.single(fit_day), per_site=True)
        learner = Learner(
            pools,
            TRAINING_SET_KEYS,
            settings.forest,
            settings.seed,
            settings.replicates,
        )
        EnsembleStore(tables.spark, store_path).save(
            learner.fit(pools.sizes()), run.variable
        )


def with_request_origin(
    requests: DataFrame, run: RunSettings = RunSettings()
) -> DataFrame:
    """Add each request's forecast ``origin``: its UTC date minus ``run.delay_days``."""
    return requests.withColumn(
        "origin", date_sub(utc_date("requested_at"), run.delay_days)
    )


def serve_from_store(
    tables: Tables,
    requests: DataFrame,
    store_path: str,
    output: str,
    seed: int = SEED,
    model_id: str = MODEL_ID,
    run: RunSettings = RunSettings(),
) -> ServingResult:
    """Serve each request with its site's latest ensemble fitted on or before its origin.

    Needs the observations and the requested weather issues, but no weather history or training.
    Writes one file per origin and site to ``<output>/site_forecasts``. Serving the same pair again,
    e.g. after a corrected issue, overwrites only that file. Refused requests are written to
    ``<output>/refused_requests`` as ``no_site``, ``before_fit``, ``no_model`` or ``no_inputs``.
    """
    store, requests = EnsembleStore(tables.spark, store_path), with_request_origin(
        requests, run
    )
    runs = materialize(requests.select(_RUN_KEYS).dropna().distinct(), "calls")
    runs = materialize(_with_ensembles(runs, store, run.variable), "runs")
    matched_runs = runs.dropna(subset="fit_id").select(*_RUN_KEYS, "fit_id", "n_train")

    origins = [day for (day,) in matched_runs.select("origin").distinct().collect()]
    targets = tables.targets.join(matched_runs, "site_id", "left_semi")
    issued = features.issued_inputs(
        targets, get_forecasts_issued_on(tables, *origins), run
    )
    inputs = materialize(
        issued.join(matched_runs, _RUN_KEYS).withColumn("lag", col("nee_lag1")),
        "inputs",
    )

    def publish_forecasts() -> DataFrame:
        point_predictions = (
            store.forests(matched_runs)
            .predict(inputs)
            .withColumnRenamed("lag", "nee_lag1")
        )
        members = materialize(
            ensemble_members(point_predictions, seed).select(*_MEMBER), "members"
        )
        forecast = format_forecast(members, model_id, run)
        write_site_forecasts(forecast, f"{output}/site_forecasts", portable=False)
        return members

    def report_refused() -> DataFrame:
        refused = materialize(_get_refused_requests(requests, runs, inputs), "refused")
        csv_writer(refused).save(f"{output}/refused_requests/{uuid.uuid4().hex[:12]}")
        for reason, count in refused.groupBy("reason").count().collect():
            log.warning("%d request(s) refused: %s", count, reason)
        return refused

    return ServingResult(
        *run_concurrently(tables.spark, publish_forecasts, report_refused)
    )


def _with_ensembles(runs: DataFrame, store: EnsembleStore, variable: str) -> DataFrame:
    """Add the ``fit_id`` and ``n_train`` of each run's ensemble, if any, and an ``early`` flag.

    A run is early if its origin precedes its site's first fit day. Sites without a fit fall back
    to the first fit day across all requested sites.
    """
    models = store.models(runs).where(col("variable") == variable)
    latest_fit = F.max(struct("fit_id", "n_train")).alias("fit")
    fits = models.groupBy("site_id", "fit_day").agg(latest_fit)
    fits = materialize(fits.join(runs, "site_id", "left_semi"), "fits")
    origin = col("origin")
    (earliest_fit_day,) = fits.agg(F.min("fit_day")).first()
    eligible_fit_day = when(col("fit_day") <= origin, col("fit_day"))
    selected_fits = (
        runs.join(fits, "site_id", "left")
        .groupBy(_RUN_KEYS)
        .agg(
            max_by("fit", eligible_fit_day).alias("fit"),
            (origin < coalesce(F.min("fit_day"), lit(earliest_fit_day))).alias("early"),
        )
    )
    return selected_fits.select(*_RUN_KEYS, "fit.*", "early")


def _get_refused_requests(
    requests: DataFrame, runs: DataFrame, inputs: DataFrame
) -> DataFrame:
    """Return the requests that cannot be served, each with its ``reason``.

    Reasons are computed once per run and materialized, so that a skew join can split a hot key
    caused by retried requests.
    """
    reason = (
        when(col("early"), "before_fit")
        .when(col("fit_id").isNull(), "no_model")
        .when(col("count").isNull(), "no_inputs")
    )
    run_status = runs.join(inputs.groupBy(_RUN_KEYS).count(), _RUN_KEYS, "left")
    run_status = materialize(
        run_status.select(*_RUN_KEYS, reason.alias("reason")).dropna(), "reasons"
    )
    reason = when(col("site_id").isNull(), "no_site").otherwise(col("reason"))
    request_status = requests.join(run_status, _RUN_KEYS, "left")
    return request_status.select(
        "request_id", *_RUN_KEYS, reason.alias("reason")
    ).dropna(subset="reason")
