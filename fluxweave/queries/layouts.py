"""Queries that use optimized storage layouts. Each query populates its store first."""

from pyspark.sql import DataFrame, SparkSession

from fluxweave.config import CASE_ORIGIN
from fluxweave.operators import features
from fluxweave.operators.weather import daily_weather
from fluxweave.plans.live import requested_sites
from fluxweave.plans.site_days import SiteDayStore
from fluxweave.queries.shared import CASE_CLOCK, standard_daily_weather
from fluxweave.session import run_concurrently
from fluxweave.sources.tables import Tables
from fluxweave.sources.weather import add_to_history_store, get_history_between
from fluxweave.workspace import materialize, create_scratch_path


def requested_site_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Store weather history by site, then compute daily means for one day's requested sites."""
    tables = Tables(spark, folder)
    store_path = create_scratch_path(spark, "history")
    add_to_history_store(tables.weather_history, store_path)
    sites = materialize(
        requested_sites(tables.run_requests, CASE_CLOCK.date()).distinct(), "sites"
    )
    readings = get_history_between(
        Tables(spark, folder, history_store=store_path), sites=sites
    )
    return daily_weather(readings).join(sites, "site_id", "left_semi")


def bucketed_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Build the case origin's training set by joining co-bucketed observations and weather."""
    tables = Tables(spark, folder)
    store = SiteDayStore(spark, create_scratch_path(spark, "site_days"))
    run_concurrently(
        spark,
        lambda: store.put_targets(tables.targets),
        lambda: store.put_weather(standard_daily_weather(tables)),
    )
    return features.filter_before_origin(store.labelled_rows(), CASE_ORIGIN)


def bucketed_member_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Join each forecast member to its observation using co-bucketed tables."""
    return _build_store_with_forecasts(spark, folder).member_errors()


def bucketed_site_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each site's quantile bands and observations in one scan of co-bucketed tables."""
    return _build_store_with_forecasts(spark, folder).site_summary()


def bucketed_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every ensemble that has an observation in one scan of co-bucketed tables."""
    return _build_store_with_forecasts(spark, folder).scores()


def _build_store_with_forecasts(spark: SparkSession, folder: str) -> SiteDayStore:
    tables = Tables(spark, folder)
    store = SiteDayStore(spark, create_scratch_path(spark, "site_days"))
    run_concurrently(
        spark,
        lambda: store.put_targets(tables.targets),
        lambda: store.put_forecast(tables.model_forecasts),
    )
    return store
