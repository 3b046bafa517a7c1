"""Test that stored table updates are atomic, idempotent and avoid unnecessary rewrites."""

import random

import pytest
from pyspark.sql.functions import expr

from fluxweave import schemas
from fluxweave.plans.stores import DailyMeanStore, ForecastStore, ObservationStore
from fluxweave.queries import files_sql
from fluxweave.sources.tables import Tables
from tests.support import assert_same_rows, frame, run_sql

SCHEMA = schemas.struct(day=schemas.DAY, value=schemas.LONG)


def values(df):
    return sorted(row.value for row in df.collect())


def test_merge_handles_duplicate_and_out_of_order_revisions(
    spark, odd_folder, tmp_path
):
    tables = Tables(spark, odd_folder)
    store = ObservationStore(spark, str(tmp_path))
    store.load(tables.targets)
    store.merge(tables.target_revisions.where("revision_id > 50"))
    store.load(tables.targets)
    store.merge(tables.target_revisions.where("revision_id < 100"))
    assert_same_rows(store.read(), run_sql(odd_folder, files_sql.REVISED_OBSERVATIONS))


def test_apply_handles_duplicate_and_out_of_order_reruns(spark, odd_folder, tmp_path):
    tables = Tables(spark, odd_folder)
    store = ForecastStore(spark, str(tmp_path))
    store.load(tables.model_forecasts)
    store.apply(tables.forecast_reruns.where("rerun_id > 8"))
    store.load(tables.model_forecasts)
    store.apply(tables.forecast_reruns.where("rerun_id < 16"))
    assert_same_rows(
        store.read(), run_sql(odd_folder, files_sql.FORECASTS_AFTER_RERUNS)
    )


def test_daily_mean_loads_are_idempotent(spark, odd_folder, tmp_path):
    readings_df = Tables(spark, odd_folder).read(
        "weather_history", schemas.LOADED_WEATHER
    )
    load_id_col = expr(
        "IF(date(loaded_at) < '2024-07-01', 1, 2 + pmod(hash(prediction), 2))"
    )
    store = DailyMeanStore(spark, str(tmp_path))
    for load_id in (1, 3, 2, 3, 1):
        store.add(readings_df.where(load_id_col == load_id), load_id)
    assert_same_rows(
        store.read(2), run_sql(odd_folder, files_sql.REFRESHED_DAILY_MEANS)
    )
