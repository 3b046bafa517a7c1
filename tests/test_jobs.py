"""Tests for batch job outputs, input validation and reruns."""

import shutil
from dataclasses import replace
from datetime import date, datetime

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from fluxweave import cli, schemas
from fluxweave.config import EnsembleSettings, ForestSettings, RunSettings
from fluxweave.operators.origins import OriginGrid
from fluxweave.plans import live
from fluxweave.queries import forecasts
from fluxweave.sources.submissions import read_site_forecasts
from fluxweave.sources.tables import Tables
from fluxweave.sources.weather import write_issue_store
from tests.support import assert_same_rows, parallel_map

FAST_SETTINGS = EnsembleSettings(replicates=2, forest=ForestSettings(trees=10))
FIXED_TIME = datetime(2024, 7, 3, 23, 59)
GRID = OriginGrid(date(2024, 6, 17), date(2024, 7, 8))


def read_csv_parts(output_dir):
    paths = sorted(output_dir.rglob("part-*.csv"))
    return pd.concat(
        [pd.read_csv(path, dtype=str, keep_default_na=False) for path in paths]
    )


def test_live_run_publishes_valid_sites_and_rerun_overwrites_only_requested_sites(
    spark, odd_folder, tmp_path
):
    tables = Tables(spark, odd_folder)
    forecast_dir = tmp_path / "site_forecasts"
    sites = ["HOT", "NA", "HOT", "unknown", "", "c"]
    first_run = live.run_live_forecast(
        tables, sites, FIXED_TIME, str(tmp_path), FAST_SETTINGS
    )
    hot_file, other_file = sorted(forecast_dir.iterdir())
    assert hot_file.name == "terrestrial_daily-2024-07-01-rf_ensemble-HOT.csv"
    assert hot_file.read_text().splitlines()[0] == ",".join(schemas.FORECAST.names)
    assert_same_rows(read_site_forecasts(spark, str(forecast_dir)), first_run.forecast)
    skipped = (
        read_csv_parts(tmp_path / "skipped_sites").set_index("site_id").stage.to_dict()
    )
    assert skipped == {"unknown": "targets", "": "history", "c": "training"}

    mtimes = {path: path.stat().st_mtime_ns for path in (hot_file, other_file)}
    live.run_live_forecast(tables, ["HOT"], FIXED_TIME, str(tmp_path), FAST_SETTINGS)
    assert [
        path
        for path in forecast_dir.iterdir()
        if path.stat().st_mtime_ns != mtimes[path]
    ] == [hot_file]
    assert_same_rows(read_site_forecasts(spark, str(forecast_dir)), first_run.forecast)


def test_live_run_prunes_issue_store_partitions(spark, tables, small_folder, tmp_path):
    store_dir = tmp_path / "issues"
    run_settings = RunSettings(horizon_days=10, delay_days=0)
    write_issue_store(tables.weather_issues, str(store_dir))
    for path in set(store_dir.rglob("part-*")) - set(
        store_dir.glob("issue_date=2024-07-01/*")
    ):
        # Deliberately corrupt the test data so that reading any other partition fails the run.
        path.write_bytes(b"no Parquet")
    store_tables = Tables(spark, small_folder, str(store_dir))
    run_time = datetime(2024, 7, 1, 9)
    result = live.run_live_forecast(
        store_tables,
        tables.run_requests,
        run_time,
        str(tmp_path),
        FAST_SETTINGS,
        run_settings,
    )
    days = {row.datetime for row in result.forecast.collect()}
    assert days == {datetime(2024, 7, day) for day in range(1, 11)}


def test_live_run_requires_at_least_one_site(tables, tmp_path):
    for sites in ([], [None], tables.run_requests.where("site_id IS NULL")):
        with pytest.raises(ValueError, match="at least one site"):
            live.run_live_forecast(tables, sites, FIXED_TIME, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_request_status_is_ok_iff_live_run_would_publish(spark, odd_folder):
    tables = Tables(spark, odd_folder)
    origin = date(2024, 7, 1)
    ok_df = live.request_status(tables).where(
        (col("origin") == origin) & (col("status") == "ok")
    )
    coverage = live.site_coverage(
        live.build_live_stages(tables, tables.run_requests, origin)
    )
    published_df = coverage.where("stage = 'output' AND ok")
    assert_same_rows(ok_df.select("site_id").distinct(), published_df.select("site_id"))


def test_strict_coverage_reports_site_and_first_empty_stage(spark, odd_folder):
    tables = Tables(spark, odd_folder)
    origin = date(2024, 7, 1)
    with pytest.raises(
        live.EmptyStageError, match="site '' has no rows at stage 'history'"
    ):
        live.site_coverage(
            live.build_live_stages(tables, ["HOT", "c", ""], origin), strict=True
        )
    assert (
        live.site_coverage(
            live.build_live_stages(tables, ["HOT"], origin), strict=True
        ).count()
        == 7
    )


def test_reforecast_queries_return_no_rows_for_empty_input(spark, empty_folder):
    queries = [forecasts.rolling_reforecast, forecasts.reforecast_and_evaluate]
    assert not any(
        parallel_map(lambda query: query(spark, empty_folder).collect(), queries)
    )


def test_cli_runs_backtest_and_evaluates_its_output(
    spark, small_folder, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    path_args = ["--data", small_folder, "--output", str(tmp_path)]
    origin_args = ["--first-origin", "2024-07-01", "--last-origin", "2024-07-08"]
    cli.main(
        ["backtest", *path_args, *origin_args, "--trees", "5", "--model-id", "trial"]
    )
    cli.main(
        [
            "evaluate",
            *path_args,
            *origin_args,
            str(tmp_path / "reforecast"),
            "--format",
            "csv",
        ]
    )
    assert "trial" in set(read_csv_parts(tmp_path / "crps_by_month").model_id)
    assert "case_study" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["live", *path_args])
