"""Test request serving, carbon budgets, blending, site validation and the score archive."""

import math
from dataclasses import replace
from datetime import datetime
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, explode, lit

from fluxweave import schemas
from fluxweave.config import EnsembleSettings, ForestSettings
from fluxweave.operators import blending
from fluxweave.plans import live, requests, score_archive
from fluxweave.queries import features_sql, files_sql, studies
from fluxweave.queries.shared_sql import OBSERVED
from fluxweave.sources.tables import Tables
from tests.support import assert_same_rows, frame, parallel_map, run_sql

FAST_SETTINGS = EnsembleSettings(replicates=2, forest=ForestSettings(trees=10))


def test_served_requests_match_live_runs_for_same_sites_and_dates(
    spark, small_folder, tmp_path
):
    # The sample has no heat flux data before its weather issues, so substitute carbon flux.
    carbon_flux_df = Tables(spark, small_folder).targets.where("variable = 'nee'")
    targets_df = carbon_flux_df.withColumn("variable", explode(lit(["nee", "le"])))
    tables = Tables(spark, small_folder, targets=targets_df)
    result = requests.serve_requests(
        tables, str(tmp_path), ["nee", "le"], FAST_SETTINGS, studies.TRIAL
    )
    file_row_counts = (
        result.forecast.groupBy("reference_datetime", "site_id").count().collect()
    )
    assert len(file_row_counts) == len(list((tmp_path / "site_forecasts").iterdir()))
    heat_flux_keys_df = result.forecast.where("variable = 'le'").select(
        "reference_datetime", "site_id"
    )
    origin, site = min(heat_flux_keys_df.collect())
    (n_rows,) = (count for *key, count in file_row_counts if key == [origin, site])
    filename = f"terrestrial_daily-{origin.date()}-rf_ensemble-{site}.csv"
    written_pdf = pd.read_csv(tmp_path / "site_forecasts" / filename)
    assert (len(written_pdf), set(written_pdf.variable)) == (n_rows, {"nee", "le"})

    run_time = datetime.fromordinal(origin.toordinal() + 1)
    run_settings = replace(studies.TRIAL, variable="le")
    sites = live.requested_sites(tables.run_requests, run_time.date())
    live_result = live.run_live_forecast(
        tables, sites, run_time, str(tmp_path / "live"), FAST_SETTINGS, run_settings
    )
    forecast_df = result.forecast.where(
        f"variable = 'le' AND reference_datetime = '{origin}'"
    )
    assert_same_rows(
        forecast_df.drop("prediction"), live_result.forecast.drop("prediction")
    )
    skipped_df = result.skipped.where(f"variable = 'le' AND origin = '{origin.date()}'")
    assert_same_rows(
        skipped_df.select("site_id", "stage"),
        live_result.skipped.select("site_id", "stage"),
    )

    members_pdf = result.forecast.toArrow().to_pandas()
    assert np.isfinite(members_pdf.prediction).all()
    daily_predictions = members_pdf.groupby(
        ["variable", "reference_datetime", "site_id", "datetime"]
    ).prediction
    ground_truth = (
        f"SELECT site_id, datetime::TIMESTAMP AS datetime, observation FROM {OBSERVED}"
    )
    ground_truth = run_sql(small_folder, ground_truth).to_pandas()
    for _, group in (
        daily_predictions.mean().reset_index().merge(ground_truth).groupby("variable")
    ):
        history_pdf = ground_truth[
            ground_truth.datetime < group.reference_datetime.min()
        ]
        baseline = group.site_id.map(history_pdf.groupby("site_id").observation.mean())
        assert math.dist(group.prediction, group.observation) < math.dist(
            baseline, group.observation
        )

    site_requests_df = tables.run_requests.where(col("site_id") == site)
    site_tables = Tables(
        spark, small_folder, targets=targets_df, run_requests=site_requests_df
    )
    site_result = requests.serve_requests(
        site_tables, str(tmp_path / "again"), ["le"], FAST_SETTINGS, studies.TRIAL
    )
    expected_df = result.forecast.where(
        (col("site_id") == site) & (col("variable") == "le")
    )
    assert_same_rows(site_result.forecast, expected_df)


def test_carbon_budget_keeps_observations_fills_gaps_and_accumulates_totals(
    spark, small_folder
):
    budget_df = studies.gap_filled_carbon_budget(spark, small_folder)
    expected_sql = f"""
        SELECT site_id, date, observation,
               CASE WHEN observation IS NOT NULL THEN 'observed'
                    WHEN fit AND count(observation) OVER (PARTITION BY site_id, fit) > 0
                    THEN 'filled' ELSE 'open' END AS source
        FROM (SELECT site_id, unnest(generate_series(min(datetime), max(datetime), INTERVAL 1 DAY))
                     ::DATE AS date FROM {OBSERVED} GROUP BY site_id)
        LEFT JOIN (SELECT * RENAME (datetime AS date) FROM {OBSERVED}) USING (site_id, date)
        LEFT JOIN (SELECT *, {features_sql.HAS_WEATHER} AS fit
                   FROM ({features_sql.MEMBER_MEAN_WEATHER})) USING (site_id, date)"""
    observation_expr = "IF(source = 'observed', nee, NULL) AS observation"
    actual_df = budget_df.selectExpr("site_id", "date", observation_expr, "source")
    assert_same_rows(actual_df, run_sql(small_folder, expected_sql))
    daily_pdf = (
        budget_df.selectExpr("*", "year(date) AS year").orderBy("date").toPandas()
    )
    assert (
        daily_pdf.nee.isna() == (daily_pdf.source == "open")
    ).all() and "filled" in set(daily_pdf.source)
    expected_totals = daily_pdf.fillna(0).groupby(["site_id", "year"]).nee.cumsum()
    np.testing.assert_allclose(daily_pdf.year_total, expected_totals, atol=1e-9)


def test_gap_fills_stay_in_site_range_and_beat_site_mean_on_late_observations(
    spark, medium_folder
):
    training_stats_sql = f"""
        SELECT site_id, min(observation) AS low, max(observation) AS high, avg(observation) AS naive
        FROM (SELECT * RENAME (datetime AS date) FROM {OBSERVED})
        JOIN ({features_sql.MEMBER_MEAN_WEATHER}) USING (site_id, date)
        WHERE {features_sql.HAS_WEATHER} GROUP BY site_id"""
    filled_df = studies.gap_filled_carbon_budget(spark, medium_folder).where(
        "source = 'filled'"
    )
    filled_pdf = filled_df.toPandas().merge(
        run_sql(medium_folder, training_stats_sql).to_pandas(), how="left"
    )
    assert filled_pdf.nee.between(filled_pdf.low, filled_pdf.high).all()
    revised_pdf = run_sql(medium_folder, files_sql.REVISED_OBSERVATIONS).to_pandas()
    late_pdf = filled_pdf.merge(
        revised_pdf[revised_pdf.variable == "nee"].dropna(subset="observation")
    )
    assert len(late_pdf) > 30
    assert math.dist(late_pdf.nee, late_pdf.observation) < math.dist(
        late_pdf.naive, late_pdf.observation
    )


def test_unseen_site_predictions_outperform_training_mean(spark, small_folder):
    validation_df = studies.unseen_site_validation(spark, small_folder)
    expected_sql = f"""
        WITH dealt AS (SELECT row_id, observation,
                              ((dense_rank() OVER (ORDER BY site_id) - 1) % 5 + 1)::INTEGER AS fold
                       FROM ({features_sql.LABELLED_ROWS}))
        SELECT row_id, fold, (SELECT avg(observation) FROM dealt WHERE fold <> own.fold)
               AS training_mean FROM dealt AS own"""
    assert_same_rows(
        validation_df.select("row_id", "fold", "training_mean"),
        run_sql(small_folder, expected_sql),
    )
    mse_exprs = [
        f"avg(pow({column} - observation, 2))"
        for column in ("prediction", "training_mean")
    ]
    forest_mse, baseline_mse = validation_df.selectExpr(mse_exprs).first()
    assert forest_mse < baseline_mse / 2


def test_blends_match_grid_search_over_integrated_mixture_crps(spark):
    rng = np.random.default_rng(1)
    points = np.arange(-15, 15, 0.001) + 0.0005
    days = ["2024-07-01", "2024-07-02", "2024-07-03"]
    model_rows = []
    baseline_rows = []
    target_rows = []
    gram_by_day = {}
    for day, site in product(days, "ABCDEFGH"):
        y, mu, *members = rng.normal(size=9).round(2).tolist()
        components = {
            ("model", "ensemble"): dict(enumerate([*members[:4], None])),
            ("persistenceRW", "ensemble"): dict(enumerate(members[4:])),
            ("climatology", "normal"): {"mu": mu, "sigma": 1.0},
        }
        for (model, family), values in components.items():
            cell = "p", model, day, day, "P1D", site, family
            rows = [
                (*cell, str(parameter), "nee", value)
                for parameter, value in values.items()
            ]
            (model_rows if model == "model" else baseline_rows).extend(rows)
        target_rows.append((site, day, "nee", y, len(target_rows)))
        member_cdfs = points >= np.array(members)[:, None]
        normal_cdf = [
            (1 + math.erf((point - mu) / math.sqrt(2))) / 2 for point in points
        ]
        cdf_errors = np.array(
            [member_cdfs[:4].mean(axis=0), normal_cdf, member_cdfs[4:].mean(axis=0)]
        ) - (points >= y)
        gram_by_day[day] = (
            gram_by_day.get(day, 0) + cdf_errors @ cdf_errors.T * 0.001 / 8
        )

    forecast_dfs = (
        frame(spark, schemas.FORECAST, rows) for rows in (model_rows, baseline_rows)
    )
    blends_df = blending.blend_with_baselines(
        *forecast_dfs, frame(spark, schemas.TARGETS, target_rows)
    )
    first_row, *later_rows = blends_df.orderBy("origin").collect()
    assert (first_row.n_past, first_row.w_model, first_row.past_crps) == (0, 1, None)
    grid = (
        np.array([(a, b, 200 - a - b) for a in range(201) for b in range(201 - a)])
        / 200
    )
    for n_days, row in enumerate(later_rows, start=1):
        past_gram = sum(gram_by_day[day] for day in days[:n_days]) / n_days
        current_gram = gram_by_day[days[n_days]]
        weights = np.array([row[name] for name in blending.WEIGHT_COLUMNS])
        min_crps = ((grid @ past_gram) * grid).sum(axis=1).min()
        assert (row.n_cells, row.n_past) == (8, 8 * n_days) and weights.min() >= 0
        actual = [
            weights.sum(),
            row.past_crps,
            weights @ past_gram @ weights,
            row.model_crps,
            row.blend_crps,
        ]
        assert actual == pytest.approx(
            [
                1,
                min_crps,
                min_crps,
                current_gram[0, 0],
                weights @ current_gram @ weights,
            ],
            rel=1e-4,
        )


def test_archive_rerun_overwrites_only_requested_partitions_and_logs_missing_variables(
    tables, tmp_path, caplog
):
    score_archive.build_score_archive(tables, str(tmp_path), variables=["nee", "le"])
    original_files = set(tmp_path.rglob("part-*"))
    score_archive.build_score_archive(tables, str(tmp_path), variables=["le", "absent"])
    assert {path.parent.name for path in original_files if not path.exists()} == {
        "variable=le"
    }
    assert "variable 'absent' has no forecasts" in caplog.text


def test_studies_handle_empty_and_edge_case_tables(spark, empty_folder, odd_folder):
    queries = [
        studies.serve_forecast_requests,
        studies.gap_filled_carbon_budget,
        studies.blend_with_baselines,
        studies.unseen_site_validation,
    ]
    cases = list(product([empty_folder, odd_folder], queries))
    results = parallel_map(lambda case: case[1](spark, case[0]).collect(), cases)
    assert not any(results[: len(queries)])
