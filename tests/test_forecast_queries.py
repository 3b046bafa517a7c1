"""Tests that forecast queries return exactly the expected rows and have skill on held-out days."""

import math

import numpy as np
import pandas as pd
import pytest

from fluxweave.operators.features import INPUT_KEYS
from fluxweave.queries import features_sql, forecasts, forecasts_sql, streams
from fluxweave.queries.shared_sql import OBSERVED
from tests.support import assert_same_rows, parallel_map, run_sql

ORIGIN_FILTER = "origin = DATE '2024-07-01'"
TRAINED_SITES_FILTER = f"site_id IN (SELECT site_id FROM ({features_sql.TRAINING_SET}))"
REPLICATES_SQL = "unnest(range(1, 6))::INTEGER AS boot_id"
LIVE_INPUTS_SQL = f"({features_sql.LIVE_FORECAST_INPUTS})"
LABELLED_ROWS_SQL = f"""SELECT row_id, site_id, date, date >= DATE '2024-07-01' AS held_out, observation
               FROM ({features_sql.LABELLED_ROWS})"""

# Expected rows for each query, limited to columns that do not depend on random sampling.
EXPECTED_ROWS_SQL = {
    forecasts.live_forecast: f"""
        SELECT 'flux_challenge' AS project_id, 'rf_ensemble' AS model_id,
               date::TIMESTAMP AS datetime, origin::TIMESTAMP AS reference_datetime,
               'P1D' AS duration, site_id, 'ensemble' AS family,
               'm' || parameter || '_b' || unnest(range(1, 6)) AS parameter, 'nee' AS variable
        FROM {LIVE_INPUTS_SQL} WHERE {ORIGIN_FILTER} AND {TRAINED_SITES_FILTER}""",
    forecasts.issued_weather_reforecast: f"""
        SELECT {", ".join(INPUT_KEYS)}, {REPLICATES_SQL}, lead_time FROM {LIVE_INPUTS_SQL}
        WHERE origin IN (SELECT origin FROM ({features_sql.EXPANDING_TRAINING_SETS}))""",
    forecasts.bootstrap_ensemble: f"""
        SELECT site_id, date, parameter, {REPLICATES_SQL}
        FROM ({features_sql.BACKTEST_FORECAST_INPUTS}) WHERE {ORIGIN_FILTER}""",
    forecasts.forecast_from_stored_ensembles: forecasts_sql.SERVED_INPUTS,
    forecasts.pooled_forest_predictions: LABELLED_ROWS_SQL,
    forecasts.site_forest_predictions: f"{LABELLED_ROWS_SQL} WHERE {TRAINED_SITES_FILTER}",
    forecasts.recursive_forecast: f"""
        SELECT site_id, parameter, date, lead_time,
               row_number() OVER (PARTITION BY site_id, parameter ORDER BY date)::INTEGER AS step
        FROM {LIVE_INPUTS_SQL} WHERE {ORIGIN_FILTER}""",
    streams.stream_issue_forecasts: f"""
        SELECT * EXCLUDE (lead_time) FROM {LIVE_INPUTS_SQL} WHERE origin >= DATE '2024-07-01'""",
}


@pytest.mark.parametrize("query", EXPECTED_ROWS_SQL)
def test_forecast_is_complete_and_beats_training_mean_baseline(
    spark, small_folder, odd_folder, empty_folder, query
):
    def run_and_check(data_dir):
        result = query(spark, data_dir).toArrow()
        expected = run_sql(data_dir, EXPECTED_ROWS_SQL[query])
        assert_same_rows(result.select(expected.column_names), expected)
        assert np.isfinite(result["prediction"]).all()
        return result.to_pandas().rename(columns={"date": "datetime"})

    predictions, _, _ = parallel_map(
        run_and_check, [small_folder, odd_folder, empty_folder]
    )
    held_out = run_sql(
        small_folder, f"FROM {OBSERVED} WHERE datetime >= '2024-07-01'"
    ).to_pandas()
    predictions["datetime"] = pd.to_datetime(predictions.datetime).dt.date
    means = predictions.groupby(
        ["site_id", "datetime"], as_index=False
    ).prediction.mean()
    joined = means.merge(held_out)
    training_mean = np.mean(
        run_sql(small_folder, features_sql.TRAINING_SET)["observation"]
    )
    mse = np.mean((joined.prediction - joined.observation) ** 2)
    # Errors compound in a recursive forecast, so it improves less on the baseline.
    max_mse_ratio = 1 if query is forecasts.recursive_forecast else 0.5
    assert mse < max_mse_ratio * np.mean((training_mean - joined.observation) ** 2)


def test_ensemble_spread_includes_weather_bootstrap_and_residual_noise(
    spark, small_folder
):
    members = forecasts.bootstrap_ensemble(spark, small_folder).toArrow().to_pandas()
    assert members.groupby(["site_id", "date", "boot_id"]).point.nunique().mean() > 2
    assert (
        members.groupby(["site_id", "date", "parameter"]).point.nunique() == 5
    ).all()
    assert (members.groupby("boot_id").resid_sd.nunique() == 1).all()
    noise = (members.prediction - members.point) / members.resid_sd
    assert (noise.mean(), noise.std()) == pytest.approx(
        (0, 1), abs=5 / math.sqrt(len(noise))
    )


@pytest.mark.parametrize(
    "query", [forecasts.bootstrap_pooled, forecasts.bootstrap_by_site]
)
def test_bootstrap_returns_five_times_the_training_rows(
    spark, odd_folder, empty_folder, query
):
    def check_row_count(data_dir):
        samples = query(spark, data_dir).toArrow().to_pandas()
        train = run_sql(data_dir, features_sql.TRAINING_SET).to_pandas()
        assert len(samples) == len(samples.merge(train)) == 5 * len(train)

    parallel_map(check_row_count, [odd_folder, empty_folder])


def test_lag_is_most_important_feature_in_pooled_forest(
    spark, small_folder, empty_folder
):
    importances, empty_result = parallel_map(
        lambda data_dir: forecasts.forest_feature_importance(spark, data_dir).collect(),
        [small_folder, empty_folder],
    )
    assert (len(importances), empty_result) == (6, [])
    assert max(importances, key=lambda row: row.importance).feature == "nee_lag1"


def run_and_check_sql_columns(spark, query, sql, data_dirs):
    """Return the query result for each dataset after checking the columns that ``sql`` selects."""

    def run_and_check(data_dir):
        result = query(spark, data_dir).toArrow()
        expected = run_sql(data_dir, sql)
        assert_same_rows(result.select(expected.column_names), expected)
        return result.to_pandas()

    return parallel_map(run_and_check, data_dirs)


@pytest.fixture
def folders(small_folder, odd_folder, empty_folder):
    return small_folder, odd_folder, empty_folder


def test_replicate_weights_sum_to_training_set_size(spark, folders):
    sql = forecasts_sql.REPLICATED_TRAINING_ROWS
    for result in run_and_check_sql_columns(
        spark, forecasts.bootstrap_weights, sql, folders
    ):
        assert (result.groupby("boot_id").weight.mean() == 1).all()


def test_correlations_are_within_confidence_intervals(spark, folders):
    sql = forecasts_sql.FEATURE_CORRELATIONS
    result, _, _ = run_and_check_sql_columns(
        spark, forecasts.feature_correlation_intervals, sql, folders
    )
    assert result.correlation.between(result.lower, result.upper).all()


def test_fully_grown_trees_have_much_lower_training_error_than_oob_error(
    spark, folders
):
    sql = (
        f"SELECT row_id, site_id, date, observation FROM ({features_sql.TRAINING_SET})"
    )
    result, edge_case_result, _ = run_and_check_sql_columns(
        spark, forecasts.out_of_bag_errors, sql, folders
    )
    for pdf in (result, edge_case_result):
        predictions = pdf[["fitted", "out_of_bag"]].stack()
        assert predictions.between(pdf.observation.min(), pdf.observation.max()).all()
    train_mse, oob_mse = (
        result[["fitted", "out_of_bag"]].sub(result.observation, axis=0) ** 2
    ).mean()
    assert 70 <= result.n_out.mean() <= 77
    assert train_mse <= 0.35 * oob_mse and oob_mse <= result.observation.var() / 2


def test_predicted_nee_decreases_with_radiation_and_increases_with_lag(spark, folders):
    sql = forecasts_sql.FEATURE_QUANTILES
    curves, _, _ = run_and_check_sql_columns(
        spark, forecasts.forest_response_curves, sql, folders
    )
    means = curves.set_index(["feature", "level"]).mean_prediction
    assert (
        means["sw", 95] < means["sw", 5]
        and means["nee_lag1", 95] > means["nee_lag1", 5]
    )
