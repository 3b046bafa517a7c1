"""Tests for resampling and forest training on Spark: accuracy, determinism and large groups."""

import math
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, datediff, desc, floor, lit, var_pop

from fluxweave.config import FEATURES, ForestSettings
from fluxweave.operators import forest_studies, forests, trees
from fluxweave.operators.correlations import correlation_intervals
from fluxweave.operators.origins import OriginGrid
from fluxweave.operators.resampling import TrainingPools, set_lot, with_replicates
from fluxweave.session import FOREST_ROWS_KEY, GROUP_ROWS_KEY
from fluxweave.sources.models import load_forest, save_forest
from fluxweave.workspace import materialize
from tests.support import assert_same_rows, physical_plan

SMALL_FOREST_SETTINGS = ForestSettings(trees=30, max_depth=6)
ORIGIN = date(2024, 7, 1)
GRID = OriginGrid.single(ORIGIN)
WEEKLY_GRID = OriginGrid(ORIGIN - timedelta(days=14), ORIGIN)
ROWS_PER_SITE = {"hot": 1_500, "plain": 300, "constant": 40, "single": 1}


def labelled(spark, rows_per_site, seed, start_date):
    """Generate labelled rows in which only temperature and lag are informative features."""
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(
        rng.normal(size=(sum(rows_per_site.values()), 6)), columns=FEATURES
    )
    pdf["site_id"] = np.repeat(list(rows_per_site), list(rows_per_site.values()))
    pdf["row_id"] = pdf.index
    pdf["date"] = [start_date + timedelta(days=i % 30) for i in pdf.index]
    pdf["observation"] = 2 * pdf.nee_lag1 + pdf.temp_c + rng.normal(0, 0.1, len(pdf))
    pdf.loc[pdf.site_id == "constant", "observation"] = 0.1
    return materialize(spark.createDataFrame(pdf), "labelled")


@pytest.fixture(scope="module")
def train(spark):
    return labelled(spark, ROWS_PER_SITE, 0, ORIGIN - timedelta(days=30))


@pytest.fixture(scope="module")
def unseen(spark):
    rows_per_site = {
        "hot": 300,
        "plain": 900,
        "constant": 30,
        "single": 30,
        "untrained": 30,
    }
    return labelled(spark, rows_per_site, 1, ORIGIN)


@pytest.fixture(scope="module")
def inputs(unseen):
    member = floor(col("row_id") / 30)
    lead = datediff("date", lit(ORIGIN))
    df = unseen.withColumns(
        {"origin": lit(ORIGIN), "parameter": member, "lead_time": lead}
    )
    return df.where("row_id % 7 > 0").drop("row_id", "observation")


def unexplained_variance_ratio(df, prediction_col):
    mse = avg(F.pow(col(prediction_col) - col("observation"), 2))
    return df.select(mse / var_pop("observation")).first()[0]


def bootstrap_samples(df, per_site, seed=1, grid=GRID):
    pools = TrainingPools(df, grid, per_site)
    return pools.resample(with_replicates(pools.sizes(), 5), seed)


@pytest.mark.parametrize("per_site", [False, True])
def test_bootstrap_samples_n_rows_uniformly_with_replacement(train, per_site):
    samples = bootstrap_samples(train, per_site)
    assert samples.select(train.columns).subtract(train).isEmpty()
    groups = samples.toArrow().to_pandas().groupby(["pool", "boot_id"])
    assert len(groups) == 5 * (len(ROWS_PER_SITE) if per_site else 1)
    for (pool, _), group in groups:
        n = ROWS_PER_SITE[pool] if per_site else sum(ROWS_PER_SITE.values())
        assert sorted(group.draw) == list(range(1, n + 1))
        assert abs(group.row_id.nunique() - 0.632 * n) <= 1.5 * math.sqrt(n)
        for site, count in group.site_id.value_counts().items():
            assert abs(count - ROWS_PER_SITE[site]) <= (
                0 if per_site else 5 * math.sqrt(ROWS_PER_SITE[site])
            )
    row_id_sets = [frozenset(group.row_id) for _, group in groups if len(group) > 1]
    assert len(set(row_id_sets)) == len(row_id_sets)


def test_samples_depend_on_seed_but_not_partitioning(train, set_conf):
    expected = bootstrap_samples(train, per_site=False)
    assert (
        not bootstrap_samples(train, per_site=False, seed=2)
        .subtract(expected)
        .isEmpty()
    )
    set_conf(GROUP_ROWS_KEY, 100)
    repartitioned_samples = bootstrap_samples(train.repartition(5), per_site=False)
    assert_same_rows(repartitioned_samples, expected)
    assert "Broadcast" not in physical_plan(repartitioned_samples)


def test_samples_use_only_rows_before_origin_regardless_of_grid(train):
    cutoff = ORIGIN - timedelta(days=14)
    multi_origin_samples = bootstrap_samples(
        train, False, grid=OriginGrid(cutoff, ORIGIN)
    )
    expected = bootstrap_samples(
        train.where(train.date < cutoff), False, grid=OriginGrid.single(cutoff)
    )
    assert_same_rows(multi_origin_samples.where(col("origin") == cutoff), expected)


@pytest.mark.parametrize("per_site", [False, True])
def test_weights_sum_to_n_without_shuffle_for_any_partitioning(train, per_site):
    pools = TrainingPools(train, WEEKLY_GRID, per_site)
    weights = pools.weights(3, seed=1)
    assert "hashpartitioning" not in physical_plan(weights)
    for _, group in (
        weights.toArrow().to_pandas().groupby(["origin", "pool", "boot_id"])
    ):
        assert len(group) == group.weight.sum() == group.n_train.iloc[0]
        assert (group.date < group.origin).all()
        assert abs((group.weight > 0).sum() - 0.632 * len(group)) <= 1.5 * math.sqrt(
            len(group)
        )
    pools.rows = pools.rows.repartition(7)
    assert_same_rows(pools.weights(3, seed=1), weights)


def test_correlation_intervals_match_explicit_resampling(train, set_conf):
    set_conf(FOREST_ROWS_KEY, 400)
    pools = TrainingPools(train, WEEKLY_GRID, per_site=True)
    result = correlation_intervals(pools, replicates=20, seed=1).toPandas()
    assert result.correlation[result.pool.isin(["constant", "single"])].isna().all()
    weighted = (
        pools.weights(20, seed=1)
        .where("pool IN ('hot', 'plain')")
        .toArrow()
        .to_pandas()
    )
    for (origin, pool), group in weighted.groupby(["origin", "pool"]):
        samples = [
            pdf.loc[pdf.index.repeat(pdf.weight)] for _, pdf in group.groupby("boot_id")
        ]
        corr, *boot_corrs = (
            pdf[list(FEATURES)].corrwith(pdf.observation) for pdf in [group, *samples]
        )
        expected = (
            corr,
            np.std(boot_corrs, axis=0, ddof=1),
            *np.quantile(boot_corrs, [0.05, 0.95], axis=0),
        )
        actual = result[(result.origin == origin) & (result.pool == pool)].set_index(
            "feature"
        )
        np.testing.assert_allclose(
            actual.loc[list(FEATURES), "correlation":].T, expected, atol=1e-9
        )


@pytest.fixture(scope="module")
def forest(train):
    return forests.fit_forest(train, SMALL_FOREST_SETTINGS, seed=1)


def test_forest_is_accurate_and_deterministic_for_any_partitioning(
    forest, train, unseen
):
    refitted = forests.fit_forest(
        train.orderBy(desc("sw")).repartition(3), SMALL_FOREST_SETTINGS, seed=1
    )
    assert forest.model.getNumTrees == SMALL_FOREST_SETTINGS.trees
    assert (
        unexplained_variance_ratio(forests.predict(forest, unseen), "prediction") < 0.25
    )
    assert_same_rows(forests.predict(forest, unseen), forests.predict(refitted, unseen))


def test_empty_training_set_yields_no_forest_or_predictions(train, unseen):
    assert forests.fit_forest(train.limit(0), SMALL_FOREST_SETTINGS, seed=1) is None
    assert forests.predict(None, unseen).isEmpty()


def test_settings_exceeding_leaf_limit_fail_fast():
    assert ForestSettings(max_depth=16)
    with pytest.raises(ValueError, match="leaves"):
        ForestSettings(trees=100_000)


def test_in_memory_forest_rejects_fully_grown_trees(train):
    with pytest.raises(ValueError, match="leaves"):
        forests.fit_forest(train, ForestSettings(max_depth=30), seed=1)


def test_forest_save_and_load_round_trip(spark, forest, unseen, tmp_path):
    path = str(tmp_path / "forest")
    assert load_forest(spark, path) is None
    save_forest(spark, forest, path)
    loaded = load_forest(spark, path)
    assert_same_rows(forests.predict(loaded, unseen), forests.predict(forest, unseen))
    with pytest.raises(FileExistsError):
        save_forest(spark, forest, path)


def test_recursive_forecast_matches_day_by_day_prediction(forest, inputs):
    forecast = materialize(forest_studies.recursive_forecast(forest, inputs), "rolled")
    keys = ["origin", "site_id", "parameter", "date"]
    step_inputs = inputs.drop("nee_lag1").join(
        forecast.select(*keys, "step", "nee_lag1"), keys
    )
    assert_same_rows(
        forecast, forests.predict(forest, step_inputs).select(forecast.columns)
    )

    input_lags = inputs.select(*keys, col("nee_lag1").alias("given"))
    for _, group in (
        input_lags.join(forecast, keys, "left")
        .orderBy("date")
        .toPandas()
        .groupby(keys[:3])
    ):
        assert list(group.step) == list(range(1, len(group) + 1))
        assert list(group.nee_lag1) == [group.given.iloc[0], *group.prediction[:-1]]


def test_partial_dependence_matches_predictions_with_feature_fixed(forest, train):
    curves = forest_studies.partial_dependence(
        forest, train, ["temp_c", "sw"], [10, 90]
    ).collect()
    assert len(curves) == 4
    for row in curves:
        values = train.select(row.feature).toArrow().column(0)
        predictions_df = forests.predict(
            forest, train.withColumn(row.feature, lit(row.value))
        )
        y_pred = predictions_df.toArrow()["prediction"].to_numpy()
        expected = (
            np.quantile(values, row.level / 100),
            len(values),
            y_pred.mean(),
            y_pred.std(),
        )
        assert row[2:] == pytest.approx(expected)


def test_permutation_importance_identifies_informative_features(spark, forest, unseen):
    importances = forest_studies.permutation_importance(forest, unseen, seed=1).orderBy(
        "position"
    )
    pdf = unseen.toPandas()
    rng = np.random.default_rng(0)

    def compute_mse(input_pdf):
        predictions_df = forests.predict(forest, spark.createDataFrame(input_pdf))
        return predictions_df.selectExpr(
            "avg(pow(prediction - observation, 2))"
        ).first()[0]

    for name, row in zip(FEATURES, importances.collect(), strict=True):
        permuted = pd.concat(
            pdf.assign(**{name: rng.permutation(pdf[name])}) for _ in range(5)
        )
        assert (row.feature, row.n_held_out) == (name, len(pdf))
        assert row.base_mse == pytest.approx(compute_mse(pdf))
        assert row.shuffled_mse == pytest.approx(compute_mse(permuted), rel=0.15)
        assert (row.importance > 0.3) == (name in ("temp_c", "nee_lag1"))
