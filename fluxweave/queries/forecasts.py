"""Bootstrap, random forest and ensemble forecast queries. All randomness uses a fixed seed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fluxweave import schemas
from fluxweave.config import CASE_ORIGIN, EnsembleSettings
from fluxweave.operators import climatology, ensemble, features, forest_studies, forests
from fluxweave.operators.correlations import correlation_intervals
from fluxweave.operators.many_forests import fit_and_predict
from fluxweave.operators.novelty import input_novelty
from fluxweave.operators.origins import OriginGrid
from fluxweave.operators.resampling import TrainingPools, with_replicates
from fluxweave.plans import (
    backtest,
    evaluation,
    live,
    out_of_bag,
    stored_ensembles,
    study,
    tuning,
)
from fluxweave.queries.shared import CASE_CLOCK, standard_labelled_rows
from fluxweave.sources.tables import Tables
from fluxweave.sources.weather import get_forecasts_issued_on
from fluxweave.workspace import materialize, create_scratch_path

_SETTINGS = EnsembleSettings()
_CASE_GRID = OriginGrid.single(CASE_ORIGIN)
_PREDICTION_COLUMNS = (
    "row_id",
    "site_id",
    "date",
    "held_out",
    "observation",
    "prediction",
)


def live_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Run and publish the live forecast for all sites requested for the case origin."""
    tables = Tables(spark, folder)
    sites = live.requested_sites(tables.run_requests, CASE_CLOCK.date())
    if sites.isEmpty():
        return spark.createDataFrame([], schemas.FORECAST)
    return live.run_live_forecast(
        tables, sites, CASE_CLOCK, create_scratch_path(spark, "live")
    ).forecast


def forecast_from_stored_ensembles(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save site ensembles at the case origin, then serve all requests from that date on."""
    tables = Tables(spark, folder)
    store_path = create_scratch_path(spark, "ensembles")
    requests = tables.run_requests
    output_path = create_scratch_path(spark, "served")
    sites = stored_ensembles.with_request_origin(requests).where(
        col("origin") >= CASE_ORIGIN
    )
    stored_ensembles.fit_ensembles(tables, sites, CASE_ORIGIN, store_path)
    return stored_ensembles.serve_from_store(
        tables, requests, store_path, output_path
    ).members


def rolling_reforecast(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the pooled ensemble at every weekly origin of the year."""
    return backtest.run_reforecast(
        Tables(spark, folder), create_scratch_path(spark, "backtest")
    ).forecast


def issued_weather_reforecast(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest with the weather forecast issued at each weekly origin, skipping those with none."""
    output_path = create_scratch_path(spark, "backtest")
    return backtest.run_reforecast(
        Tables(spark, folder), output_path, issued_weather=True
    ).members


def reforecast_and_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full study and return mean CRPS by lead time, including the baselines."""
    reports = study.run_study(
        Tables(spark, folder), create_scratch_path(spark, "study")
    )
    return reports[evaluation.CRPS_BY_LEAD]


def tune_forest_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Rank hyperparameters (depth, features per split, pooled or per-site) by backtest score."""
    return tuning.tune_forest(Tables(spark, folder))


def bootstrap_pooled(spark: SparkSession, folder: str) -> DataFrame:
    """Return bootstrap resamples of the pooled training set at the case origin."""
    resamples = _bootstrap_resamples(Tables(spark, folder), per_site=False)
    return resamples.select(
        "boot_id", "draw", "row_id", "site_id", "date", "observation"
    )


def bootstrap_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Return bootstrap resamples drawn separately from each site's training rows."""
    resamples = _bootstrap_resamples(Tables(spark, folder), per_site=True)
    return resamples.select(
        "site_id", "boot_id", "draw", "row_id", "date", "observation"
    )


def bootstrap_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each training row is sampled per pooled replicate at the case origin."""
    pools = TrainingPools(standard_labelled_rows(Tables(spark, folder)), _CASE_GRID)
    weights = pools.weights(_SETTINGS.replicates, _SETTINGS.seed)
    return weights.select(
        "boot_id", "row_id", "site_id", "date", "observation", "weight"
    )


def feature_correlation_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute feature-flux correlations with 90% confidence intervals at every weekly origin."""
    pools = TrainingPools(standard_labelled_rows(Tables(spark, folder)), OriginGrid())
    return correlation_intervals(pools).drop("pool")


def bootstrap_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """Build the pooled ensemble at the case origin, with one column per source of uncertainty."""
    backtest_data = backtest.backtest_rows(Tables(spark, folder), _CASE_GRID)
    pools = TrainingPools(backtest_data.labelled, _CASE_GRID)
    members = ensemble.bootstrap_ensemble(
        pools, materialize(backtest_data.inputs, "inputs"), _SETTINGS
    )
    return members.drop("origin", "lead_time")


def pooled_forest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one forest across all sites and predict on both training and held-out rows."""
    labelled_df, train_df = _split_at_case_origin(Tables(spark, folder))
    forest = forests.fit_forest(train_df, _SETTINGS.forest, _SETTINGS.seed)
    return forests.predict(forest, labelled_df).select(*_PREDICTION_COLUMNS)


def site_forest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one forest per site and predict on both training and held-out rows."""
    labelled_df, train_df = _split_at_case_origin(Tables(spark, folder))
    predictions = fit_and_predict(
        train_df, labelled_df, ["site_id"], _SETTINGS.forest, _SETTINGS.seed
    )
    return predictions.withColumnRenamed("point", "prediction").select(
        *_PREDICTION_COLUMNS
    )


def out_of_bag_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return a fully grown forest's in-sample and out-of-bag predictions for each training row."""
    train_df = features.filter_before_origin(
        standard_labelled_rows(Tables(spark, folder)), CASE_ORIGIN
    )
    return out_of_bag.out_of_bag_errors(
        train_df, create_scratch_path(spark, "out_of_bag")
    ).rows


def forest_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the pooled forest's permutation feature importance on held-out rows."""
    labelled_df, train_df = _split_at_case_origin(Tables(spark, folder))
    forest = forests.fit_forest(train_df, _SETTINGS.forest, _SETTINGS.seed)
    return forest_studies.permutation_importance(
        forest, labelled_df.where("held_out"), _SETTINGS.seed
    )


def forest_response_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pooled-forest partial dependence on temperature, radiation, VPD and lagged flux."""
    _, train_df = _split_at_case_origin(Tables(spark, folder))
    forest = forests.fit_forest(train_df, _SETTINGS.forest, _SETTINGS.seed)
    return forest_studies.partial_dependence(forest, train_df)


def forecast_input_novelty(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distance from each live forecast input to its nearest training row."""
    tables = Tables(spark, folder)
    inputs = features.issued_inputs(tables.targets, tables.weather_issues)
    return input_novelty(inputs, standard_labelled_rows(tables))


def recursive_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast recursively with the pooled forest, using the case origin's weather forecast."""
    tables = Tables(spark, folder)
    train_df = materialize(
        features.filter_before_origin(standard_labelled_rows(tables), CASE_ORIGIN),
        "train",
    )
    forest = forests.fit_forest(train_df, _SETTINGS.forest, _SETTINGS.seed)
    inputs = features.issued_inputs(
        tables.targets, get_forecasts_issued_on(tables, CASE_ORIGIN)
    )
    return forest_studies.recursive_forecast(forest, inputs).drop("origin")


def climatology_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Build a per-site climatology baseline from previous years' flux for every weekly origin."""
    return climatology.climatology_forecast(Tables(spark, folder).targets, OriginGrid())


def _bootstrap_resamples(tables: Tables, per_site: bool) -> DataFrame:
    pools = TrainingPools(standard_labelled_rows(tables), _CASE_GRID, per_site)
    return pools.resample(
        with_replicates(pools.sizes(), _SETTINGS.replicates), _SETTINGS.seed
    )


def _split_at_case_origin(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return all labelled rows (``held_out`` from the case origin on) and the training subset."""
    labelled_df = materialize(standard_labelled_rows(tables), "labelled")
    flagged_df = labelled_df.withColumn("held_out", col("date") >= CASE_ORIGIN)
    return flagged_df, features.filter_before_origin(labelled_df, CASE_ORIGIN)
