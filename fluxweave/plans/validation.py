"""Evaluate the pooled forest on held-out sites, using k-fold cross-validation grouped by site."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, count, lit, try_divide

from fluxweave.config import SEED, ForestSettings
from fluxweave.operators.many_forests import Learner
from fluxweave.operators.ordering import number_rows
from fluxweave.operators.resampling import Pools
from fluxweave.sources.csv_tables import write_csv_table
from fluxweave.workspace import materialize


def validate_on_unseen_sites(
    labelled: DataFrame,
    output: str,
    n_folds: int = 5,
    settings: ForestSettings = ForestSettings(),
    seed: int = SEED,
) -> DataFrame:
    """Return each row's out-of-fold prediction, with the other folds' ``training_mean`` as a baseline.

    Sites are assigned to folds round-robin in id order. With only one site, both values are null.
    Each site's mean squared errors are written to ``<output>/site_errors``.
    """
    labelled = materialize(labelled, "labelled")
    fold = col("fold")
    sites = number_rows(labelled.select("site_id").distinct(), [], ["site_id"])
    sites = sites.select(
        "site_id", ((col("position") - 1) % n_folds + 1).cast("int").alias("fold")
    )
    pools = Pools(labelled.join(sites, "site_id"), ["fold", "row_id"], apart=None)
    rows = pools.rows
    training_sets = materialize(_training_sets(pools.rows), "folds")

    training_means = training_sets.select(fold, "training_mean")
    point_predictions = (
        Learner(pools, ["pool", "fold"], settings, seed)
        .fit(training_sets)
        .predict(rows)
    )
    observed = rows.select("row_id", "site_id", "date", fold, "observation")
    results = observed.join(broadcast(training_means), "fold", "left")
    results = results.join(
        point_predictions.select("row_id", "point"), "row_id", "left"
    )
    results = results.select(
        *observed.columns, "training_mean", col("point").alias("prediction")
    )
    results = materialize(results, "validation")

    mse_aggs = [
        avg(F.pow(col(prediction_column) - col("observation"), 2)).alias(name)
        for name, prediction_column in (
            ("forest_mse", "prediction"),
            ("mean_mse", "training_mean"),
        )
    ]
    site_errors = results.groupBy("site_id", fold).agg(
        count("*").alias("n_rows"), *mse_aggs
    )
    write_csv_table(site_errors, f"{output}/site_errors", sort_by=["site_id"])
    return results


def _training_sets(df: DataFrame) -> DataFrame:
    """Describe each fold's training set.

    Rows are ordered by fold, so the held-out rows form one contiguous range of positions, given by
    ``gap_start`` and ``gap_size``.
    """
    fold_stats = df.groupBy("pool", "fold").agg(
        (F.min("position") - 1).alias("gap_start"),
        count("*").alias("gap_size"),
        F.sum("observation").alias("total"),
    )
    window = Window.partitionBy("pool").orderBy("fold")
    frames = (Window.unboundedPreceding, -1), (1, Window.unboundedFollowing)
    n_train, total = (
        sum(
            coalesce(F.sum(name).over(window.rowsBetween(*frame)), lit(0))
            for frame in frames
        )
        for name in ("gap_size", "total")
    )
    training_stats = {"n_train": n_train, "training_mean": try_divide(total, n_train)}
    return fold_stats.withColumns(training_stats).where(col("n_train") > 0)
