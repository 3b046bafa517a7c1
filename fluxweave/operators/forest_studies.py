"""Recursive forecasting, permutation importance and partial dependence for a fitted forest."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    get,
    greatest,
    lead,
    least,
    lit,
    pmod,
    posexplode,
    sort_array,
    sqrt,
    struct,
    when,
)

from fluxweave.config import FEATURES, WEATHER_FEATURES
from fluxweave.functions.draws import random_bits
from fluxweave.operators import rollout, sweeps
from fluxweave.operators.bands import run_quantile
from fluxweave.operators.cells import sorted_runs
from fluxweave.operators.forests import (
    Forest,
    feature_values,
    read_node_arrays,
    predict,
)
from fluxweave.session import default_partition_count

_TRAJECTORY_KEYS = ("origin", "site_id", "parameter")
_LAG_INDEX = FEATURES.index("nee_lag1")
_ROWS_PER_PERMUTATION_GROUP = 1_000
_FLOAT32_MAX = float(np.finfo(np.float32).max)
_MOMENTS_SCHEMA = (
    "feature string, level int, value double, n bigint, mean double, squares double"
)


def recursive_forecast(forest: Forest | None, inputs: DataFrame) -> DataFrame:
    """Predict each member's days in order, feeding every prediction back as the next lag.

    A trajectory has at most one row per day of the horizon, so it is collected into one array, and
    each task advances its trajectories as a batch.
    """
    spark = inputs.sparkSession
    broadcast_nodes = spark.sparkContext.broadcast(
        tuple(read_node_arrays(spark, forest) if forest else ())
    )

    @arrow_udf("array<double>")
    def predict_trajectories(trajectories: pa.Array) -> pa.Array:
        return rollout.roll_forward(
            rollout.Nodes(*broadcast_nodes.value), trajectories, _LAG_INDEX
        )

    day_struct = struct(
        "date", "lead_time", "nee_lag1", feature_values().alias("features")
    )
    trajectories = (inputs if forest else inputs.limit(0)).groupBy(*_TRAJECTORY_KEYS)
    predicted = trajectories.agg(
        sort_array(collect_list(day_struct)).alias("days")
    ).withColumn("predictions", predict_trajectories("days.features"))
    steps = predicted.select(
        *_TRAJECTORY_KEYS, "predictions", posexplode("days").alias("index", "day")
    )
    index = col("index")
    return steps.select(
        *_TRAJECTORY_KEYS,
        "day.date",
        "day.lead_time",
        (index + 1).alias("step"),
        coalesce(get("predictions", index - 1), "day.nee_lag1").alias("nee_lag1"),
        get("predictions", index).alias("prediction"),
    )


def permutation_importance(
    forest: Forest | None, held_out: DataFrame, seed: int
) -> DataFrame:
    """Compute the increase in MSE on ``held_out`` when each feature is permuted.

    Rows are randomly assigned to buckets of bounded size, and the feature is cyclically shifted
    within each. Any row can receive any other row's value, but a task only sees its own buckets.
    """
    n_rows = held_out.count()
    random_key = random_bits(seed, "permutation", "row_id")
    bucketed = held_out.withColumn(
        "circle", pmod(random_key, n_rows // _ROWS_PER_PERMUTATION_GROUP + 1)
    )
    bucket_window = Window.partitionBy("circle").orderBy(random_key, "row_id")
    values = struct(*FEATURES)
    pairs = bucketed.repartition(
        default_partition_count(held_out.sparkSession), "circle"
    ).withColumn(
        "borrowed",
        coalesce(lead(values).over(bucket_window), first(values).over(bucket_window)),
    )

    # Variant 0 is the unpermuted baseline; variant k permutes the feature at position k.
    positions = dict(enumerate(FEATURES, start=1))
    variant = col("variant")
    variants = pairs.withColumn("variant", explode(lit([0, *positions]))).withColumns(
        {
            name: when(variant == position, col(f"borrowed.{name}")).otherwise(
                col(name)
            )
            for position, name in positions.items()
        }
    )
    squared_error = F.pow(col("prediction") - col("observation"), 2)
    mse_exprs = [
        avg(when(variant == position, squared_error)) for position in (0, *positions)
    ]
    errors = predict(forest, variants).agg(array(*mse_exprs).alias("mse"))

    features = errors.where(col("mse")[0].isNotNull()).select(
        "mse", posexplode(lit(list(FEATURES))).alias("index", "feature")
    )
    position = col("index") + 1
    base_mse = col("mse")[0]
    permuted_mse = get("mse", position)
    return features.select(
        "feature",
        position.alias("position"),
        lit(n_rows).cast("bigint").alias("n_held_out"),
        base_mse.alias("base_mse"),
        permuted_mse.alias("shuffled_mse"),
        (permuted_mse - base_mse).alias("importance"),
    )


def partial_dependence(
    forest: Forest | None,
    rows: DataFrame,
    features: Sequence[str] = (*WEATHER_FEATURES, "nee_lag1"),
    levels: Sequence[int] = range(5, 100, 5),
) -> DataFrame:
    """Compute the forest's partial dependence (Friedman 2001) on each of ``features``.

    For each percentile ``level``, the feature is set to that quantile in all ``rows``. The result
    has the mean and population standard deviation of the predictions. Rows whose other features
    fall in the same split bins are predicted once, for all levels together, and weighted by count.
    """
    if forest is None:
        batch_moments = rows.sparkSession.createDataFrame([], _MOMENTS_SCHEMA)
    else:
        batch_moments = _partial_dependence_moments(forest, rows, features, levels)
    n = col("n")
    mean = col("mean")
    point_keys = ("feature", "level", "value")
    point_window = Window.partitionBy(*point_keys)
    pooled_mean = F.sum(n * mean).over(point_window) / F.sum(n).over(point_window)
    pooled_mean = least(
        greatest(pooled_mean, F.min(mean).over(point_window)),
        F.max(mean).over(point_window),
    )
    sum_of_squares = F.sum(col("squares") + n * F.pow(mean - col("centre"), 2))
    return (
        batch_moments.withColumn("centre", pooled_mean)
        .groupBy(*point_keys)
        .agg(
            F.sum(n).alias("n_rows"),
            first("centre").alias("mean_prediction"),
            sqrt(sum_of_squares / F.sum(n)).alias("sd_prediction"),
        )
    )


def _partial_dependence_moments(
    forest: Forest, rows: DataFrame, features: Sequence[str], levels: Sequence[int]
) -> DataFrame:
    """Return the prediction count, mean and centred sum of squares per feature, level and batch."""
    spark, levels = rows.sparkSession, sorted(set(levels))
    runs = sorted_runs(
        rows.unpivot([], list(features), "feature", "prediction"), ["feature"]
    )
    quantile_array = array(*(run_quantile(level / 100) for level in levels))
    quantile_rows = runs.groupBy("feature", "n_members").agg(quantile_array).collect()
    quantiles = {
        FEATURES.index(feature): values for feature, _, values in quantile_rows
    }
    nodes = read_node_arrays(spark, forest)
    broadcast_nodes = spark.sparkContext.broadcast(tuple(nodes))
    thresholds = sweeps.split_thresholds(nodes, len(FEATURES))

    @arrow_udf("bigint")
    def bin_features(values: pa.Array) -> pa.Array:
        return pa.array(
            sweeps.bin_by_thresholds(
                thresholds, values.flatten().to_numpy().reshape(-1, len(thresholds))
            )
        )

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_sweeps = {}
        for feature_index, values in quantiles.items():
            clipped = np.fmax(
                np.fmin(np.array(values, float), _FLOAT32_MAX), -_FLOAT32_MAX
            )
            unique_values, inverse_indices = np.unique(
                clipped.astype(np.float32).astype(float), return_inverse=True
            )
            feature_sweeps[feature_index] = (
                sweeps.FeatureSweep(
                    rollout.Nodes(*broadcast_nodes.value),
                    thresholds,
                    feature_index,
                    unique_values,
                ),
                inverse_indices,
            )
        for batch in batches:
            feature_indices, bin_keys, counts = (
                column.to_numpy() for column in batch.columns
            )
            for feature_index in np.unique(feature_indices).tolist():
                (sweep, inverse_indices), weights = (
                    feature_sweeps[feature_index],
                    counts[feature_indices == feature_index],
                )
                predictions = sweep.predict(bin_keys[feature_indices == feature_index])
                n = weights.sum()
                means = (predictions @ weights / n).clip(
                    predictions.min(axis=1), predictions.max(axis=1)
                )
                moments = {
                    "feature": pa.repeat(FEATURES[feature_index], len(levels)),
                    "level": pa.array(levels, pa.int32()),
                    "value": pa.array(quantiles[feature_index], pa.float64()),
                    "n": np.full(len(levels), n),
                    "mean": means[inverse_indices],
                    "squares": ((predictions - means[:, None]) ** 2 @ weights)[
                        inverse_indices
                    ],
                }
                yield pa.record_batch(moments)

    binned = rows.select(bin_features(feature_values()).alias("cell"))
    binned = binned.withColumn(
        "number", explode(lit(list(quantiles)).cast("array<int>"))
    )
    other_bins = expr("cell & ~shiftleft(255L, 8 * number)").alias("others")
    bin_counts = (
        binned.groupBy("number", other_bins)
        .count()
        .repartition(default_partition_count(spark))
    )
    return bin_counts.sortWithinPartitions("number", "others").mapInArrow(
        compute_moments, _MOMENTS_SCHEMA
    )
