"""Fit and apply a single MLlib random forest that predicts the flux from its six features."""

import math
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    rint,
    sequence,
    stddev_pop,
)

from fluxweave.config import FEATURES, MAX_LEAVES, ForestSettings
from fluxweave.operators.forest_tasks import LABEL
from fluxweave.operators.rollout import Nodes
from fluxweave.workspace import materialize, create_scratch_path, short_lived_scratch

# MLlib stores a weight and a node ID per (row, tree) pair and reads them at every level.
_PAIRS_PER_PARTITION = 10_000_000
_MIN_PARTITIONS = 8
_LABEL_STEPS_PER_SD = 4096
# Each node takes 40 bytes in array form.
_MAX_COLLECTED_NODES = 4_000_000
_FLOAT32_MAX = float(np.finfo(np.float32).max)


class Forest(NamedTuple):
    """A fitted model and the range of its training labels."""

    model: RandomForestRegressionModel
    lowest: float
    highest: float


def fit_forest(train: DataFrame, settings: ForestSettings, seed: int) -> Forest | None:
    """Fit a forest on all rows of ``train``, which is read twice. Return ``None`` if it is empty.

    Two steps make the fit reproducible. MLlib's bagging depends on the partitioning, so rows are
    partitioned and sorted by value. Its summation order also varies, so labels are quantized to
    a fine binary grid to keep rounding errors from deciding between nearly tied splits.

    MLlib holds the entire forest on the driver and in each task, which limits its size, and it
    supports only some of the settings. ``many_forests.Learner`` has neither restriction.
    """
    if settings.trees << min(settings.depth_limit, 30) > MAX_LEAVES:
        raise ValueError(
            f"a forest that is held whole may have at most {MAX_LEAVES} leaves"
        )
    if settings.exact_bags or settings.min_split_rows > 2 * settings.min_leaf_rows:
        raise ValueError("MLlib has neither exact_bags nor min_split_rows")
    n_rows, min_label, max_label, sd = train.agg(
        count("*"), F.min(LABEL), F.max(LABEL), stddev_pop(LABEL)
    ).first()
    if not n_rows:
        return None
    step = (
        2.0 ** math.floor(math.log2(sd / _LABEL_STEPS_PER_SD))
        if min_label < max_label
        else 1.0
    )
    label = (rint(col(LABEL) / step) * step).alias("label")
    examples = train.select(feature_values().alias("values"), label)
    partition_rows = math.ceil(_PAIRS_PER_PARTITION / settings.trees)
    partitioned = _repartition_deterministically(examples, n_rows, partition_rows)
    regressor = RandomForestRegressor(
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        featureSubsetStrategy=str(settings.features_per_split),
        minInstancesPerNode=settings.min_leaf_rows,
        maxBins=settings.bins,
        seed=seed,
        # Avoid sending all trees to the tasks and traversing them from the roots at every level.
        cacheNodeIds=True,
    )
    model = regressor.fit(partitioned.withColumn("features", array_to_vector("values")))
    return Forest(model, min_label, max_label)


def predict(forest: Forest | None, df: DataFrame) -> DataFrame:
    """Add a ``prediction`` column without a shuffle. Return no rows if ``forest`` is ``None``."""
    if forest is None:
        return df.limit(0).withColumn("prediction", lit(None).cast("double"))
    predicted = forest.model.transform(
        df.withColumn("features", array_to_vector(feature_values()))
    )
    clipped = least(greatest("prediction", lit(forest.lowest)), lit(forest.highest))
    return predicted.withColumn("prediction", clipped).drop("features")


def feature_values() -> Column:
    """Build the model's feature array, clipped and rounded to float32.

    Rounding drops the low-order bits, which can vary with upstream summation order. Clipping is
    needed as a temperature in the wrong unit can overflow the vapour deficit, which MLlib rejects.
    """
    finite = (
        least(greatest(name, lit(-_FLOAT32_MAX)), lit(_FLOAT32_MAX))
        for name in FEATURES
    )
    return array(*(value.cast("float").cast("double") for value in finite))


def read_node_arrays(spark: SparkSession, forest: Forest) -> Nodes:
    """Read a model's nodes from its saved form, the only place where PySpark exposes them."""
    if forest.model.totalNumNodes > _MAX_COLLECTED_NODES:
        raise ValueError(
            f"a forest of over {_MAX_COLLECTED_NODES} nodes is too large to broadcast"
        )
    with short_lived_scratch():
        path = create_scratch_path(spark, "model")
        forest.model.save(path)
        model_data = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
        nodes = model_data.select(
            "treeID",
            "id",
            "leftChild",
            "rightChild",
            "prediction",
            greatest("split.featureIndex", lit(0)).alias("feature"),
            get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
        )
        nodes = (
            nodes.toArrow().to_pandas().sort_values(["treeID", "id"], ignore_index=True)
        )

    node_idx = nodes.index.to_numpy()[:, None]
    children = nodes[["leftChild", "rightChild"]].to_numpy()
    return Nodes(
        roots=np.flatnonzero(nodes.id == 0),
        feature=nodes.feature.to_numpy(),
        threshold=nodes.threshold.to_numpy(float),
        children=np.where(
            children < 0, node_idx, children + node_idx - nodes[["id"]].to_numpy()
        ),
        value=nodes.prediction.to_numpy(),
        depth=forest.model.getMaxDepth(),
        lowest=forest.lowest,
        highest=forest.highest,
    )


def _repartition_deterministically(
    df: DataFrame, n_rows: int, partition_rows: int
) -> DataFrame:
    """Partition and sort rows by value, salting heavily duplicated rows in batches to limit skew."""
    columns = df.columns
    n_partitions = max(math.ceil(n_rows / partition_rows), _MIN_PARTITIONS)
    row_counts = materialize(df.groupBy(columns).count(), "distinct_rows")
    starts = sequence(lit(1), col("count"), lit(partition_rows))
    batches = row_counts.withColumn("start", explode(starts))
    partitioned = batches.repartition(
        n_partitions, *columns, "start"
    ).sortWithinPartitions(*columns)
    batch_end = least(col("start") + (partition_rows - 1), col("count"))
    return partitioned.select(
        *columns, explode(sequence("start", batch_end)).alias("copy")
    )
