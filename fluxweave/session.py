"""Spark session configuration and the size thresholds used to select execution plans."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

GROUP_ROWS_KEY = "spark.fluxweave.groupRows"
FOREST_ROWS_KEY = "spark.fluxweave.forestRows"

_MAX_CONCURRENT_STEPS = 8
_FULL_GROUPS_PER_TASK = 5


def build_session(name: str = "fluxweave", **options: str) -> SparkSession:
    """Get or create a Spark session. ``options`` are extra settings, keyed by full config name."""
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        # Capturing the Python call site of every expression slows down plan construction.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A job generates more classes than the default cache holds and needs them in every batch.
        "spark.sql.codegen.cache.maxEntries": "2000",
        **options,
    }
    return apply_defaults(
        SparkSession.builder.appName(name).config(map=settings).getOrCreate()
    )


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the default job settings without overriding any already set on the session."""
    defaults = {
        # Most joins feed an aggregation on the same keys, so Spark would not split their hot keys.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Long-format rows compress to a few bytes each, so byte sizes underestimate the work:
        # split skewed partitions and small files more aggressively, and broadcast less readily.
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.fileCompressionFactor": "10",
        # Avoid launching one task per directory when listing thousands of small directories.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            default_partition_count(spark)
        ),
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def group_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows of one series or ensemble that a single task may sort."""
    return int(spark.conf.get(GROUP_ROWS_KEY, "200000"))


def forest_row_limit(spark: SparkSession) -> int:
    """Return the number of rows per block of a forest's training or prediction data."""
    return int(spark.conf.get(FOREST_ROWS_KEY, "500000"))


def default_partition_count(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy work on small data, which AQE would coalesce."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, 4 * spark.sparkContext.defaultParallelism)


def balanced_partition_count(spark: SparkSession) -> int:
    """Return the partition count for evenly distributed work, which needs no over-partitioning."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def partition_count_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count needed to sort or group ``n_rows`` narrow rows without spilling."""
    return max(
        balanced_partition_count(spark),
        n_rows // (_FULL_GROUPS_PER_TASK * group_row_limit(spark)),
    )


def run_concurrently[T](spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps in a bounded thread pool and return their results in order.

    Overlapping their Spark jobs keeps the cluster busy while one step's last tasks finish.
    """
    thread_targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        return list(pool.map(lambda step: step(), thread_targets))
