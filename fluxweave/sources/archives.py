"""Hive-partitioned (``key=value``) Parquet archives of published forecasts and scores."""

from collections.abc import Collection, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fluxweave import schemas
from fluxweave.config import BASELINE_MODELS, DURATION, RunSettings
from fluxweave.sources.filesystem import Folder
from fluxweave.sources.tables import conform_to_schema

SCORE_PARTITION_COLUMNS = ("project_id", "duration", "variable")
FORECAST_PARTITION_COLUMNS = (*SCORE_PARTITION_COLUMNS, "model_id")


def write_archive(df: DataFrame, path: str, partition_columns: Sequence[str]) -> None:
    """Write ``df`` as partitioned Parquet, overwriting only the partitions it has rows for."""
    writer = df.hint("rebalance", *partition_columns).write.partitionBy(
        *partition_columns
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(path, mode="overwrite")


def read_archive(
    spark: SparkSession,
    path: str,
    schema: StructType,
    partition_filters: Mapping[str, Collection[str]],
) -> DataFrame:
    """Read the partitions matching ``partition_filters``, given outermost column first.

    Pruned partitions are never listed, since listing a large archive costs more than the read.
    The result includes the partition columns. A value with no matching partition yields no rows.
    """
    partition_paths = [path]
    for column, values in partition_filters.items():
        dir_names = {f"{column}={value}" for value in values}
        partition_paths = [
            f"{parent}/{name}"
            for parent in partition_paths
            for name in Folder(spark, parent).names()
            if unquote(name) in dir_names
        ]
    if not partition_paths:
        return spark.createDataFrame([], schema).limit(0)
    return conform_to_schema(
        spark.read.schema(schema).option("basePath", path).parquet(*partition_paths),
        schema,
    )


def read_forecast_archive(
    spark: SparkSession,
    path: str,
    models: Collection[str] = BASELINE_MODELS,
    run: RunSettings = RunSettings(),
) -> DataFrame:
    """Read the archived daily forecasts of the given models for one project and variable."""
    partition_filters = {**_daily_partition_filters(run), "model_id": models}
    return read_archive(spark, path, schemas.FORECAST, partition_filters)


def read_score_archive(
    spark: SparkSession, path: str, run: RunSettings = RunSettings()
) -> DataFrame:
    """Read the archived daily forecast scores of all models for one project and variable."""
    return read_archive(
        spark, path, schemas.PUBLISHED_SCORES, _daily_partition_filters(run)
    )


def _daily_partition_filters(run: RunSettings) -> dict[str, list[str]]:
    return {
        "project_id": [run.project_id],
        "duration": [DURATION],
        "variable": [run.variable],
    }
