"""Skew-aware bucketed tables that are shuffled once, at write time.

Joining or aggregating these tables on their keys needs no shuffle or counting pass. Bucketing
alone would send a skewed group to a single task, so skewed groups are detected during the initial
write and stored separately, in slices that each fit in a task.
"""

import json
import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    broadcast,
    expr,
    rand,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from fluxweave.operators.cells import SLICE_COLUMN
from fluxweave.session import group_row_limit, default_partition_count
from fluxweave.sources.filesystem import Folder
from fluxweave.workspace import materialize, short_lived_scratch

# Expected sample size of a group at the row limit. Groups above half of this are flagged as skewed.
_SAMPLE_ROWS_AT_LIMIT = 64
_MAX_SKEWED_GROUPS = 10_000
_MAX_TRACKED_GROUPS = 200_000


@dataclass(frozen=True)
class BucketedTable:
    """A table split into ``ordinary`` rows, bucketed by ``keys``, and skewed ``crowded`` rows.

    Skewed rows include ``SLICE_COLUMN``, and ``crowded_groups`` holds the hashes of their keys.
    """

    keys: Sequence[str]
    ordinary: DataFrame
    crowded: DataFrame
    crowded_groups: Sequence[int]

    def apply(
        self, transform: Callable[..., DataFrame], *lookup_dfs: DataFrame
    ) -> DataFrame:
        """Apply ``transform(df, *lookup_dfs)`` to all rows. It must process each key independently.

        Each lookup table must have at most one row per key and should use the same bucketing. Its
        rows for the skewed groups are bounded in number, so they are broadcast.
        """
        result_df = transform(self.ordinary, *(df.hint("merge") for df in lookup_dfs))
        if not self.crowded_groups:
            return result_df
        is_skewed = xxhash64(*self.keys).isin(self.crowded_groups)
        broadcast_dfs = (broadcast(df.where(is_skewed)) for df in lookup_dfs)
        return result_df.unionByName(
            transform(self.crowded, *broadcast_dfs).drop(SLICE_COLUMN)
        )


def materialize_and_detect_skew(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, list[int]]:
    """Materialize ``df`` and, in the same pass, collect hashes of groups that may not fit in a task.

    Each task builds a frequent-items sketch (Misra and Gries 1982) on a sample of its rows, and
    Spark merges them. Groups near the limit may or may not be flagged; results are unaffected.
    """
    row_limit = group_row_limit(df.sparkSession)
    metrics = Observation()
    sample_fraction = min(1, _SAMPLE_ROWS_AT_LIMIT / row_limit)
    sampled_df = df.withColumn(
        "_group", when(rand(0) < sample_fraction, xxhash64(*keys))
    )
    top_groups = expr(
        f"approx_top_k(_group, {_MAX_SKEWED_GROUPS + 2}, {_MAX_TRACKED_GROUPS})"
    )
    materialized_df = materialize(
        sampled_df.observe(metrics, top_groups.alias("groups")).drop("_group"),
        "counted",
    )
    threshold = row_limit if sample_fraction == 1 else _SAMPLE_ROWS_AT_LIMIT / 2
    group_counts = metrics.get.get("groups", ())
    return materialized_df, sorted(
        group
        for group, count in group_counts
        if group is not None and count > threshold
    )


def write_bucketed(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    n_buckets: int,
    slice_by: str | None = None,
) -> None:
    """Atomically publish ``df`` as a new version of the table at ``path``, keeping earlier versions.

    Skewed groups are range-partitioned into slices in ascending ``slice_by`` order. If ``slice_by``
    is omitted, the keys must be unique.
    """
    spark, version = df.sparkSession, uuid.uuid4().hex
    manifest = {
        "version": version,
        "keys": keys,
        "buckets": n_buckets,
        "crowded_groups": [],
    }
    manifest["columns"] = ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)
    with short_lived_scratch(), _temporary_table_name(spark) as table_name:
        if slice_by:
            df, manifest["crowded_groups"] = materialize_and_detect_skew(df, keys)
        if skewed_hashes := manifest["crowded_groups"]:
            if len(skewed_hashes) > _MAX_SKEWED_GROUPS:
                raise ValueError(
                    f"buckets do not suit over {_MAX_SKEWED_GROUPS} crowded groups"
                )
            is_skewed = xxhash64(*keys).isin(skewed_hashes)
            sliced_df = _assign_slices(df.where(is_skewed), [*keys, slice_by])
            sliced_df.write.parquet(f"{path}/{version}/crowded")
            df = df.where(~is_skewed)
        writer = (
            df.repartition(n_buckets, *keys)
            .write.bucketBy(n_buckets, *keys)
            .sortBy(*keys)
        )
        writer.saveAsTable(
            table_name,
            "parquet",
            path=Folder(spark, f"{path}/{version}/ordinary").full(),
        )
    versions_dir = Folder(spark, f"{path}/versions")
    versions_dir.publish_text(
        f"{len(versions_dir.names()) + 1:08}.json", json.dumps(manifest)
    )


def read_bucketed(spark: SparkSession, path: str) -> BucketedTable:
    """Open the latest table version without triggering a job or requiring a persistent catalog."""
    versions_dir = Folder(spark, f"{path}/versions")
    if not (manifest_names := versions_dir.names()):
        raise FileNotFoundError(f"{path} holds no bucketed table")
    manifest = json.loads(versions_dir.read_text(manifest_names[-1]))
    version_path = Folder(spark, f"{path}/{manifest['version']}").full()
    schema_ddl = manifest["columns"]
    keys = ", ".join(manifest["keys"])
    skewed_hashes = manifest["crowded_groups"]
    location = f"{version_path}/ordinary".replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet CLUSTERED BY ({keys}) "
            f"SORTED BY ({keys}) INTO {manifest['buckets']} BUCKETS LOCATION '{location}'"
        )
        bucketed_df = spark.table(table_name)
    skewed_paths = [f"{version_path}/crowded"] if skewed_hashes else []
    skewed_df = spark.read.schema(f"{schema_ddl}, {SLICE_COLUMN} int").parquet(
        *skewed_paths
    )
    return BucketedTable(manifest["keys"], bucketed_df, skewed_df, skewed_hashes)


def _assign_slices(df: DataFrame, order_by: list[str]) -> DataFrame:
    """Range-partition file-backed rows and add ``SLICE_COLUMN``. Equal values can span slices."""
    spark = df.sparkSession
    tiebreaker = struct("_metadata.file_name", "_metadata.row_index")
    n_slices = max(
        default_partition_count(spark), math.ceil(df.count() / group_row_limit(spark))
    )
    partitioned_df = df.withColumn(SLICE_COLUMN, tiebreaker).repartitionByRange(
        n_slices, *order_by, SLICE_COLUMN
    )
    return partitioned_df.withColumn(SLICE_COLUMN, spark_partition_id())


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary name, as bucketing needs a named table. Dropping it keeps the files."""
    table_name = f"fluxweave_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
