"""Parquet tables hash-partitioned by site, so jobs for a few sites scan only a few files."""

import json
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.types import StructType

from fluxweave.sources.archives import read_archive
from fluxweave.sources.filesystem import Folder

# A collection of site IDs or a DataFrame with ``site_id``. Nulls and duplicates are ignored.
Sites = DataFrame | Collection[str]

_LAYOUT_FILE = "layout.json"
_BUCKET_COLUMN = "site_bucket"


def get_distinct_sites(spark: SparkSession, sites: Sites) -> DataFrame:
    """Return the distinct non-null ``site_id`` values in ``sites``."""
    if isinstance(sites, str):
        raise TypeError("sites must be a collection of ids, not a single string")
    if not isinstance(sites, DataFrame):
        sites = spark.createDataFrame([(site,) for site in sites], "site_id string")
    return sites.select("site_id").dropna().distinct()


class SiteStore:
    """A table partitioned into buckets by a hash of ``site_id``.

    Unlike partitioning by site, this supports arbitrary IDs and any number of sites. Each file is
    sorted by site, so filtering on site IDs also skips most row groups within a bucket.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._spark = spark
        self._schema = schema
        self._folder = Folder(spark, path)
        self._rows = f"{self._folder.path}/rows"

    def exists(self) -> bool:
        """Return whether the table has been initialized by an append, even an empty one."""
        return _LAYOUT_FILE in self._folder.names()

    def append(
        self,
        df: DataFrame,
        sort_columns: Sequence[str] = (),
        num_buckets: int = 256,
        gather: bool = True,
    ) -> None:
        """Append rows sorted by site and ``sort_columns``. The first call sets the bucket count.

        With ``gather=False`` the shuffle is skipped and each task writes one file per bucket in its
        partition. Use this for large rows that are already co-located by site.
        """
        if num_buckets < 1:
            raise ValueError("buckets must be positive")
        if not self.exists():
            self._folder.publish_text(
                _LAYOUT_FILE, json.dumps({"buckets": num_buckets})
            )
        # Rebalancing coalesces a small bucket into one file and splits skewed buckets across tasks.
        bucketed_df = df.select(*self._schema.names, self._bucket())
        bucketed_df = (
            bucketed_df.hint("rebalance", _BUCKET_COLUMN) if gather else bucketed_df
        )
        sorted_df = bucketed_df.sortWithinPartitions(
            _BUCKET_COLUMN, "site_id", *sort_columns
        )
        sorted_df.write.parquet(self._rows, mode="append", partitionBy=_BUCKET_COLUMN)

    def read(self, sites: Sites | None = None) -> DataFrame:
        """Read all rows, or only the buckets for ``sites`` without listing other partitions.

        The result includes other sites in the same buckets, so the caller can filter them out where
        it is cheapest. Only bucket IDs are collected to the driver, however large ``sites`` is.
        """
        if sites is None:
            bucket_ids = range(self._bucket_count())
        else:
            buckets_df = (
                get_distinct_sites(self._spark, sites).select(self._bucket()).distinct()
            )
            bucket_ids = (bucket_id for (bucket_id,) in buckets_df.collect())
        partition_filters = {_BUCKET_COLUMN: list(map(str, bucket_ids))}
        return read_archive(self._spark, self._rows, self._schema, partition_filters)

    def _bucket_count(self) -> int:
        if not self.exists():
            raise FileNotFoundError(
                f"{self._folder.path} holds no table laid out by site"
            )
        return json.loads(self._folder.read_text(_LAYOUT_FILE))["buckets"]

    def _bucket(self) -> Column:
        return pmod(xxhash64("site_id"), self._bucket_count()).alias(_BUCKET_COLUMN)
