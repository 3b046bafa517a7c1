"""Read the input tables and enforce their schemas by column name."""

from datetime import date, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructField, StructType, TimestampType

from fluxweave import schemas
from fluxweave.functions.calendar import clock_time, instant, to_utc_timestamp_ntz
from fluxweave.functions.statistics import nan_to_null
from fluxweave.session import apply_defaults
from fluxweave.sources.filesystem import Folder

# Defaults for columns missing from a streamed file. These values never occur in real data.
_MISSING_COLUMN_SENTINELS = {
    schemas.TEXT: "'<absent column>'",
    schemas.LONG: "-9223372036854775807L",
    schemas.DOUBLE: "-1.2345678912345E300D",
    schemas.TIME: "TIMESTAMP_NTZ '0001-02-03 04:05:06'",
}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema`` by name, ignoring input order and extra columns.

    NaN becomes null and time zone-aware timestamps become UTC ``TIMESTAMP_NTZ``, so operators see
    a single representation of missing values and of time. Raises if a column is missing.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    missing_columns = [name for name in schema.names if name not in source_types]
    if missing_columns:
        raise ValueError(
            f"the table lacks the columns {missing_columns}; it has {df.columns}"
        )
    return df.select(
        [_conform_column(field, source_types[field.name]) for field in schema]
    )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory and conform it to ``schema``."""
    return conform_to_schema(spark.read.parquet(path), schema)


def filter_time_range(
    df: DataFrame, column: str, start: date | datetime, end: date | datetime
) -> DataFrame:
    """Filter to rows from ``start`` to ``end`` inclusive. Dates are treated as midnight UTC.

    The bounds match the column's type. Call this before ``conform_to_schema`` so the predicate is
    pushed down to the scan whether or not the stored timestamps are time zone-aware.
    """
    to_literal = instant if dict(df.dtypes).get(column) == "timestamp" else clock_time
    return df.where(col(column).between(to_literal(start), to_literal(end)))


def _conform_column(field: StructField, source_type: DataType) -> Column:
    column = col(field.name)
    if isinstance(source_type, TimestampType):
        column = to_utc_timestamp_ntz(column)
    if source_type != field.dataType:
        column = column.cast(field.dataType).alias(field.name)
    return (
        nan_to_null(column).alias(field.name)
        if field.dataType == schemas.DOUBLE
        else column
    )


def _table(name: str) -> cached_property:
    return cached_property(lambda tables: tables.read(name, schemas.TABLES[name]))


class Tables:
    """Job input tables, loaded lazily from ``<folder>/<name>.parquet``.

    A DataFrame passed as a keyword argument overrides the stored table of that name. With an
    ``issue_store``, jobs read only the partitions for the weather issues they need. With a
    ``history_store``, jobs read only the weather history buckets for the sites they need.
    """

    targets = _table("targets")
    target_files = _table("target_files")
    target_revisions = _table("target_revisions")
    weather_history = _table("weather_history")
    weather_issues = _table("weather_issues")
    model_forecasts = _table("model_forecasts")
    forecast_reruns = _table("forecast_reruns")
    baseline_forecasts = _table("baseline_forecasts")
    published_scores = _table("published_scores")
    run_requests = _table("run_requests")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        issue_store: str | None = None,
        history_store: str | None = None,
        **overrides: DataFrame,
    ) -> None:
        if unknown_tables := sorted(set(overrides) - set(schemas.TABLES)):
            raise ValueError(
                f"unknown tables {unknown_tables}; known are {list(schemas.TABLES)}"
            )
        self.spark = apply_defaults(spark)
        self.issue_store = issue_store
        self.history_store = history_store
        self._folder = str(folder).rstrip("/")
        self._given = overrides

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self._folder}/{name}.parquet"

    def raw(self, name: str) -> DataFrame:
        """Return the override or stored table without enforcing a schema."""
        override_df = self._given.get(name)
        return (
            self.spark.read.parquet(self.path(name))
            if override_df is None
            else override_df
        )

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read a table and conform it to ``schema``."""
        return conform_to_schema(self.raw(name), schema)

    def identity(self, name: str) -> str:
        """Return a fingerprint that changes when the table changes.

        Stored tables are hashed by file path, size and modification time, overrides by row content.
        """
        if name in self._given:
            hash_input_df = getattr(self, name)
        else:
            stores = {
                "weather_issues": self.issue_store,
                "weather_history": self.history_store,
            }
            path = stores.get(name) or self.path(name)
            files_df = self.spark.read.load(
                path, "binaryFile", recursiveFileLookup=True
            )
            hash_input_df = files_df.drop("content")
        checksum = F.sum(xxhash64(*hash_input_df.columns).cast("decimal(38, 0)"))
        return "{}:{}".format(*hash_input_df.agg(count("*"), checksum).first())

    def stream(self, name: str, **options: str | int) -> DataFrame:
        """Read a table as a file stream. Options such as ``maxFilesPerTrigger`` set the batch size.

        A file with a missing column fails its micro-batch, regardless of when it arrives.
        """
        path = self.path(name)
        schema = schemas.TABLES[name]
        if Folder(self.spark, path).is_file():
            # The file source requires a directory or a glob, so match a single file with a glob.
            path = f"{self._folder}/{{{name}}}.parquet"
        # A stream applies its schema to every file. Without sentinel defaults, a missing column
        # would be indistinguishable from a column of nulls.
        sentinels = {
            field: _MISSING_COLUMN_SENTINELS[field.dataType] for field in schema
        }
        read_fields = [
            StructField(f.name, f.dataType, True, {"EXISTS_DEFAULT": sentinels[f]})
            for f in schema
        ]
        # By default Spark ignores a new file that was last modified over a week before the others.
        reader = self.spark.readStream.schema(StructType(read_fields)).option(
            "maxFileAge", "36500d"
        )
        missing_column = coalesce(
            *(when(col(f.name) == expr(sentinels[f]), f.name) for f in schema)
        )
        error_message = concat(
            lit(f"a file of {name} lacks the column "), missing_column
        )
        stream_df = reader.options(**options).parquet(path)
        validated_df = stream_df.where(
            assert_true(missing_column.isNull(), error_message).isNull()
        )
        return conform_to_schema(
            validated_df.select(
                [col(f.name).alias(f.name, metadata={}) for f in schema]
            ),
            schema,
        )
