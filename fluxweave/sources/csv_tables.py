"""CSV tables that round-trip losslessly, with a header, ISO timestamps in UTC, and NA for null."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, to_csv, when
from pyspark.sql.types import StructField, StructType

from fluxweave import schemas
from fluxweave.sources.filesystem import Folder
from fluxweave.sources.tables import conform_to_schema

NULL_VALUE = "NA"
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

# Quoted fields may span lines, so files are not splittable; keep each small enough for one task.
_ROWS_PER_FILE = 1_000_000
_DIALECT = {"header": True, "escape": '"', "lineSep": "\n"}
# The parser allocates a new buffer for every file, and the default is a million characters.
_READ_OPTIONS = {"multiLine": True, "enforceSchema": False, "inputBufferSize": 2**15}
_WRITE_OPTIONS = {
    "nullValue": NULL_VALUE,
    "timestampNTZFormat": TIME_FORMAT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer configured for this CSV dialect."""
    return df.write.format("csv").options(
        **_DIALECT, **_WRITE_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
    )


def csv_line(columns: Sequence[str]) -> Column:
    """Serialize ``columns`` as one line in this CSV dialect, without a line terminator."""
    return to_csv(struct(*columns), {"escape": _DIALECT["escape"], **_WRITE_OPTIONS})


def write_csv_table(df: DataFrame, path: str, sort_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a directory of CSV files, overwriting any previous export.

    With ``sort_by``, reading the files in name order returns the rows in sorted order. A path that
    contains anything but a previous export is rejected, so a mistyped path cannot cause data loss.
    """
    for name in Folder(df.sparkSession, path).names():
        if not (name.startswith("part-") and name.endswith(".csv")):
            raise FileExistsError(
                f"{path} holds {name}, which is no part of a CSV export"
            )
    csv_writer(df.orderBy(*sort_by) if sort_by else df).save(path, mode="overwrite")


def read_csv_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    nullable_strings: Collection[str] = (),
) -> DataFrame:
    """Read all CSV files under ``path``. Their headers must match the columns of ``schema``.

    Strings are read verbatim, so NA is a valid site name. NA is parsed as null only in non-string
    columns and in the columns listed in ``nullable_strings``.
    """
    string_schema = schemas.struct(**dict.fromkeys(schema.names, schemas.TEXT))
    reader = spark.read.schema(string_schema).options(
        **_DIALECT, **_READ_OPTIONS, recursiveFileLookup=True
    )
    parsed_columns = [
        _parse_column(field, field.name in nullable_strings).alias(field.name)
        for field in schema
    ]
    return conform_to_schema(reader.csv(path).select(parsed_columns), schema)


def _parse_column(field: StructField, nullable: bool) -> Column:
    raw_value = col(field.name)
    if field.dataType == schemas.TEXT and not nullable:
        return coalesce(raw_value, lit(""))
    return when(raw_value != NULL_VALUE, raw_value).cast(field.dataType)
