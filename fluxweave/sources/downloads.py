"""Parse and validate raw CSV downloads of observations, line by line.

Spark's CSV reader binds columns by position, assumes one layout for all files and cannot report
where or why a line failed. Downloads vary in column order and contain malformed lines, so this
module parses each line against its own file's header, using built-in string functions.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    count,
    floor,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from fluxweave import schemas
from fluxweave.operators.ordering import number_rows
from fluxweave.sources import compressed
from fluxweave.sources.csv_tables import write_csv_table
from fluxweave.sources.filesystem import Folder
from fluxweave.sources.stored_table import StoredTable
from fluxweave.workspace import materialize

log = logging.getLogger(__name__)

_REQUIRED_COLUMNS = ("site_id", "datetime", "variable", "observation")
_NULL_KEY_VALUES = ("", "NA")
_NULL_NUMERIC_VALUES = ("", "NA", "NaN")
_LINES_PER_BLOCK = 10_000

# Possessive quantifiers prevent backtracking, so matching stays linear in the field length.
_CSV_FIELD_PATTERN = r'\G((?:[^,"]++|"[^"]*+")*+),'
_DATE_OR_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(T\d\d:\d\d:\d\dZ)?\z"
_NUMBER_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"


def validate_bodies(files_df: DataFrame) -> DataFrame:
    """Validate the data lines of downloads stored as text, with one file ``body`` per row."""
    split_df = files_df.select(
        "file_id", "file_name", split("body", r"\r?\n").alias("lines")
    )
    with_layout_df = split_df.withColumn("layout", _parse_header(col("lines")[0]))
    lines_df = with_layout_df.select(
        "file_id",
        "file_name",
        "layout",
        posexplode_outer("lines").alias("index", "line"),
    )
    numbered_df = lines_df.withColumn("line_no", col("index").cast("bigint") + 1).drop(
        "index"
    )
    return _validate_lines(numbered_df)


def validate_files(spark: SparkSession, path: str) -> DataFrame:
    """Validate the data lines of the plain or compressed CSV files at ``path``.

    ``file_id`` numbers the files by modification time. A file that cannot be decompressed does not
    fail the load: it yields the lines before the corruption, then one invalid line with the reason
    ``damaged`` in place of the rest. Any other read error is raised, as is corruption on a file
    system that only Spark can open.
    """
    lines_df = _read_numbered_lines(spark, path)
    line = col("line")
    layouts_df = lines_df.where(col("line_no") == 1).select(
        "file_id", _parse_header(line).alias("layout")
    )
    corrupt_df = lines_df.where(line.isNull()).withColumn("reason", lit("damaged"))
    return _validate_lines(lines_df.join(layouts_df, "file_id")).unionByName(
        corrupt_df, allowMissingColumns=True
    )


def get_valid_lines(validated_df: DataFrame) -> DataFrame:
    """Return the typed observations from the lines that passed validation."""
    return validated_df.where(col("reason").isNull()).select(
        "file_id", "line_no", *_REQUIRED_COLUMNS
    )


def get_invalid_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, each with its first failure reason."""
    return validated_df.where(col("reason").isNotNull()).select(schemas.BAD_LINES.names)


def quarantine_table(spark: SparkSession, path: str) -> StoredTable:
    """Return a stored table for the output of ``get_invalid_lines``."""
    return StoredTable(spark, path, schemas.BAD_LINES)


def read_targets_csv(spark: SparkSession, path: str, quarantine_path: str) -> DataFrame:
    """Read the valid lines of CSV files as a targets table, with ``row_id`` in file order.

    Invalid lines are written to a CSV table at ``quarantine_path``.
    """
    validated_df = materialize(validate_files(spark, path), "checked_lines")
    write_csv_table(
        get_invalid_lines(validated_df), quarantine_path, sort_by=["file_id", "line_no"]
    )
    if n_invalid := get_invalid_lines(validated_df).count():
        log.warning(
            "%d line(s) of %s could not be loaded; see %s",
            n_invalid,
            path,
            quarantine_path,
        )
    valid_df = get_valid_lines(validated_df)
    return number_rows(valid_df, [], ["file_id", "line_no"], "row_id").select(
        schemas.TARGETS.names
    )


def _read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Number the lines of each file without loading a whole file into memory or a single task.

    Lines get consecutive IDs within each file split. Materializing makes these IDs stable, and a
    small table of per-split offsets converts them to line numbers. A null line marks corruption.
    """
    lines_df = _read_lines_by_split(spark, path)
    lines_df = materialize(
        lines_df.withColumn("line", regexp_replace("line", r"\r\z", "")), "lines"
    )
    splits_df = lines_df.groupBy("written_at", "file_name", "split").agg(
        F.min("serial").alias("first_serial"), count("*").alias("n_lines")
    )
    splits_df = materialize(splits_df, "splits")
    files_df = splits_df.select("written_at", "file_name").distinct()
    files_df = number_rows(files_df, [], ["written_at", "file_name"], "file_id")
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offset = cumulative_lines - col("n_lines") + 1 - col("first_serial")
    offsets_df = splits_df.select("file_name", "split", offset.alias("shift")).join(
        files_df, "file_name"
    )
    return lines_df.join(offsets_df, ["file_name", "split"]).select(
        "file_id", "file_name", (col("serial") + col("shift")).alias("line_no"), "line"
    )


def _read_lines_by_split(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` with its file metadata, file ``split`` and ``serial`` ID in one pass.

    Spark reads uncompressed files in splits. A compressed file is one split, streamed by one task.
    """
    metadata_columns = (
        col("_metadata.file_modification_time").alias("written_at"),
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
    )
    extension = lower(substring_index("_metadata.file_name", ".", -1))
    files_df = spark.read.load(path, "binaryFile")
    if (
        unsupported_file := files_df.where(
            extension.isin(*compressed.UNVERIFIABLE_CODECS)
        )
        .select("path")
        .first()
    ):
        raise ValueError(
            f"{unsupported_file.path} has a format in which damage would go unnoticed"
        )

    is_streamed = extension.isin(*compressed.DECOMPRESSORS) & compressed.can_stream(
        Folder(spark, path).uri()
    )
    text_df = (
        spark.read.option("ignoreCorruptFiles", False)
        .text(path, lineSep="\n")
        .where(~is_streamed)
    )
    serial = monotonically_increasing_id().alias("serial")
    plain_df = text_df.select(*metadata_columns, serial, col("value").alias("line"))
    decompressed_df = compressed.stream_lines(
        files_df.where(is_streamed).select(*metadata_columns)
    )
    return plain_df.unionByName(
        decompressed_df.withColumn("line", col("line").cast("string"))
    )


def _validate_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each data line into typed columns, setting ``reason`` if the line is invalid."""
    line = col("line")
    df = lines_df.where((col("line_no") > 1) & (line != ""))
    # Repartition by block: validation costs far more than the shuffle, and file sizes can be skewed.
    df = df.withColumn("block", floor(col("line_no") / _LINES_PER_BLOCK))
    df = _with_columns_evaluated_once(
        df.repartition("file_id", "block"), fields=_fields(line)
    )
    df = _with_columns_evaluated_once(
        df,
        **{
            name: _unquote(get("fields", col(f"layout.{name}")))
            for name in _REQUIRED_COLUMNS
        },
    )
    time_text = col("datetime")
    number_text = col("observation")
    df = _with_columns_evaluated_once(
        df,
        time=when(
            time_text.rlike(_DATE_OR_TIMESTAMP_PATTERN),
            time_text.try_cast(schemas.TIME),
        ),
        number=when(
            number_text.rlike(_NUMBER_PATTERN), number_text.try_cast(schemas.DOUBLE)
        ),
    )
    has_unclosed_quote = (
        octet_length(line) - octet_length(replace(line, lit('"')))
    ) % 2 == 1
    is_missing_key = col("site_id").isin(*_NULL_KEY_VALUES) | col("variable").isin(
        *_NULL_KEY_VALUES
    )
    reason = (
        when(least(*(f"layout.{name}" for name in _REQUIRED_COLUMNS)) < 0, "header")
        .when(has_unclosed_quote | (size("fields") != col("layout.width")), "fields")
        .when(is_missing_key, "key")
        .when(col("time").isNull(), "datetime")
        .when(
            col("number").isNull() & ~number_text.isin(*_NULL_NUMERIC_VALUES),
            "observation",
        )
    )
    return df.select(
        "file_id",
        "line_no",
        "file_name",
        "site_id",
        col("time").alias("datetime"),
        "variable",
        col("number").alias("observation"),
        reason.alias("reason"),
        "line",
    )


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated only once per row.

    The optimizer inlines a projected expression into every filter that references it, but does not
    inline the output of a generator.
    """
    values = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(values)))


def _parse_header(header: Column) -> Column:
    """Return the header's field count and the 0-based index of each required column (-1 if missing)."""
    names = transform(_fields(regexp_replace(header, "\\A\ufeff", "")), _unquote)
    positions = [
        (array_position(names, name) - 1).cast("int").alias(name)
        for name in _REQUIRED_COLUMNS
    ]
    return struct(size(names).alias("width"), *positions)


def _fields(line: Column) -> Column:
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def _unquote(field: Column) -> Column:
    text = trim(field)
    is_quoted = text.startswith('"') & text.endswith('"')
    unquoted = replace(text.substr(lit(2), length(text) - 2), lit('""'), lit('"'))
    return when(is_quoted, unquoted).otherwise(text)
