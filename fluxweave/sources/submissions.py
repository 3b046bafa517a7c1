"""Read and write submission files: one CSV per model, origin and site."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    octet_length,
    regexp_replace,
    sha2,
    substring,
    when,
)

from fluxweave import schemas
from fluxweave.functions.calendar import utc_date
from fluxweave.functions.labels import forecast_file_name
from fluxweave.operators.cells import FORECAST_FILE_KEYS
from fluxweave.operators.origins import with_origin
from fluxweave.sources.csv_tables import csv_line, read_csv_table
from fluxweave.sources.named_files import write_named_files
from fluxweave.sources.tables import conform_to_schema

# The file name limit in bytes, and an ID length that guarantees two IDs fit within it.
_MAX_FILE_NAME_LENGTH = 255
_MAX_ID_LENGTH = 90
_DIGEST_LENGTH = 24

_SORT_COLUMNS = ("variable", "datetime", "parameter")


def write_site_forecasts(
    forecast_df: DataFrame, output_dir: str, portable: bool = True
) -> None:
    """Write each submission to one CSV file in ``output_dir``, leaving other files untouched.

    With ``portable=True``, unusual names are sanitized so the output is safe for any file system
    and any mix of models. Otherwise only invalid file names are sanitized.
    """
    df = with_origin(conform_to_schema(forecast_df, schemas.FORECAST))
    columns = schemas.FORECAST.names
    output_df = df.withColumn("file", _build_file_name(portable))
    write_named_files(
        output_df, _SORT_COLUMNS, ",".join(columns), output_dir, csv_line(columns)
    )


def read_site_forecasts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all submissions in a directory."""
    return read_csv_table(spark, input_dir, schemas.FORECAST)


def list_site_forecasts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per submission with its file name, counts and prediction range."""
    by_file = with_origin(read_site_forecasts(spark, input_dir)).groupBy(
        *FORECAST_FILE_KEYS
    )
    aggregations = {
        "n_rows": count("*"),
        "n_missing": count_if(col("prediction").isNull()),
        "n_days": count_distinct(utc_date("datetime")),
        "min_prediction": F.min("prediction"),
        "max_prediction": F.max("prediction"),
    }
    file_name = forecast_file_name(col("origin"), col("model_id"), col("site_id"))
    return by_file.agg(
        *(expr.alias(column) for column, expr in aggregations.items())
    ).select(*FORECAST_FILE_KEYS, file_name.alias("file_name"), *aggregations)


def _build_file_name(portable: bool) -> Column:
    """Build the submission file name, falling back to sanitized IDs plus a hash for uniqueness.

    Long IDs and IDs with special characters are not portable. Neither is a model ID containing a
    dash, which makes the start of the site ID ambiguous.
    """
    origin = col("origin")
    model = col("model_id")
    site = col("site_id")
    is_portable = model.rlike(rf"\A[\w.]{{0,{_MAX_ID_LENGTH}}}\z") & site.rlike(
        rf"\A[\w., -]{{0,{_MAX_ID_LENGTH}}}\z"
    )
    safe_model, safe_site = (
        regexp_replace(substring(id_column, 1, _MAX_ID_LENGTH), r"[^\w.-]", "_")
        for id_column in (model, site)
    )
    digest = substring(sha2(concat(sha2(model, 256), site), 256), 1, _DIGEST_LENGTH)
    sanitized_name = forecast_file_name(
        origin, safe_model, concat_ws("~", safe_site, digest)
    )
    file_name = forecast_file_name(origin, model, site)
    is_valid = (octet_length(file_name) <= _MAX_FILE_NAME_LENGTH) & ~file_name.rlike(
        r"[/:\x00]"
    )
    return when(is_portable if portable else is_valid, file_name).otherwise(
        sanitized_name
    )
