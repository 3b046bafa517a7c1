"""Table schemas. Timestamps are timezone-naive and represent UTC."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BYTES = BinaryType()
DAY = DateType()
TIME = TimestampNTZType()


def struct(**columns: DataType) -> StructType:
    """Build a schema from the given columns, in order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a new schema with ``columns`` appended to ``schema``."""
    return StructType(schema.fields + struct(**columns).fields)


_OBSERVATION = struct(site_id=TEXT, datetime=TIME, variable=TEXT, observation=DOUBLE)
TARGETS = extend_schema(_OBSERVATION, row_id=LONG)
TARGET_REVISIONS = extend_schema(_OBSERVATION, revision_id=LONG, received_at=TIME)
TARGET_FILES = struct(file_id=LONG, file_name=TEXT, body=TEXT)
BAD_LINES = struct(file_id=LONG, line_no=LONG, file_name=TEXT, reason=TEXT, line=TEXT)

WEATHER = struct(
    site_id=TEXT, datetime=TIME, parameter=LONG, variable=TEXT, prediction=DOUBLE
)
LOADED_WEATHER = extend_schema(WEATHER, loaded_at=TIME)
ISSUED_WEATHER = StructType(struct(reference_datetime=TIME).fields + WEATHER.fields)

# The ten columns of the submission format, in their required order.
FORECAST = struct(
    project_id=TEXT,
    model_id=TEXT,
    datetime=TIME,
    reference_datetime=TIME,
    duration=TEXT,
    site_id=TEXT,
    family=TEXT,
    parameter=TEXT,
    variable=TEXT,
    prediction=DOUBLE,
)
FORECAST_RERUNS = extend_schema(FORECAST, rerun_id=LONG, written_at=TIME)

PUBLISHED_SCORES = struct(
    project_id=TEXT,
    duration=TEXT,
    variable=TEXT,
    model_id=TEXT,
    reference_datetime=TIME,
    site_id=TEXT,
    datetime=TIME,
    crps=DOUBLE,
)

RUN_REQUESTS = struct(request_id=LONG, requested_at=TIME, site_id=TEXT)

TABLES = {
    "targets": TARGETS,
    "target_files": TARGET_FILES,
    "target_revisions": TARGET_REVISIONS,
    "weather_history": WEATHER,
    "weather_issues": ISSUED_WEATHER,
    "model_forecasts": FORECAST,
    "forecast_reruns": FORECAST_RERUNS,
    "baseline_forecasts": FORECAST,
    "published_scores": PUBLISHED_SCORES,
    "run_requests": RUN_REQUESTS,
}
