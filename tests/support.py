"""Helpers for comparing results and building small test DataFrames."""

import io
import math
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import redirect_stdout
from datetime import date, datetime

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from fluxweave import schemas

NAN = math.nan


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in schemas.TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order, with a float tolerance of 1e-9."""
    actual, expected = (_to_sorted_table(data) for data in (actual, expected))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), name
            np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-9, err_msg=name)
        else:
            assert left.equals(right), name


def physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def parallel_map(func: Callable, items: Iterable) -> list:
    """Map ``func`` over ``items`` in threads, since planning dominates queries on small tables."""
    with ThreadPoolExecutor() as pool:
        return list(pool.map(func, items))


def frame(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples. Dates and timestamps may be given as ISO strings."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    """Create an Arrow table from tuples, like ``frame`` but without a Spark session."""
    parsers = {schemas.DAY: date.fromisoformat, schemas.TIME: datetime.fromisoformat}
    records = [
        {
            field.name: (
                parsers.get(field.dataType, str)(value)
                if isinstance(value, str)
                else value
            )
            for field, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.take(
        pc.sort_indices(table, [(field.name, "ascending") for field in floats_last])
    )
