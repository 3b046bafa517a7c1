"""Tests that joins split a hot key across partitions, even with auto-broadcast disabled."""

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from fluxweave.operators import cells, diagnostics
from fluxweave.plans import live
from fluxweave.sources.tables import Tables
from fluxweave.workspace import materialize
from tests.support import physical_plan

COPIES = 100_000


@pytest.fixture(autouse=True)
def small_tasks(set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")


def make_skewed_df(spark, df, column):
    """Replicate the first row of ``df`` ``COPIES`` times, varying only ``column``."""
    literals = {name: lit(str(value)) for name, value in df.first().asDict().items()}
    copies = spark.range(COPIES, numPartitions=8).withColumns(
        literals | {column: xxhash64("id")}
    )
    cast_columns = [col(field.name).cast(field.dataType) for field in df.schema]
    return materialize(copies.select(cast_columns), "copies").repartition(8)


def max_partition_rows(df):
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return partition_ids.to_pandas().value_counts().max()


@pytest.fixture
def hot_cell(spark, tables):
    observed = tables.targets.where("variable = 'nee'").dropna()
    members = tables.model_forecasts.join(
        observed, ["site_id", "datetime", "variable"], "semi"
    )
    return make_skewed_df(spark, members, "prediction")


def test_member_errors_splits_hot_key_across_partitions(tables, hot_cell):
    assert (
        max_partition_rows(cells.member_errors(hot_cell, tables.targets)) < COPIES / 2
    )


def test_rank_histogram_uses_skew_join(tables, hot_cell):
    histogram = diagnostics.rank_histogram(hot_cell, tables.targets)
    assert sum(row.n_cells for row in histogram.collect()) == 1
    assert "skew=true" in physical_plan(histogram)


def test_request_status_splits_retries_across_partitions(spark, tables, small_folder):
    retries = make_skewed_df(spark, tables.run_requests.dropna(), "request_id")
    statuses = live.request_status(Tables(spark, small_folder, run_requests=retries))
    assert max_partition_rows(statuses) < COPIES / 2
