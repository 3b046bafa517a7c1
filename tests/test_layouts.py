"""Tests for stores bucketed by site or site and day: pruning, shuffle avoidance and correctness."""

import uuid
from contextlib import contextmanager
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when, xxhash64

from fluxweave.operators import features, scoring
from fluxweave.plans import live
from fluxweave.plans.site_days import SiteDayStore
from fluxweave.queries.shared import standard_daily_weather
from fluxweave.session import GROUP_ROWS_KEY
from fluxweave.sources.bucketed import materialize_and_detect_skew
from fluxweave.sources.tables import Tables
from fluxweave.sources.weather import add_to_history_store, get_history_between
from tests.support import assert_same_rows, physical_plan
from tests.test_scans import with_row_counter

QUERY_NAMES = ("labelled_rows", "member_errors", "site_summary", "scores")


def corrupt_other_site_files(store_dir, site):
    """Corrupt every part file that has no rows for ``site``, so that reading one fails the job."""
    paths = list(store_dir.rglob("part-*"))
    other_paths = [
        path for path in paths if site not in pq.read_table(path)["site_id"].to_pylist()
    ]
    assert 0 < len(other_paths) < len(paths)
    for path in other_paths:
        # Deliberately write invalid Parquet as test data.
        path.write_bytes(b"no Parquet")


@contextmanager
def no_jobs(spark):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield
        # Jobs are reported in order, so once this sentinel job is visible, any earlier job is too.
        sc.parallelize([0], 1).count()
        while not (job_ids := sc.statusTracker().getJobIdsForGroup(job_group)):
            pass
        assert len(job_ids) == 1
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_live_run_prunes_history_store_to_requested_sites(spark, odd_folder, tmp_path):
    source_tables = Tables(spark, odd_folder)
    store_tables = Tables(spark, odd_folder, history_store=str(tmp_path))
    for n_buckets, predicate in ((16, "parameter % 2 = 0"), (99, "parameter % 2 <> 0")):
        add_to_history_store(
            source_tables.weather_history.where(predicate), str(tmp_path), n_buckets
        )
    assert_same_rows(
        get_history_between(store_tables), get_history_between(source_tables)
    )

    corrupt_other_site_files(tmp_path, "HOT")
    expected = live.build_live_stages(source_tables, ["HOT"], date(2024, 7, 1)).training
    assert not expected.isEmpty()
    for sites in (
        ["HOT"],
        source_tables.run_requests.where("site_id = 'HOT' OR site_id IS NULL"),
    ):
        assert_same_rows(
            live.build_live_stages(store_tables, sites, date(2024, 7, 1)).training,
            expected,
        )
    with pytest.raises(FileNotFoundError):
        get_history_between(
            Tables(spark, odd_folder, history_store=str(tmp_path / "mistyped"))
        )


def test_materializes_and_detects_skewed_keys_in_single_pass(spark, set_conf):
    set_conf(GROUP_ROWS_KEY, 2_000)
    key = when(col("id") % 3 == 0, -1).when(col("id") % 20 == 1, -2)
    df = spark.range(90_000, numPartitions=5).select(
        key.otherwise(col("id") % 997).alias("k")
    )
    counted_df, row_counter = with_row_counter(df)
    stored_df, hot_key_hashes = materialize_and_detect_skew(counted_df, ["k"])
    assert row_counter.value == stored_df.count() == 90_000
    assert {
        k for (k,) in stored_df.where(xxhash64("k").isin(hot_key_hashes)).collect()
    } == {-1, -2}


@pytest.fixture
def store(spark, tables, tmp_path):
    site_day_store = SiteDayStore(spark, str(tmp_path / "it's a store"), buckets=5)
    site_day_store.put_targets(tables.targets)
    site_day_store.put_weather(standard_daily_weather(tables))
    site_day_store.put_forecast(tables.model_forecasts)
    return site_day_store


def test_store_queries_are_lazy_and_shuffle_free(spark, tables, store, tmp_path):
    with no_jobs(spark):
        reopened = SiteDayStore(spark, str(tmp_path / "it's a store"))
        plans = [
            physical_plan(getattr(reopened, query_name)()) for query_name in QUERY_NAMES
        ]
    for plan in plans:
        assert "Exchange" not in plan and plan.count("Bucketed: true") == 2
    assert not spark.catalog.listTables()

    updated_targets = tables.targets.withColumn("observation", col("observation") + 1)
    reopened.put_targets(updated_targets)
    assert_same_rows(
        store.scores(), scoring.score_forecasts(tables.model_forecasts, updated_targets)
    )
    expected = features.labelled_rows(updated_targets, standard_daily_weather(tables))
    assert_same_rows(store.labelled_rows(), expected)
