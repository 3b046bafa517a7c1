"""Tests for lags, as-of lookups and daily weather against hand-computed results."""

from datetime import date
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, count_if, expr, lit, spark_partition_id

from fluxweave import schemas
from fluxweave.config import AIR_TEMPERATURE, WEATHER_VARIABLES
from fluxweave.operators import features, observations, ordering, weather
from fluxweave.operators.origins import OriginGrid
from fluxweave.session import GROUP_ROWS_KEY
from fluxweave.sources.tables import conform_to_schema
from fluxweave.sources.tables import Tables
from fluxweave.sources.weather import get_history_between
from tests.support import NAN, frame


@pytest.fixture
def targets(spark):
    nee_by_day = {1: 1.0, 2: NAN, 3: 3.0, 6: 6.0, 7: 7.0}
    rows = [
        ("A", f"2024-01-0{day}", "nee", value, -day)
        for day, value in nee_by_day.items()
    ]
    return conform_to_schema(frame(spark, schemas.TARGETS, rows), schemas.TARGETS)


def readings(spark, rows):
    return conform_to_schema(frame(spark, schemas.WEATHER, rows), schemas.WEATHER)


def test_lag_is_computed_by_row_before_dropping_missing_values(targets):
    prepared = observations.prepare_targets(targets).select(
        "position", "observation", "nee_lag1"
    )
    assert sorted(prepared.collect()) == [
        (1, 1, None),
        (2, 3, None),
        (3, 6, 3),
        (4, 7, 6),
    ]


def test_last_observation_is_strictly_before_origin_with_unbounded_lookback(
    spark, targets
):
    grid = OriginGrid(date(2024, 1, 1), date(2024, 3, 1), step_days=1)
    lookup_keys = grid.frame(spark).withColumn("site_id", lit("A"))
    for latest_df in (
        observations.last_observation_before_origins(targets, grid),
        observations.last_observation_before(
            observations.observed_days(targets), lookup_keys
        ),
    ):
        lags = dict(latest_df.select("origin", "nee_lag1").collect())
        assert [lags.get(origin) for origin in grid.dates] == [
            None,
            1,
            1,
            3,
            3,
            3,
            6,
        ] + [7] * 54


def test_members_are_weighted_equally_regardless_of_reading_count(spark):
    kelvins = [
        (0, 283.15),
        (0, 285.15),
        (0, 287.15),
        (0, None),
        (1, 293.15),
        (1, NAN),
        (2, NAN),
    ]
    history = readings(
        spark, [("A", "2024-01-01", m, AIR_TEMPERATURE, k) for m, k in kelvins]
    )
    row = weather.member_means(weather.daily_weather(history)).first()
    assert (row.n_members, row.temp_c, row.sw, row.vpd) == (
        3,
        pytest.approx(16),
        None,
        None,
    )


def test_history_ends_at_start_of_last_day(spark):
    times = [
        "2022-12-31T23:59",
        "2023-01-01T00:00",
        "2025-02-05T00:00",
        "2025-02-05T01:00",
    ]
    history = readings(
        spark, [("A", time, i, AIR_TEMPERATURE, 1) for i, time in enumerate(times)]
    )
    tables = Tables(spark, "", weather_history=history)
    assert [row.parameter for row in get_history_between(tables).collect()] == [1, 2]


def test_horizon_covers_leads_0_to_34_with_constant_lag(spark, targets):
    days = ["2024-06-30", "2024-07-01", "2024-08-04", "2024-08-05"]
    history = readings(
        spark, [("A", d, 0, name, 50) for d in days for name in WEATHER_VARIABLES]
    )
    grid = OriginGrid.single(date(2024, 7, 1))
    inputs = features.backtest_inputs(targets, weather.daily_weather(history), grid)
    assert sorted(inputs.select("lead_time", "nee_lag1").collect()) == [(0, 7), (34, 7)]


@pytest.mark.parametrize("limit", [1, 50, 10_000])
def test_ordered_scan_matches_sequential_scan_at_any_skew_threshold(
    spark, set_conf, limit
):
    set_conf(GROUP_ROWS_KEY, limit)
    groups = {
        "hot": range(1_500),
        "alone": [0],
        **{f"pair {i}": [i, i + 1] for i in range(1_100)},
    }
    expected = []
    for key, steps in groups.items():
        values = [None if step % 3 == 0 else step for step in steps]
        expected += zip(
            [key] * len(steps), steps, values, accumulate(steps), [None, *values]
        )
    df = frame(
        spark, "key string, step long, value long", [row[:3] for row in expected[::-1]]
    )
    result = ordering.scan_in_order(
        df,
        ["key"],
        ["step"],
        totals={"total": col("step")},
        lags={"before": col("value")},
    )
    assert sorted(result.collect()) == sorted(expected)


def test_skewed_group_is_split_across_partitions(spark, set_conf):
    set_conf(GROUP_ROWS_KEY, 1_000)
    # Disable auto-broadcast and coalescing so Spark plans this small input like a large table.
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_conf("spark.sql.shuffle.partitions", 32)
    numbered = ordering.number_rows(spark.range(60_000), [], ["id"])
    counts = numbered.groupBy(spark_partition_id()).agg(
        count_if(expr("position = id + 1"))
    )
    partition_sizes = [size for _, size in counts.collect()]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 60_000 / 4
