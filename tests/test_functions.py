"""Tests for column expressions and the origin grid."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, date_sub, lit

from fluxweave.config import EnsembleSettings, ForestSettings
from fluxweave.functions import calendar, draws, meteorology, statistics
from fluxweave.operators.origins import OriginGrid
from tests.support import frame


def values(df, expression):
    return [value for (value,) in df.select(expression).collect()]


def test_vapour_pressure(spark):
    df = frame(
        spark,
        "t double, h double",
        [(20, 50), (0, 100), (25, 0), (-237.3, 1), (0, 110)],
    )
    saturation = meteorology.saturation_pressure(df.t)
    assert values(df, saturation) == pytest.approx(
        [2.338281, 0.6108, 3.167778, None, 0.6108]
    )
    deficits = values(df, meteorology.vapour_deficit(saturation, df.h))
    assert deficits == pytest.approx([1.169141, 0, 3.167778, None, -0.06108])


def test_day_366_has_same_seasonal_encoding_as_day_1(spark):
    df = frame(spark, "date date", [("2024-01-01",), ("2024-12-31",)])
    first, last = (
        df.withColumns(calendar.seasonal_features("date")).drop("date").collect()
    )
    assert tuple(first) == pytest.approx((1, 0.017213, 0.999852), abs=1e-6)
    assert tuple(last) == pytest.approx((366, 0.017213, 0.999852), abs=1e-6)


def test_live_origin_uses_utc_date():
    assert calendar.get_live_origin(datetime(2024, 7, 3, 23, 59, 59)) == date(
        2024, 7, 1
    )
    local_time = datetime.fromisoformat("2024-07-03T23:00-05:00")
    assert calendar.get_live_origin(local_time) == date(2024, 7, 2)


def test_sd_fallback_applies_only_to_null_or_zero(spark):
    df = frame(spark, "sd double", [(None,), (0,), (1e-9,)])
    assert values(df, statistics.sd_or_fallback(df.sd)) == [1e-6, 1e-6, 1e-9]


def test_sample_sd_of_constant_values_is_exactly_zero(spark):
    assert values(spark.range(0, 1000, 1, 7), statistics.sample_sd(lit(0.1))) == [0.0]
    assert values(spark.range(1), statistics.sample_sd(lit(0.1))) == [None]


def test_normal_crps_matches_closed_form(spark):
    def closed_form_crps(z):
        density = math.exp(-z * z / 2) / math.sqrt(2 * math.pi)
        return z * math.erf(z / math.sqrt(2)) + 2 * density - 1 / math.sqrt(math.pi)

    def compute_crps(cases):
        df = frame(spark, "mu double, sigma double, y double", cases)
        return values(df, statistics.normal_crps(df.mu, df.sigma, df.y))

    z_scores = [*np.linspace(-12, 12, 481).tolist(), 1e3, -1e200]
    expected = [2 * closed_form_crps(z) for z in z_scores]
    assert compute_crps([(1, 2, 1 + 2 * z) for z in z_scores]) == pytest.approx(
        expected, rel=1e-13
    )
    assert compute_crps([(1, 0, 4), (1, -1, 4), (None, 1, 4), (1, None, 4)]) == [
        3,
        None,
        None,
        None,
    ]


def test_draws_are_standard_normal_and_independent(spark):
    n = 50_000
    columns = [
        draws.standard_normal(1, "a", "id").alias("base"),
        draws.standard_normal(2, "a", "id").alias("other_seed"),
        draws.standard_normal(1, "b", "id").alias("other_purpose"),
        draws.standard_normal(1, "a", col("id") + 1).alias("next_key"),
    ]
    z = spark.range(n).select(columns).toArrow().to_pandas().to_numpy()
    assert np.abs(z.mean(axis=0)).max() < 5 / math.sqrt(n)
    assert np.abs(np.cov(z.T) - np.eye(4)).max() < 5 / math.sqrt(n)
    assert abs((np.abs(z) > 1.96).mean() - 0.05) < 1.2 / math.sqrt(n)


def test_default_grid_contains_every_monday_of_the_year(spark):
    grid = OriginGrid()
    assert (len(grid), grid.last) == (53, date(2024, 12, 30))
    assert values(grid.frame(spark), "origin") == grid.dates
    assert [grid.snap(date(2024, 7, day)).day for day in (1, 4, 5)] == [1, 1, 8]


@pytest.mark.parametrize("step", [1, 4, 7, 100])
def test_grid_expressions_match_brute_force_search(spark, step):
    grid = OriginGrid(date(2024, 1, 1), date(2024, 2, 10), step)
    days = [grid.first + timedelta(days=offset) for offset in range(-20, 70)]
    df = frame(spark, "day date", [(day,) for day in days])
    assert values(df, grid.nearest(df.day)) == [grid.snap(day) for day in days]
    assert values(df, grid.contains(df.day)) == [day in grid.dates for day in days]
    expanded = grid.expand(df, date_sub("day", 9), df.day).collect()
    assert sorted(expanded) == [
        (d, o) for d in days for o in grid.dates if 0 <= (d - o).days <= 9
    ]


@pytest.mark.parametrize(
    "make",
    [
        lambda: OriginGrid(step_days=0),
        lambda: OriginGrid(until=date(2023, 1, 1)),
        lambda: ForestSettings(trees=0),
        lambda: ForestSettings(max_depth=31),
        lambda: ForestSettings(features_per_split=7),
        lambda: ForestSettings(bins=257),
        lambda: EnsembleSettings(replicates=0),
    ],
)
def test_invalid_settings_are_rejected(make):
    with pytest.raises(ValueError):
        make()
