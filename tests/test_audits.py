"""Tests for spike detection, site ID variants and climatology against hand-computed results."""

import math
from datetime import date, datetime

import pytest

from fluxweave import schemas
from fluxweave.operators import audits
from fluxweave.operators.climatology import climatology_forecast
from fluxweave.operators.origins import OriginGrid
from tests.support import frame


def targets(spark, rows):
    indexed_rows = [
        (site, day, "nee", value, i) for i, (site, day, value) in enumerate(rows)
    ]
    return frame(spark, schemas.TARGETS, indexed_rows)


def test_spike_requires_large_deviation_from_both_neighbours(spark):
    series = {
        "restless": [0.0, 1.0, 0.0, 1.0, 30.0, 2.0, 1.0, 2.0],
        "step": [0.0, 1.0, 0.0, 1.0, 30.0, 31.0, 30.0, 31.0],
        "still": [1.0, 1.0, 1.001, 1.0, 1.0, 1.0, 1.0, 1.0, -4.0, 1.0, 1.0],
        "beside a gap": [0.0, 1.0, 0.0, 1.0, 30.0, None, 1.0, 2.0],
    }
    rows = [
        (site, f"2024-01-{day:02d}", value)
        for site, values in series.items()
        for day, value in enumerate(values, start=1)
    ]
    assert sorted(audits.find_observation_spikes(targets(spark, rows)).collect()) == [
        ("restless", date(2024, 1, 5), 30.0, 28.0, 1 / 0.6745),
        ("still", date(2024, 1, 9), -4.0, -5.0, 0.01),
    ]


def test_site_id_variants_map_to_most_frequent_spelling(spark):
    ids = {
        "first": ["AB", "AB", "ab", "C", None],
        "second": ["AB ", "AB", "ab", "c", "D"],
    }
    tables = {
        name: frame(spark, "site_id string", zip(sites)) for name, sites in ids.items()
    }
    assert sorted(audits.find_site_id_variants(tables).collect()) == [
        ("AB ", "AB", 0, 1),
        ("ab", "AB", 1, 1),
        ("c", "C", 0, 1),
    ]


def test_climatology_uses_window_around_same_date_in_prior_years(spark):
    rows = [
        ("A", "2022-07-01", 1.0),
        ("A", "2023-06-25", 3.0),
        ("A", "2023-06-24", 8.0),
    ]
    rows += [("A", "2024-06-30", 99.0), ("B", "2023-07-01", 5.0)]
    forecast = climatology_forecast(
        targets(spark, rows), OriginGrid.single(date(2024, 7, 1))
    )
    assert {
        (r.site_id, r.datetime, r.parameter): r.prediction for r in forecast.collect()
    } == {
        ("A", datetime(2024, 7, 1), "mu"): 4.0,
        ("A", datetime(2024, 7, 1), "sigma"): pytest.approx(math.sqrt(13)),
        ("A", datetime(2024, 7, 2), "mu"): 2.0,
        ("A", datetime(2024, 7, 2), "sigma"): pytest.approx(math.sqrt(2)),
    }
