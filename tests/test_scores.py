"""Test exact and approximate scores and bands against hand-computed and brute-force results."""

import math

import numpy as np
import pytest

from fluxweave import schemas
from fluxweave.config import QUANTILES
from fluxweave.operators import scoring, sketches
from fluxweave.queries import scores, spread
from fluxweave.queries.scores_sql import SCORE_PAIRS
from fluxweave.queries.shared_sql import FORECAST_DAYS, OBSERVED_CELLS
from fluxweave.session import GROUP_ROWS_KEY
from tests.support import assert_same_rows, frame, parallel_map, run_sql

DAY = "2024-07-01"


def make_forecast_df(spark, members_by_site):
    rows = [
        ("p", "m", DAY, DAY, "P1D", site, "ensemble", "1", "nee", member)
        for site, members in members_by_site.items()
        for member in members
    ]
    return frame(spark, schemas.FORECAST, rows)


def make_targets_df(spark, observation_by_site):
    rows = [
        (site, DAY, "nee", y, n)
        for n, (site, y) in enumerate(observation_by_site.items())
    ]
    return frame(spark, schemas.TARGETS, rows)


def crps_by_integral(members, observation):
    """Compute CRPS by integrating the squared difference of the forecast and observation CDFs."""
    points = np.sort(np.append(members, observation))
    forecast_cdf = np.searchsorted(np.sort(members), points[:-1], side="right") / len(
        members
    )
    return float(
        np.sum((forecast_cdf - (points[:-1] >= observation)) ** 2 * np.diff(points))
    )


@pytest.fixture(scope="module")
def large_ensembles():
    rng = np.random.default_rng(0)
    return {
        "normal": rng.normal(size=30_000),
        "skewed": rng.lognormal(sigma=2, size=20_000),
        "two values": (rng.random(20_000) < 0.0039).astype(float),
        "constant": np.full(5_000, 0.1),
        "three members": np.array([0.0, 0.0, 9.0]),
    }


def test_crps_matches_known_values(spark):
    members = {
        "a": [1, 2, 4, 8, None],
        "b": [5],
        "c": [2] * 3,
        "d": [0, 0, 1, 1],
        "e": [None],
    }
    forecast_df = make_forecast_df(spark, {**members, "unobserved": [1]})
    targets_df = make_targets_df(
        spark, {"a": 3, "b": 3, "c": 2, "d": 5, "e": 1, "unobserved": None}
    )
    crps_by_site = dict(
        scoring.score_forecasts(forecast_df, targets_df)
        .select("site_id", "crps")
        .collect()
    )
    assert crps_by_site == {"a": 0.8125, "b": 2, "c": 0, "d": 4.25, "e": None}


def test_large_ensemble_crps_is_exact_or_within_error_bound(
    spark, set_conf, large_ensembles
):
    set_conf(GROUP_ROWS_KEY, 10_000)
    forecast_df = make_forecast_df(spark, large_ensembles).repartition(7)
    targets_df = make_targets_df(spark, dict.fromkeys(large_ensembles, 1.5))
    exact, approximate = (
        dict(score_fn(forecast_df, targets_df).select("site_id", "crps").collect())
        for score_fn in (scoring.score_forecasts, sketches.approx_crps)
    )
    for site, members in large_ensembles.items():
        expected = crps_by_integral(members, 1.5)
        assert exact[site] == pytest.approx(expected, rel=1e-9)
        assert abs(approximate[site] - expected) <= 0.01 * np.ptp(members) + 1e-9


def test_approximate_scores_cover_every_observed_cell(spark, odd_folder):
    rows_by_key = {
        row[:4]: row for row in scores.approx_crps(spark, odd_folder).collect()
    }
    cells = run_sql(odd_folder, f"FROM {OBSERVED_CELLS}").to_pylist()
    assert len(rows_by_key) == len(cells)
    for cell in cells:
        row, members = rows_by_key[tuple(cell.values())[:4]], cell["members"]
        assert row.n_members == cell["n_members"]
        if members:
            expected = crps_by_integral(members, cell["observation"])
            tolerance = 0.01 * np.ptp(members) if len(members) > 128 else 0
            assert abs(row.crps - expected) <= tolerance + 1e-9
        else:
            assert row.crps is None


def assert_quantiles_within_rank_error(row, values):
    values, n = sorted(values), len(values)
    assert row.n_values == n
    for name, level in QUANTILES.items():
        if not n:
            assert row[name] is None
            continue
        low = math.floor((level - 0.002) * n)
        high = math.ceil((level + 0.002) * n) + 1
        assert values[max(low, 1) - 1] <= row[name] <= values[min(high, n) - 1]


def test_approximate_bands_are_within_rank_error(spark, odd_folder, large_ensembles):
    for row in sketches.approx_site_bands(
        make_forecast_df(spark, large_ensembles)
    ).collect():
        assert_quantiles_within_rank_error(row, large_ensembles[row.site_id])

    sql = f"""SELECT model_id, site_id, datetime, variable,
              list(prediction) FILTER (prediction IS NOT NULL) FROM {FORECAST_DAYS} GROUP BY ALL"""
    days = [tuple(day.values()) for day in run_sql(odd_folder, sql).to_pylist()]
    rows_by_key = {
        row[:4]: row for row in spread.approx_site_bands(spark, odd_folder).collect()
    }
    assert len(rows_by_key) == len(days)
    for *key, members in days:
        assert_quantiles_within_rank_error(rows_by_key[tuple(key)], members or [])


def test_small_archive_counts_are_exact(spark, odd_folder):
    sql = f"""
        SELECT model_id, variable, date_trunc('month', datetime)::DATE AS month_start,
               count(*) AS n_rows, count(DISTINCT site_id) AS n_sites,
               count(DISTINCT (site_id, datetime)) AS n_site_days,
               count(DISTINCT (site_id, datetime, reference_datetime)) AS n_ensembles
        FROM {FORECAST_DAYS} GROUP BY ALL"""
    assert_same_rows(
        spread.approx_archive_coverage(spark, odd_folder), run_sql(odd_folder, sql)
    )


def test_large_archive_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    archive_df = spark.range(240_000).selectExpr(
        "'m' AS model_id",
        "'nee' AS variable",
        "string(id DIV 6) AS site_id",
        "make_timestamp_ntz(2024, 7, int(id % 2) + 1, 0, 0, 0) AS datetime",
        "make_timestamp_ntz(2024, 6, int(id % 3) + 1, 0, 0, 0) AS reference_datetime",
    )
    counts = sketches.approx_archive_coverage(archive_df.coalesce(1)).first()
    counts_with_duplicates = sketches.approx_archive_coverage(
        archive_df.union(archive_df).repartition(5)
    ).first()
    assert (
        counts[4:]
        == counts_with_duplicates[4:]
        == pytest.approx((40_000, 80_000, 240_000), rel=0.03)
    )


@pytest.mark.parametrize("limit", [100, 100_000])
def test_calibrated_spread_factor_minimizes_crps(spark, odd_folder, set_conf, limit):
    set_conf(GROUP_ROWS_KEY, limit)
    cells_pdf = run_sql(
        odd_folder, f"FROM {OBSERVED_CELLS} WHERE n_members > 1"
    ).to_pandas()
    groups = cells_pdf.groupby(["model_id", "lead_time"])
    calibrated_rows = spread.calibrate_spread(spark, odd_folder).collect()
    assert len(calibrated_rows) == len(groups)
    for row in calibrated_rows:
        group = groups.get_group((row.model_id, row.lead_time))

        def mean_crps(factor, group=group):
            scaled = (x.mean() + factor * (x - x.mean()) for x in group.members)
            return np.mean(list(map(crps_by_integral, scaled, group.observation)))

        assert row.n_cells == len(group)
        assert 0 <= row.factor <= 10
        assert (row.crps_before, row.crps_after) == pytest.approx(
            (mean_crps(1), mean_crps(row.factor))
        )
        candidate_factors = np.clip(
            [*np.linspace(0, 10, 21), row.factor - 1e-4, row.factor + 1e-4], 0, 10
        )
        assert row.crps_after <= min(map(mean_crps, candidate_factors)) + 1e-12


def test_skill_confidence_interval_matches_larger_bootstrap(spark, medium_folder):
    sql = f"""SELECT model_id, baseline_id, reference_datetime, avg(crps - rival) AS d
              FROM ({SCORE_PAIRS}) GROUP BY ALL"""
    groups = (
        run_sql(medium_folder, sql).to_pandas().groupby(["model_id", "baseline_id"]).d
    )
    intervals = scores.skill_confidence_interval(spark, medium_folder).collect()
    assert len(intervals) == len(groups)
    for row in intervals:
        diffs = np.sort(groups.get_group((row.model_id, row.baseline_id)))
        means = (
            np.random.default_rng(0).choice(diffs, (100_000, len(diffs))).mean(axis=1)
        )
        assert (row.n_origins, row.mean_diff) == (
            len(diffs),
            pytest.approx(diffs.mean()),
        )
        for bound, levels in (
            (row.diff_low, (0.03, 0.07)),
            (row.diff_high, (0.93, 0.97)),
        ):
            low, high = np.quantile(means, levels)
            assert low - 1e-9 <= bound <= high + 1e-9


def test_empty_tables_return_empty_results(spark, empty_folder):
    queries = [
        scores.approx_crps,
        scores.skill_confidence_interval,
        spread.approx_site_bands,
        spread.approx_archive_coverage,
        spread.calibrate_spread,
    ]
    assert not any(
        parallel_map(lambda query: query(spark, empty_folder).collect(), queries)
    )
