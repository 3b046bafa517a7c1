"""Test every exact query against its DuckDB reference SQL."""

import pytest

from fluxweave.queries import (
    features,
    features_sql,
    files,
    files_sql,
    forecasts,
    forecasts_sql,
    layouts,
    layouts_sql,
    quality,
    quality_sql,
    scores,
    scores_sql,
    spread,
    spread_sql,
    streams,
    streams_sql,
    studies,
    studies_sql,
)
from fluxweave.session import GROUP_ROWS_KEY
from tests.support import assert_same_rows, physical_plan, parallel_map, run_sql

SQL_BY_QUERY = {
    forecasts.climatology_forecast: forecasts_sql.CLIMATOLOGY_FORECAST,
    forecasts.forecast_input_novelty: forecasts_sql.INPUT_NOVELTY,
    layouts.requested_site_weather: layouts_sql.REQUESTED_SITE_WEATHER,
    layouts.bucketed_training_set: layouts_sql.TRAINING_SET,
    layouts.bucketed_member_errors: layouts_sql.MEMBER_ERRORS,
    layouts.bucketed_site_summary: layouts_sql.SITE_SUMMARY,
    layouts.bucketed_scores: layouts_sql.FORECAST_SCORES,
    features.prepare_targets: features_sql.PREPARED_TARGETS,
    features.latest_observation: features_sql.LATEST_OBSERVATIONS,
    features.asof_last_observation: features_sql.LAST_BEFORE_ORIGINS,
    features.daily_weather: features_sql.DAILY_WEATHER,
    features.issued_daily_weather: features_sql.ISSUED_DAILY_WEATHER,
    features.member_mean_weather: features_sql.MEMBER_MEAN_WEATHER,
    features.issued_weather_error: features_sql.ISSUED_WEATHER_ERROR,
    features.training_set: features_sql.TRAINING_SET,
    features.expanding_training_sets: features_sql.EXPANDING_TRAINING_SETS,
    features.backtest_forecast_inputs: features_sql.BACKTEST_FORECAST_INPUTS,
    features.live_forecast_inputs: features_sql.LIVE_FORECAST_INPUTS,
    features.backtest_origin_sizes: features_sql.ORIGIN_SIZES,
    files.read_target_files: files_sql.GOOD_LINES,
    files.quarantine_target_lines: files_sql.BAD_LINES,
    files.scan_weather_history: files_sql.MODEL_WEATHER_HISTORY,
    files.scan_weather_issue: files_sql.CASE_WEATHER_ISSUE,
    files.scan_baseline_forecasts: files_sql.BASELINE_FORECASTS,
    files.scan_baseline_scores: files_sql.BASELINE_SCORES,
    files.write_site_forecasts: files_sql.SUBMISSION_FILES,
    files.write_reforecast_csv: files_sql.EXPORTED_FORECASTS,
    files.merge_target_revisions: files_sql.REVISED_OBSERVATIONS,
    files.replace_rerun_forecasts: files_sql.FORECASTS_AFTER_RERUNS,
    files.refresh_daily_means: files_sql.REFRESHED_DAILY_MEANS,
    quality.run_request_status: quality_sql.REQUEST_STATUS,
    quality.site_coverage: quality_sql.SITE_COVERAGE,
    quality.reforecast_backlog: quality_sql.REFORECAST_BACKLOG,
    quality.validate_forecast_files: quality_sql.FORECAST_FILE_FAULTS,
    quality.snap_to_weekly_origin: quality_sql.ISSUE_DAY_OFFSETS,
    quality.weather_quality_report: quality_sql.WEATHER_QUALITY,
    quality.repeated_target_days: quality_sql.REPEATED_TARGET_DAYS,
    quality.observation_gaps: quality_sql.OBSERVATION_GAPS,
    quality.observation_spikes: quality_sql.OBSERVATION_SPIKES,
    quality.site_id_variants: quality_sql.SITE_ID_VARIANTS,
    quality.training_row_losses: quality_sql.TRAINING_ROW_LOSSES,
    scores.evaluate_stored_forecasts: scores_sql.REPORT_CONTENTS,
    scores.forecast_observation_pairs: scores_sql.MEMBER_ERRORS,
    scores.score_forecasts: scores_sql.FORECAST_SCORES,
    scores.score_baseline_forecasts: scores_sql.BASELINE_FORECAST_SCORES,
    scores.rescore_after_revisions: scores_sql.RESCORED_CELLS,
    scores.compare_baselines: scores_sql.STACKED_SCORES,
    scores.crps_by_lead: scores_sql.CRPS_BY_LEAD,
    scores.crps_by_month: scores_sql.CRPS_BY_MONTH,
    scores.crps_by_site: scores_sql.CRPS_BY_SITE,
    scores.paired_skill_by_lead: scores_sql.PAIRED_SKILL_BY_LEAD,
    scores.published_leaderboard: scores_sql.LEADERBOARD,
    spread.site_summary: spread_sql.SITE_SUMMARY,
    spread.origin_bands: spread_sql.ORIGIN_BANDS,
    spread.top_covered_sites: spread_sql.TOP_COVERED_SITES,
    spread.case_study: spread_sql.CASE_STUDY,
    spread.band_coverage_by_lead: spread_sql.BAND_COVERAGE_BY_LEAD,
    spread.rank_histogram: spread_sql.RANK_HISTOGRAM,
    spread.spread_and_error_by_lead: spread_sql.SPREAD_AND_ERROR_BY_LEAD,
    spread.uncertainty_sources: spread_sql.UNCERTAINTY_SOURCES,
    streams.stream_target_files: streams_sql.NEWEST_DOWNLOADED_VALUES,
    streams.stream_prepared_targets: streams_sql.LAGGED_SERIES,
    streams.stream_latest_observation: streams_sql.LATEST_FLUX,
    streams.stream_daily_weather: streams_sql.ALL_DAILY_WEATHER,
    streams.stream_issue_readiness: streams_sql.ISSUE_READINESS,
    streams.stream_forecast_scores: scores_sql.FORECAST_SCORES,
    streams.stream_baseline_crps: streams_sql.BASELINE_CRPS_BY_LEAD,
    studies.build_score_archive: studies_sql.ARCHIVED_SCORES,
    studies.backtest_leakage_audit: studies_sql.LATE_WEATHER_ROWS,
    studies.cumulative_carbon_outlook: studies_sql.CARBON_OUTLOOK,
}

# Queries that each change plan in a distinct way when a group is too large for one task.
SENSITIVE_TO_GROUP_SIZE = [
    features.prepare_targets,
    layouts.bucketed_training_set,
    layouts.bucketed_scores,
    scores.score_forecasts,
    scores.rescore_after_revisions,
    spread.site_summary,
    spread.origin_bands,
    spread.uncertainty_sources,
    streams.stream_prepared_targets,
]


def assert_matches_sql(spark, query, folder):
    result_df = query(spark, folder)
    assert_same_rows(result_df, run_sql(folder, SQL_BY_QUERY[query]))
    return result_df


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(
    spark, small_folder, odd_folder, empty_folder, query
):
    folders = [small_folder, odd_folder, empty_folder]
    result_df, _, _ = parallel_map(
        lambda folder: assert_matches_sql(spark, query, folder), folders
    )
    plan = physical_plan(result_df)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert operator not in plan


@pytest.mark.parametrize("limit", [2, 100])
def test_splitting_skewed_groups_preserves_results(spark, odd_folder, set_conf, limit):
    set_conf(GROUP_ROWS_KEY, limit)
    parallel_map(
        lambda query: assert_matches_sql(spark, query, odd_folder),
        SENSITIVE_TO_GROUP_SIZE,
    )
