"""Test that jobs avoid redundant scans of large inputs."""

from datetime import date

from fluxweave.config import CASE_ORIGIN, ForestSettings
from fluxweave.plans import live
from fluxweave.sources.tables import Tables
from fluxweave.streaming.weather import DailyWeatherStream, IssueForecastStream
from tests.support import assert_same_rows


def with_row_counter(df):
    """Return a pass-through DataFrame and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def test_request_status_scans_weather_history_once(spark, tables, small_folder):
    history_df, rows_read = with_row_counter(tables.weather_history)
    assert live.request_status(
        Tables(spark, small_folder, weather_history=history_df)
    ).collect()
    assert rows_read.value == tables.weather_history.count()


def test_prediction_micro_batches_do_not_scan_observations(
    spark, tables, small_folder, tmp_path
):
    targets_df, rows_read = with_row_counter(tables.targets)
    input_tables = Tables(spark, small_folder, targets=targets_df)
    job = IssueForecastStream(
        input_tables, str(tmp_path), CASE_ORIGIN, ForestSettings(trees=2)
    )
    initial_count = rows_read.value
    assert job.catch_up(tables.stream("weather_issues")).count()
    assert rows_read.value == initial_count


def test_live_run_trains_on_streamed_daily_weather_without_scanning_history(
    spark, tables, small_folder, tmp_path
):
    daily_df = DailyWeatherStream(spark, str(tmp_path)).catch_up(
        tables.stream("weather_history")
    )
    history_df, rows_read = with_row_counter(tables.weather_history)
    input_tables = Tables(spark, small_folder, weather_history=history_df)
    sites_df = tables.run_requests
    training_df = live.build_live_stages(
        input_tables, sites_df, date(2024, 7, 1), kept_days=daily_df
    ).training
    assert_same_rows(
        training_df, live.build_live_stages(tables, sites_df, date(2024, 7, 1)).training
    )
    assert rows_read.value == 0
