"""Streams reach the batch answer whatever the order of arrival, and however they are stopped."""

from itertools import count

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fluxweave import cli, schemas
from fluxweave.config import CASE_ORIGIN, ForestSettings, RunSettings
from fluxweave.operators import features, forests
from fluxweave.queries import files_sql, scores_sql, streams_sql
from fluxweave.sources.filesystem import Folder
from fluxweave.sources.tables import Tables
from fluxweave.streaming import observations, scores, weather
from tests.support import assert_same_rows, parallel_map, run_sql

# Each job with the tables it reads and the statement of what it must end up with.
JOBS = {
    observations.DownloadStream: (
        ["target_files"],
        streams_sql.NEWEST_DOWNLOADED_VALUES,
    ),
    observations.LaggedSeriesStream: (["targets"], streams_sql.LAGGED_SERIES),
    observations.LatestObservationStream: (["targets"], streams_sql.LATEST_FLUX),
    weather.DailyWeatherStream: (["weather_history"], streams_sql.ALL_DAILY_WEATHER),
    weather.IssueReadinessStream: (["weather_issues"], streams_sql.ISSUE_READINESS),
    scores.ForecastScoreStream: (
        ["model_forecasts", "targets"],
        scores_sql.FORECAST_SCORES,
    ),
    scores.BaselineScoreStream: (
        ["published_scores"],
        streams_sql.BASELINE_CRPS_BY_LEAD,
    ),
}


def write_input_parts(source, inbox, name, parts):
    """Let some of the three random parts of a table arrive."""
    table = pq.read_table(f"{source}/{name}.parquet")
    lots = np.random.default_rng(3).permutation(len(table)) % 3
    (inbox / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    for part in parts:
        pq.write_table(
            table.filter(lots == part), inbox / f"{name}.parquet" / f"{part}.parquet"
        )


def fail_after_next_commit(patch):
    """Fail just after a table has taken a batch, so that Spark will deliver the batch again."""
    publish, calls = Folder.publish_text, count()

    def publish_then_stop(*arguments):
        publish(*arguments)
        if next(calls) == 0:
            raise OSError("stopped")

    patch.setattr(Folder, "publish_text", publish_then_stop)


def run_with_restart(spark, make_job, names, source, inbox, monkeypatch):
    def catch_up():
        job = make_job()
        job.catch_up(*(Tables(spark, inbox).stream(name) for name in names))
        return job

    for name in names:
        write_input_parts(source, inbox, name, [0])
    catch_up()
    write_input_parts(source, inbox, names[0], [1])
    fail_after_next_commit(monkeypatch)
    with pytest.raises(StreamingQueryException, match="stopped"):
        catch_up()
    for name in names:
        write_input_parts(source, inbox, name, [2] if name == names[0] else [1, 2])
    return catch_up()


@pytest.mark.parametrize("kind", JOBS)
def test_a_stopped_stream_still_reaches_the_batch_answer(
    spark, odd_folder, tmp_path, monkeypatch, kind
):
    names, sql = JOBS[kind]
    folder = str(tmp_path / "job")
    job = run_with_restart(
        spark, lambda: kind(spark, folder), names, odd_folder, tmp_path, monkeypatch
    )
    assert_same_rows(job.result(), run_sql(odd_folder, sql))
    if kind is observations.DownloadStream:
        assert_same_rows(
            job.quarantine.read(), run_sql(odd_folder, files_sql.BAD_LINES)
        )


def test_streamed_predictions_equal_a_batch_run_of_the_one_stored_forest(
    spark, odd_folder, tmp_path, monkeypatch
):
    tables = Tables(spark, odd_folder)
    seeds = count()
    fitted = []

    def make_job():
        folder = str(tmp_path / "job")
        settings = ForestSettings(trees=10)
        job = weather.IssueForecastStream(
            tables, folder, CASE_ORIGIN, settings, next(seeds)
        )
        fitted.append(job.forest)
        return job

    job = run_with_restart(
        spark, make_job, ["weather_issues"], odd_folder, tmp_path, monkeypatch
    )
    inputs = features.issued_inputs(tables.targets, tables.weather_issues).drop(
        "lead_time"
    )
    expected = forests.predict(fitted[0], inputs.where(inputs.origin >= CASE_ORIGIN))
    assert_same_rows(job.result(), expected)


def test_streams_follow_the_chosen_variable_and_horizon(spark, odd_folder, tmp_path):
    run = RunSettings("le", horizon_days=2)
    tables = Tables(spark, odd_folder)
    changes = {
        "'nee'": "'le'",
        "n_days = 35": "n_days = 2",
        "date - origin BETWEEN 0 AND 34": "date - origin BETWEEN 0 AND 1",
    }

    def check(kind):
        names, sql = JOBS[kind]
        for standard, chosen in changes.items():
            sql = sql.replace(standard, chosen)
        job = kind(spark, str(tmp_path / kind.__name__), run=run)
        assert_same_rows(
            job.catch_up(*map(tables.stream, names)), run_sql(odd_folder, sql)
        )
        assert not job.result().isEmpty()

    parallel_map(
        check, JOBS.keys() - {observations.DownloadStream, weather.DailyWeatherStream}
    )


def test_streamed_predictions_follow_the_chosen_variable_and_horizon(
    spark, tables, small_folder, tmp_path
):
    # The sample's own heat flux begins after the origin, so the carbon flux takes its name.
    heat = tables.targets.where("variable = 'nee'").replace("nee", "le", "variable")
    run = RunSettings("le", horizon_days=3)
    settings = ForestSettings(trees=3, max_depth=2)
    given = Tables(spark, small_folder, targets=heat)
    job = weather.IssueForecastStream(
        given, str(tmp_path), CASE_ORIGIN, settings, run=run
    )
    rows = job.catch_up(given.stream("weather_issues")).collect()
    assert {(row.date - row.origin).days for row in rows} == {0, 1, 2}


def test_a_stream_refuses_to_resume_with_other_settings(
    spark, odd_folder, tmp_path, monkeypatch
):
    arguments = [
        "stream",
        "latest",
        "--data",
        str(odd_folder),
        "--output",
        str(tmp_path),
    ]
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    observations.LatestObservationStream(spark, str(tmp_path)).claim_folder()
    with pytest.raises(ValueError, match="other settings"):
        cli.main([*arguments, "--variable", "le"])


@pytest.mark.parametrize("column", schemas.WEATHER.names)
def test_a_stream_refuses_a_file_that_lacks_a_column(
    spark, odd_folder, tmp_path, column
):
    write_input_parts(odd_folder, tmp_path, "weather_history", [0, 1])
    part = tmp_path / "weather_history.parquet" / "1.parquet"
    pq.write_table(pq.read_table(part).rename_columns({column: "renamed"}), part)
    job = weather.DailyWeatherStream(spark, str(tmp_path / "job"))
    with pytest.raises(StreamingQueryException, match=f"lacks the column {column}"):
        job.catch_up(Tables(spark, tmp_path).stream("weather_history"))
    assert job.result().isEmpty()
