"""Command-line interface: ``python -m fluxweave <job> --data <folder> --output <folder>``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import UTC, date, datetime

from fluxweave import config, schemas
from fluxweave.config import (
    FULLY_GROWN_FOREST,
    EnsembleSettings,
    ForestSettings,
    RunSettings,
)
from fluxweave.operators.features import filter_before_origin, labelled_rows
from fluxweave.operators.origins import OriginGrid
from fluxweave.operators.weather import daily_weather
from fluxweave.plans import (
    backtest,
    evaluation,
    live,
    requests,
    score_archive,
    study,
    tuning,
)
from fluxweave.plans.out_of_bag import out_of_bag_errors
from fluxweave.plans.site_days import SiteDayStore
from fluxweave.plans.stored_ensembles import fit_ensembles, serve_from_store
from fluxweave.session import build_session
from fluxweave.sources.archives import read_score_archive
from fluxweave.sources.csv_tables import read_csv_table, write_csv_table
from fluxweave.sources.downloads import read_targets_csv
from fluxweave.sources.tables import Tables, read_table
from fluxweave.sources.weather import (
    add_to_history_store,
    get_history_between,
    write_issue_store,
)
from fluxweave.streaming import observations, scores, weather

# Maps each stream name to its job class and the source tables it watches for new files.
_STREAM_JOBS = {
    "downloads": (observations.DownloadStream, ["target_files"]),
    "series": (observations.LaggedSeriesStream, ["targets"]),
    "latest": (observations.LatestObservationStream, ["targets"]),
    "daily-weather": (weather.DailyWeatherStream, ["weather_history"]),
    "readiness": (weather.IssueReadinessStream, ["weather_issues"]),
    "predictions": (weather.IssueForecastStream, ["weather_issues"]),
    "scores": (scores.ForecastScoreStream, ["model_forecasts", "targets"]),
    "baseline-scores": (scores.BaselineScoreStream, ["published_scores"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fluxweave").setLevel(logging.INFO)
    spark = build_session(f"fluxweave {args.job}")
    overrides = {}
    if args.targets_csv:
        overrides["targets"] = read_targets_csv(
            spark, args.targets_csv, f"{args.output}/quarantine"
        )
    if args.score_archive:
        overrides["published_scores"] = read_score_archive(
            spark, args.score_archive, _build_run_settings(args)
        )
    args.run(
        Tables(spark, args.data, args.issue_store, args.history_store, **overrides),
        args,
    )


def _run_live_forecast(tables: Tables, args: argparse.Namespace) -> None:
    """Forecast the given sites from the latest weather issue and write one CSV per site."""
    run_time = args.clock or datetime.now(UTC)
    daily_weather_path = args.daily_weather
    daily_weather_df = (
        weather.DailyWeatherStream(tables.spark, daily_weather_path).result()
        if daily_weather_path
        else None
    )
    forecast_args = (
        _build_ensemble_settings(args),
        _build_run_settings(args),
        daily_weather_df,
    )
    live.run_live_forecast(tables, args.sites, run_time, args.output, *forecast_args)


def _serve_requests(tables: Tables, args: argparse.Namespace) -> None:
    """Forecast every site and origin in the request log."""
    requests.serve_requests(
        tables,
        args.output,
        args.variables,
        _build_ensemble_settings(args),
        _build_run_settings(args),
    )


def _fit_ensembles(tables: Tables, args: argparse.Namespace) -> None:
    """Fit ensembles of fully grown trees for the given sites and add them to the output store."""
    settings = EnsembleSettings(
        args.replicates, args.seed, replace(FULLY_GROWN_FOREST, trees=args.trees)
    )
    sites = args.sites or tables.run_requests
    fit_ensembles(
        tables, sites, args.fit_day, args.output, settings, _build_run_settings(args)
    )


def _predict_from_store(tables: Tables, args: argparse.Namespace) -> None:
    """Serve the request log from stored ensembles without refitting."""
    serve_args = args.seed, args.model_id, _build_run_settings(args)
    serve_from_store(tables, tables.run_requests, args.store, args.output, *serve_args)


def _compare_oob_residuals(tables: Tables, args: argparse.Namespace) -> None:
    """Compare the in-sample and out-of-bag residuals of a fully grown forest."""
    daily_weather_df = daily_weather(
        get_history_between(tables, args.history_start, args.fit_day)
    )
    train_df = filter_before_origin(
        labelled_rows(tables.targets, daily_weather_df, args.variable), args.fit_day
    )
    out_of_bag_errors(
        train_df, args.output, replace(FULLY_GROWN_FOREST, trees=args.trees), args.seed
    )


def _store(tables: Tables, args: argparse.Namespace) -> None:
    """Persist inputs for reuse, organized by site or issue date, or bucketed by site and day."""
    if args.layout == "history":
        add_to_history_store(tables.weather_history, args.output, args.buckets)
    elif args.layout == "issues":
        write_issue_store(tables.weather_issues, args.output)
    else:
        store = SiteDayStore(tables.spark, args.output, args.variable, args.buckets)
        store.put_targets(tables.targets)
        store.put_weather(
            daily_weather(get_history_between(tables, args.history_start, date.max))
        )
        store.put_forecast(tables.model_forecasts)


def _archive_scores(tables: Tables, args: argparse.Namespace) -> None:
    """Score all current forecasts and write an archive partitioned by project and variable."""
    score_archive.build_score_archive(
        tables, args.output, args.projects, args.variables
    )


def _run_backtest(tables: Tables, args: argparse.Namespace) -> None:
    """Reforecast a range of origins, resuming where an earlier run stopped."""
    backtest.run_reforecast(
        tables,
        args.output,
        _grid(args),
        _build_ensemble_settings(args),
        args.issued_weather,
        _build_run_settings(args),
    )


def _run_study(tables: Tables, args: argparse.Namespace) -> None:
    """Reforecast a range of origins and write the evaluation reports."""
    study_args = (
        _grid(args),
        _build_ensemble_settings(args),
        args.case_date,
        args.issued_weather,
        _build_run_settings(args),
    )
    reports = study.run_study(tables, args.output, *study_args)
    evaluation.describe_reports(reports).show(truncate=False)


def _evaluate_forecasts(tables: Tables, args: argparse.Namespace) -> None:
    """Write the evaluation reports for stored forecasts."""
    reader = read_csv_table if args.format == "csv" else read_table
    forecast_df = reader(tables.spark, args.forecast, schemas.FORECAST)
    reports = evaluation.run_evaluation(
        forecast_df,
        tables,
        args.output,
        _grid(args),
        args.case_date,
        _build_run_settings(args),
    )
    evaluation.describe_reports(reports).show(truncate=False)


def _tune_hyperparameters(tables: Tables, args: argparse.Namespace) -> None:
    """Rank forest hyperparameter combinations by backtest score."""
    candidates = tuning.combinations(args.depths, args.features_per_split, args.trees)
    settings = EnsembleSettings(args.replicates, args.seed)
    ranked_df = tuning.tune_forest(
        tables, candidates, _grid(args), settings, _build_run_settings(args)
    )
    write_csv_table(ranked_df, f"{args.output}/tuning", sort_by=["position"])


def _run_stream(tables: Tables, args: argparse.Namespace) -> None:
    """Run a streaming job that updates its output table as new files arrive."""
    stream_cls, sources = _STREAM_JOBS[args.name]
    if stream_cls is weather.IssueForecastStream:
        job = stream_cls(
            tables, args.output, args.first_origin, run=_build_run_settings(args)
        )
    elif stream_cls in (observations.DownloadStream, weather.DailyWeatherStream):
        job = stream_cls(tables.spark, args.output)
    else:
        job = stream_cls(tables.spark, args.output, run=_build_run_settings(args))
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(*map(tables.stream, sources), **trigger).awaitTermination()


def _build_ensemble_settings(args: argparse.Namespace) -> EnsembleSettings:
    base_forest = (
        FULLY_GROWN_FOREST
        if args.fully_grown
        else ForestSettings(max_depth=args.max_depth)
    )
    forest = replace(
        base_forest, trees=args.trees, features_per_split=args.features_per_split
    )
    return EnsembleSettings(args.replicates, args.seed, forest, args.model_id)


def _build_run_settings(args: argparse.Namespace) -> RunSettings:
    field_names = (field.name for field in fields(RunSettings))
    return RunSettings(
        **{name: getattr(args, name) for name in field_names if name in args}
    )


def _grid(args: argparse.Namespace) -> OriginGrid:
    return OriginGrid(args.first_origin, args.last_origin, args.step_days)


def _build_parser() -> argparse.ArgumentParser:
    parse_date = date.fromisoformat
    parent_parsers = (argparse.ArgumentParser(add_help=False) for _ in range(9))
    (
        io_opts,
        target_opts,
        period_opts,
        ensemble_opts,
        model_opts,
        origin_opts,
        weather_opts,
        case_opts,
        fit_opts,
    ) = parent_parsers
    io_opts.add_argument(
        "--data", required=True, help="folder of the <table>.parquet inputs"
    )
    io_opts.add_argument("--output", required=True, help="folder for the results")
    io_opts.add_argument(
        "--targets-csv", help="read the observations from these CSV files instead"
    )
    io_opts.add_argument(
        "--score-archive", help="read the published scores from this archive"
    )
    io_opts.add_argument(
        "--issue-store", help="read the weather issues from these daily folders"
    )
    io_opts.add_argument(
        "--history-store", help="read the weather history from this store by site"
    )
    target_opts.add_argument("--variable", default=RunSettings.variable)
    target_opts.add_argument("--project-id", default=RunSettings.project_id)
    period_opts.add_argument(
        "--history-start", type=parse_date, default=RunSettings.history_start
    )
    period_opts.add_argument(
        "--horizon-days", type=int, default=RunSettings.horizon_days
    )
    ensemble_opts.add_argument("--seed", type=int, default=config.SEED)
    ensemble_opts.add_argument(
        "--replicates", type=int, default=EnsembleSettings.replicates
    )
    model_opts.add_argument("--model-id", default=config.MODEL_ID)
    model_opts.add_argument("--trees", type=int, default=ForestSettings.trees)
    model_opts.add_argument("--max-depth", type=int, default=ForestSettings.max_depth)
    model_opts.add_argument(
        "--features-per-split", type=int, default=ForestSettings.features_per_split
    )
    model_opts.add_argument(
        "--fully-grown", action="store_true", help="set no limit to the depth"
    )
    fit_opts.add_argument(
        "--fit-day",
        type=parse_date,
        required=True,
        help="learn from the days before it",
    )
    fit_opts.add_argument("--trees", type=int, default=ForestSettings.trees)
    origin_opts.add_argument(
        "--first-origin", type=parse_date, default=config.BACKTEST_START
    )
    origin_opts.add_argument(
        "--last-origin", type=parse_date, default=config.BACKTEST_END
    )
    origin_opts.add_argument("--step-days", type=int, default=OriginGrid.step_days)
    weather_opts.add_argument(
        "--issued-weather", action="store_true", help="use each origin's own issue"
    )
    case_opts.add_argument("--case-date", type=parse_date, default=config.CASE_ORIGIN)

    parser = argparse.ArgumentParser(
        prog="fluxweave", description="Forecast daily carbon flux."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)

    def add_job(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        job = subparsers.add_parser(
            name, help=handler.__doc__, parents=[io_opts, *parents]
        )
        job.set_defaults(run=handler)
        return job

    job = add_job(
        "live", _run_live_forecast, target_opts, period_opts, ensemble_opts, model_opts
    )
    job.add_argument("--delay-days", type=int, default=RunSettings.delay_days)
    job.add_argument(
        "--daily-weather", help="the output of that stream, in place of the history"
    )
    job.add_argument("sites", nargs="+", metavar="site")
    job.add_argument(
        "--clock", type=datetime.fromisoformat, help="ISO time; by default now"
    )
    job = add_job("serve", _serve_requests, period_opts, ensemble_opts, model_opts)
    job.add_argument("--variables", nargs="+", default=[RunSettings.variable])
    job.add_argument("--project-id", default=RunSettings.project_id)
    job.add_argument("--delay-days", type=int, default=RunSettings.delay_days)
    job = add_job(
        "fit", _fit_ensembles, target_opts, period_opts, ensemble_opts, fit_opts
    )
    job.add_argument(
        "sites", nargs="*", metavar="site", help="by default all requested ones"
    )
    job = add_job("predict", _predict_from_store, target_opts, period_opts)
    job.add_argument("store", help="the output of the job fit")
    job.add_argument("--seed", type=int, default=config.SEED)
    job.add_argument("--model-id", default=config.MODEL_ID)
    job.add_argument("--delay-days", type=int, default=RunSettings.delay_days)
    job = add_job(
        "out-of-bag", _compare_oob_residuals, target_opts, period_opts, fit_opts
    )
    job.add_argument("--seed", type=int, default=config.SEED)
    job = add_job("store", _store, target_opts, period_opts)
    job.add_argument("layout", choices=["history", "issues", "site-days"])
    job.add_argument("--buckets", type=int, default=256)
    job = add_job("archive", _archive_scores)
    job.add_argument("--projects", nargs="+", help="by default all")
    job.add_argument("--variables", nargs="+", help="by default all")
    add_job(
        "backtest",
        _run_backtest,
        target_opts,
        period_opts,
        ensemble_opts,
        model_opts,
        origin_opts,
        weather_opts,
    )
    add_job(
        "study",
        _run_study,
        target_opts,
        period_opts,
        ensemble_opts,
        model_opts,
        origin_opts,
        weather_opts,
        case_opts,
    )
    job = add_job("evaluate", _evaluate_forecasts, target_opts, origin_opts, case_opts)
    job.add_argument("forecast", help="a table in the ten-column submission format")
    job.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    job = add_job(
        "tune",
        _tune_hyperparameters,
        target_opts,
        period_opts,
        ensemble_opts,
        origin_opts,
    )
    job.add_argument("--trees", type=int, default=ForestSettings.trees)
    job.add_argument("--depths", type=int, nargs="+", default=tuning.DEPTHS)
    job.add_argument(
        "--features-per-split", type=int, nargs="+", default=tuning.FEATURES_PER_SPLIT
    )
    job = add_job("stream", _run_stream, target_opts, period_opts)
    job.add_argument("name", choices=list(_STREAM_JOBS))
    job.add_argument(
        "--every", help='such as "5 minutes"; without it, catch up and stop'
    )
    job.add_argument(
        "--first-origin",
        type=parse_date,
        default=config.CASE_ORIGIN,
        help="of predictions",
    )
    return parser
