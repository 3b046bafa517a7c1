"""Test ensembles that are fitted once, stored and reused across requests."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from fluxweave import cli, schemas
from fluxweave.config import FULLY_GROWN_FOREST, MODEL_ID, EnsembleSettings
from fluxweave.plans.stored_ensembles import fit_ensembles, serve_from_store
from tests.support import frame
from tests.test_layouts import corrupt_other_site_files

FAST_SETTINGS = EnsembleSettings(
    replicates=2, forest=replace(FULLY_GROWN_FOREST, trees=10)
)
FIT_DAY = date(2024, 7, 1)
LATER = date(2024, 7, 8)
SITE = "HUB-00000"


def requests(spark, *day_site_pairs):
    rows = [
        (request_id, f"2024-07-{day:02}", site)
        for request_id, (day, site) in enumerate(day_site_pairs)
    ]
    return frame(spark, schemas.RUN_REQUESTS, rows)


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def test_request_uses_latest_ensemble_as_of_its_origin(spark, tables, tmp_path):
    store_path = str(tmp_path / "store")
    single_replicate_settings = replace(FAST_SETTINGS, replicates=1)
    for day, settings in (
        (FIT_DAY, FAST_SETTINGS),
        (LATER, FAST_SETTINGS),
        (FIT_DAY, single_replicate_settings),
    ):
        fit_ensembles(tables, [SITE], day, store_path, settings)
    result = serve_from_store(
        tables, requests(spark, (3, SITE), (10, SITE)), store_path, str(tmp_path)
    )
    ensemble_stats = (
        result.members.groupBy("origin")
        .agg(F.max("boot_id"), F.max("n_train"))
        .collect()
    )
    (_, replicates, n_train), (_, later_replicates, later_n_train) = sorted(
        ensemble_stats
    )
    assert (replicates, later_replicates) == (1, 2) and later_n_train > n_train


def test_cli_runs_store_fit_and_predict(spark, odd_folder, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_cli(job, output, *extra_args):
        cli.main(
            [
                job,
                "--data",
                odd_folder,
                "--output",
                str(tmp_path / output),
                *map(str, extra_args),
            ]
        )

    run_cli("store", "history", "history")
    corrupt_other_site_files(tmp_path / "history", "HOT")
    options = (
        "--history-store",
        tmp_path / "history",
        "--fit-day",
        FIT_DAY,
        "--trees",
        3,
    )
    run_cli("fit", "ensembles", *options, "HOT")
    run_cli("predict", "out", tmp_path / "ensembles")
    assert {path.name[-7:] for path in (tmp_path / "out/site_forecasts").iterdir()} == {
        "HOT.csv"
    }
    with pytest.raises(FileNotFoundError):
        run_cli("predict", "out", tmp_path / "mistyped")
