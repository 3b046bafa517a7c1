"""Queries that score stored forecasts and compare them with the baselines."""

from pyspark.sql import DataFrame, SparkSession

from fluxweave.config import SEED
from fluxweave.operators import cells, comparison, revisions, scoring, sketches
from fluxweave.operators.origins import OriginGrid
from fluxweave.plans import evaluation
from fluxweave.sources.tables import Tables
from fluxweave.workspace import create_scratch_path


def evaluate_stored_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four evaluation reports for the stored forecasts and summarize their contents."""
    tables = Tables(spark, folder)
    output_path = create_scratch_path(spark, "evaluation")
    reports = evaluation.run_evaluation(tables.model_forecasts, tables, output_path)
    return evaluation.describe_reports(reports)


def forecast_observation_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each forecast member with its lead time, observation and error."""
    tables = Tables(spark, folder)
    return cells.member_errors(tables.model_forecasts, tables.targets)


def score_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the CRPS of every ensemble that has an observation."""
    tables = Tables(spark, folder)
    return scoring.score_forecasts(tables.model_forecasts, tables.targets)


def approx_crps(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate CRPS using sketches, to within 1% of each ensemble's range."""
    tables = Tables(spark, folder)
    return sketches.approx_crps(tables.model_forecasts, tables.targets)


def score_baseline_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Score the baseline forecasts against the current observations."""
    tables = Tables(spark, folder)
    return scoring.score_by_family(tables.baseline_forecasts, tables.targets)


def rescore_after_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the scores that are added, updated or removed by observation revisions."""
    tables = Tables(spark, folder)
    changed_days = revisions.changed_days(tables.targets, tables.target_revisions)
    return scoring.rescore(tables.model_forecasts, changed_days)


def compare_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Union the model scores with the published baseline scores."""
    tables = Tables(spark, folder)
    return evaluation.scores_with_baselines(tables.model_forecasts, tables)


def crps_by_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean CRPS by lead time for each model and baseline."""
    return comparison.crps_by_lead(compare_baselines(spark, folder))


def crps_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Write a CSV report of mean CRPS by month for each model and baseline."""
    monthly_crps = comparison.crps_by_month(compare_baselines(spark, folder))
    return evaluation.CRPS_BY_MONTH.write(
        monthly_crps, create_scratch_path(spark, "evaluation")
    )


def crps_by_site(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-site and overall mean CRPS for each model and baseline."""
    return comparison.crps_by_site(compare_baselines(spark, folder))


def paired_skill_by_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Compute skill by lead time for each model-baseline pair, using only days scored for both."""
    return comparison.paired_skill_by_lead(_score_pairs(Tables(spark, folder)))


def skill_confidence_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each model-baseline score difference with a 90% confidence interval."""
    return comparison.skill_interval(_score_pairs(Tables(spark, folder)), SEED)


def published_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all published models at each site."""
    return comparison.leaderboard(Tables(spark, folder).published_scores)


def _score_pairs(tables: Tables) -> DataFrame:
    model_scores = scoring.score_forecasts(tables.model_forecasts, tables.targets)
    baseline_scores = comparison.baseline_scores(
        tables.published_scores, OriginGrid().dates
    )
    return comparison.pair(model_scores, baseline_scores)
