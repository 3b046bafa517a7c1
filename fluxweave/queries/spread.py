"""Quantile bands and spread calibration diagnostics for the stored ensembles."""

from pyspark.sql import DataFrame, SparkSession

from fluxweave.operators import bands, calibration, diagnostics, sketches
from fluxweave.plans import evaluation
from fluxweave.sources.tables import Tables
from fluxweave.workspace import create_scratch_path


def site_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write a CSV report of each site's quantile bands and observations over time."""
    tables = Tables(spark, folder)
    summary = bands.site_summary(tables.model_forecasts, tables.targets)
    return evaluation.SITE_SUMMARY.write(
        summary, create_scratch_path(spark, "evaluation")
    )


def approx_site_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate each site's quantile bands over time using sketches."""
    return sketches.approx_site_bands(Tables(spark, folder).model_forecasts)


def origin_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the median and the 50% and 90% quantile bands of every issued ensemble."""
    return bands.origin_bands(Tables(spark, folder).model_forecasts)


def top_covered_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three sites with the most forecast days for each model and origin."""
    return bands.top_covered_sites(Tables(spark, folder).model_forecasts)


def approx_archive_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct counts of sites, site-days and ensembles per model and month."""
    return sketches.approx_archive_coverage(Tables(spark, folder).model_forecasts)


def case_study(spark: SparkSession, folder: str) -> DataFrame:
    """Write a CSV report of quantile bands by lead time at each model's best-covered sites."""
    tables = Tables(spark, folder)
    output_path = create_scratch_path(spark, "evaluation")
    return evaluation.write_case_study(
        tables.model_forecasts, tables.targets, output_path
    )


def band_coverage_by_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the empirical coverage of the 50% and 90% quantile bands by lead time."""
    tables = Tables(spark, folder)
    return diagnostics.band_coverage_by_lead(tables.model_forecasts, tables.targets)


def rank_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the histogram of observation ranks among each model's ensemble members."""
    tables = Tables(spark, folder)
    return diagnostics.rank_histogram(tables.model_forecasts, tables.targets)


def spread_and_error_by_lead(spark: SparkSession, folder: str) -> DataFrame:
    """Compare ensemble spread with the error of the ensemble mean by lead time."""
    tables = Tables(spark, folder)
    return diagnostics.spread_and_error_by_lead(tables.model_forecasts, tables.targets)


def uncertainty_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose ensemble variance into weather member, bootstrap refit and noise components."""
    return diagnostics.uncertainty_sources(Tables(spark, folder).model_forecasts)


def calibrate_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Find the best-scoring spread inflation for each model and lead time."""
    tables = Tables(spark, folder)
    return calibration.calibrate_spread(tables.model_forecasts, tables.targets)
