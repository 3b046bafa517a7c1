"""Single-pass approximate aggregations using mergeable sketches, with fixed memory per group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    transform,
    trunc,
    xxhash64,
)

from fluxweave.config import QUANTILES
from fluxweave.operators.bands import SITE_SERIES
from fluxweave.operators.cells import (
    CELL_KEYS,
    SITE_DAY_KEYS,
    truncate_to_dates,
    flux_members,
    ground_truth,
)
from fluxweave.operators.scoring import run_crps

# The quantile sketch has a relative rank error of at most 1 / _ACCURACY.
_ACCURACY = 1_000
_CRPS_POINTS = 128

# Log2 of the theta sketch size. Counts are exact below that size and within 0.8% (1 sd) above it.
_LG_NOMINAL_ENTRIES = 14


def approx_site_bands(forecast: DataFrame) -> DataFrame:
    """Estimate quantile bands per site and target day, with a rank error of at most 0.1%."""
    by_site_day = truncate_to_dates(forecast).groupBy(*SITE_SERIES)
    daily_quantiles = by_site_day.agg(
        count("prediction").alias("n_values"),
        percentile_approx("prediction", list(QUANTILES.values()), _ACCURACY).alias(
            "bands"
        ),
    )
    band_cols = (
        col("bands")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return daily_quantiles.select(*SITE_SERIES, "n_values", *band_cols)


def approx_crps(forecast: DataFrame, targets: DataFrame) -> DataFrame:
    """Estimate the CRPS of each observed cell to within 1% of its ensemble range.

    The ensemble is approximated by evenly spaced quantiles. The CDF error is at most
    d = 1 / (2 * _CRPS_POINTS) + 1 / _ACCURACY between the smallest and largest member and zero
    elsewhere, so the CRPS error is at most 2 * d = 0.98% of that range. With fewer members than
    quantile points, one quantile per member is kept and the score is exact.
    """
    levels = [(index + 0.5) / _CRPS_POINTS for index in range(_CRPS_POINTS)]
    by_cell = flux_members(forecast).groupBy(*CELL_KEYS)
    cell_quantiles = by_cell.agg(
        count("prediction").alias("n_values"),
        percentile_approx("prediction", levels, _ACCURACY).alias("points"),
    )
    n_points = least(greatest("n_values", lit(1)), lit(_CRPS_POINTS))
    values = transform(
        sequence(lit(1), n_points),
        lambda rank: get(
            "points", ((rank - 0.5) * _CRPS_POINTS / n_points).cast("int")
        ),
    )
    single_run_cols = {
        "values": values,
        "n_members": n_points,
        "below": lit(0),
        "copies": lit(1),
    }
    runs = cell_quantiles.withColumns(single_run_cols).join(
        ground_truth(targets), SITE_DAY_KEYS
    )
    scored = runs.withColumn("crps", run_crps(col("observation")))
    return scored.select(*CELL_KEYS, col("n_values").alias("n_members"), "crps")


def approx_archive_coverage(forecast: DataFrame) -> DataFrame:
    """Count rows and estimate distinct sites, site-days and ensembles by model, variable and month.

    A theta sketch depends only on the set of keys, so duplicate rows do not affect the estimates.
    """
    by_month = truncate_to_dates(forecast).groupBy(
        "model_id", "variable", trunc("datetime", "month").alias("month_start")
    )
    return by_month.agg(
        count("*").alias("n_rows"),
        _approx_count_distinct("site_id").alias("n_sites"),
        _approx_count_distinct(*SITE_DAY_KEYS).alias("n_site_days"),
        _approx_count_distinct(*SITE_DAY_KEYS, "reference_datetime").alias(
            "n_ensembles"
        ),
    )


def _approx_count_distinct(*keys: str) -> Column:
    return theta_sketch_estimate(theta_sketch_agg(xxhash64(*keys), _LG_NOMINAL_ENTRIES))
