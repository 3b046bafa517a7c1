"""Ensemble calibration diagnostics and variance decomposition."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    floor,
    posexplode,
    sqrt,
    var_pop,
    var_samp,
)

from fluxweave.config import TOLERANCE
from fluxweave.functions.calendar import lead_time
from fluxweave.functions.labels import is_member_label, member_label_parts
from fluxweave.operators.bands import quantile_bands
from fluxweave.operators.cells import (
    CELL_KEYS,
    SITE_DAY_KEYS,
    flux_members,
    ground_truth,
)
from fluxweave.operators.ordering import apply_by_group_size
from fluxweave.workspace import materialize

_BANDS = {"50": ("pred_q25", "pred_q75"), "90": ("pred_q05", "pred_q95")}


def band_coverage_by_lead(forecast: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the coverage and mean width of the 50% and 90% bands per model and lead time."""
    cells = quantile_bands(_predicted(forecast), CELL_KEYS).join(
        ground_truth(targets), SITE_DAY_KEYS
    )
    coverages, widths = [], []
    for band, bounds in _BANDS.items():
        lower, upper = map(col, bounds)
        is_covered = col("observation").between(lower - TOLERANCE, upper + TOLERANCE)
        coverages.append(avg(is_covered.cast("double")).alias(f"cover_{band}"))
        widths.append(avg(upper - lower).alias(f"width_{band}"))
    return _aggregate_by_lead(cells, *coverages, *widths)


def rank_histogram(
    forecast: DataFrame, targets: DataFrame, bins: int = 10
) -> DataFrame:
    """Build each model's histogram of observation ranks among members, using midranks for ties.

    A calibrated model has a flat histogram; high counts in the outer bins indicate underdispersion.
    """
    prediction = col("prediction")
    observation = col("observation")
    doubled_rank = (
        2 * count_if(prediction < observation) + count_if(prediction == observation) + 1
    )
    members = _predicted(forecast).join(
        materialize(ground_truth(targets), "truth"), SITE_DAY_KEYS
    )
    cells = members.groupBy(*CELL_KEYS).agg(
        floor(bins * doubled_rank / (2 * (count("*") + 1))).alias("bin")
    )
    bin_counts = cells.groupBy("model_id").agg(
        count("*").alias("total"),
        array(*(count_if(col("bin") == index) for index in range(bins))).alias(
            "counts"
        ),
    )
    histogram = bin_counts.select(
        "model_id", "total", posexplode("counts").alias("bin", "n_cells")
    )
    return histogram.withColumn("share", col("n_cells") / col("total")).drop("total")


def spread_and_error_by_lead(forecast: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute ensemble-mean errors and ensemble spread; a calibrated spread matches the RMSE."""
    by_cell = flux_members(forecast).groupBy(*CELL_KEYS)
    moments = by_cell.agg(
        avg("prediction").alias("centre"), var_samp("prediction").alias("variance")
    )
    cells = moments.where(col("variance").isNotNull()).join(
        ground_truth(targets), SITE_DAY_KEYS
    )
    error = col("centre") - col("observation")
    return _aggregate_by_lead(
        cells,
        avg(error).alias("bias"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
        sqrt(avg("variance")).alias("spread"),
    )


def uncertainty_sources(forecast: DataFrame) -> DataFrame:
    """Decompose ensemble variance into weather, bootstrap refit and noise components.

    A prediction is the mean of its weather member, plus its replicate's mean deviation from
    that, plus a residual. The components are uncorrelated, so their variances add up. Only members
    whose label identifies both a weather member and a replicate are included.
    """
    label = col("parameter")
    prediction = col("prediction")
    member, replicate = member_label_parts(label)
    labelled = _predicted(forecast).where(is_member_label(label))
    rows = labelled.select(
        *CELL_KEYS, member.alias("member"), replicate.alias("replicate"), prediction
    )
    deviation = prediction - col("weather")
    terms = {
        "total_var": prediction,
        "weather_var": col("weather"),
        "refit_var": col("refit"),
        "noise_var": deviation - col("refit"),
    }

    def compute_variances(
        df: DataFrame, with_mean: Callable[..., DataFrame]
    ) -> DataFrame:
        df = with_mean(df, [*CELL_KEYS, "member"], prediction, "weather")
        df = with_mean(df, [*CELL_KEYS, "replicate"], deviation, "refit")
        return df.groupBy(*CELL_KEYS).agg(
            *(var_pop(x).alias(name) for name, x in terms.items())
        )

    cells = apply_by_group_size(
        rows,
        CELL_KEYS,
        ordinary=lambda df: compute_variances(
            df.repartition(*CELL_KEYS), _mean_by_window
        ),
        crowded=lambda df: compute_variances(df, _mean_by_join),
    )
    return _aggregate_by_lead(cells, *(avg(name).alias(name) for name in terms))


def _mean_by_window(
    rows: DataFrame, keys: Sequence[str], value: Column, name: str
) -> DataFrame:
    return rows.withColumn(name, avg(value).over(Window.partitionBy(*keys)))


def _mean_by_join(
    rows: DataFrame, keys: Sequence[str], value: Column, name: str
) -> DataFrame:
    means = materialize(rows.groupBy(*keys).agg(avg(value).alias(name)), "means")
    return rows.join(means, list(keys))


def _predicted(forecast: DataFrame) -> DataFrame:
    return flux_members(forecast).where(col("prediction").isNotNull())


def _aggregate_by_lead(cells: DataFrame, *metrics: Column) -> DataFrame:
    return cells.groupBy("model_id", lead_time()).agg(
        count("*").alias("n_cells"), *metrics
    )
