"""Calibrate ensemble spread by scaling members about their mean to minimize CRPS."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    posexplode,
    try_divide,
    when,
)

from fluxweave.functions.calendar import lead_time
from fluxweave.operators.cells import (
    CELL_KEYS,
    SITE_DAY_KEYS,
    flux_members,
    sorted_runs,
    ground_truth,
)
from fluxweave.operators.ordering import scan_in_order
from fluxweave.workspace import materialize

_GROUP_KEYS = ["model_id", "lead_time"]


def calibrate_spread(
    forecast: DataFrame, targets: DataFrame, max_factor: float = 10.0
) -> DataFrame:
    """Return the optimal ``factor`` up to ``max_factor`` and its CRPS per model and lead time.

    Scaled by s, a member adds ``weight * |error + s * offset| - s * credit`` to the CRPS of its
    cell. The sum is convex and piecewise linear in s, with a breakpoint wherever a member crosses
    its observation. The minimum is at the first breakpoint where the slope becomes non-negative,
    so one ordered scan finds it exactly, without iterative optimization.
    """
    runs = sorted_runs(flux_members(forecast), CELL_KEYS, ground_truth(targets))
    runs = runs.where(col("n_members") > 1).withColumn("lead_time", lead_time())
    runs = materialize(runs.drop("reference_datetime", *SITE_DAY_KEYS), "runs")
    factors = materialize(
        _optimal_spread_factors(_member_terms(runs), max_factor), "factors"
    )
    terms = _member_terms(runs.join(factors, _GROUP_KEYS))
    n_cells = count_if("opens_cell")
    scores = terms.groupBy(*_GROUP_KEYS, "factor").agg(
        n_cells.alias("n_cells"),
        (_total_crps(lit(1.0)) / n_cells).alias("crps_before"),
        (_total_crps(col("factor")) / n_cells).alias("crps_after"),
    )
    is_improved = col("crps_after") < col("crps_before")
    return scores.select(
        *_GROUP_KEYS,
        "n_cells",
        "crps_before",
        when(is_improved, col("factor")).otherwise(1.0).alias("factor"),
        least("crps_after", "crps_before").alias("crps_after"),
    )


def _member_terms(runs: DataFrame) -> DataFrame:
    """Explode each run into one row per value and add its CRPS terms."""
    n_members = col("n_members")
    copies = col("copies")
    n_preceding = col("below") + col("index") * copies
    weight = copies / n_members
    offset = col("value") - col("centre")
    return runs.select("*", posexplode("values").alias("index", "value")).withColumns(
        {
            "opens_cell": n_preceding == 0,
            "weight": weight,
            "offset": offset,
            "error": col("centre") - col("observation"),
            "credit": weight
            * offset
            * (2 * n_preceding + copies - n_members)
            / n_members,
        }
    )


def _optimal_spread_factors(members: DataFrame, max_factor: float) -> DataFrame:
    """Find each group's first breakpoint with a non-negative slope, capped at ``max_factor``.

    The slope starts at ``-sum(pull + credit)`` and increases by ``2 * pull`` at each breakpoint.
    """
    zero_crossing = try_divide(-col("error"), col("offset"))
    clamped_crossing = least(greatest(zero_crossing, lit(0.0)), lit(max_factor))
    breakpoints = members.groupBy(*_GROUP_KEYS, clamped_crossing.alias("bend")).agg(
        F.sum(col("weight") * F.abs("offset")).alias("pull"),
        F.sum("credit").alias("credit"),
    )
    breakpoints = materialize(breakpoints, "bends")
    descent_rates = breakpoints.groupBy(_GROUP_KEYS).agg(
        F.sum(col("pull") + col("credit")).alias("descent")
    )
    running_totals = scan_in_order(
        breakpoints, _GROUP_KEYS, ["bend"], totals={"ascent": 2 * col("pull")}
    )
    candidate_factor = when(col("ascent") >= col("descent"), col("bend"))
    optimal_factor = coalesce(F.min(candidate_factor), lit(max_factor))
    return (
        running_totals.join(descent_rates, _GROUP_KEYS)
        .groupBy(_GROUP_KEYS)
        .agg(optimal_factor.alias("factor"))
    )


def _total_crps(factor: Column) -> Column:
    weighted_error = col("weight") * F.abs(col("error") + factor * col("offset"))
    return greatest(F.sum(weighted_error - factor * col("credit")), lit(0.0))
