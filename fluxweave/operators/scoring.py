"""The continuous ranked probability score (CRPS) of forecasts; lower is better."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    bit_or,
    broadcast,
    col,
    first,
    lit,
    pmod,
    shiftright,
    size,
    transform,
    when,
    xxhash64,
)

from fluxweave.config import FAMILY, TARGET_VARIABLE
from fluxweave.functions.calendar import bitmask, lead_time
from fluxweave.functions.statistics import normal_crps
from fluxweave.operators.cells import (
    CELL_KEYS,
    SITE_DAY_KEYS,
    flux_members,
    sorted_runs,
    ground_truth,
)
from fluxweave.session import partition_count_for_rows
from fluxweave.workspace import materialize

# Number of 64-bit words in the site-day bitmap. This caps the broadcast size.
_BITMAP_WORDS = 2**18


def run_crps(observation: Column) -> Column:
    """Return a run's contribution to its ensemble's CRPS (see ``sorted_runs``), or null if empty.

    The CRPS of m members is twice their mean quantile loss, with the i-th smallest evaluated at
    level (i - 1/2) / m (Laio and Tamea 2007). This is equivalent to the usual pairwise formula,
    but avoids generating member pairs and has no negative terms.
    """
    n_members = col("n_members")
    weight = col("copies")

    def quantile_loss(value: Column, index: Column) -> Column:
        rank = col("below") + (index + 0.5) * weight
        return (value - observation) * (
            when(value > observation, n_members).otherwise(0) - rank
        )

    total_loss = aggregate(
        transform("values", quantile_loss), lit(0.0), lambda acc, x: acc + x
    )
    return when(size("values") > 0, 2 * total_loss * weight / n_members / n_members)


def ensemble_crps(
    members: DataFrame,
    observed: DataFrame,
    keys: Sequence[str] = CELL_KEYS,
    may_crowd: bool = True,
) -> DataFrame:
    """Compute ``observation``, ``n_members`` and ``crps`` per group with an observed site-day."""
    runs = sorted_runs(members, keys, observed, may_crowd)
    partial_scores = runs.withColumn("share", run_crps(col("observation")))
    return partial_scores.groupBy(*keys).agg(
        first("observation").alias("observation"),
        first("n_members").alias("n_members"),
        F.sum("share").alias("crps"),
    )


def score_forecasts(
    forecast: DataFrame,
    targets: DataFrame,
    variable: str = TARGET_VARIABLE,
    may_crowd: bool = True,
) -> DataFrame:
    """Score every flux ensemble that has an observation for its target day."""
    return cell_scores(
        flux_members(forecast, variable), ground_truth(targets, variable), may_crowd
    )


def cell_scores(
    members: DataFrame, observed: DataFrame, may_crowd: bool = True
) -> DataFrame:
    """Score one variable's daily members against its ``ground_truth`` (see ``score_forecasts``)."""
    scores = ensemble_crps(members, observed, may_crowd=may_crowd)
    return scores.select(*CELL_KEYS, lead_time(), "observation", "n_members", "crps")


def score_by_family(forecast: DataFrame, targets: DataFrame) -> DataFrame:
    """Score ensemble and normal (``mu``, ``sigma``) forecasts; other families get a null score."""
    keys = ("model_id", "family", "reference_datetime", "site_id", "datetime")
    scores = family_crps(flux_members(forecast), ground_truth(targets), keys)
    return scores.select(*keys, lead_time(), "crps")


def family_crps(df: DataFrame, observed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``crps`` for each observed group, using the formula for its ``family`` key."""
    family = col("family")
    join_keys = [key for key in keys if key in observed.columns]
    ensembles = ensemble_crps(df.where(family == FAMILY), observed, keys)
    crps = when(
        family == "normal", normal_crps(*map(col, ("mu", "sigma", "observation")))
    )
    parametric = (
        df.where(family != FAMILY)
        .groupBy(*keys)
        .agg(*normal_moments())
        .join(observed, join_keys)
    )
    return ensembles.select(*keys, "crps").unionByName(
        parametric.select(*keys, crps.alias("crps"))
    )


def normal_moments() -> list[Column]:
    """Build aggregates for a normal forecast's ``mu`` and ``sigma``, averaging duplicate rows."""
    return [
        avg(when(col("parameter") == name, col("prediction"))).alias(name)
        for name in ("mu", "sigma")
    ]


def rescore(forecast: DataFrame, changed_days: DataFrame) -> DataFrame:
    """Score the forecast cells on ``changed_days`` against both the old and new observations.

    A map-side prefilter drops nearly all members for other days before the shuffle.
    """
    changed_days = materialize(changed_days, "changed_days")
    members = _prefilter_by_bitmap(flux_members(forecast), changed_days)
    n_partitions = partition_count_for_rows(forecast.sparkSession, forecast.count())
    runs = sorted_runs(members, CELL_KEYS, changed_days, tasks=n_partitions)
    return runs.groupBy(*CELL_KEYS, "old_observation", "new_observation").agg(
        F.sum(run_crps(col("old_observation"))).alias("old_crps"),
        F.sum(run_crps(col("new_observation"))).alias("new_crps"),
    )


def _prefilter_by_bitmap(members: DataFrame, site_days: DataFrame) -> DataFrame:
    """Keep all members matching ``site_days``, plus a few false positives from hash collisions."""
    bit_index = pmod(xxhash64(*SITE_DAY_KEYS), 64 * _BITMAP_WORDS)
    word_index = shiftright(bit_index, 6)
    bitmap = site_days.groupBy(word_index.alias("word")).agg(
        bit_or(bitmask(bit_index)).alias("bits")
    )
    is_bit_set = (word_index == col("word")) & (
        col("bits").bitwiseAND(bitmask(bit_index)) != 0
    )
    return members.join(broadcast(bitmap), is_bit_set, "left_semi")
