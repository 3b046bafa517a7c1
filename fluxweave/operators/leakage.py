"""Audit backtests for data leakage from weather that was not yet available at the origin."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    struct,
)

from fluxweave.config import TOLERANCE, WEATHER_FEATURES
from fluxweave.functions.calendar import utc_date
from fluxweave.operators import features, weather
from fluxweave.operators.origins import OriginGrid
from fluxweave.workspace import materialize

_SITE_DAY_KEYS = ["site_id", "date"]
_VERSION_KEYS = [*_SITE_DAY_KEYS, "since", "until"]


def leakage_audit(
    targets: DataFrame, readings: DataFrame, grid: OriginGrid
) -> DataFrame:
    """Count training rows per origin and site whose as-of weather was unknown, different or equal.

    ``readings`` must have ``loaded_at``. Instead of rebuilding the weather per origin, a day gets a
    *version* for each origin by which new readings arrived. Only superseded versions are checked.
    """
    known_from = grid.next_after(greatest(utc_date("loaded_at"), utc_date("datetime")))
    sums = weather.daily_sums(
        readings.withColumn("known_from", known_from),
        [*weather.MEMBER_DAY_KEYS, "known_from"],
    )
    sums = materialize(sums, "arrivals")
    daily = weather.with_daily_features(
        weather.merge_daily_sums([sums], weather.MEMBER_DAY_KEYS)
    )
    labelled = materialize(features.labelled_rows(targets, daily), "labelled")

    starts = explode(array("known_from", grid.next_after(col("date"))))
    superseded_on = lead("since").over(
        Window.partitionBy(_SITE_DAY_KEYS).orderBy("since")
    )
    versions = sums.select(*_SITE_DAY_KEYS, starts.alias("since")).distinct()
    versions = materialize(
        versions.withColumn("until", date_sub(superseded_on, 1)).dropna(), "versions"
    )
    as_of_sums = sums.join(versions, _SITE_DAY_KEYS).where(
        col("known_from") <= col("since")
    )
    as_of_daily = weather.with_daily_features(
        weather.merge_daily_sums([as_of_sums], [*_VERSION_KEYS, "parameter"])
    )
    as_of_weather = weather.member_means(as_of_daily, _VERSION_KEYS).where(
        weather.has_weather()
    )
    as_of_weather = as_of_weather.select(
        *_VERSION_KEYS, struct(*WEATHER_FEATURES).alias("known")
    )

    is_unknown = col("known").isNull()
    mismatches = (
        F.abs(col("known")[name] - col(name)) > TOLERANCE for name in WEATHER_FEATURES
    )
    leaks = labelled.join(
        versions.join(as_of_weather, _VERSION_KEYS, "left"), _SITE_DAY_KEYS
    )
    leaks = grid.expand(
        leaks.where(reduce(or_, mismatches, is_unknown)), col("since"), col("until")
    )
    counts = leaks.groupBy("origin", "site_id").agg(
        count_if(is_unknown).alias("n_unknown"),
        count_if(~is_unknown).alias("n_changed"),
        F.max(datediff("origin", "date")).alias("max_age_days"),
    )
    sizes = features.training_sizes(labelled, grid, ["site_id"]).withColumnRenamed(
        "n_train", "n_rows"
    )
    audit = sizes.join(counts, ["origin", "site_id"], "left").fillna(
        0, ["n_unknown", "n_changed"]
    )
    n_same = col("n_rows") - col("n_unknown") - col("n_changed")
    return audit.select(
        *sizes.columns, "n_unknown", "n_changed", n_same.alias("n_same"), "max_age_days"
    )
