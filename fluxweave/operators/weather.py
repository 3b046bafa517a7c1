"""Aggregate long-format sub-daily weather readings into wide-format daily features.

The order of averaging matters, because the vapour pressure deficit is not linear: readings are
averaged to days, features are derived per member, and only then are members averaged.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, when

from fluxweave import schemas
from fluxweave.config import WEATHER_COLUMNS, WEATHER_FEATURES, WEATHER_VARIABLES
from fluxweave.functions import meteorology
from fluxweave.functions.calendar import (
    in_horizon,
    lead_time,
    seasonal_features,
    utc_date,
)
from fluxweave.operators.origins import with_origin

MEMBER_DAY_KEYS = ("site_id", "date", "parameter")
ISSUED_MEMBER_DAY_KEYS = ("origin", *MEMBER_DAY_KEYS)

# Daily partial aggregates. Unlike means, these can be updated incrementally with new readings.
SUM_COLUMNS = {
    "n_readings": schemas.LONG,
    **{f"sum_{column}": schemas.DOUBLE for column in WEATHER_COLUMNS.values()},
    **{f"n_{column}": schemas.LONG for column in WEATHER_COLUMNS.values()},
}
DAILY_COLUMNS = (
    *WEATHER_COLUMNS.values(),
    "temp_c",
    "es",
    "vpd",
    "doy",
    "sin_doy",
    "cos_doy",
)


def dated_readings(weather: DataFrame) -> DataFrame:
    """Filter readings to the variables that the model uses and add their UTC ``date``."""
    filtered = weather.where(col("variable").isin(*WEATHER_VARIABLES))
    return filtered.withColumn("date", utc_date("datetime"))


def daily_sums(
    weather: DataFrame, keys: Sequence[str] = MEMBER_DAY_KEYS, **extra_aggs: Column
) -> DataFrame:
    """Sum and count each variable per key, pivoting to wide format in the same aggregation.

    ``extra_aggs`` maps column names to additional aggregates computed in the same pass.
    """
    aggs = [
        count("*").alias("n_readings"),
        *(value.alias(name) for name, value in extra_aggs.items()),
    ]
    for variable, column in WEATHER_COLUMNS.items():
        value = when(col("variable") == variable, col("prediction"))
        aggs += [F.sum(value).alias(f"sum_{column}"), count(value).alias(f"n_{column}")]
    return dated_readings(weather).groupBy(*keys).agg(*aggs)


def merge_daily_sums(
    partial_sums: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Merge several ``daily_sums`` results into one row per key."""
    unioned = reduce(
        DataFrame.unionByName, (df.select(*keys, *SUM_COLUMNS) for df in partial_sums)
    )
    return unioned.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in SUM_COLUMNS)
    )


def with_daily_features(sums: DataFrame) -> DataFrame:
    """Add the daily means and the features derived from them to ``daily_sums``."""
    means = {
        name: try_divide(f"sum_{name}", f"n_{name}")
        for name in WEATHER_COLUMNS.values()
    }
    temp_c = meteorology.kelvin_to_celsius(means["air_temperature"])
    es = meteorology.saturation_pressure(temp_c)
    vpd = meteorology.vapour_deficit(es, means["relative_humidity"])
    return sums.withColumns(
        {**means, "temp_c": temp_c, "es": es, "vpd": vpd, **seasonal_features("date")}
    )


def daily_weather(history: DataFrame) -> DataFrame:
    """Compute daily features per site and member, including partial days and duplicate readings."""
    return with_daily_features(daily_sums(history)).select(
        *MEMBER_DAY_KEYS, *DAILY_COLUMNS
    )


def issued_daily_weather(forecasts: DataFrame) -> DataFrame:
    """Compute ``daily_weather`` for issued forecasts, per origin so overlapping ones stay separate."""
    sums = daily_sums(with_origin(forecasts), ISSUED_MEMBER_DAY_KEYS)
    return with_daily_features(sums).select(*ISSUED_MEMBER_DAY_KEYS, *DAILY_COLUMNS)


def has_weather() -> Column:
    """Return a predicate that is true when all weather features are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in WEATHER_FEATURES))


def member_means(
    daily: DataFrame, keys: Sequence[str] = ("site_id", "date")
) -> DataFrame:
    """Average over ensemble members, weighting them equally regardless of their reading counts."""
    means = daily.groupBy(*keys).agg(
        count("*").alias("n_members"),
        *(avg(name).alias(name) for name in WEATHER_FEATURES),
    )
    return means.withColumns(seasonal_features("date")).drop("doy")


def issued_weather_error(issued_daily: DataFrame, daily: DataFrame) -> DataFrame:
    """Compute the bias and RMSE of weather forecasts against the history, by feature and lead time."""
    lead = lead_time("date", "origin")
    forecast_means = member_means(
        issued_daily.where(in_horizon(lead)), ("origin", "site_id", "date")
    )
    pairs = forecast_means.alias("issued").join(
        member_means(daily).alias("later"), ["site_id", "date"]
    )
    errors = pairs.select(
        lead,
        *((col(f"issued.{n}") - col(f"later.{n}")).alias(n) for n in WEATHER_FEATURES),
    ).unpivot("lead_time", list(WEATHER_FEATURES), "feature", "error")
    error = col("error")
    by_lead = errors.groupBy("feature", "lead_time").agg(
        count(error).alias("n_pairs"),
        avg(error).alias("bias"),
        sqrt(avg(error * error)).alias("rmse"),
    )
    return by_lead.where(col("n_pairs") > 0)
