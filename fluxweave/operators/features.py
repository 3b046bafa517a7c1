"""Build feature rows for training and inference.

Training rows use the ensemble-mean weather and their own lag. Forecast inputs keep weather members
separate and use the site's last observation as the lag over the whole horizon.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, date_add, lit, when

from fluxweave.config import FEATURES, HORIZON_DAYS, TARGET_VARIABLE, RunSettings
from fluxweave.functions.calendar import in_horizon, lead_time
from fluxweave.operators import observations, weather
from fluxweave.operators.origins import OriginGrid, with_origin

LABELLED_COLUMNS = ("row_id", "site_id", "date", "observation", *FEATURES)
INPUT_KEYS = weather.ISSUED_MEMBER_DAY_KEYS


def labelled_rows(
    targets: DataFrame, daily_weather: DataFrame, variable: str = TARGET_VARIABLE
) -> DataFrame:
    """Return all observations that have a lag and complete weather features, regardless of date."""
    return with_training_weather(
        lagged_rows(targets, variable), training_weather(daily_weather)
    )


def lagged_rows(targets: DataFrame, variable: str = TARGET_VARIABLE) -> DataFrame:
    """Return the observations with a non-null lag."""
    return observations.prepare_targets(targets, variable).where(
        col("nee_lag1").isNotNull()
    )


def training_weather(daily_weather: DataFrame) -> DataFrame:
    """Return the ensemble-mean weather for each site and day with complete weather features."""
    return weather.member_means(daily_weather).where(weather.has_weather())


def with_training_weather(lagged: DataFrame, means: DataFrame) -> DataFrame:
    """Join ``lagged_rows`` and ``training_weather``."""
    return lagged.join(means, ["site_id", "date"]).select(*LABELLED_COLUMNS)


def filter_before_origin(rows: DataFrame, origin: date) -> DataFrame:
    """Keep rows dated strictly before ``origin``, since the origin day is part of the forecast."""
    return rows.where(col("date") < origin)


def expanding_training_sets(labelled: DataFrame, grid: OriginGrid) -> DataFrame:
    """Pair each origin with all labelled rows dated before it."""
    return grid.expand(labelled, date_add("date", 1)).select(
        "origin", *labelled.columns
    )


def training_sizes(
    labelled: DataFrame, grid: OriginGrid, keys: Sequence[str]
) -> DataFrame:
    """Compute ``n_train`` per origin and key without building the expanding training sets."""
    new_row_counts = labelled.groupBy(
        *keys, grid.next_after(col("date")).alias("known_from")
    ).count()
    by_origin = grid.expand(new_row_counts, col("known_from")).groupBy("origin", *keys)
    return by_origin.agg(F.sum("count").alias("n_train"))


def forecast_inputs(
    weather_by_origin: DataFrame,
    last_observations: DataFrame,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return complete member-days in each origin's horizon, for sites with a prior observation."""
    lead = lead_time("date", "origin")
    member_days = weather_by_origin.where(
        in_horizon(lead, horizon_days) & weather.has_weather()
    )
    lags = last_observations.select("origin", "site_id", "nee_lag1")
    return member_days.join(lags, ["origin", "site_id"]).select(
        *INPUT_KEYS, lead, *FEATURES
    )


def backtest_inputs(
    targets: DataFrame,
    daily_weather: DataFrame,
    grid: OriginGrid,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Build forecast inputs from historical weather.

    This weather was not available at the origin, so look-ahead bias inflates the measured skill.
    See ``issued_inputs`` for point-in-time weather.
    """
    last_observations = observations.last_observation_before_origins(
        targets, grid, settings.variable
    )
    return forecast_inputs(
        grid.covering(daily_weather, settings.horizon_days),
        last_observations,
        settings.horizon_days,
    )


def issued_inputs(
    targets: DataFrame, issued_weather: DataFrame, settings: RunSettings = RunSettings()
) -> DataFrame:
    """Build forecast inputs from issued weather forecasts, using each issue date as an origin."""
    observed = observations.observed_days(targets, settings.variable)
    last_observations = observations.last_observation_before(
        observed, with_origin(issued_weather)
    )
    return forecast_inputs(
        weather.issued_daily_weather(issued_weather),
        last_observations,
        settings.horizon_days,
    )


def training_row_attrition(
    targets: DataFrame, daily_weather: DataFrame, origin: date
) -> DataFrame:
    """Count each site's rows before ``origin`` that are kept for training or dropped, by reason."""
    rows = filter_before_origin(observations.lagged_series(targets), origin)
    joined = rows.join(weather.member_means(daily_weather), ["site_id", "date"], "left")
    outcome_conditions = {
        "n_no_observation": col("observation").isNull(),
        "n_no_lag": col("nee_lag1").isNull(),
        "n_no_weather": col("n_members").isNull(),
        "n_partial_weather": ~weather.has_weather(),
        "n_kept": lit(True),
    }
    outcome = coalesce(
        *(when(condition, name) for name, condition in outcome_conditions.items())
    )
    by_site = joined.select("site_id", outcome.alias("fate")).groupBy("site_id")
    return by_site.agg(
        count("*").alias("n_rows"),
        *(count_if(col("fate") == name).alias(name) for name in outcome_conditions),
    )
