"""Streaming jobs for weather readings: daily features, issue readiness and flux predictions."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, lit, trunc, when

from fluxweave import config, schemas
from fluxweave.config import (
    FEATURES,
    WEATHER_COLUMNS,
    WEATHER_FEATURES,
    ForestSettings,
    RunSettings,
)
from fluxweave.functions.calendar import clock_time, in_horizon, lead_bitmask, lead_time
from fluxweave.operators import features, forests, observations, weather
from fluxweave.operators.forests import Forest
from fluxweave.operators.origins import with_origin
from fluxweave.operators.weather import (
    ISSUED_MEMBER_DAY_KEYS,
    MEMBER_DAY_KEYS,
    SUM_COLUMNS,
)
from fluxweave.schemas import DAY, DOUBLE, LONG, TEXT
from fluxweave.sources.models import load_forest, save_forest
from fluxweave.sources.stored_table import StoredTable
from fluxweave.sources.tables import Tables
from fluxweave.sources.weather import get_history_between
from fluxweave.streaming.job import StreamJob
from fluxweave.workspace import materialize

_DAILY_SUMS_SCHEMA = schemas.struct(
    site_id=TEXT, date=DAY, parameter=LONG, **SUM_COLUMNS
)


class DailyWeatherStream(StreamJob):
    """Maintain daily features per site and ensemble member from running sums and counts."""

    _SCHEMA = schemas.extend_schema(
        _DAILY_SUMS_SCHEMA, **dict.fromkeys(WEATHER_FEATURES, DOUBLE)
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.days = StoredTable(
            spark, f"{folder}/days", self._SCHEMA, trunc("date", "month")
        )

    def prepare(self, history_df: DataFrame) -> DataFrame:
        return weather.dated_readings(history_df).select(schemas.WEATHER.names)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        def merge_aggregates(existing_df: DataFrame, sums_df: DataFrame) -> DataFrame:
            return weather.with_daily_features(
                weather.merge_daily_sums([existing_df, sums_df], MEMBER_DAY_KEYS)
            )

        self.days.upsert(
            weather.daily_sums(batch_df), MEMBER_DAY_KEYS, merge_aggregates, label
        )

    def result(self) -> DataFrame:
        return self.days.read().select(
            *MEMBER_DAY_KEYS, "n_readings", *WEATHER_FEATURES
        )


class IssueReadinessStream(StreamJob):
    """Track whether a weather issue has enough data to forecast a site over the full horizon.

    Each member's state is one bitmask of lead times per variable. Merging with bitwise OR is
    order-independent and idempotent, and the table stays far smaller than the raw readings.
    """

    _MOST_LEADS = 64
    _MEMBER = ("origin", "site_id", "parameter")
    _LEADS = {
        variable: f"leads_{column}" for variable, column in WEATHER_COLUMNS.items()
    }
    _SCHEMA = schemas.struct(
        origin=DAY, site_id=TEXT, parameter=LONG, **dict.fromkeys(_LEADS.values(), LONG)
    )

    def __init__(
        self, spark: SparkSession, folder: str, run: RunSettings = RunSettings()
    ) -> None:
        super().__init__(spark, folder, run)
        if run.horizon_days > self._MOST_LEADS:
            raise ValueError(
                f"readiness is kept for at most {self._MOST_LEADS} days ahead"
            )
        self.members = StoredTable(
            spark, f"{folder}/members", self._SCHEMA, col("origin")
        )

    def prepare(self, issues_df: DataFrame) -> DataFrame:
        readings_df = weather.dated_readings(with_origin(issues_df))
        lead_bit = lead_bitmask(lead_time("date", "origin"), self.run.horizon_days)
        has_value = col("prediction").isNotNull()
        lead_masks = (
            when(has_value & (col("variable") == variable), lead_bit)
            .otherwise(0)
            .alias(name)
            for variable, name in self._LEADS.items()
        )
        return readings_df.select(*self._MEMBER, *lead_masks)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        def merge_bitmasks(*dfs: DataFrame) -> DataFrame:
            by_member = reduce(DataFrame.unionByName, dfs).groupBy(*self._MEMBER)
            return by_member.agg(
                *(bit_or(name).alias(name) for name in self._LEADS.values())
            )

        self.members.upsert(
            merge_bitmasks(batch_df), self._MEMBER, merge_bitmasks, label
        )

    def result(self) -> DataFrame:
        complete_mask = reduce(Column.bitwiseAND, map(col, self._LEADS.values()))
        by_origin_site = self.members.read().groupBy("origin", "site_id")
        counts_df = by_origin_site.agg(
            count("*").alias("n_members"),
            F.sum(bit_count(complete_mask)).alias("n_complete"),
            bit_count(bit_or(complete_mask)).cast("bigint").alias("n_days"),
        )
        return counts_df.withColumn("ready", col("n_days") == self.run.horizon_days)


class IssueForecastStream(StreamJob):
    """Update point predictions for every issue from ``first_origin`` onward as readings arrive.

    A single pooled random forest is fitted on the days before ``first_origin`` and saved, so a
    restart uses the same model. Observations and weather history are read from ``tables`` once,
    at initialization.
    """

    _SCHEMA = schemas.extend_schema(
        _DAILY_SUMS_SCHEMA, origin=DAY, nee_lag1=DOUBLE, prediction=DOUBLE
    )

    def __init__(
        self,
        tables: Tables,
        folder: str,
        first_origin: date,
        settings: ForestSettings = ForestSettings(),
        seed: int = config.SEED,
        run: RunSettings = RunSettings(),
    ) -> None:
        super().__init__(tables.spark, folder, run)
        self.claim_folder()
        self.days = StoredTable(
            self.spark, f"{folder}/days", self._SCHEMA, col("origin")
        )
        self._first_origin = first_origin
        observed_df = observations.observed_days(tables.targets, run.variable)
        self._observed = materialize(observed_df, "observed")
        self.forest = load_forest(self.spark, f"{folder}/forest")
        if self.forest is None:
            self.forest = self._fit_and_store(tables, settings, seed)

    def prepare(self, issues_df: DataFrame) -> DataFrame:
        recent_df = issues_df.where(
            col("reference_datetime") >= clock_time(self._first_origin)
        )
        readings_df = weather.dated_readings(with_origin(recent_df))
        in_horizon_df = readings_df.where(
            in_horizon(lead_time("date", "origin"), self.run.horizon_days)
        )
        return in_horizon_df.select("origin", *schemas.WEATHER.names)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        sums_df = weather.daily_sums(batch_df, ISSUED_MEMBER_DAY_KEYS)
        self.days.upsert(sums_df, ISSUED_MEMBER_DAY_KEYS, self._predicted, label)

    def result(self) -> DataFrame:
        predictions_df = self.days.read().where(col("prediction").isNotNull())
        features_df = weather.with_daily_features(predictions_df)
        return features_df.select(*ISSUED_MEMBER_DAY_KEYS, *FEATURES, "prediction")

    def _predicted(self, existing_df: DataFrame, sums_df: DataFrame) -> DataFrame:
        """Re-predict affected member-days. Incomplete ones keep their sums but no prediction."""
        sums_df = materialize(
            weather.merge_daily_sums([existing_df, sums_df], ISSUED_MEMBER_DAY_KEYS),
            "daily_sums",
        )
        last_observed_df = observations.last_observation_before(
            self._observed.join(sums_df, "site_id", "left_semi"), sums_df
        )
        features_df = weather.with_daily_features(sums_df).join(
            last_observed_df, ["origin", "site_id"], "left"
        )
        is_complete = weather.has_weather() & col("nee_lag1").isNotNull()
        predictions_df = (
            forests.predict(self.forest, features_df) if self.forest else features_df
        )
        point_prediction = col("prediction") if self.forest else lit(None).cast(DOUBLE)
        return predictions_df.withColumn(
            "prediction", when(is_complete, point_prediction)
        )

    def _fit_and_store(
        self, tables: Tables, settings: ForestSettings, seed: int
    ) -> Forest | None:
        history_df = get_history_between(
            tables, self.run.history_start, self._first_origin
        )
        daily_weather_df = weather.daily_weather(history_df)
        labelled_df = features.labelled_rows(
            tables.targets, daily_weather_df, self.run.variable
        )
        train_df = materialize(
            features.filter_before_origin(labelled_df, self._first_origin),
            "training_rows",
        )
        forest = forests.fit_forest(train_df, settings, seed)
        if forest is not None:
            save_forest(self.spark, forest, f"{self.folder}/forest")
        return forest
