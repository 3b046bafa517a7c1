"""Streaming jobs that score ensemble forecasts and aggregate externally published scores."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc

from fluxweave import schemas
from fluxweave.config import BASELINE_MODELS, RunSettings
from fluxweave.functions.calendar import lead_time
from fluxweave.operators import comparison, observations
from fluxweave.operators.cells import CELL_KEYS, SITE_DAY_KEYS, flux_members
from fluxweave.operators.origins import OriginGrid
from fluxweave.operators.scoring import ensemble_crps
from fluxweave.schemas import DAY, DOUBLE, INT, LONG, TEXT
from fluxweave.sources.stored_table import StoredTable
from fluxweave.streaming.job import StreamJob
from fluxweave.workspace import materialize


class ForecastScoreStream(StreamJob):
    """Score each observed forecast cell, whether its members or its observation arrive first.

    Scoring requires all ensemble members of a cell, and either input may be months late. Both are
    therefore stored, partitioned by target date (members by month, observations by year), and each
    batch rescores the affected days.
    """

    _CELL = schemas.struct(
        model_id=TEXT, reference_datetime=DAY, site_id=TEXT, datetime=DAY
    )
    _MEMBERS = schemas.extend_schema(_CELL, prediction=DOUBLE)
    _OBSERVED = schemas.struct(
        site_id=TEXT, datetime=DAY, row_id=LONG, observation=DOUBLE
    )
    _SCORES = schemas.extend_schema(
        _CELL, lead_time=INT, observation=DOUBLE, n_members=LONG, crps=DOUBLE
    )

    def __init__(
        self, spark: SparkSession, folder: str, run: RunSettings = RunSettings()
    ) -> None:
        super().__init__(spark, folder, run)
        month = trunc("datetime", "month")
        self.members = StoredTable(spark, f"{folder}/members", self._MEMBERS, month)
        self.scores = StoredTable(spark, f"{folder}/scores", self._SCORES, month)
        year = trunc("datetime", "year")
        self.observed = StoredTable(spark, f"{folder}/observed", self._OBSERVED, year)

    def prepare(self, forecast_df: DataFrame, targets_df: DataFrame) -> DataFrame:
        members_df = flux_members(forecast_df, self.run.variable).select(
            self._MEMBERS.names
        )
        observed_df = observations.drop_missing_observations(
            observations.series(targets_df, self.run.variable)
        )
        observed_df = observed_df.withColumnRenamed("date", "datetime")
        return members_df.unionByName(observed_df, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        incoming_df = materialize(batch_df, "arrived")
        is_member = col("row_id").isNull()
        self.members.append(incoming_df.where(is_member), label)
        new_observations_df = incoming_df.where(~is_member).select(self._OBSERVED.names)
        self.observed.upsert(
            new_observations_df, SITE_DAY_KEYS, self._first_reported, label
        )

        affected_keys_df = materialize(
            incoming_df.select(SITE_DAY_KEYS).distinct(), "touched_days"
        )
        members_df, observed_df = (
            table.read(table.periods_of(affected_keys_df))
            for table in (self.members, self.observed)
        )
        scores_df = ensemble_crps(
            members_df.join(affected_keys_df, SITE_DAY_KEYS, "left_semi"), observed_df
        )
        self.scores.upsert(
            scores_df.withColumn("lead_time", lead_time()), CELL_KEYS, label=label
        )

    def result(self) -> DataFrame:
        return self.scores.read()

    @staticmethod
    def _first_reported(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        by_site_day = existing_df.unionByName(updates_df).groupBy(SITE_DAY_KEYS)
        first_observation = observations.first_valid_observation().alias("observation")
        return by_site_day.agg(F.min("row_id").alias("row_id"), first_observation)


class BaselineScoreStream(StreamJob):
    """Track the mean published CRPS per baseline and lead time, with one state store row each."""

    output_mode = "update"
    _SCHEMA = schemas.struct(
        model_id=TEXT, lead_time=INT, n_scores=LONG, mean_crps=DOUBLE
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grid: OriginGrid = OriginGrid(),
        models: Collection[str] = BASELINE_MODELS,
        run: RunSettings = RunSettings(),
    ) -> None:
        super().__init__(spark, folder, run)
        self.means = StoredTable(spark, f"{folder}/means", self._SCHEMA)
        self._grid, self._models = grid, models

    def prepare(self, published_df: DataFrame) -> DataFrame:
        scores_df = comparison.baseline_scores(
            published_df, self._grid.dates, self._models, self.run
        )
        return comparison.crps_by_lead(scores_df)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        # A replayed batch must still run to commit its state; the upsert is idempotent.
        self.means.upsert(batch_df, ["model_id", "lead_time"])

    def result(self) -> DataFrame:
        return self.means.read()
