"""Tables that upsert late-arriving data: revised observations, forecast reruns and new readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trunc, try_divide, when

from fluxweave import schemas
from fluxweave.operators import revisions, weather
from fluxweave.operators.cells import FORECAST_FILE_KEYS
from fluxweave.operators.origins import with_origin
from fluxweave.sources.stored_table import StoredTable


class ObservationStore:
    """One current value per site, day and variable.

    Each row records its source revision, so duplicate and out-of-order revisions are safe to merge.
    """

    _SCHEMA = schemas.struct(
        site_id=schemas.TEXT,
        date=schemas.DAY,
        variable=schemas.TEXT,
        observation=schemas.DOUBLE,
        received_at=schemas.TIME,
        revision_id=schemas.LONG,
        loaded=schemas.BOOLEAN,
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, path, self._SCHEMA, trunc("date", "year"))

    def load(self, targets: DataFrame) -> None:
        """Load the original observations. This is a no-op if they are already loaded."""
        initial_metadata = {
            "received_at": lit(None),
            "revision_id": lit(None),
            "loaded": lit(True),
        }
        self._merge(
            revisions.original_values(targets).withColumns(initial_metadata),
            "originals",
        )

    def merge(self, target_revisions: DataFrame) -> None:
        """Upsert revisions. A revision with a missing value retracts the stored value."""
        latest_revisions = revisions.get_latest_revisions(target_revisions)
        self._merge(latest_revisions.withColumn("loaded", lit(False)))

    def read(self) -> DataFrame:
        """Return the current values, with the upsert ``action`` that revisions applied to each."""
        action = _upsert_action(col("loaded"), col("revision_id").isNotNull())
        return self._table.read().select(
            *revisions.VALUE_KEY, "observation", "revision_id", action
        )

    def _merge(self, updates: DataFrame, label: str | None = None) -> None:
        def merge_latest(stored: DataFrame, changes: DataFrame) -> DataFrame:
            by_key = stored.unionByName(changes).groupBy(*revisions.VALUE_KEY)
            merged = by_key.agg(
                revisions.latest_revision_agg(), F.max("loaded").alias("loaded")
            )
            return merged.select(*revisions.VALUE_KEY, "newest.*", "loaded")

        self._table.upsert(updates, revisions.VALUE_KEY, merge_latest, label)


class ForecastStore:
    """Forecasts keyed by file (model, origin and site). A rerun replaces a whole file.

    Each row records its source rerun, so duplicate and out-of-order reruns are safe to apply.
    """

    _SCHEMA = schemas.extend_schema(schemas.FORECAST_RERUNS, origin=schemas.DAY)

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, path, self._SCHEMA, trunc("origin", "month"))

    def load(self, forecast: DataFrame) -> None:
        """Load the original forecasts, unless already loaded. Call this before applying reruns."""
        initial_metadata = {
            "written_at": lit(None).cast(schemas.TIME),
            "rerun_id": lit(None).cast(schemas.LONG),
        }
        self._table.append(
            with_origin(forecast).withColumns(initial_metadata), "originals"
        )

    def apply(self, reruns: DataFrame) -> None:
        """Replace each file with its latest rerun, if that is newer than the stored version."""
        reruns = with_origin(reruns)
        stored = self._table.read(self._table.periods_of(reruns))
        self._table.upsert(
            revisions.superseding_reruns(reruns, stored), FORECAST_FILE_KEYS
        )

    def read(self) -> DataFrame:
        """Return the current forecasts in the submission format."""
        return self._table.read().select(schemas.FORECAST.names)


class DailyMeanStore:
    """Daily means of the model's weather variables, per site and member.

    The table holds sums and counts, so a late reading is merged without reprocessing its whole day.
    """

    _KEY = (*weather.MEMBER_DAY_KEYS, "variable")
    _SCHEMA = schemas.struct(
        site_id=schemas.TEXT,
        date=schemas.DAY,
        parameter=schemas.LONG,
        variable=schemas.TEXT,
        n_values=schemas.LONG,
        total=schemas.DOUBLE,
        first_load=schemas.INT,
        last_load=schemas.INT,
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, path, self._SCHEMA, trunc("date", "month"))

    def add(self, readings: DataFrame, load: int) -> None:
        """Merge the readings of load number ``load``. A load that was already merged is skipped."""

        def merge_aggregates(stored: DataFrame, changes: DataFrame) -> DataFrame:
            by_key = stored.unionByName(changes).groupBy(*self._KEY)
            return by_key.agg(
                F.sum("n_values").alias("n_values"),
                F.sum("total").alias("total"),
                F.min("first_load").alias("first_load"),
                F.max("last_load").alias("last_load"),
            )

        by_key = weather.dated_readings(readings).groupBy(*self._KEY)
        aggregates = by_key.agg(
            count("prediction").alias("n_values"), F.sum("prediction").alias("total")
        )
        updates = aggregates.withColumns(
            {"first_load": lit(load), "last_load": lit(load)}
        )
        self._table.upsert(updates, self._KEY, merge_aggregates, f"load-{load}")

    def read(self, since_load: int) -> DataFrame:
        """Return each mean, with the upsert ``action`` of the loads from ``since_load`` onwards."""
        mean = try_divide("total", "n_values").alias("daily_mean")
        action = _upsert_action(
            col("first_load") < since_load, col("last_load") >= since_load
        )
        return self._table.read().select(*self._KEY, "n_values", mean, action)


def _upsert_action(existed: Column, changed: Column) -> Column:
    return (
        when(~changed, "kept")
        .when(existed, "updated")
        .otherwise("inserted")
        .alias("action")
    )
