"""Streaming jobs for observations: raw downloads, the lagged series and latest value per site."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    inline,
    lit,
    struct,
    trunc,
)

from fluxweave import schemas
from fluxweave.config import RunSettings
from fluxweave.functions.calendar import utc_date
from fluxweave.operators import observations
from fluxweave.operators.ordering import scan_in_order
from fluxweave.operators.revisions import VALUE_KEY
from fluxweave.schemas import DAY, DOUBLE, LONG, TEXT
from fluxweave.sources import downloads
from fluxweave.sources.stored_table import StoredTable
from fluxweave.streaming.job import StreamJob
from fluxweave.workspace import materialize


class DownloadStream(StreamJob):
    """Upsert the latest downloaded value per site, date and variable; quarantine invalid lines."""

    _VALUES = schemas.struct(
        site_id=TEXT,
        date=DAY,
        variable=TEXT,
        observation=DOUBLE,
        file_id=LONG,
        line_no=LONG,
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.values = StoredTable(
            spark, f"{folder}/values", self._VALUES, trunc("date", "year")
        )
        self.quarantine = downloads.quarantine_table(spark, f"{folder}/quarantine")

    def prepare(self, files_df: DataFrame) -> DataFrame:
        return downloads.validate_bodies(files_df)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        lines_df = materialize(batch_df, "checked_lines")
        self.quarantine.append(downloads.get_invalid_lines(lines_df), label)
        valid_df = downloads.get_valid_lines(lines_df).withColumn(
            "date", utc_date("datetime")
        )
        self.values.upsert(valid_df.drop("datetime"), VALUE_KEY, self._newest, label)

    def result(self) -> DataFrame:
        return self.values.read()

    @staticmethod
    def _newest(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        latest_record = F.max(struct("file_id", "line_no", "observation")).alias(
            "newest"
        )
        by_key = existing_df.unionByName(updates_df).groupBy(*VALUE_KEY)
        return by_key.agg(latest_record).select(*VALUE_KEY, "newest.*")


class LaggedSeriesStream(StreamJob):
    """Maintain the lagged flux series. A late-arriving row also updates the next row's lag.

    Consecutive rows can be arbitrarily far apart in time, so the job also stores the first and
    last row per site and year. A batch then reads only the affected partitions and these
    boundary rows instead of a site's full history.
    """

    _ROW = ("date", "row_id", "observation")
    _ENDS = schemas.struct(
        site_id=TEXT, year=DAY, date=DAY, row_id=LONG, observation=DOUBLE
    )
    _SERIES = schemas.extend_schema(_ENDS, nee_lag1=DOUBLE)

    def __init__(
        self, spark: SparkSession, folder: str, run: RunSettings = RunSettings()
    ) -> None:
        super().__init__(spark, folder, run)
        self.series = StoredTable(spark, f"{folder}/series", self._SERIES, col("year"))
        self.ends = StoredTable(spark, f"{folder}/ends", self._ENDS, col("year"))

    def prepare(self, targets_df: DataFrame) -> DataFrame:
        series_df = observations.series(targets_df, self.run.variable)
        return series_df.withColumn("year", trunc("date", "year"))

    def apply(self, batch_df: DataFrame, label: str) -> None:
        incoming_df = materialize(batch_df, "arrived")
        keys = ["site_id", "year"]
        if not self.series.has(label):
            affected_keys_df = materialize(
                incoming_df.select(keys).distinct(), "touched"
            )
            affected_rows_df = self.series.read(
                self.series.periods_of(incoming_df)
            ).join(affected_keys_df, keys, "semi")
            boundary_df = (
                self.ends.read()
                .join(affected_keys_df, "site_id", "semi")
                .join(affected_keys_df, keys, "anti")
            )
            existing_df = (
                affected_rows_df.drop("nee_lag1")
                .unionByName(boundary_df)
                .withColumn("is_new", lit(False))
            )
            lagged_df = scan_in_order(
                existing_df.unionByName(incoming_df.withColumn("is_new", lit(True))),
                ["site_id"],
                observations.SERIES_ORDER,
                lags={"nee_lag1": col("observation"), "follows_new": col("is_new")},
            )
            updates_df = lagged_df.where(col("is_new") | col("follows_new"))
            self.series.upsert(updates_df, ["row_id"], label=label)
        self.ends.upsert(self._outermost(incoming_df), keys, self._outermost, label)

    def result(self) -> DataFrame:
        valid_df = observations.drop_missing_observations(self.series.read())
        return valid_df.select("row_id", "site_id", "date", "observation", "nee_lag1")

    def _outermost(self, *dfs: DataFrame) -> DataFrame:
        row = struct(*self._ROW)
        by_site_year = reduce(DataFrame.unionByName, dfs).groupBy("site_id", "year")
        boundary_df = by_site_year.agg(
            array_distinct(array(F.min(row), F.max(row))).alias("ends")
        )
        return boundary_df.select("site_id", "year", inline("ends"))


class LatestObservationStream(StreamJob):
    """Track each site's latest valid flux value. Spark's state store holds one row per site."""

    output_mode = "update"
    _SCHEMA = schemas.struct(
        site_id=TEXT, last_date=DAY, row_id=LONG, nee_lag1=DOUBLE, n_observations=LONG
    )

    def __init__(
        self, spark: SparkSession, folder: str, run: RunSettings = RunSettings()
    ) -> None:
        super().__init__(spark, folder, run)
        self.latest = StoredTable(spark, f"{folder}/latest", self._SCHEMA)

    def prepare(self, targets_df: DataFrame) -> DataFrame:
        series_df = observations.series(targets_df, self.run.variable)
        by_site = observations.drop_missing_observations(series_df).groupBy("site_id")
        latest_df = by_site.agg(
            observations.latest_row().alias("row"), count("*").alias("count")
        )
        return latest_df.select("site_id", "row.*", "count").toDF(*self._SCHEMA.names)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        # A replayed batch must still run to commit its state; the upsert is idempotent.
        self.latest.upsert(batch_df, ["site_id"])

    def result(self) -> DataFrame:
        return self.latest.read()
