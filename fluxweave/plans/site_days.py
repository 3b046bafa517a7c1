"""Observations, weather and forecasts, bucketed by site and day for repeated queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fluxweave.config import TARGET_VARIABLE
from fluxweave.operators import bands, cells, features, scoring
from fluxweave.operators.cells import CELL_KEYS, SITE_DAY_KEYS
from fluxweave.session import run_concurrently, balanced_partition_count
from fluxweave.sources.bucketed import BucketedTable, read_bucketed, write_bucketed

_SITE_DATE_KEYS = ["site_id", "date"]


class SiteDayStore:
    """Tables co-bucketed by site and day, so that they can be queried without a shuffle.

    Each table is overwritten independently, so a forecast can be rescored against new observations
    without being rewritten. Building a query triggers no job, and running it scans the non-skewed
    rows once. Tables written with different numbers of ``buckets`` still give correct results,
    but require a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        variable: str = TARGET_VARIABLE,
        buckets: int | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._variable = variable
        self._buckets = buckets or balanced_partition_count(spark)

    def put_targets(self, targets: DataFrame) -> None:
        """Store one variable's observations as training labels and as daily ground truth."""
        lagged = features.lagged_rows(targets, self._variable)
        ground_truth = cells.ground_truth(targets, self._variable)
        run_concurrently(
            self._spark,
            lambda: self._put(
                f"lagged_{self._variable}", lagged, _SITE_DATE_KEYS, "row_id"
            ),
            lambda: self._put(f"truth_{self._variable}", ground_truth, SITE_DAY_KEYS),
        )

    def put_weather(self, daily_weather: DataFrame) -> None:
        """Store the daily weather averaged over the ensemble members."""
        self._put("weather", features.training_weather(daily_weather), _SITE_DATE_KEYS)

    def put_forecast(self, forecast: DataFrame) -> None:
        """Store the ensemble members of a forecast given in the submission format."""
        members = cells.truncate_to_dates(forecast).select(
            *CELL_KEYS, "parameter", "variable", "prediction"
        )
        self._put("members", members, SITE_DAY_KEYS, "prediction")

    def labelled_rows(self) -> DataFrame:
        """Compute ``features.labelled_rows`` from the stored targets and weather."""
        lagged = self._get(f"lagged_{self._variable}")
        return lagged.apply(
            features.with_training_weather, self._get("weather").ordinary
        )

    def member_errors(self) -> DataFrame:
        """Compute ``cells.member_errors`` from the stored forecast and targets."""
        return self._against_truth(cells.errors_against)

    def site_summary(self) -> DataFrame:
        """Compute ``bands.site_summary`` from the stored forecast and targets."""
        return self._against_truth(
            lambda *args: bands.site_bands(*args, may_crowd=False)
        )

    def scores(self) -> DataFrame:
        """Compute ``scoring.score_forecasts`` from the stored forecast and targets."""

        def score_members(
            members: DataFrame, observed: DataFrame, variable: str
        ) -> DataFrame:
            variable_members = members.where(col("variable") == variable)
            return scoring.cell_scores(variable_members, observed, may_crowd=False)

        return self._against_truth(score_members)

    def _against_truth(self, transform) -> DataFrame:
        ground_truth = self._get(f"truth_{self._variable}").ordinary
        return self._get("members").apply(
            lambda *dfs: transform(*dfs, self._variable), ground_truth
        )

    def _put(
        self, name: str, df: DataFrame, keys: list[str], slice_column: str | None = None
    ):
        write_bucketed(df, f"{self._path}/{name}", keys, self._buckets, slice_column)

    def _get(self, name: str) -> BucketedTable:
        return read_bucketed(self._spark, f"{self._path}/{name}")
