"""Forecast origins (issue dates) and the regular origin grid used for backtesting."""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from fluxweave.config import BACKTEST_END, BACKTEST_START, HORIZON_DAYS
from fluxweave.functions.calendar import utc_date


def with_origin(df: DataFrame) -> DataFrame:
    """Add an ``origin`` column with the UTC date of ``reference_datetime``."""
    return df.withColumn("origin", utc_date("reference_datetime"))


@dataclass(frozen=True)
class OriginGrid:
    """Forecast origins spaced ``step_days`` apart, from ``first`` to ``until`` inclusive.

    Because the grid is regular, rows are mapped to origins with date arithmetic, which avoids
    a join or a shuffle.
    """

    first: date = BACKTEST_START
    until: date = BACKTEST_END
    step_days: int = 7

    def __post_init__(self) -> None:
        if self.step_days < 1 or self.until < self.first:
            raise ValueError("a grid needs a positive step and at least one origin")

    @classmethod
    def single(cls, origin: date) -> Self:
        """Create a grid with a single origin."""
        return cls(origin, origin)

    def __len__(self) -> int:
        return (self.until - self.first).days // self.step_days + 1

    @property
    def dates(self) -> list[date]:
        """All origins, in ascending order."""
        return [
            self.first + timedelta(days=self.step_days * step)
            for step in range(len(self))
        ]

    @property
    def last(self) -> date:
        """The last origin."""
        return self.dates[-1]

    @property
    def last_target_day(self) -> date:
        """The last day in the horizon of the last origin."""
        return self.last + timedelta(days=HORIZON_DAYS - 1)

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per ``origin``."""
        steps = spark.range(len(self), numPartitions=1)
        return steps.select(self._origin(col("id")).alias("origin"))

    def contains(self, day: Column) -> Column:
        """Return whether ``day`` is an origin on the grid."""
        is_aligned = datediff(day, lit(self.first)) % self.step_days == 0
        return day.between(self.first, self.last) & is_aligned

    def nearest(self, day: Column) -> Column:
        """Return the origin closest to ``day``, breaking ties toward the earlier origin."""
        step = ceil(self._steps(day) - 0.5)
        return self._origin(least(greatest(step, lit(0)), lit(len(self) - 1)))

    def snap(self, day: date) -> date:
        """Return the origin closest to a Python date, using the same rule as ``nearest``."""
        return min(self.dates, key=lambda origin: abs(origin - day))

    def next_after(self, day: Column) -> Column:
        """Return the first origin strictly after ``day``, ignoring the grid's end date."""
        return self._origin(greatest(floor(self._steps(day)) + 1, lit(0)))

    def expand(
        self, df: DataFrame, earliest: Column, latest: Column | None = None
    ) -> DataFrame:
        """Explode each row into one row per ``origin`` from ``earliest`` to ``latest`` inclusive.

        If ``latest`` is omitted or null, the range extends to the end of the grid.
        """
        low = greatest(ceil(self._steps(earliest)), lit(0))
        high = lit(len(self) - 1)
        if latest is not None:
            high = least(floor(self._steps(latest)), high)
        exploded = df.withColumn(
            "origin", explode(when(low <= high, sequence(low, high)))
        )
        return exploded.withColumn("origin", self._origin(col("origin")))

    def covering(self, df: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
        """Explode each row into one row per ``origin`` whose horizon includes its ``date``."""
        last_day = self.last + timedelta(days=horizon_days - 1)
        in_range = df.where(col("date").between(self.first, last_day))
        return self.expand(in_range, date_sub("date", horizon_days - 1), col("date"))

    def _steps(self, day: Column) -> Column:
        return datediff(day, lit(self.first)) / self.step_days

    def _origin(self, step: Column) -> Column:
        return date_add(lit(self.first), (step * self.step_days).cast("int"))
