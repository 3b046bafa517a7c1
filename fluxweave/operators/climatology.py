"""Climatology baseline for sites and origins without a published one."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    date_add,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
    year,
)

from fluxweave.functions.statistics import sample_sd
from fluxweave.operators.ensemble import in_submission_format
from fluxweave.operators.observations import observed_days
from fluxweave.operators.origins import OriginGrid

MODEL_ID = "site_climatology"

# Half-width of the seasonal window around the same calendar day in another year.
_MARGIN_DAYS = 7


def climatology_forecast(targets: DataFrame, grid: OriginGrid) -> DataFrame:
    """Fit a normal forecast per site and day to the same seasonal window in earlier years.

    Those flux observations are nearly a year old or more, so they precede every origin that
    forecasts the day, and all origins share one estimate. A day needs at least two observations.
    """
    first_year = grid.first.year - 1
    last_year = grid.last_target_day.year + 1
    years = explode(sequence(lit(first_year), lit(last_year)))
    year_offset = col("year") - year("date")
    shifted_date = add_months("date", 12 * year_offset)
    start_date = greatest(date_sub(shifted_date, _MARGIN_DAYS), lit(grid.first))
    end_date = least(date_add(shifted_date, _MARGIN_DAYS), lit(grid.last_target_day))
    target_dates = when(
        (year_offset > 0) & (start_date <= end_date), sequence(start_date, end_date)
    )
    samples = (
        observed_days(targets)
        .withColumn("year", years)
        .withColumn("date", explode(target_dates))
    )

    normal_params = samples.groupBy("site_id", "date").agg(
        avg("observation").alias("mu"), sample_sd(col("observation")).alias("sigma")
    )
    forecasts = grid.covering(normal_params.dropna())
    rows = forecasts.unpivot(
        ["origin", "site_id", "date"], ["mu", "sigma"], "parameter", "prediction"
    )
    return in_submission_format(rows, MODEL_ID, family="normal")
