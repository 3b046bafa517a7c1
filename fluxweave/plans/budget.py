"""Yearly carbon budgets from flux series that are gap-filled using weather and seasonal features."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    sequence,
    unix_date,
    when,
)

from fluxweave.config import SEED, WEATHER_FEATURES, ForestSettings
from fluxweave.operators import weather
from fluxweave.operators.many_forests import fit_and_predict
from fluxweave.operators.observations import observed_days, drop_missing_observations
from fluxweave.sources.csv_tables import write_csv_table
from fluxweave.workspace import materialize

# The lag feature is excluded because it is unavailable for days inside a gap.
_FEATURES = (*WEATHER_FEATURES, "sin_doy", "cos_doy")
_SITE_DAY_KEYS = ["site_id", "date"]
_SOURCES = ("observed", "filled", "open")


def carbon_budget(
    targets: DataFrame,
    daily_weather: DataFrame,
    output_dir: str,
    settings: ForestSettings = ForestSettings(),
    seed: int = SEED,
) -> DataFrame:
    """Return daily flux and the running ``year_total`` from each site's first to last observation.

    ``source`` is ``observed``, ``filled`` (imputed by the site's forest) or ``open`` (not imputed, as
    weather is missing). Writes ``<output_dir>/daily_budget`` and ``<output_dir>/yearly_budget``.
    """
    observed = materialize(observed_days(targets), "observed")
    date_ranges = observed.groupBy("site_id").agg(
        sequence(F.min("date"), F.max("date")).alias("dates")
    )
    site_days = date_ranges.select("site_id", explode("dates").alias("date")).join(
        observed, _SITE_DAY_KEYS, "left"
    )
    site_days = materialize(
        site_days.join(weather.member_means(daily_weather), _SITE_DAY_KEYS, "left"),
        "days",
    )

    with_weather = site_days.where(weather.has_weather()).withColumn(
        "row_id", unix_date("date")
    )
    gaps = with_weather.where(col("observation").isNull()).select(
        *_SITE_DAY_KEYS, *_FEATURES
    )
    imputed = fit_and_predict(
        drop_missing_observations(with_weather),
        gaps,
        ["site_id"],
        settings,
        seed,
        _FEATURES,
    )

    flux = coalesce("observation", "point")
    year = F.year("date")
    source = when(col("observation").isNotNull(), "observed").when(
        flux.isNotNull(), "filled"
    )
    budget = site_days.join(imputed, _SITE_DAY_KEYS, "left").select(
        *_SITE_DAY_KEYS,
        source.otherwise("open").alias("source"),
        flux.alias("nee"),
        F.sum(flux)
        .over(Window.partitionBy("site_id", year).orderBy("date"))
        .alias("year_total"),
    )
    budget = materialize(budget.fillna(0, "year_total"), "budget")

    counts = (count_if(col("source") == name).alias(f"n_{name}") for name in _SOURCES)
    yearly_budget = budget.groupBy("site_id", year.alias("year")).agg(
        F.sum("nee").alias("total"), *counts
    )
    write_csv_table(budget, f"{output_dir}/daily_budget", sort_by=_SITE_DAY_KEYS)
    write_csv_table(
        yearly_budget.fillna(0),
        f"{output_dir}/yearly_budget",
        sort_by=["site_id", "year"],
    )
    return budget
