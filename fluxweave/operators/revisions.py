"""Version resolution for observation revisions and forecast file reruns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from fluxweave.config import TARGET_VARIABLE
from fluxweave.functions.calendar import utc_date
from fluxweave.operators.cells import FORECAST_FILE_KEYS
from fluxweave.operators.observations import first_valid_observation, observed_days
from fluxweave.operators.origins import with_origin
from fluxweave.workspace import materialize

VALUE_KEY = ("site_id", "date", "variable")


def original_values(targets: DataFrame) -> DataFrame:
    """Return one ``observation`` per ``VALUE_KEY``, null if all of the day's values are missing."""
    grouped = targets.withColumn("date", utc_date("datetime")).groupBy(*VALUE_KEY)
    return grouped.agg(first_valid_observation().alias("observation"))


def latest_revision_agg() -> Column:
    """Build the ``newest`` aggregate: the latest revision by ``received_at``, then highest ID."""
    return F.max(struct("received_at", "revision_id", "observation")).alias("newest")


def get_latest_revisions(target_revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each ``VALUE_KEY``."""
    grouped = target_revisions.withColumn("date", utc_date("datetime")).groupBy(
        *VALUE_KEY
    )
    return grouped.agg(latest_revision_agg()).select(*VALUE_KEY, "newest.*")


def current_values(targets: DataFrame, target_revisions: DataFrame) -> DataFrame:
    """Return the latest revised ``observation`` per ``VALUE_KEY``, falling back to the original."""
    revised = get_latest_revisions(target_revisions).select(*VALUE_KEY, "observation")
    return (
        original_values(targets)
        .join(revised, list(VALUE_KEY), "anti")
        .unionByName(revised)
    )


def current_forecasts(forecast: DataFrame, reruns: DataFrame) -> DataFrame:
    """Return the rows of each file's latest rerun, or its original rows if it has no rerun."""
    forecast = with_origin(forecast)
    reruns = with_origin(reruns)
    rerun_keys = materialize(reruns.select(*FORECAST_FILE_KEYS).distinct(), "replaced")
    latest_reruns = superseding_reruns(reruns, stored=reruns.limit(0)).select(
        forecast.columns
    )
    return forecast.join(rerun_keys, list(FORECAST_FILE_KEYS), "anti").unionByName(
        latest_reruns
    )


def changed_days(targets: DataFrame, target_revisions: DataFrame) -> DataFrame:
    """Return old and new flux values for site-days that revisions insert, update or delete."""
    latest_revisions = get_latest_revisions(
        target_revisions.where(col("variable") == TARGET_VARIABLE)
    )
    new = latest_revisions.select(
        "site_id", "date", col("observation").alias("new_observation")
    )
    old = observed_days(targets).withColumnRenamed("observation", "old_observation")
    joined = new.join(old, ["site_id", "date"], "left").withColumnRenamed(
        "date", "datetime"
    )
    return joined.where(~col("new_observation").eqNullSafe(col("old_observation")))


def superseding_reruns(reruns: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows of each file's latest rerun, if it is newer than any ``stored`` version.

    Versions are compared using one row per file, so a large file need not fit in a single task.
    """
    version_cols = ["written_at", "rerun_id"]

    def get_latest_versions(df: DataFrame, alias: str) -> DataFrame:
        versions = (
            df.select(*FORECAST_FILE_KEYS, *version_cols)
            .where(col("rerun_id").isNotNull())
            .distinct()
        )
        return versions.groupBy(*FORECAST_FILE_KEYS).agg(
            F.max(struct(*version_cols)).alias(alias)
        )

    joined = get_latest_versions(reruns, "offered").join(
        get_latest_versions(stored, "held"), list(FORECAST_FILE_KEYS), "left"
    )
    updated_files = joined.where(col("held").isNull() | (col("offered") > col("held")))
    new_versions = materialize(
        updated_files.select(*FORECAST_FILE_KEYS, "offered.*"), "winners"
    )
    return reruns.join(new_versions, new_versions.columns, "left_semi")
