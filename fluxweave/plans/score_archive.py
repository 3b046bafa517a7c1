"""Build the score archive: computed and published scores for every project and variable."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit

from fluxweave import schemas
from fluxweave.config import DURATION
from fluxweave.operators import revisions
from fluxweave.operators.cells import truncate_to_dates
from fluxweave.operators.scoring import family_crps
from fluxweave.sources.archives import SCORE_PARTITION_COLUMNS, write_archive
from fluxweave.sources.tables import Tables
from fluxweave.workspace import materialize

log = logging.getLogger(__name__)

_SCORE_KEYS = [
    "project_id",
    "variable",
    "model_id",
    "family",
    "reference_datetime",
    "site_id",
    "datetime",
]


def build_score_archive(
    tables: Tables,
    output: str,
    projects: Collection[str] | None = None,
    variables: Collection[str] | None = None,
) -> DataFrame:
    """Score the current daily forecasts against the revised observations, and archive the scores.

    ``projects`` and ``variables`` are optional filters. A rerun overwrites only the partitions
    that it scores. Forecasts that cannot be scored are kept with a null ``crps``.
    """
    filters = {"project_id": projects, "variable": variables}

    def filter_daily_rows(df: DataFrame) -> DataFrame:
        for column, labels in filters.items():
            df = df if labels is None else df.where(col(column).isin(*labels))
        return truncate_to_dates(df.where(col("duration") == DURATION))

    current = revisions.current_forecasts(
        tables.model_forecasts, tables.forecast_reruns
    )
    forecasts = filter_daily_rows(
        current.select(schemas.FORECAST.names).unionByName(tables.baseline_forecasts)
    )
    observed = revisions.current_values(
        tables.targets, tables.target_revisions
    ).dropna()
    observed = materialize(observed.withColumnRenamed("date", "datetime"), "observed")
    published = filter_daily_rows(tables.published_scores)
    join_keys = [key for key in _SCORE_KEYS if key != "family"]

    cells = (
        forecasts.select(_SCORE_KEYS)
        .distinct()
        .join(observed, ["site_id", "datetime", "variable"], "left")
    )
    scored = cells.join(
        family_crps(forecasts, observed, _SCORE_KEYS), _SCORE_KEYS, "left"
    )
    with_published = scored.join(
        published.groupBy(join_keys).agg(avg("crps").alias("published_crps")),
        join_keys,
        "left",
    )
    scores = materialize(
        with_published.select(*_SCORE_KEYS, "observation", "crps", "published_crps"),
        "scores",
    )
    write_archive(
        scores.withColumn("duration", lit(DURATION)), output, SCORE_PARTITION_COLUMNS
    )
    _warn_missing_labels(filters, {"forecasts": scores, "published scores": published})
    return scores


def _warn_missing_labels(
    filters: dict[str, Collection[str] | None], datasets: dict[str, DataFrame]
) -> None:
    """Warn about each selected label missing from a dataset. Collects one row per partition."""
    partitions = {
        name: df.select(*filters).distinct().collect() for name, df in datasets.items()
    }
    for column, labels in filters.items():
        labels_by_dataset = {
            name: {row[column] for row in rows} for name, rows in partitions.items()
        }
        for name, present in labels_by_dataset.items():
            for label in sorted(
                set(labels or set().union(*labels_by_dataset.values())) - present
            ):
                log.warning("%s %r has no %s", column, label, name)
