"""Shared storage for fitted site ensembles, keyed by variable, fit day, site and replicate."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, element_at, lit

from fluxweave import schemas
from fluxweave.config import UNLIMITED_DEPTH, FEATURES
from fluxweave.functions.statistics import sd_or_fallback
from fluxweave.operators.forest_tables import FRAME, GROVE, Forests
from fluxweave.sources.site_store import Sites, SiteStore

# An ensemble is identified by its ``fit_id`` (one per ``save`` call) and its site.
ENSEMBLE_KEYS = ["fit_id", "site_id"]

_KEY_SCHEMA = schemas.struct(fit_id=schemas.TEXT, site_id=schemas.TEXT)
_MODEL_SCHEMA = schemas.extend_schema(
    _KEY_SCHEMA,
    variable=schemas.TEXT,
    fit_day=schemas.DAY,
    boot_id=schemas.INT,
    n_train=schemas.LONG,
    resid_sd=schemas.DOUBLE,
    **FRAME,
)


class EnsembleStore:
    """Two tables partitioned by site: a small ``models`` metadata table and a table of trees.

    Both are append-only: a refit adds rows under a later ``fit_id``. Trees are written before
    model metadata, so an interrupted fit is never visible to readers.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._models = SiteStore(spark, f"{path}/models", _MODEL_SCHEMA)
        self._groves = SiteStore(
            spark, f"{path}/groves", schemas.extend_schema(_KEY_SCHEMA, **GROVE)
        )

    def save(self, forests: Forests, variable: str) -> str:
        """Append forests, using ``origin`` as the fit day and ``pool`` as the site. Return the fit ID."""
        fit_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
        key_columns = {"fit_id": lit(fit_id), "site_id": col("pool")}
        self._groves.append(
            forests.groves.withColumns(key_columns), ["boot_id"], gather=False
        )
        model_columns = key_columns | {
            "variable": lit(variable),
            "fit_day": col("origin"),
            "resid_sd": sd_or_fallback(element_at("raw_sds", -1)),
        }
        self._models.append(forests.models.withColumns(model_columns), ["boot_id"])
        return fit_id

    def models(self, sites: Sites | None = None) -> DataFrame:
        """Return one row per stored forest, without its trees. See ``SiteStore.read`` for ``sites``."""
        return self._models.read(sites)

    def forests(self, keys_df: DataFrame) -> Forests:
        """Load the forests matching ``keys_df`` on ``ENSEMBLE_KEYS``, pruning other sites' partitions."""
        models_df, trees_df = (
            table.read(keys_df).join(keys_df, ENSEMBLE_KEYS, "left_semi")
            for table in (self._models, self._groves)
        )
        models_df = models_df.select(
            *ENSEMBLE_KEYS, "boot_id", *FRAME, array("resid_sd").alias("raw_sds")
        )
        return Forests(ENSEMBLE_KEYS, FEATURES, [UNLIMITED_DEPTH], models_df, trees_df)
