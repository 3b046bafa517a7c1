"""Save and load fitted random forest models on shared storage."""

import json
import uuid

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import SparkSession

from fluxweave.operators.forests import Forest
from fluxweave.sources.filesystem import Folder

_MANIFEST_FILE = "forest.json"


def save_forest(spark: SparkSession, forest: Forest, path: str) -> None:
    """Save a forest atomically. Raise ``FileExistsError`` if ``path`` already contains one."""
    folder = Folder(spark, path)
    attempt_id = uuid.uuid4().hex
    if _MANIFEST_FILE in folder.names():
        raise FileExistsError(f"{path} already holds a forest")
    forest.model.save(f"{folder.path}/{attempt_id}")
    folder.publish_text(
        _MANIFEST_FILE, json.dumps(forest._asdict() | {"model": attempt_id})
    )


def load_forest(spark: SparkSession, path: str) -> Forest | None:
    """Load the forest saved at ``path``, or return ``None`` if there is none."""
    folder = Folder(spark, path)
    if _MANIFEST_FILE not in folder.names():
        return None
    manifest = json.loads(folder.read_text(_MANIFEST_FILE))
    model = RandomForestRegressionModel.load(f"{folder.path}/{manifest['model']}")
    return Forest(**manifest | {"model": model})
