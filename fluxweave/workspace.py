"""Materialize intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fluxweave.sources.filesystem import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar("short_lived")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to the temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def create_scratch_path(spark: SparkSession, name: str) -> str:
    """Create a scratch directory accessible to all executors and return an unused path inside it.

    DataFrames read from it lazily, so the directory is kept until the application exits or the
    enclosing ``short_lived_scratch`` block ends.
    """
    folder = TemporaryFolder(
        spark, f"{get_checkpoint_dir(spark)}/fluxweave-{uuid.uuid4().hex}"
    )
    _scoped_temp_folders.get([]).append(folder)
    return f"{folder.path}/{name}"


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete this block's scratch directories on exit so they do not accumulate in loops."""
    temp_folders: list[TemporaryFolder] = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in temp_folders:
            folder.remove()


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss, and it gives the optimizer accurate size
    statistics.
    """
    spark = df.sparkSession
    path = create_scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame], name: str
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete its intermediate scratch tables."""
    path = create_scratch_path(spark, name)
    with short_lived_scratch():
        df = build_fn()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
