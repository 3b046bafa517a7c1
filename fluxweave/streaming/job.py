"""Base class for streaming jobs with checkpointing and idempotent micro-batches.

Observations and weather can arrive months late and must still be processed, so no job uses a
watermark. Unbounded state is kept in stored tables, and each batch writes only the keys it
changes. Spark's state store is used only for state that stays small.
"""

import json
from abc import ABC, abstractmethod
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fluxweave.config import RunSettings
from fluxweave.session import apply_defaults
from fluxweave.sources.filesystem import Folder
from fluxweave.workspace import short_lived_scratch

_SETTINGS_FILE = "settings.json"


class StreamJob(ABC):
    """A job that stores its tables and checkpoint under ``folder`` and resumes on restart."""

    output_mode = "append"

    def __init__(
        self, spark: SparkSession, folder: str, run: RunSettings = RunSettings()
    ) -> None:
        self.spark = apply_defaults(spark)
        self.folder, self.run = folder, run

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Merge a batch into the tables. A restart may replay the same batch and label."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result."""

    def start(self, *streams: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the job with a trigger, such as ``processingTime="1 minute"``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_scratch():
                self.apply(batch_df, f"batch-{batch_id}")

        self.claim_folder()
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        return writer.foreachBatch(process_batch).start(
            checkpointLocation=f"{self.folder}/checkpoint"
        )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(*streams, availableNow=True).awaitTermination()
        return self.result()

    def claim_folder(self) -> None:
        """Record ``run`` in a new folder. One begun with other settings is refused, not mixed."""
        folder = Folder(self.spark, self.folder)
        settings = json.dumps(asdict(self.run), default=str, sort_keys=True)
        if _SETTINGS_FILE not in folder.names():
            folder.publish_text(_SETTINGS_FILE, settings)
        elif (saved_settings := folder.read_text(_SETTINGS_FILE)) != settings:
            raise ValueError(
                f"{self.folder} was begun with other settings: {saved_settings}"
            )
