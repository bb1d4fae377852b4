"""Base class for streaming jobs, with shared query startup and log replay."""

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from zonetrail.operators.events import normalise_events
from zonetrail.sources.files import Location
from zonetrail.sources.readers import read_events, stream_events
from zonetrail.sources.scratch import short_lived_scratch

REPLAY_BATCHES = 3

# Target minimum number of files per micro-batch when a log has to be split for replay.
_FILES_PER_BATCH = 4


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``root``.

    On restart, Spark retries the unfinished micro-batch with the same batch ID and rows.
    ``apply`` must be idempotent to give the job exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def prepare(self, raw_events: DataFrame) -> DataFrame:
        """Filter and project the stream for ``apply``. Only this step is pushed down to the scan."""
        return normalise_events(raw_events)

    @abstractmethod
    def apply(self, events: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result from its stored tables."""

    def start(
        self,
        source_path: str,
        files_per_batch: int | None = None,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume streaming a directory. Without ``trigger_interval``, stop once caught up."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream_events(self.spark, source_path, files_per_batch))
            .writeStream.foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def replay(self, log_path: str, batches: int = REPLAY_BATCHES) -> DataFrame:
        """Backfill from a stored log in several micro-batches and return the ``result``.

        The file source consumes whole files. The log is streamed in place unless it has fewer files
        than ``batches``, in which case its rows are first copied, unchanged, into smaller files.
        """
        raw_events = read_events(self.spark, log_path)
        if len(raw_events.inputFiles()) < batches:
            staging = Location(self.spark, f"{self.root}/replay")
            if not (staging / "_SUCCESS").exists():
                rows_per_file = math.ceil(
                    raw_events.count() / (batches * _FILES_PER_BATCH)
                )
                writer = raw_events.write.option("maxRecordsPerFile", rows_per_file)
                writer.mode("overwrite").parquet(staging.path)
            log_path = staging.path
            raw_events = self.spark.read.schema(raw_events.schema).parquet(staging.path)
        self.start(
            log_path, math.ceil(len(raw_events.inputFiles()) / batches)
        ).awaitTermination()
        return self.result()

    def _run_batch(self, events: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(self.spark):
            self.apply(events, batch_id)
