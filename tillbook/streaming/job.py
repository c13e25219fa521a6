"""Base class for streaming jobs: storage, checkpointing, and long-running or catch-up execution."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.sources import files
from tillbook.sources.scratch import scratch_scope

CUSTOMER_BUCKETS = 16


class StreamingJob(ABC):
    """A streaming job that stores all of its tables and checkpoints under ``folder``.

    Instances hold no processing state. After a stop, a new instance with the same ``folder``
    resumes where the previous one left off.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    @property
    def has_history(self) -> bool:
        """Whether the initial history load has completed."""
        return files.is_complete(self.spark, f"{self.folder}/checkpoints/history")

    def mark_history(self) -> None:
        """Mark the history load as complete so later runs skip it."""
        files.mark_complete(self.spark, f"{self.folder}/checkpoints/history")

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start processing ``stream`` with the given trigger, e.g. ``processingTime="1 minute"``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.apply(batch_df, batch_id)

        writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.folder}/checkpoints/stream")

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        query = self.start(stream, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def customer_shard(self, buckets: int | None) -> str:
        """Return SQL that hashes customers into ``buckets`` (default: the job's initial count)."""
        settings_dir = f"{self.folder}/settings"
        bucket_counts = list(
            map(int, files.list_partition_values(self.spark, settings_dir, "buckets"))
        )
        if not bucket_counts:
            bucket_counts = [buckets or CUSTOMER_BUCKETS]
            files.mark_complete(
                self.spark, f"{settings_dir}/buckets={bucket_counts[0]:d}"
            )
        if buckets not in (None, *bucket_counts):
            raise ValueError(
                f"the tables in {self.folder} have {bucket_counts[0]} buckets"
            )
        return f"pmod(xxhash64(customer_id), {bucket_counts[0]})"
