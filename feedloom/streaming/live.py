"""Shared utilities for streaming jobs.

No job uses an event-time watermark, because rows may arrive days late and must not be dropped. Every batch
upserts absolute values by key, so replaying a batch after a crash is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.sources.keyed_table import KeyedTable
from feedloom.sources.storage import Folder


@dataclass(frozen=True)
class StreamingJob:
    """A streaming DataFrame with its micro-batch handler, result reader and checkpoint location."""

    stream: DataFrame
    on_batch: Callable[[DataFrame, int], object]
    read: Callable[[], DataFrame]
    progress: Folder

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, triggering every `interval` (e.g. "1 minute") or, if unset, until caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.stream.writeStream.outputMode("update")
            .foreachBatch(self.on_batch)
            .option("checkpointLocation", self.progress.path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the stored result."""
        self.start().awaitTermination()
        return self.read()


def create_upsert_job(updates: DataFrame, table: KeyedTable) -> StreamingJob:
    """Create a job that upserts the updated rows of a streaming aggregation into `table`."""
    return StreamingJob(
        updates,
        lambda batch, _: table.upsert(batch),
        table.read,
        table.folder / "_stream",
    )


def deduplicate_stream(
    stream: DataFrame, key: list[str], state_ttl: str | None
) -> DataFrame:
    """Deduplicate a stream by key, keeping state for `state_ttl` (e.g. "7 days") after arrival, or forever if None.

    Watermarking on processing time bounds the state without dropping any row as late.
    """
    if state_ttl is None:
        return stream.dropDuplicates(key)
    watermarked = stream.withColumn("arrived_at", F.current_timestamp()).withWatermark(
        "arrived_at", state_ttl
    )
    return watermarked.dropDuplicatesWithinWatermark(key).drop("arrived_at")
