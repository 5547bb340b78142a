"""Streaming aggregations of the fetch log. Response bodies are reduced to a size or hash before anything is stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.http import is_server_error
from feedloom.functions.times import period_number
from feedloom.model import ATTEMPT_KEY
from feedloom.operators.traffic import body_hash, body_size
from feedloom.sources.keyed_table import KeyedTable, create_table_like
from feedloom.sources.storage import Folder
from feedloom.streaming.live import StreamingJob, create_upsert_job, deduplicate_stream

FEED_KEY = ["source", "feed"]
# Span length in days. Hourly aggregates are partitioned by span, and polls by day.
SPAN_DAYS = 32
FEED_SPAN_KEY = [*FEED_KEY, "span"]
FEED_HOUR_KEY = [*FEED_SPAN_KEY, "day", "hour"]
CHANGE_SCHEMA = (
    "polls bigint, changes bigint, last_changed_at timestamp, current_sha256 string"
)


def http_health(
    fetch_log: DataFrame, folder: Folder, copies_within: str | None = None
) -> StreamingJob:
    """Maintain attempt counts, error counts, bytes received and max latency per source and UTC hour in `folder`."""
    status = F.col("status")
    attempts = fetch_log.select(
        *ATTEMPT_KEY, "fetched_at", "status", "elapsed_ms", body_size().alias("bytes")
    )
    hourly_metrics = (
        deduplicate_stream(attempts, ATTEMPT_KEY, copies_within)
        .groupBy(
            "source",
            F.timestamp_seconds(period_number("fetched_at", 3600) * 3600).alias(
                "window_start"
            ),
        )
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(status == 429).alias("rate_limited"),
            F.count_if(is_server_error(status)).alias("server_errors"),
            F.count_if(status.isNull()).alias("no_response"),
            F.sum("bytes").alias("bytes_received"),
            F.max("elapsed_ms").alias("max_elapsed_ms"),
        )
    )
    return create_upsert_job(
        hourly_metrics,
        create_table_like(hourly_metrics, folder, ["source", "window_start"]),
    )


def _merge_poll_segments(
    segments: DataFrame, key: list[str], order_by: list[str]
) -> DataFrame:
    """Merge consecutive poll segments into one per key.

    Each segment counts its first poll as a change, so its count is decremented when that poll's body hash
    matches the last hash of the previous segment.
    """
    sort_key = F.struct(*order_by)
    matches_previous = F.col("first_sha256").eqNullSafe(
        F.lag("current_sha256").over(Window.partitionBy(*key).orderBy(*order_by))
    )
    return (
        segments.withColumn("changes", F.col("changes") - matches_previous.cast("int"))
        .groupBy(*key)
        .agg(
            F.sum("polls").alias("polls"),
            F.sum("changes").alias("changes"),
            F.max(F.when(F.col("changes") > 0, F.col("last_changed_at"))).alias(
                "last_changed_at"
            ),
            F.min_by("first_sha256", sort_key).alias("first_sha256"),
            F.max_by("current_sha256", sort_key).alias("current_sha256"),
        )
    )


def snapshot_changes(
    fetch_log: DataFrame, sources: DataFrame, folder: Folder
) -> StreamingJob:
    """Maintain poll counts and content change counts for each snapshot feed.

    Late polls are merged with stored ones in event-time order. Only the affected hours are recomputed and rolled
    up into their spans, so a batch reads only the affected partitions. Feed totals are rolled up from spans.
    """
    period_seconds = {"hour": 3600, "day": 86_400, "span": SPAN_DAYS * 86_400}
    poll_stream = (
        fetch_log.filter(F.col("status") == 200)
        .fillna({"feed": ""})
        .withColumns(
            {
                name: period_number("fetched_at", seconds)
                for name, seconds in period_seconds.items()
            }
        )
        .select(
            *ATTEMPT_KEY,
            "feed",
            "fetched_at",
            *period_seconds,
            body_hash().alias("sha256"),
        )
        .join(sources.filter(F.col("ingest_mode") == "snapshot"), "source", "left_semi")
    )
    polls = create_table_like(
        poll_stream,
        folder / "polls",
        [*ATTEMPT_KEY, "feed", *period_seconds],
        partition_by=["day"],
    )
    segment_schema = (
        f"source string, feed string, first_sha256 string, {CHANGE_SCHEMA}, span bigint"
    )
    hours = KeyedTable(
        folder / "hours",
        FEED_HOUR_KEY,
        f"day bigint, hour bigint, {segment_schema}",
        partition_by=["span"],
    )
    spans = KeyedTable(folder / "spans", FEED_SPAN_KEY, segment_schema)
    feeds = KeyedTable(
        folder / "feeds", FEED_KEY, f"source string, feed string, {CHANGE_SCHEMA}"
    )
    segment_exprs = {
        "polls": F.lit(1),
        "changes": F.lit(1),
        "last_changed_at": F.col("fetched_at"),
        "first_sha256": F.col("sha256"),
        "current_sha256": F.col("sha256"),
    }

    def process_batch(batch: DataFrame, _: int) -> None:
        upserted = polls.upsert(batch.distinct())
        segments = polls.written(upserted.select(*FEED_HOUR_KEY)).withColumns(
            segment_exprs
        )
        updated = hours.upsert(
            _merge_poll_segments(
                segments, FEED_HOUR_KEY, ["fetched_at", "run_id", "seq", "attempt"]
            )
        )
        updated = spans.upsert(
            _merge_poll_segments(
                hours.written(updated.select(*FEED_SPAN_KEY)), FEED_SPAN_KEY, ["hour"]
            )
        )
        feeds.upsert(
            _merge_poll_segments(
                spans.written(updated.select(*FEED_KEY)), FEED_KEY, ["span"]
            )
        )

    return StreamingJob(poll_stream, process_batch, feeds.read, folder / "_stream")
