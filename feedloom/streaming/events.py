"""Streaming aggregations of stage events, which may be late, out of order or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.model import EVENT_ORDER, RUN_KEY, STAGE_ATTEMPT_KEY
from feedloom.operators.events import (
    SUMMED_COUNTERS,
    last_patched_value,
    stage_timeout_seconds,
    with_patch_fields,
)
from feedloom.operators.skew import with_group_summary
from feedloom.sources.keyed_table import KeyedTable, create_table_like
from feedloom.sources.storage import Folder, VersionedJsonStore
from feedloom.streaming.live import StreamingJob, create_upsert_job, deduplicate_stream

UNDATED_BUCKETS = 16
TRY_SCHEMA = """
    source string, run_id string, stage string, try_number int, started_at timestamp, deadline timestamp,
    ended_at timestamp"""


def run_metrics(
    events: DataFrame, folder: Folder, copies_within: str | None = None
) -> StreamingJob:
    """Maintain each run's latest event and counters in `folder`. See `deduplicate_stream` for `copies_within`."""
    event_fields = F.struct(
        F.col("stage").alias("last_stage"),
        F.col("status").alias("last_status"),
        "try_number",
        F.col("event_at").alias("updated_at"),
    )
    metrics = (
        with_patch_fields(deduplicate_stream(events, ["event_id"], copies_within))
        .groupBy(*RUN_KEY)
        .agg(
            F.count("*").alias("event_count"),
            F.max_by(event_fields, F.struct(*EVENT_ORDER)).alias("last"),
            *(last_patched_value(name) for name in SUMMED_COUNTERS),
        )
        .select(*RUN_KEY, "event_count", "last.*", *SUMMED_COUNTERS)
    )
    return create_upsert_job(metrics, create_table_like(metrics, folder, RUN_KEY))


def _get_tries_with_deadlines(events: DataFrame) -> DataFrame:
    """Return each started attempt of a known stage with its deadline and earliest end at or after its start."""
    event_at = F.col("event_at")
    is_start = F.col("is_start")
    deadline = F.timestamp_micros(
        F.unix_micros("started_at") + stage_timeout_seconds().cast("bigint") * 1_000_000
    )
    return (
        with_group_summary(
            events,
            STAGE_ATTEMPT_KEY,
            ["event_at"],
            F.min(F.when(is_start, event_at)).alias("started_at"),
        )
        .groupBy(*STAGE_ATTEMPT_KEY, "started_at")
        .agg(
            F.min(
                F.when(~is_start & (event_at >= F.col("started_at")), event_at)
            ).alias("ended_at")
        )
        .withColumn("deadline", deadline)
        .dropna(subset="deadline")
    )


def _run_partition() -> Column:
    """Return a run's partition key: the date most run IDs contain, falling back to a hash bucket of the ID."""
    date = F.regexp_extract("run_id", r"20\d\d-?[01]\d-?[0-3]\d", 0)
    suffix = F.when(date != "", date).otherwise(
        F.pmod(F.xxhash64("run_id"), F.lit(UNDATED_BUCKETS)).cast("string")
    )
    return F.concat(F.lit("runs-"), suffix).alias("run_group")


def overdue_stages(events: DataFrame, folder: Folder) -> StreamingJob:
    """Maintain a table of stage attempts that exceeded their timeout, measured in event time.

    A late start or end event can raise or retract an alert at any time, so all start and end timestamps are
    stored, and an attempt is recomputed from its partition whenever it appears in a batch. Only attempts that
    have not ended by their deadline are tracked as event time advances.
    """
    event_stream = events.select(
        *STAGE_ATTEMPT_KEY,
        (F.col("status") == "running").alias("is_start"),
        "event_at",
        _run_partition(),
    )
    events_table = create_table_like(
        event_stream, folder / "marks", event_stream.columns, partition_by=["run_group"]
    )
    tracked = KeyedTable(folder / "watched", STAGE_ATTEMPT_KEY, TRY_SCHEMA)
    alerts = KeyedTable(folder / "alerts", STAGE_ATTEMPT_KEY, TRY_SCHEMA)
    event_time_store = VersionedJsonStore(folder / "_clock")

    def process_batch(batch: DataFrame, _: int) -> None:
        upserted = events_table.upsert(batch.distinct())
        max_event_time = upserted.agg(
            F.greatest(F.unix_micros(F.max("event_at")), F.lit(event_time_store.get()))
        ).first()[0]
        event_time_store.set(max_event_time)
        batch_keys = upserted.select(*STAGE_ATTEMPT_KEY, "run_group")
        met_deadline = (F.col("ended_at") <= F.col("deadline")).eqNullSafe(True)
        updates = _get_tries_with_deadlines(events_table.written(batch_keys)).filter(
            ~met_deadline
        )
        current = tracked.replace(
            updates.unionByName(
                tracked.read().join(
                    batch_keys.distinct(), STAGE_ATTEMPT_KEY, "left_anti"
                )
            )
        )
        alerts.replace(
            current.filter(
                F.isnotnull("ended_at") | (F.unix_micros("deadline") < max_event_time)
            )
        )

    return StreamingJob(event_stream, process_batch, alerts.read, folder / "_stream")
