"""Streaming jobs that maintain the posting tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.execution import checkpoint, with_known_size
from feedloom.jobs.upkeep import postings_table
from feedloom.model import POSTING_KEY, RUN_KEY
from feedloom.operators.inventory import committed
from feedloom.operators.postings import get_latest_in_commits, with_batch_json
from feedloom.sources.keyed_table import KeyedTable
from feedloom.sources.storage import Folder
from feedloom.sources.tables import Tables
from feedloom.streaming.live import StreamingJob, create_upsert_job

REGISTRY_SCHEMA = """
    source string, source_job_id string, first_run_id string, first_seen_at timestamp, last_seen_at timestamp,
    sightings bigint"""


def _merge_sightings(sightings: DataFrame) -> DataFrame:
    """Aggregate registry rows into one row per posting."""
    first = F.min(F.struct("first_seen_at", "first_run_id")).alias("first")
    aggregates = F.max("last_seen_at").alias("last_seen_at"), F.sum("sightings").alias(
        "sightings"
    )
    merged = sightings.groupBy(*POSTING_KEY).agg(first, *aggregates)
    return merged.select(
        *POSTING_KEY,
        "first.first_run_id",
        "first.first_seen_at",
        "last_seen_at",
        "sightings",
    )


def _to_sightings(records: DataFrame, manifests: DataFrame) -> DataFrame:
    seen_at = {
        "first_seen_at": F.col("extracted_at"),
        "last_seen_at": F.col("extracted_at"),
    }
    committed_records = committed(records.dropna(subset="source_job_id"), manifests)
    return committed_records.withColumns(
        {**seen_at, "first_run_id": F.col("run_id"), "sightings": F.lit(1)}
    )


def first_seen(
    records: DataFrame, manifests: DataFrame, folder: Folder
) -> StreamingJob:
    """Maintain a registry of when each committed posting was first and last seen in a record stream.

    A record counts only if its run is already in `manifests` when it arrives. If runs may commit later, use
    `first_seen_on_commit`.
    """
    return create_upsert_job(
        _merge_sightings(_to_sightings(records, manifests)),
        KeyedTable(folder, POSTING_KEY, REGISTRY_SCHEMA),
    )


def _upsert_on_commit(
    tables: Tables,
    table: KeyedTable,
    build_updates: Callable[[DataFrame, DataFrame], DataFrame],
) -> StreamingJob:
    """Create a job that upserts `build_updates(records, commits)` exactly once per run, when its manifest arrives.

    Each batch first records its new runs, then upserts their updates. Both writes store the batch ID,
    so a replayed batch skips the steps it already completed.
    """
    schema = "source string, run_id string, committed_at timestamp, batch_id bigint"
    seen_runs = KeyedTable(table.folder / "runs", RUN_KEY, schema, append_only=True)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if seen_runs.progress() != batch_id:
            new_runs = (
                tables.commits_announced_by(batch)
                .join(seen_runs.read(), RUN_KEY, "left_anti")
                .dropDuplicates(RUN_KEY)
            )
            seen_runs.upsert(
                new_runs.withColumn("batch_id", F.lit(batch_id)), progress=batch_id
            )
        if table.progress() != batch_id:
            commits = with_known_size(
                seen_runs.read().filter(F.col("batch_id") == batch_id)
            )
            table.upsert(
                build_updates(tables.records_around(commits), commits),
                progress=batch_id,
            )

    return StreamingJob(
        tables.stream("manifests"), process_batch, table.read, table.folder / "_stream"
    )


def first_seen_on_commit(tables: Tables, folder: Folder) -> StreamingJob:
    """Maintain the `first_seen` registry from the manifest stream, so records can be written long before they commit."""
    table = KeyedTable(folder, POSTING_KEY, REGISTRY_SCHEMA)

    def build_updates(records: DataFrame, commits: DataFrame) -> DataFrame:
        new_sightings = with_known_size(
            _merge_sightings(_to_sightings(records, commits))
        )
        return _merge_sightings(
            new_sightings.unionByName(table.written(new_sightings.select(*POSTING_KEY)))
        )

    return _upsert_on_commit(tables, table, build_updates)


def latest_postings(tables: Tables, folder: Folder) -> StreamingJob:
    """Upsert each run into a table of current postings as its manifest arrives."""

    def build_updates(records: DataFrame, commits: DataFrame) -> DataFrame:
        return with_batch_json(
            checkpoint(get_latest_in_commits(records, commits)), records
        )

    return _upsert_on_commit(tables, postings_table(folder), build_updates)
