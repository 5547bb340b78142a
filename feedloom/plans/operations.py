"""Operational queries for run status, failures and pending work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.jobs import upkeep
from feedloom.model import RUN_KEY
from feedloom.operators import events, scheduling
from feedloom.sources.lake import open_tables, create_scratch_lake
from feedloom.sources.storage import create_scratch_folder


def summarize_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the overall status and totals of each scheduler run."""
    lake = create_scratch_lake(spark, data_dir)
    return lake.summary_table.replace(
        events.run_summaries(lake.ingest_runs, lake.stage_events)
    ).drop("source_statuses")


def merge_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each run's patches into one stored metrics document and report which event set each field."""
    table = upkeep.metric_documents_table(
        create_scratch_folder(spark, "metric-documents")
    )
    return upkeep.merge_metrics(table, open_tables(spark, data_dir).stage_events).drop(
        "event_at", "field_json"
    )


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's runs with their status, duration and counters."""
    return events.run_metrics(open_tables(spark, data_dir).stage_events).select(
        *RUN_KEY,
        *["status", "started_at", "completed_at", "duration_seconds"],
        *[
            "requests_made",
            "records_received",
            "records_written",
            "not_modified_reason",
            "updated_at",
        ],
    )


def attempts_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's stage events in order, including retries."""
    return events.collect_run_attempts(open_tables(spark, data_dir).stage_events)


def error_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures by error type, showing which are retryable and how often a retry succeeded."""
    return events.count_errors_by_type(open_tables(spark, data_dir).stage_events)


def stage_time_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stage durations per source and count how often each stage exceeded its time limit."""
    return events.summarize_stage_durations(open_tables(spark, data_dir).stage_events)


def plan_source_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stage to restart and the remaining attempts for each unfinished run."""
    tables = open_tables(spark, data_dir)
    return scheduling.build_retry_plan(tables.ingest_runs, tables.stage_events)


def pending_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scheduled runs that are not yet committed, based on the lake's contents."""
    tables = open_tables(spark, data_dir)
    return scheduling.find_pending_runs(
        tables.ingest_runs,
        tables.manifests,
        tables.extractions,
        tables.archived_responses,
    )


def plan_first_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the initial requests for unstarted runs, using cursors and HTTP cache validators from source state."""
    tables = open_tables(spark, data_dir)
    unstarted_runs = scheduling.find_unstarted_runs(
        tables.ingest_runs, tables.manifests, tables.extractions, tables.fetch_log
    )
    return scheduling.build_first_requests(
        unstarted_runs, tables.feed_sources, tables.source_states
    )


def source_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which boards keep missing their runs or have gone stale."""
    tables = open_tables(spark, data_dir)
    return scheduling.compute_source_health(
        tables.feed_sources, tables.ingest_runs, tables.manifests, tables.extractions
    )
