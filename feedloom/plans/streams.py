"""Queries that run each streaming job until it has processed all available input files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.model import RUN_KEY
from feedloom.sources.lake import create_scratch_lake
from feedloom.sources.record_files import to_job_records
from feedloom.sources.storage import create_scratch_folder
from feedloom.sources.tables import Tables
from feedloom.streaming import archive, events, postings, traffic


def stream_archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load runs as their archived responses arrive and count the records written by each newly committed run."""
    lake = create_scratch_lake(spark, data_dir)
    manifests = archive.archive_load(lake.stream("archived_responses"), lake).catch_up()
    records_by_run = to_job_records(lake.records_of(manifests)).groupBy(*RUN_KEY)
    counts = records_by_run.agg(
        F.count("*").alias("records_written"),
        F.count_distinct("source_job_id").alias("distinct_ids"),
    )
    return manifests.select(
        *RUN_KEY, "ingestion_date", F.col("request_count").cast("bigint")
    ).join(counts, RUN_KEY)


def stream_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream stage events to track each run's latest event and counters."""
    stream = Tables(spark, data_dir).stream("stage_events")
    return events.run_metrics(
        stream, create_scratch_folder(spark, "live-metrics")
    ).catch_up()


def stream_unfinished_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream stage events to detect attempts that did not finish within their time limit."""
    stream = Tables(spark, data_dir).stream("stage_events")
    return events.overdue_stages(
        stream, create_scratch_folder(spark, "overdue-stages")
    ).catch_up()


def stream_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream job records to track when each job was first and last seen."""
    tables = Tables(spark, data_dir)
    folder = create_scratch_folder(spark, "first-seen")
    return postings.first_seen(
        tables.stream("job_records"), tables.manifests, folder
    ).catch_up()


def stream_latest_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the current postings table as manifests arrive."""
    tables = Tables(spark, data_dir)
    folder = create_scratch_folder(spark, "live-postings")
    latest_df = postings.latest_postings(tables, folder).catch_up()
    return latest_df.drop("request_seq", "record_index", "record_json")


def stream_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fetch log to count polls and content changes per snapshot feed."""
    tables = Tables(spark, data_dir)
    folder = create_scratch_folder(spark, "snapshot-changes")
    return traffic.snapshot_changes(
        tables.stream("fetch_log"), tables.feed_sources, folder
    ).catch_up()


def stream_http_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fetch log to compute hourly error, rate-limit and latency metrics per source."""
    stream = Tables(spark, data_dir).stream("fetch_log")
    return traffic.http_health(
        stream, create_scratch_folder(spark, "http-health")
    ).catch_up()
