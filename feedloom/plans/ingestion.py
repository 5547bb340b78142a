"""Queries that run each ingestion stage on a scratch lake seeded from the input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.execution import checkpoint, with_known_size
from feedloom.jobs import commit
from feedloom.jobs.extract import extract
from feedloom.jobs.ingest import ingest
from feedloom.jobs.load import load, validate_and_load, write_records
from feedloom.jobs.validate import validate
from feedloom.model import RUN_KEY
from feedloom.operators import extraction, inventory, validation
from feedloom.operators.state import VERSIONED_COLUMNS
from feedloom.sources.lake import Lake, open_tables, create_scratch_lake
from feedloom.sources.tables import Tables
from feedloom.sources.views import run_sql

SWEEP_STATE_FIELDS = ["last_seen_published_at", "last_cursor", "sweep_high_watermark"]

RUN_DETAILS_SQL = """
    SELECT source, run_id, status, http_status_counts,
           if(error IS NULL, NULL, struct(error.stage, error.type, error.retryable)) AS error,
           if(validation IS NULL, NULL, struct(
               validation.ok, validation.records, validation.missing_ids, validation.duplicate_ids)) AS validation,
           transform(filter(attempts, a -> a.status != 'running'), a -> struct(a.stage, a.status)) AS attempts,
           warnings
    FROM ingestion_metrics
"""


def _null_if_failed(**columns: Column) -> list[Column]:
    return [
        F.when(F.col("status") != "failed", value).alias(name)
        for name, value in columns.items()
    ]


def _proposed_state_columns(*names: str) -> dict[str, Column]:
    return {name: F.col("proposed")[name] for name in names}


def _page_count() -> Column:
    return F.size("pages").cast("bigint")


def _extract_kind(
    spark: SparkSession, data_dir: str, kind: str, **details: Column
) -> DataFrame:
    outcomes = extract(create_scratch_lake(spark, data_dir), [kind])
    return outcomes.select(*RUN_KEY, "status", "reason", *_null_if_failed(**details))


def _get_pending_sweeps(tables: Tables) -> DataFrame:
    cursor_sources = tables.feed_sources.filter(F.col("kind") == "cursor")
    runs = extraction.get_logged_runs(
        tables.fetch_log, cursor_sources, tables.ingest_runs
    )
    pending_runs = with_known_size(runs.join(tables.manifests, RUN_KEY, "left_anti"))
    attempts = extraction.summarize_attempts(
        tables.fetch_log, pending_runs, with_rss=False
    )
    return extraction.collect_run_pages(attempts, tables.source_states)


def ingest_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all runs in the fetch log, commit their records and state, and return each run's outcome."""
    return ingest(create_scratch_lake(spark, data_dir)).drop("state_version")


def ingest_backlog_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each source's pending runs in order after downtime, propagating state between runs."""
    outcomes = ingest(create_scratch_lake(spark, data_dir), in_order=True)
    return outcomes.filter(F.col("status") != "already_committed").drop("state_commit")


def metrics_view_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all logged runs and query the metrics view for errors, validation results, HTTP statuses and stages."""
    lake = create_scratch_lake(spark, data_dir, elsewhere={"stage_events": None})
    ingest(lake)
    return run_sql(lake, RUN_DETAILS_SQL)


def extract_cursor_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract cursor-paginated feeds back to the watermark and propose a new watermark or a resume cursor."""
    counts = {"pages": _page_count(), "records_received": F.col("records_received")}
    return _extract_kind(
        spark,
        data_dir,
        "cursor",
        **counts,
        resumed=F.col("resumed"),
        **_proposed_state_columns(*SWEEP_STATE_FIELDS),
    )


def extract_array_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract feeds that return a single JSON array, skipping bodies whose hash is unchanged."""
    state_columns = _proposed_state_columns("content_sha256", "last_updated")
    return _extract_kind(
        spark,
        data_dir,
        "array",
        records_received=F.col("records_received"),
        **state_columns,
    )


def extract_counted_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract counted feeds, skipping on HTTP 304 or an unchanged hash, and refresh ETag and Last-Modified."""
    state_columns = _proposed_state_columns("content_sha256", "last_modified", "etag")
    return _extract_kind(
        spark,
        data_dir,
        "counted",
        records_received=F.col("records_received"),
        **state_columns,
    )


def extract_rss_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract sources with multiple RSS feeds, keeping all feeds if any of them changed."""
    details = {
        "changed_feeds": F.col("changed_feeds"),
        "pages": _page_count(),
        "records_received": F.col("records_received"),
        "empty_feeds": F.size(
            F.filter("pages", lambda page: page["records"] == 0)
        ).cast("bigint"),
    }
    return _extract_kind(spark, data_dir, "rss", **details)


def sweep_page_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged pages and stop reason of each pending pagination sweep."""
    return extraction.sweep_selection(_get_pending_sweeps(open_tables(spark, data_dir)))


def sweep_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each source's pending sweeps in order and return the watermark and cursor after each one."""
    lake = create_scratch_lake(spark, data_dir)
    evaluated_runs = checkpoint(
        extraction.evaluate_runs(
            extraction.propagate_source_state(_get_pending_sweeps(lake), loading=False)
        )
    )
    commit.store_states(
        lake, extraction.get_final_states(evaluated_runs, lake.source_states)
    )
    counts = _null_if_failed(
        pages=_page_count(), records_received=F.col("records_received")
    )
    return evaluated_runs.select(
        *RUN_KEY,
        "status",
        "reason",
        *counts,
        *(f"proposed.{name}" for name in SWEEP_STATE_FIELDS),
    )


def feed_hash_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each RSS feed in a run as new, changed, unchanged or not fetched."""
    tables = open_tables(spark, data_dir)
    return extraction.detect_feed_changes(
        tables.fetch_log, tables.feed_sources, tables.source_states
    )


def validate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each extraction's archive, then its records, and return the result per run."""
    lake = create_scratch_lake(spark, data_dir)
    count_columns = ["records", "missing_ids", "duplicate_ids"]
    return (
        lake.extractions.join(lake.feed_sources, "source", "left_semi")
        .join(
            lake.manifests.select(
                *RUN_KEY, F.lit("already_committed").alias("committed")
            ),
            RUN_KEY,
            "left",
        )
        .join(
            validate(lake).select(*RUN_KEY, "verdict", *count_columns), RUN_KEY, "left"
        )
        .select(
            *RUN_KEY,
            F.coalesce("committed", "verdict", "status").alias("verdict"),
            *count_columns,
        )
    )


def validation_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation errors and warnings of each fetched, uncommitted run, in order."""
    return validation.messages(validate(create_scratch_lake(spark, data_dir)))


def load_and_commit_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load the archived runs and return their commit manifests."""
    lake = create_scratch_lake(spark, data_dir)
    return validate_and_load(lake).select(
        *RUN_KEY,
        "ingestion_date",
        "records_written",
        F.col("request_count").cast("bigint"),
        "new_records",
        "previously_seen_records",
        "state_version_before",
    )


def restart_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a load that crashes before writing manifests, rerun it twice, and count visible rows and manifests."""
    interrupted_lake = create_scratch_lake(spark, data_dir)
    validate(interrupted_lake)
    write_records(interrupted_lake)

    lake = Lake(spark, interrupted_lake.root.path)
    load(lake)
    load(lake)

    manifests = lake.manifests
    origin = F.when(F.count("load_id") > 0, "loaded").otherwise("existing")
    records_by_run = inventory.committed(lake.job_records, manifests).groupBy(*RUN_KEY)
    visible_counts = records_by_run.agg(
        F.count("*").alias("visible_rows"),
        F.count_distinct("source_job_id").alias("distinct_ids"),
    )
    return (
        manifests.groupBy(*RUN_KEY)
        .agg(origin.alias("origin"), F.count("*").alias("manifest_count"))
        .join(visible_counts, RUN_KEY, "left")
        .fillna(0)
    )


def commit_source_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance each source's state through all commits and return each commit's outcome and resulting state."""
    outcomes = commit.commit_state(create_scratch_lake(spark, data_dir))
    return outcomes.select(*RUN_KEY, "outcome", *VERSIONED_COLUMNS)


def rebuild_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a lost state table from the commits alone and return its version history."""
    return commit.rebuild_state(create_scratch_lake(spark, data_dir))


def record_stage_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each source's latest terminal failure without advancing its watermark, and return all source states."""
    return commit.record_failures(create_scratch_lake(spark, data_dir)).select(
        *["source", "status", "state_version", "last_successful_run_id", "incremental"],
        *["last_error", "error_run_id", "error_stage"],
    )
