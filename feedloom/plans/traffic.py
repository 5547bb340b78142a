"""Reports on HTTP traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators import traffic
from feedloom.sources.lake import open_tables


def header_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attempt's response headers that are allowlisted for archiving."""
    return traffic.get_archivable_headers(open_tables(spark, data_dir).fetch_log)


def retry_after_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Retry-After delays requested by sources and flag those that exceed the maximum wait."""
    return traffic.get_retry_delays(open_tables(spark, data_dir).fetch_log)


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's outcome and whether it is retryable."""
    tables = open_tables(spark, data_dir)
    return traffic.get_request_outcomes(tables.fetch_log, tables.feed_sources)


def http_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize attempts, retries, bytes and HTTP statuses per run."""
    return traffic.compute_run_statistics(
        open_tables(spark, data_dir).fetch_log, traffic.body_size()
    )


def request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, hash and record count of every accepted response."""
    tables = open_tables(spark, data_dir)
    return traffic.summarize_accepted_responses(tables.fetch_log, tables.feed_sources)


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify responses as usable, blocked, malformed, structurally invalid or empty."""
    tables = open_tables(spark, data_dir)
    return traffic.classify(tables.fetch_log, tables.feed_sources)


def request_pacing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check requests against each source's configured rate limit and report its peak requests per minute."""
    tables = open_tables(spark, data_dir)
    return traffic.audit_request_pacing(tables.fetch_log, tables.feed_sources)


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per source and overall, for tuning timeouts."""
    return traffic.estimate_latency_percentiles(open_tables(spark, data_dir).fetch_log)
