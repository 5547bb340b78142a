"""Queries that derive current postings, posting history and duplicates from raw records."""

from __future__ import annotations

import json
import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.execution import checkpoint
from feedloom.jobs import upkeep
from feedloom.model import POSTING_KEY
from feedloom.operators import history, learning, matching, postings
from feedloom.sources.keyed_table import create_scratch_table
from feedloom.sources.lake import open_tables, create_scratch_lake
from feedloom.sources.storage import create_scratch_folder


def _load_current_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return upkeep.current_postings(open_tables(spark, data_dir))


def _report_model_metrics(report_name: str, metrics_df: DataFrame) -> None:
    """Log a single row of model evaluation metrics and write it to a JSON report."""
    metrics_json = json.dumps(metrics_df.first().asDict())
    logging.getLogger(__name__).info("%s: %s", report_name, metrics_json)
    create_scratch_folder(metrics_df.sparkSession, report_name).create_text(
        "report.json", metrics_json
    )


def latest_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each posting, with its occurrence and version counts."""
    tables = open_tables(spark, data_dir)
    return postings.get_latest_versions(tables.job_records, tables.manifests)


def unified_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a normalized table of current postings from all feed kinds."""
    tables = open_tables(spark, data_dir)
    normalized_df = postings.normalize_postings(
        tables.job_records, tables.manifests, tables.feed_sources
    )
    return create_scratch_table(normalized_df, "unified-postings", POSTING_KEY).replace(
        normalized_df
    )


def newest_postings(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the most recently published postings for each source."""
    return postings.newest(_load_current_postings(spark, data_dir), count)


def active_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings that have neither expired nor been removed from their source."""
    tables = open_tables(spark, data_dir)
    return postings.get_active_postings(
        tables.job_records, tables.manifests, tables.feed_sources, tables.ingest_runs
    )


def publish_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's publish and expiry timestamps from Unix epoch, ISO 8601 or RFC 822 format."""
    tables = open_tables(spark, data_dir)
    return postings.parse_record_times(
        tables.job_records, tables.manifests, tables.feed_sources
    )


def repair_double_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's title, repairing mojibake caused by decoding UTF-8 as Latin-1."""
    return postings.repair_titles(_load_current_postings(spark, data_dir))


def split_company_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each RSS posting's "Company: Title" headline into company and title."""
    tables = open_tables(spark, data_dir)
    rss_sources = tables.feed_sources.filter(F.col("kind") == "rss")
    rss_manifests = tables.manifests.join(rss_sources, "source", "left_semi")
    return postings.split_headlines(
        postings.current(tables.job_records, rss_manifests, rss_sources)
    )


def merge_postings_incrementally(
    spark: SparkSession, data_dir: str, batch_span: timedelta = timedelta(hours=168)
) -> DataFrame:
    """Write the postings as of `batch_span` before the latest commit, then upsert the later commits."""
    tables = open_tables(spark, data_dir)
    records = tables.job_records
    manifests = tables.manifests
    span_micros = batch_span // timedelta(microseconds=1)
    cutoff = manifests.agg(
        F.timestamp_micros(F.unix_micros(F.max("committed_at")) - span_micros)
    ).scalar()

    table = upkeep.postings_table(create_scratch_folder(spark, "current-postings"))
    upkeep.merge_postings(table, records, manifests, up_to=cutoff)
    merge_actions = upkeep.merge_postings(table, records, manifests)
    merged_df = (
        table.read()
        .join(merge_actions, POSTING_KEY, "left")
        .fillna({"merge_action": "kept"})
    )
    return merged_df.select(
        *POSTING_KEY, "merge_action", "run_id", "extracted_at", "record_sha256"
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings added or removed between consecutive snapshots of a source."""
    tables = open_tables(spark, data_dir)
    return history.snapshot_changes(
        tables.job_records, tables.manifests, tables.feed_sources, tables.ingest_runs
    )


def posting_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each posting's lifetime and relisting count for sources where removals are detectable."""
    tables = open_tables(spark, data_dir)
    return history.compute_posting_lifetimes(
        tables.job_records, tables.manifests, tables.feed_sources, tables.ingest_runs
    )


def record_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every posting update with its changed fields."""
    tables = open_tables(spark, data_dir)
    return history.detect_content_changes(tables.job_records, tables.manifests)


def posting_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each posting's versions with their records and return each version's validity period."""
    tables = open_tables(spark, data_dir)
    versions = history.versions(tables.job_records, tables.manifests)
    table = create_scratch_table(
        versions, "posting-versions", [*POSTING_KEY, "version_number"]
    )
    return table.replace(versions).drop("record_json")


def late_published_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving postings dated before the watermark, to assess whether the overlap window is long enough."""
    tables = open_tables(spark, data_dir)
    return history.find_backdated_postings(
        tables.job_records, tables.manifests, tables.feed_sources, tables.ingest_runs
    )


def cross_source_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find openings listed by multiple sources and the canonical posting for each."""
    return matching.find_cross_posted(_load_current_postings(spark, data_dir))


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each source's share of exclusive openings and how often it lists a shared opening first."""
    return matching.compute_source_overlap(_load_current_postings(spark, data_dir))


def company_hiring_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new openings per company and week, deduplicating cross-posted jobs."""
    return matching.count_weekly_openings(_load_current_postings(spark, data_dir))


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postings into distinct jobs by transitively matching names and application URLs."""
    return matching.cluster_postings(_load_current_postings(spark, data_dir))


def publish_job_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per distinct open job, with all sources that list it."""
    return upkeep.publish_catalog(create_scratch_lake(spark, data_dir))


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate titles within a company that exact matching misses."""
    return matching.find_similar_title_pairs(
        matching.build_match_keys(_load_current_postings(spark, data_dir))
    )


def learn_posting_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on sources that provide categories, predict a category for every posting, and report accuracy."""
    predictions = checkpoint(
        learning.predict_categories(_load_current_postings(spark, data_dir))
    )
    _report_model_metrics("category-accuracy", learning.category_accuracy(predictions))
    return predictions


def learn_salary_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on postings with a minimum annual salary, estimate it for every posting, and report prediction error."""
    estimates = checkpoint(
        learning.estimate_salaries(_load_current_postings(spark, data_dir))
    )
    _report_model_metrics("salary-error", learning.salary_error(estimates))
    return estimates
