"""Queries that write, validate and read the raw archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.execution import with_known_size
from feedloom.functions.times import utc_date
from feedloom.model import ATTEMPT_KEY, REQUEST_KEY
from feedloom.operators import pages, traffic, validation
from feedloom.operators.skew import with_request_position
from feedloom.sources.archive import Archive
from feedloom.sources.keyed_table import create_scratch_table
from feedloom.sources.lake import open_tables
from feedloom.sources.storage import create_scratch_folder, generate_folder_name


def _load_responses_with_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = open_tables(spark, data_dir)
    return pages.with_parse_settings(tables.archived_responses, tables.feed_sources)


def _load_valid_pages(
    spark: SparkSession, data_dir: str, with_texts: bool = False
) -> DataFrame:
    tables = open_tables(spark, data_dir)
    return pages.get_valid_pages(
        tables.archived_responses, tables.feed_sources, with_texts=with_texts
    )


def _load_typed_records(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    tables = open_tables(spark, data_dir)
    return pages.extract_typed_records(
        tables.archived_responses, tables.feed_sources, kind
    )


def archive_write_and_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the accepted HTTP 200 responses and read them back. A corrupted body fails the query."""
    fetch_log = open_tables(spark, data_dir).fetch_log
    accepted_df = with_request_position(
        traffic.answers(fetch_log, "status").filter(F.col("status") == 200)
    )
    archive = Archive(create_scratch_folder(spark, "archive"))
    batch_id = generate_folder_name()
    log_with_date = fetch_log.withColumn("ingestion_date", utc_date("fetched_at"))
    archive.write(
        batch_id,
        log_with_date.join(
            with_known_size(accepted_df.select(*ATTEMPT_KEY, "place")), ATTEMPT_KEY
        ),
    )

    corruption_error = F.raise_error(
        F.concat_ws(" ", F.lit("damaged archive line:"), *REQUEST_KEY)
    )
    return pages.with_decoded_content(archive.read([f"batch={batch_id}"])).select(
        *REQUEST_KEY,
        *["url", "fetched_at", "attempts", "body_encoding"],
        F.octet_length("content").cast("bigint").alias("body_bytes"),
        F.when(F.col("intact"), F.col("actual_sha256"))
        .otherwise(corruption_error)
        .alias("body_sha256"),
    )


def archive_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each archived body against its recorded hash and size."""
    actual_bytes = F.octet_length("content").cast("bigint")
    return pages.with_decoded_content(
        open_tables(spark, data_dir).archived_responses
    ).select(
        *REQUEST_KEY,
        pages.integrity_status().alias("verdict"),
        actual_bytes.alias("actual_bytes"),
        (actual_bytes == F.col("body_bytes")).alias("size_matches"),
    )


def archive_vs_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the archive of an uncommitted run disagrees with what its extraction recorded."""
    tables = open_tables(spark, data_dir)
    return validation.reconcile_archive(
        tables.archived_responses, tables.extractions, tables.manifests
    )


def replay_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all records from the archive and store rejected responses with their rejection reason."""
    records, rejected_df = pages.replay_responses(
        _load_responses_with_settings(spark, data_dir)
    )
    create_scratch_table(rejected_df, "rejected-responses", REQUEST_KEY).replace(
        rejected_df
    )
    return records


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unusable archived responses, with a reason that distinguishes storage errors from source errors."""
    parsed_df = pages.parse_archived(_load_responses_with_settings(spark, data_dir))
    return parsed_df.select(*REQUEST_KEY, pages.rejection_reason()).dropna(
        subset="reason"
    )


def canonical_record_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived records and distinct runs per source and content hash."""
    records_by_hash = pages.build_record_rows(
        _load_valid_pages(spark, data_dir, with_texts=True)
    ).groupBy("source", "record_sha256")
    return records_by_hash.agg(
        F.count("*").alias("copies"), F.count_distinct("run_id").alias("runs")
    )


def parse_cursor_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived records of cursor-paginated feeds into typed rows."""
    return _load_typed_records(spark, data_dir, "cursor").select(
        *REQUEST_KEY, "record_index", *pages.TYPED_COLUMNS["cursor"]
    )


def parse_array_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived records of array feeds into typed rows, skipping the leading legal notice."""
    columns = ["record_index", "source_job_id", *pages.TYPED_COLUMNS["array"]]
    return _load_typed_records(spark, data_dir, "array").select(*REQUEST_KEY, *columns)


def parse_counted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived records of counted feeds into typed rows, including each page's declared count."""
    columns = ["record_index", *pages.TYPED_COLUMNS["counted"], "declared_count"]
    return _load_typed_records(spark, data_dir, "counted").select(
        *REQUEST_KEY, *columns
    )


def parse_rss_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the elements of every archived RSS item with their original text and attributes."""
    tables = open_tables(spark, data_dir)
    return pages.extract_rss_item_elements(
        tables.archived_responses, tables.feed_sources
    )


def page_metadata_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metadata and non-fatal warnings of each valid archived page."""
    metadata_columns = [
        "record_count",
        "next_cursor",
        "total_count",
        "updated_epoch",
        "channel_title",
        "ttl",
        "warning",
    ]
    return _load_valid_pages(spark, data_dir).select(*REQUEST_KEY, *metadata_columns)


def missing_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each archived run's rate of missing required fields against the 5% threshold."""
    return validation.find_missing_fields(_load_valid_pages(spark, data_dir))


def metadata_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find provider fields whose names collide with metadata columns, which prevents the run from loading."""
    return validation.reserved_fields(_load_valid_pages(spark, data_dir))
