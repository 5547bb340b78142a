"""Queries over committed records, their manifests and their schemas."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.jobs import publish, upkeep
from feedloom.model import METADATA_COLUMNS, RUN_KEY
from feedloom.operators import fields, inventory, novelty
from feedloom.sources import views
from feedloom.sources.keyed_table import create_scratch_table
from feedloom.sources.lake import Lake, open_tables, create_scratch_lake
from feedloom.sources.record_files import to_job_records
from feedloom.sources.storage import create_scratch_folder

# Default statement for `adhoc_lake_sql`: committed record counts and state per source.
SOURCE_OVERVIEW_SQL = """
    SELECT source, records, distinct_jobs, last_ingested, state.status, state.state_version
    FROM (
        SELECT _source AS source, count(*) AS records, count(DISTINCT _source_job_id) AS distinct_jobs,
               max(_ingestion_date) AS last_ingested
        FROM bronze_all GROUP BY ALL
    ) LEFT JOIN ingestion_state AS state USING (source)
"""


def publish_lake_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tables to a lake, register its SQL views and count the rows in each view."""
    lake = create_scratch_lake(spark, data_dir, document_format="json")
    publish.publish(lake)
    counts = [
        spark.table(name).agg(
            F.lit(name).alias("view_name"), F.count("*").alias("row_count")
        )
        for name in views.register_views(lake)
    ]
    return reduce(DataFrame.union, counts)


def adhoc_lake_sql(
    spark: SparkSession, data_dir: str, statement: str = SOURCE_OVERVIEW_SQL
) -> DataFrame:
    """Publish the tables to a lake and run a SQL statement against its views."""
    lake = create_scratch_lake(spark, data_dir)
    publish.publish(lake)
    return views.run_sql(lake, statement)


def source_view_union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records as typed columns and describe the merged schema of each source's view."""
    lake = create_scratch_lake(spark, data_dir)
    publish.import_records(lake)
    manifests = lake.manifests
    non_null_counts = lake.record_files.filled_counts(lake.loads_of(manifests)).join(
        manifests, [*RUN_KEY, "load_id"], "left_semi"
    )
    return fields.infer_view_columns(
        manifests, to_job_records(lake.records_of(manifests)), non_null_counts
    )


def source_view_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records as typed columns and return every value as read from its source's view."""
    lake = create_scratch_lake(spark, data_dir)
    publish.store_committed(
        lake,
        lake.job_records,
        lake.manifests.join(lake.feed_sources, "source", "left_semi"),
    )
    return views.source_view_values(lake)


def clear_uncommitted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete uncommitted records left by crashed loads from a scratch copy and report the deletions."""
    tables = open_tables(spark, data_dir)
    scratch_table = upkeep.records_by_date_table(
        create_scratch_folder(spark, "records"), tables.job_records
    )
    return upkeep.delete_uncommitted_records(scratch_table, tables.manifests)


def committed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metadata columns of all records from committed runs."""
    tables = open_tables(spark, data_dir)
    return inventory.committed(tables.job_records, tables.manifests).select(
        *METADATA_COLUMNS
    )


def records_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, distinct jobs and runs for each configured source."""
    tables = open_tables(spark, data_dir)
    return inventory.count_by_source(
        tables.feed_sources, tables.job_records, tables.manifests
    )


def records_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and runs per source and ingestion date."""
    tables = open_tables(spark, data_dir)
    return inventory.count_by_ingestion_date(tables.job_records, tables.manifests)


def yesterday_by_source(
    spark: SparkSession, data_dir: str, today: date | None = None
) -> DataFrame:
    """Count records per source in the partition for the day before `today`.

    `today` defaults to the latest ingestion date. Records outside a lake are first written partitioned by date.
    """
    tables = open_tables(spark, data_dir)
    manifests = tables.manifests
    today = today or manifests.agg(F.max("ingestion_date")).first()[0] or date.today()
    records = tables.job_records
    if not isinstance(tables, Lake):
        records = upkeep.records_by_date_table(
            create_scratch_folder(spark, "records"), records
        ).replace(records)
    return inventory.count_for_date(
        records, manifests, F.lit(today - timedelta(days=1))
    )


def ids_of_run(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """Return the job IDs fetched by a scheduler run, defaulting to the last committed run."""
    tables = open_tables(spark, data_dir)
    target_run_id = (
        inventory.last_committed_run_id(tables.manifests) if run_id is None else run_id
    )
    return inventory.run_ids(tables.job_records, tables.manifests, F.lit(target_run_id))


def records_per_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each RSS feed's records, jobs, and jobs that also appear in another feed."""
    tables = open_tables(spark, data_dir)
    return inventory.count_by_feed(
        tables.job_records, tables.manifests, tables.feed_sources
    )


def duplicate_ids_in_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find job IDs that a source returned more than once in the same run."""
    tables = open_tables(spark, data_dir)
    return inventory.find_duplicate_ids(tables.job_records, tables.manifests)


def manifest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the rows committed by each manifest are still present."""
    tables = open_tables(spark, data_dir)
    return inventory.audit(tables.manifests, tables.job_records)


def manifest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute run, record and byte totals per source using only the manifests."""
    return inventory.compute_source_totals(open_tables(spark, data_dir).manifests)


def repeated_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure duplicate content per source to identify sources that could be polled less often."""
    tables = open_tables(spark, data_dir)
    return inventory.summarize_duplicate_content(tables.job_records, tables.manifests)


def snapshot_size_jumps(
    spark: SparkSession, data_dir: str, factor: float = 1.5
) -> DataFrame:
    """Find snapshots that passed validation but are abnormally small or large, such as a truncated feed."""
    tables = open_tables(spark, data_dir)
    return inventory.detect_size_anomalies(
        tables.manifests, tables.feed_sources, factor
    )


def partition_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a path-safe object key for each committed run and flag key collisions."""
    return inventory.build_export_keys(open_tables(spark, data_dir).manifests)


def new_vs_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each committed run's new jobs and jobs already seen in an earlier commit."""
    tables = open_tables(spark, data_dir)
    return novelty.count_new_and_seen(tables.job_records, tables.manifests)


def approx_new_vs_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate new jobs per run with a persisted Bloom filter, so later runs avoid a full history scan."""
    tables = open_tables(spark, data_dir)
    return upkeep.update_seen_ids(
        create_scratch_folder(spark, "seen-ids"), tables.job_records, tables.manifests
    )


def approx_distinct_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct job counts from stored daily sketches."""
    tables = open_tables(spark, data_dir)
    sketches = novelty.daily_sketches(
        inventory.committed(tables.job_records, tables.manifests)
    )
    stored_sketches = create_scratch_table(
        sketches, "daily-sketches", ["source", "ingestion_date"]
    ).replace(sketches)
    return novelty.estimate_distinct_jobs(stored_sketches)


def field_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's provider fields in first-seen order, with how often each is populated."""
    tables = open_tables(spark, data_dir)
    return fields.discover_fields(tables.job_records, tables.manifests)


def column_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each field's column type per committed run, falling back to json_text for incompatible types."""
    tables = open_tables(spark, data_dir)
    column_types = fields.infer_types(tables.job_records).select(
        *RUN_KEY, "field_name", "column_type"
    )
    return inventory.committed(column_types, tables.manifests)


def mixed_type_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values of fields that have mixed types within a run, as strings."""
    tables = open_tables(spark, data_dir)
    return fields.get_mixed_type_values(tables.job_records, tables.manifests)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added fields, dropped fields and type changes between consecutive runs of a source."""
    tables = open_tables(spark, data_dir)
    return fields.drift(tables.job_records, tables.manifests, tables.ingest_runs)
