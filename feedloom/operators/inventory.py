"""Data lake inventory and audit queries. A record is committed only once its run has a manifest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.execution import checkpoint
from feedloom.functions.binding import with_computed_column
from feedloom.functions.json_values import as_string, field, parse_json_fields
from feedloom.functions.text import run_slug
from feedloom.model import COMMIT_ORDER, POSTING_KEY, RECORD_KEY, RUN_KEY
from feedloom.operators.skew import with_group_summary


def committed(records: DataFrame, manifests: DataFrame) -> DataFrame:
    """Filter to rows whose run has a manifest."""
    return records.join(manifests, RUN_KEY, "left_semi").select(*records.columns)


def with_fields(records: DataFrame) -> DataFrame:
    """Parse `record_json` into a `fields` column."""
    return with_computed_column(records, "fields", parse_json_fields("record_json"))


def last_commit_time(manifests: DataFrame) -> Column:
    """Return the latest commit timestamp as a scalar subquery, for use as the lake's current time."""
    return manifests.agg(F.max("committed_at")).scalar()


def last_commit_micros(manifests: DataFrame) -> int | None:
    """Return the latest commit timestamp in epoch microseconds."""
    return manifests.agg(F.unix_micros(F.max("committed_at"))).first()[0]


def next_commit_micros(manifests: DataFrame) -> int:
    """Return the earliest timestamp after all existing commits, in epoch microseconds."""
    return (last_commit_micros(manifests) or 0) + 1


def get_commits_since(
    manifests: DataFrame, progress: list[int] | None
) -> tuple[DataFrame, list[int]]:
    """Return a derived table's unprocessed commits and its next progress marker: [last commit time, commit count].

    Commits arrive out of order only when history is backfilled or imported. In that case, all commits are returned.
    """
    (watermark, processed_count), commit_micros = progress or (0, 0), F.unix_micros(
        "committed_at"
    )
    latest_micros, total_count, prior_count = manifests.agg(
        F.max(commit_micros), F.count("*"), F.count_if(commit_micros <= watermark)
    ).first()
    return (
        manifests.filter(commit_micros > watermark)
        if prior_count == processed_count
        else manifests
    ), [latest_micros or 0, total_count]


def last_committed_run_id(manifests: DataFrame) -> str | None:
    """Collect the latest committed run ID to the driver, because Parquet predicate pushdown requires a literal."""
    return manifests.agg(F.max(F.struct(*COMMIT_ORDER))["run_id"]).first()[0]


def count_by_source(
    sources: DataFrame, records: DataFrame, manifests: DataFrame
) -> DataFrame:
    """Count committed records, distinct jobs and runs for every configured source."""
    run_counts = committed(records.groupBy(*RUN_KEY).count(), manifests)
    totals = run_counts.groupBy("source").agg(
        F.sum("count").alias("records"), F.count("*").alias("runs")
    )
    postings = committed(records, manifests).select(*POSTING_KEY).dropna().distinct()
    return (
        sources.join(totals, "source", "left")
        .join(
            postings.groupBy("source").agg(F.count("*").alias("distinct_jobs")),
            "source",
            "left",
        )
        .select("source", "records", "distinct_jobs", "runs")
        .fillna(0)
    )


def count_by_ingestion_date(records: DataFrame, manifests: DataFrame) -> DataFrame:
    """Count committed records and runs per source and ingestion date."""
    run_counts = committed(
        records.groupBy(*RUN_KEY, "ingestion_date").count(), manifests
    )
    return run_counts.groupBy("source", "ingestion_date").agg(
        F.sum("count").alias("records"), F.count("*").alias("runs")
    )


def count_for_date(
    records: DataFrame, manifests: DataFrame, ingestion_date: Column
) -> DataFrame:
    """Count committed records and distinct jobs per source for one ingestion date."""
    return (
        committed(records.filter(F.col("ingestion_date") == ingestion_date), manifests)
        .groupBy("source", "ingestion_date")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("source_job_id").alias("distinct_jobs"),
        )
    )


def run_ids(records: DataFrame, manifests: DataFrame, run_id: Column) -> DataFrame:
    """Return the job ID of every committed record in one scheduler run."""
    run_filter = F.col("run_id") == run_id
    return committed(records.filter(run_filter), manifests.filter(run_filter)).select(
        *RECORD_KEY, "source_job_id"
    )


def count_by_feed(
    records: DataFrame, manifests: DataFrame, sources: DataFrame
) -> DataFrame:
    """Count each RSS feed's records, distinct jobs and jobs shared with another feed of the same source."""
    rss_runs = manifests.join(
        sources.filter(F.col("kind") == "rss"), "source", "left_semi"
    )
    feed = F.coalesce(
        as_string(field(parse_json_fields("request_context"), "feed")), F.lit("")
    )
    has_feed_name = F.col("feed") != ""
    has_id = F.col("has_id")
    listings = (
        committed(records, rss_runs)
        .groupBy(*POSTING_KEY, "request_context")
        .count()
        .withColumns({"has_id": F.isnotnull("source_job_id"), "feed": feed})
        .fillna({"source_job_id": ""})
        .groupBy(*POSTING_KEY, "has_id", "feed")
        .agg(F.sum("count").alias("count"))
    )
    named_feed_count = F.count_if(has_feed_name).alias("named_feeds")
    return (
        with_group_summary(
            checkpoint(listings), [*POSTING_KEY, "has_id"], ["feed"], named_feed_count
        )
        .groupBy("source", "feed")
        .agg(
            F.sum("count").alias("records"),
            F.count_if(has_id).alias("distinct_jobs"),
            F.count_if(
                has_id & (F.col("named_feeds") > has_feed_name.cast("int"))
            ).alias("shared_jobs"),
        )
    )


def find_duplicate_ids(records: DataFrame, manifests: DataFrame) -> DataFrame:
    """Find duplicate job IDs within each committed run and report whether their content differs."""
    group_key = [*RUN_KEY, "source_job_id"]
    grouped = records.dropna(subset="source_job_id").groupBy(*group_key)
    summaries = grouped.agg(
        (F.count("*") - 1).alias("excess"),
        F.count_distinct("record_sha256").alias("contents"),
        F.count_distinct("request_seq").alias("responses"),
    )
    return committed(summaries.filter(F.col("excess") > 0), manifests)


def audit(manifests: DataFrame, records: DataFrame) -> DataFrame:
    """Reconcile each manifest's committed row count with the actual row count."""
    actual = F.zeroifnull("count")
    expected = F.col("records_written")
    status = (
        F.when(actual == expected, "ok")
        .when(actual == 0, "records_missing")
        .otherwise("count_differs")
    )
    return manifests.join(records.groupBy(*RUN_KEY).count(), RUN_KEY, "left").select(
        *RUN_KEY, "records_written", actual.alias("rows_found"), status.alias("verdict")
    )


def build_export_keys(manifests: DataFrame) -> DataFrame:
    """Build each run's object key for a one-file-per-run layout and flag key collisions."""
    object_key = F.format_string(
        "bronze/%s/ingestion_date=%s/run_id=%s/records.parquet",
        "source",
        F.col("ingestion_date").cast("string"),
        "run_slug",
    )
    runs_with_slug = manifests.withColumn("run_slug", run_slug(F.col("run_id")))
    export_keys = runs_with_slug.select(
        *RUN_KEY, "run_slug", object_key.alias("records_key"), "records_written"
    )
    return with_group_summary(
        export_keys, ["records_key"], RUN_KEY, (F.count("*") > 1).alias("clashes")
    ).select(*export_keys.columns, "clashes")


def stored_bytes() -> Column:
    """Sum a manifest's file sizes in bytes, treating null as 0."""
    return sum(
        F.zeroifnull(f"files.{name}")
        for name in ("records_bytes", "responses_bytes", "manifest_bytes")
    )


def compute_source_totals(manifests: DataFrame) -> DataFrame:
    """Compute run, record and byte totals per source from manifests, without scanning records."""
    return manifests.groupBy("source").agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("try_number") > 1).alias("retried_runs"),
        F.sum("records_written").alias("records_written"),
        F.sum("request_count").alias("request_count"),
        F.sum(stored_bytes()).alias("bytes_written"),
        F.min("ingestion_date").alias("first_date"),
        F.max("ingestion_date").alias("last_date"),
        F.max(F.struct(*COMMIT_ORDER))["run_id"].alias("last_run_id"),
    )


def summarize_uncommitted_runs(records: DataFrame, manifests: DataFrame) -> DataFrame:
    """For each run without a manifest, count rows, distinct IDs and IDs not found in any committed run."""
    uncommitted_counts = (
        records.join(manifests, RUN_KEY, "left_anti")
        .groupBy(*RUN_KEY, "source_job_id")
        .count()
    )
    committed_ids = (
        committed(records, manifests)
        .select(*POSTING_KEY)
        .distinct()
        .withColumn("kept", F.lit(True))
    )
    return (
        uncommitted_counts.join(committed_ids, POSTING_KEY, "left")
        .groupBy(*RUN_KEY)
        .agg(
            F.sum("count").alias("rows_removed"),
            F.count("source_job_id").alias("distinct_ids"),
            (F.count("source_job_id") - F.count("kept")).alias("ids_lost"),
        )
    )


def summarize_duplicate_content(records: DataFrame, manifests: DataFrame) -> DataFrame:
    """Count each source's committed records and bytes, and how many are duplicates by content hash."""
    record_sizes = records.select(
        *RUN_KEY, "record_sha256", F.octet_length("record_json").alias("bytes")
    )
    return (
        committed(record_sizes, manifests)
        .groupBy("source", "record_sha256")
        .agg(
            F.count("*").alias("copies"),
            F.sum("bytes").alias("bytes"),
            F.min("bytes").alias("needed"),
        )
        .groupBy("source")
        .agg(
            F.sum("copies").alias("records"),
            F.sum(F.col("copies") - 1).alias("repeated_records"),
            F.sum("bytes").alias("bytes"),
            F.sum(F.col("bytes") - F.col("needed")).alias("repeated_bytes"),
        )
    )


def detect_size_anomalies(
    manifests: DataFrame, sources: DataFrame, factor: float
) -> DataFrame:
    """Find days when a snapshot source was over `factor` times smaller or larger than its trailing 7-day average.

    Daily size is the row count of the day's largest snapshot. The baseline requires at least three days of snapshots.
    """
    record_count = F.col("records")
    baseline = F.col("usual_records")
    trailing_window = (
        Window.partitionBy("source")
        .orderBy(F.unix_date("ingestion_date"))
        .rangeBetween(-7, -1)
    )
    return (
        manifests.groupBy("source", "ingestion_date")
        .agg(F.max("records_written").alias("records"))
        .join(sources.filter(F.col("ingest_mode") == "snapshot"), "source", "left_semi")
        .withColumn(
            "usual_records",
            F.when(
                F.count("*").over(trailing_window) >= 3,
                F.avg(record_count).over(trailing_window),
            ),
        )
        .withColumn(
            "jump",
            F.when(record_count * factor < baseline, "shrank").when(
                record_count > baseline * factor, "grew"
            ),
        )
        .dropna(subset="jump")
    )
