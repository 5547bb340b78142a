"""Posting change history: edits, versions, additions, removals and backdating."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedloom.execution import checkpoint, with_known_size
from feedloom.functions.json_text import changed_fields
from feedloom.functions.json_values import as_number, field
from feedloom.model import FETCH_ORDER, POSTING_KEY, RUN_KEY, RUN_ORDER
from feedloom.operators.inventory import committed, with_fields
from feedloom.operators.postings import COMPLETE_SNAPSHOT_KINDS, with_record_json
from feedloom.operators.skew import (
    minute_bucket,
    with_preceding_max,
    with_preceding_sum,
)


def _get_loaded_runs(
    records: DataFrame, manifests: DataFrame, ingest_runs: DataFrame
) -> DataFrame:
    """Return non-empty committed runs with their `run_after`."""
    runs = committed(records.select(*RUN_KEY).distinct(), manifests)
    return runs.join(ingest_runs.select("run_id", "run_after"), "run_id")


def pair_consecutive_runs(
    records: DataFrame, manifests: DataFrame, ingest_runs: DataFrame
) -> DataFrame:
    """Pair each source's consecutive loaded runs as `previous_run_id` and `later_run_id`.

    Each pair is emitted twice, once with each run as `run_id`, so a single join matches the rows of both runs.
    """
    runs = _get_loaded_runs(records, manifests, ingest_runs)
    return (
        with_preceding_max(
            runs,
            "previous",
            F.struct(*RUN_ORDER),
            ["source"],
            RUN_ORDER,
            minute_bucket("run_after"),
        )
        .dropna(subset="previous")
        .select(
            "source",
            F.col("previous.run_id").alias("previous_run_id"),
            F.col("run_id").alias("later_run_id"),
        )
        .withColumn("run_id", F.explode(F.array("previous_run_id", "later_run_id")))
    )


def snapshot_changes(
    records: DataFrame, manifests: DataFrame, sources: DataFrame, ingest_runs: DataFrame
) -> DataFrame:
    """Return the job IDs added or removed between consecutive snapshots of a source.

    An array feed lists only its latest jobs, so a missing ID is marked `left_window` rather than `removed`.
    """
    snapshot_sources = sources.filter(F.col("ingest_mode") == "snapshot").select(
        "source", "kind"
    )
    run_pairs = pair_consecutive_runs(
        records, manifests.join(snapshot_sources, "source", "left_semi"), ingest_runs
    ).join(snapshot_sources, "source")
    is_later = F.col("run_id") == F.col("later_run_id")
    change_kind = (
        F.when(F.col("in_later"), "added")
        .when(F.col("kind") == "array", "left_window")
        .otherwise("removed")
    )
    return (
        records.dropna(subset="source_job_id")
        .join(run_pairs, RUN_KEY)
        .groupBy(*POSTING_KEY, "kind", "previous_run_id", "later_run_id")
        .agg(
            F.bool_or(is_later).alias("in_later"),
            F.bool_or(~is_later).alias("in_previous"),
        )
        .filter(F.col("in_later") != F.col("in_previous"))
        .withColumnRenamed("later_run_id", "run_id")
        .select(
            *RUN_KEY,
            "source_job_id",
            "previous_run_id",
            change_kind.alias("change_kind"),
        )
    )


def compute_posting_lifetimes(
    records: DataFrame, manifests: DataFrame, sources: DataFrame, ingest_runs: DataFrame
) -> DataFrame:
    """Return each posting's first listing time, removal time and relisting count for full-snapshot sources.

    `removed_at` is the time of the first snapshot after the posting was last seen, or null if it is still listed.
    """
    snapshot_sources = sources.filter(F.col("kind").isin(*COMPLETE_SNAPSHOT_KINDS))
    runs = _get_loaded_runs(
        records, manifests.join(snapshot_sources, "source", "left_semi"), ingest_runs
    )
    snapshots = checkpoint(
        with_preceding_sum(
            runs, "number", F.lit(1), ["source"], RUN_ORDER, minute_bucket("run_after")
        )
    )
    snapshot_index = F.col("number")
    next_snapshots = snapshots.select(
        "source",
        (snapshot_index - 1).alias("last"),
        F.col("run_after").alias("removed_at"),
    )
    return (
        records.select(*RUN_KEY, "source_job_id")
        .dropna()
        .distinct()
        .join(snapshots, RUN_KEY)
        .withColumn(
            "step",
            snapshot_index
            - F.lag(snapshot_index).over(
                Window.partitionBy(*POSTING_KEY).orderBy(snapshot_index)
            ),
        )
        .groupBy(*POSTING_KEY)
        .agg(
            F.min("run_after").alias("listed_at"),
            F.count("*").alias("snapshots"),
            F.count_if(F.col("step") > 1).alias("relistings"),
            F.max(snapshot_index).alias("last"),
        )
        .join(next_snapshots, ["source", "last"], "left")
        .select(*POSTING_KEY, "listed_at", "removed_at", "snapshots", "relistings")
    )


def _posting_window() -> WindowSpec:
    return Window.partitionBy(*POSTING_KEY).orderBy("sighting")


def _get_observations_with_previous(
    records: DataFrame, manifests: DataFrame
) -> DataFrame:
    """Return each posting's latest row per run as `sighting`, with its prior observation as `previous`.

    Rows are deduplicated within each run first, so a window partition holds one narrow row per run of one source.
    """
    return (
        committed(records.dropna(subset="source_job_id"), manifests)
        .groupBy(*POSTING_KEY, "run_id")
        .agg(F.max(F.struct(*FETCH_ORDER, "record_sha256")).alias("sighting"))
        .select(
            *POSTING_KEY,
            "sighting",
            F.lag("sighting").over(_posting_window()).alias("previous"),
        )
    )


def detect_content_changes(records: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return each change to a posting's content between runs, with the changed fields."""
    change_columns = {
        "later_run_id": F.col("sighting.run_id"),
        "previous_run_id": F.col("previous.run_id"),
        "old_sha256": F.col("previous.record_sha256"),
        "new_sha256": F.col("sighting.record_sha256"),
    }
    before_after_rows = (
        _get_observations_with_previous(records, manifests)
        .withColumns(change_columns)
        .filter(F.col("old_sha256") != F.col("new_sha256"))
        .select(
            *POSTING_KEY, *change_columns, F.inline(F.array("previous", "sighting"))
        )
    )
    is_later = F.col("run_id") == F.col("later_run_id")
    return (
        with_record_json(before_after_rows, records)
        .groupBy(*POSTING_KEY, *change_columns)
        .agg(
            F.min_by("record_json", is_later).alias("old_json"),
            F.max_by("record_json", is_later).alias("new_json"),
        )
        .select(
            *POSTING_KEY,
            *change_columns,
            changed_fields("old_json", "new_json").alias("changed_fields"),
        )
        .withColumnRenamed("later_run_id", "run_id")
    )


def versions(records: DataFrame, manifests: DataFrame) -> DataFrame:
    """Build each posting's SCD Type 2 history, with one record per version and contiguous validity intervals."""
    ordered_window = _posting_window()
    unbounded_window = Window.partitionBy(*POSTING_KEY)
    version_starts = (
        _get_observations_with_previous(records, manifests)
        .withColumn("number", F.row_number().over(ordered_window))
        .withColumns(
            {
                "total": F.count("*").over(unbounded_window),
                "last_seen": F.max("sighting.extracted_at").over(unbounded_window),
            }
        )
        .filter(
            ~F.col("sighting.record_sha256").eqNullSafe(F.col("previous.record_sha256"))
        )
    )
    version_intervals = version_starts.select(
        *POSTING_KEY,
        "sighting.*",
        F.row_number().over(ordered_window).alias("version_number"),
        F.col("sighting.extracted_at").alias("valid_from"),
        F.lead("sighting.extracted_at").over(ordered_window).alias("valid_to"),
        F.coalesce(
            F.lead("previous.extracted_at").over(ordered_window), "last_seen"
        ).alias("last_seen_at"),
        (
            F.coalesce(F.lead("number").over(ordered_window), F.col("total") + 1)
            - F.col("number")
        ).alias("runs"),
    )
    return with_record_json(version_intervals, records).select(
        *POSTING_KEY,
        "version_number",
        "record_sha256",
        "valid_from",
        "valid_to",
        "last_seen_at",
        "runs",
        "record_json",
    )


def find_backdated_postings(
    records: DataFrame, manifests: DataFrame, sources: DataFrame, ingest_runs: DataFrame
) -> DataFrame:
    """Find late-arriving postings from cursor sources, first seen with a publish time below the high watermark.

    Postings flagged `beyond_overlap` were captured only by chance; a high count means the overlap is too short.
    """
    cursor_sources = sources.filter(F.col("kind") == "cursor").select(
        "source", "overlap_seconds"
    )
    runs = (
        manifests.select(*RUN_KEY)
        .join(cursor_sources, "source")
        .join(ingest_runs.select("run_id", "run_after"), "run_id")
    )
    order_columns = [*RUN_ORDER, "request_seq", "record_index"]
    publish_times = checkpoint(
        with_fields(records.join(with_known_size(runs), RUN_KEY))
        .withColumn("published", as_number(field(F.col("fields"), "pubDate")))
        .dropna(subset="published")
        .select(*POSTING_KEY, *order_columns, "overlap_seconds", "published")
    )
    run_max_times = publish_times.groupBy(*RUN_KEY, "run_after", "overlap_seconds").agg(
        F.max("published").alias("high")
    )
    watermarks = with_preceding_max(
        run_max_times,
        "mark",
        F.col("high"),
        ["source"],
        RUN_ORDER,
        minute_bucket("run_after"),
    )
    seconds_behind = F.col("mark") - F.col("published")
    return (
        publish_times.dropna(subset="source_job_id")
        .groupBy(*POSTING_KEY)
        .agg(F.min(F.struct(*order_columns, "published")).alias("first"))
        .select(*POSTING_KEY, "first.run_id", "first.published")
        .join(watermarks, RUN_KEY)
        .filter(F.col("published") < F.col("mark"))
        .withColumns(
            {
                "seconds_behind": seconds_behind,
                "beyond_overlap": seconds_behind > F.col("overlap_seconds"),
            }
        )
        .select(*POSTING_KEY, "run_id", "seconds_behind", "beyond_overlap")
    )
