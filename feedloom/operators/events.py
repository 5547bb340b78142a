"""Build metrics, summaries and failure reports from the stage event log.

Stages report their metrics as small JSON patches, which are merged per field with last-write-wins
semantics. The merge is a max over event order, so it supports partial aggregation and is unaffected
by duplicate or out-of-order events.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.execution import prepare_for_skew_join
from feedloom.functions.binding import lookup, with_computed_column
from feedloom.functions.json_text import serialize_field
from feedloom.functions.json_values import (
    as_integer,
    as_string,
    as_strings,
    field,
    parse_json_fields,
)
from feedloom.functions.times import seconds_between, utc_date
from feedloom.model import (
    EVENT_ORDER,
    SUCCESS_STATUSES,
    RUN_KEY,
    STAGE_TIMEOUT_MINUTES,
    STAGE_ATTEMPT_KEY,
)
from feedloom.sources.schemas import VALIDATION_TYPE

# Non-retryable error types. All other types, including unknown ones, are retryable.
PERMANENT_ERRORS = (
    "PermanentIngestionError",
    "PermanentHttpError",
    "InvalidCursorError",
    "ValidationError",
)
DEFAULT_ERROR_MESSAGE = "task failed without an exception (killed or timed out)"
MAX_MESSAGE_LENGTH = 2000

# Counters summed across sources for each scheduler run, followed by the other metrics a run reports.
SUMMED_COUNTERS = [
    "requests_made",
    "records_received",
    "records_written",
    "bytes_written",
]
OTHER_COUNTERS = [
    "http_retries",
    "pages_fetched",
    "bytes_received",
    "new_records",
    "previously_seen_records",
]
TEXT_METRICS = ["stage", "not_modified_reason", "state_commit"]


def truncated_error_message() -> Column:
    """Return the event's error message, truncated to fit in a state row."""
    return F.substring(
        F.coalesce("error_message", F.lit(DEFAULT_ERROR_MESSAGE)), 1, MAX_MESSAGE_LENGTH
    )


def stage_timeout_seconds() -> Column:
    """Return the per-attempt timeout for the row's stage, or null for an unknown stage."""
    return lookup(STAGE_TIMEOUT_MINUTES, F.col("stage")) * 60


def _event_sort_key() -> Column:
    return F.struct(*EVENT_ORDER)


def with_patch_fields(events: DataFrame) -> DataFrame:
    """Add `patch_fields`, the parsed form of each event's patch."""
    return with_computed_column(events, "patch_fields", parse_json_fields("patch"))


def last_patched_value(
    name: str, parse: Callable[[Column], Column] = as_integer
) -> Column:
    """Aggregate to the value in the latest patch that sets `name`, even to null. Requires `with_patch_fields`."""
    value = field(F.col("patch_fields"), name)
    return F.max_by(parse(value), F.when(value.isNotNull(), _event_sort_key())).alias(
        name
    )


def merge_patch_fields(events: DataFrame) -> DataFrame:
    """Return the latest event, its value as JSON and text, and the write count for each run and patched field."""
    patches = (
        events.select(*RUN_KEY, *EVENT_ORDER, "patch").dropna(subset="patch").distinct()
    )
    latest = (
        patches.select(
            "*", F.explode(parse_json_fields("patch")).alias("field_name", "value")
        )
        .groupBy(*RUN_KEY, "field_name")
        .agg(
            F.max_by(F.struct(*EVENT_ORDER, "patch", "value"), _event_sort_key()).alias(
                "winner"
            ),
            F.count("*").alias("writes"),
        )
        .select(*RUN_KEY, "field_name", "winner.*", "writes")
        .withColumn(
            "field_json",
            serialize_field(
                F.col("patch"), F.col("field_name"), F.col("value"), spaced=False
            ),
        )
    )
    text = F.coalesce(as_string(F.col("value")), F.nullif("field_json", F.lit("null")))
    return latest.select(
        *RUN_KEY,
        "field_name",
        text.alias("field_value"),
        "event_id",
        "writes",
        "event_at",
        "field_json",
    )


def metric_documents(updates: DataFrame, existing: DataFrame) -> DataFrame:
    """Upsert `merge_patch_fields` output into each run's document, returning JSON `metrics` and lineage in `fields`."""
    entry_columns = [*EVENT_ORDER, "field_name", "field_json"]

    def to_json_member(entry: Column) -> Column:
        quoted_name = F.regexp_replace(
            F.to_json(F.array(entry["field_name"])), r"^\[|\]\z", ""
        )
        return F.concat(quoted_name, F.lit(":"), entry["field_json"])

    json_members = F.array_join(
        F.array_sort(F.transform("fields", to_json_member)), ","
    )
    return (
        updates.select(*RUN_KEY, F.struct(*entry_columns).alias("written"))
        .union(existing.select(*RUN_KEY, F.explode("fields")))
        .groupBy(*RUN_KEY, "written.field_name")
        .agg(F.max("written").alias("winner"))
        .groupBy(*RUN_KEY)
        .agg(F.sort_array(F.collect_list("winner")).alias("fields"))
        .withColumn("metrics", F.concat(F.lit("{"), json_members, F.lit("}")))
    )


def _parse_status_counts(value: Column) -> Column:
    entries = F.sort_array(F.map_entries(value.try_cast("map<string,bigint>")))
    return entries.cast("array<struct<label:string,attempts:bigint>>")


def _parse_patched_error(value: Column) -> Column:
    """Parse a patch's error, filling in missing fields from its event."""
    parsed = value.try_cast("struct<stage:string,type:string,message:string>")
    error_type = F.coalesce(parsed["type"], "error_type")
    error = F.struct(
        F.coalesce(parsed["stage"], "stage").alias("stage"),
        error_type.alias("type"),
        (~error_type.isin(*PERMANENT_ERRORS).eqNullSafe(True)).alias("retryable"),
        F.coalesce(
            F.substring(parsed["message"], 1, MAX_MESSAGE_LENGTH),
            truncated_error_message(),
        ).alias("message"),
        "try_number",
        F.col("event_at").alias("at"),
    )
    return F.when(parsed.isNotNull(), error)


def run_metrics(events: DataFrame) -> DataFrame:
    """Return each run's status, duration, counters, latest error and validation report, and attempt history.

    The status is the latest one reported in a patch, unless work continued afterwards: a new attempt resets
    any non-success status to "running", and any later patch does the same for "up_for_retry".
    """
    fields = F.col("patch_fields")
    status = F.col("status")
    stage = F.col("stage")
    reported = F.col("reported")
    attempt = F.struct(
        "stage", "status", "try_number", F.col("event_at").alias("at"), "error_type"
    )
    runs = (
        with_patch_fields(events)
        .withColumn("reported", as_string(field(fields, "status")))
        .groupBy(*RUN_KEY)
        .agg(
            F.max(
                F.when(
                    reported.isNotNull(),
                    F.struct(_event_sort_key().alias("place"), reported),
                )
            ).alias("report"),
            F.max(F.when(status == "running", _event_sort_key())).alias("last_start"),
            F.max(F.when(F.size(fields) > 0, _event_sort_key())).alias("last_patch"),
            F.min(
                F.when((stage == "extract") & (status == "running"), F.col("event_at"))
            ).alias("started_at"),
            F.max(
                F.when(
                    (stage == "commit_state") & (status == "success"), F.col("event_at")
                )
            ).alias("completed_at"),
            *(last_patched_value(name) for name in SUMMED_COUNTERS + OTHER_COUNTERS),
            *(last_patched_value(name, as_string) for name in TEXT_METRICS),
            last_patched_value("http_status_counts", _parse_status_counts),
            last_patched_value("warnings", as_strings),
            last_patched_value(
                "validation", lambda value: value.try_cast(VALIDATION_TYPE)
            ),
            last_patched_value("error", _parse_patched_error),
            F.sort_array(
                F.collect_set(F.struct(*EVENT_ORDER, attempt.alias("attempt")))
            )["attempt"].alias("attempts"),
            F.max("event_at").alias("updated_at"),
        )
    )
    last_status = F.col("report.reported")
    status_sort_key = F.col("report.place")
    was_restarted = ~last_status.isin(*SUCCESS_STATUSES) & (
        F.col("last_start") >= status_sort_key
    )
    was_retried = (last_status == "up_for_retry") & (
        F.col("last_patch") > status_sort_key
    )
    return runs.withColumns(
        {
            "status": F.when(
                last_status.isNull() | was_restarted | was_retried, "running"
            ).otherwise(last_status),
            "duration_seconds": seconds_between("started_at", "completed_at"),
        }
    ).drop("report", "last_start", "last_patch")


def run_summaries(ingest_runs: DataFrame, events: DataFrame) -> DataFrame:
    """Return each scheduler run's overall status and totals. Sources without a success status count as failed."""
    source_metrics = (
        with_patch_fields(events)
        .groupBy(*RUN_KEY)
        .agg(
            last_patched_value("status", as_string),
            *(last_patched_value(name) for name in SUMMED_COUNTERS),
        )
        .fillna({"status": "running"})
        .withColumn("started", F.lit(True))
    )
    exploded_source = F.explode_outer(
        F.array_distinct(F.array_compact("sources"))
    ).alias("source")
    scheduled_sources = ingest_runs.select(
        "run_id", utc_date("run_after").alias("ingestion_date"), exploded_source
    )

    source = F.col("source")
    status = F.coalesce("status", F.lit("not_started"))
    failed_source = F.when(~status.isin(*SUCCESS_STATUSES), source)
    num_failed = F.count(failed_source)
    num_sources = F.count(source)
    run_status = (
        F.when(num_failed == 0, "succeeded")
        .when(num_failed == num_sources, "failed")
        .otherwise("partially_failed")
    )
    statuses = F.sort_array(
        F.collect_list(F.when(source.isNotNull(), F.struct(source, status)))
    )
    return (
        scheduled_sources.join(source_metrics, RUN_KEY, "left")
        .groupBy("run_id", "ingestion_date")
        .agg(
            run_status.alias("status"),
            F.sort_array(F.collect_list(failed_source)).alias("failed_sources"),
            (num_sources - F.count("started")).alias("not_started"),
            *(F.zeroifnull(F.sum(name)).alias(name) for name in SUMMED_COUNTERS),
            F.map_from_entries(statuses).alias("source_statuses"),
        )
    )


def collect_run_attempts(events: DataFrame) -> DataFrame:
    """Collect each run's events into an ordered list and count its retries, failures and skips."""
    entry = F.struct("stage", "try_number", "status", "event_at").alias("entry")
    status = F.col("entry.status")
    return (
        events.select(*RUN_KEY, *EVENT_ORDER, entry)
        .distinct()
        .groupBy(*RUN_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct(*EVENT_ORDER, "entry")))[
                "entry"
            ].alias("attempts"),
            F.count_if(status == "up_for_retry").alias("retries"),
            F.count_if(status == "failed").alias("failures"),
            F.count_if(status == "skipped_already_committed").alias("skips"),
        )
    )


def count_errors_by_type(events: DataFrame) -> DataFrame:
    """Count errors by source, stage and type, including how many were recovered by a later attempt of the stage."""
    status = F.col("status")
    errors = events.filter(status.isin("failed", "up_for_retry")).fillna(
        {"error_type": "Unknown"}
    )
    successes = (
        events.filter(status == "success")
        .groupBy(*RUN_KEY, "stage")
        .agg(F.max(_event_sort_key()).alias("last_success"))
    )
    return (
        errors.select(
            *RUN_KEY,
            *EVENT_ORDER,
            "stage",
            "status",
            "error_type",
            truncated_error_message().alias("message"),
        )
        .distinct()
        .join(prepare_for_skew_join(successes), [*RUN_KEY, "stage"], "left")
        .groupBy("source", "stage", "error_type")
        .agg(
            (~F.col("error_type").isin(*PERMANENT_ERRORS)).alias("retryable"),
            F.count("*").alias("errors"),
            F.count_if(status == "failed").alias("final_failures"),
            F.count_if(F.col("last_success") > _event_sort_key()).alias("recovered"),
            F.max_by("message", _event_sort_key()).alias("last_message"),
        )
    )


def summarize_stage_durations(events: DataFrame) -> DataFrame:
    """Summarize durations by source and stage. Attempts missing a start or end event are counted but not timed."""
    is_start = F.col("status") == "running"
    seconds = F.col("seconds")
    start = F.min(F.when(is_start, F.col("event_at")))
    end = F.max(F.when(~is_start, F.col("event_at")))
    return (
        events.groupBy(*STAGE_ATTEMPT_KEY)
        .agg(F.when(end >= start, seconds_between(start, end)).alias("seconds"))
        .groupBy("source", "stage")
        .agg(
            F.count("*").alias("tries"),
            F.count(seconds).alias("timed_tries"),
            F.avg(seconds).alias("mean_seconds"),
            F.max(seconds).alias("max_seconds"),
            F.count_if(seconds > stage_timeout_seconds()).alias("over_limit"),
        )
    )
