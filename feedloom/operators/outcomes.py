"""Build the run outcomes and stage events for one pipeline pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.model import RUN_KEY, STAGES
from feedloom.operators.inventory import stored_bytes

# Metrics that each stage reports on success.
STAGE_METRICS = {
    "extract": [
        "requests_made",
        "http_retries",
        "http_status_counts",
        "pages_fetched",
        "bytes_received",
        "records_received",
        "not_modified_reason",
        "warnings",
    ],
    "validate": ["validation"],
    "load_bronze": [
        "records_written",
        "bytes_written",
        "new_records",
        "previously_seen_records",
    ],
    "commit_state": ["status", "state_commit", "error"],
}
# Metrics that a stage reports alongside its error on failure.
FAILURE_METRICS = {
    "extract": ["http_status_counts", "warnings", "validation"],
    "validate": ["validation"],
}


def _error() -> Column:
    """Return the stage, type and message of a run's error, or null if the run did not fail."""

    def build_error(
        stage: str, error_type: Column | str, message: Column | str
    ) -> Column:
        return F.struct(
            F.lit(stage).alias("stage"),
            F.lit(error_type).alias("type"),
            F.lit(message).alias("message"),
        )

    extract_error = build_error("extract", F.col("error_type"), F.col("reason"))
    validation_error = build_error(
        "validate", "ValidationError", F.concat_ws("; ", "validation.errors")
    )
    reserved_name_error = build_error(
        "load_bronze", "PersistenceError", "a provider field has a reserved name"
    )
    readback_error = build_error(
        "load_bronze", "PersistenceError", "the records did not read back as written"
    )
    return (
        F.when(F.isnotnull("state_commit"), None)
        .when(F.col("status") == "failed", extract_error)
        .when(F.col("validation.verdict") != "valid", validation_error)
        .when(F.col("has_reserved_names"), reserved_name_error)
        .otherwise(readback_error)
    )


def build_run_outcomes(
    extracted: DataFrame, reports: DataFrame, manifests: DataFrame, commits: DataFrame
) -> DataFrame:
    """Return one row per extracted run with its validation, load and commit results."""
    report_columns = (
        "verdict",
        "records",
        "missing_ids",
        "duplicate_ids",
        "errors",
        "warnings",
    )
    validation = F.struct(
        (F.col("verdict") == "valid").alias("ok"), *report_columns
    ).alias("validation")
    load_metrics = manifests.withColumn("bytes_written", stored_bytes()).select(
        *RUN_KEY, *STAGE_METRICS["load_bronze"]
    )
    commit_results = commits.select(
        *RUN_KEY,
        F.col("outcome").alias("state_commit"),
        F.col("status").alias("ending"),
    )
    has_state_commit = F.isnotnull("state_commit")
    return (
        extracted.join(
            reports.select(*RUN_KEY, "batch", "has_reserved_names", validation),
            [*RUN_KEY, "batch"],
            "left",
        )
        .join(load_metrics, RUN_KEY, "left")
        .join(commit_results, RUN_KEY, "left")
        .withColumns(
            {
                "error": _error(),
                "status": F.coalesce("ending", F.lit("failed")),
                "pages_fetched": F.size("requests"),
                "not_modified_reason": F.when(
                    F.col("ending") == "not_modified", F.col("reason")
                ),
                "records_written": F.when(
                    has_state_commit, F.zeroifnull("records_written")
                ),
                "bytes_written": F.when(
                    has_state_commit, F.zeroifnull("bytes_written")
                ),
                "state_version": F.col("state_version_before")
                + has_state_commit.cast("int"),
            }
        )
        .withColumn("failed_stage", F.col("error.stage"))
    )


def _stage_start_end_events(stage: str, start: Column, end: Column) -> list[Column]:
    stage_name = F.lit(stage).alias("stage")
    has_failed = F.col("failed_stage") == stage
    json_options = {"ignoreNullFields": "false"}
    success_json = F.to_json(F.struct(stage_name, *STAGE_METRICS[stage]), json_options)
    failure_json = F.to_json(
        F.struct(stage_name, "status", "error", *FAILURE_METRICS.get(stage, ())),
        json_options,
    )
    return [
        F.struct(stage_name, F.lit("running"), start, F.lit(None)),
        F.struct(
            stage_name,
            F.when(has_failed, "failed").otherwise("success"),
            end,
            F.when(has_failed, failure_json).otherwise(success_json),
        ),
    ]


def stage_events(outcomes: DataFrame, stage_end_micros: Sequence[int]) -> DataFrame:
    """Build start and end events for every stage reached by each run from `build_run_outcomes`."""
    # Space events at least one microsecond apart so that sorting by timestamp preserves their order.
    events, end = [], F.unix_micros("started_at")
    for stage, micros in zip(STAGES, stage_end_micros, strict=True):
        start = end + 1
        end = F.greatest(F.lit(micros), end + 2)
        events += _stage_start_end_events(stage, start, end)

    stages_reached = F.coalesce(
        F.array_position(F.lit(list(STAGES)), F.col("failed_stage")), F.lit(len(STAGES))
    )
    emitted_events = F.inline(F.slice(F.array(*events), 1, stages_reached * 2)).alias(
        "stage", "status", "micros", "patch"
    )
    error = F.when(F.col("status") == "failed", F.col("error"))
    return outcomes.select(
        *RUN_KEY, "batch", "try_number", "error", emitted_events
    ).withColumns(
        {
            "event_id": F.xxhash64(*RUN_KEY, "batch", "stage", "status"),
            "event_at": F.timestamp_micros("micros"),
            "logged_at": F.timestamp_micros(
                F.greatest("micros", F.lit(stage_end_micros[-1]))
            ),
            "error_type": error["type"],
            "error_message": error["message"],
        }
    )
