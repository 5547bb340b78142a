"""Data quality checks between the raw archive and the record files.

The checks verify that extraction succeeded and that the payload matches the job board's expected
schema. Unknown fields are always allowed, and duplicate ids are reported but kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.execution import checkpoint
from feedloom.functions.json_values import field, is_missing
from feedloom.functions.records import exceeds_missing_tolerance, find_reserved_fields
from feedloom.model import REQUEST_KEY, RUN_KEY
from feedloom.operators.pages import explode_records, with_job_ids, with_decoded_content
from feedloom.operators.skew import with_request_position


def _required_names() -> Column:
    return F.array_distinct(F.array_compact("required_fields"))


def _count_missing(name: Column) -> Column:
    return F.array_size(
        F.filter("records", lambda fields: is_missing(field(fields, name)))
    )


def missing_counts() -> Column:
    """Return a page's missing-value counts: the job id first, then each required field. Requires `with_job_ids`."""
    missing_id_count = F.array_size(F.filter("job_ids", F.isnull))
    return F.concat(
        F.array(missing_id_count),
        F.transform(F.array_compact("required_fields"), _count_missing),
    )


def has_reserved_names() -> Column:
    """Check whether any record in a parsed page has a field that would overwrite a metadata column."""
    return F.exists(
        "records", lambda fields: F.size(find_reserved_fields(fields)) > 0
    ).alias("has_reserved_names")


def find_missing_fields(pages: DataFrame) -> DataFrame:
    """Given valid pages, report each run's required fields with missing values, with count, ratio and severity."""
    missing = F.col("missing")
    records = F.col("records")
    counts = F.transform(
        _required_names(), lambda name: F.struct(name, _count_missing(name))
    )
    return (
        pages.select(
            *RUN_KEY, "record_count", F.inline(counts).alias("field_name", "missing")
        )
        .groupBy(*RUN_KEY, "field_name")
        .agg(F.sum(missing).alias("missing"), F.sum("record_count").alias("records"))
        .filter(missing > 0)
        .withColumn("ratio", missing / records)
        .withColumn(
            "severity",
            F.when(exceeds_missing_tolerance(missing, records), "error").otherwise(
                "warning"
            ),
        )
    )


def reserved_fields(pages: DataFrame) -> DataFrame:
    """Given valid pages, report each run's provider fields that use a reserved name, with their first occurrence."""
    return (
        explode_records(pages)
        .select(
            *REQUEST_KEY,
            "record_index",
            F.explode(find_reserved_fields(F.col("fields"))).alias("field_name"),
        )
        .groupBy(*RUN_KEY, "field_name")
        .agg(
            F.count("*").alias("records"),
            F.min(F.struct("seq", "record_index")).alias("first"),
        )
        .withColumns(
            {
                "first_seq": F.col("first.seq"),
                "first_index": F.col("first.record_index"),
            }
        )
        .drop("first")
    )


def _find_mismatched_responses(
    responses: DataFrame, extractions: DataFrame
) -> DataFrame:
    """Match responses, ordered by `seq`, to the extraction's requests by position and report mismatches."""
    entries = extractions.select(
        *RUN_KEY, F.posexplode("requests.body_sha256").alias("index", "recorded_sha256")
    )
    hash_matches = (F.col("actual_sha256") == F.col("recorded_sha256")).eqNullSafe(True)
    findings = F.array(
        F.when(F.col("status") != 200, "bad_status"),
        F.when(~hash_matches, "body_differs"),
    )
    return (
        with_request_position(responses.select(*REQUEST_KEY, "status", "actual_sha256"))
        .join(entries.withColumn("place", F.col("index") + 1), [*RUN_KEY, "place"])
        .select(
            *REQUEST_KEY,
            "status",
            F.explode(F.array_compact(findings)).alias("finding"),
        )
    )


def reconcile_archive(
    archived: DataFrame, extractions: DataFrame, manifests: DataFrame
) -> DataFrame:
    """Report all discrepancies between each uncommitted run's archive and its extraction record.

    Run-level findings have seq 0 and suppress that run's response-level findings.
    """
    hashed = with_decoded_content(archived).select(
        *REQUEST_KEY, "status", "actual_sha256"
    )
    responses = checkpoint(hashed).join(manifests, RUN_KEY, "left_anti")
    uncommitted = extractions.join(manifests, RUN_KEY, "left_anti")
    runs = (
        responses.groupBy(*RUN_KEY)
        .count()
        .join(uncommitted, RUN_KEY, "full")
        .filter(F.col("count").isNotNull() | (F.col("status") == "fetched"))
        .withColumns(
            {
                "archived": F.zeroifnull("count"),
                "recorded": F.array_size("requests").cast("bigint"),
            }
        )
        .select(*RUN_KEY, "archived", "recorded")
    )
    finding = F.when(F.col("recorded").isNull(), "no_extraction").when(
        F.col("archived") != F.col("recorded"), "count_differs"
    )
    run_findings = runs.select(
        *RUN_KEY,
        F.lit(0).alias("seq"),
        finding.alias("finding"),
        "archived",
        "recorded",
    )
    response_findings = _find_mismatched_responses(responses, uncommitted).join(
        runs.filter(finding.isNull()), RUN_KEY
    )
    return run_findings.dropna(subset="finding").unionByName(
        response_findings.drop("status")
    )


def _collect_ordered_messages(message: Column, *order_by: str) -> Column:
    """Aggregate non-null messages into an array sorted by `order_by`."""
    entry = F.when(message.isNotNull(), F.struct(*order_by, message.alias("message")))
    return F.sort_array(F.collect_list(entry))["message"]


def _build_missing_field_messages(pages: DataFrame) -> DataFrame:
    """Build each run's error and warning messages for missing job ids and required fields."""
    missing = F.col("missing")
    records = F.col("records")
    percent = F.bround((missing * 100).cast("decimal(20,0)") / records, 1).cast(
        "string"
    )
    message = F.format_string(
        "%s missing on %d/%d records (%s%%)", "label", missing, records, percent
    )
    error_message = F.concat(message, F.lit(" — provider schema may have changed"))
    is_error = exceeds_missing_tolerance(missing, records)
    return (
        pages.select(
            *RUN_KEY,
            "record_count",
            F.posexplode(F.arrays_zip("labels", "missing")).alias("place", "field"),
        )
        .groupBy(*RUN_KEY, "place", F.col("field.labels").alias("label"))
        .agg(
            F.sum("field.missing").alias("missing"),
            F.sum("record_count").alias("records"),
        )
        .filter(missing > 0)
        .groupBy(*RUN_KEY)
        .agg(
            _collect_ordered_messages(F.when(is_error, error_message), "place").alias(
                "field_errors"
            ),
            _collect_ordered_messages(F.when(~is_error, message), "place").alias(
                "field_warnings"
            ),
        )
    )


def summarize_pages(pages: DataFrame, *extra_columns: str) -> DataFrame:
    """Reduce `parse_archived` rows to the columns that `build_validation_reports` needs, plus `extra_columns`."""
    labels = F.transform(
        F.array_compact("required_fields"),
        lambda name: F.format_string("required field '%s'", name),
    )
    base_columns = [
        *REQUEST_KEY,
        "status",
        "body_bytes",
        "actual_sha256",
        "intact",
        "parse_error",
        "record_count",
    ]
    return with_job_ids(pages).select(
        *dict.fromkeys([*base_columns, *extra_columns]),
        F.array_compact("job_ids").alias("ids"),
        F.array_prepend(
            labels, F.format_string("identity field '%s'", "id_field")
        ).alias("labels"),
        missing_counts().alias("missing"),
        has_reserved_names(),
    )


def _compute_run_metrics(extractions: DataFrame, pages: DataFrame) -> DataFrame:
    """Compute the validation metrics for each run that has responses."""
    totals = pages.groupBy(*RUN_KEY).agg(
        F.count("*").alias("responses"),
        F.sum("body_bytes").alias("responses_bytes"),
        F.min(F.when(~F.col("intact"), F.col("seq"))).alias("first_corrupt"),
        F.min_by("parse_error", F.when(F.isnotnull("parse_error"), F.col("seq"))).alias(
            "first_parse_error"
        ),
        F.sum("record_count").alias("records"),
        F.sum(F.array_size("ids")).alias("ids"),
        F.bool_or("has_reserved_names").alias("has_reserved_names"),
    )
    distinct_ids = (
        pages.select(*RUN_KEY, F.explode("ids"))
        .distinct()
        .groupBy(*RUN_KEY)
        .agg(F.count("*").alias("distinct_ids"))
    )
    mismatch_message = F.when(
        F.col("finding") == "bad_status",
        F.format_string("Request #%d archived with HTTP %d", "seq", "status"),
    ).otherwise(
        F.format_string("Request #%d body differs from the extraction record", "seq")
    )
    mismatches = _find_mismatched_responses(pages, extractions).groupBy(*RUN_KEY)
    return (
        totals.join(distinct_ids, RUN_KEY, "left")
        .join(
            mismatches.agg(
                _collect_ordered_messages(mismatch_message, "seq", "finding").alias(
                    "mismatches"
                )
            ),
            RUN_KEY,
            "left",
        )
        .join(_build_missing_field_messages(pages), RUN_KEY, "left")
    )


def _format_message(template: str, *values: Column | str) -> Column:
    return F.array(F.format_string(template, *values))


def _concat_non_null_arrays(*arrays: Column | str) -> Column:
    return F.flatten(F.array_compact(F.array(*arrays)))


def _archive_checks() -> list[tuple[str, Column, Column]]:
    """Return ordered archive readability checks as (verdict, condition, messages). Only the first failure is reported."""
    responses = F.col("responses")
    expected_count = F.size("requests")
    checksum_error = _format_message(
        "Archived body for request #%d failed its SHA-256 check", "first_corrupt"
    )
    count_error = _format_message(
        "Raw archive holds %d responses, extraction recorded %d",
        responses,
        expected_count,
    )
    parse_error = _format_message(
        "Archived response no longer parses: %s", "first_parse_error"
    )
    return [
        (
            "archive_missing",
            responses.isNull(),
            _format_message("Raw archive is missing; re-run extract"),
        ),
        ("archive_corrupt", F.isnotnull("first_corrupt"), checksum_error),
        ("archive_mismatch", responses != expected_count, count_error),
        ("archive_mismatch", F.isnotnull("mismatches"), F.col("mismatches")),
        ("parse_error", F.isnotnull("first_parse_error"), parse_error),
    ]


def _record_checks() -> list[tuple[str, Column, Column]]:
    """Return the checks for parsed records. The first failure sets the verdict, and all failures add messages."""
    records = F.col("records")
    expected_count = F.col("records_received")
    count_error = _format_message(
        "Parsed %d records from the archive but extraction counted %d",
        records,
        expected_count,
    )
    return [
        ("count_mismatch", records != expected_count, count_error),
        (
            "no_records",
            records == 0,
            _format_message("Extraction fetched data but produced zero records"),
        ),
        ("fields_missing", F.array_size("field_errors") > 0, F.col("field_errors")),
    ]


def build_validation_reports(extractions: DataFrame, pages: DataFrame) -> DataFrame:
    """Build a report for each fetched run's extraction, with its verdict, counts, errors and warnings.

    `extractions` must include the source's `id_field`. `pages` is the materialized `summarize_pages` output for the runs.
    """
    archive_checks = _archive_checks()
    record_checks = _record_checks()
    archive_errors = F.coalesce(
        *(F.when(failed, messages) for _, failed, messages in archive_checks)
    )
    verdict = F.coalesce(
        *(F.when(failed, name) for name, failed, _ in archive_checks + record_checks),
        F.lit("valid"),
    )
    errors = F.coalesce(
        "unreadable",
        _concat_non_null_arrays(
            *(F.when(failed, messages) for _, failed, messages in record_checks)
        ),
    )
    is_readable = F.isnull("unreadable")
    duplicate_count = F.col("ids") - F.zeroifnull("distinct_ids")
    duplicate_warning = _format_message(
        "%d duplicate '%s' values within this run (kept as received; deduplication belongs to Silver)",
        duplicate_count,
        "id_field",
    )
    warnings = _concat_non_null_arrays(
        F.when(is_readable, F.col("field_warnings")),
        F.when(is_readable & (duplicate_count > 0), duplicate_warning),
    )
    run_metrics = extractions.join(
        _compute_run_metrics(extractions, pages), RUN_KEY, "left"
    ).withColumn("unreadable", archive_errors)
    return run_metrics.select(
        *RUN_KEY,
        "batch",
        verdict.alias("verdict"),
        F.zeroifnull("responses").alias("responses"),
        "responses_bytes",
        F.when(is_readable, F.col("records")).alias("records"),
        F.when(is_readable, F.col("records") - F.col("ids")).alias("missing_ids"),
        F.when(is_readable, duplicate_count).alias("duplicate_ids"),
        F.when(is_readable, F.col("has_reserved_names")).alias("has_reserved_names"),
        errors.alias("errors"),
        warnings.alias("warnings"),
    )


def messages(reports: DataFrame) -> DataFrame:
    """Explode reports into one row per error or warning, numbered from 1 within each run and severity."""
    by_severity = F.create_map(F.lit("error"), "errors", F.lit("warning"), "warnings")
    message_arrays = reports.select(
        *RUN_KEY, F.explode(by_severity).alias("severity", "messages")
    )
    exploded = message_arrays.select(
        *RUN_KEY, "severity", F.posexplode("messages").alias("position", "message")
    )
    return exploded.withColumn("position", F.col("position") + 1)
