"""Derive each run's extraction result and proposed state from the fetch log.

Response bodies are parsed map-side and reduced to a small summary of metrics and hashes. The summaries
are then collected into one row per run, as they will appear in its hand-off, and evaluated.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.execution import checkpoint, repartition_by_request
from feedloom.functions import http, verdicts
from feedloom.functions.binding import let, lookup, with_computed_column
from feedloom.functions.incremental import parse_state, serialize_state, sweep_watermark
from feedloom.functions.json_values import as_number, field
from feedloom.functions.times import utc_date
from feedloom.model import ATTEMPT_KEY, RUN_KEY, RUN_ORDER
from feedloom.operators import traffic, validation
from feedloom.operators.pages import with_job_ids
from feedloom.operators.skew import scan_state_by_key, with_request_position

RUN_SETTINGS = [
    "kind",
    "run_after",
    "full_refresh",
    "max_pages",
    "lookback_hours",
    "overlap_seconds",
]

# Maps each extraction failure reason to the error type that is logged.
ERROR_TYPES = {
    "format_error": "ResponseFormatError",
    "schema_error": "SchemaError",
    "empty": "EmptyResponseError",
    "rate_limited": "RateLimitedError",
    "transient": "TransientHttpError",
    "permanent": "PermanentHttpError",
    "cursor_rejected": "InvalidCursorError",
}


def get_logged_runs(
    fetch_log: DataFrame, sources: DataFrame, ingest_runs: DataFrame
) -> DataFrame:
    """Return the distinct runs in the fetch log, joined with their source and scheduler run settings."""
    return (
        fetch_log.select(*RUN_KEY)
        .distinct()
        .join(sources, "source")
        .join(ingest_runs.drop("sources"), "run_id")
    )


def summarize_attempts(
    fetch_log: DataFrame,
    runs: DataFrame,
    with_rss: bool = True,
    with_checks: bool = False,
) -> DataFrame:
    """Return one summary row per logged attempt of the materialized `runs`. `with_checks` adds validation metrics."""
    time_field = F.coalesce("shape.published_field", F.lit("pubDate"))
    published = F.transform(
        "records", lambda fields: as_number(field(fields, time_field))
    )
    checks = (
        [validation.missing_counts().alias("missing"), validation.has_reserved_names()]
        if with_checks
        else []
    )
    page = F.struct(
        *[
            "seq",
            "attempt",
            "status",
            "page_cursor",
            "feed",
            "next_cursor",
            "updated_epoch",
            "warning",
        ],
        F.when(F.col("status") == 200, F.col("parse_error"))
        .otherwise("http_error")
        .alias("error"),
        F.col("record_count").alias("records"),
        F.array_min("published").alias("oldest"),
        F.array_max("published").alias("newest"),
        traffic.body_hash().alias("body_sha256"),
        http.get_header("headers", "last-modified").alias("last_modified"),
        http.get_header("headers", "etag").alias("etag"),
        *checks,
    )
    settings = runs.select(
        *RUN_KEY, *RUN_SETTINGS, "shape", "id_field", "required_fields"
    )
    attempts = repartition_by_request(fetch_log.join(settings, RUN_KEY))
    parsed = with_job_ids(traffic.parse_attempts(attempts, with_rss)).withColumn(
        "published", published
    )
    size = traffic.body_size().alias("bytes")
    return checkpoint(
        parsed.select(
            *ATTEMPT_KEY,
            *RUN_SETTINGS,
            "status",
            "error_name",
            size,
            page.alias("page"),
        )
    )


def _is_cursor_rejected(page: Column) -> Column:
    return (
        (F.col("kind") == "cursor")
        & page["status"].eqNullSafe(400)
        & page["page_cursor"].isNotNull()
    )


def collect_run_pages(attempts: DataFrame, states: DataFrame) -> DataFrame:
    """Return one row per run with its settings, eligible `pages` and its source's stored `state`.

    A sweep uses at most max_pages responses, and a single-body snapshot only its first. If the saved
    cursor is rejected with HTTP 400, the sweep restarts from the first page, so that response is skipped.
    """
    kind, pages = F.col("kind"), F.col("pages")
    page_limit = F.when(kind == "cursor", F.greatest("max_pages", F.lit(1))).when(
        kind != "rss", 1
    )
    stored_states = states.select("source", "incremental", "state_version")
    return (
        with_request_position(traffic.answers(attempts, *RUN_SETTINGS, "page"))
        .filter(page_limit.isNull() | (F.col("place") - 1 <= page_limit))
        .groupBy(*RUN_KEY, *RUN_SETTINGS)
        .agg(F.sort_array(F.collect_list("page")).alias("pages"))
        .withColumn(
            "cursor_rejected", _is_cursor_rejected(pages[0]) & (F.size(pages) > 1)
        )
        .withColumn(
            "pages",
            F.slice(
                pages,
                F.col("cursor_rejected").cast("int") + 1,
                F.least(page_limit, F.size(pages)),
            ),
        )
        .join(stored_states, "source", "left")
        .withColumn(
            "state",
            _versioned_state(parse_state("incremental"), F.zeroifnull("state_version")),
        )
        .drop("incremental", "state_version")
    )


def _versioned_state(incremental: Column, version: Column) -> Column:
    return F.struct(incremental.alias("incremental"), version.alias("version"))


def propagate_source_state(runs: DataFrame, loading: bool) -> DataFrame:
    """Replace each run's stored state with the state produced by earlier runs of the same source.

    Failed runs do not advance the state. With `loading`, neither do runs that will fail record
    validation; this requires attempts summarized with `with_checks=True`.
    """

    def update_state(run: Column, state: Column) -> Column:
        def apply_result(result: Column) -> Column:
            succeeded = result["status"] != "failed"
            if loading:
                succeeded = succeeded & (
                    (result["status"] == "not_modified")
                    | verdicts.passes_record_checks(result["pages"])
                )
            return F.when(
                succeeded, _versioned_state(result["state"], state["version"] + 1)
            ).otherwise(state)

        return let(verdicts.judge(run, state["incremental"]), apply_result)

    return scan_state_by_key(
        runs, "source", RUN_ORDER, update_state, weight=F.size("pages")
    )


def _warnings(result: Column) -> Column:
    def format_page_warning(page: Column) -> Column:
        return F.concat(
            page["warning"], F.coalesce(F.concat(F.lit(": "), page["feed"]), F.lit(""))
        )

    run_warnings = F.array(
        F.when(F.col("cursor_rejected"), "cursor_rejected"),
        F.when(result["reason"] == "max_pages", "page_cap_reached"),
    )
    return F.array_compact(
        F.concat(run_warnings, F.transform(result["pages"], format_page_warning))
    )


def _error_type(result: Column) -> Column:
    def classify_page(page: Column) -> Column:
        status_outcome = http.classify_request_outcome(
            page["status"], F.col("kind"), wait_seconds=F.lit(0)
        )
        return F.when(_is_cursor_rejected(page), "cursor_rejected").otherwise(
            status_outcome
        )

    http_outcome = let(
        F.get(F.filter(result["pages"], lambda page: page["error"].isNotNull()), 0),
        classify_page,
    )
    return lookup(
        ERROR_TYPES,
        F.when(result["reason"] == "http_error", http_outcome).otherwise(
            result["reason"]
        ),
    )


@lru_cache(maxsize=1)
def judging_rules(_: SparkSession) -> tuple[Column, list[Column]]:
    """Build the `verdict` expression and its derived columns. Cached per session to save thousands of JVM calls."""
    result = F.col("verdict")
    return verdicts.judge(
        F.struct(*RUN_SETTINGS, "pages"), F.col("state.incremental")
    ), [
        *(
            result[name].alias(name)
            for name in ("status", "reason", "pages", "resumed", "changed_feeds")
        ),
        verdicts.total(result["pages"]["records"]).alias("records_received"),
        F.col("state.version").alias("state_version_before"),
        result["state"].alias("proposed"),
        _warnings(result).alias("warnings"),
        _error_type(result).alias("error_type"),
    ]


def evaluate_runs(runs: DataFrame) -> DataFrame:
    """Return each run's status (fetched, not_modified or failed), reason and proposed state.

    `pages` holds the responses that belong to the run, and `proposed` is the next state. A failed run
    proposes its input state unchanged.
    """
    result, result_columns = judging_rules(runs.sparkSession)
    evaluated_runs = with_computed_column(runs, "verdict", result)
    return evaluated_runs.select(
        *RUN_KEY,
        "run_after",
        utc_date("run_after").alias("ingestion_date"),
        *result_columns,
    )


def get_final_states(evaluated_runs: DataFrame, states: DataFrame) -> DataFrame:
    """Return each source's state row after its last successful run. Runs must have been evaluated in order."""
    next_state = F.struct(
        (F.col("state_version_before") + 1).alias("state_version"),
        F.when(F.col("status") == "fetched", "succeeded")
        .otherwise(F.col("status"))
        .alias("status"),
        F.col("run_id").alias("last_successful_run_id"),
        serialize_state(F.col("proposed")).alias("incremental"),
    )
    return (
        evaluated_runs.filter(F.col("status") != "failed")
        .groupBy("source")
        .agg(F.max(next_state).alias("last"))
        .select("source", "last.*", F.current_timestamp().alias("updated_at"))
        .join(states.select("source", "last_bronze_run_id"), "source", "left")
    )


def sweep_selection(runs: DataFrame) -> DataFrame:
    """Return one row per page selected for a sweep. The last page has the stop reason."""
    run = F.struct(*RUN_SETTINGS, "pages")
    state = F.col("state.incremental")
    pages = runs.select(
        *RUN_KEY,
        sweep_watermark(run, state).alias("watermark"),
        F.posexplode(verdicts.select_sweep_pages(run, state)).alias("index", "summary"),
    )
    summary_columns = [
        f"summary.{name}" for name in ("records", "oldest", "newest", "stop_reason")
    ]
    return pages.select(
        *RUN_KEY, (F.col("index") + 1).alias("page"), "watermark", *summary_columns
    )


def detect_feed_changes(
    fetch_log: DataFrame, sources: DataFrame, states: DataFrame
) -> DataFrame:
    """Compare each feed's body hash with the stored hash for every run of an RSS source."""
    rss_sources = sources.filter(F.col("kind") == "rss")
    current_hashes = (
        traffic.answers(
            fetch_log, "status", "feed", traffic.body_hash().alias("body_sha256")
        )
        .join(rss_sources, "source", "left_semi")
        .filter((F.col("status") == 200) & F.col("feed").isNotNull())
        .groupBy(*RUN_KEY, "feed")
        .agg(F.max_by("body_sha256", "seq").alias("current_sha256"))
    )
    stored_hashes = (
        fetch_log.select(*RUN_KEY)
        .distinct()
        .join(states.join(rss_sources, "source", "left_semi"), "source")
        .select(
            *RUN_KEY,
            F.explode(parse_state("incremental")["feed_sha256"]).alias(
                "feed", "stored_sha256"
            ),
        )
    )
    status = (
        F.when(F.col("stored_sha256").isNull(), "new")
        .when(F.col("current_sha256").isNull(), "not_fetched")
        .when(F.col("current_sha256") == F.col("stored_sha256"), "unchanged")
        .otherwise("changed")
    )
    return current_hashes.join(stored_hashes, [*RUN_KEY, "feed"], "full").withColumn(
        "feed_status", status
    )
