"""Traffic metrics for the job boards, derived from the HTTP fetch log.

Response bodies make up most of the log. They are measured and parsed map-side, and only the small
results are shuffled to deduplicate rows and drop earlier attempts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.execution import checkpoint
from feedloom.functions import http
from feedloom.model import ATTEMPT_KEY, REQUEST_KEY, RUN_KEY
from feedloom.operators.pages import parse_pages, with_parse_settings
from feedloom.operators.skew import (
    minute_bucket,
    with_group_summary,
    with_preceding_max,
)

MINUTE_MICROS = 60_000_000
LATENCY_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def answers(attempts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per request, with `attempt` and the given columns from its final attempt."""
    final_attempt = F.max_by(F.struct("attempt", *columns), "attempt")
    return (
        attempts.groupBy(*REQUEST_KEY)
        .agg(final_attempt.alias("answer"))
        .select(*REQUEST_KEY, "answer.*")
    )


def body_size() -> Column:
    """Return the response body size in bytes, treating a null body as empty."""
    return F.zeroifnull(F.octet_length("body")).cast("bigint")


def body_hash() -> Column:
    """Return the SHA-256 of the response body, treating a null body as empty."""
    return F.sha2(http.body_or_empty("body"), 256)


def parse_attempts(attempts: DataFrame, with_rss: bool = True) -> DataFrame:
    """Parse the bodies of HTTP 200 responses. `attempts` must include the source's `kind`."""
    return parse_pages(
        attempts, F.when(F.col("status") == 200, F.col("body")), with_rss
    )


def get_archivable_headers(fetch_log: DataFrame) -> DataFrame:
    """Return the headers that the archive retains, one row per attempt and header."""
    attempts = fetch_log.select(
        *ATTEMPT_KEY,
        F.map_entries(http.select_archived_headers("headers")).alias("kept"),
    ).distinct()
    return attempts.select(
        *ATTEMPT_KEY, F.inline("kept").alias("header_name", "header_value")
    )


def get_retry_delays(fetch_log: DataFrame) -> DataFrame:
    """Return the delay in each Retry-After header, and whether it was long enough to defer the request."""
    retry_after = http.get_header("headers", "retry-after").alias("retry_after")
    retry_headers = (
        fetch_log.select(*ATTEMPT_KEY, "status", "fetched_at", retry_after)
        .dropna(subset="retry_after")
        .distinct()
    )
    delays = retry_headers.withColumn(
        "wait_seconds", http.retry_wait_seconds(F.col("retry_after"), "fetched_at")
    )
    deferred = http.is_deferred(F.col("status"), F.col("wait_seconds"))
    return delays.select(
        *ATTEMPT_KEY, "retry_after", "wait_seconds", deferred.alias("deferred")
    )


def get_request_outcomes(fetch_log: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each request's final outcome and whether it is retryable."""
    final_attempts = answers(
        fetch_log,
        "status",
        "fetched_at",
        http.get_header("headers", "retry-after").alias("retry_after"),
    )
    wait_seconds = http.retry_wait_seconds(F.col("retry_after"), "fetched_at")
    outcome = F.col("outcome")
    return (
        with_parse_settings(final_attempts, sources)
        .select(
            *REQUEST_KEY,
            F.col("attempt").alias("attempts"),
            F.col("status").alias("final_status"),
            http.classify_request_outcome(
                F.col("status"), F.col("kind"), wait_seconds
            ).alias("outcome"),
        )
        .withColumn("retryable", F.when(outcome != "accepted", outcome != "permanent"))
    )


def compute_run_statistics(attempts: DataFrame, size_bytes: Column) -> DataFrame:
    """Compute each run's attempt and retry counts, total bytes, and histogram of statuses and connection errors."""
    label = F.coalesce(F.col("status").cast("string"), "error_name", F.lit("Unknown"))
    return (
        attempts.select(*ATTEMPT_KEY, label.alias("label"), size_bytes.alias("bytes"))
        .distinct()
        .groupBy(*RUN_KEY, "label")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.col("attempt") > 1).alias("retries"),
            F.sum("bytes").alias("bytes"),
        )
        .groupBy(*RUN_KEY)
        .agg(
            F.sum("attempts").alias("requests_made"),
            F.sum("retries").alias("retries"),
            F.sum("bytes").alias("bytes_received"),
            F.sort_array(F.collect_list(F.struct("label", "attempts"))).alias(
                "status_counts"
            ),
        )
    )


def summarize_accepted_responses(fetch_log: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the size, hash and record count of each accepted response, with its run's total record count."""
    responses = answers(
        parse_attempts(with_parse_settings(fetch_log, sources)),
        *["kind", "url", "status", "fetched_at", "elapsed_ms"],
        F.col("attempt").alias("attempts"),
        body_size().alias("body_bytes"),
        body_hash().alias("body_sha256"),
        F.when(F.col("status") == 304, 0)
        .otherwise(F.col("record_count"))
        .alias("record_count"),
    )
    accepted = checkpoint(
        responses.filter(http.is_accepted(F.col("status"), F.col("kind"))).drop(
            "kind", "attempt"
        )
    )
    return with_group_summary(
        accepted,
        RUN_KEY,
        ["seq"],
        F.zeroifnull(F.sum("record_count")).alias("run_records"),
    )


def classify(fetch_log: DataFrame, sources: DataFrame) -> DataFrame:
    """Classify final responses with status 200 as ok, empty, format_error or schema_error."""
    parse_status = F.coalesce(
        "parse_error", F.when(F.col("record_count") == 0, "empty").otherwise("ok")
    )
    classified = answers(
        parse_attempts(with_parse_settings(fetch_log, sources)),
        "status",
        F.coalesce(http.get_header("headers", "content-type"), F.lit("")).alias(
            "content_type"
        ),
        parse_status.alias("parse_status"),
        "record_count",
    )
    return classified.filter(F.col("status") == 200).drop("status", "attempt")


def audit_request_pacing(fetch_log: DataFrame, sources: DataFrame) -> DataFrame:
    """Count each source's minimum-interval violations and its peak attempts in any 60-second window."""
    attempt_counts = (
        fetch_log.select(*ATTEMPT_KEY, "fetched_at")
        .distinct()
        .groupBy(
            "source",
            F.unix_micros("fetched_at").alias("micros"),
            minute_bucket("fetched_at").alias("minute"),
        )
        .agg(F.count("*").alias("attempts"))
    )
    lagged = with_preceding_max(
        attempt_counts,
        "previous",
        F.col("micros"),
        ["source"],
        ["micros"],
        F.col("minute"),
    )
    gap_us = F.col("micros") - F.col("previous")
    min_interval_us = F.col("min_interval_ms").cast("bigint") * 1000
    ties = F.col("attempts") - 1
    gap_stats = (
        lagged.join(sources.select("source", "min_interval_ms"), "source")
        .groupBy("source")
        .agg(
            F.sum("attempts").alias("attempts"),
            (
                F.count_if(gap_us < min_interval_us)
                + F.sum(F.when(min_interval_us > 0, ties).otherwise(0))
            ).alias("too_soon"),
            F.min(F.when(ties > 0, 0).otherwise(gap_us)).alias("shortest_gap_us"),
        )
    )

    # Any 60-second window fits within two adjacent minute buckets, so each pair is processed independently.
    sliding_window = (
        Window.partitionBy("source", "pair")
        .orderBy("micros")
        .rangeBetween(0, MINUTE_MICROS - 1)
    )
    peaks = (
        attempt_counts.withColumn(
            "pair", F.explode(F.array("minute", F.col("minute") - 1))
        )
        .withColumn("in_span", F.sum("attempts").over(sliding_window))
        .groupBy("source")
        .agg(F.max("in_span").alias("peak_per_minute"))
    )
    return gap_stats.join(peaks, "source")


def estimate_latency_percentiles(fetch_log: DataFrame) -> DataFrame:
    """Estimate latency percentiles per source and overall, using bounded-size sketches."""
    latencies = (
        fetch_log.select(*ATTEMPT_KEY, "elapsed_ms")
        .dropna(subset="elapsed_ms")
        .distinct()
    )
    summaries = latencies.rollup("source").agg(
        F.when(F.grouping("source") == 1, "all").otherwise("source").alias("scope"),
        F.count("*").alias("attempts"),
        F.percentile_approx(
            "elapsed_ms", list(LATENCY_QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("quantiles"),
        F.max("elapsed_ms").alias("max_ms"),
    )
    return summaries.select(
        "scope",
        F.coalesce("source", F.lit("")).alias("source"),
        "attempts",
        *(
            F.col("quantiles")[index].alias(name)
            for index, name in enumerate(LATENCY_QUANTILES)
        ),
        "max_ms",
    )
