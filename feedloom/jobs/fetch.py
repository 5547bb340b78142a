"""Fetch stage: poll sources for runs that are due and write the attempts to the lake's fetch log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.execution import checkpoint
from feedloom.model import RUN_KEY
from feedloom.operators import scheduling
from feedloom.sources.lake import Lake
from feedloom.sources.poller import MAX_ATTEMPTS, Network, poll_boards


def fetch(
    lake: Lake, network: Network | None = None, full_refresh: bool = False
) -> DataFrame:
    """Poll the job boards for every due run that has not started or has a retryable extraction failure.

    A retried run's attempts get higher numbers, so they supersede its previous attempts. Returns the
    new attempts.
    """
    network = network or Network()
    schedule = lake.ingest_runs.filter(F.unix_seconds("run_after") <= network.now())
    schedule = schedule.withColumn("full_refresh", F.col("full_refresh") | full_refresh)

    failed_runs = scheduling.find_failed_runs(lake.event_table.written())
    retryable_runs = failed_runs.filter(
        (F.col("stage") == "extract") & (F.col("tries_left") > 0)
    )
    attempt_offset = F.zeroifnull("try_number") * MAX_ATTEMPTS
    runs = checkpoint(
        scheduling.find_unstarted_runs(schedule, lake.manifests, lake.extractions)
        .join(retryable_runs, RUN_KEY, "left")
        .join(
            lake.fetch_log.groupBy(*RUN_KEY).agg(
                F.max("attempt").alias("last_attempt")
            ),
            RUN_KEY,
            "left",
        )
        .filter(F.zeroifnull("last_attempt") <= attempt_offset)
    )
    request_plans = (
        scheduling.build_first_requests(runs, lake.feed_sources, lake.source_states)
        .join(
            runs.select(
                *RUN_KEY, "run_after", attempt_offset.alias("earlier_attempts")
            ),
            RUN_KEY,
        )
        .join(
            lake.feed_sources.select(
                "source", "kind", "shape", "max_pages", "min_interval_ms"
            ),
            "source",
        )
    )
    return lake.fetch_table.upsert(poll_boards(request_plans, network))
