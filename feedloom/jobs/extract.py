"""Extract stage: evaluate the fetch log, archive new responses and write handoffs for downstream stages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.execution import checkpoint, run_concurrently, with_known_size
from feedloom.functions.incremental import serialize_state
from feedloom.functions.times import current_time_micros
from feedloom.model import ATTEMPT_KEY, SOURCE_KINDS, RUN_KEY, RUN_ORDER
from feedloom.operators import extraction, inventory, scheduling, traffic
from feedloom.operators.skew import minute_bucket, with_preceding_sum
from feedloom.sources.lake import Lake
from feedloom.sources.storage import generate_folder_name


def _build_request_entry(page: Column, index: Column) -> Column:
    return F.struct((index + 1).alias("seq"), page["body_sha256"].alias("body_sha256"))


def _assign_try_numbers(lake: Lake, pending_runs: DataFrame) -> DataFrame:
    """Assign each run's `try_number` and timestamps.

    Completion times within a source are one microsecond apart so that runs commit in run order.
    """
    start_micros = max(
        current_time_micros(), inventory.next_commit_micros(lake.manifests)
    )
    runs = pending_runs.select(*RUN_KEY, "run_after").distinct()
    ranked_runs = with_preceding_sum(
        runs, "turn", F.lit(1), ["source"], RUN_ORDER, minute_bucket("run_after")
    ).drop("run_after")
    previous_tries = (
        lake.handoff_table.written()
        .select(*RUN_KEY, "try_number")
        .union(lake.event_table.written().select(*RUN_KEY, "try_number"))
        .groupBy(*RUN_KEY)
        .agg(F.max("try_number").alias("try_number"))
    )
    return ranked_runs.join(previous_tries, RUN_KEY, "left").select(
        *RUN_KEY,
        (F.zeroifnull("try_number") + 1).alias("try_number"),
        F.timestamp_micros(F.lit(start_micros)).alias("started_at"),
        F.timestamp_micros(F.col("turn") + start_micros).alias("completed_at"),
    )


def _build_handoffs(
    lake: Lake, evaluated_runs: DataFrame, attempts: DataFrame, batch_id: str
) -> DataFrame:
    """Add each run's handoff columns: request statistics, archive location and proposed state."""
    run_stats = traffic.compute_run_statistics(
        attempts, F.col("bytes")
    ).withColumnRenamed("retries", "http_retries")
    return (
        evaluated_runs.join(run_stats, RUN_KEY)
        .withColumns(
            {
                "batch": F.lit(batch_id),
                "archive_location": F.when(
                    F.col("status") == "fetched", lake.archive.location(batch_id)
                ),
                "state_after": serialize_state(F.col("proposed")),
                "requests": F.transform("pages", _build_request_entry),
                "http_status_counts": F.map_from_entries("status_counts"),
            }
        )
        .drop("status_counts")
    )


def get_terminal_runs(lake: Lake, retry_all: bool = False) -> DataFrame:
    """Return the runs that need no further processing, with their terminal `status`.

    The status is already_committed, not_modified or given_up (permanent failure or retries exhausted).
    `retry_all` makes all failed runs retryable; use it after fixing a source's configuration.
    """
    unchanged = (
        lake.handoff_table.written()
        .filter(F.col("status") == "not_modified")
        .select(*RUN_KEY, "status")
    )
    exhausted = scheduling.find_failed_runs(lake.event_table.written()).filter(
        (F.col("tries_left") == 0) & (not retry_all)
    )
    abandoned = exhausted.join(unchanged, RUN_KEY, "left_anti").select(
        *RUN_KEY, F.lit("given_up")
    )
    committed = lake.manifests.select(
        *RUN_KEY, F.lit("already_committed").alias("status")
    )
    return committed.union(
        unchanged.union(abandoned).join(committed, RUN_KEY, "left_anti")
    )


def get_pending_runs_and_files(
    lake: Lake, sources: DataFrame, schedule: DataFrame, retry_all: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the non-terminal logged runs with their settings, and the fetch log pruned to their files.

    Runs are identified from key columns alone, so response bodies are never read from files with only terminal runs.
    """
    fetch_log = lake.fetch_log_by_file()
    files_by_run = fetch_log.groupBy(*RUN_KEY).agg(F.collect_set("file").alias("files"))
    non_terminal_runs = files_by_run.join(
        get_terminal_runs(lake, retry_all), RUN_KEY, "left_anti"
    )
    pending_runs = with_known_size(
        non_terminal_runs.join(sources, "source").join(
            schedule.drop("sources"), "run_id"
        )
    )
    files = [
        row[0] for row in pending_runs.select(F.explode("files")).distinct().collect()
    ]
    return pending_runs, fetch_log.filter(F.col("file").isin(files)).drop("file")


def extract(
    lake: Lake,
    kinds: Sequence[str] = SOURCE_KINDS,
    full_refresh: bool = False,
    in_order: bool = False,
    retry_all: bool = False,
) -> DataFrame:
    """Extract all pending logged runs of the given source kinds without modifying the stored state.

    Responses of fetched runs are archived. Both fetched and not_modified runs get a handoff, replacing
    any from a previous try. Each run is evaluated against the stored state or, with `in_order`, against
    the state that its source's earlier runs will produce. `full_refresh` ignores all state.

    Returns the rows of `extraction.evaluate_runs`, including failed runs, with the handoff columns added.
    """
    sources = lake.feed_sources.filter(F.col("kind").isin(*kinds))
    schedule = lake.ingest_runs.withColumn(
        "full_refresh", F.col("full_refresh") | full_refresh
    )
    pending_runs, fetch_log = get_pending_runs_and_files(
        lake, sources, schedule, retry_all
    )
    attempts, try_numbers, _ = run_concurrently(
        lake.spark,
        lambda: extraction.summarize_attempts(
            fetch_log, pending_runs, with_rss="rss" in kinds, with_checks=in_order
        ),
        lambda: with_known_size(_assign_try_numbers(lake, pending_runs)),
        lambda: extraction.judging_rules(lake.spark),
    )
    runs = extraction.collect_run_pages(attempts, lake.source_states)
    if in_order:
        runs = extraction.propagate_source_state(runs, loading=True)
    batch_id = generate_folder_name()
    outcomes = checkpoint(
        _build_handoffs(
            lake,
            extraction.evaluate_runs(runs).join(try_numbers, RUN_KEY),
            attempts,
            batch_id,
        )
    )

    attempts_to_archive = (
        outcomes.filter(F.col("status") == "fetched")
        .select(
            *RUN_KEY, "ingestion_date", F.posexplode("pages").alias("index", "page")
        )
        .select(
            *RUN_KEY,
            "page.seq",
            "page.attempt",
            "ingestion_date",
            (F.col("index") + 1).alias("place"),
        )
    )
    lake.archive.write(
        batch_id, fetch_log.join(with_known_size(attempts_to_archive), ATTEMPT_KEY)
    )
    is_failed = F.col("status") == "failed"
    lake.handoff_table.withdraw(outcomes.filter(is_failed))
    lake.handoff_table.upsert(outcomes.filter(~is_failed))
    return outcomes
