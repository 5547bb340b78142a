"""End-to-end ingestion: extract, validate, load, commit and report on all pending runs in one batch.

Failures are recorded as status rows, so a failed run never blocks other runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.execution import checkpoint, run_concurrently, with_known_size
from feedloom.functions.times import current_time_micros
from feedloom.jobs.commit import record_failures, store_states
from feedloom.jobs.extract import extract, get_terminal_runs
from feedloom.jobs.load import load, seen_ids
from feedloom.jobs.validate import validate_archive
from feedloom.model import RUN_KEY
from feedloom.operators import events, extraction, outcomes, state
from feedloom.sources.lake import Lake

RESULT_COLUMNS = [
    *RUN_KEY,
    "status",
    "failed_stage",
    "records_written",
    "state_commit",
    "state_version",
]


def _update_reports(lake: Lake, run_ids: DataFrame, new_events: DataFrame) -> None:
    """Update failures, metrics and summaries. Events are written last because they mark the pass as complete."""
    existing_events = lake.stage_events.join(run_ids, "run_id", "left_semi")
    all_events = existing_events.unionByName(
        new_events.select(*existing_events.columns)
    )
    schedule = lake.ingest_runs.join(run_ids, "run_id", "left_semi")
    run_concurrently(
        lake.spark,
        lambda: record_failures(lake, new_events),
        lambda: lake.metrics_table.upsert(events.run_metrics(all_events)),
        lambda: lake.summary_table.upsert(events.run_summaries(schedule, all_events)),
    )
    lake.event_table.upsert(new_events)


def _run_remaining_stages(lake: Lake, extracted_runs: DataFrame) -> DataFrame:
    """Validate, load and commit the extracted runs, then update the reports."""
    stage_end_times = [current_time_micros()]
    validated, run_ids = run_concurrently(
        lake.spark,
        lambda: validate_archive(lake, extracted_runs),
        lambda: with_known_size(extracted_runs.select("run_id").distinct()),
    )
    stage_end_times.append(current_time_micros())
    load(lake, validated)
    stage_end_times.append(current_time_micros())
    manifests = lake.manifest_table.written().join(extracted_runs, RUN_KEY, "left_semi")
    commits = state.apply_commits(
        state.build_state_commits(manifests, extracted_runs), lake.source_states
    )
    stage_end_times.append(current_time_micros())

    def build_results() -> tuple[DataFrame, DataFrame]:
        results = checkpoint(
            outcomes.build_run_outcomes(
                extracted_runs, lake.report_table.read(), manifests, commits
            )
        )
        return results, checkpoint(outcomes.stage_events(results, stage_end_times))

    (results, new_events), _ = run_concurrently(
        lake.spark,
        build_results,
        lambda: store_states(lake, state.get_updated_states(commits)),
    )
    _update_reports(lake, run_ids, new_events)
    return results.select(*RESULT_COLUMNS)


def _resume_interrupted_pass(lake: Lake) -> DataFrame | None:
    """Resume from the handoffs of a pass that stopped before logging its events. Returns None if there is none."""
    if not lake.handoff_table.was_written():
        return None
    local_handoffs = lake.handoff_table.written().dropna(subset="started_at")
    handoffs = local_handoffs.join(
        lake.event_table.written(), [*RUN_KEY, "batch"], "left_anti"
    )
    if handoffs.isEmpty():
        return None
    return _run_remaining_stages(
        lake, checkpoint(handoffs.withColumn("error_type", F.lit(None).cast("string")))
    )


def ingest(
    lake: Lake,
    full_refresh: bool = False,
    in_order: bool = False,
    retry_all: bool = False,
) -> DataFrame:
    """Ingest the fetch log into the lake and return the outcome of each logged run.

    By default, all runs start from the stored state as if they had run concurrently, and only a
    source's first successful run advances it. `in_order` processes a backlog sequentially instead: each
    run starts from the previous run's state, and `state_version` is the version after that run.

    Any interrupted pass is completed first. Runs from `get_terminal_runs` are skipped and only report their status.
    """
    terminal_runs = get_terminal_runs(lake, retry_all).withColumnRenamed(
        "status", "earlier_status"
    )
    resumed_results = _resume_interrupted_pass(lake)
    extracted_runs, _ = run_concurrently(
        lake.spark,
        lambda: extract(
            lake, full_refresh=full_refresh, in_order=in_order, retry_all=retry_all
        ),
        lambda: seen_ids(lake),
    )
    results = _run_remaining_stages(lake, extracted_runs.drop("pages", "proposed"))
    if resumed_results is not None:
        results = results.union(resumed_results.join(results, RUN_KEY, "left_anti"))
    return (
        extraction.get_logged_runs(lake.fetch_log, lake.feed_sources, lake.ingest_runs)
        .select(*RUN_KEY)
        .join(results, RUN_KEY, "left")
        .join(terminal_runs, RUN_KEY, "left")
        .withColumn("status", F.coalesce("status", "earlier_status"))
        .select(*RESULT_COLUMNS)
    )
