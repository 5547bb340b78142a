"""Versioned per-source state with optimistic concurrency control.

A run records the version it started from, and its state is applied only if that version is still
current. A crash between the manifest write and the state update is therefore rolled forward, and a
late run cannot overwrite newer state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.model import COMMIT_ORDER, EVENT_ORDER, RUN_KEY
from feedloom.operators.events import truncated_error_message
from feedloom.operators.skew import scan_state_by_key

VERSIONED_COLUMNS = [
    "state_version",
    "last_successful_run_id",
    "last_bronze_run_id",
    "incremental",
]


def build_state_commits(manifests: DataFrame, extractions: DataFrame) -> DataFrame:
    """Build candidate state commits from manifests and from `not_modified` extractions without a manifest."""
    commit_columns = [*RUN_KEY, "state_version_before", "state_after"]
    unchanged = extractions.filter(F.col("status") == "not_modified").join(
        manifests, RUN_KEY, "left_anti"
    )
    return manifests.select(
        *commit_columns, "committed_at", F.lit("succeeded").alias("status")
    ).unionByName(
        unchanged.select(
            *commit_columns, F.col("completed_at").alias("committed_at"), "status"
        )
    )


def _apply_commit(commit: Column, state: Column) -> Column:
    has_loaded_data = commit["status"] == "succeeded"
    next_state = F.struct(
        (state["state_version"] + 1).alias("state_version"),
        commit["run_id"].alias("last_successful_run_id"),
        F.when(has_loaded_data, commit["run_id"])
        .otherwise(state["last_bronze_run_id"])
        .alias("last_bronze_run_id"),
        commit["state_after"].alias("incremental"),
    )
    return F.when(
        commit["state_version_before"] == state["state_version"], next_state
    ).otherwise(state)


def apply_commits(commits: DataFrame, states: DataFrame) -> DataFrame:
    """Apply each source's commits in order, adding each commit's `outcome` and resulting state."""
    initial_state = F.struct(
        F.zeroifnull("state_version").alias("state_version"),
        "last_successful_run_id",
        "last_bronze_run_id",
        F.coalesce("incremental", F.lit("{}")).alias("incremental"),
    )
    joined = commits.join(states.select("source", *VERSIONED_COLUMNS), "source", "left")
    scanned = scan_state_by_key(
        joined.select(*commits.columns, initial_state.alias("state")),
        "source",
        COMMIT_ORDER,
        _apply_commit,
    )

    version_lag = F.col("state.state_version") - F.col("state_version_before")
    outcome = (
        F.when(version_lag == 0, "applied")
        .when(
            (version_lag == 1)
            & (F.col("state.last_successful_run_id") == F.col("run_id")),
            "already_applied",
        )
        .otherwise("stale_skipped")
    )
    next_state = _apply_commit(F.struct(*commits.columns), F.col("state"))
    return scanned.withColumn("after", next_state).select(
        *commits.columns, outcome.alias("outcome"), "after.*"
    )


def get_updated_states(outcomes: DataFrame) -> DataFrame:
    """Return the latest state row for each source updated by `apply_commits`, with `last_error` cleared."""
    state_row = F.struct(
        *VERSIONED_COLUMNS, "status", F.col("committed_at").alias("updated_at")
    )
    return (
        outcomes.filter(F.col("outcome") == "applied")
        .groupBy("source")
        .agg(F.max_by(state_row, "state_version").alias("last"))
        .select("source", "last.*", F.lit(None).cast("string").alias("last_error"))
    )


def build_version_history(outcomes: DataFrame) -> DataFrame:
    """Return one row per state version created by `apply_commits`, with its validity interval."""
    applied = outcomes.filter(F.col("outcome") == "applied")
    end_times = applied.select(
        "source",
        F.col("state_version_before").alias("state_version"),
        F.col("committed_at").alias("valid_to"),
    )
    versions = applied.select(
        "source",
        "state_version",
        "run_id",
        "status",
        "incremental",
        F.col("committed_at").alias("valid_from"),
    )
    return versions.join(end_times, ["source", "state_version"], "left")


def with_failures(
    sources: DataFrame, states: DataFrame, events: DataFrame
) -> DataFrame:
    """Return a state row for every source, marked failed if a stage failed after the row's last update.

    The version and incremental state are preserved, so the next run covers what the failed run missed.
    """
    failure = F.struct(
        "event_at", "run_id", "stage", truncated_error_message().alias("message")
    )
    last_failures = (
        events.filter(F.col("status") == "failed")
        .groupBy("source")
        .agg(F.max_by(failure, F.struct(*EVENT_ORDER)).alias("failure"))
    )
    is_new_failure = F.coalesce(
        F.col("failure.event_at") > F.col("updated_at"), F.isnotnull("failure")
    )

    def when_new_failure(value: Column, otherwise: Column) -> Column:
        return F.when(is_new_failure, value).otherwise(otherwise)

    source_states = (
        sources.select("source")
        .join(states, "source", "left")
        .join(last_failures, "source", "left")
    )
    return source_states.withColumns(
        {
            "state_version": F.zeroifnull("state_version"),
            "incremental": F.coalesce("incremental", F.lit("{}")),
            "status": when_new_failure(
                F.lit("failed"), F.coalesce("status", F.lit("never_run"))
            ),
            "last_error": when_new_failure(
                F.col("failure.message"), F.col("last_error")
            ),
            "error_run_id": when_new_failure(
                F.col("failure.run_id"), F.col("error_run_id")
            ),
            "error_stage": when_new_failure(
                F.col("failure.stage"), F.col("error_stage")
            ),
            "updated_at": when_new_failure(
                F.col("failure.event_at"), F.col("updated_at")
            ),
        }
    ).drop("failure")
