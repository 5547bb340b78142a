"""Pending work and source health, derived from the schedule and the lake tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.execution import prepare_for_skew_join
from feedloom.functions.binding import lookup
from feedloom.functions.incremental import (
    resumes_from_watermark,
    parse_state,
    sweep_watermark,
)
from feedloom.functions.text import null_if_empty
from feedloom.functions.times import seconds_between, utc_date
from feedloom.model import EVENT_ORDER, RUN_KEY, RUN_ORDER, STAGE_MAX_ATTEMPTS, STAGES
from feedloom.operators.events import PERMANENT_ERRORS
from feedloom.operators.inventory import last_commit_time
from feedloom.operators.skew import minute_bucket, with_preceding_max

DONE_STATUSES = ("success", "skipped_already_committed")


def explode_scheduled_runs(ingest_runs: DataFrame) -> DataFrame:
    """Explode each scheduled run into one row per distinct source."""
    source = F.explode(F.array_distinct(F.array_compact("sources")))
    return ingest_runs.select(
        source.alias("source"), "run_id", "run_after", "full_refresh"
    )


def find_pending_runs(
    ingest_runs: DataFrame,
    manifests: DataFrame,
    extractions: DataFrame,
    archived: DataFrame,
) -> DataFrame:
    """Return scheduled runs that have not completed successfully, with the stage to resume from."""
    latest_commits = (
        manifests.join(ingest_runs, "run_id")
        .groupBy("source")
        .agg(F.max(F.struct(*RUN_ORDER)).alias("newest_commit"))
    )
    return (
        explode_scheduled_runs(ingest_runs)
        .join(manifests, RUN_KEY, "left_anti")
        .join(extractions.select(*RUN_KEY, "status"), RUN_KEY, "left")
        .filter(~F.col("status").eqNullSafe("not_modified"))
        .join(archived.groupBy(*RUN_KEY).count(), RUN_KEY, "left")
        .join(prepare_for_skew_join(latest_commits), "source", "left")
        .select(
            *RUN_KEY,
            utc_date("run_after").alias("ingestion_date"),
            F.zeroifnull("count").alias("archived_count"),
            F.when(F.isnotnull("status") & F.isnotnull("count"), "validate")
            .otherwise("extract")
            .alias("next_stage"),
            (F.col("newest_commit") > F.struct(*RUN_ORDER))
            .eqNullSafe(True)
            .alias("superseded"),
        )
    )


def build_first_requests(
    runs: DataFrame, sources: DataFrame, states: DataFrame
) -> DataFrame:
    """Build each run's initial requests: the URL and the parameters derived from incremental state."""
    kind, state = F.col("kind"), F.col("state")
    run = F.struct("run_after", "full_refresh", "lookback_hours")
    feeds = F.when(kind == "rss", F.array_distinct(F.array_compact("feeds"))).otherwise(
        F.lit([""])
    )
    feed_url = F.concat(
        F.rtrim("base_url", F.lit("/")), F.lit("/"), "feed", F.lit(".rss")
    )
    can_resume = (kind == "cursor") & resumes_from_watermark(run, state)
    watermark = F.when(kind == "cursor", sweep_watermark(run, state))
    return (
        runs.join(sources, "source")
        .join(states.select("source", "incremental"), "source", "left")
        .withColumn(
            "state", parse_state(F.when(~F.col("full_refresh"), F.col("incremental")))
        )
        .withColumn("feed", F.explode(feeds))
        .select(
            *RUN_KEY,
            "feed",
            F.when(kind == "rss", feed_url).otherwise(F.col("base_url")).alias("url"),
            F.when(can_resume, null_if_empty(state["last_cursor"])).alias(
                "page_cursor"
            ),
            watermark.alias("watermark"),
            F.try_subtract(watermark, "overlap_seconds").alias("stop_below"),
            F.when(kind == "counted", null_if_empty(state["last_modified"])).alias(
                "if_modified_since"
            ),
            F.when(kind == "counted", null_if_empty(state["etag"])).alias(
                "if_none_match"
            ),
        )
    )


def find_unstarted_runs(
    ingest_runs: DataFrame, *activity_tables: DataFrame
) -> DataFrame:
    """Return scheduled runs that do not appear in any of the given tables."""
    runs = explode_scheduled_runs(ingest_runs)
    for table in activity_tables:
        runs = runs.join(table.select(*RUN_KEY).distinct(), RUN_KEY, "left_anti")
    return runs


def _remaining_attempts(stage: Column, attempts: Column, error_type: Column) -> Column:
    remaining = F.greatest(lookup(STAGE_MAX_ATTEMPTS, stage) - attempts, F.lit(0))
    return (
        F.when(error_type.isin(*PERMANENT_ERRORS), 0)
        .otherwise(remaining)
        .alias("tries_left")
    )


def find_failed_runs(events: DataFrame) -> DataFrame:
    """Return runs whose latest event is a failure, with `stage`, `try_number` and `tries_left`."""
    last_event = F.max_by(
        F.struct("status", "stage", "try_number", "error_type"), F.struct(*EVENT_ORDER)
    )
    failures = (
        events.groupBy(*RUN_KEY)
        .agg(last_event.alias("last"))
        .select(*RUN_KEY, "last.*")
        .filter(F.col("status") == "failed")
    )
    tries_left = _remaining_attempts(
        F.col("stage"), F.col("try_number"), F.col("error_type")
    )
    return failures.select(*RUN_KEY, "stage", "try_number", tries_left)


def build_retry_plan(ingest_runs: DataFrame, events: DataFrame) -> DataFrame:
    """Return the first incomplete stage of each unfinished scheduled run, with its remaining attempts."""
    event = F.struct("status", "try_number", "error_type")
    last_events = [
        F.max_by(event, F.when(F.col("stage") == stage, F.struct(*EVENT_ORDER)))
        for stage in STAGES
    ]
    progress = events.groupBy(*RUN_KEY).agg(F.array(*last_events).alias("last_events"))

    def with_last_event(stage: Column, index: Column) -> Column:
        return F.struct(stage.alias("stage"), F.get("last_events", index).alias("last"))

    stages = F.transform(F.lit(list(STAGES)), with_last_event)
    pending_stages = F.filter(
        stages,
        lambda stage: ~stage["last"]["status"].isin(*DONE_STATUSES).eqNullSafe(True),
    )
    attempts = F.zeroifnull("last.try_number")
    return (
        explode_scheduled_runs(ingest_runs)
        .join(progress, RUN_KEY, "left")
        .select(*RUN_KEY, F.inline(F.slice(pending_stages, 1, 1)))
        .select(
            *RUN_KEY,
            F.col("stage").alias("resume_stage"),
            F.coalesce("last.status", F.lit("not_started")).alias("last_status"),
            attempts.alias("tries"),
            "last.error_type",
            _remaining_attempts(F.col("stage"), attempts, F.col("last.error_type")),
            (F.col("stage") == "extract").alias("needs_fetch"),
        )
    )


def compute_source_health(
    sources: DataFrame,
    ingest_runs: DataFrame,
    manifests: DataFrame,
    extractions: DataFrame,
) -> DataFrame:
    """Compute each source's missed-run streaks and staleness as of the lake's latest commit."""
    as_of = last_commit_time(manifests)
    is_successful = F.isnotnull("good")
    successful_runs = manifests.select(*RUN_KEY).union(
        extractions.filter(F.col("status") == "not_modified").select(*RUN_KEY)
    )
    due_runs = (
        explode_scheduled_runs(ingest_runs)
        .filter(F.col("run_after") <= as_of)
        .join(
            successful_runs.distinct().withColumn("good", F.lit(True)), RUN_KEY, "left"
        )
    )
    # Each streak is keyed by the successful run that precedes it.
    success_key = F.when(is_successful, F.struct(*RUN_ORDER))
    streaks = (
        with_preceding_max(
            due_runs,
            "last_good",
            success_key,
            ["source"],
            RUN_ORDER,
            minute_bucket("run_after"),
        )
        .groupBy("source", F.coalesce(success_key, "last_good").alias("streak"))
        .agg(
            F.count_if(is_successful).alias("good"),
            F.count_if(~is_successful).alias("missed"),
        )
    )
    counters = {
        "due_runs": F.sum(F.col("good") + F.col("missed")),
        "good_runs": F.sum("good"),
        "longest_miss_streak": F.max("missed"),
        "current_miss_streak": F.max_by("missed", F.struct("streak")),
    }
    source_metrics = streaks.groupBy("source").agg(
        *(counter.alias(name) for name, counter in counters.items()),
        F.max("streak")["run_id"].alias("last_good_run_id"),
    )
    return (
        sources.join(source_metrics, "source", "left")
        .join(
            manifests.groupBy("source").agg(F.max("committed_at").alias("last_commit")),
            "source",
            "left",
        )
        .select(
            "source",
            *(F.zeroifnull(name).alias(name) for name in counters),
            "last_good_run_id",
            F.floor(seconds_between("last_commit", as_of)).alias("stale_seconds"),
        )
    )
