"""Rules that determine a run's outcome from its responses and its source's state.

`run` is a struct of the source's settings and `pages`, its ordered response summaries. The rules are plain
column expressions, so they can evaluate all runs at once against the stored state or, inside a fold,
evaluate each run against the state produced by the previous run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions.binding import let
from feedloom.functions.incremental import (
    resumes_from_watermark,
    build_state,
    sweep_watermark,
)
from feedloom.functions.records import exceeds_missing_tolerance

FAILURE_REASONS = ("http_error", "format_error", "schema_error", "empty")
UNCHANGED_REASONS = (
    "http_304_not_modified",
    "content_sha256_unchanged",
    "all_feed_hashes_unchanged",
)


def total(counts: Column) -> Column:
    """Sum an array of counts, treating null elements as 0."""
    return F.aggregate(
        F.array_compact(counts), F.lit(0).cast("bigint"), lambda acc, count: acc + count
    )


def _first_non_null(values: Column) -> Column:
    return F.get(F.array_compact(values), 0)


def _build_verdict(
    reason: Column,
    pages: Column,
    state: Column,
    resumed: Column | None = None,
    changed_feeds: Column | None = None,
) -> Column:
    return F.struct(
        reason.alias("reason"),
        pages.alias("pages"),
        state.alias("state"),
        F.lit(resumed).cast("boolean").alias("resumed"),
        F.lit(changed_feeds).cast("array<string>").alias("changed_feeds"),
    )


def select_sweep_pages(run: Column, state: Column) -> Column:
    """Return the pages of a newest-first sweep, up to and including the first with a `stop_reason`.

    The page that crosses the watermark is kept in full, including its older records.
    """
    cutoff = sweep_watermark(run, state).cast("double") - run["overlap_seconds"]

    def with_stop_reason(page: Column, index: Column) -> Column:
        reason = (
            F.when(page["error"].isNotNull(), page["error"])
            .when(
                (index == 0) & page["page_cursor"].isNull() & (page["records"] == 0),
                "empty",
            )
            .when(page["oldest"] < cutoff, "watermark_reached")
            .when(page["next_cursor"].isNull(), "end_of_feed")
            .when(index == F.size(run["pages"]) - 1, "max_pages")
        )
        return page.withField("stop_reason", reason)

    def truncate_after_first_stop(pages: Column) -> Column:
        return F.slice(
            pages,
            1,
            F.array_position(F.transform(pages["stop_reason"], F.isnotnull), True),
        )

    return let(F.transform(run["pages"], with_stop_reason), truncate_after_first_stop)


def _evaluate_sweep(run: Column, state: Column) -> Column:
    """Evaluate a paginated sweep. To avoid gaps, a partial sweep saves its cursor without advancing the watermark."""

    def evaluate_pages(pages: Column) -> Column:
        last_page = F.element_at(pages, -1)
        watermark = sweep_watermark(run, state)
        resumed = (
            resumes_from_watermark(run, state)
            & (pages[0]["page_cursor"] == state["last_cursor"])
        ).eqNullSafe(True)
        high_watermark = F.coalesce(
            F.when(resumed, state["sweep_high_watermark"]),
            F.floor(_first_non_null(pages["newest"])),
        )
        partial_state = build_state(
            last_seen_published_at=watermark,
            last_cursor=last_page["next_cursor"],
            sweep_high_watermark=high_watermark,
        )
        completed_state = build_state(
            last_seen_published_at=F.greatest(watermark, high_watermark)
        )
        next_state = F.when(
            last_page["stop_reason"] == "max_pages", partial_state
        ).otherwise(completed_state)
        return _build_verdict(
            last_page["stop_reason"],
            F.slice(run["pages"], 1, F.size(pages)),
            next_state,
            resumed=resumed,
        )

    return let(select_sweep_pages(run, state), evaluate_pages)


def _evaluate_snapshot(run: Column, state: Column) -> Column:
    """Evaluate a single-response snapshot. A counted source refreshes its ETag and Last-Modified even if unchanged."""
    page = run["pages"][0]
    is_counted = run["kind"] == "counted"
    body_hash = page["body_sha256"]
    is_not_modified = is_counted & (page["status"] == 304)
    hash_matches = ~run["full_refresh"] & (body_hash == state["content_sha256"])
    reason = (
        F.when(is_not_modified, "http_304_not_modified")
        .when(page["error"].isNotNull(), page["error"])
        .when(hash_matches, "content_sha256_unchanged")
        .when(page["records"] == 0, "empty")
    )
    validators = {
        name: F.coalesce(page[name], F.when(hash_matches, state[name]))
        for name in ("last_modified", "etag")
    }
    next_state = (
        F.when(is_not_modified | (hash_matches & ~is_counted), state)
        .when(is_counted, build_state(content_sha256=body_hash, **validators))
        .otherwise(
            build_state(content_sha256=body_hash, last_updated=page["updated_epoch"])
        )
    )
    return _build_verdict(reason, run["pages"], next_state)


def _evaluate_feeds(run: Column, state: Column) -> Column:
    """Evaluate an RSS run. If any feed changed, keep all feeds so that every committed run is a full snapshot."""
    pages = run["pages"]
    feed_pages = F.filter(pages, lambda page: page["feed"].isNotNull())
    feed_hashes = F.map_from_arrays(feed_pages["feed"], feed_pages["body_sha256"])

    def is_changed(page: Column) -> Column:
        return ~page["body_sha256"].eqNullSafe(
            F.try_element_at(state["feed_sha256"], page["feed"])
        )

    def evaluate_changes(changed_feeds: Column) -> Column:
        is_unchanged = (F.size(changed_feeds) == 0) & ~run["full_refresh"]
        reason = F.coalesce(
            _first_non_null(pages["error"]),
            F.when(is_unchanged, "all_feed_hashes_unchanged").when(
                total(pages["records"]) == 0, "empty"
            ),
        )
        next_state = F.when(is_unchanged, state).otherwise(
            build_state(feed_sha256=feed_hashes)
        )
        return _build_verdict(reason, pages, next_state, changed_feeds=changed_feeds)

    return let(
        F.array_sort(F.array_distinct(F.filter(feed_pages, is_changed)["feed"])),
        evaluate_changes,
    )


def judge(run: Column, state: Column) -> Column:
    """Evaluate a run and return a struct of its `status`, `reason`, selected `pages` and proposed `state`."""

    def with_status(verdict: Column) -> Column:
        is_failed = verdict["reason"].isin(*FAILURE_REASONS)
        is_unchanged = verdict["reason"].isin(*UNCHANGED_REASONS)
        status = (
            F.when(is_failed, "failed")
            .when(is_unchanged, "not_modified")
            .otherwise("fetched")
        )
        return verdict.withField("status", status).withField(
            "state", F.when(is_failed, state).otherwise(verdict["state"])
        )

    verdict_by_kind = (
        F.when(run["kind"] == "cursor", _evaluate_sweep(run, state))
        .when(run["kind"] == "rss", _evaluate_feeds(run, state))
        .otherwise(_evaluate_snapshot(run, state))
    )
    return let(verdict_by_kind, with_status)


def passes_record_checks(pages: Column) -> Column:
    """Return whether a fetched run with these pages will pass record validation."""
    record_count = total(pages["records"])
    missing_counts = F.transform(
        pages[0]["missing"],
        lambda _, index: total(F.transform(pages, lambda page: page["missing"][index])),
    )
    has_reserved_names = F.array_contains(pages["has_reserved_names"], True)
    return (
        (record_count > 0)
        & ~exceeds_missing_tolerance(F.array_max(missing_counts), record_count)
        & ~has_reserved_names
    )
