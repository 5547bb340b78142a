from __future__ import annotations

import math

from tests.naive.lake import extract_field_json
from tests.naive.terms import parse_json_object, integer, string

COUNTERS = ("requests_made", "records_received", "records_written", "bytes_written")
SUCCESS_STATUSES = ("succeeded", "not_modified")


def merge_patches(events):
    return {
        name: value
        for event in events
        for name, value in parse_json_object(event["patch"]).items()
    }


def summarize_runs(data):
    for run_id, run in data.runs.items():
        event_logs = {
            source: data.events.get((source, run_id), [])
            for source in set(run["sources"]) - {None}
        }
        metrics = {
            source: merge_patches(events) for source, events in event_logs.items()
        }
        failed = sorted(
            source
            for source in event_logs
            if metrics[source].get("status") not in SUCCESS_STATUSES
        )
        status = (
            "succeeded"
            if not failed
            else "failed" if len(failed) == len(event_logs) else "partially_failed"
        )
        totals = [
            sum(integer(merged.get(name)) or 0 for merged in metrics.values())
            for name in COUNTERS
        ]
        yield run_id, run["run_after"].date(), status, failed, sum(
            not events for events in event_logs.values()
        ), *totals


def merge_run_metrics(data):
    for run, events in data.events.items():
        for name, value in merge_patches(events).items():
            updates = [
                event for event in events if name in parse_json_object(event["patch"])
            ]
            text = (
                value
                if value is None or type(value) is str
                else extract_field_json(updates[-1]["patch"], name, (",", ":"))
            )
            yield (*run, name, text, updates[-1]["event_id"], len(updates))


def run_history(data):
    for run, events in data.events.items():
        status = "running"
        for event in events:
            patch = parse_json_object(event["patch"])
            if string(patch.get("status")) is not None:
                status = patch["status"]
            elif patch and status == "up_for_retry":
                status = "running"
            if event["status"] == "running" and status not in SUCCESS_STATUSES:
                status = "running"
        start_times = [
            e["event_at"]
            for e in events
            if (e["stage"], e["status"]) == ("extract", "running")
        ]
        end_times = [
            e["event_at"]
            for e in events
            if (e["stage"], e["status"]) == ("commit_state", "success")
        ]
        start, end, metrics = (
            min(start_times, default=None),
            max(end_times, default=None),
            merge_patches(events),
        )
        timing = start, end, start and end and (end - start).total_seconds()
        counters = [integer(metrics.get(name)) for name in COUNTERS[:3]]
        yield (
            *run,
            status,
            *timing,
            *counters,
            string(metrics.get("not_modified_reason")),
            events[-1]["event_at"],
        )


def plan_first_requests(data):
    for run_id, schedule in data.runs.items():
        for source_name in set(schedule["sources"]) & set(data.sources):
            run, source = (source_name, run_id), data.sources[source_name]
            if run in data.manifests or run in data.extractions or run in data.answers:
                continue
            state = {} if schedule["full_refresh"] else data.stored_state(source_name)
            pagination, validators = [None] * 3, [None] * 2
            if source["kind"] == "cursor":
                watermark = integer(state.get("last_seen_published_at"))
                cursor = string(state.get("last_cursor")) or None
                if watermark is None:
                    watermark = (
                        math.floor(schedule["run_after"].timestamp())
                        - source["lookback_hours"] * 3600
                    )
                    cursor = None
                pagination = [cursor, watermark, watermark - source["overlap_seconds"]]
            if source["kind"] == "counted":
                validators = [
                    string(state.get(key)) or None for key in ("last_modified", "etag")
                ]
            urls = {"": source["base_url"]}
            if source["kind"] == "rss":
                feeds = set(source["feeds"] or []) - {None}
                urls = {
                    feed: f"{source['base_url'].rstrip('/')}/{feed}.rss"
                    for feed in feeds
                }
            for feed, url in urls.items():
                yield (*run, feed, url, *pagination, *validators)
