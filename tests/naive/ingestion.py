from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

from tests.naive.terms import (
    KINDS,
    Page,
    decode_archived_body,
    group_by,
    has_reserved_fields,
    get_header,
    integer,
    is_intact,
    job_id,
    exceeds_missing_threshold,
    count_missing,
    number,
    parse_page,
    pick,
    run_of,
    sha256_hex,
    string,
)

SWEEP_STATE_PARSERS = {
    "last_seen_published_at": integer,
    "last_cursor": string,
    "sweep_high_watermark": integer,
}


def _pending_runs(data, kinds=KINDS):
    known_runs = [
        run for run in data.answers if run[0] in data.sources and run[1] in data.runs
    ]
    runs = [
        run
        for run in known_runs
        if run not in data.manifests and data.sources[run[0]]["kind"] in kinds
    ]
    return sorted(runs, key=lambda run: data.run_order(run[1]))


def _parse_response(kind, response):
    return (
        parse_page(kind, response, response["body"])
        if response["status"] == 200
        else Page("http_error")
    )


def _feed_hashes(state):
    stored = state.get("feed_sha256")
    return (
        {feed: value for feed, value in stored.items() if type(value) is str}
        if type(stored) is dict
        else {}
    )


def _simulate_sweep(data, run, state):
    source = data.sources[run[0]]
    schedule = data.runs[run[1]]
    responses = data.answers[run]
    stored_watermark = (
        None
        if schedule["full_refresh"]
        else integer(state.get("last_seen_published_at"))
    )
    initial_watermark = (
        math.floor(schedule["run_after"].timestamp()) - source["lookback_hours"] * 3600
    )
    watermark = initial_watermark if stored_watermark is None else stored_watermark
    if (
        responses[1:]
        and responses[0]["status"] == 400
        and responses[0]["page_cursor"] is not None
    ):
        responses = responses[1:]
    pages = []
    for page_number, response in enumerate(responses, 1):
        page = _parse_response("cursor", response)
        dates = [
            date
            for record in page.records or []
            if (date := number(record.get("pubDate"))) is not None
        ]
        cursor = string((page.envelope or {}).get("nextCursor")) or None
        stop_conditions = {
            page.error: True,
            "empty": page_number == 1
            and response["page_cursor"] is None
            and not page.records,
            "watermark_reached": dates
            and min(dates) < watermark - source["overlap_seconds"],
            "end_of_feed": cursor is None,
            "max_pages": page_number >= source["max_pages"]
            or page_number == len(responses),
        }
        reason = next(
            (name for name, triggered in stop_conditions.items() if name and triggered),
            None,
        )
        pages.append(
            {
                "answer": response,
                "records": page.records,
                "dates": dates,
                "cursor": cursor,
                "reason": reason,
            }
        )
        if reason:
            break
    start_cursor = responses[0]["page_cursor"]
    return (
        watermark,
        stored_watermark is not None
        and start_cursor is not None
        and start_cursor == state.get("last_cursor"),
        pages,
    )


def _make_outcome(status, reason, state, records=(), **details):
    return {
        "status": status,
        "reason": reason,
        "state": state,
        "records": list(records),
        **details,
    }


def _extract_sweep(data, run, state):
    watermark, resumed, pages = _simulate_sweep(data, run, state)
    reason = pages[-1]["reason"]
    if reason in ("http_error", "format_error", "schema_error", "empty"):
        return _make_outcome("failed", reason, state)
    high_watermark = integer(state.get("sweep_high_watermark")) if resumed else None
    if high_watermark is None:
        high_watermark = next(
            (
                min(math.floor(max(page["dates"])), 2**63 - 1)
                for page in pages
                if page["dates"]
            ),
            None,
        )
    if reason == "max_pages":
        next_state = dict(
            zip(SWEEP_STATE_PARSERS, (watermark, pages[-1]["cursor"], high_watermark))
        )
    else:
        next_state = {
            "last_seen_published_at": (
                watermark if high_watermark is None else max(watermark, high_watermark)
            )
        }
    records = [record for page in pages for record in page["records"]]
    return _make_outcome(
        "fetched", reason, next_state, records, pages=len(pages), resumed=resumed
    )


def _extract_snapshot(data, run, state):
    kind = data.sources[run[0]]["kind"]
    response = data.answers[run][0]
    if kind == "counted" and response["status"] == 304:
        return _make_outcome("not_modified", "http_304_not_modified", state)
    page = _parse_response(kind, response)
    digest = sha256_hex(response["body"])
    if page.error:
        return _make_outcome("failed", page.error, state)
    cache_headers = {
        "last_modified": get_header(response, "last-modified"),
        "etag": get_header(response, "etag"),
    }
    validators = {
        name: value
        for name, value in cache_headers.items()
        if value is not None and kind == "counted"
    }
    if not data.runs[run[1]]["full_refresh"] and digest == state.get("content_sha256"):
        return _make_outcome(
            "not_modified", "content_sha256_unchanged", state | validators, page.records
        )
    if not page.records:
        return _make_outcome("failed", "empty", state)
    feed_metadata = (
        {"last_updated": (page.envelope or {}).get("last_updated")}
        if kind == "array"
        else {}
    )
    return _make_outcome(
        "fetched",
        None,
        {"content_sha256": digest, **validators, **feed_metadata},
        page.records,
    )


def _extract_feeds(data, run, state):
    responses = data.answers[run]
    pages = [_parse_response("rss", response) for response in responses]
    if errors := [page.error for page in pages if page.error]:
        return _make_outcome("failed", errors[0], state)
    hashes = [
        (response["feed"], sha256_hex(response["body"]))
        for response in responses
        if response["feed"] is not None
    ]
    changed_feeds = sorted(
        {feed for feed, digest in hashes if _feed_hashes(state).get(feed) != digest}
    )
    records = [record for page in pages for record in page.records]
    details = {
        "changed": changed_feeds,
        "pages": len(pages),
        "empty": sum(not page.records for page in pages),
    }
    if not changed_feeds and not data.runs[run[1]]["full_refresh"]:
        return _make_outcome(
            "not_modified", "all_feed_hashes_unchanged", state, records, **details
        )
    if not records:
        return _make_outcome("failed", "empty", state)
    return _make_outcome(
        "fetched", None, {"feed_sha256": dict(hashes)}, records, **details
    )


def _extract(data, run, state):
    extractors = {"cursor": _extract_sweep, "rss": _extract_feeds}
    return extractors.get(data.sources[run[0]]["kind"], _extract_snapshot)(
        data, run, state
    )


def _extraction_rows(data, kind, detail_count, get_details):
    for run in _pending_runs(data, [kind]):
        result = _extract(data, run, data.stored_state(run[0]))
        values = (
            [None] * detail_count
            if result["status"] == "failed"
            else get_details(result)
        )
        yield (*run, result["status"], result["reason"], *values)


def _state_values(state, **parsers):
    return [parse(state.get(name)) for name, parse in parsers.items()]


def sweep_page_selection(data):
    for run in _pending_runs(data, ["cursor"]):
        watermark, _, pages = _simulate_sweep(data, run, data.stored_state(run[0]))
        for page_number, page in enumerate(pages, 1):
            record_count = None if page["records"] is None else len(page["records"])
            date_range = min(page["dates"], default=None), max(
                page["dates"], default=None
            )
            yield (
                *run,
                page_number,
                watermark,
                record_count,
                *date_range,
                page["reason"],
            )


def extract_cursor_feeds(data):
    def get_details(result):
        state = _state_values(result["state"], **SWEEP_STATE_PARSERS)
        return result["pages"], len(result["records"]), result["resumed"], *state

    return _extraction_rows(data, "cursor", 6, get_details)


def extract_array_feeds(data):
    def get_details(result):
        return len(result["records"]), *_state_values(
            result["state"], content_sha256=string, last_updated=integer
        )

    return _extraction_rows(data, "array", 3, get_details)


def extract_counted_feeds(data):
    def get_details(result):
        state = _state_values(
            result["state"], content_sha256=string, last_modified=string, etag=string
        )
        return len(result["records"]), *state

    return _extraction_rows(data, "counted", 4, get_details)


def extract_rss_feeds(data):
    def get_details(result):
        return (
            result["changed"],
            result["pages"],
            len(result["records"]),
            result["empty"],
        )

    return _extraction_rows(data, "rss", 4, get_details)


def sweep_catch_up(data):
    states = {source: data.stored_state(source) for source in data.sources}
    for run in _pending_runs(data, ["cursor"]):
        result = _extract(data, run, states[run[0]])
        states[run[0]] = result["state"]
        counts = (
            (None, None)
            if result["status"] == "failed"
            else (result["pages"], len(result["records"]))
        )
        yield (
            *run,
            result["status"],
            result["reason"],
            *counts,
            *_state_values(result["state"], **SWEEP_STATE_PARSERS),
        )


def feed_hash_changes(data):
    for run, responses in data.answers.items():
        if data.sources.get(run[0], {}).get("kind") == "rss":
            current = {
                r["feed"]: sha256_hex(r["body"])
                for r in responses
                if r["status"] == 200 and r["feed"] is not None
            }
            stored = _feed_hashes(data.stored_state(run[0]))
            for feed in current | stored:
                new_hash = current.get(feed)
                old_hash = stored.get(feed)
                status = "unchanged" if new_hash == old_hash else "changed"
                yield (
                    *run,
                    feed,
                    new_hash,
                    old_hash,
                    (
                        "new"
                        if old_hash is None
                        else "not_fetched" if new_hash is None else status
                    ),
                )


def _final_outcome(source, result):
    if result["status"] != "fetched":
        return (
            ("failed", "extract", None)
            if result["status"] == "failed"
            else ("not_modified", None, 0)
        )
    if not result["records"] or exceeds_missing_threshold(source, result["records"]):
        return "failed", "validate", None
    if has_reserved_fields(result["records"]):
        return "failed", "load_bronze", None
    return "succeeded", None, len(result["records"])


def ingest_end_to_end(data):
    for run in data.answers:
        if run in data.manifests and run[0] in data.sources and run[1] in data.runs:
            yield (*run, "already_committed", None, None, None)
    updated_sources = set()
    for run in _pending_runs(data):
        outcome = _final_outcome(
            data.sources[run[0]], _extract(data, run, data.stored_state(run[0]))
        )
        if outcome[0] == "failed":
            yield (*run, *outcome, None)
        else:
            yield (
                *run,
                *outcome,
                "stale_skipped" if run[0] in updated_sources else "applied",
            )
            updated_sources.add(run[0])


def _consumed_responses(data, run):
    kind = data.sources[run[0]]["kind"]
    if kind == "cursor":
        return [
            page["answer"]
            for page in _simulate_sweep(data, run, data.stored_state(run[0]))[2]
        ]
    return data.answers[run] if kind == "rss" else data.answers[run][:1]


def _classify_extract_error(kind, responses, reason):
    error_types = {
        "format_error": "ResponseFormatError",
        "schema_error": "SchemaError",
        "empty": "EmptyResponseError",
    }
    if reason in error_types:
        return error_types[reason]
    status, cursor = next(
        pick(response, "status", "page_cursor")
        for response in responses
        if response["status"] != 200
    )
    if status is None or status in (408, 425, 429) or 500 <= status <= 599:
        return "RateLimitedError" if status == 429 else "TransientHttpError"
    return (
        "InvalidCursorError"
        if (kind, status) == ("cursor", 400) and cursor is not None
        else "PermanentHttpError"
    )


def _page_warnings(kind, responses):
    for response in responses:
        page, feed_suffix = _parse_response(kind, response), (
            "" if response["feed"] is None else f": {response['feed']}"
        )
        declared_count = integer((page.envelope or {}).get("job-count"))
        checks = {
            "notice_missing": kind == "array" and page.envelope is None,
            "count_differs": kind == "counted"
            and declared_count not in (None, len(page.records or [])),
            "feed_empty": kind == "rss" and not page.records,
        }
        yield from (
            warning + feed_suffix
            for warning, triggered in checks.items()
            if triggered and not page.error
        )


def metrics_view_rows(data):
    stages = ["extract", "validate", "load_bronze", "commit_state"]
    attempts = group_by(data.attempts, run_of)
    for run in _pending_runs(data):
        source = data.sources[run[0]]
        responses = _consumed_responses(data, run)
        result = _extract(data, run, data.stored_state(run[0]))
        status, failed_stage, _ = _final_outcome(source, result)
        status_counts = Counter(
            str(row["status"] or row["error_name"] or "Unknown")
            for row in attempts[run]
        )
        error = validation = None
        if failed_stage:
            stage_errors = {
                "validate": "ValidationError",
                "load_bronze": "PersistenceError",
            }
            error_type = stage_errors.get(failed_stage) or _classify_extract_error(
                source["kind"], responses, result["reason"]
            )
            error = (
                failed_stage,
                error_type,
                error_type
                not in ("ValidationError", "InvalidCursorError", "PermanentHttpError"),
            )
        if result["status"] == "fetched":
            record_count = len(result["records"])
            ids = _job_ids(data, run, result["records"])
            validation = (
                failed_stage != "validate",
                record_count,
                record_count - len(ids),
                len(ids) - len(set(ids)),
            )
        executed_stages = stages[: stages.index(failed_stage or stages[-1]) + 1]
        stage_results = [
            (stage, "failed" if stage == failed_stage else "success")
            for stage in executed_stages
        ]
        warnings = ["cursor_rejected"] * (responses[0] is not data.answers[run][0])
        warnings += ["page_cap_reached"] * (result["reason"] == "max_pages")
        warnings += _page_warnings(source["kind"], responses)
        yield (
            *run,
            status,
            sorted(status_counts.items()),
            error,
            validation,
            stage_results,
            warnings,
        )


def ingest_backlog_in_order(data):
    states = {source: data.stored_state(source) for source in data.sources}
    versions = {
        source: data.states.get(source, {}).get("state_version", 0)
        for source in data.sources
    }
    for run in _pending_runs(data):
        result = _extract(data, run, states[run[0]])
        outcome = _final_outcome(data.sources[run[0]], result)
        if outcome[0] != "failed":
            states[run[0]] = result["state"]
            versions[run[0]] += 1
        yield (*run, *outcome, versions[run[0]])


def _validate(data, run):
    extraction = data.extractions[run]
    source = data.sources[run[0]]
    responses = data.archive.get(run, [])
    expected_responses = [
        (200, (request or {}).get("body_sha256")) for request in extraction["requests"]
    ]
    pages = [
        parse_page(source["kind"], row, decode_archived_body(row)) for row in responses
    ]
    prechecks = {
        "already_committed": run in data.manifests,
        "not_modified": extraction["status"] == "not_modified",
        "archive_missing": not responses,
        "archive_corrupt": not all(map(is_intact, responses)),
        "archive_mismatch": [pick(row, "status", "body_sha256") for row in responses]
        != expected_responses,
        "parse_error": any(page.error for page in pages),
    }
    for status, triggered in prechecks.items():
        if triggered:
            return status, None
    records = [record for page in pages for record in page.records]
    if len(records) != extraction["records_received"]:
        return "count_mismatch", records
    return (
        "no_records"
        if not records
        else "fields_missing" if exceeds_missing_threshold(source, records) else "valid"
    ), records


def _job_ids(data, run, records):
    return [
        source_job_id
        for record in records
        if (source_job_id := job_id(data.sources[run[0]], record)) is not None
    ]


def validate_runs(data):
    for run in data.extractions:
        if run[0] in data.sources:
            status, records = _validate(data, run)
            if records is None:
                yield (*run, status, None, None, None)
            else:
                ids = _job_ids(data, run, records)
                yield (
                    *run,
                    status,
                    len(records),
                    len(records) - len(ids),
                    len(ids) - len(set(ids)),
                )


def _archive_messages(validation_status, kind, responses, requests):
    if validation_status == "archive_missing":
        yield "Raw archive is missing; re-run extract"
    elif validation_status == "archive_corrupt":
        seq = next(row["seq"] for row in responses if not is_intact(row))
        yield f"Archived body for request #{seq} failed its SHA-256 check"
    elif validation_status == "archive_mismatch" and len(responses) != len(requests):
        yield f"Raw archive holds {len(responses)} responses, extraction recorded {len(requests)}"
    elif validation_status == "archive_mismatch":
        for row, request in zip(responses, requests):
            if row["status"] != 200:
                yield f"Request #{row['seq']} archived with HTTP {row['status']}"
            if row["body_sha256"] != (request or {}).get("body_sha256"):
                yield f"Request #{row['seq']} body differs from the extraction record"
    elif validation_status == "parse_error":
        errors = (
            parse_page(kind, row, decode_archived_body(row)).error for row in responses
        )
        yield f"Archived response no longer parses: {next(filter(None, errors))}"


def _record_messages(source, records, ids, expected_count):
    total = len(records)
    id_label = f"'{source['id_field']}'"
    if total != expected_count:
        yield "error", f"Parsed {total} records from the archive but extraction counted {expected_count}"
    if not total:
        yield "error", "Extraction fetched data but produced zero records"
    required_fields = [name for name in source["required_fields"] if name is not None]
    missing_counts = [
        (f"required field '{name}'", count_missing(records, name))
        for name in required_fields
    ]
    for label, missing in [
        (f"identity field {id_label}", total - len(ids)),
        *missing_counts,
    ]:
        if missing:
            text = f"{label} missing on {missing}/{total} records ({round(Fraction(1000 * missing, total)) / 10}%)"
            yield (
                ("error", f"{text} — provider schema may have changed")
                if missing * 20 > total
                else ("warning", text)
            )
    if duplicate_count := len(ids) - len(set(ids)):
        note = "(kept as received; deduplication belongs to Silver)"
        yield "warning", f"{duplicate_count} duplicate {id_label} values within this run {note}"


def validation_messages(data):
    for run, extraction in data.extractions.items():
        if source := data.sources.get(run[0]):
            status, records = _validate(data, run)
            if records is None:
                archive_errors = _archive_messages(
                    status,
                    source["kind"],
                    data.archive.get(run, []),
                    extraction["requests"],
                )
                messages = [("error", text) for text in archive_errors]
            else:
                messages = _record_messages(
                    source,
                    records,
                    _job_ids(data, run, records),
                    extraction["records_received"],
                )
            for severity, group in group_by(
                messages, lambda message: message[0]
            ).items():
                yield from (
                    (*run, severity, ordinal, text)
                    for ordinal, (_, text) in enumerate(group, 1)
                )


def loadable_runs(data):
    """Yield (run key, extraction, record count, distinct job IDs) for each loadable run, in commit order."""
    for run, extraction in sorted(
        data.extractions.items(),
        key=lambda item: pick(item[1], "completed_at", "run_id"),
    ):
        if run[0] in data.sources:
            status, records = _validate(data, run)
            if status == "valid" and not has_reserved_fields(records):
                yield run, extraction, len(records), set(_job_ids(data, run, records))


def load_and_commit_runs(data):
    seen_keys = set(data.postings())
    for run, extraction, record_count, ids in loadable_runs(data):
        keys = {(run[0], source_job_id) for source_job_id in ids}
        key_counts = len(keys - seen_keys), len(keys & seen_keys)
        load_counts = record_count, len(data.archive[run])
        yield (
            *run,
            extraction["ingestion_date"],
            *load_counts,
            *key_counts,
            extraction["state_version_before"],
        )
        seen_keys |= keys


def restart_interrupted_load(data):
    rows_by_run = group_by(data.committed, run_of)
    for run in data.manifests:
        yield (
            *run,
            "existing",
            1,
            len(rows_by_run[run]),
            len({row["source_job_id"] for row in rows_by_run[run]} - {None}),
        )
    for run, _, record_count, ids in loadable_runs(data):
        yield (*run, "loaded", 1, record_count, len(ids))


def _commits_by_source(data):
    commits = [
        {**row, "at": row["committed_at"], "status": "succeeded"}
        for row in data.manifests.values()
    ]
    for run, row in data.extractions.items():
        if row["status"] == "not_modified" and run not in data.manifests:
            commits.append({**row, "at": row["completed_at"]})
    return group_by(
        sorted(commits, key=lambda row: pick(row, "at", "run_id")),
        lambda row: row["source"],
    )


def commit_source_state(data):
    state_columns = (
        "state_version",
        "last_successful_run_id",
        "last_bronze_run_id",
        "incremental",
    )
    for source, commits in _commits_by_source(data).items():
        stored = data.states.get(source)
        version, last_run_id, bronze_run_id, state_json = (
            pick(stored, *state_columns) if stored else (0, None, None, "{}")
        )
        for commit in commits:
            run_id, expected_version = pick(commit, "run_id", "state_version_before")
            if run_id == last_run_id and version == expected_version + 1:
                outcome = "already_applied"
            elif version != expected_version:
                outcome = "stale_skipped"
            else:
                outcome = "applied"
                version = version + 1
                last_run_id = run_id
                state_json = commit["state_after"]
                bronze_run_id = (
                    run_id if commit["status"] == "succeeded" else bronze_run_id
                )
            yield source, run_id, outcome, version, last_run_id, bronze_run_id, state_json


def rebuild_state_history(data):
    for source, commits in _commits_by_source(data).items():
        applied_commits = []
        for commit in commits:
            if commit["state_version_before"] == len(applied_commits):
                applied_commits.append(commit)
        for version, (commit, next_commit) in enumerate(
            zip(applied_commits, [*applied_commits[1:], {"at": None}]), 1
        ):
            yield source, version, *pick(
                commit, "run_id", "status", "state_after", "at"
            ), next_commit["at"]
