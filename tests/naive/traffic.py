from __future__ import annotations

import re

from tests.naive.terms import get_header, parse_page, pick, rfc822, sha256_hex, trim


def _parse_retry_after(row):
    text = trim(get_header(row, "retry-after") or "")
    if re.fullmatch("[0-9]+", text):
        return float(text)
    return rfc822(text) and max(0.0, (rfc822(text) - row["fetched_at"]).total_seconds())


def _is_deferred(row):
    return row["status"] == 429 and (_parse_retry_after(row) or 0) > 120


def _is_accepted(kind, row):
    return row["status"] == 200 or (row["status"], kind) == (304, "counted")


def _known_runs(data):
    return [
        (run_key, data.sources[run_key[0]]["kind"], rows)
        for run_key, rows in data.answers.items()
        if run_key[0] in data.sources
    ]


def _record_count(kind, row):
    page = parse_page(kind, row, row["body"])
    return None if page.error else len(page.records)


def retry_after_seconds(data):
    for row in data.attempts:
        if (value := get_header(row, "retry-after")) is not None:
            yield (
                *pick(row, "source", "run_id", "seq", "attempt"),
                value,
                _parse_retry_after(row),
                _is_deferred(row),
            )


def request_outcomes(data):
    for run_key, kind, responses in _known_runs(data):
        for row in responses:
            status = row["status"]
            if _is_accepted(kind, row):
                outcome = "accepted", None
            elif status == 429:
                outcome = "deferred" if _is_deferred(row) else "rate_limited", True
            elif status in (None, 408, 425) or status // 100 == 5:
                outcome = "transient", True
            else:
                outcome = "permanent", False
            yield (*run_key, row["seq"], row["attempt"], status, *outcome)


def request_log(data):
    for run_key, kind, responses in _known_runs(data):
        accepted = [row for row in responses if _is_accepted(kind, row)]
        record_counts = [
            0 if row["status"] == 304 else _record_count(kind, row) for row in accepted
        ]
        for row, count in zip(accepted, record_counts):
            metadata = pick(
                row, "seq", "url", "status", "fetched_at", "elapsed_ms", "attempt"
            )
            yield (
                *run_key,
                *metadata,
                len(row["body"] or b""),
                sha256_hex(row["body"]),
                count,
                sum(filter(None, record_counts)),
            )


def classify_responses(data):
    for run_key, kind, responses in _known_runs(data):
        for row in responses:
            if row["status"] == 200:
                count = _record_count(kind, row)
                status = parse_page(kind, row, row["body"]).error or (
                    "ok" if count else "empty"
                )
                yield (
                    *run_key,
                    row["seq"],
                    get_header(row, "content-type") or "",
                    status,
                    count,
                )
