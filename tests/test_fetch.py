"""Tests for the fetch job, using fake job boards and a clock that advances only on sleep. No network access."""

from __future__ import annotations

import io
from urllib.error import HTTPError

import pytest
from pyspark.sql import functions as F

from feedloom.jobs.extract import extract
from feedloom.jobs.fetch import fetch
from feedloom.sources.lake import Lake
from feedloom.sources.poller import Network, http_get
from tests.boards import answer, day, jobs, page, run, source, state
from tests.naive.terms import group_by, pick
from tests.support import assert_same_rows, collect_dicts, write_tables

NOW = int(day(1).timestamp())
RSS = b"<rss><channel><item><title>A: B</title></item></channel></rss>"


class FakeNetwork:
    def __init__(self):
        self.time = NOW
        self.answers = {
            "paged.example/jobs?limit=20&cursor=old": [(400, [], b"")],
            "paged.example/jobs?limit=20": [
                (200, [], page(jobs(1, pubDate=NOW), nextCursor="p 2"))
            ],
            "paged.example/jobs?limit=20&cursor=p+2": [
                (200, [], page(jobs(2, pubDate=5), nextCursor="p3"))
            ],
            "capped.example/jobs?limit=20": [
                (200, [], page(jobs(1, pubDate=NOW), nextCursor="p2"))
            ],
            "shaky.example/jobs": [
                TimeoutError(),
                (429, [("Retry-After", "30")], b""),
                (200, [], page(jobs(1))),
            ],
            "down.example/jobs": [(503, [], b"")] * 3,
            "busy.example/jobs": [
                (429, [("retry-after", "Thu, 03 Sep 2026 06:00:00 GMT")], b"")
            ],
            "gone.example/jobs": [(404, [], b"")],
            "feeds.example/jobs/a.rss": [(200, [], RSS)],
            "feeds.example/jobs/b.rss": [(200, [], RSS)],
        }

    def get(self, url, headers):
        if headers == {"If-None-Match": "v1"}:
            return 304, [], b""
        response = self.answers[url.removeprefix("https://")].pop(0)
        if isinstance(response, Exception):
            raise response
        return response

    def now(self):
        return self.time

    def sleep(self, seconds):
        self.time += seconds


def network():
    fake = FakeNetwork()
    return Network(fake.get, fake.now, fake.sleep)


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    sources = [source(name) for name in ("shaky", "down", "busy", "gone", "cached")] + [
        source("paged", "cursor"),
        source("capped", "cursor", max_pages=1),
        source("feeds", "rss", feeds=["b", "a"], min_interval_ms=2000),
    ]
    names = [row["source"] for row in sources]
    states = [
        state("paged", last_seen_published_at=NOW - 9000, last_cursor="old"),
        state("cached", etag="v1"),
    ]
    base_dir = tmp_path_factory.mktemp("polled")
    tables = {
        "feed_sources": sources,
        "ingest_runs": [run(1, *names), run(2, *names)],
        "source_states": states,
    }
    fetched_lake = Lake(
        spark, base_dir / "lake", write_tables(base_dir / "inputs", **tables)
    )
    fetch(fetched_lake, network())
    return fetched_lake


@pytest.fixture(scope="module")
def log(lake):
    return group_by(
        collect_dicts(lake.fetch_log.orderBy("seq", "attempt")),
        lambda row: row["source"],
    )


def test_retries_only_transient_errors(log):
    statuses = {
        name: [row["status"] for row in log[name]]
        for name in ("shaky", "down", "busy", "gone")
    }
    assert statuses == {
        "shaky": [None, 429, 200],
        "down": [503] * 3,
        "busy": [429],
        "gone": [404],
    }
    assert log["shaky"][0]["error_name"] == "TimeoutError"


def test_delays_respect_rate_limit_backoff_and_retry_after(log):
    def get_delay(name, index):
        return (
            log[name][index + 1]["fetched_at"] - log[name][index]["fetched_at"]
        ).total_seconds()

    assert get_delay("feeds", 0) == 2
    assert 1 <= get_delay("down", 0) <= 2 <= get_delay("down", 1) <= 4
    assert get_delay("shaky", 1) == pytest.approx(30)


def test_pagination_restarts_on_rejected_cursor_and_stops_at_watermark_or_page_limit(
    log,
):
    assert [pick(row, "seq", "page_cursor") for row in log["paged"]] == [
        (1, "old"),
        (2, None),
        (3, "p 2"),
    ]
    assert len(log["capped"]) == 1


def test_skips_runs_already_logged_or_not_yet_due(lake):
    assert fetch(lake, network()).isEmpty()


def test_extract_reads_fetch_log(lake):
    expected = [("shaky", 1), ("paged", 2), ("capped", 1), ("feeds", 2), ("cached", 0)]
    assert_same_rows(
        extract(lake).filter("status != 'failed'").select("source", "records_received"),
        expected,
    )


def test_refetches_once_after_transient_extract_failure(spark, make_lake):
    lake = make_lake(
        feed_sources=[source("shaky"), source("gone")],
        ingest_runs=[run(1, "shaky", "gone")],
        fetch_log=[
            answer("shaky", 1, b"", attempt=3, status=503),
            answer("gone", 1, b"", status=404),
        ],
    )
    failures = [(1, "shaky", "TransientHttpError"), (2, "gone", "PermanentHttpError")]
    common_values = {
        "run_id": "r1",
        "stage": "extract",
        "status": "failed",
        "try_number": 1,
        "event_at": day(1),
    }
    events_df = spark.createDataFrame(
        failures, "event_id bigint, source string, error_type string"
    )
    lake.event_table.upsert(
        events_df.withColumns(
            {name: F.lit(value) for name, value in common_values.items()}
        )
    )

    attempts_df = fetch(lake, network()).select("source", "attempt", "status")
    assert_same_rows(
        attempts_df, [("shaky", 4, None), ("shaky", 5, 429), ("shaky", 6, 200)]
    )
    assert fetch(lake, network()).isEmpty()


def test_http_get_returns_error_response_without_raising(monkeypatch):
    def fake_urlopen(request, timeout):
        assert request.get_header("If-none-match") == "v1"
        raise HTTPError(
            request.full_url,
            429,
            "Too Many Requests",
            {"Retry-After": "5"},
            io.BytesIO(b"wait"),
        )

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    assert http_get("https://board.example/", {"If-None-Match": "v1"}) == (
        429,
        [("Retry-After", "5")],
        b"wait",
    )


def test_http_get_rejects_non_http_urls():
    with pytest.raises(ValueError, match="not a web address"):
        http_get("file:///nowhere", {})
