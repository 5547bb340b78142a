"""Example-based tests for source state propagation across runs."""

from __future__ import annotations

from feedloom.operators import extraction
from tests.boards import answer, day, jobs, page, run, source, state
from tests.support import assert_same_rows

NOW = int(day(0).timestamp())
HOUR = 3600


def evaluate_runs_in_order(lake):
    runs = extraction.get_logged_runs(
        lake.fetch_log, lake.feed_sources, lake.ingest_runs
    )
    attempts = extraction.summarize_attempts(lake.fetch_log, runs, with_checks=True)
    run_pages = extraction.collect_run_pages(attempts, lake.source_states)
    return extraction.evaluate_runs(
        extraction.propagate_source_state(run_pages, loading=True)
    )


def test_watermark_advances_only_after_page_limited_sweep_resumes_and_completes(
    make_lake,
):
    def make_response(run_number, seq, published_at, cursor, next_cursor):
        return answer(
            "a",
            run_number,
            page(jobs(1, pubDate=published_at), nextCursor=next_cursor),
            seq,
            page_cursor=cursor,
        )

    watermark = NOW - 10 * HOUR
    lake = make_lake(
        feed_sources=[source("a", "cursor", max_pages=2)],
        source_states=[state("a", last_seen_published_at=watermark)],
        ingest_runs=[run(0), run(1), run(2), run(3, full_refresh=True)],
        fetch_log=[
            make_response(0, 1, NOW, None, "c1"),
            make_response(0, 2, NOW - HOUR, "c1", "c2"),
            answer("a", 1, b"", status=503, page_cursor="c2"),
            make_response(2, 1, watermark - HOUR, "c2", "c3"),
            make_response(2, 2, watermark - HOUR - 1, "c3", "c4"),
            make_response(3, 1, str(NOW), None, None),
        ],
    )
    state_columns = [
        "proposed.last_seen_published_at",
        "proposed.last_cursor",
        "proposed.sweep_high_watermark",
    ]
    assert_same_rows(
        evaluate_runs_in_order(lake).select(
            "run_id", "reason", "records_received", *state_columns
        ),
        [
            ("r0", "max_pages", 2, watermark, "c2", NOW),
            ("r1", "http_error", 0, watermark, "c2", NOW),
            ("r2", "watermark_reached", 2, NOW, None, None),
            ("r3", "end_of_feed", 1, NOW + 24 * HOUR, None, None),
        ],
    )


def test_snapshot_is_marked_not_modified_only_if_previously_loaded(make_lake):
    valid_body = page(jobs(1))
    missing_title_body = page([{"id": 1}])
    bodies = [
        missing_title_body,
        missing_title_body,
        valid_body,
        valid_body,
        valid_body,
    ]
    lake = make_lake(
        feed_sources=[source("a")],
        ingest_runs=[
            run(run_number, full_refresh=run_number == 4) for run_number in range(5)
        ],
        fetch_log=[
            answer("a", run_number, body, headers=[("ETag", f"v{run_number}")])
            for run_number, body in enumerate(bodies)
        ],
    )
    assert_same_rows(
        evaluate_runs_in_order(lake).select(
            "run_id", "status", "state_version_before", "proposed.etag"
        ),
        [
            ("r0", "fetched", 0, "v0"),
            ("r1", "fetched", 0, "v1"),
            ("r2", "fetched", 0, "v2"),
            ("r3", "not_modified", 1, "v3"),
            ("r4", "fetched", 2, "v4"),
        ],
    )
