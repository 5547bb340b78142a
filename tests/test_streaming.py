"""Streaming results must match a single batch run despite out-of-order micro-batches and a mid-stream crash."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from feedloom.cli import STREAMING_JOBS
from feedloom.jobs.ingest import ingest
from feedloom.plans import sql
from feedloom.sources.lake import Lake
from feedloom.sources.schemas import FETCH_LOG_SCHEMA
from feedloom.streaming.archive import archive_load, late_responses_table
from feedloom.streaming.traffic import http_health
from tests.boards import answer, archived, day, make_handoff, jobs, page, run, source
from tests.naive import streams as naive
from tests.naive.terms import Data
from tests.support import append_rows, assert_same_rows, collect_dicts, run_duckdb


def crash_after_writing(job):
    """Fail a micro-batch after it writes its output but before Spark commits it, forcing a replay on restart."""

    def on_batch(batch_df, batch_id):
        job.on_batch(batch_df, batch_id)
        raise InterruptedError

    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        replace(job, on_batch=on_batch).catch_up()


@pytest.fixture
def follow(make_lake, odd_rows, folder):
    def run_in_three_batches(job_name, table):
        lake = make_lake(**{**odd_rows, table: odd_rows[table][0::3]})
        STREAMING_JOBS[job_name](lake, folder).catch_up()
        append_rows(lake.inputs.path, table, odd_rows[table][1::3])
        crash_after_writing(STREAMING_JOBS[job_name](lake, folder))
        append_rows(lake.inputs.path, table, odd_rows[table][2::3])
        return lake, STREAMING_JOBS[job_name](lake, folder).catch_up()

    return run_in_three_batches


@pytest.mark.parametrize(
    ("name", "table", "statement"),
    [
        ("overdue-stages", "stage_events", "stream_unfinished_stages"),
        ("first-seen", "manifests", "stream_first_seen"),
        ("latest-postings", "manifests", "stream_latest_postings"),
        ("snapshot-changes", "fetch_log", "stream_snapshot_changes"),
        ("http-health", "fetch_log", "stream_http_health"),
    ],
)
def test_streaming_output_matches_sql_across_batches_and_restarts(
    follow, odd_dir, name, table, statement
):
    _, result_df = follow(name, table)
    expected = run_duckdb(odd_dir, sql.load_statements()[statement])
    assert_same_rows(result_df.select(*expected.column_names), expected.to_pylist())


def test_run_metrics_handle_late_and_duplicate_events(follow, odd_dir):
    _, result_df = follow("run-metrics", "stage_events")
    assert_same_rows(result_df, naive.stream_run_metrics(Data(odd_dir)))


def test_runs_split_across_batches_are_loaded_exactly_once(follow, odd_dir):
    (lake, manifests_df), data = follow("archive-load", "archived_responses"), Data(
        odd_dir
    )
    # A run with extra responses is rejected unless it was committed before they arrived.
    for row in late_responses_table(lake).read().collect():
        if (run_key := (row.source, row.run_id)) not in data.manifests:
            assert len(data.archive[run_key]) > len(
                data.extractions[run_key]["requests"]
            )
            data.archive[run_key] = [
                response
                for response in data.archive[run_key]
                if response["seq"] != row.seq
            ]
    expected = [
        (source_name, run_id, record_count)
        for source_name, run_id, _, _, record_count, _ in naive.stream_archive_load(
            data
        )
    ]
    assert expected
    assert_same_rows(
        manifests_df.select("source", "run_id", "records_written"), expected
    )
    assert_same_rows(
        lake.records_of(manifests_df).groupBy("_source", "_run_id").count(), expected
    )


def test_duplicate_and_late_responses_do_not_change_committed_runs(make_lake):
    body = page(jobs(1))
    lake = make_lake(
        feed_sources=[source("a")],
        extractions=[make_handoff("a", 0, body), make_handoff("a", 1, body)],
        archived_responses=[
            archived("a", 0, body),
            archived("a", 0, body),
            archived("a", 1, body),
        ],
    )
    job = archive_load(lake.stream("archived_responses"), lake)
    manifests = collect_dicts(job.catch_up())
    assert len(manifests) == 2

    append_rows(
        lake.inputs.path,
        "archived_responses",
        [archived("a", 0, body), archived("a", 1, body, seq=2)],
    )
    assert_same_rows(job.catch_up(), manifests)
    assert_same_rows(lake.job_records.select("run_id"), [("r0",), ("r1",)])
    assert_same_rows(
        lake.report_table.read().select("run_id", "verdict"),
        [("r0", "valid"), ("r1", "valid")],
    )
    assert_same_rows(
        late_responses_table(lake).read().select("run_id", "seq"), [("r1", 2)]
    )


def test_streams_consume_rows_written_by_lake(spark, tmp_path, folder):
    body = page(jobs(1))
    append_rows(tmp_path / "inputs", "feed_sources", [source("a")])
    append_rows(tmp_path / "inputs", "ingest_runs", [run(1, "a")])
    lake = Lake(spark, tmp_path / "lake", tmp_path / "inputs")
    streams = {
        name: STREAMING_JOBS[name](lake, folder / name)
        for name in ("first-seen", "http-health", "run-metrics")
    }
    assert streams["first-seen"].catch_up().isEmpty()

    lake.fetch_table.upsert(
        spark.createDataFrame([answer("a", 1, body)], FETCH_LOG_SCHEMA)
    )
    ingest(lake)
    assert_same_rows(
        streams["first-seen"].catch_up(), [("a", "1", "r1", day(1), day(1), 1)]
    )
    assert_same_rows(
        streams["http-health"].catch_up().select("attempts", "bytes_received"),
        [(1, len(body))],
    )
    assert_same_rows(
        streams["run-metrics"].catch_up().select("event_count", "records_written"),
        [(8, 1)],
    )


def test_time_bounded_deduplication_still_counts_very_late_rows(make_lake, folder):
    recent_row = answer("a", 0, b"12345")
    late_row = answer("a", -900, b"1")
    lake = make_lake(fetch_log=[recent_row])
    job = http_health(lake.stream("fetch_log"), folder, copies_within="1 hour")
    job.catch_up()
    append_rows(lake.inputs.path, "fetch_log", [recent_row, late_row])
    hourly_df = job.catch_up().select("window_start", "attempts", "bytes_received")
    assert_same_rows(hourly_df, [(day(0), 1, 5), (day(-900), 1, 1)])
