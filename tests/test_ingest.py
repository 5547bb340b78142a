"""Tests for ingestion output, crash recovery and idempotent reruns."""

from __future__ import annotations

import gzip
import json
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from feedloom.jobs.extract import extract, get_terminal_runs, get_pending_runs_and_files
from feedloom.jobs.ingest import ingest
from feedloom.jobs.load import commit_records, load, validate_and_load, write_records
from feedloom.jobs.validate import validate
from feedloom.operators.scheduling import find_failed_runs
from feedloom.plans.lake import manifest_audit
from feedloom.plans.operations import plan_source_retries
from feedloom.sources.keyed_table import KeyedTable
from feedloom.sources.lake import Lake
from feedloom.sources.record_files import RecordFiles
from feedloom.sources.schemas import FETCH_LOG_SCHEMA
from feedloom.sources.shapes import FeedShape
from feedloom.sources.typed_view import read_typed_records
from feedloom.sources.views import run_sql, source_view
from tests.boards import (
    answer,
    archived,
    day,
    make_handoff,
    jobs,
    loaded,
    make_manifest,
    page,
    run,
    source,
    state,
)
from tests.naive.terms import sha256_hex
from tests.support import append_rows, assert_same_rows, to_multiset, write_tables

BOARDS = ("good", "down", "renamed", "clash")
BACKLOG = {
    "feed_sources": [source(name) for name in BOARDS],
    "ingest_runs": [run(0, "good"), run(1, *BOARDS), run(2, "good"), run(3, "good")],
    "source_states": [state("good", 1)],
    "manifests": [make_manifest("good", 0, records_written=2)],
    "job_records": loaded("good", 0, jobs(1, 2)) + loaded("good", 1, jobs(98, 99)),
    "fetch_log": [
        answer("good", 0, page(jobs(7))),
        answer(
            "good",
            1,
            page(jobs(2, 3, 4)),
            headers=[("ETag", "v1"), ("Set-Cookie", "made=up")],
        ),
        answer("good", 2, page(jobs(2, 3, 4))),
        answer("good", 3, page(jobs(4, 5, tags=["x"]))),
        answer("down", 1, b"", status=503),
        answer("renamed", 1, page([{"id": 1, "name": "Job"}])),
        answer("clash", 1, page(jobs(1, _source="theirs"))),
    ],
}
STATE_COLUMNS = [
    "source",
    "state_version",
    "status",
    "last_successful_run_id",
    "last_bronze_run_id",
    "incremental",
]


def contents(lake):
    """Return a snapshot of the lake's tables, excluding timestamps and directory names that vary between executions."""
    return {
        "records": to_multiset(lake.job_records),
        "manifests": to_multiset(
            lake.manifests.select("source", "run_id", "records_written", "new_records")
        ),
        "states": to_multiset(lake.source_states.select(*STATE_COLUMNS)),
        "metrics": to_multiset(
            lake.metrics_table.read().select(
                "source", "run_id", "status", "records_written"
            )
        ),
        "summaries": to_multiset(
            lake.summary_table.read().select(
                "run_id", "status", "failed_sources", "records_written"
            )
        ),
    }


@pytest.fixture(scope="module")
def ingested(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("ingested")
    lake = Lake(spark, base_dir / "lake", write_tables(base_dir / "inputs", **BACKLOG))
    ingest(lake, in_order=True)
    return lake


def test_commits_only_valid_runs_and_replaces_uncommitted_records(ingested):
    expected_ids = [
        ("r0", "1"),
        ("r0", "2"),
        ("r1", "2"),
        ("r1", "3"),
        ("r1", "4"),
        ("r3", "4"),
        ("r3", "5"),
    ]
    assert_same_rows(
        ingested.job_records.select("run_id", "source_job_id"), expected_ids
    )
    counts_df = ingested.manifest_table.written().select(
        "run_id", "new_records", "previously_seen_records"
    )
    assert_same_rows(counts_df, [("r1", 2, 1), ("r3", 1, 1)])


def test_state_advances_on_success_and_records_failures(ingested):
    final_state = json.dumps(
        {"content_sha256": sha256_hex(page(jobs(4, 5, tags=["x"])))},
        separators=(",", ":"),
    )
    assert_same_rows(
        ingested.source_states.select(
            "source", "state_version", "status", "incremental", "error_stage"
        ),
        [
            ("good", 4, "succeeded", final_state, None),
            ("down", 0, "failed", "{}", "extract"),
            ("renamed", 0, "failed", "{}", "validate"),
            ("clash", 0, "failed", "{}", "load_bronze"),
        ],
    )


def test_source_failure_marks_scheduler_run_partially_failed(ingested):
    assert_same_rows(
        ingested.summary_table.read().select(
            "run_id", "status", "failed_sources", "requests_made", "records_written"
        ),
        [
            ("r1", "partially_failed", ["clash", "down", "renamed"], 3, 3),
            ("r2", "succeeded", [], 1, 0),
            ("r3", "succeeded", [], 1, 2),
        ],
    )


def test_reports_accept_lake_as_input(spark, ingested):
    assert {
        row.verdict for row in manifest_audit(spark, ingested.root.path).collect()
    } == {"ok"}
    retries_df = plan_source_retries(spark, ingested.root.path).filter("run_id = 'r1'")
    assert_same_rows(
        retries_df.select("source", "resume_stage", "error_type", "tries_left"),
        [
            ("down", "extract", "TransientHttpError", 2),
            ("renamed", "validate", "ValidationError", 0),
            ("clash", "load_bronze", "PersistenceError", 2),
        ],
    )


def test_nested_metrics_columns_are_queryable_with_sql(ingested):
    query = """
        SELECT source, error.stage, error.type, error.try_number, error.at = updated_at, validation.ok,
               size(validation.errors), http_status_counts[0].label, size(attempts)
        FROM ingestion_metrics WHERE run_id = 'r1' AND source != 'clash'"""
    assert_same_rows(
        run_sql(ingested, query),
        [
            ("good", None, None, None, None, True, 0, "200", 8),
            ("down", "extract", "TransientHttpError", 1, True, None, None, "503", 2),
            ("renamed", "validate", "ValidationError", 1, True, False, 1, "200", 4),
        ],
    )


def test_archive_is_gzipped_json_lines_and_supports_lookup_by_run(ingested):
    files = Path(ingested.archive.folder.path).rglob("*.json.gz")
    entries = [json.loads(line) for file in files for line in gzip.open(file)]
    (entry,) = [
        entry
        for entry in entries
        if (entry["source"], entry["run_id"]) == ("good", "r1")
    ]
    assert len(entries) == 4
    assert entry["response"]["headers"] == {"etag": "v1"}
    assert list(entry["context"]) == ["cursor", "feed", "page"]
    assert (
        sha256_hex(entry["body"].encode())
        == entry["response"]["body_sha256"]
        == sha256_hex(page(jobs(2, 3, 4)))
    )

    extraction = ingested.extractions.filter(
        "source = 'good' AND run_id = 'r1'"
    ).first()
    (row,) = (
        ingested.archive.find(extraction.batch, "good", "r1")
        .withColumn("file", F.input_file_name())
        .collect()
    )
    assert row.body == entry["body"]
    assert f"/{extraction.archive_location}/" in row.file


def test_record_files_are_plain_zstd_parquet_with_provider_columns(ingested):
    files = list(
        Path(ingested.record_files.folder.path).glob(
            f"*/*/ingestion_date={day(3).date()}/*.parquet"
        )
    )
    rows = [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]
    assert sorted((row["_source"], row["id"], row["tags"]) for row in rows) == [
        ("good", 4, ["x"]),
        ("good", 5, ["x"]),
    ]
    assert (
        pq.ParquetFile(files[0]).metadata.row_group(0).column(0).compression == "ZSTD"
    )


def test_run_lookup_uses_partition_pruning_and_predicate_pushdown(ingested, capsys):
    records_df = ingested.find_records("good", "r3")
    assert_same_rows(records_df.select("id"), [(4,), (5,)])
    records_df.explain("formatted")
    plan = capsys.readouterr().out
    assert (
        f"= {day(3).date()})"
        in plan.partition("PartitionFilters")[2].partition("\n")[0]
    )
    assert "EqualTo(_source,good), EqualTo(_run_id,r3)" in plan
    assert ingested.find_records("down", "r1").isEmpty()


def test_recovery_from_crash_at_each_stage_matches_uninterrupted_ingestion(
    make_lake, ingested, monkeypatch
):
    lake = make_lake(**BACKLOG)
    original_publish = KeyedTable._publish
    tables_to_fail = ["extractions", "manifests", "source_states", "stage_events"]

    def failing_publish(self, *args):
        if tables_to_fail and self.folder.path.endswith(tables_to_fail[0]):
            raise InterruptedError(tables_to_fail.pop(0))
        original_publish(self, *args)

    monkeypatch.setattr(KeyedTable, "_publish", failing_publish)
    while tables_to_fail:
        with pytest.raises(InterruptedError):
            ingest(lake, in_order=True)
    ingest(lake, in_order=True)
    assert contents(lake) == contents(ingested)


def test_rerun_retries_only_transient_failures(ingested):
    contents_before = contents(ingested)
    files_before = set(Path(ingested.record_files.folder.path).rglob("*"))
    rerun_df = ingest(Lake(ingested.spark, ingested.root.path), in_order=True)
    assert_same_rows(
        rerun_df.select("source", "run_id", "status"),
        [
            *(("good", run_id, "already_committed") for run_id in ("r0", "r1", "r3")),
            ("good", "r2", "not_modified"),
            ("down", "r1", "failed"),
            ("renamed", "r1", "given_up"),
            ("clash", "r1", "failed"),
        ],
    )
    assert_same_rows(
        find_failed_runs(ingested.stage_events).filter("source = 'down'"),
        [("down", "r1", "extract", 2, 1)],
    )
    assert (
        get_terminal_runs(ingested, retry_all=True).filter("source != 'good'").isEmpty()
    )
    assert contents(ingested) == contents_before
    assert set(Path(ingested.record_files.folder.path).rglob("*")) == files_before


def test_extract_retry_replaces_previous_attempt_without_updating_state(make_lake):
    body = page(jobs(1))
    lake = make_lake(
        feed_sources=[source("a"), source("b")],
        ingest_runs=[run(1, "a", "b")],
        source_states=[state("a", content_sha256=sha256_hex(body))],
        fetch_log=[answer("a", 1, body), answer("b", 1, body)],
    )
    assert {
        row.status for row in extract(lake, ["counted"], full_refresh=True).collect()
    } == {"fetched"}

    retries = [
        answer("a", 1, page(jobs(2)), attempt=2),
        answer("b", 1, None, attempt=2, status=500),
    ]
    append_rows(lake.inputs.path, "fetch_log", retries)
    extract(lake, ["counted"])
    assert_same_rows(lake.extractions.select("source", "try_number"), [("a", 2)])
    assert_same_rows(
        lake.archived_responses.select("source", "body"),
        [("a", page(jobs(2)).decode())],
    )
    assert not lake.state_table.was_written()


def test_skips_fetch_log_files_containing_only_terminal_runs(spark, make_lake):
    body = page(jobs(1))
    lake = make_lake(
        feed_sources=[source("a")],
        ingest_runs=[run(run_num, "a") for run_num in range(3)],
        manifests=[make_manifest("a", 0), make_manifest("a", 1)],
        fetch_log=[answer("a", 0, body)],
    )
    lake.fetch_table.upsert(
        spark.createDataFrame([answer("a", 1, body)], FETCH_LOG_SCHEMA)
    )
    terminal_run_files = [
        Path(file.removeprefix("file://")) for file in lake.fetch_log.inputFiles()
    ]
    lake.fetch_table.upsert(
        spark.createDataFrame([answer("a", 2, body)], FETCH_LOG_SCHEMA)
    )
    _, log_df = get_pending_runs_and_files(lake, lake.feed_sources, lake.ingest_runs)
    for file in terminal_run_files:
        # Corrupt the file so that the read fails if it is opened.
        file.write_bytes(bytes(file.stat().st_size))
    assert_same_rows(log_df.select("run_id", "body"), [("r2", body)])


def test_custom_feed_shape_is_paginated_and_loaded_with_its_field_names(
    spark, tmp_path
):
    def make_nested_page(number, cursor):
        record = {"key": number, "title": "Job", "posted": int(day(number).timestamp())}
        return json.dumps({"result": {"rows": [record]}, "more": cursor}).encode()

    input_dir = write_tables(
        tmp_path / "inputs",
        feed_sources=[
            source(name, "paged", id_field="key", published_field="posted")
            for name in "ab"
        ],
        ingest_runs=[run(1, "a", "b")],
        fetch_log=[
            *(
                answer("a", 1, make_nested_page(number, "on"), seq)
                for seq, number in enumerate([1, -5, -9], 1)
            ),
            answer("b", 1, page(jobs(1))),
        ],
    )
    Lake(
        spark,
        tmp_path / "lake",
        input_dir,
        shapes=[FeedShape("paged", "cursor", ["result", "rows"], ["more"])],
    )
    lake = Lake(spark, tmp_path / "lake")
    outcomes_df = extract(lake).select(
        "source", "reason", "proposed.last_seen_published_at"
    )
    assert_same_rows(
        outcomes_df,
        [("a", "watermark_reached", day(1).timestamp()), ("b", "schema_error", None)],
    )
    validate(lake)
    load(lake)
    assert_same_rows(
        source_view(lake, "a").select("_source_job_id", "key"), [("1", 1), ("-5", -5)]
    )


def test_extractions_record_warnings_for_non_fatal_anomalies(make_lake):
    recent_page = page(jobs(1, pubDate=day(1).timestamp()), nextCursor="c2")
    kinds = ("cursor", "array", "counted", "rss")
    lake = make_lake(
        feed_sources=[source(kind, kind, max_pages=1) for kind in kinds],
        ingest_runs=[run(1, *kinds)],
        fetch_log=[
            answer("cursor", 1, b"", status=400, page_cursor="expired"),
            answer("cursor", 1, recent_page, seq=2),
            answer("array", 1, json.dumps(jobs(1)).encode()),
            answer("counted", 1, page(jobs(1), **{"job-count": 5})),
            answer("rss", 1, b"<rss><channel><item/></channel></rss>", feed="full"),
            answer("rss", 1, b"<rss><channel/></rss>", seq=2, feed="bare"),
        ],
    )
    extract(lake)
    assert_same_rows(
        lake.extractions.select("source", "warnings"),
        [
            ("cursor", ["cursor_rejected", "page_cap_reached"]),
            ("array", ["notice_missing"]),
            ("counted", ["count_differs"]),
            ("rss", ["feed_empty: bare"]),
        ],
    )


def make_archived_lake(make_lake, **bodies):
    return make_lake(
        feed_sources=[source(name) for name in bodies],
        extractions=[make_handoff(name, 0, body) for name, body in bodies.items()],
        archived_responses=[archived(name, 0, body) for name, body in bodies.items()],
    )


def test_missing_required_field_warns_at_five_percent_and_fails_above(make_lake):
    untitled = [{"id": 1, "title": ""}]
    lake = make_archived_lake(
        make_lake,
        edge=page(jobs(*range(19)) + untitled),
        over=page(jobs(*range(2, 20)) + untitled),
    )
    warnings = [
        "required field 'title' missing on 1/20 records (5.0%)",
        "1 duplicate 'id' values within this run (kept as received; deduplication belongs to Silver)",
    ]
    error = "required field 'title' missing on 1/19 records (5.3%) — provider schema may have changed"
    assert_same_rows(
        validate(lake).select("source", "verdict", "errors", "warnings"),
        [
            ("edge", "valid", [], warnings),
            ("over", "fields_missing", [error], []),
        ],
    )


def test_run_failing_read_back_verification_is_not_committed_until_reloaded(make_lake):
    lake = make_archived_lake(make_lake, a=page(jobs(1, 2)), b=page(jobs(3)))
    validate(lake)
    staged_load = write_records(lake)
    assert lake.job_records.isEmpty()

    corrupted_json = F.when(F.col("source_job_id") == "2", "{}").otherwise(
        F.col("record_json")
    )
    lake.record_files.write(
        "garbled",
        staged_load.records.withColumn("record_json", corrupted_json),
        staged_load.runs,
    )
    assert [
        row.source
        for row in commit_records(
            lake, replace(staged_load, load_id="garbled")
        ).collect()
    ] == ["b"]
    assert [row.source for row in load(lake).collect()] == ["a"]
    titles_df = read_typed_records(lake.record_files, lake.manifests).select("title")
    assert_same_rows(titles_df, [("Job 1",), ("Job 2",), ("Job 3",)])
    assert lake.unused_folders() == [
        f"{lake.record_files.folder.path}/load_id={staged_load.load_id}"
    ]


def test_records_from_corrupted_write_do_not_count_as_previously_seen(
    make_lake, monkeypatch
):
    body = page(jobs(1))
    original_write = RecordFiles.write
    lake = make_lake(
        feed_sources=[source("a")],
        extractions=[make_handoff("a", run_num, body) for run_num in (0, 1)],
        archived_responses=[archived("a", run_num, body) for run_num in (0, 1)],
    )

    def write_without_first_run(self, load_id, records, runs):
        original_write(self, load_id, records.filter("run_id != 'r0'"), runs)

    monkeypatch.setattr(RecordFiles, "write", write_without_first_run)
    assert_same_rows(
        validate_and_load(lake).select("run_id", "new_records"), [("r1", 1)]
    )


def test_records_with_schema_edge_cases_are_loaded_unchanged(make_lake):
    deep_record = {"id": 1, "title": "deep", "lists": json.loads("[" * 900 + "]" * 900)}
    wide_record = {
        "id": 2,
        "title": "wide",
        "by_city": {f"city {index}": index for index in range(300)},
    }
    special_keys_record = {
        "id": 3,
        "title": "odd",
        "${x}": {"${x}": 1, "a>b:,`": [2]},
        "_metadata": 1,
        "fields": 2,
        "\n": 3,
        "İ": 4,
    }
    lake = make_archived_lake(
        make_lake, a=page([deep_record, wide_record, special_keys_record])
    )
    validate(lake)
    load(lake)
    stored_rows = lake.job_records.sort("record_index").collect()
    assert [json.loads(row.record_json) for row in stored_rows] == [
        deep_record,
        wide_record,
        special_keys_record,
    ]
    view_row = source_view(lake, "a").filter("id = 3").first().asDict(recursive=True)
    assert {name: view_row[name] for name in special_keys_record} == special_keys_record
