"""Tests for stored tables, record files and the views over them."""

from __future__ import annotations

import gzip
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedloom.jobs import upkeep
from feedloom.sources import keyed_table
from feedloom.sources.archive import read_run_folders
from feedloom.sources.keyed_table import KeyedTable
from feedloom.sources.lake import Lake
from feedloom.sources.layouts import column_names
from feedloom.sources.storage import VersionedJsonStore, create_scratch_folder
from feedloom.sources.tables import Tables
from feedloom.sources.views import register_views, run_sql, source_view_values
from tests.boards import day, jobs, loaded, make_manifest, run, source
from tests.naive.operations import merge_patches
from tests.naive.terms import Data
from tests.support import append_rows, assert_same_rows

KEY_VALUE_SCHEMA = "name string, value int"


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_upserts_override_initial_rows_and_survive_compaction(
    spark, folder, monkeypatch, file_format
):
    monkeypatch.setattr(keyed_table, "FOLD_WIDTH", 2)
    initial_df = spark.createDataFrame([("kept", 0), ("a", 0)], KEY_VALUE_SCHEMA)
    table = KeyedTable(
        folder,
        ["name"],
        KEY_VALUE_SCHEMA,
        file_format,
        starting_rows=lambda: initial_df,
    )
    for row in [("a", 1), ("b", 2), ("a", None), ("c", 4), ("b", 5)]:
        table.upsert(spark.createDataFrame([row], KEY_VALUE_SCHEMA))
    assert_same_rows(table.read(), [("kept", 0), ("a", None), ("b", 5), ("c", 4)])
    assert len({Path(file).parent for file in table.written().inputFiles()}) == 2

    snapshot_df = table.read()
    table.withdraw(spark.createDataFrame([("a",), ("c",)], "name string"))
    assert_same_rows(table.read(), [("kept", 0), ("a", 0), ("b", 5)])
    table.replace(spark.createDataFrame([("z", 9)], KEY_VALUE_SCHEMA))
    assert_same_rows(table.read(), [("z", 9)])
    assert snapshot_df.count() == 4


def test_partial_write_is_never_read(spark, folder):
    table = KeyedTable(folder, ["name"], KEY_VALUE_SCHEMA)
    table.upsert(spark.createDataFrame([("a", 1)], KEY_VALUE_SCHEMA))
    uncommitted_dir = Path(folder.path) / "version=2"
    uncommitted_dir.mkdir()
    # Simulate a truncated Parquet file left by a crashed writer.
    (uncommitted_dir / "part-0.parquet").write_bytes(b"PAR1")
    table.upsert(spark.createDataFrame([("b", 2)], KEY_VALUE_SCHEMA))
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


def test_scratch_folders_are_unique_and_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    first = create_scratch_folder(spark, "x").path
    second = create_scratch_folder(spark, "x").path
    assert first != second
    assert checkpoint_dir is None or first.startswith(checkpoint_dir)


def test_lake_requires_inputs_and_separate_directory(spark, tmp_path):
    with pytest.raises(ValueError, match="not a lake yet"):
        Lake(spark, tmp_path)
    with pytest.raises(ValueError, match="folder of its own"):
        Lake(spark, tmp_path, tmp_path)


SCHEMA_DRIFT_RUNS = [
    {
        "pay": 100,
        "rate": 1,
        "place": {"city": "A"},
        "tags": [1],
        "Tags": True,
        "a.b": "x",
        "blank": {},
    },
    {
        "pay": "$100k",
        "rate": 2.5,
        "place": {"remote": True},
        "tags": ["x"],
        "late": None,
        "blank": {"n": 1},
    },
    {"pay": [1, 2], "rate": 3, "load_id": 7},
]


@pytest.fixture
def drifting(make_lake):
    runs = [
        loaded("a", run_index, jobs(run_index, **fields))
        for run_index, fields in enumerate(SCHEMA_DRIFT_RUNS)
    ]
    return make_lake(
        feed_sources=[source("a"), source("b", "array"), source("new")],
        manifests=[
            make_manifest("a", 0),
            make_manifest("a", 1),
            make_manifest("a", 2),
            make_manifest("b", 0),
        ],
        job_records=[
            *sum(runs, []),
            *loaded("b", 0, jobs(5, pay=7)),
            *loaded("b", 1, jobs(6, pay="uncommitted")),
        ],
    )


def read_stored_rows(lake):
    """Read the Parquet record files directly and return (source, provider fields) pairs, sorted by title."""
    files = Path(lake.record_files.folder.path).rglob("*.parquet")
    rows = [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]
    rows.sort(key=lambda row: row["title"])
    return [
        (row["_source"], {name: row[name] for name in row if not name.startswith("_")})
        for row in rows
    ]


def without_nulls(value):
    if isinstance(value, dict):
        return {
            name: without_nulls(member)
            for name, member in value.items()
            if member is not None
        }
    return list(map(without_nulls, value)) if isinstance(value, list) else value


def test_renames_only_empty_or_conflicting_columns():
    assert column_names(["a", "A", "A__2", "", "own"], ["OWN"]) == [
        "a",
        "A__3",
        "A__2",
        "__2",
        "own__2",
    ]


def test_delete_uncommitted_records_keeps_committed_rows_and_is_idempotent(
    drifting, folder
):
    table = upkeep.records_by_date_table(folder, drifting.job_records)
    assert_same_rows(
        upkeep.delete_uncommitted_records(table, drifting.manifests),
        [("b", "r1", 1, 1, 1)],
    )
    assert_same_rows(
        table.read(), drifting.job_records.filter(F.col("source_job_id") != "6")
    )
    versions = folder.names()
    assert upkeep.delete_uncommitted_records(table, drifting.manifests).isEmpty()
    assert folder.names() == versions


def test_merge_postings_is_incremental_and_skips_stale_updates(make_lake, folder):
    lake = make_lake(
        manifests=[make_manifest("a", 1)],
        job_records=loaded("a", 0, jobs(1, 2)) + loaded("a", 1, jobs(1)),
    )
    table = upkeep.postings_table(folder)
    upkeep.merge_postings(table, lake.job_records, lake.manifests)
    append_rows(
        lake.inputs.path, "manifests", [make_manifest("a", 0, committed_at=day(5))]
    )
    actions_df = upkeep.merge_postings(table, lake.job_records, lake.manifests)
    assert_same_rows(actions_df, [("a", "1", "stale"), ("a", "2", "inserted")])
    assert upkeep.merge_postings(table, lake.job_records, lake.manifests).isEmpty()
    assert_same_rows(
        table.read().select("source_job_id", "run_id"), [("1", "r1"), ("2", "r0")]
    )


def test_curated_lake_reads_materialized_postings_and_lists_unused_versions(make_lake):
    lake = make_lake(
        feed_sources=[source("a")],
        ingest_runs=[run(0, "a"), run(1, "a")],
        manifests=[make_manifest("a", 0)],
        job_records=loaded("a", 0, jobs(1, 2)) + loaded("a", 1, jobs(2)),
    )
    upkeep.curate(lake)
    assert not any(
        "job_records" in file for file in upkeep.current_postings(lake).inputFiles()
    )
    append_rows(lake.inputs.path, "manifests", [make_manifest("a", 1)])
    assert_same_rows(
        upkeep.current_postings(lake).select("source_job_id", "run_id"),
        [("1", "r0"), ("2", "r1")],
    )
    upkeep.publish_catalog(lake)
    assert_same_rows(run_sql(lake, "SELECT title FROM job_catalog"), [("Job 2",)])
    assert lake.unused_folders() == [f"{lake.catalog_table.folder.path}/version=1"]


def test_versioned_json_store_returns_latest_value(folder):
    store = VersionedJsonStore(folder)
    assert store.get("unset") == "unset"
    for value in range(20):
        store.set(value)
        assert store.get() == value


def test_metrics_merge_per_field_regardless_of_event_order(spark, odd_dir, folder):
    events_df = Tables(spark, odd_dir).stage_events
    table = upkeep.metric_documents_table(folder)
    is_start = F.col("status") == "running"
    for batch_df in (
        events_df.filter(~is_start),
        events_df.filter(is_start),
        events_df.filter(~is_start),
    ):
        upkeep.merge_metrics(table, batch_df)
    stored_metrics = {
        (row.source, row.run_id): json.loads(row.metrics)
        for row in table.read().collect()
    }
    assert stored_metrics == {
        run_key: merged
        for run_key, events in Data(odd_dir).events.items()
        if (merged := merge_patches(events))
    }


def test_reads_run_folders_as_archived_responses(folder):
    body = '{"jobs": [{"title": "one\u2028line\x85"}]}'
    response = {
        "status": 200,
        "fetched_at": day(0).isoformat(),
        "headers": {"etag": "v1"},
    }
    record = {
        "seq": 1,
        "request": {"url": "u"},
        "response": response,
        "body_encoding": "utf-8",
        "body": body,
    }
    run_folder = (
        Path(folder.path) / "my board+" / "ingestion_date=2026-09-01" / "run_id=007"
    )
    run_folder.mkdir(parents=True)
    (run_folder / "lines.jsonl.gz").write_bytes(
        gzip.compress(f"\n{json.dumps(record, ensure_ascii=False)}\n\n".encode())
    )
    assert_same_rows(
        read_run_folders(folder).select(
            "source", "ingestion_date", "run_id", "fetched_at", "headers", "body"
        ),
        [("my board+", day(0).date(), "007", day(0), [("etag", "v1")], body)],
    )
