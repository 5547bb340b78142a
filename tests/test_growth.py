"""Scalability tests for broadcast size, shuffle volume and per-task memory. All job board data is synthetic."""

from __future__ import annotations

import json
import random
import tracemalloc
from functools import wraps

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedloom.jobs import validate
from feedloom.jobs.audit import audit
from feedloom.operators import fields, pages
from feedloom.plans import archive, ingestion, lake, streams
from feedloom.session import configure_session
from feedloom.sources import record_files
from feedloom.sources.lake import create_scratch_lake
from feedloom.sources.layouts import Layout
from feedloom.sources.views import source_view_values
from tests.boards import (
    answer,
    archived,
    make_handoff,
    jobs,
    loaded,
    make_manifest,
    page,
    run,
    source,
)
from tests.support import assert_same_rows, count_shuffled_rows, write_tables

# Run r1 changes one field's type and adds another field. Run r2 is never committed.
HISTORY = {
    0: jobs(1, 2, pay=5),
    1: jobs(1, 2, 3, pay="high", remote=True),
    2: jobs(4, pay=5),
}


@pytest.fixture
def session(spark):
    """Return a session with isolated settings that the library has not configured yet."""
    return spark.newSession()


@pytest.fixture
def history_dir(spark, tmp_path):
    return write_tables(
        tmp_path / "history",
        feed_sources=[source("a")],
        ingest_runs=[run(run_num, "a") for run_num in HISTORY],
        manifests=[
            make_manifest("a", run_num, records_written=len(HISTORY[run_num]))
            for run_num in (0, 1)
        ],
        job_records=[
            row
            for run_num, records in HISTORY.items()
            for row in loaded("a", run_num, records)
        ],
    )


def find_plan_operators(executed_df, name: str) -> list:
    """Return the operators with the given name in the DataFrame's executed physical plan."""

    def find_in_subtree(node) -> list:
        if node.nodeName() == "AdaptiveSparkPlan":
            return find_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return find_in_subtree(node.plan())
        children = (
            node.children().apply(index) for index in range(node.children().size())
        )
        return [node] * (node.nodeName() == name) + [
            match for child in children for match in find_in_subtree(child)
        ]

    return find_in_subtree(executed_df._jdf.queryExecution().executedPlan())


def test_schema_drift_does_not_broadcast_fields(session, history_dir):
    drift_df = lake.schema_drift(session, history_dir)
    changes = [
        ("pay", "r0", "retyped", ["number"], ["string"]),
        ("remote", "r0", "added", None, ["boolean"]),
    ]
    assert_same_rows(drift_df.collect(), [("a", "r1", *change) for change in changes])
    assert not any(
        "field" in node.output().toString()
        for node in find_plan_operators(drift_df, "BroadcastExchange")
    )


@pytest.fixture
def bulky_dir(session, tmp_path, monkeypatch):
    """Write one run with 12 MB of feeds for a single task, and make Arrow UDFs fail on batches over 5 MB."""
    arrow_udf = F.arrow_udf

    def limit_batch_size(func):
        @wraps(func)
        def wrapper(*columns):
            if sum(column.nbytes for column in columns) > 5 << 20:
                raise ValueError("too large a batch")
            return func(*columns)

        return wrapper

    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda func: arrow_udf(return_type)(limit_batch_size(func)),
    )
    session.conf.set("spark.sql.shuffle.partitions", "1")
    feed_template = (
        "<rss><channel><item><guid>{0}</guid><title>{1}</title></item></channel></rss>"
    )
    bodies = {
        seq: feed_template.format(seq, "x" * 250_000).encode() for seq in range(1, 49)
    }
    responses = [archived("a", 0, body, seq) for seq, body in bodies.items()]
    requests = [
        {"seq": row["seq"], "body_sha256": row["body_sha256"]} for row in responses
    ]
    return write_tables(
        tmp_path / "bulky",
        feed_sources=[source("a", "rss", id_field="guid", required_fields=["title"])],
        ingest_runs=[run(0, "a")],
        fetch_log=[
            answer("a", 0, body, seq, feed=str(seq)) for seq, body in bodies.items()
        ],
        archived_responses=responses,
        extractions=[
            make_handoff("a", 0, page(jobs(*bodies))) | {"requests": requests}
        ],
    )


def test_preserves_user_configured_batch_size(session):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(config_key, "32m")
    assert configure_session(session).conf.get(config_key) == "32m"


def test_streamed_archive_is_parsed_in_small_batches(session, bulky_dir):
    loads_df = streams.stream_archive_load(session, bulky_dir)
    assert_same_rows(
        loads_df.select("request_count", "records_written", "distinct_ids"),
        [(48, 48, 48)],
    )


def test_ingestion_parses_in_small_batches(session, bulky_dir):
    assert_same_rows(
        ingestion.ingest_end_to_end(session, bulky_dir),
        [("a", "r0", "succeeded", None, 48, "applied")],
    )


def test_metrics_view_parses_in_small_batches(session, bulky_dir):
    metrics_df = ingestion.metrics_view_rows(session, bulky_dir)
    assert_same_rows(
        metrics_df.select("status", "validation"), [("succeeded", (True, 48, 0, 0))]
    )


def test_rss_items_are_flattened_in_small_batches(session, bulky_dir):
    elements_df = archive.parse_rss_items(session, bulky_dir)
    assert_same_rows(
        elements_df.groupBy("field_name").count(), [("guid", 48), ("title", 48)]
    )


@pytest.fixture
def records_shuffled(session, monkeypatch):
    """Disable auto-broadcast joins and return a function that counts rows shuffled when writing record files."""
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df_class, written_dfs = type(session.range(0)), []
    map_in_arrow = df_class.mapInArrow

    def spy_map_in_arrow(df, *args):
        if "_record_json" in df.columns:
            df.collect()
            written_dfs.append(df)
        return map_in_arrow(df, *args)

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    return lambda: sum(count_shuffled_rows("record_json", df) for df in written_dfs)


def test_view_values_are_not_shuffled(session, history_dir, records_shuffled):
    values_df = lake.source_view_rows(session, history_dir)
    pay_values = [
        (row.view_type, row.string_value)
        for row in values_df.collect()
        if row.field_name == "pay"
    ]
    assert_same_rows(pay_values, [("string", "5")] * 2 + [("string", "high")] * 3)
    assert count_shuffled_rows("string_value", values_df) == 0
    assert records_shuffled() == 5


def test_archive_is_replayed_in_small_batches(session, bulky_dir):
    records_df = archive.replay_archive(session, bulky_dir)
    assert_same_rows(
        records_df.select("request_seq", "source_job_id"),
        [(seq, str(seq)) for seq in range(1, 49)],
    )


def test_page_metadata_is_read_in_small_batches(session, bulky_dir):
    metadata_df = archive.page_metadata_warnings(session, bulky_dir)
    assert_same_rows(metadata_df.select("record_count", "warning"), [(1, None)] * 48)


def test_publishing_shuffles_each_committed_record_once(
    session, history_dir, records_shuffled
):
    counts = dict(lake.publish_lake_views(session, history_dir).collect())
    assert counts["bronze_all"] == counts["bronze_counted"] == records_shuffled() == 5


def test_adhoc_sql_shuffles_each_committed_record_once(
    session, history_dir, records_shuffled
):
    pay_counts_df = lake.adhoc_lake_sql(
        session, history_dir, "SELECT pay, count(*) FROM bronze_a GROUP BY pay"
    )
    assert_same_rows(pay_counts_df, [("5", 2), ("high", 3)])
    assert records_shuffled() == 5


def test_union_by_name_shuffles_each_committed_record_once(
    session, history_dir, records_shuffled
):
    union_df = lake.source_view_union_by_name(session, history_dir).filter(
        F.col("field_name") == "pay"
    )
    assert_same_rows(union_df, [("a", "pay", "string", 2, 5, 5)])
    assert records_shuffled() == 5


def test_records_are_hashed_in_small_batches(session, bulky_dir):
    assert_same_rows(
        archive.canonical_record_hash(session, bulky_dir).select("copies", "runs"),
        [(1, 1)] * 48,
    )


def test_field_discovery_scales_partitions_without_shuffling_fields(
    session, history_dir, monkeypatch
):
    monkeypatch.setattr(fields, "RECORDS_PER_TASK", 1, raising=False)
    fields_df = lake.field_discovery(session, history_dir)
    r1_fields = [
        (row.field_name, row.ordinal, row.present)
        for row in fields_df.collect()
        if row.run_id == "r1"
    ]
    assert_same_rows(
        r1_fields, [("id", 1, 3), ("title", 2, 3), ("pay", 3, 3), ("remote", 4, 3)]
    )
    assert count_shuffled_rows("field_name", fields_df) == 0
    assert not find_plan_operators(fields_df, "SortAggregate")
    assert fields_df.rdd.getNumPartitions() >= 6


@pytest.fixture
def small_heap(monkeypatch):
    """Make Arrow UDFs fail if their peak Python heap usage exceeds 3 MB."""
    arrow_udf = F.arrow_udf

    def limit_memory(func):
        @wraps(func)
        def wrapper(*columns):
            func(*(column[:1] for column in columns))
            tracemalloc.start()
            result, (_, peak) = func(*columns), tracemalloc.get_traced_memory()
            tracemalloc.stop()
            if peak > 3 << 20:
                raise ValueError(f"{peak} bytes of Python objects")
            return result

        return wrapper

    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda func: arrow_udf(return_type)(limit_memory(func)),
    )


def get_optimized_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def capture_input_plans(monkeypatch, module, func_name: str) -> list[str]:
    """Patch a module's function and return a list that collects the optimized plan of each input DataFrame."""
    func, plans = getattr(module, func_name), []
    monkeypatch.setattr(
        module, func_name, lambda df: plans.append(get_optimized_plan(df)) or func(df)
    )
    return plans


def test_ingestion_parses_with_one_python_worker_per_task(make_lake, monkeypatch):
    plans = capture_input_plans(monkeypatch, validate, "with_known_size")
    body = page(jobs(1, 2))
    pending_lake = make_lake(
        feed_sources=[source("a")],
        archived_responses=[archived("a", 0, body)],
        extractions=[make_handoff("a", 0, body)],
    )
    assert_same_rows(
        validate.validate_archive(pending_lake).records.select("source_job_id"),
        [("1",), ("2",)],
    )
    assert [plan.count("ArrowEvalPython") for plan in plans if "page_json" in plan] == [
        1
    ]


def test_record_type_conversion_uses_bounded_memory():
    records = jobs(*range(4000), title="x" * 1000)
    layout = Layout(
        json.dumps(
            [
                {"name": "id", "column_type": "bigint"},
                {"name": "title", "column_type": "string"},
            ]
        )
    )
    json_strings = pa.array(map(json.dumps, records))
    tracemalloc.start()
    columns, (_, peak) = layout.columns(json_strings), tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert pa.table(columns).to_pylist() == records
    assert peak < json_strings.nbytes / 2


def test_rss_flattening_uses_bounded_memory(session, bulky_dir, small_heap):
    guids_df = archive.parse_rss_items(session, bulky_dir).filter("field_name = 'guid'")
    assert_same_rows(
        guids_df.select("seq", "text_value"), [(seq, str(seq)) for seq in range(1, 49)]
    )


def test_archive_replay_uses_bounded_memory_and_one_python_worker_per_task(
    session, bulky_dir, small_heap, monkeypatch
):
    plans = capture_input_plans(monkeypatch, pages, "checkpoint")
    guids_df = archive.replay_archive(session, bulky_dir).select(
        "request_seq", F.get_json_object("record_json", "$.guid")
    )
    assert_same_rows(guids_df, [(seq, str(seq)) for seq in range(1, 49)])
    assert [plan.count("ArrowEvalPython") for plan in plans] == [1]


def test_backlog_ingestion_extracts_each_archived_job_id_once(
    session, tmp_path, monkeypatch
):
    session.conf.set("spark.sql.debug.maxToStringFields", "1000")
    plans = capture_input_plans(monkeypatch, validate, "with_known_size")
    log = [answer("a", 0, page(jobs(1, 2)))]
    input_dir = write_tables(
        tmp_path / "backlog",
        feed_sources=[source("a")],
        ingest_runs=[run(0, "a")],
        fetch_log=log,
    )
    assert_same_rows(
        ingestion.ingest_backlog_in_order(session, input_dir),
        [("a", "r0", "succeeded", None, 2, 1)],
    )
    # Each job ID extraction references "#text" four times: for the type and the value of both guid and link.
    assert [plan.count("#text") for plan in plans if "page_json" in plan] == [4]


def test_page_metadata_parsing_uses_bounded_memory(session, bulky_dir, small_heap):
    metadata_df = archive.page_metadata_warnings(session, bulky_dir)
    assert_same_rows(
        metadata_df.select("seq", "record_count"), [(seq, 1) for seq in range(1, 49)]
    )


def get_shuffle_bytes(column: str, executed_df) -> list[int]:
    """Return the shuffle bytes written by each exchange that outputs the column, last exchange first."""
    exchanges = (
        node
        for node in find_plan_operators(executed_df, "Exchange")
        if f"{column}#" in node.output().toString()
    )
    return [node.metrics().apply("shuffleBytesWritten").value() for node in exchanges]


def test_repeated_daily_postings_compress_well_in_shuffle(session, tmp_path):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    snapshot = [
        {"id": job_id, "title": random.Random(job_id).randbytes(500).hex()}
        for job_id in range(100)
    ]
    rows = [row for run_num in range(6) for row in loaded("a", run_num, snapshot)]
    records_df = create_scratch_lake(
        session, write_tables(tmp_path / "daily", job_records=rows)
    ).job_records
    sorted_df = record_files._repartition_and_sort(
        records_df, record_files.summarize_run_records(records_df)
    )
    assert [row.record_json for row in sorted_df.collect()] == [
        row["record_json"] for row in rows
    ]
    assert (
        0
        < sum(get_shuffle_bytes("record_json", sorted_df))
        < 2 * len(json.dumps(snapshot))
    )


def test_schema_inference_keeps_shuffle_size_small(session, tmp_path):
    rng = random.Random(1)
    names = [f"field_{index}" for index in range(24)]
    records = [
        {"id": job_id, **{name: rng.choice([None, ["x"]]) for name in names}}
        for job_id in range(1000)
    ]
    records_df = create_scratch_lake(
        session, write_tables(tmp_path / "varied", job_records=loaded("a", 0, records))
    ).job_records
    schema_df = fields.infer_run_columns(records_df)
    column_types = [
        (column.name, column.column_type)
        for row in schema_df.collect()
        for column in row.columns
    ]
    assert column_types == [
        ("id", "bigint"),
        *((name, "array<string>") for name in names),
    ]
    assert 0 < sum(get_shuffle_bytes(", huge", schema_df)) < 200 * len(records)


def test_merges_types_across_runs_without_sorting_fields(session):
    types = ["boolean", "bigint", "double", "string", "array", "struct"]
    pairs = {f"{left} {right}": (left, right) for left in types for right in types}
    runs = [
        ("a", [(name, pair[run_num]) for name, pair in pairs.items()])
        for run_num in (0, 1)
    ]
    merged_df = fields.infer_view_columns(
        session.createDataFrame(
            runs, "source string, columns array<struct<name:string,outer_type:string>>"
        ),
        session.createDataFrame([("a",)], "source string"),
        session.createDataFrame(
            [("a", name, 1) for name in pairs],
            "source string, field_name string, filled long",
        ),
    )
    common_types = {f"{dtype} {dtype}": dtype for dtype in types} | {
        "bigint double": "double",
        "double bigint": "double",
    }
    assert_same_rows(
        merged_df.collect(),
        [("a", name, common_types.get(name, "string"), 2, 1, 1) for name in pairs],
    )
    assert not find_plan_operators(
        merged_df, "ObjectHashAggregate"
    ) + find_plan_operators(merged_df, "SortAggregate")


def test_record_hashing_uses_bounded_memory_and_one_python_worker_per_task(
    session, bulky_dir, small_heap
):
    hashes_df = archive.canonical_record_hash(session, bulky_dir)
    assert [(row.copies, row.runs) for row in hashes_df.collect()] == [(1, 1)] * 48
    assert len(find_plan_operators(hashes_df, "ArrowEvalPython")) == 1


def test_schema_inference_does_not_rescan_records_to_compute_task_count(
    session, history_dir, monkeypatch
):
    rows_read = session.sparkContext.accumulator(0)
    input_sizes = []
    monkeypatch.setattr(
        fields,
        "task_count",
        lambda spark, amount, per_task: input_sizes.append(amount) or 1,
    )

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    records_df = create_scratch_lake(session, history_dir).job_records
    summaries = record_files.summarize_run_records(
        records_df.mapInArrow(count_rows, records_df.schema)
    ).collect()
    actual = [(row.run_id, row.rows_found, len(row.columns)) for row in summaries]
    assert_same_rows(actual, [("r0", 2, 3), ("r1", 3, 4), ("r2", 1, 3)])
    assert (rows_read.value, input_sizes) == (2 * 6, [6])


def test_view_values_pass_through_one_python_worker(session, history_dir):
    values_df = lake.source_view_rows(session, history_dir)
    assert len(values_df.collect()) == 18
    assert not any(
        "json_value" in node.output().toString()
        for node in find_plan_operators(values_df, "ArrowEvalPython")
    )
