"""Tests for physical plan properties that determine cost at scale but are not visible in small results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from feedloom.execution import checkpoint, prepare_for_skew_join, with_known_size
from feedloom.jobs.validate import get_runs_awaiting_load, get_responses_to_parse
from feedloom.operators.postings import get_latest_in_commits, with_batch_json
from feedloom.plans import archive, lake, postings, traffic
from feedloom.sources.keyed_table import KeyedTable
from feedloom.sources.lake import Lake
from feedloom.sources.tables import Tables
from tests.support import assert_same_rows, collect_dicts, count_shuffled_rows

SHUFFLED_COLUMNS_PATTERN = r"Exchange\nInput.*: (.*)\nArguments: hashpartitioning"


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def settings(spark):
    overridden_keys = []

    def set_conf(key, value):
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.mark.parametrize(
    "query", [lake.records_per_source, lake.new_vs_seen, postings.snapshot_diff]
)
def test_id_queries_do_not_read_record_json(spark, sample_dir, plan_of, query):
    assert "record_json" not in plan_of(query(spark, sample_dir))


@pytest.mark.parametrize(
    "query",
    [traffic.http_run_stats, traffic.request_outcomes, traffic.classify_responses],
)
def test_aggregations_do_not_shuffle_response_bodies(spark, sample_dir, plan_of, query):
    shuffled_columns = re.findall(
        SHUFFLED_COLUMNS_PATTERN, plan_of(query(spark, sample_dir))
    )
    assert shuffled_columns
    assert not any("body#" in columns for columns in shuffled_columns)


@pytest.mark.parametrize(
    "query", [lake.field_discovery, lake.column_type_inference, lake.schema_drift]
)
def test_field_profiling_does_not_shuffle_record_json_with_broadcast_disabled(
    spark, sample_dir, plan_of, settings, query
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffled_columns = re.findall(
        SHUFFLED_COLUMNS_PATTERN, plan_of(query(spark, sample_dir))
    )
    assert shuffled_columns
    assert not any("record_json#" in columns for columns in shuffled_columns)


def test_json_pages_are_parsed_once_in_jvm(spark, sample_dir, plan_of):
    plan = plan_of(archive.parse_cursor_pages(spark, sample_dir))
    assert plan.count("parseJson") == 1
    assert "Python" not in plan


def test_date_filter_prunes_partitions_and_run_filter_is_pushed_down(
    spark, sample_dir, plan_of
):
    assert re.search(
        r"PartitionFilters: .*ingestion_date#\d+ = ",
        plan_of(lake.yesterday_by_source(spark, sample_dir)),
    )
    assert "EqualTo(run_id,r1)" in plan_of(lake.ids_of_run(spark, sample_dir, "r1"))


def test_newest_postings_applies_partial_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(postings.newest_postings(spark, sample_dir))
    assert "ShuffledHashJoin" not in plan
    assert "row_number(), 20, Partial" in plan


def test_commit_batch_reads_record_json_only_for_its_ingestion_dates(
    spark, sample_dir, plan_of
):
    tables = Tables(spark, sample_dir)
    batch_df = checkpoint(
        get_latest_in_commits(
            tables.job_records, tables.manifests.filter(F.day("ingestion_date") == 2)
        )
    )
    plan = plan_of(with_batch_json(batch_df, tables.job_records))
    assert re.search(
        r"PushedFilters: .*(In|EqualTo)\(ingestion_date.*\nReadSchema: .*record_json",
        plan,
    )
    assert not any(
        "record_json#" in columns
        for columns in re.findall(SHUFFLED_COLUMNS_PATTERN, plan)
    )


def test_superseded_snapshots_and_other_source_kinds_are_filtered_before_shuffle(
    spark, sample_dir, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    headlines_df = postings.split_company_title(spark, sample_dir)
    row_count = len(headlines_df.collect())
    assert (
        0
        < row_count
        <= count_shuffled_rows("record_json", headlines_df)
        <= 1.01 * row_count
    )


def test_materialized_join_side_is_broadcast_only_within_threshold(
    spark, plan_of, settings
):
    large_df = spark.range(10**9)
    runs_df = with_known_size(spark.range(1000).join(spark.range(10**7), "id"))
    assert "BroadcastHashJoin" in plan_of(large_df.join(runs_df, "id"))
    settings("spark.sql.autoBroadcastJoinThreshold", "100")
    assert "Broadcast" not in plan_of(large_df.join(runs_df, "id"))


def test_response_join_is_salted_when_sources_exceed_broadcast_threshold(
    spark, sample_dir, plan_of, settings
):
    expected = collect_dicts(traffic.classify_responses(spark, sample_dir))
    settings("spark.sql.autoBroadcastJoinThreshold", "100b")
    salted_df = traffic.classify_responses(spark, sample_dir)
    assert re.search(
        r"Input.*body#.*\nArguments: hashpartitioning\(source#\d+, _salt",
        plan_of(salted_df),
    )
    assert_same_rows(salted_df, expected)


def test_pending_responses_from_one_file_or_run_span_multiple_partitions(
    spark, sample_dir, tmp_path, settings
):
    settings("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    sample_lake = Lake(spark, tmp_path / "lake", sample_dir)
    responses = (
        get_responses_to_parse(sample_lake, get_runs_awaiting_load(sample_lake))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len({row.task for row in responses}) >= 4
    run_partitions = {(row.source, row.run_id, row.task) for row in responses}
    assert len(run_partitions) > len(
        {run_partition[:2] for run_partition in run_partitions}
    )


def test_keyed_table_prunes_columns_and_partitions(spark, folder, plan_of):
    table = KeyedTable(
        folder,
        ["id", "day"],
        "id bigint, day bigint, small bigint, bulky string",
        partition_by=["day"],
    )
    for _ in range(2):
        upserted_df = table.upsert(spark.range(4).withColumn("day", F.col("id")))
    plan = plan_of(
        table.written(upserted_df.filter("id = 2").select("id", "day")).select("small")
    )
    assert "bulky" not in plan
    assert re.search(
        r"PartitionFilters: .*day#\d+L = 2.*\n(.*\n)?ReadSchema: .*small", plan
    )


def test_join_with_own_aggregate_splits_skewed_partition(spark, plan_of, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    df = spark.range(0, 100_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 4 > 0, 0).otherwise(F.col("id"))
    )
    joined_df = df.join(prepare_for_skew_join(df.groupBy("key").count()), "key")
    assert len(joined_df.collect()) == 100_000
    assert "skew=true" in plan_of(joined_df)
