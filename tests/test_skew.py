"""Operators that split skewed groups must produce the same result as a single pass over each group."""

from __future__ import annotations

import random
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedloom.operators import skew
from feedloom.operators.components import component_roots
from feedloom.operators.matching import find_similar_title_pairs
from tests.naive import postings as naive
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame in which half of the rows share one key."""
    id_col = F.col("id")
    return spark.range(6000).select(
        F.when(id_col % 2 == 0, 0).otherwise(id_col % 50).alias("key"),
        F.timestamp_seconds(id_col).alias("at"),
        F.when(id_col % 7 > 0, F.hash(id_col) % 100).alias("value"),
    )


def test_running_aggregates_match_window_functions(rows):
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    args = F.col("value"), ["key"], ["at"], skew.minute_bucket("at")
    expected_sums_df = rows.withColumn(
        "x", F.zeroifnull(F.sum("value").over(preceding_window))
    )
    assert_same_rows(skew.with_preceding_sum(rows, "x", *args), expected_sums_df)
    assert_same_rows(
        skew.with_preceding_max(rows, "x", *args),
        rows.withColumn("x", F.max("value").over(preceding_window)),
    )


def test_group_summary_matches_window_aggregate(rows):
    expected_df = rows.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key"))
    )
    assert_same_rows(
        skew.with_group_summary(rows, ["key"], ["at"], F.sum("value").alias("total")),
        expected_df,
    )


@pytest.mark.parametrize("chunk", [4, 1000])
def test_state_scan_carries_state_across_chunks(spark, chunk):
    group_sizes = {"long": 11, "exact": 4, "single": 1}
    events = [
        (key, position) for key, size in group_sizes.items() for position in range(size)
    ]
    df = spark.createDataFrame(events, "key string, place int").withColumns(
        {"at": F.timestamp_seconds(F.col("place") * 25), "state": F.lit(">")}
    )
    result_df = skew.scan_state_by_key(
        df, "key", ["at"], lambda row, state: F.concat(state, row["place"]), chunk=chunk
    )
    states = list(accumulate(map(str, range(11)), initial=">"))
    assert_same_rows(
        result_df.select("key", "place", "state"),
        [(key, position, states[position]) for key, position in events],
    )


def test_state_scan_processes_large_group_in_order(spark):
    id_col = F.col("id")
    df = spark.range(70_000).withColumns(
        {"key": F.lit("a"), "at": F.timestamp_seconds(id_col), "state": id_col * 0}
    )
    result_df = skew.scan_state_by_key(
        df, "key", ["at"], lambda row, state: state + row["id"]
    )
    assert (
        result_df.filter(F.col("state") * 2 == id_col * (id_col - 1)).count()
        == result_df.count()
        == 70_000
    )


def test_connected_components_handle_long_chains_and_large_stars(spark):
    chain_nodes = random.Random(5).sample(range(1000, 1300), 300)
    star_edges = [(9000, leaf) for leaf in range(5000, 7000)]
    edges_df = spark.createDataFrame(
        [*pairwise(chain_nodes), *star_edges, (7, 7), (2, 1), (1, 2)], "a int, b int"
    )
    expected = [
        *((node, 1000) for node in range(1001, 1300)),
        *((node, 5000) for node in (*range(5001, 7000), 9000)),
    ]
    assert_same_rows(component_roots(edges_df), [*expected, (2, 1)])


def test_finds_all_similar_pairs_across_title_lengths(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(40)]
    openings = set()
    for length in range(1, 25):
        base_words = rng.sample(vocabulary, length)
        for _ in range(25):
            sampled_words = rng.sample(base_words, max(1, length - rng.randrange(4)))
            openings.add(
                (
                    rng.choice("ab"),
                    " ".join(sampled_words + rng.sample(vocabulary, rng.randrange(3))),
                )
            )
    df = spark.createDataFrame(sorted(openings), "company_key string, title_key string")
    expected = list(naive.similar_title_pairs(openings))
    assert len(expected) > 500
    assert_same_rows(find_similar_title_pairs(df), expected)


def test_title_matching_scales_to_very_long_titles(spark):
    first, second = (
        " ".join(f"w{i}" for i in range(start, start + 20_000)) for start in (0, 100)
    )
    df = spark.createDataFrame(
        [("a", first), ("a", second), ("b", first)],
        "company_key string, title_key string",
    )
    assert_same_rows(
        find_similar_title_pairs(df), [("a", first, second, 19_900 / 20_100)]
    )


def test_undersized_bloom_filter_has_no_false_negatives(spark):
    df = spark.range(5000)
    keys_df = spark.range(0, 5000, 50)
    assert_same_rows(skew.bloom_semi_join(df, keys_df, ["id"]), keys_df)
    assert keys_df.exceptAll(
        skew.bloom_semi_join(df, keys_df, ["id"], words=2)
    ).isEmpty()
