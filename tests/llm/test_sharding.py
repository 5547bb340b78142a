from __future__ import annotations

import zlib
from collections import Counter
from random import Random

import pytest

from feedloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    make_document_rows,
    generate_text,
    table,
    with_edge_case_rows,
)
from tests.support import assert_same_rows


def expected_shards(rows, n_shards):
    doc_stats = [
        (doc_id, zlib.crc32(content := (text or "").encode()), len(content) + 16)
        for doc_id, text, *_ in rows
    ]
    total_bytes = sum(row[2] for row in doc_stats)
    offset = 0
    shard_counts = Counter()
    shard_bytes = Counter()
    for doc_id, checksum, size in sorted(
        doc_stats, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
    ):
        shard = (2 * offset + size) * n_shards // (2 * total_bytes)
        yield doc_id, size, checksum, shard, shard_counts[shard], shard_bytes[shard]
        offset += size
        shard_counts[shard] += 1
        shard_bytes[shard] += size


@pytest.fixture(scope="module")
def rows():
    rng = Random(11)
    return make_document_rows(
        [generate_text(rng, rng.randint(0, 120)) for _ in range(600)]
        + ["one of many copies"] * 300
    )


@pytest.mark.parametrize("shards", [1, 40, 5000])
def test_shard_assignments_match_sequential_reference(spark, rows, shards):
    assert_same_rows(
        assign_shards(table(spark, with_edge_case_rows(rows)), shards),
        expected_shards(with_edge_case_rows(rows), shards),
    )


def test_shard_sizes_are_within_one_document_of_target(spark, rows):
    sizes = [row[1] for row in expected_shards(rows, 1)]
    totals = (
        assign_shards(table(spark, rows), 12).groupBy("shard").sum("size").collect()
    )
    assert len(totals) == 12 and all(
        abs(total - sum(sizes) / 12) <= max(sizes) for _, total in totals
    )


@pytest.mark.parametrize(
    "documents, shards", [(900, 7), (900, 1), (900, 32), (12, 100)]
)
def test_written_shards_contain_assigned_documents(
    spark, tmp_path, rows, documents, shards
):
    rows = [*rows[:documents], (None, None, *rows[0][2:])]
    docs_df = table(spark, rows)
    path = str(tmp_path / "shards")
    write_shards(docs_df, path, shards)
    written_df = spark.read.parquet(path)
    assert_same_rows(
        written_df.select("doc_id", "shard"),
        [(row[0], row[3]) for row in expected_shards(rows, shards)],
    )
    assert_same_rows(written_df.drop("shard"), docs_df.drop("shard"))


def test_handles_empty_input(spark, tmp_path):
    assert assign_shards(table(spark, []), 40).count() == 0
    write_shards(table(spark, []), str(tmp_path / "none"), 3)
