"""Test the built-in queries and the pipeline against brute-force reference implementations on the sample tables."""

from __future__ import annotations

import hashlib
import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from feedloom.llm import queries, statements
from tests.llm import (
    test_decontamination,
    test_language_model,
    test_personal_data,
    test_quality,
    test_secret_scan,
    test_sharding,
    test_simhash,
    test_token_counts,
    test_warc,
)
from tests.llm.corpus import table, with_edge_case_rows
from tests.support import assert_same_rows, collect_dicts


def read(data_dir, table_name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def digest(parts):
    return hashlib.sha256(",".join(map(str, parts)).encode()).hexdigest()


def expected_span_report(rows, find_spans, kinds):
    for doc_id, text, *_ in rows:
        spans = find_spans(text)
        counts = (sum(span[0] == kind for span in spans) for kind in kinds)
        yield doc_id, *counts, digest(":".join(map(str, span)) for span in spans)


@pytest.fixture(scope="module")
def rows(sample_dir):
    return read(sample_dir, "documents")


def test_benchmark_contamination(spark, sample_dir, rows):
    overlaps = test_decontamination.expected_contamination(
        rows, read(sample_dir, "benchmark")
    )
    expected = [
        (doc_id, n_words, n_hits, len(items), digest(items), n_hits > 0)
        for doc_id, n_words, n_hits, _, items in overlaps
    ]
    result = collect_dicts(queries.benchmark_contamination(spark, sample_dir))
    assert_same_rows(result, expected)
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(name, pq.read_table(f"{sample_dir}/{name}.parquet"))
        assert_same_rows(
            result, connection.sql(statements.BENCHMARK_CONTAMINATION_SQL).fetchall()
        )


def test_secrets_found(spark, sample_dir, rows):
    expected = expected_span_report(
        rows, test_secret_scan.brute_force, ("assign", "access", "hex")
    )
    assert_same_rows(queries.secrets_found(spark, sample_dir).drop("spans"), expected)


def test_language_model_scores(spark, sample_dir, rows):
    held_out_ids = {
        row[0] for row in rows if zlib.crc32(str(row[0]).encode()) % 10 == 0
    }
    model = test_language_model.ReferenceModel(
        [row[1] for row in rows if row[0] not in held_out_ids], 3
    )
    scores_df = queries.language_model_scores(spark, sample_dir)
    test_language_model.assert_scores_match(scores_df.drop("held_out"), model, rows)
    assert {row.doc_id for row in scores_df.where("held_out").collect()} == held_out_ids


def test_warc_round_trip(spark, sample_dir):
    assert_same_rows(
        queries.warc_round_trip(spark, sample_dir),
        test_warc.expected_warc_records(read(sample_dir, "pages")),
    )


def test_personal_data_found(spark, sample_dir, rows):
    report_df = queries.personal_data_found(spark, sample_dir)
    expected = expected_span_report(
        rows, test_personal_data.brute_force, ("email", "ip", "card", "phone")
    )
    assert_same_rows(report_df.drop("spans"), expected)
    clean_ids = {
        doc_id for doc_id, text, *_ in rows if not re.search("@|[0-9]{2}", text or "")
    }
    assert not clean_ids & {
        row.doc_id for row in report_df.where("spans != ''").collect()
    }


def test_sentence_piece_round_trip_and_lengths(spark, sample_dir, rows):
    processor = test_token_counts.library()
    encoded = processor.encode([row[1] or "" for row in rows])
    expected = [
        (row[0], len(ids), digest(ids), digest([processor.decode(ids)]))
        for row, ids in zip(rows, encoded)
    ]
    assert_same_rows(queries.sentence_piece_round_trip(spark, sample_dir), expected)
    expected_profile = test_token_counts.expected_truncation_stats(
        list(map(len, encoded))
    )
    assert_same_rows(queries.token_length_profile(spark, sample_dir), expected_profile)


def test_balanced_shards(spark, sample_dir, rows):
    expected = [
        (*row[:3], "bytes", *row[3:5], None)
        for row in test_sharding.expected_shards(rows, 40)
    ]
    assert_same_rows(queries.balanced_shards(spark, sample_dir), expected)


def test_simhash_classes(spark, sample_dir, rows):
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", min_id)
        for doc_id, fingerprint, min_id, _ in test_simhash.expected_clusters(rows)
    ]
    assert_same_rows(queries.simhash_classes(spark, sample_dir), expected)


def test_quality_verdicts(spark, sample_dir, rows):
    quality_df = queries.quality_verdicts(spark, sample_dir)
    assert_same_rows(
        quality_df.select(*test_quality.BASE_COLUMNS),
        [test_quality.expected_quality_metrics(*row[:2]) for row in rows],
    )
    labelled_df = quality_df.where("NOT base_failed").join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.2


@pytest.mark.parametrize("query", [queries.secrets_found, queries.balanced_shards])
def test_native_query_plans_have_no_python_operators(spark, sample_dir, query, capsys):
    query(spark, sample_dir).explain()
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", capsys.readouterr().out)


def test_pipeline_applies_every_stage(spark, sample_dir, rows):
    passing_ids = {
        row.doc_id
        for row in queries.quality_verdicts(spark, sample_dir).where("kept").collect()
    }
    rows = [row for row in rows if row[0] in passing_ids]
    rows = [
        row
        for row, cluster in zip(rows, test_simhash.expected_clusters(rows))
        if cluster[2] == row[0]
    ]
    overlaps = test_decontamination.expected_contamination(
        rows, read(sample_dir, "benchmark")
    )
    texts = {row[0]: row[1] for row, overlap in zip(rows, overlaps) if not overlap[2]}
    processor = test_token_counts.library()
    encoded = collect_dicts(corpus_pipeline.run(spark, sample_dir))
    assert sorted(row["doc_id"] for row in encoded) == sorted(texts)
    for row in encoded:
        decoded = processor.decode(row["ids"])
        original = texts[row["doc_id"]]
        assert test_secret_scan.brute_force(decoded) == []
        assert (decoded == original) == (test_secret_scan.brute_force(original) == [])


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, sample_dir, name, stage):
    docs_df = table(spark, with_edge_case_rows([]))
    expected_counts = {"quality_rules": 6, "simhash_near_dedup": 14}
    result_df = stage(spark, docs_df, sample_dir)
    assert len(collect_dicts(result_df)) == expected_counts.get(name, 18)
    assert result_df.dtypes == docs_df.dtypes or stage is corpus_pipeline.STAGES[-1][1]
    assert collect_dicts(stage(spark, table(spark, []), sample_dir)) == []
