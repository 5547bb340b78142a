"""Check that approximations stay within tolerance and that models beat a constant baseline on held-out rows."""

from __future__ import annotations

import math
import statistics
from collections import Counter
from datetime import timedelta

from pyspark.sql import functions as F

from feedloom.jobs.upkeep import update_seen_ids
from feedloom.operators import learning, novelty
from feedloom.plans.lake import approx_distinct_jobs, approx_new_vs_seen, new_vs_seen
from feedloom.plans.postings import learn_posting_category, learn_salary_estimate
from feedloom.plans.traffic import approx_latency_percentiles
from tests.boards import loaded, make_manifest, source
from tests.naive.terms import Data, trim_to_none, group_by, number, pick, run_of
from tests.support import assert_same_rows, collect_dicts, write_tables


def test_latency_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    timed_attempts = [
        row for row in Data(data_dir).attempts if row["elapsed_ms"] is not None
    ]
    groups = {
        **group_by(timed_attempts, lambda row: ("source", row["source"])),
        **group_by(timed_attempts, lambda _: ("all", "")),
    }
    result = {
        pick(row, "scope", "source"): row
        for row in collect_dicts(approx_latency_percentiles(spark, data_dir))
    }
    assert result.keys() == groups.keys()
    for key, rows in groups.items():
        latencies = sorted(row["elapsed_ms"] for row in rows)
        assert pick(result[key], "attempts", "max_ms") == (
            len(latencies),
            latencies[-1],
        )
        for name, quantile in {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}.items():
            min_rank = math.floor((quantile - 0.005) * len(latencies))
            max_rank = math.ceil((quantile + 0.005) * len(latencies))
            assert result[key][name] in latencies[max(min_rank - 1, 0) : max_rank]


def test_distinct_job_estimates_are_within_five_percent(spark, data_dir):
    rows_with_id = [
        row for row in Data(data_dir).committed if row["source_job_id"] is not None
    ]
    by_source = group_by(rows_with_id, lambda row: row["source"])
    result = collect_dicts(approx_distinct_jobs(spark, data_dir))
    assert len(result) == len(
        {pick(row, "source", "ingestion_date") for row in rows_with_id}
    )
    for row in result:
        for name, days in {"jobs_day": 1, "jobs_week": 7, "jobs_to_date": 9999}.items():
            ages = [
                (row["ingestion_date"] - r["ingestion_date"], r["source_job_id"])
                for r in by_source[row["source"]]
            ]
            exact_count = len(
                {
                    job_id
                    for age, job_id in ages
                    if timedelta(0) <= age < timedelta(days)
                }
            )
            assert abs(row[name] - exact_count) <= max(2, 0.05 * exact_count)


def assert_bounded_underestimate(estimates, exact_counts):
    exact_by_run = {run_of(row): row for row in exact_counts}
    assert len(estimates) == len(exact_by_run)
    for row in estimates:
        new_count, seen_count = pick(
            exact_by_run[run_of(row)], "new_records", "previously_seen_records"
        )
        assert (
            row["distinct_ids"]
            == new_count + seen_count
            == row["new_records"] + row["previously_seen_records"]
        )
        assert 0 <= row["new_records"] <= new_count
    total_new = sum(row["new_records"] for row in exact_counts)
    assert total_new - sum(row["new_records"] for row in estimates) <= max(
        5, 0.02 * total_new
    )


def test_seen_ids_are_never_estimated_as_new(spark, data_dir):
    assert_bounded_underestimate(
        collect_dicts(approx_new_vs_seen(spark, data_dir)),
        collect_dicts(new_vs_seen(spark, data_dir)),
    )


def test_persisted_seen_id_filter_updates_incrementally_and_scales_with_source(
    spark, folder
):
    manifests = spark.range(4).select(
        F.lit("a").alias("source"),
        F.col("id").cast("string").alias("run_id"),
        F.timestamp_seconds("id").alias("committed_at"),
        (F.pow(8, "id") * 100).cast("int").alias("jobs"),
    )
    job_ids = F.explode(F.sequence(F.lit(1), "jobs").cast("array<string>"))
    records = manifests.select("source", "run_id", job_ids.alias("source_job_id"))
    estimates = []
    for run_id in "0123":
        run_records = records.filter(F.col("run_id") == run_id)
        manifests_to_date = manifests.filter(F.col("run_id") <= run_id)
        estimates += collect_dicts(
            update_seen_ids(folder, run_records, manifests_to_date)
        )
    assert estimates[0]["previously_seen_records"] == 0
    assert_bounded_underestimate(
        estimates, collect_dicts(novelty.count_new_and_seen(records, manifests))
    )


def labelled_examples(data_dir, get_label):
    for key, source, record, rows in Data(data_dir).latest():
        label = get_label(source["kind"], record)
        is_held_out = rows[-1]["record_sha256"][0] in "012"
        yield (
            *key,
            label,
            "unlabelled" if label is None else "test" if is_held_out else "train",
        )


def test_category_model_uses_training_labels_and_beats_majority_baseline(
    spark, data_dir
):
    def extract_category(kind, record):
        value = record.get("parentCategories" if kind == "cursor" else "category")
        return trim_to_none(value[0] if type(value) is list and value else value)

    result = learn_posting_category(spark, data_dir)
    assert_same_rows(
        result.drop("predicted"), labelled_examples(data_dir, extract_category)
    )
    splits = group_by(collect_dicts(result), lambda row: row["data_split"])
    label_counts = Counter(row["label"] for row in splits["train"])
    assert {row["predicted"] for row in collect_dicts(result)} <= (
        set(label_counts) or {None}
    )
    if label_counts.total() >= 1000:
        accuracy = statistics.mean(
            row["predicted"] == row["label"] for row in splits["test"]
        )
        baseline = statistics.mean(
            label_counts.most_common(1)[0][0] == row["label"] for row in splits["test"]
        )
        assert accuracy >= baseline + 0.3
        assert math.isclose(
            learning.category_accuracy(result).first().accuracy, accuracy
        )


def test_category_model_scales_to_1000_classes(spark, tmp_path):
    records = [
        {
            "id": job_id,
            "title": f"senior trade{job_id % 1000}",
            "category": f"Trade {job_id % 1000}",
        }
        for job_id in range(8000)
    ]
    tables = {
        "feed_sources": [source("a")],
        "manifests": [make_manifest("a", 0)],
        "job_records": loaded("a", 0, records),
    }
    scores = learning.category_accuracy(
        learn_posting_category(spark, write_tables(tmp_path, **tables))
    ).first()
    assert scores.accuracy > 0.95 > 0.05 > scores.baseline_accuracy


def test_salary_model_beats_median_baseline(spark, data_dir):
    def extract_salary(kind, record):
        is_annual_usd = kind == "cursor" and (
            record.get("salaryPeriod"),
            record.get("currency"),
        ) == ("annual", "USD")
        amount = number(
            record.get(
                "minSalary"
                if is_annual_usd
                else "salary_min" if kind == "array" else None
            )
        )
        return amount if amount and amount > 0 else None

    result = learn_salary_estimate(spark, data_dir)
    assert_same_rows(
        result.drop("estimated_salary"), labelled_examples(data_dir, extract_salary)
    )
    splits = group_by(collect_dicts(result), lambda row: row["data_split"])
    assert all(0 < row["estimated_salary"] < math.inf for row in collect_dicts(result))
    if len(splits["train"]) >= 300:
        median = statistics.median(row["stated_salary"] for row in splits["train"])
        mae = statistics.mean(
            abs(row["estimated_salary"] - row["stated_salary"])
            for row in splits["test"]
        )
        assert mae <= 0.75 * statistics.mean(
            abs(median - row["stated_salary"]) for row in splits["test"]
        )
        assert math.isclose(
            learning.salary_error(result).first().mean_absolute_error, mae
        )
