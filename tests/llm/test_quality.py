from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from feedloom.llm import quality, quantile_sketch
from tests.llm.corpus import (
    make_document_rows,
    generate_text,
    split_words,
    table,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, collect_dicts

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *counts,
        n_repeated,
        len(words) < 20 or 100 * n_repeated > 30 * len(words),
    )


def test_quality_metrics_match_reference(spark):
    rng = Random(14)
    texts = [
        "".join(rng.choices(("a ", "b ", "é#\n", "a "), k=rng.randint(0, 120)))
        for _ in range(300)
    ]
    rows = with_edge_case_rows(make_document_rows(texts))
    assert_same_rows(
        quality.judge(table(spark, rows)).select(*BASE_COLUMNS),
        [expected_quality_metrics(*row[:2]) for row in rows],
    )


def test_thresholds_are_computed_per_language_and_source(spark):
    rng = Random(15)

    def generate_prose(count):
        return [generate_text(rng, rng.randint(25, 200)) for _ in range(count)]

    def generate_tabular(count):
        return [text.replace(" ", "| ") for text in generate_prose(count)]

    rows = [
        *make_document_rows(generate_prose(400)),
        *make_document_rows(generate_tabular(60), source="tables", first=1000),
        *make_document_rows(generate_tabular(60), lang="xx", first=2000),
        *make_document_rows(generate_tabular(2), lang="xx", source=None, first=3000),
        *make_document_rows(generate_prose(2), lang=None, first=4000),
    ]
    outlier_rows = [
        (5000, generate_tabular(1)[0], "en", "web", 0),
        (5001, generate_tabular(1)[0], "en", "small", 0),
        (None, generate_tabular(1)[0], None, None, 0),
        (0, generate_prose(1)[0].upper(), "en", "web", 0),
        (1000, rows[400][1], "en", "web", 0),
        (
            5002,
            " ".join(word for word in generate_text(rng, 30).split() for _ in range(3)),
            "en",
            "web",
            0,
        ),
    ]
    docs_df = table(spark, rows + outlier_rows)
    reasons = {0: "capitals", 5002: "echoes"}
    rejected_df = quality.judge(docs_df).filter("NOT kept").select("doc_id", "outliers")
    assert_same_rows(
        rejected_df,
        [(row[0], [reasons.get(row[0], "symbols")]) for row in outlier_rows],
    )
    assert_same_rows(quality.drop_low_quality(docs_df), table(spark, rows))


def test_small_corpus_uses_only_base_rules(spark):
    rows = make_document_rows(
        [
            generate_text(Random(16), 30).upper(),
            generate_text(Random(17), 30),
            "too short",
            None,
        ]
    )
    assert_same_rows(
        quality.drop_low_quality(table(spark, rows)), table(spark, rows[:2])
    )
    assert quality.judge(table(spark, [])).count() == 0


def test_merged_sketches_preserve_error_bound(spark):
    values = np.append(np.random.default_rng(18).lognormal(0, 3, 3000), np.zeros(500))
    df = table(
        spark,
        [(1, i % 5, value) for i, value in enumerate([*values, None])],
        "all int, part int, v double",
    )
    merged_df = quantile_sketch.merge(
        quantile_sketch.sketch(df, ["all", "part"], "v"), ["all"]
    )
    assert_same_rows(merged_df, quantile_sketch.sketch(df, ["all"], "v"))
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99, "top": 1.0}
    (estimates,) = collect_dicts(
        quantile_sketch.quantiles(merged_df, ["all"], **probabilities)
    )
    for name, probability in probabilities.items():
        assert estimates[name] == pytest.approx(
            np.quantile(values, probability, method="inverted_cdf"), rel=0.0101
        )
