"""All keys, tokens and passwords in this module are synthetic test data."""

from __future__ import annotations

import re
import string
from random import Random

import pytest
from pyspark.sql import functions as F

from feedloom.llm import secret_scan
from tests.llm.corpus import (
    make_document_rows,
    generate_text,
    table,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, collect_dicts

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = (
    "password",
    "PassWd",
    "api_key",
    "APIKEY",
    "token",
    "ſecret",
    "toKen",
    "=",
    " : ",
    '"',
    "'",
    " ",
    "\n",
    "é",
    "\U0001f511",
    "AKIA",
    "ABCDEFG",
    "0123456",
    "deadbeef",
    "0f0f0f0f",
    "short",
    ".",
    "/+",
)


def brute_force(text):
    text = text or ""
    matches = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 12
    ]
    matches += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    matches += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 16
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@pytest.fixture(scope="module")
def rows():
    rng = Random(2)
    texts = ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(400)] + [
        generate_text(rng, 200) for _ in range(200)
    ]
    return with_edge_case_rows(
        make_document_rows([*texts, "é 0123456789abcdef " * 3000])
    )


@pytest.fixture(scope="module")
def model(spark, rows):
    return secret_scan.train(secret_scan.generate_labelled_samples(table(spark, rows)))


def test_pattern_spans_match_reference_regexes(spark, rows, model):
    spans_df = secret_scan.find_secrets(table(spark, rows), model)
    pattern_spans_df = spans_df.withColumn(
        "spans", F.filter("spans", lambda span: span["kind"] != secret_scan.MODEL_KIND)
    )
    expected = [(row[0], brute_force(row[1])) for row in rows]
    assert {span[0] for _, spans in expected for span in spans} == set(
        secret_scan.PATTERN_KINDS
    )
    assert_same_rows(pattern_spans_df, expected)


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = Random(3)
    alphabets = (
        secret_scan.ALPHABET,
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
    )
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(24, 48)))
        for _ in range(300)
    ]
    non_secrets = (
        "NullPointerException internationalization getElementsByTagName MAXIMUM_RETRY_ATTEMPTS usr/share/doc/examples "
        "responsibilities quarterly-report-2024-03-31 ---------------------------- camelCaseVariableName "
        "state-of-the-art-methods Donaudampfschifffahrt xxxxxxxxxxxxxxxxxxxxxxxx AbstractSingletonProxyFactoryBean"
    ).split() + [generate_text(rng, 500) for _ in range(50)]
    spans_df = secret_scan.find_secrets(
        table(
            spark, make_document_rows([f"né {text} end" for text in keys + non_secrets])
        ),
        model,
    )
    spans = {row["doc_id"]: row["spans"] for row in collect_dicts(spans_df)}
    detected = [
        spans[i] == [{"kind": "random", "start": 3, "end": 3 + len(key)}]
        for i, key in enumerate(keys)
    ]
    assert sum(detected) >= 0.97 * len(keys)
    assert [text for i, text in enumerate(non_secrets, len(keys)) if spans[i]] == []


def test_model_learns_randomness_from_training_labels(spark):
    samples = [
        ("abababab", True),
        ("aaaabbbb", False),
        (None, True),
        ("x", None),
        ("é", False),
    ]
    model = secret_scan.train(table(spark, samples, "sample string, is_random boolean"))
    ratios = (
        spark.range(1)
        .select(model.log_ratio(F.lit("ababab")), model.log_ratio(F.lit("aaabbb")))
        .first()
    )
    assert ratios[0] > 0 > ratios[1]


def test_redaction_replaces_exactly_the_detected_spans(spark, rows, model):
    docs_df = table(spark, rows)
    spans_df = docs_df.withColumn(
        "found", secret_scan.find_secret_spans(F.coalesce("text", F.lit("")), model)
    )
    expected = collect_dicts(spans_df)
    for row in expected:
        parts, offset = [], 0
        for span in row.pop("found"):
            if span["start"] >= offset:
                parts += [row["text"][offset : span["start"]], "[REDACTED]"]
            offset = max(offset, span["end"])
        row["text"] = row["text"] and "".join(parts) + row["text"][offset:]
    assert_same_rows(secret_scan.redact_secrets(docs_df, model), expected)


def test_training_on_empty_corpus_returns_usable_model(spark):
    empty_df = table(spark, [])
    model = secret_scan.train(secret_scan.generate_labelled_samples(empty_df))
    assert secret_scan.find_secrets(empty_df, model).count() == 0
    assert (
        spark.range(1)
        .select(model.is_secret(F.lit("q8ZxV3mKp0Lr7TfW2yHc9BnD")))
        .first()[0]
    )
