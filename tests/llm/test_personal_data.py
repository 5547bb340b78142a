"""All names, addresses and numbers in this module are synthetic test data."""

from __future__ import annotations

import re
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm import crf, personal_data
from feedloom.llm.personal_data_examples import generate_synthetic_examples
from tests.llm.corpus import (
    make_document_rows,
    generate_text,
    table,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, collect_dicts

FRAGMENTS = (
    *"@..- +(_)é\n7",
    "ab",
    "a@b.c",
    "10.0.",
    "256",
    "0001",
    "4111 1111 1111 1111",
    "+1 555",
    "010 0199",
)


def passes_luhn(digits):
    doubled = [
        digit * 2 if i % 2 else digit
        for i, digit in enumerate(map(int, reversed(digits)))
    ]
    return sum(value - 9 if value > 9 else value for value in doubled) % 10 == 0


def brute_force(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return personal_data.train(generate_synthetic_examples(spark))


@settings(max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert personal_data.pattern_spans(text) == brute_force(text)


def test_pattern_matching_is_linear_on_repeated_characters():
    assert (
        personal_data.pattern_spans("@ +" + "1" * 300_000 + " " + "a" * 300_000) == []
    )


def test_spans_include_all_pattern_matches(spark, tagger):
    rng = Random(7)
    rows = with_edge_case_rows(
        make_document_rows(["".join(rng.choices(FRAGMENTS, k=40)) for _ in range(300)])
    )
    spans_df = personal_data.find_personal_data(table(spark, rows), tagger)
    assert_same_rows(
        spans_df.drop("spans"), [(row[0], brute_force(row[1])) for row in rows]
    )
    for row in collect_dicts(spans_df):
        assert [span for span in row["spans"] if span in row["pattern_spans"]] == row[
            "pattern_spans"
        ]


def test_crf_detects_pii_missed_by_patterns_without_false_positives(spark, tagger):
    expected = {
        "Très vite \U0001f4de (212) 555-0142, merci": [("phone", "(212) 555-0142")],
        "write to jane [at] example [dot] org today": [
            ("email", "jane [at] example [dot] org")
        ],
        "seen by Dr. Ada Quill.\nHer number is 000-12-3456.": [
            ("name", "Ada Quill"),
            ("national_id", "000-12-3456"),
        ],
        "from 2001:db8::8a2e:370:7334 and <a@b.test>": [
            ("email", "a@b.test"),
            ("ip", "2001:db8::8a2e:370:7334"),
        ],
        "Licensed under the Apache License, Version 2.0.": [],
        "On 2024-05-17 at 10:30 New York paid $1,250.75 for 300 units (12%).": [],
        generate_text(Random(8), 5000): [],
    }
    texts = list(expected)
    for row in collect_dicts(
        personal_data.find_personal_data(
            table(spark, make_document_rows(texts)), tagger
        )
    ):
        text = texts[row["doc_id"]]
        assert [
            (span["kind"], text[span["start"] : span["end"]]) for span in row["spans"]
        ] == expected[text]


def test_redaction_uses_typed_placeholders_and_merges_overlapping_spans(spark, tagger):
    expected = {
        "\U0001f4de (212) 555-0142, or <a@b.test>": "\U0001f4de [PHONE], or <[EMAIL]>",
        "seen by Dr. Ada Quill.": "seen by Dr. [NAME].",
        "root@10.0.0.1 wrote": "[EMAIL] wrote",
        "nothing to hide": "nothing to hide",
        "": "",
        None: None,
    }
    redacted_df = personal_data.redact_personal_data(
        table(spark, make_document_rows(list(expected))), tagger
    )
    assert_same_rows(
        redacted_df.select("doc_id", "text"), list(enumerate(expected.values()))
    )


def test_redaction_leaves_clean_documents_unchanged(spark, tagger):
    for rows in (with_edge_case_rows([]), []):
        docs_df = table(spark, rows)
        redacted_df = personal_data.redact_personal_data(docs_df, tagger)
        assert redacted_df.columns == docs_df.columns
        assert Counter(redacted_df.collect()) == Counter(docs_df.collect())


def test_accuracy_on_held_out_examples(spark, tagger):
    examples = collect_dicts(generate_synthetic_examples(spark, 800, seed=1))
    expected = {
        (i, span["kind"], span["start"])
        for i, row in enumerate(examples)
        for span in row["spans"]
    }
    tagged = tagger.spans(pa.array([row["text"] for row in examples]))
    predicted = {
        (i, kind, start) for i, spans in enumerate(tagged) for kind, start, _ in spans
    }
    assert len(predicted & expected) >= 0.97 * max(len(predicted), len(expected))


def test_viterbi_and_forward_backward_match_exhaustive_enumeration():
    rng = np.random.default_rng(9)
    lengths = np.array([3, 0, 1, 5, 3])
    features = rng.integers(0, 2, (6, 4)).astype(float)
    sequences = crf.PackedSequences(rng.integers(1, 6, lengths.sum()), lengths)
    model = crf.Crf(rng.normal(size=(3, 4, 3)), 2 * rng.normal(size=(3, 3)))
    best_labels, marginals = [], []
    for scores in np.split(
        model.emissions(features, sequences)[sequences.places], np.cumsum(lengths)[:-1]
    ):
        paths = np.array(list(product(range(3), repeat=len(scores))), int)
        weights = np.exp(
            [
                scores[range(len(p)), p].sum() + model.transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        best_labels += paths[weights.argmax()].tolist()
        marginals += [
            np.bincount(labels, weights) / weights.sum() for labels in paths.T
        ]
    assert model.viterbi(features, sequences).tolist() == best_labels
    assert np.allclose(
        model.expectations(features, sequences)[0][sequences.places], marginals
    )


@pytest.mark.parametrize(
    "examples",
    [[], [(None, None), ("a b", [None, {"kind": None, "start": 0, "end": 1}])]],
)
def test_falls_back_to_patterns_without_training_labels(spark, examples):
    tagger = personal_data.train(
        table(spark, examples, f"text string, spans {personal_data.SPANS_TYPE}")
    )
    spans_df = personal_data.find_personal_data(
        table(spark, make_document_rows(["Dr. Who 1.2.3.4", None])), tagger
    )
    assert_same_rows(
        spans_df.select("doc_id", "spans"), [(0, [("ip", 8, 15)]), (1, [])]
    )
    assert personal_data.find_personal_data(table(spark, []), tagger).count() == 0
