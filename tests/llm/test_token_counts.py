from __future__ import annotations

import math
import os
from fractions import Fraction
from pathlib import Path
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

from feedloom.llm import token_counts
from feedloom.llm.sentence_pieces import DEFAULT_MODEL
from tests.llm.corpus import (
    make_document_rows,
    generate_text,
    table,
    with_edge_case_rows,
)
from tests.support import assert_same_rows


def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


def expected_truncation_stats(lengths):
    for limit in set(lengths):
        over_limit = [length for length in lengths if length > limit]
        retained = sum(min(length, limit) for length in lengths)
        cdf = (len(lengths) - len(over_limit)) / len(lengths)
        yield limit, lengths.count(limit), len(over_limit), sum(
            over_limit
        ), retained, cdf, len(lengths), sum(lengths)


@pytest.fixture(scope="module")
def counted(spark):
    rows = with_edge_case_rows(
        make_document_rows(
            [generate_text(Random(seed), seed % 40) for seed in range(282)]
        )
    )
    lengths = sorted(map(len, library().encode([row[1] or "" for row in rows])))
    return (
        token_counts.build_length_profile(
            token_counts.length_histogram(table(spark, rows))
        ),
        lengths,
    )


def test_length_profile_matches_reference(counted):
    profile_df, lengths = counted
    assert_same_rows(profile_df, expected_truncation_stats(lengths))


def test_quantiles_are_exact(counted):
    profile_df, lengths = counted
    probabilities = [0.0, 0.07, 0.5, 0.99, 1.0]
    expected = [
        (p, lengths[max(math.ceil(Fraction(str(p)) * len(lengths)) - 1, 0)])
        for p in probabilities
    ]
    assert_same_rows(
        token_counts.compute_length_quantiles(profile_df, probabilities), expected
    )


def test_truncation_totals_for_limits_between_and_above_observed_lengths(counted):
    profile_df, lengths = counted
    limits = [*range(300), 4096, 10**12]
    retained = {
        limit: sum(min(length, limit) for length in lengths) for limit in limits
    }
    expected = [
        (
            limit,
            sum(n > limit for n in lengths),
            retained[limit],
            sum(lengths) - retained[limit],
        )
        for limit in limits
    ]
    assert_same_rows(
        token_counts.compute_truncation_totals(profile_df, limits), expected
    )


def test_handles_empty_input(spark):
    assert (
        token_counts.build_length_profile(
            token_counts.length_histogram(table(spark, []))
        ).count()
        == 0
    )
