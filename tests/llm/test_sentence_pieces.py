from __future__ import annotations

import os
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.llm import sentence_pieces
from feedloom.llm.backtracking_bpe import BacktrackingEncoder
from tests.llm.corpus import (
    make_document_rows,
    generate_text,
    table,
    with_edge_case_rows,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def tokenizer():
    return sentence_pieces.Tokenizer(
        Path(os.environ["TOKENIZER_DIR"], sentence_pieces.DEFAULT_MODEL).read_bytes()
    )


def assert_matches_library(tokenizer, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.library.encode(text) for text in texts]
    assert ids.to_pylist() == expected
    assert tokenizer.lengths(pa.array(texts, pa.string())).tolist() == list(
        map(len, expected)
    )
    assert tokenizer.decode(ids).to_pylist() == [
        tokenizer.library.decode(row) or "" for row in expected
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text(" ▁\n\r\t=-.aé0")))
def test_matches_sentencepiece_on_arbitrary_text(tokenizer, texts):
    assert_matches_library(tokenizer, texts)


def test_matches_sentencepiece_on_single_and_concatenated_pieces(tokenizer):
    rng = Random(10)
    pieces = [
        tokenizer.library.id_to_piece(piece_id)
        for piece_id in range(len(tokenizer.library))
    ]
    assert_matches_library(
        tokenizer, pieces + ["".join(rng.choices(pieces, k=30)) for _ in range(2000)]
    )


def test_matches_sentencepiece_on_long_runs_with_tied_scores(tokenizer):
    runs = [
        unit * count
        for unit in (" ", "=", "-", "a", "ab")
        for count in (*range(70), 20_001)
    ]
    assert_matches_library(tokenizer, runs + [f"x{run}the" for run in runs])


@given(
    st.dictionaries(
        st.text("abc", min_size=2, max_size=5), st.integers(0, 4), min_size=1
    ),
    st.text("abcd"),
)
def test_backtracking_matches_merge_based_bpe_for_any_vocabulary(scores, text):
    encoder = BacktrackingEncoder(scores)
    assert encoder.encode(text) == encoder.merge(text)


def test_encodes_and_decodes_documents(spark, tokenizer):
    rows = with_edge_case_rows(
        make_document_rows([generate_text(Random(seed), 80) for seed in range(50)])
    )
    expected = [
        (
            row[0],
            ids := tokenizer.library.encode(row[1] or ""),
            tokenizer.library.decode(ids),
        )
        for row in rows
    ]
    assert_same_rows(
        sentence_pieces.encode(table(spark, rows), with_decoded=True), expected
    )
    assert_same_rows(
        sentence_pieces.decode(sentence_pieces.encode(table(spark, rows))),
        [row[::2] for row in expected],
    )
    assert sentence_pieces.encode(table(spark, [])).count() == 0


def test_decode_handles_null_special_and_out_of_range_ids(spark, tokenizer):
    rows = [(1, None), (2, [1, 264, None, 2, -1, 10**6]), (3, [0, 230])]
    decoded_df = sentence_pieces.decode(
        table(spark, rows, "doc_id long, ids array<int>")
    )
    assert_same_rows(
        decoded_df, [(1, ""), (2, "a"), (3, tokenizer.library.decode([0, 230]))]
    )
