from __future__ import annotations

import re
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedloom.llm.decontamination import drop_contaminated, find_contamination, winnow
from tests.llm.corpus import (
    ascii_lower,
    make_document_rows,
    generate_text,
    table,
    with_edge_case_rows,
)
from tests.support import assert_same_rows

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def expected_contamination(rows, items, window=10):
    """Yield each row's ID, word count, matched word count, spans and item IDs using a brute-force window search."""
    window_index = {}
    for item_id, text in items:
        size = min(window, len(words := tokenize(text)))
        for start in range(len(words) - size + 1 if words else 0):
            window_index.setdefault(words[start : start + size], set()).add(item_id)
    sizes = set(map(len, window_index))
    for doc_id, text, *_ in rows:
        words, matched_positions, matched_ids = tokenize(text), set(), set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if item_ids := window_index.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_ids.update(
                        str(matched_id)
                        for matched_id in item_ids
                        if matched_id is not None
                    )
        spans = [
            list(span)
            for is_match, span in groupby(
                range(len(words)), matched_positions.__contains__
            )
            if is_match
        ]
        yield doc_id, len(words), len(matched_positions), [
            (span[0], span[-1] + 1) for span in spans
        ], sorted(matched_ids)


@pytest.fixture(scope="module")
def leaks():
    rng = Random(1)
    texts = [generate_text(rng, rng.randint(10, 40)) for _ in range(30)]
    items = [
        *enumerate(texts),
        (3, generate_text(rng, 12)),
        (None, generate_text(rng, 15)),
        (40, None),
        (41, "?!"),
    ]
    items += [
        (42, "Lonely"),
        (43, "a short, ITEM"),
        (44, "again and " * 8),
        (45, texts[0]),
        (46, "1 2 3 4 5 6 7 8 9"),
    ]
    docs = [text for _, text in items] + [
        "so lonely!",
        "a_short-item",
        "a short",
        "item",
        "0 1 2 3 4 5 6 7 8 9",
    ]
    for _ in range(200):
        words = rng.choice(items[:32])[1].split()
        start = rng.randrange(len(words) - 8)
        excerpt = " - ".join(words[start : start + rng.randint(8, 14)])
        docs.append(
            " ".join(
                [generate_text(rng, rng.randint(0, 9)), excerpt] * rng.randint(1, 2)
            )
        )
    return (
        with_edge_case_rows(make_document_rows(docs))
        + [(9000, texts[1], None, None, 0), (None, texts[2], None, None, 0)],
        items,
    )


@pytest.mark.parametrize(
    "window, gram, filter_bits", [(10, 6, 1 << 20), (10, 1, 64), (4, 4, 1 << 12)]
)
def test_find_contamination_matches_brute_force_search(
    spark, leaks, window, gram, filter_bits
):
    rows, items = leaks
    actual = find_contamination(
        table(spark, rows), table(spark, items, ITEM_SCHEMA), window, gram, filter_bits
    )
    assert_same_rows(
        actual.drop("text_key"), expected_contamination(rows, items, window)
    )


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark, leaks):
    rows, items = leaks
    clean_rows = [
        row
        for row, contamination in zip(rows, expected_contamination(rows, items))
        if not contamination[2]
    ]
    assert 50 < len(clean_rows) < len(rows) - 50
    assert_same_rows(
        drop_contaminated(table(spark, rows), table(spark, items, ITEM_SCHEMA)),
        table(spark, clean_rows),
    )


def test_empty_tables(spark, leaks):
    rows, items = leaks
    assert (
        find_contamination(table(spark, []), table(spark, items, ITEM_SCHEMA)).count()
        == 0
    )
    assert drop_contaminated(
        table(spark, rows), table(spark, [], ITEM_SCHEMA)
    ).count() == len(rows)


@given(
    st.lists(st.integers(0, 2), min_size=10, max_size=10),
    st.lists(st.integers(0, 2)),
    st.lists(st.integers(0, 2)),
)
def test_window_fingerprint_is_position_independent(window, prefix, suffix):
    (offset,), _ = winnow(np.array(window, np.uint64), np.array([0]), 10, 3)
    tokens = np.array(prefix + window + suffix, np.uint64)
    assert len(prefix) + offset in winnow(tokens, np.arange(len(tokens) - 9), 10, 3)[0]
