from __future__ import annotations

from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from feedloom.llm import golay, simhash
from tests.llm.corpus import (
    ascii_lower,
    make_document_rows,
    generate_text,
    split_words,
    table,
    with_edge_case_rows,
)
from tests.support import assert_same_rows, collect_dicts


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * (hashes >> np.uint64(bit) & 1).sum() > len(hashes)
        )
    )


def reference_cluster_roots(fingerprints, max_distance=3):
    """Map each fingerprint to the minimum of its connected component, using all-pairs Hamming distances."""
    values = np.unique(np.array(fingerprints, np.int64))
    roots = {}
    for root in values.tolist():
        stack = [root]
        while stack:
            if (value := stack.pop()) not in roots:
                roots[value] = root
                stack += values[
                    np.bitwise_count((values ^ value).view(np.uint64)) <= max_distance
                ].tolist()
    return roots


def expected_clusters(rows):
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    roots = reference_cluster_roots(fingerprints)
    members = defaultdict(list)
    for row, fingerprint in zip(rows, fingerprints):
        members[roots[fingerprint]].append(row[0])
    for row, fingerprint in zip(rows, fingerprints):
        ids = members[roots[fingerprint]]
        yield row[0], fingerprint, min(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        ), len(ids)


@pytest.fixture(scope="module")
def rows():
    rng, texts = Random(12), []
    for _ in range(25):
        words = generate_text(rng, 400).split()
        for _ in range(rng.randint(1, 12)):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    texts += [texts[0].replace(" ", "\n")] * 100
    rng.shuffle(texts)
    return with_edge_case_rows(make_document_rows(texts))


def test_codewords_have_perfect_golay_weight_distribution():
    weights = np.bincount(np.bitwise_count(golay.codewords()))
    assert weights[[0, 7, 8, 11, 12, 15, 16, 23]].tolist() == [
        1,
        253,
        506,
        1288,
        1288,
        506,
        253,
        1,
    ]


@pytest.mark.parametrize("seed", range(6))
def test_fingerprints_within_hamming_distance_three_share_a_key(seed):
    centre = Random(seed).getrandbits(64) if seed else 0
    masks = [
        sum(1 << bit for bit in bits)
        for count in range(4)
        for bits in combinations(range(64), count)
    ]
    row_indices, keys = golay.fuzzy_keys(
        np.array([to_signed_int64(centre ^ mask) for mask in masks])
    )
    assert len(np.unique(row_indices[np.isin(keys, keys[row_indices == 0])])) == len(
        masks
    )


@pytest.mark.parametrize(
    "distance, crowd_size, links_per_task",
    [(3, 1024, 1 << 20), (3, 16, 500), (3, 1, 1 << 20), (1, 16, 1 << 20)],
)
def test_finds_component_roots_for_dense_clusters_and_chains(
    spark, monkeypatch, distance, crowd_size, links_per_task
):
    monkeypatch.setattr(simhash, "LINKS_PER_TASK", links_per_task)
    rng = Random(13)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    values = [centre := rng.getrandbits(64)]
    for _ in range(300):
        values.append(flip_bits(values[-1], rng.choice((1, 2, 3, 3, 3, 4))))
    values = [
        to_signed_int64(value)
        for value in values + [flip_bits(centre, rng.randint(1, 6)) for _ in range(500)]
    ]
    fingerprints_df = table(spark, [(value,) for value in values], "fingerprint long")
    expected = [
        pair
        for pair in reference_cluster_roots(values, distance).items()
        if pair[0] != pair[1]
    ]
    assert_same_rows(
        simhash.find_component_roots(fingerprints_df, distance, crowd_size), expected
    )


def test_clusters_match_all_pairs_reference(spark, rows):
    assert_same_rows(
        simhash.cluster_near_duplicates(table(spark, rows)), expected_clusters(rows)
    )


def test_deduplication_keeps_one_row_per_cluster(spark, rows):
    docs_df = table(spark, rows)
    clusters = list(expected_clusters(rows))
    roots = reference_cluster_roots([row[1] for row in clusters])
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    actual = [
        (roots[reference_fingerprint(row["text"])], row["doc_id"])
        for row in collect_dicts(deduped_df)
    ]
    assert_same_rows(
        actual, {(roots[fingerprint], min_id) for _, fingerprint, min_id, _ in clusters}
    )


def test_handles_empty_input(spark):
    assert simhash.cluster_near_duplicates(table(spark, [])).count() == 0
