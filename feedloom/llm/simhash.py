"""Cluster near-duplicates using SimHash fingerprints (Charikar, 2002) and Golay-code fuzzy hashing.

Fingerprints are deduplicated first, so exact duplicates collapse to one node. Distinct fingerprints are bucketed by
fuzzy key and candidate pairs are verified by Hamming distance. Each task emits only spanning edges rather than all
matching pairs, and the clusters are the connected components of those edges.

Large groups of near-duplicates create hot buckets. Their fingerprints skip pairwise comparison and are joined on
shared Hamming neighbours instead, which is equally exact. Both paths do a bounded amount of work per fingerprint.
"""

from __future__ import annotations

from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm import golay
from feedloom.llm.documents import (
    ROW_KEY,
    semi_join_docs,
    salted_left_join,
    select_keyed_texts,
    anti_join_docs,
)
from feedloom.llm.runtime import map_texts, get_shuffle_partitions, materialize
from feedloom.llm.words import (
    Words,
    flatten_to_bytes,
    list_array,
    sizes_to_offsets,
    segment_positions,
)
from feedloom.operators.components import component_roots
from feedloom.operators.skew import with_group_summary
from feedloom.sources.task_files import Batches, ensure_package_shipped

SHINGLE_WORDS = 3
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 1 << 18
# Approximate bucket size above which joining on Hamming neighbours is cheaper than pairwise comparison.
HOT_BUCKET_THRESHOLD = 8192
ROW_BATCH_SIZE = 1 << 16
LINKS_PER_TASK = 1 << 20
EDGES_SCHEMA = "one long, other long"

BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def _compute_simhashes(texts: pa.Array, shingle: int) -> np.ndarray:
    words = Words.split(texts, lower=True)
    joined = pc.binary_join(
        list_array(np.array([0, len(words)]), words.array),
        pa.scalar(" ", pa.large_string()),
    )
    joined_bytes, _ = flatten_to_bytes(joined)
    offsets = sizes_to_offsets(words.ends - words.starts + 1)
    shingle_counts = np.maximum(words.counts - shingle + 1, words.counts > 0)
    doc_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    first_words = words.bounds[doc_indices] + segment_positions(shingle_counts)
    starts = offsets[first_words]
    ends = offsets[np.minimum(first_words + shingle, words.bounds[doc_indices + 1])] - 1

    hashes = np.empty(len(first_words), "<u8")
    for chunk in (
        slice(i, i + SHINGLE_BATCH_SIZE)
        for i in range(0, len(first_words), SHINGLE_BATCH_SIZE)
    ):
        shingles = [
            joined_bytes[start:end]
            for start, end in zip(starts[chunk].tolist(), ends[chunk].tolist())
        ]
        hashes[chunk] = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
            np.uint64,
            len(shingles),
        )

    bit_counts = [
        np.bincount(doc_indices * 256 + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Return `doc_id`, `text_key` and the 64-bit SimHash `fingerprint` of each document.

    Text is split on ASCII whitespace and only A-Z are lowercased. A bit is set if it is set in more than half of the
    shingles' XXH64 hashes, counting duplicates. A text with fewer than `shingle` words forms a single shingle, and a
    text with no words has fingerprint 0.
    """
    return map_texts(
        select_keyed_texts(docs),
        lambda texts: {"fingerprint": _compute_simhashes(texts, shingle)},
        "fingerprint long",
    )


def _compute_spanning_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N edge array to a spanning forest that links each node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
    non_roots = np.flatnonzero(parents != np.arange(len(nodes)))
    return nodes[np.stack([non_roots, parents[non_roots]])]


class _SpanningForest:
    """Edge accumulator that bounds memory by periodically dropping redundant edges."""

    def __init__(self) -> None:
        self.parts = [np.zeros((2, 0), np.int64)]
        self.added = 0

    def add(self, src: np.ndarray, dst: np.ndarray) -> None:
        self.parts.append(np.stack([src, dst]))
        self.added += len(src)
        if self.added > LINKS_PER_TASK:
            self.parts, self.added = [_compute_spanning_edges(np.hstack(self.parts))], 0

    def links(self) -> pa.RecordBatch:
        return pa.record_batch(
            list(_compute_spanning_edges(np.hstack(self.parts))), ["one", "other"]
        )


def _add_bucket_keys(batches: Batches) -> Batches:
    for batch in batches:
        simhashes = batch["fingerprint"].to_numpy()
        row_indices, keys = golay.fuzzy_keys(simhashes)
        yield pa.record_batch({"key": keys, "fingerprint": simhashes[row_indices]})


def _verify_candidate_pairs(
    keys: np.ndarray, simhashes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return spanning edges for pairs that share a key and are within `max_distance` bits.

    Rows must be sorted by key. Each is compared with the rows at offsets 1, 2, 3... until the key changes.
    """
    forest = _SpanningForest()
    remaining_in_bucket = (
        np.searchsorted(keys, keys, side="right") - np.arange(len(keys)) - 1
    )
    order = np.argsort(-remaining_in_bucket)
    ordered_hashes = simhashes[order]
    neg_remaining = -remaining_in_bucket[order]
    for offset in count(1):
        num_active = np.searchsorted(neg_remaining, -offset, side="right")
        if not num_active:
            return forest.links()
        src = ordered_hashes[:num_active]
        dst = simhashes[order[:num_active] + offset]
        is_match = np.bitwise_count((src ^ dst).view(np.uint64)) <= max_distance
        forest.add(src[is_match], dst[is_match])


def _find_verified_edges(keyed_df: DataFrame, max_distance: int) -> DataFrame:
    def verify_buckets(batches: Batches) -> Batches:
        buffer = np.zeros((2, 0), np.int64)
        for batch in batches:
            buffer = np.hstack(
                [buffer, [batch["key"].to_numpy(), batch["fingerprint"].to_numpy()]]
            )
            if buffer.shape[1] >= ROW_BATCH_SIZE:
                complete_buckets, buffer = np.hsplit(
                    buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
                )
                yield _verify_candidate_pairs(*complete_buckets, max_distance)
        yield _verify_candidate_pairs(*buffer, max_distance)

    sorted_df = keyed_df.repartition(
        get_shuffle_partitions(keyed_df), "key"
    ).sortWithinPartitions("key")
    return sorted_df.mapInArrow(verify_buckets, EDGES_SCHEMA)


def _contract_edges(batches: Batches) -> Batches:
    forest = _SpanningForest()
    for batch in batches:
        forest.add(batch["one"].to_numpy(), batch["other"].to_numpy())
    yield forest.links()


def _expand_hamming_neighbours(simhash_df: DataFrame, radius: int) -> DataFrame:
    """Pair each fingerprint with every `point` obtained by flipping up to `radius` bits within one 32-bit half."""
    bit_combos = (
        combinations(half, size)
        for half in (range(32), range(32, 64))
        for size in range(radius + 1)
    )
    masks = {sum(1 << bit for bit in bits) for combos in bit_combos for bits in combos}
    signed_masks = np.array(sorted(masks), np.uint64).view(np.int64).tolist()
    exploded_df = simhash_df.withColumn(
        "flip", F.explode(F.from_json(F.lit(str(signed_masks)), "array<long>"))
    )
    return exploded_df.select(
        F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"), "fingerprint"
    )


def _find_hot_bucket_edges(hot_df: DataFrame, max_distance: int) -> DataFrame:
    """Link distinct fingerprints by joining on shared Hamming neighbours, avoiding pairwise comparison.

    Of any three differing bits, two fall in the same 32-bit half, so some point is two same-half flips from one
    fingerprint and one flip from the other. Every fingerprint that expands to a point is therefore within
    `max_distance` of the smallest fingerprint within one bit of that point.
    """
    hubs_df = (
        _expand_hamming_neighbours(hot_df, max_distance // 2)
        .groupBy("point")
        .agg(F.min("fingerprint").alias("other"))
    )
    matches_df = _expand_hamming_neighbours(
        hot_df, max_distance - max_distance // 2
    ).join(hubs_df, "point")
    return matches_df.select(F.col("fingerprint").alias("one"), "other").mapInArrow(
        _contract_edges, EDGES_SCHEMA
    )


def _deduplicate_fingerprints(simhash_df: DataFrame) -> DataFrame:
    """Deduplicate fingerprints and repartition explicitly: the data is small, but each row fans out to many."""
    return (
        simhash_df.select("fingerprint")
        .distinct()
        .repartition(get_shuffle_partitions(simhash_df))
    )


def find_component_roots(
    simhash_df: DataFrame,
    max_distance: int = golay.MAX_DISTANCE,
    max_bucket_size: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Map each non-root `fingerprint` to its `root`, the smallest fingerprint in its connected component.

    Fingerprints are linked if they differ in at most `max_distance` bits. `max_bucket_size` bounds the work per
    task and does not affect the result.
    """
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {golay.MAX_DISTANCE}")
    keyed_df = ensure_package_shipped(_deduplicate_fingerprints(simhash_df)).mapInArrow(
        _add_bucket_keys, "key long, fingerprint long"
    )
    hot_keys_df = materialize(
        keyed_df.groupBy("key")
        .count()
        .filter(F.col("count") > max_bucket_size)
        .hint("rebalance"),
        "crowded-keys",
    )
    edges_df = _find_verified_edges(
        keyed_df.join(hot_keys_df, "key", "left_anti"), max_distance
    )
    if not hot_keys_df.isEmpty():
        edges_df = edges_df.union(
            _find_hot_bucket_edges(
                _deduplicate_fingerprints(
                    keyed_df.join(hot_keys_df, "key", "left_semi")
                ),
                max_distance,
            )
        )
    edges_df = materialize(edges_df.distinct(), "links")
    # Contract edges within each partition first, so the distributed connected components step needs few iterations.
    contracted_df = edges_df.repartition(
        edges_df.count() // LINKS_PER_TASK + 1
    ).mapInArrow(_contract_edges, EDGES_SCHEMA)
    return component_roots(contracted_df).toDF("fingerprint", "root")


def _with_component_roots(
    docs: DataFrame, shingle: int, max_distance: int
) -> DataFrame:
    simhash_df = materialize(fingerprints(docs, shingle), "simhashes")
    joined_df = salted_left_join(
        simhash_df,
        find_component_roots(simhash_df, max_distance),
        "fingerprint",
        ROW_KEY,
    )
    return materialize(
        joined_df.withColumn("root", F.coalesce("root", "fingerprint")), "simhash-roots"
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle: int = SHINGLE_WORDS,
    max_distance: int = golay.MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `component_size` for each document.

    Documents are linked if their fingerprints differ in at most `max_distance` bits, including texts with no words.
    `component_id` is the smallest `doc_id` in the connected component, and is null only if all its ids are null.
    """
    aggs = F.min("doc_id").alias("component_id"), F.count("*").alias("component_size")
    clusters_df = with_group_summary(
        _with_component_roots(docs, shingle, max_distance), ["root"], ROW_KEY, *aggs
    )
    return clusters_df.select("doc_id", "fingerprint", "component_id", "component_size")


def drop_near_duplicates(
    docs: DataFrame,
    shingle: int = SHINGLE_WORDS,
    max_distance: int = golay.MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest `doc_id` (nulls last), preserving all columns.

    Ties are broken by a hash of the text, then by a hash of the whole row.
    """
    counts_df = (
        _with_component_roots(docs, shingle, max_distance)
        .groupBy("root", *ROW_KEY)
        .count()
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("is_nameless"), *ROW_KEY)
    ranked_df = with_group_summary(
        counts_df, ["root"], ROW_KEY, F.min(sort_key).alias("best")
    )
    ranked_df = ranked_df.select(
        *ROW_KEY, "count", (sort_key == F.col("best")).alias("wins")
    )
    duplicates_df = materialize(
        ranked_df.filter(~F.col("wins") | (F.col("count") > 1)), "near-duplicates"
    )
    tied_df = semi_join_docs(
        docs, materialize(duplicates_df.filter("wins"), "repeated-rows")
    )
    keyed_df = tied_df.select(
        F.struct("doc_id", F.xxhash64("text")).alias("key"), F.struct("*").alias("row")
    )
    deduped_df = keyed_df.groupBy("key").agg(
        F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row")
    )
    return anti_join_docs(docs, duplicates_df).union(deduped_df.select("row.*"))
