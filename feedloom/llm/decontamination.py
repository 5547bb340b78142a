"""Benchmark contamination detection using winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each window of `window_size` words, the k-gram with the minimum hash is selected as a fingerprint. Selection
depends only on the window, so two texts that share a window share a fingerprint at the same offset within it.
Fingerprints are joined on their hash, and each candidate match is extended in both directions by comparing the
actual words, so no shared window is missed and hash collisions cause no false positives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.binding import let
from feedloom.llm.documents import (
    ROW_KEY,
    salted_left_join,
    body,
    select_keyed_texts,
    anti_join_docs,
)
from feedloom.llm.runtime import map_texts, materialize
from feedloom.llm.words import (
    NON_ALPHANUMERIC,
    Words,
    list_array,
    sizes_to_offsets,
    segment_positions,
    window_hashes,
)

WINDOW_SIZE = 10
GRAM_SIZE = 6
# Benchmark fingerprints are broadcast as a bitset of this fixed size (8 MiB).
FILTER_BITS = 1 << 26

# `behind` holds the words before the k-gram, nearest first; `ahead` holds the k-gram and the words after it.
# Both extend as far as any window containing the k-gram.
FINGERPRINTS_SCHEMA = (
    "n_words long, "
    "fingerprints array<struct<hash:long,window:int,position:long,behind:array<string>,ahead:array<string>>>"
)


def winnow(
    word_hashes: np.ndarray, starts: np.ndarray, window_size: int, gram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of the minimum-hash k-gram in each window at `starts`. Ties go to the rightmost."""
    gram_hashes = window_hashes(word_hashes + np.uint64(window_size), gram_size)
    num_windows = max(len(word_hashes) - window_size + 1, 0)
    min_hashes = gram_hashes[:num_windows].copy()
    min_offsets = np.zeros(num_windows, np.int32)
    for offset in range(1, window_size - gram_size + 1):
        candidates = gram_hashes[offset : offset + num_windows]
        np.maximum(
            min_offsets, (candidates <= min_hashes) * np.int32(offset), out=min_offsets
        )
        np.minimum(min_hashes, candidates, out=min_hashes)
    is_selected = np.zeros(len(gram_hashes), bool)
    is_selected[starts + min_offsets[starts]] = True
    positions = np.flatnonzero(is_selected)
    return positions, gram_hashes[positions]


def _gather_context_words(
    words: Words, starts: np.ndarray, sizes: np.ndarray, direction: int
) -> pa.Array:
    context = words.array.take(
        np.repeat(starts, sizes) + direction * segment_positions(sizes)
    )
    return list_array(sizes_to_offsets(sizes), context.cast(pa.string()))


def _compute_fingerprints(
    texts: pa.Array,
    get_windows: Callable[[Words], Iterable[tuple[int, int, np.ndarray]]],
    bitset: np.ndarray | None = None,
) -> dict:
    """Winnow `texts` for each (window size, k, starts) from `get_windows`, filtering by `bitset` if given."""
    words = Words.split(texts, NON_ALPHANUMERIC, lower=True)
    encoded = words.array.cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]
    fingerprints = [np.zeros((4, 0), np.int64)]
    for window_size, gram_size, starts in get_windows(words):
        positions, hashes = winnow(word_hashes, starts, window_size, gram_size)
        if bitset is not None:
            bit_index = (hashes % np.uint64(64 * len(bitset))).view(np.int64)
            in_bitset = bitset[bit_index >> 6] >> (bit_index & 63) & 1 == 1
            positions = positions[in_bitset]
            hashes = hashes[in_bitset]
        fingerprints.append(
            np.stack(
                np.broadcast_arrays(
                    positions, hashes.view(np.int64), window_size, gram_size
                )
            )
        )
    fingerprints = np.concatenate(fingerprints, axis=1)
    positions, hashes, window_size, gram_size = fingerprints[
        :, np.argsort(fingerprints[0])
    ]
    text_index = words.owners[positions]
    position_in_text = positions - words.bounds[text_index]
    fields = {
        "hash": hashes,
        "window": window_size.astype(np.int32),
        "position": position_in_text,
        "behind": _gather_context_words(
            words,
            positions - 1,
            np.minimum(window_size - gram_size, position_in_text),
            -1,
        ),
        "ahead": _gather_context_words(
            words,
            positions,
            np.minimum(window_size, words.bounds[text_index + 1] - positions),
            1,
        ),
    }
    entries = pa.record_batch(fields).to_struct_array()
    return {
        "n_words": words.counts,
        "fingerprints": list_array(np.searchsorted(positions, words.bounds), entries),
    }


def _effective_gram_size(size: int, window_size: int, gram_size: int) -> int:
    """Return the k-gram size to use. An item shorter than a window is matched in full as a single k-gram."""
    return gram_size if size == window_size else size


def _fingerprint_benchmark_items(
    benchmark: DataFrame, window_size: int, gram_size: int
) -> DataFrame:
    def get_windows(words: Words) -> Iterable[tuple[int, int, np.ndarray]]:
        yield window_size, gram_size, words.window_starts(window_size)
        for size in range(1, window_size):
            yield size, _effective_gram_size(
                size, window_size, gram_size
            ), words.bounds[:-1][words.counts == size]

    items = benchmark.select(F.col("item_id").cast("string"), body().alias("text"))
    fingerprints = map_texts(
        items,
        lambda texts: _compute_fingerprints(texts, get_windows),
        FINGERPRINTS_SCHEMA,
    )
    fingerprints = (
        fingerprints.select("item_id", F.inline("fingerprints"))
        .drop("position")
        .distinct()
    )
    return materialize(
        fingerprints.withColumnsRenamed(
            {"behind": "item_behind", "ahead": "item_ahead"}
        ),
        "item-fingerprints",
    )


def _build_bitset(fingerprints: DataFrame, num_bits: int) -> np.ndarray:
    """Build a bitset of fingerprint hashes. Collects at most `num_bits` / 64 rows, regardless of benchmark size."""
    bit_index = F.pmod("hash", F.lit(num_bits))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    slot_masks = (
        fingerprints.groupBy(F.shiftright(bit_index, 6).alias("slot"))
        .agg(F.bit_or(mask).alias("mask"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[slot_masks["slot"].to_numpy()] = slot_masks["mask"].to_numpy()
    return bitset


def _common_prefix_length(left: str, right: str) -> Column:
    is_equal = F.zip_with(left, right, lambda x, y: F.coalesce(x == y, F.lit(False)))
    return F.array_position(F.array_append(is_equal, False), False) - 1


def _positions_to_spans(positions: Column) -> Column:
    """Collapse sorted, distinct positions into contiguous [`start`, `end`) spans."""
    starts = F.filter(
        positions, lambda pos, index: ~F.get(positions, index - 1).eqNullSafe(pos - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda pos, index: ~F.get(positions, index + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        starts,
        inclusive_ends,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_SIZE,
    gram_size: int = GRAM_SIZE,
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """Find where each document shares `window_size` consecutive words with a benchmark item (`item_id`, `text`).

    Words are sequences of ASCII letters, digits and any non-ASCII characters, with A to Z lowercased. Items shorter
    than the window must match in full, and items with no words never match. Items that share an id count once.
    Items with a null id still flag words but are omitted from `item_ids`.

    Returns `doc_id`, `text_key`, `n_words`, `n_hit`, `spans` (word positions, end exclusive) and `item_ids`
    (sorted strings). `gram_size` and `filter_bits` (a power of two) affect performance but never the result: only
    fingerprints that pass the filter are materialized and joined.
    """
    if (
        not 1 <= gram_size <= window_size
        or filter_bits < 64
        or filter_bits.bit_count() != 1
    ):
        raise ValueError(
            "gram must be from 1 to window, and filter_bits a power of two from 64"
        )
    item_fingerprints = _fingerprint_benchmark_items(benchmark, window_size, gram_size)
    sizes = sorted(
        row.window for row in item_fingerprints.select("window").distinct().collect()
    )
    bitset = docs.sparkSession.sparkContext.broadcast(
        _build_bitset(item_fingerprints, filter_bits)
    )

    def get_windows(words: Words) -> Iterable[tuple[int, int, np.ndarray]]:
        return (
            (
                size,
                _effective_gram_size(size, window_size, gram_size),
                words.window_starts(size),
            )
            for size in sizes
        )

    doc_fingerprints = map_texts(
        select_keyed_texts(docs),
        lambda texts: _compute_fingerprints(texts, get_windows, bitset.value),
        FINGERPRINTS_SCHEMA,
    )
    doc_fingerprints = materialize(
        doc_fingerprints.withColumn("row", F.monotonically_increasing_id()),
        "document-fingerprints",
    )

    candidates = doc_fingerprints.select("row", F.inline("fingerprints")).drop("window")
    overlaps = salted_left_join(candidates, item_fingerprints, "hash", ["row"]).select(
        "row",
        "item_id",
        "window",
        (F.col("position") - _common_prefix_length("behind", "item_behind")).alias(
            "start"
        ),
        (F.col("position") + _common_prefix_length("ahead", "item_ahead")).alias("end"),
    )
    span_positions = F.transform(
        F.collect_set(F.struct("start", "end")),
        lambda span: F.sequence(span["start"], span["end"] - 1),
    )
    hits = (
        overlaps.filter(F.col("end") - F.col("start") >= F.col("window"))
        .groupBy("row")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(span_positions))).alias(
                "positions"
            ),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    positions = F.coalesce("positions", F.array())
    return doc_fingerprints.join(hits, "row", "left").select(
        *ROW_KEY,
        "n_words",
        F.size(positions).cast("long").alias("n_hit"),
        let(positions, _positions_to_spans).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_SIZE,
    gram_size: int = GRAM_SIZE,
) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all columns."""
    contamination = find_contamination(docs, benchmark, window_size, gram_size)
    return anti_join_docs(
        docs,
        materialize(
            contamination.filter(F.col("n_hit") > 0).select(*ROW_KEY), "contaminated"
        ),
    )
