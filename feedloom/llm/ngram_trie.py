"""One shard of an n-gram model, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

Level k holds the contexts of k words and the successors of each context. Pointers are already monotonic. Word ids
are made monotonic by adding the base value of their context's range. From level 2 on, a successor is encoded as its
rank among the successors of the shorter context, which is much smaller than its id.

Probabilities use interpolated Kneser-Ney smoothing. Both they and the back-off weights are quantized to one-byte costs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from feedloom.llm import elias_fano
from feedloom.llm.elias_fano import EliasFano
from feedloom.llm.packets import group_rows, sum_by_group
from feedloom.llm.words import sizes_to_offsets
from feedloom.sources.task_files import open_file

DISCOUNT = 0.75
# A cost is -log10 of a probability, quantized to this many steps per power of ten.
COST_STEPS_PER_DECADE = 16

UnigramProbabilityFn = Callable[[np.ndarray], np.ndarray]


def quantize_probabilities(probabilities: np.ndarray) -> np.ndarray:
    return np.minimum(
        np.rint(-COST_STEPS_PER_DECADE * np.log10(probabilities)), 255
    ).astype(np.uint8)


@dataclass
class TrieLevel:
    """Counts for one trie level. Contexts are sorted by parent and word, and entries by context and successor."""

    parents: np.ndarray
    words: np.ndarray
    totals: np.ndarray
    varieties: np.ndarray
    entry_contexts: np.ndarray
    entry_labels: np.ndarray
    # Index of the lower-order entry that each entry backs off to; at level 1, its word id.
    entry_fallbacks: np.ndarray
    entry_counts: np.ndarray


def build_levels(ngrams: np.ndarray) -> list[TrieLevel]:
    """Build trie levels from distinct n-grams, given as columns of context words (nearest first), word and count."""
    *history, label, counts = ngrams
    context = np.zeros(len(label), np.int64)
    entry = label
    level_layouts = []
    for word in history:
        context_rows, next_context = group_rows(context, word)
        entry_rows, next_entry = group_rows(next_context, label)
        entry_contexts = next_context[entry_rows]
        level_layouts.append(
            (
                context[context_rows],
                word[context_rows],
                entry_contexts,
                label[entry_rows],
                entry[entry_rows],
            )
        )
        context, entry = next_context, next_entry
        label = entry - sizes_to_offsets(np.bincount(entry_contexts))[context]
    levels, counts = [], sum_by_group(entry, counts)
    for parents, words, entry_contexts, labels, fallbacks in reversed(level_layouts):
        totals = sum_by_group(entry_contexts, counts)
        n_successors = np.bincount(entry_contexts)
        levels.append(
            TrieLevel(
                parents,
                words,
                totals,
                n_successors,
                entry_contexts,
                labels,
                fallbacks,
                counts,
            )
        )
        if len(levels) < len(level_layouts):
            # Lower orders use Kneser-Ney continuation counts: the number of distinct words preceding an n-gram.
            counts = np.bincount(fallbacks)
    return levels[::-1]


def _encode_ranges(parents: np.ndarray, labels: np.ndarray) -> tuple[bytes, bytes]:
    """Encode labels sorted by parent as pointers and values. A value is label + 1 + the previous range's last value."""
    pointers = sizes_to_offsets(np.bincount(parents))
    bases = sizes_to_offsets(labels[pointers[1:] - 1] + 1)
    return elias_fano.encode(pointers), elias_fano.encode(
        np.append(0, bases[parents] + labels + 1)
    )


def _encode_levels(
    levels: list[TrieLevel], unigram_fn: UnigramProbabilityFn
) -> Iterator[dict[str, bytes]]:
    probabilities = None
    for level in levels:
        lower_order_probs = (
            unigram_fn(level.entry_fallbacks)
            if probabilities is None
            else probabilities[level.entry_fallbacks]
        )
        backoff_weights = DISCOUNT * level.varieties / level.totals
        contexts = level.entry_contexts
        probabilities = (level.entry_counts - DISCOUNT) / level.totals[
            contexts
        ] + backoff_weights[contexts] * lower_order_probs
        yield {
            **dict(
                zip(
                    ("context_pointers", "contexts"),
                    _encode_ranges(level.parents, level.words),
                )
            ),
            **dict(
                zip(
                    ("successor_pointers", "successors"),
                    _encode_ranges(contexts, level.entry_labels),
                )
            ),
            "backoff_costs": quantize_probabilities(backoff_weights).tobytes(),
            "costs": quantize_probabilities(probabilities).tobytes(),
        }


def _to_arrow_buffer(levels: Iterable[dict[str, bytes]]) -> pa.Buffer:
    batch = pa.RecordBatch.from_pylist(list(levels))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue()


def _open_levels(path: str) -> list[dict[str, pa.Buffer]]:
    """Read trie levels from a file, which is memory-mapped if its folder is mounted and downloaded otherwise."""
    batch = pa.ipc.open_file(open_file(path)).get_batch(0)
    return [
        {column: batch[column][row].as_buffer() for column in batch.column_names}
        for row in range(batch.num_rows)
    ]


def serialise(levels: list[TrieLevel], unigram_fn: UnigramProbabilityFn) -> pa.Buffer:
    """Serialise levels to the `Trie` file format. `unigram_fn` maps word ids to unigram probabilities."""
    return _to_arrow_buffer(_encode_levels(levels, unigram_fn))


def serialise_backoffs(table: np.ndarray) -> pa.Buffer:
    """Serialise a `BackoffTrie` from distinct, equal-length contexts with their total and distinct successor counts."""
    *history, totals, n_successors = table
    context = np.zeros(len(totals), np.int64)
    levels = []
    costs = quantize_probabilities(DISCOUNT * n_successors / totals)
    for word in history if len(totals) else []:
        context_rows, next_context = group_rows(context, word)
        pointers, values = _encode_ranges(context[context_rows], word[context_rows])
        levels.append(
            {
                "pointers": pointers,
                "contexts": values,
                "costs": costs[context_rows].tobytes(),
            }
        )
        context = next_context
    return _to_arrow_buffer(levels)


class _LabelRanges:
    """Elias-Fano encoded labels, stored as one sorted range per parent node."""

    def __init__(self, pointers: pa.Buffer, values: pa.Buffer) -> None:
        self.pointers = EliasFano(pointers)
        self.values = EliasFano(values)

    def find(
        self, parents: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each label's position in the level (-1 if not under its parent) and its rank in the parent's range."""
        unique_idx, group_ids = group_rows(parents, labels)
        parents = parents[unique_idx]
        labels = labels[unique_idx]
        is_new_parent = np.diff(parents, prepend=-1) != 0
        distinct_parents = parents[is_new_parent]
        parent_idx = np.cumsum(is_new_parent) - 1
        starts = self.pointers[distinct_parents]
        ends = self.pointers[distinct_parents + 1]
        targets = self.values[starts][parent_idx] + labels + 1
        positions = np.minimum(self.values.successor(targets), ends[parent_idx])
        positions = np.where(self.values[positions] == targets, positions - 1, -1)
        return positions[group_ids], (positions - starts[parent_idx])[group_ids]


class Trie:
    """Reader for one persisted model shard."""

    def __init__(self, path: str) -> None:
        self.levels = [
            (
                _LabelRanges(level["context_pointers"], level["contexts"]),
                _LabelRanges(level["successor_pointers"], level["successors"]),
                np.frombuffer(level["backoff_costs"], np.uint8),
                np.frombuffer(level["costs"], np.uint8),
            )
            for level in _open_levels(path)
        ]

    def costs(
        self, history: np.ndarray, words: np.ndarray, unigram_fn: UnigramProbabilityFn
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's cost given its context words (nearest first), and the matched context length."""
        (costs, match_lengths), has_entry = np.zeros(
            (2, len(words)), np.int64
        ), np.zeros(len(words), bool)
        rows = np.arange(len(words))
        context = np.zeros(len(words), np.int64)
        label = words
        for (contexts, successors, backoff_costs, entry_costs), context_words in zip(
            self.levels, history
        ):
            context, _ = contexts.find(context, context_words[rows])
            has_context = context >= 0
            rows = rows[has_context]
            context = context[has_context]
            label = label[has_context]
            costs[rows] += backoff_costs[context]
            match_lengths[rows] += 1
            # A word that never followed the shorter context cannot have followed this one.
            candidates = np.flatnonzero(label >= 0)
            entry, rank = successors.find(context[candidates], label[candidates])
            found = entry >= 0
            matched_rows = rows[candidates[found]]
            costs[matched_rows], has_entry[matched_rows] = (
                entry_costs[entry[found]],
                True,
            )
            label[candidates] = np.where(found, rank, -1)
        costs[~has_entry] += quantize_probabilities(unigram_fn(words[~has_entry]))
        return costs, match_lengths


class BackoffTrie:
    """Reader for a persisted trie of back-off costs, covering contexts whose successors are split across shards."""

    def __init__(self, path: str) -> None:
        self.levels = [
            (
                _LabelRanges(level["pointers"], level["contexts"]),
                np.frombuffer(level["costs"], np.uint8),
            )
            for level in _open_levels(path)
        ]

    def costs(self, history: np.ndarray) -> np.ndarray:
        """Return the back-off cost of each context, or 0 for unseen contexts."""
        rows = np.arange(history.shape[1])
        context = np.zeros_like(rows)
        costs = np.zeros_like(rows)
        for (contexts, level_costs), context_words in zip(self.levels, history):
            context, _ = contexts.find(context, context_words[rows])
            costs[rows] = np.where(context >= 0, level_costs[context], 0)
            rows = rows[context >= 0]
            context = context[context >= 0]
        return costs
