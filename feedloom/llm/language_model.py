"""Train an n-gram language model on a full corpus and score documents with it.

The model is not pruned, so it grows with the corpus and is never collected on one node. It is sharded into tries of
about `shard_tokens` n-grams, keyed by the word before the predicted one, which keeps every back-off step in one shard.
N-grams are shuffled to their shard for both counting and scoring. A word too frequent for one shard is split across
several, salted by its successors. Each of its contexts then has a home shard, which aggregates the partial totals and
serves lookups for the shards that never saw the context. Scores are therefore independent of the sharding.

Text is tokenized on ASCII whitespace, with A to Z lowercased and one end token appended per document. End tokens
also pad the context before the first word.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import ngram_trie
from feedloom.llm.documents import select_texts
from feedloom.llm.ngram_trie import (
    COST_STEPS_PER_DECADE,
    BackoffTrie,
    Trie,
    quantize_probabilities,
)
from feedloom.llm.packets import (
    FANOUT,
    PACKETS_SCHEMA,
    PacketRouter,
    ReceivedPackets,
    reduce_by_key,
    group_rows,
    rebatch_tables,
    pack,
    sum_by_group,
    unpack,
)
from feedloom.llm.runtime import map_slices, materialize, stored_briefly
from feedloom.llm.vocabulary import Vocabulary, pack_words
from feedloom.llm.words import Words, list_array, sizes_to_offsets, segment_sums
from feedloom.sources.storage import Folder, create_scratch_folder
from feedloom.sources.task_files import Batches, write_file

NGRAM_ORDER = 3
SHARD_TOKENS = 1 << 19
BLOCK_BYTES = 6 << 20
# Additive smoothing for unigram counts. All unknown words share a single pseudo-count.
PSEUDO_COUNT = 0.1
# Cannot collide with a word, since words never contain whitespace.
END_TOKEN = "\n"
UNKNOWN_ID = 0
# Written to the model folder last, so that a partially trained model cannot be loaded.
METADATA_FILE = "model.json"
# Packet kinds for split contexts: totals for the shards that hold some of their successors, totals for their
# home shard, and queries that other shards forward to the home shard.
TOTALS, HOME_TOTALS, PASSED_ON = 1, 2, 3

DOCUMENTS_TYPE = "array<struct<doc_id:long,trains:boolean,n_tokens:long>>"
BLOCKS_SCHEMA = f"documents {DOCUMENTS_TYPE}, tokens binary, words binary, n_words long"
ENCODED_SCHEMA = (
    f"block long, documents {DOCUMENTS_TYPE}, tokens binary, "
    "alone array<struct<n_known:long,unigram_score:double,cost_without_context:long>>"
)


class UnigramCounts:
    """Word counts by id, where ids are assigned from 1 in descending order of count.

    Counts are run-length encoded. N tokens can have at most sqrt(2 N) distinct counts.
    """

    def __init__(self, counts: np.ndarray, words: np.ndarray) -> None:
        self.counts = np.append(0, counts)
        self.first_ids = sizes_to_offsets(np.append(1, words))[:-1]
        self.tokens_before = sizes_to_offsets(np.append(0, counts * words))[:-1]
        self.tokens = int(np.dot(counts, words))
        self.words = int(words.sum())

    def _step(self, ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first_ids, ids, side="right") - 1

    def probabilities(self, ids: np.ndarray) -> np.ndarray:
        return (self.counts[self._step(ids)] + PSEUDO_COUNT) / (
            self.tokens + PSEUDO_COUNT * (self.words + 1)
        )

    def more_frequent_than(self, count: int) -> int:
        """Return the number of words that occur more than `count` times."""
        return int(
            np.diff(self.first_ids, append=self.words + 1)[self.counts > count].sum()
        )

    def shards(
        self, ids: np.ndarray, salt: np.ndarray, shard_tokens: int
    ) -> np.ndarray:
        """Assign shards by range-partitioning tokens on word id. `salt` picks the shard when a word spans several."""
        run_idx = self._step(ids)
        counts = self.counts[run_idx]
        start = self.tokens_before[run_idx] + (ids - self.first_ids[run_idx]) * counts
        return start // shard_tokens + salt % -(-counts // shard_tokens)


@dataclass(frozen=True)
class ShardLayout:
    """Partitioning metadata that tasks need to locate an n-gram's shard."""

    folder: str
    order: int
    shard_tokens: int
    shared_unigrams: Broadcast
    post: PacketRouter

    @property
    def unigrams(self) -> UnigramCounts:
        return self.shared_unigrams.value

    def shards(self, ids: np.ndarray, salt: np.ndarray) -> np.ndarray:
        return self.unigrams.shards(ids, salt, self.shard_tokens)

    def homes(self, contexts: np.ndarray) -> np.ndarray:
        """Return the home shard of each split context. Contexts must be zero-padded to full length."""
        return self.shards(contexts[0], contexts.sum(axis=0))

    @property
    def split_words(self) -> int:
        """The highest id among the words that are too frequent to fit in one shard."""
        return self.unigrams.more_frequent_than(self.shard_tokens)

    def path(self, shard: int, kind: str = "trie") -> str:
        return f"{self.folder}/{shard // 1000}/{shard}.{kind}"


@dataclass(frozen=True)
class NgramModel:
    """A handle to a persisted n-gram model."""

    layout: ShardLayout
    vocabulary: Vocabulary


def _open_vocabulary(folder: Folder, parts: int) -> Vocabulary:
    return Vocabulary(
        (folder / "vocabulary").absolute_path(), PacketRouter(parts, FANOUT)
    )


def _open_model(
    folder: Folder,
    order: int,
    shard_tokens: int,
    parts: int,
    counts: list[int],
    words: list[int],
) -> NgramModel:
    unigrams = UnigramCounts(np.array(counts, np.int64), np.array(words, np.int64))
    unigrams_bc = folder.spark.sparkContext.broadcast(unigrams)
    router = PacketRouter(-(-unigrams.tokens // shard_tokens), FANOUT)
    return NgramModel(
        ShardLayout(folder.absolute_path(), order, shard_tokens, unigrams_bc, router),
        _open_vocabulary(folder, parts),
    )


def _to_single_row(values: pa.Array | np.ndarray) -> pa.Array:
    return list_array(np.array([0, len(values)]), values)


def _tokenize_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Tokenize documents into a single row of dictionary-encoded tokens and distinct words with training counts."""
    words = Words.split(batch["text"], lower=True)
    encoded = words.array.dictionary_encode()
    lengths = words.counts + 1
    distinct_words = pa.concat_arrays(
        [encoded.dictionary.cast(pa.string()), pa.array([END_TOKEN])]
    )
    tokens = np.insert(
        encoded.indices.to_numpy(), words.bounds[1:], len(distinct_words) - 1
    )
    is_training = np.repeat(batch["trains"].to_numpy(zero_copy_only=False), lengths)
    documents = pa.record_batch(
        {"doc_id": batch["doc_id"], "trains": batch["trains"], "n_tokens": lengths}
    )
    return pa.record_batch(
        {
            "documents": _to_single_row(documents.to_struct_array()),
            "tokens": [pack(tokens[None])],
            "words": [
                pack_words(
                    distinct_words,
                    np.bincount(tokens[is_training], minlength=len(distinct_words)),
                )
            ],
            "n_words": [len(distinct_words)],
        }
    )


def _build_blocks(docs: DataFrame, trains: Column) -> DataFrame:
    texts = select_texts(docs, F.coalesce(trains, F.lit(False)).alias("trains"))
    return map_slices(texts, _tokenize_block, BLOCKS_SCHEMA, BLOCK_BYTES).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _encode_blocks(
    blocks: DataFrame, vocabulary: Vocabulary, layout: ShardLayout
) -> DataFrame:
    """Map block-local token ids to the model's vocabulary ids."""

    def encode_block(block: pa.Table, id_mappings: pa.Table) -> pa.Table:
        (tokens,), documents = (
            unpack(block["tokens"][0].as_py()),
            block["documents"][0].values,
        )
        ids = np.full(tokens.max() + 1, UNKNOWN_ID, np.int64)
        for local_ids, vocab_ids in map(unpack, id_mappings["known"].to_pylist()):
            ids[local_ids] = vocab_ids
        probabilities = layout.unigrams.probabilities(ids)
        offsets = sizes_to_offsets(documents.field("n_tokens").to_numpy())
        is_known = ids[tokens] != UNKNOWN_ID
        unigram_stats = pa.record_batch(
            {
                "n_known": segment_sums(is_known, offsets),
                "unigram_score": np.add.reduceat(
                    np.log10(probabilities)[tokens], offsets[:-1]
                ),
                "cost_without_context": segment_sums(
                    quantize_probabilities(probabilities)[tokens]
                    * ~np.roll(is_known, 1),
                    offsets,
                ),
            }
        )
        return pa.table(
            {
                "block": block["block"],
                "documents": block["documents"],
                "tokens": [pack(ids[tokens][None])],
                "alone": _to_single_row(unigram_stats.to_struct_array()),
            }
        )

    mappings_by_block = vocabulary.look_up(blocks).groupBy("owner")
    cogrouped = (
        blocks.select("block", "documents", "tokens")
        .groupBy("block")
        .cogroup(mappings_by_block)
    )
    return materialize(
        cogrouped.applyInArrow(encode_block, ENCODED_SCHEMA), "encoded-blocks"
    )


def _iter_ngrams(
    batches: Batches, order: int
) -> Iterator[tuple[int, pa.StructArray, list[np.ndarray]]]:
    """Yield each block's id, documents and per-token n-gram columns: context words (nearest first), then the word."""
    for batch in batches:
        for block_id, documents, packed in zip(
            batch["block"].to_pylist(), batch["documents"], batch["tokens"]
        ):
            (tokens,) = unpack(packed.as_py())
            doc_starts = sizes_to_offsets(
                documents.values.field("n_tokens").to_numpy()
            )[:-1]
            columns = [tokens]
            for _ in range(order - 1):
                columns.append(np.roll(columns[-1], 1))
                columns[-1][doc_starts] = tokens[-1]
            yield block_id, documents.values, [*columns[1:], tokens]


def _repeat_per_token(documents: pa.StructArray, values: np.ndarray) -> np.ndarray:
    return np.repeat(values, documents.field("n_tokens").to_numpy())


def _count_ngrams(
    encoded: DataFrame, layout: ShardLayout, max_word_id: int
) -> DataFrame:
    """Return packets of per-block counts for training n-grams whose nearest context word id is <= `max_word_id`."""

    def count_ngrams(batches: Batches) -> Batches:
        for _, documents, columns in _iter_ngrams(batches, layout.order):
            is_training = _repeat_per_token(
                documents, documents.field("trains").to_numpy(zero_copy_only=False)
            )
            mask = is_training & (columns[0] <= max_word_id)
            ngram_counts = reduce_by_key(
                np.stack([column[mask] for column in (*columns, mask)])
            )
            yield layout.post.send(
                layout.shards(ngram_counts[0], ngram_counts[-2]), ngram_counts
            )

    return encoded.drop("alone").mapInArrow(count_ngrams, PACKETS_SCHEMA)


def _merge_counts(tables: Iterable[np.ndarray], rows: int) -> np.ndarray:
    """Apply `reduce_by_key` incrementally across tables, so memory scales with the result rather than the input."""
    merged = None
    for chunk in rebatch_tables(tables, rows):
        merged = reduce_by_key(chunk if merged is None else np.hstack([merged, chunk]))
    return merged


def _split_context_totals(encoded: DataFrame, layout: ShardLayout) -> DataFrame:
    """Return packets that give each shard the global totals of contexts for which it holds only some successors.

    Split words have the lowest ids, so their contexts have the same indices here as in the complete shard.
    """

    def emit_partial_totals(shard: int, received: ReceivedPackets) -> Batches:
        levels = ngram_trie.build_levels(
            _merge_counts((table for _, table in received), 2 * layout.shard_tokens)
        )
        contexts = np.zeros((layout.order - 1, 1), np.int64)
        for depth, level in enumerate(levels):
            contexts = contexts[:, level.parents]
            contexts[depth] = level.words
            partial_totals = np.broadcast_arrays(
                depth, np.arange(len(level.words)), level.totals, level.varieties, shard
            )
            yield layout.post.send(
                layout.homes(contexts), np.vstack([*partial_totals, contexts])
            )

    def merge_partial_totals(home_shard: int, received: ReceivedPackets) -> Batches:
        depth, context_ids, totals, n_successors, shard, *contexts = np.hstack(
            [table for _, table in received]
        )
        unique_idx, group_ids = group_rows(*contexts)
        totals = sum_by_group(group_ids, totals)
        n_successors = sum_by_group(group_ids, n_successors)
        yield layout.post.send(
            shard,
            np.stack([depth, context_ids, totals[group_ids], n_successors[group_ids]]),
            TOTALS,
        )
        distinct_contexts = [words[unique_idx] for words in contexts]
        yield layout.post.send(
            np.full(len(totals), home_shard),
            np.stack([*distinct_contexts, totals, n_successors]),
            HOME_TOTALS,
        )

    partial_packets = layout.post.deliver(
        _count_ngrams(encoded, layout, layout.split_words), emit_partial_totals
    )
    return layout.post.deliver(partial_packets, merge_partial_totals)


def _build_shards(encoded: DataFrame, layout: ShardLayout) -> None:
    def build_trie(shard: int, received: ReceivedPackets) -> Batches:
        totals_by_kind = {
            TOTALS: [],
            HOME_TOTALS: [np.zeros((layout.order + 1, 0), np.int64)],
        }

        def iter_count_tables() -> Iterator[np.ndarray]:
            for kind, table in received:
                if kind in totals_by_kind:
                    totals_by_kind[kind].append(table)
                else:
                    yield table

        ngrams = _merge_counts(iter_count_tables(), 2 * layout.shard_tokens)
        levels = [] if ngrams is None else ngram_trie.build_levels(ngrams)
        for table in totals_by_kind[TOTALS]:
            for depth, level in enumerate(levels):
                _, context_ids, totals, n_successors = table[:, table[0] == depth]
                level.totals[context_ids], level.varieties[context_ids] = (
                    totals,
                    n_successors,
                )
        trie_buffer = ngram_trie.serialise(levels, layout.unigrams.probabilities)
        write_file(layout.path(shard), [trie_buffer])
        backoff_buffer = ngram_trie.serialise_backoffs(
            np.hstack(totals_by_kind[HOME_TOTALS])
        )
        write_file(layout.path(shard, "backoffs"), [backoff_buffer])
        yield pa.record_batch(
            {"address": [shard], "bytes": [trie_buffer.size + backoff_buffer.size]}
        )

    packets = _count_ngrams(encoded, layout, layout.unigrams.words)
    if layout.split_words:
        packets = packets.union(_split_context_totals(encoded, layout))
    # Write files even for shards with no n-grams, so that a missing shard cannot be mistaken for an empty one.
    materialize(
        layout.post.deliver(
            packets, build_trie, "address long, bytes long", to_all=True
        ),
        "trie-shards",
    )


def _fit_model(
    docs: DataFrame, trains: Column, folder: Folder, order: int, shard_tokens: int
) -> tuple[NgramModel, DataFrame]:
    """Train a new model and return it along with the documents encoded as its vocabulary ids."""
    if order < 2 or shard_tokens < 1:
        raise ValueError("order must be at least 2, and shard_tokens positive")
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    with stored_briefly(_build_blocks(docs, trains), "word-blocks") as blocks:
        parts = (blocks.agg(F.sum("n_words")).first()[0] or 0) // shard_tokens + 1
        metadata = {"order": order, "shard_tokens": shard_tokens, "parts": parts}
        metadata |= _open_vocabulary(folder, parts).build(blocks)
        model = _open_model(folder, **metadata)
        encoded = _encode_blocks(blocks, model.vocabulary, model.layout)
    _build_shards(encoded, model.layout)
    folder.create_text(METADATA_FILE, json.dumps(metadata))
    return model, encoded


def _compute_costs(layout: ShardLayout, encoded: DataFrame) -> DataFrame:
    """Sum the `cost` of tokens that follow a known word per document, keyed by `block` and `place` (index in block).

    A query row holds a context, a word, the document key and an occurrence count. Responses are pre-aggregated per
    document before the shuffle.
    """
    block_router = PacketRouter(encoded.count() | 1, layout.post.fanout)

    def emit_queries(batches: Batches) -> Batches:
        for block_id, documents, columns in _iter_ngrams(batches, layout.order):
            has_context, doc_idx = columns[0] != UNKNOWN_ID, _repeat_per_token(
                documents, np.arange(len(documents))
            )
            query_columns = (
                *columns,
                np.full(len(doc_idx), block_id),
                doc_idx,
                has_context,
            )
            queries = reduce_by_key(
                np.stack([column[has_context] for column in query_columns])
            )
            yield layout.post.send(layout.shards(queries[0], queries[-4]), queries)

    def build_responses(
        doc_occurrences: np.ndarray, costs: np.ndarray
    ) -> pa.RecordBatch:
        block_ids, doc_idx, counts = doc_occurrences
        doc_costs = reduce_by_key(np.stack([block_ids, doc_idx, costs * counts]))
        return block_router.send(doc_costs[0] % block_router.addresses, doc_costs)

    def look_up_ngram_costs(shard: int, received: ReceivedPackets) -> Batches:
        trie = Trie(layout.path(shard))
        for queries in rebatch_tables(
            (table for _, table in received), layout.shard_tokens
        ):
            history, words = queries[:-4], queries[-4]
            costs, match_lengths = trie.costs(
                history, words, layout.unigrams.probabilities
            )
            yield build_responses(queries[-3:], costs)
            is_split = history[0] <= layout.split_words
            for length in range(1, layout.order):
                is_split &= history[length - 1] != UNKNOWN_ID
                unmatched = queries[:, is_split & (match_lengths < length)]
                unmatched[length:-3] = 0
                unmatched = reduce_by_key(unmatched)
                yield layout.post.send(
                    layout.homes(unmatched[:-4]), unmatched, PASSED_ON
                )

    def look_up_backoff_costs(shard: int, received: ReceivedPackets) -> Batches:
        backoff_trie = BackoffTrie(layout.path(shard, "backoffs"))
        for queries in rebatch_tables(
            (table for _, table in received), layout.shard_tokens
        ):
            yield build_responses(queries[-3:], backoff_trie.costs(queries[:-4]))

    def sum_document_costs(_: int, received: ReceivedPackets) -> Batches:
        doc_costs = _merge_counts((table for _, table in received), layout.shard_tokens)
        yield pa.record_batch(list(doc_costs), ["block", "place", "cost"])

    shard_results = layout.post.deliver(
        encoded.drop("alone").mapInArrow(emit_queries, PACKETS_SCHEMA),
        look_up_ngram_costs,
        together=False,
    )
    shard_results = materialize(shard_results, "ngram-answers")
    is_forwarded = F.col("kind") == PASSED_ON
    backoff_responses = layout.post.deliver(
        shard_results.filter(is_forwarded), look_up_backoff_costs, together=False
    )
    responses = shard_results.filter(~is_forwarded).union(backoff_responses)
    return block_router.deliver(
        responses, sum_document_costs, "block long, place long, cost long"
    )


def _score_blocks(model: NgramModel, encoded: DataFrame) -> DataFrame:
    layout = model.layout
    costs = _compute_costs(model.layout, encoded)
    documents = encoded.select(
        "block", F.posexplode(F.arrays_zip("documents", "alone")).alias("place", "row")
    )
    documents = documents.select("block", "place", "row.documents.*", "row.alone.*")
    return documents.join(costs, ["block", "place"], "left").select(
        "doc_id",
        "trains",
        "n_tokens",
        "n_known",
        F.lit(layout.unigrams.tokens).cast("long").alias("train_tokens"),
        "unigram_score",
        (
            -(F.col("cost_without_context") + F.zeroifnull("cost"))
            / COST_STEPS_PER_DECADE
        ).alias("score"),
    )


def train(
    docs: DataFrame,
    folder: str,
    order: int = NGRAM_ORDER,
    shard_tokens: int = SHARD_TOKENS,
) -> NgramModel:
    """Train a model on every n-gram in `docs` and write it to a new folder shared by all executors.

    Duplicate rows are counted each time they occur. Empty input produces an empty model.
    """
    return _fit_model(
        docs, F.lit(True), Folder(docs.sparkSession, folder), order, shard_tokens
    )[0]


def load(spark: SparkSession, folder: str) -> NgramModel:
    """Load the model that `train` wrote to `folder`."""
    root = Folder(spark, folder)
    return _open_model(root, **json.loads(root.read_text(METADATA_FILE)))


def score(model: NgramModel, docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `unigram_score` and `score` for each document.

    The scores are log10 probabilities of the text under the unigram model and the full model. Null or empty text is
    scored as a single end token. An empty model contains only the unknown word, so it scores every text as 0.
    """
    with stored_briefly(_build_blocks(docs, F.lit(False)), "word-blocks") as blocks:
        encoded = _encode_blocks(blocks, model.vocabulary, model.layout)
    return _score_blocks(model, encoded).drop("trains")


def train_and_score(
    docs: DataFrame,
    trains: Column,
    order: int = NGRAM_ORDER,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Train on the documents where `trains` is true, then `score` all documents, reading each text only once.

    The result also includes a `trains` column, which is false where the condition is null.
    """
    return _score_blocks(
        *_fit_model(
            docs,
            trains,
            create_scratch_folder(docs.sparkSession, "ngrams"),
            order,
            shard_tokens,
        )
    )
