from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedloom.llm import elias_fano, language_model, packets, vocabulary
from tests.llm.corpus import (
    ascii_lower,
    make_document_rows,
    generate_text,
    split_words,
    table,
    with_edge_case_rows,
)
from tests.support import collect_dicts

END_TOKEN = None


def tokenize(text):
    return [*split_words(ascii_lower(text)), END_TOKEN]


def cost(probability):
    return min(round(-16 * math.log10(probability)), 255)


class ReferenceModel:
    """Dictionary-based reference implementation of an interpolated Kneser-Ney model."""

    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(token for text in texts for token in tokenize(text))
        self.tokens = self.words.total()
        self.after = defaultdict(Counter)
        for context, word in (ngram for text in texts for ngram in self.ngrams(text)):
            while context:
                self.after[context][word] += 1
                context = context[1:] if self.after[context][word] == 1 else ()
        self.totals = {
            context: next_word_counts.total()
            for context, next_word_counts in self.after.items()
        }

    def ngrams(self, text):
        padded = [END_TOKEN] * (self.order - 1) + tokenize(text)
        return [
            (tuple(padded[i - self.order + 1 : i]), padded[i])
            for i in range(self.order - 1, len(padded))
        ]

    def weight(self, context):
        return (
            0.75 * len(self.after[context]) / self.totals[context]
            if context in self.totals
            else 1
        )

    def probability(self, context, word):
        if not context:
            return (self.words[word] + 0.1) / (
                self.tokens + 0.1 * (len(self.words) + 1)
            )
        discounted_prob = max(self.after[context][word] - 0.75, 0) / self.totals.get(
            context, 1
        )
        return discounted_prob + self.weight(context) * self.probability(
            context[1:], word
        )

    def cost(self, context, word):
        if not context or word in self.after[context]:
            return cost(self.probability(context, word))
        return cost(self.weight(context)) + self.cost(context[1:], word)

    def describe(self, doc_id, text):
        tokens = tokenize(text)
        unigram_score = math.fsum(
            math.log10(self.probability((), token)) for token in tokens
        )
        score = -sum(self.cost(*ngram) for ngram in self.ngrams(text)) / 16
        return (
            doc_id,
            len(tokens),
            sum(token in self.words for token in tokens),
            self.tokens,
            unigram_score,
            score,
        )


def assert_scores_match(scored, model, rows):
    def sort_rows(results):
        return sorted(results, key=lambda row: repr(row[:3]))

    actual = sort_rows(
        tuple(row.values()) for row in collect_dicts(scored.drop("trains"))
    )
    expected = sort_rows(model.describe(*row[:2]) for row in rows)
    assert actual == [
        (*row[:4], pytest.approx(row[4], rel=1e-9), row[5]) for row in expected
    ]


@pytest.fixture(scope="module")
def rows():
    rng = Random(4)
    return with_edge_case_rows(
        make_document_rows(
            [generate_text(rng, rng.randint(1, 150)) for _ in range(300)]
            + ["of the " * 9000]
        )
    )


@pytest.mark.parametrize(
    "order, shard_tokens, fanout",
    [(3, 1 << 20, 512), (3, 700, 6), (2, 9000, 2), (4, 900, 512)],
)
def test_scores_match_reference_model_regardless_of_sharding(
    spark, monkeypatch, rows, order, shard_tokens, fanout
):
    monkeypatch.setattr(language_model, "FANOUT", fanout)
    scored = language_model.train_and_score(
        table(spark, rows), F.col("doc_id") % 7 != 1, order, shard_tokens
    )
    training_texts = [
        text
        for doc_id, text, *_ in rows
        if doc_id is not None and math.fmod(doc_id, 7) != 1
    ]
    assert_scores_match(scored, ReferenceModel(training_texts, order), rows)


def test_saved_model_scores_unseen_corpus_and_is_sensitive_to_word_order(spark, folder):
    rng = Random(5)
    phrases = [generate_text(rng, 6) for _ in range(40)]
    texts = [" ".join(rng.choices(phrases, k=10)) for _ in range(101)]
    words = texts[-1].split()
    unseen = make_document_rows(
        [texts[-1], " ".join(rng.sample(words, len(words))), "wholly unknown words"]
    )
    language_model.train(table(spark, make_document_rows(texts[:-1])), folder.path)
    scored = language_model.score(
        language_model.load(spark, folder.path), table(spark, unseen)
    )
    assert_scores_match(scored, ReferenceModel(texts[:-1], 3), unseen)
    fluent, shuffled, _ = scored.orderBy("doc_id").collect()
    assert (
        fluent.score > 0.5 * fluent.unigram_score
        and shuffled.score < fluent.unigram_score
    )


def test_reference_model_probabilities_sum_to_one(rows):
    model = ReferenceModel([row[1] for row in rows[:50]], 3)
    for context, _ in model.ngrams(rows[0][1])[:5] + model.ngrams(rows[60][1])[:5]:
        assert sum(
            model.probability(context, word) for word in [*model.words, "?"]
        ) == pytest.approx(1)


def test_handles_empty_training_set_and_empty_corpus(spark, rows):
    assert_scores_match(
        language_model.train_and_score(table(spark, rows), F.lit(False)),
        ReferenceModel([], 3),
        rows,
    )
    assert language_model.train_and_score(table(spark, []), F.lit(True)).count() == 0


@settings(deadline=None)
@given(st.text(max_size=14), st.lists(st.text("\0aÿ", max_size=9)))
def test_word_keys_do_not_collide(prefix, suffixes):
    words = [prefix + suffix for suffix in suffixes] + suffixes
    keys = list(
        zip(*vocabulary.encode_word_keys(pa.array(words, pa.string())).tolist())
    )
    assert len(set(keys)) == len(set(words)) == len(set(zip(keys, words)))
    assert all(0 <= half < 2**56 for key in keys for half in key)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**55), min_size=1),
    st.lists(st.integers(0, 2**56)),
)
def test_elias_fano_indexing_and_search_match_numpy(values, targets):
    values = np.array(sorted(values))
    encoded = elias_fano.EliasFano(elias_fano.encode(values))
    targets = np.array([*targets, *values, *values + 1, 0])
    assert encoded[np.arange(len(values))].tolist() == values.tolist()
    assert (
        encoded.successor(targets).tolist() == np.searchsorted(values, targets).tolist()
    )


def test_elias_fano_is_compact():
    values = np.sort(np.random.default_rng(0).integers(0, 256 * 10_000, 10_000))
    assert 8 * len(elias_fano.encode(values)) < 10.1 * len(values)


@given(
    st.lists(
        st.tuples(*[st.integers(0, 3) | st.integers(0, 2**40)] * 3, st.integers(1, 9))
    )
)
def test_packets_reduce_by_key_and_round_trip(rows):
    totals = Counter()
    for *key, count in rows:
        totals[*key] += count
    merged = packets.unpack(
        packets.pack(packets.reduce_by_key(np.array(rows, np.int64).reshape(-1, 4).T))
    )
    assert merged.T.tolist() == [[*key, total] for key, total in sorted(totals.items())]
