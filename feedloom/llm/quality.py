"""Quality filters with thresholds learned per language and source.

Signal distributions vary by language and source, so each signal is sketched per stratum and a document is rejected
if it lies far outside its stratum's quartiles (Tukey's fences). Unlike a percentile cutoff, this drops nothing from
a stratum that contains only clean documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm import quantile_sketch
from feedloom.llm.documents import (
    ROW_KEY,
    salted_left_join,
    select_keyed_texts,
    anti_join_docs,
)
from feedloom.llm.runtime import map_texts, materialize
from feedloom.llm.words import (
    Words,
    is_continuation_byte,
    segment_counts,
    is_in_byte_set,
    segment_sums,
    window_hashes,
)

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
REPEAT_WINDOW = 8
# Thresholds for the two base rules, which apply to every stratum.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

IQR_MULTIPLIER = 6.0
MIN_STRATUM_DOCUMENTS = 50

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echoes",
)


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts. `least_spread` is a floor on the interquartile range, for strata with little variation."""

    name: str
    count: str
    per: str
    least_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return F.try_divide(self.count, self.per)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.35, two_sided=True),
    Signal("symbols", "n_symbols", "n_words", 0.02),
    Signal("capitals", "n_capitals", "word_chars", 0.03),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.06),
    Signal("echoes", "n_echoes", "n_words", 0.04),
)


def _count_lines(texts: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    lines = Words.split(texts, b"\n")
    has_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    text_indices = lines.owners[has_word]
    codes = lines.array.dictionary_encode().indices.to_numpy()[has_word]
    total = np.bincount(text_indices, minlength=len(texts))
    return total, total - np.bincount(
        np.unique(text_indices << 32 | codes) >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: Words, codes: np.ndarray) -> np.ndarray:
    """Count the words covered by n-grams that repeat within each text. N-grams are compared by 64-bit hash."""
    random_raw = np.random.default_rng(0).bit_generator.random_raw
    starts = words.window_starts(REPEAT_WINDOW)
    hashes = window_hashes(random_raw(codes.max(initial=0) + 1)[codes], REPEAT_WINDOW)[
        starts
    ]
    hashes ^= random_raw(len(words.counts))[words.owners[starts]]
    order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    covered = np.zeros(len(words), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeated_starts + offset] = True
    return segment_counts(covered, words.bounds)


def _count_consecutive_duplicates(words: Words, codes: np.ndarray) -> np.ndarray:
    """Count the words in each text that equal the preceding word."""
    bigram_starts = words.window_starts(2)
    return np.diff(
        np.searchsorted(
            bigram_starts[codes[bigram_starts] == codes[bigram_starts + 1]],
            words.bounds,
        )
    )


def _compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.split(texts)
    codes = words.array.dictionary_encode().indices.to_numpy()
    n_lines, n_dup_lines = _count_lines(texts, words)
    word_bytes = segment_sums(words.ends - words.starts, words.bounds)
    return {
        "n_words": words.counts,
        "word_chars": word_bytes
        - segment_counts(is_continuation_byte(words.data), words.text_offsets),
        "n_symbols": segment_counts(
            is_in_byte_set(words.data, SYMBOLS), words.text_offsets
        ),
        "n_capitals": segment_counts(
            is_in_byte_set(words.data, CAPITALS), words.text_offsets
        ),
        "n_lines": n_lines,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _count_repeated_words(words, codes),
        "n_echoes": _count_consecutive_duplicates(words, codes),
    }


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return each document's key, `stratum` (`lang` and `source`), `COUNT_COLUMNS` and `base_failed`.

    Words are split on ASCII whitespace. `base_failed` flags texts that are too short or too repetitive.
    """
    stratum = F.struct(
        *(F.col(name).cast("string").alias(name) for name in ("lang", "source"))
    ).alias("stratum")
    counts = map_texts(
        select_keyed_texts(docs, stratum),
        _compute_text_counts,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return counts.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def sketch_signals(metrics: DataFrame) -> DataFrame:
    """Build a quantile sketch per `stratum` and `signal` from the documents that pass the base rules."""
    values = F.create_map(
        *(part for signal in SIGNALS for part in (F.lit(signal.name), signal.value))
    )
    unpivoted = metrics.filter(~F.col("base_failed")).select(
        "stratum", F.explode(values).alias("signal", "value")
    )
    return quantile_sketch.sketch(unpivoted, ["stratum", "signal"], "value")


def compute_thresholds(
    sketches: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_docs: int = MIN_STRATUM_DOCUMENTS,
) -> DataFrame:
    """Compute per-signal `fences` for each `stratum`, `iqr_multiplier` interquartile ranges beyond the quartiles.

    A stratum with fewer than `min_docs` documents falls back to the merged sketch of its language, then of the corpus.
    If the corpus is also too small, there are no fences. `sketches` may be a union of sketches from several corpora.
    """
    sketches = sketches.withColumn("language", F.struct("stratum.lang"))
    stats = sketches.select("stratum", "language", "signal").distinct()
    levels = {
        "own": ["stratum", "signal"],
        "of_language": ["language", "signal"],
        "of_corpus": ["signal"],
    }
    for level, keys in levels.items():
        quartiles = quantile_sketch.quantiles(
            quantile_sketch.merge(sketches, keys), keys, lower=0.25, upper=0.75
        )
        eligible = quartiles.filter(F.col("weight") >= min_docs).select(
            *keys, F.struct("lower", "upper").alias(level)
        )
        # The corpus level has only one row per signal, so it is safe to broadcast.
        stats = stats.join(
            F.broadcast(eligible) if level == "of_corpus" else eligible, keys, "left"
        )
    lower, upper = (F.coalesce(*levels)[name] for name in ("lower", "upper"))
    min_iqr = F.create_map(
        *(
            F.lit(part)
            for signal in SIGNALS
            for part in (signal.name, signal.least_spread)
        )
    )
    margin = iqr_multiplier * F.greatest(upper - lower, min_iqr[F.col("signal")])
    fence = F.struct((lower - margin).alias("low"), (upper + margin).alias("high"))
    return stats.groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("signal", fence))).alias("fences")
    )


def _flag_outlier(signal: Signal) -> Column:
    fence = F.try_element_at("fences", F.lit(signal.name))
    too_high = signal.value > fence["high"]
    return F.when(
        too_high | (signal.value < fence["low"]) if signal.two_sided else too_high,
        signal.name,
    )


def judge(
    docs: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_docs: int = MIN_STRATUM_DOCUMENTS,
) -> DataFrame:
    """Return each document's key, `lang`, `source`, `COUNT_COLUMNS`, `base_failed`, `outliers` and `kept`.

    `outliers` lists the signals outside the stratum's fences. A document is kept if it has no outliers and passes
    the base rules, which null and empty texts fail. A null language or source forms its own group, and duplicate
    rows are all counted. The texts are read once and never shuffled.
    """
    metrics = materialize(compute_quality_metrics(docs), "quality-counts")
    fences = materialize(
        compute_thresholds(
            materialize(sketch_signals(metrics), "sketches"), iqr_multiplier, min_docs
        ),
        "fences",
    )
    outliers = F.array_compact(F.array(*map(_flag_outlier, SIGNALS))).alias("outliers")
    joined = salted_left_join(metrics, fences, "stratum", ROW_KEY)
    evaluated = joined.select(
        *ROW_KEY, "stratum.*", *COUNT_COLUMNS, "base_failed", outliers
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("outliers") == 0)
    )


def drop_low_quality(
    docs: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_docs: int = MIN_STRATUM_DOCUMENTS,
) -> DataFrame:
    """Drop the documents that `judge` rejects, preserving all columns."""
    rejected = (
        judge(docs, iqr_multiplier, min_docs)
        .filter(~F.col("kept"))
        .select(*ROW_KEY, "lang", "source")
    )
    return anti_join_docs(
        docs, materialize(rejected, "low-quality"), also=("lang", "source")
    )
