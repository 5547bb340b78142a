"""Detect and redact keys and passwords in text using only built-in Spark functions.

Regex patterns match well-known secret formats. Other long tokens are scored with two first-order character Markov
models, one for random strings and one for ordinary identifiers. A high log-likelihood ratio indicates a secret.
"""

from __future__ import annotations

import json
import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.binding import let, with_computed_column
from feedloom.llm.documents import body, select_texts

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_VALUE_LENGTH = 12
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
HEX_PATTERN = "[0-9a-f]{16,}"
PATTERN_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"

# Candidate tokens scored by the models, and the characters they may contain.
CANDIDATE_PATTERN = "[A-Za-z0-9+/_=-]{16,}"
ALPHABET = string.ascii_letters + string.digits + "+/_=-"
# Weight of the uniform distribution mixed into each model, so no single character dominates the score.
SMOOTHING = 0.03
MAX_SAMPLES = 50_000
PLACEHOLDER = "[REDACTED]"

# Common source code words, used to generate ordinary identifiers regardless of the corpus domain.
IDENTIFIER_WORDS = """
abstract access account action adapter address application array async attribute authentication base batch binary
buffer build button cache callback channel check class client column command component config connection container
content context controller convert count create current data default delete description display document download
element engine entry environment error event exception factory field file filter format function generate get group
handler header helper image implementation index information input instance interface item java json key layout
length library list listener load local main manager map maximum message method model module name network node number
object option output package page parameter parse path process project property provider public python query queue
read register remove repository request resource response result schema search server service session set settings
size source start state status storage stream string system table target task template test text thread time
transaction type update user utility validate value version view widget window worker write zone
""".split()


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratio classifier over character transitions.

    `ratios[128 * a + b]` is ln P(b | a, random) - ln P(b | a, ordinary) for ASCII codes `a` and `b`, where `a` is 0
    at the start of a token. A token is classified as a secret if its log ratio is at least `least_ratio` in total
    and at least `least_mean_ratio` per character.
    """

    ratios: tuple[float, ...]
    least_ratio: float = 10.0
    least_mean_ratio: float = 0.4

    def log_ratio(self, token: Column) -> Column:
        """Return the log-likelihood ratio (random vs. ordinary) of an ASCII token."""
        ratio_lookup = F.from_json(F.lit(json.dumps(self.ratios)), "array<double>")
        return F.aggregate(
            _char_transitions(token),
            F.lit(0.0),
            lambda acc, index: acc + F.get(ratio_lookup, index),
        )

    def is_secret(self, token: Column) -> Column:
        return self.log_ratio(token) >= F.greatest(
            F.lit(self.least_ratio), F.length(token) * self.least_mean_ratio
        )


def _char_transitions(token: Column) -> Column:
    """Return a token's character transitions. Runs are capped at two, as padding is not evidence of randomness."""

    def encode_transitions(codes: Column) -> Column:
        return F.transform(
            codes,
            lambda code, index: F.coalesce(F.get(codes, index - 1), F.lit(0)) * 128
            + code,
        )

    characters = F.split(F.regexp_replace(token, r"(.)\1{2,}+", "$1$1"), "")
    return let(
        F.transform(characters, lambda character: F.ascii(character)),
        encode_transitions,
    )


def _sample_deterministically(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Return a deterministic sample of at most `max_rows` rows, prefiltering by hash to keep the sort small."""
    key_hash = F.xxhash64(*keys)
    prefiltered_df = df.filter(
        F.pmod(key_hash, F.lit(max(1, df.count() // (2 * max_rows)))) == 0
    )
    return prefiltered_df.orderBy(key_hash, *df.columns).limit(max_rows)


def train(samples: DataFrame, max_samples: int = MAX_SAMPLES) -> SecretModel:
    """Fit both models on at most `max_samples` rows of `sample` (text) and `is_random` (boolean).

    Rows containing nulls and characters outside `ALPHABET` are ignored. A class with no samples falls back to a
    uniform distribution over characters.
    """
    cleaned = F.regexp_replace("sample", f"[^{ALPHABET}]", "").alias("sample")
    train_df = _sample_deterministically(
        samples.select(cleaned, "is_random").dropna(), max_samples, "sample"
    )
    bigrams_df = train_df.filter(F.col("sample") != "").select(
        "is_random", F.explode(_char_transitions(F.col("sample")))
    )
    counts = {
        (label, bigram): count
        for label, bigram, count in bigrams_df.groupBy(*bigrams_df.columns)
        .count()
        .collect()
    }
    context_totals = Counter()
    for (label, bigram), count in counts.items():
        context_totals[label, bigram // 128] += count

    def estimate_probability(label: bool, bigram: int) -> float:
        uniform = 1 / len(ALPHABET)
        estimate = (counts.get((label, bigram), 0) + uniform) / (
            context_totals[label, bigram // 128] + 1
        )
        return (1 - SMOOTHING) * estimate + SMOOTHING * uniform

    ratios = [0.0] * 128**2
    for bigram in (
        128 * prev_code + code
        for prev_code in b"\0" + ALPHABET.encode()
        for code in ALPHABET.encode()
    ):
        ratios[bigram] = round(
            math.log(
                estimate_probability(True, bigram) / estimate_probability(False, bigram)
            ),
            4,
        )
    return SecretModel(tuple(ratios))


def _choose_by_hash(choices: Column, *seeds: Column) -> Column:
    return F.get(choices, F.pmod(F.xxhash64(*seeds), F.size(choices)).cast("int"))


def _generate_identifier(words: Column, seed: Column) -> Column:
    """Join words into one token, in a style selected by `seed` (camelCase, snake_case, path, etc.)."""
    pascal_case = F.array_join(F.transform(words, lambda word: F.initcap(word)), "")
    date = F.date_add(
        F.lit("1990-01-01"), F.pmod(seed, F.lit(15_000)).cast("int")
    ).cast("string")
    styles = F.array(
        F.array_join(words, ""),
        F.initcap(F.array_join(words, "")),
        pascal_case,
        F.concat(F.lit("get"), pascal_case),
        F.array_join(words, "_"),
        F.array_join(words, "-"),
        F.concat(F.lit("/"), F.array_join(words, "/")),
        F.upper(F.array_join(words, "")),
        F.upper(F.array_join(words, "_")),
        F.concat_ws("=", F.get(words, 0), F.get(words, 1)),
        _choose_by_hash(
            F.array(
                F.concat_ws("-", words, date),
                F.concat_ws("_", words, F.pmod(seed, F.lit(100))),
            ),
            seed,
            seed,
        ),
        F.concat_ws("--", F.lit(""), words),
    )
    return _choose_by_hash(styles, seed)


def _generate_random_string(seed: Column) -> Column:
    """Generate a pseudorandom string in an encoding commonly used for keys."""
    hex_digest = F.sha2(seed.cast("string"), 256)
    base64 = F.base64(F.unhex(hex_digest))
    alphanumeric = F.translate(base64, "+/=", "")
    encodings = F.array(
        F.substring(hex_digest, 1, 32),
        F.upper(F.substring(hex_digest, 1, 32)),
        base64,
        F.translate(base64, "+/=", "-_"),
        alphanumeric,
        F.upper(alphanumeric),
        F.lower(alphanumeric),
    )
    return _choose_by_hash(encodings, seed)


def generate_labelled_samples(
    docs: DataFrame, max_docs: int = 500, samples_per_doc: int = 24
) -> DataFrame:
    """Generate synthetic samples for `train` when no labelled data is available.

    Ordinary samples are identifiers built from three words. Each of up to `max_docs` documents contributes
    `samples_per_doc` of them, so the corpus's languages are treated as ordinary, and a third as many come from
    `IDENTIFIER_WORDS`. Random samples are derived from hashes.
    """
    num_seeds = max_docs * samples_per_doc // 3
    seeds_df = docs.sparkSession.range(num_seeds, numPartitions=1)
    plain_words = F.regexp_extract_all(
        "text", F.lit(r"(?<![A-Za-z0-9+/_=-])[A-Z]?[a-z]{2,24}(?![A-Za-z0-9+/_=-])"), 0
    )
    sampled_df = _sample_deterministically(select_texts(docs), max_docs, "doc_id")
    corpus_df = with_computed_column(sampled_df, "words", plain_words).filter(
        F.size("words") > 0
    )
    corpus_df = corpus_df.select(
        "words",
        "doc_id",
        F.explode(F.sequence(F.lit(1), F.lit(samples_per_doc))).alias("id"),
    )
    vocab_df = corpus_df.select(
        "words", F.xxhash64("doc_id", "id").alias("draw")
    ).union(
        seeds_df.select(
            F.split(F.lit(" ".join(IDENTIFIER_WORDS)), " "), F.xxhash64("id")
        )
    )
    sampled_words = F.array(
        *(
            F.lower(_choose_by_hash(F.col("words"), F.col("draw"), F.lit(i)))
            for i in range(3)
        )
    )
    identifiers_df = with_computed_column(vocab_df, "three", sampled_words).select(
        _generate_identifier(F.col("three"), F.col("draw")).alias("sample"),
        F.lit(False).alias("is_random"),
    )
    return identifiers_df.union(
        seeds_df.select(_generate_random_string(F.col("id")), F.lit(True))
    )


def _prefix_scan(values: Column, combine) -> Column:
    """Compute an inclusive prefix scan by recursive doubling, since appending in a fold would be quadratic."""

    def scan(initial: Column) -> Column:
        def scan_step(acc: Column, power: Column) -> Column:
            stride = F.pow(2, power).cast("int")
            return F.transform(
                acc,
                lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0))),
            )

        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(initial) + 1).cast("int")),
            initial,
            scan_step,
        )

    return let(values, scan)


def _find_pattern_spans(
    text: Column, kind: str, pattern: str, predicate=lambda match: F.lit(True)
) -> Column:
    """Return the spans of matches that satisfy `predicate`. Offsets are prefix sums of match and gap lengths."""
    rank = (*PATTERN_KINDS, MODEL_KIND).index(kind)

    def build_span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - F.length(match),
            "rank": F.lit(rank),
            "end": end,
            "kind": F.lit(kind),
        }
        return F.when(
            predicate(match),
            F.struct(*(value.alias(name) for name, value in fields.items())),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.filter(
            F.zip_with(matches, _prefix_scan(lengths, lambda a, b: a + b), build_span),
            lambda x: x.isNotNull(),
        )
        return F.when(
            F.exists(matches, lambda match: predicate(match)), spans
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _cumulative_max_end(spans: Column) -> Column:
    """Return the running maximum end offset of spans sorted by start."""
    return _prefix_scan(F.transform(spans, lambda span: span["end"]), F.greatest)


def _drop_covered_model_spans(spans: Column) -> Column:
    """Drop model-detected spans that are fully contained in a pattern match."""

    def filter_spans(max_ends: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            return (span["kind"] != MODEL_KIND) | (
                span["end"] > F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            )

        return F.filter(spans, should_keep)

    return let(_cumulative_max_end(spans), filter_spans)


def find_secret_spans(text: Column, model: SecretModel) -> Column:
    """Return the secrets in a non-null text as an array of (`kind`, `start`, `end`) structs.

    Spans are sorted by start, then by kind (`PATTERN_KINDS` order, with `MODEL_KIND` last). Offsets are zero-based
    code point positions and `end` is exclusive. An `assign` span covers both the name and the value.
    """
    all_spans = F.concat(
        _find_pattern_spans(text, "assign", ASSIGNMENT_PATTERN, _assigns_long_value),
        _find_pattern_spans(text, "access", ACCESS_KEY_PATTERN),
        _find_pattern_spans(text, "hex", HEX_PATTERN),
        _find_pattern_spans(text, MODEL_KIND, CANDIDATE_PATTERN, model.is_secret),
    )
    spans = let(F.sort_array(all_spans), _drop_covered_model_spans)
    return F.transform(
        spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )


def _assigns_long_value(match: Column) -> Column:
    return (
        F.length(F.regexp_extract(match, ASSIGNMENT_PATTERN, 2))
        >= MIN_ASSIGNED_VALUE_LENGTH
    )


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Return each document's `doc_id` and `spans` from `find_secret_spans` (empty if none). Does not shuffle."""
    return with_computed_column(
        select_texts(docs), "spans", find_secret_spans(F.col("text"), model)
    ).drop("text")


def _replace_spans(text: Column, spans: Column, placeholder: str) -> Column:
    def rebuild_text(chars: Column, max_ends: Column) -> Column:
        def replace_span(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            gap = F.array_join(
                F.slice(chars, prev_end + 1, span["start"] - prev_end), ""
            )
            return F.when(span["start"] >= prev_end, F.concat(gap, F.lit(placeholder)))

        suffix = F.substr(text, F.element_at(max_ends, -1) + 1)
        return F.concat(F.array_join(F.transform(spans, replace_span), ""), suffix)

    return let(
        F.split(text, ""),
        lambda chars: let(
            _cumulative_max_end(spans), lambda max_ends: rebuild_text(chars, max_ends)
        ),
    )


def redact_secrets(
    docs: DataFrame, model: SecretModel, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each secret in `text` with `placeholder`, preserving all rows and columns.

    Overlapping secrets share a single placeholder. Null texts and texts without secrets are unchanged.
    """

    def redact(spans: Column) -> Column:
        return F.when(
            F.size(spans) > 0, _replace_spans(body(), spans, placeholder)
        ).otherwise(F.col("text"))

    return with_computed_column(
        docs, "text", let(find_secret_spans(body(), model), redact)
    )
