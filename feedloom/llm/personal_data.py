"""Detect and redact personal data (PII) in text.

Regex patterns match formats that can be validated. A conditional random field (CRF) over word shapes then labels
every word of every line and adds what the patterns miss: national phone formats, obfuscated email addresses,
account numbers and names following a title.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm import crf
from feedloom.llm.documents import body, select_texts
from feedloom.llm.runtime import map_texts, iter_slices
from feedloom.llm.words import (
    Words,
    is_continuation_byte,
    flatten_to_bytes,
    string_array,
)
from feedloom.sources.task_files import ensure_package_shipped

MAX_EXAMPLES = 5000
SPANS_TYPE = "array<struct<kind:string,start:int,end:int>>"
SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)

# Map each byte to its shape: x for lowercase or non-ASCII, X for uppercase, d for a digit. Others are unchanged.
CHAR_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"x" * 26 + b"X" * 26 + b"d" * 10 + b"x" * 128,
)
# Cue words that indicate personal data, grouped by category. The model sees their group instead of their shape.
CUES = {
    "title": (
        "mr.",
        "mrs.",
        "ms.",
        "dr.",
        "prof.",
        "mr",
        "mrs",
        "herr",
        "frau",
        "mme",
        "sr.",
        "sra.",
        "name:",
    ),
    "at": ("[at]", "(at)", "{at}"),
    "dot": ("[dot]", "(dot)", "{dot}"),
    "phone": (
        "phone",
        "phone:",
        "tel.",
        "tel:",
        "telephone:",
        "mobile:",
        "fax:",
        "call",
    ),
    "identity": ("ssn", "ssn:", "passport", "passport:"),
}
CUE_WORDS = pa.array(
    [word for words in CUES.values() for word in words], pa.large_string()
)
CUE_GROUPS = np.repeat(np.arange(len(CUES)), [len(words) for words in CUES.values()])
# Leading and trailing punctuation to strip from a value.
OPENERS, CLOSERS = "\"'<[", "\"'>]).,;:!?"

Span = tuple[str, int, int]


def _extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


def _is_ip_address(match: re.Match) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
    return bool(match[1]) and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )


# kind -> (prefilter characters, regex, validator). A text must contain at least one prefilter character. The first
# two regexes also consume candidates that fail to match fully, to avoid rescanning them from every position.
PATTERNS = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda match: match[1],
    ),
    "ip": (
        string.digits,
        re.compile(r"[0-9][0-9]*+(\.[0-9]++\.[0-9]++\.[0-9]++)?"),
        _is_ip_address,
    ),
    "card": (string.digits, re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": (
        "+",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}


def pattern_spans(text: str) -> list[Span]:
    """Return the spans of validated regex matches, ordered by kind (as in `PATTERNS`) and then by start offset."""
    return [
        (kind, *match.span())
        for kind, (prefilter_chars, pattern, is_valid) in PATTERNS.items()
        if any(character in text for character in prefilter_chars)
        for match in pattern.finditer(text)
        if is_valid(match)
    ]


def _shape_features(shape: str) -> list[str]:
    stripped = shape.lstrip(OPENERS).rstrip(CLOSERS)
    short_shape = re.sub("d+", "d", stripped)
    punctuation = set(stripped) - set("xXd")
    return [
        "word",
        f"shape {stripped[:24]}",
        f"outline {short_shape[:12]}",
        f"marks {''.join(sorted(punctuation))}",
        f"digits {min(stripped.count('d'), 24)}",
        f"first {shape[0]}",
        f"last {shape[-1]}",
        *(
            f"{min(stripped.count(character), 4)} of {character}"
            for character in sorted(punctuation | {"x", "X"})
        ),
    ]


class _TokenizedTexts:
    """A batch of texts with each word encoded as a CRF token type. Each line is one sequence."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = Words.split(texts)
        data, offsets = flatten_to_bytes(words.array)
        classes = np.frombuffer(data.translate(CHAR_SHAPE_TABLE), np.uint8)
        # Collapse each run of same-case letters into a single shape character.
        keep_mask = np.ones(len(classes) + 1, bool)
        keep_mask[1:-1] = (classes[1:] != classes[:-1]) | (
            classes[1:] | 0x20 != ord("x")
        )
        keep_mask[offsets] = True
        keep_indices = np.flatnonzero(keep_mask)
        is_first = np.zeros(len(keep_mask), bool)
        is_first[offsets] = True
        shapes = string_array(
            classes[keep_indices[:-1]], np.flatnonzero(is_first[keep_indices])
        ).dictionary_encode()

        type_ids = 1 + len(CUES) + shapes.indices.to_numpy()
        cue_indices = (
            pc.index_in(pc.ascii_lower(words.array), CUE_WORDS).fill_null(-1).to_numpy()
        )
        type_ids[cue_indices >= 0] = 1 + CUE_GROUPS[cue_indices[cue_indices >= 0]]
        self.type_features = [
            ["edge"],
            *(["word", f"cue {group}"] for group in CUES),
            *map(_shape_features, shapes.dictionary.to_pylist()),
        ]
        line_breaks = np.searchsorted(
            words.starts,
            np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n")),
        )
        self.line_bounds = np.union1d(words.bounds, line_breaks)
        self.sequences = crf.PackedSequences(type_ids, np.diff(self.line_bounds))

    def features(self, feature_ids: dict[str, int]) -> np.ndarray:
        matrix = np.zeros((len(self.type_features), len(feature_ids)), np.float32)
        for row, names in zip(matrix, self.type_features):
            row[[feature_ids[name] for name in names if name in feature_ids]] = 1
        return matrix

    def extents(self, word_indices: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Return (text index, start, end) for each selected word, with offsets in code points within its text."""
        words = self.words
        text_indices = self.words.owners[word_indices]
        offsets = np.stack(
            [
                words.text_offsets[text_indices],
                words.starts[word_indices],
                words.ends[word_indices],
            ]
        )
        text_starts, starts, ends = offsets - np.searchsorted(
            np.flatnonzero(is_continuation_byte(words.data)), offsets
        )
        return zip(
            text_indices.tolist(),
            (starts - text_starts).tolist(),
            (ends - text_starts).tolist(),
        )


@dataclass(frozen=True)
class Tagger:
    """A trained CRF with BIO labels: 0 is outside any span, `2 k + 1` begins one of kind k, `2 k + 2` continues it."""

    kinds: tuple[str, ...]
    feature_numbers: dict[str, int]
    field: crf.Crf

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Predict word-aligned spans for each non-null text, in order of position."""
        tokens = _TokenizedTexts(texts)
        labels = self.field.viterbi(
            tokens.features(self.feature_numbers), tokens.sequences
        )
        tagged = np.flatnonzero(labels)
        kinds = (labels[tagged] - 1) // 2
        inside_mask = (labels[tagged] % 2 == 0) & (
            (labels[tagged - 1] - 1) // 2 == kinds
        )
        inside_mask &= ~np.isin(tagged, tokens.line_bounds)
        predicted: list[list[Span]] = [[] for _ in range(len(texts))]
        for (text_idx, start, end), kind, inside in zip(
            tokens.extents(tagged), kinds.tolist(), inside_mask.tolist()
        ):
            predicted[text_idx].append(
                (
                    self.kinds[kind],
                    predicted[text_idx].pop()[1] if inside else start,
                    end,
                )
            )
        return predicted


def train(examples: DataFrame, max_examples: int = MAX_EXAMPLES) -> Tagger:
    """Fit a tagger on at most `max_examples` short rows of `text` and `spans` (`kind`, `start`, `end`).

    Rows are sampled by hash and collected for local training. Each word is labelled with the kind of the first span
    that overlaps it; spans containing a null are skipped. A tagger trained without any spans detects nothing.
    """
    rows = examples.select(
        body().alias("text"),
        F.coalesce(F.col("spans").cast(SPANS_TYPE), F.array()).alias("spans"),
    )
    return _fit_tagger(
        rows.orderBy(F.xxhash64("text", "spans")).limit(max_examples).toArrow()
    )


def _fit_tagger(sample: pa.Table) -> Tagger:
    spans = [
        [tuple(span.values()) for span in row if span and None not in span.values()]
        for row in sample["spans"].to_pylist()
    ]
    kinds = tuple(sorted({kind for row in spans for kind, _, _ in row}))
    tokens = _TokenizedTexts(sample["text"].combine_chunks())
    labels = np.zeros(len(tokens.words), np.int64)
    previous = None
    for word_idx, (text_idx, start, end) in enumerate(
        tokens.extents(np.arange(len(labels)))
    ):
        span = next(
            (span for span in spans[text_idx] if span[1] < end and start < span[2]),
            None,
        )
        if span:
            labels[word_idx] = (
                2 * kinds.index(span[0]) + 1 + (previous == (text_idx, span))
            )
        previous = text_idx, span
    names = sorted({name for names in tokens.type_features for name in names})
    feature_ids = {name: idx for idx, name in enumerate(names)}
    return Tagger(
        kinds,
        feature_ids,
        crf.fit(
            tokens.features(feature_ids), tokens.sequences, labels, 2 * len(kinds) + 1
        ),
    )


def _filter_predicted_spans(
    text: str, regex_spans: list[Span], predicted_spans: list[Span]
) -> Iterator[Span]:
    """Strip surrounding punctuation from predicted spans and drop those that overlap a regex match."""
    intervals = sorted((start, end) for _, start, end in regex_spans)
    running_max_end = [0, *accumulate((end for _, end in intervals), max)]
    for kind, start, end in predicted_spans:
        value = text[start:end].lstrip(OPENERS)
        if value.startswith("(") and ")" not in value.rstrip(CLOSERS):
            value = value[1:]
        start = end - len(value)
        end = start + len(value.rstrip(CLOSERS))
        if start < end and running_max_end[bisect_left(intervals, (end, 0))] <= start:
            yield kind, start, end


def _detect_spans(
    texts: pa.Array, tagger: Tagger
) -> Iterator[tuple[str, list[Span], list[Span]]]:
    """Yield (text, regex spans, combined regex and tagger spans) for each non-null text."""
    for text, predicted_spans in zip(texts.to_pylist(), tagger.spans(texts)):
        regex_spans = pattern_spans(text)
        yield text, regex_spans, [
            *regex_spans,
            *_filter_predicted_spans(text, regex_spans, predicted_spans),
        ]


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return `doc_id`, `pattern_spans` and all `spans` per document. Each span has a `kind`, `start` and `end`.

    Offsets are zero-based code points with an exclusive end. Spans are ordered by kind (regex kinds first, as in
    `PATTERNS`) and then by start. Regex matches are always kept, and the tagger only adds spans that do not
    overlap them. No shuffle is required.
    """
    ranks = {
        kind: rank
        for rank, kind in enumerate(dict.fromkeys([*PATTERNS, *tagger.kinds]))
    }

    def find_spans(texts: pa.Array) -> dict[str, pa.Array]:
        regex_spans, all_spans = [], []
        for _, doc_regex_spans, doc_spans in _detect_spans(texts, tagger):
            regex_spans.append(doc_regex_spans)
            all_spans.append(
                sorted(doc_spans, key=lambda span: (ranks[span[0]], span[1]))
            )
        return {
            "pattern_spans": pa.array(regex_spans, SPANS_ARROW_TYPE),
            "spans": pa.array(all_spans, SPANS_ARROW_TYPE),
        }

    return map_texts(
        select_texts(docs),
        find_spans,
        f"pattern_spans {SPANS_TYPE}, spans {SPANS_TYPE}",
    )


def _redact_text(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def redact_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each `find_personal_data` span with a placeholder such as [EMAIL], keeping all rows and columns.

    Overlapping spans share the placeholder of the earliest span, with ties going to the longest. Texts without
    spans, including nulls, are unchanged and are not serialized back from Python. No shuffle is required.
    """

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        results = (
            row
            for batch in iter_slices(pa.record_batch({"text": texts}))
            for row in _detect_spans(batch["text"], tagger)
        )
        return pa.array(
            [
                _redact_text(text, spans) if spans else None
                for text, _, spans in results
            ],
            pa.string(),
        )

    return ensure_package_shipped(docs).withColumn(
        "text", F.coalesce(redact(body()), "text")
    )
