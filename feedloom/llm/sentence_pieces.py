"""Encode and decode text with a SentencePiece BPE model, producing the same ids as the sentencepiece library.

The library loads the model and normalises the text, and `BacktrackingEncoder` finds the pieces. A merge cannot cross
a byte pair that never occurs in any piece, so texts are split at those boundaries into segments (mostly words) and
each distinct segment is encoded once. No shuffle is required.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.backtracking_bpe import BacktrackingEncoder
from feedloom.llm.documents import select_texts
from feedloom.llm.runtime import map_texts
from feedloom.llm.words import (
    flatten_to_bytes,
    list_array,
    sizes_to_offsets,
    string_array,
    segment_sums,
)
from feedloom.sources.task_files import Batches, ensure_package_shipped

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"
SEGMENT_CACHE_SIZE = 300_000
MAX_CACHED_SEGMENT_BYTES = 48
PROBE_TEXT = "  Internationalization of 12,345 unbelievably\tstrange naïve words: ▁ 東京 \U0001f9ff  ereringtion.\r\n"


class Tokenizer:
    """Batch encoder and decoder for Arrow arrays of text."""

    def __init__(self, model: bytes) -> None:
        self.library = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        self.opens_word = np.zeros(len(processor), bool)
        self.packed_ids: dict[str, bytes] = {}
        self.byte_ids = np.full(256, processor.unk_id(), np.int32)
        scores, surfaces = {}, []
        for token_id in range(len(processor)):
            piece = processor.id_to_piece(token_id).replace(SPACE_MARKER, " ")
            surfaces.append(
                bytes.fromhex(piece[3:5])
                if processor.is_byte(token_id)
                else piece.encode()
            )
            if processor.is_byte(token_id):
                self.byte_ids[surfaces[-1][0]] = token_id
            elif not processor.is_control(token_id) and not processor.is_unknown(
                token_id
            ):
                scores[piece], self.packed_ids[piece] = (
                    processor.get_score(token_id),
                    np.int32(token_id).tobytes(),
                )
                self.opens_word[token_id] = piece.startswith(" ")
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.drops_first_space = processor.normalize("a") != "a"
        self.encoder = BacktrackingEncoder(scores)
        self.may_join = np.zeros((256, 256), bool)
        self.may_join[:, 0x80:0xC0] = True
        for left, right in {
            pair for piece in map(str.encode, scores) for pair in zip(piece, piece[1:])
        }:
            self.may_join[left, right] = True
        self.known: dict[bytes, bytes] = {}

    def _encode_segment(self, segment: bytes) -> bytes:
        pieces = self.encoder.encode(segment.decode())
        get_packed_id = self.packed_ids.get
        ids = b"".join(
            [
                get_packed_id(piece) or self.byte_ids[list(piece.encode())].tobytes()
                for piece in pieces
            ]
        )
        if len(segment) <= MAX_CACHED_SEGMENT_BYTES:
            self.known[segment] = ids
        return ids

    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return packed ids per distinct segment, each segment's dictionary index, and per-text segment offsets."""
        normalised = [
            self.library.normalize(text)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        normalised = [text.replace(SPACE_MARKER.encode(), b" ") for text in normalised]
        data = np.frombuffer(b"".join(normalised), np.uint8)
        offsets = sizes_to_offsets(list(map(len, normalised)))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.may_join.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        dict_array = (
            string_array(data, boundaries).cast(pa.large_binary()).dictionary_encode()
        )
        if len(self.known) > SEGMENT_CACHE_SIZE:
            # Frequent segments tend to be cached early, so keep the older half and evict the rest.
            self.known = dict(islice(self.known.items(), SEGMENT_CACHE_SIZE // 2))
        get_cached = self.known.get
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed = pa.array(
            [
                get_cached(segment) or self._encode_segment(segment)
                for segment in distinct
            ],
            pa.large_binary(),
        )
        return (
            packed,
            dict_array.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each non-null text as token ids, without BOS or EOS tokens."""
        packed, segment_indices, bounds = self._segments(texts)
        data, offsets = flatten_to_bytes(packed.take(segment_indices))
        return list_array(offsets[bounds] // 4, np.frombuffer(data, np.int32))

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each non-null text."""
        packed, segment_indices, bounds = self._segments(texts)
        return (
            segment_sums(pc.binary_length(packed).to_numpy()[segment_indices], bounds)
            // 4
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode lists of token ids produced by `encode` back to text."""
        ids = id_lists.flatten().to_numpy()
        bounds = sizes_to_offsets(pc.list_value_length(id_lists).to_numpy())
        data, offsets = flatten_to_bytes(self.surfaces.take(ids))
        starts = offsets[bounds[:-1]]
        ends = offsets[bounds[1:]]
        if self.drops_first_space:
            non_empty = ends > starts
            starts[non_empty] += self.opens_word[ids[bounds[:-1][non_empty]]]
        return pa.array(
            [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
            pa.string(),
        )


@lru_cache(maxsize=1)
def _get_cached_tokenizer(model: bytes) -> Tokenizer:
    """Return the worker's tokenizer, reusing it and its segment cache across tasks."""
    return Tokenizer(model)


def _broadcast_model(df: DataFrame, model_path: str | None) -> Broadcast:
    """Validate and broadcast the model. Its size is bounded by the vocabulary, and only the driver needs the file."""
    model = Path(
        model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    tokenizer = _get_cached_tokenizer(model)
    if tokenizer.encode(pa.array([PROBE_TEXT]))[0].as_py() != tokenizer.library.encode(
        PROBE_TEXT
    ):
        raise ValueError(
            "Only BPE models with byte fallback and without user-defined symbols are supported"
        )
    return df.sparkSession.sparkContext.broadcast(model)


def encode(
    docs: DataFrame, model_path: str | None = None, with_decoded: bool = False
) -> DataFrame:
    """Return `doc_id` and token `ids` for each document. `with_decoded` adds the round-tripped text as `decoded`.

    No BOS or EOS tokens are added, so a null or empty text yields an empty list. `model_path` is a file on the
    driver and defaults to `DEFAULT_MODEL` in the TOKENIZER_DIR directory.
    """
    model = _broadcast_model(docs, model_path)

    def encode_texts(texts: pa.Array) -> dict[str, pa.Array]:
        tokenizer = _get_cached_tokenizer(model.value)
        ids = tokenizer.encode(texts)
        return (
            {"ids": ids, "decoded": tokenizer.decode(ids)}
            if with_decoded
            else {"ids": ids}
        )

    schema = "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    return map_texts(select_texts(docs), encode_texts, schema)


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Return `doc_id` and `n_tokens`, the number of ids `encode` would produce, without transferring the ids."""
    model = _broadcast_model(docs, model_path)

    def count_ids(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"n_tokens": _get_cached_tokenizer(model.value).lengths(texts)}

    return map_texts(select_texts(docs), count_ids, "n_tokens long")


def decode(encoded_df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode arbitrary `ids`, such as model output, with sentencepiece and return `doc_id` and `decoded`.

    Control tokens produce no text and invalid byte sequences become U+FFFD. A null list is treated as empty.
    Null and out-of-range ids are skipped.
    """
    model = _broadcast_model(encoded_df, model_path)
    vocab_size = len(_get_cached_tokenizer(model.value).library)
    valid_ids = F.filter(
        F.coalesce("ids", F.array()),
        lambda token_id: (token_id >= 0) & (token_id < vocab_size),
    )

    def decode_batches(batches: Batches) -> Batches:
        processor = _get_cached_tokenizer(model.value).library
        for batch in batches:
            texts = [
                processor.decode(ids.values.to_numpy().tolist()) or ""
                for ids in batch["ids"]
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "decoded": pa.array(texts, pa.string())}
            )

    ids_df = encoded_df.select(F.col("doc_id").cast("long"), valid_ids.alias("ids"))
    return ensure_package_shipped(ids_df).mapInArrow(
        decode_batches, "doc_id long, decoded string"
    )
