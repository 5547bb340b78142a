"""Partitioned corpus vocabulary with word ids assigned from 1 by descending count. Tasks store partitions as files.

Each word is encoded as a key of two integers: its bytes and length for words of up to 13 bytes, otherwise a 111-bit
digest. This lets words be shuffled in packets, like n-grams, instead of as one row per word.

The input has one row per block: the `block` id, its distinct `words` serialized by `pack_words`, and the number of
distinct words (`n_words`). Each word is sent once per block, regardless of how often it occurs in that block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.packets import (
    PACKETS_SCHEMA,
    PacketRouter,
    ReceivedPackets,
    rebatch_tables,
    pack,
    sum_by_group,
    unpack,
)
from feedloom.llm.prefix_sums import with_prefix_sums
from feedloom.llm.runtime import materialize
from feedloom.llm.words import HASH_MULTIPLIER, flatten_to_bytes, segment_positions
from feedloom.sources.task_files import (
    Batches,
    ensure_package_shipped,
    open_file,
    write_file,
)

HEAD_BYTES, TAIL_BYTES = 7, 6
DIGEST_FLAG = 1 << 55
WORD_BATCH_SIZE = 1 << 19


def encode_word_keys(words: pa.Array) -> np.ndarray:
    """Encode non-null words as a (2, n) array of integer keys, with every value below 2^56."""
    data, offsets = flatten_to_bytes(words)
    starts, sizes = offsets[:-1], np.diff(offsets)
    int64_windows = np.ndarray(len(data) + 8, "<i8", data + bytes(15), strides=(1,))
    head = int64_windows[starts] & (1 << 8 * np.minimum(sizes, HEAD_BYTES)) - 1
    tail = (
        int64_windows[starts + HEAD_BYTES]
        & (1 << 8 * np.clip(sizes - HEAD_BYTES, 0, TAIL_BYTES)) - 1
    )
    keys = np.stack([head, tail | sizes << 8 * TAIL_BYTES])
    long_idx = np.flatnonzero(sizes > HEAD_BYTES + TAIL_BYTES)
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            words.take(long_idx).cast(pa.large_binary()).to_numpy(False),
        )
    )
    keys[:, long_idx] = np.frombuffer(digests, "<u8").reshape(-1, 2).T >> 8
    keys[1, long_idx] |= DIGEST_FLAG
    return keys


def pack_words(words: pa.Array, counts: np.ndarray) -> bytes:
    """Serialize the keys of a block's distinct words with the block's contribution to each word count."""
    return pack(np.vstack([encode_word_keys(words), counts]))


def _unpack_word_batches(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for block_id, packed in zip(batch["block"].to_pylist(), batch["words"]):
            yield block_id, unpack(packed.as_py())


def _to_hashable_keys(table: np.ndarray) -> pa.Array:
    """Combine the table's two leading key fields into one 16-byte binary value per word."""
    key_buffer = pa.py_buffer(np.column_stack(table[:2]).ravel())
    return pa.Array.from_buffers(pa.binary(16), table.shape[1], [None, key_buffer])


def _sum_counts_by_key(table: np.ndarray) -> np.ndarray:
    encoded = _to_hashable_keys(table).dictionary_encode()
    keys = (
        np.frombuffer(
            encoded.dictionary.buffers()[1], np.int64, 2 * len(encoded.dictionary)
        )
        .reshape(-1, 2)
        .T
    )
    return np.vstack([keys, sum_by_group(encoded.indices.to_numpy(), table[2])])


@dataclass(frozen=True)
class Vocabulary:
    """Words hash-partitioned across the `post` router's addresses. Each partition has a key file and an id file."""

    folder: str
    post: PacketRouter

    def _path(self, partition_id: int, extension: str) -> str:
        return f"{self.folder}/{partition_id // 1000}/{partition_id}.{extension}"

    def _send(self, table: np.ndarray) -> pa.RecordBatch:
        head, tail = table[:2].view(np.uint64)
        hashes = head * HASH_MULTIPLIER
        hashes = (hashes ^ hashes >> 32 ^ tail) * HASH_MULTIPLIER
        return self.post.send(
            (hashes >> 32).view(np.int64) % self.post.addresses, table
        )

    def _count_part(self, partition_id: int, packets: ReceivedPackets) -> Batches:
        """Write a partition's keys by descending count, breaking ties by key so task retries are deterministic."""
        table = np.zeros((3, 0), np.int64)
        for chunk in rebatch_tables(
            (partial_counts for _, partial_counts in packets), WORD_BATCH_SIZE
        ):
            table = _sum_counts_by_key(np.hstack([table, chunk]))
        head, tail, counts = table
        write_file(
            self._path(partition_id, "keys"),
            [pack(table[:2].take(np.lexsort((tail, head, -counts)), axis=1))],
        )
        unique_counts, sizes = np.unique(counts, return_counts=True)
        yield pa.record_batch(
            {
                "part": np.full_like(unique_counts, partition_id),
                "n": unique_counts,
                "size": sizes,
            }
        )

    def build(self, blocks: DataFrame) -> dict[str, list[int]]:
        """Count words and assign ids. Return the distinct `counts`, descending, and the number of `words` with each.

        N tokens have at most sqrt(2 N) distinct counts, which bounds the result size and the rows per partition.
        """

        def send_counts(batches: Batches) -> Batches:
            for _, table in _unpack_word_batches(batches):
                yield self._send(table.compress(table[2] > 0, axis=1))

        def write_id_ranges(histogram: pa.Table) -> pa.Table:
            histogram = histogram.sort_by("ids_before")
            id_ranges = np.stack(
                [histogram["ids_before"].to_numpy() + 1, histogram["size"].to_numpy()]
            )
            write_file(
                self._path(histogram["part"][0].as_py(), "ids"), [pack(id_ranges)]
            )
            return histogram.select(["part"]).slice(0, 1)

        count_packets = ensure_package_shipped(
            blocks.select("block", "words")
        ).mapInArrow(send_counts, PACKETS_SCHEMA)
        histogram = self.post.deliver(
            count_packets, self._count_part, "part long, n long, size long", to_all=True
        )
        histogram = materialize(histogram, "word-counts")
        ranked = with_prefix_sums(
            histogram, [F.col("n").desc(), "part"], ids=F.col("size")
        )
        materialize(
            ranked.groupBy("part").applyInArrow(write_id_ranges, "part long"),
            "vocabulary-parts",
        )
        totals = (
            histogram.groupBy("n")
            .agg(F.sum("size").alias("size"))
            .toArrow()
            .sort_by([("n", "descending")])
        )
        return {"counts": totals["n"].to_pylist(), "words": totals["size"].to_pylist()}

    def look_up(self, blocks: DataFrame) -> DataFrame:
        """Return packed tables (`known`) of in-vocabulary word positions and ids for each block (`owner`)."""
        block_router = PacketRouter(blocks.count() | 1, self.post.fanout)

        def send_lookup_requests(batches: Batches) -> Batches:
            for block_id, table in _unpack_word_batches(batches):
                positions = np.arange(table.shape[1])
                yield self._send(
                    np.vstack([table[:2], np.full_like(positions, block_id), positions])
                )

        def resolve_word_ids(partition_id: int, packets: ReceivedPackets) -> Batches:
            keys = _to_hashable_keys(
                unpack(open_file(self._path(partition_id, "keys")).read())
            )
            if not len(keys):
                return
            start_ids, sizes = unpack(open_file(self._path(partition_id, "ids")).read())
            ids = np.repeat(start_ids, sizes) + segment_positions(sizes)
            for chunk in rebatch_tables(
                (table for _, table in packets), WORD_BATCH_SIZE
            ):
                key_indices = (
                    pc.index_in(_to_hashable_keys(chunk), keys).fill_null(-1).to_numpy()
                )
                matches = np.vstack([chunk[2:], ids[key_indices]]).compress(
                    key_indices >= 0, axis=1
                )
                yield block_router.send(matches[0] % block_router.addresses, matches)

        def group_by_block(_: int, packets: ReceivedPackets) -> Batches:
            for matches in rebatch_tables(
                (table for _, table in packets), WORD_BATCH_SIZE
            ):
                for block_id in pc.unique(matches[0]).to_pylist():
                    block_matches = matches[1:].compress(matches[0] == block_id, axis=1)
                    yield pa.record_batch(
                        {"owner": [block_id], "known": [pack(block_matches)]}
                    )

        requests = ensure_package_shipped(blocks.select("block", "words")).mapInArrow(
            send_lookup_requests, PACKETS_SCHEMA
        )
        responses = self.post.deliver(requests, resolve_word_ids, together=False)
        return block_router.deliver(
            responses, group_by_block, "owner long, known binary", together=False
        )
