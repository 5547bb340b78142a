"""Shuffle tables of small integers as compressed packets.

An n-gram takes only a few bytes, but shuffling it as its own row would cost ten times that. Each task therefore packs
all its records for one address into a single row. A table is a columnar array of shape (n_columns, n_rows).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from feedloom.llm.runtime import get_shuffle_partitions
from feedloom.sources.task_files import Batches, ensure_package_shipped

PACKETS_SCHEMA = "address long, kind long, packet binary"
# Maximum number of packets per table, and the number of rows a relay stage buffers before splitting them again.
FANOUT = 512
RELAY_BATCH_ROWS = 1 << 19

ReceivedPackets = Iterator[tuple[int, np.ndarray]]
PacketHandler = Callable[[int, ReceivedPackets], Batches]


def pack(table: np.ndarray) -> bytes:
    """Compress an integer table. Each column is offset by its minimum, and each byte plane is encoded separately."""
    bases = table.min(axis=1) if table.size else np.zeros(len(table), np.int64)
    columns = table - bases[:, None]
    widths = [
        (max_value.bit_length() + 7) // 8
        for max_value in columns.max(axis=1, initial=0).tolist()
    ]
    planes = [
        (column >> 8 * byte).astype(np.uint8)
        for column, width in zip(columns, widths)
        for byte in range(width)
    ]
    blocks = [np.array([*table.shape, *bases, *widths], "<i8"), *planes]
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        sum(block.nbytes for block in blocks)
    )
    chunks = [
        compressor.compress(block) + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for block in blocks
    ]
    return b"".join([*chunks, compressor.flush()])


def unpack(packet: bytes) -> np.ndarray:
    payload = zstandard.decompress(packet)
    n_columns, n_rows = np.frombuffer(payload, "<i8", 2).tolist()
    bases, widths = (
        np.frombuffer(payload, "<i8", 2 * n_columns, 16).reshape(2, -1).tolist()
    )
    planes = iter(
        np.frombuffer(payload, np.uint8)[16 + 16 * n_columns :].reshape(
            sum(widths), n_rows
        )
    )
    table = np.empty((n_columns, n_rows), np.int64)
    for column, base, width in zip(table, bases, widths):
        column[:] = base
        for byte in range(width):
            column += np.left_shift(next(planes), 8 * byte, dtype=np.int64)
    return table


def _sort_with_indices(
    keys: np.ndarray, upper_bound: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices. All keys must be less than `upper_bound`.

    When a key and its index fit in one int64, they are packed and sorted by value, which is faster than argsort.
    """
    index_bits = len(keys).bit_length()
    if upper_bound << index_bits >= 1 << 63:
        order = np.argsort(keys)
        return keys[order], order
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & (1 << index_bits) - 1


def group_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Assign group ids to distinct rows in sorted order. Return one row index per group and each row's group id."""
    keys = np.zeros(len(columns[0]), np.int64)
    upper_bound = 1
    for column in columns:
        min_value, max_value = (
            (int(column.min()), int(column.max())) if len(column) else (0, 0)
        )
        if (range_size := max_value - min_value + 1) == 1:
            continue
        if upper_bound * range_size >= 1 << 63:
            unique_idx, keys = group_rows(keys)
            upper_bound = len(unique_idx)
        keys *= range_size
        keys += column - min_value
        upper_bound *= range_size
    keys, order = _sort_with_indices(keys, upper_bound)
    is_group_start = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=is_group_start[1:])
    group_ids = np.empty_like(order)
    group_ids[order] = np.cumsum(is_group_start) - 1
    return order.compress(is_group_start), group_ids


def sum_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.bincount(group_ids, values).astype(np.int64)


def reduce_by_key(table: np.ndarray) -> np.ndarray:
    """Sum the last column grouped by all other columns, and return the rows sorted by key."""
    unique_idx, group_ids = group_rows(*table[:-1])
    merged = table.take(unique_idx, axis=1)
    merged[-1] = sum_by_group(group_ids, table[-1])
    return merged


def rebatch_tables(
    tables: Iterable[np.ndarray], target_rows: int
) -> Iterator[np.ndarray]:
    """Concatenate tables into batches of about `target_rows` rows."""
    buffer, buffered_rows = [], 0
    for table in tables:
        buffer.append(table)
        buffered_rows += table.shape[1]
        if buffered_rows >= target_rows:
            chunk = np.hstack(buffer)
            buffer = []
            buffered_rows = 0
            yield chunk
    if buffer:
        yield np.hstack(buffer)


def _split_into_packets(table: np.ndarray, kind: int, span: int) -> pa.RecordBatch:
    """Split a table into one packet per `span` addresses, preserving row order. The first column is the address."""
    range_ids = table[0] // span
    order = np.argsort(range_ids, kind="stable")
    starts = np.flatnonzero(np.diff(range_ids[order], prepend=-1))
    packed = [
        pack(table.take(order[start:end], axis=1))
        for start, end in pairwise([*starts, len(order)])
    ]
    kinds = np.full(len(starts), kind, np.int64)
    return pa.record_batch(
        {
            "address": range_ids[order[starts]],
            "kind": kinds,
            "packet": pa.array(packed, pa.binary()),
        }
    )


def _relay_packets(span: int, _: int, received: ReceivedPackets) -> Batches:
    for kind, group in groupby(received, itemgetter(0)):
        for chunk in rebatch_tables(map(itemgetter(1), group), RELAY_BATCH_ROWS):
            yield _split_into_packets(chunk, kind, span)


def _shuffle_packets(
    packets: DataFrame, handler: PacketHandler, schema: str, together: bool
) -> DataFrame:
    def dispatch_by_address(batches: Batches) -> Batches:
        rows = (
            row
            for batch in batches
            for row in zip(
                batch["address"].to_pylist(), batch["kind"].to_pylist(), batch["packet"]
            )
        )
        for address, group in groupby(rows, itemgetter(0)):
            yield from handler(
                address,
                (
                    (kind, unpack(packet.as_py()))
                    for _, kind, packet in group
                    if packet.is_valid
                ),
            )

    if together:
        partitioned = packets.repartition(get_shuffle_partitions(packets), "address")
    else:
        partitioned = packets.hint("rebalance", "address")
    return ensure_package_shipped(
        partitioned.sortWithinPartitions("address", "kind")
    ).mapInArrow(dispatch_by_address, schema)


@dataclass(frozen=True)
class PacketRouter:
    """Route rows to addresses in the range [0, `addresses`).

    With more addresses than `fanout`, packets would shrink to a row or two. To avoid this, rows are first routed to
    address ranges, and each relay stage narrows the ranges by a factor of `fanout`.
    """

    addresses: int
    fanout: int = FANOUT

    @property
    def spans(self) -> list[int]:
        """The number of addresses a packet covers at each shuffle stage."""
        spans = [1]
        while spans[0] * self.fanout < self.addresses:
            spans.insert(0, spans[0] * self.fanout)
        return spans

    def send(
        self, addresses: np.ndarray, table: np.ndarray, kind: int = 0
    ) -> pa.RecordBatch:
        """Pack rows by destination address into a `PACKETS_SCHEMA` batch. Tables of one `kind` must share a schema."""
        return _split_into_packets(np.vstack([addresses, table]), kind, self.spans[0])

    def deliver(
        self,
        packets: DataFrame,
        handler: PacketHandler,
        schema: str = PACKETS_SCHEMA,
        together: bool = True,
        to_all: bool = False,
    ) -> DataFrame:
        """Shuffle packets and stream each address's rows through `handler` as (kind, table) pairs.

        If `to_all` is true, `handler` is also called for addresses with no rows. If `together` is false, Spark may
        split a skewed address's packets across several tasks.
        """

        def handle_rows(address: int, received: ReceivedPackets) -> Batches:
            return handler(address, ((kind, table[1:]) for kind, table in received))

        for span in self.spans[1:]:
            packets = _shuffle_packets(
                packets, partial(_relay_packets, span), PACKETS_SCHEMA, together=False
            )
        if to_all:
            all_addresses = packets.sparkSession.range(self.addresses).toDF("address")
            packets = packets.unionByName(all_addresses, allowMissingColumns=True)
        return _shuffle_packets(packets, handle_rows, schema, together)
