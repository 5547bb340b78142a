"""Elias-Fano encoding of non-decreasing integers, with zero-copy, vectorized lookups.

The low bits of each value are bit-packed. The high bits are unary-coded: value `i` sets bit `high + i` of a
bit vector. This takes about 2 + log2(max_value / count) bits per value.
"""

from __future__ import annotations

from functools import cache, cached_property

import numpy as np

from feedloom.llm.words import sizes_to_offsets

HEADER_BYTES = 24


@cache
def _build_select_table() -> np.ndarray:
    """Build a table mapping `16 * word + rank` to the position of the set bit with that rank in a 16-bit word."""
    bits = np.unpackbits(
        np.arange(1 << 16, dtype="<u2").view(np.uint8), bitorder="little"
    ).reshape(-1, 16)
    return np.argsort(1 - bits, axis=1, kind="stable").astype(np.uint8).ravel()


class _SelectIndex:
    """Finds the set bit of a given rank in a bit vector."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.before = sizes_to_offsets(np.bitwise_count(words))

    def __call__(self, ranks: np.ndarray) -> np.ndarray:
        word_idx = np.searchsorted(self.before, ranks, side="right") - 1
        return (
            16 * word_idx
            + _build_select_table()[
                16 * self.words[word_idx].astype(np.int64)
                + ranks
                - self.before[word_idx]
            ]
        )


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty, non-decreasing sequence of values below 2^56."""
    count, max_value = len(values), int(values[-1])
    low_width = max((max_value // count).bit_length() - 1, 0)
    low_bits = np.unpackbits(
        values.astype("<i8").view(np.uint8).reshape(-1, 8),
        axis=1,
        count=low_width,
        bitorder="little",
    )
    high_bits = np.zeros(((max_value >> low_width) + count) // 16 * 16 + 16, bool)
    high_bits[(values >> low_width) + np.arange(count)] = True
    header = np.array([count, low_width, max_value], "<i8")
    # Low bits are read eight bytes at a time, so append eight bytes of padding.
    parts = (
        header,
        np.packbits(high_bits, bitorder="little"),
        np.packbits(low_bits, bitorder="little"),
        np.zeros(8, np.uint8),
    )
    return b"".join(part.tobytes() for part in parts)


class EliasFano:
    """A view of an encoded sequence. The buffer is not copied, so it can be a memory-mapped file."""

    def __init__(self, buffer) -> None:
        self.count, self.width, self.largest = np.frombuffer(buffer, "<i8", 3).tolist()
        self.high = np.frombuffer(
            buffer,
            "<u2",
            ((self.largest >> self.width) + self.count) // 16 + 1,
            HEADER_BYTES,
        )
        low_offset = HEADER_BYTES + self.high.nbytes
        self.from_each_byte = np.ndarray(
            len(buffer) - low_offset - 7, "<i8", buffer, low_offset, (1,)
        )

    @cached_property
    def _select_one(self) -> _SelectIndex:
        return _SelectIndex(self.high)

    @cached_property
    def _select_zero(self) -> _SelectIndex:
        return _SelectIndex(~self.high)

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        return (
            self.from_each_byte[bit_offsets >> 3] >> (bit_offsets & 7)
            & (1 << self.width) - 1
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._select_one(indices) - indices << self.width | self._low(indices)

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value >= each target, or `count` if there is none."""
        clamped = np.minimum(targets, self.largest)
        high = clamped >> self.width
        low = clamped & (1 << self.width) - 1
        # Values with the same high bits lie between two zeros of the bit vector. Binary search them by their low bits.
        left = np.where(
            high > 0, self._select_zero(np.maximum(high - 1, 0)) - high + 1, 0
        )
        right = self._select_zero(high) - high
        active = np.flatnonzero(left < right)
        while len(active):
            start, end = left[active], right[active]
            mid = start + end >> 1
            below_target = self._low(mid) < low[active]
            left[active] = start = np.where(below_target, mid + 1, start)
            right[active] = end = np.where(below_target, end, mid)
            active = active[start < end]
        return np.where(targets > self.largest, self.count, left)
