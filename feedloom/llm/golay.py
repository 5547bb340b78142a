"""Fuzzy hashing with the perfect binary Golay code: 4,096 23-bit codewords with minimum Hamming distance 7.

Every word is within distance 3 of exactly one codeword. If that distance is exactly 3, five more codewords are at
distance 4. A word hashes to the indices of these one or six codewords, and nearby words share at least one:

- Words at distance 2 are both within distance 4 of the codeword nearest to a word between them.
- Words at distance 1 have the same nearest codeword, or two that are 7 bits apart and within 4 bits of both words.
  One of those two has even weight, so beyond the nearest codeword only even-weight ones are needed.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

WORD_BITS, CHECK_BITS, INDEX_BITS = 23, 11, 12
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
GENERATOR_POLYNOMIAL = 0b110001110101

MAX_DISTANCE = 3
# (bit offset, width) of each of the three segments of a 64-bit fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


@cache
def codewords() -> np.ndarray:
    """Return all codewords by index: 12 index bits followed by the remainder modulo the generator polynomial."""
    shifted = np.arange(1 << INDEX_BITS) << CHECK_BITS
    remainder = shifted.copy()
    for bit in reversed(range(CHECK_BITS, WORD_BITS)):
        remainder ^= (remainder >> bit & 1) * (GENERATOR_POLYNOMIAL << bit - CHECK_BITS)
    return shifted | remainder


def _syndrome(words: np.ndarray) -> np.ndarray:
    return words ^ codewords()[words >> CHECK_BITS]


@cache
def _build_syndrome_table() -> np.ndarray:
    """Map each syndrome to its error patterns of up to 4 bits, in ascending weight order and padded with -1."""
    error_positions = (
        bits for weight in range(5) for bits in combinations(range(WORD_BITS), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in error_positions])
    table = np.full((1 << CHECK_BITS, 6), -1)
    pattern_counts = [0] * (1 << CHECK_BITS)
    for pattern, syndrome in zip(patterns.tolist(), _syndrome(patterns).tolist()):
        table[syndrome, pattern_counts[syndrome]] = pattern
        pattern_counts[syndrome] += 1
    return table


def nearby_indices(
    words: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return six indices per word and a validity mask. Words within `max_distance` (1 or 2) share a valid index."""
    patterns = _build_syndrome_table()[_syndrome(words)]
    valid = patterns >= 0
    indices = (words[:, None] ^ patterns * valid) >> CHECK_BITS
    if max_distance == 1:
        valid[:, 1:] &= np.bitwise_count(codewords()[indices[:, 1:]]) % 2 == 0
    return indices, valid


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return about 48 keys per 64-bit fingerprint as (row indices, keys). Fingerprints within distance 3 share a key.

    By the pigeonhole principle, either each segment differs by one bit, or one matches exactly and the next
    (cyclically) differs by at most two. Each key holds at least 33 bits of the fingerprint, so unrelated
    fingerprints rarely collide.
    """
    segments = [fingerprints >> offset & (1 << width) - 1 for offset, width in SEGMENTS]
    (first, first_valid), (second, second_valid), (third, third_valid) = (
        nearby_indices(words, 1) for words in segments
    )
    rows, i, j, k = np.nonzero(
        first_valid[:, :, None, None]
        & second_valid[:, None, :, None]
        & third_valid[:, None, None, :]
    )
    row_indices = [rows]
    keys = [
        (first[rows, i] << INDEX_BITS | second[rows, j]) << INDEX_BITS | third[rows, k]
    ]
    for table_id, (exact, fuzzy) in enumerate(
        zip(segments, segments[1:] + segments[:1]), start=1
    ):
        indices, valid = nearby_indices(fuzzy, 2)
        rows, i = np.nonzero(valid)
        row_indices.append(rows)
        keys.append(
            table_id << 3 * INDEX_BITS | exact[rows] << INDEX_BITS | indices[rows, i]
        )
    return np.concatenate(row_indices), np.concatenate(keys)
