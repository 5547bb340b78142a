"""Linear-time byte-pair encoding with backtracking (van Antwerpen and Neubeck, 2024).

A token sequence is a valid BPE encoding if and only if re-encoding each adjacent pair yields the same two tokens.
The encoder picks the longest token at each position, falls back to shorter ones while that check fails, and
backtracks when none remain. Each prefix has a unique encoding, so a position that fails once is marked and never
retried.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from itertools import pairwise

import ahocorasick

PAIR_CACHE_SIZE = 1 << 19
NO_MERGE_SCORE = float("-inf")


class BacktrackingEncoder:
    """Tokenizes text with a scored vocabulary. Higher scores merge first, and ties go to the leftmost pair."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self.scores = scores
        self.automaton = ahocorasick.Automaton()
        self.shorter: dict[str, str] = {}
        for token in (token for token in scores if len(token) > 1):
            self.automaton.add_word(token, (len(token) - 1, token))
            prefixes = (token[:size] for size in range(len(token) - 1, 1, -1))
            self.shorter[token] = next(
                (prefix for prefix in prefixes if prefix in scores), token[0]
            )
        self.automaton.make_automaton()
        self.verdicts: dict[str, dict[str, bool]] = defaultdict(dict)
        self.verdict_count = 0

    def merge(self, text: str) -> list[str]:
        """Encode with naive, quadratic BPE. Only called on text spanning at most two tokens."""
        get_score, tokens = self.scores.get, list(text)
        pair_scores = [
            get_score(left + right, NO_MERGE_SCORE) for left, right in pairwise(tokens)
        ]
        while pair_scores and (best_score := max(pair_scores)) > NO_MERGE_SCORE:
            i = pair_scores.index(best_score)
            tokens[i] += tokens.pop(i + 1)
            del pair_scores[i]
            if i < len(pair_scores):
                pair_scores[i] = get_score(tokens[i] + tokens[i + 1], NO_MERGE_SCORE)
            if i:
                pair_scores[i - 1] = get_score(
                    tokens[i - 1] + tokens[i], NO_MERGE_SCORE
                )
        return tokens

    def _check(self, left: str, right: str) -> bool:
        """Check whether `right` can follow `left` and cache the result. `left` is empty at the start of a text."""
        self.verdict_count += 1
        if self.verdict_count % PAIR_CACHE_SIZE == 0:
            self.verdicts.clear()
        is_valid = self.verdicts[left][right] = self.merge(left + right) == (
            [left, right] if left else [right]
        )
        return is_valid

    def encode(self, text: str) -> list[str]:
        """Split `text` into tokens. Each out-of-vocabulary character becomes its own token."""
        longest_match = [*text, ""]
        for last_index, (offset, token) in self.automaton.iter(text):
            longest_match[last_index - offset] = token
        pair_cache = self.verdicts
        longest_prefix = self.shorter
        failed_bitset = bytearray(len(text) // 8 + 1)
        tokens = [""]
        position = 0
        token = longest_match[0]
        while token:
            end = position + len(token)
            is_valid = not failed_bitset[end >> 3] >> (end & 7) & 1 and pair_cache[
                tokens[-1]
            ].get(token)
            if is_valid or is_valid is None and self._check(tokens[-1], token):
                tokens.append(token)
                position, token = end, longest_match[end]
                continue
            while len(token) == 1:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                token = tokens.pop()
                position -= len(token)
            token = longest_prefix[token]
        return tokens[1:]
