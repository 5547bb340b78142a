"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) over batches of sequences.

Tokens with identical features share a type, so features are scored once per type rather than once per token.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from feedloom.llm.words import sizes_to_offsets, segment_positions

# Context window: relative positions of the tokens whose features contribute to a token's label scores.
NEIGHBOUR_OFFSETS = (-1, 0, 1)
# Sentinel token type for positions beyond either end of a sequence.
BOUNDARY_TYPE = 0


class PackedSequences:
    """Sequences of token types, packed in time-major order with the longest sequence first.

    Each time step is a contiguous slice across all sequences, so no padding is needed.
    """

    def __init__(self, token_types: np.ndarray, lengths: np.ndarray) -> None:
        step = segment_positions(lengths)
        length = np.repeat(lengths, lengths)
        rank = np.empty(len(lengths), np.int64)
        rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        step_offsets = sizes_to_offsets(np.bincount(step))
        self.places = step_offsets[step] + np.repeat(rank, lengths)
        self.first = slice(0, np.count_nonzero(lengths))
        # (previous, current) slices for each step after the first, covering only sequences that are still active.
        self.links = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, (start, end) in zip(
                step_offsets.tolist(), pairwise(step_offsets[1:].tolist())
            )
        ]
        self.neighbours = [
            self.arrange(
                np.where(
                    (step + shift >= 0) & (step + shift < length),
                    np.roll(token_types, -shift),
                    BOUNDARY_TYPE,
                )
            )
            for shift in NEIGHBOUR_OFFSETS
        ]

    def arrange(self, values: np.ndarray) -> np.ndarray:
        """Reorder `values` from input order to packed order."""
        packed = np.empty_like(values)
        packed[self.places] = values
        return packed


@dataclass(frozen=True)
class Crf:
    """A CRF with parameters `weights[neighbour, feature, label]` and `transitions[label, next label]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray, sequences: PackedSequences) -> np.ndarray:
        """Return emission scores per token and label. `features[type, feature]` is 1 where a type has a feature."""
        return sum(
            scores.take(types, axis=0)
            for scores, types in zip(features @ self.weights, sequences.neighbours)
        )

    def viterbi(self, features: np.ndarray, sequences: PackedSequences) -> np.ndarray:
        """Decode the most likely labels for all sequences, in input order. Ties go to the lower label."""
        scores = np.ascontiguousarray(self.emissions(features, sequences).T)
        transitions = self.transitions[:, :, None]
        for prev, curr in sequences.links:
            scores[:, curr] += (scores[:, None, prev] + transitions).max(axis=0)
        scores = np.ascontiguousarray(scores.T)
        incoming_transitions = np.ascontiguousarray(self.transitions.T)
        labels = scores.argmax(axis=1)
        for prev, curr in reversed(sequences.links):
            labels[prev] = (scores[prev] + incoming_transitions[labels[curr]]).argmax(
                axis=1
            )
        return labels[sequences.places]

    def expectations(
        self, features: np.ndarray, sequences: PackedSequences
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token label marginals and expected transition counts with the forward-backward algorithm."""
        scores = self.emissions(features, sequences)
        exp_emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions)
        forward = exp_emissions / exp_emissions.sum(axis=1, keepdims=True)
        for prev, curr in sequences.links:
            propagated = forward[prev] @ exp_transitions
            exp_emissions[curr] /= (propagated * exp_emissions[curr]).sum(
                axis=1, keepdims=True
            )
            forward[curr] = propagated * exp_emissions[curr]
        backward = np.ones_like(forward)
        pair_sums = np.zeros_like(exp_transitions)
        for prev, curr in reversed(sequences.links):
            weighted_backward = exp_emissions[curr] * backward[curr]
            backward[prev] = weighted_backward @ exp_transitions.T
            pair_sums += forward[prev].T @ weighted_backward
        return forward * backward, pair_sums * exp_transitions


def fit(
    features: np.ndarray,
    sequences: PackedSequences,
    labels: np.ndarray,
    num_labels: int,
    epochs: int = 60,
    learning_rate: float = 0.5,
    l2_penalty: float = 0.05,
) -> Crf:
    """Fit a CRF by maximising the L2-regularised log-likelihood with full-batch AdaGrad."""
    model = Crf(
        np.zeros((len(NEIGHBOUR_OFFSETS), features.shape[1], num_labels)),
        np.zeros((num_labels, num_labels)),
    )
    one_hot = np.eye(num_labels)[sequences.arrange(labels)]
    observed_transitions = sum(
        one_hot[prev].T @ one_hot[curr] for prev, curr in sequences.links
    )
    flat_indices = [
        (types[:, None] * num_labels + np.arange(num_labels)).ravel()
        for types in sequences.neighbours
    ]
    squared_grad_sums = [
        np.full_like(model.weights, 1e-8),
        np.full_like(model.transitions, 1e-8),
    ]
    for _ in range(epochs):
        marginals, expected_transitions = model.expectations(features, sequences)
        errors = (one_hot - marginals).ravel()
        type_errors = [
            np.bincount(idx, errors, len(features) * num_labels).reshape(-1, num_labels)
            for idx in flat_indices
        ]
        grads = (
            features.T @ np.stack(type_errors),
            observed_transitions - expected_transitions,
        )
        for params, grad, squared_grad_sum in zip(
            (model.weights, model.transitions), grads, squared_grad_sums
        ):
            grad = grad - l2_penalty * params
            squared_grad_sum += grad**2
            params += learning_rate * grad / np.sqrt(squared_grad_sum)
    return Crf(model.weights.astype(np.float32), model.transitions.astype(np.float32))
