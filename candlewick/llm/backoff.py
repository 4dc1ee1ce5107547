"""A smoothed n-gram model represented as a weighted automaton with failure arcs.

Follows Allauzen, Mohri and Roark, "Generalized Algorithms for Constructing Statistical Language
Models" (2003). A state is a history seen in training, and an arc is a token seen after it. Any
other token follows the state's failure arc, backing off to the history without its oldest token.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_ROOT = 0
# Tokens per lane in the vectorized traversal. All lanes advance in lockstep, one token per step.
_LANE_TOKENS = 128


class NGrams(NamedTuple):
    """The n-grams of one order in a token stream, with their counts in the training corpus."""

    places: np.ndarray  # End position of one occurrence of each distinct n-gram.
    ending_at: np.ndarray  # Index of the n-gram that ends at each position.
    counts: np.ndarray


@dataclass(frozen=True)
class Smoothing:
    """P(w | h) = (c(h w) + a P(w | shorter h)) / (c(h) + a), where a = strength * c(h) ** growth.

    This is Witten-Bell interpolation with the number of distinct continuations estimated by Heaps'
    law. Unigrams use add-one smoothing, with one extra count reserved for unknown tokens.
    """

    strength: float = 4.0
    growth: float = 0.75

    def reserve(self, history_counts: np.ndarray) -> np.ndarray:
        """Return the weight ``a`` that each history assigns to the next lower-order distribution."""
        return self.strength * np.maximum(history_counts, 1) ** self.growth


class CorpusSize(NamedTuple):
    """Text count, token count and vocabulary size of the training corpus."""

    texts: int
    tokens: int
    vocabulary: int

    def add_one(self, counts: np.ndarray) -> np.ndarray:
        """Convert unigram counts to probabilities with add-one smoothing."""
        return (counts + 1) / (self.tokens + self.vocabulary + 1)


class BackoffAutomaton:
    """The subset of the corpus automaton that is reachable by one token stream.

    Token IDs range up to ``end``, the end-of-text token. For k below the model order, state k is
    the history of k start-of-text tokens. The n-gram states follow, lowest order first.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        end: int,
        ngrams: Sequence[NGrams],
        size: CorpusSize,
        smoothing: Smoothing,
    ) -> None:
        self.end, self.order = end, len(ngrams)
        start_state = self.order - 1
        history_counts = np.concatenate(
            [[size.texts] * self.order, *(g.counts for g in ngrams[:-1])]
        )
        backoff_mass = smoothing.reserve(history_counts)
        failure_targets = [np.maximum(np.arange(self.order) - 1, _ROOT)]
        arcs = []
        state_offset, prev_offset = self.order, _ROOT

        for history_length, (positions, _, counts) in enumerate(ngrams):
            if history_length == 0:
                source = suffix = np.full(len(positions), _ROOT)
                probs = size.add_one(counts)
            else:
                lower_order_ids = ngrams[history_length - 1].ending_at.astype(np.int64)
                is_text_start = tokens[positions - 1] == end
                source = np.where(
                    is_text_start,
                    history_length,
                    prev_offset + lower_order_ids[positions - 1],
                )
                suffix = prev_offset + lower_order_ids[positions]
                pseudocounts = backoff_mass[source] * probs[lower_order_ids[positions]]
                probs = (counts + pseudocounts) / (
                    history_counts[source] + backoff_mass[source]
                )
            target = suffix
            if history_length < start_state:
                target = np.where(
                    counts > 0, state_offset + np.arange(len(positions)), _ROOT
                )
                failure_targets.append(suffix)
            labels = tokens[positions]
            target = np.where(labels == end, start_state, target)
            has_arc = (counts > 0) | (history_length == 0)
            arcs.append(
                (self._arc(source, labels)[has_arc], probs[has_arc], target[has_arc])
            )
            state_offset, prev_offset = state_offset + len(positions), state_offset

        keys, probs, targets = map(np.concatenate, zip(*arcs))
        sort_order = np.argsort(keys)
        self.arcs = keys[sort_order]
        self.targets = targets[sort_order]
        self.weights = np.log10(probs[sort_order])
        self.failure_targets = np.concatenate(failure_targets)
        self.failure_weights = np.log10(backoff_mass / (history_counts + backoff_mass))

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Compute the log10 probability of each token in a single left-to-right pass.

        A state depends only on the last ``order - 1`` tokens, so the stream is split into parallel
        lanes. Each lane recovers its initial state by overlapping the previous one by that many.
        """
        overlap = self.order - 1
        padded = np.pad(
            tokens, (overlap, -len(tokens) % _LANE_TOKENS), constant_values=self.end
        )
        lanes = sliding_window_view(padded, overlap + _LANE_TOKENS)[::_LANE_TOKENS]
        states = np.full(len(lanes), _ROOT)
        weights = np.empty(lanes.shape)
        for step, labels in enumerate(lanes.T):
            weights[:, step] = self._advance(states, labels)
        return weights[:, overlap:].ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Advance ``states`` in place, following failure arcs as needed, and return the weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            keys = self._arc(states[pending], labels[pending])
            arc_indices = np.minimum(
                np.searchsorted(self.arcs, keys), len(self.arcs) - 1
            )
            found = self.arcs[arc_indices] == keys
            matched, pending = pending[found], pending[~found]
            weights[matched] += self.weights[arc_indices[found]]
            states[matched] = self.targets[arc_indices[found]]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return weights

    def _arc(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return states * (self.end + 1) + labels
