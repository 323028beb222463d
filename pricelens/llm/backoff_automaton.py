"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark 2003).

A state is a context that occurred in training, and an arc is a word that followed it. For any other
word, the state's failure arc applies the backoff weight and leads to the context without its oldest
word. The empty context has an arc for every word.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

_ROOT_STATE = 0
# The text is split into lanes of this many tokens, and traversal is vectorized across lanes.
_LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """Two-stage smoothing (Zhai and Lafferty 2002) on top of add-k unigrams.

    A context seen ``c`` times gets interpolation weight ``trust * c / (c + prior)``, and the
    lower-order context gets the remainder. ``added`` is the pseudocount for every word, including
    one extra that represents all out-of-vocabulary words.
    """

    added: float = 0.1
    prior: float = 20.0
    trust: float = 0.5

    def __post_init__(self):
        if not (self.added > 0 and self.prior > 0 and 0 <= self.trust <= 1):
            raise ValueError(
                "added and prior must be positive, and trust between 0 and 1"
            )

    def weight_per_count(self, context_counts: np.ndarray) -> np.ndarray:
        return self.trust / (context_counts + self.prior)


@dataclass(frozen=True)
class Ngrams:
    """The n-grams of one length in a text, with their training counts."""

    ends: np.ndarray  # the position of each occurrence's last token
    numbers: np.ndarray  # the n-gram ID of each occurrence
    first: np.ndarray  # the index of each n-gram's first occurrence
    counts: np.ndarray


@dataclass(frozen=True)
class BackoffAutomaton:
    """An automaton with log10 probability weights and arcs keyed by ``state * n_labels + label``."""

    order: int
    n_labels: int
    arcs: pd.Index
    arc_targets: np.ndarray
    arc_weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray

    @classmethod
    def build(
        cls,
        tokens: np.ndarray,
        ngrams_by_length: Iterable[Ngrams],
        order: int,
        unigram_total: float,
        smoothing: Smoothing,
    ) -> BackoffAutomaton:
        """Build the states and arcs reachable by ``tokens`` from its n-grams of length 1 to ``order``.

        The last token is the end-of-document token, which is also the context of a document's
        first word. ``unigram_total`` is the sum of all smoothed unigram counts.
        """
        n_labels = int(tokens.max()) + 1
        end_label = tokens[-1]
        arcs, targets, weights = [], [], []
        # Per state, starting with the root: count, last-word probability and failure target.
        counts = np.zeros(1)
        state_probs = np.ones(1)
        failure_targets = np.array([_ROOT_STATE])
        # The state for the n-gram of the previous length that ends at each position.
        prev_states = np.full(len(tokens), _ROOT_STATE)

        for length, ngrams in enumerate(ngrams_by_length, 1):
            ends = ngrams.ends[ngrams.first]
            labels = tokens[ends]
            contexts = prev_states[ends - 1]
            suffixes = prev_states[ends]
            states = len(counts) + np.arange(len(ends))
            target = states if length < order else suffixes
            if length == 1:
                probs = (ngrams.counts + smoothing.added) / unigram_total
                target = np.where(ngrams.counts > 0, target, _ROOT_STATE)
                start_state = target[ngrams.numbers[-1]]
                has_arc = slice(None)
            else:
                weight_per_count = smoothing.weight_per_count(counts[contexts])
                backoff = 1 - weight_per_count * counts[contexts]
                probs = (
                    weight_per_count * ngrams.counts + backoff * state_probs[suffixes]
                )
                target = np.where(labels == end_label, start_state, target)
                has_arc = ngrams.counts > 0
            arcs.append((contexts * n_labels + labels)[has_arc])
            targets.append(target[has_arc])
            weights.append(np.log10(probs[has_arc]))
            if length < order:
                prev_states[ngrams.ends] = states[ngrams.numbers]
                counts = np.concatenate([counts, ngrams.counts])
                state_probs = np.concatenate([state_probs, probs])
                failure_targets = np.concatenate([failure_targets, suffixes])

        return cls(
            order,
            n_labels,
            pd.Index(np.concatenate(arcs)),
            np.concatenate(targets),
            np.concatenate(weights),
            failure_targets,
            np.log10(1 - smoothing.weight_per_count(counts) * counts),
        )

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given its preceding context.

        A state depends only on the last ``order - 1`` tokens, so a lane that starts from the root
        with that much overlap is in the correct state at its own first token.
        """
        overlap = self.order - 1
        padded = np.pad(
            tokens, (overlap, -len(tokens) % _LANE_TOKENS), constant_values=tokens[-1]
        )
        lanes = sliding_window_view(padded, overlap + _LANE_TOKENS)[::_LANE_TOKENS]
        states = np.full(len(lanes), _ROOT_STATE)
        log_probs = [self._advance(states, labels) for labels in lanes.T]
        return np.stack(log_probs[overlap:], axis=1).ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Advance ``states`` in place by one label each, backing off as needed; return the weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self.arcs.get_indexer(
                states[pending] * self.n_labels + labels[pending]
            )
            matched = pending[arcs >= 0]
            pending = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            weights[matched] += self.arc_weights[arcs]
            states[matched] = self.arc_targets[arcs]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return weights
