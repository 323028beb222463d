"""Segmentation lattice over a vocabulary's pieces, with Viterbi and n-best search on byte strings.

Scores are integers, so sums are exact and ties don't depend on the order of addition.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from operator import itemgetter

import numpy as np
import pandas as pd

from pricelens.llm.batches import lengths_to_bounds

_UNREACHED_SCORE = -(1 << 62)
_NO_PIECE_ID = -1
# Units up to this many bytes use the vectorized search; the rare longer ones run one at a time.
_MAX_BATCHED_BYTES = 64


@dataclass(frozen=True)
class BestPaths:
    """Each unit's best path: its piece IDs, score and margin over the second-best path."""

    piece_ids: np.ndarray
    bounds: np.ndarray
    scores: np.ndarray
    margins: np.ndarray


class PieceLattice:
    """Segmentation lattice built from ``piece_bytes`` and ``scores``, both indexed by piece ID.

    The vocabulary must contain a single-byte piece for every byte value.
    """

    def __init__(self, piece_bytes: Sequence[bytes], scores: Sequence[int]):
        self.lengths = [len(piece) for piece in piece_bytes]
        self._scores = list(scores)
        # Insert in ascending score order, so duplicate byte strings keep the highest-scoring ID.
        piece_to_id = {
            piece_bytes[piece_id]: piece_id
            for piece_id in np.argsort(scores, kind="stable").tolist()
        }
        self._endings = {
            piece[start:]: piece_to_id.get(piece[start:], _NO_PIECE_ID)
            for piece in piece_to_id
            for start in range(len(piece))
        }
        # Also store the suffixes as a trie for vectorized lookups, keyed by parent * 256 + byte.
        nodes = {b"": -1} | {suffix: node for node, suffix in enumerate(self._endings)}
        self._trie = pd.Index(
            [nodes[suffix[1:]] * 256 + suffix[0] for suffix in self._endings]
        )
        self._trie_pieces = np.array(list(self._endings.values()))
        self._joinable = np.zeros((256, 256), bool)
        for pair in {suffix[:2] for suffix in self._endings if len(suffix) > 1}:
            self._joinable[tuple(pair)] = True

    def unit_bounds(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Split texts into units between bytes never adjacent in a piece, preserving all paths."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[bounds] = True
        return np.flatnonzero(is_boundary)

    def n_best(self, units: Sequence[bytes], n: int) -> list[tuple[int, list[int]]]:
        """Return (score, piece IDs) for the ``n`` best paths through consecutive units, best first.

        A forward Viterbi pass computes the best score up to each position. A backward A* search
        uses it as an exact heuristic (Soong and Huang 1991). Each hypothesis's final score is
        therefore known, so the agenda can be truncated to the number of paths still needed.
        """
        text = b"".join(units)
        bounds = [0, *accumulate(map(len, units))]
        suffixes, scores = self._endings, self._scores

        def iter_incoming_edges(end: int) -> Iterator[tuple[int, int]]:
            for start in range(end - 1, bounds[bisect_left(bounds, end) - 1] - 1, -1):
                piece_id = suffixes.get(text[start:end])
                if piece_id is None:
                    return
                if piece_id != _NO_PIECE_ID:
                    yield start, piece_id

        forward_scores = [0]
        for end in range(1, len(text) + 1):
            forward_scores.append(
                max(
                    [
                        forward_scores[start] + scores[piece_id]
                        for start, piece_id in iter_incoming_edges(end)
                    ]
                )
            )

        # Each hypothesis is a tuple of (cost, position, linked list of the following piece IDs).
        agenda = [(-forward_scores[-1], len(text), None)]
        paths = []
        while agenda:
            cost, end, tail = agenda.pop(0)
            if end == 0:
                paths.append((-cost, _linked_path_to_list(tail)))
                continue
            tail_cost = cost + forward_scores[end]
            for start, piece_id in iter_incoming_edges(end):
                agenda.append(
                    (
                        tail_cost - scores[piece_id] - forward_scores[start],
                        start,
                        (piece_id, tail),
                    )
                )
            agenda.sort(key=itemgetter(0, 1))
            del agenda[n - len(paths) :]
        return paths

    def best_paths(self, data: np.ndarray, bounds: np.ndarray) -> BestPaths:
        """Run a vectorized forward pass over the units and backtrack each one's best path."""
        unit_sizes = np.diff(bounds)
        piece_lengths = np.array(self.lengths)
        # Each unit has a node before each of its bytes, and one after the last.
        start_nodes = bounds[:-1] + np.arange(len(unit_sizes))
        end_nodes = start_nodes + unit_sizes
        batched_units = np.flatnonzero(unit_sizes <= _MAX_BATCHED_BYTES)
        best, second_best, last_piece = self._forward(data, bounds, batched_units)

        on_path = np.zeros(len(best), bool)
        nodes = end_nodes[batched_units]
        targets = start_nodes[batched_units]
        while len(nodes):
            on_path[nodes] = True
            nodes = nodes - piece_lengths[last_piece[nodes]]
            nodes, targets = nodes[nodes > targets], targets[nodes > targets]

        for unit in np.flatnonzero(unit_sizes > _MAX_BATCHED_BYTES):
            paths = self.n_best([data[bounds[unit] : bounds[unit + 1]].tobytes()], 2)
            for node_scores, (score, _) in zip((best, second_best), paths):
                node_scores[end_nodes[unit]] = score
            piece_ids = paths[0][1]
            nodes = start_nodes[unit] + np.cumsum(piece_lengths[piece_ids])
            on_path[nodes], last_piece[nodes] = True, piece_ids

        path_bounds = lengths_to_bounds(on_path)[np.append(start_nodes, len(on_path))]
        margins = best[end_nodes] - second_best[end_nodes]
        return BestPaths(last_piece[on_path], path_bounds, best[end_nodes], margins)

    def _forward(
        self, data: np.ndarray, bounds: np.ndarray, units: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the top two scores and the best path's last piece for each node of ``units``."""
        scores = np.array(self._scores)
        unit_sizes = np.diff(bounds)
        best, second_best = np.full((2, len(data) + len(unit_sizes)), _UNREACHED_SCORE)
        last_piece = np.zeros(len(best), np.int32)
        best[bounds[units] + units] = 0
        for position in range(1, unit_sizes[units].max(initial=0) + 1):
            units = units[unit_sizes[units] >= position]
            ends = bounds[units] + position
            nodes = ends + units
            trie_nodes = np.full(len(units), -1)
            for length in range(1, position + 1):
                trie_nodes = self._trie.get_indexer(
                    trie_nodes * 256 + data[ends - length]
                )
                active = np.flatnonzero(trie_nodes >= 0)
                if not len(active):
                    break
                ends = ends[active]
                nodes = nodes[active]
                trie_nodes = trie_nodes[active]
                piece_ids = self._trie_pieces[trie_nodes]
                matches = np.flatnonzero(piece_ids != _NO_PIECE_ID)
                targets = nodes[matches]
                piece_ids = piece_ids[matches]
                current = best[targets]
                candidate = best[targets - length] + scores[piece_ids]
                second_candidate = np.maximum(
                    second_best[targets],
                    second_best[targets - length] + scores[piece_ids],
                )
                second_best[targets] = np.maximum(
                    second_candidate, np.minimum(current, candidate)
                )
                best[targets] = np.maximum(current, candidate)
                last_piece[targets] = np.where(
                    candidate > current, piece_ids, last_piece[targets]
                )
        return best, second_best, last_piece


def _linked_path_to_list(node: tuple | None) -> list[int]:
    piece_ids = []
    while node is not None:
        piece_id, node = node
        piece_ids.append(piece_id)
    return piece_ids
