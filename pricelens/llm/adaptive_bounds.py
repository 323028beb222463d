"""Exact nearest-centroid search with adaptive distance bounds (Drake and Hamerly 2012).

Each point tracks its nearest codebook entry, the ``b`` next-nearest candidates (``rivals``) with a
lower bound on the distance to each, and one outer bound for all other entries. When entries move,
the bounds decrease by the distance moved. Bounds are kept in ascending order, so the first one that
exceeds the distance to the previous nearest entry prunes all remaining entries. Only the candidates
before it are rechecked, using exact integer squared distances. Bounds are always rounded down and
are never used to break ties.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Well above the relative error of a square root and a subtraction in double precision.
_BOUND_TOLERANCE = 1e-6
# Keep enough candidates for this fraction of the prunable points. The rest use a full search.
_TARGET_COVERAGE = 0.99


@dataclass(frozen=True)
class CandidateLists:
    """Per-point ``entries`` (the nearest, then ``b`` candidates) and ``b + 1`` lower ``bounds``.

    Bound ``i`` holds for every entry except the first ``i + 1``, so the last is the outer bound.
    """

    entries: np.ndarray
    bounds: np.ndarray

    @classmethod
    def search(
        cls, points: np.ndarray, codebook: np.ndarray, rivals: int
    ) -> CandidateLists:
        """Search the codebook exhaustively, breaking distance ties by lowest index."""
        sq_dists = (
            (points**2).sum(1)[:, None] - 2 * points @ codebook.T + (codebook**2).sum(1)
        )
        order = np.argsort(sq_dists, axis=1, kind="stable")[:, : rivals + 2]
        bounds = np.full((len(points), rivals + 1), np.inf)
        bounds[:, : order.shape[1] - 1] = _distance_lower_bound(
            np.take_along_axis(sq_dists, order[:, 1:], 1)
        )
        return cls(order[:, : rivals + 1], bounds)

    def shortened(self, rivals: int) -> CandidateLists:
        """Truncate to ``rivals`` candidates. The first dropped one's bound becomes the outer bound."""
        return CandidateLists(
            self.entries[:, : rivals + 1], self.bounds[:, : rivals + 1]
        )

    def follow(
        self, points: np.ndarray, old_codebook: np.ndarray, codebook: np.ndarray
    ) -> tuple[CandidateLists, np.ndarray]:
        """Return the lists updated from ``old_codebook`` to ``codebook``, and the search depths.

        A point's depth is the number of its bounds that failed to prune. At ``b + 1`` the outer
        bound failed too, and the point required a full search.
        """
        shifts = _distance_upper_bound(squared_distances(old_codebook, codebook))
        entries = self.entries.astype(np.intp)
        decrements = np.column_stack(
            [shifts[entries[:, 1:]], np.full(len(points), shifts.max())]
        )
        bounds = _suffix_minimum(np.maximum(self.bounds - decrements, 0))
        upper_bounds = _distance_upper_bound(
            squared_distances(points, codebook[entries[:, 0]])
        )
        depths = (bounds <= upper_bounds[:, None]).sum(axis=1)

        rivals = entries.shape[1] - 1
        for depth in np.unique(depths[depths > 0]):
            rows = np.flatnonzero(depths == depth)
            if depth > rivals:
                result = CandidateLists.search(points[rows], codebook, rivals)
                entries[rows], bounds[rows] = result.entries, result.bounds
                continue
            candidates = np.sort(entries[rows, : depth + 1], axis=1)
            sq_dists = squared_distances(points[rows, None], codebook[candidates])
            order = np.argsort(sq_dists, axis=1, kind="stable")
            entries[rows, : depth + 1] = np.take_along_axis(candidates, order, 1)
            bounds[rows, :depth] = _distance_lower_bound(
                np.take_along_axis(sq_dists, order[:, 1:], 1)
            )
        return CandidateLists(entries, _suffix_minimum(bounds)), depths


def initial_bound_count(n_entries: int) -> int:
    return min(math.ceil(n_entries / 4), n_entries - 1)


def adapt_bound_count(depth_counts: np.ndarray, n_entries: int) -> int:
    """Return the next ``b``, given the number of points at each depth from 0 to the current ``b``.

    Entries move less as they converge, so ``b`` only decreases, down to an eighth of the codebook.
    """
    cumulative_counts = np.cumsum(depth_counts)
    required_depth = int(
        np.searchsorted(cumulative_counts, _TARGET_COVERAGE * cumulative_counts[-1])
    )
    return min(max(required_depth, math.ceil(n_entries / 8)), len(depth_counts) - 1)


def squared_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    diff = x - y
    return np.einsum("...i,...i->...", diff, diff)


def compress_bounds(bounds: np.ndarray) -> np.ndarray:
    """Truncate bounds to the upper 16 bits of a float32 (bfloat16), which rounds down."""
    return (
        (bounds * (1 - _BOUND_TOLERANCE)).astype(np.float32).view(np.uint32) >> 16
    ).astype(np.uint16)


def decompress_bounds(compressed: np.ndarray) -> np.ndarray:
    return (compressed.astype(np.uint32) << 16).view(np.float32)


def _suffix_minimum(bounds: np.ndarray) -> np.ndarray:
    """Return the right-to-left cumulative minimum of each row."""
    return np.minimum.accumulate(bounds[:, ::-1], axis=1)[:, ::-1]


def _distance_lower_bound(sq_dists: np.ndarray) -> np.ndarray:
    return np.sqrt(sq_dists) * (1 - _BOUND_TOLERANCE)


def _distance_upper_bound(sq_dists: np.ndarray) -> np.ndarray:
    return np.sqrt(sq_dists) * (1 + _BOUND_TOLERANCE)
