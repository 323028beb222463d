"""Partition vectors into inverted lists (IVF) by centroid and select the lists to probe."""

import math
from dataclasses import dataclass

import numpy as np

from pricelens.llm.batches import lengths_to_bounds, concat_ranges, run_bounds
from pricelens.llm.vectors import normalize

# List IDs are encoded in two bytes.
MAX_LISTS = 1 << 16

_CELLS_PER_BATCH = 1 << 20
_KMEANS_ITERATIONS = 8
# A list's top vectors score about this many standard deviations above its mean.
_OPTIMISM_FACTOR = 2.0


def fit_centroids(sample: np.ndarray, n_lists: int, seed: int) -> np.ndarray:
    """Fit up to ``n_lists`` centroids, ordered so similar ones are adjacent and share a shard."""
    centroids = _k_means(sample, n_lists, seed)
    coarse_centroids = _k_means(centroids, math.isqrt(len(centroids)), seed)
    return centroids[
        np.argsort(nearest_centroids(centroids, coarse_centroids), kind="stable")
    ]


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    batch_size = rows_per_batch(centroids)
    batches = (
        vectors[start : start + batch_size]
        for start in range(0, len(vectors), batch_size)
    )
    return np.concatenate(
        [(batch @ centroids.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )


def rows_per_batch(centroids: np.ndarray) -> int:
    """Return the number of vectors to compare against all centroids in one batch."""
    return max(_CELLS_PER_BATCH // max(*centroids.shape, 512), 1)


@dataclass(frozen=True)
class QueryRouter:
    """Route queries using each list's centroid, size and spread along any single direction.

    Lists are concatenated and split into shards of ``shard_rows`` vectors, so a large list spans
    multiple shards while small lists share one.
    """

    centroids: np.ndarray
    sizes: np.ndarray
    spreads: np.ndarray
    shard_rows: int

    def scanned_before(self, queries: np.ndarray) -> np.ndarray:
        """For each query and list, count the vectors in all higher-ranked lists."""
        scores = (
            normalize(queries)[0] @ self.centroids.T + _OPTIMISM_FACTOR * self.spreads
        )
        order = np.argsort(-scores, axis=1, kind="stable")
        sizes = self.sizes[order]
        preceding_counts = np.empty_like(order)
        np.put_along_axis(preceding_counts, order, sizes.cumsum(axis=1) - sizes, axis=1)
        return preceding_counts

    def route(self, queries: np.ndarray, scan_budget: int) -> tuple[np.ndarray, ...]:
        """Route each query to its top lists until their total size exceeds ``scan_budget``.

        Returns the query index and shard ID of each (query, shard) pair, the flattened list IDs to
        scan, and each pair's offsets into those IDs.
        """
        query_indices, list_ids = np.nonzero(
            (self.scanned_before(queries) <= scan_budget) & (self.sizes > 0)
        )
        offsets = lengths_to_bounds(self.sizes)
        first_shards = offsets[list_ids] // self.shard_rows
        shard_counts = (offsets[list_ids + 1] - 1) // self.shard_rows - first_shards + 1
        query_indices = np.repeat(query_indices, shard_counts)
        shards = concat_ranges(first_shards, shard_counts)
        bounds = run_bounds(query_indices, shards)
        return (
            query_indices[bounds[:-1]],
            shards[bounds[:-1]],
            np.repeat(list_ids, shard_counts),
            bounds,
        )


def _k_means(sample: np.ndarray, n_clusters: int, seed: int) -> np.ndarray:
    centroids = np.random.default_rng(seed).permutation(np.unique(sample, axis=0))[
        :n_clusters
    ]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = nearest_centroids(sample, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, sample)
        sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids
