"""One-bit quantization with random rotation (Gao and Long 2024), and top-k pruning by error bounds.

A vector's residual from its list's centroid is randomly rotated, and only the sign bits are stored.
With three scalars, the bits give an unbiased estimate of any inner product and its standard error:

``scale``  rescales the inverse-rotated signs so their projection on the residual matches its norm
``lean``   corrects them along the centroid, so only a query's orthogonal component causes error
``error``  is the standard error per unit norm of that orthogonal component
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pricelens.llm.batches import run_bounds
from pricelens.llm.vectors import normalize, pack_rows, unpack_rows

CODE_SCHEMA = "code binary, scale double, lean double, error double"

# Allow for double-precision rounding in inner products, so ties aren't pruned even for exact codes.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class OneBitQuantizer:
    """Sign-bit quantizer. ``rotation`` has shape (dimensions, bits) and orthonormal rows."""

    rotation: np.ndarray

    @classmethod
    def random(cls, dimensions: int, min_bits: int, seed: int) -> OneBitQuantizer:
        n_bits = 64 * math.ceil(max(min_bits, dimensions) / 64)
        gaussian_matrix = np.random.default_rng(seed).normal(size=(n_bits, dimensions))
        return cls(np.linalg.qr(gaussian_matrix)[0].T)

    def encode(self, vectors: np.ndarray, centroids: np.ndarray) -> pa.RecordBatch:
        """Quantize each vector relative to its row of ``centroids``, as a ``CODE_SCHEMA`` batch."""
        n_bits = self.rotation.shape[1]
        residuals = vectors - centroids
        unit_residuals, norms = normalize(residuals)
        rotated = unit_residuals @ self.rotation
        # Cosine similarity between a rotated residual and its sign vector, typically about 0.8.
        cosines = np.where(
            norms > 0, np.abs(rotated).sum(axis=1) / math.sqrt(n_bits), 1
        )
        packed = np.packbits(rotated > 0, axis=1)
        scales = norms / cosines / math.sqrt(n_bits)
        reconstruction_errors = residuals - self._offsets(packed, scales)
        noise_stddevs = np.sqrt(np.maximum(1 - cosines**2, 0) / (n_bits - 1))
        return pa.record_batch(
            {
                "code": pack_rows(packed),
                "scale": scales,
                "lean": (reconstruction_errors * normalize(centroids)[0]).sum(axis=1),
                "error": norms * noise_stddevs / cosines,
            }
        )

    def estimate(
        self,
        unit_queries: np.ndarray,
        centroid: np.ndarray,
        codes: pa.Table | pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate inner products and standard errors for unit queries (rows) and one list's codes."""
        scales, corrections, errors = (
            codes[name].to_numpy() for name in ("scale", "lean", "error")
        )
        unit_centroid = normalize(centroid[None])[0][0]
        residuals = self._offsets(unpack_rows(codes["code"], np.uint8, -1), scales)
        decoded = centroid + residuals + corrections[:, None] * unit_centroid
        orthogonal_norms = np.sqrt(
            np.maximum(1 - (unit_queries @ unit_centroid) ** 2, 0)
        )
        standard_errors = np.outer(orthogonal_norms, errors)
        standard_errors += _ROUNDING_TOLERANCE * np.abs(decoded).sum(axis=1)
        return unit_queries @ decoded.T, standard_errors

    def _offsets(self, packed: np.ndarray, scales: np.ndarray) -> np.ndarray:
        return (
            (np.unpackbits(packed, axis=1) * 2.0 - 1)
            @ self.rotation.T
            * scales[:, None]
        )


class TopKCandidates:
    """Track the vectors that may still be in each query's top ``k``.

    Each inner product has a lower and an upper bound. A query's threshold is its ``k``-th highest
    lower bound, and a candidate is pruned once its upper bound is below that threshold.
    """

    def __init__(self, n_queries: int, k: int):
        self._k = k
        self._bars = np.full(n_queries, -np.inf)
        self._parts = [(np.zeros(0, np.int64),) * 2 + (np.zeros(0),) * 2]
        self._room = 2 * k * n_queries

    def offer(
        self,
        query_indices: np.ndarray,
        vec_ids: np.ndarray,
        estimates: np.ndarray,
        margins: np.ndarray,
    ) -> None:
        """Add candidates from estimates with a row per query and a column per ID, skipping NaNs."""
        rows, columns = np.nonzero(
            estimates + margins >= self._bars[query_indices, None]
        )
        estimates = estimates[rows, columns]
        margins = margins[rows, columns]
        self._parts.append(
            (
                query_indices[rows],
                vec_ids[columns],
                estimates - margins,
                estimates + margins,
            )
        )
        self._room -= len(rows)
        if self._room < 0:
            self.remaining()

    def remaining(self) -> tuple[np.ndarray, ...]:
        """Update thresholds, prune, and return query indices, vector IDs, lower and upper bounds."""
        columns = list(map(np.concatenate, zip(*self._parts)))
        order = np.lexsort((-columns[2], columns[0]))
        query_indices, _, lower_bounds, upper_bounds = columns = [
            column[order] for column in columns
        ]
        query_offsets = run_bounds(query_indices)
        kth_indices = (
            query_offsets[:-1][np.diff(query_offsets) >= self._k] + self._k - 1
        )
        self._bars[query_indices[kth_indices]] = lower_bounds[kth_indices]
        keep_mask = upper_bounds >= self._bars[query_indices]
        self._parts = [tuple(column[keep_mask] for column in columns)]
        self._room = max(keep_mask.sum(), 2 * self._k * len(self._bars))
        return self._parts[0]
