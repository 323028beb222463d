"""Compress embeddings to one byte per subvector with product quantization (Jégou et al., 2011).

Vectors are scaled to integers and split into subvectors (``parts``), and one codebook per subspace
is fitted with k-means over all rows. All sums and comparisons use integer arithmetic, so results
are deterministic regardless of partitioning or task retries.

Each iteration writes every subvector's candidate list and distance bounds (see ``adaptive_bounds``)
to the shared scratch directory as input to the next. Iterations do not shuffle vectors: each task
emits only its partial sums per centroid.

The result can be saved to a directory so that other jobs can decode its vectors or encode new
ones::

    <location>/codes/        one row per vector
    <location>/codebooks/    one row, written last
"""

from __future__ import annotations

import hashlib
import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricelens.llm.adaptive_bounds import (
    CandidateLists,
    adapt_bound_count,
    initial_bound_count,
    compress_bounds,
    squared_distances,
    decompress_bounds,
)
from pricelens.llm.batches import to_list_array
from pricelens.llm.steps import GROUP_ROWS, skew_join_groups, save, aggregate_groups
from pricelens.llm.vectors import (
    as_matrix,
    split_batches,
    select_finite_vectors,
    pack_rows,
    unpack_rows,
)
from pricelens.operators.skew import use_all_cores
from pricelens.sources import files
from pricelens.sources.scratch import drop_materialized
from pricelens.sources.tables import write_table

logger = logging.getLogger(__name__)

MAX_ENTRIES = 256

_ROWS_PER_BATCH = 4_096
_ENCODED_SCHEMA = "code binary, error bigint"
_CODEBOOKS_SCHEMA = "shape array<bigint>, components array<bigint>, scale double"
# Per-subvector state: runner-up centroids, their distance bounds, and the number of bound checks
# that failed in the last pass.
_STATE_COLUMNS = ("rivals", "bounds", "depths")


@dataclass(frozen=True)
class Codebooks:
    """Product quantization codebooks.

    ``entries`` holds integer centroids in units of ``1 / scale``, indexed by subspace, centroid
    and component.
    """

    entries: np.ndarray
    scale: float

    def split(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Scale and floor vectors into integer subvectors, indexed by row, subspace and component."""
        parts, _, subvector_dim = self.entries.shape
        scaled = np.floor(as_matrix(embeddings, parts * subvector_dim) * self.scale)
        return scaled.astype(np.int64).reshape(-1, parts, subvector_dim)

    def encode(self, vectors: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Encode new vectors without refitting the centroids, so existing codes remain valid.

        Input rows are handled as in ``compress``. Raises ``ValueError`` if a vector has more
        dimensions than the codebooks or is too large for the scale, or if there are vectors to
        encode but the codebooks are empty.
        """
        valid_df = _select_valid_vectors(vectors, carry)
        parts, n_centroids, subvector_dim = self.entries.shape
        max_dim, max_magnitude = _get_max_dimensions_and_magnitude(valid_df)
        if max_dim is not None and (
            n_centroids == 0 or max_dim > parts * subvector_dim
        ):
            raise ValueError(
                f"These codebooks were not fitted to vectors of {max_dim} components"
            )
        _check_overflow(max_magnitude, self.scale, parts * subvector_dim)
        return (
            _AssignmentPass(self, None, rivals=0)
            .apply(valid_df)
            .drop("embedding", *_STATE_COLUMNS)
        )

    def decoded(self, code: Column) -> Column:
        """Reconstruct a vector from its code, using the midpoint of each quantization step.

        Returns null for a null code, such as one produced by an outer join.
        """
        centroids = (self.entries + 0.5) / self.scale
        parts, _, subvector_dim = centroids.shape

        @F.arrow_udf("array<double>")
        def decode(codes: pa.Array) -> pa.Array:
            subvectors = centroids[
                np.arange(parts), unpack_rows(codes, np.uint8, parts)
            ]
            return to_list_array(
                subvectors.ravel(), np.arange(len(codes) + 1) * parts * subvector_dim
            )

        return F.when(code.isNotNull(), decode(F.coalesce(code, F.lit(bytes(parts)))))

    def sha256(self) -> str:
        """Return the SHA-256 digest of the flattened centroids as comma-separated integers."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel())).encode()
        ).hexdigest()


@dataclass(frozen=True)
class QuantizationResult:
    """Fitted codebooks and encoded vectors.

    ``codes`` contains ``vec_id``, ``code`` (one byte per subvector) and the squared ``error``.
    """

    codebooks: Codebooks
    codes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, location: str) -> QuantizationResult:
        """Load a result saved by ``write``. Raises ``FileNotFoundError`` if it is incomplete."""
        if not files.is_write_complete(spark, f"{location}/codebooks"):
            raise FileNotFoundError(f"No finished compression at {location}")
        row = (
            spark.read.schema(_CODEBOOKS_SCHEMA)
            .parquet(f"{location}/codebooks")
            .first()
        )
        centroids = np.array(row.components, np.int64).reshape(row.shape)
        return cls(
            Codebooks(centroids, row.scale), spark.read.parquet(f"{location}/codes")
        )

    def write(self, location: str) -> None:
        """Write the codes and codebooks. An existing result is never overwritten."""
        centroids = self.codebooks.entries
        spark = self.codes.sparkSession
        row = {
            "shape": [centroids.shape],
            "components": [centroids.ravel()],
            "scale": [float(self.codebooks.scale)],
        }
        write_table(self.codes, f"{location}/codes")
        write_table(
            spark.createDataFrame(pa.table(row), _CODEBOOKS_SCHEMA),
            f"{location}/codebooks",
        )


def compress(
    vectors: DataFrame,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: float = 256,
    carry: Sequence[str] = (),
) -> QuantizationResult:
    """Fit codebooks on all rows and encode each subvector as the index of its nearest centroid.

    Centroids are initialized from the vectors with the smallest IDs, so there are fewer than
    ``entries`` if there are not enough vectors. Each round assigns every subvector to its nearest
    centroid, breaking ties by lowest index, then updates each centroid to the floored mean of its
    cluster. Centroids of empty clusters are unchanged. Columns in ``carry`` are passed through in
    the ``carried`` struct; other columns are ignored.

    Rows with a null ID, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by ID, keeping the greatest vector. Vectors are zero-padded to a common length
    divisible by ``parts``. Empty input produces no codes and empty codebooks. Raises ``ValueError``
    if components are large enough that the squared error could overflow 64 bits at this ``scale``.
    """
    if not (parts >= 1 and 1 <= entries <= MAX_ENTRIES and rounds >= 0 and scale > 0):
        raise ValueError(
            f"Needs a part, 1 to {MAX_ENTRIES} entries, rounds >= 0 and a scale > 0"
        )
    valid_df = _select_valid_vectors(vectors, carry)
    codebooks = _initialize_codebooks(valid_df, parts, entries, scale)
    n_centroids = codebooks.entries.shape[1]
    assignment = _AssignmentPass(codebooks, None, initial_bound_count(n_centroids))

    state = use_all_cores(valid_df, "vec_id")
    stale_states = []
    for _ in range(rounds if n_centroids else 0):
        state = save(assignment.apply(state))
        drop_materialized(*stale_states)
        assignment = assignment.next_round(state)
        stale_states = [state]
    codes = save(assignment.apply(state).drop("embedding", *_STATE_COLUMNS))
    drop_materialized(*stale_states)
    return QuantizationResult(assignment.codebooks, codes)


def with_group_errors(codes: DataFrame) -> DataFrame:
    """Add ``group_error``, the sum of ``error`` over all rows with the same ``carried`` values.

    Grouping is null-safe. The sum is null if it overflows 64 bits.
    """
    totals = save(
        aggregate_groups(codes, ["carried"], F.try_sum("error").alias("group_error"))
    )
    return skew_join_groups(codes, totals, ["carried"], "vec_id").drop(GROUP_ROWS)


@dataclass(frozen=True)
class _AssignmentPass:
    """One k-means assignment pass. Any saved bounds refer to the previous centroids, ``before``."""

    codebooks: Codebooks
    before: np.ndarray | None
    rivals: int

    def apply(self, state: DataFrame) -> DataFrame:
        passthrough_schema = state.drop("code", "error", *_STATE_COLUMNS).schema
        assignment_schema = StructType.fromDDL(
            ", ".join([_ENCODED_SCHEMA, *(f"{name} binary" for name in _STATE_COLUMNS)])
        )
        return state.mapInArrow(
            partial(self._assign, passthrough_schema.names),
            StructType([*passthrough_schema, *assignment_schema]),
        )

    def next_round(self, state: DataFrame) -> _AssignmentPass:
        """Return the next pass, with each centroid updated to its cluster's mean in ``state``."""
        centroids = self.codebooks.entries
        partial_sums = state.select("embedding", "code", "depths")
        partial_sums = partial_sums.mapInArrow(self._tally, "cell bigint, total bigint")
        totals = (
            partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
        )
        totals = totals.sort_by("cell")["total"].to_numpy()
        sums, counts, depth_counts = np.split(
            totals, [centroids.size, len(totals) - self.rivals - 2]
        )

        counts = counts.reshape(*centroids.shape[:2], 1)
        means = sums.reshape(centroids.shape) // np.maximum(counts, 1)
        updated_codebooks = replace(
            self.codebooks, entries=np.where(counts > 0, means, centroids)
        )
        if self.before is None:
            return _AssignmentPass(updated_codebooks, centroids, self.rivals)
        n_bounds = adapt_bound_count(depth_counts[:-1], centroids.shape[1])
        logger.info(
            "Parts by failed bounds: %s; keeping %d rivals",
            depth_counts.tolist(),
            n_bounds,
        )
        return _AssignmentPass(updated_codebooks, centroids, n_bounds)

    def _assign(
        self, passthrough_columns: list[str], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        centroids = self.codebooks.entries
        for batch in split_batches(_ROWS_PER_BATCH, batches):
            subvectors = self.codebooks.split(batch["embedding"])
            candidate_lists, depths = zip(*self._shortlists(subvectors, batch))
            candidate_ids = np.stack(
                [candidates.entries for candidates in candidate_lists], axis=1
            ).astype(np.uint8)
            bounds = np.stack(
                [compress_bounds(candidates.bounds) for candidates in candidate_lists],
                axis=1,
            )
            nearest_centroids = centroids[
                np.arange(len(centroids)), candidate_ids[:, :, 0]
            ]
            assignment_columns = {
                "code": pack_rows(candidate_ids[:, :, 0]),
                "error": squared_distances(subvectors, nearest_centroids).sum(axis=1),
                "rivals": pack_rows(candidate_ids[:, :, 1:]),
                "bounds": pack_rows(bounds),
                "depths": pack_rows(np.stack(depths, axis=1).astype(np.uint8)),
            }
            yield pa.record_batch(
                {name: batch[name] for name in passthrough_columns} | assignment_columns
            )

    def _shortlists(
        self, subvectors: np.ndarray, batch: pa.RecordBatch
    ) -> Iterator[tuple[CandidateLists, np.ndarray]]:
        """Yield the rows' updated candidate lists and failed bound counts for each subspace."""
        centroids = self.codebooks.entries
        if self.before is None:
            full_search_depths = np.full(len(batch), self.rivals + 1)
            for part, codebook in enumerate(centroids):
                yield CandidateLists.search(
                    subvectors[:, part], codebook, self.rivals
                ), full_search_depths
            return
        bounds = unpack_rows(batch["bounds"], np.uint16, len(centroids), -1)
        nearest_ids = unpack_rows(batch["code"], np.uint8, len(centroids), 1)
        runner_up_ids = unpack_rows(
            batch["rivals"], np.uint8, len(centroids), bounds.shape[2] - 1
        )
        candidate_ids = np.concatenate([nearest_ids, runner_up_ids], axis=2)
        for part, codebook in enumerate(centroids):
            candidates = CandidateLists(
                candidate_ids[:, part], decompress_bounds(bounds[:, part])
            ).shortened(self.rivals)
            yield candidates.follow(subvectors[:, part], self.before[part], codebook)

    def _tally(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partition's per-centroid sums and counts and depth histogram, keyed by ``cell``."""
        sums = np.zeros_like(self.codebooks.entries)
        counts = np.zeros(sums.shape[:2], np.int64)
        depth_counts = np.zeros(self.rivals + 2, np.int64)
        for batch in split_batches(_ROWS_PER_BATCH, batches):
            centroid_indices = np.arange(len(sums)), unpack_rows(
                batch["code"], np.uint8, len(sums)
            )
            np.add.at(sums, centroid_indices, self.codebooks.split(batch["embedding"]))
            np.add.at(counts, centroid_indices, 1)
            np.add.at(
                depth_counts, unpack_rows(batch["depths"], np.uint8, len(sums)), 1
            )
        totals = np.concatenate([sums.ravel(), counts.ravel(), depth_counts])
        yield pa.record_batch({"cell": np.arange(len(totals)), "total": totals})


def _select_valid_vectors(vectors: DataFrame, carry: Sequence[str]) -> DataFrame:
    passthrough_columns = [F.struct(*carry).alias("carried")] if carry else []
    return select_finite_vectors(vectors, *passthrough_columns)


def _get_max_dimensions_and_magnitude(df: DataFrame) -> tuple[int | None, float | None]:
    """Return the maximum number of dimensions and the maximum absolute component value."""
    magnitude = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    return df.agg(F.max(F.size("embedding")), F.max(magnitude)).first()


def _check_overflow(max_magnitude: float | None, scale: float, dimensions: int) -> None:
    if (max_magnitude or 0) * scale + 1 >= math.sqrt(2**63 / dimensions) / 2:
        raise ValueError(
            f"A component of size {max_magnitude} is too large for a scale of {scale}"
        )


def _initialize_codebooks(
    df: DataFrame, parts: int, entries: int, scale: float
) -> Codebooks:
    max_dim, max_magnitude = _get_max_dimensions_and_magnitude(df)
    subvector_dim = max(math.ceil((max_dim or 0) / parts), 1)
    _check_overflow(max_magnitude, scale, parts * subvector_dim)
    empty_codebooks = Codebooks(np.zeros((parts, 0, subvector_dim), np.int64), scale)
    seed_vectors = (
        df.select("vec_id", "embedding").orderBy("vec_id").limit(entries).toArrow()
    )
    return replace(
        empty_codebooks,
        entries=empty_codebooks.split(seed_vectors["embedding"])
        .transpose(1, 0, 2)
        .copy(),
    )
