"""Product quantization with adaptive bounds exactly matches brute-force k-means."""

import hashlib
import logging
import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from pricelens.llm import queries
from pricelens.llm.adaptive_bounds import (
    CandidateLists,
    adapt_bound_count,
    compress_bounds,
    decompress_bounds,
)
from pricelens.llm.vector_codes import QuantizationResult, compress, with_group_errors
from tests.llm.support import embeddings
from tests.support.compare import collect_sorted_rows


def reference_compression(
    vectors: dict[int, list[float]],
    n_subspaces: int,
    n_centroids: int,
    n_iterations: int,
) -> tuple[list[tuple], list]:
    """Return ``(id, code, error)`` rows and the codebooks, using pure-Python k-means."""
    ids = sorted(vectors)
    sub_dim = math.ceil(max(map(len, vectors.values())) / n_subspaces)
    scaled = [
        [math.floor(256 * float(np.float32(x))) for x in vectors[vec_id]]
        for vec_id in ids
    ]
    scaled = [values + [0] * (n_subspaces * sub_dim - len(values)) for values in scaled]

    def find_nearest_centroid(
        point: list[int], codebook: list[list[int]]
    ) -> tuple[int, int]:
        sq_distances = [
            sum((a - b) ** 2 for a, b in zip(point, centroid)) for centroid in codebook
        ]
        return sq_distances.index(min(sq_distances)), min(sq_distances)

    codebooks, assignments = [], []
    for subspace in range(n_subspaces):
        points = [
            values[subspace * sub_dim : (subspace + 1) * sub_dim] for values in scaled
        ]
        codebook = points[:n_centroids]
        for _ in range(n_iterations):
            clusters = [[] for _ in codebook]
            for point in points:
                clusters[find_nearest_centroid(point, codebook)[0]].append(point)
            codebook = [
                [sum(column) // len(cluster) for column in zip(*cluster)] or centroid
                for centroid, cluster in zip(codebook, clusters)
            ]
        codebooks.append(codebook)
        assignments.append([find_nearest_centroid(point, codebook) for point in points])
    per_vector = (zip(*vector_assignments) for vector_assignments in zip(*assignments))
    return [
        (vec_id, bytes(code), sum(errors))
        for vec_id, (code, errors) in zip(ids, per_vector)
    ], codebooks


def random_vectors(
    count: int, dimensions: int, levels: int | None = None
) -> dict[int, list]:
    """Generate random vectors by ID. Few ``levels`` yield many distance ties and duplicates."""
    rng = np.random.default_rng(count)
    shape = (count, dimensions)
    values = (
        rng.normal(size=shape)
        if levels is None
        else rng.integers(-1, levels, shape) / 256
    )
    return dict(zip(rng.permutation(3 * count)[:count].tolist(), values.tolist()))


@settings(deadline=None, max_examples=60)
@given(st.integers(0, 10**6), st.integers(1, 12), st.sampled_from([2, 50, 10**8]))
def test_bounds_and_assignments_stay_correct_after_centroid_updates(
    seed, n_centroids, scale
):
    rng = np.random.default_rng(seed)
    points = rng.integers(-scale, scale, (80, 3))
    codebook = rng.integers(-scale, scale, (n_centroids, 3))
    candidates = CandidateLists.search(points, codebook, rivals=n_centroids - 1)
    for n_bounds in sorted(rng.integers(n_centroids, size=5), reverse=True):
        shifts = rng.integers(-1, 2, codebook.shape) * rng.integers(
            scale // 4 + 2, size=(n_centroids, 1)
        )
        old_codebook = codebook
        codebook = codebook + shifts
        restored = CandidateLists(
            candidates.entries, decompress_bounds(compress_bounds(candidates.bounds))
        )
        candidates, _ = restored.shortened(n_bounds).follow(
            points, old_codebook, codebook
        )

        sq_distances = ((points[:, None] - codebook) ** 2).sum(axis=2)
        assert np.array_equal(candidates.entries[:, 0], sq_distances.argmin(axis=1))
        assert np.all(candidates.bounds[:, :-1] <= candidates.bounds[:, 1:])
        remaining_distances = np.sqrt(sq_distances)
        for centroid_ids, bound in zip(candidates.entries.T, candidates.bounds.T):
            remaining_distances[np.arange(len(points)), centroid_ids] = np.inf
            assert np.all(bound <= remaining_distances.min(axis=1))


def test_small_centroid_shifts_need_few_distance_computations():
    rng = np.random.default_rng(0)
    points = rng.integers(-500, 500, (2000, 4))
    old_codebook = rng.integers(-500, 500, (64, 4))
    new_codebook = old_codebook + rng.integers(-5, 6, old_codebook.shape)
    _, depths = CandidateLists.search(points, old_codebook, 16).follow(
        points, old_codebook, new_codebook
    )
    assert depths.max() <= 16 and depths.mean() < 0.5


@pytest.mark.parametrize(
    ("depth_counts", "rivals"),
    [
        ([100] + [0] * 16, 8),
        ([50] + [5] * 10 + [0] * 6, 10),
        ([1] * 17, 16),
        ([9, 0, 0], 2),
    ],
)
def test_bound_count_adapts_to_search_depths(depth_counts, rivals):
    assert adapt_bound_count(np.array(depth_counts), 64) == rivals


@pytest.mark.parametrize(
    ("vectors", "parts", "entries", "rounds"),
    [
        (random_vectors(300, 6, levels=3), 2, 16, 2),
        (random_vectors(40, 7), 3, 64, 1),
        (random_vectors(30, 4), 4, 1, 2),
        (random_vectors(300, 2), 1, 256, 0),
    ],
    ids=["ties", "few vectors", "one entry", "no rounds"],
)
def test_codes_match_reference_k_means(spark, vectors, parts, entries, rounds):
    result = compress(embeddings(spark, vectors.items()), parts, entries, rounds)
    expected = reference_compression(vectors, parts, entries, rounds)
    assert (
        collect_sorted_rows(result.codes),
        result.codebooks.entries.tolist(),
    ) == expected


def test_bound_count_shrinks_over_iterations_without_changing_codes(spark, caplog):
    vectors = random_vectors(500, 6)
    with caplog.at_level(logging.INFO, "pricelens.llm.vector_codes"):
        result = compress(
            embeddings(spark, vectors.items()), parts=2, entries=32, rounds=5
        )
    assert caplog.messages[-1].endswith("keeping 4 rivals")
    assert (
        collect_sorted_rows(result.codes) == reference_compression(vectors, 2, 32, 5)[0]
    )


def test_edge_case_rows_and_null_groups(spark):
    valid_vectors = {
        -3: [0.0, 0.0],
        1: [],
        2: [-0.001],
        4: [9.0, -7.5, 3e5],
        5: [0.5, 0.25],
        6: [1.0],
    }
    invalid_rows = [
        (7, None),
        (8, [1.0, None]),
        (9, [math.nan]),
        (10, [-math.inf]),
        (None, [1.0]),
    ]
    topics = {-3: "a", 1: "a", 2: "b"}
    rows = [
        (vec_id, vector, topics.get(vec_id)) for vec_id, vector in valid_vectors.items()
    ]
    rows += [*invalid_rows, (5, [0.25, 0.5]), (6, [1.0])]
    result = compress(
        embeddings(spark, rows), parts=2, entries=2, carry=["topic", "error"]
    )

    expected = reference_compression(valid_vectors, 2, 2, 2)[0]
    group_errors = Counter()
    for vec_id, _, error in expected:
        group_errors[topics.get(vec_id)] += error
    assert collect_sorted_rows(
        with_group_errors(result.codes), "vec_id", "code", "error", "group_error"
    ) == [(*row, group_errors[topics.get(row[0])]) for row in expected]


def test_decodes_within_quantization_step_when_every_vector_is_a_centroid(spark):
    vectors = random_vectors(20, 8)
    result = compress(embeddings(spark, vectors.items()), parts=4, rounds=0)
    decoded = collect_sorted_rows(
        result.codes.select("vec_id", result.codebooks.decoded(F.col("code")))
    )
    assert all(
        vector == pytest.approx(vectors[vec_id], abs=0.51 / 256)
        for vec_id, vector in decoded
    )


def test_rejects_components_that_would_overflow(spark):
    with pytest.raises(ValueError, match="too large"):
        compress(embeddings(spark, [(1, [-1e30])]))


def test_empty_input_returns_no_codes(spark):
    result = compress(embeddings(spark, []), carry=["topic"])
    assert (
        collect_sorted_rows(with_group_errors(result.codes)) == []
        and result.codebooks.entries.size == 0
    )


def test_compressed_vectors_query_matches_reference_k_means(spark, small_dir):
    rows = pq.read_table(f"{small_dir}/embeddings.parquet").to_pylist()
    labels = {row["vec_id"]: row["label"] for row in rows}
    group_errors = Counter()
    codes, codebooks = reference_compression(
        {row["vec_id"]: row["embedding"] for row in rows}, 16, 64, 2
    )
    for vec_id, _, error in codes:
        group_errors[labels[vec_id]] += error
    serialized = ",".join(
        str(value)
        for codebook in codebooks
        for centroid in codebook
        for value in centroid
    )
    digest = hashlib.sha256(serialized.encode()).hexdigest()
    assert collect_sorted_rows(queries.compressed_vectors(spark, small_dir)) == [
        (vec_id, code.hex(), error, group_errors[labels[vec_id]], digest)
        for vec_id, code, error in codes
    ]


def test_saved_result_decodes_codes_and_encodes_new_vectors(spark, tmp_path):
    fitted = compress(
        embeddings(spark, random_vectors(60, 4).items()), 2, entries=8, rounds=1
    )
    fitted.write(str(tmp_path))
    loaded = QuantizationResult.read(spark, str(tmp_path))
    assert collect_sorted_rows(loaded.codes) == collect_sorted_rows(fitted.codes)
    assert (loaded.codebooks.sha256(), loaded.codebooks.scale) == (
        fitted.codebooks.sha256(),
        256,
    )

    new_rows = sorted(random_vectors(50, 4).items())
    points = np.floor(256 * np.float32([vector for _, vector in new_rows])).astype(int)
    sq_distances = ((points.reshape(-1, 2, 1, 2) - loaded.codebooks.entries) ** 2).sum(
        axis=3
    )
    encoded = loaded.codebooks.encode(
        embeddings(spark, [*new_rows, (-1, None), (-2, [math.nan] * 4)])
    )
    assert collect_sorted_rows(encoded) == [
        (
            vec_id,
            bytes(distance_table.argmin(axis=1).tolist()),
            distance_table.min(axis=1).sum(),
        )
        for (vec_id, _), distance_table in zip(new_rows, sq_distances)
    ]

    code = F.when(F.col("id") == 1, F.lit(bytes(2)))
    first_centroids = ((loaded.codebooks.entries[:, 0].ravel() + 0.5) / 256).tolist()
    decoded = spark.range(2).select("id", loaded.codebooks.decoded(code))
    assert collect_sorted_rows(decoded) == [(0, None), (1, first_centroids)]

    for invalid_vector, message in (
        ([0.0] * 5, "not fitted"),
        ([1e30] * 4, "too large"),
    ):
        with pytest.raises(ValueError, match=message):
            loaded.codebooks.encode(embeddings(spark, [(1, invalid_vector)]))


def test_saved_result_allows_empty_input_but_rejects_overwrite_and_incomplete_write(
    spark, tmp_path
):
    empty = compress(embeddings(spark, []))
    empty.write(str(tmp_path))
    loaded = QuantizationResult.read(spark, str(tmp_path))
    assert (
        collect_sorted_rows(loaded.codes)
        == collect_sorted_rows(loaded.codebooks.encode(embeddings(spark, [])))
        == []
    )
    with pytest.raises(ValueError, match="not fitted"):
        loaded.codebooks.encode(embeddings(spark, [(1, [0.5])]))
    with pytest.raises(AnalysisException):
        empty.write(str(tmp_path))
    (tmp_path / "codebooks/_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError):
        QuantizationResult.read(spark, str(tmp_path))
