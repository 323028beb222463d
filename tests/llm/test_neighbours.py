"""Nearest-neighbour search with one-bit quantization has high recall against brute force."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricelens.llm import neighbours, queries
from pricelens.llm.neighbours import RoutedSearch, SearchOptions, build_index, search
from pricelens.llm.one_bit_codes import OneBitQuantizer
from pricelens.llm.vectors import normalize
from tests.llm.support import embeddings, collect_records
from tests.support.compare import collect_sorted_rows


def recall(results: list[dict], matrix: np.ndarray, query_ids: range, k: int) -> float:
    """Return recall@k, asserting exact scores and ordered ranks. IDs index rows of ``matrix``."""
    hits = 0
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).sum(axis=1)
        scores[query_id] = -math.inf
        top_k = sorted(
            (row for row in results if row["query_id"] == query_id),
            key=lambda r: r["rank"],
        )
        ids = [row["vec_id"] for row in top_k]
        assert [row["rank"] for row in top_k] == list(range(1, k + 1))
        assert [row["score"] for row in top_k] == pytest.approx(scores[ids], rel=1e-12)
        assert ids == sorted(ids, key=lambda vec_id: (-scores[vec_id], vec_id))
        hits += len({*ids} & {*np.argsort(-scores, kind="stable")[:k]})
    return hits / (k * len(query_ids))


def test_estimates_are_unbiased_with_calibrated_standard_errors():
    rng = np.random.default_rng(0)
    data = rng.normal(3, 1, (2_000, 100))
    query_vectors = normalize(rng.normal(1, 1, (20, 100)))[0]
    quantizer = OneBitQuantizer.random(100, 128, seed=1)
    centroid = data.mean(axis=0)
    codes = quantizer.encode(data, np.broadcast_to(centroid, data.shape))
    estimates, std_errors = quantizer.estimate(query_vectors, centroid, codes)
    z_scores = (estimates - query_vectors @ data.T) / std_errors
    assert {len(code) for code in codes["code"].to_pylist()} == {16}
    assert abs(z_scores.mean()) < 0.05 and z_scores.std() == pytest.approx(1, abs=0.1)


def test_recall_on_sample_embeddings(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/embeddings.parquet").sort_by("vec_id")
    matrix = np.array(table["embedding"].to_pylist())
    results = collect_records(queries.nearest_vectors(spark, medium_dir))
    assert recall(results, matrix, range(0, len(matrix), 20), 20) >= 0.98


def test_recall_across_many_tiles_with_varying_norms_and_duplicates(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_MAX_SHARD_ROWS", 50)
    monkeypatch.setattr(neighbours, "_MAX_BLOCK_ROWS", 100)
    monkeypatch.setattr(neighbours, "_MAX_BROADCAST_COMPONENTS", 0)
    rng = np.random.default_rng(2)
    matrix = rng.normal(0.3, 1, (1_500, 24)) * rng.lognormal(0, 0.5, (1_500, 1))
    matrix[::3] = 2 * matrix[0]
    matrix = matrix.astype(np.float32).astype(float)
    df = embeddings(spark, enumerate(matrix))
    results = collect_records(
        search(build_index(df), df.filter(F.col("vec_id") % 5 == 0), k=5)
    )
    assert recall(results, matrix, range(0, 1_500, 5), 5) >= 0.98


@pytest.mark.parametrize(
    "crowd", [0, 3_000], ids=["even topics", "a crowd of near copies"]
)
def test_scans_and_reranks_few_candidates_on_clustered_vectors(spark, crowd):
    rng = np.random.default_rng(4)
    matrix = rng.normal(size=(60, 32))[rng.integers(60, size=9_000)]
    matrix += rng.normal(0, 0.4, matrix.shape)
    matrix[:crowd] = matrix[0] + rng.normal(0, 0.001, (crowd, 32))
    matrix = normalize(matrix)[0].astype(np.float32).astype(float)
    df = embeddings(spark, enumerate(matrix))
    query_df = df.filter(F.col("vec_id") % 30 == 0)

    routed_search = RoutedSearch(
        build_index(df), query_df, SearchOptions(k=10, trial_queries=100)
    )
    candidates = routed_search.shortlist()
    assert (
        routed_search.effort < 0.05 * len(matrix) + crowd
        and candidates.count() < 300 * 40
    )
    assert (
        recall(
            collect_records(routed_search.rerank(candidates)),
            matrix,
            range(0, 9_000, 30),
            10,
        )
        >= 0.95
    )


def test_external_queries_can_match_vectors_with_same_id(spark):
    index = build_index(embeddings(spark, [(1, [1, 0]), (2, [0, 2])]))
    results = search(index, embeddings(spark, [(1, [3, 1, 9])]), k=1, skip_own_id=False)
    assert collect_sorted_rows(results) == [(1, 1, 1, 3.0)]


def test_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (1, [1, 0]),
        (3, [2, 1]),
        (2, [2, 5]),
        (2, [2, 5]),
        (4, [-1]),
        (5, [0, 1]),
        (5, [3, 0]),
    ]
    rows += [
        (6, None),
        (7, [0, 0]),
        (8, [1, None]),
        (9, [math.nan, 1]),
        (10, [1, -math.inf]),
    ]
    df = embeddings(spark, [*rows, (11, []), (None, [9, 9])])
    results = search(build_index(df), df.filter(~F.col("vec_id").between(2, 5)))
    assert collect_sorted_rows(results) == [
        (1, 1, 5, 3.0),
        (1, 2, 2, 2.0),
        (1, 3, 3, 2.0),
        (1, 4, 4, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    df = embeddings(spark, rows)
    assert search(build_index(df), df).count() == 0
