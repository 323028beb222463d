"""Approximate inner product search over an inverted file (IVF) index with one-bit quantization.

1. Assign each vector to its nearest centroid's inverted list and quantize its rotated residual.
2. Run a brute-force search for a sample of queries. The lists containing their true neighbours
   calibrate the probe depth needed for the target recall, however clustered the data is.
3. Route each query to the shards that hold its probed lists, and scan the codes there.
4. Prune candidates by their error bounds and join only the rest to their original vectors.

Each scan task receives a bounded number of codes and queries, and no original index vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.batches import (
    lengths_to_bounds,
    pack_binary,
    row_indices,
    run_bounds,
    unpack_binary,
)
from pricelens.llm.inverted_lists import (
    MAX_LISTS,
    QueryRouter,
    fit_centroids,
    nearest_centroids,
    rows_per_batch,
)
from pricelens.llm.one_bit_codes import CODE_SCHEMA, OneBitQuantizer, TopKCandidates
from pricelens.llm.steps import GROUP_ROWS, broadcast_if_small, save, aggregate_groups
from pricelens.llm.vectors import (
    as_matrix,
    split_batches,
    select_finite_vectors,
    normalize,
)
from pricelens.operators.skew import salted_join, repartition_for_parallelism
from pricelens.sources.scratch import drop_materialized

# Size limits for a tile, which pairs one shard of codes with one block of queries.
_MAX_SHARD_ROWS = 131_072
_MAX_BLOCK_ROWS = 8_192
_CODES_PER_BATCH = 256
_SAMPLES_PER_LIST = 32
_MAX_BROADCAST_COMPONENTS = 1 << 22


@dataclass(frozen=True)
class VectorIndex:
    """IVF index. ``entries`` has ``vec_id``, ``embedding``, ``list_id`` and ``CODE_SCHEMA`` columns."""

    centroids: np.ndarray
    quantizer: OneBitQuantizer
    entries: DataFrame


@dataclass(frozen=True)
class SearchOptions:
    """Search parameters that control the result size and the trade-off between recall and cost.

    Queries probe enough lists to reach the target ``recall`` on a sample of up to
    ``trial_queries`` queries. An inner product is assumed to lie within ``confidence`` standard
    errors of its estimate; at 1.25, under 1% of the neighbours in the probed lists are missed.
    """

    k: int = 20
    skip_own_id: bool = True
    recall: float = 0.99
    trial_queries: int = 256
    confidence: float = 1.25

    def __post_init__(self) -> None:
        if (
            min(self.k, self.trial_queries) < 1
            or not 0 < self.recall <= 1
            or self.confidence <= 0
        ):
            raise ValueError("All options must be above 0, and recall at most 1")


def build_index(
    vectors: DataFrame,
    min_bits: int = 512,
    max_sample_rows: int = 131_072,
    seed: int = 0,
) -> VectorIndex:
    """Index each row's ``embedding`` by ``vec_id``, using at least one bit per dimension.

    Centroids are fitted on at most ``max_sample_rows`` rows, sampled by ID hash. The number of
    centroids is four times the square root of the row count, capped at one per 32 sampled rows.

    Vectors that are null or zero, contain a null or non-finite component, or have no ID are
    dropped. Duplicate IDs keep the greatest vector. Short vectors are zero-padded.
    Other columns are ignored.
    """
    valid_df = _filter_valid_vectors(vectors)
    n_rows, dimensions = valid_df.agg(F.count("*"), F.max(F.size("embedding"))).first()
    max_lists_for_sample = min(n_rows, max_sample_rows) // _SAMPLES_PER_LIST
    n_lists = max(min(4 * math.isqrt(n_rows), max_lists_for_sample, MAX_LISTS), 1)
    sample = _sample_vectors(
        valid_df, n_rows, min(n_lists * _SAMPLES_PER_LIST, max_sample_rows)
    )
    sample = as_matrix(sample["embedding"], dimensions) if n_rows else np.zeros((1, 1))
    centroids = fit_centroids(sample, n_lists, seed)
    quantizer = OneBitQuantizer.random(centroids.shape[1], min_bits, seed)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(rows_per_batch(centroids), batches):
            matrix = as_matrix(batch["embedding"], dimensions)
            list_ids = nearest_centroids(matrix, centroids)
            codes = quantizer.encode(matrix, centroids[list_ids])
            names = [*batch.column_names, "list_id", *codes.column_names]
            yield pa.record_batch([*batch.columns, list_ids, *codes.columns], names)

    entries = valid_df.mapInArrow(
        encode_batches, f"{valid_df.schema.toDDL()}, list_id bigint, {CODE_SCHEMA}"
    )
    return VectorIndex(centroids, quantizer, save(entries))


def search(index: VectorIndex, queries: DataFrame, **options) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank``, ``vec_id``, ``score``.

    See ``SearchOptions`` for ``options``. Scores are exact, in double precision, and ties are
    broken by the smaller ID. Queries follow the same validation rules as indexed rows. A query
    with fewer than ``k`` candidates returns all of them, and one with none returns no rows.
    """
    routed_search = RoutedSearch(index, queries, SearchOptions(**options))
    return routed_search.rerank(routed_search.shortlist())


class RoutedSearch:
    """Candidate generation and reranking. Each query probes lists until it exceeds ``effort`` codes."""

    def __init__(self, index: VectorIndex, queries: DataFrame, options: SearchOptions):
        self._index = index
        self._options = options
        self._queries = save(_filter_valid_vectors(queries))
        query_stats = self._queries.agg(
            F.count("*"), F.zeroifnull(F.sum(F.size("embedding")))
        )
        self._n_queries, self._n_components = query_stats.first()
        self._codes = save(_contenders(index.entries, options.k + options.skip_own_id))
        self._router = self._measure_lists()
        self.effort = self._calibrate()

    def shortlist(self) -> DataFrame:
        """Return the ``(query_id, vec_id)`` candidates to rerank, pruned by their error bounds."""
        centroids = self._index.centroids
        quantizer = self._index.quantizer
        options = self._options
        route = partial(_route_queries, self._router, self.effort)
        schema = f"{self._queries.schema.toDDL()}, shard bigint, lists binary"
        routed_queries = save(self._queries.mapInArrow(route, schema))

        # Mitigate skew by replicating hot shards and hashing their queries across the replicas.
        n_blocks = F.ceil(
            F.count("*") / self._side_rows(self._n_queries, _MAX_BLOCK_ROWS)
        )
        block_counts = save(
            routed_queries.groupBy("shard").agg(n_blocks.alias("blocks"))
        )
        block_lookup = broadcast_if_small(block_counts)

        def partition_by_tile(df: DataFrame, block: Column) -> DataFrame:
            tiled_df = df.join(block_lookup, "shard").withColumn("block", block)
            return repartition_for_parallelism(
                tiled_df.drop("blocks"), "shard", "block"
            )

        def scan(asked: pa.Table, codes: pa.Table) -> pa.Table:
            return _scan_tile(centroids, quantizer, options, asked, codes)

        query_tiles = partition_by_tile(
            routed_queries, F.pmod(F.xxhash64("vec_id"), "blocks")
        )
        code_tiles = partition_by_tile(
            self._sharded_codes(), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
        lower_bound_window = Window.partitionBy("query_id").orderBy(F.desc("floor"))
        threshold = F.coalesce(
            F.nth_value("floor", options.k).over(lower_bound_window), "floor"
        )
        pairs = save(
            query_tiles.groupBy("shard", "block")
            .cogroup(code_tiles.groupBy("shard", "block"))
            .applyInArrow(
                scan, "query_id bigint, vec_id bigint, floor double, ceiling double"
            )
            .withColumn("bar", threshold)
            .filter(F.col("ceiling") >= F.col("bar"))
            .select("query_id", "vec_id")
        )
        drop_materialized(routed_queries, block_counts)
        return pairs

    def rerank(self, pairs: DataFrame) -> DataFrame:
        """Score candidate pairs on their original vectors and keep the top ``k`` per query.

        Small query sets are broadcast. Otherwise, pairs and their vectors are shuffled by query ID.
        """
        queries = self._queries.toDF("query_id", "query")
        if self._n_components <= _MAX_BROADCAST_COMPONENTS:
            queries = F.broadcast(queries)
        vectors = self._index.entries.select("vec_id", "embedding")
        products = F.zip_with("query", "embedding", lambda x, y: x.cast("double") * y)
        score = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + F.zeroifnull(x))
        scored_df = salted_join(pairs, vectors, ["vec_id"]).join(queries, "query_id")
        ranked_df = _select_top_k(
            scored_df.select("query_id", "vec_id", score.alias("score")),
            self._options.k,
        )
        return ranked_df.select("query_id", "rank", "vec_id", "score")

    def _measure_lists(self) -> QueryRouter:
        centroids = self._index.centroids
        n_bits = self._index.quantizer.rotation.shape[1]
        # On average, a rotated residual's squared norm is 2 / pi times that of its scaled signs.
        variance = F.avg(F.col("scale") ** 2) * (
            2 / math.pi * n_bits / centroids.shape[1]
        )
        stddev_col = F.sqrt(variance).cast("float").alias("spread")
        list_stats = aggregate_groups(self._codes, ["list_id"], stddev_col).toArrow()
        sizes = np.zeros(len(centroids), np.int64)
        stddevs = np.zeros(len(centroids))
        list_ids = list_stats["list_id"].to_numpy()
        sizes[list_ids], stddevs[list_ids] = (
            list_stats[GROUP_ROWS].to_numpy(),
            list_stats["spread"].to_numpy(),
        )
        return QueryRouter(
            centroids, sizes, stddevs, self._side_rows(sizes.sum(), _MAX_SHARD_ROWS)
        )

    def _calibrate(self) -> int:
        router, options = self._router, self._options
        sample = _sample_vectors(self._queries, self._n_queries, options.trial_queries)
        ids = sample["vec_id"].to_numpy()
        matrix = as_matrix(sample["embedding"], router.centroids.shape[1])
        vectors = self._index.entries.select("vec_id", "embedding", "list_id")
        search_exact = partial(_find_exact_neighbours, ids, matrix, options)
        candidates = vectors.mapInArrow(
            search_exact, "query_id long, vec_id long, score double, list long"
        )
        ground_truth = _select_top_k(candidates, options.k).toArrow()
        query_indices = ground_truth["query_id"].to_numpy()
        list_ids = ground_truth["list"].to_numpy()
        scan_counts = router.scanned_before(matrix)[query_indices, list_ids]
        scan_budget = (
            np.quantile(scan_counts, options.recall, method="higher")
            if len(ground_truth)
            else 0
        )
        return max(int(scan_budget), options.k)

    def _sharded_codes(self) -> DataFrame:
        """Assign each code a shard by hashing its ID to a position in its list's row range."""
        sizes = self._router.sizes
        list_ranges = {
            "list_id": np.arange(len(sizes)),
            "start": lengths_to_bounds(sizes)[:-1],
            "size": sizes,
        }
        list_ranges = self._codes.sparkSession.createDataFrame(pa.table(list_ranges))
        position = F.col("start") + F.pmod(F.xxhash64("vec_id"), "size")
        joined_df = self._codes.join(F.broadcast(list_ranges), "list_id")
        shard = F.floor(position / self._router.shard_rows)
        return joined_df.withColumn("shard", shard).drop("start", "size")

    def _side_rows(self, n_rows: int, most: int) -> int:
        """Return the row count for one side of a tile, so small searches still get a tile per core."""
        n_splits = math.ceil(
            math.sqrt(self._codes.sparkSession.sparkContext.defaultParallelism)
        )
        return min(int(n_rows) // n_splits + 1, most)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return select_finite_vectors(
        vectors.filter(F.exists("embedding", lambda value: value != 0))
    )


def _sample_vectors(vectors: DataFrame, n_rows: int, sample_size: int) -> pa.Table:
    """Sample up to ``sample_size`` of ``n_rows`` rows deterministically, regardless of partitioning."""
    sample_key = F.pmod(F.xxhash64("vec_id", F.lit("draw")), F.lit(max(n_rows, 1)))
    return (
        vectors.filter(sample_key < 2 * sample_size + 64)
        .orderBy(sample_key, "vec_id")
        .limit(sample_size)
        .toArrow()
    )


def _contenders(entries: DataFrame, max_duplicates: int) -> DataFrame:
    """Return the codes eligible for the top k. Duplicate vectors tie, so keep only the smallest IDs."""
    dedup_window = Window.partitionBy("digest", "scale", "lean").orderBy("vec_id")
    codes = entries.withColumn("digest", F.xxhash64("embedding")).drop("embedding")
    ranked_df = codes.withColumn("copy_no", F.row_number().over(dedup_window))
    return ranked_df.filter(F.col("copy_no") <= max_duplicates).drop(
        "digest", "copy_no"
    )


def _select_top_k(scored_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored_df.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _find_exact_neighbours(
    ids: np.ndarray,
    queries: np.ndarray,
    options: SearchOptions,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a superset of each query's top k in a partition. ``query_id`` indexes ``queries``."""
    top_scores = np.full((len(queries), options.k), -np.inf)
    for batch in split_batches(rows_per_batch(queries), batches):
        batch = batch.sort_by("vec_id")
        scores = queries @ as_matrix(batch["embedding"], queries.shape[1]).T
        if options.skip_own_id:
            scores[ids[:, None] == batch["vec_id"].to_numpy()] = -np.inf
        top_scores = np.partition(np.hstack([top_scores, scores]), -options.k, axis=1)[
            :, -options.k :
        ]
        is_tied = (scores == top_scores[:, :1]) & (scores > -np.inf)
        is_candidate = (scores > top_scores[:, :1]) | (
            is_tied & (is_tied.cumsum(axis=1) <= options.k)
        )
        query_indices, vector_indices = np.nonzero(is_candidate)
        yield pa.record_batch(
            {
                "query_id": query_indices,
                "vec_id": batch["vec_id"].take(vector_indices),
                "score": scores[query_indices, vector_indices],
                "list": batch["list_id"].take(vector_indices),
            }
        )


def _route_queries(
    router: QueryRouter, effort: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and target shard, with the lists to probe in that shard."""
    for batch in split_batches(rows_per_batch(router.centroids), batches):
        queries = as_matrix(batch["embedding"], router.centroids.shape[1])
        query_indices, shards, list_ids, bounds = router.route(queries, effort)
        routed_queries = batch.take(query_indices).append_column(
            "shard", pa.array(shards)
        )
        yield routed_queries.append_column(
            "lists", pack_binary(list_ids.astype(np.uint16), bounds)
        )


def _scan_tile(
    centroids: np.ndarray,
    quantizer: OneBitQuantizer,
    options: SearchOptions,
    asked: pa.Table,
    codes: pa.Table,
) -> pa.Table:
    query_ids = asked["vec_id"].to_numpy()
    unit_queries = normalize(as_matrix(asked["embedding"], centroids.shape[1]))[0]
    probed_lists, bounds = unpack_binary(asked["lists"], np.uint16)
    order = np.argsort(probed_lists, kind="stable")
    queries_by_list = row_indices(np.diff(bounds))[order]
    query_bounds = lengths_to_bounds(
        np.bincount(probed_lists, minlength=len(centroids))
    )

    codes = codes.sort_by("list_id")
    vec_ids = codes["vec_id"].to_numpy()
    list_ids = codes["list_id"].to_numpy()
    candidates = TopKCandidates(len(asked), options.k)
    for start, stop in pairwise(
        run_bounds(list_ids, np.arange(len(list_ids)) // _CODES_PER_BATCH)
    ):
        query_indices = queries_by_list[
            query_bounds[list_ids[start]] : query_bounds[list_ids[start] + 1]
        ]
        if not len(query_indices):
            continue
        centroid = centroids[list_ids[start]]
        code_batch = codes.slice(start, stop - start)
        estimates, errors = quantizer.estimate(
            unit_queries[query_indices], centroid, code_batch
        )
        if options.skip_own_id:
            estimates[query_ids[query_indices, None] == vec_ids[start:stop]] = np.nan
        candidates.offer(
            query_indices, vec_ids[start:stop], estimates, options.confidence * errors
        )
    query_indices, *candidate_columns = candidates.remaining()
    return pa.table(
        [query_ids[query_indices], *candidate_columns],
        ["query_id", "vec_id", "floor", "ceiling"],
    )
