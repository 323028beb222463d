"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020).

Each iteration merges every node into a neighbour chosen by a new random ranking. This removes a
constant fraction of the nodes on average, so even a long chain converges in a logarithmic number
of iterations, each over a smaller table than the last.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.skew import salted_join
from pricelens.sources.scratch import materialize


def connected_components(edges: DataFrame, edges_per_task: int = 250_000) -> DataFrame:
    """Label each ``node`` linked to another node with a representative of its ``component``.

    ``edges`` has two columns of the same type, string or integer. Each task fully contracts about
    ``edges_per_task`` edges at a time in memory, which avoids a long tail of small iterations.
    """
    edges = _normalize_edges(edges.toDF("a", "b"))
    mappings = []
    while edge_count := edges.count():
        num_tasks = math.ceil(edge_count / edges_per_task)
        mapping = materialize(
            _choose_representatives(
                edges.coalesce(num_tasks), len(mappings), edges_per_task
            )
        )
        mappings.append(mapping)
        if num_tasks == 1:
            break
        for side in ("a", "b"):
            joined = salted_join(
                edges, mapping.toDF(side, "leader"), [side], max_rows=edge_count
            )
            edges = joined.drop(side).withColumnRenamed("leader", side)
        edges = _normalize_edges(edges)
    if not mappings:
        return edges.toDF("node", "component")
    labels = mappings.pop()
    for mapping in reversed(mappings):
        resolved = salted_join(
            mapping, labels.toDF("leader", "component"), ["leader"], "left"
        )
        labels = materialize(
            resolved.select("node", F.coalesce("component", "leader").alias("label"))
        )
    return labels.toDF("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(ordered.filter(F.col("a") != F.col("b")).distinct())


def _choose_representatives(
    edges: DataFrame, seed: int, edges_per_task: int
) -> DataFrame:
    """Map each ``node`` to a representative (``leader``) in the same component.

    The representative's rank is no greater than that of the node or any of its neighbours.
    """

    def find_local_components(chunk: pa.Table) -> list[pa.RecordBatch]:
        endpoints = [
            pa.table({"rank": chunk[f"rank_{side}"], "node": chunk[side]})
            for side in "ab"
        ]
        nodes = (
            pa.concat_tables(endpoints)
            .group_by(["rank", "node"], use_threads=False)
            .aggregate([])
        )
        nodes = nodes.sort_by([("rank", "ascending"), ("node", "ascending")])
        a, b = (pc.index_in(chunk[side], nodes["node"]).to_numpy() for side in "ab")
        parents = np.arange(nodes.num_rows)
        while len(a):
            np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(grandparents := parents[parents], parents):
                parents = grandparents
            a, b = parents[a], parents[b]
            a, b = a[a != b], b[a != b]
        roots = nodes.take(parents)
        labels = {"node": nodes["node"], "rank": roots["rank"], "leader": roots["node"]}
        return pa.table(labels).to_batches()

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield from find_local_components(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield from find_local_components(pa.Table.from_batches(buffer))

    node_type = edges.schema["a"].dataType.simpleString()
    ranks = (F.xxhash64(F.lit(seed), side).alias(f"rank_{side}") for side in ("a", "b"))
    return (
        edges.select("a", "b", *ranks)
        .mapInArrow(
            contract_partition, f"node {node_type}, rank bigint, leader {node_type}"
        )
        .groupBy("node")
        .agg(F.min(F.struct("rank", "leader"))["leader"].alias("leader"))
    )
