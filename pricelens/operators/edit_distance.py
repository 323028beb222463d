"""Exact edit-distance join (distance <= 2) that uses blocking to avoid a cross join.

Each reference string is split into segments. Two edits affect at most two segments, so a matching
string contains all the others unchanged. Each choice of two wildcard ("free") segments therefore
defines a bucket, and matching strings share at least one bucket. Buckets with too many queries are
split recursively on their free segments.
"""

import itertools
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.operators.skew import repartition_for_parallelism
from pricelens.sources.scratch import materialize

MAX_DISTANCE = 2
_SEGMENTS = 6
_FREE_SEGMENTS = list(itertools.combinations(range(_SEGMENTS), 2))
# Possible length differences of a query's two free segments, relative to the reference string.
_LENGTH_DELTAS = [
    deltas
    for deltas in itertools.product(range(-MAX_DISTANCE, MAX_DISTANCE + 1), repeat=2)
    if sum(map(abs, deltas)) <= MAX_DISTANCE
]


def join_by_edit_distance(
    queries: DataFrame, references: DataFrame, skew_threshold: int = 32
) -> DataFrame:
    """Match each ``query`` to every reference ``text`` within a Levenshtein ``distance`` of 2.

    Both inputs must have a single column of distinct strings.
    """
    probes = _assign_initial_bucket(queries.toDF("query"))
    index = _assign_initial_bucket(references.toDF("text"))
    candidates = []
    while True:
        probes = materialize(_split_buckets(probes, _LENGTH_DELTAS).distinct())
        index = _split_buckets(index, [(0, 0)])
        # With two free characters left, the alphabet size bounds the reference strings per bucket.
        bucket_sizes = (
            probes.filter(F.col("free_length") > MAX_DISTANCE).groupBy("bucket").count()
        )
        hot_buckets = bucket_sizes.filter(F.col("count") > skew_threshold).select(
            "bucket"
        )
        if hot_buckets.isEmpty():
            candidates.append(_join_on_bucket(probes, index))
            break
        hot_buckets = materialize(hot_buckets)
        candidates.append(
            _join_on_bucket(probes.join(hot_buckets, "bucket", "left_anti"), index)
        )
        index = materialize(index.join(hot_buckets, "bucket", "left_semi").distinct())
        probes = probes.join(index, "bucket", "left_semi")
    return (
        reduce(DataFrame.union, candidates)
        .withColumn("distance", F.levenshtein("query", "text", MAX_DISTANCE))
        .filter(F.col("distance") >= 0)
        .distinct()
    )


def _assign_initial_bucket(texts: DataFrame) -> DataFrame:
    """Assign all strings to one bucket, with every character marked as ``free`` (may differ)."""
    return texts.withColumns(
        {"bucket": F.lit(0).cast("bigint"), "free": F.col(texts.columns[0])}
    )


def _join_on_bucket(probes: DataFrame, index: DataFrame) -> DataFrame:
    return probes.join(index, "bucket").select("query", "text")


def _split_buckets(
    df: DataFrame, length_deltas: Sequence[tuple[int, int]]
) -> DataFrame:
    """Explode each row into one sub-bucket per combination of free segments and length deltas."""
    reference_length = F.length("free") - F.col("growth_1") - F.col("growth_2")

    def offset(segment: Column) -> Column:
        return F.floor(segment * reference_length.cast("bigint") / _SEGMENTS).cast(
            "int"
        )

    def substring(start: Column, end: Column) -> Column:
        return F.substring("free", start + 1, end - start)

    start_1, end_1, start_2, end_2 = map(
        F.col, ("start_1", "end_1", "start_2", "end_2")
    )
    fixed_parts = (
        substring(F.lit(0), start_1),
        substring(end_1, start_2),
        substring(end_2, F.length("free")),
    )
    free_text = F.concat(substring(start_1, end_1), substring(start_2, end_2))
    return (
        repartition_for_parallelism(df, "bucket", "free")
        .select("*", _explode_pairs(_FREE_SEGMENTS).alias("segment_1", "segment_2"))
        .select("*", _explode_pairs(length_deltas).alias("growth_1", "growth_2"))
        .withColumns(
            {
                "start_1": offset(F.col("segment_1")),
                "end_1": offset(F.col("segment_1") + 1) + F.col("growth_1"),
                "start_2": offset(F.col("segment_2")) + F.col("growth_1"),
                "end_2": offset(F.col("segment_2") + 1)
                + F.col("growth_1")
                + F.col("growth_2"),
            }
        )
        .filter((reference_length >= 0) & (end_1 >= start_1) & (end_2 >= start_2))
        .select(
            *(name for name in df.columns if name in ("query", "text")),
            F.xxhash64(
                "bucket", reference_length, "segment_1", "segment_2", *fixed_parts
            ).alias("bucket"),
            free_text.alias("free"),
            (F.length(free_text) - F.col("growth_1") - F.col("growth_2")).alias(
                "free_length"
            ),
        )
    )


def _explode_pairs(pairs: Sequence[tuple[int, int]]) -> Column:
    return F.inline(
        F.expr("array(" + ", ".join(f"struct({a}, {b})" for a, b in pairs) + ")")
    )
