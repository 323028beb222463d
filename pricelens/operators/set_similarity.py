"""Exact set similarity self-join that uses prefix filtering to avoid comparing all pairs.

With elements in a global order, rarest first, two similar sets must share a prefix element (Xiao,
Wang, Lin and Yu 2008), so both are assigned to that element's bucket. The same holds for each
subsequent shared element. An oversized bucket is therefore split on one more element at a time, as
long as that reduces work, without missing any pair. Identical sets are deduplicated first.

Splitting multiplies a set's bucket entries, so a bucket that fits in one task is split locally. A
set is then shuffled once per prefix element, however many comparisons those buckets require.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions import set_buckets
from pricelens.functions.set_buckets import (
    CODE_BYTES,
    BucketSearch,
    encode_rarest_first,
)
from pricelens.operators.skew import (
    repartition_at_least,
    salted_join,
    repartition_for_parallelism,
)
from pricelens.sources.scratch import materialize

# Pickle the search module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(set_buckets)

# Only this many of the most frequent elements are ranked; the rest are treated as equally rare.
# The ordering does not affect the resulting pairs.
_MAX_RANKED_ELEMENTS = 65_536
# Target total size of a task's bucket entries, and the size of one entry excluding its codes.
_TASK_BYTES = 16 << 20
_BUCKET_ENTRY_BYTES = 64


def find_similar_sets(
    sets: DataFrame,
    threshold: float,
    max_comparisons: int = 32,
    bucket_size: int = 100_000,
) -> DataFrame:
    """Find all pairs of sets with a Jaccard similarity of at least ``threshold``.

    ``sets`` has a unique ``id`` and ``elements``, an array of distinct bigints. Returns pairs with
    ``id_a < id_b``, their ``shared`` element count and their ``similarity``. Empty sets never match.
    A bucket is eligible for local splitting above ``max_comparisons`` comparisons per set, and is
    distributed across tasks above ``bucket_size`` sets. Neither setting affects the result.
    """
    content_hash = F.unhex(F.md5(F.sort_array("elements").cast("string"))).alias(
        "content"
    )
    members = materialize(
        sets.select(
            "id",
            "elements",
            content_hash,
            F.monotonically_increasing_id().alias("member"),
        )
    )
    unique_sets = materialize(_distinct_sets(members))
    intersection_size = F.size(F.array_intersect("elements_a", "elements_b"))
    similarity = F.col("shared") / (
        F.size("elements_a") + F.size("elements_b") - F.col("shared")
    )
    entries = _assign_buckets(unique_sets, threshold, bucket_size)
    candidates = materialize(
        _find_candidate_pairs(entries, threshold, max_comparisons).distinct()
    )
    candidate_members = candidates.select(
        F.explode(F.array("member_a", "member_b")).alias("member")
    )
    candidate_sets = materialize(
        members.drop("id").join(candidate_members, "member", "left_semi")
    )
    similar_pairs = (
        candidates.join(_add_column_suffix(candidate_sets, "a"), "member_a")
        .join(_add_column_suffix(candidate_sets, "b"), "member_b")
        .withColumn("shared", intersection_size)
        .select("content_a", "content_b", "shared", similarity.alias("similarity"))
        .filter(F.col("similarity") >= threshold)
    )
    identical_pairs = unique_sets.filter(F.col("copies") > 1).select(
        "content", "content", "size", F.lit(1.0)
    )
    id_lookup = members.select("content", "id")
    pairs_with_id_a = materialize(
        similar_pairs.union(identical_pairs).join(
            _add_column_suffix(id_lookup, "a"), "content_a"
        )
    )
    return (
        salted_join(pairs_with_id_a, _add_column_suffix(id_lookup, "b"), ["content_b"])
        .filter(
            (F.col("content_a") != F.col("content_b")) | (F.col("id_a") < F.col("id_b"))
        )
        .select(
            F.least("id_a", "id_b").alias("id_a"),
            F.greatest("id_a", "id_b").alias("id_b"),
            F.col("shared").cast("bigint"),
            "similarity",
        )
    )


def _distinct_sets(members: DataFrame) -> DataFrame:
    """Deduplicate sets, returning ordered ``codes``, ``size``, ``copies`` and one ``member``."""
    counts = (
        members.select(F.explode("elements").alias("element"))
        .groupBy("element")
        .count()
    )
    ranked = (
        counts.orderBy(F.desc("count"), "element").limit(_MAX_RANKED_ELEMENTS).toArrow()
    )
    frequent_elements = ranked["element"].combine_chunks()[::-1]

    @F.arrow_udf("binary")
    def encode_elements(elements: pa.Array) -> pa.Array:
        return encode_rarest_first(elements, frequent_elements)

    encoded_sets = members.filter(F.size("elements") > 0).withColumn(
        "codes", encode_elements("elements")
    )
    unique_sets = encoded_sets.groupBy(
        "content", "codes", F.size("elements").alias("size")
    ).agg(F.count("*").alias("copies"), F.min("member").alias("member"))
    return repartition_for_parallelism(unique_sets, "content")


def _assign_buckets(
    unique_sets: DataFrame, threshold: float, bucket_size: int
) -> DataFrame:
    """Return one row per set and bucket. Similar sets share at least one bucket ``key``."""
    initial_cols = {
        "key": F.lit(0).cast("bigint"),
        "place": F.lit(0),
        "rest": F.col("size"),
    }
    entries = _bucket_by_next_element(unique_sets.withColumns(initial_cols), threshold)
    smaller_side_count = F.count_if(_can_be_smaller_side(threshold))
    final_entries = []
    while True:
        bucket_stats = entries.groupBy("key").agg(
            smaller_side_count.alias("met"), F.count("*").alias("seats")
        )
        # At most one row per ``bucket_size`` entries, which is small enough to broadcast.
        large_buckets = materialize(bucket_stats.filter(F.col("seats") > bucket_size))
        if large_buckets.isEmpty():
            return reduce(DataFrame.unionByName, final_entries, entries)
        split_candidates = large_buckets.filter(F.col("met") > bucket_size)
        child_entries = _bucket_by_next_element(
            entries.join(F.broadcast(split_candidates), "key", "left_semi"), threshold
        )
        # Split only if it reduces work: near-identical sets stay together and are just replicated.
        split_keys = materialize(
            child_entries.groupBy("parent", "key")
            .agg(((smaller_side_count + 1) * F.count("*")).alias("work"))
            .groupBy(F.col("parent").alias("key"))
            .agg(F.sum("work").alias("work_after"))
            .join(split_candidates, "key")
            .filter(F.col("work_after") < F.col("met") * F.col("seats"))
            .select("key")
        )
        unsplit_entries = entries.join(F.broadcast(split_keys), "key", "left_anti")
        final_entries.append(
            _tile_large_buckets(unsplit_entries, large_buckets, threshold, bucket_size)
        )
        entries = materialize(
            child_entries.join(
                F.broadcast(split_keys.toDF("parent")), "parent", "left_semi"
            )
        )


def _tile_large_buckets(
    entries: DataFrame, large_buckets: DataFrame, threshold: float, bucket_size: int
) -> DataFrame:
    """Partition each large bucket into a grid of tiles.

    Each set is replicated down one column. A set that can be the smaller side of a pair is also
    replicated across one row, which intersects every column.
    """
    num_rows, num_columns = (
        F.coalesce(F.ceil(F.col(name) / bucket_size), F.lit(1))
        for name in ("met", "seats")
    )
    row, column = (
        F.pmod(F.xxhash64("member"), count) for count in (num_rows, num_columns)
    )
    column_tiles = F.sequence(column, num_rows * num_columns - 1, num_columns)
    row_tiles = F.sequence(row * num_columns, (row + 1) * num_columns - 1)
    tiles = F.when(
        _can_be_smaller_side(threshold), F.array_union(column_tiles, row_tiles)
    ).otherwise(column_tiles)
    return (
        entries.join(F.broadcast(large_buckets), "key", "left")
        .withColumn("tile", F.explode(F.when(num_rows > 0, tiles)))
        .withColumn("key", F.xxhash64("key", "tile"))
        .select(entries.columns)
    )


def _bucket_by_next_element(entries: DataFrame, threshold: float) -> DataFrame:
    """Bucket each set by every element from ``place`` onward that could be its next shared one.

    Skipped elements count as not shared, and ``rest`` is the resulting upper bound on the overlap.
    """
    max_overlap = F.col("rest") - F.col("passed")
    position = F.col("place") + F.col("passed")
    max_skips = F.col("rest") - F.floor(F.col("size") * threshold).cast("int")
    # The position after the last element is a sentinel for no further shared elements.
    skip_counts = F.sequence(
        F.lit(0), F.least(max_skips, F.col("size") - F.col("place"))
    )
    code = F.substring("codes", position * CODE_BYTES + 1, CODE_BYTES)
    return (
        entries.withColumn("passed", F.explode(skip_counts))
        .filter(max_overlap / F.col("size") >= threshold)
        .select(
            "member",
            "size",
            "codes",
            F.col("key").alias("parent"),
            F.xxhash64("key", code).alias("key"),
            F.least(position + 1, "size").alias("place"),
            max_overlap.alias("rest"),
        )
    )


def _can_be_smaller_side(threshold: float) -> Column:
    """Check whether a set can still match one of equal size, as required to match a larger one."""
    return F.col("rest") / (2 * F.col("size") - F.col("rest")) >= threshold


def _find_candidate_pairs(
    entries: DataFrame, threshold: float, max_comparisons: int
) -> DataFrame:
    """Return the pairs within each bucket that pass the sketch-based similarity filter."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty_batches := [batch for batch in batches if batch.num_rows]:
            yield from BucketSearch(
                pa.Table.from_batches(non_empty_batches), threshold, max_comparisons
            ).pairs()

    total_bytes = (
        entries.agg(F.sum(F.col("size") * CODE_BYTES + _BUCKET_ENTRY_BYTES)).first()[0]
        or 0
    )
    repartitioned = repartition_at_least(
        entries.drop("parent"), total_bytes / _TASK_BYTES, "key"
    )
    pairs = repartitioned.mapInArrow(
        search_partition, "member_a bigint, member_b bigint"
    )
    # Drop self-pairs: a set appears in a bucket twice if two of its elements have the same code.
    return pairs.filter(F.col("member_a") != F.col("member_b"))


def _add_column_suffix(df: DataFrame, suffix: str, *excluded_cols: str) -> DataFrame:
    return df.toDF(
        *(name if name in excluded_cols else f"{name}_{suffix}" for name in df.columns)
    )
