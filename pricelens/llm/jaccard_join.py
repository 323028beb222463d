"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

1. Compute each shingle's document frequency to define the first ordering: rarest first.
2. Deduplicate identical sets, keeping one representative.
3. Group sets that share a prefix shingle into a *neighbourhood*, keyed by that shingle's smallest
   document ID. Most shingles in a prefix map to the same few IDs, so each set is shuffled a few
   times rather than once per shingle.
4. Within each neighbourhood, apply the length filter and every ordering's positional prefix filter
   as array operations. Only pairs that pass all filters are verified.

Candidate pairs are never materialized as rows. Large neighbourhoods are split into overlapping
tiles, which connects a cluster of near-duplicates in linear time. Sets that remain disconnected are
then filtered exhaustively across pairs of strips (hash partitions of a neighbourhood), so no link
between components is missed.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.corpus import select_unique_texts, deduplicate_by_id
from pricelens.llm.shingle_sets import (
    BOTH_SIDES,
    CANDIDATE_COUNT_SCHEMA,
    COLUMN,
    LINK_SCHEMA,
    ROW,
    SET_SCHEMA,
    Tile,
    describe_sets,
    shingle_frequencies,
)
from pricelens.llm.steps import (
    GROUP_ROWS,
    skew_join_groups,
    save,
    aggregate_groups,
    exclude_ids,
)
from pricelens.llm.word_blocks import (
    save_blocks,
    sum_over_blocks,
    map_blocks_with_responses,
)
from pricelens.operators.components import connected_components
from pricelens.sources.scratch import drop_materialized

# Fixed overhead added to each set's shingle count, which also limits the number of sets per tile.
_SET_WEIGHT = 2_000
# A set is replicated for each strip it is compared with, so strips are larger than initial tiles.
_TILES_PER_STRIP = 5
# For each strip kind, the kinds it must be compared with. Kinds 0 (indexed) and 1 (unindexed) are
# outside the largest component; kinds 2 (indexed) and 3 (unindexed) are inside it.
_COMPATIBLE_KINDS = [[0, 1, 2, 3], [0, 2], [0, 1], [0]]
# Columns of a tile assignment that describe the set. The remaining columns form the tile key.
_POSTING_COLUMNS = ("doc_id", "label", "side")


class JaccardJoin:
    """Link documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    ASCII letters are lowercased, and shingles are identified by 64-bit hashes. ``orders`` is the
    number of prefix filters and ``tile_weight`` is the approximate number of shingles per task;
    neither affects the results.

    Texts shorter than ``width`` words form one shingle, and long texts are used in full. Null or
    empty texts have no shingles or links. Rows with a null ID are dropped, and the rest are
    deduplicated by ID, keeping the maximum text. Empty input returns no rows. Other columns are
    ignored.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        orders: int = 3,
        tile_weight: int = 400_000,
    ):
        if not (0 < threshold <= 1 and min(width, orders, tile_weight) >= 1):
            raise ValueError(
                "threshold must be above 0 and at most 1, and the others at least 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._orders = orders
        self._tile_weight = tile_weight

        blocks = save_blocks(select_unique_texts(docs), lower_case=True)
        frequencies = sum_over_blocks(blocks, partial(shingle_frequencies, width))
        describe = partial(describe_sets, width, self._threshold)
        self._sets = save(
            map_blocks_with_responses(blocks, frequencies, describe, SET_SCHEMA)
        )
        drop_materialized(blocks, frequencies)

        self._linkable = self._sets.filter(F.col("digest").isNotNull())
        representative = F.min("doc_id").alias("representative_id")
        self._distinct_sets = save(
            aggregate_groups(self._linkable, ["digest"], representative)
        )
        self._members = self._find_neighbourhoods()

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

        ``component_id`` is the smallest ID in the document's connected component, possibly its own.
        """
        links = self._link(self._seats_within_tiles(), every_link=False)
        labels = _labels(links)
        assignments = self._seats_across_tiles(labels)
        if (
            assignments is not None
            and (extra_links := self._link(assignments, every_link=False)).count()
        ):
            labels = _labels(links.union(extra_links))
        min_ids = save(
            aggregate_groups(labels, ["label"], F.min("doc_id").alias("smallest_id"))
        )
        linked = skew_join_groups(labels, min_ids, ["label"]).select(
            F.col("doc_id").alias("representative_id"), "smallest_id"
        )
        sets = self._distinct_sets.join(linked, "representative_id", "left")
        sets = sets.withColumn(
            "component_id", F.coalesce("smallest_id", "representative_id")
        )
        return self._per_document(save(sets), "component_id", if_alone=F.col("doc_id"))

    def membership(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and its set's ``representative_id``."""
        doc_id = F.col("doc_id")
        return self._per_document(
            self._distinct_sets, "representative_id", if_alone=doc_id
        )

    def pairs(self) -> DataFrame:
        """Return all links between representatives as ``doc_id``, ``other_id`` and ``similarity``.

        ``other_id`` is the larger ID. A cluster of distinct near-duplicates produces a roughly
        quadratic number of links, so use ``components`` for large clusters.
        """
        return self._link(self._all_seats(), every_link=True).distinct()

    def candidate_counts(self) -> list[int]:
        """Count candidate pairs before filtering, after the length filter and after each ordering.

        Useful for estimating the benefit of another ordering. Pairs are counted once per tile.
        """
        counts = self._per_tile(
            self._all_seats(), Tile.candidate_counts, CANDIDATE_COUNT_SCHEMA
        )
        return [
            n_pairs
            for _, n_pairs in sorted(counts.groupBy("filters").sum("pairs").collect())
        ]

    def link_counts(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``n_links`` (its degree) for each document.

        Documents with identical sets are counted without generating pairs. Otherwise the cost is
        the same as ``pairs``.
        """
        links = save(self.pairs().select("doc_id", "other_id"))
        directed_links = links.union(links.select("other_id", "doc_id")).toDF(
            "representative_id", "other_id"
        )
        doc_counts = self._distinct_sets.select("representative_id", GROUP_ROWS).toDF(
            "other_id", "n"
        )
        target_counts = save(
            aggregate_groups(directed_links, ["other_id"]).join(doc_counts, "other_id")
        )
        neighbour_counts = (
            skew_join_groups(
                directed_links, target_counts, ["other_id"], "representative_id"
            )
            .groupBy("representative_id")
            .agg(F.sum("n").alias("partners"))
        )
        sets = self._distinct_sets.join(neighbour_counts, "representative_id", "left")
        sets = save(
            sets.withColumn("n_links", F.zeroifnull("partners") + F.col(GROUP_ROWS) - 1)
        )
        drop_materialized(links, target_counts)
        return self._per_document(sets, "n_links", if_alone=F.lit(0))

    def close(self) -> None:
        """Delete the materialized sets. Previously returned results remain readable."""
        drop_materialized(self._sets, self._distinct_sets, self._members)

    def _per_document(
        self, distinct_sets: DataFrame, column: str, if_alone: Column
    ) -> DataFrame:
        linkable = self._linkable.select("doc_id", "n_shingles", "digest")
        grouped = skew_join_groups(linkable, distinct_sets, ["digest"])
        singletons = self._sets.filter(F.col("digest").isNull()).withColumn(
            column, if_alone
        )
        columns = ("doc_id", "n_shingles", column)
        return save(grouped.select(*columns).union(singletons.select(*columns)))

    def _find_neighbourhoods(self) -> DataFrame:
        """Return one row per ``leader`` and member. Every linked pair has an indexed member.

        The later a pair's first common shingle appears in a set, the smaller the other set must be.
        A posting is indexed if it could match a set of the same size, and is pruned if its bucket
        contains no indexed set small enough to match.
        """
        numerator, denominator = self._threshold.as_integer_ratio()

        def can_reach_threshold(other_size_col: str) -> Column:
            max_overlap = F.col("n_shared") - F.col("pos")
            return (
                max_overlap * (numerator + denominator)
                >= (F.col("n_shingles") + F.col(other_size_col)) * numerator
            )

        representatives = self._distinct_sets.select(
            F.col("representative_id").alias("doc_id")
        )
        postings = (
            self._linkable.join(representatives, "doc_id", "left_semi")
            .select("doc_id", "n_shingles", "n_shared", F.posexplode("prefix"))
            .withColumnRenamed("col", "shingle")
            .withColumn("is_indexed", can_reach_threshold("n_shingles"))
        )
        min_size = F.min(F.when(F.col("is_indexed"), F.col("n_shingles"))).alias(
            "smallest"
        )
        buckets = aggregate_groups(
            postings, ["shingle"], F.min("doc_id").alias("leader"), min_size
        )
        buckets = save(buckets.dropna().filter(F.col(GROUP_ROWS) > 1))
        members = save(
            skew_join_groups(postings, buckets, ["shingle"])
            .filter(can_reach_threshold("smallest"))
            .groupBy(
                "leader", "doc_id", (F.col("n_shared") + _SET_WEIGHT).alias("weight")
            )
            .agg(F.max("is_indexed").alias("is_indexed"))
        )
        n_tiles = F.ceil(F.sum("weight") / self._tile_weight).alias("tiles")
        sizes = save(
            aggregate_groups(members, ["leader"], n_tiles).filter(F.col(GROUP_ROWS) > 1)
        )
        sized_members = save(
            skew_join_groups(members, sizes, ["leader"]).drop(GROUP_ROWS)
        )
        drop_materialized(buckets, members, sizes)
        return sized_members

    def _all_seats(self) -> DataFrame:
        """Return tile assignments that cover every candidate pair in each neighbourhood."""
        within_tiles = self._seats_within_tiles()
        across_tiles = self._seats_across_tiles(
            within_tiles.select("doc_id", "label").limit(0)
        )
        return (
            within_tiles
            if across_tiles is None
            else within_tiles.unionByName(across_tiles, allowMissingColumns=True)
        )

    def _seats_within_tiles(self) -> DataFrame:
        """Assign each set to up to two tiles by hash. Small neighbourhoods fit in a single tile."""
        n_tiles = 2 * F.col("tiles") - 1
        tile_ids = (
            F.pmod(F.xxhash64("leader", "doc_id", F.lit(salt)), n_tiles)
            for salt in (1, 2)
        )
        return self._members.select(
            "leader",
            F.explode(F.array_distinct(F.array(*tile_ids))).alias("tile"),
            "doc_id",
            F.col("doc_id").alias("label"),
            F.lit(BOTH_SIDES).alias("side"),
        )

    def _seats_across_tiles(self, labels: DataFrame) -> DataFrame | None:
        """Assign tiles for each large neighbourhood, skipping pairs within its largest component.

        Members are partitioned into strips by kind: inside or outside the largest component, and
        indexed or not. Two strips form a tile if at least one is outside the largest component and
        at least one is indexed.
        """
        large_neighbourhoods = self._members.filter(F.col("tiles") > 1)
        if large_neighbourhoods.isEmpty():
            return None
        labelled = large_neighbourhoods.join(labels, "doc_id", "left")
        large_neighbourhoods = labelled.withColumn(
            "label", F.coalesce("label", "doc_id")
        )
        layouts = save(self._strip_layouts(large_neighbourhoods))
        if layouts.isEmpty():
            return None

        is_main = F.col("label") == F.col("main")
        is_indexed = F.col("is_indexed")
        kind, other_kind, strip, other_strip = map(
            F.col, ("kind", "met", "own", "other")
        )
        start = F.get("starts", kind)
        stop = F.get("starts", kind + 1)
        other_start = F.get("starts", other_kind)
        other_stop = F.get("starts", other_kind + 1)
        side = (
            F.when(strip < other_strip, ROW)
            .when(strip > other_strip, COLUMN)
            .otherwise(BOTH_SIDES)
        )
        return (
            skew_join_groups(large_neighbourhoods, layouts, ["leader"])
            .withColumn("kind", 2 * is_main.cast("int") + (~is_indexed).cast("int"))
            .withColumn("met", F.explode(F.get(F.lit(_COMPATIBLE_KINDS), kind)))
            .filter(other_start < other_stop)
            .select(
                "leader",
                "doc_id",
                "label",
                (start + F.pmod(F.xxhash64("doc_id"), stop - start)).alias("own"),
                F.explode(F.sequence(other_start, other_stop - 1)).alias("other"),
            )
            .withColumns(
                {"strips": F.sort_array(F.array(strip, other_strip)), "side": side}
            )
            .drop("own", "other")
        )

    def _strip_layouts(self, members: DataFrame) -> DataFrame:
        """Return the strip layout of each neighbourhood with multiple components.

        ``main`` is the largest component's label, and ``starts`` holds each kind's strip offset.
        """
        indexed_weight = F.col("weight") * F.col("is_indexed").cast("int")
        weights = {"indexed": indexed_weight, "plain": F.col("weight") - indexed_weight}
        weight_sums = (F.sum(weight).alias(name) for name, weight in weights.items())
        neighbourhoods = (
            aggregate_groups(members, ["leader", "label"], *weight_sums)
            .groupBy("leader")
            .agg(
                F.max(F.struct(GROUP_ROWS, "label", *weights)).alias("largest"),
                *(F.sum(name).alias(name) for name in (GROUP_ROWS, *weights)),
            )
        )
        largest = F.col("largest")
        kind_weights = [F.col(name) - largest[name] for name in weights] + [
            largest[name] for name in weights
        ]
        strip_counts = (
            F.ceil(weight / (_TILES_PER_STRIP * self._tile_weight))
            for weight in kind_weights
        )
        starts = F.array(*accumulate(strip_counts, initial=F.lit(0)))
        return neighbourhoods.filter(largest[GROUP_ROWS] < F.col(GROUP_ROWS)).select(
            "leader", GROUP_ROWS, largest["label"].alias("main"), starts.alias("starts")
        )

    def _link(self, assignments: DataFrame, every_link: bool) -> DataFrame:
        return save(
            self._per_tile(
                assignments, partial(Tile.links, every_link=every_link), LINK_SCHEMA
            )
        )

    def _per_tile(
        self, assignments: DataFrame, func: Callable[[Tile], pa.Table], schema: str
    ) -> DataFrame:
        make_tile = partial(Tile, self._threshold, self._orders)

        def process_tile(sets: pa.Table) -> pa.Table:
            return func(make_tile(sets))

        tile_keys = assignments.drop(*_POSTING_COLUMNS).columns
        assigned_sets = assignments.join(
            self._linkable.select("doc_id", "n_shingles", "shared"), "doc_id"
        )
        return assigned_sets.groupBy(*tile_keys).applyInArrow(process_tile, schema)


def near_duplicate_groups(docs: DataFrame, **options) -> DataFrame:
    """Run a ``JaccardJoin`` with the given options and return its ``components``."""
    join = JaccardJoin(docs, **options)
    groups = join.components()
    join.close()
    return groups


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate group, preserving all columns.

    Null and empty texts never match and are kept. Rows are first deduplicated by ID, keeping the
    maximum text. Removal is by ID, so rows with a null ID are always kept.
    """
    docs = deduplicate_by_id(docs)
    groups = near_duplicate_groups(docs, **options)
    return exclude_ids(docs, groups.filter(F.col("doc_id") != F.col("component_id")))


def _labels(links: DataFrame) -> DataFrame:
    return connected_components(links.select("doc_id", "other_id")).toDF(
        "doc_id", "label"
    )
