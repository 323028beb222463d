"""Mitigate data skew by distributing the rows of hot keys across tasks.

Shops list unrelated items under one catch-all name, so a single product can account for much of a
table. Sampling identifies the keys that are too large for one task and their split points. The
sample only affects partitioning: any split points give the same result, and every row is processed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.columns import row_salt
from pricelens.session import get_shuffle_partitions
from pricelens.sources.scratch import materialize

SLICE = "_slice"
IS_HOT = "_is_hot"

# Keys with at most this many rows are never split, since one task can process them quickly.
SPLIT_ABOVE_SETTING = "spark.pricelens.splitAboveRows"
DEFAULT_SPLIT_ABOVE = 50_000

# A slice is a fraction of an average task, so that hash partitioning distributes slices evenly.
_SLICES_PER_TASK = 4
# Sets a minimum slice size for moderate inputs with a very high partition count.
_SLICES_AT_THRESHOLD = 16
# Bounds the sample, the split points and all per-slice tables, regardless of input size.
_MAX_SLICES = 65_536
_SAMPLED_ROWS_PER_SLICE = 16

_row_counts: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def _get_split_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(SPLIT_ABOVE_SETTING, str(DEFAULT_SPLIT_ABOVE)))


def use_all_cores(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan that would leave at least half the cores idle in costly per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key)
        if 2 * df.rdd.getNumPartitions() <= num_cores
        else df
    )


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition narrow, compute-heavy rows that Spark would otherwise coalesce into few tasks."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def repartition_at_least(df: DataFrame, min_partitions: float, *keys: str) -> DataFrame:
    """Repartition into ``min_partitions`` partitions or one per core, whichever is greater.

    Scaling ``min_partitions`` with the input size gives more tasks rather than larger ones.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(math.ceil(min_partitions), num_cores), *keys)


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch, without a shuffle.

    Call this before a streaming ``dropDuplicates``, which sends all duplicates of a row to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def count_rows(df: DataFrame) -> int:
    """Return the row count of ``df``, cached after the first call."""
    if df not in _row_counts:
        _row_counts[df] = df.count()
    return _row_counts[df]


def count_total_rows(*dfs: DataFrame) -> int:
    """Return the total row count of ``dfs`` using a single job that reads no columns."""
    return reduce(DataFrame.union, (df.select() for df in dfs)).count()


def prepare_with_row_bound(
    df: DataFrame, max_rows: int | None
) -> tuple[DataFrame, int]:
    """Return ``df`` in a form that is cheap to reread, and an upper bound on its row count.

    Without ``max_rows``, ``df`` is assumed to be a plain scan and is counted. If it is expensive to
    compute, pass a known bound: small inputs are returned as is, and large ones are materialized.
    """
    if max_rows is not None:
        if max_rows <= _get_split_threshold(df.sparkSession):
            return df, max_rows
        df = materialize(df)
    return df, count_rows(df)


def find_hot_keys(df: DataFrame, key: str) -> tuple[list, int]:
    """Return the ``key`` values too large for one slice and the total row count, or ``([], 0)``.

    Counts the rows of every value, which suits low-cardinality keys. There are always fewer hot
    values than slices, so little data is collected to the driver.
    """
    spark = df.sparkSession
    num_slices = min(get_shuffle_partitions(spark) * _SLICES_PER_TASK, _MAX_SLICES)
    key_counts = df.groupBy(key).count()
    hot_key_counts = (
        key_counts.withColumn("total", key_counts.agg(F.sum("count")).scalar())
        .filter(
            F.col("count")
            > F.greatest(
                F.col("total") / num_slices, F.lit(_get_split_threshold(spark))
            )
        )
        .collect()
    )
    return [row[key] for row in hot_key_counts], (
        hot_key_counts[0].total if hot_key_counts else 0
    )


@dataclass(frozen=True)
class HotKeySlicing:
    """Split points that range-partition the rows of each hot key by ``position``."""

    keys: list[str]
    position: Column
    cuts: DataFrame
    most_cuts: int
    # True if more rows share one position than fit in a slice. No split point can separate them.
    has_mass_copies: bool

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], position: Column, row_count: int
    ) -> HotKeySlicing | None:
        """Sample ``df`` to choose split points for its hot keys. Return None if there are none."""
        split_threshold = _get_split_threshold(df.sparkSession)
        if row_count <= split_threshold:
            return None
        num_slices = min(
            get_shuffle_partitions(df.sparkSession) * _SLICES_PER_TASK, _MAX_SLICES
        )
        rows_per_slice = max(
            math.ceil(row_count / num_slices), split_threshold // _SLICES_AT_THRESHOLD
        )
        stride = min(_SAMPLED_ROWS_PER_SLICE, rows_per_slice)

        sampled_positions = F.sort_array(F.collect_list("position"))
        split_points = (
            df.sample(stride / rows_per_slice, seed=0)
            .select(*keys, position.alias("position"))
            .groupBy(*keys)
            .agg(
                F.filter(
                    sampled_positions, lambda _, index: (index + 1) % stride == 0
                ).alias("_cuts")
            )
            .withColumn("cut_count", F.size("_cuts"))
            .filter(F.col("cut_count") > split_threshold // rows_per_slice)
            .withColumn(
                "repeats", F.size(F.array_distinct("_cuts")) < F.col("cut_count")
            )
        )
        # Collect once so that every plan branch and retried task sees the same split points.
        collected = split_points.toArrow()
        if collected.num_rows == 0:
            return None
        return cls(
            keys=list(keys),
            position=position,
            cuts=df.sparkSession.createDataFrame(collected, split_points.schema).select(
                *keys, "_cuts"
            ),
            most_cuts=max(collected["cut_count"].to_pylist()),
            has_mass_copies=any(collected["repeats"].to_pylist()),
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's slice by binary search of its key's split points. Non-hot keys get 0."""
        sliced = self._with_cuts(df).withColumn(SLICE, F.lit(0))
        for bit in reversed(range(self.most_cuts.bit_length())):
            step = 1 << bit
            is_after_split = F.get("_cuts", F.col(SLICE) + (step - 1)) < self.position
            sliced = sliced.withColumn(
                SLICE, F.col(SLICE) + F.when(is_after_split, step).otherwise(0)
            )
        return sliced.drop("_cuts")

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row of ``df`` to every slice of its key."""
        slice_ids = F.sequence(F.lit(0), F.coalesce(F.array_size("_cuts"), F.lit(0)))
        return self._with_cuts(df).withColumn(SLICE, F.explode(slice_ids)).drop("_cuts")

    def _with_cuts(self, df: DataFrame) -> DataFrame:
        joined = df.join(F.broadcast(self.cuts), self.keys, "left")
        return joined.withColumn(IS_HOT, F.col("_cuts").isNotNull())


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_rows: int | None = None,
) -> DataFrame:
    """Join a possibly skewed ``left`` to ``right``, salting its hot keys with a row hash.

    Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
    which a table aggregated on the join key does not. ``how`` can be any join type that drops
    unmatched rows of ``right``. For ``max_rows``, see ``prepare_with_row_bound``.
    """
    left, row_count = prepare_with_row_bound(left, max_rows)
    slicing = HotKeySlicing.find(left, keys, row_salt(left), row_count)
    if slicing is None:
        return left.join(right, list(keys), how)
    joined = slicing.assign(left).join(
        slicing.replicate(right), [*keys, IS_HOT, SLICE], how
    )
    return joined.drop(SLICE, IS_HOT)
