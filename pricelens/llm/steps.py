"""Materialization and join helpers that bound resource usage on corpus-sized tables."""

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.columns import ColumnOrName
from pricelens.session import get_shuffle_partitions, temporary_setting
from pricelens.sources.scratch import materialize

GROUP_ROWS = "group_rows"
MAX_BROADCAST_KEYS = 250_000

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A row may hold megabytes, so keep row groups small and check their size from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.column.statistics.enabled": "false",
}
_SLICES_PER_TASK = 8
_MIN_SLICE_ROWS = 64


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which each write deletes its shuffle files as soon as it completes."""
    return temporary_setting(spark, _SHUFFLE_CLEANUP_KEY, "true")


def save(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and delete its shuffle files.

    Losing an executor then recomputes only part of one step, and the disks hold only one step's
    shuffle files at a time.
    """
    with shuffle_cleanup(df.sparkSession):
        return materialize(df, _PARQUET_OPTIONS)


def aggregate_groups(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` per key, along with the row count that ``skew_join_groups`` needs."""
    return df.groupBy(*keys).agg(F.count("*").alias(GROUP_ROWS), *aggregates)


def skew_join_groups(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    salt_by: ColumnOrName = "doc_id",
    how: str = "inner",
) -> DataFrame:
    """Join each row to its group's materialized aggregates, salting skewed keys.

    Rows with a skewed key are salted by a hash of ``salt_by``. A key counts as skewed above an
    eighth of the average rows per task, so at most eight keys per shuffle partition are broadcast.
    """
    total_rows, max_group_rows = groups.agg(
        F.sum(GROUP_ROWS), F.max(GROUP_ROWS)
    ).first()
    max_slices = get_shuffle_partitions(df.sparkSession) * _SLICES_PER_TASK
    rows_per_slice = max(_MIN_SLICE_ROWS, (total_rows or 0) // max_slices)
    if (max_group_rows or 0) <= rows_per_slice:
        return df.join(groups, list(keys), how)

    n_slices = F.ceil(F.col(GROUP_ROWS) / rows_per_slice)
    skewed_keys = groups.filter(n_slices > 1).select(*keys, n_slices.alias("_slices"))
    salt = F.pmod(F.xxhash64(salt_by), F.coalesce("_slices", F.lit(1)))
    salted_df = df.join(F.broadcast(skewed_keys), list(keys), "left").withColumn(
        "_salt", salt
    )
    salted_groups = groups.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_slices - 1))
    )
    return salted_df.join(salted_groups, [*keys, "_salt"], how).drop("_slices", "_salt")


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count a materialized table of short keys and broadcast it if small, to avoid shuffling text."""
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``ids`` on ``doc_id``, leaving the remaining rows unchanged."""
    excluded_ids = broadcast_if_small(save(ids.select("doc_id")))
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
