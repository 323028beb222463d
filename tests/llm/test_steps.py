"""Rebatching preserves all rows, and salted joins reduce skew without changing the result."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricelens.llm import corpus
from pricelens.llm.batches import CHUNK_BYTES, rebatch_by_text_size
from pricelens.llm.steps import skew_join_groups, save, aggregate_groups
from tests.llm.support import documents, get_executed_plan
from tests.support.compare import collect_sorted_rows


def test_rebatching_bounds_chunk_size_and_preserves_rows_in_order():
    sizes = [0, 10, CHUNK_BYTES // 3, 2 * CHUNK_BYTES, *[CHUNK_BYTES // 3] * 7, 0]
    table = pa.table({"text": ["x" * size for size in sizes]})
    chunks = list(rebatch_by_text_size(table.to_batches(max_chunksize=5)))
    assert pa.Table.from_batches(chunks) == table
    assert list(map(len, chunks)) == [4, 3, 3, 2]


def test_skew_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    join_key = F.when(F.col("doc_id") % 3 == 0, -1).otherwise(F.col("doc_id") % 1_000)
    df = session.range(30_000).toDF("doc_id").withColumn("key", join_key)
    groups = save(aggregate_groups(df, ["key"], F.min("doc_id").alias("first")))
    joined = skew_join_groups(df, groups, ["key"])
    assert collect_sorted_rows(joined) == collect_sorted_rows(df.join(groups, "key"))
    max_partition_rows = (
        joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 1.7 * 30_000 / 8


@pytest.mark.parametrize(("max_keys", "spares_the_rest"), [(2, True), (1, False)])
def test_deduplicates_only_repeated_non_null_ids(
    spark, monkeypatch, max_keys, spares_the_rest
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_KEYS", max_keys)
    expected = [(None, "x"), (None, "x"), (1, "alone"), (2, "b"), (3, None)]
    docs = documents(spark, [*expected, (2, "a"), (2, None), (2, "b"), (3, None)])
    deduplicated = corpus.deduplicate_by_id(docs)
    assert deduplicated.columns == docs.columns
    assert ("LeftAnti" in get_executed_plan(deduplicated)) == spares_the_rest
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == expected
