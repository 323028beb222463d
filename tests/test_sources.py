"""Tests for keyed tables, table writes, scratch storage and parallel execution."""

from dataclasses import replace
from threading import Barrier
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F
from pricelens.jobs.loading import Run
from pricelens.sources import files, scratch
from pricelens.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from pricelens.sources.parallel import run_in_parallel
from pricelens.sources.tables import write_table
from tests.support.compare import collect_sorted_rows
from tests.support.tables import create_df


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(
        spark, f"{tmp_path}/table", "id bigint, value int", ["id"], max_changes=2
    )


def create_second_run(spark, *prices: int) -> dict:
    history_rows = [(1, price, None, 2, "2024-01-02", 0) for price in prices]
    return {
        "runs": create_df(spark, "runs", [(2, "pi", "cron")]),
        "price_history": create_df(spark, "price_history", history_rows),
    }


def test_compaction_preserves_upserts_and_deletes(spark, keyed, tmp_path):
    assert keyed.read().isEmpty()
    for version in range(5):
        updates = spark.range(version, version + 3).withColumn("value", F.lit(version))
        keyed.upsert(
            version, updates.withColumn(TOMBSTONE_COLUMN, F.col("id") == 2 * version)
        )
    assert collect_sorted_rows(keyed.read()) == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 4),
        (6, 4),
    ]
    assert collect_sorted_rows(keyed.read(before=2)) == [(1, 1), (3, 1)]
    assert collect_sorted_rows(keyed.read(matching=spark.range(2))) == [(1, 1)]
    assert len(list(tmp_path.glob("table/*-whole"))) == 1


def test_failed_replace_leaves_previous_version_readable(spark, keyed):
    keyed.replace(0, spark.range(2).withColumn("value", F.lit(0)))
    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        keyed.replace(
            1,
            spark.range(9).withColumn(
                "value", F.expr("if(id < 8, 1, raise_error('lost'))")
            ),
        )
    assert collect_sorted_rows(keyed.read()) == [(0, 0), (1, 0)]
    keyed.replace(keyed.next_version(), spark.range(1).withColumn("value", F.lit(1)))
    assert collect_sorted_rows(keyed.read()) == [(0, 1)]


def test_write_table_fails_if_output_exists(spark, tmp_path):
    write_table(spark.range(3), f"{tmp_path}/out")
    with pytest.raises(AnalysisException):
        write_table(spark.range(1), f"{tmp_path}/out")


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def create_scratch_file():
        return scratch.materialize(spark.range(1)).inputFiles()[0]

    unscoped_path = create_scratch_file()
    with scratch.scratch_scope(spark):
        scoped_paths = run_in_parallel(spark, create_scratch_file, create_scratch_file)
    assert [files.exists(spark, path) for path in (unscoped_path, *scoped_paths)] == [
        True,
        False,
        False,
    ]


def create_stub_session(master: str, conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_checkpoint_dir_is_read_from_session_config():
    session = create_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch.get_checkpoint_dir(session) == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(create_stub_session(master, {}))


def test_parallel_steps_inherit_isolated_local_properties(spark):
    context = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def run_step(name: str) -> tuple[str, str]:
        inherited = context.getLocalProperty("step")
        context.setLocalProperty("step", name)
        barrier.wait()
        return inherited, context.getLocalProperty("step")

    context.setLocalProperty("step", "caller")
    results = run_in_parallel(spark, lambda: run_step("a"), lambda: run_step("b"))
    assert results == [("caller", "a"), ("caller", "b")]
