"""Runs, batches and versions are rewritten without deleting or modifying existing files."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricelens.sources.keyed_table import BatchLog, KeyedTable
from pricelens.sources.partitioned_table import PartitionedTable
from tests.support.compare import collect_sorted_rows

SCHEMA = StructType().add("run_id", "long").add("id", "long")


def snapshot_files(directory: Path) -> set[tuple[Path, bytes]]:
    return {
        (path, path.read_bytes()) for path in directory.rglob("*") if path.is_file()
    }


@pytest.fixture
def runs(spark, tmp_path):
    table = PartitionedTable(spark, f"{tmp_path}/table", SCHEMA, "run_id")
    for run_id in (9, 10):
        table.write(run_id, spark.range(1))
    return table


def test_missing_table_reads_as_empty(spark, tmp_path):
    table = PartitionedTable(spark, f"{tmp_path}/nowhere", SCHEMA, "run_id")
    assert (collect_sorted_rows(table.read()), table.values(), table.written(1)) == (
        [],
        [],
        None,
    )


def test_latest_write_wins_and_existing_readers_keep_their_snapshot(
    spark, runs, tmp_path
):
    files_before = snapshot_files(tmp_path)
    snapshot_df = runs.read()
    for attempt in range(2, 12):
        runs.write(9, spark.range(attempt, attempt + 1, numPartitions=1))
    assert collect_sorted_rows(runs.read()) == [(9, 11), (10, 0)]
    assert (collect_sorted_rows(runs.written(9)), runs.values()) == ([(11,)], [9, 10])
    assert collect_sorted_rows(snapshot_df) == [(9, 0), (10, 0)]
    assert files_before <= snapshot_files(tmp_path)


def test_overwrites_multiple_partitions_including_with_empty_df(spark, runs):
    runs.write(9, spark.range(0))
    runs.write(10, spark.range(5, 7))
    assert runs.read().dtypes == [("run_id", "bigint"), ("id", "bigint")]
    assert collect_sorted_rows(runs.read()) == [(10, 5), (10, 6)]


def test_failed_overwrite_leaves_table_unchanged(spark, runs):
    failing_df = spark.range(9).select(
        F.expr("if(id < 8, id, raise_error('lost'))").alias("id")
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        runs.write(10, failing_df)
    assert collect_sorted_rows(runs.read()) == [(9, 0), (10, 0)]
    runs.write(10, spark.range(3, 4))
    assert collect_sorted_rows(runs.read()) == [(9, 0), (10, 3)]


def test_retrying_uncommitted_batch_does_not_duplicate_rows(spark, tmp_path):
    log = BatchLog(spark, f"{tmp_path}/log", "id bigint")
    log.append(0, spark.range(1))
    (tmp_path / "log/batch_id=0/_SUCCESS").unlink()
    files_before = snapshot_files(tmp_path)
    assert collect_sorted_rows(log.append(0, spark.range(2))) == [(0,), (1,)]
    assert collect_sorted_rows(log.append(0, spark.range(5))) == [(0,), (1,)]
    assert (collect_sorted_rows(log.read()), log.next_batch_id()) == ([(0,), (1,)], 1)
    assert log.read(before=0).isEmpty()
    assert files_before <= snapshot_files(tmp_path)


def test_uncommitted_version_is_rewritten_exactly_once(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/table", "id bigint", ["id"])
    table.upsert(0, spark.range(7, 8))
    next(tmp_path.glob("table/*/_SUCCESS")).unlink()
    files_before = snapshot_files(tmp_path)
    table.upsert(0, spark.range(2))
    table.upsert(0, spark.range(5))
    assert (collect_sorted_rows(table.read()), table.next_version()) == (
        [(0,), (1,)],
        1,
    )
    assert files_before <= snapshot_files(tmp_path)
