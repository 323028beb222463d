"""Scratch storage for intermediate tables, in a directory shared by all executors."""

import functools
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from pricelens.sources import files
from pricelens.sources.tables import write_table

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# These directories are deleted when the process exits.
_local_temp_dirs: list[tempfile.TemporaryDirectory] = []


@functools.cache
def _create_local_temp_dir() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="pricelens-", ignore_cleanup_errors=True
    )
    _local_temp_dirs.append(temp_dir)
    return temp_dir.name


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return _create_local_temp_dir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in a per-application directory, safe to delete once the app ends."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/pricelens-{app_id}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table with the given Parquet ``options`` and read it back.

    Unlike a cache, the table survives executor loss. Unlike a checkpoint, it supports column
    pruning and gives Spark size statistics for choosing a join strategy.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    if (cleanup_paths := _scoped_paths.get()) is not None:
        cleanup_paths.append(path)
    materialized_df = write_table(rows, path, options)
    _materialized_paths[materialized_df] = path
    return materialized_df


def get_materialized_path(df: DataFrame) -> str:
    """Return the storage path of a DataFrame returned by ``materialize``."""
    return _materialized_paths[df]


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete tables returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        _delete_path(df.sparkSession, _materialized_paths.pop(df))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that ``materialize`` created within this context."""
    cleanup_paths = []
    token = _scoped_paths.set(cleanup_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for location in cleanup_paths:
            _delete_path(spark, location)


def _delete_path(spark: SparkSession, location: str) -> None:
    file_system, path = files.resolve_path(spark, location)
    file_system.delete(path, True)
