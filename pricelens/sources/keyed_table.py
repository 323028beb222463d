"""Incrementally updated tables backed by plain Parquet.

Each update is written to a new numbered directory that is visible to readers only once committed.
Updates are therefore atomic and idempotent: a failed update leaves the previous version readable,
and a repeated one writes nothing. Partial output is left in place, and retries use a new directory.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricelens.sources import files
from pricelens.sources.partitioned_table import PartitionedTable
from pricelens.sources.tables import conform_to_schema, create_empty_df

TOMBSTONE_COLUMN = "_removed"
_VERSION_COLUMN = "_version"
_WHOLE, _CHANGES = "whole", "changes"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key: the latest snapshot plus subsequent deltas."""

    spark: SparkSession
    location: str
    columns: str
    keys: Sequence[str]
    # Compact into a full snapshot after this many deltas to keep reads fast.
    max_changes: int = 16

    def next_version(self) -> int:
        dir_names = self._folders()
        return _parse_version(dir_names[0]) + 1 if dir_names else 0

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current state, or the state just ``before`` a version.

        A missing table reads as empty. If ``matching`` is given, only rows matching its values
        for a subset of the key columns are merged.
        """
        dir_names = self._folders(before)
        df = self._scan(dir_names)
        if matching is not None:
            df = df.join(matching.distinct(), matching.columns, "left_semi")
        if len(dir_names) > 1:
            df = self._newest(df)
        return (
            df.filter(~F.col(TOMBSTONE_COLUMN))
            .select(*self._schema.names)
            .drop(_VERSION_COLUMN, TOMBSTONE_COLUMN)
        )

    def replace(self, version: int, df: DataFrame) -> None:
        """Replace the table contents with ``df`` by writing a full snapshot."""
        self._write(version, _WHOLE, self._stamped(version, df))

    def upsert(self, version: int, df: DataFrame) -> None:
        """Upsert ``df`` (one row per key). Rows with a true ``TOMBSTONE_COLUMN`` are deletes."""
        changes = self._stamped(version, df)
        previous_dirs = self._folders(before=version)
        if len(previous_dirs) <= self.max_changes:
            self._write(version, _CHANGES, changes)
        else:
            merged = self._newest(self._scan(previous_dirs).unionByName(changes))
            self._write(version, _WHOLE, merged.filter(~F.col(TOMBSTONE_COLUMN)))

    def difference(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return the minimal set of upserts and tombstones that turns ``old_df`` into ``new_df``."""
        values = F.struct(*(name for name in old_df.columns if name not in self.keys))
        return (
            old_df.select(*self.keys, values.alias("old"))
            .join(
                new_df.select(*self.keys, values.alias("new")), list(self.keys), "full"
            )
            .filter(~F.col("old").eqNullSafe(F.col("new")))
            .select(*self.keys, "new.*", F.col("new").isNull().alias(TOMBSTONE_COLUMN))
        )

    @cached_property
    def _schema(self) -> StructType:
        return StructType.fromDDL(
            f"{self.columns}, {_VERSION_COLUMN} bigint, {TOMBSTONE_COLUMN} boolean"
        )

    def _stamped(self, version: int, df: DataFrame) -> DataFrame:
        metadata_columns = {
            _VERSION_COLUMN: F.lit(version).cast("bigint"),
            TOMBSTONE_COLUMN: F.coalesce(TOMBSTONE_COLUMN, F.lit(False)),
        }
        return conform_to_schema(df, self._schema).withColumns(metadata_columns)

    def _newest(self, df: DataFrame) -> DataFrame:
        values = F.struct(*(name for name in df.columns if name not in self.keys))
        latest = df.groupBy(*self.keys).agg(
            F.max_by(values, _VERSION_COLUMN).alias("row")
        )
        return latest.select(*self.keys, "row.*")

    def _folders(self, before: int | None = None) -> list[str]:
        """List the committed directories back to the latest snapshot, newest first."""
        committed_dirs = []
        for name in reversed(files.list_child_names(self.spark, self.location)):
            is_in_range = before is None or _parse_version(name) < before
            if is_in_range and files.is_write_complete(
                self.spark, f"{self.location}/{name}"
            ):
                committed_dirs.append(name)
                if name.endswith(_WHOLE):
                    break
        return committed_dirs

    def _scan(self, dir_names: list[str]) -> DataFrame:
        if not dir_names:
            return create_empty_df(self.spark, self._schema)
        paths = (f"{self.location}/{name}" for name in dir_names)
        return self.spark.read.schema(self._schema).parquet(*paths)

    def _write(self, version: int, write_type: str, df: DataFrame) -> None:
        for attempt in count(1):
            retry_suffix = f"-attempt{attempt}" if attempt > 1 else ""
            path = f"{self.location}/{version:012d}{retry_suffix}-{write_type}"
            if files.is_write_complete(self.spark, path):
                return _force_evaluation(df)
            if not files.exists(self.spark, path):
                return df.write.mode("errorifexists").parquet(path)


@dataclass(frozen=True)
class BatchLog:
    """An append-only table partitioned by batch ID."""

    spark: SparkSession
    location: str
    columns: str

    def next_batch_id(self) -> int:
        return max(self._batches.values(), default=-1) + 1

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Append a batch unless it was already written, and return its rows read from storage."""
        df = conform_to_schema(df, StructType.fromDDL(self.columns))
        existing_df = self._batches.written(batch_id)
        if existing_df is None:
            return self._batches.write(batch_id, df)
        _force_evaluation(df)
        return existing_df

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or those with an ID below ``before``. A missing log reads as empty."""
        df = self._batches.read()
        if before is not None:
            df = df.filter(F.col("batch_id") < before)
        return df.drop("batch_id")

    @cached_property
    def _batches(self) -> PartitionedTable:
        schema = StructType.fromDDL(f"{self.columns}, batch_id bigint")
        return PartitionedTable(self.spark, self.location, schema, "batch_id")


def _parse_version(dir_name: str) -> int:
    return int(dir_name.partition("-")[0])


def _force_evaluation(df: DataFrame) -> None:
    """Evaluate ``df`` with a no-op write.

    A stream commits its state only when a batch is computed, so replayed batches must still run.
    """
    df.write.format("noop").mode("append").save()
