"""The price store: runs, products, price history and watchlist in one directory.

Each table is the union of two parts, either of which may be missing::

    <location>/price_history.parquet        settled rows, from an import or the last rewrite
    <location>/price_history/run_id=402/    one run's partition, added or replaced independently

A resumed run is stored alongside its initial attempt; see ``partitioned_table``.

Loads periodically snapshot the latest row per product, so that loads and deal reports scan only
recent runs instead of the full history::

    <location>/latest_prices/401/           the latest-price snapshot as of run 401

A store supports one writer at a time. A run is finished once it is recorded in ``runs``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.columns import row_salt
from pricelens.schemas import RUN_COLUMNS, SCHEMAS, check_schema
from pricelens.session import get_shuffle_partitions
from pricelens.sources import files
from pricelens.sources.partitioned_table import PartitionedTable
from pricelens.sources.tables import (
    create_empty_df,
    read_table,
    table_path,
    write_table,
)

# Invalidates a latest-price snapshot that includes a run which has since been replaced.
_OUTDATED_MARKER = "_OUTDATED"


@dataclass(frozen=True)
class Store:
    """The tables at ``location``, unioned with those of ``base`` if this store is a branch."""

    spark: SparkSession
    location: str
    base: Store | None = None

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Store:
        """Open a store, raising if it is missing so that a mistyped path isn't read as empty."""
        if not files.exists(spark, location):
            raise FileNotFoundError(f"No store at {location}")
        return cls(spark, location)

    def branch(self, location: str) -> Store:
        """Create a zero-copy branch that shares this store's files and writes to ``location``."""
        return Store(self.spark, location, base=self)

    def has(self, table: str) -> bool:
        return bool(self._parts(table, validate=False))

    def read(self, table: str, validate: bool = False) -> DataFrame:
        """Read all rows of a table with its fixed schema. A missing table reads as empty."""
        dfs = self._parts(table, validate)
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else create_empty_df(self.spark, SCHEMAS[table])
        )

    def abridged_history(self) -> DataFrame:
        """Return the latest valid snapshot plus later runs, or the full history if none exists."""
        history_df = self.read("price_history")
        snapshot_run_id = self.latest_saved_run()
        if snapshot_run_id is None:
            return history_df
        snapshot_df = read_table(
            self.spark, self._latest_folder(snapshot_run_id), "price_history"
        )
        return snapshot_df.union(history_df.filter(F.col("run_id") > snapshot_run_id))

    def latest_saved_run(self) -> int | None:
        """Return the run ID of the most recent valid latest-price snapshot, if any."""
        for run_id in self._saved_runs():
            path = self._latest_folder(run_id)
            is_outdated = files.exists(self.spark, f"{path}/{_OUTDATED_MARKER}")
            if files.is_write_complete(self.spark, path) and not is_outdated:
                return run_id
        return None

    def is_finished(self, run_id: int) -> bool:
        return not self.read("runs").filter(F.col("run_id") == run_id).isEmpty()

    def has_own_folders(self, run_id: int) -> bool:
        """Return whether a run has its own partitions, which unlike settled rows are replaceable."""
        return any(self._by_run(table).has(run_id) for table in RUN_COLUMNS)

    def next_run_id(self) -> int:
        """Return the maximum run ID across all tables plus one, or 1 for an empty store."""
        run_id_dfs = (
            self.read(table).select(F.col(column).alias("run_id"))
            for table, column in RUN_COLUMNS.items()
        )
        run_ids_df = reduce(DataFrame.union, run_id_dfs)
        snapshot_run_id = self.latest_saved_run()
        if snapshot_run_id is not None:
            run_ids_df = run_ids_df.filter(F.col("run_id") > snapshot_run_id)
        return (
            run_ids_df.agg(
                F.coalesce(F.max("run_id"), F.lit(snapshot_run_id), F.lit(0))
            ).first()[0]
            + 1
        )

    def write_run(self, table: str, df: DataFrame, run_id: int) -> None:
        """Write one run's partition. A retry replaces only that run's rows."""
        if table == "price_history":
            for snapshot_run_id in self._saved_runs():
                if snapshot_run_id >= run_id:
                    files.create_marker(
                        self.spark,
                        f"{self._latest_folder(snapshot_run_id)}/{_OUTDATED_MARKER}",
                    )
        self._by_run(table).write(run_id, _validate_and_select(table, df))

    def write_runs(self, table: str, df: DataFrame) -> None:
        """Initialize a table from the rows of multiple runs, partitioned by run."""
        column = RUN_COLUMNS[table]
        df = _validate_and_select(table, df)
        # Range partitioning gives a small run one file and splits a large run across many tasks.
        clustered_df = df.repartitionByRange(
            get_shuffle_partitions(self.spark), column, row_salt(df)
        )
        clustered_df.write.mode("errorifexists").partitionBy(column).parquet(
            self._runs_folder(table)
        )

    def write_settled(self, table: str, df: DataFrame) -> None:
        """Initialize a table with unpartitioned rows that no run will replace."""
        write_table(_validate_and_select(table, df), table_path(self.location, table))

    def save_latest(self, df: DataFrame, run_id: int) -> None:
        """Save ``df`` as the snapshot of each product's latest history row as of ``run_id``."""
        # An incomplete snapshot is never read. The next run writes a new one under its own ID.
        if not files.exists(self.spark, self._latest_folder(run_id)):
            write_table(
                _validate_and_select("price_history", df), self._latest_folder(run_id)
            )

    def _runs_folder(self, table: str) -> str:
        return f"{self.location}/{table}"

    def _by_run(self, table: str) -> PartitionedTable:
        path = self._runs_folder(table)
        return PartitionedTable(self.spark, path, SCHEMAS[table], RUN_COLUMNS[table])

    def _latest_folder(self, run_id: int) -> str:
        return f"{self.location}/latest_prices/{run_id}"

    def _saved_runs(self) -> list[int]:
        names = files.list_child_names(self.spark, f"{self.location}/latest_prices")
        return sorted(map(int, names), reverse=True)

    def _parts(self, table: str, validate: bool) -> list[DataFrame]:
        dfs = self.base._parts(table, validate) if self.base else []
        settled_path = table_path(self.location, table)
        if files.exists(self.spark, settled_path):
            dfs.append(read_table(self.spark, settled_path, table, validate))
        if table in RUN_COLUMNS and (partitioned_table := self._by_run(table)).exists():
            dfs.append(partitioned_table.read())
        return dfs


def _validate_and_select(table: str, df: DataFrame) -> DataFrame:
    check_schema(table, df.schema)
    return df.select(*SCHEMAS[table].names)
