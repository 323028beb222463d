"""Cold storage for archived price history, with one numbered directory per batch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.schemas import SCHEMAS
from pricelens.sources import files
from pricelens.sources.store import Store
from pricelens.sources.tables import create_empty_df, table_path, write_table

_SCHEMA = SCHEMAS["price_history"]
_METADATA_TABLE = "cold_tier"
_METADATA_SCHEMA = "location string, last_move int, retention_days int"


@dataclass(frozen=True)
class Archive:
    """An append-only archive. Only committed batches are read, so partial writes are ignored."""

    spark: SparkSession
    location: str

    def read(self, max_batch_id: int | None = None) -> DataFrame:
        """Read all batches, or those up to ``max_batch_id``. A missing archive reads as empty."""
        batch_ids = (
            batch_id
            for batch_id in self._numbers()
            if batch_id <= (max_batch_id or batch_id)
        )
        committed_paths = [
            self._folder(batch_id) for batch_id in batch_ids if self.has_move(batch_id)
        ]
        if not committed_paths:
            return create_empty_df(self.spark, _SCHEMA)
        return self.spark.read.schema(_SCHEMA).parquet(*committed_paths)

    def extend(self, df: DataFrame) -> int:
        """Append ``df`` as a new batch and return its ID."""
        batch_id = max(self._numbers(), default=0) + 1
        write_table(df.select(*_SCHEMA.names), self._folder(batch_id))
        return batch_id

    def has_move(self, batch_id: int) -> bool:
        return files.is_write_complete(self.spark, self._folder(batch_id))

    def _folder(self, batch_id: int) -> str:
        return f"{self.location}/{batch_id}"

    def _numbers(self) -> list[int]:
        return [int(name) for name in files.list_child_names(self.spark, self.location)]


@dataclass(frozen=True)
class ColdTier:
    """Metadata linking a store to its archived rows, so that repairs always include them.

    The store owns the batches up to ``last_move``; later ones belong to newer copies of the store.
    """

    archive: Archive
    last_move: int
    retention_days: int

    @classmethod
    def of(cls, store: Store) -> ColdTier | None:
        """Load the store's cold tier metadata, or return None if it was never archived."""
        path = table_path(store.location, _METADATA_TABLE)
        if not files.exists(store.spark, path):
            return store.base and cls.of(store.base)
        location, *other_fields = (
            store.spark.read.schema(_METADATA_SCHEMA).parquet(path).first()
        )
        return cls(Archive(store.spark, location), *other_fields)

    def note_in(self, store: Store) -> None:
        metadata = store.spark.range(1, numPartitions=1).select(
            F.lit(files.qualify_path(store.spark, self.archive.location)).alias(
                "location"
            ),
            F.lit(self.last_move).alias("last_move"),
            F.lit(self.retention_days).alias("retention_days"),
        )
        write_table(metadata, table_path(store.location, _METADATA_TABLE))

    def is_in(self, archive: Archive) -> bool:
        return (
            files.qualify_path(archive.spark, archive.location) == self.archive.location
        )

    def read(self) -> DataFrame:
        """Read the store's archived rows. Raise if missing, as the history would be incomplete."""
        if not self.archive.has_move(self.last_move):
            raise FileNotFoundError(
                f"The store's archive at {self.archive.location} is gone"
            )
        return self.archive.read(self.last_move)
