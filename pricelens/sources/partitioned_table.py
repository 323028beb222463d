"""Tables partitioned by run or batch, whose partitions can be replaced without deleting files.

::

    <location>/run_id=402/                       the initial attempt of a run
    <location>/_retries/run_id=402/attempt=2/    a retry

Readers use a partition's latest completed retry instead of its initial directory. Replacement is
therefore atomic, an interrupted retry has no effect, and an in-flight query keeps reading the
files that it started with.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricelens.sources import files
from pricelens.sources.tables import create_empty_df, read_partitioned, write_table


@dataclass(frozen=True)
class PartitionedTable:
    """A table at ``location``, partitioned by the integer ``column`` of its ``schema``."""

    spark: SparkSession
    location: str
    schema: StructType
    column: str

    def exists(self) -> bool:
        return files.exists(self.spark, self.location)

    def values(self) -> list[int]:
        """Return all partition values in ascending order, including incomplete partitions."""
        return self._numbers_in(self.location)

    def has(self, value: int) -> bool:
        return files.exists(self.spark, self._first_folder(value))

    def read(self) -> DataFrame:
        """Read the current rows of all partitions. A missing table reads as empty."""
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        df = read_partitioned(self.spark, self.location, self.schema)
        retry_paths = {
            value: path
            for value in self._numbers_in(self._retries)
            if (path := self._newest_retry(value))
        }
        if not retry_paths:
            return df
        reader = self.spark.read.schema(self.schema).option("basePath", self._retries)
        retries_df = reader.parquet(*retry_paths.values()).select(*self.schema.names)
        return df.filter(~F.col(self.column).isin(*retry_paths)).union(retries_df)

    def written(self, value: int) -> DataFrame | None:
        """Read a partition's last completed write, without ``column``, or return None."""
        path = self._newest_retry(value) or self._first_folder(value)
        if not files.is_write_complete(self.spark, path):
            return None
        file_schema = StructType(
            [field for field in self.schema if field.name != self.column]
        )
        return self.spark.read.schema(file_schema).parquet(path)

    def write(self, value: int, df: DataFrame) -> DataFrame:
        """Create or replace a partition from ``df`` and read it back, without ``column``."""
        path = self._first_folder(value)
        if self.has(value):
            path = self._retry_folder(value, max(self._attempts(value), default=1) + 1)
        return write_table(df.drop(self.column), path)

    @property
    def _retries(self) -> str:
        return f"{self.location}/_retries"

    def _first_folder(self, value: int) -> str:
        return f"{self.location}/{self.column}={value:d}"

    def _retry_folder(self, value: int, attempt: int) -> str:
        return f"{self._retries}/{self.column}={value:d}/attempt={attempt}"

    def _attempts(self, value: int) -> list[int]:
        return self._numbers_in(f"{self._retries}/{self.column}={value:d}")

    def _newest_retry(self, value: int) -> str | None:
        paths = (
            self._retry_folder(value, attempt)
            for attempt in reversed(self._attempts(value))
        )
        return next(
            (path for path in paths if files.is_write_complete(self.spark, path)), None
        )

    def _numbers_in(self, path: str) -> list[int]:
        return sorted(
            int(name.partition("=")[2])
            for name in files.list_child_names(self.spark, path)
        )
