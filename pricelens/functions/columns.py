"""Helpers for building column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name or expression to a Column, as Spark's built-in functions do."""
    return F.col(column) if isinstance(column, str) else column


def row_salt(df: DataFrame) -> Column:
    """Return a salt that is stable across task retries and spreads duplicates by partition ID."""
    return F.xxhash64(*df.columns, F.spark_partition_id())
