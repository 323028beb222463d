"""Parquet tables with fixed schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricelens.schemas import SCHEMAS, check_schema
from pricelens.session import temporary_setting

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_INFER_TIMESTAMP_NTZ_KEY = "spark.sql.parquet.inferTimestampNTZ.enabled"


def table_path(base_dir: str, table: str) -> str:
    """Return the path of ``table`` in ``base_dir``, either a Parquet file or a directory."""
    return f"{base_dir}/{table}.parquet"


def read_table(
    spark: SparkSession, path: str, table: str, validate: bool = False
) -> DataFrame:
    """Read the Parquet data at ``path`` with the fixed schema of ``table``.

    A missing Parquet column reads as nulls, which a load would record as a price change.
    ``validate`` checks the file schema first and raises ``SchemaError`` on a mismatch.
    """
    if validate:
        with temporary_setting(spark, _INFER_TIMESTAMP_NTZ_KEY, "true"):
            check_schema(table, spark.read.parquet(path).schema)
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned table, preserving the schema's column order."""
    # By default Spark runs one task per directory, which costs far more than the listing itself.
    with temporary_setting(
        spark, _LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism
    ):
        return spark.read.schema(schema).parquet(path).select(*schema.names)


def write_table(
    df: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a new table and read it back. Fails if the path already exists."""
    df.write.mode("errorifexists").options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order, filling those missing from ``df`` with nulls."""
    existing_columns = set(df.columns)
    missing_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in schema
        if field.name not in existing_columns
    }
    return df.withColumns(missing_columns).select(*schema.names)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return conform_to_schema(spark.range(0).select().limit(0), schema)
