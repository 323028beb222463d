"""Helpers for reading the input tables of named queries."""

from pyspark.sql import DataFrame, SparkSession

from pricelens.schemas import STORE_TABLES
from pricelens.sources.scratch import new_scratch_path
from pricelens.sources.store import Store
from pricelens.sources.tables import read_table, table_path


def table(
    spark: SparkSession, data_dir: str, name: str, validate: bool = False
) -> DataFrame:
    """Read a store table or a capture table from ``data_dir``."""
    if name in STORE_TABLES:
        return Store.open(spark, data_dir).read(name, validate)
    return read_table(spark, table_path(data_dir, name), name, validate)


def tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [table(spark, data_dir, name) for name in names]


def read_products_and_prices(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the product catalogue and the subset of history needed to derive current prices."""
    store = Store.open(spark, data_dir)
    return store.read("products"), store.abridged_history()


def create_scratch_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a writable copy of the store in scratch space."""
    return Store.open(spark, data_dir).branch(new_scratch_path(spark, "store"))


def create_empty_store(spark: SparkSession) -> Store:
    return Store(spark, new_scratch_path(spark, "store"))
