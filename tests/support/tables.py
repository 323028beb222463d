"""Build small tables from literal rows, in memory or as Parquet files."""

import datetime
from collections.abc import Iterable, Mapping
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from pricelens.plans.registry import load_reference_sql
from pricelens.schemas import SCHEMAS

INPUT_TABLES = tuple(name for name in SCHEMAS if name != "quarantine")


def parse_timestamp(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


def parse_date(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def create_arrow_table(table: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples in schema order. Decimals and timestamps may be strings."""
    schema = to_arrow_schema(SCHEMAS[table])

    def cast_value(value, field: pa.Field):
        if value is not None and pa.types.is_decimal(field.type):
            return Decimal(str(value))
        return (
            parse_timestamp(value)
            if isinstance(value, str) and pa.types.is_timestamp(field.type)
            else value
        )

    records = [
        {
            field.name: cast_value(value, field)
            for value, field in zip(row, schema, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(spark: SparkSession, table: str, rows: Iterable[tuple] = ()) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows), SCHEMAS[table])


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(table, tables.get(table, ())),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, query: str, **overrides: pa.Table) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``, with optional per-table overrides."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            if table in overrides:
                connection.register(table, overrides[table])
            else:
                connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(
                    table
                )
        return connection.sql(query).to_arrow_table()


def run_reference_sql(data_dir: str, name: str, **overrides: pa.Table) -> pa.Table:
    """Run the named reference SQL query in DuckDB and return its result."""
    return run_sql(data_dir, load_reference_sql(name), **overrides)
