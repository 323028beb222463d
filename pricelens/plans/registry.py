"""Registry of named queries and their reference SQL."""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from pricelens.plans import (
    availability,
    bargains,
    captures,
    identity,
    loads,
    market,
    prices,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    captures,
    loads,
    bargains,
    prices,
    market,
    availability,
    identity,
    streams,
)
_SQL_DIR = resources.files("pricelens.plans") / "sql"


def get_named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def has_reference_sql(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_reference_sql(name: str) -> str:
    """Load a query's DuckDB SQL, expanding each ``${other}`` to a subquery from ``other.sql``."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_reference_sql(match[1])})", sql
    )
