"""Corpus queries match their reference SQL run in DuckDB."""

import duckdb
import pytest

from pricelens.llm import queries
from tests.support.compare import assert_same_rows

QUERIES_WITH_SQL = [
    "lm_scores",
    "exact_copies",
    "near_copies",
    "repeated_passages",
    "infilling_examples",
    "compressed_vectors",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, medium_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{medium_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(queries.load_sql(name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, medium_dir), expected)
