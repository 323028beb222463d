"""Named queries run on typical, edge-case and empty tables, and match their reference SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from pricelens.plans.registry import has_reference_sql, get_named_queries
from tests.support.compare import assert_same_rows
from tests.support.tables import run_reference_sql

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_reference_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not has_reference_sql(name)]

# The edge-case tables use a session that splits skewed keys, as would happen at scale.
SESSIONS = {"small_dir": "spark", "awkward_dir": "slicing_spark", "empty_dir": "spark"}


@pytest.fixture(scope="module")
def results(request: pytest.FixtureRequest) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected tests' queries concurrently, since small queries are latency-bound."""

    def run_query(name: str, session, data_dir: str):
        return QUERIES[name](session, data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query,
            case["name"],
            request.getfixturevalue(SESSIONS[case["tables"]]),
            request.getfixturevalue(case["tables"]),
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SESSIONS)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, results, name, tables):
    expected = run_reference_sql(request.getfixturevalue(tables), name)
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_only_digest_queries_return_rows_for_empty_tables(results, name, tables):
    expected_rows = {"digest": 1, "digest_parts": 1, "scrape_to_digest": 2}.get(name, 0)
    assert results[name, tables].result().num_rows == expected_rows
