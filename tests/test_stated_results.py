"""Every named query with reference SQL must match the result of running that SQL in DuckDB."""

from pathlib import Path

import pytest

from tests.support import assert_same_rows, run_sql
from tickyard.plans.catalog import discover_queries
from tickyard.plans.sql import load_reference_metric_sql, load_expected_result_sql

QUERIES = discover_queries()
EXPECTED_RESULTS = load_expected_result_sql()


@pytest.fixture(scope="module")
def results(spark, data_dirs, run_ahead):
    def run_query(data: str, name: str):
        return QUERIES[name](spark, data_dirs[data]).toArrow()

    return run_ahead(test_query_returns_its_stated_result, run_query)


@pytest.mark.parametrize("name", sorted(EXPECTED_RESULTS))
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_query_returns_its_stated_result(request, results, data_dirs, data, name):
    assert_same_rows(
        results[request.node.name].result(),
        run_sql(data_dirs[data], EXPECTED_RESULTS[name]),
    )


def test_every_sql_statement_has_matching_query():
    assert {*EXPECTED_RESULTS, *load_reference_metric_sql()} <= set(QUERIES)


def test_every_query_is_documented():
    query_docs = (Path(__file__).parent.parent / "docs/queries.md").read_text()
    assert [
        name
        for name, query in QUERIES.items()
        if f"| `{name}` | {query.__doc__} |" not in query_docs
    ] == []
