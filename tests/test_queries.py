"""Compare every exact query with its SQL or brute-force reference implementation."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cache
from importlib import import_module
from pathlib import Path

import pytest

from feedloom.plans import sql
from feedloom.plans.catalog import all_queries
from tests.naive.terms import Data
from tests.support import assert_same_rows, run_duckdb

QUERIES = all_queries()
STATEMENTS = sql.load_statements()
APPROXIMATE_QUERIES = {
    name for name in QUERIES if name.startswith(("approx_", "learn_"))
}
EXPECTED_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)

load_data = cache(Data)


def run_query(spark, data_dir, name):
    """Check the column names and types that consumers rely on, then return the query result as an Arrow table."""
    result_df = QUERIES[name](spark, data_dir)
    assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_COLUMNS[name]
    return result_df.toArrow()


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield futures for the selected queries. They run concurrently because no single query saturates all cores."""
    tests = [item for item in request.session.items if item.module is request.module]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in tests)
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, spark, data_dir, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_its_sql(results, data_dir, name):
    result = results[name].result()
    expected = run_duckdb(data_dir, STATEMENTS[name])
    assert result.column_names == expected.column_names
    assert_same_rows(result.to_pylist(), expected.to_pylist())


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in QUERIES
        if name not in STATEMENTS and name not in APPROXIMATE_QUERIES
    ],
)
def test_query_matches_brute_force(results, data_dir, name):
    reference_query = getattr(
        import_module(
            QUERIES[name].__module__.replace("feedloom.plans", "tests.naive")
        ),
        name,
    )
    assert_same_rows(
        results[name].result().to_pylist(), reference_query(load_data(data_dir))
    )
