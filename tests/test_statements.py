"""Check that each query with a reference SQL statement returns the same rows as DuckDB."""

import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from marquee import plans, streaming
from marquee.plans.statements import has_statement, load_statement
from tests.support import assert_same_rows, database, fetch_rows, records

QUERIES_WITH_SQL = {
    name: function
    for package in (plans, streaming)
    for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    if module.name.endswith(".queries")
    for name, function in inspect.getmembers(
        import_module(module.name), inspect.isfunction
    )
    if function.__module__ == module.name and has_statement(name)
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since each mostly waits on small Spark jobs."""
    tests = (item for item in request.session.items if item.module is request.module)
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def run_query(name: str) -> list[dict]:
        return records(QUERIES_WITH_SQL[name](spark, data_dir))

    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, data_dir, name):
    expected = fetch_rows(database(data_dir), load_statement(name))
    assert expected
    assert_same_rows(results[name].result(), expected)
