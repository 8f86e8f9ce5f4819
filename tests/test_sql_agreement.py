"""Check each query against its reference SQL, if any, on the shared tables plus edge-case rows."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pyarrow.parquet as pq
import pytest

from downbeat.cli import QUERIES
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import append_file, assert_matches_sql, data_dir

SQL_BY_QUERY = {
    name: getattr(import_module(f"{query.__module__}_sql"), name.upper(), None)
    for name, query in QUERIES.items()
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory, pytestconfig):
    tables_dir = tmp_path_factory.mktemp("tables")
    for source, rows in EDGE_CASE_ROWS.items():
        append_file(
            tables_dir,
            source,
            pq.read_table(source.path(data_dir(pytestconfig.getoption("tables")))),
        )
        append_file(tables_dir, source, rows)
    return str(tables_dir)


@pytest.fixture(scope="module")
def comparisons(spark, tables, request):
    """Run the selected comparisons concurrently in separate sessions, since a single one leaves most cores idle."""

    def compare_with_sql(name):
        return assert_matches_sql(
            QUERIES[name](spark.newSession(), tables), SQL_BY_QUERY[name], tables
        )

    module_tests = [item for item in request.session.items if item.path == request.path]
    selected_queries = [
        item.callspec.params["name"]
        for item in module_tests
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare_with_sql, name) for name in selected_queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name, sql in SQL_BY_QUERY.items() if sql])
def test_query_matches_reference_sql(comparisons, name):
    assert comparisons[name].result() > 0


def test_only_estimate_queries_lack_reference_sql():
    assert {
        QUERIES[name].__module__ for name, sql in SQL_BY_QUERY.items() if not sql
    } == {"downbeat.plans.estimates"}
