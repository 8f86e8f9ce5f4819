"""Fixtures shared by all tests."""

import pytest

from downbeat.cli import QUERIES
from downbeat.session import build_session
from downbeat.sources.logs import SOURCES
from tests.support import append_file, collect_sorted_rows


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="folder in TEST_DATA_DIR on which queries meet their SQL",
    )


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC, with daylight saving time, to expose results that depend on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "4g",
        # The tests run hundreds of tiny plans once each, so the optimizing JIT compiler is not worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def answer(spark, tmp_path_factory):
    """Provide a function that runs a named query on the given source table rows and returns the sorted result."""

    def run_query(query, **tables):
        input_dir = tmp_path_factory.mktemp(query)
        for source in SOURCES:
            append_file(input_dir, source, tables.pop(source.name, []))
        return collect_sorted_rows(QUERIES[query](spark, str(input_dir), **tables))

    return run_query
