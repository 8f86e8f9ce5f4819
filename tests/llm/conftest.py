"""Fixtures for the text operator tests."""

import pytest

from downbeat.session import scoped_settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Use three partitions, which still distributes each group but starts far fewer Python tasks than the usual eight."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.leafNodeDefaultParallelism": "3",
    }
    with scoped_settings(spark, settings):
        yield
