"""Read and write usage events as JSON Lines, using a schema that product analytics tools can import."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENVELOPE_COLUMNS = ("log_id", "event", "distinct_id")
STORED_EVENTS_SCHEMA = """
    log_id bigint, event string, distinct_id string,
    properties struct<
        package: string, packages: array<string>, time_range: string, show_percentage: boolean,
        hx_trigger: string, request_id: string, source: string
    >
"""


def write_events(events: DataFrame, path: str) -> None:
    """Write events to a new directory, nesting non-envelope columns under `properties` and preserving null fields."""
    properties = F.struct(
        *(column for column in events.columns if column not in ENVELOPE_COLUMNS)
    )
    events.select(*ENVELOPE_COLUMNS, properties.alias("properties")).write.json(
        path, ignoreNullFields=False
    )


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read stored events and flatten `properties` into top-level columns."""
    return (
        spark.read.schema(STORED_EVENTS_SCHEMA)
        .json(path, mode="FAILFAST")
        .select(*ENVELOPE_COLUMNS, "properties.*")
    )
