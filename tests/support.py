"""Helpers for building test rows and for comparing results."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Sequence
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from downbeat.operators.staging import stage_downloads, stage_uploads
from downbeat.sources import logs


def data_dir(scale_factor: str) -> str:
    """Return the shared test data directory for a scale factor, such as "sf0.01"."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def at(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text).replace(tzinfo=UTC)


def day(text: str) -> date:
    return date.fromisoformat(text)


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build a table from tuples, or from dicts in which missing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def append_file(base_dir: Path, source: logs.Source, rows: list | pa.Table) -> None:
    """Append rows to a raw table under `base_dir` as a new Parquet file."""
    table_dir = Path(source.path(str(base_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    table = (
        rows if isinstance(rows, pa.Table) else make_arrow_table(source.schema, rows)
    )
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def make_download(project: str | None, timestamp: str | None, **columns) -> dict:
    return {"project": project, "timestamp": at(timestamp), **columns}


def make_upload(
    name: str | None, version: str | None, upload_time: str | None, **columns
) -> dict:
    return {"name": name, "version": version, "upload_time": at(upload_time), **columns}


def make_request(
    log_id: int,
    query: str = "",
    route: str = "/packages-graph",
    when: str = "2024-01-31",
    **columns,
) -> dict:
    record = {
        "log_id": log_id,
        "requested_at": at(when),
        "http_method": "GET",
        "route": route,
    }
    return record | {"page_url": f"https://site.example/?{query}"} | columns


def make_staged_downloads(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return stage_downloads(frame(spark, logs.DOWNLOADS.schema, rows))


def make_staged_uploads(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return stage_uploads(frame(spark, logs.UPLOADS.schema, rows))


def _sorted_tuples(table: pa.Table) -> list[tuple]:
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.field(index).type),
    )

    def sort_key(row: tuple) -> list:
        values = (row[index] for index in sort_indices)
        return [
            (
                value is not None,
                repr(value) if isinstance(value, list | dict) else value,
            )
            for value in values
        ]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with nulls first and timestamps in UTC."""
    return _sorted_tuples((df.select(*columns) if columns else df).toArrow())


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), mode)


def count_rows_per_task(df: DataFrame) -> Counter:
    """Return the number of rows each task produces, keyed by partition ID."""
    return Counter(dict(df.groupBy(F.spark_partition_id()).count().collect()))


def largest_task_share(df: DataFrame) -> float:
    row_counts = count_rows_per_task(df)
    return max(row_counts.values()) / row_counts.total()


def run_sql(
    sql: str, base_dir: str | Path, sources: Sequence[logs.Source] = logs.SOURCES
) -> pa.Table:
    """Run DuckDB SQL against the raw tables under `base_dir`."""
    with duckdb.connect(config={"memory_limit": "2GB"}) as connection:
        connection.execute("set timezone = 'UTC'")
        for source in sources:
            path = Path(source.path(str(base_dir)))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(source.name)
        return connection.sql(sql).to_arrow_table()


def collect_sql_rows(sql: str, base_dir: str | Path) -> list[tuple]:
    return _sorted_tuples(run_sql(sql, base_dir))


def _strictly_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_matches_sql(
    df: DataFrame,
    sql: str,
    base_dir: str | Path,
    sources: Sequence[logs.Source] = logs.SOURCES,
) -> int:
    """Assert that `df` has the same columns and rows as the SQL result, and return the row count."""
    expected_table = run_sql(sql, base_dir, sources)
    assert (
        df.columns == expected_table.column_names
    ), f"{df.columns} != {expected_table.column_names}"
    actual = collect_sorted_rows(df)
    expected = _sorted_tuples(expected_table)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(_strictly_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
    return len(actual)
