"""Load and read relational database tables over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import (
    AbstractContextManager,
    ExitStack,
    closing,
    contextmanager,
    nullcontext,
)
from dataclasses import dataclass
from itertools import pairwise
from typing import Any, NamedTuple

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downbeat.columns import NAME
from downbeat.functions.dates import iso_instant
from downbeat.session import is_local

# Session setting with the JDBC URL of the serving database.
DATABASE_SETTING = "spark.downbeat.serving.url"
BATCH_SIZE = 5_000
MAX_STAGING_ATTEMPTS = 3
# Derby signals a successful database drop by raising an exception with this SQLSTATE.
DERBY_DROPPED_SQLSTATE = "08006"

# Delete predicates for `Load.scope`. Name lengths are compared too, since SQL may ignore trailing spaces.
ALL_ROWS_PREDICATE = "1 = 1"
NAME_MATCH_PREDICATE = f"""
    EXISTS (
        SELECT 1 FROM {{staging}} s WHERE s.{NAME} = {{table}}.{NAME} AND LENGTH(s.{NAME}) = LENGTH({{table}}.{NAME})
    )
"""


class Load(NamedTuple):
    """Rows to insert into a table, replacing existing rows that match the optional SQL predicate `scope`."""

    table: str
    rows: DataFrame
    scope: str | None = None


def format_dates_as_iso(df: DataFrame) -> DataFrame:
    """Format date and timestamp columns as ISO strings for storage in the database."""
    timestamp_columns = {
        column: iso_instant(column)
        for column, dtype in df.dtypes
        if dtype == "timestamp"
    }
    date_columns = {
        column: F.col(column).cast("string")
        for column, dtype in df.dtypes
        if dtype == "date"
    }
    return df.withColumns(timestamp_columns | date_columns)


@dataclass(frozen=True)
class Database:
    """A JDBC database reachable by every executor at `url`, with at most `connections` concurrent connections."""

    spark: SparkSession
    url: str
    connections: int = 8

    def create_table(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str] = (),
        required: Sequence[str] = (),
    ) -> None:
        """Create a table from the schema of `df` if it does not exist. Any `key` must start with the package name."""
        with self._connect() as connection:
            if not _table_exists(connection, table):
                definitions = self._columns(df, required) + (
                    self._primary_key(key) if key else []
                )
                _execute_transaction(
                    connection, f"CREATE TABLE {table} ({', '.join(definitions)})"
                )

    def load(self, *loads: Load) -> None:
        """Apply all loads atomically.

        Executors write to staging tables in parallel. A single database transaction then runs the deletes and
        inserts, so readers never see a partial load.
        """
        with self._connect() as connection, ExitStack() as stack:
            statements = []
            for table, df, scope in loads:
                staging, columns = stack.enter_context(
                    self._staged(connection, table, df)
                ), ", ".join(df.columns)
                if scope == NAME_MATCH_PREDICATE:
                    _execute_transaction(
                        connection,
                        f"CREATE INDEX {staging}_names ON {staging} ({NAME})",
                    )
                if scope:
                    statements.append(
                        f"DELETE FROM {table} WHERE {scope.format(table=table, staging=staging)}"
                    )
                statements.append(
                    f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}"
                )
            _execute_transaction(connection, *statements)

    def greatest(self, table: str, column: str) -> Any:
        """Query the database for a column's maximum value. Return None if the table is empty."""
        with self._connect() as connection:
            return _fetch_scalar(connection, f"SELECT MAX({column}) FROM {table}")

    def read(self, table: str) -> DataFrame:
        """Read a table in parallel, partitioned into package name ranges of roughly equal row count."""
        predicates = [ALL_ROWS_PREDICATE]
        if bounds := self._name_quantiles(table):
            inner_predicates = [
                f"{NAME} >= {low} AND {NAME} < {high}" for low, high in pairwise(bounds)
            ]
            predicates = [
                f"{NAME} < {bounds[0]} OR {NAME} IS NULL",
                *inner_predicates,
                f"{NAME} >= {bounds[-1]}",
            ]
        # Disable predicate pushdown for Derby, which cannot compare CLOB values.
        options = {
            "fetchsize": str(BATCH_SIZE),
            "pushDownPredicate": str(not self._is_derby),
        }
        df = self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )
        return df.toDF(*map(str.lower, df.columns)).drop("name_length")

    def _name_quantiles(self, table: str) -> list[str]:
        """Return the package names that partition a table evenly, as SQL literals in database collation order."""
        clauses = f"FROM {table} WHERE {NAME} IS NOT NULL"
        with self._connect() as connection:
            row_count = _fetch_scalar(connection, f"SELECT COUNT(*) {clauses}")
            names = [
                _fetch_scalar(
                    connection,
                    f"SELECT {NAME} {clauses} ORDER BY 1 OFFSET {offset} ROWS FETCH FIRST 1 ROW ONLY",
                )
                for offset in sorted(
                    {row_count * i // self.connections for i in range(self.connections)}
                    - {0}
                )
            ]
        # Backslash escaping in literals varies by database, so exclude names containing one from the bounds.
        return [
            "'{}'".format(name.replace("'", "''"))
            for name in dict.fromkeys(names)
            if "\\" not in name
        ]

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def _connect(self) -> closing[JavaObject]:
        return closing(
            getattr(self.spark._jvm, "java.sql.DriverManager").getConnection(self.url)
        )

    def _columns(self, df: DataFrame, required: Sequence[str] = ()) -> list[str]:
        return [
            f"{column} {self._column_type(column, dtype)}{' NOT NULL' if column in required else ''}"
            for column, dtype in df.dtypes
        ]

    def _column_type(self, column: str, dtype: str) -> str:
        if dtype == "bigint":
            return "BIGINT"
        if not self._is_derby:
            return "TEXT"
        if dtype != "string":
            return "VARCHAR(32)"
        return "VARCHAR(32672)" if column == NAME else "CLOB"

    def _primary_key(self, key: Sequence[str]) -> list[str]:
        if not self._is_derby:
            return [f"PRIMARY KEY ({', '.join(key)})"]
        # Derby ignores trailing spaces in comparisons, so add the length to the key to distinguish 'a' from 'a '.
        return [
            f"name_length INT NOT NULL GENERATED ALWAYS AS (LENGTH({NAME}))",
            f"PRIMARY KEY ({', '.join(key)}, name_length)",
        ]

    @contextmanager
    def _staged(
        self, connection: JavaObject, table: str, df: DataFrame
    ) -> Iterator[str]:
        """Write `df` to a temporary staging table and yield its name.

        If an executor is lost just after committing, the task retry writes duplicate rows. A row
        count check detects this, and the table is then cleared and rewritten.
        """
        staging = f"{table}_{uuid.uuid4().hex}"
        expected_count = df.count()
        writer = format_dates_as_iso(df).write.options(
            batchsize=BATCH_SIZE, numPartitions=self.connections
        )
        _execute_transaction(
            connection, f"CREATE TABLE {staging} ({', '.join(self._columns(df))})"
        )
        try:
            for _ in range(MAX_STAGING_ATTEMPTS):
                writer.jdbc(self.url, staging, mode="append")
                if (
                    _fetch_scalar(connection, f"SELECT COUNT(*) FROM {staging}")
                    == expected_count
                ):
                    yield staging
                    return
                _execute_transaction(connection, f"DELETE FROM {staging}")
            raise RuntimeError(
                f"could not stage exactly {expected_count} rows for {table}"
            )
        finally:
            _execute_transaction(connection, f"DROP TABLE {staging}")


def _execute_transaction(connection: JavaObject, *statements: str) -> None:
    """Execute statements in a single transaction."""
    connection.setAutoCommit(False)
    try:
        with closing(connection.createStatement()) as cursor:
            for statement in statements:
                cursor.executeUpdate(statement)
        connection.commit()
    except Exception:
        connection.rollback()
        raise


def _table_exists(connection: JavaObject, table: str) -> bool:
    metadata = connection.getMetaData()
    stored_name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
    with closing(
        metadata.getTables(None, connection.getSchema(), stored_name, None)
    ) as result_set:
        return result_set.next()


def _fetch_scalar(connection: JavaObject, query: str) -> Any:
    with closing(connection.createStatement()) as cursor:
        result_set = cursor.executeQuery(query)
        result_set.next()
        return result_set.getObject(1)


def open_configured_database(spark: SparkSession) -> AbstractContextManager[Database]:
    """Open the database configured by `spark.downbeat.serving.url`, or an embedded one if it is unset."""
    url = spark.conf.get(DATABASE_SETTING, None)
    return nullcontext(Database(spark, url)) if url else embedded_database(spark)


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Create an embedded in-memory Derby database and drop it on exit.

    It does not listen on a port, so executors in other processes cannot connect to it.
    """
    if not is_local(spark):
        raise ValueError(
            "an embedded database works in local mode only; give the JDBC URL of a shared one"
        )
    url = f"jdbc:derby:memory:serving{uuid.uuid4().hex}"
    driver_manager = spark._jvm.java.sql.DriverManager
    # Without this, Derby leaves a log file in the working directory.
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    driver_manager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url)
    finally:
        try:
            driver_manager.getConnection(f"{url};drop=true")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != DERBY_DROPPED_SQLSTATE:
                raise
