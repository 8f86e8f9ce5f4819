"""Plain Parquet tables partitioned by week and clustered by package name."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F

from downbeat.columns import NAME, WEEK
from downbeat.functions.dates import date_in_weeks
from downbeat.session import scoped_settings
from downbeat.sources.filesystem import Location, TemporaryFolder, escape_glob
from downbeat.sources.schemas import BUCKET_OBJECTS, column_types, create_empty_df
from downbeat.weeks import ALL_WEEKS, WeekRange

WRITE_SETTINGS = {
    # The rebalance hint requires adaptive query execution, which Spark disables in streaming queries.
    "spark.sql.adaptive.enabled": "true",
    # Write cost depends on partition count as well as data size, so use every core even for small outputs.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
}
# Prefix of the directories, next to a table's partitions, that record its schema in empty Parquet files.
COLUMNS_FOLDER = "_columns"


def folder_date(path: str) -> date:
    """Parse the partition date from a path like `week=2024-01-01` or `week=2024-01-01/part-0.parquet`."""
    return date.fromisoformat(path.partition("/")[0].partition("=")[2])


def load_paths(
    spark: SparkSession, reader: DataFrameReader, root: str, paths: Iterable[str]
) -> DataFrame:
    """Load the given files or directories under `root` without listing any other paths."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    # By default, Spark launches one task per directory just to list its files.
    with scoped_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    ):
        return reader.load([escape_glob(f"{root}/{path}") for path in paths])


def read_folders(
    spark: SparkSession, root: str, folders: list[str], schema: str
) -> DataFrame:
    """Read the given partition directories of the table at `root`. Return an empty DataFrame if there are none."""
    if not folders:
        return create_empty_df(spark, schema)
    reader = spark.read.format("parquet").option("basePath", root).schema(schema)
    return load_paths(spark, reader, root, folders).select(*dict(column_types(schema)))


def write_partitions(
    df: DataFrame, path: str, partition_col: str, mode: str = "errorifexists"
) -> set[date]:
    """Write `df` partitioned by date and return the dates written. Overwrite mode replaces only those partitions."""
    observation = Observation()
    dates = F.array_join(F.collect_set(partition_col).cast("array<string>"), " ").alias(
        "dates"
    )
    with scoped_settings(df.sparkSession, WRITE_SETTINGS):
        # Rebalancing produces one file per date and splits dates that are too large for a single task.
        rebalanced_df = df.hint("rebalance", partition_col).observe(observation, dates)
        writer = rebalanced_df.sortWithinPartitions(
            partition_col, NAME
        ).write.partitionBy(partition_col)
        writer.mode(mode).option("partitionOverwriteMode", "dynamic").parquet(path)
    return set(map(date.fromisoformat, observation.get["dates"].split()))


def require_columns(df: DataFrame, expected_types: dict[str, str], path: str) -> None:
    """Validate the schema of `df` before a write, raising ValueError on a mismatch to keep the table readable."""
    if dict(df.dtypes) != expected_types:
        raise ValueError(
            f"{path} needs the columns {expected_types}, not {dict(df.dtypes)}"
        )


@dataclass(frozen=True)
class WeeklyTable:
    """A table with Hive-style `<path>/<partition>=<Monday>/` partitions, readable by any Parquet reader.

    Setting `evolves` enables schema evolution: writes may add columns, which read as null in older partitions.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: str = WEEK
    evolves: bool = False

    def exists(self) -> bool:
        """Return whether any write has completed, including an empty one."""
        return bool(self.weeks() or self._column_records())

    def weeks(self) -> set[date]:
        """Return the weeks that have a partition directory."""
        return set(map(folder_date, self._location.find(f"{self.partition}=*")))

    def read(self, weeks: WeekRange = ALL_WEEKS) -> DataFrame:
        """Read a range of weeks, pruning all other partitions."""
        folders = [
            f"{self.partition}={week}" for week in sorted(self.weeks()) if week in weeks
        ]
        schema = ", ".join(
            f"`{column}` {dtype}" for column, dtype in self._columns().items()
        )
        return read_folders(self.spark, self.path, folders, schema)

    def files(self) -> DataFrame:
        """List all files under the table as `object_path`, `size_bytes` and `modified_at`, without opening them."""
        if not self._location.exists():
            return create_empty_df(self.spark, BUCKET_OBJECTS)
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = load_paths(self.spark, reader, self.path, [""]).select(
            "path", "length", "modificationTime"
        )
        return files_df.toDF("object_path", "size_bytes", "modified_at")

    def overwrite_partitions(self, df: DataFrame) -> set[date]:
        """Overwrite only the partitions present in `df` and return their weeks."""
        table_types = self._columns()
        added_types = {
            column: dtype
            for column, dtype in df.dtypes
            if self.evolves and column not in table_types
        }
        expected_types = {
            column: (table_types | added_types).get(column) for column in df.columns
        }
        require_columns(df, dict(column_types(self.schema)) | expected_types, self.path)
        if added_types:
            self._record_columns(df)
        written_weeks = write_partitions(df, self.path, self.partition, "overwrite")
        if not written_weeks and not self.exists():
            self._record_columns(df)
        return written_weeks

    def replace_range(self, df: DataFrame, weeks: WeekRange) -> None:
        """Replace all data within `weeks` with the rows of `df` in that range, leaving other partitions unchanged.

        The result does not depend on the range's previous contents, so an interrupted call is safe to retry.
        """
        existing_weeks = {week for week in self.weeks() if week in weeks}
        written_weeks = self.overwrite_partitions(
            df.filter(date_in_weeks(self.partition, weeks))
        )
        # Dynamic partition overwrite skips weeks with no rows, so clear their stale data explicitly.
        self._location.empty_files(
            self._data_files(existing_weeks - written_weeks), df.drop(self.partition)
        )

    def overwrite_files(self, df: DataFrame, files_per_week: int = 1) -> None:
        """Like `overwrite_partitions`, but write to stable `data_<n>.parquet` paths that are never deleted.

        Rows are bucketed by package name, so a package always maps to the same file within a week. Files are staged
        and then renamed over the existing ones. Existing files that receive no rows are emptied.
        """
        require_columns(df, self._columns(), self.path)
        num_tasks = self.spark.sparkContext.defaultParallelism * files_per_week
        week_number = F.floor(F.unix_date(self.partition) / 7)
        task_id = F.pmod(
            week_number * files_per_week
            + F.pmod(F.xxhash64(NAME), F.lit(files_per_week)),
            F.lit(num_tasks),
        )
        sorted_df = df.repartitionById(
            num_tasks, task_id.cast("int")
        ).sortWithinPartitions(self.partition, NAME)
        location = self._location
        existing_weeks = self.weeks()
        stale_files = set()
        with TemporaryFolder(self.spark, self.path, "_staging") as staging:
            sorted_df.write.partitionBy(self.partition).option(
                "maxRecordsPerFile", 0
            ).parquet(staging.uri)
            for week, part_files in groupby(staging.find("*/part-*"), key=folder_date):
                folder = f"{self.partition}={week}"
                targets = {
                    part_file: f"{folder}/data_{_parse_task_number(part_file) % files_per_week}.parquet"
                    for part_file in part_files
                }
                for part_file, target in targets.items():
                    location.move(
                        f"{staging.name}/{part_file}",
                        (
                            target
                            if week in existing_weeks
                            else f"{staging.name}/{target}"
                        ),
                    )
                if week in existing_weeks:
                    stale_files |= set(self._data_files([week])) - set(targets.values())
                else:
                    location.move(f"{staging.name}/{folder}", folder)
        location.empty_files(stale_files, df.drop(self.partition))

    @property
    def _location(self) -> Location:
        return Location(self.spark, self.path)

    def _data_files(self, weeks: Iterable[date]) -> list[str]:
        return [
            file
            for week in weeks
            for file in self._location.find(f"{self.partition}={week}/*.parquet")
        ]

    def _columns(self) -> dict[str, str]:
        columns = dict(column_types(self.schema))
        if schema_files := self.evolves and self._column_records():
            reader = self.spark.read.format("parquet").option("mergeSchema", True)
            columns |= load_paths(self.spark, reader, self.path, schema_files).dtypes
        return columns

    def _column_records(self) -> list[str]:
        return self._location.find(f"{COLUMNS_FOLDER}-*/part-*")

    def _record_columns(self, df: DataFrame) -> None:
        schema_version = len(self._column_records())
        df.limit(0).write.parquet(
            TemporaryFolder(
                self.spark, self.path, f"{COLUMNS_FOLDER}-{schema_version:04d}"
            ).uri
        )


def _parse_task_number(part_file: str) -> int:
    """Parse the writer's task number from a path like `week=2024-01-01/part-00007-1a2b.parquet`."""
    return int(part_file.partition("/")[2].split("-")[1])
