"""Hadoop file system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters in `path`."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Location:
    """A file or directory on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._new_path = self._hadoop("fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(self._settings)
        self.uri: str = self._files.makeQualified(self._path).toString().rstrip("/")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this directory."""
        matches = self._files.globStatus(
            self._new_path(f"{escape_glob(self.uri)}/{pattern}")
        )
        if not matches:
            return []
        # Fetch the paths from the JVM as a single string to avoid several Py4J calls per path.
        paths = self._hadoop("fs.FileUtil").stat2Paths(matches)
        listing = (
            getattr(self._spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
        )
        return sorted(path.removeprefix(f"{self.uri}/") for path in listing.split("\n"))

    def touch(self, name: str) -> None:
        """Create an empty file in this directory."""
        self._files.create(self._child(name)).close()

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target` within this directory, overwriting `target` if it is a file."""
        source_path = self._child(source)
        target_path = self._child(target)
        if self._files.exists(target_path) or not self._files.rename(
            source_path, target_path
        ):
            self._context.rename(source_path, target_path, self._overwrite)

    def write_file(self, name: str, df: DataFrame, *sort_cols: str) -> None:
        """Write `df` as a single sorted Parquet file, staged and then renamed so readers never see a partial file."""
        with TemporaryFolder(self._spark, self.uri, "_staging") as staging:
            df.repartition(1).sortWithinPartitions(*sort_cols).write.parquet(
                staging.uri
            )
            (part_file,) = staging.find("part-*")
            self.move(f"{staging.name}/{part_file}", name)

    def empty_files(self, names: Collection[str], template_df: DataFrame) -> None:
        """Replace each file with an empty Parquet file that has the schema of `template_df`, using one Spark job."""
        if not names:
            return
        with TemporaryFolder(self._spark, self.uri, "_staging") as staging:
            template_df.limit(0).write.parquet(staging.uri)
            (part_file,), copy_path = staging.find("part-*"), f"{staging.name}/copy"
            for name in names:
                args = (
                    self._files,
                    staging._child(part_file),
                    self._files,
                    self._child(copy_path),
                    False,
                    self._settings,
                )
                self._hadoop("fs.FileUtil").copy(*args)
                self.move(copy_path, name)

    def _child(self, name: str) -> JavaObject:
        return self._new_path(f"{self.uri}/{name}")

    @cached_property
    def _context(self) -> JavaObject:
        return self._hadoop("fs.FileContext").getFileContext(
            self._files.getUri(), self._settings
        )

    @cached_property
    def _overwrite(self) -> JavaObject:
        rename_option = self._hadoop("fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_option, 1)
        options[0] = rename_option.OVERWRITE
        return options

    def _hadoop(self, class_name: str) -> JavaClass:
        return getattr(self._spark._jvm, f"org.apache.hadoop.{class_name}")


class TemporaryFolder(Location):
    """A directory with a unique random name. Only the current run writes to it, so it is safe to delete.

    When used as a context manager, it is deleted on exit.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def remove(self) -> None:
        self._files.delete(self._path, True)
