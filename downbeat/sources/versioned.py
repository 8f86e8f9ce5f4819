"""Date-partitioned Parquet tables with atomic overwrites."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from downbeat.functions.dates import date_in_weeks
from downbeat.sources.filesystem import Location, TemporaryFolder
from downbeat.sources.partitioned import (
    folder_date,
    read_folders,
    require_columns,
    write_partitions,
)
from downbeat.sources.schemas import column_types
from downbeat.weeks import ALL_WEEKS, WeekRange

COMMIT_MARKER = "_FINISHED"


class _Version(NamedTuple):
    number: int
    weeks: WeekRange
    folder: str


@dataclass(frozen=True)
class VersionedTable:
    """A table that stores each overwrite in a new version directory, visible once its commit marker exists.

    Each date is read from the latest committed version whose range contains it. Files are immutable, so an
    interrupted write leaves the table unchanged and concurrent readers are unaffected. Assumes a single writer.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: str

    def exists(self) -> bool:
        """Return whether any write has been committed, including an empty one."""
        return bool(self._versions())

    def read(self, weeks: WeekRange = ALL_WEEKS) -> DataFrame:
        """Read the current rows in `weeks`, pruning all other partitions. A table with no commits reads as empty."""
        location = Location(self.spark, self.path)
        folders = []
        newer_ranges = []
        for version in self._versions():
            for path in location.find(f"{version.folder}/{self.partition}=*"):
                if _range_contains_path(weeks, path) and not any(
                    _range_contains_path(newer_range, path)
                    for newer_range in newer_ranges
                ):
                    folders.append(path)
            if _range_covers(version.weeks, weeks):
                break
            newer_ranges.append(version.weeks)
        return read_folders(self.spark, self.path, folders, self.schema)

    def replace_range(self, df: DataFrame, weeks: WeekRange = ALL_WEEKS) -> None:
        """Atomically replace all data within `weeks` (the whole table by default) with `df`'s rows in that range."""
        require_columns(df, dict(column_types(self.schema)), self.path)
        next_version = max(
            (version.number + 1 for version in self._versions()), default=0
        )
        folder = TemporaryFolder(
            self.spark,
            self.path,
            f"version={next_version:06d}_{weeks.first or ''}_{weeks.last or ''}",
        )
        self._write(
            (
                df
                if weeks == ALL_WEEKS
                else df.filter(date_in_weeks(self.partition, weeks))
            ),
            folder.uri,
        )
        folder.touch(COMMIT_MARKER)

    def unused_folders(self) -> list[str]:
        """Return the directories fully superseded by a newer version. They can be expired once readers finish."""
        versions = self._versions()
        return [
            f"{self.path}/{version.folder}"
            for index, version in enumerate(versions)
            if any(
                _range_covers(newer_version.weeks, version.weeks)
                for newer_version in versions[:index]
            )
        ]

    def _write(self, df: DataFrame, path: str) -> None:
        write_partitions(df, path, self.partition)

    def _versions(self) -> list[_Version]:
        """Return the committed versions, newest first."""
        versions = []
        for marker in Location(self.spark, self.path).find(
            f"version=*/{COMMIT_MARKER}"
        ):
            folder = marker.partition("/")[0]
            number, *bounds = (
                folder.removeprefix("version=").rpartition("-")[0].split("_")
            )
            weeks = WeekRange(
                *(date.fromisoformat(bound) if bound else None for bound in bounds)
            )
            versions.append(_Version(int(number), weeks, folder))
        return sorted(versions, key=lambda version: -version.number)


def _range_contains_path(weeks: WeekRange, path: str) -> bool:
    return weeks == ALL_WEEKS or folder_date(path.partition("/")[2]) in weeks


def _range_covers(outer: WeekRange, inner: WeekRange) -> bool:
    return (inner.first or date.min) in outer and (inner.last or date.max) in outer
