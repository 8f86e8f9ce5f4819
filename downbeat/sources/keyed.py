"""Merge-on-read upserts on plain Parquet, for tables updated by key rather than by weekly partition."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from downbeat.sources.filesystem import Location, TemporaryFolder, escape_glob
from downbeat.sources.schemas import column_types, create_empty_df

CHANGES, SNAPSHOT = "changes", "snapshot"


class _Commit(NamedTuple):
    """A committed write. A snapshot includes the change batch with the same version and sorts after it."""

    version: int
    kind: str
    folder: str


class KeyedTable:
    """A table stored as a snapshot plus versioned change batches, each replacing all earlier rows for its keys.

    Every write goes to a new directory and is committed once Spark writes its `_SUCCESS` marker. Upserts are
    therefore atomic, their cost is proportional to the batch size, and an interrupted write leaves the table
    unchanged. Long chains of change batches are compacted into a new snapshot. Assumes a single writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        fold_after: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.fold_after = fold_after
        self._written: list[tuple[int, TemporaryFolder]] = []

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Return the current rows, or an empty DataFrame if the table has never been written.

        `key_filter` must reference only key columns. Unlike a filter on the result, it is pushed down to every scan.
        """
        active_commits = self._chain()
        if not active_commits:
            return create_empty_df(self.spark, self.schema)
        base_df, *change_dfs = (
            self._scan(commit).filter(F.lit(True) if key_filter is None else key_filter)
            for commit in active_commits
        )
        if not change_dfs:
            return base_df
        versions = (F.lit(commit.version) for commit in active_commits[1:])
        batches = [
            batch.withColumn("_version", version)
            for batch, version in zip(change_dfs, versions, strict=True)
        ]
        changes_df = reduce(DataFrame.unionByName, batches)
        if len(batches) > 1:
            version_rank = F.rank().over(
                Window.partitionBy(*self.key).orderBy(F.desc("_version"))
            )
            changes_df = changes_df.withColumn("_recency", version_rank).filter(
                "_recency = 1"
            )
        join_condition = [
            base_df[column].eqNullSafe(changes_df[column]) for column in self.key
        ]
        return base_df.join(changes_df, join_condition, "left_anti").unionByName(
            changes_df.select(*base_df.columns)
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Replace the existing rows for each key in `df`, insert new keys, and return the stored batch.

        Streaming jobs pass the batch ID as `version` to make replays idempotent.
        """
        active_commits = self._chain()
        latest_version = active_commits[-1].version if active_commits else -1
        if version is None:
            version = latest_version + 1
        if version < latest_version:
            raise ValueError(
                f"{self.path} is at version {latest_version} and cannot go back to {version}"
            )
        if version == latest_version:
            # Force evaluation of the replayed batch: the stream only commits its state when the batch is computed.
            df.write.format("noop").mode("overwrite").save()
        else:
            if len(active_commits) > self.fold_after:
                self._commit(self.read(), latest_version, SNAPSHOT)
                self._discard_own_folders(before=active_commits[0].version)
            self._commit(df, version, CHANGES)
        return self._scan(
            next(
                commit for commit in self._commits() if commit[:2] == (version, CHANGES)
            )
        )

    def unused_folders(self) -> list[str]:
        """Return the commit directories superseded by a later snapshot. They can be expired once readers finish."""
        active_commits = self._chain()
        return [
            f"{self.path}/{commit.folder}"
            for commit in self._commits()
            if commit.version < active_commits[0].version
        ]

    def _commits(self) -> list[_Commit]:
        commits = []
        for marker in Location(self.spark, self.path).find("[0-9]*-*-*/_SUCCESS"):
            folder = marker.partition("/")[0]
            version, kind, _ = folder.split("-")
            commits.append(_Commit(int(version), kind, folder))
        return sorted(commits)

    def _chain(self) -> list[_Commit]:
        """Return the active commits: the latest snapshot, if any, and all subsequent change batches."""
        commits = self._commits()
        start = max(
            (index for index, commit in enumerate(commits) if commit.kind == SNAPSHOT),
            default=0,
        )
        return commits[start:]

    def _scan(self, commit: _Commit) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            f"{escape_glob(self.path)}/{commit.folder}"
        )

    def _commit(self, df: DataFrame, version: int, kind: str) -> None:
        folder = TemporaryFolder(self.spark, self.path, f"{version:010d}-{kind}")
        # Sort by key so that filters on the leading key column can skip most Parquet pages.
        writer = (
            df.select(*dict(column_types(self.schema)))
            .sortWithinPartitions(*self.key)
            .write
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            folder.uri
        )
        self._written.append((version, folder))

    def _discard_own_folders(self, before: int) -> None:
        """Delete this writer's commits older than the previous snapshot, to bound a long-running stream's storage."""
        while self._written and self._written[0][0] < before:
            self._written.pop(0)[1].remove()
