"""Publish the weekly metrics as open data."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from downbeat.operators.publishing import build_manifest, prepare_metrics_for_publishing
from downbeat.sources import schemas
from downbeat.sources.filesystem import Location
from downbeat.sources.partitioned import WeeklyTable
from downbeat.weeks import DateArgument, WeekRange

log = logging.getLogger(__name__)

DATASET = "weekly-downloads"
MANIFEST_FILE = "manifest.parquet"


def write_manifest(manifest: DataFrame, dataset_dir: str) -> None:
    """Overwrite the manifest in `dataset_dir`, sorted by week. It is a single file so that its URL is stable."""
    Location(manifest.sparkSession, dataset_dir).write_file(
        MANIFEST_FILE, manifest, "week", "url"
    )


def read_manifest(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read the manifest in `dataset_dir`."""
    return spark.read.schema(schemas.MANIFEST).parquet(f"{dataset_dir}/{MANIFEST_FILE}")


class PublicDataset:
    """A week-partitioned dataset and its manifest, stored in `store` and served publicly at `public_base`.

    URLs stay valid when a week is republished. Each week has one row per package, so
    `files_per_week` only needs increasing for an index with many millions of packages.
    """

    def __init__(
        self, spark: SparkSession, store: str, public_base: str, files_per_week: int = 1
    ) -> None:
        if not store or not public_base:
            raise ValueError("publishing needs both a store and its public base URL")
        self.spark = spark
        self.files_per_week = files_per_week
        self.store = Location(spark, store).uri
        self.public_base = public_base.rstrip("/")
        self.table = WeeklyTable(
            spark,
            f"{self.store}/{DATASET}",
            schemas.PUBLISHED_METRICS,
            partition="week",
        )

    def publish(
        self, metrics: DataFrame, now: datetime, start: DateArgument, end: DateArgument
    ) -> WeekRange:
        """Publish the weeks whose Monday falls between `start` and `end`, inclusive, then rebuild the manifest.

        Unlike a sync, this skips the first week if `start` is mid-week, and it never deletes a
        partition: a week with no input rows keeps its existing files.
        """
        weeks = WeekRange.starting_between(start, end)
        if weeks.first <= weeks.last:
            self.table.overwrite_files(
                prepare_metrics_for_publishing(metrics, weeks, now), self.files_per_week
            )
            log.info("Published %s to %s", weeks, self.table.path)
        self.rebuild_manifest()
        return weeks

    def rebuild_manifest(self) -> None:
        """Rebuild the manifest from all published files currently in the store."""
        write_manifest(
            build_manifest(self.table.files(), self.store, DATASET, self.public_base),
            self.table.path,
        )

    def read(self) -> DataFrame:
        """Read all published rows."""
        return self.table.read()

    def manifest(self) -> DataFrame:
        """Read the week and public URL of every published file."""
        return read_manifest(self.spark, self.table.path)
