"""Batch and streaming readers for a directory of raw tables.

Each table is stored at `<data_dir>/<name>.parquet`, as a single file or an optionally partitioned directory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from downbeat.sources import schemas
from downbeat.sources.filesystem import Location, escape_glob


@dataclass(frozen=True)
class Source:
    """A raw table and its declared schema."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream, processing existing files first and then new files as they arrive."""
        path = self.path(data_dir)
        if Location(spark, path).is_file():
            # The file stream source requires a directory or a glob, so use a glob that matches only this file.
            path = f"{escape_glob(str(data_dir))}/{{{self.name}.parquet}}"
        reader = spark.readStream.schema(self.schema)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(path)


DOWNLOADS = Source("file_downloads", schemas.FILE_DOWNLOADS)
UPLOADS = Source("distribution_metadata", schemas.DISTRIBUTION_METADATA)
REQUESTS = Source("web_requests", schemas.WEB_REQUESTS)
JOB_RUNS = Source("job_runs", schemas.JOB_RUNS)
BUCKET_OBJECTS = Source("bucket_objects", schemas.BUCKET_OBJECTS)
PROXY_REPORTS = Source("daily_downloads", schemas.DAILY_DOWNLOADS)

SOURCES = (DOWNLOADS, UPLOADS, REQUESTS, JOB_RUNS, BUCKET_OBJECTS, PROXY_REPORTS)
