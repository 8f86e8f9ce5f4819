"""Streaming jobs, each run from empty state until all available log data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downbeat.columns import DOWNLOAD_DATE
from downbeat.plans.snapshot import TAKEN_AT, Snapshot
from downbeat.session import new_scratch_path
from downbeat.streaming import downloads, ingest, monitoring, site, uploads


def ingest_download_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the download log into a date-partitioned table and return daily aggregates of the stored rows."""
    ingested_df = ingest.DownloadLogStream(
        spark, new_scratch_path(spark, "stream")
    ).catch_up(data_dir)
    return ingested_df.groupBy(DOWNLOAD_DATE).agg(
        F.count("*").alias("downloads"),
        F.count_distinct("project").alias("packages"),
        F.count_if("details.ci").alias("ci_downloads"),
        F.min("timestamp").alias("first_download_at"),
        F.max("timestamp").alias("last_download_at"),
    )


def stream_weekly_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count downloads per package and week, emitting each closed week and updating it for late-arriving rows."""
    return downloads.WeeklyDownloadsStream(
        spark, new_scratch_path(spark, "stream")
    ).catch_up(data_dir)


def stream_on_time_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count downloads per package and week with a watermark, emitting each closed week once."""
    return downloads.OnTimeWeeksStream(
        spark, new_scratch_path(spark, "stream"), TAKEN_AT
    ).catch_up(data_dir)


def stream_weekly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the weekly metrics, correcting subsequent totals and first distribution weeks when late rows arrive."""
    packages_df = Snapshot(spark, data_dir).packages
    return downloads.WeeklyMetricsStream(
        spark, new_scratch_path(spark, "stream"), packages_df
    ).catch_up(data_dir)


def stream_rolling_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain download counts per package over sliding four-week windows."""
    return downloads.RollingDownloadsStream(
        spark, new_scratch_path(spark, "stream")
    ).catch_up(data_dir)


def stream_download_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track when each package's cumulative downloads reach 10, 100, 1,000 and so on."""
    return downloads.MilestonesStream(
        spark, new_scratch_path(spark, "stream")
    ).catch_up(data_dir)


def stream_package_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming uploads into the package dimension table."""
    return uploads.PackageDimensionStream(
        spark, new_scratch_path(spark, "stream")
    ).catch_up(data_dir)


def stream_release_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the upload and download streams to count each file's downloads within 72 hours of upload."""
    return uploads.ReleaseDownloadsStream(
        spark, new_scratch_path(spark, "stream")
    ).catch_up(data_dir)


def stream_source_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect event-time gaps longer than the freshness threshold in both source streams."""
    return monitoring.SourceGapsStream(
        spark, new_scratch_path(spark, "stream")
    ).catch_up(data_dir)


def stream_usage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count package usage events per day, deduplicating redelivered log lines."""
    return site.UsageCountsStream(spark, new_scratch_path(spark, "stream")).catch_up(
        data_dir
    )


def stream_visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the request stream and count searches, add attempts and chart requests per visit."""
    return site.VisitsStream(spark, new_scratch_path(spark, "stream")).catch_up(
        data_dir
    )
