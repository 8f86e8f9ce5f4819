"""Prepare the open dataset, build its manifest of download URLs, and audit the published files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downbeat.columns import AGE, WEEK
from downbeat.functions.dates import date_in_weeks, timestamp_literal, utc_wall_clock
from downbeat.weeks import WeekRange


def prepare_metrics_for_publishing(
    metrics: DataFrame, weeks: WeekRange, now: datetime
) -> DataFrame:
    """Filter the weekly metrics to `weeks` and format them for publishing. Rows with nulls are kept."""
    return metrics.filter(date_in_weeks(WEEK, weeks)).withColumns(
        {
            AGE: F.col(AGE).cast("int"),
            "published_at": utc_wall_clock(timestamp_literal(now)),
            "week": F.col(WEEK),
        }
    )


def filter_dataset_files(objects: DataFrame, dataset_path: str) -> DataFrame:
    """Filter an object listing to Parquet files exactly one `folder` below `dataset_path`.

    This excludes manifests, checksums, incomplete writes and datasets with a similar name.
    """
    prefix = f"{dataset_path}/"
    relative_path = F.substr("object_path", F.lit(len(prefix) + 1))
    return (
        objects.filter(F.col("object_path").startswith(prefix))
        .withColumn(
            "folder", F.regexp_extract(relative_path, r"\A([^/]+)/[^/]*\.parquet\z", 1)
        )
        .filter(F.col("folder") != "")
    )


def build_manifest(
    objects: DataFrame, store_path: str, dataset: str, public_base_url: str
) -> DataFrame:
    """List the week and public URL of every published file. `week` is an empty string if the path has none."""
    public_path = F.replace("object_path", F.lit(store_path), F.lit(public_base_url))
    return (
        filter_dataset_files(objects, f"{store_path}/{dataset}")
        .select(
            F.regexp_extract("object_path", "week=([0-9-]+)", 1).alias("week"),
            F.replace(public_path, F.lit("="), F.lit("%3D")).alias("url"),
        )
        .distinct()
    )


def audit_published_weeks(
    latest_loads: DataFrame, objects: DataFrame, dataset_path: str
) -> DataFrame:
    """Classify each loaded week's published files as 'missing', 'stale' (older than the load) or 'ok'."""
    partition_stats = (
        filter_dataset_files(objects, dataset_path)
        .groupBy("folder")
        .agg(
            F.count("*").alias("files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.min("modified_at").alias("oldest_file_at"),
        )
    )
    status = (
        F.when(F.col("files").isNull(), "missing")
        .when(F.col("oldest_file_at") < F.col("started_at"), "stale")
        .otherwise("ok")
    )
    return (
        latest_loads.withColumn(
            "folder", F.concat(F.lit("week="), F.col("week").cast("string"))
        )
        .join(partition_stats, "folder", "left")
        .select(
            "week",
            F.col("started_at").alias("last_loaded_at"),
            "files",
            "total_bytes",
            "oldest_file_at",
            status.alias("status"),
        )
        .fillna({"files": 0, "total_bytes": 0})
    )
