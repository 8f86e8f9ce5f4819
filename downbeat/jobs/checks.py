"""Data quality checks for sources and warehouse tables, and their result history."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downbeat.columns import AGE, DOWNLOADED_AT, NAME, UPLOADED_AT, WEEK
from downbeat.functions.dates import timestamp_literal
from downbeat.operators import quality
from downbeat.operators.quality import DataTest
from downbeat.operators.staging import filter_downloads_by_weeks
from downbeat.sources.keyed import KeyedTable
from downbeat.sources.logs import DOWNLOADS, UPLOADS
from downbeat.weeks import ONE_WEEK, WeekRange, monday_of

DATA_TESTS = (
    DataTest("packages", "not_null", f"{NAME} is null"),
    DataTest("packages", "unique", f"{NAME} is not null", key=(NAME,)),
    DataTest("weekly_downloads", "not_null", f"{NAME} is null"),
    DataTest("weekly_downloads", "unique_key", key=(NAME, WEEK)),
    DataTest("weekly_metrics", "unique_key", key=(NAME, WEEK)),
    DataTest("weekly_metrics", "positive_age", f"{AGE} <= 0"),
)

DOWNLOAD_RULES = (("timestamp", "not_null"), ("project", "not_null"))
UPLOAD_RULES = (
    ("name", "not_null"),
    ("version", "not_null"),
    ("upload_time", "not_null"),
    ("size", "not_null"),
    ("size", "positive"),
)

TEST_RESULTS = """
    model string, test_name string, rows_checked bigint, failures bigint, status string, checked_at timestamp
"""
FRESHNESS_RESULTS = "source_name string, checked_at timestamp, newest_at timestamp, age_seconds double, status string"


def _union_sources(downloads: DataFrame, uploads: DataFrame) -> DataFrame:
    tagged_downloads, tagged_uploads = (
        df.select(F.lit(source.name).alias("source_name"), "*")
        for source, df in ((DOWNLOADS, downloads), (UPLOADS, uploads))
    )
    return tagged_downloads.unionByName(tagged_uploads)


def validate_sources(raw_downloads: DataFrame, raw_uploads: DataFrame) -> DataFrame:
    """Count the rows in both raw logs that violate each column rule."""
    return _union_sources(
        quality.count_rule_failures(raw_downloads, DOWNLOAD_RULES),
        quality.count_rule_failures(raw_uploads, UPLOAD_RULES),
    )


def source_freshness(
    downloads: DataFrame, uploads: DataFrame, check_times: Sequence[datetime]
) -> DataFrame:
    """Report the freshness of both staged logs at each check time."""
    recent = filter_downloads_by_weeks(
        downloads, WeekRange(first=min(map(monday_of, check_times)) - ONE_WEEK)
    )
    return _union_sources(
        quality.freshness(recent, DOWNLOADED_AT, check_times),
        quality.freshness(uploads, UPLOADED_AT, check_times),
    )


class CheckHistory:
    """Runs checks and stores the results under `root`. A rerun with the same check time overwrites its results."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.tests = KeyedTable(
            spark, f"{root}/test_results", TEST_RESULTS, ["checked_at"]
        )
        self.freshness = KeyedTable(
            spark, f"{root}/freshness_results", FRESHNESS_RESULTS, ["checked_at"]
        )

    def run_data_tests(
        self, models: Mapping[str, DataFrame], now: datetime
    ) -> DataFrame:
        """Run all `DATA_TESTS` on the named models, then store and return the results."""
        results = quality.evaluate_tests(models, DATA_TESTS).withColumn(
            "checked_at", timestamp_literal(now)
        )
        return self.tests.upsert(results).drop("checked_at")

    def check_freshness(
        self, downloads: DataFrame, uploads: DataFrame, now: datetime
    ) -> DataFrame:
        """Check the freshness of both staged logs as of `now`, then store and return the results."""
        return self.freshness.upsert(source_freshness(downloads, uploads, [now]))
