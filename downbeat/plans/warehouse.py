"""Queries that build and validate the warehouse tables."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downbeat.jobs import checks
from downbeat.jobs.warehouse import Warehouse, register_metrics_view
from downbeat.operators import packages, quality, reconcile, releases
from downbeat.operators.metrics import weekly_metrics
from downbeat.operators.traffic import is_build_server
from downbeat.plans.snapshot import TAKEN_AT, Snapshot
from downbeat.session import materialize, new_scratch_path
from downbeat.sources.logs import DOWNLOADS, UPLOADS
from downbeat.weeks import ALL_WEEKS, WeekRange


def stage_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the download log with warehouse column names."""
    return Snapshot(spark, data_dir).downloads


def stage_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the upload log to the latest file per version, with warehouse column names."""
    return packages.get_latest_file_per_version(Snapshot(spark, data_dir).uploads)


def weekly_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all downloads per package and week, including the incomplete week, without writing a table."""
    return Snapshot(spark, data_dir).weekly()


def load_weekly_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new weekly table, then run the scheduled incremental load for last week twice."""
    downloads = Snapshot(spark, data_dir).downloads
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.load(downloads, TAKEN_AT, "2015-12-01", "2025-06-04")
    warehouse.load(downloads, TAKEN_AT)
    warehouse.load(downloads, TAKEN_AT)
    return warehouse.weekly()


def add_weekly_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a CI download count column starting in 2025, without rewriting earlier weeks."""
    downloads = Snapshot(spark, data_dir).downloads
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    cutover_date = date(2025, 1, 6)
    warehouse.recount(downloads, WeekRange.finished_by(cutover_date))
    warehouse.recount(
        downloads,
        WeekRange(first=cutover_date),
        [F.count_if(is_build_server()).alias("ci_downloads")],
    )
    return warehouse.weekly()


def build_package_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the package dimension table with each package's latest release and first upload time."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.rebuild_packages(Snapshot(spark, data_dir).uploads)
    return warehouse.packages()


def build_weekly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the `weekly_metrics` view with weekly downloads, running total, first distribution week and age."""
    return register_metrics_view(Snapshot(spark, data_dir).metrics)


def build_dev_metrics(
    spark: SparkSession, data_dir: str, target: str = "dev"
) -> DataFrame:
    """Build the tables and metrics for a target environment. Non-production targets count only a few packages."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"), target)
    warehouse.recount(snapshot.downloads, ALL_WEEKS)
    warehouse.rebuild_packages(snapshot.uploads)
    return warehouse.metrics()


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the declared data tests on the three models, then store and return the results."""
    snapshot = Snapshot(spark, data_dir)
    weekly = materialize(snapshot.weekly())
    dimension = materialize(snapshot.packages)
    models = {
        "weekly_downloads": weekly,
        "packages": dimension,
        "weekly_metrics": weekly_metrics(weekly, dimension),
    }
    return checks.CheckHistory(spark, new_scratch_path(spark, "checks")).run_data_tests(
        models, TAKEN_AT
    )


def check_source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check both logs against the three-hour freshness threshold at snapshot time, hours later and days later."""
    snapshot = Snapshot(spark, data_dir)
    check_times = [
        TAKEN_AT,
        datetime(2025, 6, 18, 14, 30, tzinfo=UTC),
        datetime(2025, 6, 21, tzinfo=UTC),
    ]
    return checks.source_freshness(snapshot.downloads, snapshot.uploads, check_times)


def validate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of both raw logs that fail each not-null and range rule."""
    return checks.validate_sources(
        DOWNLOADS.read(spark, data_dir), UPLOADS.read(spark, data_dir)
    )


def duplicate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find file names logged more than once, distinguishing exact duplicates from conflicting rows."""
    return quality.duplicate_uploads(UPLOADS.read(spark, data_dir))


def unmatched_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report downloads excluded from the metrics because their name matches no known package."""
    snapshot = Snapshot(spark, data_dir)
    return reconcile.find_unmatched_downloads(
        snapshot.downloads, snapshot.package_names
    )


def downloads_before_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find packages downloaded before their recorded first release, and count downloads that predate every upload."""
    snapshot = Snapshot(spark, data_dir)
    return releases.downloads_before_release(snapshot.downloads, snapshot.uploads)
