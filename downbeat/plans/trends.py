"""Reports on the download log: rankings, time series, releases and clients."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from downbeat.operators import rankings, releases, timeseries, traffic
from downbeat.plans.snapshot import TODAY, Snapshot
from downbeat.session import materialize
from downbeat.weeks import WeekRange


def weekly_leaderboard(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Rank the top 20 packages by downloads per week, with their download share and previous rank."""
    return rankings.weekly_leaderboard(
        materialize(Snapshot(spark, data_dir).series()), today
    )


def trending_packages(
    spark: SparkSession, data_dir: str, today: date = TODAY, weeks: int = 13
) -> DataFrame:
    """Rank packages by period-over-period download growth, using one-quarter periods by default."""
    series_df = Snapshot(spark, data_dir).series(
        WeekRange.finished_by(today, 2 * weeks)
    )
    return rankings.trending_packages(series_df, today, weeks)


def package_range_totals(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return every known package's latest version and download totals for each preset date range."""
    snapshot = Snapshot(spark, data_dir)
    return rankings.package_range_totals(snapshot.series(), snapshot.packages, today)


def index_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute index-wide weekly totals: downloads, active and new packages, and the top 10 packages' share."""
    return rankings.index_weekly_totals(materialize(Snapshot(spark, data_dir).series()))


def smoothed_weekly_series(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Build a gap-filled weekly series per package with a moving average and weekly and yearly change."""
    return timeseries.smoothed_weekly_series(Snapshot(spark, data_dir).series(), today)


def download_spikes(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Detect weeks in which a package's downloads spike above its rolling baseline."""
    return timeseries.download_spikes(Snapshot(spark, data_dir).series(), today)


def release_cohort_curves(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compute mean and median cumulative downloads by package age and year of first release."""
    return timeseries.release_cohort_curves(Snapshot(spark, data_dir).metrics, today)


def package_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each package's latest version."""
    return releases.package_history(Snapshot(spark, data_dir).uploads)


def version_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each package's weekly downloads by version to show how fast users upgrade."""
    return releases.version_adoption(Snapshot(spark, data_dir).downloads)


def latest_version_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of downloads that fetched the latest release as of the download time."""
    snapshot = Snapshot(spark, data_dir)
    return releases.latest_version_share(snapshot.downloads, snapshot.uploads)


def release_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a package's downloads in the two weeks after each release with the two weeks before."""
    snapshot = Snapshot(spark, data_dir)
    return releases.release_uplift(snapshot.downloads, snapshot.uploads)


def python_version_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each package's monthly downloads by Python version and the share lost by dropping older versions."""
    return traffic.python_version_share(Snapshot(spark, data_dir).downloads)


def download_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly downloads by country, installer and operating system, with all subtotals."""
    return traffic.download_breakdown(Snapshot(spark, data_dir).downloads)


def organic_weekly_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each package's weekly downloads into mirror, CI and organic traffic."""
    return traffic.organic_weekly_downloads(Snapshot(spark, data_dir).downloads)


def bandwidth_by_package(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bytes served per package and month."""
    snapshot = Snapshot(spark, data_dir)
    return traffic.bandwidth_by_package(snapshot.downloads, snapshot.uploads)
