"""Approximate queries based on sketches and fitted models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downbeat.models import adoption, build_servers, growth, shifts, suggestions
from downbeat.operators import sketches
from downbeat.operators.metrics import reported_series
from downbeat.operators.requests import resolve_chart_requests
from downbeat.plans.snapshot import TODAY, Snapshot
from downbeat.session import materialize, new_scratch_path
from downbeat.sources.keyed import KeyedTable
from downbeat.sources.logs import PROXY_REPORTS, REQUESTS
from downbeat.weeks import WeekRange, start_of_day


def approx_active_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert weekly sketches and use them to estimate distinct packages and files per period."""
    sketch_table = KeyedTable(
        spark,
        new_scratch_path(spark, "activity"),
        sketches.ACTIVITY_SUMMARY_SCHEMA,
        ["week"],
    )
    sketch_table.upsert(
        sketches.summarize_activity(Snapshot(spark, data_dir).downloads)
    )
    return sketches.active_packages(sketch_table.read())


def approx_download_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of package downloads for each week."""
    return sketches.estimate_download_quantiles(Snapshot(spark, data_dir).series())


def approx_top_packages_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which packages account for at least 1% of each country's downloads."""
    return sketches.estimate_top_packages_by_country(
        Snapshot(spark, data_dir).downloads
    )


def fit_growth_trends(
    spark: SparkSession, data_dir: str, today: date = TODAY, weeks: int = 52
) -> DataFrame:
    """Fit an exponential trend to each package's weekly downloads, over the last year by default."""
    return growth.fit_growth_trends(
        Snapshot(spark, data_dir).series(WeekRange.finished_by(today, weeks)),
        today,
        weeks,
    )


def forecast_weekly_downloads(
    spark: SparkSession, data_dir: str, start: date = date(2025, 4, 21)
) -> DataFrame:
    """Forecast eight weeks of downloads for every active package, with actuals for comparison."""
    return growth.forecast_downloads(Snapshot(spark, data_dir).series(), start)


def detect_trend_shifts(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Detect change points: weeks with a sustained shift in the level or slope of a package's downloads."""
    return shifts.detect_trend_shifts(
        materialize(Snapshot(spark, data_dir).series()), today
    )


def detect_proxy_shifts(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Detect change points in the downloads from a caching proxy's daily reports."""
    return shifts.detect_trend_shifts(
        materialize(reported_series(PROXY_REPORTS.read(spark, data_dir))), today
    )


def cluster_adoption_curves(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Cluster packages into four lifecycle types by their adoption curves over the first two years."""
    return adoption.cluster_curves(
        adoption.adoption_curves(Snapshot(spark, data_dir).metrics, today)
    )


def recommend_comparisons(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 5, 1)
) -> DataFrame:
    """Recommend five comparisons for each package, training on chart requests before `cutoff`."""
    training_df = REQUESTS.read(spark, data_dir).filter(
        F.col("requested_at") < start_of_day(cutoff)
    )
    return suggestions.recommend_comparisons(resolve_chart_requests(training_df))


def estimate_ci_traffic(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Train a CI client classifier on downloads before `cutoff` and score the clients seen since."""
    return build_servers.estimate_ci_traffic(
        Snapshot(spark, data_dir).downloads, start_of_day(cutoff)
    )
