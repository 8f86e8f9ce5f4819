"""Weekly download counts, and the running totals and ages derived from them.

Counting is the only step that reads the raw log. It uses partial aggregation, so each task shuffles
one row per package and week regardless of the package's popularity. After that a package has at most
one row per calendar week, which bounds every window partitioned by package.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downbeat.columns import (
    AGE,
    DOWNLOADED_AT,
    FIRST_UPLOADED_AT,
    NAME,
    ORIGIN_WEEK,
    WEEK,
)
from downbeat.functions.dates import week_start, week_of, weeks_between
from downbeat.operators.staging import filter_downloads_by_weeks
from downbeat.weeks import WeekRange


def weekly_downloads(
    downloads: DataFrame, extra_measures: Sequence[Column] = ()
) -> DataFrame:
    """Count staged downloads per package and week. Also supports streaming DataFrames.

    Duplicate rows count as separate downloads, and null names form their own group. Weeks without
    downloads have no row.
    """
    return (
        downloads.filter(F.col(DOWNLOADED_AT).isNotNull())
        .groupBy(NAME, week_of(DOWNLOADED_AT).alias(WEEK))
        .agg(F.count("*").alias("downloads"), *extra_measures)
    )


def weekly_series(weekly: DataFrame) -> DataFrame:
    """Convert weekly counts to the report input schema (package_name, week, downloads), dropping null names."""
    return weekly.filter(F.col(NAME).isNotNull()).select(
        NAME, F.col(WEEK).alias("week"), "downloads"
    )


def reported_series(reports: DataFrame) -> DataFrame:
    """Aggregate a caching proxy's daily reports by week, dropping rows without a name, date or positive count."""
    grouped = (
        reports.dropna()
        .filter("downloads > 0")
        .groupBy("project", week_start("download_date"))
    )
    return grouped.sum("downloads").toDF(NAME, "week", "downloads")


def total_downloads(downloads: DataFrame) -> DataFrame:
    """Count each package's downloads over the whole log, excluding rows with a null timestamp."""
    return (
        downloads.filter(F.col(DOWNLOADED_AT).isNotNull())
        .groupBy(NAME)
        .agg(F.count("*").alias("downloads"))
    )


def with_total_downloads(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Join the output of `total_downloads` by package name, defaulting to 0 for packages with no downloads."""
    return df.join(totals, NAME, "left").fillna({"downloads": 0})


def first_stored_week(weekly: DataFrame) -> Column:
    """Return the earliest week as a scalar subquery, since an unpartitioned window would run in a single task."""
    return weekly.agg(F.min(WEEK)).scalar()


def first_logged_week(downloads: DataFrame, max_week: date) -> Column:
    """Return the earliest week in the log. `max_week` must be a week with downloads; later weeks are not read."""
    earlier_downloads = filter_downloads_by_weeks(downloads, WeekRange(last=max_week))
    return earlier_downloads.agg(week_of(F.min(DOWNLOADED_AT))).scalar()


def weekly_metrics(
    weekly: DataFrame, packages: DataFrame, history_start: Column | None = None
) -> DataFrame:
    """Add the running total, origin week and age to the weekly counts of every known package.

    The origin is the week of the first release. It is clamped to the start of history for packages older
    than the log, and moved back to the first download for those downloaded before their recorded release.
    Age is 1 in the origin week. Both are null if the first release has no date.

    Pass `history_start` when `weekly` contains only a subset of the packages.
    """
    if history_start is None:
        history_start = first_stored_week(weekly)
    return with_origin_week(running_totals(weekly, packages), history_start)


def running_totals(weekly: DataFrame, packages: DataFrame) -> DataFrame:
    """Add the metrics that depend only on a package's own rows: release week, running total and first week."""
    window = (
        Window.partitionBy(NAME)
        .orderBy(WEEK)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        "cumulative_downloads": F.sum("downloads").over(window),
        "first_week": F.min(WEEK).over(window),
    }
    return with_release_week(weekly, packages).withColumns(totals)


def with_release_week(weekly: DataFrame, packages: DataFrame) -> DataFrame:
    """Filter to known packages and add the week of each package's first release."""
    return weekly.join(
        packages.select(NAME, week_of(FIRST_UPLOADED_AT).alias("release_week")), NAME
    )


def with_origin_week(weekly: DataFrame, history_start: Column) -> DataFrame:
    """Add the origin week and age to weekly counts with `cumulative_downloads`, `first_week` and `release_week`."""
    origin = F.least(
        F.greatest(F.col("release_week"), history_start), F.col("first_week")
    )
    return weekly.select(
        NAME,
        WEEK,
        "downloads",
        "cumulative_downloads",
        F.when(F.col("release_week").isNotNull(), origin).alias(ORIGIN_WEEK),
    ).withColumn(AGE, weeks_between(ORIGIN_WEEK, WEEK) + 1)
