"""Reconciliation reports for the weekly metrics: unmatched downloads and backfill impact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downbeat.columns import DOWNLOADED_AT, NAME, ORIGIN_WEEK, WEEK
from downbeat.functions.dates import date_in_weeks, week_of
from downbeat.functions.names import normalize_package_name
from downbeat.operators.metrics import weekly_downloads, weekly_metrics
from downbeat.operators.packages import filter_unknown_packages
from downbeat.operators.staging import filter_valid_downloads, filter_downloads_by_weeks
from downbeat.session import materialize
from downbeat.weeks import WeekRange

# Age is derived from the week and the origin week, so it is not compared separately.
COMPARED_MEASURES = ("downloads", "cumulative_downloads", ORIGIN_WEEK)


def find_unmatched_downloads(downloads: DataFrame, packages: DataFrame) -> DataFrame:
    """Summarize downloads whose name matches no package, and suggest a likely match by normalized name."""
    normalized_name = normalize_package_name(F.trim(NAME)).alias("loose_name")
    likely_matches = packages.groupBy(normalized_name).agg(
        F.min(NAME).alias("likely_package")
    )
    totals = (
        filter_valid_downloads(downloads)
        .groupBy(NAME)
        .agg(
            F.count("*").alias("downloads"),
            week_of(F.min(DOWNLOADED_AT)).alias("first_week"),
            week_of(F.max(DOWNLOADED_AT)).alias("last_week"),
        )
    )
    unmatched = filter_unknown_packages(totals, packages).select("*", normalized_name)
    return unmatched.join(likely_matches, "loose_name", "left").drop("loose_name")


def diff_metrics(old: DataFrame, new: DataFrame) -> DataFrame:
    """List the rows that were 'added', 'removed' or 'changed' between two builds of the weekly metrics."""
    before, after = (
        df.select(
            NAME, F.col(WEEK).alias("week"), F.struct(*COMPARED_MEASURES).alias(side)
        )
        for side, df in (("old", old), ("new", new))
    )
    change_type = (
        F.when(F.isnull("new"), "removed")
        .when(F.isnull("old"), "added")
        .otherwise("changed")
    )
    measure_cols = [
        F.col(side)[name].alias(f"{side}_{name}")
        for name in COMPARED_MEASURES
        for side in ("old", "new")
    ]
    return (
        before.join(after, [NAME, "week"], "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(NAME, "week", change_type.alias("change_type"), *measure_cols)
    )


def preview_backfill_impact(
    weekly: DataFrame, packages: DataFrame, corrected: DataFrame, weeks: WeekRange
) -> DataFrame:
    """Return the metric rows that would change if `weeks` were recomputed from the `corrected` downloads.

    Running totals propagate a change to all later weeks, and a changed origin week also affects earlier ones,
    so all of these rows need to be resynced and republished. Only the backfilled range of the log is read.
    """
    return preview_recount_impact(
        weekly,
        packages,
        materialize(weekly_downloads(filter_downloads_by_weeks(corrected, weeks))),
        weeks,
    )


def preview_recount_impact(
    weekly: DataFrame, packages: DataFrame, new_counts: DataFrame, weeks: WeekRange
) -> DataFrame:
    """Return the metric rows that would change if `new_counts` replaced the weekly counts for `weeks`."""
    backfilled = (
        weekly.select(*new_counts.columns)
        .filter(~date_in_weeks(WEEK, weeks))
        .unionByName(new_counts)
    )
    return diff_metrics(
        weekly_metrics(weekly, packages), weekly_metrics(backfilled, packages)
    )
