"""Operators on the batch job run history: validate runs and reconstruct their writes to the weekly table.

These apply the rules of `downbeat.weeks.WeekRange` to a DataFrame of runs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downbeat.columns import DOWNLOADED_AT, NAME, WEEK
from downbeat.functions.dates import (
    week_start,
    week_sequence,
    parse_strict_date,
    week_of,
)
from downbeat.operators.skew import lookup_join
from downbeat.operators.staging import filter_downloads_by_weeks
from downbeat.weeks import WeekRange

JOBS = ("load", "sync", "publish")
SYNC_ENTITIES = ("packages", "downloads", "all")


def validate_job_runs(runs: DataFrame) -> DataFrame:
    """Assign each run a validation status, plus its first and last week if it is valid and covers any weeks."""
    job, entity, start, end = map(F.col, ("job", "entity", "start", "end"))
    is_load, is_sync = job == "load", job == "sync"
    current_week = week_of("started_at")

    def resolve_date(text: Column) -> Column:
        return F.when(is_load & text.isNull(), F.date_sub(current_week, 7)).otherwise(
            parse_strict_date(text)
        )

    first_week = week_start(
        F.when(job == "publish", F.date_add(start, 6)).otherwise(start)
    )
    last_week = week_start(end)
    is_package_sync = is_sync & entity.eqNullSafe("packages")
    status = (
        F.when(~job.isin(*JOBS), "bad_job")
        .when(is_sync & (entity.isNull() | ~entity.isin(*SYNC_ENTITIES)), "bad_entity")
        .when(is_package_sync, "ok")
        .when(start.isNull() | end.isNull(), "bad_date")
        .when(
            F.when(is_load, last_week < first_week).otherwise(end < start), "reversed"
        )
        .when(is_load & (last_week > current_week), "future")
        .otherwise("ok")
    )
    covers_weeks = (
        (F.col("status") == "ok") & ~is_package_sync & (first_week <= last_week)
    )
    return (
        runs.withColumns(
            {
                "start": resolve_date(F.col("start_date")),
                "end": resolve_date(F.col("end_date")),
            }
        )
        .withColumn("status", status)
        .select(
            "run_id",
            "job",
            "status",
            F.when(covers_weeks, first_week).alias("first_week"),
            F.when(covers_weeks, last_week).alias("last_week"),
            "started_at",
        )
    )


def explode_run_weeks(runs: DataFrame) -> DataFrame:
    """Explode each valid run into one row per week that it overwrites."""
    weeks = F.explode(week_sequence("first_week", "last_week"))
    return validate_job_runs(runs).select(
        "run_id", weeks.alias("week"), "job", "started_at"
    )


def _get_latest_runs(run_weeks: DataFrame) -> DataFrame:
    return run_weeks.groupBy("job", "week").agg(
        F.max(F.struct("started_at", "run_id")).alias("last")
    )


def expand_run_weeks(runs: DataFrame) -> DataFrame:
    """List each run's weeks, flagging weeks incomplete at run time and the latest run per job and week."""
    run_weeks = explode_run_weeks(runs)
    return lookup_join(run_weeks, _get_latest_runs(run_weeks), ["job", "week"]).select(
        "run_id",
        "week",
        "job",
        (week_of("started_at") <= F.col("week")).alias("unfinished"),
        (F.col("run_id") == F.col("last.run_id")).alias("is_last"),
    )


def get_latest_loads(runs: DataFrame) -> DataFrame:
    """Return the latest load run for each week. With one row per calendar week, it is safe to broadcast."""
    return _get_latest_runs(
        explode_run_weeks(runs.filter(F.col("job") == "load"))
    ).select("week", "last.*")


def replay_load_runs(runs: DataFrame, downloads: DataFrame) -> DataFrame:
    """Reconstruct the weekly table from the load history, with the ID of the run that wrote each row.

    A load fully overwrites its weeks, so only the latest load per week matters and a single scan is enough.
    """
    return (
        downloads.withColumn("week", week_of(DOWNLOADED_AT))
        .join(F.broadcast(get_latest_loads(runs)), "week")
        .filter(F.col(DOWNLOADED_AT) < F.col("started_at"))
        .groupBy(NAME, "week", "run_id")
        .agg(F.count("*").alias("downloads"))
        .select(NAME, F.col("week").alias(WEEK), "downloads", "run_id")
    )


def find_stale_weeks(runs: DataFrame, downloads: DataFrame, today: date) -> DataFrame:
    """Return the completed weeks that need a backfill because their loaded counts differ from the log."""
    package_counts = (
        filter_downloads_by_weeks(downloads, WeekRange.finished_by(today))
        .withColumn("week", week_of(DOWNLOADED_AT))
        .join(F.broadcast(get_latest_loads(runs)), "week", "left")
        .groupBy("week", "run_id", NAME)
        .agg(
            F.count_if(F.col(DOWNLOADED_AT) < F.col("started_at")).alias("stored"),
            F.count("*").alias("actual"),
        )
    )
    return (
        package_counts.groupBy("week")
        .agg(
            F.sum("stored").alias("stored_downloads"),
            F.sum("actual").alias("actual_downloads"),
            F.count_if(F.col("stored") != F.col("actual")).alias("packages_differing"),
            F.when(F.count("run_id") == 0, "never_loaded")
            .otherwise("partial")
            .alias("reason"),
        )
        .filter(F.col("packages_differing") > 0)
    )


def plan_backfills(stale_weeks: DataFrame) -> DataFrame:
    """Merge consecutive weeks from `find_stale_weeks` into the fewest backfill ranges covering only those weeks."""
    # This window is unpartitioned, but its input has at most one row per calendar week.
    island_key = F.date_sub("week", 7 * F.row_number().over(Window.orderBy("week")))
    return (
        stale_weeks.withColumn("stretch", island_key)
        .groupBy("stretch")
        .agg(
            F.min("week").alias("start_date"),
            F.max("week").alias("end_date"),
            F.count("*").alias("weeks"),
            F.sum(F.col("actual_downloads") - F.col("stored_downloads")).alias(
                "missing_downloads"
            ),
            F.sum("actual_downloads").alias("downloads_to_read"),
        )
        .drop("stretch")
    )
