"""Audits of the job run history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from downbeat.jobs.publish import DATASET
from downbeat.operators import publishing, runs
from downbeat.plans.snapshot import PUBLIC_STORE, TODAY, Snapshot
from downbeat.sources.logs import BUCKET_OBJECTS, JOB_RUNS


def validate_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the arguments of every load, sync and publish run, and resolve its week range."""
    return runs.validate_job_runs(JOB_RUNS.read(spark, data_dir)).drop("started_at")


def expand_run_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the weeks that each valid run overwrites, flagging the latest run per job and week."""
    return runs.expand_run_weeks(JOB_RUNS.read(spark, data_dir))


def replay_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the weekly table by replaying the recorded loads and backfills."""
    return runs.replay_load_runs(
        JOB_RUNS.read(spark, data_dir), Snapshot(spark, data_dir).downloads
    )


def find_stale_weeks(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """List completed weeks that were never loaded or were loaded before they ended."""
    return runs.find_stale_weeks(
        JOB_RUNS.read(spark, data_dir), Snapshot(spark, data_dir).downloads, today
    )


def plan_backfills(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """List the date ranges to backfill, with the number of downloads each would recover and scan."""
    return runs.plan_backfills(find_stale_weeks(spark, data_dir, today))


def audit_published_weeks(
    spark: SparkSession, data_dir: str, store: str = PUBLIC_STORE
) -> DataFrame:
    """Flag loaded weeks whose published files are missing or older than the week's latest load."""
    latest_loads_df = runs.get_latest_loads(JOB_RUNS.read(spark, data_dir))
    return publishing.audit_published_weeks(
        latest_loads_df, BUCKET_OBJECTS.read(spark, data_dir), f"{store}/{DATASET}"
    )
