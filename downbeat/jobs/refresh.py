"""Weekly refresh job, from raw logs to serving tables and public files."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downbeat.columns import WEEK
from downbeat.functions.dates import date_in_weeks
from downbeat.jobs.publish import PublicDataset
from downbeat.jobs.sync import ServingStore
from downbeat.jobs.warehouse import Warehouse
from downbeat.session import materialize
from downbeat.weeks import DateArgument, WeekRange

log = logging.getLogger(__name__)


def run_refresh(
    downloads: DataFrame,
    uploads: DataFrame,
    warehouse: Warehouse,
    serving: ServingStore,
    public: PublicDataset,
    now: datetime,
    start: DateArgument = None,
    end: DateArgument = None,
) -> DataFrame:
    """Load, test, sync and publish the date range from `start` to `end`, which defaults to last week.

    Each step overwrites its own output, so an interrupted refresh can be completed by rerunning it. Failed checks
    are stored and logged but are non-blocking. Returns a reconciliation report with one row per loaded week.
    """
    weeks = WeekRange.for_load(start, end, now)
    start = start or weeks.first
    end = end or weeks.last
    # Fail fast: the load accepts start > end within the same week, but the later steps do not.
    WeekRange.covering(start, end)

    _log_failed_checks(warehouse.checks.check_freshness(downloads, uploads, now))
    warehouse.recount(downloads, weeks)
    warehouse.rebuild_packages(uploads)
    models = warehouse.models()
    _log_failed_checks(warehouse.checks.run_data_tests(models, now))
    metrics = materialize(models["weekly_metrics"].filter(date_in_weeks(WEEK, weeks)))
    _, metrics_report = serving.sync(
        "all", models["packages"], metrics, now, start, end
    )
    public.publish(metrics, now, start, end)
    return reconcile_outputs(
        models["weekly_downloads"], serving, public, metrics_report.rejected, weeks
    )


def _log_failed_checks(results: DataFrame) -> None:
    """Log a warning for each failed check. `results` has one row per check, so it is safe to collect."""
    for result in results.filter(F.col("status") != "pass").collect():
        log.warning("Check failed: %s", result.asDict())


def reconcile_outputs(
    weekly: DataFrame,
    serving: ServingStore,
    public: PublicDataset,
    rejected: DataFrame,
    weeks: WeekRange,
) -> DataFrame:
    """Compare loaded, served and published download totals for each loaded week in the range."""
    outputs = {
        "loaded_downloads": weekly,
        "served_downloads": serving.metrics.read(weeks),
        "published_downloads": public.table.read(weeks),
    }
    dfs = [
        df.select(F.col(WEEK).alias("week"), F.col("downloads").alias(name))
        for name, df in outputs.items()
    ]
    dfs.append(rejected.select("week", F.lit(1).alias("rejected")))
    dfs.append(
        public.manifest().select(F.col("week").try_cast("date").alias("week"), "url")
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        .filter(date_in_weeks("week", weeks))
        .groupBy("week")
        .agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in outputs),
            F.count("rejected").alias("rejected_rows"),
            (F.count("url") > 0).alias("in_manifest"),
        )
        .filter(F.col("loaded_downloads") > 0)
    )
