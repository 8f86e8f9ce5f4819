"""Propagate download log corrections to all downstream outputs."""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downbeat.columns import WEEK
from downbeat.functions.dates import date_in_weeks
from downbeat.jobs.publish import PublicDataset
from downbeat.jobs.sync import ServingStore
from downbeat.jobs.warehouse import METRICS_VIEW, Warehouse
from downbeat.operators.reconcile import preview_recount_impact
from downbeat.session import materialize
from downbeat.weeks import DateArgument, WeekRange

log = logging.getLogger(__name__)


def run_backfill(
    downloads: DataFrame,
    warehouse: Warehouse,
    serving: ServingStore,
    public: PublicDataset,
    now: datetime,
    start: DateArgument,
    end: DateArgument,
) -> WeekRange | None:
    """Recompute the weeks from `start` to `end`, then sync and publish the changes. Return the delivered range.

    A change affects running totals in all later weeks, and a changed origin week affects earlier ones, so delivery
    spans the first changed week through the last complete week. The first changed week is persisted before any
    overwrite and cleared last, so an interrupted backfill can be completed by rerunning it.
    """
    weeks = WeekRange.for_load(start, end, now)
    new_counts = materialize(warehouse.count(downloads, weeks))
    changed_weeks = preview_recount_impact(
        warehouse.weekly(), warehouse.packages(), new_counts, weeks
    ).select("week")
    (first_week,) = (
        changed_weeks.union(warehouse.undelivered.read().select("changed_from"))
        .agg(F.min("week"))
        .first()
    )
    if first_week:
        _set_undelivered_week(warehouse, first_week)
    warehouse.weekly_table.replace_range(new_counts, weeks)

    pending_weeks = WeekRange(first_week, WeekRange.finished_by(now).last)
    if not first_week or first_week > pending_weeks.last:
        log.info("The backfill of %s changed no finished week", weeks)
        return None
    metrics = materialize(
        warehouse.metrics().filter(date_in_weeks(WEEK, pending_weeks))
    )
    serving.sync_metrics(metrics, now, pending_weeks.first, pending_weeks.last)
    public.publish(metrics, now, pending_weeks.first, pending_weeks.last)
    _set_undelivered_week(warehouse, None)
    return pending_weeks


def _set_undelivered_week(warehouse: Warehouse, week: date | None) -> None:
    columns = {"model": F.lit(METRICS_VIEW), "changed_from": F.lit(week).cast("date")}
    warehouse.undelivered.upsert(
        warehouse.undelivered.spark.range(1, numPartitions=1).withColumns(columns)
    )
