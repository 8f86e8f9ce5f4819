"""Warehouse models: incremental weekly counts, a full-refresh package dimension, and a metrics view over both."""

from __future__ import annotations

import logging
import re
from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession

from downbeat.columns import UPLOADED_AT
from downbeat.functions.dates import month_of
from downbeat.jobs.checks import CheckHistory
from downbeat.operators.metrics import weekly_downloads, weekly_metrics
from downbeat.operators.packages import build_package_dimension
from downbeat.operators.staging import filter_downloads_by_weeks, filter_by_allowlist
from downbeat.sources import schemas
from downbeat.sources.keyed import KeyedTable
from downbeat.sources.partitioned import WeeklyTable
from downbeat.sources.versioned import VersionedTable
from downbeat.weeks import ALL_WEEKS, DateArgument, WeekRange

log = logging.getLogger(__name__)

PRODUCTION = "prod"
# Default package allowlist for filtering downloads in non-production targets.
DEVELOPMENT_PACKAGES = (
    "velmoro",
    "tarnwick",
    "oskelo",
    "brindlo-frame",
    "zephrik",
    "kaldumi",
    "morvexa",
    "pellith",
)
METRICS_VIEW = "weekly_metrics"
UPLOAD_MONTH = "package_uploaded_month"


def register_metrics_view(metrics: DataFrame) -> DataFrame:
    """Register the metrics as the `weekly_metrics` temp view for other jobs and SQL queries, and return the view."""
    metrics.createOrReplaceTempView(METRICS_VIEW)
    return metrics.sparkSession.table(METRICS_VIEW)


class Warehouse:
    """Manages the tables of one target, stored in `<root>/<target>` to isolate development from production."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        target: str = PRODUCTION,
        allowlist: Collection[str] = DEVELOPMENT_PACKAGES,
    ) -> None:
        if not re.fullmatch(r"\w[\w-]*", target):
            raise ValueError(f"{target!r} is not a target name")
        base_dir = f"{root}/{target}"
        self.allowlist = None if target == PRODUCTION else allowlist
        self.weekly_table = WeeklyTable(
            spark,
            f"{base_dir}/weekly_downloads",
            schemas.WEEKLY_DOWNLOADS,
            evolves=True,
        )
        self.package_table = VersionedTable(
            spark,
            f"{base_dir}/packages",
            f"{schemas.PACKAGES}, {UPLOAD_MONTH} date",
            UPLOAD_MONTH,
        )
        self.checks = CheckHistory(spark, base_dir)
        self.undelivered = KeyedTable(
            spark,
            f"{base_dir}/undelivered",
            "model string, changed_from date",
            ["model"],
        )

    def load(
        self,
        downloads: DataFrame,
        now: datetime,
        start: DateArgument = None,
        end: DateArgument = None,
    ) -> WeekRange:
        """Load last week from the staged downloads, or backfill the weeks from `start` to `end`."""
        weeks = WeekRange.for_load(start, end, now)
        self.recount(downloads, weeks)
        return weeks

    def recount(
        self,
        downloads: DataFrame,
        weeks: WeekRange,
        extra_measures: Sequence[Column] = (),
    ) -> None:
        """Overwrite a range of the weekly table with recomputed counts, clearing weeks with no downloads.

        Each aliased expression in `extra_measures` is added as a table column, which is null in other weeks.
        """
        self.weekly_table.replace_range(
            self.count(downloads, weeks, extra_measures), weeks
        )
        log.info("Counted %s into %s", weeks, self.weekly_table.path)

    def count(
        self,
        downloads: DataFrame,
        weeks: WeekRange,
        extra_measures: Sequence[Column] = (),
    ) -> DataFrame:
        """Compute the weekly counts that `recount` would write."""
        return weekly_downloads(
            filter_downloads_by_weeks(
                filter_by_allowlist(downloads, self.allowlist), weeks
            ),
            extra_measures,
        )

    def rebuild_packages(self, uploads: DataFrame) -> None:
        """Atomically rebuild the package table from the staged uploads. The target's allowlist does not apply."""
        self.package_table.replace_range(
            build_package_dimension(uploads).withColumn(
                UPLOAD_MONTH, month_of(UPLOADED_AT)
            )
        )
        log.info("Rebuilt %s", self.package_table.path)

    def weekly(self, weeks: WeekRange = ALL_WEEKS) -> DataFrame:
        """Read the weekly counts for a week range."""
        return _require_built_table(self.weekly_table).read(weeks)

    def packages(self) -> DataFrame:
        """Read the package table."""
        return _require_built_table(self.package_table).read().drop(UPLOAD_MONTH)

    def metrics(self) -> DataFrame:
        """Derive the weekly metrics. They are a view because a backfill can change any later running total."""
        return self.models()["weekly_metrics"]

    def models(self) -> dict[str, DataFrame]:
        """Return all three models, keyed by the names used in the data tests."""
        weekly, packages = self.weekly(), self.packages()
        metrics = register_metrics_view(weekly_metrics(weekly, packages))
        return {
            "weekly_downloads": weekly,
            "packages": packages,
            "weekly_metrics": metrics,
        }


def _require_built_table(
    table: WeeklyTable | VersionedTable,
) -> WeeklyTable | VersionedTable:
    """Raise if the table is missing or incomplete. Reading it as empty would pass every test and sync nothing."""
    if not table.exists():
        raise ValueError(f"{table.path} has not been built")
    return table
