"""A snapshot of the raw tables and the models derived from them."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from downbeat.columns import NAME, WEEK
from downbeat.functions.names import matches_any_name
from downbeat.jobs.warehouse import Warehouse
from downbeat.operators import metrics, packages, staging
from downbeat.operators.requests import resolve_chart_requests
from downbeat.session import materialize
from downbeat.sources import logs
from downbeat.weeks import ALL_WEEKS, ONE_WEEK, WeekRange, monday_of

log = logging.getLogger(__name__)

# Snapshot timestamp. Queries use it as the current time so that results are reproducible.
TAKEN_AT = datetime(2025, 6, 18, 12, tzinfo=UTC)
TODAY = TAKEN_AT.date()

# Storage root and public base URL of the published files in the bucket listing.
PUBLIC_STORE = "store://open-data"
PUBLIC_BASE = "https://data.example"

# Spark config key for the root path of a production warehouse that is kept up to date.
WAREHOUSE_SETTING = "spark.downbeat.warehouse"


@dataclass(frozen=True)
class Snapshot:
    """Lazy DataFrames over the tables in `data_dir`.

    Weekly counts and packages are derived from the logs unless `spark.downbeat.warehouse` points to a
    warehouse that stores them. In that case, reports that need only those tables never read the logs.
    """

    spark: SparkSession
    data_dir: str

    @cached_property
    def _warehouse(self) -> Warehouse | None:
        root = self.spark.conf.get(WAREHOUSE_SETTING, None)
        return Warehouse(self.spark, root) if root else None

    @cached_property
    def downloads(self) -> DataFrame:
        """The staged download log."""
        return staging.stage_downloads(logs.DOWNLOADS.read(self.spark, self.data_dir))

    @cached_property
    def uploads(self) -> DataFrame:
        """The staged upload log."""
        return staging.stage_uploads(logs.UPLOADS.read(self.spark, self.data_dir))

    @property
    def chart_requests(self) -> DataFrame:
        """Valid chart and embed requests with their resolved settings."""
        return resolve_chart_requests(logs.REQUESTS.read(self.spark, self.data_dir))

    @cached_property
    def packages(self) -> DataFrame:
        """The package dimension table."""
        return (
            self._warehouse.packages()
            if self._warehouse
            else packages.build_package_dimension(self.uploads)
        )

    @property
    def package_names(self) -> DataFrame:
        """The names in the package dimension table."""
        return packages.package_names(
            self.packages if self._warehouse else self.uploads
        )

    def weekly(self, weeks: WeekRange = ALL_WEEKS) -> DataFrame:
        """Return weekly download counts for `weeks` without reading data outside that range."""
        if self._warehouse:
            weekly_df = self._warehouse.weekly(weeks)
            _warn_missing_weeks(self._warehouse.weekly_table.weeks(), weeks)
            return weekly_df
        return metrics.weekly_downloads(
            staging.filter_downloads_by_weeks(self.downloads, weeks)
        )

    def series(self, weeks: WeekRange = ALL_WEEKS) -> DataFrame:
        """Return the weekly download series used by reports, excluding null package names."""
        return metrics.weekly_series(self.weekly(weeks))

    @property
    def totals(self) -> DataFrame:
        """All-time downloads per package."""
        if self._warehouse:
            return (
                self.weekly().groupBy(NAME).agg(F.sum("downloads").alias("downloads"))
            )
        return metrics.total_downloads(self.downloads)

    @property
    def metrics(self) -> DataFrame:
        """Weekly metrics for all packages. One aggregation of the log yields both the counts and the earliest week."""
        if self._warehouse:
            return metrics.weekly_metrics(self.weekly(), self.packages)
        totals_df, first_week = _materialize_running_totals(
            self.weekly(), self.packages
        )
        return metrics.with_origin_week(totals_df, F.lit(first_week))

    def metrics_of(self, raw_names: Sequence[str]) -> DataFrame:
        """Return weekly metrics for a small selection. Other downloads are read only up to its first week."""
        selected = matches_any_name(NAME, raw_names)
        if self._warehouse:
            return self.metrics.filter(selected)
        # Both sides of the join are bounded by the number of names and weeks, so no further shuffle is needed.
        weekly_df = self.weekly().filter(selected).coalesce(1)
        packages_df = F.broadcast(self.packages.filter(selected))
        totals_df, first_week = _materialize_running_totals(weekly_df, packages_df)
        return metrics.with_origin_week(
            totals_df.coalesce(1), metrics.first_logged_week(self.downloads, first_week)
        )


def _materialize_running_totals(
    weekly_df: DataFrame, packages_df: DataFrame
) -> tuple[DataFrame, date]:
    """Materialize running totals and, in the same pass, observe the earliest week of any package, known or not."""
    observation = Observation()
    observed_df = weekly_df.observe(
        observation, F.min(WEEK).cast("string").alias("first")
    )
    totals_df = materialize(metrics.running_totals(observed_df, packages_df))
    # Spark skips the aggregation if it detects an empty join. There are then no totals, so the week is arbitrary.
    return totals_df, monday_of(
        TODAY if totals_df.isEmpty() else observation.get["first"]
    )


def _warn_missing_weeks(stored_weeks: set[date], weeks: WeekRange) -> None:
    """Log warnings about requested weeks that are missing from the warehouse."""
    if not stored_weeks:
        log.warning("The warehouse holds none of the %s", weeks)
        return
    first = weeks.first or min(stored_weeks)
    last = weeks.last or max(stored_weeks)
    missing = sorted(
        {first + offset * ONE_WEEK for offset in range((last - first) // ONE_WEEK + 1)}
        - stored_weeks
    )
    if missing:
        log.warning(
            "The warehouse lacks %d of the %s, from %s to %s",
            len(missing),
            weeks,
            missing[0],
            missing[-1],
        )
    if not weeks.last:
        log.warning(
            "The warehouse ends with the week of %s, so later downloads are not counted",
            last,
        )
