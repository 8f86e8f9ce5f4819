"""Streaming jobs that maintain weekly download counts, metrics, rolling windows and milestones."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from downbeat.columns import DOWNLOADED_AT, FIRST_UPLOADED_AT, NAME, WEEK
from downbeat.functions.dates import (
    day_of,
    timestamp_literal,
    week_sequence,
    add_seconds,
    week_of,
)
from downbeat.operators.metrics import (
    weekly_downloads,
    weekly_metrics,
    with_origin_week,
    with_release_week,
)
from downbeat.operators.quality import FRESHNESS_LIMIT
from downbeat.operators.staging import filter_valid_downloads, stage_downloads
from downbeat.operators.timeseries import find_download_milestones
from downbeat.session import materialize
from downbeat.sources import schemas
from downbeat.sources.logs import DOWNLOADS
from downbeat.sources.partitioned import WeeklyTable
from downbeat.streaming.base import StreamJob

TIMESTAMPED_COUNTS_SCHEMA = f"{schemas.WEEKLY_DOWNLOADS}, newest_at timestamp"
RUNNING_COUNTS_SCHEMA = f"{schemas.WEEKLY_DOWNLOADS}, first_week date"
ROLLING_WINDOWS_SCHEMA = "package_name string, window_start date, window_end date, downloads bigint, last_download_at timestamp"
MILESTONES_SCHEMA = "package_name string, milestone bigint, reached_week date, cumulative_downloads bigint, weeks_taken bigint"
BATCH_LOG_SCHEMA = f"batch bigint, {WEEK} date, arrived bigint, postdated bigint, delivered bigint, newest_at timestamp"
KNOWN_PACKAGES_SCHEMA = f"{NAME} string, {FIRST_UPLOADED_AT} timestamp, known boolean"

# Tolerance for log server clocks running ahead.
CLOCK_SKEW_SECONDS = 300


def _count_with_latest_timestamp(downloads_df: DataFrame) -> DataFrame:
    return weekly_downloads(downloads_df, [F.max(DOWNLOADED_AT).alias("newest_at")])


def _get_earliest_changed_weeks(changes_df: DataFrame) -> DataFrame:
    """Return the earliest changed week for each package as `stale_from`."""
    return changes_df.groupBy(NAME).agg(F.min(WEEK).alias("stale_from"))


def _aggregate_counts_and_totals(downloads_df: DataFrame) -> DataFrame:
    """Count downloads per package and week, plus an all-time total per package in a row with a null week."""
    events_df = downloads_df.dropna(subset=DOWNLOADED_AT).select(
        NAME, week_of(DOWNLOADED_AT).alias("own_week")
    )
    exploded_df = events_df.withColumn(
        WEEK, F.explode(F.array("own_week", F.lit(None)))
    )
    return exploded_df.groupBy(NAME, WEEK).agg(
        F.count("*").alias("downloads"), F.min("own_week").alias("first_week")
    )


def _compute_changed_totals(counts_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the weekly rows from `_aggregate_counts_and_totals` affected by a batch, with their new running totals.

    Running totals are computed backwards from each package's all-time total, to avoid reading weeks before the
    earliest one in the batch.
    """
    changed_packages_df = changes_df.groupBy(NAME).agg(
        F.min(WEEK).alias("stale_from"),
        F.max("downloads").alias("total"),
        F.min("first_week").alias("first_week"),
    )
    later_weeks_window = (
        Window.partitionBy(NAME)
        .orderBy(F.desc(WEEK))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        counts_df.filter(F.col(WEEK) >= changes_df.agg(F.min(WEEK)).scalar())
        .drop("first_week")
        .join(changed_packages_df, NAME)
        .filter(F.col(WEEK) >= F.col("stale_from"))
        .withColumn(
            "cumulative_downloads",
            F.col("total") - F.zeroifnull(F.sum("downloads").over(later_weeks_window)),
        )
    )


def _history_start(counts_df: DataFrame) -> Column:
    return counts_df.filter(F.isnull(WEEK)).agg(F.min("first_week")).scalar()


class WeeklyDownloadsStream(StreamJob):
    """Writes each week's counts to a weekly table once the week closes, and updates them when late data arrives.

    A week closes when the maximum event time seen is `delay` past its end. Each batch overwrites only the
    partitions for newly closed weeks and for closed weeks that received late data.
    """

    sources = (DOWNLOADS,)

    def __init__(
        self, spark: SparkSession, root: str, delay: timedelta = FRESHNESS_LIMIT
    ) -> None:
        super().__init__(spark, root)
        self.delay = delay
        self.counts = self._table("counts", TIMESTAMPED_COUNTS_SCHEMA, [WEEK, NAME])
        self.progress = self._table(
            "progress", "batch bigint, open_from date", ["batch"]
        )
        self.delivered = WeeklyTable(
            spark, f"{root}/weekly_downloads", schemas.WEEKLY_DOWNLOADS
        )

    def summarize(self, downloads_df: DataFrame) -> DataFrame:
        return _count_with_latest_timestamp(stage_downloads(downloads_df))

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        changes_df = self.counts.upsert(changes_df, batch_id)
        first_open_week = week_of(
            add_seconds(F.max("newest_at"), -int(self.delay.total_seconds()))
        )
        self.progress.upsert(
            changes_df.agg(F.lit(batch_id).cast("long"), first_open_week).toDF(
                "batch", "open_from"
            ),
            batch_id,
        )
        due_weeks_sql = ", ".join(
            f"date '{week}'" for week in self._due_weeks(changes_df, batch_id)
        )
        if due_weeks_sql:
            self.delivered.overwrite_partitions(
                self.counts.read()
                .filter(f"{WEEK} in ({due_weeks_sql})")
                .drop("newest_at")
            )

    def _due_weeks(self, changes_df: DataFrame, batch_id: int) -> list[date]:
        """Return the closed weeks to write in this batch. One value per calendar week is small enough to collect."""
        previous_open_week = F.when(F.col("batch") < batch_id, F.col("open_from"))
        elapsed_weeks_expr = F.coalesce(
            week_sequence(F.max(previous_open_week), F.max("open_from")), F.array()
        )
        first_open_week, elapsed_weeks = (
            self.progress.read().agg(F.max("open_from"), elapsed_weeks_expr).first()
        )
        (changed_weeks,) = changes_df.agg(F.collect_set(WEEK)).first()
        return sorted(
            week for week in {*elapsed_weeks, *changed_weeks} if week < first_open_week
        )

    def read(self) -> DataFrame:
        return self.delivered.read()


class OnTimeWeeksStream(StreamJob):
    """Writes each week's counts once, when the watermark closes the week, and keeps state only for open weeks.

    Events more than `delay` behind the maximum event time may be dropped as late. Events dated after `now`
    (processing time by default) are dropped, since they would advance the watermark past all subsequent events.
    `missed_weeks` reports the weeks to backfill. This is the cheaper option if a backfill runs anyway.
    """

    sources = (DOWNLOADS,)
    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        now: datetime | None = None,
        delay: timedelta = FRESHNESS_LIMIT,
    ) -> None:
        super().__init__(spark, root)
        self.now = now
        self.delay_seconds = int(delay.total_seconds())
        self.delivered = WeeklyTable(
            spark, f"{root}/weekly_downloads", schemas.WEEKLY_DOWNLOADS
        )
        self.ledger = self._table("ledger", BATCH_LOG_SCHEMA, ["batch"])

    def summarize(self, downloads_df: DataFrame) -> DataFrame:
        """Emit the counts for newly closed weeks, plus one row per incoming event for the batch log."""
        # In a streaming query, current_timestamp() is the batch timestamp, which is stable across replays.
        processing_time = (
            timestamp_literal(self.now) if self.now else F.current_timestamp()
        )
        flagged_df = downloads_df.withColumn(
            "postdated",
            F.col("timestamp") > add_seconds(processing_time, CLOCK_SKEW_SECONDS),
        )
        events_df = (
            stage_downloads(flagged_df)
            .select(NAME, DOWNLOADED_AT, "postdated")
            .dropna(subset=DOWNLOADED_AT)
        )
        closed_weeks_df = (
            events_df.filter("not postdated")
            .withWatermark(DOWNLOADED_AT, f"{self.delay_seconds} seconds")
            # Windows align to the Unix epoch, a Thursday, so offset them by four days to start on Monday.
            .groupBy(NAME, F.window(DOWNLOADED_AT, "7 days", startTime="4 days"))
            .agg(F.count("*").alias("downloads"))
            .select(NAME, day_of("window.start").alias(WEEK), "downloads")
        )
        arrivals_df = events_df.select(
            week_of(DOWNLOADED_AT).alias(WEEK), DOWNLOADED_AT, "postdated"
        )
        return closed_weeks_df.unionByName(arrivals_df, allowMissingColumns=True)

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(
            changes_df.groupBy(
                NAME, WEEK, F.isnull("downloads").alias("is_arrival")
            ).agg(
                F.sum("downloads").alias("downloads"),
                F.count(DOWNLOADED_AT).alias("arrived"),
                F.count_if("postdated").alias("postdated"),
                F.max(F.when(~F.col("postdated"), F.col(DOWNLOADED_AT))).alias(
                    "newest_at"
                ),
            )
        )
        self.delivered.overwrite_partitions(
            batch_df.filter("not is_arrival").select(NAME, WEEK, "downloads")
        )
        log_entries_df = batch_df.groupBy(
            F.lit(batch_id).cast("long").alias("batch"), WEEK
        ).agg(
            F.sum("arrived").alias("arrived"),
            F.sum("postdated").alias("postdated"),
            F.zeroifnull(F.sum("downloads")).alias("delivered"),
            F.max("newest_at").alias("newest_at"),
        )
        self.ledger.upsert(log_entries_df, batch_id)

    def read(self) -> DataFrame:
        return self.delivered.read()

    def missed_weeks(self) -> DataFrame:
        """Return each `week` that is undercounted, or will be once it closes, with its `missed_downloads`."""
        batch_log_df = self.ledger.read()
        # Exclude the latest batch, since its watermark only takes effect in the next batch.
        previous_batches_df = batch_log_df.filter(
            F.col("batch") < batch_log_df.agg(F.max("batch")).scalar()
        )
        (first_open_week,) = previous_batches_df.agg(
            week_of(add_seconds(F.max("newest_at"), -self.delay_seconds))
        ).first()
        missed_count = F.when(
            F.col(WEEK) < first_open_week, F.col("arrived") - F.col("delivered")
        ).otherwise(F.col("postdated"))
        missed_df = batch_log_df.groupBy(F.col(WEEK).alias("week")).agg(
            F.sum(missed_count).alias("missed_downloads")
        )
        return missed_df.filter("missed_downloads > 0")


class WeeklyMetricsStream(StreamJob):
    """Incrementally maintains weekly metrics for `packages`, regardless of how late downloads arrive.

    A download affects its package's rows from its week onward, so only those rows are rewritten. A download in
    the first week of history can shift any package's origin week, so it triggers a full recompute. `packages` is
    static while the job runs. On restart with a different table, the packages that changed are recomputed first.
    """

    sources = (DOWNLOADS,)

    def __init__(self, spark: SparkSession, root: str, packages: DataFrame) -> None:
        super().__init__(spark, root)
        self.packages = materialize(
            packages.select(NAME, FIRST_UPLOADED_AT, F.lit(True).alias("known"))
        )
        self.used_packages = self._table("packages", KNOWN_PACKAGES_SCHEMA, [NAME])
        self.counts = self._table("counts", RUNNING_COUNTS_SCHEMA, [WEEK, NAME])
        self.metrics = self._table(
            "weekly_metrics", schemas.WEEKLY_METRICS, [NAME, WEEK]
        )

    def start(
        self,
        data_dir: str,
        trigger_interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        self._adopt_packages()
        return super().start(data_dir, trigger_interval, files_per_batch)

    def _adopt_packages(self) -> None:
        previous_df = self.used_packages.read().filter("known")
        removed_df = previous_df.join(self.packages, NAME, "left_anti").withColumn(
            "known", F.lit(False)
        )
        changed_df = materialize(
            self.packages.subtract(previous_df).unionByName(removed_df)
        )
        if not changed_df.isEmpty():
            self.metrics.upsert(
                weekly_metrics(
                    self.counts.read().dropna(subset=WEEK), changed_df.filter("known")
                )
            )
            self.used_packages.upsert(changed_df)

    def summarize(self, downloads_df: DataFrame) -> DataFrame:
        return _aggregate_counts_and_totals(stage_downloads(downloads_df))

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        changes_df = self.counts.upsert(changes_df, batch_id)
        counts_df = self.counts.read()
        history_start = _history_start(counts_df)
        if changes_df.filter(F.col(WEEK) == history_start).isEmpty():
            metrics_df = with_origin_week(
                with_release_week(
                    _compute_changed_totals(counts_df, changes_df), self.packages
                ),
                history_start,
            )
        else:
            metrics_df = weekly_metrics(
                counts_df.dropna(subset=WEEK), self.packages, history_start
            )
        # These are absolute values rather than deltas, so the upsert is idempotent on replay.
        self.metrics.upsert(metrics_df)

    def read(self) -> DataFrame:
        return self.metrics.read().join(
            self.used_packages.read().filter("not known"), NAME, "left_anti"
        )


class RollingDownloadsStream(StreamJob):
    """Maintains download counts per package over rolling windows of length `weeks`, starting every Monday.

    Explodes weekly counts instead of using a sliding window, which would duplicate every event into each window.
    """

    sources = (DOWNLOADS,)

    def __init__(self, spark: SparkSession, root: str, weeks: int = 4) -> None:
        super().__init__(spark, root)
        self.weeks = weeks
        self.counts = self._table("counts", TIMESTAMPED_COUNTS_SCHEMA, [WEEK, NAME])
        self.periods = self._table(
            "rolling_downloads", ROLLING_WINDOWS_SCHEMA, [NAME, "window_start"]
        )

    def summarize(self, downloads_df: DataFrame) -> DataFrame:
        return _count_with_latest_timestamp(
            filter_valid_downloads(stage_downloads(downloads_df))
        )

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        changes_df = self.counts.upsert(changes_df, batch_id)
        # Start of the earliest window that contains this row's week and may be affected by the batch.
        first_window_start = F.date_sub(
            F.greatest(WEEK, "stale_from"), 7 * (self.weeks - 1)
        )
        windows_df = (
            self.counts.read()
            .filter(
                F.col(WEEK)
                > changes_df.agg(F.date_sub(F.min(WEEK), 7 * self.weeks)).scalar()
            )
            .join(_get_earliest_changed_weeks(changes_df), NAME)
            .filter(first_window_start <= F.col(WEEK))
            .withColumn(
                "window_start", F.explode(week_sequence(first_window_start, WEEK))
            )
            .groupBy(NAME, "window_start")
            .agg(
                F.sum("downloads").alias("downloads"),
                F.max("newest_at").alias("last_download_at"),
            )
            .withColumn("window_end", F.date_add("window_start", 7 * self.weeks))
        )
        self.periods.upsert(windows_df, batch_id)

    def read(self) -> DataFrame:
        return self.periods.read()


class MilestonesStream(StreamJob):
    """Tracks when each package's running total reached 10, 100, 1,000, etc. Late data can move a milestone earlier."""

    sources = (DOWNLOADS,)

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.counts = self._table("counts", RUNNING_COUNTS_SCHEMA, [WEEK, NAME])
        self.milestones = self._table(
            "milestones", MILESTONES_SCHEMA, [NAME, "milestone"]
        )

    def summarize(self, downloads_df: DataFrame) -> DataFrame:
        return _aggregate_counts_and_totals(
            filter_valid_downloads(stage_downloads(downloads_df))
        )

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        changes_df = self.counts.upsert(changes_df, batch_id)
        totals_df = _compute_changed_totals(
            self.counts.read(), changes_df
        ).withColumnRenamed(WEEK, "week")
        self.milestones.upsert(find_download_milestones(totals_df), batch_id)

    def read(self) -> DataFrame:
        return self.milestones.read()
