"""Streaming jobs that maintain usage counts and visits from the site's request log.

A log record can be redelivered arbitrarily late, so both jobs keep every processed `log_id` in their
deduplication state. IDs are unique, so that state is evenly distributed across partitions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from downbeat.functions.dates import (
    MICROS_PER_SECOND,
    day_of,
    micros_between,
    time_bucket,
)
from downbeat.operators import requests
from downbeat.session import materialize
from downbeat.sources.logs import REQUESTS
from downbeat.streaming.base import StreamJob

USAGE_COUNTS_SCHEMA = "day date, package string, events bigint, requests bigint, percentage_requests bigint"
VISIT_COUNT_COLUMNS = ("requests", "searches", "add_attempts", "charts")
VISITS_SCHEMA = """
    visitor_id bigint, started_at timestamp, ended_at timestamp,
    requests bigint, searches bigint, add_attempts bigint, charts bigint
"""


class UsageCountsStream(StreamJob):
    """Counts usage events and chart requests per package and day."""

    sources = (REQUESTS,)

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.counts = self._table(
            "usage_counts", USAGE_COUNTS_SCHEMA, ["day", "package"]
        )

    def summarize(self, request_log: DataFrame) -> DataFrame:
        return (
            requests.explode_chart_packages(
                requests.resolve_chart_requests(request_log)
            )
            .groupBy(day_of("requested_at").alias("day"), "package")
            .agg(
                F.sum("events").alias("events"),
                F.count("*").alias("requests"),
                F.count_if("show_percentage").alias("percentage_requests"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.counts.read()


class VisitsStream(StreamJob):
    """Sessionizes each known visitor's requests into visits, which end after inactivity longer than `session_gap`.

    Spark's session windows require a watermark, which would drop late rows. Instead, each batch is pre-aggregated
    into time buckets of length `session_gap`. A bucket can never span two visits, so even a crawler produces only
    one row per bucket. These rows are merged into the stored visits, which are keyed by their last bucket
    (`last_slot`). A batch therefore skips visits that closed before its earliest request, regardless of history size.
    """

    sources = (REQUESTS,)
    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        session_gap: timedelta = timedelta(minutes=30),
    ) -> None:
        super().__init__(spark, root)
        self.pause_seconds = int(session_gap.total_seconds())
        self.visits = self._table(
            "visits", f"{VISITS_SCHEMA}, last_slot bigint", ["last_slot", "visitor_id"]
        )

    def summarize(self, request_log: DataFrame) -> DataFrame:
        route = F.col("route")
        conditions = {
            "requests": F.lit(True),
            "searches": route == requests.SEARCH_ROUTE,
            "add_attempts": requests.is_add_attempt(),
            "charts": route.isin(requests.CHART_ROUTE, requests.EMBED_ROUTE),
        }
        times = [
            F.col("requested_at").alias(name) for name in ("started_at", "ended_at")
        ]
        counts = [
            F.when(conditions[name], 1).otherwise(0).alias(name)
            for name in VISIT_COUNT_COLUMNS
        ]
        return (
            request_log.filter(F.isnotnull("visitor_id"))
            .dropDuplicates(["log_id"])
            .select("visitor_id", *times, *counts)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_visits = materialize(
            self._summed(batch_df, time_bucket("ended_at", self.pause_seconds))
        )
        stored_visits = self._within_reach(batch_visits)
        visitor_window = Window.partitionBy("visitor_id").orderBy(
            "started_at", "ended_at"
        )
        previous_end = F.max("ended_at").over(
            visitor_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        exceeds_gap = (
            micros_between(previous_end, "started_at")
            > self.pause_seconds * MICROS_PER_SECOND
        )
        segments = stored_visits.unionByName(batch_visits).withColumn(
            "paused", exceeds_gap
        )
        visits = self._summed(
            segments.withColumn("visit", F.count_if("paused").over(visitor_window)),
            F.col("visit"),
        )
        # Extending a visit can change its key. Overwrite the stale key with a tombstone (a row with null counts).
        tombstones = stored_visits.select(*self.visits.key).join(
            visits, self.visits.key, "left_anti"
        )
        self.visits.upsert(
            visits.unionByName(tombstones, allowMissingColumns=True), batch_id
        )

    def _within_reach(self, batch_visits: DataFrame) -> DataFrame:
        """Return stored visits that end no earlier than the bucket before their visitor's first new request."""
        lower_bounds = batch_visits.groupBy("visitor_id").agg(
            (F.min("last_slot") - 1).alias("from_slot")
        )
        recent = self.visits.read(
            F.col("last_slot")
            >= F.lit(batch_visits.agg(F.min("last_slot")).first()[0]) - 1
        )
        candidates = recent.dropna(subset="requests").join(lower_bounds, "visitor_id")
        return candidates.filter("last_slot >= from_slot").drop("from_slot")

    def _summed(self, segments: DataFrame, group_key: Column) -> DataFrame:
        visits = segments.groupBy("visitor_id", group_key.alias("group")).agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(column).alias(column) for column in VISIT_COUNT_COLUMNS),
        )
        return visits.drop("group").withColumn(
            "last_slot", time_bucket("ended_at", self.pause_seconds)
        )

    def read(self) -> DataFrame:
        return self.visits.read().dropna(subset="requests").drop("last_slot")
