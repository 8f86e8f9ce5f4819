"""Event-time gap detection for the source streams."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from downbeat.functions.dates import MICROS_PER_SECOND, micros_between, time_bucket
from downbeat.operators.quality import FRESHNESS_LIMIT
from downbeat.sources.logs import DOWNLOADS, UPLOADS
from downbeat.streaming.base import StreamJob

SOURCE_SLOTS_SCHEMA = (
    "source_name string, slot bigint, first_at timestamp, last_at timestamp"
)


class SourceGapsStream(StreamJob):
    """Reports gaps longer than `limit` between consecutive events in a source log.

    Events are grouped into time buckets (`slot`) of length `limit`. A reportable gap cannot fit within one bucket,
    so only each bucket's first and last timestamps are stored, regardless of log volume. Gaps are computed at
    read time, so late rows automatically shorten, split or close them.
    """

    sources = (DOWNLOADS, UPLOADS)

    def __init__(
        self, spark: SparkSession, root: str, limit: timedelta = FRESHNESS_LIMIT
    ) -> None:
        super().__init__(spark, root)
        self.limit_seconds = int(limit.total_seconds())
        self.slots = self._table("slots", SOURCE_SLOTS_SCHEMA, ["source_name", "slot"])

    def summarize(self, downloads: DataFrame, uploads: DataFrame) -> DataFrame:
        return (
            downloads.select(F.lit(DOWNLOADS.name), "timestamp")
            .union(uploads.select(F.lit(UPLOADS.name), "upload_time"))
            .toDF("source_name", "at")
            .filter(F.isnotnull("at"))
            .groupBy("source_name", time_bucket("at", self.limit_seconds).alias("slot"))
            .agg(F.min("at").alias("first_at"), F.max("at").alias("last_at"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.slots.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        previous_last_at = F.lag("last_at").over(
            Window.partitionBy("source_name").orderBy("slot")
        )
        gap_micros = micros_between("gap_start", "gap_end")
        return (
            self.slots.read()
            .select(
                "source_name",
                previous_last_at.alias("gap_start"),
                F.col("first_at").alias("gap_end"),
            )
            .filter(gap_micros > self.limit_seconds * MICROS_PER_SECOND)
            .withColumn(
                "gap_seconds",
                F.call_function("div", gap_micros, F.lit(MICROS_PER_SECOND)),
            )
        )
