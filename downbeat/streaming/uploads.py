"""Streaming jobs that maintain the package dimension and early download counts for uploaded files."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downbeat.columns import DOWNLOADED_AT, NAME, UPLOADED_AT, URL, VERSION
from downbeat.operators.packages import summarize_versions, version_details
from downbeat.operators.skew import apply_bloom_filter, salted_join
from downbeat.operators.staging import stage_downloads, stage_uploads
from downbeat.operators.traffic import URL_PREFIX
from downbeat.session import materialize, scoped_settings
from downbeat.sources import schemas
from downbeat.sources.filesystem import Location
from downbeat.sources.logs import DOWNLOADS, UPLOADS
from downbeat.sources.partitioned import WRITE_SETTINGS, read_folders
from downbeat.streaming.base import StreamJob

VERSION_DETAILS = """
    package_name string, package_version string, package_uploaded_at timestamp,
    package_summary string, package_home_page string, package_download_url string
"""
FILE_EVENTS = "path string, micros bigint, is_upload boolean, span bigint, batch bigint"
EARLY_DOWNLOADS = "path string, uploaded_at timestamp, downloads bigint, first_download_at timestamp, span bigint"


class PackageDimensionStream(StreamJob):
    """Upserts incoming uploads into the package dimension table.

    State is kept per version because a new file for the oldest version changes the package's first upload time,
    and recomputing that time requires the package's other versions.
    """

    sources = (UPLOADS,)

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.versions = self._table("versions", VERSION_DETAILS, [NAME, VERSION])
        self.packages = self._table("packages", schemas.PACKAGES, [NAME])

    def summarize(self, uploads: DataFrame) -> DataFrame:
        return version_details(stage_uploads(uploads))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        changed_names = self.versions.upsert(batch_df, batch_id).select(NAME).distinct()
        self.packages.upsert(
            summarize_versions(self.versions.read()).join(
                changed_names, NAME, "left_semi"
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.packages.read()


class ReleaseDownloadsStream(StreamJob):
    """Counts each file's downloads within `period` of its upload. Uploads and downloads may arrive in any order.

    A stream-stream join without a watermark would keep the entire download log in state and send all rows for a
    popular file to one task. Instead, both logs are written to a narrow Parquet journal partitioned by `span`, a
    range of `span_periods` periods. Each batch reads only the partitions that could match its rows, so its cost
    does not grow with history, and a late row adds only one or two old partitions to the scan.
    """

    sources = (DOWNLOADS, UPLOADS)
    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        period: timedelta = timedelta(hours=72),
        span_periods: int = 10,
    ) -> None:
        super().__init__(spark, root)
        self.period_micros = period // timedelta(microseconds=1)
        self.span_periods = span_periods
        self.journal = f"{root}/journal"
        self.totals = self._table(
            "release_downloads", EARLY_DOWNLOADS, ["span", "path", "uploaded_at"]
        )

    def summarize(self, downloads: DataFrame, uploads: DataFrame) -> DataFrame:
        download_events = (
            stage_downloads(downloads)
            .filter(F.col(URL).startswith(URL_PREFIX))
            .select(
                F.substr(URL, F.lit(len(URL_PREFIX) + 1)),
                F.unix_micros(DOWNLOADED_AT),
                F.lit(False),
            )
        )
        upload_events = stage_uploads(uploads).select(
            "package_path", F.unix_micros(UPLOADED_AT), F.lit(True)
        )
        return (
            download_events.union(upload_events)
            .toDF("path", "micros", "is_upload")
            .dropna()
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events = materialize(batch_df)
        self._record(new_events, batch_id)
        candidate_spans = self._reach(new_events)
        increments = (
            self._new_matches(new_events, candidate_spans, batch_id)
            .withColumns(
                {
                    "span": self._span(F.col("uploaded")),
                    "uploaded_at": F.timestamp_micros("uploaded"),
                }
            )
            .groupBy(*self.totals.key)
            .agg(
                F.count("*").alias("gained"),
                F.timestamp_micros(F.min("micros")).alias("first_gained_at"),
            )
        )
        stored_totals = self.totals.read(
            F.col("span").isin([span for _, span in candidate_spans])
        )
        totals = increments.join(stored_totals, self.totals.key, "left").withColumns(
            {
                "downloads": F.col("gained") + F.zeroifnull("downloads"),
                "first_download_at": F.least("first_gained_at", "first_download_at"),
            }
        )
        self.totals.upsert(totals, batch_id)

    def _record(self, new_events: DataFrame, batch_id: int) -> None:
        """Write a batch to the journal idempotently: a replay overwrites its own partitions with the same rows."""
        events = new_events.withColumns(
            {"span": self._span(F.col("micros")), "batch": F.lit(batch_id)}
        )
        with scoped_settings(new_events.sparkSession, WRITE_SETTINGS):
            # Sorting enables data skipping, so scans for uploads avoid reading downloads.
            writer = (
                events.hint("rebalance", "span")
                .sortWithinPartitions("span", "batch", "is_upload", "micros")
                .write
            )
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self.journal, "overwrite", ["span", "batch"]
            )

    def _reach(self, new_events: DataFrame) -> list[tuple[bool, int]]:
        """Return distinct pairs of a new event's `is_upload` flag and a span that could contain its matches.

        The size of the collected result is bounded by the time range covered, not by the row count.
        """
        micros = F.col("micros")
        is_upload = F.col("is_upload")
        match_boundary = F.when(is_upload, micros + self.period_micros).otherwise(
            micros - self.period_micros
        )
        spans = F.explode(F.array(self._span(micros), self._span(match_boundary)))
        return new_events.select(is_upload, spans).distinct().collect()

    def _new_matches(
        self, new_events: DataFrame, spans: list[tuple[bool, int]], batch_id: int
    ) -> DataFrame:
        """Return the download-upload pairs whose last-arriving event is in this batch."""
        micros = F.col("micros")
        is_upload = F.col("is_upload")
        # Deduplicate uploads, assigning each to the first batch in which it appeared.
        raw_uploads = self._read_spans(span for _, span in spans).filter(is_upload)
        uploads = materialize(
            raw_uploads.groupBy("path", micros.alias("uploaded")).agg(
                F.min("batch").alias("batch")
            )
        )
        history = self._read_spans(
            span for for_upload, span in spans if for_upload
        ).filter(F.col("batch") < batch_id)
        late_upload_matches = self._match(
            history.filter(~is_upload), uploads.filter(F.col("batch") == batch_id)
        )
        return late_upload_matches.union(
            self._match(new_events.filter(~is_upload), uploads)
        )

    def _read_spans(self, spans: Iterable[int]) -> DataFrame:
        partitions = set(Location(self.spark, self.journal).find("span=*"))
        return read_folders(
            self.spark,
            self.journal,
            sorted(partitions & {f"span={span}" for span in spans}),
            FILE_EVENTS,
        )

    def _match(self, downloads: DataFrame, uploads: DataFrame) -> DataFrame:
        """Join each download to uploads of the same file within the preceding period.

        The range join uses time buckets (`slot`) of one period, and each upload covers two buckets. Most downloads
        occur much later, so a Bloom filter drops them before the shuffle. Salting handles skew from popular new files.
        """
        slot = self._slot(F.col("uploaded"))
        join_keys = ["path", "slot"]
        upload_slots = uploads.select(
            "path", "uploaded", F.explode(F.array(slot, slot + 1)).alias("slot")
        )
        candidates = apply_bloom_filter(
            downloads.select(
                "path", "micros", self._slot(F.col("micros")).alias("slot")
            ),
            upload_slots,
            join_keys,
        )
        elapsed = F.col("micros") - F.col("uploaded")
        joined = salted_join(candidates, upload_slots, join_keys, spread_by=["micros"])
        return joined.filter((elapsed >= 0) & (elapsed < self.period_micros))

    def _slot(self, micros: Column) -> Column:
        return F.call_function("div", micros, F.lit(self.period_micros))

    def _span(self, micros: Column) -> Column:
        return F.floor(self._slot(micros) / self.span_periods)

    def read(self) -> DataFrame:
        return self.totals.read().drop("span")
