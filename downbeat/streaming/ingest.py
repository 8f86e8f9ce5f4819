"""Streaming ingestion of the download log into a table that supports partition pruning by date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from downbeat.columns import DOWNLOAD_DATE, DOWNLOAD_MONTH
from downbeat.functions.dates import day_of, month_of
from downbeat.session import clone_session
from downbeat.sources.logs import DOWNLOADS
from downbeat.streaming.base import Stream

# Maximum input bytes per task. Rows can take over ten times their on-disk size in memory.
SPLIT_BYTES = 32 * 2**20
# Maximum concurrent file writers per task, one per month partition. Each writer has its own buffers.
OPEN_MONTHS = 8


class DownloadLogStream(Stream):
    """Appends raw download rows, with an added `download_date`, to a table partitioned by month.

    The table is written to `<root>/file_downloads.parquet`, so other jobs can use `root` as their data directory.
    Spark's file sink is append-only and tracks committed files, so late rows land in the correct partition and
    restarts create no duplicates. No shuffle is needed.

    Each task writes rows directly to their month's file, and only falls back to sorting the rest of its split after
    reaching `OPEN_MONTHS` open writers. A larger backlog increases the number of splits, not their size.
    """

    sources = (DOWNLOADS,)
    output_mode = "append"

    def summarize(self, downloads: DataFrame) -> DataFrame:
        return downloads.withColumns(
            {DOWNLOAD_DATE: day_of("timestamp"), DOWNLOAD_MONTH: month_of("timestamp")}
        )

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return (
            writer.format("parquet")
            .partitionBy(DOWNLOAD_MONTH)
            .option("path", DOWNLOADS.path(self.root))
        )

    def read(self) -> DataFrame:
        schema = f"{DOWNLOADS.schema}, {DOWNLOAD_DATE} date, {DOWNLOAD_MONTH} date"
        return self.spark.read.schema(schema).parquet(DOWNLOADS.path(self.root))

    def _session(self) -> SparkSession:
        # The file source and sink read these settings in every batch, so they must stay set while the stream runs.
        split_bytes = min(
            SPLIT_BYTES,
            self.spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        )
        settings = {
            "spark.sql.files.maxPartitionBytes": str(split_bytes),
            "spark.sql.maxConcurrentOutputFileWriters": str(OPEN_MONTHS),
        }
        return clone_session(self.spark, settings)
