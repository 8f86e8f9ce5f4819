"""Base classes for the streaming jobs.

Log records can arrive weeks late, so jobs that must count all of them cannot use a watermark. They keep
aggregated state instead, such as one count per package and week. Each micro-batch emits the updated aggregates
or the new log records, and is written exactly once under its batch ID. Results are therefore independent of
arrival order, batch boundaries and replays.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from downbeat.session import scoped_settings
from downbeat.sources.keyed import KeyedTable
from downbeat.sources.logs import Source

# Use RocksDB to keep state on executor disks instead of the heap, and checkpoint only each batch's changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress reports would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class Stream(ABC):
    """A streaming job that stores its tables and checkpoint under `root` and resumes from there on restart."""

    sources: tuple[Source, ...]
    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    @abstractmethod
    def summarize(self, *source_dfs: DataFrame) -> DataFrame:
        """Transform the raw streams from `sources` into a stream of changes."""

    @abstractmethod
    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the output sink on `writer`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the output table."""

    def start(
        self,
        data_dir: str,
        trigger_interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Stream the logs in `data_dir` at a `trigger_interval` like '1 minute', or until caught up if it is unset."""
        spark = self._session()
        source_dfs = [
            source.stream(spark, data_dir, files_per_batch) for source in self.sources
        ]
        base_writer = self.summarize(*source_dfs).writeStream.outputMode(
            self.output_mode
        )
        writer = self.sink(
            base_writer.option("checkpointLocation", f"{self.root}/checkpoint")
        )
        with scoped_settings(spark, STATE_SETTINGS):
            return (
                writer.trigger(processingTime=trigger_interval)
                if trigger_interval
                else writer.trigger(availableNow=True)
            ).start()

    def catch_up(self, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Process all data that has arrived since the last run and return the output table."""
        self.start(data_dir, files_per_batch=files_per_batch).awaitTermination()
        return self.read()

    def _session(self) -> SparkSession:
        """Return the SparkSession that runs the streaming query."""
        return self.spark


class StreamJob(Stream):
    """A streaming job that merges each micro-batch into its tables using `foreachBatch`."""

    @abstractmethod
    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables. Must be idempotent, as the batch is replayed after a failure."""

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self.store)

    def _table(self, name: str, schema: str, key: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/{name}", schema, key)
