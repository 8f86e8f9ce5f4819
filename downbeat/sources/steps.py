"""Storage for the intermediate results of iterative algorithms."""

from __future__ import annotations

from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from downbeat.session import get_shared_folder
from downbeat.sources.filesystem import TemporaryFolder

# Broadcast threshold for lookup tables, measured as the total size of their rows serialized to JSON.
BROADCAST_BYTES = 32 << 20


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new Parquet directory and read it back."""
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


class IntermediateStore:
    """A context manager that materializes intermediate results to shared storage and deletes them on exit.

    A materialized result survives executor loss and truncates the lineage. Unlike a checkpoint, it also has
    accurate size statistics, which Spark can use to choose the next join strategy.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._folder = TemporaryFolder(spark, get_shared_folder(spark), "steps")
        self._numbers = count()

    def __enter__(self) -> IntermediateStore:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def save(self, df: DataFrame) -> DataFrame:
        """Write `df` to shared storage and read it back."""
        return write_table(df, f"{self._folder.uri}/{next(self._numbers)}")

    def save_measuring(self, df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
        """Like `save`, but also return the value of an aggregate `metric` observed during the write."""
        observation = Observation()
        saved_df = self.save(df.observe(observation, metric.alias("measure")))
        return saved_df, observation.get["measure"]

    def save_lookup(self, df: DataFrame) -> DataFrame:
        """Save the lookup side of a join, adding a broadcast hint if it fits within `BROADCAST_BYTES`."""
        saved_df, size_bytes = self.save_measuring(
            df, F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))
        )
        return (
            F.broadcast(saved_df) if (size_bytes or 0) <= BROADCAST_BYTES else saved_df
        )
