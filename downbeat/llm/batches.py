"""Helpers for running NumPy and Arrow code in Spark tasks, slicing batches to bound worker memory."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A slice ends with the row that reaches either limit, so rows are never split.
SLICE_BYTES = 4 << 20
SLICE_ROWS = 4096
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Maximum size of a worker's word cache, counting both the words and their results.
WORD_CACHE_BYTES = 24 << 20


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str, by: str = "text"
) -> DataFrame:
    """Apply `func` to slices of `df`, sized on column `by`. `func` returns a dict of the columns in `schema`."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _slices(batch[by]):
                yield pa.RecordBatch.from_pydict(func(batch[row_slice]), arrow_schema)
        # Workers are reused across tasks, and Arrow would otherwise hold on to its peak allocation.
        pa.default_memory_pool().release_unused()

    _configure_workers(df.sparkSession)
    return df.mapInArrow(apply, spark_schema)


def map_column(
    text: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply `func` to slices of a text column. `func` returns one value per input text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in _slices(texts)]
        )

    _configure_workers(SparkSession.active())
    return F.arrow_udf(apply, result_type)(text)


def _configure_workers(spark: SparkSession) -> None:
    """Cap Arrow batches at twice the slice size, unless the session already sets a limit.

    Also add this package's location to the workers' PYTHONPATH, so it can be imported from an uninstalled checkout.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 2 * SLICE_BYTES)
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).resolve().parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def _slices(values: pa.Array) -> Iterator[slice]:
    offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        end = min(
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES)),
            start + SLICE_ROWS,
        )
        yield slice(start, end)
        start = end


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list. Ten times as fast as `to_pylist` for short values."""
    return values.to_numpy(zero_copy_only=False).tolist()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of `values` into one binary value, which Spark can move without per-element overhead."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int64)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(
    packed: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary or string values into a flat array and the offsets of each value. Inverse of `pack`."""
    packed = packed.cast(pa.large_binary())
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    _, offsets, data = packed.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(packed) + 1, 8 * packed.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Text i is `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(lengths)
    )


class WordCache:
    """Memoizes a batch function over distinct words. Keeps the first words seen, which include the frequent ones.

    Entries are stored in two Arrow arrays, which use a fifth of the memory of a dict and release it when dropped.
    """

    def __init__(
        self, compute: Callable[[list[str]], Iterable], result_type: pa.DataType
    ) -> None:
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._results = pa.array([], result_type)

    def __call__(self, words: pa.Array) -> pa.Array:
        words, result_indices = words.cast(pa.string()), np.full(len(words), -1)
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        result_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = words.filter(result_indices < 0)
        result_indices[result_indices < 0] = len(self._words) + np.arange(len(misses))
        results = pa.concat_arrays(
            [
                self._results,
                pa.array(self._compute(as_list(misses)), self._results.type),
            ]
        )
        if self._words.nbytes + misses.nbytes + results.nbytes <= WORD_CACHE_BYTES:
            self._words, self._results = (
                pa.concat_arrays([self._words, misses]),
                results,
            )
        return results.take(result_indices)
