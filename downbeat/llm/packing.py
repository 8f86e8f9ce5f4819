"""Pack documents into fixed-length training sequences, ordered by a space-filling curve.

Each document's hashed bag of tokens is projected to a low-dimensional point. The Hilbert curve preserves
locality, so concatenating documents in Hilbert key order groups similar documents into the same sequence.
The token stream is split at multiples of the sequence length, so only the last sequence needs padding.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from downbeat.llm.batches import (
    map_slices,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack,
    unpack,
)
from downbeat.llm.corpus import clean_text
from downbeat.llm.encoding import load_encoder, broadcast_tokenizer
from downbeat.operators.skew import get_shuffle_partitions
from downbeat.session import materialize, new_scratch_path
from downbeat.sources.steps import IntermediateStore, write_table

ID_TYPE = np.dtype("<u4")
_PIECES_SCHEMA = """
    doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, hilbert_key long, ids binary
"""


@dataclass(frozen=True)
class HilbertCurve:
    """Maps documents to sort keys by hashing token ids into `features` buckets and projecting to `dimensions` axes."""

    features: int = 1024
    dimensions: int = 6
    seed: int = 0

    def keys(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each document's Hilbert key from flattened token ids and offsets. Documents must be non-empty."""
        buckets = (ids * np.uint32(0x9E3779B1) >> np.uint32(12)) % np.uint32(
            self.features
        )
        counts = np.bincount(
            offsets_to_parent_indices(offsets) * self.features + buckets,
            minlength=(len(offsets) - 1) * self.features,
        )
        # Square roots of relative frequencies give unit vectors and keep frequent tokens from dominating.
        vectors = np.sqrt(counts.reshape(-1, self.features) / np.diff(offsets)[:, None])
        points = vectors @ np.random.default_rng(self.seed).standard_normal(
            (self.features, self.dimensions)
        )
        bits = min(63 // self.dimensions, 32)
        return hilbert_keys(
            ((np.tanh(points) + 1) / 2 * (2**bits - 1)).astype(np.int64), bits
        )


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of coordinates, which must be below 2**bits (Skilling, 2004)."""
    axes = coordinates.T.copy()
    bit_masks = [1 << bit for bit in range(bits - 1, 0, -1)]
    for mask in bit_masks:
        for axis in axes:
            should_reflect = (axis & mask) > 0
            swap_bits = np.where(should_reflect, 0, (axes[0] ^ axis) & (mask - 1))
            axes[0] ^= np.where(should_reflect, mask - 1, swap_bits)
            axis ^= swap_bits
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    last_axis = axes[-1].copy()
    for mask in bit_masks:
        axes ^= np.where(last_axis & mask, mask - 1, 0)
    keys = np.zeros(len(coordinates), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | axis >> bit & 1
    return keys


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    curve: HilbertCurve = HilbertCurve(),
) -> DataFrame:
    """Split documents into pieces and assign each piece to a position in a sequence.

    Each document is encoded as its token ids followed by `end_id`, for a total of `doc_tokens`. A piece stores
    `length` tokens from `start` as little-endian 32-bit `ids`, and is located at `offset` in `sequence_id`.
    Sequences are numbered from 0 in Hilbert key order. Ties are broken by document id and then by content hash,
    so the layout is independent of partitioning.

    Null or empty text is encoded as just `end_id`. Rows with null or duplicate ids are packed normally, extra
    columns are ignored, and empty input returns no rows. The result is backed by a table in the shared scratch
    directory.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    spark = docs.sparkSession
    # Token ids are written and shuffled once, using the smallest dtype that fits them.
    stored_type = np.min_scalar_type(
        max(end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values())
    )
    encode = partial(
        _encode_documents,
        broadcast_tokenizer(spark, tokenizer_path),
        end_id,
        curve,
        stored_type,
    )
    texts = docs.select(F.col("doc_id").cast("long"), clean_text().alias("text"))
    encoded_docs = map_slices(
        texts, encode, "doc_id long, doc_tokens long, hilbert_key long, ids binary"
    )
    indexed_docs = encoded_docs.withColumns(
        {"content": F.xxhash64("ids"), "row": F.monotonically_increasing_id()}
    )
    stored_docs = write_table(indexed_docs, new_scratch_path(spark, "tokens"))
    positioned_docs = stored_docs.join(
        _compute_token_positions(stored_docs.drop("ids")).hint("shuffle_hash"), "row"
    ).drop("row", "content")
    return map_slices(
        positioned_docs,
        partial(_split_into_pieces, sequence_length, stored_type),
        _PIECES_SCHEMA,
        by="ids",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Aggregate pieces into one row per sequence: `ids` padded to full length, `n_tokens`, `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_ids = F.rpad(
        ids,
        ID_TYPE.itemsize * sequence_length,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    doc_columns = [
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    ]
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), "n_tokens", *doc_columns
    )


def _encode_documents(
    definition: Broadcast,
    end_id: int,
    curve: HilbertCurve,
    stored_type: np.dtype,
    batch: pa.RecordBatch,
) -> dict:
    ids, offsets = load_encoder(definition.value).encode(batch["text"])
    ids = np.insert(ids, offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))
    return {
        "doc_id": batch["doc_id"],
        "doc_tokens": np.diff(offsets),
        "hilbert_key": curve.keys(ids, offsets),
        "ids": pack(ids.astype(stored_type), offsets),
    }


def _compute_token_positions(doc_sizes: DataFrame) -> DataFrame:
    """Compute the `position` of each `row`: the number of tokens preceding it in Hilbert key order.

    Rows are range-partitioned, and only one total per partition is collected to the driver. The row id is the
    last sort key, so even a heavily duplicated document can be split across partitions.
    """
    sort_columns = ["hilbert_key", "doc_id", "content", "row"]
    with IntermediateStore(doc_sizes.sparkSession) as store:
        partitioned = doc_sizes.repartitionByRange(
            get_shuffle_partitions(doc_sizes), *sort_columns
        )
        partitioned = store.save(
            partitioned.withColumn("range", F.spark_partition_id())
        )
        totals = dict(partitioned.groupBy("range").sum("doc_tokens").collect())
        partition_offsets = accumulate(
            (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
        )
        cumulative_window = (
            Window.partitionBy("range")
            .orderBy(*sort_columns)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        end = F.lit(np.fromiter(partition_offsets, np.int64))[F.col("range")] + F.sum(
            "doc_tokens"
        ).over(cumulative_window)
        return materialize(
            partitioned.select("row", (end - F.col("doc_tokens")).alias("position"))
        )


def _split_into_pieces(
    sequence_length: int, stored_type: np.dtype, batch: pa.RecordBatch
) -> dict:
    ids, offsets = unpack(batch["ids"], stored_type)
    doc_starts = batch["position"].to_numpy()
    doc_ends = doc_starts + np.diff(offsets)
    first_sequence_ids = doc_starts // sequence_length
    piece_offsets = lengths_to_offsets(
        (doc_ends - 1) // sequence_length - first_sequence_ids + 1
    )
    doc_idx = offsets_to_parent_indices(piece_offsets)
    sequence_ids = (
        first_sequence_ids[doc_idx] + np.arange(len(doc_idx)) - piece_offsets[doc_idx]
    )
    piece_starts = np.maximum(doc_starts[doc_idx], sequence_ids * sequence_length)
    lengths = (
        np.minimum(doc_ends[doc_idx], (sequence_ids + 1) * sequence_length)
        - piece_starts
    )
    return {
        name: batch[name].take(doc_idx)
        for name in ("doc_id", "doc_tokens", "hilbert_key")
    } | {
        "start": piece_starts - doc_starts[doc_idx],
        "length": lengths,
        "sequence_id": sequence_ids,
        "offset": piece_starts % sequence_length,
        "ids": pack(ids.astype(ID_TYPE), lengths_to_offsets(lengths)),
    }
