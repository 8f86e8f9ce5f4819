"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

One n-gram model is trained on the target documents and one on all documents. They share vocabulary, order and
smoothing, so the difference in their losses measures how much closer a text is to the target than to the corpus.

The n-gram tables grow with the corpus and are never collected on one node. Documents are processed in blocks. Each
block sends its partial counts to the shards that own those n-grams and receives the corpus totals. Frequent n-grams
occur in every block, so the counts are summed by tree aggregation, limiting each task to several thousand senders.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downbeat.llm.batches import (
    TokenizedTexts,
    map_slices,
    offsets_to_parent_indices,
    split_words,
)
from downbeat.llm.corpus import clean_text
from downbeat.operators.skew import get_shuffle_partitions
from downbeat.session import materialize
from downbeat.sources.steps import BROADCAST_BYTES, IntermediateStore

# An n-gram key concatenates its token ids. Ids are never 0, so keys of different orders cannot collide.
START, END, UNKNOWN, FIRST_WORD = 1, 2, 3, 4
TOKENS_PER_SHARD = 1 << 20
# Senders per node of the aggregation tree. With 4 MB blocks, two levels cover more than 100 TB.
FAN_IN = 8192

_ODD_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BLOCKS = (
    "doc_ids array<long>, in_target array<boolean>, tokens binary, sizes array<long>"
)
_MESSAGES = "shard long, sender long, grams binary, counts binary"
_REPLIES = "shard long, sender long, totals binary"
_SCORES = """
    doc_id long, in_target boolean, n_tokens long, target_entropy double, background_entropy double, score double
"""


@dataclass(frozen=True)
class NgramSettings:
    """Settings shared by the target and background models.

    The vocabulary contains every word that occurs at least `min_count` times in the target, optionally limited to the
    `vocabulary_size` most frequent. All other words map to one unknown token. `prior` is the smoothing weight, in
    target tokens, that each order gives to the next lower order. For the background model it is scaled by the ratio
    of the corpus sizes, which makes the models comparable without sampling.
    """

    order: int = 2
    vocabulary_size: int | None = None
    min_count: int = 2
    prior: float = 500.0

    def __post_init__(self) -> None:
        if (
            self.order < 1
            or self.vocabulary_size is not None
            and self.vocabulary_size < 1
        ):
            raise ValueError("order and vocabulary_size must be positive")


@dataclass(frozen=True)
class _NgramKeyEncoder:
    """Encodes n-grams as uniformly distributed keys that are wide enough to be collision-free.

    If the ids fit in 64 bits together, they are bit-packed and multiplied by an odd factor, which is a bijection.
    Otherwise the key is a byte string of the ids, prefixed with their hash.
    """

    order: int
    id_bits: int

    @property
    def bits(self) -> int:
        return self.order * self.id_bits

    def of(self, block: _TokenBlock) -> np.ndarray:
        """Return the key of the n-gram ending at each token, with one row per order."""
        lagged_ids = [block.tokens.astype(np.uint64)]
        for _ in range(1, self.order):
            lagged_ids.append(np.roll(lagged_ids[-1], 1))
            lagged_ids[-1][block.offsets[:-1]] = START
        if self.bits <= 64:
            keys = np.cumsum(
                [ids << self.id_bits * lag for lag, ids in enumerate(lagged_ids)],
                axis=0,
            )
            return keys * (
                _ODD_FACTOR >> np.uint64(64 - self.bits) | np.uint64(1)
            ) & np.uint64(2**self.bits - 1)
        keys = np.zeros((self.order, len(block.tokens), 1 + self.order), ">u8")
        for lag, ids in enumerate(lagged_ids):
            keys[lag:, :, 0] = (keys[lag, :, 0] + ids) * _ODD_FACTOR
            keys[lag:, :, 1 + lag] = ids
        return keys.view(f"S{8 * (1 + self.order)}")[..., 0]

    def shards_of(self, keys: np.ndarray, n_shards: int) -> np.ndarray:
        """Return each key's shard, partitioning the key space into `n_shards` equal ranges."""
        prefixes = keys if self.bits <= 64 else keys.view(">u8")[:: 1 + self.order]
        return np.minimum(
            prefixes / 2.0 ** min(self.bits, 64) * n_shards, n_shards - 1
        ).astype(np.int64)


class _TokenBlock(NamedTuple):
    tokens: np.ndarray
    offsets: np.ndarray
    in_target: np.ndarray

    @classmethod
    def at(cls, blocks: pa.RecordBatch | pa.Table, row: int) -> _TokenBlock:
        tokens = _decompress_array(blocks["tokens"][row].as_py())
        offsets = np.concatenate([[0], np.flatnonzero(tokens == END) + 1])
        return cls(tokens, offsets, np.array(blocks["in_target"][row].as_py()))


class _Vocabulary(NamedTuple):
    """A lookup table from `word` to `id`, with its size statistics."""

    table: DataFrame
    words: int
    last_id: int
    n_bytes: int


def cross_entropy_difference(
    docs: DataFrame, is_target: Column, settings: NgramSettings = NgramSettings()
) -> DataFrame:
    """Return each row's mean loss in bits under both models, and `score`, the target loss minus the background loss.

    Lower scores are closer to the target. Words are split on ASCII whitespace with ASCII letters lowercased, and
    `n_tokens` includes an end token. Scoring is leave-one-out: a document's own counts are subtracted from both
    models, so being in the target gives it no advantage.

    A null or empty text has only the end token, and a null `is_target` is treated as false. With no target documents,
    all words are unknown and the target model is uniform. Rows with null or duplicate ids are each counted and scored.
    Other columns are ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    in_target = F.coalesce(is_target, F.lit(False)).alias("in_target")
    texts = docs.select(
        F.col("doc_id").cast("long"), clean_text().alias("text"), in_target
    )
    with IntermediateStore(spark) as store:
        vocabulary = _build_vocabulary(texts.filter("in_target"), settings, store)
        encoded = _encode_blocks(texts, vocabulary, store)
        metrics = F.array(
            F.count("*"),
            *(F.zeroifnull(F.sum(F.col("sizes")[index])) for index in range(4)),
        )
        blocks_with_ids = encoded.withColumn("block", F.monotonically_increasing_id())
        blocks, (n_blocks, *sizes) = store.save_measuring(blocks_with_ids, metrics)
        doc_counts, token_counts = np.reshape(sizes, (2, 2, 1))
        n_shards = max(
            get_shuffle_partitions(docs), int(token_counts.max()) // TOKENS_PER_SHARD
        )
        key_encoder = _NgramKeyEncoder(settings.order, vocabulary.last_id.bit_length())
        level = _AggregationLevel(
            key_encoder, n_shards, relays=max(math.ceil(n_blocks / FAN_IN), 1)
        )
        totals = level.answer(
            map_slices(blocks, partial(_count_ngrams, level), _MESSAGES, by="tokens")
        )
        n_outcomes = vocabulary.words + 2

        def score(block: pa.Table, replies: pa.Table) -> pa.Table:
            return _score_block(
                settings,
                key_encoder,
                n_outcomes,
                doc_counts,
                token_counts,
                block,
                replies,
            )

        return materialize(
            blocks.groupBy("block")
            .cogroup(totals.groupBy("sender"))
            .applyInArrow(score, _SCORES)
        )


def _build_vocabulary(
    texts: DataFrame, settings: NgramSettings, store: IntermediateStore
) -> _Vocabulary:
    """Assign word ids interleaved across hash buckets, which keeps them nearly dense and avoids a global sort."""

    def count_words(batch: pa.RecordBatch) -> dict:
        words = split_words(batch["text"])
        return {"word": words.distinct, "count": np.bincount(words.codes)}

    partial_counts = map_slices(
        texts.select("text"), count_words, "word string, count long"
    )
    counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    frequent_words = counts.filter(F.col("count") >= settings.min_count)
    if settings.vocabulary_size:
        frequent_words = frequent_words.orderBy(F.desc("count"), "word").limit(
            settings.vocabulary_size
        )
    n_buckets = get_shuffle_partitions(texts)
    bucket = F.pmod(F.xxhash64("word"), F.lit(n_buckets))
    rank = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(F.desc("count"), "word"))
        .cast("long")
        - 1
    )
    word_ids = frequent_words.select(
        "word", (FIRST_WORD + rank * n_buckets + bucket).alias("id")
    )
    # In Arrow, a word's offset and id take 12 bytes.
    metrics = (
        F.count("*"),
        F.coalesce(F.max("id"), F.lit(UNKNOWN)),
        F.zeroifnull(F.sum(F.octet_length("word") + 12)),
    )
    table, stats = store.save_measuring(word_ids, F.array(*metrics))
    return _Vocabulary(table, *stats)


def _encode_blocks(
    texts: DataFrame, vocabulary: _Vocabulary, store: IntermediateStore
) -> DataFrame:
    """Encode texts as token id blocks. A vocabulary too large to broadcast is joined to each block's distinct words."""
    if vocabulary.n_bytes <= BROADCAST_BYTES:
        broadcast_vocabulary = texts.sparkSession.sparkContext.broadcast(
            vocabulary.table.toArrow()
        )
        return map_slices(texts, partial(_look_up, broadcast_vocabulary), _BLOCKS)
    local_blocks = map_slices(
        texts, _build_local_block, f"{_BLOCKS}, words array<string>"
    )
    local_blocks = store.save(
        local_blocks.withColumn("draft", F.monotonically_increasing_id())
    )
    block_words = local_blocks.select(
        F.col("draft").alias("asker"), F.posexplode("words").alias("place", "word")
    )
    word_ids = block_words.join(vocabulary.table.hint("merge"), "word").drop("word")
    return (
        local_blocks.drop("words")
        .groupBy("draft")
        .cogroup(word_ids.groupBy("asker"))
        .applyInArrow(_remap_token_ids, _BLOCKS)
    )


def _look_up(vocabulary: Broadcast, batch: pa.RecordBatch) -> dict:
    words = split_words(batch["text"])
    indices = pc.index_in(vocabulary.value["word"], words.distinct)
    ids = np.full(len(words.distinct), UNKNOWN)
    ids[indices.drop_null().to_numpy()] = (
        vocabulary.value["id"].filter(indices.is_valid()).to_numpy()
    )
    return _build_block(batch, words, ids)


def _build_local_block(batch: pa.RecordBatch) -> dict:
    """Build a block with local token ids that refer to its own `words` column."""
    words = split_words(batch["text"])
    word_list = pa.ListArray.from_arrays([0, len(words.distinct)], words.distinct)
    return _build_block(batch, words, FIRST_WORD + np.arange(len(words.distinct))) | {
        "words": word_list
    }


def _remap_token_ids(draft: pa.Table, found: pa.Table) -> pa.Table:
    """Replace the block-local token ids in `draft` with the vocabulary ids in `found`."""
    tokens = _decompress_array(draft["tokens"][0].as_py())
    ids = np.minimum(np.arange(int(tokens.max()) + 1), UNKNOWN)
    ids[FIRST_WORD + found["place"].to_numpy()] = found["id"].to_numpy()
    return draft.select(["doc_ids", "in_target", "sizes"]).add_column(
        2, "tokens", pa.array([_downcast_and_compress(ids[tokens])])
    )


def _build_block(batch: pa.RecordBatch, words: TokenizedTexts, ids: np.ndarray) -> dict:
    """Build one block from a slice. `sizes` counts target documents, all documents, target tokens and all tokens."""
    tokens = np.insert(ids[words.codes], words.offsets[1:], END)
    in_target = batch["in_target"].to_numpy(zero_copy_only=False)
    sizes = [
        in_target.sum(),
        len(in_target),
        (np.diff(words.offsets) + 1)[in_target].sum(),
        len(tokens),
    ]
    doc_ids = batch["doc_id"].to_pylist()
    return {
        "doc_ids": [doc_ids],
        "in_target": [in_target],
        "tokens": [_downcast_and_compress(tokens)],
        "sizes": [sizes],
    }


def _count_ngrams(level: _AggregationLevel, blocks: pa.RecordBatch) -> dict:
    """Compute each block's target and background n-gram counts and partition them by shard."""
    messages = []
    for row, block_id in enumerate(blocks["block"].to_pylist()):
        block = _TokenBlock.at(blocks, row)
        keys = level.keys.of(block)
        ngrams, background_counts = np.unique(keys, return_counts=True)
        target_ngrams, target_counts = np.unique(
            keys[:, block.in_target[offsets_to_parent_indices(block.offsets)]],
            return_counts=True,
        )
        counts = np.stack([np.zeros_like(background_counts), background_counts])
        counts[0, np.searchsorted(ngrams, target_ngrams)] = target_counts
        messages.append(level.address(block_id, ngrams, counts))
    combined = pa.concat_batches(messages)
    return dict(zip(combined.column_names, combined.columns, strict=True))


@dataclass(frozen=True)
class _AggregationLevel:
    """One level of the count aggregation tree. Senders are hash-partitioned across `relays`, each split into shards.

    A single relay receives all counts, so its sums are the corpus totals. With several relays, each shard of each
    relay sends its partial sums to the parent level and propagates the resulting totals back to its senders.
    """

    keys: _NgramKeyEncoder
    corpus_shards: int
    relays: int

    @property
    def shards(self) -> int:
        return math.ceil(self.corpus_shards / self.relays)

    def address(
        self, sender: int, ngrams: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Range-partition sorted n-grams and their counts into one message per shard."""
        shards, starts = np.unique(
            self.keys.shards_of(ngrams, self.shards), return_index=True
        )
        shard_ngrams = np.split(ngrams, starts[1:])
        shard_counts = np.split(counts, starts[1:], axis=1)
        columns = [
            shards,
            np.full(len(shards), sender),
            list(map(_compress_array, shard_ngrams)),
            list(map(_downcast_and_compress, shard_counts)),
        ]
        return pa.record_batch(columns, names=["shard", "sender", "grams", "counts"])

    def answer(self, messages: DataFrame) -> DataFrame:
        """Return one reply per message with the corpus totals of its n-grams, preserving their order."""
        if self.relays == 1:
            return messages.groupBy("shard").applyInArrow(
                lambda group: self._reply(group), _REPLIES
            )
        parent_level = _AggregationLevel(
            self.keys, self.corpus_shards, math.ceil(self.relays / FAN_IN)
        )

        def aggregate_node(group: pa.Table) -> pa.Table:
            ngrams, sums, _ = self._add_up(group)
            return pa.table(
                parent_level.address(group["node"][0].as_py(), ngrams, sums)
            )

        def propagate_totals(group: pa.Table, replies: pa.Table) -> pa.Table:
            return self._reply(group, _read_totals(replies))

        relay = F.pmod(F.xxhash64("sender"), F.lit(self.relays))
        node_messages = messages.withColumn(
            "node", F.col("shard") * self.relays + relay
        )
        replies = parent_level.answer(
            node_messages.groupBy("node").applyInArrow(aggregate_node, _MESSAGES)
        )
        grouped_messages = node_messages.toDF(*node_messages.columns).groupBy("node")
        return grouped_messages.cogroup(replies.groupBy("sender")).applyInArrow(
            propagate_totals, _REPLIES
        )

    def _add_up(
        self, messages: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Return the distinct n-grams in `messages`, their summed counts, and each message's indices into them."""
        message_ngrams = list(map(_decompress_array, messages["grams"].to_pylist()))
        counts = _read_counts(messages["counts"])
        ngrams, inverse = np.unique(np.concatenate(message_ngrams), return_inverse=True)
        sums = np.stack(
            [np.bincount(inverse, model_counts) for model_counts in counts]
        ).astype(np.uint64)
        return (
            ngrams,
            sums,
            np.split(inverse, np.cumsum(list(map(len, message_ngrams)))[:-1]),
        )

    def _reply(self, messages: pa.Table, totals: np.ndarray | None = None) -> pa.Table:
        """Build replies from the `totals` of the messages' distinct n-grams, defaulting to their summed counts."""
        _, sums, message_indices = self._add_up(messages)
        totals = sums if totals is None else totals
        replies = pa.array(
            [
                _downcast_and_compress(totals.take(indices, axis=1))
                for indices in message_indices
            ],
            pa.binary(),
        )
        return pa.table(
            {
                "shard": messages["shard"],
                "sender": messages["sender"],
                "totals": replies,
            }
        )


def _compress_array(values: np.ndarray) -> bytes:
    """Serialize the item size, followed by the compressed byte planes (all first bytes, all second bytes, etc.)."""
    planes = values.ravel().view(np.uint8).reshape(-1, values.itemsize).T
    return values.itemsize.to_bytes(2) + zstandard.compress(
        np.ascontiguousarray(planes).tobytes(), 1
    )


def _decompress_array(packed: bytes) -> np.ndarray:
    width = int.from_bytes(packed[:2])
    planes = np.frombuffer(zstandard.decompress(packed[2:]), np.uint8).reshape(
        width, -1
    )
    return (
        np.stack(planes, axis=1)
        .view(f"u{width}" if width <= 8 else f"S{width}")
        .ravel()
    )


def _downcast_and_compress(numbers: np.ndarray) -> bytes:
    """Downcast ids or counts to the smallest dtype that fits, then compress them."""
    return _compress_array(numbers.astype(np.min_scalar_type(numbers.max())))


def _read_counts(packed: pa.ChunkedArray) -> np.ndarray:
    return np.hstack(
        [_decompress_array(payload).reshape(2, -1) for payload in packed.to_pylist()]
    )


def _read_totals(replies: pa.Table) -> np.ndarray:
    """Concatenate the replies to one sender into the totals of all its n-grams, in key order."""
    return _read_counts(replies.sort_by("shard")["totals"])


def _score_block(
    settings: NgramSettings,
    key_encoder: _NgramKeyEncoder,
    n_outcomes: int,
    doc_counts: np.ndarray,
    tokens: np.ndarray,
    rows: pa.Table,
    replies: pa.Table,
) -> pa.Table:
    """Score a block. Count and probability arrays have one row for the target and one for the background."""
    block = _TokenBlock.at(rows, 0)
    doc_indices = offsets_to_parent_indices(block.offsets)
    lengths = np.diff(block.offsets)
    doc_starts = block.offsets[:-1]
    totals = _read_totals(replies)
    distinct_keys, inverse = np.unique(key_encoder.of(block), return_inverse=True)
    in_model = np.stack([block.in_target, np.ones_like(block.in_target)])
    scale = np.maximum(tokens, 1) / max(tokens.min(), 1)

    probability = 1 / n_outcomes
    context_counts = (tokens - in_model * lengths)[:, doc_indices]
    for order, ngram_indices in enumerate(inverse.reshape(settings.order, -1)):
        _, doc_ngram_indices, doc_ngram_counts = np.unique(
            doc_indices * len(distinct_keys) + ngram_indices,
            return_inverse=True,
            return_counts=True,
        )
        counts = (
            totals[:, ngram_indices].astype(np.int64)
            - in_model[:, doc_indices] * doc_ngram_counts[doc_ngram_indices]
        )
        prior = scale * (settings.prior if order else n_outcomes)
        probability = (counts + prior * probability) / (context_counts + prior)
        context_counts = np.roll(counts, 1, axis=1)
        context_counts[:, doc_starts] = doc_counts - in_model
    target_entropy, background_entropy = (
        np.add.reduceat(-np.log2(probability), doc_starts, axis=1) / lengths
    )
    return pa.table(
        {
            "doc_id": rows["doc_ids"][0].values,
            "in_target": block.in_target,
            "n_tokens": lengths,
            "target_entropy": target_entropy,
            "background_entropy": background_entropy,
            "score": target_entropy - background_entropy,
        }
    )
