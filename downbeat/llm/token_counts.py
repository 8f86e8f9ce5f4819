"""Compute exact token counts for texts of any length by aligning overlapping chunks.

Tokenization needs on the order of a hundred bytes of memory per character, so long texts are split into
overlapping chunks, distributed across the cluster and encoded with offsets. Tokens near a chunk edge can be wrong,
so adjacent chunks are merged within their overlap, at a word boundary where both agree on the following words.

This merge point is also a token boundary in the full text, because the tokenizer splits words from left to right
without lookbehind and never merges tokens across words. The left chunk is correct except for its last words, so
the merge point is a true word boundary, and the right chunk is tokenized correctly from there on.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Encoding

from downbeat.llm.batches import map_slices
from downbeat.llm.corpus import clean_text
from downbeat.llm.encoding import load_encoder, broadcast_tokenizer
from downbeat.operators.skew import lookup_join
from downbeat.session import materialize
from downbeat.sources.steps import IntermediateStore

# Number of complete words that must match in both chunks after a merge point.
MIN_MATCHING_WORDS = 2
# Maximum lookahead of the pre-tokenizer pattern in characters, e.g. for the contraction 'll.
LOOKAHEAD = 4
WIDENING_FACTOR = 8


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_chars: int = 16_384, overlap: int = 256
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, `n_tokens` and `n_chunks` for every row.

    `n_tokens` matches tokenizing the full text without adding special tokens, regardless of chunk size. If two
    adjacent chunks share no boundary, the text is retried with a larger overlap until its chunks align or it fits
    in one chunk. Null text is treated as empty. Every input row gets its own result, including duplicate rows and
    rows with null or duplicate ids. Extra columns are ignored, and empty input returns no rows.
    """
    if not 0 < overlap <= chunk_chars:
        raise ValueError("overlap must be positive and no larger than chunk_chars")
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    texts = docs.select(F.col("doc_id").cast("long"), clean_text().alias("text"))
    texts = texts.withColumn("n_bytes", F.octet_length("text").cast("long"))
    needs_chunking = F.length("text") > chunk_chars + overlap

    def count_batch_tokens(batch: pa.RecordBatch) -> dict:
        _, offsets = load_encoder(definition.value).encode(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": batch["n_bytes"],
            "n_tokens": np.diff(offsets),
        }

    unchunked_counts = map_slices(
        texts.filter(~needs_chunking),
        count_batch_tokens,
        "doc_id long, n_bytes long, n_tokens long",
    )
    long_texts = texts.filter(needs_chunking).withColumn("digest", F.sha2("text", 256))
    with IntermediateStore(docs.sparkSession) as store:
        pending, aligned_counts = long_texts.select("digest", "text"), []
        while True:
            chunks = _encode_distinct_chunks(
                pending, definition, max(chunk_chars, overlap), overlap
            )
            counts, n_unaligned = store.save_measuring(
                _merge_chunk_counts(chunks), F.count_if(~F.col("aligned"))
            )
            aligned_counts.append(counts.filter("aligned"))
            if not n_unaligned:
                break
            unaligned_digests = store.save_lookup(
                counts.filter("not aligned").select("digest")
            )
            pending = store.save(
                pending.join(unaligned_digests, "digest", "left_semi").dropDuplicates(
                    ["digest"]
                )
            )
            overlap *= WIDENING_FACTOR
        chunked_counts = lookup_join(
            long_texts.drop("text"), reduce(DataFrame.union, aligned_counts), "digest"
        )
        chunked_counts = materialize(
            chunked_counts.select("doc_id", "n_bytes", "n_tokens", "n_chunks")
        )
    return unchunked_counts.withColumn("n_chunks", F.lit(1).cast("long")).union(
        chunked_counts
    )


def _encode_distinct_chunks(
    texts: DataFrame, definition: Broadcast, stride: int, overlap: int
) -> DataFrame:
    """Encode each distinct chunk and return its `n_tokens` and the boundaries in its `head` and `tail` overlaps."""

    def split_into_chunks(batch: pa.RecordBatch) -> dict:
        chunks = {"digest": [], "start": [], "text": []}
        for digest, text in zip(
            batch["digest"].to_pylist(), batch["text"].to_pylist(), strict=True
        ):
            starts = range(0, max(len(text) - overlap, 1), stride)
            chunks["digest"] += [digest] * len(starts)
            chunks["start"] += starts
            chunks["text"] += [
                text[start : start + stride + overlap] for start in starts
            ]
        return chunks

    # This shuffle distributes each text's chunks across tasks and deduplicates the chunks of repeated texts.
    chunks = map_slices(
        texts, split_into_chunks, "digest string, start long, text string"
    ).dropDuplicates(["digest", "start"])
    schema = "digest string, start long, n_tokens long, head map<long, long>, tail map<long, long>"
    return map_slices(
        chunks, partial(_encode_chunk_batch, definition, stride, overlap), schema
    )


def _encode_chunk_batch(
    definition: Broadcast, stride: int, overlap: int, batch: pa.RecordBatch
) -> dict:
    tokenizer = load_encoder(definition.value).tokenizer
    # A chunk edge can split a special token or truncate a lookahead, so boundaries within this margin are unreliable.
    margin = LOOKAHEAD + max(
        (len(token.content) for token in tokenizer.get_added_tokens_decoder().values()),
        default=0,
    )
    result = {
        "digest": batch["digest"],
        "start": batch["start"],
        "n_tokens": [],
        "head": [],
        "tail": [],
    }
    for start, text in zip(
        batch["start"].to_pylist(), batch["text"].to_pylist(), strict=True
    ):
        encoding = tokenizer.encode(text, add_special_tokens=False)
        ids = np.array(encoding.ids, np.uint32)
        word_starts = np.flatnonzero(
            np.diff(np.array(encoding.word_ids, np.int64), prepend=-1)
        ).tolist()
        result["n_tokens"].append(len(ids))
        for side, overlap_start in (("head", 0), ("tail", stride)):
            char_range = range(overlap_start + margin, overlap_start + overlap - margin)
            result[side].append(
                _word_boundaries(encoding, ids, word_starts, char_range, start)
            )
    return result


def _word_boundaries(
    encoding: Encoding,
    ids: np.ndarray,
    word_starts: list[int],
    char_range: range,
    chunk_start: int,
) -> list:
    """Return a (fingerprint, token index within the chunk) pair for each word that starts in `char_range`.

    A fingerprint stores the word's character offset in the full text in its high bits and a checksum of the next
    words' token ids in its low bits, so matching fingerprints mean that two chunks align at that boundary.
    """

    def get_char_offset(token_idx: int) -> int:
        return encoding.token_to_chars(token_idx)[0]

    start_idx, stop_idx = (
        bisect_left(word_starts, bound, key=get_char_offset)
        for bound in (char_range.start, char_range.stop)
    )
    boundaries = {}
    for word_idx in range(
        start_idx, min(stop_idx, len(word_starts) - MIN_MATCHING_WORDS)
    ):
        token_idx = word_starts[word_idx]
        checksum = zlib.crc32(
            ids[token_idx : word_starts[word_idx + MIN_MATCHING_WORDS]]
        )
        boundaries[(chunk_start + get_char_offset(token_idx)) << 32 | checksum] = (
            token_idx
        )
    return list(boundaries.items())


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Sum token counts per text, counting only the tokens between each chunk's merge points."""
    text_window = Window.partitionBy("digest").orderBy("start")
    chunk_pairs = chunks.withColumn("next_head", F.lead("head").over(text_window))
    merge_point = F.array_min(
        F.array_intersect(F.map_keys("tail"), F.map_keys("next_head"))
    )
    token_delta = F.try_element_at("tail", merge_point) - F.try_element_at(
        "next_head", merge_point
    )
    chunk_pairs = chunk_pairs.withColumn(
        "gained",
        F.when(F.col("next_head").isNull(), F.col("n_tokens")).otherwise(token_delta),
    )
    return chunk_pairs.groupBy("digest").agg(
        F.sum("gained").alias("n_tokens"),
        F.count("*").alias("n_chunks"),
        F.bool_and(F.col("gained").isNotNull()).alias("aligned"),
    )
