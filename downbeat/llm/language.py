"""Compression-based language identification.

The frequent words of each language serve as a raw-content Zstandard dictionary. A text compresses best against the
language with which it shares the most substrings, and the margin over the runner-up is the confidence score.
Dictionaries use word lists rather than running text, because one containing a widely quoted passage would be the
best match for every text that quotes it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downbeat.llm.batches import map_column
from downbeat.llm.corpus import clean_text

UNDETERMINED = "und"
MIN_MARGIN = 0.01
COMPRESSION_LEVEL = 6
# Compress in segments of this size. Otherwise a long text would match against itself instead of the dictionary.
SEGMENT_BYTES = 2048
# Zstandard stores a short segment uncompressed unless the savings are large enough. Padding makes every match count.
PADDING = b" " * 32
# A word is treated as a loanword if it is more than this many times as frequent in another language.
LOANWORD_RATIO = 4


@dataclass(frozen=True)
class LanguageModel:
    """Compression dictionaries stored as (language, content) pairs, sorted by language."""

    dictionaries: tuple[tuple[str, bytes], ...]

    def identify(self, text: Column, min_margin: float = MIN_MARGIN) -> Column:
        """Classify the full text and return a struct of `lang_pred`, `score` and `rejected`.

        `score` is the relative reduction in compressed size over the runner-up. A text scoring below `min_margin`
        is `rejected` but still gets a prediction. Ties go to the first language by name. If the text is null or
        has no letters, or the model has no languages, the result is `und` with score 0, rejected.
        """
        model = SparkSession.active().sparkContext.broadcast(self)
        result_type = "struct<lang_pred: string, score: double, rejected: boolean>"
        return map_column(
            text, lambda texts: model.value._classify(texts, min_margin), result_type
        )

    def _classify(self, texts: pa.Array, min_margin: float) -> pa.Array:
        is_valid = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        is_valid &= bool(self.dictionaries)
        languages = np.full(len(texts), UNDETERMINED, object)
        margins = np.zeros(len(texts))
        if is_valid.any():
            normalized = _letters(texts.filter(is_valid))
            sizes = np.array(
                [
                    _compressed_sizes(compressor, normalized)
                    for compressor in _build_compressors(self)
                ]
            )
            best_sizes, runner_up_sizes = np.sort(sizes, axis=0)[:2]
            best_indices = sizes[: len(self.dictionaries)].argmin(axis=0)
            languages[is_valid] = [
                self.dictionaries[index][0] for index in best_indices
            ]
            margins[is_valid] = np.where(
                sizes.argmin(axis=0) == best_indices,
                1 - best_sizes / runner_up_sizes,
                0,
            )
        columns = [
            pa.array(languages, pa.string()),
            pa.array(margins),
            pa.array(~is_valid | (margins < min_margin)),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])


def fit_language_model(
    labelled_docs: DataFrame,
    sample_rows: int = 512,
    excerpt_chars: int = 2048,
    dictionary_bytes: int = 128 << 10,
    max_languages: int = 256,
) -> LanguageModel:
    """Build a dictionary for each `lang` from a bounded sample of its `text`.

    Up to `sample_rows` distinct texts per language are sampled by hash, so row order and duplicates do not affect
    the result. Each contributes an excerpt of up to `excerpt_chars` from its middle. Rows with a null language or
    no letters are ignored. Raises ValueError if there are more than `max_languages` languages.
    """
    valid_docs = (
        labelled_docs.select("lang", clean_text().alias("text"))
        .dropna()
        .filter(F.col("text").rlike(r"\p{L}"))
    )
    start = (
        F.greatest(((F.length("text") - excerpt_chars) / 2).cast("int"), F.lit(0)) + 1
    )
    excerpts = valid_docs.withColumns(
        {"draw": F.xxhash64("text"), "text": F.substring("text", start, excerpt_chars)}
    )
    buckets = excerpts.groupBy("lang", F.pmod("draw", F.lit(sample_rows)).alias("slot"))
    sample = sorted(
        buckets.agg(F.min_by("text", "draw").alias("text")).take(
            max_languages * sample_rows + 1
        )
    )
    word_counts = {
        language: Counter(
            b" ".join(_letters(pa.array([row.text for row in rows]))).split()
        )
        for language, rows in groupby(sample, key=lambda row: row.lang)
    }
    if len(word_counts) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    contents = (
        content[-dictionary_bytes:]
        for content in _build_word_lists(word_counts.values())
    )
    return LanguageModel(tuple(zip(word_counts, contents, strict=True)))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return `doc_id` and the fields of `LanguageModel.identify` for every row, without a shuffle.

    Duplicate rows are preserved, columns other than `doc_id` and `text` are ignored, and empty input returns no rows.
    """
    return docs.select(
        "doc_id", model.identify(clean_text(), min_margin).alias("guess")
    ).select("doc_id", "guess.*")


def _build_word_lists(word_counts: Collection[Counter]) -> list[bytes]:
    """Build a word list per language, excluding loanwords. Frequent words go last, where matches encode cheapest."""
    language_freqs, max_freqs = [], Counter()
    for counts in word_counts:
        total = counts.total()
        language_freqs.append(
            {word: count / total for word, count in counts.most_common()}
        )
        max_freqs |= language_freqs[-1]
    return [
        b"".join(
            b" " + word
            for word in reversed(freqs)
            if LOANWORD_RATIO * freqs[word] >= max_freqs[word]
        )
        + b" "
        for freqs in language_freqs
    ]


def _letters(texts: pa.Array) -> list[bytes]:
    """Normalize texts to single-spaced lowercase words, so case, digits and punctuation do not affect matching."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM]{2,}|[^\pL\pM ]", " "
    )
    return normalized.cast(pa.large_binary()).to_pylist()


@lru_cache(maxsize=1)
def _build_compressors(model: LanguageModel) -> list[zstandard.ZstdCompressor]:
    """Build one compressor per language. A single-language model also gets a baseline with no dictionary."""
    compressors = []
    for _, content in model.dictionaries:
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=COMPRESSION_LEVEL)
        compressors.append(
            zstandard.ZstdCompressor(
                COMPRESSION_LEVEL, dictionary, write_content_size=False
            )
        )
    if len(compressors) == 1:
        compressors.append(
            zstandard.ZstdCompressor(COMPRESSION_LEVEL, write_content_size=False)
        )
    return compressors


def _compressed_sizes(
    compressor: zstandard.ZstdCompressor, texts: list[bytes]
) -> list[int]:
    """Return each text's compressed size (at least 1), excluding frame and padding overhead."""
    overhead = len(compressor.compress(b" " + PADDING))

    def compressed_size(text: bytes) -> int:
        segments = (
            text[start : start + SEGMENT_BYTES]
            for start in range(0, len(text), SEGMENT_BYTES)
        )
        return sum(
            len(compressor.compress(b" " + segment + PADDING)) - overhead
            for segment in segments
        )

    return [max(compressed_size(text), 1) for text in texts]
