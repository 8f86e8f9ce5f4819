"""Toxicity scoring using a support vector machine (SVM) with a subsequence string kernel.

A single word can make a sentence toxic, so training uses multiple-instance learning (Andrews et al., 2002): each
sentence is a bag of words whose margin is the maximum word margin. The kernel tolerates inserted characters, and
normalization strips punctuation and joins spaced letters, so "i.d.i.o.t", "i d i o t" and "idiiot" all match "idiot".
A text's score depends only on its most toxic words, regardless of their position or the length of the text.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downbeat.llm.batches import (
    WordCache,
    TokenizedTexts,
    as_list,
    map_column,
    offsets_to_parent_indices,
    split_words,
)
from downbeat.llm.corpus import clean_text
from downbeat.llm.subsequences import Nystroem, SubsequenceKernel, WordSVM
from downbeat.sources.steps import IntermediateStore

THRESHOLD = 0.7
SENTENCE_END = r"(?<=\w\w)[.!?]+\s|\n"
# Longer words are split into overlapping windows of this many characters.
WORD_WINDOW = 24
# Minimum number of consecutive single letters that are joined into one word.
SPACED_LETTERS = 4
# Number of highest-margin words that contribute to a text's score.
TOP_TOXIC_WORDS = 2
# Training is seeded with words containing a substring this many times as frequent in toxic texts as in clean ones.
CUE_RATIO = 8
CUE_LENGTHS = (4, 5, 6, 8)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The sample is capped at `max_texts` texts and `max_chars` characters per class.

    `label_noise` is the fraction of toxic texts that may contain no toxic word.
    """

    max_texts: int = 4000
    max_chars: int = 8_000_000
    label_noise: float = 0.15
    sentences_per_text: int = 3
    landmarks: int = 768
    passes: int = 3
    examples_per_pass: int = 1500
    disguised_words: int = 32
    cost: float = 10.0
    kernel: SubsequenceKernel = SubsequenceKernel()


@dataclass(frozen=True)
class ToxicityModel:
    """An SVM and the logistic calibration that maps its margins to scores. Without an SVM, the score is constant."""

    machine: WordSVM | None
    slope: float
    intercept: float

    def score(self, text: Column) -> Column:
        """Return a toxicity score from 0 to 1 for each text. Nulls and texts with no words score as clean text."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return map_column(
            text,
            lambda texts: pa.array(broadcast_model.value.score_texts(texts)),
            "double",
        )

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        evidence = (
            _compute_evidence(texts, self._margins)
            if self.machine
            else np.zeros(len(texts))
        )
        return _logistic(self.slope * evidence + self.intercept)

    @cached_property
    def _margins(self) -> WordCache:
        return WordCache(self.machine.margins, pa.float64())


def score_toxicity(
    docs_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and a `toxic` flag (`score >= threshold`), without a shuffle.

    Produces one output row per input row, including duplicates. Columns other than `doc_id` and `text` are
    ignored, and empty input returns an empty DataFrame.
    """
    scored_df = docs_df.select("doc_id", model.score(clean_text()).alias("score"))
    return scored_df.withColumn("toxic", F.col("score") >= threshold)


def fit_toxicity(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on a bounded sample of `text` and its `toxic` label. Labels other than 0 and 1 are ignored.

    Texts may be sentences or whole documents. All sentences of a clean text are labelled clean. In a toxic text,
    the top-scoring sentences are labelled toxic and reselected on each pass. If either class has no text with words,
    no SVM is fitted and every text gets the smoothed fraction of toxic labels as its score.
    """
    toxic_texts, clean_texts = _sample_training_texts(labelled_df, config)
    texts = toxic_texts + clean_texts
    is_toxic = np.arange(len(texts)) < len(toxic_texts)
    sentences = _Sentences.of(texts, is_toxic)
    # Release the memory Arrow retains after tokenizing the sample, since training needs as much again.
    pa.default_memory_pool().release_unused()
    if sentences.in_toxic_text.all() or not sentences.in_toxic_text.any():
        return ToxicityModel(
            None, 0.0, math.log((len(toxic_texts) + 1) / (len(clean_texts) + 1))
        )
    svm = _fit_svm(sentences, config)
    margin_cache = WordCache(svm.margins, pa.float64())
    evidence = np.concatenate(
        [
            _compute_evidence(pa.array(batch), margin_cache)
            for batch in batched(texts, 256)
        ]
    )
    return ToxicityModel(svm, *_platt_scaling(evidence, is_toxic))


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase alphanumeric words, reversing common obfuscations."""
    raw = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(raw.distinct), r"[^\pL\pM\pN]+", ""
    )
    words, codes = _join_spaced_letters(
        TokenizedTexts(normalized, raw.codes, raw.offsets)
    )
    windows = pa.array(
        map(_split_into_windows, words), pa.list_(pa.string()), size=len(words)
    )
    encoded = windows.flatten().dictionary_encode()
    window_ids = pa.ListArray.from_arrays(windows.offsets, encoded.indices).take(codes)
    return TokenizedTexts(
        encoded.dictionary,
        window_ids.flatten().to_numpy(),
        window_ids.offsets.to_numpy()[raw.offsets],
    )


def _split_into_windows(word: str) -> list[str]:
    if len(word) <= WORD_WINDOW:
        return [word] if word else []
    stride = WORD_WINDOW // 2
    return [
        word[start : start + WORD_WINDOW]
        for start in range(0, len(word) - stride, stride)
    ]


def _join_spaced_letters(tokens: TokenizedTexts) -> tuple[list[str], np.ndarray]:
    """Replace the first token in each run of at least `SPACED_LETTERS` single letters with the joined word."""
    vocab = as_list(tokens.distinct)
    codes = tokens.codes.copy()
    is_single_char = (pc.utf8_length(tokens.distinct).to_numpy() == 1)[codes]
    continues_run = np.append(is_single_char, False) & np.append(False, is_single_char)
    continues_run[tokens.offsets] = False
    runs = np.flatnonzero(np.diff(continues_run)).reshape(-1, 2)
    for first, last in runs[runs[:, 1] - runs[:, 0] + 1 >= SPACED_LETTERS]:
        vocab.append("".join(vocab[code] for code in codes[first : last + 1]))
        codes[first] = len(vocab) - 1
    return vocab, codes


def _sample_training_texts(
    labelled_df: DataFrame, config: TrainingConfig
) -> tuple[list[str], list[str]]:
    """Sample distinct toxic and clean texts in hash order, up to the configured per-class limits."""
    hashed_df = labelled_df.select(
        F.col("toxic").cast("int"), clean_text().alias("text")
    ).withColumn("draw", F.xxhash64("text"))
    sample_keys = {"toxic": [], "draw": []}
    with IntermediateStore(labelled_df.sparkSession) as store:
        sizes_df = store.save(
            hashed_df.select("toxic", "draw", F.length("text").alias("size"))
            .dropna()
            .distinct()
        )
        for label in (1, 0):
            remaining_chars = config.max_chars
            for row in (
                sizes_df.filter(F.col("toxic") == label)
                .orderBy("draw")
                .take(config.max_texts)
            ):
                if row.size <= remaining_chars:
                    sample_keys["toxic"].append(label)
                    sample_keys["draw"].append(row.draw)
                    remaining_chars -= row.size
    # Use an Arrow table: a DataFrame created from a list would start a second Python worker pool on every executor.
    keys_table = pa.table(
        sample_keys, schema=pa.schema({"toxic": pa.int32(), "draw": pa.int64()})
    )
    keys_df = F.broadcast(labelled_df.sparkSession.createDataFrame(keys_table))
    sample = sorted(
        hashed_df.join(keys_df, ["toxic", "draw"])
        .dropDuplicates(["toxic", "draw"])
        .collect()
    )
    return [row.text for row in sample if row.toxic], [
        row.text for row in sample if not row.toxic
    ]


class _Sentences(NamedTuple):
    """Sentences deduplicated per class, encoded as `codes` into `words` and grouped by the first text they occur in."""

    words: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray
    text_offsets: np.ndarray
    in_toxic_text: np.ndarray

    @classmethod
    def of(cls, texts: list[str], is_toxic: np.ndarray) -> _Sentences:
        first_text_idx = {}
        for text_idx, text in enumerate(texts):
            for sentence in re.split(SENTENCE_END, text):
                first_text_idx.setdefault((sentence, is_toxic[text_idx]), text_idx)
        tokens = split_normalized_words(
            pa.array([sentence for sentence, _ in first_text_idx], pa.string())
        )
        text_offsets = tokens.offsets[
            np.searchsorted(list(first_text_idx.values()), np.arange(len(texts) + 1))
        ]
        vocab = np.array(as_list(tokens.distinct), object)
        return cls(
            vocab,
            tokens.codes,
            tokens.offsets,
            text_offsets,
            is_toxic[offsets_to_parent_indices(text_offsets)],
        )


def _fit_svm(sentences: _Sentences, config: TrainingConfig) -> WordSVM:
    """Alternate between labelling sentences by their highest-margin words and refitting the SVM on those words."""
    words, codes, offsets, text_offsets, in_toxic_text = sentences
    clean_counts = np.bincount(codes[~in_toxic_text], minlength=len(words))
    svm, clean_ids = None, np.zeros(0, np.int64)
    for _ in range(config.passes):
        margins = (
            svm.margins(words) if svm else np.log(_toxic_ratios(sentences) / CUE_RATIO)
        )
        top_positions = _segment_argmax(margins[codes], offsets)
        candidates = top_positions[in_toxic_text[top_positions]]
        flagged = _select_toxic_sentences(
            margins[codes[candidates]],
            np.searchsorted(candidates, text_offsets),
            config,
        )
        toxic_counts = np.bincount(codes[candidates[flagged]], minlength=len(words))
        toxic_ids = _top_k_indices(
            np.flatnonzero(toxic_counts), toxic_counts, config.examples_per_pass
        )
        new_clean_ids = np.setdiff1d(
            codes[top_positions[~in_toxic_text[top_positions]]], clean_ids
        )
        clean_ids = np.union1d(
            clean_ids, _top_k_indices(new_clean_ids, margins, config.examples_per_pass)
        )

        obfuscated = _obfuscate_words(words[toxic_ids[: config.disguised_words]])
        landmarks = np.union1d(
            toxic_ids[: config.landmarks // 2],
            _top_k_indices(clean_ids, margins, config.landmarks // 2),
        )
        svm = WordSVM.fit(
            Nystroem(config.kernel, [*words[landmarks], *obfuscated]),
            words=[*words[toxic_ids], *obfuscated, *words[clean_ids]],
            signs=np.repeat(
                [1.0, -1.0], [len(toxic_ids) + len(obfuscated), len(clean_ids)]
            ),
            costs=config.cost
            * np.sqrt(
                np.concatenate(
                    [
                        toxic_counts[toxic_ids],
                        [1] * len(obfuscated),
                        clean_counts[clean_ids],
                    ]
                )
            ),
        )
    return svm


def _select_toxic_sentences(
    margins: np.ndarray, text_offsets: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Select the sentences that best explain each toxic label. Selecting more would mislabel incidental words."""
    text_ids = offsets_to_parent_indices(text_offsets)
    order = np.lexsort((-margins, text_ids))
    rank = np.arange(len(order)) - text_offsets[text_ids]
    top_sentences = order[rank == 0]
    most_confident = _top_k_indices(
        top_sentences, margins, math.ceil(len(top_sentences) * (1 - config.label_noise))
    )
    return np.union1d(
        most_confident, order[(rank < config.sentences_per_text) & (margins[order] > 0)]
    )


def _toxic_ratios(sentences: _Sentences) -> np.ndarray:
    """Return the highest toxic-to-clean frequency ratio among each word's substrings."""
    words, codes, _, text_offsets, in_toxic_text = sentences
    # Use the square root of each per-text term frequency, since texts also repeat harmless topic words.
    _, first_idx, counts = np.unique(
        offsets_to_parent_indices(text_offsets) * len(words) + codes,
        return_index=True,
        return_counts=True,
    )
    toxic_freq, clean_freq = (
        np.bincount(
            codes[first_idx],
            np.sqrt(counts) * (in_toxic_text[first_idx] == label),
            len(words),
        )
        for label in (True, False)
    )
    expected_freq = clean_freq * toxic_freq.sum() / clean_freq.sum()
    ratios = np.full(len(words), 1 / CUE_RATIO)
    for length in CUE_LENGTHS:
        word_ids, ngram_ids = _index_substrings(words, length)
        ngram_ratios = np.bincount(ngram_ids, toxic_freq[word_ids]) / (
            np.bincount(ngram_ids, expected_freq[word_ids]) + 1
        )
        np.maximum.at(ratios, word_ids, ngram_ratios[ngram_ids])
    return ratios


def _index_substrings(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word IDs and n-gram IDs for all character n-grams of the given length."""
    chunks = SubsequenceKernel(length, max_gap=0).expand(words)
    word_ids, keys = map(
        np.concatenate,
        zip(*((ids.astype(np.int32), key) for ids, key, _ in chunks), strict=True),
    )
    order = np.argsort(keys)
    keys = keys[order]
    return word_ids[order], np.cumsum(
        np.append(False, keys[1:] != keys[:-1]), dtype=np.int32
    )


def _obfuscate_words(words: np.ndarray) -> list[str]:
    """Generate variants with an underscore at each interior position, so the SVM learns to use gapped matches."""
    return [
        f"{word[:pos]}_{word[pos:]}" for word in words for pos in range(1, len(word))
    ]


def _top_k_indices(indices: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    return indices[np.argsort(-values[indices], kind="stable")[:k]]


def _segment_argmax(margins: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the maximum margin in each non-empty segment, taking the first on ties."""
    boundaries = np.unique(offsets)
    max_indices = np.flatnonzero(
        margins
        == np.repeat(np.maximum.reduceat(margins, boundaries[:-1]), np.diff(boundaries))
    )
    return max_indices[np.searchsorted(max_indices, boundaries[:-1])]


def _compute_evidence(texts: pa.Array, margin_cache: WordCache) -> np.ndarray:
    """Sum each text's top word scores. A word's score rises linearly from 0 at margin -0.5 to 1 at margin 0.5."""
    tokens = split_normalized_words(texts)
    word_scores = np.clip(margin_cache(tokens.distinct).to_numpy() + 0.5, 0, 1)[
        tokens.codes
    ]
    evidence = np.zeros(len(texts))
    for _ in range(TOP_TOXIC_WORDS):
        top_positions = _segment_argmax(word_scores, tokens.offsets)
        evidence[np.diff(tokens.offsets) > 0] += word_scores[top_positions]
        word_scores[top_positions] = 0
    return evidence


def _platt_scaling(
    evidence: np.ndarray, is_toxic: np.ndarray, n_iter: int = 50
) -> np.ndarray:
    """Fit the slope and intercept of a logistic curve. Label smoothing keeps them finite on separable data."""
    n_toxic = is_toxic.sum()
    n_clean = (~is_toxic).sum()
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.column_stack([evidence, np.ones(len(evidence))])
    coefficients = np.zeros(2)
    for _ in range(n_iter):
        scores = _logistic(features @ coefficients)
        hessian = features.T * (scores * (1 - scores)) @ features + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(hessian, features.T @ (targets - scores))
    return coefficients


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
