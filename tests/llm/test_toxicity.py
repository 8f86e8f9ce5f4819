"""Test the subsequence kernel and toxicity detection, including obfuscated insults and insults in long texts."""

import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from downbeat.llm import queries, toxicity
from downbeat.llm.corpus import LABELS
from downbeat.llm.subsequences import Nystroem, SubsequenceKernel
from downbeat.llm.toxicity import (
    TrainingConfig,
    fit_toxicity,
    split_normalized_words,
    score_toxicity,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, bag, documents, prose, words
from tests.support import data_dir, collect_sorted_rows

LABELLED_SCHEMA = "toxic int, text string"
# Mild insults used to build synthetic toxic sentences.
INSULTS = ("idiot", "worthless", "pathetic", "numbskull")


def make_sentence(seed: object, insult: str | None = None) -> str:
    tokens = words(12, seed)
    if insult:
        tokens.insert(random.Random(str(seed)).randrange(13), insult)
    return " ".join(tokens) + "."


@pytest.fixture(scope="module")
def model(spark):
    rows = [(1, make_sentence(seed, INSULTS[seed % 4])) for seed in range(80)]
    rows += [(0, make_sentence(seed)) for seed in range(80, 400)]
    return fit_toxicity(
        documents(spark, [*rows, (None, "idiot"), (0, None), (1, "")], LABELLED_SCHEMA)
    )


def reference_kernel(
    left_word: str, right_word: str, kernel: SubsequenceKernel
) -> float:
    def extract_features(word):
        padded = f" {word} ".ljust(kernel.length)
        weights = Counter()
        for indices in combinations(range(len(padded)), kernel.length):
            gap = indices[-1] - indices[0] + 1 - kernel.length
            weights["".join(padded[i] for i in indices)] += kernel.decay**gap * (
                gap <= kernel.max_gap
            )
        return weights

    left = extract_features(left_word)
    right = extract_features(right_word)
    return (
        sum(left[key] * right[key] for key in left)
        / math.hypot(*left.values())
        / math.hypot(*right.values())
    )


def test_kernel_matches_reference_and_nystroem_is_exact_on_landmarks():
    kernel = SubsequenceKernel()
    landmarks = ["idiot", "idiom", "banana", "é"]
    query_words = ["idiiot", "ananas", "é", "aaaaaa"]
    basis = Nystroem(kernel, landmarks)
    expected = np.array(
        [
            [reference_kernel(word, landmark, kernel) for landmark in landmarks]
            for word in query_words
        ]
    )
    query_features, landmark_features = (
        basis.similarities(batch) @ basis.whitening()
        for batch in (query_words, landmarks)
    )

    assert basis.similarities(query_words) == pytest.approx(expected)
    assert query_features @ landmark_features.T == pytest.approx(expected, abs=1e-9)
    assert basis.combine(query_words, np.arange(4.0)) == pytest.approx(
        expected @ np.arange(4.0)
    )


def test_merges_spaced_letters_only_within_document_boundaries():
    tokenized = split_normalized_words(
        pa.array(["so B.A.D ! r u d e", "a b", "c d", ""])
    )
    tokens = tokenized.distinct.take(tokenized.codes).to_pylist()
    assert (
        tokens == "so bad rude u d e a b c d".split()
        and tokenized.offsets.tolist() == [0, 6, 8, 10, 10]
    )


def test_detects_obfuscated_and_embedded_insults_without_false_positives(spark, model):
    spellings = [
        *INSULTS,
        "IDIOT!!",
        "i.d.i.o.t",
        "i d i o t",
        "idxiot",
        "worthhless",
        "path3etic",
        "numbbskuull",
    ]
    toxic = [make_sentence(f"new {spelling}", spelling) for spelling in spellings] + [
        f"{prose(30_000, 'calm')} idiot"
    ]
    clean = [make_sentence(f"new {i}") for i in range(200)]
    scored = score_toxicity(documents(spark, list(enumerate(toxic + clean))), model)
    assert [row[2] for row in collect_sorted_rows(scored)] == [True] * len(toxic) + [
        False
    ] * len(clean)


def test_edge_case_rows_score_as_non_toxic(spark, model):
    docs = documents(spark, [*EDGE_CASE_DOCUMENTS, (1, "ba" * 50_000)])
    assert bag(
        score_toxicity(docs, model).filter("score between 0 and 0.3"), "doc_id"
    ) == bag(docs, "doc_id")
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], 0.5), ([(0, "a"), (0, "b")], 0.25), ([(1, ""), (0, "a")], 0.5)],
)
def test_score_is_constant_when_training_class_is_missing(spark, rows, expected):
    scored = score_toxicity(
        documents(spark, [(1, "idiot"), (2, None)]),
        fit_toxicity(documents(spark, rows, LABELLED_SCHEMA)),
    )
    assert collect_sorted_rows(scored, "score") == [(pytest.approx(expected),)] * 2


def test_training_sample_is_bounded_and_deduplicated(spark):
    rows = [(i % 2, f"text {i % 40:05}") for i in range(400)] + [(1, "x" * 1000)]
    for config, expected_size in (
        (TrainingConfig(max_texts=7), 7),
        (TrainingConfig(max_chars=55), 5),
    ):
        toxic, clean = toxicity._sample_training_texts(
            documents(spark, rows, LABELLED_SCHEMA), config
        )
        assert len(set(toxic)) == len(set(clean)) == len(toxic) == expected_size


def test_held_out_accuracy(spark):
    input_dir = data_dir("sf0.01")
    result = (
        queries.toxicity_scores(spark, input_dir)
        .join(LABELS.read(spark, input_dir), "doc_id", "left")
        .collect()
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in result if row.held_out
    )

    assert [
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in result
    ] == [True] * 1000
    assert all(row.predicted == (row.score >= 0.7) for row in result)
    assert (
        confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 50 * confusion_matrix[0, 1]
    )
