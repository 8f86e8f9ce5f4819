"""Test cross-entropy difference scores against a pure-Python n-gram reference implementation."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from downbeat.llm import cross_entropy, queries
from downbeat.llm.corpus import DOCUMENTS, LABELS
from downbeat.llm.cross_entropy import NgramSettings, cross_entropy_difference
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, prose
from tests.support import data_dir, collect_sorted_rows

ROWS = [
    (doc_id, prose(20 + 9 * doc_id, doc_id % 17)) for doc_id in range(30)
] + EDGE_CASE_DOCUMENTS


def reference_entropies(rows, is_target, settings):
    texts = [(text or "").encode().lower().split() for _, text in rows]
    target_mask = [is_target(doc_id) for doc_id, _ in rows]
    counts = Counter(
        word
        for text, in_target in zip(texts, target_mask)
        if in_target
        for word in text
    )
    frequent = sorted(
        (word for word in counts if counts[word] >= settings.min_count),
        key=lambda word: (-counts[word], word),
    )
    vocabulary = set(frequent[: settings.vocabulary_size])

    def extract_ngrams(text):
        tokens = (
            ["start"] * settings.order
            + [word if word in vocabulary else "unknown" for word in text]
            + ["end"]
        )
        positions = range(settings.order, len(tokens))
        return [
            [
                (tuple(tokens[i - width : i]), tokens[i])
                for width in range(settings.order)
            ]
            for i in positions
        ]

    def count_ngrams(ngrams):
        return Counter(
            key
            for by_order in ngrams
            for context, word in by_order
            for key in ((context, word), (context, None))
        )

    ngrams_by_doc = list(map(extract_ngrams, texts))
    target = count_ngrams(
        [
            by_order
            for ngrams, in_target in zip(ngrams_by_doc, target_mask)
            if in_target
            for by_order in ngrams
        ]
    )
    background = count_ngrams(
        [by_order for ngrams in ngrams_by_doc for by_order in ngrams]
    )

    def entropy(ngrams, model, held_out):
        scale = model[(), None] / target[(), None]
        bits = 0
        for by_order in ngrams:
            probability = 1 / (len(vocabulary) + 2)
            for context, word in by_order:
                prior = scale * (settings.prior if context else len(vocabulary) + 2)
                count, total = (
                    model[context, token] - held_out[context, token]
                    for token in (word, None)
                )
                probability = (count + prior * probability) / (total + prior)
            bits -= math.log2(probability)
        return round(bits / len(ngrams), 6)

    return Counter(
        (
            doc_id,
            len(ngrams),
            entropy(ngrams, target, count_ngrams(ngrams * in_target)),
            entropy(ngrams, background, count_ngrams(ngrams)),
        )
        for (doc_id, _), ngrams, in_target in zip(rows, ngrams_by_doc, target_mask)
    )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_entropies_match_reference(spark, order):
    settings = NgramSettings(order=order, vocabulary_size=150, prior=5)
    scores = cross_entropy_difference(
        documents(spark, ROWS), F.col("doc_id") % 2 == 0, settings
    )
    rows = collect_sorted_rows(
        scores, "doc_id", "n_tokens", "target_entropy", "background_entropy", "score"
    )

    assert all(score == target - background for *_, target, background, score in rows)
    actual = Counter((*row[:2], round(row[2], 6), round(row[3], 6)) for row in rows)
    assert actual == reference_entropies(
        ROWS, lambda doc_id: doc_id is not None and doc_id % 2 == 0, settings
    )


def rounded_entropies(scores):
    rows = collect_sorted_rows(
        scores, "doc_id", "n_tokens", "target_entropy", "background_entropy"
    )
    return Counter((*row[:2], round(row[2], 6), round(row[3], 6)) for row in rows)


@pytest.mark.parametrize("order", [2, 4])
def test_vocabulary_includes_all_words_meeting_min_count(spark, order):
    texts = [" ".join(f"w{i}" for i in range(start, 70_000, 5)) for start in range(5)]
    rows = list(enumerate([*texts, *texts, "w9999 w9998 other", "w9 w9 w99"]))
    scores = cross_entropy_difference(
        documents(spark, rows), F.col("doc_id") < 10, NgramSettings(order)
    )
    assert rounded_entropies(scores) == reference_entropies(
        rows, lambda doc_id: doc_id < 10, NgramSettings(order, 70_000)
    )


def test_falls_back_to_join_when_vocabulary_exceeds_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(cross_entropy, "BROADCAST_BYTES", 0)
    monkeypatch.delattr(cross_entropy, "_look_up")
    oov_rows = [(1001, "unheard"), (1003, None)]
    docs = documents(spark, ROWS).union(documents(spark, oov_rows))
    expected = reference_entropies(
        ROWS + oov_rows,
        lambda doc_id: doc_id is not None and doc_id % 2 == 0,
        NgramSettings(),
    )
    assert (
        rounded_entropies(cross_entropy_difference(docs, F.col("doc_id") % 2 == 0))
        == expected
    )


def test_target_model_is_uniform_without_target_documents(spark):
    scores = cross_entropy_difference(
        documents(spark, ROWS[:3]), F.lit(None).cast("boolean")
    )
    assert collect_sorted_rows(scores, "target_entropy") == [(1.0,)] * 3


def test_empty_input_returns_no_scores(spark):
    assert cross_entropy_difference(documents(spark, []), F.lit(True)).isEmpty()


def test_held_out_high_quality_documents_score_below_low_quality(spark):
    input_dir = data_dir("sf0.01")
    docs = DOCUMENTS.read(spark, input_dir).join(
        LABELS.read(spark, input_dir), "doc_id", "left"
    )
    scores = cross_entropy_difference(
        docs, F.expr("quality = 1 and doc_id % 2 = 0")
    ).filter("not in_target")
    labeled_scores = collect_sorted_rows(
        scores.join(docs, "doc_id"), "quality", "score"
    )
    good_scores, bad_scores = (
        [score for quality, score in labeled_scores if quality == label]
        for label in (1, 0)
    )
    assert sum(good < bad for good in good_scores for bad in bad_scores) > 0.8 * len(
        good_scores
    ) * len(bad_scores)


def test_query_scores_every_document(spark):
    assert (
        queries.cross_entropy_scores(spark, data_dir("sf0.001")).dropna().count() == 200
    )


@pytest.mark.parametrize(("fan_in", "order", "levels"), [(4, 2, 2), (2, 4, 3)])
def test_scores_are_independent_of_aggregation_tree_depth(
    spark, monkeypatch, fan_in, order, levels
):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((doc_id, f"of the {prose(40, doc_id % 50)}") for doc_id in range(120)),
    ]
    docs = documents(spark, rows).repartition(7, "doc_id")
    is_target = F.col("doc_id") < 40
    expected = collect_sorted_rows(
        cross_entropy_difference(docs, is_target, NgramSettings(order))
    )

    relay_counts = []
    original_answer = cross_entropy._AggregationLevel.answer
    monkeypatch.setattr(cross_entropy, "FAN_IN", fan_in)
    monkeypatch.setattr(
        cross_entropy._AggregationLevel,
        "answer",
        lambda *args: relay_counts.append(args[0].relays) or original_answer(*args),
    )
    assert (
        collect_sorted_rows(
            cross_entropy_difference(docs, is_target, NgramSettings(order))
        )
        == expected
    )
    assert len(relay_counts) == levels and relay_counts[-1] == 1
