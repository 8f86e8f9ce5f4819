"""Test document quality signals against a reference implementation, and host filtering by smoothed failure rate."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from downbeat.llm import queries
from downbeat.llm.corpus import DOCUMENTS
from downbeat.llm.host_quality import (
    estimate_beta_prior,
    compute_document_signals,
    evaluate_document_quality,
)
from tests.llm.support import EDGE_CASE_DOCUMENTS, bag, documents, prose
from tests.support import data_dir, explain_plan, collect_sorted_rows

SIGNALS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
HOST_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def reference_signals(doc_id, text):
    tokenize = re.compile(r"[^\x20\x09-\x0D]+").findall
    text = text or ""
    words = tokenize(text)
    lines = list(filter(tokenize, text.split("\n")))
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return doc_id, *counts, len(words) < 20 or 100 * n_repeat_words > 30 * len(words)


def make_host_documents(spark, counts_by_host):
    """Build documents from a mapping of host to (clean, symbol-heavy) document counts."""
    rows = [
        (prose(30, i) + "#" * 9 * (i >= n_good), host)
        for host, (n_good, n_bad) in counts_by_host.items()
        for i in range(n_good + n_bad)
    ]
    return documents(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        HOST_DOCUMENTS_SCHEMA,
    )


def test_signals_match_reference(spark):
    rng = random.Random(4)
    passage = prose(9, "passage")
    rows = [
        (doc_id, "".join(rng.choices(["a ", "b\n", "a\r\n", "| ", "\n"], k=3 * doc_id)))
        for doc_id in range(80)
    ]
    rows += [
        (100 + size, f"{passage} {prose(size, size)} {passage}") for size in (41, 42)
    ]
    rows += [(200 + size, "x " * size) for size in (8, 9, 20_000)] + [
        (300 + size, prose(size, 0)) for size in (19, 20)
    ]
    rows += EDGE_CASE_DOCUMENTS
    result = evaluate_document_quality(
        documents(spark, rows), F.lit(None).cast("string")
    )
    assert bag(result, *SIGNALS) == Counter(reference_signals(*row) for row in rows)
    assert result.filter("kept = base_failed").isEmpty()


def test_high_failure_rate_rejects_large_host_but_not_small_host(spark):
    counts_by_host = {f"fine-{i}": (38 - i % 8, 2 + i % 8) for i in range(30)}
    counts_by_host |= {"mill": (10, 30), "unlucky": (0, 1), None: (0, 30)}
    result = evaluate_document_quality(
        make_host_documents(spark, counts_by_host), F.col("source")
    )
    rates = dict(collect_sorted_rows(result, "host", "host_failure_rate"))

    assert bag(result.filter("not kept"), "host") == {("mill",): 40}
    assert (
        rates[None] is None
        and rates["fine-0"] < rates["unlucky"] < 0.5 < rates["mill"] < 0.75
    )


def test_keeps_host_with_failure_rate_at_threshold(spark):
    result = evaluate_document_quality(
        make_host_documents(spark, {"only": (2, 2)}), F.col("source")
    )
    assert bag(result, "host_failure_rate", "kept") == {(0.5, True): 4}


def test_recovers_beta_prior_from_simulated_hosts():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 20_000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    prior = estimate_beta_prior(
        len(sizes),
        sizes.sum(),
        (sizes**2).sum(),
        failures.sum(),
        (failures**2 / sizes).sum(),
    )
    assert prior == pytest.approx((2, 8), rel=0.05)


def test_signals_plan_has_no_python_udf_or_shuffle(spark):
    plan = explain_plan(
        compute_document_signals(
            DOCUMENTS.read(spark, data_dir("sf0.001")), F.col("source")
        )
    )
    assert (
        not re.search("Python|Arrow|Exchange", plan)
        and plan.count("regexp_extract_all(text") <= 2
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_document_quality(
        make_host_documents(spark, {}), F.col("source")
    ).isEmpty()


def test_query_matches_reference(spark):
    input_dir = data_dir("sf0.01")
    expected = [
        reference_signals(*row)
        for row in collect_sorted_rows(
            DOCUMENTS.read(spark, input_dir), "doc_id", "text"
        )
    ]
    result = queries.host_quality_verdicts(spark, input_dir)
    assert collect_sorted_rows(result, *SIGNALS, "kept") == [
        (*row, not row[-1]) for row in expected
    ]
