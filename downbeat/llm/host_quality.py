"""Host-level quality filtering based on document signals, using only built-in Spark functions.

A host that frequently fails the rules also tends to publish low-quality documents that pass them. Raw failure rates
would reject a host for a single bad page, so each rate is first shrunk toward the global rate, using a
beta prior estimated from all hosts (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downbeat.llm.corpus import clean_text
from downbeat.session import materialize
from downbeat.sources.steps import IntermediateStore

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds, and the smoothed failure rate above which a host is rejected."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 10
    max_duplicate_line_percent: int = 30
    mean_word_length: tuple[int, int] = (2, 15)
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        """Return failure conditions on `compute_document_signals` output: one per rule, plus `any` for any failure."""
        n_words, (min_length, max_length) = F.col("n_words"), self.mean_word_length
        conditions = {
            "length": n_words < self.min_words,
            "repeats": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": 100 * F.col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "lines": 100 * F.col("n_dup_lines")
            > self.max_duplicate_line_percent * F.col("n_lines"),
            "word_length": ~F.col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }
        return conditions | {"any": F.greatest(*conditions.values())}


def evaluate_document_quality(
    docs: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's signals, `base_failed`, `host_failure_rate`, `host_rejected` and `kept`.

    `kept` is false if the document is too short or too repetitive (`base_failed`), or if its host is rejected. The
    other rules only affect the host's failure rate. A null text has no words and therefore fails. A null host has no
    rate and is never rejected. Duplicate rows are each counted and returned, a rate exactly at the threshold
    passes, and empty input returns no rows. Columns other than `doc_id`, `text` and those used by `host` are ignored.
    """
    with IntermediateStore(docs.sparkSession) as store:
        signals = store.save(compute_document_signals(docs, host))
        host_results = evaluate_host_quality(signals, rules).select(
            "host", F.col("any_rate").alias("host_failure_rate"), "host_rejected"
        )
        failed = rules.failures()
        doc_results = (
            signals.join(store.save_lookup(host_results), "host", "left")
            .select(
                *signals.columns,
                (failed["length"] | failed["repeats"]).alias("base_failed"),
                "host_failure_rate",
                F.coalesce("host_rejected", F.lit(False)).alias("host_rejected"),
            )
            .withColumn("kept", ~F.col("base_failed") & ~F.col("host_rejected"))
        )
        return materialize(doc_results)


def compute_document_signals(docs: DataFrame, host: Column) -> DataFrame:
    """Compute quality signals from each row's full text, without a shuffle."""
    texts = docs.select("doc_id", host.alias("host"), clean_text().alias("text"))
    tokenized = texts.withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD), 0),
            "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)),
        }
    )
    signals = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _evaluate_once(F.col("words"), _count_repeated_words),
        "n_lines": F.size("lines"),
    }
    return tokenized.select(
        "doc_id",
        *(value.cast("long").alias(name) for name, value in signals.items()),
        "host",
    )


def evaluate_host_quality(
    signals: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per `host` with `n_docs`, each rule's failure count and smoothed rate, and `host_rejected`."""
    failed = rules.failures()
    failure_counts = [
        F.count_if(condition).alias(f"{rule}_failures")
        for rule, condition in failed.items()
    ]
    hosts = materialize(
        signals.dropna(subset="host")
        .groupBy("host")
        .agg(F.count("*").alias("n_docs"), *failure_counts)
    )
    n_docs = F.col("n_docs").cast("double")
    moments = {
        rule: F.struct(
            F.count("*"),
            F.sum(n_docs),
            F.sum(n_docs * n_docs),
            F.sum(count),
            F.sum(count / n_docs * count),
        )
        for rule in failed
        for count in [F.col(f"{rule}_failures")]
    }
    rates = {}
    for rule, sums in zip(moments, hosts.agg(*moments.values()).first(), strict=True):
        alpha, beta = estimate_beta_prior(*sums)
        rates[f"{rule}_rate"] = (F.col(f"{rule}_failures") + alpha) / (
            n_docs + alpha + beta
        )
    return hosts.withColumns(rates).withColumn(
        "host_rejected", F.col("any_rate") > rules.max_host_failure_rate
    )


def estimate_beta_prior(
    n_hosts: int,
    n_docs: float,
    sum_squared_sizes: float,
    n_failures: int,
    weighted_squares: float,
) -> tuple:
    """Estimate alpha and beta from the overdispersion of host failure rates (Kleinman, 1973).

    `weighted_squares` is the sum of host size times squared rate. The prior strength is capped at `n_docs`.
    """
    if not n_hosts:
        return 1.0, 1.0
    mean, strength = n_failures / n_docs, n_docs
    variance = mean * (1 - mean)
    scale = variance * (n_docs - sum_squared_sizes / n_docs - (n_hosts - 1))
    excess = weighted_squares - n_docs * mean**2 - variance * (n_hosts - 1)
    if scale > 0 and excess > 0:
        strength = min(max(scale / excess - 1, 1.0), n_docs)
    return mean * strength, (1 - mean) * strength


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Inside an array function, it could be re-evaluated per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def _count_repeated_words(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    windows = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW,
        _evaluate_once(windows, _count_words_in_repeated_windows),
    ).otherwise(0)


def _count_words_in_repeated_windows(windows: Column) -> Column:
    ordered = F.sort_array(
        F.transform(
            windows,
            lambda text, start: F.struct(text.alias("text"), start.alias("start")),
        )
    )
    n_covered = _evaluate_once(
        _evaluate_once(ordered, _repeated_window_starts), _count_covered_words
    )
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), n_covered
    ).otherwise(0)


def _repeated_window_starts(ordered: Column) -> Column:
    """Return the sorted start positions of repeated windows. The input is sorted, so duplicates are adjacent."""

    def is_duplicate(window: Column, index: Column) -> Column:
        return window["text"].isin(
            F.get(ordered, index - 1)["text"], F.get(ordered, index + 1)["text"]
        )

    return F.sort_array(F.filter(ordered, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = F.transform(
        starts,
        lambda start, index: F.least(
            start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW)
        ),
    )
    return F.aggregate(new_word_counts, F.lit(0), lambda total, words: total + words)
