"""Queries that apply the text operators to a directory of corpus tables using production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downbeat.llm.corpus import BENCHMARK, DOCUMENTS, LABELS, PAGES, clean_text
from downbeat.llm.cross_entropy import cross_entropy_difference
from downbeat.llm.decontamination import find_contamination
from downbeat.llm.encoding import tokenizer_file
from downbeat.llm.host_quality import evaluate_document_quality
from downbeat.llm.html_extraction import extract_main_text, infer_wrappers
from downbeat.llm.language import LanguageModel, fit_language_model, identify_languages
from downbeat.llm.near_duplicates import find_near_duplicates
from downbeat.llm.packing import pack_documents
from downbeat.llm.token_counts import count_tokens
from downbeat.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from downbeat.llm.url_filter import (
    ALLOW,
    BLOCK,
    UNWANTED_WORDS,
    UrlRule,
    fit_naive_bayes,
    fit_segmenter,
    has_unwanted_host,
    classify_urls,
    tokenize_urls,
)
from downbeat.sources.steps import IntermediateStore

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_LENGTH = 2048

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference, comparing documents labelled as good with the full corpus."""
    positive_labels = (
        LABELS.read(spark, data_dir)
        .filter("quality = 1")
        .select("doc_id", F.lit(True).alias("good"))
        .distinct()
    )
    with IntermediateStore(spark) as store:
        docs = DOCUMENTS.read(spark, data_dir).join(
            store.save_lookup(positive_labels), "doc_id", "left"
        )
        return cross_entropy_difference(docs, F.col("good"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using the wrapper inferred for its host."""
    pages = PAGES.read(spark, data_dir)
    return extract_main_text(pages, infer_wrappers(pages)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the model's context length."""
    counts = count_tokens(
        DOCUMENTS.read(spark, data_dir), tokenizer_file(COUNTING_TOKENIZER)
    )
    over_limit = F.col("n_tokens") > TOKEN_LIMIT
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit"), "n_chunks"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    The word segmenter is trained on page titles. The classifier uses hosts containing an unwanted word as
    positive examples.
    """
    pages = PAGES.read(spark, data_dir)
    titles = pages.select(
        F.regexp_extract(clean_text("html"), r"(?i)<title[^<>]*>([^<]*)", 1).alias(
            "text"
        )
    )
    with IntermediateStore(spark) as store:
        urls = store.save(tokenize_urls(pages, fit_segmenter(titles, UNWANTED_WORDS)))
        verdicts = classify_urls(
            urls, fit_naive_bayes(urls, has_unwanted_host()), URL_RULES
        )
    return verdicts.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "block_probability",
        "host_words",
        "path_words",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. One third of the labels are held out for evaluation."""
    scores = score_toxicity(
        DOCUMENTS.read(spark, data_dir), toxicity_model(spark, data_dir)
    )
    predicted = F.col("toxic").cast("int").alias("predicted")
    return scores.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", predicted
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth of the documents are held out for evaluation."""
    predictions = identify_languages(
        DOCUMENTS.read(spark, data_dir), language_model(spark, data_dir)
    )
    return predictions.select(
        "doc_id",
        _is_language_holdout().alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return each piece's metadata and token id checksum."""
    return training_pieces(DOCUMENTS.read(spark, data_dir)).drop("ids")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with Jaccard similarity >= 0.75 on 5-word shingles, marking the first per group as kept."""
    return find_near_duplicates(DOCUMENTS.read(spark, data_dir))


def host_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document using the quality rules and the failure rate of its source."""
    verdicts = evaluate_document_quality(
        DOCUMENTS.read(spark, data_dir), F.col("source")
    )
    signal_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return verdicts.select(
        "doc_id",
        *signal_columns,
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
        "host_rejected",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the ids of the matched items."""
    report = find_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train the language identification model, excluding the holdout set."""
    return fit_language_model(
        DOCUMENTS.read(spark, data_dir).filter(~_is_language_holdout())
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model, excluding the holdout set. Documents with conflicting labels count as toxic."""
    train_labels = LABELS.read(spark, data_dir).filter(~_is_toxicity_holdout())
    doc_labels = train_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    with IntermediateStore(spark) as store:
        return fit_toxicity(
            DOCUMENTS.read(spark, data_dir).join(
                store.save_lookup(doc_labels), "doc_id"
            )
        )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents with the training settings and add a CRC-32 checksum of each piece's token ids."""
    pieces = pack_documents(
        docs, tokenizer_file(PACKING_TOKENIZER), END_OF_DOCUMENT, SEQUENCE_LENGTH
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    position_columns = ["sequence_id", "offset", "hilbert_key"]
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_columns, "ids"
    )


def _is_language_holdout() -> Column:
    return _assign_fold(5).eqNullSafe(0)


def _is_toxicity_holdout() -> Column:
    return _assign_fold(3).eqNullSafe(1)


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
