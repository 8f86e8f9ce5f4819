"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage consumes the output of the previous one. The classifiers are trained on the tables in the data
directory, so a document's prediction doesn't depend on the other input documents.

The filters preserve the input schema and row values. Null or empty text is dropped in the first stage and
duplicate rows in the third. All stages accept an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from downbeat.llm.corpus import BENCHMARK, DOCUMENTS, clean_text
from downbeat.llm.decontamination import drop_contaminated
from downbeat.llm.near_duplicates import drop_near_duplicates
from downbeat.llm.queries import language_model, toxicity_model, training_pieces
from downbeat.llm.toxicity import THRESHOLD
from downbeat.session import new_scratch_path
from downbeat.sources.steps import IntermediateStore, write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language cannot be identified by a clear margin."""
    return docs.filter(
        ~language_model(spark, sf_dir).identify(clean_text())["rejected"]
    )


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Documents without text are kept."""
    return docs.filter(toxicity_model(spark, sf_dir).score(clean_text()) < THRESHOLD)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Documents without words are singletons."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token ids into training sequence segments, packing similar documents together."""
    return training_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", keep_civil),
    ("near_duplicates", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet, and return the packed segments."""
    docs = DOCUMENTS.read(spark, sf_dir)
    *filters, (last_name, last_stage) = STAGES
    with IntermediateStore(spark) as store:
        for _, stage in filters:
            docs = store.save(stage(spark, docs, sf_dir))
        return write_table(
            last_stage(spark, docs, sf_dir), new_scratch_path(spark, last_name)
        )
