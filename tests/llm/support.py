"""Synthetic text and edge-case documents for the text operator tests."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame, collect_sorted_rows

SYLLABLES = "ba ke li mo nu ra se ti vo zu an el or ush".split()
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "doc row node label score count host words term position ids start length digest kept toxic".split()


def words(num_words: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def prose(num_words: int, seed: object) -> str:
    return " ".join(words(num_words, seed))


EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "one"),
    (904, "ÉCOLE École\u00a0İ ΣΑΣ 😀 e\u0301 \x00 漢字\u2028x\x1cy"),
    (905, prose(30, "repeated")),
    (905, prose(30, "repeated")),
    (906, prose(30, "first use of the id")),
    (906, prose(30, "second use of the id")),
    (None, prose(30, "no id")),
    (None, None),
    (907, prose(30_000, "long")),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("clash")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return with_conflicting_columns(frame(spark, schema, rows))


def bag(df: DataFrame, *columns: str) -> Counter:
    return Counter(collect_sorted_rows(df, *columns))
