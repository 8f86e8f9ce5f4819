"""Exact similarity joins between packages, on their names and on their keywords.

Both derive short signatures that any qualifying pair must share, join on those, and verify the
candidates. This avoids a cross join and produces no false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downbeat.columns import NAME
from downbeat.operators.metrics import with_total_downloads
from downbeat.operators.packages import get_latest_file_value
from downbeat.operators.skew import lookup_join, salted_join
from downbeat.session import materialize

MIN_KEYWORDS = 3
MIN_SIMILARITY = 0.5
# Sets up to this size use word-pair signatures. The number of pairs grows quadratically with set size.
PAIR_SIGNATURE_LIMIT = 16


def lookalike_names(
    packages: DataFrame, totals: DataFrame, min_downloads: int = 20, factor: int = 10
) -> DataFrame:
    """Find rarely downloaded packages whose name is at Levenshtein distance 1 from a popular package's name.

    Two such names become equal when at most one character is deleted from each. The number of names sharing
    a deletion variant is bounded by its length and the alphabet size, not by the size of the index.
    """
    package_totals = materialize(with_total_downloads(packages.select(NAME), totals))
    # The last position is past the end of the string, so it yields the unchanged name.
    deletion_hashes = F.transform(
        F.sequence(F.lit(1), F.length(NAME) + 1),
        lambda pos: F.xxhash64(F.overlay(NAME, F.lit(""), pos, 1)),
    )
    index = package_totals.withColumn(
        "signature", F.explode(F.array_distinct(deletion_hashes))
    )
    popular = index.filter(F.col("downloads") >= min_downloads).toDF(
        "popular_package", "popular_downloads", "signature"
    )
    return (
        popular.join(
            index.toDF("lookalike", "lookalike_downloads", "signature"), "signature"
        )
        .filter(F.col("popular_downloads") >= factor * F.col("lookalike_downloads"))
        .filter(F.levenshtein("popular_package", "lookalike") == 1)
        .select(
            "popular_package", "lookalike", "popular_downloads", "lookalike_downloads"
        )
        .distinct()
    )


def _sort_words_by_frequency(sets: DataFrame) -> DataFrame:
    """Sort each set's `words` by ascending global frequency, using the same ordering for all sets."""
    words = sets.select("set_id", F.explode("words").alias("word"))
    # Each group holds the words of one input row, so the collected list is no larger than that row.
    ordered = F.sort_array(F.collect_list(F.struct("count", "word")))["word"]
    return (
        lookup_join(words, words.groupBy("word").count(), "word")
        .groupBy("set_id")
        .agg(ordered.alias("words"))
    )


def _build_prefix_signatures(
    sets: DataFrame, min_overlap: Column, use_pairs: Column, use_words: Column
) -> DataFrame:
    """Build signatures from each set's rarest words, so that sets with `min_overlap` words in common share one.

    In both sets, the rarest shared word is followed by at least `min_overlap` - 1 words, and the second
    rarest by at least `min_overlap` - 2. Word pairs are far more selective than single words.
    """
    max_unmatched = F.size("words") - min_overlap.cast("int")
    prefix = F.slice("words", 1, max_unmatched + 2)
    pairs = F.transform(
        prefix,
        lambda word, index: F.transform(
            F.slice("words", 1, index), lambda rarer: F.xxhash64(rarer, word)
        ),
    )
    singles = F.transform(
        F.slice("words", 1, max_unmatched + 1), lambda word: F.xxhash64(word)
    )
    signatures = F.concat(
        F.when(use_pairs, F.flatten(pairs)).otherwise(F.array()),
        F.when(use_words, singles).otherwise(F.array()),
    )
    return sets.select(
        "set_id",
        F.size("words").alias("size"),
        F.explode(signatures).alias("signature"),
    )


def _find_similar_sets(sets: DataFrame) -> DataFrame:
    """Pair deduplicated word sets with a Jaccard similarity of at least `MIN_SIMILARITY`, including self-pairs.

    Uses prefix filtering (Xiao et al., 2008). A similarity of 0.5 requires the intersection to cover
    at least two thirds of the smaller set and half of the larger.
    """
    sets = materialize(_sort_words_by_frequency(sets))
    size = F.size("words")
    limit = PAIR_SIGNATURE_LIMIT
    smaller = _build_prefix_signatures(
        sets, F.ceil(size * 2 / 3), size <= limit, size > limit
    )
    larger = _build_prefix_signatures(
        sets, F.ceil(size / 2), size <= 2 * limit, size > limit
    )
    overlap = F.size(F.array_intersect("words", "other_words"))
    return (
        salted_join(
            larger.toDF("other_id", "other_size", "signature"),
            smaller,
            "signature",
            spread_by=["other_id"],
        )
        .filter(
            "size < other_size and other_size <= 2 * size or size = other_size and set_id <= other_id"
        )
        .select("set_id", "other_id")
        .distinct()
        .join(sets, "set_id")
        .join(sets.toDF("other_id", "other_words"), "other_id")
        .select(
            "set_id",
            "other_id",
            (overlap / (size + F.size("other_words") - overlap)).alias("similarity"),
        )
        .filter(F.col("similarity") >= MIN_SIMILARITY)
    )


def find_similar_packages(uploads: DataFrame) -> DataFrame:
    """Find package pairs whose latest releases have a keyword Jaccard similarity of at least 0.5.

    Identical keyword sets are deduplicated before the similarity join and expanded back to packages afterwards.
    """
    words = F.sort_array(
        F.array_distinct(
            F.array_remove(F.split(F.lower("package_keywords"), r"[,\s]+"), "")
        )
    )
    keyword_sets = materialize(
        get_latest_file_value(uploads, "package_keywords")
        .select(NAME, words.alias("words"))
        .filter(F.size("words") >= MIN_KEYWORDS)
        .withColumn("set_id", F.unhex(F.sha2(F.array_join("words", " "), 256)))
    )
    members = keyword_sets.select("set_id", NAME)
    package_set_pairs = materialize(
        _find_similar_sets(keyword_sets.drop(NAME).distinct()).join(members, "set_id")
    )
    return (
        salted_join(
            package_set_pairs,
            members.toDF("other_id", "other"),
            "other_id",
            spread_by=[NAME],
        )
        .filter((F.col("set_id") != F.col("other_id")) | (F.col(NAME) < F.col("other")))
        .select(
            F.least(NAME, "other").alias("package_a"),
            F.greatest(NAME, "other").alias("package_b"),
            "similarity",
        )
    )
