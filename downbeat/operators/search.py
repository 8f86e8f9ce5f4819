"""Prefix search on package names, with LIKE wildcards: '_' matches one character and '%' matches zero or more.

Results are ordered by name, not by popularity. A blank term returns no results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downbeat.columns import NAME
from downbeat.functions.names import normalize_name, search_regex
from downbeat.operators.requests import SEARCH_ROUTE
from downbeat.operators.skew import lookup_join, salted_join
from downbeat.session import materialize

SUGGESTIONS = 10

# Names are indexed by prefixes and n-grams up to these lengths. The index only generates
# candidates; the full term is then matched against the full name.
PREFIX_KEY_LENGTH = 8
FRAGMENT_KEY_LENGTH = 3


def _literal_prefix(term: Column) -> Column:
    return F.regexp_extract(term, r"\A[^_%]*", 0)


def match_prefix(packages: DataFrame, term: str) -> DataFrame:
    """Filter to packages matching `term`. The literal prefix before the first wildcard is pushed down to the scan."""
    pattern = normalize_name(F.lit(term))
    return packages.filter(
        (pattern != "")
        & F.col(NAME).startswith(_literal_prefix(pattern))
        & F.rlike(NAME, search_regex(pattern))
    )


def search_packages(
    packages: DataFrame, term: str, limit: int = SUGGESTIONS
) -> DataFrame:
    """Return the first `limit` matches for `term` with their position and summary."""
    top_matches = match_prefix(packages, term).orderBy(NAME).limit(limit)
    collected = top_matches.agg(
        F.sort_array(F.collect_list(F.struct(NAME, "package_summary"))).alias("matches")
    )
    ranked = collected.select(F.posexplode("matches").alias("index", "match"))
    return ranked.select((F.col("index") + 1).alias("position"), "match.*")


def _ngram_keys(text: Column, size: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
    return F.transform(
        starts, lambda start: F.concat(F.lit("~"), F.substring(text, start, size))
    )


def _index_keys(name: Column) -> Column:
    """Return all inverted index keys for a name: '^' plus a prefix, or '~' plus an n-gram."""
    lengths = F.sequence(F.lit(0), F.least(F.length(name), F.lit(PREFIX_KEY_LENGTH)))
    prefixes = F.transform(
        lengths, lambda size: F.concat(F.lit("^"), F.left(name, size))
    )
    return F.array_distinct(
        F.concat(
            prefixes,
            *(_ngram_keys(name, size) for size in range(1, FRAGMENT_KEY_LENGTH + 1)),
        )
    )


def _lookup_keys(pattern: Column) -> Column:
    """Return the index keys shared by all matches of a pattern: its prefix and the n-grams between its wildcards."""
    prefix = F.concat(
        F.lit("^"), F.left(_literal_prefix(pattern), F.lit(PREFIX_KEY_LENGTH))
    )
    ngrams = F.regexp_extract_all(
        pattern, F.lit(f"(?=([^_%]{{1,{FRAGMENT_KEY_LENGTH}}}))[^_%]"), 1
    )
    return F.array_distinct(
        F.array_append(
            F.transform(ngrams, lambda ngram: F.concat(F.lit("~"), ngram)), prefix
        )
    )


def _normalize_pattern(term: Column) -> Column:
    """Strip redundant '%' wildcards: trailing ones, or all of them if the term contains only wildcards."""
    return F.when(term.rlike("[^_%]"), F.rtrim(term, F.lit("%"))).otherwise(
        F.translate(term, "%", "")
    )


def _match_patterns(patterns: DataFrame, packages: DataFrame) -> DataFrame:
    """Match patterns to package names using two equi-joins.

    Each pattern is looked up by its most selective index key. Its head is the text before the first '%',
    and its mask is the head's length and '_' positions. Names are first joined to masks on the index key.
    Each mask is applied to the name, and the result is joined to the patterns on key and head. The second
    join is salted to spread any remaining hot keys across tasks.
    """
    pattern, head = F.col("pattern"), F.col("head")
    index = packages.select(NAME, F.explode(_index_keys(F.col(NAME))).alias("key"))
    pattern_keys = patterns.withColumn("key", F.explode(_lookup_keys(pattern)))
    rarest_key = F.min(F.struct("count", "key"))["key"].alias("key")
    keyed = (
        lookup_join(pattern_keys, index.groupBy("key").count(), "key", "left")
        .groupBy("pattern")
        .agg(rarest_key)
    )
    pattern_heads = materialize(
        keyed.withColumn("head", F.substring_index(pattern, "%", 1))
    )
    positions = F.sequence(F.lit(1), F.greatest(F.length(head), F.lit(1)))
    masks = pattern_heads.select(
        "key",
        F.length(head).alias("length"),
        F.filter(positions, lambda pos: F.substring(head, pos, 1) == "_").alias(
            "wildcards"
        ),
    ).distinct()
    masked = F.aggregate(
        "wildcards",
        F.left(NAME, "length"),
        lambda text, pos: F.overlay(text, F.lit("_"), pos),
    )
    # Check the length first to avoid compiling a regex for a term that is too long to match any name.
    has_min_length = F.length(NAME) >= F.length(F.translate(pattern, "%", ""))
    heads = (
        index.join(masks, "key")
        .filter(F.length(NAME) >= F.col("length"))
        .select(NAME, "key", masked.alias("head"))
    )
    return (
        # Keep each pattern's rows adjacent so that its regex is compiled once and reused.
        salted_join(
            materialize(heads.distinct()),
            pattern_heads,
            ["key", "head"],
            spread_by=[NAME],
            lookup_first=True,
        )
        .filter(
            (head == pattern) | (has_min_length & F.rlike(NAME, search_regex(pattern)))
        )
        .select("pattern", NAME)
    )


def answer_search_requests(
    request_log: DataFrame, packages: DataFrame, limit: int = SUGGESTIONS
) -> DataFrame:
    """Return the suggestions for each logged search, or one row at position 0 if it has no matches.

    Each distinct pattern is evaluated once. Every task keeps only its local top `limit` matches before
    the shuffle, so a term that matches all names does not become a hot key.
    """
    searches = (
        request_log.filter(F.col("route") == SEARCH_ROUTE)
        .select("log_id", normalize_name(NAME).alias("term"))
        .filter(F.col("term") != "")
    )
    patterns = materialize(
        searches.select(_normalize_pattern(F.col("term")).alias("pattern")).distinct()
    )
    summaries = materialize(packages.select(NAME, "package_summary"))
    suggestions = (
        _match_patterns(patterns, summaries)
        .withColumn(
            "position", F.row_number().over(Window.partitionBy("pattern").orderBy(NAME))
        )
        .filter(F.col("position") <= limit)
        .join(summaries, NAME)
    )
    return (
        searches.distinct()
        .withColumn("pattern", _normalize_pattern(F.col("term")))
        .transform(lookup_join, suggestions, "pattern", "left")
        .select(
            "log_id",
            "term",
            F.coalesce("position", F.lit(0)).alias("position"),
            NAME,
            "package_summary",
        )
    )
