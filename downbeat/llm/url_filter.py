"""URL filtering with explicit allow/block rules, falling back to a classifier over host and path words.

Host names often concatenate words, as in "bestcheappills". A unigram model segments them with the Viterbi algorithm
and multinomial naive Bayes scores the resulting tokens, so unseen hosts are classified by the words they contain.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from downbeat.llm.batches import map_column, map_slices
from downbeat.llm.corpus import clean_text, url_host, url_path
from downbeat.operators.skew import lookup_join
from downbeat.session import materialize
from downbeat.sources.steps import IntermediateStore

ALLOW, BLOCK = "allow", "block"
MAX_WORD_LENGTH = 24
LETTERS = r"\p{L}+"
# Maximum vocabulary size to broadcast. Larger vocabularies are looked up with a join.
BROADCAST_WORDS = 200_000

# Host keywords that indicate gambling, adult content, unlicensed drugs, advertising or abuse.
UNWANTED_WORDS = (
    *("bets", "betting", "casino", "gambling", "jackpot", "poker", "roulette"),
    *("adult", "escort", "porn", "xxx"),
    *("pills", "steroids", "viagra"),
    *("ads", "adserver", "popunder"),
    *("malware", "phishing", "spam", "warez"),
)


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths that start with `path`."""

    verdict: str
    host: str
    path: str


class Segmenter:
    """Segments strings into their most probable words under a unigram model.

    If `word_counts` is a subset of the vocabulary, pass the full model's total token count as `n_tokens`.
    """

    def __init__(
        self, word_counts: Mapping[str, int], n_tokens: int | None = None
    ) -> None:
        total = (n_tokens or sum(word_counts.values())) + 1
        self._costs = {
            word: math.log(total / count) for word, count in word_counts.items()
        }
        self._unknown_cost = math.log(total)

    def split(self, name: str) -> list[str]:
        """Segment a run of letters. Out-of-vocabulary words get a count of 1 and a 10x penalty per letter."""
        best = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            starts = range(max(end - MAX_WORD_LENGTH, 0), end)
            best.append(
                min(
                    (best[start][0] + self._cost(name[start:end]), start)
                    for start in starts
                )
            )
        words, end = [], len(name)
        while end:
            words.append(name[best[end][1] : end])
            end = best[end][1]
        return words[::-1]

    def with_words(self, rows: DataFrame, name: str, text: Column) -> DataFrame:
        """Add an array column `name` with the lowercase words segmented from each run of letters in `text`."""
        broadcast_segmenter = SparkSession.active().sparkContext.broadcast(self)

        def segment_batch(texts: pa.Array) -> pa.Array:
            split = cache(broadcast_segmenter.value.split)
            text_runs = map(_letter_runs, texts.to_pylist())
            return pa.array(
                [[word for run in runs for word in split(run)] for runs in text_runs],
                pa.list_(pa.string()),
            )

        return rows.withColumn(name, map_column(text, segment_batch, "array<string>"))

    def _cost(self, word: str) -> float:
        return self._costs.get(word) or self._unknown_cost + len(word) * math.log(10)


@dataclass(frozen=True)
class DistributedSegmenter:
    """A `Segmenter` equivalent backed by a distributed DataFrame of `word` and `count`.

    Segmentation depends only on the counts of a string's own substrings, so each string is joined to just those.
    """

    counts: DataFrame
    n_tokens: int

    def with_words(self, rows: DataFrame, name: str, text: Column) -> DataFrame:
        """Add an array column `name` with the lowercase words segmented from each run of letters in `text`."""
        n_tokens = self.n_tokens

        def segment_batch(batch: pa.RecordBatch) -> dict:
            words = []
            for letters, word_counts in zip(
                batch["_letters"].to_pylist(), batch["known"], strict=True
            ):
                segmenter = Segmenter(dict(word_counts.as_py() or ()), n_tokens)
                words.append(
                    [word for run in letters.split() for word in segmenter.split(run)]
                )
            return {"_letters": batch["_letters"], "_words": words}

        keyed_df = rows.withColumn(
            "_letters", map_column(text, _letters_only, "string")
        )
        distinct_df = materialize(keyed_df.select("_letters").distinct()).withColumn(
            "key", F.unhex(F.sha2("_letters", 256))
        )
        candidates_df = distinct_df.select(
            "key", F.explode(_substrings(F.col("_letters"))).alias("word")
        )
        count_map = F.map_from_entries(F.collect_set(F.struct("word", "count"))).alias(
            "known"
        )
        matched_df = (
            candidates_df.join(self.counts, "word").groupBy("key").agg(count_map)
        )
        schema = "_letters string, _words array<string>"
        segmented_df = materialize(
            map_slices(
                distinct_df.join(matched_df, "key", "left"),
                segment_batch,
                schema,
                by="_letters",
            )
        )
        return lookup_join(keyed_df, segmented_df, "_letters", "left").select(
            *rows.columns, F.col("_words").alias(name)
        )


def _letter_runs(text: str | None) -> list[str]:
    return regex.findall(LETTERS, (text or "").lower())


def _letters_only(texts: pa.Array) -> pa.Array:
    return pa.array(
        [" ".join(_letter_runs(text)) for text in texts.to_pylist()], pa.string()
    )


def _substrings(letters: Column) -> Column:
    """Return all substrings of up to `MAX_WORD_LENGTH` characters within each space-separated run of letters."""

    def window_at(start: Column) -> Column:
        return F.substring_index(F.substring(letters, start, MAX_WORD_LENGTH), " ", 1)

    def get_prefixes(window: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.length(window)),
            lambda length: F.left(window, length),
        )

    windows = F.transform(F.sequence(F.lit(1), F.length(letters)), window_at)
    return F.flatten(F.transform(F.array_remove(windows, ""), get_prefixes))


def fit_segmenter(
    texts: DataFrame, known_words: Iterable[str] = ()
) -> Segmenter | DistributedSegmenter:
    """Fit a unigram segmenter on the word counts of the `text` column. `known_words` get at least the mean count."""
    words_df = texts.select(
        F.explode(F.regexp_extract_all(F.lower(clean_text()), F.lit(LETTERS), 0)).alias(
            "word"
        )
    )
    counts_df = materialize(
        words_df.filter(F.length("word") <= MAX_WORD_LENGTH).groupBy("word").count()
    )
    vocab_size, n_tokens = counts_df.agg(
        F.count("*"), F.zeroifnull(F.sum("count"))
    ).first()
    mean_count = n_tokens // max(vocab_size, 1) + 1
    if vocab_size <= BROADCAST_WORDS:
        word_counts = dict(counts_df.collect())
        return Segmenter(
            word_counts
            | {word: max(word_counts.get(word, 0), mean_count) for word in known_words}
        )
    known_df = texts.sparkSession.createDataFrame(
        [(word, mean_count) for word in known_words], "word string, count long"
    )
    counts_df = materialize(
        counts_df.union(known_df).groupBy("word").agg(F.max("count").alias("count"))
    )
    return DistributedSegmenter(counts_df, counts_df.agg(F.sum("count")).first()[0])


def tokenize_urls(
    pages: DataFrame, segmenter: Segmenter | DistributedSegmenter
) -> DataFrame:
    """Parse and segment each `url`, returning `page_id`, `host`, `path`, `host_words` and `path_words`."""
    parsed_df = pages.select(
        "page_id",
        url_host(clean_text("url")).alias("host"),
        url_path(clean_text("url")).alias("path"),
    )
    decoded_path = F.coalesce(F.try_url_decode("path"), "path")
    return segmenter.with_words(
        segmenter.with_words(parsed_df, "host_words", F.col("host")),
        "path_words",
        decoded_path,
    )


def has_unwanted_host(words: Collection[str] = UNWANTED_WORDS) -> Column:
    """Return a keyword-based training label for `tokenize_urls` output, for use when manual labels are unavailable."""
    return F.exists("host_words", lambda word: word.isin(*words))


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model: the prior log-odds of blocking and a DataFrame of each `token` and its log-odds `weight`."""

    prior: float
    weights: DataFrame


def fit_naive_bayes(
    urls_df: DataFrame, is_blocked: Column, smoothing: float = 0.1
) -> NaiveBayes:
    """Fit the classifier on the rows of `tokenize_urls` output where `is_blocked` is not null.

    Examples are deduplicated by label and tokens, so a host with many similar pages doesn't dominate training.
    If either class has no examples, the returned model blocks nothing.
    """
    train_df = materialize(
        urls_df.select(is_blocked.alias("blocked"), _url_features().alias("tokens"))
        .dropna()
        .distinct()
    )
    count_exprs = [
        F.count_if("blocked").alias(BLOCK),
        F.count_if(~F.col("blocked")).alias(ALLOW),
    ]
    counts_df = (
        train_df.select("blocked", F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(*count_exprs)
    )
    n_blocked, n_allowed = train_df.agg(*count_exprs).first()
    vocab_size, *token_totals = counts_df.agg(
        F.count("*"), F.sum(BLOCK), F.sum(ALLOW)
    ).first()
    if not (n_blocked and n_allowed and vocab_size):
        return NaiveBayes(
            -math.inf, counts_df.select("token", F.lit(0.0).alias("weight"))
        )
    log_p_blocked, log_p_allowed = (
        F.log((F.col(verdict) + smoothing) / (total + smoothing * vocab_size))
        for verdict, total in zip((BLOCK, ALLOW), token_totals, strict=True)
    )
    return NaiveBayes(
        math.log(n_blocked / n_allowed),
        counts_df.select("token", (log_p_blocked - log_p_allowed).alias("weight")),
    )


def classify_urls(
    urls_df: DataFrame, model: NaiveBayes, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Add the matching `rule`, the `verdict` and the model's `block_probability` to `tokenize_urls` output.

    The longest matching rule takes precedence, with ties broken by rule order. If none matches, a URL is blocked
    when its probability exceeds 0.5. Out-of-vocabulary tokens are ignored. A URL that is null or has no `://` has
    an empty host and path, matches no rule and is classified by the prior. Duplicate rows are preserved, and
    empty input returns an empty DataFrame.
    """
    with IntermediateStore(urls_df.sparkSession) as store:
        keyed_df = urls_df.withColumn("bag", F.md5(F.concat_ws(" ", _url_features())))
        tokens_df = keyed_df.dropDuplicates(["bag"]).select(
            "bag", F.explode(_url_features()).alias("token")
        )
        token_weights_df = tokens_df.join(store.save_lookup(model.weights), "token")
        bag_weights_df = token_weights_df.groupBy("bag").agg(
            F.sum("weight").alias("weight")
        )
        probability = 1 / (1 + F.exp(-model.prior - F.zeroifnull("weight")))
        rule = _matching_rule(rules)
        classified_df = lookup_join(keyed_df, bag_weights_df, "bag", "left").select(
            *urls_df.columns,
            rule["name"].alias("rule"),
            F.coalesce(
                rule["verdict"], F.when(probability > 0.5, BLOCK).otherwise(ALLOW)
            ).alias("verdict"),
            probability.alias("block_probability"),
        )
        return materialize(classified_df)


def _url_features() -> Column:
    """Combine host and path words into one feature array, prefixing path words with a slash to keep them distinct."""
    return F.concat(
        "host_words", F.transform("path_words", lambda word: F.concat(F.lit("/"), word))
    )


def _matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    match_exprs = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
    )
