"""Test URL parsing, word segmentation, rule matching and naive Bayes classification of unseen URLs."""

import math
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from downbeat.llm import queries, url_filter
from downbeat.llm.url_filter import (
    Segmenter,
    fit_naive_bayes,
    fit_segmenter,
    classify_urls,
    tokenize_urls,
)
from tests.llm.support import documents
from tests.support import data_dir, frame, collect_sorted_rows

COUNTS = {
    "cheap": 9,
    "pills": 5,
    "best": 7,
    "garden": 6,
    "news": 8,
    "thread": 2,
    "threads": 3,
    "ads": 4,
    "test": 9,
}
SEGMENTER = Segmenter(COUNTS)


def make_tokenized_urls(spark, urls):
    return tokenize_urls(
        documents(spark, list(enumerate(urls)), "page_id long, url string"), SEGMENTER
    )


def fit_and_classify(urls, is_blocked, rules=()):
    return classify_urls(urls, fit_naive_bayes(urls, is_blocked, smoothing=1), rules)


def test_segmenter_splits_known_words_and_preserves_unknown_substrings():
    assert SEGMENTER.split("bestcheapqxzpills") == ["best", "cheap", "qxz", "pills"]
    assert SEGMENTER.split("gardenthreads") == ["garden", "threads"]
    assert (
        SEGMENTER.split("") == [] and "".join(SEGMENTER.split("x" * 5000)) == "x" * 5000
    )


@given(
    st.text("ab", min_size=1, max_size=8),
    st.dictionaries(st.text("ab", max_size=3), st.integers(1, 50)),
)
def test_segmenter_returns_most_probable_split(name, counts):
    def compute_probability(parts):
        return math.prod(
            counts.get(part, 10.0 ** -len(part)) / (sum(counts.values()) + 1)
            for part in parts
        )

    candidate_splits = (
        offsets
        for count in range(len(name))
        for offsets in combinations(range(1, len(name)), count)
    )
    max_probability = max(
        compute_probability(
            name[start:end] for start, end in pairwise((0, *offsets, len(name)))
        )
        for offsets in candidate_splits
    )
    assert math.isclose(
        compute_probability(Segmenter(counts).split(name)), max_probability
    )


def test_segmenter_learns_from_texts_and_known_words(spark):
    texts = frame(
        spark, "text string", [("Garden news, garden tools",), (None,), ("",)]
    )
    assert fit_segmenter(texts, ["casino"]).split("gardencasinonews") == [
        "garden",
        "casino",
        "news",
    ]
    assert fit_segmenter(texts.limit(0)).split("garden") == ["garden"]


def test_segmenter_retains_rare_words_in_large_vocabulary(spark):
    filler = F.concat(
        F.translate(F.col("id").cast("string"), "0123456789", "bcfhjkmpqv"), F.lit(" ")
    )
    texts = spark.range(200_000).select(F.repeat(filler, 2).alias("text"))
    segmenter = fit_segmenter(
        texts.union(frame(spark, "text string", [("garden news",)]))
    )
    pages = frame(spark, "page_id long, url string", [(1, "x://gardennews/newsgarden")])
    (row,) = tokenize_urls(pages, segmenter).collect()
    assert (row.host_words, row.path_words) == (["garden", "news"], ["news", "garden"])


def test_distributed_segmenter_matches_broadcast_segmenter(spark, monkeypatch):
    longest_word = "abcdefghijklmnopqrstuvwx"
    text_rows = [
        (f"{word} " * count,)
        for word, count in (COUNTS | {"école": 2, "𠀀字": 2, longest_word: 1}).items()
    ]
    urls = [
        "x://BestCheapqxzpills.test/gardenthreads-7/casinoads",
        "x://Écolenews/%C3%A9cole𠀀字ads",
        "x://1/%zz",
    ]
    urls += [f"x://q{longest_word}q/{'news' * 100}", "x://qq", "x://qq", "", None]
    texts = frame(spark, "text string", text_rows)
    pages = frame(spark, "page_id long, url string", list(enumerate(urls)))
    broadcast_result = collect_sorted_rows(
        tokenize_urls(pages, fit_segmenter(texts, ["casino", "thread"]))
    )

    monkeypatch.setattr(url_filter, "BROADCAST_WORDS", 0)
    distributed_segmenter = fit_segmenter(texts, ["casino", "thread"])
    assert isinstance(distributed_segmenter, url_filter.DistributedSegmenter)
    assert (
        collect_sorted_rows(tokenize_urls(pages, distributed_segmenter))
        == broadcast_result
    )
    assert tokenize_urls(pages.limit(0), distributed_segmenter).isEmpty()


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://Example.ORG/es/1?x=/": (
            "example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://a.b.example.org/en/17#/": (
            "a.b.example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "x://com/de/?u=http://org/": ("com", "/de/", "com/de/", "block"),
        "http://É.com:80/de/%zz\n": ("É.com:80", "/de/%zz\n", None, "allow"),
        ":///de/": ("", "/de/", None, "allow"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified = fit_and_classify(
        make_tokenized_urls(spark, expected), F.lit(False), queries.URL_RULES
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            classified, "page_id", "host", "path", "rule", "verdict"
        )
    ] == list(expected.values())


def test_probabilities_match_multinomial_naive_bayes(spark):
    training_urls = [
        "x://cheappills",
        "x://gardennews",
        "x://gardennews/7",
        "x://news/best",
    ]
    urls = make_tokenized_urls(
        spark, [*training_urls, "x://pillspillsnews/unseen", None, None]
    )
    classified = fit_and_classify(
        urls, F.when(F.col("page_id") < len(training_urls), F.col("page_id") == 0)
    )
    odds = 1 / 2 * ((2 / 7) / (1 / 9)) ** 2 * ((1 / 7) / (3 / 9))
    assert collect_sorted_rows(classified, "page_id", "verdict", "block_probability")[
        len(training_urls) :
    ] == [
        (4, "block", pytest.approx(odds / (1 + odds))),
        (5, "allow", pytest.approx(1 / 3)),
        (6, "allow", pytest.approx(1 / 3)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert fit_and_classify(make_tokenized_urls(spark, []), F.lit(True)).isEmpty()


def test_query_blocks_unwanted_hosts_when_no_rule_matches(spark):
    rows = queries.url_verdicts(spark, data_dir("sf0.1")).collect()
    blocked = {
        row.host.split(".")[-3]
        for row in rows
        if not row.rule and row.verdict == "block"
    }
    assert len(rows) == 2500
    assert blocked == {
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    }
