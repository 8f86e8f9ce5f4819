"""Test column expressions against their Python standard library equivalents."""

import random
import re
from datetime import UTC, datetime
from urllib.parse import parse_qs

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from downbeat.functions import dates, presets, urls
from downbeat.functions.names import normalize_name, search_regex
from downbeat.weeks import monday_of
from tests.support import at, day, frame, collect_sorted_rows

UTC_TIMESTAMPS = st.datetimes(
    datetime(1901, 1, 1), datetime(2200, 1, 1), timezones=st.just(UTC)
)
BOUNDARY_TIMESTAMPS = [
    at("1969-12-31 23:59:59.999999"),
    at("2024-01-07 23:59:59.999999"),
    at("2024-01-08"),
    at("2024-11-03 09:30"),
]


def generate_random_strings(
    tokens: list[str], count: int, token_limit: int
) -> list[str]:
    rng = random.Random(1)
    return sorted(
        {
            "".join(rng.choices(tokens, k=rng.randrange(token_limit)))
            for _ in range(count)
        }
    )


@settings(max_examples=4, deadline=None, database=None)
@given(st.lists(UTC_TIMESTAMPS, min_size=30, max_size=30))
def test_date_functions_use_utc(spark, timestamps):
    timestamps = sorted(timestamps + BOUNDARY_TIMESTAMPS)
    reference_fns = {
        dates.day_of: lambda t: t.date(),
        dates.week_of: monday_of,
        dates.month_of: lambda t: t.date().replace(day=1),
        dates.whole_seconds: lambda t: t.replace(microsecond=0),
        dates.utc_wall_clock: lambda t: t.replace(tzinfo=None),
        dates.iso_instant: lambda t: f"{t:%FT%TZ}",
    }
    df = frame(spark, "t timestamp", [(t,) for t in timestamps])
    result = df.select("t", *(spark_fn("t") for spark_fn in reference_fns))
    assert collect_sorted_rows(result) == [
        (t, *(python_fn(t) for python_fn in reference_fns.values())) for t in timestamps
    ]


def test_normalize_name_strips_whitespace_and_lowercases(spark):
    names = generate_random_strings(
        ["A", "é", "İ", "_", " ", "\t", "\n", "\x1f", "\xa0", "\u3000", "\u200b", "😀"],
        500,
        6,
    )
    result = frame(spark, "name string", [(name,) for name in names]).select(
        "name", normalize_name("name")
    )
    assert collect_sorted_rows(result) == [
        (name, name.strip().lower()) for name in names
    ]


def test_query_values_match_parse_qs(spark):
    # Generate query strings with malformed percent-encoding and invalid UTF-8.
    tokens = ["&k=", "&%6B=", "&K=", "&", "=", "+", "%", "%2", "%26"]
    tokens += ["%ED", "%a0", "%80", "%E2%82", "%F0", "%9F", "é", "1"]
    queries = generate_random_strings(tokens, 3000, 12)
    result = frame(spark, "q string", [(query,) for query in queries]).select(
        "q", urls.query_values("q", "k"), urls.first_query_value("q", "k")
    )
    assert collect_sorted_rows(result) == [
        (q, parse_qs(q).get("k", []), parse_qs(q).get("k", [None])[0]) for q in queries
    ]


def test_search_regex_supports_only_sql_like_wildcards(spark):
    terms = generate_random_strings(list("ab%%_.\\$(["), 300, 6)
    names = generate_random_strings(list("aab.\\$(\n😀"), 60, 6)
    pairs = [(term, name) for term in terms for name in names]
    result = frame(spark, "term string, name string", pairs).filter(
        F.rlike("name", search_regex("term"))
    )
    patterns = {
        term: "".join({"%": ".*", "_": "."}.get(char, re.escape(char)) for char in term)
        for term in terms
    }
    assert collect_sorted_rows(result) == [
        (term, name)
        for term, name in pairs
        if re.match(patterns[term], name, re.DOTALL)
    ]


def test_search_regex_avoids_catastrophic_backtracking(spark):
    assert collect_sorted_rows(
        spark.range(1).select(
            F.rlike(F.lit("a" * 500), search_regex(F.lit("%a" * 60 + "b")))
        )
    ) == [(False,)]


def test_presets_start_on_monday_of_lookback_week(spark):
    starts = [
        "2023-12-15",
        "2023-10-15",
        "2023-07-15",
        "2023-01-15",
        "2022-01-15",
        "2019-01-15",
        *["2016-01-01"] * 3,
    ]
    today = day("2024-01-15")
    cases = [
        (preset, today, monday_of(start))
        for preset, start in zip(presets.PRESETS, starts, strict=True)
    ]
    cases.append(("1month", day("2021-03-31"), day("2021-02-22")))
    df = frame(spark, "preset string, today date, week date", cases)
    assert collect_sorted_rows(
        df.withColumn("week", presets.preset_start_week(df.preset, df.today))
    ) == sorted(cases)
