"""Data-quality checks."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downbeat.functions.dates import (
    MICROS_PER_SECOND,
    timestamp_literal,
    micros_between,
)
from downbeat.weeks import start_of_day, parse_date

FRESHNESS_LIMIT = timedelta(hours=3)

# Failure predicate for each column rule. Nulls fail only `not_null`.
COLUMN_RULES: Mapping[str, Callable[[Column], Column]] = {
    "not_null": F.isnull,
    "positive": lambda value: value <= 0,
}


@dataclass(frozen=True)
class DataTest:
    """A named check on one model. Each row matching the SQL `condition` is a failure.

    If `key` is set, each duplicate key among those rows is a failure instead. Null keys are treated as equal.
    """

    model: str
    name: str
    condition: str = "true"
    key: tuple[str, ...] = ()

    def offenders(self, df: DataFrame) -> DataFrame:
        """Return the failing rows, or the duplicate keys with their `count`."""
        matched = df.filter(self.condition)
        return (
            matched.groupBy(*self.key).count().filter("count > 1")
            if self.key
            else matched
        )


def evaluate_tests(
    models: Mapping[str, DataFrame], tests: Sequence[DataTest]
) -> DataFrame:
    """Return one result row per test, so that one failure does not mask the others.

    Each model is scanned once per tested key. Tests without a key share the model's first scan.
    """
    tests_by_scan = defaultdict(list)
    for test in tests:
        first_key = next(
            (other.key for other in tests if other.model == test.model and other.key),
            (),
        )
        tests_by_scan[test.model, test.key or first_key].append(test)
    results = reduce(
        DataFrame.union,
        (
            _tally(models[model], key, group)
            for (model, key), group in tests_by_scan.items()
        ),
    )
    return results.withColumn(
        "status", F.when(F.col("failures") == 0, "pass").otherwise("fail")
    )


def _tally(df: DataFrame, key: Sequence[str], tests: Sequence[DataTest]) -> DataFrame:
    def count_failures(test: DataTest, match_count: Column) -> Column:
        return (
            F.count_if(match_count > 1)
            if test.key
            else F.zeroifnull(F.sum(match_count))
        )

    match_counts = F.array(*(F.count_if(F.expr(test.condition)) for test in tests))
    result_structs = [
        F.struct(
            F.lit(test.model).alias("model"),
            F.lit(test.name).alias("test_name"),
            F.zeroifnull(F.sum("rows")).alias("rows_checked"),
            count_failures(test, F.col("met")[index]).alias("failures"),
        )
        for index, test in enumerate(tests)
    ]
    counts_by_key = df.groupBy(*key).agg(
        F.count("*").alias("rows"), match_counts.alias("met")
    )
    return counts_by_key.agg(F.array(*result_structs).alias("outcomes")).select(
        F.inline("outcomes")
    )


def count_rule_failures(df: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Count the failing rows for each (column, `COLUMN_RULES` name) pair in a single scan."""
    result_structs = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.count("*").alias("rows_checked"),
            F.count_if(COLUMN_RULES[rule](F.col(column))).alias("failures"),
        )
        for column, rule in rules
    ]
    results = df.agg(F.array(*result_structs).alias("tallies")).select(
        F.inline("tallies")
    )
    return results.withColumn("passed", F.col("failures") == 0)


def freshness(
    df: DataFrame,
    column: str,
    check_times: Sequence[datetime],
    max_age: timedelta = FRESHNESS_LIMIT,
) -> DataFrame:
    """Report the age of the latest row at each check time, with status 'pass' or 'error'.

    Each check looks back only to the start of the previous day, to avoid scanning the full history.
    An empty lookback window is an error.
    """
    cutoffs = {
        check_time: start_of_day(parse_date(check_time) - timedelta(days=1))
        for check_time in check_times
    }
    checks = [
        F.struct(
            timestamp_literal(check_time).alias("checked_at"),
            timestamp_literal(cutoff).alias("horizon"),
        )
        for check_time, cutoff in cutoffs.items()
    ]
    is_fresh = F.col("age_seconds") <= max_age.total_seconds()
    return (
        df.filter(F.col(column) >= min(cutoffs.values()))
        .agg(F.max(column).alias("newest"))
        .select("newest", F.inline(F.array(*checks)))
        .select(
            "checked_at",
            F.when(F.col("newest") >= F.col("horizon"), F.col("newest")).alias(
                "newest_at"
            ),
        )
        .withColumn(
            "age_seconds", micros_between("newest_at", "checked_at") / MICROS_PER_SECOND
        )
        .withColumn("status", F.when(is_fresh, "pass").otherwise("error"))
    )


def duplicate_uploads(raw_uploads: DataFrame) -> DataFrame:
    """Find duplicate file names in the raw upload log, with their total and distinct row counts.

    Rows are compared by a SHA-256 digest of all columns, which keeps long descriptions out of the shuffle.
    """
    # JSON serialization would truncate the timestamp to milliseconds and be slow to escape long descriptions.
    digest_input = (
        F.struct(*raw_uploads.columns)
        .withField("upload_time", F.unix_micros("upload_time"))
        .withField("description", F.sha2("description", 256))
    )
    return (
        raw_uploads.filter(F.col("filename").isNotNull())
        .groupBy(
            "filename",
            "upload_time",
            F.unhex(F.sha2(F.to_json(digest_input), 256)).alias("digest"),
        )
        .count()
        .groupBy("filename")
        .agg(
            F.sum("count").alias("copies"),
            F.count("*").alias("distinct_rows"),
            F.min("upload_time").alias("first_uploaded_at"),
            F.max("upload_time").alias("last_uploaded_at"),
        )
        .filter(F.col("copies") > 1)
    )
