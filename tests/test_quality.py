"""Test that each data quality check detects deliberately invalid data."""

import pytest

from downbeat.jobs.checks import CheckHistory
from downbeat.operators import quality
from downbeat.sources import schemas
from tests import example
from tests.support import at, day, frame, collect_sorted_rows


def test_all_data_tests_run_and_store_results_despite_failures(spark, tmp_path):
    packages_df = frame(
        spark, "package_name string", [("a",), ("a",), ("a",), (None,), (None,)]
    )
    invalid_rows = [(None, day("2024-01-01"), 1, 1, None, age) for age in (0, -1, None)]
    metrics_df = frame(spark, schemas.WEEKLY_METRICS, example.METRICS + invalid_rows)
    history = CheckHistory(spark, str(tmp_path))
    models = {
        "packages": packages_df,
        "weekly_downloads": metrics_df,
        "weekly_metrics": metrics_df,
    }
    for _ in range(2):
        result = history.run_data_tests(models, example.NOW)

    assert collect_sorted_rows(result) == [
        ("packages", "not_null", 5, 2, "fail"),
        ("packages", "unique", 5, 1, "fail"),
        ("weekly_downloads", "not_null", 10, 3, "fail"),
        ("weekly_downloads", "unique_key", 10, 1, "fail"),
        ("weekly_metrics", "positive_age", 10, 2, "fail"),
        ("weekly_metrics", "unique_key", 10, 1, "fail"),
    ]
    assert history.tests.read().count() == 6


def test_data_test_returns_violations_with_or_without_key(spark):
    df = frame(spark, "value int", [(-1,), (0,), (0,), (None,)])
    range_test = quality.DataTest("m", "range", "value < 0")
    unique_test = quality.DataTest("m", "unique", key=("value",))
    assert (
        collect_sorted_rows(range_test.offenders(df)),
        collect_sorted_rows(unique_test.offenders(df)),
    ) == ([(-1,)], [(0, 2)])
    assert collect_sorted_rows(quality.evaluate_tests({"m": df}, [range_test])) == [
        ("m", "range", 4, 1, "fail")
    ]
    assert collect_sorted_rows(
        quality.evaluate_tests({"m": df.limit(0)}, [unique_test])
    ) == [("m", "unique", 0, 0, "pass")]


def test_freshness_uses_inclusive_three_hour_threshold_and_one_day_lookback(spark):
    df = frame(
        spark, "t timestamp", [(at("2024-01-10"),), (at("2020-01-01"),), (None,)]
    )
    check_times = [
        "2024-01-09 23:00",
        "2024-01-10 03:00",
        "2024-01-10 03:00:00.5",
        "2024-01-11 23:00",
        "2024-01-12",
    ]
    assert [
        row[2:]
        for row in collect_sorted_rows(
            quality.freshness(df, "t", list(map(at, check_times)))
        )
    ] == [
        (-3600.0, "pass"),
        (10800.0, "pass"),
        (10800.5, "error"),
        (169200.0, "error"),
        (None, "error"),
    ]


def test_empty_source_fails_freshness_but_passes_validation_rules(spark):
    empty_df = frame(spark, "t timestamp", [])
    assert collect_sorted_rows(
        quality.freshness(empty_df, "t", [example.NOW]), "status"
    ) == [("error",)]
    assert collect_sorted_rows(
        quality.count_rule_failures(empty_df, [("t", "not_null")])
    ) == [("t", "not_null", 0, 0, True)]
