"""Test the package dimension, weekly metrics and charts on datasets small enough to verify by hand."""

import pytest

from downbeat.operators import charts, packages, reconcile
from downbeat.operators.metrics import weekly_downloads, weekly_metrics
from downbeat.sources import schemas
from downbeat.weeks import WeekRange
from tests import example
from tests.support import (
    at,
    day,
    make_download,
    frame,
    collect_sorted_rows,
    make_staged_downloads,
    make_staged_uploads,
    make_upload,
)

RELEASE_COLUMNS = (
    "package_name",
    "latest_package_version",
    "package_uploaded_at",
    "first_package_uploaded_at",
)


@pytest.fixture(scope="module")
def dimension(spark):
    return packages.build_package_dimension(make_staged_uploads(spark, example.UPLOADS))


@pytest.fixture(scope="module")
def weekly(spark):
    return weekly_downloads(make_staged_downloads(spark, example.DOWNLOADS))


@pytest.fixture(scope="module")
def metrics(spark):
    return frame(spark, schemas.WEEKLY_METRICS, example.METRICS)


def test_backport_counts_as_latest_release_and_versions_use_last_upload_time(dimension):
    assert collect_sorted_rows(dimension, *RELEASE_COLUMNS) == [
        ("alpha", "1.1", at("2024-01-20 08:00"), at("2023-06-01 10:00")),
        ("beta", "0.1", at("2024-01-09 12:00"), at("2024-01-09 12:00")),
        ("gamma", "1.0", at("2024-01-24"), at("2024-01-24")),
        ("my_pkg", "1.0", at("2024-01-02"), at("2024-01-02")),
    ]


def test_package_dimension_handles_ties_and_nulls(spark):
    uploads = [
        make_upload("tied", "10", "2024-01-01", filename="z"),
        make_upload("tied", "9", "2024-01-01", filename="a", summary="lesser file"),
        make_upload("tied", "9", "2024-01-01", filename="b", summary="greater file"),
        make_upload("fraction", "2", "2024-01-01 00:00:00.1"),
        make_upload("fraction", "1", "2024-01-01 00:00:00.2"),
        make_upload("undated", "1", "2024-01-01"),
        make_upload("undated", "2", None),
        make_upload(None, "1", "2024-01-01"),
    ]
    assert collect_sorted_rows(
        packages.build_package_dimension(make_staged_uploads(spark, uploads * 2)),
        *RELEASE_COLUMNS,
        "package_summary"
    ) == [
        ("fraction", "1", at("2024-01-01"), at("2024-01-01"), None),
        ("tied", "9", at("2024-01-01"), at("2024-01-01"), "greater file"),
        ("undated", "1", at("2024-01-01"), None, None),
    ]


def test_weekly_counts_and_metrics(weekly, dimension):
    assert collect_sorted_rows(weekly) == example.WEEKLY
    assert collect_sorted_rows(weekly_metrics(weekly, dimension)) == example.METRICS


def test_null_name_download_sets_history_start_and_null_upload_time_gives_null_age(
    spark,
):
    downloads = [
        make_download(None, "2023-12-20"),
        make_download("old", "2024-01-02"),
        make_download("undated", "2024-01-02"),
    ]
    uploads = [make_upload("old", "1", "2020-01-01"), make_upload("undated", "1", None)]
    result = weekly_metrics(
        weekly_downloads(make_staged_downloads(spark, downloads)),
        packages.build_package_dimension(make_staged_uploads(spark, uploads)),
    )
    assert collect_sorted_rows(result) == [
        ("old", day("2024-01-01"), 1, 1, day("2023-12-18"), 3),
        ("undated", day("2024-01-01"), 1, 1, None, None),
    ]


def test_names_must_match_exactly(spark, weekly, dimension):
    assert collect_sorted_rows(
        packages.filter_unknown_packages(weekly, dimension), "package_name"
    ) == [("my-pkg",)]
    assert packages.filter_known_packages(weekly, dimension).count() == len(
        example.METRICS
    )
    unmatched_df = reconcile.find_unmatched_downloads(
        make_staged_downloads(spark, example.DOWNLOADS), dimension
    )
    assert collect_sorted_rows(unmatched_df) == [
        ("my-pkg", 1, day("2024-01-08"), day("2024-01-08"), "my_pkg")
    ]


def test_comparison_computes_shares_within_selection_and_excludes_incomplete_week(
    metrics,
):
    assert collect_sorted_rows(
        charts.compare_packages(
            metrics, [" Beta", "alpha", "beta", "nope"], "2024-01-31", "1month"
        )
    ) == [
        ("alpha", day("2024-01-01"), 2, 1.0, 2, 1),
        ("alpha", day("2024-01-15"), 3, 0.75, 5, 3),
        ("beta", day("2024-01-15"), 1, 0.25, 1, 2),
        ("beta", day("2024-01-22"), 2, 1.0, 3, 3),
    ]


def test_comparison_handles_empty_selection_and_rejects_unknown_preset(metrics):
    assert charts.compare_packages(metrics, [], "2024-01-31").isEmpty()
    with pytest.raises(ValueError, match="unknown time range"):
        charts.compare_packages(metrics, ["alpha"], "2024-01-31", "invalid")


def test_cumulative_views_override_the_percentage_flag(metrics):
    views = [
        ("1year", False),
        ("1year", True),
        ("allTimeCumulative", True),
        ("allTimeCumulativeAlignTimeline", False),
    ]
    series_df = charts.trend_series(metrics, ["alpha", "beta"], "2024-01-31", views)
    assert collect_sorted_rows(
        series_df.filter("package = 'alpha' and week = '2024-01-15'"),
        "time_range",
        "measure",
        "x_age",
        "y",
    ) == [
        ("1year", "downloads", None, 3.0),
        ("1year", "share", None, 0.75),
        ("allTimeCumulative", "cumulative", None, 5.0),
        ("allTimeCumulativeAlignTimeline", "cumulative", 3, 5.0),
    ]


def test_backfill_changes_cumulative_downloads_in_later_weeks(spark, weekly, dimension):
    corrected_df = make_staged_downloads(spark, [make_download("beta", "2024-01-02")])
    impact_df = reconcile.preview_backfill_impact(
        weekly, dimension, corrected_df, WeekRange.covering("2024-01-01", "2024-01-07")
    )
    assert collect_sorted_rows(
        impact_df, "package_name", "week", "change_type", "new_cumulative_downloads"
    ) == [
        ("alpha", day("2024-01-01"), "removed", None),
        ("alpha", day("2024-01-15"), "changed", 3),
        ("alpha", day("2024-01-29"), "changed", 4),
        ("beta", day("2024-01-01"), "added", 1),
        ("beta", day("2024-01-15"), "changed", 2),
        ("beta", day("2024-01-22"), "changed", 4),
    ]
