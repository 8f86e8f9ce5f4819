"""Comparison site queries, for a single request or the entire access log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from downbeat.functions.presets import PRESETS
from downbeat.operators import charts, requests, search
from downbeat.operators.packages import get_latest_file_value
from downbeat.plans.snapshot import TODAY, Snapshot
from downbeat.session import new_scratch_path
from downbeat.sources import events
from downbeat.sources.logs import REQUESTS

# Sample user input, with extra whitespace, mixed case, a duplicate and an unknown name.
TYPED_NAMES = (
    "velmoro",
    " TarnWick",
    "oskelo",
    "brindlo-frame",
    "oskelo",
    "no-such-package",
)
CHARTED_NAMES = ("velmoro", "oskelo", "pellith")


def compare_packages(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = TYPED_NAMES,
    time_range: str = "1year",
    today: date = TODAY,
) -> DataFrame:
    """Compare the selected packages by week: downloads, share of the selection, running total and age."""
    return charts.compare_packages(
        Snapshot(spark, data_dir).metrics_of(names), names, today, time_range
    )


def trend_series(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = CHARTED_NAMES,
    today: date = TODAY,
) -> DataFrame:
    """Build the selected packages' chart series for every preset, with and without the percentage view."""
    views = list(product(PRESETS, (False, True)))
    return charts.trend_series(
        Snapshot(spark, data_dir).metrics_of(names), names, today, views
    )


def search_packages(
    spark: SparkSession, data_dir: str, term: str = " Vel_oro"
) -> DataFrame:
    """Find the first ten packages whose name starts with a search term."""
    return search.search_packages(
        get_latest_file_value(Snapshot(spark, data_dir).uploads, "package_summary"),
        term,
    )


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every logged page URL into a typed, validated comparison request."""
    return requests.parse_requests(REQUESTS.read(spark, data_dir))


def resolve_chart_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the effective settings and week bounds of every valid chart or embed request."""
    resolved_df = Snapshot(spark, data_dir).chart_requests
    return resolved_df.select(
        "log_id",
        "route",
        "packages",
        "time_range",
        "show_percentage",
        "start_week",
        "end_week",
    )


def answer_chart_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for every logged chart and embed request, with download shares computed per request."""
    snapshot = Snapshot(spark, data_dir)
    return charts.answer_chart_requests(snapshot.chart_requests, snapshot.metrics)


def answer_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to ten suggestions for every logged search, keeping searches with no matches."""
    summaries_df = get_latest_file_value(
        Snapshot(spark, data_dir).uploads, "package_summary"
    )
    return search.answer_search_requests(REQUESTS.read(spark, data_dir), summaries_df)


def classify_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every name that visitors tried to add as blank, already selected, unknown or valid."""
    return requests.classify_candidates(
        REQUESTS.read(spark, data_dir), Snapshot(spark, data_dir).package_names
    )


def apply_selection_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every logged package addition and removal, returning the updated selection and its shareable link."""
    return requests.apply_selection_edits(
        REQUESTS.read(spark, data_dir), Snapshot(spark, data_dir).package_names
    )


def chart_setting_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shareable link for every logged change to a chart's time range or percentage view."""
    return requests.build_setting_links(Snapshot(spark, data_dir).chart_requests)


def package_request_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON usage event per package in each chart request, and read the events back."""
    events_path = new_scratch_path(spark, "events")
    events.write_events(
        requests.build_usage_events(Snapshot(spark, data_dir).chart_requests),
        events_path,
    )
    return events.read_events(spark, events_path)
