"""Comparison chart data, for a single selection of packages or a whole table of requests."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downbeat.columns import AGE, NAME, WEEK
from downbeat.functions import presets
from downbeat.functions.names import matches_any_name
from downbeat.operators.skew import (
    SLICES_PER_PARTITION,
    apply_bloom_filter,
    salted_join,
    get_shuffle_partitions,
    with_salt_bucket_count,
)
from downbeat.session import materialize
from downbeat.weeks import monday_of, parse_date

SHARE = "percentage_of_total_downloads"
SPAN_WEEKS = 26
# Maximum number of requests that share one chart, which bounds the work per task.
BUNDLE_REQUESTS = 1024
BOUNDS = ("start_week", "end_week")
# The broadcast Bloom filter that drops unrequested packages has about a million bits, regardless of the name count.
NAME_BITMAP_WORDS = 2**14


def _chart_columns(*selection: str) -> list[Column | str]:
    """Return the chart's output columns. Shares are relative to the selection's weekly total, not the whole index."""
    week_total = F.sum("downloads").over(Window.partitionBy(*selection, WEEK))
    return [
        F.col(NAME).alias("package"),
        F.col(WEEK).alias("week"),
        "downloads",
        F.try_divide("downloads", week_total).alias(SHARE),
        "cumulative_downloads",
        AGE,
    ]


def compare_packages(
    metrics: DataFrame,
    names: Sequence[str],
    today: date | str,
    time_range: str = presets.DEFAULT_PRESET,
) -> DataFrame:
    """Compare packages week by week over a preset range, excluding the current incomplete week.

    Names are normalised and deduplicated; unknown names produce no rows. Totals and ages come from
    `metrics`, so they reflect the full history regardless of the range.
    """
    start_week = presets.preset_start_week(
        F.lit(presets.validate_preset(time_range)), F.lit(parse_date(today))
    )
    in_range = (F.col(WEEK) >= start_week) & (F.col(WEEK) < monday_of(today))
    return metrics.filter(matches_any_name(NAME, names) & in_range).select(
        *_chart_columns()
    )


def trend_series(
    metrics: DataFrame,
    names: Sequence[str],
    today: date | str,
    views: Sequence[tuple[str, bool]],
) -> DataFrame:
    """Build a selection's chart series for each view, given as a (preset, percentage flag) pair.

    Cumulative presets plot running totals and ignore the flag. The age-aligned preset uses `x_age` as its
    x axis; all others use the week.
    """
    view_structs = [
        F.struct(
            F.lit(presets.validate_preset(preset)).alias("time_range"),
            F.lit(show_pct).alias("show_percentage"),
        )
        for preset, show_pct in views
    ]
    preset = F.col("time_range")
    show_pct = F.col("show_percentage")
    is_cumulative = preset.isin(presets.CUMULATIVE, presets.CUMULATIVE_BY_AGE)
    return (
        metrics.filter(matches_any_name(NAME, names) & (F.col(WEEK) < monday_of(today)))
        .select(*_chart_columns())
        .select("*", F.inline(F.array(*view_structs)))
        .filter(
            F.col("week") >= presets.preset_start_week(preset, F.lit(parse_date(today)))
        )
        .select(
            "time_range",
            "show_percentage",
            "package",
            "week",
            F.when(preset == presets.CUMULATIVE_BY_AGE, F.col(AGE)).alias("x_age"),
            F.when(is_cumulative, "cumulative")
            .when(show_pct, "share")
            .otherwise("downloads")
            .alias("measure"),
            F.when(is_cumulative, F.col("cumulative_downloads"))
            .when(show_pct, F.col(SHARE))
            .otherwise(F.col("downloads"))
            .alias("y"),
        )
    )


def answer_chart_requests(requests: DataFrame, metrics: DataFrame) -> DataFrame:
    """Compute chart data for all resolved requests in one job, with shares calculated per request.

    Weekly shares depend only on the package set, so requests for the same packages share one chart. It is computed
    once and only expanded to each request's weeks in the last step, so the duplicated rows are never shuffled.
    """
    batches = materialize(_group_requests(requests))
    chart_rows = _draw_charts(batches, metrics).join(
        batches.select("chart", "requests").hint("merge"), "chart"
    )
    return (
        chart_rows.select(F.inline("requests"), "*")
        .filter(_in_bounds("week"))
        .drop("chart", "requests", *BOUNDS)
    )


def _group_requests(requests: DataFrame) -> DataFrame:
    """Batch `requests` for the same packages under one `chart`, whose week range covers all of theirs.

    Only requests that end in the same half-year are batched together, which limits unneeded weeks in a chart.
    Requests from a widely shared link are split into many batches of bounded size.
    """
    group_keys = ["packages", "span"]
    names = F.sort_array(F.array_distinct("packages"))
    normalized = materialize(
        requests.select("log_id", *BOUNDS, names.alias("packages"))
    )
    valid_requests = normalized.filter(F.isnotnull("log_id") & (F.size("packages") > 0))
    counted = with_salt_bucket_count(
        valid_requests.withColumn("span", _span("end_week")), group_keys
    )
    # Salt a hot selection into one part per partition that it would fill.
    salted = counted.withColumn(
        "part",
        F.pmod(F.xxhash64("log_id"), F.ceil(F.col("_slices") / SLICES_PER_PARTITION)),
    )
    # The ordering is total, so a retried task produces the same batches.
    row_index = (
        F.row_number().over(
            Window.partitionBy(*group_keys, "part").orderBy("start_week", "log_id")
        )
        - 1
    )
    return (
        salted.withColumn("run", F.floor(row_index / BUNDLE_REQUESTS))
        .groupBy(*group_keys, "part", "run")
        .agg(
            F.min("log_id").alias("chart"),
            F.min("start_week").alias("start_week"),
            F.max("end_week").alias("end_week"),
            F.collect_list(F.struct("log_id", *BOUNDS)).alias("requests"),
        )
        .drop("span", "part", "run")
    )


def _draw_charts(charts: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return the rows of each `chart`. The metrics are shuffled once, by name, and the join filters the weeks.

    A popular package appears in many charts, each of which fans out to one row per week, so the join is salted.
    Copies of the same week are emitted consecutively, which improves compression in the next shuffle.
    """
    chart_packages = charts.select("chart", *BOUNDS, F.explode("packages").alias(NAME))
    filtered_metrics = apply_bloom_filter(
        metrics, chart_packages, [NAME], words=NAME_BITMAP_WORDS
    )
    return (
        salted_join(
            chart_packages,
            filtered_metrics,
            NAME,
            spread_by=["chart"],
            lookup_first=True,
        )
        .filter(_in_bounds(WEEK))
        .repartition(get_shuffle_partitions(charts), "chart")
        .select("chart", *_chart_columns("chart"))
    )


def _in_bounds(week: str) -> Column:
    return (F.col(week) >= F.col("start_week")) & (F.col(week) < F.col("end_week"))


def _span(week: str) -> Column:
    return F.floor(F.unix_date(week) / (7 * SPAN_WEEKS))
