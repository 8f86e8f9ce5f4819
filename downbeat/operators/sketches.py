"""Approximate aggregations using fixed-size sketches, so shuffle size does not grow with the log."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downbeat.columns import COUNTRY, DOWNLOADED_AT, NAME, URL
from downbeat.functions.dates import week_of
from downbeat.functions.names import fill_unknown
from downbeat.operators.staging import filter_valid_downloads

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

ACTIVITY_SUMMARY_SCHEMA = "week date, downloads bigint, packages binary, files binary"


def _distinct_sketch(column: str) -> Column:
    # HLL sketches ignore empty strings, so hash the values to have them counted.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), HLL_LOG_REGISTERS
    )


def summarize_activity(downloads: DataFrame) -> DataFrame:
    """Aggregate downloads by week into an exact count and HLL sketches of distinct packages and files."""
    return (
        filter_valid_downloads(downloads)
        .groupBy(week_of(DOWNLOADED_AT).alias("week"))
        .agg(
            F.count("*").alias("downloads"),
            _distinct_sketch(NAME).alias("packages"),
            _distinct_sketch(URL).alias("files"),
        )
    )


def active_packages(summaries: DataFrame) -> DataFrame:
    """Estimate distinct packages and files per week, quarter and all time by merging weekly sketches.

    A week is assigned to the quarter that contains its Monday.
    """
    periods = {
        "week": F.col("week"),
        "quarter": F.trunc("week", "quarter"),
        "all": F.lit(None).cast("date"),
    }
    grains = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period"))
        for grain, start in periods.items()
    ]
    return (
        summaries.select("*", F.inline(F.array(*grains)))
        .groupBy("grain", "period")
        .agg(
            F.coalesce("period", F.min("week")).alias("period_start"),
            F.sum("downloads").alias("downloads"),
            F.hll_sketch_estimate(F.hll_union_agg("packages")).alias("active_packages"),
            F.hll_sketch_estimate(F.hll_union_agg("files")).alias("active_files"),
        )
        .drop("period")
    )


def estimate_download_quantiles(series: DataFrame) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of downloads per package for each week."""
    estimates = F.percentile_approx(
        "downloads", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        series.groupBy("week")
        .agg(F.count("*").alias("packages"), estimates.alias("estimates"))
        .select(
            "week",
            "packages",
            *(
                F.col("estimates")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def estimate_top_packages_by_country(
    downloads: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Find the packages that account for at least `min_share` of a country's downloads, with estimated counts.

    A frequent-items sketch with m counters has an error below 3.5 / m of the total, here a tenth of
    `min_share`. A threshold of 0.75 * `min_share` therefore keeps every package that reaches `min_share`
    and excludes every package below half of it.
    """
    k = math.ceil(2 / min_share)
    num_counters = math.ceil(35 / min_share)
    heavy_hitters = F.call_function(
        "approx_top_k", F.col(NAME), F.lit(k), F.lit(num_counters)
    )
    return (
        filter_valid_downloads(downloads)
        .groupBy(fill_unknown(COUNTRY).alias("country"))
        .agg(heavy_hitters.alias("heaviest"), F.count("*").alias("country_downloads"))
        .select(
            "country",
            F.inline("heaviest").alias(NAME, "estimated_downloads"),
            "country_downloads",
        )
        .filter(
            F.col("estimated_downloads")
            >= 0.75 * min_share * F.col("country_downloads")
        )
    )
