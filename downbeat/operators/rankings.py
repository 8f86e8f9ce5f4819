"""Rankings and totals across packages, computed from a `weekly_series`.

Each week has a row for every active package, so these operators avoid sorting a whole week, or all packages,
in a single task. Several scan the series more than once, so pass a stored or materialized DataFrame.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downbeat.columns import NAME
from downbeat.functions import presets
from downbeat.functions.dates import date_in_weeks
from downbeat.operators.skew import lookup_join, with_preceding_sum
from downbeat.session import materialize
from downbeat.weeks import WeekRange, monday_of

# Number of log-scale buckets per factor of e, used to rank growth ratios.
RATIO_BUCKETS = 1024


def _get_weekly_top_packages(series: DataFrame, top_n: int) -> DataFrame:
    """Return each week's `top_n` packages by downloads, with their `rank`. The limit is pushed below the shuffle."""
    rank_window = Window.partitionBy("week").orderBy(F.desc("downloads"), NAME)
    return series.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= top_n
    )


def _sum_downloads_if(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("downloads")).otherwise(0))


def weekly_leaderboard(series: DataFrame, today: date, top_n: int = 20) -> DataFrame:
    """Rank the most downloaded packages of each completed week, with their share and previous rank.

    The previous rank can be far outside the top N, so it is computed by counting the packages that ranked
    higher that week. Only leaderboard rows are broadcast, at most `top_n` per calendar week.
    """
    series = series.filter(F.col("week") < monday_of(today))
    leaderboard = materialize(_get_weekly_top_packages(series, top_n))
    previous_week_keys = leaderboard.select(NAME, F.date_sub("week", 7).alias("week"))
    previous_downloads = series.join(
        F.broadcast(previous_week_keys), [NAME, "week"]
    ).select(
        "week",
        F.col(NAME).alias("leader"),
        F.col("downloads").alias("leader_downloads"),
    )
    ranks_at_or_above = (F.col("downloads") > F.col("leader_downloads")) | (
        (F.col("downloads") == F.col("leader_downloads"))
        & (F.col(NAME) <= F.col("leader"))
    )
    previous_ranks = (
        series.join(F.broadcast(previous_downloads), "week")
        .filter(ranks_at_or_above)
        .groupBy(F.col("leader").alias(NAME), F.date_add("week", 7).alias("week"))
        .agg(F.count("*").cast("int").alias("previous_rank"))
    )
    totals = series.groupBy("week").agg(F.sum("downloads").alias("total"))
    share = (F.col("downloads") / F.col("total")).alias("share")
    ranked = leaderboard.join(totals, "week").join(
        previous_ranks, [NAME, "week"], "left"
    )
    return ranked.select("week", "rank", NAME, "downloads", share, "previous_rank")


def trending_packages(
    series: DataFrame, today: date, num_weeks: int = 13, min_previous: int = 10
) -> DataFrame:
    """Rank packages by growth in the last `num_weeks` completed weeks over the prior period. Ties share a rank.

    `relative_growth` is normalized by the growth of the whole index, including packages below `min_previous`.
    """
    is_recent = date_in_weeks("week", WeekRange.finished_by(today, num_weeks))
    period_totals = materialize(
        series.filter(
            date_in_weeks("week", WeekRange.finished_by(today, 2 * num_weeks))
        )
        .groupBy(NAME)
        .agg(
            _sum_downloads_if(is_recent).alias("recent_downloads"),
            _sum_downloads_if(~is_recent).alias("previous_downloads"),
        )
    )
    index_ratio = period_totals.agg(
        F.try_divide(F.sum("recent_downloads"), F.sum("previous_downloads"))
    ).scalar()
    ratio = F.col("growth_ratio")
    eligible = period_totals.filter(
        F.col("previous_downloads") >= min_previous
    ).withColumn("growth_ratio", F.try_divide("recent_downloads", "previous_downloads"))
    ratio_counts = eligible.groupBy(ratio).count()
    rank_offsets = with_preceding_sum(
        ratio_counts,
        "ahead",
        F.col("count"),
        [],
        -F.floor(F.log1p(ratio) * RATIO_BUCKETS),
        [ratio.desc()],
    )
    return lookup_join(eligible, rank_offsets, "growth_ratio").select(
        NAME,
        "recent_downloads",
        "previous_downloads",
        ratio,
        F.try_divide(ratio, index_ratio).alias("relative_growth"),
        (F.col("ahead") + 1).alias("rank"),
    )


def package_range_totals(
    series: DataFrame, packages: DataFrame, today: date
) -> DataFrame:
    """Return each known package's latest version and total downloads for each preset range."""
    columns = {preset: f"downloads_{preset}" for preset in presets.PRESET_MONTHS}
    columns[presets.ALL_TIME] = "downloads_all_time"
    agg_exprs = [
        _sum_downloads_if(
            F.col("week") >= presets.preset_start_week(F.lit(preset), F.lit(today))
        ).alias(column)
        for preset, column in columns.items()
    ]
    totals = (
        series.filter(F.col("week") < monday_of(today)).groupBy(NAME).agg(*agg_exprs)
    )
    return (
        packages.select(NAME, "latest_package_version")
        .join(totals, NAME, "left")
        .fillna(0)
    )


def index_weekly_totals(series: DataFrame) -> DataFrame:
    """Aggregate the whole index by week: downloads, active and new packages, and the top ten's share."""
    totals = series.groupBy("week").agg(
        F.sum("downloads").alias("downloads"), F.count("*").alias("active_packages")
    )
    new_packages = (
        series.groupBy(NAME)
        .agg(F.min("week").alias("week"))
        .groupBy("week")
        .agg(F.count("*").alias("debuts"))
    )
    top_ten = (
        _get_weekly_top_packages(series, 10)
        .groupBy("week")
        .agg(F.sum("downloads").alias("top_ten"))
    )
    # An unpartitioned window is safe here: there is only one row per calendar week.
    cumulative_window = Window.orderBy("week")
    return (
        totals.join(top_ten, "week")
        .join(new_packages, "week", "left")
        .select(
            "week",
            "downloads",
            F.sum("downloads").over(cumulative_window).alias("cumulative_downloads"),
            "active_packages",
            F.coalesce("debuts", F.lit(0)).alias("new_packages"),
            (F.col("top_ten") / F.col("downloads")).alias("top_ten_share"),
        )
    )
