"""Per-package time series. Every window is partitioned by package, so its size is bounded by the number of weeks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from downbeat.columns import AGE, NAME, ORIGIN_WEEK
from downbeat.functions.dates import week_sequence, weeks_between
from downbeat.weeks import monday_of

SPIKE_BASELINE_WEEKS = 8


def fill_gaps(series: DataFrame, today: date) -> DataFrame:
    """Return a row per package for every completed week since its first download, filling missing weeks with 0."""
    current_week = F.lit(monday_of(today))
    next_row_week = F.coalesce(
        F.lead("week").over(Window.partitionBy(NAME).orderBy("week")), current_week
    )
    return (
        series.filter(F.col("week") < current_week)
        .withColumn("until", F.date_sub(next_row_week, 7))
        .select(
            NAME,
            "downloads",
            F.posexplode(week_sequence("week", "until")).alias("offset", "week"),
        )
        .select(
            NAME,
            "week",
            F.when(F.col("offset") == 0, F.col("downloads"))
            .otherwise(0)
            .alias("downloads"),
        )
    )


def smoothed_weekly_series(series: DataFrame, today: date) -> DataFrame:
    """Return a gap-filled series with a four-week moving average, week-over-week change and year-over-year ratio."""
    window = Window.partitionBy(NAME).orderBy("week")
    return fill_gaps(series, today).withColumns(
        {
            "average_4_weeks": F.avg("downloads").over(window.rowsBetween(-3, 0)),
            "weekly_change": F.col("downloads") - F.lag("downloads").over(window),
            "year_ratio": F.try_divide(
                "downloads", F.lag("downloads", 52).over(window)
            ),
        }
    )


def download_spikes(
    series: DataFrame, today: date, factor: float = 5, min_downloads: int = 10
) -> DataFrame:
    """Return completed weeks with at least `factor` times the median downloads of the previous eight calendar weeks."""
    lookback = SPIKE_BASELINE_WEEKS
    window = Window.partitionBy(NAME).orderBy("day")
    # The series is sparse, so pad with zeros for the missing weeks.
    sorted_counts = F.concat(
        F.array_repeat(F.lit(0), lookback - F.size("earlier")), F.sort_array("earlier")
    )
    return (
        series.filter(F.col("week") < monday_of(today))
        .withColumn("day", F.unix_date("week"))
        .withColumns(
            {
                "earlier": F.collect_list("downloads").over(
                    window.rangeBetween(-7 * lookback, -7)
                ),
                "first_week": F.min("week").over(window),
            }
        )
        .filter(
            (F.col("downloads") >= min_downloads)
            & (weeks_between("first_week", "week") >= lookback)
        )
        .withColumn(
            "baseline",
            (sorted_counts[(lookback - 1) // 2] + sorted_counts[lookback // 2]) / 2,
        )
        .filter(F.col("downloads") >= factor * F.col("baseline"))
        .select(
            NAME,
            "week",
            "downloads",
            "baseline",
            F.try_divide("downloads", "baseline").alias("ratio"),
        )
    )


def release_cohort_curves(metrics: DataFrame, today: date) -> DataFrame:
    """Summarize cumulative downloads by age for each cohort of packages that started in the same year.

    The median is exact. It is computed over distinct totals weighted by frequency, and n distinct totals
    require at least n**2 / 2 downloads, so each group stays small even for a very large log.
    """
    window = Window.partitionBy(NAME).orderBy(AGE)
    row_age, age = F.col(AGE), F.col("age")
    max_age = weeks_between(ORIGIN_WEEK, F.lit(monday_of(today)))
    # Forward-fill each row up to the next row's age. Ages before the first row are filled with 0.
    age_ranges = metrics.filter(F.col(ORIGIN_WEEK).isNotNull()).withColumns(
        {
            "from_age": F.when(F.row_number().over(window) == 1, 1)
            .otherwise(row_age)
            .cast("int"),
            "to_age": F.least(F.lead(AGE).over(window) - 1, max_age).cast("int"),
        }
    )
    total = F.when(age >= row_age, F.col("cumulative_downloads")).otherwise(0)
    return (
        age_ranges.filter("from_age <= to_age")
        .withColumn("age", F.explode(F.sequence("from_age", "to_age")))
        .groupBy(F.year(ORIGIN_WEEK).alias("cohort_year"), age, total.alias("total"))
        .agg(
            F.count("*").alias("frequency"), F.count_if(age == row_age).alias("active")
        )
        .groupBy("cohort_year", age)
        .agg(
            F.sum("frequency").alias("packages"),
            F.sum("active").alias("active_packages"),
            (F.sum(F.col("total") * F.col("frequency")) / F.sum("frequency")).alias(
                "mean_cumulative"
            ),
            F.percentile("total", 0.5, F.col("frequency")).alias("median_cumulative"),
        )
    )


def find_download_milestones(totals: DataFrame) -> DataFrame:
    """Find the week in which each package's total reached each power of ten, and how many weeks that took.

    `totals` is a weekly series with `cumulative_downloads` and each package's `first_week`.
    """
    total = F.col("cumulative_downloads")
    # A total reaches a power of ten exactly when it gains a digit.
    digits, prev_digits = (
        F.length(value.cast("string")) for value in (total, total - F.col("downloads"))
    )
    return (
        totals.filter(digits > prev_digits)
        .withColumn("zeros", F.explode(F.sequence(prev_digits, digits - 1)))
        .select(
            NAME,
            F.pow(10, F.col("zeros")).cast("long").alias("milestone"),
            F.col("week").alias("reached_week"),
            total,
            (weeks_between("first_week", "week") + 1).alias("weeks_taken"),
        )
    )
