"""Growth rates and forecasts computed from `weekly_series` output.

Both models use ln(1 + downloads). Weeks with no downloads are 0 on that scale and do not contribute to
any sum, so the sparse series needs no gap filling.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downbeat.columns import NAME
from downbeat.functions.dates import date_in_weeks, weeks_between
from downbeat.session import materialize
from downbeat.weeks import WeekRange, monday_of

# Candidate half-lives for exponential smoothing, in weeks.
HALF_LIVES = (0.5, 1, 2, 4, 8, 16)
ACTIVE_WITHIN_WEEKS = 52


def fit_growth_trends(
    series_df: DataFrame, today: date, n_weeks: int = 52, min_active_weeks: int = 8
) -> DataFrame:
    """Fit a least-squares exponential trend to each package's last `n_weeks` complete weeks.

    `fitted_level` is the fitted value of 1 + downloads in the final week.
    """
    period = WeekRange.finished_by(today, n_weeks)
    midpoint = (n_weeks - 1) / 2
    centred_week = weeks_between(F.lit(period.first), "week") - midpoint
    slope = F.sum(centred_week * F.log1p("downloads")) / sum(
        (week - midpoint) ** 2 for week in range(n_weeks)
    )
    mean = F.sum(F.log1p("downloads")) / n_weeks
    return (
        series_df.filter(date_in_weeks("week", period))
        .groupBy(NAME)
        .agg(
            F.count("*").alias("active_weeks"),
            F.exp(slope).alias("weekly_growth_factor"),
            F.exp(mean + slope * midpoint).alias("fitted_level"),
        )
        .filter(F.col("active_weeks") >= min_active_weeks)
    )


def _smoothed_levels(cutoff_offset: int) -> Column:
    """Aggregate a package's weeks before `cutoff_offset` into one exponentially weighted mean per half-life.

    Weights are normalised over the weeks since the first download, so a new package's level is not
    biased downward by the weeks before it existed.
    """
    lag = F.when(F.col("offset") < cutoff_offset, cutoff_offset - 1 - F.col("offset"))
    decays = [0.5 ** (1 / half_life) for half_life in HALF_LIVES]
    return F.array(
        *(
            F.sum(F.pow(decay, lag) * F.log1p("downloads"))
            * (1 - decay)
            / (1 - F.pow(decay, F.max(lag) + 1))
            for decay in decays
        )
    )


def forecast_downloads(
    series_df: DataFrame, start_date: date, horizon: int = 8
) -> DataFrame:
    """Forecast `horizon` weeks of downloads from the week of `start_date` for each recently active package.

    Uses exponential smoothing with the half-life that minimises backtest error across all packages over
    the `horizon` weeks before `start_date`. Later weeks are used only to report `actual_downloads`,
    alongside `naive_downloads`, a baseline that repeats the last observed week.
    """
    first_week = F.lit(monday_of(start_date))
    offset = F.col("offset")
    count_entry = F.when(offset >= -1, F.struct(offset, "downloads"))
    history_df = materialize(
        series_df.withColumn("offset", weeks_between(first_week, "week").cast("int"))
        .filter(offset < horizon)
        .groupBy(NAME)
        .agg(
            _smoothed_levels(0).alias("levels"),
            _smoothed_levels(-horizon).alias("trial_levels"),
            (
                F.sum(
                    F.when(
                        offset.between(-horizon, -1), F.log1p("downloads")
                    ).otherwise(0)
                )
                / horizon
            ).alias("outcome"),
            F.bool_or(offset.between(-ACTIVE_WITHIN_WEEKS, -1)).alias("active"),
            # At most horizon + 1 entries per package.
            F.map_from_entries(F.collect_list(count_entry)).alias("counts"),
        )
        .filter("active")
    )
    errors_df = (
        history_df.select(
            "outcome", F.posexplode("trial_levels").alias("choice", "level")
        )
        .groupBy("choice")
        .agg(F.sum(F.pow(F.col("level") - F.col("outcome"), 2)).alias("error"))
    )
    best_half_life_idx = errors_df.agg(F.min_by("choice", "error")).scalar()
    level = F.col("levels")[F.coalesce(best_half_life_idx, F.lit(len(HALF_LIVES) // 2))]
    return history_df.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.lit(horizon - 1)))
    ).select(
        NAME,
        F.date_add(first_week, offset * 7).alias("week"),
        F.expm1(level).alias("forecast"),
        F.coalesce(F.try_element_at("counts", F.lit(-1)), F.lit(0)).alias(
            "naive_downloads"
        ),
        F.coalesce(F.try_element_at("counts", offset), F.lit(0)).alias(
            "actual_downloads"
        ),
    )
