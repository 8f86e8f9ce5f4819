"""Changepoint detection for sustained shifts in the level or slope of a package's downloads.

For every package and week, a linear regression is fitted to ln(1 + downloads) over the surrounding year,
once with a level change at that week and once with a slope change. Several steps suppress false positives:

* Weeks in which most of the index's traffic is missing are treated as outages and excluded.
* Outliers such as spikes and holidays are clipped to a band around a rolling median.
* Index-wide effects are subtracted: each week's typical deviation from the surrounding year before the fit, and
  the typical level and slope change after it. Both are precision-weighted medians over all packages, with the
  weights capped so that no large package dominates.
* A shift must be large, statistically significant, and the highest scoring one in its window.
* Growth always flattens after a launch, so slope changes in the first half year of regular downloads are ignored.

All packages are analysed regardless of size. Window sizes are bounded by the calendar and the range of log values.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downbeat.columns import NAME
from downbeat.operators.timeseries import fill_gaps
from downbeat.session import materialize

# Weeks fitted on each side of a shift.
SIDE_WEEKS = 26
# Half-width of the rolling median window, which smooths out anomalies lasting up to this many weeks.
EXCURSION_WEEKS = 4
# Baseline weekly noise on the log scale, independent of package size.
BASE_NOISE = 0.03
# A week is an outage if index activity falls below this fraction of that year's 75th percentile.
OUTAGE_ACTIVITY = 0.4
# Normal drift between packages on the log scale. Caps each package's weight in the index-wide effect.
TYPICAL_DRIFT = 0.2
# Histogram bin width used to estimate the index-wide effect.
EFFECT_STEP = 0.01
# Minimum log level used to estimate noise, since very low counts are far from normally distributed.
SPARSE_LEVEL = 0.3


def detect_trend_shifts(
    series: DataFrame,
    today: date,
    min_factor: float = 1.5,
    min_score: float = 4.5,
    min_side_weeks: int = 10,
) -> DataFrame:
    """Detect the weeks in which a package's downloads had a sustained shift relative to the whole index.

    For `kind` 'level', `factor` is the multiplier on weekly downloads from that week on. For 'slope', it is
    the ratio to the previous trend after half a year. Either must reach `min_factor` or its inverse.
    `score` is the size of the shift in standard errors. `weekly_before` and `weekly_after` are the
    typical weekly downloads on each side, adjusted for index-wide effects.

    A shift needs `min_side_weeks` observed weeks on both sides, so none is reported that close to either end
    of a package's history. Lower it (minimum 3) for earlier but less reliable detection.
    `series` is read twice.
    """
    if not 3 <= min_side_weeks <= SIDE_WEEKS:
        raise ValueError(f"min_side_weeks must be 3 to {SIDE_WEEKS}")
    levels = _remove_common_effects(_clipped_log_levels(series, today))
    fits = materialize(_fit_shifts(levels, min_side_weeks))
    net_effect = F.col("effect") - F.col("common")
    error = F.hypot("error", "common_error")
    peak_window = (
        Window.partitionBy(NAME)
        .orderBy(F.unix_date("week"))
        .rangeBetween(-7 * SIDE_WEEKS, 7 * SIDE_WEEKS)
    )
    rank_key = F.struct("score", "week", "kind")
    return (
        # Safe to broadcast: two rows per calendar week.
        fits.join(
            F.broadcast(_estimate_common_effect(fits, "week", "kind")), ["week", "kind"]
        )
        .withColumns({"factor": F.exp(net_effect), "score": F.abs(net_effect) / error})
        .filter(
            (F.col("score") >= min_score) & (F.abs(net_effect) >= math.log(min_factor))
        )
        .withColumn("strongest", F.max(rank_key).over(peak_window))
        .filter(
            (rank_key == F.col("strongest"))
            & ~(F.col("launching") & (F.col("kind") == "slope"))
        )
        .select(
            NAME,
            "week",
            "kind",
            F.when(F.col("factor") > 1, "up").otherwise("down").alias("direction"),
            "factor",
            "weekly_before",
            "weekly_after",
            "score",
        )
    )


def _estimate_common_effect(effects: DataFrame, *keys: str) -> DataFrame:
    """Return the weighted median of `effect` across packages as `common`, with its standard error, per key."""
    weight = 1 / (F.col("error") ** 2 + TYPICAL_DRIFT**2)
    effect_bin = (F.round(F.col("effect") / EFFECT_STEP) * EFFECT_STEP).alias("effect")
    histogram = effects.groupBy(*keys, effect_bin).agg(
        F.sum(weight).alias("weight"),
        F.sum((weight * F.col("error")) ** 2).alias("noise"),
    )
    key_window = Window.partitionBy(*keys)
    reaches_median = 2 * F.sum("weight").over(key_window.orderBy("effect")) >= F.sum(
        "weight"
    ).over(key_window)
    return (
        histogram.withColumn("upper", F.when(reaches_median, F.col("effect")))
        .groupBy(*keys)
        .agg(
            F.min("upper").alias("common"),
            (F.sqrt(math.pi / 2 * F.sum("noise")) / F.sum("weight")).alias(
                "common_error"
            ),
        )
    )


def _non_outage_weeks(series: DataFrame) -> DataFrame:
    """Return the weeks without an outage. Activity is a sum of square roots, so no large package dominates it."""
    baseline = F.percentile("activity", 0.75).over(Window.partitionBy(F.year("week")))
    activity = (
        series.groupBy("week")
        .agg(F.sum(F.sqrt("downloads")).alias("activity"))
        .withColumn("good", baseline)
    )
    return activity.filter(F.col("activity") >= OUTAGE_ACTIVITY * F.col("good")).select(
        "week"
    )


def _clipped_log_levels(series: DataFrame, today: date) -> DataFrame:
    """Return each package's week index as `x` and its log downloads, clipped around the rolling median, as `y`."""
    package_window = Window.partitionBy(NAME).orderBy("week")
    samples = F.collect_list(F.log1p("downloads")).over(
        package_window.rowsBetween(-EXCURSION_WEEKS, EXCURSION_WEEKS)
    )
    median = F.col("around")[F.floor(F.size("around") / 2).cast("int")]
    tolerance = 3 * F.sqrt(_sampling_variance(median))
    clipped = F.least(
        F.greatest(F.log1p("downloads"), median - tolerance), median + tolerance
    )
    return (
        fill_gaps(series, today)
        .withColumn("x", F.row_number().over(package_window).cast("double"))
        # Safe to broadcast: one row per calendar week.
        .join(F.broadcast(_non_outage_weeks(series)), "week")
        .withColumn("around", F.sort_array(samples))
        .withColumn(
            "launching", F.count_if(median > 0).over(package_window) <= SIDE_WEEKS
        )
        .select(NAME, "week", "launching", "x", clipped.alias("y"))
    )


def _remove_common_effects(levels: DataFrame) -> DataFrame:
    """Subtract index-wide fluctuations from `y`, so they do not mask a package's own shift nearby."""
    year_window = (
        Window.partitionBy(NAME).orderBy("week").rowsBetween(-SIDE_WEEKS, SIDE_WEEKS)
    )
    baseline = F.col("usual")
    with_baseline = materialize(
        levels.withColumn("usual", F.avg("y").over(year_window))
    )
    measures = {
        "effect": F.col("y") - baseline,
        "error": F.sqrt(_sampling_variance(baseline)),
    }
    deviations = with_baseline.filter(baseline > 0).withColumns(
        {
            name: value / _log_count_sensitivity(baseline)
            for name, value in measures.items()
        }
    )
    # Safe to broadcast: one row per calendar week.
    joined = with_baseline.join(
        F.broadcast(_estimate_common_effect(deviations, "week")), "week", "left"
    )
    # Soft-threshold at two standard errors to subtract only what sampling noise cannot explain.
    shrunk_effect = F.signum("common") * F.greatest(
        F.abs("common") - 2 * F.col("common_error"), F.lit(0)
    )
    return joined.withColumn(
        "y",
        F.col("y") - F.zeroifnull(shrunk_effect) * _log_count_sensitivity(F.col("y")),
    ).select(*levels.columns)


def _log_count_sensitivity(level: Column) -> Column:
    """Approximate the mean change in ln(1 + count) per unit change in the log of the expected count."""
    return F.tanh(level)


def _sampling_variance(level: Column) -> Column:
    """Estimate the sampling variance of a count on the log scale."""
    inverse_count = F.exp(-F.greatest(level, F.lit(SPARSE_LEVEL)))
    return inverse_count * (1 - inverse_count) + BASE_NOISE**2


def _with_regression_sums(levels: DataFrame) -> DataFrame:
    """Add regression sums over the whole fit window (`all`) and its part from the current week on (`after`).

    They are differences of running totals, so their cost does not depend on the window size.
    """
    x, y = F.col("x"), F.col("y")
    terms = {"n": F.lit(1.0), "x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    window = Window.partitionBy(NAME).orderBy("week")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {
        "at_start": F.lag("total", SIDE_WEEKS + 1).over(window),
        "at_shift": F.lag("total").over(window),
        "at_end": F.coalesce(
            F.lead("total", SIDE_WEEKS - 1).over(window),
            F.last("total").over(unbounded_window),
        ),
    }

    def sum_since(boundary: str) -> Column:
        return F.struct(
            *(
                (F.col("at_end")[term] - F.zeroifnull(F.col(boundary)[term])).alias(
                    term
                )
                for term in terms
            )
        )

    return (
        levels.withColumn(
            "total",
            F.struct(
                *(F.sum(term).over(window).alias(name) for name, term in terms.items())
            ),
        )
        .withColumns(totals)
        .withColumns({"all": sum_since("at_start"), "after": sum_since("at_shift")})
    )


def _fit_shifts(levels: DataFrame, min_side_weeks: int) -> DataFrame:
    """Estimate the shift's log-scale `effect` and its standard `error` for each week and `kind`.

    The shift is modelled by the regressor u: 0 before the week, and either 1 or a ramp from then on. A column
    such as 'ux' holds the sum of that product over the fit window.
    """
    x = F.col("x")
    overall = F.col("all")
    after = F.col("after")
    step_sums = {"u": after.n, "uu": after.n, "ux": after.x, "uy": after.y}
    ramp_sums = {
        "u": (after.x - x * after.n) / SIDE_WEEKS,
        "uu": (after.xx - 2 * x * after.x + x * x * after.n) / SIDE_WEEKS**2,
        "ux": (after.xx - x * after.x) / SIDE_WEEKS,
        "uy": (after.xy - x * after.y) / SIDE_WEEKS,
    }
    regressors = [
        F.struct(
            F.lit(kind).alias("kind"),
            *(total.alias(name) for name, total in sums.items()),
        )
        for kind, sums in (("level", step_sums), ("slope", ramp_sums))
    ]
    candidates = (
        _with_regression_sums(levels)
        .filter(F.least(after.n, overall.n - after.n) >= min_side_weeks)
        .select(
            NAME,
            "week",
            "launching",
            F.expm1((overall.y - after.y) / (overall.n - after.n)).alias(
                "weekly_before"
            ),
            F.expm1(after.y / after.n).alias("weekly_after"),
            "all.*",
            F.inline(F.array(*regressors)),
        )
        # A year with no downloads has no baseline to compare against.
        .filter(F.col("y") > 0)
    )
    effect = _detrended_sum("uy") / _detrended_sum("uu")
    residual_variance = (_detrended_sum("yy") - effect * _detrended_sum("uy")) / (
        F.col("n") - 3
    )
    variance_floor = (
        sum(
            _sampling_variance(F.log1p(side))
            for side in ("weekly_before", "weekly_after")
        )
        / 2
    )
    error = F.sqrt(F.greatest(residual_variance, variance_floor) / _detrended_sum("uu"))
    sensitivity = _log_count_sensitivity(F.col("y") / F.col("n"))
    columns = (NAME, "week", "kind", "launching", "weekly_before", "weekly_after")
    return candidates.select(
        *columns,
        (effect / sensitivity).alias("effect"),
        (error / sensitivity).alias("error"),
    )


def _centred_sum(product: str) -> Column:
    """Return the sum of a product such as 'xy' after mean-centring both factors."""
    return F.col("".join(sorted(product))) - F.col(product[0]) * F.col(
        product[1]
    ) / F.col("n")


def _detrended_sum(product: str) -> Column:
    """Return the sum of a product after removing the linear trend in x from both factors."""
    return _centred_sum(product) - _centred_sum(f"{product[0]}x") * _centred_sum(
        f"{product[1]}x"
    ) / _centred_sum("xx")
