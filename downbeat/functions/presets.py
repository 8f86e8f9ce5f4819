"""Time range presets for charts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from downbeat.functions.dates import week_start

# Preset names as they appear in page URLs, mapped to their lookback in months.
PRESET_MONTHS = {
    "1month": 1,
    "3months": 3,
    "6months": 6,
    "1year": 12,
    "2years": 24,
    "5years": 60,
}
ALL_TIME = "allTime"
CUMULATIVE = "allTimeCumulative"
CUMULATIVE_BY_AGE = "allTimeCumulativeAlignTimeline"
PRESETS = (*PRESET_MONTHS, ALL_TIME, CUMULATIVE, CUMULATIVE_BY_AGE)
DEFAULT_PRESET = "3months"
ALL_TIME_START = date(2016, 1, 1)


def validate_preset(preset: str) -> str:
    """Return `preset`, or raise ValueError if it is unknown."""
    if preset not in PRESETS:
        raise ValueError(
            f"unknown time range {preset!r}; choose from {', '.join(PRESETS)}"
        )
    return preset


def preset_start_week(preset: Column, today: Column) -> Column:
    """Return the first week of a valid preset's range as of `today`."""
    lookback_months = F.map_from_arrays(
        F.lit(list(PRESET_MONTHS)), F.lit(list(PRESET_MONTHS.values()))
    )
    start = F.add_months(today, -F.try_element_at(lookback_months, preset))
    return week_start(F.coalesce(start, F.lit(ALL_TIME_START)))
