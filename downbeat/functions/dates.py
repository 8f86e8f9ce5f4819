"""UTC date and time expressions.

Buckets are computed from epoch seconds. This keeps them in UTC regardless of the session time zone
and avoids a time zone lookup on every row of the download log.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from downbeat.weeks import DATE_PATTERN, ONE_WEEK, WeekRange, as_utc, start_of_day

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
# 1970-01-01 was a Thursday, three days after Monday.
EPOCH_WEEKDAY = 3


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are interpreted as UTC, not local time."""
    return F.lit(as_utc(dt))


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def day_of(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def week_of(timestamp: Column | str) -> Column:
    """Return the Monday on or before a timestamp's UTC date."""
    week_index = F.floor(
        (F.unix_seconds(timestamp) + EPOCH_WEEKDAY * SECONDS_PER_DAY)
        / (7 * SECONDS_PER_DAY)
    )
    return F.date_from_unix_date((week_index * 7 - EPOCH_WEEKDAY).cast("int"))


def month_of(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(day_of(timestamp), "month")


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week")


def weeks_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of weeks between two Mondays."""
    return F.floor(F.datediff(end, start) / 7)


def week_sequence(start: Column | str, end: Column | str) -> Column:
    """Return an array of Mondays from `start` to `end`, inclusive."""
    return F.sequence(start, end, F.expr("interval 7 days"))


def date_in_weeks(date_col: str, weeks: WeekRange) -> Column:
    """Build a predicate for dates within a week range. Supports partition pruning."""
    predicate = F.col(date_col).isNotNull()
    if weeks.first:
        predicate &= F.col(date_col) >= weeks.first
    if weeks.last:
        predicate &= F.col(date_col) <= F.date_add(F.lit(weeks.last), 6)
    return predicate


def month_overlaps_weeks(month_col: str, weeks: WeekRange) -> Column:
    """Build a predicate for months, given by start date, that overlap a week range. Supports partition pruning."""
    return date_in_weeks(
        month_col, WeekRange(weeks.first and weeks.first.replace(day=1), weeks.last)
    )


def timestamp_in_weeks(timestamp: str, weeks: WeekRange) -> Column:
    """Build a predicate for timestamps within a week range. Supports predicate pushdown."""
    predicate = F.col(timestamp).isNotNull()
    if weeks.first:
        predicate &= F.col(timestamp) >= start_of_day(weeks.first)
    if weeks.last:
        predicate &= F.col(timestamp) < start_of_day(weeks.last + ONE_WEEK)
    return predicate


def whole_seconds(timestamp: Column | str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return F.timestamp_seconds(F.unix_seconds(timestamp))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact difference between two timestamps in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a fixed number of seconds to a timestamp, unaffected by daylight saving time."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def utc_wall_clock(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC wall-clock time as a `timestamp_ntz`."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )


def iso_instant(timestamp: Column | str) -> Column:
    """Format a timestamp as an ISO 8601 UTC string, such as 2024-01-02T03:04:05Z."""
    utc_string = utc_wall_clock(whole_seconds(timestamp)).cast("string")
    return F.concat(F.translate(utc_string, " ", "T"), F.lit("Z"))


def parse_strict_date(text: Column) -> Column:
    """Parse `text` as a strict YYYY-MM-DD date, returning null if it is invalid."""
    return F.when(text.rlike(rf"\A(?!0000){DATE_PATTERN}\z"), text.try_cast("date"))
