"""Parse job arguments into calendar weeks. A week starts on Monday at 00:00 UTC and is identified by that date."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

ONE_WEEK = timedelta(weeks=1)
DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

DateArgument = str | date | None


def parse_date(value: DateArgument) -> date:
    """Convert a date, a datetime (in UTC) or a strict YYYY-MM-DD string to a date."""
    if isinstance(value, datetime):
        return as_utc(value).date()
    if isinstance(value, date):
        return value
    if not isinstance(value, str) or not re.fullmatch(DATE_PATTERN, value):
        raise ValueError(f"{value!r} is not a date written as YYYY-MM-DD")
    try:
        return date.fromisoformat(value)
    except ValueError:
        raise ValueError(f"{value!r} is not a date in the calendar") from None


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def start_of_day(day: date) -> datetime:
    """Return 00:00 UTC on `day`."""
    return datetime.combine(day, time.min, UTC)


def monday_of(day: DateArgument) -> date:
    """Return the Monday on or before a date or datetime."""
    parsed = parse_date(day)
    return parsed - timedelta(days=parsed.weekday())


def _parse_date_range(start: DateArgument, end: DateArgument) -> tuple[date, date]:
    start_date = parse_date(start)
    end_date = parse_date(end)
    if end_date < start_date:
        raise ValueError(f"end date {end_date} is before start date {start_date}")
    return start_date, end_date


@dataclass(frozen=True)
class WeekRange:
    """An inclusive range of weeks from `first` to `last`. A bound of None leaves that side unbounded."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def for_load(
        cls, start: DateArgument, end: DateArgument, now: datetime
    ) -> WeekRange:
        """Resolve the weeks to load. Both bounds default to last week; the current, incomplete week is allowed."""
        current_week = monday_of(now)
        start_week, end_week = (
            current_week - ONE_WEEK if day is None else monday_of(day)
            for day in (start, end)
        )
        if end_week < start_week:
            raise ValueError(f"end week {end_week} is before start week {start_week}")
        if end_week > current_week:
            raise ValueError(
                f"end week {end_week} is after the current week {current_week}"
            )
        return cls(start_week, end_week)

    @classmethod
    def covering(cls, start: DateArgument, end: DateArgument) -> WeekRange:
        """Return the weeks that overlap the dates from `start` to `end`, inclusive."""
        start_date, end_date = _parse_date_range(start, end)
        return cls(monday_of(start_date), monday_of(end_date))

    @classmethod
    def starting_between(cls, start: DateArgument, end: DateArgument) -> WeekRange:
        """Return the weeks whose Monday falls between `start` and `end`, inclusive."""
        start_date, end_date = _parse_date_range(start, end)
        return cls(monday_of(start_date + timedelta(days=6)), monday_of(end_date))

    @classmethod
    def finished_by(cls, day: DateArgument, num_weeks: int | None = None) -> WeekRange:
        """Return the last `num_weeks` complete weeks as of `day`, or all of them if `num_weeks` is None."""
        current_week = monday_of(day)
        return cls(
            None if num_weeks is None else current_week - num_weeks * ONE_WEEK,
            current_week - ONE_WEEK,
        )

    def __contains__(self, week: date) -> bool:
        return (self.first or week) <= week <= (self.last or week)

    def __str__(self) -> str:
        return f"weeks from {self.first or 'the first'} to {self.last or 'the last'}"


ALL_WEEKS = WeekRange()
