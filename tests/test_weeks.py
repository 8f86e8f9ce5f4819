"""Test validation of job date arguments and their conversion to week ranges."""

from datetime import datetime, timedelta, timezone

import pytest

from downbeat.weeks import WeekRange, monday_of, parse_date
from tests.support import at, day

NOW = at("2025-06-18 12:00")


@pytest.mark.parametrize(
    "text",
    [
        "",
        "-",
        "2024-02-30",
        "2024-1-2",
        "20240102",
        " 2024-01-02",
        "2024-01-02\n",
        None,
    ],
)
def test_parse_date_rejects_malformed_dates(text):
    with pytest.raises(ValueError, match="not a date"):
        parse_date(text)


def test_weeks_start_on_monday_in_utc():
    assert monday_of("2024-12-06") == monday_of("2024-12-02") == day("2024-12-02")
    assert monday_of(
        datetime(2024, 12, 2, 1, tzinfo=timezone(timedelta(hours=2)))
    ) == day("2024-11-25")


@pytest.mark.parametrize(
    ("start", "end", "first", "last"),
    [
        (None, None, "2025-06-09", "2025-06-09"),
        ("2025-05-01", None, "2025-04-28", "2025-06-09"),
        (None, "2025-06-22", "2025-06-09", "2025-06-16"),
        ("2025-06-05", "2025-06-03", "2025-06-02", "2025-06-02"),
    ],
)
def test_load_dates_default_to_last_week_and_truncate_to_monday(
    start, end, first, last
):
    assert WeekRange.for_load(start, end, NOW) == WeekRange(day(first), day(last))


@pytest.mark.parametrize(
    ("start", "end"),
    [("2025-06-09", "2025-06-08"), (None, "2025-06-23"), ("2025-06-16", None)],
)
def test_load_rejects_reversed_and_future_ranges(start, end):
    with pytest.raises(ValueError, match="end week"):
        WeekRange.for_load(start, end, NOW)


def test_sync_includes_partial_first_week_and_publish_excludes_it():
    assert WeekRange.covering("2024-01-17", "2024-01-23") == WeekRange(
        day("2024-01-15"), day("2024-01-22")
    )
    assert WeekRange.starting_between("2024-01-17", "2024-01-23") == WeekRange(
        day("2024-01-22"), day("2024-01-22")
    )
    assert day("2024-01-15") not in WeekRange.starting_between(
        "2024-01-16", "2024-01-18"
    )


@pytest.mark.parametrize("resolve", [WeekRange.covering, WeekRange.starting_between])
def test_sync_and_publish_reject_reversed_dates_within_same_week(resolve):
    with pytest.raises(ValueError, match="before start date"):
        resolve("2024-01-18", "2024-01-16")


def test_finished_by_covers_completed_weeks_with_optional_lookback():
    completed_weeks = WeekRange.finished_by(NOW)
    assert (
        day("1970-01-05") in completed_weeks
        and day("2025-06-09") in completed_weeks
        and day("2025-06-16") not in completed_weeks
    )
    assert WeekRange.finished_by(NOW, 52).first == day("2024-06-17")
