"""Test download log reports against hand-computed results. The current date is fixed at Wednesday 2025-06-18."""

from collections import defaultdict
from datetime import timedelta
from itertools import product

import numpy as np
import pytest

from tests.support import at, day, make_download, make_upload

END_OF_DAY = "23:59:59.999999"
INVALID_DOWNLOADS = [make_download(None, "2025-06-09"), make_download("a", None)]


def weekly(name: str, first_week: str, counts: list[int]) -> list[dict]:
    """Build download rows with the given count for each consecutive week, starting at `first_week`."""
    weeks = (day(first_week) + timedelta(weeks=offset) for offset in range(len(counts)))
    return [
        make_download(name, str(week))
        for week, count in zip(weeks, counts)
        for _ in range(count)
    ]


def make_versioned_download(
    version: str | None, timestamp: str, name: str = "a"
) -> dict:
    return make_download(name, timestamp, file={"version": version})


@pytest.mark.parametrize(
    ("query", "settings"),
    [("build_weekly_metrics", {}), ("compare_packages", {"names": ["a"]})],
)
def test_download_with_null_name_sets_history_start(answer, query, settings):
    uploads = [make_upload("a", "1", "2020-01-01")]
    rows = [
        make_download(None, f"2025-05-25 {END_OF_DAY}"),
        make_download("a", "2025-06-09"),
    ]
    assert [
        row[-1]
        for row in answer(
            query, file_downloads=rows, distribution_metadata=uploads, **settings
        )
    ] == [4]
    assert answer(query, file_downloads=rows, **settings) == []
    assert answer(query, distribution_metadata=uploads, **settings) == []


def test_leaderboard_breaks_ties_by_name_and_reports_previous_rank_beyond_limit(answer):
    rows = [
        make_download(f"p{i:02}", "2025-06-02") for i in range(22)
    ] + INVALID_DOWNLOADS
    rows += weekly("p21", "2025-06-09", [3, 9]) + weekly(
        "paused", "2025-05-26", [1, 0, 1]
    )
    assert answer("weekly_leaderboard", file_downloads=rows) == [
        (day("2025-05-26"), 1, "paused", 1, 1.0, None),
        *((day("2025-06-02"), i + 1, f"p{i:02}", 1, 1 / 22, None) for i in range(20)),
        (day("2025-06-09"), 1, "p21", 3, 0.75, 22),
        (day("2025-06-09"), 2, "paused", 1, 0.25, None),
    ]


def test_trends_compare_two_quarters_and_equal_ratios_share_a_rank(answer):
    counts = {"a": (10, 20), "b": (11, 22), "gone": (10, 0), "small": (9, 38)}
    rows = [
        make_download("a", f"2024-12-15 {END_OF_DAY}"),
        make_download("a", "2025-06-16"),
    ]
    for name, (previous, recent) in counts.items():
        rows += [
            make_download(name, ("2024-12-16", f"2025-03-16 {END_OF_DAY}")[i % 2])
            for i in range(previous)
        ]
        rows += [
            make_download(name, ("2025-03-17", f"2025-06-15 {END_OF_DAY}")[i % 2])
            for i in range(recent)
        ]
    assert answer("trending_packages", file_downloads=rows) == [
        ("a", 20, 10, 2.0, 1.0, 1),
        ("b", 22, 11, 2.0, 1.0, 1),
        ("gone", 0, 10, 0.0, 0.0, 3),
    ]


def test_range_totals_start_on_monday_for_each_preset(answer):
    starts = "2025-06-16 2025-05-12 2025-03-17 2024-12-16 2024-06-17 2023-06-12 2020-06-15 2015-12-28".split()
    rows = [
        make_download("a", ts)
        for start in starts
        for ts in (start, f"{day(start) - timedelta(1)} {END_OF_DAY}")
    ]
    uploads = [
        make_upload("A", "2", "2020-01-01"),
        make_upload("idle", "1", "2020-01-01"),
    ]
    assert answer(
        "package_range_totals",
        file_downloads=rows + INVALID_DOWNLOADS,
        distribution_metadata=uploads,
    ) == [
        ("a", "2", 2, 4, 6, 8, 10, 12, 14),
        ("idle", "1", 0, 0, 0, 0, 0, 0, 0),
    ]


def test_index_totals_count_package_as_new_only_once(answer):
    rows = [make_download(f"p{i}", "2025-06-02") for i in range(11)] + weekly(
        "big", "2025-06-02", [5, 0, 2]
    )
    assert answer(
        "index_weekly_totals",
        file_downloads=[*rows, make_download("new", "2025-06-18"), *INVALID_DOWNLOADS],
    ) == [
        (day("2025-06-02"), 16, 16, 12, 12, 14 / 16),
        (day("2025-06-16"), 3, 19, 2, 1, 1.0),
    ]


def test_smoothed_series_fills_gaps_and_looks_back_52_weeks(answer):
    rows = weekly("a", "2024-06-03", [4, 0, 2, *[0] * 49, 6, 2, 9]) + [
        make_download("too-new", "2025-06-16")
    ]
    series = [row[2:] for row in answer("smoothed_weekly_series", file_downloads=rows)]
    assert [row[:3] for row in series[:5]] == [
        (4, 4.0, None),
        (0, 2.0, -4),
        (2, 2.0, 2),
        (0, 1.5, -2),
        (0, 0.5, 0),
    ]
    assert {row[3] for row in series[:52]} == {None}
    assert series[52:] == [(6, 1.5, 6, 1.5), (2, 2.0, -4, None)]


def test_spike_requires_eight_weeks_of_history_ten_downloads_and_five_times_median(
    answer,
):
    baseline = [1, 2, 2, 2, 4, 4, 9, 9]
    inactive = [1] + [0] * 7
    histories = {
        "at": [*baseline, 15],
        "below": [*baseline, 14],
        "woken": [*inactive, 10],
        "few": [*inactive, 9],
    }
    histories |= {"young": [*inactive[:7], 50], "unfinished": [*inactive, 0, 50]}
    rows = [
        row
        for name, counts in histories.items()
        for row in weekly(name, "2025-04-14", counts)
    ]
    assert answer("download_spikes", file_downloads=rows) == [
        ("at", day("2025-06-09"), 15, 3.0, 5.0),
        ("woken", day("2025-06-09"), 10, 0.0, None),
    ]


def test_cohorts_forward_fill_totals_for_weeks_without_downloads(answer):
    uploads = [
        make_upload("a", "1", "2025-05-26"),
        make_upload("b", "1", "2025-05-28"),
        make_upload("c", "1", "2025-06-02"),
    ]
    rows = (
        weekly("a", "2025-05-26", [1, 0, 3, 50])
        + weekly("b", "2025-06-02", [3])
        + weekly("c", "2025-06-02", [8, 6])
    )
    assert answer(
        "release_cohort_curves", file_downloads=rows, distribution_metadata=uploads
    ) == [
        (2025, 1, 3, 2, 3.0, 1.0),
        (2025, 2, 3, 2, 6.0, 3.0),
        (2025, 3, 2, 1, 3.5, 3.5),
    ]


def test_new_file_for_old_version_makes_it_latest_again(answer):
    files = [("1", "01-01"), ("1", "01-02"), ("10", "02-01"), ("9", "02-01")]
    files += [("1", "03-01 00:00:00.5"), (None, "04-01")]
    uploads = [
        make_upload(name, version, f"2024-{ts}")
        for version, ts in files
        for name in ("a", "A")
    ]
    assert answer(
        "package_history", distribution_metadata=[*uploads, make_upload("a", "5", None)]
    ) == [
        ("a", at("2024-01-01"), at("2024-02-01"), "1"),
        ("a", at("2024-02-01"), at("2024-03-01 00:00:00.5"), "9"),
        ("a", at("2024-03-01 00:00:00.5"), None, "1"),
    ]


def test_adoption_counts_calendar_weeks_and_keeps_null_versions(answer):
    rows = [
        make_versioned_download("1", f"2024-01-07 {END_OF_DAY}"),
        make_versioned_download("1", "2024-01-15"),
        make_versioned_download("2", "2024-01-15"),
    ]
    rows += [
        make_versioned_download(None, "2024-01-16"),
        make_download("a", "2024-01-17"),
    ]
    assert answer("version_adoption", file_downloads=rows) == [
        ("a", day("2024-01-01"), "1", 1, 1.0, 1),
        ("a", day("2024-01-15"), None, 2, 0.5, 1),
        ("a", day("2024-01-15"), "1", 1, 0.25, 3),
        ("a", day("2024-01-15"), "2", 1, 0.25, 1),
    ]


def test_release_becomes_latest_at_first_upload_timestamp(answer):
    files = [
        ("1", "02 12:00"),
        ("1", "10"),
        ("10", "09 12:00"),
        ("2", "09 12:00"),
        (None, "11"),
    ]
    uploads = [make_upload("A", version, f"2024-01-{ts}") for version, ts in files]
    latest = [
        make_versioned_download("1", "2024-01-02 12:00"),
        make_versioned_download("1", "2024-01-09 11:59:59.999999"),
        make_versioned_download("2", "2024-01-09 12:00"),
    ]
    outdated = [
        make_versioned_download("10", "2024-01-09 12:00"),
        make_versioned_download("1", "2024-01-12"),
        make_versioned_download(None, "2024-01-12"),
    ]
    ignored = [
        make_versioned_download("1", "2024-01-02 11:59:59.999999"),
        make_versioned_download("1", "2024-01-03", name="A"),
    ]
    rows = [*latest, *outdated, *ignored, make_versioned_download("2", "2025-01-01")]
    assert answer(
        "latest_version_share", file_downloads=rows, distribution_metadata=uploads * 2
    ) == [
        ("a", day("2024-01-01"), 1, 1, 1.0),
        ("a", day("2024-01-08"), 5, 2, 0.4),
        ("a", day("2024-12-30"), 1, 1, 1.0),
    ]


def test_uplift_windows_are_start_inclusive_and_may_overlap(answer):
    uploads = [
        make_upload("a", "1", "2024-01-15 12:00"),
        make_upload("a", "1", "2024-03-01"),
        make_upload("a", "2", "2024-01-20"),
    ]
    boundaries = [
        f"2024-01-{date} {time}"
        for date in ("01", "15", "29")
        for time in ("11:59:59.999999", "12:00")
    ]
    rows = [
        make_download("a", ts) for i, ts in enumerate(boundaries) for _ in range(2**i)
    ]
    uploads.append(make_upload("b", "1", "2010-01-01"))
    assert answer(
        "release_uplift", file_downloads=rows, distribution_metadata=uploads
    ) == [
        ("a", "1", at("2024-01-15 12:00"), 2 + 4, 8 + 16, 4.0),
        ("a", "2", at("2024-01-20"), 4 + 8, 16 + 32, 4.0),
        ("b", "1", at("2010-01-01"), 0, 0, None),
    ]


def test_python_versions_are_sorted_numerically(answer):
    versions = [
        "3.10.0rc1",
        "3.10",
        "3.9+",
        "2.7.18",
        "unknown",
        " 3.9",
        "3",
        "3.1000",
        "1000.1",
        None,
    ]
    rows = [
        make_download("a", f"2024-01-31 {END_OF_DAY}", details={"python": version})
        for version in versions
    ]
    assert answer("python_version_share", file_downloads=rows) == [
        ("a", day("2024-01-01"), 2, 7, 1, 0.25, 0.25),
        ("a", day("2024-01-01"), 3, 9, 1, 0.25, 0.5),
        ("a", day("2024-01-01"), 3, 10, 2, 0.5, 1.0),
    ]


def test_breakdown_matches_brute_force_counts_for_all_grouping_sets(answer):
    clients = list(product(["NA", "unknown", None], ["pip", None], ["Linux", ""]))
    rows, groups = [], defaultdict(list)
    for i, (country, installer, system) in enumerate(clients * 3):
        name = "abcde"[i % 5]
        ts = ("2024-02-01", f"2024-01-31 {END_OF_DAY}")[i % 7 == 0]
        details = {
            "installer": installer and {"name": installer},
            "system": {"name": system},
        }
        rows.append(make_download(name, ts, country_code=country, details=details))
        for group in product(
            (country or "unknown", None), (installer or "unknown", None), (system, None)
        ):
            groups[day(f"{ts[:7]}-01"), *group].append(name)
    actual = answer("download_breakdown", file_downloads=rows + INVALID_DOWNLOADS)
    assert len(actual) == len(groups)
    assert set(actual) == {
        (*group, len(names), len(set(names))) for group, names in groups.items()
    }


def test_mirror_classification_takes_precedence_over_ci(answer):
    clients = [
        ("mirrorbot", True),
        ("mirrorbot", None),
        ("pip", True),
        ("Mirrorbot", False),
    ]
    rows = [
        make_download(
            "a", "2025-06-17", details={"installer": {"name": name}, "ci": ci}
        )
        for name, ci in clients
    ]
    actual = answer(
        "organic_weekly_downloads",
        file_downloads=[*rows, make_download("a", "2025-06-16"), *INVALID_DOWNLOADS],
    )
    assert actual == [("a", day("2025-06-16"), 5, 2, 1, 2, 0.4)]


def test_bandwidth_deduplicates_files_by_max_positive_size(answer):
    uploads = [
        make_upload(None, None, None, path=path, size=size)
        for path, size in zip("xxxy", [5, 7, 7, 0])
    ]
    rows = [
        make_download("a", "2024-01-31", url=url)
        for url in ("/packages/x", "/packages/x", "/packages/y", "x", None)
    ]
    rows.append(make_download("a", "2024-02-01"))
    assert answer(
        "bandwidth_by_package", file_downloads=rows, distribution_metadata=uploads
    ) == [
        ("a", day("2024-01-01"), 5, 3, 14),
        ("a", day("2024-02-01"), 1, 1, 0),
    ]


def test_growth_is_a_least_squares_fit_over_all_52_weeks(answer):
    late_counts = [0] * 44 + [1, 2, 3, 4, 5, 6, 7, 8]
    histories = {
        "flat": [9, *[2] * 52, 9],
        "late": [0, *late_counts],
        "seven-weeks": [1] * 8,
    }
    slope, intercept = np.polyfit(range(52), np.log1p(late_counts), 1)
    rows = [
        row
        for name, counts in histories.items()
        for row in weekly(name, "2024-06-10", counts)
    ]
    assert answer("fit_growth_trends", file_downloads=rows) == [
        ("flat", 52, pytest.approx(1), pytest.approx(3)),
        (
            "late",
            8,
            pytest.approx(np.exp(slope)),
            pytest.approx(np.exp(intercept + 51 * slope)),
        ),
    ]


def test_staging_keeps_one_file_record_per_version(answer):
    files = [
        ("A", "2024-01-02", "b", "kept"),
        ("a", "2024-01-02", "a", "tied"),
        ("a", None, "z", "undated"),
    ]
    uploads = [
        make_upload(name, "1", ts, filename=filename, summary=summary)
        for name, ts, filename, summary in files
    ]
    uploads += [
        make_upload("a ", "1", None),
        make_upload("a", None, None),
        make_upload(None, "1", None),
        make_upload(None, "1", None),
    ]
    assert [
        row[1:4] for row in answer("stage_distributions", distribution_metadata=uploads)
    ] == [
        (None, "1", None),
        ("a", None, None),
        ("a", "1", "kept"),
        ("a ", "1", None),
    ]


def test_duplicate_uploads_distinguish_exact_duplicates_from_conflicts(answer):
    requires_values = [None, None, [], ["x", "y"], ["y", "x"]]
    uploads = [
        make_upload("a", "1", None, filename="lists", requires=requires)
        for requires in requires_values
    ]
    uploads += [
        make_upload("a", "1", f"2024-01-01 00:00:00.00000{digit}", filename="times")
        for digit in "112"
    ]
    uploads += [
        make_upload("a", "1", None, filename=name) for name in ("Lists", None, None)
    ]
    assert answer("duplicate_uploads", distribution_metadata=uploads) == [
        ("lists", 5, 4, None, None),
        (
            "times",
            3,
            2,
            at("2024-01-01 00:00:00.000001"),
            at("2024-01-01 00:00:00.000002"),
        ),
    ]


def test_download_before_first_upload_is_counted_as_impossible(answer):
    uploads = [
        make_upload("a", "1", "2024-01-10 00:00:00.9"),
        make_upload("A", "1", "2024-01-20"),
        make_upload("b", "1", None),
    ]
    timestamps = [
        f"2024-01-09 {END_OF_DAY}",
        "2024-01-10",
        f"2024-01-19 {END_OF_DAY}",
        "2024-01-20",
    ]
    rows = [make_download(name, ts) for name in "ab" for ts in timestamps]
    assert answer(
        "downloads_before_release", file_downloads=rows, distribution_metadata=uploads
    ) == [("a", at("2024-01-20"), at("2024-01-10"), at(timestamps[0]), 3, 1)]


def test_each_download_falls_in_four_sliding_windows(answer):
    first = f"2024-01-28 {END_OF_DAY}"
    last = "2024-01-29"
    windows = answer(
        "stream_rolling_downloads",
        file_downloads=[
            make_download("a", first),
            make_download("a", last),
            *INVALID_DOWNLOADS,
        ],
    )
    starts = [day("2024-01-01") + timedelta(weeks=offset) for offset in range(5)]
    assert windows == [
        ("a", start, start + timedelta(28), count, at(latest_ts))
        for start, count, latest_ts in zip(
            starts, [1, 2, 2, 2, 1], [first, last, last, last, last]
        )
    ]


def test_milestone_thresholds_are_inclusive_and_can_share_a_week(answer):
    rows = (
        weekly("a", "2024-01-01", [9, 0, 1, 89])
        + weekly("b", "2024-01-01", [101])
        + weekly("c", "2024-01-01", [9])
    )
    assert answer("stream_download_milestones", file_downloads=rows) == [
        ("a", 10, day("2024-01-15"), 10, 3),
        ("b", 10, day("2024-01-01"), 101, 1),
        ("b", 100, day("2024-01-01"), 101, 1),
    ]


def test_source_gap_must_exceed_three_hours(answer):
    rows = [
        make_download(None, f"2024-01-01 {time}")
        for time in ("00:00", "03:00", "03:00", "06:00:00.000001")
    ]
    uploads = [make_upload("a", "1", ts) for ts in ("2024-01-01", None, "2024-01-03")]
    assert answer(
        "stream_source_gaps", file_downloads=rows, distribution_metadata=uploads
    ) == [
        ("distribution_metadata", at("2024-01-01"), at("2024-01-03"), 172_800),
        (
            "file_downloads",
            at("2024-01-01 03:00"),
            at("2024-01-01 06:00:00.000001"),
            10_800,
        ),
    ]
