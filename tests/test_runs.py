"""Test job run audits against hand-computed results. January 2024 starts on a Monday."""

from tests.support import at, day, make_download

WEEKS = [day(f"2024-01-{date:02}") for date in (1, 8, 15, 22, 29)]


def run(run_id, start, end, started_at="2024-01-24", job="load", entity=None):
    return run_id, job, entity, start, end, at(started_at)


# Week 1 is fully loaded, week 2 is last loaded while still in progress, and week 3 is never loaded.
LOADS = [
    run(1, "2024-01-01", "2024-01-08", "2024-01-09"),
    run(2, "2024-01-08", "2024-01-08", "2024-01-10"),
]
LOADS += [
    run(3, "2024-01-15", "2024-01-15", job="publish"),
    run(4, "2024-01-22", "2024-01-22", "2024-01-29"),
]
DOWNLOADS = [
    make_download("a", f"2024-01-{date}")
    for date in ("02", "09 23:59:59.999999", "10", "16", "23", "30")
]
DOWNLOADS += [
    make_download(None, "2024-01-09"),
    make_download("b", "2024-01-11"),
    make_download("a", None),
]


def test_each_run_gets_first_matching_status(answer):
    cases = [
        (("Load", None, None, None), "bad_job", None, None),
        (("sync", None, "x", None), "bad_entity", None, None),
        (("sync", "packages", "x", None), "ok", None, None),
        (("sync", "all", None, "2024-01-02"), "bad_date", None, None),
        (("load", None, "2023-02-29", None), "bad_date", None, None),
        (("load", None, " 2024-01-01", None), "bad_date", None, None),
        (("sync", "downloads", "2024-01-04", "2024-01-03"), "reversed", None, None),
        (("load", None, "2024-01-04", "2024-01-03"), "ok", WEEKS[0], WEEKS[0]),
        (("load", None, "2024-01-22", None), "reversed", None, None),
        (("load", None, None, "2024-01-28"), "ok", WEEKS[2], WEEKS[3]),
        (("load", None, None, "2024-01-29"), "future", None, None),
        (("publish", None, "2024-01-02", "2024-01-29"), "ok", WEEKS[1], WEEKS[4]),
        (("publish", None, "2024-01-02", "2024-01-07"), "ok", None, None),
    ]
    runs = [(run_id, *case[0], at("2024-01-24")) for run_id, case in enumerate(cases)]
    assert [row[2:] for row in answer("validate_job_runs", job_runs=runs)] == [
        case[1:] for case in cases
    ]


def test_run_weeks_include_end_week_and_break_ties_by_highest_run_id(answer):
    runs = [
        run(1, "2024-01-03", "2024-01-15", "2024-01-21 23:59:59.999999"),
        run(4, "x", None),
    ]
    runs += [run(run_id, "2024-01-21", "2024-01-21", "2024-01-22") for run_id in (2, 3)]
    assert answer(
        "expand_run_weeks",
        job_runs=[*runs, run(5, "2024-01-01", "2024-01-01", job="publish")],
    ) == [
        (1, WEEKS[0], "load", False, True),
        (1, WEEKS[1], "load", False, True),
        (1, WEEKS[2], "load", True, False),
        (2, WEEKS[2], "load", False, False),
        (3, WEEKS[2], "load", False, True),
        (5, WEEKS[0], "publish", False, True),
    ]


def test_replayed_load_includes_only_downloads_before_run_start(answer):
    assert answer("replay_load_runs", job_runs=LOADS, file_downloads=DOWNLOADS) == [
        (None, WEEKS[1], 1, 2),
        ("a", WEEKS[0], 1, 1),
        ("a", WEEKS[1], 1, 2),
        ("a", WEEKS[3], 1, 4),
    ]


def test_partial_and_never_loaded_weeks_are_stale_after_week_ends(answer):
    assert answer(
        "find_stale_weeks",
        job_runs=LOADS,
        file_downloads=DOWNLOADS,
        today=day("2024-02-04"),
    ) == [
        (WEEKS[1], 2, 4, 2, "partial"),
        (WEEKS[2], 0, 1, 1, "never_loaded"),
    ]


def test_adjacent_stale_weeks_merge_into_one_backfill(answer):
    assert answer("plan_backfills", job_runs=LOADS, file_downloads=DOWNLOADS) == [
        (WEEKS[1], WEEKS[2], 2, 3, 5),
        (WEEKS[4], WEEKS[4], 1, 1, 1),
    ]


def test_published_week_is_stale_if_any_file_predates_latest_load(answer):
    files = [
        ("01/a.parquet", "09"),
        ("08/a.parquet", "09 23:59:59.999999"),
        ("08/b.parquet", "30"),
    ]
    files += [
        ("22/a.PARQUET", "30"),
        ("22/_temporary/a.parquet", "30"),
        ("15/a.parquet", "30"),
    ]
    prefix = "store://open-data/weekly-downloads/week=2024-01-"
    objects = [(prefix + path, 5, at(f"2024-01-{ts}")) for path, ts in files]
    assert answer("audit_published_weeks", job_runs=LOADS, bucket_objects=objects) == [
        (WEEKS[0], at("2024-01-09"), 1, 5, at("2024-01-09"), "ok"),
        (WEEKS[1], at("2024-01-10"), 2, 10, at("2024-01-09 23:59:59.999999"), "stale"),
        (WEEKS[3], at("2024-01-29"), 0, 0, None, "missing"),
    ]
