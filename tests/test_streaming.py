"""Streaming results do not depend on arrival order, batch boundaries or restarts."""

import random
import re

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from downbeat.operators.packages import build_package_dimension
from downbeat.plans import streams_sql
from downbeat.plans.snapshot import Snapshot
from downbeat.session import scoped_settings
from downbeat.sources.logs import DOWNLOADS, REQUESTS, UPLOADS
from downbeat.streaming import downloads, ingest, monitoring, site, uploads
from downbeat.weeks import WeekRange
from tests import example
from tests.support import (
    append_file,
    assert_matches_sql,
    at,
    data_dir,
    day,
    make_download,
    explain_plan,
    make_request,
    collect_sorted_rows,
    make_staged_uploads,
    make_upload,
)

NUM_BATCHES = 3
SQL_BY_JOB = {
    downloads.WeeklyDownloadsStream: streams_sql.STREAM_WEEKLY_DOWNLOADS,
    downloads.WeeklyMetricsStream: streams_sql.STREAM_WEEKLY_METRICS,
    downloads.RollingDownloadsStream: streams_sql.STREAM_ROLLING_DOWNLOADS,
    downloads.MilestonesStream: streams_sql.STREAM_DOWNLOAD_MILESTONES,
    uploads.PackageDimensionStream: streams_sql.STREAM_PACKAGE_DIMENSION,
    uploads.ReleaseDownloadsStream: streams_sql.STREAM_RELEASE_DOWNLOADS,
    monitoring.SourceGapsStream: streams_sql.STREAM_SOURCE_GAPS,
    site.UsageCountsStream: streams_sql.STREAM_USAGE_COUNTS,
    site.VisitsStream: streams_sql.STREAM_VISIT_SESSIONS,
}


def get_random_batch(source, part: int):
    """One of the random parts of a small table. Downloads are limited to a year, to write fewer week folders."""
    table = pq.read_table(source.path(data_dir("sf0.001")))
    if source is DOWNLOADS:
        table = table.filter(
            pc.field("timestamp").is_null()
            | (pc.field("timestamp") >= at("2024-06-01"))
        )
    return table.take(
        random.Random(5).sample(range(table.num_rows), table.num_rows)[
            part::NUM_BATCHES
        ]
    )


@pytest.mark.parametrize("job_type", SQL_BY_JOB, ids=lambda job_type: job_type.__name__)
def test_shuffled_arrival_with_restarts_and_a_replayed_batch(
    spark, tmp_path, monkeypatch, job_type
):
    fixed_inputs = []
    if job_type is downloads.WeeklyMetricsStream:
        append_file(tmp_path, UPLOADS, pq.read_table(UPLOADS.path(data_dir("sf0.001"))))
        fixed_inputs.append(Snapshot(spark, str(tmp_path)).packages)
    store = job_type.store

    def store_then_crash(*args):
        store(*args)
        raise InterruptedError("stopped before the batch was committed")

    def catch_up():
        return job_type(spark, f"{tmp_path}/job", *fixed_inputs).catch_up(str(tmp_path))

    for part in range(NUM_BATCHES):
        for source in job_type.sources:
            append_file(tmp_path, source, get_random_batch(source, part))
        if part == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped before"
            ):
                patch.setattr(job_type, "store", store_then_crash)
                catch_up()
        else:
            result = catch_up()
    assert assert_matches_sql(result, SQL_BY_JOB[job_type], tmp_path) > 0


def ingest_batch(job, folder, source, rows):
    append_file(folder, source, rows)
    return collect_sorted_rows(job.catch_up(str(folder)))


@pytest.mark.parametrize(
    ("job_type", "final_count"),
    [(downloads.WeeklyDownloadsStream, 2), (downloads.OnTimeWeeksStream, 1)],
)
def test_a_week_closes_three_hours_after_its_end_and_only_one_job_repairs_it(
    spark, tmp_path, job_type, final_count
):
    job = job_type(spark, f"{tmp_path}/job")
    week = day("2024-01-01")
    assert (
        ingest_batch(
            job,
            tmp_path,
            DOWNLOADS,
            [
                make_download(None, "2024-01-01"),
                make_download("b", "2024-01-08 02:59:59"),
            ],
        )
        == []
    )
    assert ingest_batch(
        job, tmp_path, DOWNLOADS, [make_download("b", "2024-01-08 03:00")]
    ) == [(None, week, 1)]
    assert ingest_batch(
        job, tmp_path, DOWNLOADS, [make_download(None, "2024-01-07")]
    ) == [(None, week, final_count)]


@pytest.mark.parametrize(
    ("now", "future"), [(None, "2999-01-07"), (at("2024-02-01"), "2024-03-04")]
)
def test_a_postdated_row_costs_no_other_and_every_missed_row_is_recorded(
    spark, tmp_path, now, future
):
    job = downloads.OnTimeWeeksStream(spark, f"{tmp_path}/job", now)
    ingest_batch(
        job,
        tmp_path,
        DOWNLOADS,
        [
            make_download("a", time)
            for time in ("2024-01-01", future, "1960-01-04", None)
        ],
    )
    ingest_batch(
        job,
        tmp_path,
        DOWNLOADS,
        [
            make_download("a", time)
            for time in ("2024-01-02", "2024-01-09", "2024-01-16")
        ],
    )
    delivered = ingest_batch(
        job, tmp_path, DOWNLOADS, [make_download("a", "2024-01-10")] * 2
    )

    assert delivered == [("a", day("2024-01-01"), 2), ("a", day("2024-01-08"), 1)]
    assert collect_sorted_rows(job.missed_weeks()) == [
        (day("1960-01-04"), 1),
        (day("2024-01-08"), 2),
        (day(future), 1),
    ]


def test_metrics_resumed_with_other_packages_equal_the_batch_result(spark, tmp_path):
    def resume(uploads, arrivals):
        job = downloads.WeeklyMetricsStream(
            spark,
            f"{tmp_path}/job",
            build_package_dimension(make_staged_uploads(spark, uploads)),
        )
        return ingest_batch(job, tmp_path, DOWNLOADS, arrivals)

    # Later, gamma becomes known, beta's first upload moves and my-pkg is withdrawn.
    resume(
        [*example.UPLOADS[:4], make_upload("my-pkg", "1", "2024-01-01")],
        example.DOWNLOADS[:5] + example.DOWNLOADS[6:],
    )
    assert resume(example.UPLOADS, example.DOWNLOADS[5:6]) == example.METRICS


def test_the_landed_log_keeps_every_row_and_a_load_opens_only_its_months(
    spark, tmp_path
):
    first = [
        make_download("a", "2024-01-31 23:59:59.999999", details={"ci": True})
    ] * 2 + [make_download("a", "2024-04-01")]
    late = [
        make_download("b", "2024-02-01"),
        make_download(None, "2024-01-01"),
        make_download("a", None),
    ]
    for rows in (first, late, []):
        stored = ingest_batch(
            ingest.DownloadLogStream(spark, f"{tmp_path}/landed"),
            tmp_path,
            DOWNLOADS,
            rows,
        )
    weekly = Snapshot(spark, f"{tmp_path}/landed").weekly(
        WeekRange.covering("2024-01-31", "2024-01-31")
    )

    assert [row[:8] for row in stored] == collect_sorted_rows(
        DOWNLOADS.read(spark, str(tmp_path))
    )
    assert [row[8] for row in stored] == [row[0] and row[0].date() for row in stored]
    assert collect_sorted_rows(weekly) == [
        ("a", day("2024-01-29"), 2),
        ("b", day("2024-01-29"), 1),
    ]
    assert re.search(
        r"PartitionFilters: .*>= 2024-01-01.*<= 2024-02-04", explain_plan(weekly)
    )


@pytest.mark.parametrize(("split_size", "files_per_task"), [("1g", 4), ("16m", 2)])
def test_a_longer_backlog_lands_in_more_tasks_not_larger_ones(
    spark, tmp_path, split_size, files_per_task
):
    # Each file counts as 8 MB, and the number of cores asks for no further tasks.
    settings = {
        "spark.sql.files.openCostInBytes": "8m",
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.maxPartitionBytes": split_size,
    }
    job = ingest.DownloadLogStream(spark, f"{tmp_path}/landed")
    for backlog in (4, 12):
        for _ in range(backlog):
            append_file(tmp_path, DOWNLOADS, [make_download("a", "2024-01-01")])
        with scoped_settings(spark, settings):
            before = spark.conf.getAll
            stored = job.catch_up(str(tmp_path))
            assert spark.conf.getAll == before and stored.sparkSession is spark

    rows_per_file = collect_sorted_rows(
        stored.groupBy("_metadata.file_path").count(), "count"
    )
    assert rows_per_file == [(files_per_task,)] * (16 // files_per_task)


def test_a_task_lands_every_row_of_more_months_than_it_keeps_open(spark, tmp_path):
    rows = [
        make_download("a", f"{2000 + year}-01-01")
        for year in range(3 * ingest.OPEN_MONTHS)
    ] + [make_download("a", None)]
    stored = ingest_batch(
        ingest.DownloadLogStream(spark, f"{tmp_path}/landed"),
        tmp_path,
        DOWNLOADS,
        rows * 3,
    )

    assert [row[:8] for row in stored] == collect_sorted_rows(
        DOWNLOADS.read(spark, str(tmp_path))
    )
    assert [row[9] for row in stored] == [row[0] and row[0].date() for row in stored]


def test_release_downloads_read_only_the_spans_that_a_batch_reaches(
    spark, tmp_path, monkeypatch
):
    opened, read_folders = [], uploads.read_folders
    monkeypatch.setattr(
        uploads,
        "read_folders",
        lambda *args: opened.append(len(args[2])) or read_folders(*args),
    )
    for year in range(2016, 2021):
        append_file(
            tmp_path, UPLOADS, [make_upload("a", "1", f"{year}-06-01", path=str(year))]
        )
        fetches = [
            make_download("a", f"{year}-06-02", url=f"/packages/{path}")
            for path in (year, "old")
        ]
        append_file(tmp_path, DOWNLOADS, fetches)
    job = uploads.ReleaseDownloadsStream(spark, f"{tmp_path}/job")
    job.catch_up(str(tmp_path), files_per_batch=1)
    opened.clear()
    far_apart = [
        make_upload("a", "1", time, path="old") for time in ("2016-06-01", "2025-01-01")
    ]
    totals = ingest_batch(job, tmp_path, UPLOADS, far_apart)

    assert [(row[0], row[2]) for row in totals] == [
        (str(path), 1) for path in (*range(2016, 2021), "old")
    ]
    assert max(opened) == 2 < len(list(tmp_path.glob("job/journal/span=*")))


def test_late_downloads_correct_later_totals_and_origins(spark, tmp_path):
    packages = build_package_dimension(make_staged_uploads(spark, example.UPLOADS))
    job = downloads.WeeklyMetricsStream(spark, f"{tmp_path}/job", packages)
    assert ingest_batch(job, tmp_path, DOWNLOADS, [make_download("alpha", None)]) == []
    ingest_batch(
        job,
        tmp_path,
        DOWNLOADS,
        [row for row in example.DOWNLOADS if row["timestamp"] != at("2024-01-08")],
    )
    assert (
        ingest_batch(job, tmp_path, DOWNLOADS, [make_download("gamma", "2024-01-08")])
        == example.METRICS
    )
    after = ingest_batch(job, tmp_path, DOWNLOADS, [make_download(None, "2023-12-25")])
    assert (
        after[0] == ("alpha", day("2024-01-01"), 2, 2, day("2023-12-25"), 2)
        and after[3:] == example.METRICS[3:]
    )
    assert ingest_batch(job, tmp_path, DOWNLOADS, [make_download(None, "0001-01-01")])[
        0
    ][4] == day("2023-05-29")


def test_an_upload_may_arrive_after_its_downloads_and_again_later(spark, tmp_path):
    job = uploads.ReleaseDownloadsStream(spark, f"{tmp_path}/job")
    file = make_upload("a", "1", "2024-01-02", path="a.whl")
    times = [
        "2024-01-01 23:59:59.999999",
        "2024-01-02",
        "2024-01-04 23:59:59.999999",
        "2024-01-05",
    ]
    append_file(tmp_path, UPLOADS, [])
    assert (
        ingest_batch(
            job,
            tmp_path,
            DOWNLOADS,
            [make_download(None, time, url="/packages/a.whl") for time in times],
        )
        == []
    )
    for _ in range(2):
        assert ingest_batch(job, tmp_path, UPLOADS, [file]) == [
            ("a.whl", at("2024-01-02"), 2, at("2024-01-02"))
        ]


def test_a_late_request_joins_two_visits(spark, tmp_path):
    job = site.VisitsStream(spark, f"{tmp_path}/job")
    first, middle, last = (
        make_request(number, when=f"2024-01-01 {time}", visitor_id=7)
        for number, time in enumerate(["10:00", "10:30", "11:00"])
    )
    assert len(ingest_batch(job, tmp_path, REQUESTS, [first, last])) == 2
    visits = ingest_batch(job, tmp_path, REQUESTS, [middle, first])
    assert visits == [(7, at("2024-01-01 10:00"), at("2024-01-01 11:00"), 3, 0, 0, 3)]


def test_visits_grow_at_both_ends_and_inside_without_rewriting_earlier_ones(
    spark, tmp_path
):
    job = site.VisitsStream(spark, f"{tmp_path}/job")
    numbers = iter(range(100))

    def visit(*times):
        return ingest_batch(
            job,
            tmp_path,
            REQUESTS,
            [make_request(next(numbers), when=time, visitor_id=7) for time in times],
        )

    visit("2020-01-01", "2024-01-01 10:00", "2024-01-01 10:30", "2024-01-01 11:00")
    visits = visit(
        "2024-01-01 09:30",
        "2024-01-01 10:01",
        "2024-01-01 11:30",
        "2024-01-01 12:00:00.000001",
    )
    assert [row[1:4] for row in visits] == [
        (at("2020-01-01"), at("2020-01-01"), 1),
        (at("2024-01-01 09:30"), at("2024-01-01 11:30"), 6),
        (at("2024-01-01 12:00:00.000001"), at("2024-01-01 12:00:00.000001"), 1),
    ]
    written = pq.read_table(max(tmp_path.glob("job/visits/*-changes-*")))
    assert sorted(written["requests"].drop_null().to_pylist()) == [1, 6]

    plan = explain_plan(
        job._within_reach(spark.sql("select 7L as visitor_id, 1000L as last_slot"))
    )
    pushed = re.findall("PushedFilters: .*", plan)
    assert len(pushed) == plan.count("ReadSchema") > 0
    assert all("GreaterThanOrEqual(last_slot,999)" in filters for filters in pushed)
