"""Test query plans for predicate pushdown, column pruning, and skew handling."""

import random
import re
from collections import Counter
from datetime import timedelta
from urllib.parse import urlencode

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from downbeat.cli import QUERIES
from downbeat.functions.dates import day_of
from downbeat.models import suggestions
from downbeat.operators import charts, graphs, releases, rivals, search, skew
from downbeat.operators.requests import resolve_chart_requests
from downbeat.plans import snapshot, trends_sql, warehouse_sql
from downbeat.plans.snapshot import Snapshot
from downbeat.session import materialize, scoped_settings
from downbeat.sources.logs import DOWNLOADS, REQUESTS, UPLOADS
from downbeat.sources.partitioned import WeeklyTable
from downbeat.sources.schemas import WEEKLY_DOWNLOADS, WEEKLY_METRICS
from downbeat.weeks import WeekRange
from tests import example
from tests.support import (
    append_file,
    assert_matches_sql,
    at,
    data_dir,
    day,
    make_download,
    frame,
    largest_task_share,
    explain_plan,
    make_request,
    collect_sorted_rows,
    count_rows_per_task,
    make_upload,
)

RESOLVED_REQUEST_SCHEMA = (
    "log_id bigint, packages array<string>, start_week date, end_week date"
)


@pytest.fixture
def wide_shuffles(spark):
    with scoped_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


def capture_return_values(monkeypatch, module, func_name: str) -> list:
    """Patch a module's function to append each return value to the returned list."""
    results, original = [], getattr(module, func_name)
    monkeypatch.setattr(
        module,
        func_name,
        lambda *args, **kwargs: results.append(original(*args, **kwargs))
        or results[-1],
    )
    return results


def explain_with_checkpoints(spark, monkeypatch, query: str) -> str:
    """Return the plans of a query's log checkpoints, followed by the plan of the query itself."""
    plans = []
    monkeypatch.setattr(
        snapshot,
        "materialize",
        lambda df: plans.append(explain_plan(df)) or materialize(df),
    )
    plans.append(explain_plan(QUERIES[query](spark, data_dir("sf0.001"))))
    return "".join(plans)


def get_log_pushed_filters(spark, monkeypatch, query: str) -> list[str]:
    """Return the pushed filters for each scan of the download log in a query."""
    return re.findall(
        r"file_downloads\.parquet\]\n(.*)",
        explain_with_checkpoints(spark, monkeypatch, query),
    )


def test_weekly_metrics_scan_download_log_once(spark, monkeypatch):
    assert len(get_log_pushed_filters(spark, monkeypatch, "build_weekly_metrics")) == 1


@pytest.mark.parametrize("query", ["compare_packages", "trend_series"])
def test_chart_queries_avoid_full_log_scan(spark, monkeypatch, query):
    name_filter, *time_filters = get_log_pushed_filters(spark, monkeypatch, query)
    assert (
        "In(project" in name_filter
        and time_filters
        and all("LessThan(timestamp" in pushed for pushed in time_filters)
    )


def test_hot_prefix_searches_prune_candidates_and_avoid_skew(
    spark, monkeypatch, wide_shuffles
):
    packages_df = frame(
        spark,
        "package_name string, package_summary string",
        [(f"py-z{i:04}", None) for i in range(8000)],
    )
    terms = [f"py-%z{i:04}" for i in range(2000)] + ["py-%z", "p%y-z"]
    log_rows = [
        make_request(log_id, route="/package-search-results", package_name=term)
        for log_id, term in enumerate(terms)
    ]
    joined_dfs = capture_return_values(monkeypatch, search, "salted_join")
    result_df = search.answer_search_requests(
        frame(spark, REQUESTS.schema, log_rows), packages_df
    )
    rows_per_task = count_rows_per_task(joined_dfs[0])

    assert result_df.filter("position > 0").count() == 2000 + 2 * 10
    assert (
        rows_per_task.total() < 60_000
        and max(rows_per_task.values()) < 0.15 * rows_per_task.total()
    )


def test_hot_chart_is_computed_once_per_batch_and_fanned_out_across_tasks(
    spark, monkeypatch, wide_shuffles
):
    query_strings = [
        "packages=alpha&packages=beta",
        "packages=beta&packages=alpha&packages=beta",
    ]
    log_rows = [
        make_request(log_id, query_strings[log_id % 2]) for log_id in range(5000)
    ] + [make_request(-1, "packages=beta")]
    monkeypatch.setattr(charts, "BUNDLE_REQUESTS", 50)
    chart_dfs = capture_return_values(monkeypatch, charts, "_draw_charts")
    resolved_df = resolve_chart_requests(frame(spark, REQUESTS.schema, log_rows))
    result_df = charts.answer_chart_requests(
        resolved_df, frame(spark, WEEKLY_METRICS, example.METRICS)
    )

    counts_df = result_df.groupBy("package", "week", charts.SHARE).agg(
        F.count("*"), F.count_distinct("log_id")
    )
    assert collect_sorted_rows(counts_df) == [
        ("alpha", day("2024-01-01"), 1.0, 5000, 5000),
        ("alpha", day("2024-01-15"), 0.75, 5000, 5000),
        ("beta", day("2024-01-15"), 1.0, 1, 1),
        ("beta", day("2024-01-15"), 0.25, 5000, 5000),
        ("beta", day("2024-01-22"), 1.0, 5001, 5001),
    ]
    assert chart_dfs[0].count() < 500 and largest_task_share(result_df) < 0.15


def test_same_packages_share_a_chart_across_date_ranges_and_partitions(
    spark, monkeypatch
):
    bounds = [("01-01", "01-22"), ("01-15", "01-29"), ("01-22", "01-29")]
    request_rows = [
        (log_id, ["beta", "alpha"], *(day(f"2024-{week}") for week in weeks))
        for log_id, weeks in enumerate(bounds)
    ]
    filler_rows = [
        (log_id, [f"p{log_id}"], *request_rows[0][2:]) for log_id in range(3, 200)
    ]
    chart_dfs = capture_return_values(monkeypatch, charts, "_draw_charts")
    resolved_df = frame(
        spark, RESOLVED_REQUEST_SCHEMA, request_rows + filler_rows
    ).repartition(8, "log_id")
    result_df = charts.answer_chart_requests(
        resolved_df, frame(spark, WEEKLY_METRICS, example.METRICS)
    )

    assert collect_sorted_rows(
        result_df, "log_id", "package", "week", charts.SHARE
    ) == [
        (0, "alpha", day("2024-01-01"), 1.0),
        (0, "alpha", day("2024-01-15"), 0.75),
        (0, "beta", day("2024-01-15"), 0.25),
        (1, "alpha", day("2024-01-15"), 0.75),
        (1, "beta", day("2024-01-15"), 0.25),
        (1, "beta", day("2024-01-22"), 1.0),
        (2, "beta", day("2024-01-22"), 1.0),
    ]
    assert chart_dfs[0].count() == 4


def test_requests_without_id_packages_or_weeks_get_no_shared_chart_rows(spark):
    start, end = day("2024-01-22"), day("2024-01-29")
    empty_cases = [(None, start, end), ([], start, end), ([None], start, end)]
    empty_cases += [
        (["beta", None], *bounds)
        for bounds in [(None, end), (start, None), (end, start), (start, start)]
    ]
    request_rows = [
        (log_id, *params)
        for log_id, params in enumerate(
            [(["beta", None, "beta"], start, end), *empty_cases]
        )
    ]
    request_rows += [
        (None, *request_rows[0][1:]),
        *((log_id, [f"p{log_id}"], start, end) for log_id in range(10, 200)),
    ]
    duplicated_df = frame(spark, RESOLVED_REQUEST_SCHEMA, request_rows * 2).coalesce(1)
    metrics_df = frame(spark, WEEKLY_METRICS, example.METRICS)

    assert (
        collect_sorted_rows(charts.answer_chart_requests(duplicated_df, metrics_df))
        == [(0, "beta", start, 2, 1.0, 3, 3)] * 2
    )
    assert charts.answer_chart_requests(
        frame(spark, RESOLVED_REQUEST_SCHEMA, []), metrics_df
    ).isEmpty()


def test_chart_requests_shuffle_metrics_once_by_package_and_once_by_chart(
    spark, wide_shuffles
):
    plan = explain_plan(QUERIES["answer_chart_requests"](spark, data_dir("sf0.001")))
    shuffle_keys = re.findall(
        r"\) Exchange\nInput .*cumulative_downloads.*\nArguments: hashpartitioning\((\w+)",
        plan,
    )
    assert shuffle_keys == ["package_name", "chart"]


def test_paths_through_hub_are_distributed_across_tasks(
    spark, monkeypatch, wide_shuffles
):
    edges = [(f"in{i}", "hub") for i in range(300)] + [
        ("hub", f"out{i}") for i in range(300)
    ]
    joined_dfs = capture_return_values(monkeypatch, graphs, "salted_join")
    task_sizes = []
    original_materialize = graphs.materialize
    monkeypatch.setattr(
        graphs,
        "materialize",
        lambda df: task_sizes.append(count_rows_per_task(joined_dfs[0]))
        or original_materialize(df),
    )
    assert (
        graphs.shortest_paths(
            frame(spark, "source string, target string", edges)
        ).count()
        == 600 + 300**2
    )
    assert (
        task_sizes[0].total() == 300**2 and max(task_sizes[0].values()) < 0.3 * 300**2
    )


def test_packages_without_dependents_share_path_computation(spark, monkeypatch, answer):
    apps = [
        make_upload(f"app{i}", "1", "2024-01-01", requires_dist=["hub"])
        for i in range(200)
    ]
    hub = make_upload(
        "hub", "1", "2024-01-01", requires_dist=[f"lib{i}" for i in range(200)]
    )
    path_dfs = capture_return_values(monkeypatch, graphs, "shortest_paths")
    downloads = [make_download(name, "2024-01-01") for name in ("app3", "app4", "hub")]
    dependents = answer(
        "transitive_dependents",
        distribution_metadata=[*apps, hub],
        file_downloads=downloads,
    )

    assert dependents[:2] == [("hub", 200, 200, 1, 2), ("lib0", 1, 201, 2, 3)]
    assert path_dfs[0].count() == 200 + 201


def test_rival_pairs_are_exact_without_exploding_crawler_selections(spark, monkeypatch):
    rng = random.Random(3)
    names = [f"p{i}" for i in range(200)]
    visits = [(0, names), (0, names[50:]), (None, names[:150])]
    visits += [
        (rng.randrange(1, 40), rng.sample(names[: rng.choice([8, 200])], 3))
        for _ in range(150)
    ]
    log_rows = [
        make_request(
            log_id, urlencode({"packages": packages}, True), visitor_id=visitor_id
        )
        for log_id, (visitor_id, packages) in enumerate(visits)
    ]
    resolved_df = resolve_chart_requests(frame(spark, REQUESTS.schema, log_rows))
    all_pairs = collect_sorted_rows(rivals.compared_together(resolved_df))
    pair_dfs = capture_return_values(monkeypatch, rivals, "shared_selections")
    for min_visitors in (2, 3):
        assert collect_sorted_rows(
            rivals.find_rival_pairs(resolved_df, min_visitors)
        ) == [pair for pair in all_pairs if pair[3] >= min_visitors]
    assert pair_dfs[0].count() <= 3 * 150 < len(all_pairs) / 40


def test_suggestion_pairs_scale_linearly_with_selection_size(spark):
    selection_df = frame(
        spark,
        "names array<string>, visitor_id bigint",
        [(sorted(map(str, range(1000))), 1)],
    )
    pairs_df = suggestions.pair_shares(
        selection_df, frame(spark, "package_name string", [("999",)]), 5
    )
    assert pairs_df.count() <= 16 * 1000
    candidates = ["0", "1", "10", "100", "101", "102", "999"]
    expected = {
        (1, name, other, 1 / 999)
        for name in map(str, range(1000))
        for other in candidates
        if name != other
    }
    assert collect_sorted_rows(pairs_df) == sorted(expected)


def test_load_prunes_columns_and_partitions_and_shuffles_once(spark, tmp_path):
    raw_df = frame(spark, DOWNLOADS.schema, example.DOWNLOADS).withColumn(
        "download_date", day_of("timestamp")
    )
    raw_df.write.partitionBy("download_date").parquet(DOWNLOADS.path(str(tmp_path)))
    series_df = Snapshot(spark, str(tmp_path)).series(
        WeekRange.covering("2024-01-03", "2024-01-03")
    )
    plan = explain_plan(series_df)

    assert "ReadSchema: struct<timestamp:timestamp,project:string>" in plan
    assert re.search(r"PartitionFilters: .*>= 2024-01-01.*<= 2024-01-07", plan)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(timestamp.*LessThan\(timestamp", plan
    )
    assert plan.count(") Exchange") == 1 and "partial_count" in plan
    assert collect_sorted_rows(series_df) == [("alpha", day("2024-01-01"), 2)]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("compare_packages", r"PushedFilters: .*In\(project"),
        (
            "build_weekly_metrics",
            r"ReadSchema: struct<name:string,version:string,upload_time:timestamp>",
        ),
        ("fit_growth_trends", r"PushedFilters: .*GreaterThanOrEqual\(timestamp"),
        ("check_source_freshness", r"PushedFilters: .*GreaterThanOrEqual\(upload_time"),
        (
            "organic_weekly_downloads",
            r"details:struct<installer:struct<name:string>,ci:boolean>>",
        ),
        ("stage_distributions", r"row_number\(\), 1, Partial"),
        ("answer_search_requests", r"row_number\(\), 10, Partial"),
        ("index_weekly_totals", r"row_number\(\), 10, Partial"),
        ("search_packages", r"TakeOrderedAndProject"),
    ],
)
def test_plans_push_down_filters_projections_and_limits(
    spark, monkeypatch, name, expected
):
    plan = explain_with_checkpoints(spark, monkeypatch, name)
    assert re.search(expected, plan)
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan)


def test_salted_join_distributes_hot_key_and_preserves_rows(spark):
    df = spark.range(6000).select(
        "id", F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id") % 500).alias("key")
    )
    lookup_df = spark.range(800).select(
        (F.col("id") % 400).alias("key"), F.col("id").alias("value")
    )
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined_df = skew.salted_join(df, lookup_df, "key", spread_by=["id"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "key")
    )
    assert largest_task_share(joined_df) < 0.15


def test_lookup_join_allows_aqe_skew_join_against_aggregate(spark):
    df = spark.range(60_000, numPartitions=8).select(
        "id", F.when(F.col("id") % 2 == 0, F.col("id")).alias("key")
    )
    thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with scoped_settings(spark, thresholds):
        joined_df = skew.lookup_join(df, df.groupBy("key").count(), "key", "left")
        assert joined_df.toArrow().num_rows == 60_000
        assert "skew=true" in explain_plan(joined_df)


@pytest.mark.parametrize(
    ("limit", "join"), [("1k", "ShuffledHashJoin"), ("1m", "BroadcastHashJoin")]
)
def test_lookup_uses_shuffle_hash_join_only_above_broadcast_threshold(
    spark, limit, join
):
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert join in explain_plan(
            skew.lookup_join(
                spark.range(5000),
                skew.hint_shuffle_hash_if_large(spark.range(5000)),
                "id",
            )
        )


def test_large_weekly_partition_is_written_by_multiple_tasks(spark, tmp_path):
    df = spark.range(50_000, numPartitions=8).select(
        F.hex("id"), F.lit(day("2024-01-01")), "id"
    )
    table = WeeklyTable(spark, str(tmp_path), WEEKLY_DOWNLOADS)
    with scoped_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    ):
        table.overwrite_partitions(df.toDF(*table.read().columns))
    assert table.files().count() > 4 and table.read().count() == 50_000


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 100_000, 100)
    filtered_rows = set(
        collect_sorted_rows(
            skew.apply_bloom_filter(spark.range(100_000), keys_df, ["id"])
        )
    )
    assert (
        filtered_rows >= set(collect_sorted_rows(keys_df)) and len(filtered_rows) < 1100
    )


def test_bucketed_running_aggregates_match_single_window(spark):
    value = F.when(F.col("id") % 7 > 2, F.hash("id") % 100)
    df = spark.range(-200, 200).select(
        "id", (F.col("id") % 3).alias("key"), value.alias("value")
    )
    window_args = (F.col("value"), ["key"], F.floor(F.col("id") / 25), ["id"])
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.select(
        "*",
        F.coalesce(F.sum("value").over(preceding_window), F.lit(0)),
        F.max("value").over(preceding_window),
    )
    assert collect_sorted_rows(
        skew.with_preceding_max(
            skew.with_preceding_sum(df, "sum", *window_args), "max", *window_args
        )
    ) == collect_sorted_rows(expected_df)


def test_running_aggregates_split_only_hot_keys(spark, wide_shuffles):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    df = spark.range(12_000).select("id", key.alias("key"))
    totals_df = skew.with_preceding_sum(
        df, "sum", F.col("id"), ["key"], F.floor(F.col("id") / 100), ["id"]
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    tasks_per_key = Counter(
        key
        for key, _ in set(
            collect_sorted_rows(
                totals_df.filter("sum >= 0").select("key", F.spark_partition_id())
            )
        )
    )

    assert collect_sorted_rows(totals_df) == collect_sorted_rows(
        df.select("*", F.coalesce(F.sum("id").over(preceding_window), F.lit(0)))
    )
    assert (
        tasks_per_key[-1] > 16
        and sum(count > 1 for count in tasks_per_key.values()) < 10
    )


def test_running_aggregates_count_duplicates_and_omit_rows_with_null_key_or_bucket(
    spark,
):
    edge_case_rows = [
        ("a", 1, 5),
        ("a", 1, 5),
        ("a", 2, None),
        ("a", 3, 1),
        ("a", None, 7),
        (None, 1, 9),
    ]
    window_args = (F.col("value"), ["key"], F.col("day"), ["day"])
    # "a" is a hot key only when the filler rows are absent.
    for filler_rows in ([], [("b", i, 1) for i in range(1000)]):
        df = frame(
            spark, "key string, day int, value int", edge_case_rows + filler_rows
        )
        totals_df = skew.with_preceding_sum(df, "sum", *window_args).filter(
            "key is distinct from 'b'"
        )
        assert collect_sorted_rows(totals_df) == [
            ("a", 1, 5, 7),
            ("a", 1, 5, 12),
            ("a", 2, None, 17),
            ("a", 3, 1, 17),
        ]
    assert skew.with_preceding_sum(df.limit(0), "sum", *window_args).isEmpty()


def test_large_selection_is_exploded_across_tasks(spark):
    names = [f"{i:03}" for i in range(400)]
    selection_df = frame(
        spark,
        "names array<string>, visitor_id bigint, requests bigint",
        [(names, 1, 1)],
    )
    pairs_df = rivals.shared_selections(selection_df)
    assert pairs_df.distinct().count() == pairs_df.count() == 400 * 399 // 2
    assert largest_task_share(pairs_df) < 1 / 3


@pytest.mark.parametrize("name", ["latest_version_share", "release_uplift"])
def test_bloom_filter_collisions_do_not_affect_results(spark, monkeypatch, name):
    monkeypatch.setattr(skew, "BITMAP_WORDS", 8)
    input_dir = data_dir("sf0.001")
    assert (
        assert_matches_sql(
            QUERIES[name](spark, input_dir),
            getattr(trends_sql, name.upper()),
            input_dir,
        )
        > 0
    )


def test_release_day_downloads_are_preaggregated(monkeypatch, answer):
    uploads = [
        make_upload("a", "1", "2024-01-01"),
        make_upload("a", "2", "2024-01-10 12:30"),
    ]
    timestamps = [
        f"2024-01-10 {hour:02}:{minute:02}"
        for hour in range(24)
        for minute in range(60)
    ]
    rows = [make_download("a", ts, file={"version": "1"}) for ts in timestamps]
    count_dfs = capture_return_values(monkeypatch, releases, "_tally")
    shares = answer(
        "latest_version_share", file_downloads=rows, distribution_metadata=uploads
    )

    assert shares == [("a", day("2024-01-08"), 1440, 750, 750 / 1440)]
    # Each release flags one 72-minute bucket, counted per timestamp. The interval after each aggregates to one row.
    assert count_dfs[0].count() == 2 * 72 + 2


def test_version_shares_group_by_one_timestamp_and_stay_within_jit_limit(
    spark, wide_shuffles
):
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        shares_df = QUERIES["latest_version_share"](spark, data_dir("sf0.001"))
        plan = explain_plan(shares_df)
        generated_code = explain_plan(shares_df, "codegen")

    assert re.search(r"Keys \[3\]: .*\nFunctions \[1\]: \[partial_count\(1\)\]", plan)
    assert "ShuffledHashJoin LeftOuter BuildRight" in plan
    # The JVM does not JIT-compile methods larger than 8,000 bytes.
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000


@pytest.mark.parametrize(
    ("name", "statements"),
    [
        ("latest_version_share", trends_sql),
        ("release_uplift", trends_sql),
        ("downloads_before_release", warehouse_sql),
    ],
)
def test_interval_aggregation_matches_sql_at_boundaries_and_with_dirty_data(
    spark, tmp_path, name, statements
):
    rng = random.Random(5)
    offsets = [
        {"days": 42},
        {"days": 14},
        {"days": 1},
        {"minutes": 72},
        {"microseconds": 1},
    ]

    def sample_boundary_timestamp() -> str:
        monday = at(rng.choice(["1969-12-29", "2024-01-15"]))
        return sum(
            (rng.choice([-1, 0, 0, 1]) * timedelta(**offset) for offset in offsets),
            monday,
        ).isoformat()

    names = ["a", "b", "", None]
    versions = [*"123456", "", None]
    uploads = [
        make_upload(
            rng.choice(names), rng.choice(versions), sample_boundary_timestamp()
        )
        for _ in range(40)
    ]
    files = [{"version": version} for version in [*versions, "unknown"]]
    rows = [
        make_download(
            rng.choice([*names, "A"]),
            sample_boundary_timestamp(),
            file=rng.choice(files),
        )
        for _ in range(20_000)
    ]
    append_file(tmp_path, UPLOADS, [*uploads, make_upload("b", "7", None)] * 2)
    append_file(
        tmp_path,
        DOWNLOADS,
        [*rows, make_download("a", None), make_download("a", "2024-01-15")],
    )
    assert (
        assert_matches_sql(
            QUERIES[name](spark, str(tmp_path)),
            getattr(statements, name.upper()),
            tmp_path,
        )
        > 0
    )
