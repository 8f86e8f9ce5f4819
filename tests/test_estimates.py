"""Test that sketches stay within their error bounds and models beat simple baselines on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from downbeat.columns import COUNTRY, DOWNLOADED_AT, NAME, URL
from downbeat.models import adoption, build_servers, growth, shifts, suggestions
from downbeat.operators import sketches
from downbeat.operators.requests import resolve_chart_requests
from downbeat.plans import estimates
from downbeat.plans.site_sql import CHART_REQUESTS
from downbeat.plans.snapshot import Snapshot
from downbeat.plans.snapshot_sql import DOWNLOADS, METRICS, SERIES
from downbeat.sources.logs import REQUESTS
from tests.support import (
    at,
    data_dir,
    day,
    make_download,
    frame,
    make_request,
    collect_sorted_rows,
    collect_sql_rows,
    make_staged_downloads,
)

SERIES_SCHEMA = "package_name string, week date, downloads bigint"


@pytest.fixture(params=["sf0.01", "sf0.1"])
def tables(request):
    return data_dir(request.param)


def test_distinct_counts_are_within_five_percent(spark, tables):
    measures = f"count(*) as n, count(distinct package_name) as names, count(distinct url) as files from ({DOWNLOADS})"
    exact = collect_sql_rows(
        f"""select 'week', week, {measures} group by week
        union all select 'quarter', date_trunc('quarter', week)::date, {measures} group by 2
        union all select 'all', min(week), {measures}""",
        tables,
    )
    for estimate, expected in zip(
        collect_sorted_rows(estimates.approx_active_packages(spark, tables)),
        exact,
        strict=True,
    ):
        assert estimate[:3] == expected[:3] and estimate[3:] == pytest.approx(
            expected[3:], rel=0.05, abs=3
        )


def test_quantile_rank_error_is_within_half_a_percent(spark, tables):
    exact = collect_sql_rows(
        f"select week, list(downloads order by downloads) from ({SERIES}) group by week",
        tables,
    )
    result = collect_sorted_rows(estimates.approx_download_quantiles(spark, tables))
    for (week, count, *approx_quantiles), (expected_week, values) in zip(
        result, exact, strict=True
    ):
        assert (week, count) == (expected_week, len(values))
        for value, quantile in zip(approx_quantiles, (0.5, 0.9, 0.99), strict=True):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert value in values[max(min_rank - 1, 0) : max_rank]


def test_top_packages_by_country_include_all_heavy_hitters(spark, tables):
    exact = collect_sql_rows(
        f"""select coalesce(country_code, 'unknown') as country, package_name, count(*) as n,
        (sum(n) over (partition by country))::bigint from ({DOWNLOADS}) group by 1, 2""",
        tables,
    )
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            estimates.approx_top_packages_by_country(spark, tables)
        )
    }
    for country, name, count, total in exact:
        if (country, name) in heavy_hitters:
            assert count >= 0.005 * total
            assert heavy_hitters.pop((country, name)) == (
                pytest.approx(count, abs=0.005 * total),
                total,
            )
        else:
            assert count < 0.01 * total
    assert not heavy_hitters


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    bucket = F.pmod(F.hash("id"), F.lit(1000))
    name = (
        F.when(bucket < 330, "giant")
        .when(bucket < 341, "")
        .when(bucket < 345, "minor")
        .otherwise(F.hex("id"))
    )
    downloads_df = spark.range(400_000, numPartitions=16).withColumns(
        {
            NAME: name,
            URL: F.hex("id"),
            COUNTRY: F.lit("NA"),
            DOWNLOADED_AT: F.lit(at("2024-01-01")),
        }
    )
    counts = dict(collect_sorted_rows(downloads_df.groupBy(NAME).count()))
    assert collect_sorted_rows(
        sketches.estimate_top_packages_by_country(downloads_df)
    ) == [
        ("NA", heavy_hitter, pytest.approx(counts[heavy_hitter], abs=400), 400_000)
        for heavy_hitter in ("", "giant")
    ]
    active_df = sketches.active_packages(
        sketches.summarize_activity(downloads_df)
    ).filter("grain = 'all'")
    assert collect_sorted_rows(active_df, "active_packages", "active_files") == [
        pytest.approx((len(counts), 400_000), rel=0.03)
    ]


def test_forecast_beats_naive_baseline(spark, tables):
    counts = {row[:2]: row[2] for row in collect_sql_rows(SERIES, tables)}
    active_packages = sorted(
        {name for name, week in counts if day("2024-04-22") <= week < day("2025-04-21")}
    )
    weeks = [day("2025-04-21") + timedelta(weeks=offset) for offset in range(8)]
    rows = collect_sorted_rows(estimates.forecast_weekly_downloads(spark, tables))

    assert [(*row[:2], *row[3:]) for row in rows] == [
        (
            name,
            week,
            counts.get((name, day("2025-04-14")), 0),
            counts.get((name, week), 0),
        )
        for name in active_packages
        for week in weeks
    ]
    forecast, naive, actual = np.log1p([row[2:] for row in rows]).T
    assert forecast.min() >= 0 and np.sum((forecast - actual) ** 2) <= 0.8 * np.sum(
        (naive - actual) ** 2
    )


def test_forecast_does_not_leak_future_data(spark):
    series_df = Snapshot(spark, data_dir("sf0.001")).series()
    start = day("2025-04-21")
    with_holdout, without_holdout = (
        [row[2] for row in collect_sorted_rows(growth.forecast_downloads(df, start))]
        for df in (series_df, series_df.filter(F.col("week") < start))
    )
    assert with_holdout == pytest.approx(without_holdout)


def test_forecast_is_constant_with_one_week_of_history(spark):
    series_df = frame(spark, SERIES_SCHEMA, [("new", day("2024-01-01"), 40)])
    forecast_df = growth.forecast_downloads(series_df, day("2024-01-08"), 2)
    assert collect_sorted_rows(forecast_df, "forecast") == [(pytest.approx(40),)] * 2


def test_adoption_clusters_explain_at_least_forty_percent_of_variance(spark, tables):
    quarterly_shares = ", ".join(
        f"sum(if((age - 1) // 13 = {quarter}, downloads, 0)) / sum(downloads)"
        for quarter in range(8)
    )
    exact = collect_sql_rows(
        f"""select package_name, sum(downloads)::bigint as total, [{quarterly_shares}]
        from (select *, weeks_since_first_distribution as age from ({METRICS}))
        where first_distribution_week <= '2023-06-19' and age <= 104 group by 1 having total >= 10""",
        tables,
    )
    rows = collect_sorted_rows(estimates.cluster_adoption_curves(spark, tables))
    assert [row[:3] for row in rows] == exact

    curves = np.array([row[2] for row in rows])
    labels = np.array([row[3] for row in rows])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([curves[labels == label].mean(axis=0) for label in range(4)])
    assert np.sum((curves - centroids[labels]) ** 2) <= 0.6 * np.sum(
        (curves - curves.mean(axis=0)) ** 2
    )


@pytest.mark.parametrize(
    "curves", [[], [[1.0, 0.0]], [[1.0, 0.0], [0.0, 1.0], [1.0, 0.0]]]
)
def test_fewer_curves_than_clusters(spark, curves):
    curves_df = frame(spark, "place int, curve array<double>", list(enumerate(curves)))
    assert [
        row[2] for row in collect_sorted_rows(adoption.cluster_curves(curves_df))
    ] == [int(curve[1]) for curve in curves]


def test_recommendations_beat_popularity_baseline(spark, tables):
    selections = collect_sql_rows(
        f"select requested_at < '2025-05-01', list_distinct(names) from ({CHART_REQUESTS})",
        tables,
    )
    request_counts = Counter(
        name for is_train, names in selections if is_train for name in names
    )
    holdout = [
        names for is_train, names in selections if not is_train and len(names) <= 10
    ]
    holdout_pairs = {
        pair
        for names in holdout
        for pair in permutations(request_counts.keys() & names, 2)
    }
    popular_names = sorted(
        request_counts, key=lambda name: (-request_counts[name], name)
    )
    recommended = defaultdict(dict)
    for name, rank, recommendation, score in collect_sorted_rows(
        estimates.recommend_comparisons(spark, tables)
    ):
        assert rank == len(recommended[name]) + 1 and score <= min(
            recommended[name].values(), default=math.inf
        )
        recommended[name][recommendation] = score

    assert all(
        len(recommended[name].keys() - {name}) == 5 for name in request_counts
    ) and len(recommended) == len(request_counts)
    baseline_hits = sum(
        other in [candidate for candidate in popular_names[:6] if candidate != name][:5]
        for name, other in holdout_pairs
    )
    assert (
        sum(other in recommended[name] for name, other in holdout_pairs)
        >= 1.5 * baseline_hits
    )


def test_recommendations_match_brute_force_pairwise_scoring(spark):
    rng = np.random.default_rng(5)
    names = [f"p{i:03}" for i in range(200)]
    visits = [
        (1, names[:60]),
        (1, names[40:120]),
        (None, names[100:160]),
        (2, names[150:160]),
    ]
    visits += [(3, names[160:]), *[(3, names[-1:])] * 9]
    visits += [
        (4 + i % 9, list(map(str, rng.choice(names[:150], 4, replace=False))))
        for i in range(20)
    ]
    requests = [
        make_request(
            i, "packages=" + "&packages=".join(selection), visitor_id=visitor_id
        )
        for i, (visitor_id, selection) in enumerate(visits)
    ]

    pair_weights = defaultdict(Counter)
    request_counts = Counter(name for _, selection in visits for name in selection)
    for visitor_id, selection in visits:
        for pair in permutations(selection, 2):
            pair_weights[pair][visitor_id] = max(
                pair_weights[pair][visitor_id], round(1e7 / (len(selection) - 1))
            )
    popular_names = sorted(
        request_counts, key=lambda name: (-request_counts[name], name)
    )[:6]
    popularity_bonus = {
        name: round(1e7 * suggestions.POPULARITY_WEIGHT / rank)
        for rank, name in enumerate(popular_names, 1)
    }
    expected = []
    for name in names:
        ranked = sorted(
            (-pair_weights[name, other].total() - popularity_bonus.get(other, 0), other)
            for other in names
            if other != name
        )
        expected += [
            (name, rank, other, -score / 1e7)
            for rank, (score, other) in enumerate(ranked[:5], 1)
        ]

    requests_df = resolve_chart_requests(frame(spark, REQUESTS.schema, requests))
    assert (
        collect_sorted_rows(suggestions.recommend_comparisons(requests_df)) == expected
    )


def test_recommends_all_other_packages_when_candidates_are_few(spark):
    requests = [
        make_request(1, "packages=a&packages=c"),
        make_request(2, "packages=b"),
        make_request(3, "packages=b"),
    ]
    requests_df = frame(spark, REQUESTS.schema, requests)
    result = suggestions.recommend_comparisons(resolve_chart_requests(requests_df))
    assert ["".join(map(str, row[:3])) for row in collect_sorted_rows(result)] == [
        "a1c",
        "a2b",
        "b1a",
        "b2c",
        "c1a",
        "c2b",
    ]


def test_ci_traffic_model_beats_base_rate(spark, tables):
    ((base_rate, holdout_count),) = collect_sql_rows(
        """select avg(details.ci::int) filter (timestamp < '2025-01-01'), count(*) filter (timestamp >= '2025-01-01')
        from file_downloads""",
        tables,
    )
    profiles = collect_sorted_rows(estimates.estimate_ci_traffic(spark, tables))
    labelled, positives, unlabelled, ci_probability = np.array(
        [row[4:] for row in profiles]
    ).T

    def log_loss(probability):
        return -np.sum(
            positives * np.log(probability)
            + (labelled - positives) * np.log(1 - probability)
        )

    assert labelled.sum() + unlabelled.sum() == holdout_count
    assert (
        0 < ci_probability.min()
        and ci_probability.max() < 1
        and log_loss(ci_probability) <= 0.8 * log_loss(base_rate)
    )


def test_ci_traffic_probability_is_one_half_without_training_data(spark):
    downloads_df = make_staged_downloads(spark, [make_download(None, "2024-02-01")])
    result = build_servers.estimate_ci_traffic(downloads_df, at("2024-01-01"))
    assert collect_sorted_rows(result) == [
        ("unknown", "unknown", "unknown", "unknown", 0, 0, 1, 0.5)
    ]


@pytest.mark.parametrize(
    ("outage_weeks", "surviving_share"), [(2, 0), (9, 0), (9, 0.01)]
)
def test_detects_injected_shifts_and_ignores_transient_events(
    spark, outage_weeks, surviving_share
):
    weeks = np.arange(160)
    start = day("2021-01-04")
    rng = np.random.default_rng(17)
    # Traffic across all packages grows, doubles at week 50, dips for two holidays and has an outage.
    global_trend = 1.01**weeks * np.where(weeks >= 50, 2, 1)
    global_trend[[51, 103]] *= 0.5
    global_trend[120 : 120 + outage_weeks] *= surviving_share
    package_trends = {f"steady-{i}": np.full(160, 5.0 * 1.3**i) for i in range(25)} | {
        "giant-jumps": np.where(weeks >= 80, 3e6, 1e6),
        "drops": np.where(weeks >= 90, 20, 100),
        "drops-before-the-doubling": np.where(weeks >= 42, 400, 1000),
        "takes-off": 100 * 1.05 ** np.maximum(weeks - 85, 0),
        "spikes": np.where(np.isin(weeks, [30, 70, 71, 72, 140]), 3000, 100),
        "grows-steadily": 20 * 1.03**weeks,
        "rarely-fetched": np.full(160, 0.2),
    }
    rows = [
        (name, start + timedelta(weeks=week), int(count))
        for name, trend in package_trends.items()
        for week, count in enumerate(
            rng.poisson(trend * global_trend * rng.lognormal(0, 0.08, 160))
        )
        if count
    ]
    shifts_df = shifts.detect_trend_shifts(
        frame(spark, SERIES_SCHEMA, rows), start + timedelta(weeks=160)
    )
    assert [
        (row[0], (row[1] - start).days / 7, *row[2:5])
        for row in collect_sorted_rows(shifts_df)
    ] == [
        ("drops", 90, "level", "down", pytest.approx(0.2, rel=0.2)),
        ("drops-before-the-doubling", 42, "level", "down", pytest.approx(0.4, rel=0.2)),
        ("giant-jumps", 80, "level", "up", pytest.approx(3, rel=0.2)),
        (
            "takes-off",
            pytest.approx(85, abs=4),
            "slope",
            "up",
            pytest.approx(1.05**26, rel=0.3),
        ),
    ]


@pytest.mark.parametrize("large", [1, 2, 3, 30])
def test_shift_detection_ignores_global_traffic_doubling(spark, large):
    start = day("2022-01-03")
    rng = np.random.default_rng(large)
    download_rates = [*rng.uniform(0.2, 2, 300), *[500] * large]
    rows = [
        (str(package), start + timedelta(weeks=week), int(count))
        for package, rate in enumerate(download_rates)
        for week, count in enumerate(rng.poisson(rate * np.repeat([1, 2], 50)))
        if count
    ]
    assert (
        collect_sorted_rows(
            shifts.detect_trend_shifts(
                frame(spark, SERIES_SCHEMA, rows), start + timedelta(weeks=100)
            )
        )
        == []
    )


def test_trend_and_proxy_queries_detect_low_volume_shift_in_raw_data(answer):
    start = day("2023-07-17")
    rng = np.random.default_rng(1)
    counts = {f"steady-{rate}": rng.poisson(rate, 100) for rate in range(1, 16)}
    counts["small"] = [1, 0, 0, 0, 0] * 10 + [4, 5] * 25
    proxy_rows = [
        (start + timedelta(weeks=week), name, n)
        for name, series in counts.items()
        for week, n in enumerate(series)
    ]
    downloads = [
        make_download(name, str(date)) for date, name, n in proxy_rows for _ in range(n)
    ]

    trend_shifts = answer("detect_trend_shifts", file_downloads=downloads)
    assert [row[:4] for row in trend_shifts] == [
        ("small", start + timedelta(weeks=50), "level", "up")
    ]
    proxy_shifts = answer(
        "detect_proxy_shifts",
        daily_downloads=[*proxy_rows, (None, "a", 1), (start, None, 1)],
    )
    assert [row[:5] for row in proxy_shifts] == [row[:5] for row in trend_shifts]
