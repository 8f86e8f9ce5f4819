"""Test request log queries and package relationship queries against hand-computed results."""

from urllib.parse import urlencode

from tests import example
from tests.support import day, make_download, make_request, make_upload

TABLES = {"file_downloads": example.DOWNLOADS, "distribution_metadata": example.UPLOADS}


def chart(log_id, names, preset="3months", **columns):
    return make_request(
        log_id,
        urlencode({"packages": names, "time_range": preset}, doseq=True),
        **columns,
    )


def test_chart_weeks_and_shares_are_computed_per_request(answer):
    requests = [
        chart(1, ["alpha", "BETA", "beta", "unknown"], "1month", when="2024-02-21")
    ] * 2
    requests += [
        chart(2, ["alpha"], when="2024-01-21 23:59:59.999999"),
        chart(3, []),
        chart(4, ["alpha"], "never"),
    ]
    assert answer("answer_chart_requests", web_requests=requests, **TABLES) == [
        (1, "alpha", day("2024-01-15"), 3, 0.75, 5, 3),
        (1, "alpha", day("2024-01-29"), 1, 1.0, 6, 5),
        (1, "beta", day("2024-01-15"), 1, 0.25, 1, 2),
        (1, "beta", day("2024-01-22"), 2, 1.0, 3, 3),
        (2, "alpha", day("2024-01-01"), 2, 1.0, 2, 1),
    ]


def test_batch_results_match_single_comparisons_for_every_preset(answer):
    start_weeks = {
        "1month": "2023-12-25",
        "3months": "2023-10-30",
        "6months": "2023-07-31",
        "1year": "2023-01-30",
    }
    start_weeks |= {
        "2years": "2022-01-31",
        "5years": "2019-01-28",
        "allTime": "2015-12-28",
    }
    boundary_downloads = [
        make_download("alpha", date) for date in [*start_weeks.values(), "2015-12-27"]
    ]
    tables = TABLES | {"file_downloads": example.DOWNLOADS + boundary_downloads}
    names = ["alpha", "beta"]
    requests = [
        chart(log_id, names, preset) for log_id, preset in enumerate(start_weeks)
    ]
    batch_rows = answer("answer_chart_requests", web_requests=requests, **tables)
    for log_id, (preset, start_week) in enumerate(start_weeks.items()):
        expected = answer(
            "compare_packages",
            names=names,
            time_range=preset,
            today=day("2024-01-31"),
            **tables,
        )
        assert [
            row[1:] for row in batch_rows if row[0] == log_id
        ] == expected and expected[0][1] == day(start_week)


def test_setting_change_generates_updated_chart_link(answer):
    query_string = "packages=A+b*~&packages=%C3%A9&show_percentage=on"
    requests = [
        make_request(1, query_string, hx_trigger="time-range", time_range="1year"),
        make_request(2, query_string, hx_trigger="show-percentage"),
        make_request(
            3, "packages=a", hx_trigger="show-percentage", show_percentage="on"
        ),
        *[make_request(4, hx_trigger="time-range")] * 2,
        make_request(5, query_string, hx_trigger="Time-Range"),
        make_request(6, query_string, hx_trigger="time-range", time_range="never"),
        make_request(7, query_string, "/embed", hx_trigger="time-range"),
        make_request(8, query_string),
    ]
    assert answer("chart_setting_links", web_requests=requests) == [
        (
            1,
            ["a b*~", "é"],
            "1year",
            True,
            "?packages=a+b%2A~&packages=%C3%A9&time_range=1year&show_percentage=on",
        ),
        (
            2,
            ["a b*~", "é"],
            "3months",
            False,
            "?packages=a+b%2A~&packages=%C3%A9&time_range=3months",
        ),
        (3, ["a"], "3months", False, "?packages=a&time_range=3months"),
        (4, [], "3months", False, "/"),
    ]


def test_requested_packages_are_ranked_by_visitors_then_requests_then_name(answer):
    requests = [
        chart(1, ["z", "z", "y"], visitor_id=1),
        chart(2, ["z"], visitor_id=2),
        chart(3, ["y"]),
        chart(4, ["y"]),
    ]
    requests += [
        chart(5, [f"p{i:02}" for i in range(20)], visitor_id=1),
        chart(6, ["y"], route="/embed", visitor_id=9),
    ]
    downloads = [
        make_download("z", timestamp)
        for timestamp in ("2024-01-01", "2024-01-31 23:59:59.999999", "2024-02-01")
    ]
    assert answer(
        "most_requested_packages",
        web_requests=requests + requests[:1],
        file_downloads=downloads,
    ) == [
        (day("2024-01-01"), 1, "z", 2, 2, 2),
        (day("2024-01-01"), 2, "y", 1, 3, 0),
        *((day("2024-01-01"), i + 3, f"p{i:02}", 1, 1, 0) for i in range(18)),
    ]


def test_compared_together_counts_requests_and_known_visitors_per_pair(answer):
    requests = [
        chart(1, ["b", " A", "a"], visitor_id=1),
        chart(2, ["a", "b"], route="/embed", visitor_id=1),
    ]
    requests += [chart(3, ["a", "b", "c", " "]), chart(4, ["a"], visitor_id=2)]
    assert answer("compared_together", web_requests=requests * 2) == [
        ("a", "b", 3, 1, 3 / 4),
        ("a", "c", 1, 0, 1 / 4),
        ("b", "c", 1, 0, 1 / 3),
    ]


def test_dependency_edges_use_latest_upload_and_canonical_names(answer):
    requirements = [
        " Some_.Lib[fast]>=1",
        "some-lib; extra == 'x'",
        "extras>=1",
        "tool ; extra == 'test'",
    ]
    requirements += ["my_app", ">=1", None]
    uploads = [
        make_upload("My.App", "2", "2024-01-02", requires_dist=requirements),
        make_upload("some_lib", "1", None),
    ]
    uploads += [make_upload("my.app", "3", "2024-01-01", requires_dist=["outdated"])]
    assert answer("dependency_edges", distribution_metadata=uploads) == [
        ("my-app", "extras", False, False),
        ("my-app", "some-lib", False, True),
        ("my-app", "tool", True, False),
    ]
