"""Test site request handling and package search."""

import json
import random
from fnmatch import fnmatchcase

from downbeat.operators import requests, search
from downbeat.sources import events, logs
from tests.support import day, frame, make_request, collect_sorted_rows

PACKAGE_SCHEMA = "package_name string, package_summary string"


def create_request_log_df(spark, rows):
    return frame(spark, logs.REQUESTS.schema, rows)


def test_parsing_keeps_duplicate_packages_and_uses_defaults_on_error(spark):
    rows = [
        make_request(
            1,
            "packages=Beta&packages=alpha&packages=beta&packages=+&time_range=1month&time_range=x",
        ),
        make_request(2, "packages=alpha&time_range=never&show_percentage=off"),
        make_request(3, "packages=alpha&show_percentage=off"),
        make_request(4, "show_percentage=&show_percentage=on#packages=alpha"),
        make_request(5, page_url=None),
    ]
    assert collect_sorted_rows(
        requests.parse_requests(create_request_log_df(spark, rows * 2))
    ) == [
        (1, ["beta", "alpha", "beta", ""], "1month", False, None),
        (2, [], "3months", False, "bad_time_range"),
        (3, [], "3months", False, "bad_show_percentage"),
        (4, [], "3months", True, None),
        (5, [], "3months", False, None),
    ]


def test_form_fields_override_url_params_except_for_embeds(spark):
    two_packages = "packages=a&packages=b&time_range=1year&show_percentage=on"
    one_package = "packages=a&show_percentage=on"
    rows = [
        make_request(1, two_packages),
        make_request(
            2, two_packages, time_range="1month", hx_trigger="show-percentage"
        ),
        make_request(
            3,
            "packages=a&packages=a",
            show_percentage="on",
            hx_trigger="show-percentage",
        ),
        make_request(4, one_package, show_percentage="on"),
        make_request(5, one_package, "/embed", time_range="never"),
        make_request(6, two_packages, time_range="never"),
        make_request(7, two_packages, show_percentage=""),
        make_request(8, two_packages, "/"),
    ]
    resolved_df = requests.resolve_chart_requests(create_request_log_df(spark, rows))
    assert collect_sorted_rows(
        resolved_df, "log_id", "time_range", "show_percentage", "start_week"
    ) == [
        (1, "1year", True, day("2023-01-30")),
        (2, "1month", False, day("2023-12-25")),
        (3, "3months", True, day("2023-10-30")),
        (4, "3months", False, day("2023-10-30")),
        (5, "3months", True, day("2023-10-30")),
    ]


def test_usage_events_are_written_as_nested_json_preserving_nulls(spark, tmp_path):
    rows = [
        make_request(
            1, "packages=beta&packages=alpha&show_percentage=on", request_id="req-123"
        ),
        make_request(2, "packages=a&packages=a&packages=+", request_id=""),
        make_request(3, "packages=a"),
        make_request(4, "packages=a", "/embed"),
        make_request(5),
    ]
    events.write_events(
        requests.build_usage_events(
            requests.resolve_chart_requests(create_request_log_df(spark, rows))
        ),
        f"{tmp_path}/out",
    )
    stored_events = [
        json.loads(line)
        for part in tmp_path.glob("out/part-*")
        for line in part.read_text().splitlines()
    ]
    stored_events.sort(
        key=lambda event: (event["log_id"], event["properties"]["package"])
    )

    assert [event["log_id"] for event in stored_events] == [1, 1, 2, 2, 3]
    assert (stored_events[0]["event"], stored_events[0]["distinct_id"]) == (
        "package_requested",
        "server",
    )
    assert stored_events[0]["properties"] == {
        "package": "alpha",
        "packages": ["alpha", "beta"],
        "time_range": "3months",
        "show_percentage": True,
        "hx_trigger": None,
        "request_id": "req-123",
        "source": "server_htmx",
    }
    first_id, repeated_id, other_id = (
        event["properties"]["request_id"] for event in stored_events[2:]
    )
    assert first_id and first_id == repeated_id != other_id


def test_candidate_gets_first_matching_rejection_reason(spark):
    attempts = [
        ("time_range=x", ""),
        ("", None),
        ("packages=nope", "NOPE"),
        ("", "my-pkg"),
        ("", "\tMy_Pkg "),
    ]
    rows = [
        make_request(
            log_id, query, "/package-list", package_name=name, http_method="POST"
        )
        for log_id, (query, name) in enumerate(attempts)
    ]
    rows.append(
        make_request(
            9, "", "/package-list", package_name="my_pkg", http_method="DELETE"
        )
    )
    outcomes_df = requests.classify_candidates(
        create_request_log_df(spark, rows),
        frame(spark, PACKAGE_SCHEMA, [("my_pkg", None)]),
    )
    assert [row[2] for row in collect_sorted_rows(outcomes_df)] == [
        "bad_request",
        "blank",
        "already_selected",
        "not_found",
        "ok",
    ]


def test_edits_update_selection_and_link(spark):
    edits = [
        ("POST", "packages=a&show_percentage=on", "É *~"),
        ("POST", "packages=a", "unknown"),
        ("DELETE", "packages=a&packages=b&packages=a", " A"),
        ("DELETE", "packages=a&packages=b&time_range=1year&show_percentage=on", "b"),
        ("DELETE", "packages=a", "a"),
        ("DELETE", "packages=a&time_range=never", "a"),
    ]
    rows = [
        make_request(
            log_id, query, "/package-list", http_method=method, package_name=name
        )
        for log_id, (method, query, name) in enumerate(edits)
    ]
    result_df = requests.apply_selection_edits(
        create_request_log_df(spark, rows),
        frame(spark, PACKAGE_SCHEMA, [("é *~", None)]),
    )
    assert collect_sorted_rows(result_df, "log_id", "link") == [
        (0, "?packages=a&packages=%C3%A9+%2A~&time_range=3months&show_percentage=on"),
        (2, "?packages=b&packages=a&time_range=3months"),
        (3, "?packages=a&time_range=1year"),
        (4, "/"),
    ]


def test_search_orders_by_name_and_returns_empty_for_blank_term(spark):
    packages_df = frame(
        spark,
        PACKAGE_SCHEMA,
        [("zeta", None), ("beta", "second"), ("alpha", "first"), ("meta", "")],
    )
    assert collect_sorted_rows(search.search_packages(packages_df, " _E", limit=2)) == [
        (1, "beta", "second"),
        (2, "meta", ""),
    ]
    assert search.search_packages(packages_df, " \t").isEmpty()


def test_oversized_search_term_returns_no_matches_without_error(spark):
    log_df = create_request_log_df(
        spark,
        [make_request(1, route=requests.SEARCH_ROUTE, package_name="%a" * 50_000)],
    )
    result_df = search.answer_search_requests(
        log_df, frame(spark, PACKAGE_SCHEMA, [("aaaa", None)])
    )
    assert collect_sorted_rows(result_df, "position", "package_name") == [(0, None)]


def test_search_request_results_match_brute_force(spark):
    rng = random.Random(3)
    names = sorted(
        {"".join(rng.choices("aab-😀", k=rng.randrange(14))) for _ in range(300)}
    )
    terms = [
        "".join(rng.choice([char] * 5 + ["_", "%", "b"]) for char in name)
        for name in names[1:]
    ]
    terms += ["%", "%_", "_" * 13, "_" * 14, "%😀😀", "\\"]
    rows = [
        make_request(log_id, route=requests.SEARCH_ROUTE, package_name=term)
        for log_id, term in enumerate(terms)
    ]

    expected = []
    for log_id, term in enumerate(terms):
        matches = [
            name
            for name in names
            if fnmatchcase(name, term.replace("_", "?").replace("%", "*") + "*")
        ][:10]
        expected += [
            (log_id, position, name) for position, name in enumerate(matches, 1)
        ] or [(log_id, 0, None)]
    packages_df = frame(spark, PACKAGE_SCHEMA, [(name, None) for name in names])
    result_df = search.answer_search_requests(
        create_request_log_df(spark, rows * 2), packages_df
    )
    assert (
        collect_sorted_rows(result_df, "log_id", "position", "package_name") == expected
    )
