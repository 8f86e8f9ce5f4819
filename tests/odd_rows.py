"""Edge-case rows to append to the shared test tables. All data is synthetic, including the malformed URLs."""

from urllib.parse import quote

from downbeat.sources import logs
from tests.support import at, make_download, make_request, make_upload

NAMES = [
    "",
    " padded",
    "padded",
    "padded ",
    "Ünï-CØDE",
    "ünï_cøde",
    "😀",
    "😁",
    "\uffff",
    "o'neil",
    "a\\b",
    "a\nb",
    "ab",
]
TIMESTAMPS = [
    "2024-03-10 10:30",
    "2025-03-02 23:59:59.999999",
    "2025-03-03 00:00",
    "2025-06-16 00:00",
    None,
]
STORE = "store://open-data/weekly-downloads"

UPLOADS = [
    *(
        make_upload(
            name,
            "1",
            "2025-03-03 00:00",
            path=f"odd/{index}",
            size=index - 2,
            filename=f"{name}.whl",
            summary=name,
        )
        | {"keywords": f"odd, ROWS\tplanted,{name}"}
        | {"requires_dist": [" Padded>=1", "ab; extra == 'x'", None, "(", name]}
        for index, name in enumerate(NAMES)
    ),
    make_upload("ab", "2", "2025-03-03 00:00", summary="x" * 40_000, path="odd/12"),
    make_upload("ab", "1", "2025-03-04 00:00:00.000001", path="odd/12"),
    make_upload(
        "ab", "1", "2025-03-04 00:00:00.000002", filename="twice", classifiers=[]
    ),
    make_upload(
        "ab", "1", "2025-03-04 00:00:00.000003", filename="twice", classifiers=[]
    ),
    make_upload("ab", "1", "2025-03-04 00:00:00.000003", filename="twice"),
    make_upload("long", "1", "1969-12-31 23:59:59.5", summary="é" * 40_000),
    make_upload("undated", "1", None),
    make_upload("unversioned", None, "2025-01-01 00:00"),
    make_upload(None, None, None),
]

DOWNLOADS = [
    *(
        make_download(
            name.lower(),
            timestamp,
            url=f"/packages/odd/{index}",
            file={"version": "1"},
            country_code="unknown",
        )
        for index, name in enumerate([*NAMES, "undated", "unversioned", "long"])
        for timestamp in TIMESTAMPS
    ),
    *[
        make_download(
            "😀",
            "2025-03-06 00:00",
            url="/packages/odd/6",
            details={"python": "3.1000"},
        )
    ]
    * 60,
    *(
        make_download("ab", "2025-03-17", details={"python": version})
        for version in ("03.010", " 3.9", "3.", "٣.٩", "3.9\n")
    ),
    make_download(None, "2015-11-25 00:00"),
    make_download("ab", "2025-07-01 00:00"),
    make_download(None, None),
]

QUERIES = [
    "&".join(f"packages={quote(name)}" for name in NAMES),
    "packages=%zz%41%&packages=%e2%82&packages=%ED%A0%80&p%61c%6Bages=AB&packages&packages=&Packages=no",
    "packages=+&packages=ab&packages=AB%C2%A0&time_range=&time_range=allTime&time_range=never&show_percentage=%6Fn",
    "time_range=ALLTIME&show_percentage=off&packages=ab",
    "show_percentage=true&packages=ab",
    "x=?packages=ab&packages=a=b#packages=velmoro",
    "&".join(f"packages=crawled-{index}" for index in range(150)),
]
SEARCH_TERMS = [
    "%",
    "_",
    "__%_",
    "%b",
    "a_b",
    "a\\",
    "Ü",
    "_%c_de",
    "[a-z]*",
    "%%a%%e%%",
    " AB\t",
    "😀",
    "_" * 300,
    " ",
    None,
]

REQUESTS = [
    *(
        make_request(
            10**9 + 10 * query_index + visitor_id, query, route, "2025-03-31 23:59:59"
        )
        | {"visitor_id": visitor_id or None, "request_id": ""}
        for query_index, query in enumerate(QUERIES)
        for visitor_id, route in enumerate(
            ("/packages-graph", "/embed", "/packages-graph")
        )
    ),
    *(
        make_request(
            2 * 10**9 + 10 * term_index + route_index,
            "packages=ab",
            route,
            package_name=term,
            visitor_id=1,
        )
        for term_index, term in enumerate(SEARCH_TERMS)
        for route_index, route in enumerate(
            ("/package-search-results", "/package-search-input")
        )
    ),
    make_request(3 * 10**9, page_url=None, visitor_id=1, when="2024-01-31 00:30"),
    make_request(
        3 * 10**9 + 1,
        page_url="#?packages=ab",
        visitor_id=1,
        when="2024-01-31 01:00:00.000001",
    ),
] * 2

JOB_RUNS = [
    (10**9, "Load", None, None, None, at("2025-06-01")),
    (10**9 + 1, "load", None, "2024-01-05", "2024-01-02", at("2024-01-05")),
    (10**9 + 2, "publish", "packages", "2024-01-02", "2024-01-07", at("2025-06-01")),
    (10**9 + 3, "sync", "all", "0000-01-01", "2024-01-07", at("2025-06-01")),
    (10**9 + 4, "sync", "downloads", "2024-1-2", "2024-01-07\n", at("2025-06-01")),
    (10**9 + 5, "sync", "packages", "2024-01-09", "2024-01-01", at("2025-06-01")),
]

BUCKET_OBJECTS = [
    (f"{STORE}/{path}", 1, at("2030-01-01"))
    for path in (
        "/a.parquet",
        "a/b/c.parquet",
        "week=/week=7-.parquet",
        "week=2024-01-01/.parquet",
        "week=2024-01-01/a.parquet\n",
    )
]

EDGE_CASE_ROWS = {
    logs.DOWNLOADS: DOWNLOADS,
    logs.UPLOADS: UPLOADS,
    logs.REQUESTS: REQUESTS,
    logs.JOB_RUNS: JOB_RUNS,
    logs.BUCKET_OBJECTS: BUCKET_OBJECTS,
}
