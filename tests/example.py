"""A small sample package index with expected results that can be verified by hand."""

from tests.support import at, day, make_download, make_upload

UPLOADS = [
    make_upload("Alpha", "1.0", "2023-06-01 10:00"),
    make_upload("alpha", "2.0", "2024-01-10 09:00"),
    make_upload("alpha", "1.1", "2024-01-20 08:00:00.250", summary="A backport"),
    make_upload("beta", "0.1", "2024-01-03 12:00"),
    make_upload("beta", "0.1", "2024-01-09 12:00"),
    make_upload("gamma", "1.0", "2024-01-24 00:00"),
    make_upload("my_pkg", "1.0", "2024-01-02 00:00"),
]

DOWNLOADS = [
    make_download("alpha", "2024-01-01 00:00"),
    make_download("alpha", "2024-01-07 23:59:59.999999"),
    *[make_download("alpha", "2024-01-15 12:00")] * 3,
    make_download("alpha", "2024-01-29 01:00"),
    make_download("beta", "2024-01-16 12:00"),
    *[make_download("beta", "2024-01-22 12:00")] * 2,
    make_download("gamma", "2024-01-08 00:00"),
    make_download("gamma", "2024-01-25 12:00"),
    make_download("my-pkg", "2024-01-10 12:00"),
]

NOW = at("2024-01-31 12:00")

WEEKLY = [
    ("alpha", day("2024-01-01"), 2),
    ("alpha", day("2024-01-15"), 3),
    ("alpha", day("2024-01-29"), 1),
    ("beta", day("2024-01-15"), 1),
    ("beta", day("2024-01-22"), 2),
    ("gamma", day("2024-01-08"), 1),
    ("gamma", day("2024-01-22"), 1),
    ("my-pkg", day("2024-01-08"), 1),
]

METRICS = [
    ("alpha", day("2024-01-01"), 2, 2, day("2024-01-01"), 1),
    ("alpha", day("2024-01-15"), 3, 5, day("2024-01-01"), 3),
    ("alpha", day("2024-01-29"), 1, 6, day("2024-01-01"), 5),
    ("beta", day("2024-01-15"), 1, 1, day("2024-01-08"), 2),
    ("beta", day("2024-01-22"), 2, 3, day("2024-01-08"), 3),
    ("gamma", day("2024-01-08"), 1, 1, day("2024-01-08"), 1),
    ("gamma", day("2024-01-22"), 1, 2, day("2024-01-08"), 3),
]
