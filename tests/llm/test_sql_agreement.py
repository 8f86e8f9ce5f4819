"""Test that corpus queries match their SQL equivalents on the shared tables with edge-case texts appended."""

import pyarrow.parquet as pq
import pytest

from downbeat.llm import queries, queries_sql
from downbeat.llm.corpus import BENCHMARK, DOCUMENTS
from tests.llm.support import EDGE_CASE_DOCUMENTS, prose, words
from tests.support import append_file, assert_matches_sql, data_dir

BENCHMARK_WORDS = words(14, "item")
# Synthetic cases: a short benchmark item, a quoted item with an inserted word, a repeated passage, and a spam host.
BENCHMARK_ITEMS = [None, "", "École one", " ".join(BENCHMARK_WORDS)]
TEXTS = [text for _, text in EDGE_CASE_DOCUMENTS] + [
    "(École, ONE)",
    " ".join([*BENCHMARK_WORDS[:7], "um", *BENCHMARK_WORDS[7:]]),
    prose(9, 1) * 5,
]
SPAM_TEXTS = [f"# buy {i} $$$" for i in range(60)]


@pytest.fixture(scope="module")
def tables(tmp_path_factory, pytestconfig):
    input_dir = tmp_path_factory.mktemp("corpus")
    for source in (DOCUMENTS, BENCHMARK):
        append_file(
            input_dir,
            source,
            pq.read_table(source.path(data_dir(pytestconfig.getoption("tables")))),
        )
    extra_rows = [{"text": text} for text in TEXTS] + [
        {"text": text, "source": "junk"} for text in SPAM_TEXTS
    ]
    append_file(
        input_dir,
        DOCUMENTS,
        [row | {"doc_id": -i} for i, row in enumerate(extra_rows, 1)],
    )
    append_file(
        input_dir, BENCHMARK, [(-i, text) for i, text in enumerate(BENCHMARK_ITEMS, 1)]
    )
    return str(input_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.host_quality_verdicts, queries_sql.HOST_QUALITY_VERDICTS),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
    ],
    ids=["near_duplicate_groups", "host_quality_verdicts", "benchmark_contamination"],
)
def test_query_matches_sql(spark, tables, query, sql):
    assert assert_matches_sql(
        query(spark, tables), sql, tables, (DOCUMENTS, BENCHMARK)
    ) > len(TEXTS) + len(SPAM_TEXTS)
