"""Test positional index matches against a brute-force sliding-window reference implementation."""

import hashlib
import random
import re
from collections import Counter, defaultdict

from downbeat.llm import queries
from downbeat.llm.corpus import BENCHMARK, DOCUMENTS
from downbeat.llm.decontamination import (
    build_postings,
    drop_contaminated,
    find_contamination,
    find_phrases,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import data_dir, frame, collect_sorted_rows

QUESTION = words(25, "question")
BENCHMARK_ITEMS = [
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[:12])),
    (3, "Two, words"),
    (4, None),
    (5, "?!"),
    (6, "one"),
]
BENCHMARK_ITEMS += [
    (7, "la " * 11),
    (7, "la " * 11),
    (8, "never seen anywhere"),
    (None, prose(30, "second use of the id")),
]
ROWS = [
    (
        1,
        f"{prose(20, 1)} {'-'.join(QUESTION).upper()}! {prose(5, 2)} {' '.join(QUESTION[3:13])}",
    ),
    (2, " ".join(QUESTION[:9])),
    (3, " ".join([*QUESTION[14:20], "stray", *QUESTION[20:]])),
    (4, "two words; words two; TWO_WORDS two\u00a0words"),
    (5, "la " * 5000),
    (6, "la " * 5),
    (None, f"{prose(30_000, 'long')} {' '.join(QUESTION[-10:])}"),
    *EDGE_CASE_DOCUMENTS,
]


def terms(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))


def reference_matches(rows, items):
    """Yield each document's ID, token count, matched token count and matching benchmark item IDs."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        for start in range(max(len(terms(text)) - 9, bool(terms(text)))):
            ngram_index[terms(text)[start : start + 10]].add(item_id)
    for doc_id, text in rows:
        tokens = terms(text)
        matched_positions = set()
        matched_ids = set()
        for width in set(map(len, ngram_index)):
            for start in range(len(tokens) - width + 1):
                if item_ids := ngram_index.get(tokens[start : start + width]):
                    matched_positions.update(range(start, start + width))
                    matched_ids |= item_ids
        yield doc_id, len(tokens), len(matched_positions), tuple(
            sorted(matched_ids - {None})
        )


def benchmark(spark, items):
    return with_conflicting_columns(frame(spark, BENCHMARK.schema, items))


def test_finds_exact_and_near_matches_in_edge_case_documents(spark):
    report = find_contamination(
        documents(spark, ROWS), benchmark(spark, BENCHMARK_ITEMS)
    ).collect()
    assert Counter((*row[:3], tuple(row.item_ids)) for row in report) == Counter(
        reference_matches(ROWS, BENCHMARK_ITEMS)
    )
    assert all(row.contaminated == (row.n_hit > 0) for row in report)
    assert [(row.doc_id, row.near_item_ids) for row in report if row.near_item_ids] == [
        (3, [2])
    ]


def test_matches_reference_with_long_posting_lists(spark):
    rng = random.Random(2)
    rows, items = (
        [(i, " ".join(rng.choices("abc", k=size))) for i in range(25)]
        for size in (600, 14)
    )
    report = find_contamination(
        documents(spark, rows), benchmark(spark, items), slop=0
    ).collect()
    assert Counter((*row[:3], tuple(row.item_ids)) for row in report) == Counter(
        reference_matches(rows, items)
    )


def test_slop_limits_term_displacement(spark):
    rows = [(gap, f"{'x ' * 14}rare {'x ' * gap}common common") for gap in range(5)]
    matches = find_phrases(
        build_postings(documents(spark, rows)),
        frame(spark, "phrase string", [("rare common",)]),
        2,
    )
    assert collect_sorted_rows(matches, "doc.doc_id", "start", "exact") == [
        (0, 14, True),
        (1, 14, False),
        (2, 14, False),
    ]


def test_keeps_clean_rows_that_share_an_id_with_contaminated_rows(spark):
    docs = documents(spark, ROWS)
    clean_docs = drop_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS))
    expected = [
        row
        for row, result in zip(ROWS, reference_matches(ROWS, BENCHMARK_ITEMS))
        if not result[2]
    ]
    assert clean_docs.columns == docs.columns and Counter(
        collect_sorted_rows(clean_docs, "doc_id", "text")
    ) == Counter(expected)


def test_handles_empty_inputs(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    report = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert collect_sorted_rows(report) == [(1, 2, 0, [], [], False)]


def test_query_matches_reference(spark):
    input_dir = data_dir("sf0.01")
    matches = reference_matches(
        collect_sorted_rows(DOCUMENTS.read(spark, input_dir), "doc_id", "text"),
        collect_sorted_rows(BENCHMARK.read(spark, input_dir)),
    )
    expected = [
        (
            doc_id,
            n_tokens,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_tokens, n_hit, item_ids in matches
    ]
    assert any(row[-1] for row in expected)
    assert [
        row[:6]
        for row in collect_sorted_rows(
            queries.benchmark_contamination(spark, input_dir)
        )
    ] == expected
