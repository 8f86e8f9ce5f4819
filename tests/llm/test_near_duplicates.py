"""Test that near-duplicate detection matches a brute-force search while comparing far fewer pairs."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from downbeat.llm import near_duplicates, queries
from downbeat.llm.corpus import DOCUMENTS
from downbeat.llm.minhash import CirculantMinHash
from downbeat.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.support import EDGE_CASE_DOCUMENTS, bag, documents, prose, words
from tests.support import data_dir, collect_sorted_rows


def brute_force_groups(rows):
    shingle_sets = []
    for _, text in rows:
        tokens = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        shingle_sets.append(
            {
                " ".join(tokens[start : start + 5])
                for start in range(max(len(tokens) - 4, bool(tokens)))
            }
        )
    groups = [{index} for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[i] & shingle_sets[j])
        if n_shared and 100 * n_shared >= 75 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - n_shared
        ):
            merged = groups[i] | groups[j]
            for index in merged:
                groups[index] = merged
    min_ids = [
        min({rows[index][0] for index in group} - {None}, default=None)
        for group in groups
    ]
    return Counter(
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    )


def apply_edits(
    base_words: list[str], n_edits: int, seed: int, stock: int = 10**9
) -> str:
    rng = random.Random(seed)
    edited_words = list(base_words)
    for position in rng.sample(range(len(base_words)), n_edits):
        edited_words[position] = f"edit{rng.randrange(stock)}"
    return " ".join(edited_words)


@pytest.fixture
def comparisons(monkeypatch):
    """Record the number of candidate pairs compared in each pass."""
    counts = []
    original_merge = near_duplicates._ComponentLinker._merged

    def merge_spy(linker, labels, pairs):
        counts.append(pairs.count())
        return original_merge(linker, labels, pairs)

    monkeypatch.setattr(near_duplicates._ComponentLinker, "_merged", merge_spy)
    return counts


def test_signature_matches_circulant_minhash_definition():
    minhash = CirculantMinHash(bands=4, rows=3, dimension=50, seed=9)
    rng = np.random.default_rng(9)
    initial_permutation = rng.permutation(50)
    ranks = rng.permutation(50)
    shingles = np.array([3, 17, 49, 20], np.uint64)
    assert minhash.signature(shingles).tolist() == [
        np.roll(ranks, -shift)[initial_permutation[shingles]].min()
        for shift in range(12)
    ]


def test_signatures_at_threshold_share_lsh_bucket_and_estimate_jaccard():
    minhash, estimates = CirculantMinHash(), []
    for seed in range(500):
        base_words = [f"{seed}-{i}" for i in range(84)]
        shingle_sets = minhash.hashed_shingles(
            pa.array([" ".join(base_words), " ".join(base_words[:64])])
        )
        signatures = np.stack(
            [minhash.signature(shingles) for shingles in shingle_sets]
        )
        assert np.equal(*minhash.buckets(signatures)).any()
        estimates.append(np.equal(*signatures).mean())
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)


def test_handles_threshold_boundary_transitive_matches_and_edge_case_rows(spark):
    base_words = [f"w{i}" for i in range(104)]
    chain_words = words(400, "chain")
    rows = [
        (1, " ".join(base_words)),
        (2, " ".join(base_words[:79]).upper()),
        (3, "\n".join(base_words[26:])),
    ]
    rows += [
        (10 + step, " ".join(chain_words[10 * step : 10 * step + 100]))
        for step in range(30)
    ]
    rows += [
        (50, "ONE"),
        (51, "one two"),
        (52, "É"),
        (53, "é"),
        (54, prose(30, "no id")),
        *EDGE_CASE_DOCUMENTS,
    ]
    expected = brute_force_groups(rows)

    assert {(2, 75, 1, False), (3, 74, 3, True), (39, 96, 10, False)} <= set(expected)
    assert bag(find_near_duplicates(documents(spark, rows))) == expected


def test_matches_brute_force_for_many_documents_near_threshold(
    spark, monkeypatch, comparisons
):
    monkeypatch.setattr(near_duplicates, "PROBES", 2)
    rows = [
        (i, apply_edits(words(44, "crowd"), 2 + i % 2, i, stock=2)) for i in range(250)
    ]
    assert bag(find_near_duplicates(documents(spark, rows))) == brute_force_groups(rows)
    assert len(comparisons) > 2


def test_large_duplicate_groups_and_shared_boilerplate_need_few_comparisons(
    spark, comparisons
):
    duplicate_rows = [
        (i, apply_edits(words(200, "popular"), i % 3, i)) for i in range(1500)
    ]
    boilerplate_rows = [
        (2000 + i, f"{prose(40, 'frame')} {prose(15, i)}") for i in range(1500)
    ]
    group_sizes = bag(
        find_near_duplicates(documents(spark, duplicate_rows + boilerplate_rows)),
        "component_id",
    )

    assert group_sizes == {(0,): 1500} | {
        (doc_id,): 1 for doc_id, _ in boilerplate_rows
    }
    assert sum(comparisons) < 4000


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    base_words = words(100, "kept")
    rows = [
        (5, apply_edits(base_words, 1, 1)),
        (5, apply_edits(base_words, 1, 2)),
        (7, " ".join(base_words)),
        *[(8, "alone")] * 2,
        (9, None),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and collect_sorted_rows(
        deduplicated, "doc_id", "row"
    ) == [(5, "clash"), (8, "clash"), (9, "clash")]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark):
    input_dir = data_dir("sf0.01")
    expected = brute_force_groups(
        collect_sorted_rows(DOCUMENTS.read(spark, input_dir), "doc_id", "text")
    )
    assert bag(queries.near_duplicate_groups(spark, input_dir)) == expected
