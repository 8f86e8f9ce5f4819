"""Test that similarity joins exactly match a brute-force pairwise comparison."""

import random
from itertools import combinations, permutations

from downbeat.operators import similarity
from tests.support import frame, collect_sorted_rows, make_staged_uploads, make_upload


def is_one_edit_apart(left: str, right: str) -> bool:
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right, strict=True)) == 1
    shorter, longer = sorted((left, right), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_lookalike_names_match_brute_force(spark):
    rng = random.Random(11)
    names = ("".join(rng.choices("ab-é😀", k=rng.randrange(5))) for _ in range(400))
    counts = {name: rng.choice([0, 2, 3, 19, 20, 200]) for name in names}
    downloads_df = frame(
        spark, "package_name string, downloads bigint", list(counts.items())
    )
    expected = [
        (popular, other, counts[popular], counts[other])
        for popular, other in permutations(sorted(counts), 2)
        if counts[popular] >= max(20, 10 * counts[other])
        and is_one_edit_apart(popular, other)
    ]
    assert len(expected) > 100
    assert (
        collect_sorted_rows(
            similarity.lookalike_names(
                downloads_df, downloads_df.filter("downloads > 0")
            )
        )
        == expected
    )


def test_similar_packages_match_brute_force_across_token_set_sizes(spark):
    rng = random.Random(13)
    sizes = [
        rng.choice([2, 3, 3, 4, 5, 6, 9, 15, 16, 17, 18, 31, 32, 33, 34, 60])
        for _ in range(300)
    ]
    token_sets = {
        f"p{i:03}": set(rng.sample(range(size + size // 3), size))
        for i, size in enumerate(sizes)
    }
    token_sets |= {f"q{size}": set(range(size)) for size in (16, 17, 32, 34)}
    keywords = {
        name: ", ".join(f"W{token} w{token}" for token in tokens)
        for name, tokens in token_sets.items()
    } | {"bare": None}
    uploads = [
        make_upload(name, "1", "2024-01-01", keywords=text)
        for name, text in keywords.items()
    ]
    jaccard_scores = [
        (a, b, len(token_sets[a] & token_sets[b]) / len(token_sets[a] | token_sets[b]))
        for a, b in combinations(
            [name for name in sorted(token_sets) if len(token_sets[name]) >= 3], 2
        )
    ]
    expected = [pair for pair in jaccard_scores if pair[2] >= 0.5]
    assert len(expected) > 1000
    assert (
        collect_sorted_rows(
            similarity.find_similar_packages(make_staged_uploads(spark, uploads))
        )
        == expected
    )
