"""Test graph algorithms against breadth-first search on a graph with a hub, a long chain and a long cycle."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from downbeat.operators import graphs
from downbeat.sources.steps import IntermediateStore
from tests.support import frame, collect_sorted_rows

EDGE_SCHEMA = "source string, target string"
LONG_PATH_LENGTH = 120


def build_edge_case_graph() -> list[tuple[str, str]]:
    rng = random.Random(7)
    nodes = [f"n{i}" for i in rng.sample(range(1000), 2 * LONG_PATH_LENGTH + 30)]
    chain = nodes[:LONG_PATH_LENGTH]
    cycle = nodes[LONG_PATH_LENGTH : 2 * LONG_PATH_LENGTH]
    hub_neighbours = nodes[2 * LONG_PATH_LENGTH :]
    edges = {*pairwise(chain), *pairwise([*cycle, cycle[0]]), (chain[-1], cycle[5])}
    edges |= {tuple(rng.sample(hub_neighbours, 2)) for _ in range(35)} | {
        (node, "hub") for node in hub_neighbours
    }
    return sorted(edges | {("", "😀"), ("😀", "")})


def compute_shortest_path_lengths(edges) -> dict[str, dict[str, int]]:
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    result = {}
    for start in {node for edge in edges for node in edge}:
        distances, queue = {start: 0}, [start]
        for node in queue:
            unvisited = adjacency[node] - distances.keys()
            distances |= dict.fromkeys(unvisited, distances[node] + 1)
            queue += unvisited
        result[start] = distances
    return result


EDGES = build_edge_case_graph()


@pytest.fixture
def step_count(monkeypatch):
    """Return a callable that counts the intermediate tables written so far."""
    saved_dfs = []
    original_save = IntermediateStore.save
    monkeypatch.setattr(
        IntermediateStore,
        "save",
        lambda store, df: saved_dfs.append(df) or original_save(store, df),
    )
    return saved_dfs.__len__


def test_shortest_paths(spark, step_count):
    expected = [
        (start, end, hops)
        for start, distances in compute_shortest_path_lengths(EDGES).items()
        for end, hops in distances.items()
        if hops
    ]
    assert collect_sorted_rows(
        graphs.shortest_paths(frame(spark, EDGE_SCHEMA, EDGES))
    ) == sorted(expected)
    assert step_count() <= 10


def test_connected_components(spark, step_count):
    distances = compute_shortest_path_lengths(EDGES + [edge[::-1] for edge in EDGES])
    expected = sorted(
        (node, min(component), len(component)) for node, component in distances.items()
    )
    assert (
        collect_sorted_rows(
            graphs.connected_components(frame(spark, EDGE_SCHEMA, EDGES))
        )
        == expected
    )
    assert step_count() < LONG_PATH_LENGTH / 3


def test_strongly_connected_components(spark, step_count):
    distances = compute_shortest_path_lengths(EDGES)
    components = {
        node: [other for other in reachable if node in distances[other]]
        for node, reachable in distances.items()
    }
    expected = sorted(
        (node, min(component), len(component))
        for node, component in components.items()
        if len(component) > 1
    )
    assert (
        collect_sorted_rows(
            graphs.strongly_connected_components(frame(spark, EDGE_SCHEMA, EDGES))
        )
        == expected
    )
    assert step_count() < LONG_PATH_LENGTH / 2


def test_page_rank_redistributes_dangling_node_scores_to_all_nodes(spark):
    edges_df = frame(spark, EDGE_SCHEMA, [("a", "b"), ("a", "c"), ("b", "c")])
    base_score = 0.15 / 3 + 0.85 / 9
    assert collect_sorted_rows(
        graphs.page_rank(edges_df, iterations=1, damping=0.85)
    ) == [
        ("a", 0, pytest.approx(base_score)),
        ("b", 1, pytest.approx(base_score + 0.85 / 6)),
        ("c", 2, pytest.approx(base_score + 0.85 / 2)),
    ]


def test_empty_graph_returns_no_rows(spark):
    empty_df = frame(spark, EDGE_SCHEMA, [])
    for algorithm in (
        graphs.shortest_paths,
        graphs.connected_components,
        graphs.strongly_connected_components,
    ):
        assert algorithm(empty_df).isEmpty()
    assert graphs.page_rank(empty_df, 20, 0.85).isEmpty()
