"""Graph algorithms on a DataFrame of distinct `source` and `target` pairs without self-loops.

All are built from equi-joins and aggregations with a map-side combine, and no step collects a node's
adjacency list. Joins against one row per node rely on adaptive query execution to handle skew from hubs.
The only join that fans out a hub's edges, in `shortest_paths`, is salted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downbeat.operators.skew import lookup_join, salted_join
from downbeat.session import materialize
from downbeat.sources.steps import IntermediateStore

# Landmarks per node and direction for cycle detection. More landmarks mean fewer but more expensive iterations.
LANDMARKS = 8
# Number of hops by which PageRank extends its walks between checkpoints.
HOPS_PER_STEP = 4


def _bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, with `forward` marking the original."""
    directions = [
        F.struct(
            F.lit(forward).alias("forward"),
            F.col(start).alias("source"),
            F.col(end).alias("target"),
        )
        for forward, start, end in (
            (True, "source", "target"),
            (False, "target", "source"),
        )
    ]
    return edges.select(F.inline(F.array(*directions)))


def _labels_to_groups(labels: DataFrame) -> DataFrame:
    """Convert `node` and `label` to `node`, `group_name` (the group's minimum node) and `group_size`."""
    groups = labels.groupBy("label").agg(
        F.min("node").alias("group_name"), F.count("*").alias("group_size")
    )
    return lookup_join(labels, groups, "label").drop("label")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest `distance` from every node to each other node reachable from it.

    Each iteration doubles the search depth. Any longer shortest path starts with a shortest path of
    exactly the current depth, so only those are extended, and each iteration stores only new pairs.
    """
    with IntermediateStore(edges.sparkSession) as store:
        depth = 1
        paths, frontier_size = store.save_measuring(
            edges.withColumn("distance", F.lit(1)), F.count("*")
        )
        new_paths = paths
        while frontier_size:
            frontier = new_paths.filter(F.col("distance") == depth).select(
                "source", F.col("target").alias("via")
            )
            extended = _extend_paths(frontier, paths).groupBy("source", "target")
            candidates = extended.agg((F.min("distance") + depth).alias("distance"))
            depth *= 2
            new_paths, frontier_size = store.save_measuring(
                candidates.join(paths, ["source", "target"], "left_anti"),
                F.count_if(F.col("distance") == depth),
            )
            paths = paths.unionByName(new_paths)
        return materialize(paths)


def _extend_paths(frontier: DataFrame, paths: DataFrame) -> DataFrame:
    """Extend each `frontier` path with all `paths` that start at its `via` node."""
    suffixes = paths.withColumnRenamed("source", "via")
    return salted_join(frontier, suffixes, "via", spread_by=["source"]).filter(
        "source != target"
    )


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each `node` with its `in_degree` and its PageRank `score` after one or more `iterations`.

    Each iteration gives every node the same base score, from teleportation and dangling nodes, and
    propagates the rest one hop. A final score is therefore the last base score plus, for each k, the base score
    from k iterations earlier times the weight of the k-hop walks ending at the node. Most walks end after a few
    hops, which makes this much cheaper than propagating every score along every edge in each iteration.
    """
    with IntermediateStore(edges.sparkSession) as store:
        edges = store.save(edges)
        edges_by_node = _bidirectional_edges(edges).groupBy("source")
        nodes, node_count = store.save_measuring(
            edges_by_node.agg(
                F.count_if("forward").alias("out_degree"),
                F.count_if(~F.col("forward")).alias("in_degree"),
            ),
            F.count("*"),
        )
        links = edges.join(nodes, "source").select(
            "source", "target", (damping / F.col("out_degree")).alias("share")
        )
        walks = _walk_weights(
            store.save(links), nodes.select("source"), iterations, store
        )

        # Collects only one total per iteration. Each base score makes that iteration's scores sum to 1.
        totals = dict(walks.groupBy("hops").sum("weight").collect())
        base_scores = []
        for _ in range(iterations + 1):
            propagated = sum(
                base_score * totals.get(hops, 0)
                for hops, base_score in enumerate(base_scores, start=1)
            )
            base_scores.insert(0, (1 - propagated) / max(node_count, 1))

        contributions = walks.groupBy("source").agg(
            F.sum(F.lit(base_scores)[F.col("hops")] * F.col("weight")).alias("received")
        )
        score = F.zeroifnull("received") + base_scores[0]
        scored = nodes.join(contributions, "source", "left")
        return materialize(
            scored.select(
                F.col("source").alias("node"), "in_degree", score.alias("score")
            )
        )


def _walk_weights(
    links: DataFrame, start_nodes: DataFrame, max_hops: int, store: IntermediateStore
) -> DataFrame:
    """Sum walk `weight` by end node and number of `hops`. A walk's weight is the product of its links' shares."""
    walks = start_nodes.withColumn("weight", F.lit(1.0))
    checkpoints = []
    for first_hop in range(1, max_hops + 1, HOPS_PER_STEP):
        pending = []
        for hops in range(first_hop, min(first_hop + HOPS_PER_STEP, max_hops + 1)):
            by_target = links.join(walks, "source").groupBy(
                F.col("target").alias("source")
            )
            walks = by_target.agg(
                F.sum(F.col("weight") * F.col("share")).alias("weight"),
                F.lit(hops).alias("hops"),
            )
            pending.append(walks)
        checkpoints.append(store.save(reduce(DataFrame.union, pending)))
        walks = checkpoints[-1].filter(F.col("hops") == hops)
    return reduce(DataFrame.union, checkpoints)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node`, `group_name` and `group_size` for every node, treating edges as undirected."""
    with IntermediateStore(edges.sparkSession) as store:
        return _labels_to_groups(materialize(component_labels(edges, store)))


def component_labels(edges: DataFrame, store: IntermediateStore) -> DataFrame:
    """Return every `node` with its component's representative node as `label`. The result reads from `store`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020) with a new hash seed per iteration. Each node
    picks its minimum-hash neighbour and merges into the minimum-hash node of that neighbour's closed neighbourhood.
    A star collapses in one iteration, and even a long chain needs only a logarithmic number.
    """
    edges, mappings = store.save(edges), []
    while True:
        source_key, target_key = (
            F.struct(
                F.xxhash64(F.lit(len(mappings)), endpoint).alias("draw"),
                F.col(endpoint).alias("node"),
            )
            for endpoint in ("source", "target")
        )
        min_neighbours = (
            _bidirectional_edges(edges)
            .groupBy("source")
            .agg(F.min(target_key).alias("nearest"))
        )
        representatives = min_neighbours.select(
            F.col("source").alias("via"),
            F.least(source_key, "nearest")["node"].alias("label"),
        )
        pointers = min_neighbours.select(
            F.col("source").alias("node"), F.col("nearest.node").alias("via")
        )
        mapping = store.save(
            lookup_join(pointers, representatives, "via").select("node", "label")
        )
        mappings.append(mapping)
        contracted = (
            edges.join(mapping.toDF("source", "one"), "source")
            .join(mapping.toDF("target", "other"), "target")
            .filter("one != other")
            .select(
                F.least("one", "other").alias("source"),
                F.greatest("one", "other").alias("target"),
            )
        )
        edges, edge_count = store.save_measuring(contracted.distinct(), F.count("*"))
        if not edge_count:
            break
    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("label", "final"), "label", "left")
        labels = joined.select("node", F.coalesce("final", "label").alias("label"))
    return labels


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return `node`, `group_name` and `group_size` for every node that lies on a cycle.

    Each node selects landmarks from its descendants and from its ancestors. A landmark in both sets is in
    the node's component. Members of a component select the same landmarks, so edges whose endpoints disagree
    are removed, and the search repeats on the remaining graph. The transitive closure is never computed.
    """
    with IntermediateStore(edges.sparkSession) as store:
        edges, label_batches = _trim_edges(edges, store), []
        while True:
            nodes = _find_landmarks(edges, store, attempt=len(label_batches))
            label = F.array_min(F.array_intersect("ahead", "behind"))
            label_batches.append(
                nodes.filter(label.isNotNull()).select("node", label.alias("label"))
            )
            unresolved_nodes = nodes.filter(label.isNull()).select(
                "node", F.struct("ahead", "behind")
            )
            unresolved_edges = (
                edges.join(unresolved_nodes.toDF("source", "one"), "source")
                .join(unresolved_nodes.toDF("target", "other"), "target")
                .filter("one = other")
            )
            edges, edge_count = store.save_measuring(
                unresolved_edges.select("source", "target"), F.count("*")
            )
            if not edge_count:
                break
        return _labels_to_groups(
            materialize(reduce(DataFrame.unionByName, label_batches))
        )


def _trim_edges(edges: DataFrame, store: IntermediateStore) -> DataFrame:
    """Drop the edges of nodes with zero in-degree or out-degree, repeating while that removes over half the edges."""
    edges, previous_count = store.save_measuring(edges, F.count("*"))
    while True:
        nodes = (
            _bidirectional_edges(edges)
            .groupBy("source")
            .agg((F.bool_or("forward") != F.bool_and("forward")).alias("both"))
        )
        internal_nodes = nodes.filter("both").select("source")
        trimmed = lookup_join(
            lookup_join(edges, internal_nodes, "source"),
            internal_nodes.toDF("target"),
            "target",
        )
        edges, edge_count = store.save_measuring(trimmed, F.count("*"))
        if 2 * edge_count >= previous_count:
            return edges
        previous_count = edge_count


def _find_landmarks(
    edges: DataFrame, store: IntermediateStore, attempt: int
) -> DataFrame:
    """Return each `node` with its landmarks: the minimum-hash descendant (`ahead`) and ancestor (`behind`) per seed.

    In each iteration a node merges in the landmarks of its neighbours and of its current landmarks. The latter
    are randomly distributed over the range explored so far, so that range nearly doubles per iteration.
    """

    def select_landmarks(candidates: Column) -> Column:
        hash_keys = [
            F.struct(
                F.xxhash64(F.lit(attempt * LANDMARKS + slot), candidates[slot]),
                candidates[slot].alias("node"),
            )
            for slot in range(LANDMARKS)
        ]
        return F.array(*(F.min(hash_key)["node"] for hash_key in hash_keys))

    links = _bidirectional_edges(edges)
    state = links.groupBy("forward", "source").agg(
        select_landmarks(F.array_repeat("target", LANDMARKS)).alias("landmarks")
    )
    new_landmarks = select_landmarks(F.col("landmarks"))
    old_landmarks = F.first(
        F.when(F.col("source") == F.col("target"), F.col("landmarks")), ignorenulls=True
    )
    self_and_landmarks = F.explode(F.array_union(F.array("source"), "landmarks")).alias(
        "target"
    )
    changed = True
    while changed:
        next_state = (
            links.unionByName(state.select("forward", "source", self_and_landmarks))
            .transform(
                lookup_join,
                state.withColumnRenamed("source", "target"),
                ["forward", "target"],
            )
            .groupBy("forward", "source")
            .agg(
                new_landmarks.alias("landmarks"),
                (new_landmarks != old_landmarks).alias("changed"),
            )
        )
        state, changed = store.save_measuring(next_state, F.count_if("changed"))
    return state.groupBy(F.col("source").alias("node")).agg(
        F.min(F.when(F.col("forward"), F.col("landmarks"))).alias("ahead"),
        F.min(F.when(~F.col("forward"), F.col("landmarks"))).alias("behind"),
    )
