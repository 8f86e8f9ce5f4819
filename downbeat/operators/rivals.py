"""Package popularity and co-occurrence in chart requests, used to identify competing packages.

`requests` always means resolved chart requests.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from downbeat.columns import DOWNLOADED_AT, NAME
from downbeat.functions.dates import month_of
from downbeat.operators.graphs import connected_components
from downbeat.operators.metrics import with_total_downloads
from downbeat.operators.requests import explode_chart_packages, selected_names
from downbeat.operators.skew import lookup_join, salted_join, get_shuffle_partitions
from downbeat.session import materialize
from downbeat.weeks import monday_of

# Maximum number of names per side of a tile, which bounds the cross product a task expands at once.
TILE_NAMES = 64


def most_requested_packages(
    requests: DataFrame, downloads: DataFrame, size: int = 20
) -> DataFrame:
    """Rank each month's most charted packages by distinct visitors, with their downloads for that month.

    The ranking has at most `size` rows per month, so it is broadcast to filter the download log before any shuffle.
    """
    rank_window = Window.partitionBy("month").orderBy(
        F.desc("visitors"), F.desc("requests"), "package"
    )
    ranking = materialize(
        explode_chart_packages(requests)
        .groupBy(month_of("requested_at").alias("month"), "package")
        .agg(
            F.count_distinct("visitor_id").alias("visitors"),
            F.count("*").alias("requests"),
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= size)
    )
    monthly_downloads = (
        downloads.select(
            month_of(DOWNLOADED_AT).alias("month"), F.col(NAME).alias("package")
        )
        .join(F.broadcast(ranking), ["month", "package"], "left_semi")
        .groupBy("month", "package")
        .agg(F.count("*").alias("downloads"))
    )
    ranked = ranking.join(monthly_downloads, ["month", "package"], "left").fillna(
        {"downloads": 0}
    )
    return ranked.select(
        "month", "rank", "package", "visitors", "requests", "downloads"
    )


def count_visitor_selections(requests: DataFrame) -> DataFrame:
    """Count `requests` per visitor and set of `names`, so that a repeated selection is expanded only once."""
    selections = requests.groupBy(selected_names().alias("names"), "visitor_id").agg(
        F.count("*").alias("requests")
    )
    return materialize(selections)


def shared_selections(selections: DataFrame) -> DataFrame:
    """Return one row per package pair in each visitor's selection, with the selection's `requests` and `size`.

    Large selections are split into tiles and spread across tasks to avoid stragglers.
    """
    last_tile = F.floor((F.col("size") - 1) / TILE_NAMES).cast("int")
    tile_slices = {
        axis: F.slice("names", F.col(axis) * TILE_NAMES + 1, TILE_NAMES)
        for axis in ("rows", "columns")
    }
    return (
        selections.withColumn("size", F.size("names"))
        .filter("size > 1")
        .withColumn("rows", F.explode(F.sequence(F.lit(0), last_tile)))
        .withColumn("columns", F.explode(F.sequence("rows", last_tile)))
        .withColumns(tile_slices)
        .drop("names")
        .repartition(
            get_shuffle_partitions(selections), "rows", "columns", "visitor_id"
        )
        .withColumn("package_a", F.explode("rows"))
        .withColumn("package_b", F.explode("columns"))
        .filter("package_a < package_b")
        .select("package_a", "package_b", "visitor_id", "requests", "size")
    )


def count_requests_by_package(selections: DataFrame) -> DataFrame:
    """Count the `requests` that contain each package name."""
    return (
        selections.withColumn(NAME, F.explode("names"))
        .groupBy(NAME)
        .agg(F.sum("requests").alias("requests"))
    )


def compared_together(requests: DataFrame) -> DataFrame:
    """Count how often each pair of packages is charted together. `overlap` is their Jaccard index."""
    selections = count_visitor_selections(requests)
    return _aggregate_pair_totals(
        shared_selections(selections), count_requests_by_package(selections)
    )


def find_rival_pairs(requests: DataFrame, min_visitors: int = 2) -> DataFrame:
    """Return the `compared_together` pairs with at least `min_visitors` visitors, pruning most others early."""
    if min_visitors < 1:
        raise ValueError("min_visitors must be positive")
    selections = count_visitor_selections(requests)
    to_expand, lookup_only = _split_selections_for_pairing(selections, min_visitors)
    candidate_pairs = materialize(shared_selections(to_expand).drop("size"))
    lookup_matches = _join_pairs_to_selections(
        candidate_pairs.select("package_a", "package_b").distinct(), lookup_only
    )
    totals = _aggregate_pair_totals(
        candidate_pairs.unionByName(lookup_matches),
        count_requests_by_package(selections),
    )
    return totals.filter(F.col("visitors") >= min_visitors)


def _split_selections_for_pairing(
    selections: DataFrame, min_visitors: int
) -> tuple[DataFrame, DataFrame]:
    """Split selections into those to expand into candidate pairs and those used only for pair lookups.

    A package with too few visitors cannot be in a qualifying pair. Every qualifying pair also has a non-null visitor
    outside the top `min_visitors - 1` by pair count, so a crawler's selections need not be expanded.
    """
    entries = selections.withColumn("selection", F.sha2(F.to_json("names"), 256))
    entries = entries.select(
        "selection", "visitor_id", "requests", F.explode("names").alias(NAME)
    )
    visitor_counts = entries.groupBy(NAME).agg(
        F.count_distinct("visitor_id").alias("visitors")
    )
    pruned = materialize(
        lookup_join(
            entries,
            visitor_counts.filter(F.col("visitors") >= min_visitors),
            NAME,
            "left_semi",
        )
        .groupBy("selection", "visitor_id", "requests")
        .agg(F.sort_array(F.collect_list(NAME)).alias("names"))
        .filter(F.size("names") > 1)
    )
    pair_estimates = (
        pruned.dropna(subset="visitor_id")
        .groupBy("visitor_id")
        .agg(F.sum(F.size("names") ** 2).alias("pairs"))
    )
    top_visitors = [
        row.visitor_id
        for row in pair_estimates.orderBy(F.desc("pairs"), "visitor_id").take(
            min_visitors - 1
        )
    ]
    is_lookup_only = F.isnull("visitor_id") | F.col("visitor_id").isin(top_visitors)
    return pruned.filter(~is_lookup_only), pruned.filter(is_lookup_only)


def _join_pairs_to_selections(pairs: DataFrame, selections: DataFrame) -> DataFrame:
    """Return each pair once per selection that contains both packages. Joins on the less frequent package first."""
    selection_struct = F.struct("selection", "visitor_id", "requests")
    entries = selections.select(
        selection_struct.alias("of"), F.explode("names").alias(NAME)
    )
    counts = entries.groupBy(NAME).count()
    count_structs = []
    for side in ("package_a", "package_b"):
        pairs = lookup_join(pairs, counts.toDF(side, f"{side}_count"), side)
        count_structs.append(
            F.struct(F.col(f"{side}_count").alias("count"), F.col(side).alias("name"))
        )
    rarer_name = F.least(*count_structs)["name"]
    other_name = F.greatest(*count_structs)["name"]
    probes = pairs.select(
        "package_a", "package_b", rarer_name.alias(NAME), other_name.alias("other")
    )
    partial_matches = salted_join(
        materialize(probes), entries, NAME, spread_by=["other"]
    )
    full_matches = partial_matches.join(entries.toDF("of", "other"), ["of", "other"])
    return full_matches.select("package_a", "package_b", "of.visitor_id", "of.requests")


def _aggregate_pair_totals(
    cooccurrences: DataFrame, request_counts: DataFrame
) -> DataFrame:
    union_count = F.col("requests_a") + F.col("requests_b") - F.col("requests")
    return (
        cooccurrences.groupBy("package_a", "package_b")
        .agg(
            F.sum("requests").alias("requests"),
            F.count_distinct("visitor_id").alias("visitors"),
        )
        .transform(
            lookup_join, request_counts.toDF("package_a", "requests_a"), "package_a"
        )
        .transform(
            lookup_join, request_counts.toDF("package_b", "requests_b"), "package_b"
        )
        .select(
            "package_a",
            "package_b",
            "requests",
            "visitors",
            (F.col("requests") / union_count).alias("overlap"),
        )
    )


def find_package_overtakes(
    pairs: DataFrame, series: DataFrame, today: date
) -> DataFrame:
    """Find the weeks in which one package of a `find_rival_pairs` pair overtook the other in cumulative downloads.

    A tie keeps the previous leader, and the initial lead does not count as an overtake.
    """
    pair_cols = ["package_a", "package_b"]
    pair_members = pairs.select(*pair_cols, F.explode(F.array(*pair_cols)).alias(NAME))
    pair_window = Window.partitionBy(*pair_cols).orderBy("week")
    # A week in which both packages were downloaded has two rows. The range frame gives both the same totals,
    # so the second row never registers as a lead change.
    running_totals = {
        f"{side}_standing": F.struct(
            F.sum(F.when(F.col(NAME) == F.col(side), F.col("downloads")).otherwise(0))
            .over(pair_window)
            .alias("total"),
            F.col(side).alias("name"),
        )
        for side in pair_cols
    }
    return (
        salted_join(
            materialize(pair_members),
            series.filter(F.col("week") < monday_of(today)),
            NAME,
            spread_by=pair_cols,
        )
        .withColumns(running_totals)
        .withColumns(
            {"ahead": F.greatest(*running_totals), "behind": F.least(*running_totals)}
        )
        .filter("ahead.total > behind.total")
        .withColumn("former", F.lag("ahead.name").over(pair_window))
        .filter("ahead.name != former")
        .select(
            F.col("ahead.name").alias("leader"),
            F.col("behind.name").alias("overtaken"),
            "week",
            F.col("ahead.total").alias("leader_total"),
            F.col("behind.total").alias("overtaken_total"),
        )
    )


def build_comparison_clusters(
    pairs: DataFrame, totals: DataFrame, min_overlap: float = 0.1
) -> DataFrame:
    """Cluster packages linked by high-overlap `find_rival_pairs` pairs, with each one's share of cluster downloads."""
    edges = pairs.filter(F.col("overlap") >= min_overlap)
    clusters = connected_components(
        edges.select("package_a", "package_b").toDF("source", "target")
    )
    members = materialize(
        with_total_downloads(
            clusters.toDF(NAME, "cluster_name", "cluster_size"), totals
        )
    )
    cluster_totals = members.groupBy("cluster_name").agg(
        F.sum("downloads").alias("market")
    )
    share = F.try_divide("downloads", "market").alias("cluster_share")
    return lookup_join(members, cluster_totals, "cluster_name").select(
        *members.columns, share
    )
