"""Recommendations of packages to compare, based on co-occurrence in past chart requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from downbeat.columns import NAME
from downbeat.operators.rivals import (
    count_requests_by_package,
    count_visitor_selections,
)
from downbeat.operators.skew import lookup_join, salted_join

# Maximum popularity bonus. For scale, one visitor charting only the two packages adds 1 to the score.
POPULARITY_WEIGHT = 0.05


def recommend_comparisons(requests: DataFrame, top_n: int = 5) -> DataFrame:
    """Recommend `top_n` other packages for each package in the resolved chart `requests`.

    Each pair in a selection of n packages has weight 1 / (n - 1), and only a visitor's maximum weight per pair
    counts. Reloading a chart therefore adds nothing and a crawler's long lists add little. The most charted packages
    get a small bonus, as a fallback for packages with few co-occurrences. Ties are broken by name, ascending.
    """
    selections = count_visitor_selections(requests)
    request_counts = count_requests_by_package(selections)
    # One more than `top_n`, since a package is never recommended for itself.
    top_packages = request_counts.orderBy(F.desc("requests"), NAME).limit(top_n + 1)
    shares = pair_shares(selections, top_packages, top_n)
    visitor_scores = shares.groupBy(NAME, "suggestion", "visitor_id").agg(
        F.max("share").alias("score")
    )
    top_names = top_packages.agg(
        F.sort_array(F.collect_list(F.struct(-F.col("requests"), NAME)))[NAME]
    ).scalar()
    bonuses = (
        request_counts.withColumn("favourites", top_names)
        .select(NAME, F.posexplode("favourites").alias("place", "suggestion"))
        .filter(F.col(NAME) != F.col("suggestion"))
        .select(
            NAME,
            "suggestion",
            (POPULARITY_WEIGHT / (F.col("place") + 1)).alias("score"),
        )
    )
    rank_window = Window.partitionBy(NAME).orderBy(F.desc("score"), "suggestion")
    return (
        visitor_scores.drop("visitor_id")
        .unionByName(bonuses)
        .groupBy(NAME, "suggestion")
        # Decimal sums do not depend on row order, which keeps tie-breaking deterministic.
        .agg(F.sum(F.col("score").cast("decimal(8, 7)")).cast("double").alias("score"))
        .select(
            NAME, F.row_number().over(rank_window).alias("rank"), "suggestion", "score"
        )
        .filter(F.col("rank") <= top_n)
    )


def pair_shares(
    selections: DataFrame, top_packages: DataFrame, top_n: int
) -> DataFrame:
    """Return the `share` of each pair in the sorted selections that could rank in a package's `top_n`.

    A package that only one visitor charted, and that is not in `top_packages`, cannot outrank the packages sorted
    before it in a selection on that selection's weight. It is therefore pruned unless it is among the first, so a
    selection of packages that nobody else charts produces a linear number of pairs.
    """
    entries = selections.filter(F.size("names") > 1).withColumns(
        {
            "selection": F.sha2(F.to_json(F.struct("names", "visitor_id")), 256),
            "share": 1 / (F.size("names") - 1),
        }
    )
    entries = entries.select(
        "selection", "visitor_id", "share", F.posexplode("names").alias("place", NAME)
    )
    multi_visitor = (
        entries.select(NAME, "visitor_id")
        .distinct()
        .groupBy(NAME)
        .count()
        .filter("count > 1")
    )
    eligible = (
        multi_visitor.select(NAME)
        .union(top_packages.select(NAME))
        .distinct()
        .withColumn("contends", F.lit(True))
    )
    candidates = lookup_join(entries, eligible, NAME, "left").filter(
        F.col("contends") | (F.col("place") <= top_n)
    )
    pairs = salted_join(
        entries,
        candidates.select("selection", F.col(NAME).alias("suggestion")),
        "selection",
        [NAME],
    )
    return pairs.filter(F.col(NAME) != F.col("suggestion")).select(
        "visitor_id", NAME, "suggestion", "share"
    )
