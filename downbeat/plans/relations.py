"""Package relationship queries: chart comparisons, dependencies, and name or keyword similarity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from downbeat.operators import dependencies, rivals, similarity
from downbeat.plans.snapshot import TODAY, Snapshot


def most_requested_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's most charted packages and include their downloads for that month."""
    snapshot = Snapshot(spark, data_dir)
    return rivals.most_requested_packages(snapshot.chart_requests, snapshot.downloads)


def compared_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each pair of packages is charted together."""
    return rivals.compared_together(Snapshot(spark, data_dir).chart_requests)


def package_overtakes(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Find the weeks in which a package's cumulative downloads overtook those of one that visitors compare it with."""
    snapshot = Snapshot(spark, data_dir)
    return rivals.find_package_overtakes(
        rivals.find_rival_pairs(snapshot.chart_requests), snapshot.series(), today
    )


def comparison_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster packages that visitors compare and compute each package's share of its cluster's downloads."""
    snapshot = Snapshot(spark, data_dir)
    return rivals.build_comparison_clusters(
        rivals.find_rival_pairs(snapshot.chart_requests), snapshot.totals
    )


def dependency_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract dependency graph edges from each package's latest release."""
    return dependencies.dependency_edges(Snapshot(spark, data_dir).uploads)


def transitive_dependents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each package's direct and transitive dependents and sum their downloads."""
    snapshot = Snapshot(spark, data_dir)
    return dependencies.transitive_dependents(snapshot.uploads, snapshot.totals)


def dependency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each package's PageRank in the dependency graph."""
    return dependencies.dependency_rank(Snapshot(spark, data_dir).uploads)


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of packages with circular dependencies (strongly connected components)."""
    return dependencies.dependency_cycles(Snapshot(spark, data_dir).uploads)


def lookalike_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible typosquats: rarely downloaded packages whose name is one edit away from a popular package's."""
    snapshot = Snapshot(spark, data_dir)
    return similarity.lookalike_names(snapshot.package_names, snapshot.totals)


def similar_packages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential alternatives: pairs of packages whose keywords have high Jaccard similarity."""
    return similarity.find_similar_packages(Snapshot(spark, data_dir).uploads)
