"""The dependency graph of the latest releases, and popularity metrics derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downbeat.columns import NAME
from downbeat.functions.names import normalize_package_name
from downbeat.operators import graphs
from downbeat.operators.packages import get_latest_file_value, package_names
from downbeat.operators.skew import lookup_join
from downbeat.session import materialize

RANK_ITERATIONS = 20
RANK_DAMPING = 0.85


def _declared_dependencies(uploads: DataFrame) -> DataFrame:
    """Return each package's dependencies with normalised names. Those required only by extras are optional."""
    requirement = F.col("entry")
    return (
        get_latest_file_value(uploads, "package_requires_dist")
        .select(NAME, F.explode("package_requires_dist").alias("entry"))
        .groupBy(
            normalize_package_name(NAME).alias(NAME),
            normalize_package_name(
                F.regexp_extract(requirement, r"\A *+([A-Za-z0-9._-]+)", 1)
            ).alias("dependency"),
        )
        .agg(
            F.bool_and(requirement.rlike(r"(?s)\A[^;]*+;.*extra")).alias("is_optional")
        )
        .filter((F.col("dependency") != "") & (F.col("dependency") != F.col(NAME)))
    )


def _required_dependency_edges(uploads: DataFrame) -> DataFrame:
    return (
        _declared_dependencies(uploads)
        .filter(~F.col("is_optional"))
        .select(NAME, "dependency")
        .toDF("source", "target")
    )


def dependency_edges(uploads: DataFrame) -> DataFrame:
    """Return dependency edges, flagging whether each is optional and whether the dependency was ever uploaded."""
    known_packages = package_names(
        uploads.withColumn(NAME, normalize_package_name(NAME))
    )
    known_flags = known_packages.select(
        F.col(NAME).alias("dependency"), F.lit(True).alias("is_known")
    )
    edges = lookup_join(
        _declared_dependencies(uploads), known_flags, "dependency", "left"
    ).fillna({"is_known": False})
    return edges.select(NAME, "dependency", "is_optional", "is_known")


def transitive_dependents(uploads: DataFrame, totals: DataFrame) -> DataFrame:
    """Count each package's direct and transitive dependents, and sum their total downloads."""
    sources = materialize(
        _collapse_equivalent_sources(
            materialize(_required_dependency_edges(uploads)), totals
        )
    )
    return (
        graphs.shortest_paths(
            sources.select("source", F.explode("targets").alias("target"))
        )
        .transform(lookup_join, sources.drop("targets"), "source")
        .groupBy(F.col("target").alias(NAME))
        .agg(
            F.sum(F.when(F.col("distance") == 1, F.col("packages"))).alias(
                "direct_dependents"
            ),
            F.sum("packages").alias("all_dependents"),
            F.max("distance").alias("max_depth"),
            F.zeroifnull(F.sum("downloads")).alias("dependent_downloads"),
        )
    )


def _collapse_equivalent_sources(edges: DataFrame, totals: DataFrame) -> DataFrame:
    """Return each `source` with its `targets` and the counts of `packages` and `downloads` that it represents.

    Most packages have no dependents. Of these, packages with identical dependencies reach the same nodes, so they
    collapse into one representative. The size of `targets` is bounded by the requirement lists it came from.
    """
    target_nodes = edges.select(
        F.col("target").alias("source"), F.col("target").alias("itself")
    ).distinct()
    return (
        edges.groupBy("source")
        .agg(F.sort_array(F.collect_list("target")).alias("targets"))
        .join(target_nodes, "source", "left")
        .join(totals.withColumnRenamed(NAME, "source"), "source", "left")
        .groupBy("targets", "itself")
        .agg(
            F.min("source").alias("source"),
            F.count("*").alias("packages"),
            F.sum("downloads").alias("downloads"),
        )
        .drop("itself")
    )


def dependency_rank(uploads: DataFrame) -> DataFrame:
    """Score each package by PageRank over required dependencies, as a complement to download counts."""
    return graphs.page_rank(
        _required_dependency_edges(uploads), RANK_ITERATIONS, RANK_DAMPING
    ).toDF(NAME, "direct_dependents", "score")


def dependency_cycles(uploads: DataFrame) -> DataFrame:
    """Find groups of packages with circular dependencies, which are therefore always installed together."""
    return graphs.strongly_connected_components(
        _required_dependency_edges(uploads)
    ).withColumnRenamed("node", NAME)
