"""Cluster packages into life-cycle types by their adoption curve over the first two years of the aligned timeline."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downbeat.columns import AGE, NAME, ORIGIN_WEEK
from downbeat.session import materialize
from downbeat.weeks import WeekRange

QUARTERS = 8
WEEKS_PER_QUARTER = 13
# k-means can converge to a poor local optimum, so fit once per seed and keep the lowest-cost model.
SEEDS = (1, 2)


def adoption_curves(
    metrics_df: DataFrame, today: date, min_downloads: int = 10
) -> DataFrame:
    """Compute each quarter's share of early downloads for packages with at least two years of history."""
    n_weeks = QUARTERS * WEEKS_PER_QUARTER
    quarter = F.floor((F.col(AGE) - 1) / WEEKS_PER_QUARTER)
    total = F.sum("downloads")
    shares = [
        F.sum(F.when(quarter == index, F.col("downloads")).otherwise(0)) / total
        for index in range(QUARTERS)
    ]
    return (
        metrics_df.filter(
            (F.col(ORIGIN_WEEK) <= WeekRange.finished_by(today, n_weeks).first)
            & (F.col(AGE) <= n_weeks)
        )
        .groupBy(NAME)
        .agg(total.alias("early_downloads"), F.array(*shares).alias("curve"))
        .filter(F.col("early_downloads") >= min_downloads)
    )


def cluster_curves(curves_df: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Add a k-means `cluster` column to `adoption_curves` output, numbered from earliest to latest adoption."""
    curves_df = materialize(curves_df)
    if curves_df.select("curve").distinct().limit(2).count() < 2:
        return curves_df.withColumn("cluster", F.lit(0))
    features_df = curves_df.withColumn("features", array_to_vector("curve"))
    models = [
        KMeans(k=n_clusters, seed=seed, tol=1e-3).fit(features_df) for seed in SEEDS
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    mean_quarters = [
        centroid @ range(len(centroid)) for centroid in best_model.clusterCenters()
    ]
    cluster_order = sorted(range(len(mean_quarters)), key=mean_quarters.__getitem__)
    cluster = F.array_position(F.lit(cluster_order), F.col("prediction")) - 1
    return best_model.transform(features_df).select(
        *curves_df.columns, cluster.cast("int").alias("cluster")
    )
