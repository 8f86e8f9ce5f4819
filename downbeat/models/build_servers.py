"""Estimate build-server (CI) traffic for clients that do not report a CI flag."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downbeat.columns import CLIENT, DOWNLOADED_AT
from downbeat.functions.dates import timestamp_literal
from downbeat.operators.traffic import client_labels
from downbeat.session import materialize

# Feature hashing keeps the model size fixed regardless of the number of distinct installers and systems.
HASHED_FEATURES = 2**14
MIN_PROBABILITY = 1e-6


def estimate_ci_traffic(downloads_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Estimate the probability that each client profile seen at or after `cutoff` is a build server.

    Fits a logistic regression on labelled downloads before `cutoff`. Training on per-profile counts
    gives the same fit as the raw rows and needs only one scan. Each feature has its own coefficient,
    so the model can also score unseen feature combinations.
    """
    feature_cols = client_labels()
    is_ci = F.col(f"{CLIENT}.ci")
    in_scoring_period = F.col(DOWNLOADED_AT) >= timestamp_literal(cutoff)
    output_conditions = {
        "labelled_downloads": in_scoring_period & is_ci.isNotNull(),
        "ci_downloads": in_scoring_period & is_ci,
        "unlabelled_downloads": in_scoring_period & is_ci.isNull(),
    }
    conditions = output_conditions | {
        "positives": ~in_scoring_period & is_ci,
        "negatives": ~in_scoring_period & ~is_ci,
    }
    count_exprs = [
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    profiles_df = materialize(
        downloads_df.withColumns(feature_cols).groupBy(*feature_cols).agg(*count_exprs)
    )
    clipped_probability = F.least(
        F.greatest("ci_probability", F.lit(MIN_PROBABILITY)), F.lit(1 - MIN_PROBABILITY)
    )
    return (
        _fit_and_score_profiles(profiles_df, list(feature_cols))
        .filter("labelled_downloads + unlabelled_downloads > 0")
        .select(
            *feature_cols,
            *output_conditions,
            clipped_probability.alias("ci_probability"),
        )
    )


def _fit_and_score_profiles(
    profiles_df: DataFrame, feature_cols: list[str]
) -> DataFrame:
    """Fit the model on each profile's `positives` and `negatives` counts, and add a `ci_probability` column."""
    n_pos, n_neg = (
        total or 0
        for total in profiles_df.agg(F.sum("positives"), F.sum("negatives")).first()
    )
    if not (n_pos and n_neg):
        return profiles_df.withColumn(
            "ci_probability", F.lit((n_pos + 1) / (n_pos + n_neg + 2))
        )
    hashed_df = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=HASHED_FEATURES
    ).transform(profiles_df)
    train_df = hashed_df.select(
        "features",
        F.posexplode(F.array("negatives", "positives")).alias("label", "weight"),
    )
    # This L2 penalty equals a standard normal prior on each weight, preventing extreme weights for rare features.
    reg_param = 1 / (n_pos + n_neg)
    estimator = LogisticRegression(
        weightCol="weight", regParam=reg_param, standardization=False, tol=1e-4
    )
    model = estimator.fit(train_df.filter("weight > 0"))
    # Apply the weights as a column expression. The model object references its session, which Spark
    # can no longer serialize to executors once any query in that session has observed a metric.
    weights = F.from_json(
        F.lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    features = F.unwrap_udt("features")
    terms = F.zip_with(
        features["indices"],
        features["values"],
        lambda index, value: weights[index] * value,
    )
    log_odds = F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)
    return hashed_df.withColumn("ci_probability", 1 / (1 + F.exp(-log_odds)))
