"""Logistic regression with a fallback for single-class or empty training data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, lit, zeroifnull

from playmart.scratch import materialize, materialize_with_metrics


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[Column], label_col: str, shrinkage: float
) -> Column:
    """Fit a model for the boolean `label_col` and return its probability as a column expression over `features`.

    Single-class or empty training data yields a constant: the Laplace-smoothed positive rate.
    """
    feature_array = array(*features).cast("array<double>").alias("inputs")
    labelled = examples.select(feature_array, col(label_col).cast("int").alias("label"))
    training_data, counts = materialize_with_metrics(
        materialize, labelled, examples=count("*"), positives=zeroifnull(F.sum("label"))
    )
    if counts["positives"] in (0, counts["examples"]):
        return lit((counts["positives"] + 1) / (counts["examples"] + 2))
    estimator = LogisticRegression(regParam=shrinkage, maxIter=50, tol=1e-5)
    model = estimator.fit(
        training_data.withColumn("features", array_to_vector("inputs"))
    )
    weights = model.coefficients.toArray().tolist()
    log_odds = model.intercept + sum(
        weight * feature for weight, feature in zip(weights, features, strict=True)
    )
    # Round to six decimals to mask floating-point differences from partition summation order, keeping output deterministic.
    return F.round(1 / (1 + exp(-log_odds)), 6)
