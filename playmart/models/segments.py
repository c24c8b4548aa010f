"""User segmentation by listening habits."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    hour,
    least,
    lit,
    struct,
    weekday,
)

from playmart.functions.text import is_mobile
from playmart.models.evaluation import ModelRun
from playmart.scratch import materialize, materialize_with_metrics

HABIT_FEATURES = ("paid_share", "mobile_share", "weekend_share", "evening_share")

_MAX_ATTEMPTS = 20


def listener_segments(songplays: DataFrame, num_segments: int = 6) -> ModelRun:
    """Cluster users with k-means on their habit features. The metrics are each segment's size and centroid."""
    users = materialize(_build_habit_features(songplays))
    points, stats = materialize_with_metrics(
        materialize, users.groupBy(*HABIT_FEATURES).count(), points=count("*")
    )
    num_clusters = min(num_segments, stats["points"])
    # k-means can produce an empty cluster, in which case it is retried with a different seed.
    for seed in range(_MAX_ATTEMPTS):
        assignments = users.withColumn(
            "segment", _fit_kmeans(points, num_clusters, seed)
        )
        means = (avg(feature).alias(feature) for feature in HABIT_FEATURES)
        centroids = sorted(
            assignments.groupBy("segment")
            .agg(count("*").alias("size"), *means)
            .collect()
        )
        if len(centroids) == num_clusters:
            metrics = {
                f"segment_{row.segment}.{name}": row[name]
                for row in centroids
                for name in ("size", *HABIT_FEATURES)
            }
            return ModelRun(assignments, metrics)
    raise RuntimeError(
        f"k-means left a segment empty in each of {_MAX_ATTEMPTS} attempts"
    )


def _build_habit_features(songplays: DataFrame) -> DataFrame:
    """Compute each user's share of paid, mobile, weekend and evening plays."""
    conditions = (
        col("level") == "paid",
        is_mobile("user_agent"),
        weekday("start_time") >= 5,
        hour("start_time") >= 18,
    )
    shares = (count_if(condition) / count("*") for condition in conditions)
    return songplays.groupBy("user_id").agg(*shares).toDF("user_id", *HABIT_FEATURES)


def _fit_kmeans(points: DataFrame, num_clusters: int, seed: int) -> Column:
    """Fit weighted k-means and return the nearest centroid's index as a column. Centroids are indexed in sorted order."""
    if num_clusters < 2:
        return lit(0)
    kmeans = KMeans(
        k=num_clusters, weightCol="count", initSteps=3, maxIter=200, tol=1e-4, seed=seed
    )
    model = kmeans.fit(
        points.withColumn("features", array_to_vector(array(*HABIT_FEATURES)))
    )
    candidates = []
    for index, centroid in enumerate(
        sorted(centroid.tolist() for centroid in model.clusterCenters())
    ):
        squared_distance = sum(
            (col(feature) - value) ** 2
            for feature, value in zip(HABIT_FEATURES, centroid, strict=True)
        )
        candidates.append(
            struct(squared_distance.alias("distance"), lit(index).alias("number"))
        )
    return least(*candidates).number
