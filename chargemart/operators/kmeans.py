"""K-means on the full dataset: k-means|| initialization, then Lloyd iterations of one aggregation each."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargemart.functions.measures import variance
from chargemart.runtime import run_concurrently

RESTARTS = 3
STEPS_PER_RESTART = 10


class NotConvergedError(ArithmeticError):
    """Raised instead of returning an incorrect result when a fit reaches its iteration limit."""


def kmeans(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    tolerance: float = 0.01,
    max_passes: int = 50,
) -> DataFrame:
    """Add each point's zero-based ``cluster`` and its ``distance`` to that cluster's centroid.

    The features are replaced by their z-scores first. Iteration stops when the fraction of points
    closer to another centroid is at most ``tolerance``. Fewer than ``k`` distinct points yield fewer
    clusters. ``df`` should be materialized. Raises ``NotConvergedError`` after ``max_passes``.
    """
    row_count, *stats = df.agg(
        F.count("*"), *[F.array(F.avg(x), F.sqrt(variance(x))) for x in features]
    ).first()
    if not row_count:
        return df.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})
    df = df.withColumns(
        {
            x: (F.col(x) - mean) / stddev if stddev else F.lit(0.0)
            for x, (mean, stddev) in zip(features, stats)
        }
    )
    initial_centroids = _init_centroids(df, features, k)
    cluster = _nearest_cluster(features, initial_centroids)
    centroids, _ = _update_centroids(df, features, initial_centroids, cluster, cluster)
    for _ in range(max_passes):
        next_cluster = _nearest_cluster(features, centroids)
        next_centroids, reassigned_fraction = _update_centroids(
            df, features, centroids, next_cluster, cluster
        )
        if reassigned_fraction <= tolerance:
            break
        cluster, centroids = next_cluster, next_centroids
    else:
        raise NotConvergedError(f"k-means had not settled after {max_passes} passes")
    distance = F.sqrt(F.get(_squared_distances(features, centroids), "cluster"))
    return df.withColumn("cluster", cluster).withColumn("distance", distance)


def _squared_distances(features: Sequence[str], centroids: np.ndarray) -> Column:
    def squared_distance_sql(centroid: np.ndarray) -> str:
        diffs = [
            f"(`{name}` - {value:.17e}D)" for name, value in zip(features, centroid)
        ]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return F.expr(f"array({', '.join(map(squared_distance_sql, centroids))})")


def _nearest_cluster(features: Sequence[str], centroids: np.ndarray) -> Column:
    distances = _squared_distances(features, centroids)
    return F.array_position(distances, F.array_min(distances)).cast("int") - 1


def _update_centroids(
    df: DataFrame,
    features: Sequence[str],
    centroids: np.ndarray,
    cluster: Column,
    previous_cluster: Column,
) -> tuple[np.ndarray, float]:
    """Return the updated centroids and the fraction of points reassigned from ``previous_cluster``."""
    cluster_stats = (
        df.withColumn("cluster", cluster)
        .groupBy("cluster")
        .agg(
            F.array(*map(F.avg, features)).alias("mean"),
            F.count("*").alias("points"),
            F.count_if(F.col("cluster") != previous_cluster).alias("moved"),
        )
        .collect()
    )
    updated_centroids = centroids.copy()
    for row in cluster_stats:
        updated_centroids[row.cluster] = row.mean
    return updated_centroids, sum(row.moved for row in cluster_stats) / sum(
        row.points for row in cluster_stats
    )


def _init_centroids(df: DataFrame, features: Sequence[str], k: int) -> np.ndarray:
    """Return the lowest-cost centroids of several short fits. Sampling by squared distance finds rare clusters."""
    vectors_df = df.select(array_to_vector(F.array(*features)).alias("features"))
    tasks = [
        partial(KMeans(k=k, seed=seed, maxIter=STEPS_PER_RESTART).fit, vectors_df)
        for seed in range(RESTARTS)
    ]
    best_model = min(
        run_concurrently(df.sparkSession, tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return np.array(best_model.clusterCenters())
