"""Clustering of similar policyholders into risk profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargemart.models.examples import holder_examples
from chargemart.operators.kmeans import kmeans
from chargemart.runtime import materialize
from chargemart.sources.store import read_tables

FEATURES = ("age", "bmi", "children", "log_charge")


def cluster_risk_profiles(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Cluster policyholders with k-means on standardized age, BMI, number of children and log charge."""
    holders_df = holder_examples(read_tables(spark, data_dir)).withColumn(
        "log_charge", F.log1p("mean_charge")
    )
    features_df = materialize(
        holders_df.select(
            "person_id", *[F.col(name).cast("double") for name in FEATURES]
        )
    )
    clustered_df = kmeans(features_df, FEATURES, k)
    return clustered_df.select(
        "person_id", (F.col("cluster") + 1).alias("cluster_no"), "distance"
    )
