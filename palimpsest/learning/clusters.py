"""Cluster series by revision rate, sign-flip rate and mean version count."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palimpsest.functions.headline import TOLERANCE
from palimpsest.sources.workspace import checkpoint

NUM_CLUSTERS = 4

_MIN_TASKS = 8
_SERIES_PER_TASK = 1_000_000


def cluster_revision_profiles(
    summary: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return each series' standardized revision profile and its k-means ``cluster``."""
    features = {
        "z_revised": F.col("share_revised"),
        "z_flipped": F.col("share_sign_flipped"),
        "z_versions": F.log("mean_versions"),
    }
    profiles = checkpoint(
        summary.select(
            "series_id", *[feature.alias(name) for name, feature in features.items()]
        )
    )
    count, *moments = profiles.agg(
        F.count("*"), *[F.array(F.avg(name), F.stddev_pop(name)) for name in features]
    ).first()
    if count == 0:
        return profiles.withColumn("cluster", F.lit(0))
    z_scores = {
        name: (F.col(name) - mean) / stddev if stddev > TOLERANCE else F.lit(0.0)
        for name, (mean, stddev) in zip(features, moments)
    }
    features_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(profiles.withColumns(z_scores))

    # Initial centroids are sampled by row position, so reproducibility requires deterministic partitioning and order.
    num_partitions = max(_MIN_TASKS, math.ceil(count / _SERIES_PER_TASK))
    training_df = features_df.repartition(
        num_partitions, "series_id"
    ).sortWithinPartitions("series_id")
    model = KMeans(
        k=num_clusters, seed=1, maxIter=300, tol=1e-6, predictionCol="cluster"
    ).fit(training_df)
    return model.transform(features_df).drop("features")
