"""Listener segmentation by hourly listening profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earshot.functions.times import utc_hour
from earshot.session import checkpoint


def build_hourly_profiles(plays: DataFrame) -> DataFrame:
    """Return each listener's total ``plays`` and ``profile``, their share of plays per UTC hour."""
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda hour: F.coalesce(F.col("by_hour")[hour], F.lit(0)) / F.col("plays"),
    )
    return (
        plays.groupBy("listener_id", utc_hour("play_time").alias("hour"))
        .agg(F.count("*").alias("plays"))
        .groupBy("listener_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("hour", "plays"))).alias(
                "by_hour"
            ),
            F.sum("plays").alias("plays"),
        )
        .select("listener_id", "plays", shares.alias("profile"))
    )


def cluster_listeners(
    plays: DataFrame,
    num_segments: int = 6,
    min_plays: int = 50,
    seed: int = 0,
    max_iter: int = 1000,
) -> DataFrame:
    """Assign listeners with at least ``min_plays`` a k-means ``segment`` and centroid ``distance``.

    Centroids are initialised from distinct profiles sampled with ``seed``. Raises ``RuntimeError``
    if k-means does not converge within ``max_iter`` iterations.
    """
    eligible = build_hourly_profiles(plays).filter(F.col("plays") >= min_plays)
    profiles = checkpoint(
        eligible.withColumn("features", array_to_vector(F.col("profile")))
    )
    points = checkpoint(profiles.groupBy("features").agg(F.count("*").alias("weight")))
    num_points = points.count()
    if num_points < 2:
        return profiles.selectExpr(
            "listener_id", "plays", "0 AS segment", "0D AS distance"
        )
    k_means = KMeans(
        k=min(num_segments, num_points),
        initMode="random",
        seed=seed,
        maxIter=max_iter + 1,
        weightCol="weight",
        predictionCol="segment",
    )
    model = k_means.fit(points)
    if model.summary.numIter > max_iter:
        raise RuntimeError(f"the segments still move after {max_iter} passes")
    assignments = model.transform(profiles)
    centroid = vector_to_array(Summarizer.mean(F.col("features"))).alias("centre")
    centroids = assignments.groupBy("segment").agg(centroid)
    squared_diffs = F.zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # There is one centroid per segment, so they are safe to broadcast.
    return assignments.join(F.broadcast(centroids), "segment").select(
        "listener_id", "plays", "segment", distance.alias("distance")
    )
