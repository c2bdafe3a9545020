"""Cluster stations by their normalized daily availability profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    broadcast,
    col,
    collect_list,
    from_json,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from dockcast.functions.clock import utc_hour
from dockcast.session import get_task_count
from dockcast.sources.scratch import materialize

_HOURS = 24
_SEEDS = (1, 2, 3)
# Distances below this tolerance are treated as floating-point error.
_PROFILE_TOLERANCE = 1e-9


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _l2_norm(vector: Column) -> Column:
    return sqrt(_array_sum(transform(vector, lambda x: x * x)))


def _euclidean_distance(left: Column | str, right: Column | str) -> Column:
    return _l2_norm(zip_with(left, right, lambda a, b: a - b))


def day_profiles(observations: DataFrame) -> DataFrame:
    """Return each station's 24 hourly means, centered and L2-normalized. Drops incomplete and constant profiles."""
    hourly_means = observations.groupBy("station_id", utc_hour("ts").alias("hour")).agg(
        avg("bikes").alias("mean")
    )
    return (
        hourly_means.groupBy("station_id")
        .agg(
            sort_array(collect_list(struct("hour", "mean")))["mean"].alias("means"),
            (F.min("mean") < F.max("mean")).alias("varies"),
        )
        .filter((size("means") == _HOURS) & col("varies"))
        .withColumn("level", _array_sum(col("means")) / _HOURS)
        .withColumn("centred", transform("means", lambda mean: mean - col("level")))
        .withColumn("length", _l2_norm(col("centred")))
        .select(
            "station_id",
            transform("centred", lambda x: x / col("length")).alias("profile"),
        )
    )


def cluster_profiles(profiles: DataFrame, k: int = 4) -> DataFrame:
    """Group profiles into ``k`` non-empty clusters, or one per distinct profile if there are fewer than ``k``.

    Returns:
        ``station_id``, ``cluster_id`` (the lowest station ID in the cluster) and the ``distance`` to the
        cluster's mean profile.
    """
    profiles = materialize(profiles)
    distinct_profiles = sorted(
        row.profile for row in profiles.select("profile").distinct().take(k + 1)
    )
    if not distinct_profiles:
        return profiles.select(
            "station_id",
            col("station_id").alias("cluster_id"),
            lit(0.0).alias("distance"),
        )
    assignments = _assign_clusters(
        profiles,
        (
            distinct_profiles
            if len(distinct_profiles) <= k
            else _reseed_empty_clusters(profiles, _fit_centroids(profiles, k), k)
        ),
    )
    mean_profile = array(*(avg(col("profile")[hour]) for hour in range(_HOURS)))
    clusters = assignments.groupBy("cluster").agg(
        F.min("station_id").alias("cluster_id"), mean_profile.alias("mean")
    )
    # Safe to broadcast: there are at most k clusters.
    return assignments.join(broadcast(clusters), "cluster").select(
        "station_id",
        "cluster_id",
        _euclidean_distance("profile", "mean").alias("distance"),
    )


def _fit_centroids(profiles: DataFrame, k: int) -> list[list[float]]:
    """Return the centroids of the lowest-cost k-means run. Partitioning and row order are fixed for reproducibility."""
    partitioned = profiles.repartition(
        get_task_count(profiles.sparkSession), "station_id"
    ).sortWithinPartitions("station_id")
    features = partitioned.select(
        array_to_vector("profile").alias("features")
    ).persist()
    try:
        models = [KMeans(k=k, seed=seed).fit(features) for seed in _SEEDS]
    finally:
        features.unpersist()
    return [
        centroid.tolist()
        for centroid in min(
            models, key=lambda model: model.summary.trainingCost
        ).clusterCenters()
    ]


def _reseed_empty_clusters(
    profiles: DataFrame, centroids: list[list[float]], k: int
) -> list[list[float]]:
    """Reseed any clusters that k-means left empty with the profiles farthest from their assigned centroids."""
    while True:
        farthest = F.max(struct("distance", "profile")).alias("worst")
        clusters = (
            _assign_clusters(profiles, centroids)
            .groupBy("cluster")
            .agg(farthest)
            .collect()
        )
        centroids = [centroids[idx] for idx in sorted(row.cluster for row in clusters)]
        distance, profile = max(row.worst for row in clusters)
        if len(centroids) == k or distance < _PROFILE_TOLERANCE:
            return centroids
        centroids.append(profile)


def _assign_clusters(profiles: DataFrame, centroids: list[list[float]]) -> DataFrame:
    candidates = transform(
        from_json(lit(str(centroids)), "array<array<double>>"),
        lambda centroid, idx: struct(
            _euclidean_distance("profile", centroid).alias("distance"),
            idx.alias("cluster"),
        ),
    )
    return profiles.withColumn("nearest", array_min(candidates)).select(
        "station_id", "profile", "nearest.*"
    )
