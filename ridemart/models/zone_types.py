"""Clustering of pickup zones by hourly demand profile, such as office, residential or nightlife."""

from itertools import batched

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridemart.session import run_concurrently
from ridemart.storage import materialize

_ZONE = "pickup_location_id"
_HOURS = range(24)
_MAX_ITERATIONS = 1000
_CONCURRENT_STARTS = 4
_MAX_STARTS = 40


def cluster_zones(
    trips: DataFrame, clusters: int = 4, min_trips: int = 20, seed: int = 0
) -> DataFrame:
    """Cluster zones with at least ``min_trips`` trips using k-means on their 24 hourly shares.

    ``cluster_id`` is the lowest zone ID in the cluster, and ``centre_distance`` is the Euclidean
    distance from the zone's profile to the centroid. All zones are weighted equally.
    """
    clustered = _with_cluster(
        materialize(_build_hourly_profiles(trips, min_trips)), clusters, seed
    )
    cluster_window = Window.partitionBy("cluster")
    centroid_sql = ", ".join(
        f"avg(profile[{hour}]) OVER (PARTITION BY cluster)" for hour in _HOURS
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda x, mean: (x - mean) * (x - mean)
    )
    return clustered.withColumn("centre", F.expr(f"array({centroid_sql})")).select(
        _ZONE,
        "total_trips",
        F.expr("int(array_position(profile, array_max(profile)) - 1) AS peak_hour"),
        F.min(_ZONE).over(cluster_window).alias("cluster_id"),
        F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)).alias(
            "centre_distance"
        ),
    )


def _build_hourly_profiles(trips: DataFrame, min_trips: int) -> DataFrame:
    shares_sql = ", ".join(
        f"sum(if(trip_hour = {hour}, count, 0)) / sum(count)" for hour in _HOURS
    )
    return (
        trips.filter(F.isnotnull(_ZONE))
        .groupBy(_ZONE, "trip_hour")
        .count()
        .groupBy(_ZONE)
        .agg(
            F.sum("count").alias("total_trips"),
            F.expr(f"array({shares_sql}) AS profile"),
        )
        .filter(F.col("total_trips") >= min_trips)
    )


def _with_cluster(profiles: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Run k-means to convergence with several seeds; use the best fit with no empty clusters."""
    if profiles.select("profile").distinct().count() <= clusters:
        return profiles.withColumn("cluster", F.col("profile"))
    points = profiles.withColumn("features", array_to_vector(F.col("profile")))

    def fit_kmeans(run_seed: int) -> KMeansModel:
        estimator = KMeans(
            k=clusters, seed=run_seed, tol=1e-12, maxIter=_MAX_ITERATIONS
        )
        return estimator.setPredictionCol("cluster").fit(points)

    for seed_batch in batched(range(seed, seed + _MAX_STARTS), _CONCURRENT_STARTS):
        models = run_concurrently(profiles.sparkSession, fit_kmeans, seed_batch)
        if valid_models := [
            model for model in models if all(model.summary.clusterSizes)
        ]:
            return min(
                valid_models, key=lambda model: model.summary.trainingCost
            ).transform(points)
    raise RuntimeError(f"k-means left a cluster empty from all of {_MAX_STARTS} starts")
