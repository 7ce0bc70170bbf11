"""Clustering of airports by their distribution of departure times."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmill.execution import checkpoint
from flightmill.functions.clock import hour_of_day, is_clock_time

BLOCKS = 8
BLOCK_HOURS = 24 // BLOCKS

# K-means converges when no centroid moves. Reaching this iteration limit raises an error.
MAX_PASSES = 2_000


def build_departure_profiles(
    flights: DataFrame, airports: DataFrame, min_departures: int = 20
) -> DataFrame:
    """Return each listed airport's ``departures`` and ``profile``, the share per 3-hour bucket."""
    time_bucket = F.floor(hour_of_day("departure_time") / BLOCK_HOURS)
    shares = (F.count_if(F.col("block") == i) / F.count("*") for i in range(BLOCKS))
    return (
        flights.filter(is_clock_time("departure_time"))
        .withColumn("block", time_bucket)
        .groupBy("source_airport")
        .agg(F.count("*").alias("departures"), F.array(*shares).alias("profile"))
        .filter(F.col("departures") >= min_departures)
        .join(
            airports.select(F.col("airport_code").alias("source_airport")),
            "source_airport",
        )
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each airport's k-means ``cluster`` and its ``centre_distance`` from the centroid.

    No cluster is left empty if there are enough distinct profiles.
    """
    profiles = checkpoint(profiles.withColumn("features", array_to_vector("profile")))
    if profiles.isEmpty():
        assignments, empty_clusters = profiles.withColumn("cluster", F.lit(0)), []
    else:
        kmeans = KMeans(k=num_clusters, seed=seed, maxIter=MAX_PASSES, tol=0.0)
        model = kmeans.setPredictionCol("cluster").fit(profiles)
        if model.summary.numIter >= MAX_PASSES:
            raise RuntimeError(
                f"the clusters have not settled after {MAX_PASSES} passes"
            )
        assignments = model.transform(profiles)
        used_clusters = {
            cluster for (cluster,) in assignments.select("cluster").distinct().collect()
        }
        empty_clusters = sorted(set(range(num_clusters)) - used_clusters)
    for cluster in empty_clusters:
        assignments = _fill_empty_cluster(assignments, cluster)
    return _with_distances(assignments).select(
        "source_airport", "departures", "cluster", "centre_distance"
    )


def _with_distances(assignments: DataFrame) -> DataFrame:
    profile = F.col("profile")
    centroid = F.col("centre")
    centroids = assignments.groupBy("cluster").agg(
        F.array(*(F.avg(profile[i]) for i in range(BLOCKS))).alias("centre")
    )
    squared_distance = sum((profile[i] - centroid[i]) ** 2 for i in range(BLOCKS))
    # Safe to broadcast: one row per cluster.
    return assignments.join(F.broadcast(centroids), "cluster").withColumn(
        "centre_distance", F.sqrt(squared_distance)
    )


def _fill_empty_cluster(assignments: DataFrame, cluster: int) -> DataFrame:
    """Reassign the profile farthest from its centroid to the empty ``cluster``.

    Only clusters with more than one distinct profile are considered, so none becomes empty.
    """
    profile_counts = assignments.groupBy("cluster").agg(
        F.count_distinct("profile").alias("profiles")
    )
    farthest = (
        _with_distances(assignments)
        .join(profile_counts.filter(F.col("profiles") > 1), "cluster")
        .orderBy(F.desc("centre_distance"), "source_airport")
        .first()
    )
    if farthest is None:
        return assignments
    should_reassign = F.col("profile") == F.lit(farthest.profile)
    return assignments.withColumn(
        "cluster", F.when(should_reassign, cluster).otherwise(F.col("cluster"))
    )
