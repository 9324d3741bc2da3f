"""Cluster sensors by their daily load profile.

Implements Lloyd's k-means with one Spark aggregation per iteration, collecting only the centroids.
Clusters are initialized by the time of day at which sensors peak, which MLlib does not support.
This needs no random seed, and the result is never worse than that initial assignment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridsentry.functions.exact import to_thousandths
from gridsentry.functions.times import hour_of_day
from gridsentry.session import checkpoint

HOURS_PER_DAY = 24

# Squared distances below this are treated as rounding error.
_EPSILON = 1e-20


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Return each sensor's peak hour and mean current by hour of day, normalized by its own mean.

    Sensors that are missing an hour of the day or draw no current are excluded.
    """
    load = F.sum(to_thousandths("current")) / F.count("*")
    return (
        readings.groupBy("sensor_id", hour_of_day("time").alias("hour"))
        .agg(load.alias("load"))
        .groupBy("sensor_id")
        .agg(F.expr("sort_array(collect_list((hour, load))).load AS loads"))
        .withColumn(
            "mean",
            F.expr(f"aggregate(loads, 0D, (total, x) -> total + x) / {HOURS_PER_DAY}"),
        )
        .where(f"size(loads) = {HOURS_PER_DAY} AND mean > 0")
        .selectExpr(
            "sensor_id",
            "int(array_position(loads, array_max(loads))) - 1 AS peak_hour",
            "transform(loads, x -> x / mean) AS profile",
        )
    )


def cluster_profiles(
    readings: DataFrame, num_clusters: int = 4, tolerance: float = 0.001
) -> DataFrame:
    """Return each profiled sensor's cluster and its squared distance from the cluster centroid.

    Iteration stops when at most a ``tolerance`` fraction of profiles are closer to another centroid.
    """
    profiles = checkpoint(build_daily_profiles(readings))
    assignments = profiles.withColumn(
        "cluster_id", F.expr(f"int(peak_hour * {num_clusters} div {HOURS_PER_DAY})")
    )
    while True:
        centroids = _compute_centroids(assignments)
        distance_sq = F.coalesce(
            *(
                F.when(F.col("cluster_id") == n, _squared_distance(centroid))
                for n, centroid in centroids.items()
            ),
            F.lit(0.0),
        )
        distances = assignments.withColumn("distance_sq", distance_sq)
        if 0 < len(centroids) < num_clusters and (
            new_centroid := _find_farthest_profile(profiles, centroids)
        ):
            centroids[min(set(range(num_clusters)) - centroids.keys())] = new_centroid
        elif not centroids or _misassigned_fraction(distances, centroids) <= tolerance:
            return distances.select(
                "sensor_id", "cluster_id", "peak_hour", "distance_sq"
            )
        assignments = profiles.withColumn(
            "cluster_id", _nearest_centroid(centroids)["cluster_id"]
        )


def _compute_centroids(assignments: DataFrame) -> dict[int, list[float]]:
    mean_profile = F.array(
        *(F.expr(f"avg(profile[{hour}])") for hour in range(HOURS_PER_DAY))
    )
    return dict(assignments.groupBy("cluster_id").agg(mean_profile).collect())


def _squared_distance(centroid: list[float]) -> Column:
    coordinates = ", ".join(f"{value!r}D" for value in centroid)
    squared_diffs = (
        f"zip_with(profile, array({coordinates}), (x, y) -> (x - y) * (x - y))"
    )
    return F.expr(f"aggregate({squared_diffs}, 0D, (total, square) -> total + square)")


def _nearest_centroid(centroids: dict[int, list[float]]) -> Column:
    candidates = (
        F.struct(
            _squared_distance(centroid).alias("distance_sq"),
            F.lit(cluster_id).alias("cluster_id"),
        )
        for cluster_id, centroid in centroids.items()
    )
    return F.array_min(F.array(*candidates))


def _find_farthest_profile(
    profiles: DataFrame, centroids: dict[int, list[float]]
) -> list[float] | None:
    """Return the profile farthest from its nearest centroid, to reseed an empty cluster.

    Return ``None`` if every profile coincides with a centroid.
    """
    distance_sq = _nearest_centroid(centroids)["distance_sq"].alias("distance_sq")
    farthest = profiles.agg(F.max(F.struct(distance_sq, "profile"))).first()[0]
    return farthest.profile if farthest.distance_sq > _EPSILON else None


def _misassigned_fraction(
    distances: DataFrame, centroids: dict[int, list[float]]
) -> float:
    is_misassigned = (
        _nearest_centroid(centroids)["distance_sq"]
        < F.col("distance_sq") * (1 - 1e-12) - _EPSILON
    )
    return distances.agg(F.avg(is_misassigned.cast("int"))).first()[0]
