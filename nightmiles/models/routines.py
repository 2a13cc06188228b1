"""Cluster pets by their activity per local hour using k-means."""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightmiles.functions.arrays import collect_dense_array
from nightmiles.functions.clock import hour_of_day
from nightmiles.operators.local_time import aggregate_with_local_time
from nightmiles.operators.readings import sum_rotations_by
from nightmiles.session import materialize

# k-means has converged once no centroid moves further than this.
_CONVERGENCE_TOLERANCE = 1e-4

Profile = list[float]


def daily_routines(
    readings: DataFrame, devices: DataFrame, n_routines: int = 4
) -> DataFrame:
    """Return ``(device_id, peak_hour, routine, distance)``, with distance to the cluster centroid."""
    clustered = _assign_routines(
        materialize(_build_profiles(readings, devices)), n_routines
    )
    centroid = F.expr(
        f"array({', '.join(f'avg(shares[{hour}])' for hour in range(24))})"
    )
    centroids = clustered.groupBy("routine").agg(centroid.alias("mean"))
    squared_diffs = F.zip_with(
        "shares", "mean", lambda share, mean_share: (share - mean_share) ** 2
    )
    return clustered.join(F.broadcast(centroids), "routine").select(
        "device_id",
        F.expr("int(array_position(shares, array_max(shares)) - 1) AS peak_hour"),
        "routine",
        F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )


def _build_profiles(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Return each device's ``shares``: the fraction of its rotations in each of 24 local hours."""
    local_readings = aggregate_with_local_time(readings, devices)
    return (
        sum_rotations_by(
            local_readings, "device_id", hour_of_day("local_ts").alias("hour")
        )
        .groupBy("device_id")
        .agg(
            collect_dense_array(F.col("hour"), F.col("rotations"), 24).alias("sums"),
            F.sum("rotations").alias("total"),
        )
        .selectExpr(
            "device_id", "transform(sums, rotations -> rotations / total) AS shares"
        )
    )


def _assign_routines(profiles: DataFrame, n_routines: int) -> DataFrame:
    """Add the cluster label ``routine``, numbered by the centroid's peak hour for stable labels."""
    centroids = _init_centroids(profiles, n_routines)
    if len(centroids) < 2:
        return profiles.withColumn("routine", F.lit(0))
    max_shift = math.inf
    while max_shift > _CONVERGENCE_TOLERANCE:
        prev_centroids = centroids
        centroids = _update_centroids(profiles, centroids)
        max_shift = max(map(math.dist, prev_centroids, centroids))
    prev_centroids.sort(key=lambda centroid: (centroid.index(max(centroid)), centroid))
    return _with_nearest_centroid(profiles, prev_centroids).drop("squared_distance")


def _with_nearest_centroid(profiles: DataFrame, centroids: list[Profile]) -> DataFrame:
    def squared_distance(centroid: Column) -> Column:
        squared_diffs = F.zip_with(
            "shares", centroid, lambda share, mean_share: (share - mean_share) ** 2
        )
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    centroids_col = F.from_json(F.lit(json.dumps(centroids)), "ARRAY<ARRAY<DOUBLE>>")
    return profiles.withColumn(
        "squares", F.transform(centroids_col, squared_distance)
    ).selectExpr(
        *profiles.columns,
        "int(array_position(squares, array_min(squares)) - 1) AS routine",
        "array_min(squares) AS squared_distance",
    )


def _init_centroids(profiles: DataFrame, n_routines: int) -> list[Profile]:
    """Sample initial centroids with k-means++, weighted by squared distance to the nearest so far.

    Each device's random number is a hash of its id, so the sample does not depend on partitioning.
    Returns fewer than ``n_routines`` centroids only if there are fewer distinct profiles.
    """
    centroids = []
    for iteration in range(n_routines):
        uniform = (
            F.pmod(F.xxhash64("device_id", F.lit(iteration)), F.lit(1 << 52)) + 0.5
        ) / (1 << 52)
        weight = F.coalesce("squared_distance", F.lit(1.0))
        candidates = _with_nearest_centroid(profiles, centroids).filter(weight > 0)
        centroids += [
            row.shares
            for row in candidates.orderBy(weight / F.log(uniform), "device_id").take(1)
        ]
    return centroids


def _update_centroids(profiles: DataFrame, centroids: list[Profile]) -> list[Profile]:
    """Return the mean of each cluster, reinitializing an empty cluster to the furthest profile."""
    clustered = _with_nearest_centroid(profiles, centroids)
    # Decimal sums do not depend on the order in which rows are added.
    mean_exprs = (
        f"double(avg(CAST(shares[{hour}] AS DECIMAL(16, 15))))" for hour in range(24)
    )
    means = dict(
        clustered.groupBy("routine")
        .agg(F.expr(f"array({', '.join(mean_exprs)})"))
        .collect()
    )
    for routine in set(range(len(centroids))) - set(means):
        reassigned = _with_nearest_centroid(profiles, list(means.values()))
        means[routine] = (
            reassigned.orderBy(F.desc("squared_distance"), "device_id").first().shares
        )
    return [means[routine] for routine in range(len(centroids))]
