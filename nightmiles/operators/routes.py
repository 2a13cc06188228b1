"""Shortest paths from each home through a graph of towns, subject to a maximum leg length.

Places with identical coordinates form one stop, identified by their lowest id. Distances are
integer millionths of a mile, so sums are exact and independent of the order legs are added in.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightmiles.functions.distance import DISTANCE_DECIMALS
from nightmiles.operators.joins import Lookup, lookup_join
from nightmiles.operators.place_search import PlaceIndex, get_geolocated_places
from nightmiles.session import materialize, repartition_for_compute

MAX_LEG_MILES = 15.0

_UNITS_PER_MILE = 10**DISTANCE_DECIMALS
_LEGS_PER_ITERATION = 4


def find_places_reachable_by_route(
    runners: DataFrame, places: DataFrame, max_leg_miles: float = MAX_LEG_MILES
) -> DataFrame:
    """Return ``(device_id, place_id, route_miles)`` for places within a runner's ``total_miles``.

    Runners with the same home coordinates share one search, bounded by their highest mileage.
    """
    location_keys = ["lat", "lon"]
    geolocated = get_geolocated_places(places)
    stops = materialize(
        geolocated.groupBy(*location_keys).agg(F.min("place_id").alias("place_id"))
    )
    origins = stops.withColumnRenamed("place_id", "stop")
    index = PlaceIndex(stops)
    leg_length = _miles_to_units(F.col("distance_miles"))
    legs = materialize(
        index.within(origins, ["stop"], F.lit(max_leg_miles))
        .filter("stop <> place_id")
        .select("stop", F.col("place_id").alias("next_stop"), leg_length.alias("leg"))
    )
    homes = materialize(
        runners.groupBy(*location_keys).agg(
            F.min("device_id").alias("home"), F.max("total_miles").alias("total_miles")
        )
    )
    max_distance = F.floor(F.col("total_miles") * _UNITS_PER_MILE)
    first_legs = index.within(
        homes, ["home"], F.least("total_miles", F.lit(max_leg_miles))
    ).select(
        "home",
        max_distance.alias("budget"),
        F.col("place_id").alias("stop"),
        leg_length.alias("route"),
    )
    runners_with_home = lookup_join(
        runners, homes.drop("total_miles"), location_keys, "inner"
    )
    routes = lookup_join(
        runners_with_home, _search(first_legs, legs), ["home"], "inner"
    )
    places_at_stop = geolocated.join(origins, location_keys).select("stop", "place_id")
    reachable = lookup_join(
        routes.filter(F.col("route") <= max_distance), places_at_stop, ["stop"], "inner"
    )
    route_miles = (F.col("route") / _UNITS_PER_MILE).alias("route_miles")
    return reachable.select("device_id", "place_id", route_miles)


def _miles_to_units(distance_miles: Column) -> Column:
    return F.rint(distance_miles * _UNITS_PER_MILE).cast("bigint")


def _search(first_legs: DataFrame, legs: DataFrame) -> DataFrame:
    """Extend newly improved routes by a few legs per iteration until the distances converge.

    A home with no improved routes has converged and is excluded from later iterations.
    Each home has at most one route per stop, so routes can be partitioned by home. When the
    adjacency list is broadcast, all legs in an iteration reuse that partitioning without another
    shuffle.
    """
    adjacency_list = legs.groupBy("stop").agg(
        F.collect_list(F.struct("next_stop", "leg")).alias("exits")
    )
    adjacency_lookup = Lookup(materialize(adjacency_list), ["stop"])
    converged = []
    active = materialize(first_legs.withColumn("is_fresh", F.lit(True)))
    while not (converged and active.isEmpty()):
        active = repartition_for_compute(active, "home")
        for _ in range(_LEGS_PER_ITERATION):
            active = _extend_routes(adjacency_lookup.join(active))
        has_updates = F.bool_or("is_fresh").over(Window.partitionBy("home"))
        best_routes = materialize(active.withColumn("goes_on", has_updates))
        converged.append(
            best_routes.filter("NOT goes_on").select("home", "stop", "route")
        )
        active = best_routes.filter("goes_on")
    return reduce(DataFrame.union, converged)


def _extend_routes(routes: DataFrame) -> DataFrame:
    """Relax the outgoing edges (``exits``) of improved routes, keeping the shortest per stop."""
    self_loop_sql = "array(struct(stop AS next_stop, 0L AS leg))"
    edges_sql = f"inline(IF(is_fresh AND exits IS NOT NULL, concat({self_loop_sql}, exits), {self_loop_sql}))"
    return (
        routes.selectExpr("home", "budget", "stop AS last_stop", "route", edges_sql)
        .filter("route + leg <= budget")
        .groupBy("home", "budget", F.col("next_stop").alias("stop"))
        .agg(
            F.expr("min(route + leg) AS route"),
            F.expr(
                "NOT min(route + leg) <=> min(IF(next_stop = last_stop, route, NULL)) is_fresh"
            ),
        )
    )
