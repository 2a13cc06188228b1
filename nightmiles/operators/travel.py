"""Geospatial queries that treat each pet's miles as a straight-line distance from home."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightmiles.functions.arrays import first_match
from nightmiles.functions.clock import midnight
from nightmiles.functions.distance import (
    EARTH_RADIUS_MILES,
    is_valid_position,
    rotations_to_miles,
    parse_degrees,
)
from nightmiles.operators import odometer
from nightmiles.operators.joins import lookup_join
from nightmiles.operators.place_search import PlaceIndex, get_geolocated_places
from nightmiles.operators.readings import DEVICE_KEYS, sum_by_night
from nightmiles.operators.reports import WINDOW_DAYS, is_before_window
from nightmiles.operators.running_totals import so_far
from nightmiles.session import materialize

ARTICLE_SITE = "enwiki"

_MAX_DISTANCE_MILES = math.ceil(math.pi * EARTH_RADIUS_MILES)


def get_home_locations(devices: DataFrame) -> DataFrame:
    """Return ``(device_id, lat, lon)`` for devices with valid home coordinates."""
    lat, lon = F.col("lat"), F.col("lon")
    parsed = devices.select(
        "device_id", parse_degrees(lat).alias("lat"), parse_degrees(lon).alias("lon")
    )
    return parsed.filter(is_valid_position(lat, lon))


def get_homes_with_total_miles(
    readings: DataFrame, devices: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return home locations with ``total_miles`` (0 if no readings) and any extra aggregates."""
    total = rotations_to_miles(F.sum("rotations")).alias("total_miles")
    metrics = readings.groupBy("device_id").agg(total, *extra_aggs)
    return materialize(
        get_home_locations(devices)
        .join(metrics, "device_id", "left")
        .fillna(0, "total_miles")
    )


def _search_reachable_places(origins: DataFrame, places: DataFrame) -> DataFrame:
    index = PlaceIndex(get_geolocated_places(places.select("place_id", "lat", "lon")))
    matches = index.within(origins, DEVICE_KEYS, F.col("total_miles"))
    return matches.select("device_id", "place_id", "distance_miles")


def _build_place_index(places: DataFrame, per_spot: int) -> PlaceIndex:
    return PlaceIndex(
        get_geolocated_places(places.withColumnRenamed("name", "place_name"), per_spot)
    )


def find_reachable_places(
    readings: DataFrame, devices: DataFrame, places: DataFrame
) -> DataFrame:
    """Return all places within each pet's lifetime miles of home, ranked nearest first."""
    distance_window = Window.partitionBy("device_id").orderBy(
        "distance_miles", "place_id"
    )
    reachable = _search_reachable_places(
        get_homes_with_total_miles(readings, devices), places
    )
    return reachable.withColumn("nearness", F.row_number().over(distance_window))


def furthest_place(
    readings: DataFrame, devices: DataFrame, places: DataFrame
) -> DataFrame:
    """Return each pet's furthest reachable place, with null place columns if there is none."""
    origins = get_homes_with_total_miles(readings, devices)
    index = _build_place_index(places, per_spot=1)
    matches = index.furthest_within(origins, DEVICE_KEYS, F.col("total_miles"))
    furthest = matches.select(
        "device_id", "place_id", "place_name", "wiki_id", "distance_miles"
    )
    return origins.select("device_id", "total_miles").join(
        furthest, "device_id", "left"
    )


def find_next_place(
    readings: DataFrame, devices: DataFrame, places: DataFrame, as_of: date
) -> DataFrame:
    """Return each pet's nearest unreached place and the days to reach it at last week's pace."""
    in_last_week = ~is_before_window(as_of) & (F.col("ts") < midnight(as_of))
    daily_miles = (
        rotations_to_miles(F.sum(F.when(in_last_week, F.col("rotations"))))
        / WINDOW_DAYS
    )
    origins = get_homes_with_total_miles(
        readings, devices, daily_miles.alias("daily_miles")
    )
    index = _build_place_index(places, per_spot=1)
    matches = index.nearest_beyond(origins, DEVICE_KEYS, F.col("total_miles"))
    next_places = matches.selectExpr(
        "device_id",
        "place_id",
        "place_name",
        "distance_miles - total_miles AS miles_to_go",
        "(distance_miles - total_miles) / daily_miles AS days_to_go",
    )
    return origins.select("device_id", "total_miles").join(
        next_places, "device_id", "left"
    )


def find_nearest_places(
    devices: DataFrame, places: DataFrame, count: int = 5
) -> DataFrame:
    """Return the ``count`` nearest places to each home, searching once per distinct location."""
    location_keys = ["lat", "lon"]
    homes = get_home_locations(devices)
    index = _build_place_index(places, per_spot=count)
    nearest = materialize(
        index.nearest(homes.select(*location_keys).distinct(), location_keys, count)
    )
    return lookup_join(homes, nearest, location_keys, "inner").select(
        "device_id", "nearness", "place_id", "place_name", "distance_miles"
    )


def _range_join_places(
    steps: DataFrame, reachable: DataFrame, band_miles: float, how: str
) -> DataFrame:
    """Range join each odometer step to the places whose distance falls within that step.

    Both sides are binned into distance bands, so each place is only compared with the few steps
    in its band.
    """
    start_miles = rotations_to_miles(F.col("before"))
    end_miles = rotations_to_miles(F.col("through"))
    last_band = F.floor(F.least(end_miles, F.lit(_MAX_DISTANCE_MILES)) / band_miles)
    bands = F.sequence(F.floor(start_miles / band_miles), last_band)
    band = F.explode_outer(F.when(start_miles <= _MAX_DISTANCE_MILES, bands))
    distance = F.col("distance_miles")
    join_condition = (
        (F.col("device_id") == F.col("runner_id"))
        & (F.col("band") == F.floor(distance / band_miles))
        & (distance <= end_miles)
        & ((distance > start_miles) | (start_miles == 0))
    )
    targets = reachable.withColumnRenamed("device_id", "runner_id")
    return steps.withColumn("band", band).join(targets, join_condition, how)


def compute_arrival_times(
    readings: DataFrame, devices: DataFrame, places: DataFrame
) -> DataFrame:
    """Return the timestamp at which each pet's cumulative distance first reached each place."""
    hourly_steps = materialize(odometer.build_hourly_steps(readings))
    reachable = materialize(
        _search_reachable_places(
            get_homes_with_total_miles(hourly_steps, devices), places
        )
    )
    arrival_hours = _range_join_places(
        hourly_steps, reachable, band_miles=1.0, how="left_semi"
    )
    timestamp_steps = odometer.build_timestamp_steps(readings, arrival_hours)
    return _range_join_places(
        timestamp_steps, reachable, band_miles=0.25, how="inner"
    ).selectExpr(
        "device_id",
        "place_id",
        "distance_miles",
        "ts AS reached_at",
        "through AS rotations_then",
    )


def get_article_links(
    places: DataFrame, articles: DataFrame, site: str = ARTICLE_SITE
) -> DataFrame:
    """Return ``(place_id, article_title, article_url)`` for places with an article on ``site``."""
    link = first_match("sitelinks", lambda x: (x.site == site) & x.url.isNotNull())
    links = articles.select("wiki_id", link.alias("link")).dropna(subset="link")
    return places.join(links, "wiki_id").selectExpr(
        "place_id", "link.title AS article_title", "link.url AS article_url"
    )


def build_travel_diary(
    readings: DataFrame, devices: DataFrame, places: DataFrame, articles: DataFrame
) -> DataFrame:
    """Return the furthest place reached by the end of each active night, with its article link."""
    cumulative_window = so_far(DEVICE_KEYS, "night")
    nightly_totals = (
        sum_by_night(readings)
        .join(get_home_locations(devices), "device_id")
        .drop("lat", "lon")
    )
    nightly_steps = materialize(odometer.build_period_steps(nightly_totals, "night"))
    reachable = _search_reachable_places(
        get_homes_with_total_miles(nightly_steps, devices), places
    )
    furthest = F.min(
        F.expr("IF(place_id IS NULL, NULL, struct(-distance_miles, place_id))")
    )
    entries = (
        _range_join_places(nightly_steps, reachable, band_miles=1.0, how="left")
        .groupBy(
            "device_id",
            "night",
            rotations_to_miles(F.col("through")).alias("miles_so_far"),
        )
        .agg(furthest.place_id.alias("place_id"))
        .withColumn(
            "place_id", F.last("place_id", ignorenulls=True).over(cumulative_window)
        )
    )
    links = materialize(get_article_links(places, articles))
    return lookup_join(entries, links, ["place_id"]).select(
        "device_id", "night", "miles_so_far", "place_id", "article_title", "article_url"
    )
