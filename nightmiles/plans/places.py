"""Jobs that map wheel mileage to geographic places."""

from __future__ import annotations

from datetime import date
from posixpath import join

from pyspark.sql import DataFrame, SparkSession

from nightmiles.operators import place_responses, routes, travel
from nightmiles.plans import DEFAULT_AS_OF
from nightmiles.plans.inputs import read_readings
from nightmiles.session import new_work_dir
from nightmiles.sources.publishing import Publisher
from nightmiles.sources.tables import read_table
from nightmiles.sources.writers import write_tables


def _read_travel_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    devices, places = (
        read_table(spark, data_dir, name) for name in ("devices", "places")
    )
    return read_readings(spark, data_dir), devices, places


def furthest_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the furthest place within each pet's lifetime miles of home."""
    return travel.furthest_place(*_read_travel_inputs(spark, data_dir))


def places_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all places within each pet's lifetime miles of home, ranked nearest first."""
    return travel.find_reachable_places(*_read_travel_inputs(spark, data_dir))


def next_place(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each pet's nearest unreached place, with the remaining miles and estimated days."""
    return travel.find_next_place(*_read_travel_inputs(spark, data_dir), as_of)


def nearest_places_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest places to each home."""
    devices = read_table(spark, data_dir, "devices")
    return travel.find_nearest_places(devices, read_table(spark, data_dir, "places"))


def place_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp at which each place became reachable for each pet."""
    return travel.compute_arrival_times(*_read_travel_inputs(spark, data_dir))


def nightly_furthest_place_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the furthest place reached after each night, with its Wikipedia article link."""
    articles = read_table(spark, data_dir, "place_articles")
    return travel.build_travel_diary(*_read_travel_inputs(spark, data_dir), articles)


def places_reached_by_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places each pet can reach in hops of at most 15 miles between places."""
    readings, devices, places = _read_travel_inputs(spark, data_dir)
    return routes.find_places_reachable_by_route(
        travel.get_homes_with_total_miles(readings, devices), places
    )


def furthest_place_from_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the furthest place for each saved web lookup, or the step at which it failed."""
    return place_responses.resolve_lookups(
        read_table(spark, data_dir, "place_responses")
    )


def merge_place_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new, renamed and moved places from saved web responses and publish the gazetteer."""
    observations = place_responses.sightings(
        read_table(spark, data_dir, "place_responses")
    )
    merged = place_responses.upsert_places(
        read_table(spark, data_dir, "places"), observations
    )
    rejected = observations.filter("problem IS NOT NULL")
    publisher = Publisher.inside(spark, output_dir or new_work_dir(spark, "gazetteer"))
    with publisher.run() as run_dir:
        write_tables(
            {
                join(run_dir, "places.parquet"): merged,
                join(run_dir, "unusable"): rejected,
            }
        )
    return spark.read.schema(merged.schema).parquet(publisher.path("places.parquet"))
