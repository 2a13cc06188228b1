"""Parse stored responses from a paginated nearby-places API.

A page is ``{"data": [place, ...], "links": [{"rel", "href"}, ...]}``, with places nearest first.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightmiles.functions.arrays import evaluate_once, first_match
from nightmiles.functions.distance import is_valid_position
from nightmiles.functions.json_fields import (
    integer_field,
    list_field,
    number_field,
    parse_object,
    text_field,
)
from nightmiles.session import materialize, scoped_settings

Transform = Callable[[DataFrame], DataFrame]

_PLACE_VALUE_COLUMNS = ("name", "lat", "lon", "wiki_id")


def _with_parsed_page(responses: DataFrame) -> DataFrame:
    """Add ``page``: the parsed body, or null for an error or an incomplete body."""
    page = F.when(F.col("http_status") == 200, parse_object(F.col("body")))
    return responses.withColumn("page", evaluate_once(page))


def _allow_duplicate_map_keys(step: Transform) -> Transform:
    """Wrap ``step`` to allow duplicate keys in JSON objects, keeping the last value.

    Spark reads the setting during both planning and execution, so both must happen in ``step``.
    """

    @wraps(step)
    def wrapper(responses: DataFrame) -> DataFrame:
        settings = {"spark.sql.variant.allowDuplicateKeys": "true"}
        with scoped_settings(responses.sparkSession, settings):
            return step(responses)

    return wrapper


def _extract_place_fields(entry: Column) -> list[Column]:
    return [
        integer_field(entry, "id").alias("place_id"),
        text_field(entry, "name").alias("name"),
        number_field(entry, "latitude").alias("lat"),
        number_field(entry, "longitude").alias("lon"),
        text_field(entry, "wikiDataId").alias("wiki_id"),
    ]


@_allow_duplicate_map_keys
def resolve_lookups(responses: DataFrame) -> DataFrame:
    """Resolve each lookup to the furthest place on the last page linked from its first page.

    ``outcome`` is ``found``, or identifies the step that failed. If a path was fetched more than
    once, its latest usable response is used.
    """
    fetch_order = F.struct("fetched_at", "response_id")
    page = F.col("page")
    last_link = first_match(
        list_field(page, "links"), lambda link: text_field(link, "rel") == "last"
    )
    last_entry = F.try_element_at(list_field(page, "data"), F.lit(-1))
    place = F.struct(*_extract_place_fields(F.col("last_entry")))
    summary = F.struct(
        text_field(F.col("last_link"), "href").alias("last_path"),
        F.when(F.col("last_entry").isNotNull(), place).alias("place"),
    )
    page_summaries = materialize(
        _with_parsed_page(responses)
        .withColumn("last_link", evaluate_once(last_link))
        .withColumn("last_entry", evaluate_once(last_entry))
        .groupBy("lookup_id", "request_path")
        .agg(
            F.min(F.struct(fetch_order, "device_id")).alias("first_fetch"),
            F.max_by(summary, F.when(page.isNotNull(), fetch_order)).alias("summary"),
        )
    )
    first_pages = page_summaries.groupBy("lookup_id").agg(
        F.min("first_fetch").device_id.alias("device_id"),
        F.min_by("summary", "first_fetch").alias("first_page"),
    )
    last_pages = page_summaries.selectExpr(
        "lookup_id", "request_path AS last_path", "summary AS last_page"
    )
    outcome = (
        F.when(F.col("first_page").isNull(), "no_first_page")
        .when(F.col("last_path").isNull(), "no_last_link")
        .when(F.col("last_page").isNull(), "no_last_page")
        .when(F.col("last_page.place").isNull(), "empty_page")
        .otherwise("found")
    )
    return (
        first_pages.withColumn("last_path", F.col("first_page.last_path"))
        .join(last_pages, ["lookup_id", "last_path"], "left")
        .select(
            "lookup_id",
            "device_id",
            outcome.alias("outcome"),
            "last_page.place.place_id",
            F.col("last_page.place.name").alias("place_name"),
            "last_page.place.wiki_id",
        )
    )


@_allow_duplicate_map_keys
def sightings(responses: DataFrame) -> DataFrame:
    """Return one row per listed place or unusable response, with a null ``problem`` if valid."""
    page = F.col("page")
    entries = (
        _with_parsed_page(responses)
        .select(
            "response_id",
            "fetched_at",
            page.isNotNull().alias("is_usable"),
            F.posexplode_outer(list_field(page, "data")).alias("position", "entry"),
        )
        .filter("position IS NOT NULL OR NOT is_usable")
        .select("*", *_extract_place_fields(F.col("entry")))
    )
    has_valid_position = F.coalesce(
        is_valid_position(F.col("lat"), F.col("lon")), F.lit(False)
    )
    rejection_reason = (
        F.when(~F.col("is_usable"), "unusable_response")
        .when(F.col("place_id").isNull(), "no_id")
        .when(~has_valid_position, "bad_position")
    )
    return materialize(
        entries.withColumn("problem", rejection_reason).drop("is_usable", "entry")
    )


def upsert_places(places: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert each place's latest valid record into the gazetteer, reporting the ``action`` taken.

    A null ``name`` or ``wiki_id`` in an update does not overwrite the existing value.
    """
    update_order = F.struct("fetched_at", "response_id", "position")
    latest_updates = (
        updates.filter("problem IS NULL")
        .groupBy("place_id")
        .agg(F.max_by(F.struct(*_PLACE_VALUE_COLUMNS), update_order).alias("seen"))
    )
    existing = places.select("place_id", F.struct(*_PLACE_VALUE_COLUMNS).alias("known"))
    merged_cols = [
        F.coalesce(f"seen.{name}", f"known.{name}").alias(name)
        for name in _PLACE_VALUE_COLUMNS
    ]
    action = (
        F.when(F.col("known").isNull(), "inserted")
        .when(F.struct(*merged_cols) == F.col("known"), "unchanged")
        .otherwise("updated")
    )
    joined = existing.join(latest_updates, "place_id", "full")
    return joined.select("place_id", *merged_cols, action.alias("action"))
