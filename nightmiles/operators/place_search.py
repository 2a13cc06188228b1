"""Exact distance searches that avoid a cross join between origins and places.

Places are projected onto the unit sphere and indexed in a hierarchical grid of cubic cells. A
search descends from the coarsest level with one equi-join per level, each time pruning cells that
cannot contain a match. Each cell stores one of its places, the anchor, and an upper bound on the
distance from the anchor to its other places. Pruning relies on the triangle inequality, so it is
valid at any radius and latitude.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightmiles.functions.arrays import evaluate_once
from nightmiles.functions.distance import (
    chord_length,
    haversine_miles,
    is_valid_position,
    unit_vector,
)
from nightmiles.operators.joins import lookup_join
from nightmiles.session import materialize, repartition_for_compute

# Cells per axis at each level, from the eight octants down to cells 31 miles wide. The sphere
# intersects fewer than 340,000 cells in total, which bounds the index size for any number of places.
_GRID_DIVISIONS = (2, 4, 16, 64, 256)

# About 20 feet on the unit sphere. Cells this close to a bound are kept so that floating-point
# error cannot prune a match; the exact distance filter is applied to individual places.
_TOLERANCE = 1e-6


def _grid_cell_id_sql(divisions: int) -> str:
    """Return SQL for the id of the cell containing ``x, y, z``, unique across all grid levels."""
    cell_id = f"{divisions}L"
    for axis in "xyz":
        axis_index = f"least(floor(({axis} + 1) * {divisions // 2}), {divisions - 1})"
        cell_id = f"({cell_id} * {_GRID_DIVISIONS[-1]} + {axis_index})"
    return cell_id


def _with_unit_vector(df: DataFrame) -> DataFrame:
    return df.withColumns(dict(zip("xyz", unit_vector(F.col("lat"), F.col("lon")))))


def get_geolocated_places(
    places: DataFrame, max_per_location: int | None = None
) -> DataFrame:
    """Return the places with valid coordinates.

    If ``max_per_location`` is N, keep only the N lowest ids at each location. All rankings break
    ties by lowest id, so the others could never appear in a top-N result.
    """
    geolocated = places.filter(is_valid_position(F.col("lat"), F.col("lon")))
    if max_per_location is None:
        return geolocated
    rank = F.row_number().over(Window.partitionBy("lat", "lon").orderBy("place_id"))
    ranked = geolocated.withColumn("rank", rank)
    return materialize(ranked.filter(F.col("rank") <= max_per_location).drop("rank"))


class PlaceIndex:
    """Spatial index over the output of `get_geolocated_places`.

    Origins have ``lat`` and ``lon`` and are uniquely identified by ``keys``. Results contain the
    origin columns, the place columns except coordinates, and ``distance_miles``. Origins with no
    match are omitted.
    """

    def __init__(self, places: DataFrame) -> None:
        points = _with_unit_vector(places)
        self._place_columns = places.drop("lat", "lon").columns
        self._members = points.selectExpr(
            f"{_grid_cell_id_sql(_GRID_DIVISIONS[-1])} AS cube",
            "lat AS place_lat",
            "lon AS place_lon",
            *self._place_columns,
        )
        hierarchy_sql = ", ".join(
            f"struct({_grid_cell_id_sql(parent)} AS cube, {_grid_cell_id_sql(child)} AS inner_cube)"
            for parent, child in zip(_GRID_DIVISIONS, _GRID_DIVISIONS[1:])
        )
        anchor_coords = {axis: f"min_by({axis}, place_id)" for axis in "xyz"}
        squared_extent = " + ".join(
            f"pow(greatest(max({axis}) - {coord}, {coord} - min({axis})), 2)"
            for axis, coord in anchor_coords.items()
        )
        self._cubes = materialize(
            points.selectExpr("*", f"inline(array({hierarchy_sql}))")
            .groupBy("cube", "inner_cube")
            .agg(
                F.expr(f"sqrt({squared_extent}) + {_TOLERANCE} AS extent"),
                *(
                    F.expr(f"{coord} AS anchor_{axis}")
                    for axis, coord in anchor_coords.items()
                ),
            )
        )

    def within(
        self, origins: DataFrame, keys: Sequence[str], radius: Column
    ) -> DataFrame:
        """Return all places at most ``radius`` miles from each origin."""
        candidates = self._search(
            origins, keys, {"high": chord_length(radius)}, tightened={}
        )
        return candidates.filter(F.col("distance_miles") <= radius)

    def furthest_within(
        self, origins: DataFrame, keys: Sequence[str], radius: Column
    ) -> DataFrame:
        """Return the furthest place within ``radius`` miles, searching only near the boundary."""
        lower_bound = F.expr(f"IF(gap + {_TOLERANCE} <= high, gap, 0)")
        tightened = {"low": F.max(lower_bound).over(Window.partitionBy(*keys))}
        candidates = self._search(
            origins, keys, {"high": chord_length(radius)}, tightened
        )
        within_radius = candidates.filter(F.col("distance_miles") <= radius)
        return _top_n_per_key(within_radius, keys, F.desc("distance_miles"), 1).drop(
            "nearness"
        )

    def nearest_beyond(
        self, origins: DataFrame, keys: Sequence[str], radius: Column
    ) -> DataFrame:
        """Return the nearest place more than ``radius`` miles away, with no maximum distance."""
        upper_bound = F.expr(f"IF(gap - {_TOLERANCE} > low, gap, high)")
        tightened = {"high": F.min(upper_bound).over(Window.partitionBy(*keys))}
        candidates = self._search(
            origins, keys, {"low": chord_length(radius)}, tightened
        )
        beyond_radius = candidates.filter(F.col("distance_miles") > radius)
        return _top_n_per_key(beyond_radius, keys, F.asc("distance_miles"), 1).drop(
            "nearness"
        )

    def nearest(self, origins: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
        """Return the ``n`` nearest places, ranked by ``nearness``, with no maximum distance."""
        distance_window = Window.partitionBy(*keys).orderBy("gap")
        full_window = distance_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        tightened = {"high": F.least("high", F.nth_value("gap", n).over(full_window))}
        candidates = self._search(origins, keys, {}, tightened)
        return _top_n_per_key(candidates, keys, F.asc("distance_miles"), n)

    def _search(
        self,
        origins: DataFrame,
        keys: Sequence[str],
        bounds: dict[str, Column],
        tightened: dict[str, Column],
    ) -> DataFrame:
        """Join origins to the places in cells overlapping the distance range ``[low, high]``.

        ``bounds`` are chord lengths on the unit sphere. The ``tightened`` expressions narrow them
        at each grid level using ``gap``, the distance from the origin to each remaining anchor.
        """
        corners = ", ".join(
            f"({x}, {y}, {z})" for x in (-1, 1) for y in (-1, 1) for z in (-1, 1)
        )
        octants = repartition_for_compute(origins, *keys).selectExpr(
            "*", f"inline(array({corners})) AS (x, y, z)"
        )
        initial_cols = {
            "cube": F.expr(_grid_cell_id_sql(_GRID_DIVISIONS[0])),
            "low": F.lit(0.0),
            "high": F.lit(2.0),
        }
        candidates = _with_unit_vector(octants.withColumns({**initial_cols, **bounds}))
        passthrough_cols = [name for name in candidates.columns if name != "cube"]
        anchor_distance = "sqrt(pow(x - anchor_x, 2) + pow(y - anchor_y, 2) + pow(z - anchor_z, 2)) AS gap"
        is_in_bounds = "gap + extent >= low AND gap - extent <= high"
        for _ in _GRID_DIVISIONS[1:]:
            candidates = (
                candidates.drop("extent")
                .join(F.broadcast(self._cubes), "cube")
                .selectExpr(
                    *passthrough_cols, "inner_cube AS cube", "extent", anchor_distance
                )
                .filter(is_in_bounds)
            )
            if tightened:
                candidates = candidates.withColumns(tightened).filter(is_in_bounds)
        distance = haversine_miles(
            *map(F.col, ("lat", "lon", "place_lat", "place_lon"))
        )
        return lookup_join(candidates, self._members, ["cube"], "inner").select(
            *origins.columns,
            *self._place_columns,
            evaluate_once(distance).alias("distance_miles"),
        )


def _top_n_per_key(
    candidates: DataFrame, keys: Sequence[str], order_by: Column, n: int
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(order_by, "place_id"))
    return candidates.withColumn("nearness", rank).filter(F.col("nearness") <= n)
