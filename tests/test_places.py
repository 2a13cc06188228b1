"""Test spatial searches and routing against brute-force reference implementations."""

import math
import random

import pytest
from pyspark.sql import functions as F

from nightmiles.operators import place_responses, routes, travel
from nightmiles.operators.place_search import PlaceIndex, get_geolocated_places
from nightmiles.plans.inputs import read_readings
from nightmiles.plans.places import merge_place_responses, places_reached_by_hops
from nightmiles.session import scoped_settings
from nightmiles.sources.tables import read_table
from tests.support import assert_same_rows, frame, query_rows, collect_rows

KEY_COLUMNS = ["device_id"]
ORIGINS_SCHEMA = "device_id BIGINT, lat DOUBLE, lon DOUBLE, total_miles DOUBLE"
PLACES_SCHEMA = "place_id BIGINT, lat DOUBLE, lon DOUBLE"


def haversine_miles(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, point) for point in (a, b))
    sin_half_dlat = math.sin((lat_b - lat_a) / 2)
    sin_half_dlon = math.sin((lon_b - lon_a) / 2)
    half_chord = math.sqrt(
        sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlon**2
    )
    return round(2 * 3958.7613 * math.asin(min(1, half_chord)), 6)


def generate_random_points(rng, count):
    """Generate points worldwide, concentrated at the poles, the date line and grid cell corners."""
    points = []
    for _ in range(count):
        lat, lon = rng.choice(
            [(0, 0), (0, 90), (20, 180), (90, 0), (-90, 0), (36, -79)]
        )
        spread = rng.choice([0, 0.01, 1, 30, 180])
        lat = max(-90, min(90, lat + rng.uniform(-spread, spread) / 2))
        points.append((lat, (lon + rng.uniform(-spread, spread) + 180) % 360 - 180))
    return points


@pytest.fixture(scope="module")
def globe(spark):
    """Return a place index, origins, and each origin's radius with all places sorted by distance."""
    rng = random.Random(0)
    points = generate_random_points(rng, 1500)
    origins, ground_truth = [], {}
    for device_id, origin in enumerate(generate_random_points(rng, 150)):
        ranked = sorted(
            (haversine_miles(origin, point), place_id)
            for place_id, point in enumerate(points)
        )
        radius = rng.choice(
            [0, 5, 300, 12_000, 99_999, rng.choice(ranked)[0], ranked[-1][0]]
        )
        origins.append((device_id, *origin, radius))
        ground_truth[device_id] = radius, ranked
    places = frame(
        spark,
        PLACES_SCHEMA,
        [(place_id, *point) for place_id, point in enumerate(points)],
    )
    return (
        PlaceIndex(get_geolocated_places(places)),
        frame(spark, ORIGINS_SCHEMA, origins),
        ground_truth,
    )


def assert_matches_expected_places(result, ground_truth, select_expected):
    expected = [
        (device_id, *pair)
        for device_id, args in ground_truth.items()
        for pair in select_expected(*args)
    ]
    assert_same_rows(
        collect_rows(result, "device_id", "distance_miles", "place_id"), expected
    )


def inside(radius, ranked):
    return [pair for pair in ranked if pair[0] <= radius]


def test_finds_all_places_within_radius(globe):
    index, origins, ground_truth = globe
    assert_matches_expected_places(
        index.within(origins, KEY_COLUMNS, F.col("total_miles")), ground_truth, inside
    )


def test_finds_furthest_place_within_radius(globe):
    index, origins, ground_truth = globe
    result = index.furthest_within(origins, KEY_COLUMNS, F.col("total_miles"))
    assert_matches_expected_places(
        result,
        ground_truth,
        lambda *args: sorted(inside(*args), key=lambda p: -p[0])[:1],
    )


def test_finds_nearest_place_beyond_radius(globe):
    index, origins, ground_truth = globe
    result = index.nearest_beyond(origins, KEY_COLUMNS, F.col("total_miles"))
    assert_matches_expected_places(
        result,
        ground_truth,
        lambda radius, ranked: ranked[len(inside(radius, ranked)) :][:1],
    )


def test_finds_k_nearest_places(globe):
    index, origins, ground_truth = globe
    assert_matches_expected_places(
        index.nearest(origins, KEY_COLUMNS, 5),
        ground_truth,
        lambda _, ranked: ranked[:5],
    )


def compute_shortest_routes(origins, places):
    """Compute shortest paths within each origin's mileage by relaxing edges until convergence."""
    points = {place_id: (lat, lon) for place_id, lat, lon in places}
    pairs = [
        (a, b, haversine_miles(points[a], points[b])) for a in points for b in points
    ]
    edges = [pair for pair in pairs if pair[2] <= 15]
    rows = []
    for device_id, lat, lon, max_miles in origins:
        direct_miles = {
            place_id: haversine_miles((lat, lon), point)
            for place_id, point in points.items()
        }
        shortest = {
            place_id: miles if miles <= 15 else math.inf
            for place_id, miles in direct_miles.items()
        }
        while updates := [
            (b, shortest[a] + miles)
            for a, b, miles in edges
            if shortest[a] + miles < shortest[b]
        ]:
            for place_id, route_miles in updates:
                shortest[place_id] = min(shortest[place_id], route_miles)
        rows += [
            (device_id, *pair) for pair in shortest.items() if pair[1] <= max_miles
        ]
    return rows


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_routes_detour_around_gaps_and_cross_date_line(spark, broadcast_limit):
    detour_points = [
        (0, 179.9),
        (0, 179.9),
        (0.2, 179.9),
        (0.3, -179.95),
        (0.2, -179.8),
        (0, -179.8),
    ]
    places = [
        (place_id, *point)
        for place_id, point in enumerate([*detour_points, (0, -179.5)])
    ]
    origins = [
        (1, 0, 179.8, 500),
        (2, 0, 179.9, 0),
        (3, 0, 179.8, 30),
        (4, 40, 0, 99_999),
    ]
    with scoped_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        result = routes.find_places_reachable_by_route(
            frame(spark, ORIGINS_SCHEMA, origins),
            frame(spark, PLACES_SCHEMA, [*places, (9, None, 0)]),
        )
    expected = compute_shortest_routes(origins, places)
    assert [place_id for device_id, place_id, _ in expected if device_id == 1] == [
        0,
        1,
        2,
        3,
        4,
        5,
    ]
    assert_same_rows(collect_rows(result), expected)


def test_routes_match_brute_force_on_edge_case_data(spark, awkward_dir):
    devices = read_table(spark, awkward_dir, "devices")
    origins = collect_rows(
        travel.get_homes_with_total_miles(read_readings(spark, awkward_dir), devices)
    )
    places = query_rows(awkward_dir, "SELECT place_id, lat, lon FROM valid_places")
    result = collect_rows(places_reached_by_hops(spark, awkward_dir))
    assert_same_rows(result, compute_shortest_routes(origins, places))


def test_merge_place_responses_is_idempotent(spark, awkward_dir, tmp_path):
    merged = merge_place_responses(spark, awkward_dir, str(tmp_path))
    updates = place_responses.sightings(
        read_table(spark, awkward_dir, "place_responses")
    )
    published = read_table(spark, str(tmp_path / "public"), "places")
    remerged = place_responses.upsert_places(published, updates)
    assert set(collect_rows(remerged, "action")) == {("unchanged",)}
    assert_same_rows(
        collect_rows(remerged.drop("action")), collect_rows(merged.drop("action"))
    )
    rejection_reasons = collect_rows(
        spark.read.parquet(str(tmp_path / "public" / "unusable")), "problem"
    )
    assert set(rejection_reasons) == {
        ("unusable_response",),
        ("no_id",),
        ("bad_position",),
    }
