"""Wheel distance and great-circle distance calculations, in miles."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard wheel diameter and rotation-to-mile conversion factors.
WHEEL_DIAMETER_INCHES = 8.5
INCHES_PER_MILE = 63360
MILES_PER_ROTATION = math.pi * WHEEL_DIAMETER_INCHES / INCHES_PER_MILE
ROTATIONS_PER_MILE = math.ceil(1 / MILES_PER_ROTATION)

EARTH_RADIUS_MILES = 3958.7613
DISTANCE_DECIMALS = 6


def rotations_to_miles(
    rotations: Column, diameter_inches: Column | float = WHEEL_DIAMETER_INCHES
) -> Column:
    """Convert wheel rotations to miles."""
    return rotations * (math.pi * diameter_inches / INCHES_PER_MILE)


def parse_degrees(text: Column) -> Column:
    """Parse a coordinate in plain decimal notation, returning null if invalid."""
    return F.when(text.rlike(r"\A[+-]?\d+(?:\.\d+)?\z"), text.try_cast("double"))


def is_valid_position(lat: Column, lon: Column) -> Column:
    """Check that both coordinates are in range. NaN fails because it sorts above all numbers."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def haversine_miles(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return great-circle miles, rounded to six decimals so equal distances compare equal."""
    lat_term = F.sin(F.radians(lat_b - lat_a) / 2)
    lon_term = F.sin(F.radians(lon_b - lon_a) / 2)
    half_chord = F.sqrt(
        lat_term**2 + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term**2
    )
    clamped = F.when(half_chord > 1, 1.0).otherwise(half_chord)
    return F.round(2 * EARTH_RADIUS_MILES * F.asin(clamped), DISTANCE_DECIMALS)


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Convert a position to a 3D unit vector, avoiding edge cases at the antimeridian and poles."""
    cos_lat = F.cos(F.radians(lat))
    lon_radians = F.radians(lon)
    return (
        cos_lat * F.cos(lon_radians),
        cos_lat * F.sin(lon_radians),
        F.sin(F.radians(lat)),
    )


def chord_length(surface_miles: Column) -> Column:
    """Convert a great-circle distance in miles to a chord length on the unit sphere."""
    return 2 * F.sin(
        F.least(surface_miles / (2 * EARTH_RADIUS_MILES), F.lit(math.pi / 2))
    )
