"""Coordinate and distance calculations on a spherical Earth."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, expr, floor, least, lit, radians, sin, sqrt

EARTH_RADIUS_M = 6_371_000


def has_valid_coordinates() -> Column:
    """Return true if ``latitude`` and ``longitude`` are non-null and in range. (0, 0) is treated as missing."""
    in_range = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    return expr(f"({in_range} AND (latitude <> 0 OR longitude <> 0)) IS TRUE")


def haversine_distance_m(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the haversine distance in metres between two points given in degrees."""
    lat_term = sin(radians(lat_b - lat_a) / 2) ** 2
    lon_term = sin(radians(lon_b - lon_a) / 2) ** 2
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    return 2 * EARTH_RADIUS_M * asin(sqrt(least(haversine, lit(1.0))))


def cartesian_columns() -> dict[str, Column]:
    """Convert ``latitude`` and ``longitude`` to Earth-centred ``x``, ``y`` and ``z`` coordinates in metres.

    A grid in these coordinates has a uniform cell size and no discontinuity at the poles or the antimeridian.
    """
    axis_distance = f"{EARTH_RADIUS_M} * cos(radians(latitude))"
    return {
        "x": expr(f"{axis_distance} * cos(radians(longitude))"),
        "y": expr(f"{axis_distance} * sin(radians(longitude))"),
        "z": expr(f"{EARTH_RADIUS_M} * sin(radians(latitude))"),
    }


def arc_to_chord_m(distance_m: float) -> float:
    """Convert a great-circle distance to a straight-line chord length, in metres."""
    return (
        2
        * EARTH_RADIUS_M
        * math.sin(min(distance_m / (2 * EARTH_RADIUS_M), math.pi / 2))
    )


def chord_to_arc_m(chord: Column) -> Column:
    """Convert a straight-line chord length to a great-circle distance, in metres."""
    return 2 * EARTH_RADIUS_M * asin(least(chord / (2 * EARTH_RADIUS_M), lit(1.0)))


def round_to_millimetres(distance_m: Column) -> Column:
    """Convert a distance to whole millimetres for ranking. Distances that round to the same value are tied."""
    return floor(distance_m * 1000 + 0.5)
