"""Geometry on a spherical Earth.

Calculations that must hold across the antimeridian and at the poles use Earth-centred, Earth-fixed
(ECEF) x, y and z coordinates, which need no special cases there.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371
AXES = ("x", "y", "z")


def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the haversine distance between two points given in degrees."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + cos(radians({lat_a}))"
        f" * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    # Rounding can push the sum above 1. nanvl() handles that and, unlike least(), preserves nulls.
    return expr(f"{2 * EARTH_RADIUS_KM} * nanvl(asin(sqrt({haversine})), pi() / 2)")


def bearing(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the initial bearing from a to b, in radians clockwise from north."""
    a = f"radians({lat_a})"
    b = f"radians({lat_b})"
    dlon = f"radians({lon_b} - {lon_a})"
    return expr(
        f"atan2(sin({dlon}) * cos({b}), cos({a}) * sin({b}) - sin({a}) * cos({b}) * cos({dlon}))"
    )


def to_ecef(lat: str = "latitude", lon: str = "longitude") -> dict[str, Column]:
    """Return the ECEF columns x, y and z of a surface point, in kilometres."""
    xy_radius = f"{EARTH_RADIUS_KM} * cos(radians({lat}))"
    return {
        "x": expr(f"{xy_radius} * cos(radians({lon}))"),
        "y": expr(f"{xy_radius} * sin(radians({lon}))"),
        "z": expr(f"{EARTH_RADIUS_KM} * sin(radians({lat}))"),
    }


def to_ecef_velocity(speed: str, heading: str) -> dict[str, Column]:
    """Convert a ground speed in m/s and a heading in degrees to ECEF vx, vy and vz in km/s."""
    east = f"({speed}) / 1000 * sin(radians({heading}))"
    north = f"({speed}) / 1000 * cos(radians({heading}))"
    inward = f"{north} * sin(radians(latitude))"
    return {
        "vx": expr(
            f"-{east} * sin(radians(longitude)) - {inward} * cos(radians(longitude))"
        ),
        "vy": expr(
            f"{east} * cos(radians(longitude)) - {inward} * sin(radians(longitude))"
        ),
        "vz": expr(f"{north} * cos(radians(latitude))"),
    }


def chord_km(a: str, b: str) -> Column:
    """Return the Euclidean distance between two structs or aliased rows with x, y and z."""
    squared_distance = " + ".join(f"pow({a}.{axis} - {b}.{axis}, 2)" for axis in AXES)
    return expr(f"sqrt({squared_distance})")


def chord_to_arc(chord: str) -> Column:
    """Convert the chord length between two surface points to their great-circle distance."""
    diameter = 2 * EARTH_RADIUS_KM
    return expr(f"{diameter} * nanvl(asin({chord} / {diameter}), pi() / 2)")


def arc_to_chord(arc_km: float) -> float:
    """Convert the great-circle distance between two surface points to their chord length."""
    diameter = 2 * EARTH_RADIUS_KM
    return diameter * math.sin(arc_km / diameter)


def wrap_degrees(angle: str) -> Column:
    """Normalise `angle` to the range [-180, 180)."""
    return expr(f"pmod(({angle}) + 180, 360) - 180")
