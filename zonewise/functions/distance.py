"""SQL expressions for distances in metres from a row's ``longitude`` and ``latitude``.

Distances use an equirectangular approximation at the city's latitude. Degrees are subtracted before
they are scaled, which preserves precision over short distances.
"""

from __future__ import annotations

# Metres per degree at the city's latitude.
METRES_PER_DEGREE_LONGITUDE = 100_500.0
METRES_PER_DEGREE_LATITUDE = 110_800.0

# Distances below a millimetre are floating-point noise.
DISTANCE_TOLERANCE_M = 0.001


def metres_east(delta_lon: str) -> str:
    """Return SQL that converts a longitude difference to metres."""
    return f"(({delta_lon}) * {METRES_PER_DEGREE_LONGITUDE}D)"


def metres_north(delta_lat: str) -> str:
    """Return SQL that converts a latitude difference to metres."""
    return f"(({delta_lat}) * {METRES_PER_DEGREE_LATITUDE}D)"


def offset_length_metres(delta_lon: str, delta_lat: str) -> str:
    """Return SQL for the length in metres of an offset given in degrees.

    Uses ``sqrt`` because Java's ``hypot`` guards against overflow and is far slower.
    """
    return f"sqrt({_dot((delta_lon, delta_lat), (delta_lon, delta_lat))})"


def distance_to_point(longitude: str, latitude: str) -> str:
    """Return SQL for the distance to the given point."""
    return offset_length_metres(f"longitude - {longitude}", f"latitude - {latitude}")


def distance_to_edge() -> str:
    """Return SQL for the distance to the nearest point on the row's edge ``x1, y1, x2, y2``."""
    offset = ("longitude - x1", "latitude - y1")
    edge = ("x2 - x1", "y2 - y1")
    edge_fraction = (
        f"least(1D, greatest(0D, try_divide({_dot(offset, edge)}, {_dot(edge, edge)})))"
    )
    return offset_length_metres(
        f"{offset[0]} - {edge_fraction} * ({edge[0]})",
        f"{offset[1]} - {edge_fraction} * ({edge[1]})",
    )


def min_distance_to_box() -> str:
    """Return SQL for the distance to the nearest point of the row's bounding box ``west, south, east, north``."""
    return offset_length_metres(
        "greatest(west - longitude, longitude - east, 0D)",
        "greatest(south - latitude, latitude - north, 0D)",
    )


def max_distance_to_box() -> str:
    """Return SQL for the distance to the farthest point of the row's bounding box ``west, south, east, north``."""
    return offset_length_metres(
        "greatest(longitude - west, east - longitude)",
        "greatest(latitude - south, north - latitude)",
    )


def _dot(a: tuple[str, str], b: tuple[str, str]) -> str:
    return f"{metres_east(a[0])} * {metres_east(b[0])} + {metres_north(a[1])} * {metres_north(b[1])}"
