"""Geometry on positions, which are ``struct<latitude: double, longitude: double>`` in degrees."""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
HALF_EQUATOR_M = math.pi * EARTH_RADIUS_M

_Z_ORDER_BITS = 31


def distance_m(a: Column, b: Column) -> Column:
    """Return the great-circle distance. The haversine formula stays accurate for nearby points."""
    sin_half_dlat = F.sin(F.radians(b["latitude"] - a["latitude"]) / 2)
    sin_half_dlon = F.sin(F.radians(b["longitude"] - a["longitude"]) / 2)
    cos_lat_product = F.cos(F.radians(a["latitude"])) * F.cos(F.radians(b["latitude"]))
    haversine = F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def to_cartesian(position: Column) -> list[Column]:
    """Return Earth-centred x, y and z in metres, which avoid pole and antimeridian edge cases."""
    latitude = F.radians(position["latitude"])
    longitude = F.radians(position["longitude"])
    xy_radius = EARTH_RADIUS_M * F.cos(latitude)
    return [
        xy_radius * F.cos(longitude),
        xy_radius * F.sin(longitude),
        EARTH_RADIUS_M * F.sin(latitude),
    ]


def distance_matrix(points_a: np.ndarray, points_b: np.ndarray) -> np.ndarray:
    """Return pairwise great-circle distances between two small sets of ``to_cartesian`` points."""
    chords = np.linalg.norm(points_a[:, None] - points_b, axis=2)
    return 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(chords / (2 * EARTH_RADIUS_M), 1))


def grid_cell(position: Column, cell_size_m: float) -> Column:
    """Return the index of the 3D Cartesian grid cell that contains the position."""
    return F.array(*(F.floor(axis / cell_size_m) for axis in to_cartesian(position)))


def z_order(position: Column) -> Column:
    """Return the position's Z-order (Morton) code. Sorting by it preserves spatial locality."""

    def spread_bits(fraction: Column) -> Column:
        # Parsing the binary digits as base 4 interleaves them with zero bits.
        return F.conv(F.bin(F.floor(fraction * (2**_Z_ORDER_BITS - 1))), 4, 10).cast(
            "bigint"
        )

    latitude_bits = spread_bits((position["latitude"] + 90) / 180)
    return latitude_bits * 2 + spread_bits((position["longitude"] + 180) / 360)


def map_tile(position: Column, zoom: Column) -> tuple[Column, Column]:
    """Return the x and y of the position's Web Mercator tile at a zoom level."""
    tiles_per_axis = F.pow(2, zoom)
    x = F.floor(tiles_per_axis * (position["longitude"] + 180) / 360) % tiles_per_axis
    y = F.floor(
        tiles_per_axis
        * (1 - F.asinh(F.tan(F.radians(position["latitude"]))) / math.pi)
        / 2
    )
    return x.cast("int"), y.cast("int")


def is_on_earth(position: Column) -> Column:
    """Return whether both coordinates are present and in range. The result is never null."""
    in_range = (F.abs(position["latitude"]) <= 90) & (
        F.abs(position["longitude"]) <= 180
    )
    return F.coalesce(in_range, F.lit(False))


def is_valid_position(position: Column) -> Column:
    """Return whether a position is in range and is not the (0, 0) placeholder."""
    return is_on_earth(position) & (
        (position["latitude"] != 0) | (position["longitude"] != 0)
    )


def ring_area_m2(ring: Column) -> Column:
    """Return the shoelace area of a small closed ring, on the tangent plane at its first point."""
    origin = ring[0]

    def cross_product(a: Column, b: Column) -> Column:
        (ay, ax), (by, bx) = (
            [point[axis] - origin[axis] for axis in ("latitude", "longitude")]
            for point in (a, b)
        )
        return ax * by - bx * ay

    square_degrees = F.abs(_sum_over_edges(ring, cross_product)) / 2
    return (
        square_degrees
        * math.radians(EARTH_RADIUS_M) ** 2
        * F.cos(F.radians(origin["latitude"]))
    )


def ring_contains(ring: Column, latitude: Column, longitude: Column) -> Column:
    """Return whether the closed ring contains the point, by ray casting with the even-odd rule."""

    def count_crossing(a: Column, b: Column) -> Column:
        straddles = (a["latitude"] > latitude) != (b["latitude"] > latitude)
        edge_fraction = F.try_divide(
            latitude - a["latitude"], b["latitude"] - a["latitude"]
        )
        crossing_longitude = a["longitude"] + edge_fraction * (
            b["longitude"] - a["longitude"]
        )
        return (straddles & (longitude < crossing_longitude)).cast("double")

    has_coordinates = latitude.isNotNull() & longitude.isNotNull()
    return F.when(has_coordinates, _sum_over_edges(ring, count_crossing) % 2 == 1)


def _sum_over_edges(
    ring: Column, edge_fn: Callable[[Column, Column], Column]
) -> Column:
    edge_count = F.size(ring) - 1
    terms = F.zip_with(
        F.slice(ring, 1, edge_count), F.slice(ring, 2, edge_count), edge_fn
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
