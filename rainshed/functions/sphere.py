"""Spherical geometry in 3D Cartesian coordinates, which avoids special cases at the poles and the antimeridian.

A point is a struct of ``x``, ``y`` and ``z`` in metres from the centre of the Earth.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    flatten,
    floor,
    greatest,
    least,
    lit,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    transform,
)

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")


def build_axis_struct(component: Callable[[str], Column]) -> Column:
    """Build a struct with one field per axis."""
    return struct(*(component(axis).alias(axis) for axis in AXES))


def has_valid_coordinates() -> Column:
    """Return whether ``latitude`` and ``longitude`` are within their valid ranges."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def surface_point() -> Column:
    """Convert ``latitude`` and ``longitude`` to a Cartesian point on the Earth's surface."""
    lat = radians("latitude")
    lon = radians("longitude")
    unit_vector = {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}
    return build_axis_struct(lambda axis: unit_vector[axis] * EARTH_RADIUS_M)


def _vector_norm(component: Callable[[str], Column]) -> Column:
    x, y, z = map(component, AXES)
    return sqrt(x * x + y * y + z * z)


def chord_distance(point_a: Column, point_b: Column) -> Column:
    """Return the Euclidean distance between two points."""
    return _vector_norm(lambda axis: point_a[axis] - point_b[axis])


def bounding_box_distance(box_a: Column, box_b: Column) -> Column:
    """Return the minimum Euclidean distance between two boxes, each a struct of ``low`` and ``high`` corners."""
    return _vector_norm(
        lambda axis: greatest(
            box_a["low"][axis] - box_b["high"][axis],
            box_b["low"][axis] - box_a["high"][axis],
            lit(0.0),
        )
    )


def chord_to_arc_metres(chord_m: Column) -> Column:
    """Convert a chord length to a great-circle distance, rounded to the nearest metre."""
    diameter = 2 * EARTH_RADIUS_M
    return floor(asin(least(chord_m / diameter, lit(1.0))) * diameter + 0.5).cast("int")


def chord_limit(max_arc_m: int) -> float:
    """Return the exclusive upper bound on chords whose :func:`chord_to_arc_metres` is at most ``max_arc_m``."""
    diameter = 2 * EARTH_RADIUS_M
    return diameter * math.sin(min((max_arc_m + 0.5) / diameter, math.pi / 2))


def grid_cell(point: Column, cell_size: float | Column) -> Column:
    """Return the index of the cubic grid cell that contains a point."""
    return build_axis_struct(lambda axis: floor(point[axis] / cell_size))


def overlapping_grid_cells(
    low: Column, high: Column, buffer: float, cell_size: float
) -> Column:
    """Return an array of the grid cells that overlap the box from ``low`` to ``high``, expanded by ``buffer``."""
    xs, ys, zs = (
        sequence(
            floor((low[axis] - buffer) / cell_size),
            floor((high[axis] + buffer) / cell_size),
        )
        for axis in AXES
    )

    def build_cells_along_z(x: Column, y: Column) -> Column:
        return transform(zs, lambda z: struct(x.alias("x"), y.alias("y"), z.alias("z")))

    return flatten(
        transform(
            xs, lambda x: flatten(transform(ys, lambda y: build_cells_along_z(x, y)))
        )
    )
