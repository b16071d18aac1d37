"""Helpers for locations in WKT ``POINT (longitude latitude)`` format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablework.functions.numbers import DECIMAL_PATTERN

_POINT_PATTERN = rf"\APOINT \({DECIMAL_PATTERN} {DECIMAL_PATTERN}\)\z"


def point_coordinates(text: Column) -> Column:
    """Split a WKT point into longitude and latitude strings, or return null if the format does not match."""
    return F.when(
        text.rlike(_POINT_PATTERN), F.split(F.btrim(text, F.lit("POINT ()")), " ")
    )


def is_valid_location(longitude: Column, latitude: Column) -> Column:
    """Check that coordinates are in range and not (0, 0), the sentinel for an unknown location."""
    return (
        (F.abs(longitude) <= 180)
        & (F.abs(latitude) <= 90)
        & ((longitude != 0) | (latitude != 0))
    )


def grid_index(text: Column, cells_per_degree: int) -> Column:
    """Return the exact grid column or row index of a coordinate string, rounding toward negative infinity.

    Compares with the nearest grid line in double precision, falling back to decimal arithmetic only on equality.
    """
    degrees = text.try_cast("double")
    nearest_index = F.rint(degrees * cells_per_degree)
    exact_index = F.floor(text.try_cast("decimal(33, 30)") * cells_per_degree)
    boundary = nearest_index / cells_per_degree
    return (
        F.when(degrees > boundary, nearest_index)
        .when(degrees < boundary, nearest_index - 1)
        .otherwise(exact_index)
        .try_cast("int")
    )
