"""The global grid of fixed-size longitude/latitude cells."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def grid_shape(width: float, height: float) -> tuple[int, int]:
    """Columns and rows of a global grid; the width must divide 360 degrees."""
    if width <= 0 or height <= 0:
        raise ValueError("grid cell size must be positive")
    nx = 360.0 / width
    if abs(nx - round(nx)) > 1e-9:
        raise ValueError(f"cell width {width} does not divide 360 degrees, so a cell would pass 180")
    return int(round(nx)), int(math.ceil(180.0 / height - 1e-9))


def cell_index(lon: Column, lat: Column, width: float, height: float) -> tuple[Column, Column]:
    """Zero-based (column, row) of the half-open cell holding a point; 180 and 90 clamp into the last cell."""
    nx, ny = grid_shape(width, height)
    col = F.least(F.greatest(F.floor((lon + 180.0) / width), F.lit(0)), F.lit(nx - 1))
    row = F.least(F.greatest(F.floor((lat + 90.0) / height), F.lit(0)), F.lit(ny - 1))
    return col, row


def cell_id(lon: Column, lat: Column, width: float = 2.0, height: float = 2.0) -> Column:
    """String id of a point's cell, counted from 1 west to east, then northward from -90."""
    nx, _ = grid_shape(width, height)
    col, row = cell_index(lon, lat, width, height)
    return (row * nx + col + 1).cast("string")
