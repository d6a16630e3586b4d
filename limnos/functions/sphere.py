"""Spherical geometry as column expressions.

Points are (lon, lat) in degrees on a sphere; edges are great-circle arcs. The
expressions are plain arithmetic and trigonometry, so they stay in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_vector(lon: Column, lat: Column) -> tuple[Column, Column, Column]:
    """Earth-centred unit vector of a point."""
    lam = F.radians(lon)
    phi = F.radians(lat)
    return F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)


def arc_columns(prefix: str, lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> dict[str, Column]:
    """Per-edge constants for distance tests: both end vectors, their dot product and the unit normal."""
    ax, ay, az = unit_vector(lon1, lat1)
    bx, by, bz = unit_vector(lon2, lat2)
    return {
        f"{prefix}ax": ax,
        f"{prefix}ay": ay,
        f"{prefix}az": az,
        f"{prefix}bx": bx,
        f"{prefix}by": by,
        f"{prefix}bz": bz,
    }


def normal_columns(prefix: str) -> dict[str, Column]:
    """Unit normal of an edge's great circle and the cosine of its length (after arc_columns)."""
    def c(name: str) -> Column:
        return F.col(f"{prefix}{name}")

    nx = c("ay") * c("bz") - c("az") * c("by")
    ny = c("az") * c("bx") - c("ax") * c("bz")
    nz = c("ax") * c("by") - c("ay") * c("bx")
    norm = F.sqrt(nx * nx + ny * ny + nz * nz)
    ok = norm > 1e-15
    return {
        f"{prefix}nx": F.when(ok, nx / norm),
        f"{prefix}ny": F.when(ok, ny / norm),
        f"{prefix}nz": F.when(ok, nz / norm),
        f"{prefix}ab": c("ax") * c("bx") + c("ay") * c("by") + c("az") * c("bz"),
    }


def _chord_angle(px, py, pz, qx, qy, qz) -> Column:
    dx, dy, dz = px - qx, py - qy, pz - qz
    chord = F.sqrt(dx * dx + dy * dy + dz * dz)
    return F.asin(F.least(chord / 2.0, F.lit(1.0))) * 2.0


def point_arc_distance(px: Column, py: Column, pz: Column, prefix: str, radius_m: float) -> Column:
    """Distance in metres from a point (unit vector) to the nearest point of an edge's arc.

    When the point's foot on the great circle lies within the arc, the distance is
    the cross-track distance; otherwise it is the distance to the nearer end.
    """
    def c(name: str) -> Column:
        return F.col(f"{prefix}{name}")

    pa = px * c("ax") + py * c("ay") + pz * c("az")
    pb = px * c("bx") + py * c("by") + pz * c("bz")
    s = px * c("nx") + py * c("ny") + pz * c("nz")
    on_arc = c("nx").isNotNull() & (pb - c("ab") * pa >= 0) & (pa - c("ab") * pb >= 0)
    cross = F.asin(F.least(F.abs(s), F.lit(1.0)))
    ends = F.least(
        _chord_angle(px, py, pz, c("ax"), c("ay"), c("az")),
        _chord_angle(px, py, pz, c("bx"), c("by"), c("bz")),
    )
    return F.when(on_arc, cross).otherwise(ends) * radius_m


def crosses_north(lon: Column, lat: Column, lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """True if the arc spans the point's longitude (half-open) and passes north of it.

    Along a great circle through (l1, p1) and (l2, p2) the latitude p at longitude l
    satisfies tan p = (tan p1 sin(l2 - l) + tan p2 sin(l - l1)) / sin(l2 - l1).
    Counting such crossings gives a ray-casting test: an odd count means inside.
    """
    spans = ((lon1 <= lon) & (lon < lon2)) | ((lon2 <= lon) & (lon < lon1))
    l, l1, l2 = F.radians(lon), F.radians(lon1), F.radians(lon2)
    tan_edge = (F.tan(F.radians(lat1)) * F.sin(l2 - l) + F.tan(F.radians(lat2)) * F.sin(l - l1)) / F.sin(l2 - l1)
    return spans & (tan_edge > F.tan(F.radians(lat)))


def metres_to_degrees(metres: float, radius_m: float) -> float:
    """Arc length in metres as degrees of latitude."""
    import math

    return math.degrees(metres / radius_m)
