"""Horizontal datum shifts as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clarke 1866 ellipsoid (NAD27): semi-major and semi-minor axes in metres.
CLARKE_1866_A = 6378206.4
CLARKE_1866_B = 6356583.8
# WGS84 ellipsoid: semi-major axis in metres and inverse flattening.
WGS84_A = 6378137.0
WGS84_INV_F = 298.257223563
# Mean geocentric shift from NAD27 to WGS84 for the contiguous United States, metres (dX, dY, dZ).
NAD27_TO_WGS84_SHIFT = (-8.0, 160.0, 176.0)


def nad27_to_wgs84(lon: Column, lat: Column) -> tuple[Column, Column]:
    """Move NAD27 (Clarke 1866) coordinates to WGS84 by a geocentric translation.

    The point goes to Earth-centred coordinates on the Clarke ellipsoid (height 0),
    is shifted by the mean NAD27 offset, and returns to geodetic coordinates on
    WGS84 with Bowring's closed form, accurate to well under a millimetre near the
    surface. NULL coordinates stay NULL.
    """
    e1 = 1.0 - (CLARKE_1866_B / CLARKE_1866_A) ** 2
    f2 = 1.0 / WGS84_INV_F
    b2 = WGS84_A * (1.0 - f2)
    e2 = f2 * (2.0 - f2)
    ep2 = (WGS84_A**2 - b2**2) / b2**2
    dx, dy, dz = NAD27_TO_WGS84_SHIFT

    phi = F.radians(lat)
    lam = F.radians(lon)
    sin_phi = F.sin(phi)
    n = F.lit(CLARKE_1866_A) / F.sqrt(1.0 - e1 * sin_phi * sin_phi)
    x = n * F.cos(phi) * F.cos(lam) + dx
    y = n * F.cos(phi) * F.sin(lam) + dy
    z = n * (1.0 - e1) * sin_phi + dz
    p = F.sqrt(x * x + y * y)
    theta = F.atan2(z * WGS84_A, p * b2)
    phi2 = F.atan2(z + ep2 * b2 * F.pow(F.sin(theta), 3), p - e2 * WGS84_A * F.pow(F.cos(theta), 3))
    lam2 = F.atan2(y, x)
    return F.degrees(lam2), F.degrees(phi2)


def nad27_to_wgs84_py(lon: float, lat: float) -> tuple[float, float]:
    """The same shift in plain Python, for checking single points."""
    e1 = 1.0 - (CLARKE_1866_B / CLARKE_1866_A) ** 2
    f2 = 1.0 / WGS84_INV_F
    b2 = WGS84_A * (1.0 - f2)
    e2 = f2 * (2.0 - f2)
    ep2 = (WGS84_A**2 - b2**2) / b2**2
    dx, dy, dz = NAD27_TO_WGS84_SHIFT
    phi, lam = math.radians(lat), math.radians(lon)
    n = CLARKE_1866_A / math.sqrt(1.0 - e1 * math.sin(phi) ** 2)
    x = n * math.cos(phi) * math.cos(lam) + dx
    y = n * math.cos(phi) * math.sin(lam) + dy
    z = n * (1.0 - e1) * math.sin(phi) + dz
    p = math.hypot(x, y)
    theta = math.atan2(z * WGS84_A, p * b2)
    phi2 = math.atan2(z + ep2 * b2 * math.sin(theta) ** 3, p - e2 * WGS84_A * math.cos(theta) ** 3)
    return math.degrees(math.atan2(y, x)), math.degrees(phi2)
