"""Distances on the WGS84 ellipsoid, as plain column arithmetic.

At city scale the ellipsoid is replaced by its local radii of curvature at the
mid-latitude of the two points: the meridional radius ``M`` for north-south
and the prime-vertical radius ``N`` for east-west offsets.  Around a 1 km
radius this agrees with a full geodesic solution to well under a millimetre;
at 50 km the error grows to tens of centimetres, so use it for city-scale
radii only.  A spherical (haversine) distance is off by metres at 1 km.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 semi-major axis (metres) and first eccentricity squared.
WGS84_A = 6378137.0
WGS84_E2 = 0.0066943799901413165


def ellipsoid_distance_m(lat: Column, lon: Column, lat0: float | Column, lon0: float | Column) -> Column:
    """Distance in metres from (``lat0``, ``lon0``) to each (``lat``, ``lon``), degrees in.

    The centre may be fixed numbers or columns (the previous point of a trace).
    """
    lat0, lon0 = F.lit(lat0), F.lit(lon0)
    phi = F.radians((lat + lat0) / 2.0)
    w = F.lit(1.0) - F.lit(WGS84_E2) * F.pow(F.sin(phi), 2)
    m_radius = F.lit(WGS84_A * (1.0 - WGS84_E2)) / F.pow(w, 1.5)
    n_radius = F.lit(WGS84_A) / F.sqrt(w)
    dy = m_radius * F.radians(lat - lat0)
    dx = n_radius * F.cos(phi) * F.radians(lon - lon0)
    return F.sqrt(dx * dx + dy * dy)


def radius_box(lat0: float, lon0: float, radius_m: float) -> tuple[float, float, float, float]:
    """A latitude/longitude box that surely contains the circle, for scan pruning.

    Uses the smallest radii of curvature in the box, padded by 1 %, so the
    box is never tighter than the circle.
    """
    m_min = WGS84_A * (1.0 - WGS84_E2)
    dlat = math.degrees(radius_m / m_min) * 1.01
    lat_edge = min(89.0, abs(lat0) + dlat)
    n_min = WGS84_A
    dlon = math.degrees(radius_m / (n_min * math.cos(math.radians(lat_edge)))) * 1.01
    return lat0 - dlat, lat0 + dlat, lon0 - dlon, lon0 + dlon


def within_radius(lat: Column, lon: Column, lat0: float, lon0: float, radius_m: float) -> Column:
    """Points within ``radius_m`` metres of the centre; null coordinates fail.

    A padded bounding box comes first: it is a simple range on the stored
    columns, so Parquet row-group statistics can skip data before the
    trigonometry runs.
    """
    lat_lo, lat_hi, lon_lo, lon_hi = radius_box(lat0, lon0, radius_m)
    box = lat.between(lat_lo, lat_hi) & lon.between(lon_lo, lon_hi)
    return box & (ellipsoid_distance_m(lat, lon, lat0, lon0) <= F.lit(float(radius_m)))
