"""Great-circle distances and a grid for exact distance joins."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for great-circle distances.
EARTH_RADIUS_M = 6_371_008.8


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def unit_xyz(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Point on the sphere as (x, y, z) in metres."""
    p, l = F.radians(lat), F.radians(lon)
    r = F.lit(EARTH_RADIUS_M)
    return r * F.cos(p) * F.cos(l), r * F.cos(p) * F.sin(l), r * F.sin(p)


def chord_for_arc(meters: float) -> float:
    """Straight-line length of a great-circle arc of ``meters``: points within the arc
    distance are within this chord, so a cube grid of that side finds them all."""
    return 2 * EARTH_RADIUS_M * math.sin(meters / (2 * EARTH_RADIUS_M))
