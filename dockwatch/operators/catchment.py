"""Station catchments: the ground within walking distance that a station serves best.

A catchment is a disc around the station, cut off wherever another station is nearer. Around
each station the neighbours' places are drawn on a flat map of true distances and directions;
every neighbour then cuts the disc along the line halfway to it.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from dockwatch.operators.spatial import pairs_within

WALK_M = 500.0
CORNERS = 360  # of the polygon that stands for the disc; its area is that of the disc


def _corner_radius(radius: float) -> float:
    angle = 2 * math.pi / CORNERS
    return radius * math.sqrt(angle / math.sin(angle))


def served_area(east: np.ndarray, north: np.ndarray, radius: float = WALK_M) -> float:
    """Area in square metres of a disc around the origin, without the ground that is nearer to
    one of the given points. Points further off than any corner that is left cut nothing."""
    angles = np.arange(CORNERS) * 2 * math.pi / CORNERS
    x, y = _corner_radius(radius) * np.cos(angles), _corner_radius(radius) * np.sin(angles)
    distance = np.hypot(east, north)
    for i in np.argsort(distance, kind="stable"):
        if not len(x) or distance[i] / 2 >= np.hypot(x, y).max():
            break
        beyond = (x * east[i] + y * north[i]) / distance[i] - distance[i] / 2
        next_x, next_y, next_beyond = (np.roll(v, -1) for v in (x, y, beyond))
        crosses = (beyond > 0) != (next_beyond > 0)
        share = np.where(crosses, beyond / np.where(crosses, beyond - next_beyond, 1), 0)
        keep = np.column_stack((beyond <= 0, crosses)).ravel()  # a corner, then the cut behind it
        x, y = (np.column_stack((v, v + share * (w - v))).ravel()[keep]
                for v, w in ((x, next_x), (y, next_y)))
    return abs(float(x @ np.roll(y, -1) - y @ np.roll(x, -1))) / 2


@F.pandas_udf(DoubleType())
def _served_km2(east: pd.Series, north: pd.Series) -> pd.Series:
    return pd.Series([served_area(np.asarray(e), np.asarray(n)) / 1e6 for e, n in zip(east, north)])


def _bearing(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Initial direction from the first point to the second, clockwise from north, in radians."""
    p1, p2, turn = F.radians(lat1), F.radians(lat2), F.radians(lon2) - F.radians(lon1)
    return F.atan2(F.sin(turn) * F.cos(p2),
                   F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(turn))


def station_catchment(dimension: DataFrame, status: DataFrame) -> DataFrame:
    """Per station: the area of its catchment and its mean available bikes.

    Stations with the same coordinates share one catchment in equal parts. A station without
    coordinates has no catchment (NULL), one without snapshots no mean. Neighbours are searched
    up to twice the walking distance; how many meet in one row depends on how densely stations
    stand, not on how many there are.
    """
    place = ["latitude", "longitude"]
    sites = (dimension.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
             .groupBy(*place).agg(F.min("station_id").alias("station_id"),
                                  F.count(F.lit(1)).alias("sharing")))
    other = sites.select(F.col("station_id").alias("neighbor_id"), F.col("latitude").alias("lat2"),
                         F.col("longitude").alias("lon2"))
    way = _bearing(F.col("latitude"), F.col("longitude"), F.col("lat2"), F.col("lon2"))
    around = (pairs_within(sites, 2 * WALK_M).join(other, "neighbor_id").join(sites, "station_id")
              .groupBy("station_id")
              .agg(F.collect_list(F.struct((F.col("distance_m") * F.sin(way)).alias("east"),
                                           (F.col("distance_m") * F.cos(way)).alias("north")))
                   .alias("near")))
    none = F.array().cast("array<double>")
    areas = (sites.join(around, "station_id", "left")
             .select(*place, (_served_km2(F.coalesce("near.east", none), F.coalesce("near.north", none))
                              / F.col("sharing")).alias("catchment_km2")))
    bikes = status.groupBy("station_id").agg(F.avg("available_bikes").alias("avg_bikes"))
    return (dimension.join(areas, place, "left").join(bikes, "station_id", "left")
            .select("station_id", "city", "catchment_km2", "avg_bikes"))
