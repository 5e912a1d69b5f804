"""Rebalancing: which bikes to move from full to empty stations, over the shortest hops.

The plan is that of a plain loop that always serves the closest pair of a station with bikes to
give and a station with room. Rounds reach the same plan in parallel: a pair that is the closest
one for both of its stations is served before any other pair of theirs, so all such pairs can be
served at once. Pairs are looked for within a radius that grows only when no pair within it is
left, so stations far apart are not compared while nearer ones can still be served.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.functions.geo import EARTH_RADIUS_M
from dockwatch.operators.spatial import pairs_between
from dockwatch.session import checkpoint_root

FIRST_RADIUS_M = 500.0
WIDER = 4.0
HALF_AROUND_M = 3.1416 * EARTH_RADIUS_M  # no two places are further apart

MOVES = "network string, from_station_id string, to_station_id string, bikes int, distance_m double"


def _served(pairs: DataFrame) -> DataFrame:
    """Mark with ``bikes`` what each pair moves in this round: 0 unless it is closest for both."""
    giver = Window.partitionBy("network", "from_station_id")
    taker = Window.partitionBy("network", "to_station_id")
    own = F.struct("distance_m", "from_station_id", "to_station_id")
    first = (F.min(own).over(giver) == own) & (F.min(own).over(taker) == own)
    return pairs.withColumn("bikes", F.when(first, F.least("give", "take")).otherwise(0))


def _left_over(served: DataFrame) -> DataFrame:
    """Pairs whose stations can both still move bikes after a round."""
    giver = Window.partitionBy("network", "from_station_id")
    taker = Window.partitionBy("network", "to_station_id")
    return (served.withColumn("give", F.col("give") - F.max("bikes").over(giver))
            .withColumn("take", F.col("take") - F.max("bikes").over(taker))
            .where((F.col("give") > 0) & (F.col("take") > 0)).drop("bikes"))


def rebalancing_plan(live: DataFrame) -> DataFrame:
    """One row per move between stations of a network, closest pairs first.

    ``live`` holds ``network, station_id, latitude, longitude, available_bikes, available_docks,
    availability_state``, one row per station. A full station gives half its bikes, an empty one
    takes half its docks, rounded down; stations in other states or without coordinates stay out.
    Ties go to the smaller giver, then the smaller taker. Each round is checkpointed.
    """
    spark = live.sparkSession
    checkpoint_root(spark)
    placed = live.where("latitude IS NOT NULL AND longitude IS NOT NULL")
    columns = ("network", "latitude", "longitude")
    givers = placed.where("availability_state = 'full' AND available_bikes > 1").select(
        *columns, F.col("station_id").alias("from_station_id"),
        F.expr("available_bikes div 2").cast("int").alias("give")).checkpoint()
    takers = placed.where("availability_state = 'empty' AND available_docks > 1").select(
        *columns, F.col("station_id").alias("to_station_id"),
        F.expr("available_docks div 2").cast("int").alias("take")).checkpoint()
    moves, radius = spark.createDataFrame([], MOVES), FIRST_RADIUS_M
    while not givers.join(takers, "network", "left_semi").isEmpty():
        pairs = pairs_between(givers, takers, radius, on=["network"]).checkpoint()
        while not pairs.isEmpty():
            served = _served(pairs).checkpoint()
            moves = moves.unionByName(served.where("bikes > 0").select(*moves.columns))
            pairs = _left_over(served).checkpoint()
        if radius >= HALF_AROUND_M:
            break
        moves = moves.checkpoint()
        givers = _remaining(givers, "from_station_id", "give", moves)
        takers = _remaining(takers, "to_station_id", "take", moves)
        radius = min(radius * WIDER, HALF_AROUND_M)
    return moves


def _remaining(stations: DataFrame, key: str, amount: str, moves: DataFrame) -> DataFrame:
    """Stations of a side that can still move bikes, with what is left; ``_all`` is their limit."""
    if "_all" not in stations.columns:
        stations = stations.withColumn("_all", F.col(amount))
    moved = moves.groupBy("network", key).agg(F.sum("bikes").cast("int").alias("_moved"))
    return (stations.join(moved, ["network", key], "left")
            .withColumn(amount, F.col("_all") - F.coalesce("_moved", F.lit(0))).drop("_moved")
            .where(F.col(amount) > 0).checkpoint())
