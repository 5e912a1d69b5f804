"""Distance joins between stations and connected clusters of nearby stations.

Distance joins use a cube grid over points on the sphere: with cubes as wide as
the chord of the search radius, every pair within the radius lies in the same
or an adjacent cube, so an equi-join on cube ids finds all of them and the exact
haversine test removes the rest.  Candidates per station are bounded by the
station density within about one radius, not by the size of a city or network.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.functions.geo import chord_for_arc, haversine_m, unit_xyz
from dockwatch.session import new_work_dir, saved, saved_at

NEIGHBOR_RADIUS_M = 500.0
CLUSTER_HOP_M = 300.0


_CELL = ["cx", "cy", "cz"]


def _cells(points: DataFrame, cell: float) -> DataFrame:
    x, y, z = unit_xyz(F.col("latitude"), F.col("longitude"))
    return points.select("*", F.floor(x / cell).alias("cx"), F.floor(y / cell).alias("cy"),
                         F.floor(z / cell).alias("cz"))


def pairs_between(left: DataFrame, right: DataFrame, radius_m: float, on: Sequence[str] = ()
                  ) -> DataFrame:
    """Rows of ``left`` and ``right`` within ``radius_m`` of each other and equal in ``on``.

    Both have ``latitude`` and ``longitude`` (rows without them have no pair); the result has
    their other columns, which must differ in name, and ``distance_m``.
    """
    cell = chord_for_arc(radius_m) * 1.000001
    located = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    offsets = F.array(*[F.struct(*[F.lit(v).alias(c) for c, v in zip(_CELL, (a, b, c))])
                        for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)])
    probe = (_cells(right.where(located), cell).withColumn("_o", F.explode(offsets))
             .withColumns({c: F.col(c) + F.col(f"_o.{c}") for c in _CELL}).drop("_o")
             .withColumnsRenamed({"latitude": "_lat", "longitude": "_lon"}))
    d = haversine_m(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
    return (_cells(left.where(located), cell).join(probe, [*on, *_CELL], "inner")
            .withColumn("distance_m", d)
            .drop(*_CELL, "latitude", "longitude", "_lat", "_lon")
            .where(F.col("distance_m") <= radius_m))


def pairs_within(points: DataFrame, radius_m: float) -> DataFrame:
    """Ordered pairs of different stations within ``radius_m`` (both directions)."""
    own = points.select("station_id", "latitude", "longitude")
    return (pairs_between(own, own.withColumnRenamed("station_id", "neighbor_id"), radius_m)
            .where(F.col("station_id") != F.col("neighbor_id")))


def station_neighbors(dimension: DataFrame, radius_m: float = NEIGHBOR_RADIUS_M) -> DataFrame:
    return pairs_within(dimension.select("station_id", "latitude", "longitude"), radius_m)


def connected_components(spark: SparkSession, vertices: DataFrame, edges: DataFrame
                         ) -> DataFrame:
    """Connected components labelled by their smallest vertex id.

    Min-label propagation with pointer jumping: each round every vertex takes
    the smallest label among itself and its neighbours, then the label of its
    label.  Labels only decrease, so the loop ends exactly when a round changes
    nothing (there is no round limit that could cut a long chain short).  The
    edges are saved once and the labels after each round, in two folders by
    turns.  They are read back as files because a checkpoint keeps the size
    estimated for the joins behind it: those estimates multiply from round to
    round until the number itself fills the driver's memory.  When one component
    is huge, its shared label is a hot join key on one side only; AQE's skew-join
    handling splits that side.
    """
    e = saved(edges.select(F.col("src"), F.col("dst")), "edges")
    folder = new_work_dir(spark, "labels")
    labels = saved_at(vertices.select(F.col("id"), F.col("id").alias("label")), f"{folder}/0")
    for n in itertools.count(1):
        via_edges = (e.join(labels.withColumnRenamed("id", "src"), "src")
                     .groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("nl")))
        step = (labels.join(via_edges, "id", "left")
                .select("id", F.least("label", F.coalesce("nl", "label")).alias("label")))
        jump = saved_at(
            step.alias("a").join(step.alias("b"), F.col("a.label") == F.col("b.id"), "left")
            .select(F.col("a.id").alias("id"),
                    F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label")))
                    .alias("label")), f"{folder}/{n % 2}")
        changed = (jump.join(labels.withColumnRenamed("label", "old"), "id")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jump
        if changed == 0:
            return labels


def station_clusters(spark: SparkSession, dimension: DataFrame,
                     hop_m: float = CLUSTER_HOP_M) -> DataFrame:
    """Clusters of stations connected by hops of at most ``hop_m``, labelled by their
    smallest station id, with the cluster size."""
    pts = dimension.select("station_id", "latitude", "longitude")
    edges = pairs_within(pts, hop_m).select(F.col("station_id").alias("src"),
                                            F.col("neighbor_id").alias("dst"))
    labels = connected_components(spark, pts.select(F.col("station_id").alias("id")), edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label")
            .select(F.col("id").alias("station_id"), F.col("label").alias("cluster_id"),
                    "cluster_size"))
