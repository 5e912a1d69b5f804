"""History of station attributes: one version per stretch of runs in which nothing changed.

The versions of a station follow from its readings alone, so runs may arrive in any order. To
take in a batch, only readings from its earliest run on are looked at again: the version under
way at that time is cut there and stands for all the readings before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwatch import schemas

ATTRIBUTES = ("network", "city", "station_name", "latitude", "longitude", "capacity")

READINGS = schemas.struct(
    ("station_id", schemas.S), ("snapshot_at", schemas.TS), ("ingest_seq", schemas.L),
    ("network", schemas.S), ("city", schemas.S), ("station_name", schemas.S),
    ("latitude", schemas.D), ("longitude", schemas.D), ("capacity", schemas.I))
VERSIONS = schemas.struct(
    ("station_id", schemas.S), ("network", schemas.S), ("city", schemas.S),
    ("station_name", schemas.S), ("latitude", schemas.D), ("longitude", schemas.D),
    ("capacity", schemas.I), ("valid_from", schemas.TS), ("last_seen", schemas.TS),
    ("snapshots", schemas.L))
VERSION = tuple(VERSIONS.names)


def first_per_run(readings: DataFrame) -> DataFrame:
    """One reading per station and run, that with the smallest ``ingest_seq``."""
    return (readings.groupBy("station_id", "snapshot_at")
            .agg(F.min(F.struct("ingest_seq", *ATTRIBUTES)).alias("r"))
            .select("station_id", "snapshot_at", "r.*"))


def attribute_readings(accepted: DataFrame) -> DataFrame:
    """One complete reading per station and run.

    ``accepted`` holds derived readings of accepted runs; those without a station id, name or
    coordinate tell nothing about attributes and are left out.
    """
    return first_per_run(accepted.dropna(
        subset=["station_id", "station_name", "latitude", "longitude"]))


def versions(stretches: DataFrame) -> DataFrame:
    """Join neighbouring stretches of a station that are equal in all attributes.

    A stretch is a row of ``VERSION`` columns; a single reading is one of length 1. A station has
    one stretch per run at most, so no window grows with the number of stations.
    """
    in_time = Window.partitionBy("station_id").orderBy("valid_from")
    own = F.struct(*ATTRIBUTES)
    changed = F.coalesce(~own.eqNullSafe(F.lag(own).over(in_time)), F.lit(True))
    return (stretches.withColumn("_new", changed.cast("int"))
            .withColumn("_version", F.sum("_new").over(in_time))
            .groupBy("station_id", "_version", *ATTRIBUTES)
            .agg(F.min("valid_from").alias("valid_from"), F.max("last_seen").alias("last_seen"),
                 F.sum("snapshots").alias("snapshots")).select(*VERSION))


def as_stretches(readings: DataFrame) -> DataFrame:
    return readings.select("station_id", *ATTRIBUTES, F.col("snapshot_at").alias("valid_from"),
                           F.col("snapshot_at").alias("last_seen"), F.lit(1).cast("long").alias("snapshots"))


def revised(stored: DataFrame, before: DataFrame, now: DataFrame, since: DataFrame) -> DataFrame:
    """All versions of the stations in ``since`` (``station_id, since``) after a batch.

    ``stored`` are their versions so far; ``before`` and ``now`` their readings from ``since`` on
    (earlier ones are ignored), without and with the batch.
    """
    def late(readings: DataFrame) -> DataFrame:
        return readings.join(since, "station_id").where(F.col("snapshot_at") >= F.col("since"))

    earlier = stored.join(since, "station_id").where(F.col("valid_from") < F.col("since"))
    cut = (late(before).alias("r").join(
        earlier.where(F.col("last_seen") >= F.col("since")).select("station_id", "valid_from", "last_seen")
        .alias("v"), "station_id").where(F.col("snapshot_at") <= F.col("last_seen"))
        .groupBy("station_id", "valid_from").agg(F.count(F.lit(1)).alias("_cut")))
    kept = (earlier.join(cut, ["station_id", "valid_from"], "left")
            .withColumn("snapshots", F.col("snapshots") - F.coalesce("_cut", F.lit(0)))
            .withColumn("last_seen", F.least("last_seen", F.col("since") - F.expr("INTERVAL 1 MICROSECOND"))))
    return versions(kept.select(*VERSION).unionByName(as_stretches(late(now))))


def with_validity(history: DataFrame) -> DataFrame:
    """Add ``valid_to``, the start of the station's next version (NULL for the current one)."""
    in_time = Window.partitionBy("station_id").orderBy("valid_from")
    return history.select("station_id", *ATTRIBUTES, "valid_from",
                          F.lead("valid_from").over(in_time).alias("valid_to"), "snapshots")
