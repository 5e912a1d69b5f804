"""The table of station attribute versions, kept beside the station dimension.

A load appends its readings, writes the new versions to a folder of their own and then publishes
both with one appended record. What a stopped load has left behind is never read, so a load can
simply be run again.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockwatch import schemas
from dockwatch.functions.timefmt import utc_date
from dockwatch.operators import attributes
from dockwatch.plans.warehouse import Warehouse

_PUBLISHED = schemas.struct(("load_id", schemas.S), ("published_at", schemas.TS))
_STORED_READINGS = T.StructType([*attributes.READINGS, T.StructField("load_id", T.StringType()),
                                 T.StructField("snapshot_date", T.DateType())])


def _read(wh: Warehouse, path: str, schema: T.StructType) -> DataFrame:
    """A table of the history; one that was never written reads as empty."""
    try:
        return wh.spark.read.schema(schema).parquet(f"{wh.root}/station_history/{path}")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return wh.spark.createDataFrame([], schema)


def _versions(wh: Warehouse) -> DataFrame:
    last = (_read(wh, "published", _PUBLISHED).orderBy(F.desc("published_at"), "load_id")
            .limit(1).collect())
    return _read(wh, f"versions/{last[0].load_id}" if last else "versions/none", attributes.VERSIONS)


def record_attributes(wh: Warehouse, accepted: DataFrame) -> None:
    """Take derived readings of accepted runs into the history, in whatever order runs arrive.

    Reads stored readings from the day of the batch's earliest run on, and the versions, which
    are few: one per station and change.
    """
    incoming = attributes.attribute_readings(accepted).checkpoint()
    first_day = incoming.agg(F.min(utc_date(F.col("snapshot_at")))).first()[0]
    if first_day is None:
        return
    load_id = uuid.uuid4().hex
    before = attributes.first_per_run(
        _read(wh, "readings", _STORED_READINGS).where(F.col("snapshot_date") >= F.lit(first_day))
        .join(_read(wh, "published", _PUBLISHED), "load_id", "left_semi")).checkpoint()
    since = incoming.groupBy("station_id").agg(F.min("snapshot_at").alias("since"))
    stored = _versions(wh)
    now = attributes.first_per_run(before.unionByName(incoming))
    history = (attributes.revised(stored, before, now, since)
               .unionByName(stored.join(since, "station_id", "left_anti")))
    root = f"{wh.root}/station_history"
    history.write.parquet(f"{root}/versions/{load_id}")
    (incoming.withColumn("load_id", F.lit(load_id))
     .withColumn("snapshot_date", utc_date(F.col("snapshot_at"))).hint("rebalance", "snapshot_date")
     .write.mode("append").partitionBy("snapshot_date").parquet(f"{root}/readings"))
    (wh.spark.range(1).select(F.lit(load_id).alias("load_id"), F.current_timestamp().alias("published_at"))
     .coalesce(1).write.mode("append").parquet(f"{root}/published"))


def station_attribute_history(wh: Warehouse) -> DataFrame:
    """All versions with the interval in which each was valid."""
    return attributes.with_validity(_versions(wh))
