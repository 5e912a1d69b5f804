"""Per-station sequence primitives that stay balanced when one station is hot.

A window partitioned by station alone puts a station's whole history in one
task.  Here the sequence is cut into UTC days: windows run per (station, day),
and the value carried across a day boundary comes from a small table with one
row per station and day (its last snapshot, or its count of some rows), read
through a window over that small table.  Work per task is then bounded by one
station-day, however skewed the stations are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.functions.timefmt import utc_date

KEY = "station_id"
ORDER = "snapshot_at"


def with_previous(df: DataFrame, cols: Sequence[str], key: str = KEY, order: str = ORDER
                  ) -> DataFrame:
    """Adds ``prev_<col>`` (and ``prev_<order>``): the values of the station's previous row
    in ``order``, NULL for its first row."""
    day = "_day"
    d = df.withColumn(day, utc_date(F.col(order)))
    w = Window.partitionBy(key, day).orderBy(order)
    carried = [order, *cols]
    inside = d.select("*", *[F.lag(c).over(w).alias(f"prev_{c}") for c in carried],
                      (F.row_number().over(w) == 1).alias("_first"))
    # Last row of every station-day, and for each station-day the last row of the
    # station's latest earlier day.
    last = (d.groupBy(key, day).agg(F.max(F.struct(*carried)).alias("_last")))
    wd = Window.partitionBy(key).orderBy(day)
    boundary = last.select(key, day, F.lag("_last").over(wd).alias("_before"))
    stitched = inside.join(boundary, [key, day], "left")
    return stitched.select(
        *[c for c in inside.columns if not c.startswith("prev_") and c not in ("_first", day)],
        *[F.when(F.col("_first"), F.col(f"_before.{c}")).otherwise(F.col(f"prev_{c}"))
          .alias(f"prev_{c}") for c in carried])


def running_count(df: DataFrame, flag: Column, name: str, key: str = KEY, order: str = ORDER
                  ) -> DataFrame:
    """Adds ``name``: how many rows of the station up to and including this one (in
    ``order``) satisfy ``flag``.  A prefix sum in two levels: within the station-day, plus
    the totals of the station's earlier days."""
    day = "_day"
    d = df.withColumn(day, utc_date(F.col(order))).withColumn("_flag", flag.cast("long"))
    w = Window.partitionBy(key, day).orderBy(order).rowsBetween(Window.unboundedPreceding,
                                                                Window.currentRow)
    inside = d.withColumn("_in_day", F.sum("_flag").over(w))
    totals = d.groupBy(key, day).agg(F.sum("_flag").alias("_day_total"))
    wd = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    earlier = totals.select(key, day, F.coalesce(F.sum("_day_total").over(wd), F.lit(0))
                            .alias("_earlier"))
    out = inside.join(earlier, [key, day], "left")
    return out.withColumn(name, F.col("_earlier") + F.col("_in_day")) \
              .drop(day, "_flag", "_in_day", "_earlier")
