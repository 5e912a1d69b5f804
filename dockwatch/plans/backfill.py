"""Run-by-run backfill, computed in one pass.

Applying accepted runs one at a time in time order (dimension upsert, then
snapshot append) is equivalent to a set computation: a station is new in the
first accepted run that lists it (unless already stored), and a snapshot is
appended by the first accepted run carrying its key (unless already stored).
So the per-run report is two grouped aggregations and a running total, with no
loop over runs and no driver round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.functions.timefmt import utc_date
from dockwatch.operators import checks

RUN_ORDER = ("snapshot_at", "network")


def _first_run(df: DataFrame, key: list[str]) -> DataFrame:
    """Per key, the first accepted run (by snapshot_at, then network) that carries it."""
    return (df.groupBy(*key).agg(F.min(F.struct(*RUN_ORDER)).alias("r"))
            .select(*key, F.col("r.snapshot_at").alias("snapshot_at"),
                    F.col("r.network").alias("network")))


def run_by_run_backfill(snapshots: DataFrame, store_dim: DataFrame, store_status: DataFrame,
                        minimum: int = checks.MIN_STATIONS, report: DataFrame | None = None
                        ) -> DataFrame:
    """Per accepted run in time order: new stations, appended snapshots and the dimension
    size after the run.

    The running total is a prefix sum in two levels - a window partitioned by UTC
    day inside the day, plus the totals of earlier days - so no window spans all
    runs in one partition. ``snapshots`` are read several times, so pass stored ones;
    ``report`` is their gate report where that is known already.
    """
    report = checks.quality_gate(snapshots, minimum) if report is None else report
    runs = report.where("passed").select(*checks.RUN_KEYS)
    acc = snapshots.join(runs, list(checks.RUN_KEYS), "left_semi")

    ids = acc.where(F.col("station_id").isNotNull())

    def unknown(df: DataFrame) -> DataFrame:
        return df.join(store_dim.select("station_id"), "station_id", "left_anti")

    # A station id is new in the first accepted run that lists it ...
    new_st = (unknown(_first_run(ids.select("station_id", *RUN_ORDER), ["station_id"]))
              .groupBy(*checks.RUN_KEYS).agg(F.count(F.lit(1)).alias("new_stations")))
    # ... and enters the dimension in the first accepted run whose reading of it is complete.
    complete = ids.where(F.col("station_name").isNotNull() & F.col("latitude").isNotNull()
                         & F.col("longitude").isNotNull())
    grown = (unknown(_first_run(complete.select("station_id", *RUN_ORDER), ["station_id"]))
             .groupBy(*checks.RUN_KEYS).agg(F.count(F.lit(1)).alias("dim_growth")))
    keys = ["station_id", "snapshot_at"]
    fact_in = acc.where(F.col("station_id").isNotNull()).select("station_id", "network",
                                                                 "snapshot_at")
    appended = (fact_in.groupBy(*keys).agg(F.min("network").alias("network"))
                .join(store_status.select(*keys), keys, "left_anti")
                .groupBy(*checks.RUN_KEYS).agg(F.count(F.lit(1)).alias("appended_snapshots")))

    per_run = (runs.join(new_st, list(checks.RUN_KEYS), "left")
               .join(grown, list(checks.RUN_KEYS), "left")
               .join(appended, list(checks.RUN_KEYS), "left")
               .fillna(0, ["new_stations", "dim_growth", "appended_snapshots"])
               .withColumn("day", utc_date(F.col("snapshot_at"))))
    in_day = Window.partitionBy("day").orderBy(*RUN_ORDER) \
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Stored stations enter the prefix sum as a day before every real day.
    stored = store_dim.agg(F.count(F.lit(1)).alias("day_new")) \
                      .select(F.lit("0001-01-01").cast("date").alias("day"), "day_new")
    day_tot = per_run.groupBy("day").agg(F.sum("dim_growth").alias("day_new")) \
                     .unionByName(stored)
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    day_prefix = day_tot.select("day", F.coalesce(F.sum("day_new").over(before), F.lit(0))
                                .alias("earlier"))
    return (per_run.join(day_prefix, "day")
            .select("network", "snapshot_at", F.col("new_stations").cast("bigint"),
                    F.col("appended_snapshots").cast("bigint"),
                    (F.col("earlier") + F.sum("dim_growth").over(in_day))
                    .cast("bigint").alias("stations_total")))
