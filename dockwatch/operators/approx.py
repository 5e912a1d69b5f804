"""Approximate aggregates: HyperLogLog++ distinct counts and Greenwald-Khanna quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockwatch.functions.timefmt import utc_date


def distinct_stations_approx(snapshots: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting stations per network and UTC day.

    ``approx_count_distinct`` keeps a fixed-size sketch per group, so memory does
    not grow with the number of stations; ``rsd`` is its relative standard deviation.
    A day whose readings all lack a station id counts 0.
    """
    return (snapshots.groupBy("network", utc_date(F.col("snapshot_at")).alias("day"))
            .agg(F.approx_count_distinct("station_id", rsd).alias("stations_approx")))


def occupancy_quantiles_approx(status: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of occupancy per network; each value is an
    occupancy that occurs, with a rank error of about 1/accuracy of the row count."""
    q = F.percentile_approx("occupancy_pct", [0.5, 0.9], accuracy)
    return (status.groupBy("network")
            .agg(F.count(F.lit(1)).alias("snapshots"), q.alias("q"))
            .select("network", "snapshots", F.col("q")[0].alias("p50_occupancy"),
                    F.col("q")[1].alias("p90_occupancy")))
