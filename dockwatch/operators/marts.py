"""Staging views, marts and the live dashboard queries over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.functions.numeric import half_even

LOWEST_K = 15


def stg_weather(weather: DataFrame) -> DataFrame:
    return weather.select("city", "observed_at", "temperature_c", "precipitation_mm",
                          "is_rainy", "estimated_mobility_demand")


def stg_station_status(status: DataFrame, dimension: DataFrame) -> DataFrame:
    """Snapshots with the current station name and city; unknown stations drop out.

    The planner broadcasts the dimension when its size estimate allows and AQE
    turns the join into a broadcast at run time when the shuffled side is small.
    """
    dim = dimension.select("station_id", "station_name", "city")
    return status.join(dim, "station_id", "inner").select(
        "station_id", "station_name", "city", "snapshot_at", "available_bikes",
        "available_ebikes", "available_docks", "occupancy_pct", "availability_state")


def city_daily_demand(weather: DataFrame) -> DataFrame:
    """Per city and local date: mean demand (whole number, halves to even), exact decimal
    precipitation sum (one decimal, halves away from zero) and rainy hours."""
    return (stg_weather(weather)
            .groupBy("city", F.to_date("observed_at").alias("forecast_date"))
            .agg(half_even(F.avg("estimated_mobility_demand"), 0).alias("avg_demand_signal"),
                 F.round(F.sum(F.col("precipitation_mm").cast("decimal(18,6)")), 1)
                 .cast("double").alias("precipitation_mm"),
                 F.count_if(F.col("is_rainy")).alias("rainy_hours")))


def latest_per_station(df: DataFrame, order_col: str = "snapshot_at") -> DataFrame:
    """The row with the greatest ``order_col`` per station, as a grouped max over a struct."""
    others = [c for c in df.columns if c not in ("station_id", order_col)]
    return (df.groupBy("station_id")
            .agg(F.max(F.struct(order_col, *others)).alias("r"))
            .select("station_id", *[F.col(f"r.{c}").alias(c) for c in df.columns
                                    if c != "station_id"])
            .select(*df.columns))


def station_latest_status(status: DataFrame, dimension: DataFrame) -> DataFrame:
    """Newest joined snapshot of every station, including stations that left the feed."""
    return latest_per_station(stg_station_status(status, dimension))


def station_history(status: DataFrame, dimension: DataFrame, *, ordered: bool = True
                    ) -> DataFrame:
    """Every snapshot with the station's current name, coordinates and capacity."""
    dim = dimension.select("station_id", "station_name", "latitude", "longitude", "capacity")
    hist = status.join(dim, "station_id", "inner")
    return hist.orderBy(F.col("snapshot_at").desc()) if ordered else hist


def newest_known(status: DataFrame, dimension: DataFrame) -> DataFrame:
    """One row with the greatest ``snapshot_at`` of a known station (NULL without any)."""
    known = status.join(dimension.select("station_id"), "station_id", "left_semi")
    return known.agg(F.max("snapshot_at").alias("snapshot_at"))


def live_snapshot(status: DataFrame, dimension: DataFrame) -> DataFrame:
    """History rows at the single greatest snapshot_at; stations missing from that run drop out.

    The newest run is found on two columns; only its rows are then joined with the dimension.
    """
    latest = F.broadcast(newest_known(status, dimension))  # one row
    return station_history(status.join(latest, "snapshot_at", "left_semi").select(*status.columns),
                           dimension, ordered=False)


def live_kpis(live: DataFrame) -> DataFrame:
    return live.agg(F.max("snapshot_at").alias("latest_at"),
                    F.count(F.lit(1)).alias("live_stations"),
                    F.coalesce(F.sum("available_bikes"), F.lit(0)).cast("bigint")
                    .alias("bikes_available"),
                    F.count_if(F.col("available_bikes") == 0).alias("empty_stations"))


def live_map_points(live: DataFrame) -> DataFrame:
    return live.select("station_id", "latitude", "longitude", "station_name", "available_bikes",
                       "available_docks", "occupancy_pct", "availability_state")


def lowest_availability(live: DataFrame, k: int = LOWEST_K) -> DataFrame:
    """The ``k`` live stations with the fewest bikes, ties by station_id, ranked 1..k.

    ``orderBy().limit()`` plans as a top-k (TakeOrderedAndProject); the rank
    window then runs over at most ``k`` rows.
    """
    top = live.orderBy("available_bikes", "station_id").limit(k)
    w = Window.orderBy("available_bikes", "station_id")
    return top.select(F.row_number().over(w).alias("rank"), "station_id", "station_name",
                      "available_bikes", "availability_state")


def city_demand_series(weather: DataFrame, city: DataFrame) -> DataFrame:
    """Demand by hour of the given city (a one-column frame), ascending; past and future alike."""
    return (weather.join(city.select("city"), "city", "left_semi")
            .select("observed_at", "estimated_mobility_demand").orderBy("observed_at"))


def live_snapshot_by_network(status: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per network, the history rows of that network's own newest run."""
    hist = station_history(status, dimension, ordered=False)
    latest = hist.groupBy("network").agg(F.max("snapshot_at").alias("snapshot_at"))
    return hist.join(latest, ["network", "snapshot_at"], "left_semi").select(
        "network", "station_id", "snapshot_at", "station_name", "available_bikes",
        "available_docks", "occupancy_pct", "availability_state")


def live_bikes_rollup(live_by_network: DataFrame, dimension: DataFrame) -> DataFrame:
    """Bikes and docks right now per (city, network), per city and overall (a ROLLUP)."""
    rows = live_by_network.join(dimension.select("station_id", "city"), "station_id", "inner")
    return (rows.rollup("city", "network").agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum("available_bikes").cast("bigint").alias("bikes"),
        F.sum("available_docks").cast("bigint").alias("docks"),
        F.count_if(F.col("available_bikes") == 0).alias("empty_stations"))
        .select("city", "network", "stations", "bikes", "docks", "empty_stations"))
