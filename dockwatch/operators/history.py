"""Analytics over the stored snapshot history: daily summaries, local-time profiles,
sequences per station (transitions, streaks, turnover) and anomalies.

Per-station sequence operators cut each station's history into UTC days
(``operators.sequences``), so no task holds more than one station-day, even for a
station far busier than the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockwatch.functions.numeric import minutes_between, occupancy_pct
from dockwatch.operators import sequences
from dockwatch.functions.timefmt import (local_date, local_hour, local_minute_of_day,
                                         local_wall_clock, utc_date)

LOCAL_TZ = "Europe/Brussels"


def repeatedly_empty(status: DataFrame, tz: str = LOCAL_TZ, slot_minutes: int = 60,
                     min_days: int = 2) -> DataFrame:
    """Per station and local time slot: days observed, days with an empty snapshot and
    their ratio, for slots empty on at least ``min_days`` local dates.

    Distinct dates are counted after a (station, slot, date) pre-aggregation, which
    keeps the distinct count a cheap second aggregation.
    """
    slot = (F.floor(local_minute_of_day(F.col("snapshot_at"), tz) / slot_minutes)
            * slot_minutes).cast("int")
    per_day = (status.groupBy("station_id", slot.alias("slot"),
                              local_date(F.col("snapshot_at"), tz).alias("local_date"))
               .agg(F.max((F.col("available_bikes") == 0).cast("int")).alias("empty")))
    return (per_day.groupBy("station_id", "slot")
            .agg(F.count(F.lit(1)).alias("days_observed"),
                 F.sum("empty").cast("bigint").alias("empty_days"))
            .where(F.col("empty_days") >= min_days)
            .withColumn("empty_ratio", F.col("empty_days") / F.col("days_observed")))


def station_hourly_profile(status: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    return (status.groupBy("station_id", local_hour(F.col("snapshot_at"), tz).alias("local_hour"))
            .agg(F.count(F.lit(1)).alias("snapshots"),
                 F.avg("available_bikes").alias("avg_bikes"),
                 F.avg("available_docks").alias("avg_docks"),
                 F.avg((F.col("available_bikes") == 0).cast("double")).alias("empty_share"),
                 F.avg((F.col("availability_state") == "unavailable").cast("double"))
                 .alias("unavailable_share")))


def station_state_transitions(status: DataFrame) -> DataFrame:
    """Every change of state between a station's consecutive snapshots."""
    prev = sequences.with_previous(status.select("station_id", "snapshot_at",
                                                 "availability_state"),
                                   ["availability_state"])
    return (prev.where(F.col("prev_snapshot_at").isNotNull()
                       & ~F.col("prev_availability_state").eqNullSafe(F.col("availability_state")))
            .select("station_id", "snapshot_at", F.col("prev_snapshot_at").alias("previous_at"),
                    F.col("prev_availability_state").alias("from_state"),
                    F.col("availability_state").alias("to_state"),
                    minutes_between(F.col("snapshot_at"), F.col("prev_snapshot_at"))
                    .alias("minutes_since")))


def station_empty_streaks(status: DataFrame) -> DataFrame:
    """Maximal runs of consecutive empty snapshots per station (gaps and islands).

    The island id is the running count of non-empty snapshots: every empty
    snapshot between two non-empty ones shares it.
    """
    empty = F.col("available_bikes") == 0
    marked = sequences.running_count(
        status.select("station_id", "snapshot_at", empty.alias("empty")),
        ~F.col("empty"), "island")
    return (marked.where("empty").groupBy("station_id", "island")
            .agg(F.min("snapshot_at").alias("started_at"), F.max("snapshot_at").alias("ended_at"),
                 F.count(F.lit(1)).alias("snapshots"))
            .select("station_id", "started_at", "ended_at", "snapshots"))


def station_turnover(status: DataFrame) -> DataFrame:
    """Daily sum of bike decreases and increases between consecutive snapshots, by the
    UTC date of the later snapshot."""
    prev = sequences.with_previous(status.select("station_id", "snapshot_at", "available_bikes"),
                                   ["available_bikes"])
    d = prev.select("station_id", utc_date(F.col("snapshot_at")).alias("day"),
                    (F.col("available_bikes") - F.col("prev_available_bikes")).alias("delta")) \
            .where(F.col("delta").isNotNull())
    return (d.groupBy("station_id", "day")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.coalesce(F.sum(F.when(F.col("delta") < 0, -F.col("delta"))), F.lit(0))
                 .cast("bigint").alias("bikes_taken"),
                 F.coalesce(F.sum(F.when(F.col("delta") > 0, F.col("delta"))), F.lit(0))
                 .cast("bigint").alias("bikes_returned"))
            .withColumn("turnover", F.col("bikes_taken") + F.col("bikes_returned")))


def station_anomaly_alerts(status: DataFrame, tz: str = LOCAL_TZ, min_snapshots: int = 5,
                           z: float = 3.0) -> DataFrame:
    """Snapshots more than ``z`` population standard deviations from their station's mean
    bike count at that local hour, in groups of at least ``min_snapshots``.

    Group statistics come from a partial aggregation (count, mean, population
    deviation) joined back on (station, local hour), so a hot station is
    pre-aggregated on the map side rather than sorted whole in one window task.
    """
    s = status.select("station_id", "snapshot_at", "available_bikes",
                      local_hour(F.col("snapshot_at"), tz).alias("local_hour"))
    stats = (s.groupBy("station_id", "local_hour")
             .agg(F.count(F.lit(1)).alias("n"), F.avg("available_bikes").alias("mean_bikes"),
                  F.stddev_pop("available_bikes").alias("sd"))
             .where((F.col("n") >= min_snapshots) & (F.col("sd") > 0)))
    dev = F.col("available_bikes") - F.col("mean_bikes")
    return (s.join(stats, ["station_id", "local_hour"], "inner")
            .where(F.abs(dev) > F.lit(z) * F.col("sd"))
            .select("station_id", "snapshot_at", "local_hour", "available_bikes", "mean_bikes",
                    (dev / F.col("sd")).alias("z_score")))


def network_daily_availability(status: DataFrame) -> DataFrame:
    state = F.col("availability_state")
    return (status.groupBy("network", utc_date(F.col("snapshot_at")).alias("day"))
            .agg(F.count_distinct("snapshot_at").alias("runs"),
                 F.count(F.lit(1)).alias("snapshots"),
                 *[F.count_if(state == s).alias(s)
                   for s in ("healthy", "empty", "full", "unavailable")],
                 F.avg("occupancy_pct").alias("avg_occupancy_pct"),
                 F.sum("available_bikes").alias("_bikes"))
            .withColumn("bikes_per_run", F.col("_bikes") / F.col("runs")).drop("_bikes"))


def ebike_share_daily(status: DataFrame) -> DataFrame:
    return (status.groupBy("network", utc_date(F.col("snapshot_at")).alias("day"))
            .agg(F.sum("available_bikes").cast("bigint").alias("bikes"),
                 F.sum("available_ebikes").cast("bigint").alias("ebikes"))
            .withColumn("ebike_share", F.try_divide(F.col("ebikes"), F.col("bikes"))))


def capacity_drift(status: DataFrame, dimension: DataFrame) -> DataFrame:
    """Stations whose snapshots hold more bikes plus docks than today's capacity, with how
    many stored occupancies disagree with today's capacity."""
    total = F.col("available_bikes") + F.col("available_docks")
    j = status.join(dimension.select("station_id", "capacity"), "station_id", "inner")
    mismatch = ~F.col("occupancy_pct").eqNullSafe(
        occupancy_pct(F.col("available_bikes"), F.col("capacity")))
    return (j.groupBy("station_id", "capacity")
            .agg(F.count_if(total > F.col("capacity")).alias("over_snapshots"),
                 F.max(total).alias("max_total"),
                 F.count_if(mismatch).alias("recomputed_mismatches"))
            .where(F.col("over_snapshots") > 0))


def rain_vs_availability(status: DataFrame, dimension: DataFrame, weather: DataFrame,
                         tz: str = LOCAL_TZ) -> DataFrame:
    """Availability in rainy versus dry hours per city.

    Each snapshot is matched to the stored weather hour of its station's city by
    local wall-clock hour; in the repeated autumn hour both snapshots match the
    single stored row.
    """
    hour = F.date_trunc("hour", local_wall_clock(F.col("snapshot_at"), tz)).cast("timestamp_ntz")
    s = (status.join(dimension.select("station_id", "city"), "station_id", "inner")
         .select("city", hour.alias("observed_at"), "occupancy_pct", "available_bikes"))
    w = weather.select("city", "observed_at", "is_rainy", "estimated_mobility_demand")
    return (s.join(w, ["city", "observed_at"], "inner")
            .groupBy("city", "is_rainy")
            .agg(F.count(F.lit(1)).alias("snapshots"),
                 F.avg("occupancy_pct").alias("avg_occupancy_pct"),
                 F.avg((F.col("available_bikes") == 0).cast("double")).alias("empty_share"),
                 F.avg("estimated_mobility_demand").alias("avg_demand")))


def stale_source_stations(snapshots: DataFrame, limit_minutes: float = 180.0) -> DataFrame:
    lag = minutes_between(F.col("snapshot_at"), F.col("source_updated_at"))
    s = snapshots.where(F.col("station_id").isNotNull() & F.col("source_updated_at").isNotNull())
    return (s.groupBy("station_id")
            .agg(F.count_if(lag > limit_minutes).alias("stale_readings"),
                 F.count(F.lit(1)).alias("readings"), F.max(lag).alias("max_lag_minutes"))
            .where(F.col("stale_readings") > 0))


ATTRIBUTE_FIELDS = ("network", "city", "station_name", "latitude", "longitude", "capacity")


def station_attribute_changes(feed_dim: DataFrame, stored_dim: DataFrame) -> DataFrame:
    """Field-by-field differences between the feed's station dimension and the stored one,
    as text; stations on one side only give no rows."""
    def as_text(df: DataFrame, tag: str) -> DataFrame:
        return df.select("station_id", *[F.col(c).cast("string").alias(c)
                                         for c in ATTRIBUTE_FIELDS]) \
                 .unpivot(["station_id"], list(ATTRIBUTE_FIELDS), "field", tag)
    stored = as_text(stored_dim, "stored_value")
    feed = as_text(feed_dim, "feed_value")
    return (stored.join(feed, ["station_id", "field"], "inner")
            .where(~F.col("stored_value").eqNullSafe(F.col("feed_value")))
            .select("station_id", "field", "stored_value", "feed_value"))


def network_weekly_trend(status: DataFrame) -> DataFrame:
    """Mean occupancy and share of empty stations per network and week (Monday to Sunday, UTC),
    each with its change against the calendar week just before; NULL if that has no snapshots."""
    week = F.date_trunc("week", utc_date(F.col("snapshot_at"))).cast("date")
    weekly = (status.groupBy("network", week.alias("week_start"))
              .agg(F.count(F.lit(1)).alias("snapshots"),
                   F.avg("occupancy_pct").alias("avg_occupancy_pct"),
                   F.avg((F.col("available_bikes") == 0).cast("double")).alias("empty_share")))
    before = weekly.select("network", F.date_add("week_start", 7).alias("week_start"),
                           F.col("avg_occupancy_pct").alias("_occupancy"),
                           F.col("empty_share").alias("_empty"))
    return (weekly.join(before, ["network", "week_start"], "left")
            .select(*weekly.columns,
                    (F.col("avg_occupancy_pct") - F.col("_occupancy")).alias("occupancy_change"),
                    (F.col("empty_share") - F.col("_empty")).alias("empty_share_change")))


def demand_signal_check(status: DataFrame, networks: DataFrame, weather: DataFrame,
                        tz: str = LOCAL_TZ) -> DataFrame:
    """Per network, how docked bikes move with the demand signal and with rain.

    Each run counts once, with the mean bikes of its stations and the weather of its network's
    city in its local hour; runs without weather drop out. A correlation is NULL where either
    side has fewer than two different values. Below zero, docks empty as the signal rises.
    """
    runs = status.groupBy("network", "snapshot_at").agg(F.avg("available_bikes").alias("docked"))
    hour = F.date_trunc("hour", local_wall_clock(F.col("snapshot_at"), tz)).cast("timestamp_ntz")
    cities = networks.select(F.col("network_id").alias("network"), "city").dropDuplicates(["network"])
    matched = (runs.join(cities, "network").withColumn("observed_at", hour)
               .join(weather.select("city", "observed_at", "estimated_mobility_demand",
                                    "precipitation_mm"), ["city", "observed_at"]))

    def correlation(other: str) -> Column:
        varied = (F.min("docked") < F.max("docked")) & (F.min(other) < F.max(other))
        return F.when(varied, F.try_divide(F.covar_pop("docked", other),
                                           F.stddev_pop("docked") * F.stddev_pop(other)))

    return matched.groupBy("network").agg(
        F.count(F.lit(1)).alias("runs"),
        correlation("estimated_mobility_demand").alias("demand_correlation"),
        correlation("precipitation_mm").alias("rain_correlation"))
