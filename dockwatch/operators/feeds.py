"""Operators over landed feeds: per-fetch gating, quarantines, landing delays and
forecast revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockwatch.functions.numeric import minutes_between
from dockwatch.functions.timefmt import local_wall_clock, parse_local_hour
from dockwatch.operators import checks, merge, readings
from dockwatch.operators.weather import demand_score
from dockwatch.session import saved
from dockwatch.sources.station_feed import readable, station_decode, with_station_body
from dockwatch.sources.tables import distinct_fetches

REQUIRED_FOR_LOAD = ("station_id", "station_name", "latitude", "longitude")
FETCH_KEYS = ("fetch_id",)


def decoded_snapshots(payloads: DataFrame, networks: DataFrame) -> DataFrame:
    """Derived readings of every readable fetch; ``position`` doubles as arrival order
    within the fetch (``ingest_seq``)."""
    dec = station_decode(payloads, networks).withColumn("ingest_seq", F.col("position"))
    return readings.derive(dec)


def fetch_gate(payloads: DataFrame, networks: DataFrame, *, minimum: int = checks.MIN_STATIONS,
               freshness_limit: float = 0.0, with_required: bool = False,
               snapshots: DataFrame | None = None) -> DataFrame:
    """Gate verdict of every distinct station fetch (one fetch is one run).

    Unreadable JSON or a missing ``network.stations`` fails with its own message;
    an empty list fails the minimum count with 0 readings.  With
    ``with_required`` a NULL station id, name or coordinate also rejects the run,
    after the other checks.  Output per fetch: ``fetch_id, source, network_id,
    extracted_at, landed_at, station_count, stations, passed, message`` and the
    quality summary of passing runs.
    """
    fetches = distinct_fetches(
        with_station_body(payloads)
        .select("fetch_id", "source", "network_id", "extracted_at", "landed_at",
                readable().alias("readable"),
                F.when(readable(), F.size("_body.network.stations")).cast("int")
                .alias("station_count")))
    snaps = snapshots if snapshots is not None else decoded_snapshots(payloads, networks)
    stats = checks.run_stats(snaps, run_keys=FETCH_KEYS,
                             required=REQUIRED_FOR_LOAD if with_required else ())
    zero = ["stations", "negative_readings", "duplicate_readings", "empty_stations",
            "full_stations", "occupancy_tenths", "missing_required"]
    j = (fetches.join(stats, "fetch_id", "left")
         .withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in zero})
         .withColumn("snapshot_at", F.col("extracted_at")))
    msg = (F.when(~F.col("readable"), F.lit(checks.MSG_UNREADABLE))
           .otherwise(checks.first_failure(minimum, freshness_limit, None, with_required)))
    ok = msg.isNull()
    return j.select(
        "fetch_id", "source", "network_id", "extracted_at", "landed_at", "station_count",
        "stations", ok.alias("passed"), msg.alias("message"),
        F.when(ok, F.col("empty_stations")).alias("empty_stations"),
        F.when(ok, F.col("full_stations")).alias("full_stations"),
        F.when(ok, checks.avg_occupancy()).alias("avg_occupancy_pct"))


def feed_gate_report(payloads: DataFrame, networks: DataFrame) -> DataFrame:
    return fetch_gate(payloads, networks).select(
        "fetch_id", "network_id", "extracted_at", "station_count", "passed", "message")


def gate_quarantine(snapshots: DataFrame, report: DataFrame) -> DataFrame:
    """Every reading of a rejected run, with the run's message as the reason."""
    rejected = report.where(~F.col("passed")).select(*checks.RUN_KEYS,
                                                     F.col("message").alias("reason"))
    return snapshots.join(rejected, list(checks.RUN_KEYS), "inner").select(
        "ingest_seq", "network", "snapshot_at", "station_id", "reason")


def network_gate_pass_rate(report: DataFrame) -> DataFrame:
    """Per network: runs, accepted runs and rejections by first failing check."""
    m = F.col("message")
    return (report.groupBy("network")
            .agg(F.count(F.lit(1)).alias("runs"),
                 F.count_if(F.col("passed")).alias("accepted"),
                 F.count_if(m.startswith("Expected at least")).alias("rejected_min_stations"),
                 F.count_if(m == checks.MSG_NEGATIVE).alias("rejected_negative"),
                 F.count_if(m == checks.MSG_DUPLICATES).alias("rejected_duplicates"))
            .withColumn("pass_rate", F.col("accepted") / F.col("runs")))


def late_landings(forecasts: DataFrame, stations: DataFrame, threshold_minutes: float = 60.0
                  ) -> DataFrame:
    """Fetches of either feed that landed more than ``threshold_minutes`` after extraction."""
    def late(df: DataFrame, feed: str, subject: str) -> DataFrame:
        delay = minutes_between(F.col("landed_at"), F.col("extracted_at"))
        return (distinct_fetches(df.select("fetch_id", subject, "extracted_at", "landed_at"))
                .select(F.lit(feed).alias("feed"), "fetch_id", F.col(subject).alias("subject"),
                        "extracted_at", "landed_at", delay.alias("delay_minutes"))
                .where(F.col("delay_minutes") > threshold_minutes))
    return late(forecasts, "forecast", "city").unionByName(late(stations, "station", "network_id"))


def forecast_revisions(decoded: DataFrame) -> DataFrame:
    """How successive forecasts of one city and hour disagree: fetch count, precipitation
    range, temperature spread, and the earliest and latest forecast temperature."""
    d = decoded.withColumn("observed_at", parse_local_hour(F.col("observed_at")))
    order = ("extracted_at", "fetch_id", "position")
    return (d.groupBy("city", "observed_at")
            .agg(F.count_distinct("fetch_id").alias("fetches"),
                 F.min("precipitation_mm").alias("min_precipitation"),
                 F.max("precipitation_mm").alias("max_precipitation"),
                 (F.max("temperature_c") - F.min("temperature_c")).alias("temperature_spread"),
                 F.min(F.struct(*order, "temperature_c")).alias("first"),
                 F.max(F.struct(*order, "temperature_c")).alias("last"))
            .select("city", "observed_at", "fetches", "min_precipitation", "max_precipitation",
                    "temperature_spread", F.col("first.temperature_c").alias("first_temperature"),
                    F.col("last.temperature_c").alias("last_temperature")))


def forecast_lead_accuracy(decoded: DataFrame, tz: str = "Europe/Brussels") -> DataFrame:
    """Error of the demand signal by whole hours between a forecast and the hour it is for.

    Of each city and hour, the latest fetch made once the hour had begun is taken as the actual
    weather; forecasts made before are compared with it. Rows without precipitation drop out, and
    so do hours without actual weather. ``rain_hit_share`` counts forecasts that were right about
    whether it rains.
    """
    local = F.col("observed_at")
    lead = F.floor((F.unix_micros(local.cast("timestamp"))
                    - F.unix_micros(local_wall_clock(F.col("extracted_at"), tz).cast("timestamp")))
                   / F.lit(3_600_000_000)).cast("int")
    hours = (decoded.where("precipitation_mm IS NOT NULL").withColumn("observed_at", parse_local_hour(local))
             .groupBy("fetch_id", "city", "observed_at", "extracted_at")
             .agg(F.max(F.struct("position", "precipitation_mm"))["precipitation_mm"].alias("rain"))
             .select("*", lead.alias("lead_hours"), demand_score(F.hour("observed_at"), F.col("rain")).alias("demand")))
    actual = (hours.where("lead_hours < 0").groupBy("city", "observed_at")
              .agg(F.max(F.struct("extracted_at", "fetch_id", "rain", "demand")).alias("actual")))
    return (hours.where("lead_hours >= 0").join(actual, ["city", "observed_at"]).groupBy("lead_hours")
            .agg(F.count(F.lit(1)).alias("forecasts"),
                 F.avg(F.abs(F.col("demand") - F.col("actual.demand"))).alias("demand_error"),
                 F.avg(((F.col("rain") > 0) == (F.col("actual.rain") > 0)).cast("double"))
                 .alias("rain_hit_share")))


def repaired_runs(snapshots: DataFrame, report: DataFrame, minimum: int = checks.MIN_STATIONS
                  ) -> DataFrame:
    """Every reading of the rejected runs, with what is wrong with it and whether its run is won back.

    Faulty are readings without a station id, name or coordinate, those with a negative value, and
    all readings of a station that the run lists more than once. A run that keeps ``minimum``
    readings without them is ``repaired``. ``snapshots`` are distinct derived readings; they are
    read several times, so pass stored ones.
    """
    rejected = report.where("NOT passed").select(*checks.RUN_KEYS)
    run = [*checks.RUN_KEYS]
    incomplete = F.lit(False)
    for c in REQUIRED_FOR_LOAD:
        incomplete = incomplete | F.col(c).isNull()
    window = Window.partitionBy(*run, "station_id")
    single, several = merge.copies_apart(snapshots.join(rejected, run, "left_semi"), [*run, "station_id"])
    fault = (F.when(incomplete, F.lit("missing_required"))
             .when(F.least(*checks.COUNTED) < 0, F.lit("negative"))
             .when(F.col("_listed") > 1, F.lit("listed_more_than_once")))
    judged = (single.withColumn("_listed", F.lit(1).cast("bigint"))
              .unionByName(several.withColumn("_listed", F.count(F.lit(1)).over(window)))
              .withColumn("fault", fault).drop("_listed"))
    kept = saved(judged.groupBy(*run).agg((F.count_if(F.col("fault").isNull()) >= minimum).alias("repaired")),
                 "repaired-runs")
    return judged.join(kept, run).select(*snapshots.columns, "fault", "repaired")
