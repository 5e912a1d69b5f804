"""Streaming jobs: live station status, per-run gate, hourly empty counts, newest forecast
per hour, and the incremental ingestion of both feeds into the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockwatch import schemas
from dockwatch.functions.timefmt import parse_local_hour, weekday_name
from dockwatch.operators import checks, readings, weather
from dockwatch.plans import jobs
from dockwatch.plans.warehouse import PACKED, SPECS, Warehouse
from dockwatch.session import saved
from dockwatch.sources import forecast
from dockwatch.sources.slices import SLICE_BYTES, in_slices
from dockwatch.sources.tables import distinct_readings

log = logging.getLogger("dockwatch.streaming")

LIVE_COLUMNS = ("station_id", "network", "snapshot_at", "available_bikes", "available_docks",
                "occupancy_pct", "availability_state", "ingest_seq")


BATCH_BYTES = 64 << 30  # of landed files in a micro-batch, unless a single file is larger


def file_stream(spark: SparkSession, source: str, schema, max_files: int | None = None
                ) -> DataFrame:
    """A file stream of landed Parquet files with a declared schema, oldest files first.

    A micro-batch takes ``max_files`` files, or as many as make up ``BATCH_BYTES``.
    """
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).parquet(source)


def drain(stream: DataFrame, name: str, checkpoint: str,
          handler: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Process everything landed so far (``availableNow``) and stop."""
    q = (stream.writeStream.queryName(name).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).foreachBatch(handler).start())
    q.awaitTermination()
    return q


# ------------------------------------------------------------------ live status
def live_status_batch(wh: Warehouse, batch: DataFrame) -> None:
    """Fold a batch of readings into the latest reading per station: greatest snapshot_at,
    ties by the smallest ingest_seq, so a late older run never replaces a newer one."""
    snaps = readings.derive(batch).where(F.col("station_id").isNotNull())
    wh.keep_greatest("live_status", snaps.select(*LIVE_COLUMNS),
                     [F.col("snapshot_at"), -F.col("ingest_seq")])


def live_status_stream(spark: SparkSession, source: str, wh: Warehouse, checkpoint: str,
                       max_files: int | None = None) -> DataFrame:
    drain(file_stream(spark, source, schemas.STATION_RECORDS, max_files), "live_status",
          checkpoint, lambda b, _: live_status_batch(wh, b))
    return wh.read("live_status")


# ------------------------------------------------------------ readings ledger
def ledger_batch(wh: Warehouse, batch: DataFrame) -> DataFrame:
    """Append the batch's unseen readings to the ledger (deduplicated by ingest_seq) and
    return the batch's derived readings; recomputations read the ledger."""
    columns = SPECS["reading_ledger"].schema.names
    snaps = saved(readings.derive(distinct_readings(batch)).select(*columns), "readings", **PACKED)
    wh.insert_absent("reading_ledger", snaps, distinct=True)
    return snaps


def gate_report_batch(wh: Warehouse, batch: DataFrame, minimum: int = checks.MIN_STATIONS
                      ) -> None:
    """Re-judge every run the batch touches on all of its readings in the ledger.

    The touched runs are joined without a broadcast hint: their number grows with the
    batch, so the planner and AQE choose the join from the actual sizes.
    """
    snaps = ledger_batch(wh, batch)
    runs = snaps.select(*checks.RUN_KEYS).distinct()
    ledger = wh.touched("reading_ledger", snaps).join(runs, list(checks.RUN_KEYS), "left_semi")
    wh.upsert("run_gate", checks.gate(checks.run_stats(ledger), minimum))


def gate_report_stream(spark: SparkSession, source: str, wh: Warehouse, checkpoint: str,
                       max_files: int | None = None) -> DataFrame:
    drain(file_stream(spark, source, schemas.STATION_RECORDS, max_files), "gate_report",
          checkpoint, lambda b, _: gate_report_batch(wh, b))
    return wh.read("run_gate")


def hourly_counts(snaps: DataFrame) -> DataFrame:
    return (snaps.groupBy("network", F.date_trunc("hour", "snapshot_at").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(F.col("available_bikes") == 0).alias("empty_readings"),
                 F.count_if(F.col("availability_state") == "unavailable")
                 .alias("unavailable_readings")))


def empty_counts_batch(wh: Warehouse, batch: DataFrame) -> None:
    """Recount every (network, hour) window the batch touches from the ledger.

    Readings are counted before the windows are looked up, so only counts are shuffled.
    """
    snaps = ledger_batch(wh, batch)
    windows = snaps.select("network", F.date_trunc("hour", "snapshot_at").alias("window_start")).distinct()
    counts = hourly_counts(wh.touched("reading_ledger", snaps))
    wh.upsert("empty_counts", counts.join(windows, ["network", "window_start"], "left_semi"))


def empty_counts_stream(spark: SparkSession, source: str, wh: Warehouse, checkpoint: str,
                        max_files: int | None = None) -> DataFrame:
    drain(file_stream(spark, source, schemas.STATION_RECORDS, max_files), "empty_counts",
          checkpoint, lambda b, _: empty_counts_batch(wh, b))
    return wh.read("empty_counts")


# -------------------------------------------------------------- newest forecast
def forecast_latest_batch(wh: Warehouse, batch: DataFrame) -> DataFrame:
    """Fold a batch of forecast payloads into the newest-landed row per city and hour
    (greatest landed_at, then fetch_id, then position).  Returns the fact rows now newest
    for the hours of the batch, whichever batch they came from."""
    dec = forecast.decoded_hours(batch).withColumn("observed_at",
                                                     parse_local_hour(F.col("observed_at")))
    rows = _derive_with_order(dec).checkpoint()
    wh.keep_greatest("forecast_latest", rows,
                     [F.col("landed_at"), F.col("fetch_id"), F.col("position")])
    hours = rows.select("city", "observed_at").distinct()
    return (wh.touched("forecast_latest", rows).join(hours, ["city", "observed_at"], "left_semi")
            .select(*weather.FACT_COLUMNS))


def _derive_with_order(dec: DataFrame) -> DataFrame:
    """Fact columns of every decoded row plus the arrival order that picks the winner."""
    ts, p = F.col("observed_at"), F.col("precipitation_mm")
    return dec.select(
        "city", "observed_at", "temperature_c", "precipitation_mm", "weather_code",
        weather.rain_flag(p).alias("is_rainy"), weekday_name(ts).alias("day_of_week"),
        F.hour(ts).alias("hour"),
        weather.demand_score(F.hour(ts), p).alias("estimated_mobility_demand"),
        "extracted_at", "landed_at", "fetch_id", "position")


def forecast_stream_latest(spark: SparkSession, source: str, wh: Warehouse, checkpoint: str,
                           max_files: int | None = None) -> DataFrame:
    drain(file_stream(spark, source, schemas.FORECAST_PAYLOADS, max_files), "forecast_latest",
          checkpoint, lambda b, _: forecast_latest_batch(wh, b))
    return wh.read("forecast_latest").select(*weather.FACT_COLUMNS)


# ---------------------------------------------------------- incremental ingest
def incremental_ingest(spark: SparkSession, forecast_source: str, station_source: str,
                       networks: DataFrame, wh: Warehouse, checkpoint_root: str,
                       as_of: datetime = jobs.DEFAULT_AS_OF, max_files: int | None = None,
                       slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Stream newly landed forecast and station payloads into the warehouse, each
    micro-batch processed like the hourly job.

    Micro-batches are bounded in size, and one is worked off in slices of at most
    ``slice_bytes`` of payload text in landing order, so a long backlog in few large files is
    never handled at once. A batch that stopped half-way is run again and changes nothing twice.

    Rejected station runs are recorded in the gate report and run audit, never
    raised, so a bad run cannot fail the same micro-batch on every restart; an
    empty or undecodable forecast batch is quarantined and skipped.  Payloads may land in
    any order: the newest-landed forecast and each station's newest run stay stored.
    """

    def weather_batch(batch: DataFrame, batch_id: int) -> None:
        for _, part in in_slices(batch, "landed_at", slice_bytes):
            try:
                jobs.weather_etl(wh, part, winners=forecast_latest_batch(wh, part))
            except checks.QualityGateError as exc:
                log.warning("forecast batch %d loaded nothing: %s", batch_id, exc)

    def station_batch(batch: DataFrame, batch_id: int) -> None:
        for _, part in in_slices(batch, "landed_at", slice_bytes):
            jobs.station_etl(wh, part, networks, as_of, pipeline_name="incremental_ingest",
                             require_records=False)

    drain(file_stream(spark, forecast_source, schemas.FORECAST_PAYLOADS, max_files),
          "ingest_forecasts", f"{checkpoint_root}/forecasts", weather_batch)
    drain(file_stream(spark, station_source, schemas.STATION_PAYLOADS, max_files),
          "ingest_stations", f"{checkpoint_root}/stations", station_batch)
    return wh.read("status_fact")
