"""The ETL jobs: weather, stations, the hourly run, replay, marts and the run audit.

Every job is idempotent: a rerun over the same landed input changes no table.
Actions happen only in the writers; what a job reuses (the gate report, the
derived readings) is persisted or checkpointed once.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.operators import checks, feeds, marts, merge, readings, weather
from dockwatch.plans.warehouse import PACKED, Warehouse
from dockwatch.session import saved
from dockwatch.sources import forecast, slices
from dockwatch.sources.slices import SLICE_BYTES

log = logging.getLogger("dockwatch.jobs")

DEFAULT_AS_OF = datetime(2026, 5, 1, tzinfo=timezone.utc)
WEATHER_REASON_INCOMPLETE = "missing_required_values"


# ------------------------------------------------------------------------ weather
@dataclass
class WeatherLoad:
    submitted: int
    changes: DataFrame


def weather_winners(payloads: DataFrame) -> DataFrame:
    """The derived hourly fact of every decodable fetch, last arrival winning per key."""
    return weather.weather_fact(forecast.decoded_hours(payloads), ordered=False)


def weather_etl(wh: Warehouse, payloads: DataFrame, winners: DataFrame | None = None
                ) -> WeatherLoad:
    """Decode, derive and upsert the weather fact; quarantine what cannot be stored.

    Undecodable fetches go to ``forecast_quarantine`` with their reason and winners
    holding a NULL go to ``weather_quarantine``; neither reaches the fact.  ``winners``
    gives the rows to store where earlier batches count as well.
    """
    wh.insert_absent("forecast_quarantine", forecast.forecast_quarantine(payloads))
    winners = (weather_winners(payloads) if winners is None else winners).checkpoint()
    wh.insert_absent("weather_quarantine", weather.incomplete_rows(winners)
                     .withColumn("reason", F.lit(WEATHER_REASON_INCOMPLETE)))
    incoming = weather.complete_rows(winners)
    checks.require_non_empty(winners, checks.MSG_NO_WEATHER)
    changes = wh.upsert("weather_fact", incoming)
    submitted = incoming.count()
    log.info("weather rows submitted: %d", submitted)
    return WeatherLoad(submitted, changes)


def weather_table_with_changes(wh: Warehouse, changes: DataFrame) -> DataFrame:
    """The stored weather fact with ``change`` per key (``kept`` for untouched keys)."""
    stored = wh.read("weather_fact")
    return (stored.join(changes, ["city", "observed_at"], "left")
            .select(*stored.columns, F.coalesce(F.col("change"), F.lit("kept")).alias("change")))


# ----------------------------------------------------------------------- stations
@dataclass
class StationLoad:
    report: DataFrame
    submitted: int
    appended: DataFrame
    dimension_changes: DataFrame


def accepted_readings(snapshots: DataFrame, report: DataFrame) -> DataFrame:
    return snapshots.join(report.where("passed").select("fetch_id"), "fetch_id", "left_semi")


def newer_stations(wh: Warehouse, accepted: DataFrame, as_of: datetime
                   ) -> tuple[DataFrame, DataFrame]:
    """Dimension rows of the accepted readings, without stations whose stored row comes from
    a newer run, and the run behind each row."""
    latest = saved(readings.complete_dimension(readings.latest_first_reading(accepted, with_run=True)),
                   "stations", **PACKED)
    stored = wh.touched("station_run", latest).select("station_id", F.col("snapshot_at").alias("_at"))
    newer = saved(latest.join(stored, "station_id", "left")
                  .where(F.col("_at").isNull() | (F.col("_at") <= F.col("snapshot_at")))
                  .drop("_at"), "newer-stations", **PACKED)
    return merge.stamp(newer.drop("snapshot_at"), as_of), newer.select("station_id", "snapshot_at")


def station_etl(wh: Warehouse, payloads: DataFrame, networks: DataFrame,
                as_of: datetime = DEFAULT_AS_OF, pipeline_name: str = "station_etl",
                minimum: int = checks.MIN_STATIONS, freshness_limit: float = 0.0,
                require_records: bool = True) -> StationLoad:
    """Decode landed station feeds, gate every run, archive accepted payloads, upsert the
    dimension and append unseen snapshots - in that order, dimension before facts.

    Rejected runs are recorded (gate report, run audit; unreadable payloads also in
    ``station_feed_quarantine``) and change no station table or archive; rerunning the same
    input changes nothing.  Accepted runs enter the run audit last, once their rows are stored.
    With ``require_records`` a batch that yields no reading at all stops the load (after the
    rejected runs are recorded).
    """
    snaps = feeds.decoded_snapshots(payloads, networks).persist(StorageLevel.MEMORY_AND_DISK)
    report = saved(feeds.fetch_gate(payloads, networks, minimum=minimum,
                                    freshness_limit=freshness_limit, with_required=True,
                                    snapshots=snaps), "report")
    wh.insert_absent("gate_report", report)
    wh.insert_absent("station_feed_quarantine",
                     report.where(F.col("message") == checks.MSG_UNREADABLE)
                     .withColumn("reason", F.col("message")))
    audit = run_audit(report, pipeline_name)
    wh.insert_absent("run_audit", audit.where("status = 'rejected'"))
    kind = F.regexp_replace("message", r"\d+(\.\d+)?", "N")
    for row in report.where(~F.col("passed")).groupBy(kind.alias("kind")).count().collect():
        log.warning("rejected runs: %s: %s", row[1], row[0])
    if require_records:
        try:
            checks.require_non_empty(snaps, checks.MSG_NO_STATIONS)
        except checks.QualityGateError:
            snaps.unpersist()
            raise

    accepted = accepted_readings(snaps, report)
    archived = merge.earliest_landing(
        payloads.join(report.where("passed").select("fetch_id"), "fetch_id", "left_semi"))
    wh.insert_absent("raw_payload", archived, distinct=True)

    dim_in, runs = newer_stations(wh, accepted, as_of)
    dim_changes = wh.upsert("station_dim", dim_in)
    wh.keep_greatest("station_run", runs, [F.col("snapshot_at")])

    fact_in = accepted.where(F.col("station_id").isNotNull()).select(*readings.SNAPSHOT_COLUMNS)
    submitted = fact_in.count()
    appended = wh.insert_absent("status_fact", fact_in, keep=True)
    wh.insert_absent("run_audit", audit.where("status = 'succeeded'"))
    snaps.unpersist()
    log.info("snapshot rows submitted: %d", submitted)
    return StationLoad(report, submitted, appended, dim_changes)


def payload_replay(wh: Warehouse, payloads: DataFrame, networks: DataFrame,
                   as_of: datetime = DEFAULT_AS_OF, slice_bytes: int = SLICE_BYTES) -> None:
    """Rebuild the station tables from archived payloads, slice by slice in order of extraction.

    How far a replay has come is recorded in the warehouse after every slice. Started again, it
    goes on from there; the slice under way when it stopped is loaded anew, which changes no row
    twice. A replay covers the payloads that were archived when it began.
    """
    path = f"{wh.root}/replay_progress"
    schema = "done_until bigint"
    wh.spark.createDataFrame([], schema).write.mode("append").parquet(path)
    done = wh.spark.read.schema(schema).parquet(path).agg(F.max("done_until")).first()[0]
    if done is not None:
        payloads = payloads.where(F.unix_micros("extracted_at") >= done * slices.HOUR)
    for end, part in slices.in_slices(payloads, "extracted_at", slice_bytes):
        station_etl(wh, part, networks, as_of, "payload_replay", require_records=False)
        wh.spark.createDataFrame([(end,)], schema).coalesce(1).write.mode("append").parquet(path)


def run_id(source: Column, started_at: Column) -> Column:
    """A UUID-shaped id that is the same on every rerun for the same run."""
    h = F.md5(F.concat_ws("|", source, F.date_format(started_at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def run_audit(report: DataFrame, pipeline_name: str) -> DataFrame:
    """One audit row per run of a fetch gate report, in the audit table's schema.

    ``details`` holds the quality summary of an accepted run or ``{"error": ...}``.
    """
    ok = F.col("passed")
    summary = F.to_json(F.struct("stations", "empty_stations", "full_stations",
                                 "avg_occupancy_pct"))
    error = F.to_json(F.struct(F.col("message").alias("error")))
    return report.select(
        run_id(F.col("source"), F.col("extracted_at")).alias("run_id"),
        F.lit(pipeline_name).alias("pipeline_name"),
        F.col("extracted_at").alias("started_at"),
        F.current_timestamp().alias("completed_at"),
        F.when(ok, F.lit("succeeded")).otherwise(F.lit("rejected")).alias("status"),
        F.when(ok, F.col("stations")).otherwise(F.lit(0)).cast("int").alias("rows_loaded"),
        F.col("station_count").alias("source_station_count"),
        F.when(ok, summary).otherwise(error).alias("details"),
        "source")


# ------------------------------------------------------------------------- hourly
def hourly_etl(wh: Warehouse, forecast_payloads: DataFrame, station_payloads: DataFrame,
               networks: DataFrame, as_of: datetime = DEFAULT_AS_OF,
               pipeline_name: str = "hourly_etl"
               ) -> tuple[WeatherLoad | None, StationLoad | None]:
    """Weather job, committed first, then the station job over one landing batch.

    A batch without records stops only that feed's load: an empty weather batch
    does not keep the station job from running, and an empty station batch does
    not undo the committed weather.
    """
    try:
        w = weather_etl(wh, forecast_payloads)
    except checks.QualityGateError as exc:
        log.error("weather load stopped: %s", exc)
        w = None
    try:
        s = station_etl(wh, station_payloads, networks, as_of, pipeline_name)
    except checks.QualityGateError as exc:
        log.error("station load stopped: %s", exc)
        return w, None
    passed = s.report.where("passed")
    summary = passed.agg(F.count(F.lit(1)).alias("runs"), F.sum("stations").alias("readings"),
                         F.sum("empty_stations").alias("empty"),
                         F.sum("full_stations").alias("full")).first()
    log.info("hourly run: weather=%s snapshots=%d accepted=%s", w.submitted if w else 0,
             s.submitted, summary.asDict() if summary else {})
    return w, s


CATCH_UP_TABLES = {"weather": "weather_fact", "stations": "station_dim", "snapshots": "status_fact",
                   "archive": "raw_payload"}


def catch_up(wh: Warehouse, forecast_payloads: DataFrame, station_payloads: DataFrame,
             networks: DataFrame, as_of: datetime = DEFAULT_AS_OF, until: datetime | None = None
             ) -> DataFrame:
    """Load what has landed since the last catch-up into the tables that are there.

    The warehouse remembers up to which landing time it is loaded, so a job that is run again
    loads nothing twice; one that stopped half-way loads the same fetches anew, which changes no
    row twice. ``until`` leaves later landings to the next job. Returns one row per table:
    ``table_name, rows_before, inserted, updated, rows_after``.
    """
    path, schema = f"{wh.root}/loaded_until", "micros bigint"
    wh.spark.createDataFrame([], schema).write.mode("append").parquet(path)
    since = wh.spark.read.schema(schema).parquet(path).agg(F.max("micros")).first()[0]
    landed = F.unix_micros("landed_at")

    def fresh(payloads: DataFrame) -> DataFrame:
        rows = payloads if since is None else payloads.where(landed >= since)
        return rows if until is None else rows.where(F.col("landed_at") < F.lit(until))

    def sizes() -> dict[str, int]:
        return {t: wh.read(name).count() for t, name in CATCH_UP_TABLES.items()}

    batches = fresh(forecast_payloads), fresh(station_payloads)
    newest = batches[0].select("landed_at").unionByName(batches[1].select("landed_at")) \
        .agg(F.max(landed)).first()[0]
    before, updated = sizes(), dict.fromkeys(CATCH_UP_TABLES, 0)
    if newest is not None:
        w, s = hourly_etl(wh, *batches, networks, as_of, "catch_up")
        for table, changes in (("weather", w and w.changes), ("stations", s and s.dimension_changes)):
            if changes is not None:
                updated[table] = changes.where("change = 'updated'").count()
        wh.spark.createDataFrame([(newest + 1,)], schema).coalesce(1).write.mode("append").parquet(path)
    after = sizes()
    return wh.spark.createDataFrame(
        [(t, before[t], after[t] - before[t], updated[t], after[t]) for t in CATCH_UP_TABLES],
        "table_name string, rows_before bigint, inserted bigint, updated bigint, rows_after bigint")


def repair_runs(wh: Warehouse, snapshots: DataFrame, report: DataFrame,
                as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Win back rejected runs that pass without their faulty readings; returns the snapshots added.

    Unknown stations enter the dimension first. What is not stored stays in ``repair_quarantine``
    with the reason. Stored rows win, so a second repair adds nothing.
    """
    rows = saved(feeds.repaired_runs(snapshots, report), "repaired")
    won = rows.where("repaired AND fault IS NULL")
    wh.insert_absent("repair_quarantine", rows.where("NOT repaired OR fault IS NOT NULL").withColumn(
        "reason", F.coalesce("fault", F.lit("too_few_readings"))))
    wh.insert_absent("station_dim", merge.stamp(readings.latest_first_reading(won), as_of))
    return wh.insert_absent("status_fact", won.select(*readings.SNAPSHOT_COLUMNS), keep=True)


def counts_row(spark: SparkSession, weather_rows: int, snapshot_rows: int) -> DataFrame:
    return spark.createDataFrame([(weather_rows, snapshot_rows, weather_rows + snapshot_rows)],
                                 "weather_rows bigint, snapshot_rows bigint, total_rows bigint")


# -------------------------------------------------------------------------- marts
def marts_build(wh: Warehouse, weather_fact: DataFrame, status: DataFrame,
                dimension: DataFrame, build_id: str) -> DataFrame:
    """Publish the staging views and rebuild both marts as whole tables.

    Both marts are written to the folders of a new ``build_id`` first; one appended record
    then publishes them together, so a failed build leaves both previous marts readable.
    :func:`read_mart` reads them from any session, and this session also gets them as views.
    Returns the row count of each mart.
    """
    spark = wh.spark
    marts.stg_weather(weather_fact).createOrReplaceTempView("stg_weather")
    marts.stg_station_status(status, dimension).createOrReplaceTempView("stg_station_status")
    built = []
    for name, df in (("mart_city_daily_demand", marts.city_daily_demand(weather_fact)),
                     ("mart_station_latest_status",
                      marts.station_latest_status(status, dimension))):
        path = f"{wh.root}/marts/{name}/build={build_id}"
        df.write.parquet(path)
        built.append((name, spark.read.parquet(path).count()))
    (spark.range(1).select(F.current_timestamp().alias("published_at"),
                           F.lit(build_id).alias("build_id"))
     .coalesce(1).write.mode("append").parquet(f"{wh.root}/marts/published"))
    for name, _ in built:
        read_mart(wh, name).createOrReplaceTempView(name)
    return spark.createDataFrame(built, "mart string, row_count bigint")


def read_mart(wh: Warehouse, name: str) -> DataFrame:
    """The last published build of a mart."""
    published = wh.spark.read.parquet(f"{wh.root}/marts/published")
    build_id = published.agg(F.max(F.struct("published_at", "build_id"))["build_id"]).first()[0]
    return wh.spark.read.parquet(f"{wh.root}/marts/{name}/build={build_id}")


def live_snapshot(wh: Warehouse) -> DataFrame:
    """The newest run of the warehouse, read from the newest day backwards.

    A day on which only unknown stations reported is passed over; older days are not read.
    """
    status, dimension = wh.read("status_fact", keep_partition=True), wh.read("station_dim")
    days = [r[0] for r in status.select("snapshot_date").distinct().orderBy(F.desc("snapshot_date")).collect()]
    for day in days:
        own = status.where(F.col("snapshot_date") == day).drop("snapshot_date")
        if marts.newest_known(own, dimension).first()[0] is not None:
            return marts.live_snapshot(own, dimension)
    return marts.live_snapshot(status.drop("snapshot_date").limit(0), dimension)


def load_accepted_runs(wh: Warehouse, snapshots: DataFrame, report: DataFrame,
                       as_of: datetime = DEFAULT_AS_OF) -> None:
    """One batch load of the runs a gate report accepts: dimension upsert, then the
    snapshot append.  Because stored rows win and each station takes its latest run,
    this leaves the same tables as applying the runs one at a time in time order, except
    for a station whose latest accepted reading has no name: one batch leaves it out."""
    acc = snapshots.join(report.where("passed").select(*checks.RUN_KEYS),
                         list(checks.RUN_KEYS), "left_semi")
    wh.upsert("station_dim", merge.stamp(
        readings.complete_dimension(readings.latest_first_reading(
            acc.where(F.col("station_id").isNotNull()))), as_of))
    wh.insert_absent("status_fact", acc.where(F.col("station_id").isNotNull())
                     .select(*readings.SNAPSHOT_COLUMNS))
