"""Every query as a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the landed and stored tables as
``<name>.parquet``.  Read-only queries return a lazy DataFrame.  Queries that
write (merges, ETL runs, quarantines, marts) bootstrap a fresh warehouse under
the session's shared checkpoint folder from the stored tables, run the job and
return what the job wrote, read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockwatch.operators import (approx, backtest, catchment, checks, coverage, feeds, history, marts, merge,
                                 readings, rebalancing, spatial, weather)
from dockwatch.plans import attribute_history, backfill, jobs
from dockwatch.plans.warehouse import Warehouse
from dockwatch.session import ensure_utc, new_work_dir, saved
from dockwatch.sources import feed_profile, forecast, station_feed
from dockwatch.sources.tables import distinct_readings, read_checked, read_table
from dockwatch.sources.tables import warehouse_scan as scan_tables

AS_OF = datetime(2026, 5, 1, tzinfo=timezone.utc)
CAUGHT_UP = datetime(2026, 4, 1, tzinfo=timezone.utc)  # up to when a standing warehouse is loaded


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, name)


def _decoded(spark, tables_dir):
    return forecast.forecast_decode(_t(spark, tables_dir, "forecast_payloads"))


def _decoded_hours(spark, tables_dir):
    return forecast.decoded_hours(_t(spark, tables_dir, "forecast_payloads"))


def _weather(spark, tables_dir):
    """The stored weather fact as it is after an upsert of all landed forecasts."""
    landed = weather.complete_rows(jobs.weather_winners(_t(spark, tables_dir, "forecast_payloads")))
    stored = _t(spark, tables_dir, "weather_store")
    return merge.upsert(stored, landed.select(*stored.columns), ("city", "observed_at")).drop("change")


def _readings(spark, tables_dir):
    return distinct_readings(_t(spark, tables_dir, "station_records"))


def _snapshots(spark, tables_dir):
    return readings.derive(_readings(spark, tables_dir))


def _warehouse(spark, purpose: str, tables_dir: str | None = None,
               seed: tuple[str, ...] = ()) -> Warehouse:
    """A fresh warehouse for one run, bootstrapped with the stored tables in ``seed``."""
    ensure_utc(spark)
    wh = Warehouse(spark, new_work_dir(spark, purpose))
    return wh.seed(tables_dir, seed) if seed else wh


def _runs(spark, tables_dir):
    return checks.by_run(readings.derive(_t(spark, tables_dir, "station_records")))


def _gate(spark, tables_dir):
    return checks.quality_gate(_runs(spark, tables_dir))


# ------------------------------------------------------------------------ sources
def forecast_decode(spark, tables_dir):
    """Hourly rows of every decodable forecast fetch, one per array element."""
    return _decoded(spark, tables_dir)


def forecast_union_locations(spark, tables_dir):
    """Decoded forecasts of the configured locations, repeats kept, with site coordinates."""
    return forecast.forecast_union_locations(_decoded(spark, tables_dir),
                                             _t(spark, tables_dir, "forecast_sites"))


def forecast_quarantine(spark, tables_dir):
    """Undecodable forecast fetches with their reason, written to a quarantine table."""
    wh = _warehouse(spark, "quarantine")
    wh.insert_absent("forecast_quarantine",
                     forecast.forecast_quarantine(_t(spark, tables_dir, "forecast_payloads")))
    return wh.read("forecast_quarantine")


def station_payload_quarantine(spark, tables_dir):
    """Undecodable station fetches with their reason, written to a quarantine table."""
    wh = _warehouse(spark, "station-quarantine")
    wh.insert_absent("station_feed_quarantine", station_feed.station_payload_quarantine(
        _t(spark, tables_dir, "station_payloads")))
    return wh.read("station_feed_quarantine")


def station_decode(spark, tables_dir):
    """One loose reading per listed station of every readable station fetch."""
    return station_feed.station_decode(_t(spark, tables_dir, "station_payloads"),
                                       _t(spark, tables_dir, "bike_networks"))


def feed_schema_profile(spark, tables_dir):
    """The fields and types that each network's station feed really sends."""
    return feed_profile.feed_schema_profile(_t(spark, tables_dir, "station_payloads"))


def feed_metadata(spark, tables_dir):
    """Network name, listed station count and payload of every station fetch."""
    return station_feed.feed_metadata(_t(spark, tables_dir, "station_payloads"))


def warehouse_scan(spark, tables_dir):
    """Row and key counts of the stored tables; a stored schema that differs from the
    declared one raises :class:`SchemaMismatch`."""
    ensure_utc(spark)
    return scan_tables(read_checked(spark, tables_dir, "weather_store"),
                       read_checked(spark, tables_dir, "station_store"),
                       read_checked(spark, tables_dir, "status_store"))


def warehouse_init(spark, tables_dir):
    """Create every warehouse table (safe to repeat), bootstrap the weather fact, the
    dimension and the snapshot fact from the stored tables, and report each table."""
    wh = _warehouse(spark, "init", tables_dir, ("weather_fact", "station_dim", "status_fact"))
    wh.init()
    wh.init()
    return wh.table_report()


# ------------------------------------------------------------------------ weather
def weather_parse_times(spark, tables_dir):
    """Forecast hours parsed strictly to wall-clock timestamps."""
    return weather.weather_parse_times(_decoded(spark, tables_dir))


def weather_dedup_last(spark, tables_dir):
    """The last-arriving forecast row per city and local hour."""
    return weather.weather_dedup_last(_decoded_hours(spark, tables_dir))


def weather_rain_flag(spark, tables_dir):
    """Rain flag of every decoded forecast hour."""
    return weather.weather_rain_flag(_decoded(spark, tables_dir))


def weather_calendar(spark, tables_dir):
    """Weekday name and hour of every decoded forecast hour."""
    return weather.weather_calendar(_decoded(spark, tables_dir))


def weather_demand_score(spark, tables_dir):
    """Demand score of every decoded forecast hour."""
    return weather.weather_demand_score(_decoded(spark, tables_dir))


def weather_fact(spark, tables_dir):
    """The deduplicated hourly weather fact with rain flag, calendar and demand score."""
    return weather.weather_fact(_decoded_hours(spark, tables_dir))


# ----------------------------------------------------------------------- stations
def station_parse_times(spark, tables_dir):
    """Run time and source update time of every reading, as instants."""
    return readings.station_parse_times(_readings(spark, tables_dir))


def station_coerce_counts(spark, tables_dir):
    """Capacity and availability counts of every reading, as integers."""
    return readings.station_coerce_counts(_readings(spark, tables_dir))


def station_occupancy(spark, tables_dir):
    """Occupancy of every reading, one decimal, ties to even."""
    return readings.station_occupancy(_readings(spark, tables_dir))


def station_state(spark, tables_dir):
    """Availability state of every reading."""
    return readings.station_state(_readings(spark, tables_dir))


def station_dimension(spark, tables_dir):
    """Current attributes per station from the first reading of its latest run."""
    return readings.station_dimension(_readings(spark, tables_dir))


def station_snapshots(spark, tables_dir):
    """The availability snapshot of every reading, duplicates kept."""
    return readings.station_snapshots(_readings(spark, tables_dir))


# ------------------------------------------------------------------------- checks
def check_non_empty(spark, tables_dir):
    """Whether the weather and station feeds yield any record."""
    return checks.check_non_empty(_decoded(spark, tables_dir), _readings(spark, tables_dir))


def check_min_stations(spark, tables_dir):
    """Per run: readings against the minimum count."""
    return checks.check_min_stations(checks.run_stats(_runs(spark, tables_dir)))


def check_non_negative(spark, tables_dir):
    """Per run: readings with negative counts or occupancy."""
    return checks.check_non_negative(checks.run_stats(_runs(spark, tables_dir)))


def check_duplicate_keys(spark, tables_dir):
    """Per run: readings repeating a station."""
    return checks.check_duplicate_keys(checks.run_stats(_runs(spark, tables_dir)))


def check_freshness(spark, tables_dir):
    """Per run: age of the newest source update against the staleness limit."""
    return checks.check_freshness(checks.run_stats(_runs(spark, tables_dir)))


def quality_summary(spark, tables_dir):
    """Per run: readings, empty and full stations and mean occupancy."""
    return checks.quality_summary(checks.run_stats(_runs(spark, tables_dir)))


def quality_gate(spark, tables_dir):
    """Verdict per run: first failing check or the quality summary."""
    return _gate(spark, tables_dir)


def check_not_null(spark, tables_dir):
    """Missing values of each required reading column."""
    return checks.check_not_null(_readings(spark, tables_dir))


def check_foreign_key(spark, tables_dir):
    """Stations in the readings that the stored dimension does not know."""
    return checks.check_foreign_key(_snapshots(spark, tables_dir),
                                    _t(spark, tables_dir, "station_store"))


def gate_quarantine(spark, tables_dir):
    """Readings of rejected runs, written to a quarantine table apart from the warehouse."""
    snaps = _snapshots(spark, tables_dir)
    q = feeds.gate_quarantine(snaps, checks.quality_gate(snaps))
    path = f"{new_work_dir(spark, 'gate-quarantine')}/reading_quarantine"
    q.write.mode("overwrite").parquet(path)
    return spark.read.schema(q.schema).parquet(path)


def feed_gate_report(spark, tables_dir):
    """Gate verdict of every landed station fetch, unreadable and empty ones included."""
    return feeds.feed_gate_report(_t(spark, tables_dir, "station_payloads"),
                                  _t(spark, tables_dir, "bike_networks"))


def network_gate_pass_rate(spark, tables_dir):
    """Per network: accepted runs and rejections by first failing check."""
    return feeds.network_gate_pass_rate(_gate(spark, tables_dir))


# ------------------------------------------------------------------------- merges
def weather_upsert(spark, tables_dir):
    """The weather fact after upserting the landed forecasts, with the change per key."""
    wh = _warehouse(spark, "weather-upsert", tables_dir, ("weather_fact",))
    incoming = weather.complete_rows(jobs.weather_winners(_t(spark, tables_dir,
                                                             "forecast_payloads")))
    changes = wh.upsert("weather_fact", incoming)
    return jobs.weather_table_with_changes(wh, changes)


def _accepted_snapshots(spark, tables_dir):
    snaps = _snapshots(spark, tables_dir)
    runs = _gate(spark, tables_dir).where("passed").select(*checks.RUN_KEYS)
    return snaps.join(runs, list(checks.RUN_KEYS), "left_semi")


def station_dim_upsert(spark, tables_dir):
    """The station dimension after a type-1 update from accepted runs, with each change."""
    wh = _warehouse(spark, "dim-upsert", tables_dir, ("station_dim",))
    incoming = merge.stamp(readings.complete_dimension(
        readings.latest_first_reading(_accepted_snapshots(spark, tables_dir))), AS_OF)
    changes = wh.upsert("station_dim", incoming)
    stored = wh.read("station_dim")
    return (stored.join(changes, "station_id", "left")
            .select(*stored.columns, F.coalesce(F.col("change"), F.lit("kept")).alias("change")))


def snapshot_append(spark, tables_dir):
    """The snapshot fact after appending unseen snapshots of accepted runs, with origins."""
    wh = _warehouse(spark, "snapshot-append", tables_dir, ("status_fact",))
    incoming = _accepted_snapshots(spark, tables_dir).where(F.col("station_id").isNotNull()) \
        .select(*readings.SNAPSHOT_COLUMNS)
    appended = wh.insert_absent("status_fact", incoming, keep=True).select(
        "station_id", "snapshot_at", F.lit("appended").alias("origin"))
    stored = wh.read("status_fact")
    return (stored.join(appended, ["station_id", "snapshot_at"], "left")
            .select(*stored.columns, F.coalesce(F.col("origin"), F.lit("stored")).alias("origin")))


def payload_archive(spark, tables_dir):
    """The archive of accepted station payloads, one per source and extraction time."""
    wh = _warehouse(spark, "archive")
    payloads = _t(spark, tables_dir, "station_payloads")
    report = feeds.fetch_gate(payloads, _t(spark, tables_dir, "bike_networks"),
                              with_required=True)
    accepted = payloads.join(report.where("passed").select("fetch_id"), "fetch_id", "left_semi")
    wh.insert_absent("raw_payload", merge.earliest_landing(accepted), distinct=True)
    return wh.read("raw_payload")


# -------------------------------------------------------------------------- marts
def stg_weather(spark, tables_dir):
    """Staging view of the stored weather fact."""
    return marts.stg_weather(_t(spark, tables_dir, "weather_store"))


def _status_dim(spark, tables_dir):
    return _t(spark, tables_dir, "status_store"), _t(spark, tables_dir, "station_store")


def stg_station_status(spark, tables_dir):
    """Staging view of snapshots with current station name and city."""
    return marts.stg_station_status(*_status_dim(spark, tables_dir))


def city_daily_demand(spark, tables_dir):
    """Daily demand signal, precipitation and rainy hours per city."""
    return marts.city_daily_demand(_t(spark, tables_dir, "weather_store"))


def station_latest_status(spark, tables_dir):
    """Newest joined snapshot of every station."""
    return marts.station_latest_status(*_status_dim(spark, tables_dir))


def station_history(spark, tables_dir):
    """Snapshot history with current station attributes, newest first."""
    return marts.station_history(*_status_dim(spark, tables_dir))


def live_snapshot(spark, tables_dir):
    """Rows of the single newest run."""
    return marts.live_snapshot(*_status_dim(spark, tables_dir))


def live_kpis(spark, tables_dir):
    """Headline numbers of the newest run."""
    return marts.live_kpis(live_snapshot(spark, tables_dir))


def live_map_points(spark, tables_dir):
    """Map points of the newest run."""
    return marts.live_map_points(live_snapshot(spark, tables_dir))


def lowest_availability(spark, tables_dir):
    """The live stations with the fewest bikes."""
    return marts.lowest_availability(live_snapshot(spark, tables_dir))


def city_demand_series(spark, tables_dir, network_id: str = "velonor"):
    """Hourly demand of the city of one network, in time order."""
    city = _t(spark, tables_dir, "bike_networks").where(F.col("network_id") == network_id)
    return marts.city_demand_series(_t(spark, tables_dir, "weather_store"), city)


def live_snapshot_by_network(spark, tables_dir):
    """Rows of each network's own newest run."""
    return marts.live_snapshot_by_network(*_status_dim(spark, tables_dir))


def live_bikes_rollup(spark, tables_dir):
    """Live bikes and docks per city and network, per city and overall."""
    status, dim = _status_dim(spark, tables_dir)
    return marts.live_bikes_rollup(marts.live_snapshot_by_network(status, dim), dim)


# ------------------------------------------------------------------------ history
def repeatedly_empty(spark, tables_dir):
    """Stations repeatedly empty in the same local time slot."""
    return history.repeatedly_empty(_t(spark, tables_dir, "status_store"))


def station_hourly_profile(spark, tables_dir):
    """Typical availability of each station by local hour."""
    return history.station_hourly_profile(_t(spark, tables_dir, "status_store"))


def station_state_transitions(spark, tables_dir):
    """Every change of a station's state between consecutive snapshots."""
    return history.station_state_transitions(_t(spark, tables_dir, "status_store"))


def station_empty_streaks(spark, tables_dir):
    """Maximal stretches of consecutive empty snapshots per station."""
    return history.station_empty_streaks(_t(spark, tables_dir, "status_store"))


def station_turnover(spark, tables_dir):
    """Daily bike turnover per station."""
    return history.station_turnover(_t(spark, tables_dir, "status_store"))


def station_anomaly_alerts(spark, tables_dir):
    """Snapshots far from the station's usual bike count at that local hour."""
    return history.station_anomaly_alerts(_t(spark, tables_dir, "status_store"))


def network_daily_availability(spark, tables_dir):
    """Daily runs, snapshots, state counts and occupancy per network."""
    return history.network_daily_availability(_t(spark, tables_dir, "status_store"))


def ebike_share_daily(spark, tables_dir):
    """Daily share of e-bikes among available bikes per network."""
    return history.ebike_share_daily(_t(spark, tables_dir, "status_store"))


def capacity_drift(spark, tables_dir):
    """Stations whose snapshots exceed today's capacity."""
    return history.capacity_drift(*_status_dim(spark, tables_dir))


def rain_vs_availability(spark, tables_dir):
    """Availability in rainy and dry hours per city."""
    status, dim = _status_dim(spark, tables_dir)
    return history.rain_vs_availability(status, dim, _t(spark, tables_dir, "weather_store"))


def stale_source_stations(spark, tables_dir):
    """Stations whose own update time lags the run time."""
    return history.stale_source_stations(_snapshots(spark, tables_dir))


def station_attribute_changes(spark, tables_dir):
    """Field-by-field differences between the feed's and the stored dimension."""
    return history.station_attribute_changes(readings.station_dimension(_readings(spark,
                                                                                  tables_dir)),
                                             _t(spark, tables_dir, "station_store"))


def distinct_stations_approx(spark, tables_dir):
    """Approximate distinct reporting stations per network and day."""
    return approx.distinct_stations_approx(_snapshots(spark, tables_dir))


def occupancy_quantiles_approx(spark, tables_dir):
    """Approximate median and 90th percentile occupancy per network."""
    return approx.occupancy_quantiles_approx(_t(spark, tables_dir, "status_store"))


def station_neighbors(spark, tables_dir):
    """Pairs of stations within walking distance."""
    return spatial.station_neighbors(_t(spark, tables_dir, "station_store"))


def station_clusters(spark, tables_dir):
    """Clusters of stations linked by short hops."""
    return spatial.station_clusters(spark, _t(spark, tables_dir, "station_store"))


def station_catchment(spark, tables_dir):
    """The ground that each station serves best within walking distance, and its mean bikes."""
    status, dim = _status_dim(spark, tables_dir)
    return catchment.station_catchment(dim, status)


def rebalancing_plan(spark, tables_dir):
    """Bikes to move right now from full to empty stations, over the shortest hops."""
    status, dim = _status_dim(spark, tables_dir)
    return rebalancing.rebalancing_plan(marts.live_snapshot_by_network(status, dim).join(
        dim.select("station_id", "latitude", "longitude"), "station_id"))


def station_attribute_history(spark, tables_dir):
    """Every version of every station's attributes with the time in which it was valid."""
    wh = _warehouse(spark, "attribute-history")
    attribute_history.record_attributes(wh, _accepted_snapshots(spark, tables_dir))
    return attribute_history.station_attribute_history(wh)


def forecast_backtest(spark, tables_dir):
    """Week by week, the error of a forecast from earlier weeks beside that of a plain mean."""
    return backtest.forecast_backtest(_t(spark, tables_dir, "status_store"))


def network_weekly_trend(spark, tables_dir):
    """Weekly occupancy and share of empty stations per network, with their changes."""
    return history.network_weekly_trend(_t(spark, tables_dir, "status_store"))


def demand_signal_check(spark, tables_dir):
    """Whether bikes leave the docks when the demand signal is high, per network."""
    return history.demand_signal_check(_t(spark, tables_dir, "status_store"),
                                       _t(spark, tables_dir, "bike_networks"),
                                       _weather(spark, tables_dir))


def collection_gaps(spark, tables_dir):
    """Hours for which nothing was stored per network, and landed fetches that could fill them."""
    payloads = _t(spark, tables_dir, "station_payloads")
    gaps = coverage.missing_stretches(_t(spark, tables_dir, "status_store")).checkpoint()
    fetches = coverage.fetches_in_gaps(gaps, payloads).checkpoint()
    report = feeds.fetch_gate(payloads.join(fetches, "fetch_id", "left_semi"),
                              _t(spark, tables_dir, "bike_networks"), with_required=True)
    return coverage.collection_gaps(gaps, fetches, report.where("passed"))


def late_landings(spark, tables_dir):
    """Fetches of either feed that landed long after extraction."""
    return feeds.late_landings(_t(spark, tables_dir, "forecast_payloads"),
                               _t(spark, tables_dir, "station_payloads"))


def forecast_revisions(spark, tables_dir):
    """How successive forecasts of one city and hour disagree."""
    return feeds.forecast_revisions(_decoded(spark, tables_dir))


def forecast_lead_accuracy(spark, tables_dir):
    """Error of the demand signal by the hours between a forecast and the hour it is for."""
    return feeds.forecast_lead_accuracy(_decoded_hours(spark, tables_dir))


# --------------------------------------------------------------------------- jobs
def weather_etl_run(spark, tables_dir):
    """The weather job over the landed forecasts; returns the stored weather fact."""
    wh = _warehouse(spark, "weather-etl", tables_dir, ("weather_fact",))
    jobs.weather_etl(wh, _t(spark, tables_dir, "forecast_payloads"))
    return wh.read("weather_fact")


def station_etl_run(spark, tables_dir):
    """The station job over the landed station feeds; returns the stored snapshot fact."""
    wh = _warehouse(spark, "station-etl", tables_dir, ("station_dim", "status_fact"))
    jobs.station_etl(wh, _t(spark, tables_dir, "station_payloads"),
                     _t(spark, tables_dir, "bike_networks"), AS_OF)
    return wh.read("status_fact")


def hourly_etl_run(spark, tables_dir):
    """Weather job then station job over one landing batch; returns the submitted counts."""
    wh = _warehouse(spark, "hourly-etl", tables_dir,
                    ("weather_fact", "station_dim", "status_fact"))
    w, s = jobs.hourly_etl(wh, _t(spark, tables_dir, "forecast_payloads"),
                           _t(spark, tables_dir, "station_payloads"),
                           _t(spark, tables_dir, "bike_networks"), AS_OF)
    return jobs.counts_row(spark, w.submitted if w else 0, s.submitted if s else 0)


def warehouse_catchup(spark, tables_dir, loaded_until: datetime = CAUGHT_UP):
    """Loads what landed after ``loaded_until`` into a warehouse that holds all before, and
    reports what changed in each table."""
    wh = _warehouse(spark, "catch-up", tables_dir, ("weather_fact", "station_dim", "status_fact"))
    landed = [_t(spark, tables_dir, name) for name in ("forecast_payloads", "station_payloads", "bike_networks")]
    jobs.catch_up(wh, *landed, AS_OF, until=loaded_until)
    return jobs.catch_up(wh, *landed, AS_OF)


def quarantine_repair(spark, tables_dir):
    """Snapshots won back from rejected runs by dropping their faulty readings."""
    wh = _warehouse(spark, "repair", tables_dir, ("station_dim", "status_fact"))
    snaps = saved(_snapshots(spark, tables_dir), "snapshots")
    gate = saved(checks.quality_gate(snaps), "gate")
    jobs.load_accepted_runs(wh, snaps, gate, AS_OF)
    return jobs.repair_runs(wh, snaps, gate, AS_OF)


def payload_replay(spark, tables_dir):
    """The snapshot fact rebuilt from the landed payloads alone."""
    wh = _warehouse(spark, "replay")
    jobs.payload_replay(wh, _t(spark, tables_dir, "station_payloads"),
                        _t(spark, tables_dir, "bike_networks"), AS_OF)
    return wh.read("status_fact")


def run_audit(spark, tables_dir, pipeline_name: str = "station_etl"):
    """One audit row per station run with its gate outcome."""
    wh = _warehouse(spark, "audit")
    report = feeds.fetch_gate(_t(spark, tables_dir, "station_payloads"),
                              _t(spark, tables_dir, "bike_networks"), with_required=True)
    wh.insert_absent("run_audit", jobs.run_audit(report, pipeline_name))
    return wh.read("run_audit")


def marts_build(spark, tables_dir):
    """Publishes the staging views, rebuilds both marts and returns their row counts."""
    wh = _warehouse(spark, "marts")
    status, dim = _status_dim(spark, tables_dir)
    return jobs.marts_build(wh, _t(spark, tables_dir, "weather_store"), status, dim,
                            build_id=wh.root.rsplit("-", 1)[-1])


def run_by_run_backfill(spark, tables_dir):
    """What each accepted run adds when runs are applied one at a time; the warehouse is
    left as one batch load of all accepted runs, which equals that sequence."""
    status, dim = _status_dim(spark, tables_dir)
    wh = _warehouse(spark, "backfill", tables_dir, ("station_dim", "status_fact"))
    snaps = saved(_snapshots(spark, tables_dir), "snapshots")
    gate = saved(checks.quality_gate(snaps), "gate")
    report = backfill.run_by_run_backfill(snaps, dim, status, report=gate).checkpoint()
    jobs.load_accepted_runs(wh, snaps, gate, AS_OF)
    return report


# ---------------------------------------------------------------------- streaming
def _landed(tables_dir: str, name: str) -> str:
    """The landed files of one table as a file-stream source (a glob over the folder)."""
    return f"{tables_dir.rstrip('/')}/{name}*.parquet"


def _stream_setup(spark, purpose: str, tables_dir: str | None = None, seed=()):
    wh = _warehouse(spark, purpose, tables_dir, seed)
    return wh, f"{wh.root}/_checkpoints"


def live_status_stream(spark, tables_dir):
    """Latest reading per station, kept by a stream over the readings."""
    from dockwatch.streaming import jobs as sjobs
    ensure_utc(spark)
    wh, ck = _stream_setup(spark, "live-stream")
    return sjobs.live_status_stream(spark, _landed(tables_dir, "station_records"), wh, ck)


def gate_report_stream(spark, tables_dir):
    """Gate verdict per run, kept by a stream over the readings."""
    from dockwatch.streaming import jobs as sjobs
    ensure_utc(spark)
    wh, ck = _stream_setup(spark, "gate-stream")
    return sjobs.gate_report_stream(spark, _landed(tables_dir, "station_records"), wh, ck)


def empty_counts_stream(spark, tables_dir):
    """Hourly empty and unavailable counts per network, kept by a stream."""
    from dockwatch.streaming import jobs as sjobs
    ensure_utc(spark)
    wh, ck = _stream_setup(spark, "counts-stream")
    return sjobs.empty_counts_stream(spark, _landed(tables_dir, "station_records"), wh, ck)


def forecast_stream_latest(spark, tables_dir):
    """Newest-landed forecast per city and hour, kept by a stream."""
    from dockwatch.streaming import jobs as sjobs
    ensure_utc(spark)
    wh, ck = _stream_setup(spark, "forecast-stream")
    return sjobs.forecast_stream_latest(spark, _landed(tables_dir, "forecast_payloads"), wh, ck)


def incremental_ingest(spark, tables_dir):
    """Streams both feeds into the warehouse; returns the snapshot fact."""
    from dockwatch.streaming import jobs as sjobs
    ensure_utc(spark)
    wh, ck = _stream_setup(spark, "ingest", tables_dir,
                           ("weather_fact", "station_dim", "status_fact"))
    return sjobs.incremental_ingest(spark, _landed(tables_dir, "forecast_payloads"),
                                    _landed(tables_dir, "station_payloads"),
                                    _t(spark, tables_dir, "bike_networks"), wh, ck, AS_OF)


# ------------------------------------------------------------------------- models
def empty_risk_model(spark, tables_dir):
    """Chance that each station is empty at its next run."""
    from dockwatch.operators import models
    status, dim = _status_dim(spark, tables_dir)
    return models.empty_risk_model(status, dim, _weather(spark, tables_dir))


def demand_forecast(spark, tables_dir):
    """Occupancy forecast per station for the coming hours."""
    from dockwatch.operators import models
    status, dim = _status_dim(spark, tables_dir)
    return models.demand_forecast(status, dim, _weather(spark, tables_dir))
