"""Write rules and whole jobs: idempotence, stored rows winning, rejected runs, replay."""

from __future__ import annotations

import re
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from dockwatch import schemas
from dockwatch.operators import checks, merge, readings
from dockwatch.plans import jobs
from dockwatch.plans.warehouse import SPECS, Warehouse
from tests.builders import (feed_station, forecast_payload, forecast_rows, networks, plan_text, reading,
                            records, run_of, station_payload, station_payload_rows, ts)

AS_OF = datetime(2026, 5, 1, tzinfo=timezone.utc)


def test_upsert_incoming_always_wins_and_reports_change(spark):
    cur = spark.createDataFrame([("k1", 1), ("k2", 2)], "k string, v int")
    inc = spark.createDataFrame([("k2", 20), ("k3", 30)], "k string, v int")
    out = {r["k"]: (r["v"], r["change"]) for r in merge.upsert(cur, inc, ["k"]).collect()}
    assert out == {"k1": (1, "kept"), "k2": (20, "updated"), "k3": (30, "inserted")}


def test_append_absent_keeps_stored_row(spark):
    cur = spark.createDataFrame([("k1", 1)], "k string, v int")
    inc = spark.createDataFrame([("k1", 9), ("k2", 2)], "k string, v int")
    out = {r["k"]: (r["v"], r["origin"]) for r in merge.append_absent(cur, inc, ["k"]).collect()}
    assert out == {"k1": (1, "stored"), "k2": (2, "appended")}


def _wh(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "wh"))


def test_older_forecast_loaded_later_replaces_and_reload_changes_nothing(spark, tmp_path):
    wh = _wh(spark, tmp_path)
    newer = forecast_payload(["2026-08-14T08:00"], [20.0], [0.0], [1])
    older = forecast_payload(["2026-08-14T08:00"], [10.0], [1.0], [61])
    jobs.weather_etl(wh, forecast_rows(spark, [(1, "Ghent", "2026-08-14T06:00:00+00:00",
                                                "2026-08-14T06:01:00+00:00", newer)]))
    batch = forecast_rows(spark, [(2, "Ghent", "2026-08-13T06:00:00+00:00",
                                   "2026-08-14T07:00:00+00:00", older)])
    jobs.weather_etl(wh, batch)
    first = sorted(map(tuple, wh.read("weather_fact").collect()))
    jobs.weather_etl(wh, batch)
    again = sorted(map(tuple, wh.read("weather_fact").collect()))
    assert first == again and len(first) == 1 and first[0][2] == 10.0


def test_incomplete_winner_is_quarantined(spark, tmp_path):
    wh = _wh(spark, tmp_path)
    p = forecast_payload(["2026-08-14T08:00", "2026-08-14T09:00"], [20.0, None], [0.0, 0.0],
                         [1, 1])
    load = jobs.weather_etl(wh, forecast_rows(spark, [(1, "Ghent", "2026-08-14T06:00:00+00:00",
                                                       "2026-08-14T06:01:00+00:00", p)]))
    assert load.submitted == 1
    assert wh.read("weather_fact").count() == 1
    assert wh.read("weather_quarantine").count() == 1


def _station_batch(spark, n=100, fetch=1, extracted="2025-12-04T14:00:07.250000+00:00", **over):
    stations = [feed_station(i, **over) for i in range(n)]
    return station_payload_rows(spark, [(fetch, "dockfeed_ringcity", "ringcity", extracted,
                                         extracted, station_payload(stations))])


def test_station_job_loads_accepted_run_once(spark, tmp_path):
    wh = _wh(spark, tmp_path)
    batch = _station_batch(spark)
    load = jobs.station_etl(wh, batch, networks(spark), AS_OF)
    assert load.submitted == 100
    assert wh.read("status_fact").count() == 100
    assert wh.read("station_dim").count() == 100
    assert wh.read("raw_payload").count() == 1
    before = {t: sorted(map(tuple, wh.read(t).drop("completed_at").collect()))
              for t in ("status_fact", "station_dim", "raw_payload", "run_audit")}
    jobs.station_etl(wh, batch, networks(spark), AS_OF)
    after = {t: sorted(map(tuple, wh.read(t).drop("completed_at").collect()))
             for t in ("status_fact", "station_dim", "raw_payload", "run_audit")}
    assert before == after


def test_rejected_run_leaves_station_tables_and_archive_untouched(spark, tmp_path):
    wh = _wh(spark, tmp_path)
    load = jobs.station_etl(wh, _station_batch(spark, n=99), networks(spark), AS_OF)
    assert load.submitted == 0
    for t in ("status_fact", "station_dim", "raw_payload"):
        assert wh.read(t).count() == 0
    (audit,) = wh.read("run_audit").collect()
    assert audit["status"] == "rejected" and "received 99" in audit["details"]


def test_unreadable_and_empty_feeds_are_reported(spark, tmp_path):
    rows = station_payload_rows(spark, [
        (1, "dockfeed_ringcity", "ringcity", "2025-12-04T14:00:07.250000+00:00", "2025-12-04T14:01:07.250000+00:00",
         '{"network": {"id": "ringcity", "stations": [{"id": "x"'),
        (2, "dockfeed_ringcity", "ringcity", "2025-12-04T15:00:07.250000+00:00", "2025-12-04T15:01:07.250000+00:00",
         station_payload([])),
        (3, "dockfeed_ringcity", "ringcity", "2025-12-04T16:00:07.250000+00:00", "2025-12-04T16:01:07.250000+00:00",
         station_payload([], include_list=False))])
    from dockwatch.operators import feeds
    rep = {r["fetch_id"]: r for r in feeds.feed_gate_report(rows, networks(spark)).collect()}
    assert rep[1]["message"] == "Unreadable station payload." and rep[1]["station_count"] is None
    assert rep[2]["message"] == "Expected at least 100 stations; received 0."
    assert rep[2]["station_count"] == 0
    assert rep[3]["message"] == "Unreadable station payload."


def test_station_without_extra_is_unavailable_with_zero_capacity(spark):
    from dockwatch.operators import feeds
    s = feed_station(1)
    del s["extra"]
    rows = station_payload_rows(spark, [(1, "dockfeed_ringcity", "ringcity", "2025-12-04T14:00:07.250000+00:00",
                                         "2025-12-04T14:01:07.250000+00:00", station_payload([s]))])
    (r,) = feeds.decoded_snapshots(rows, networks(spark)).collect()
    assert r["capacity"] == 0 and r["availability_state"] == "unavailable"
    assert r["source_updated_at"] is not None


def test_replay_equals_successive_runs(spark, tmp_path):
    b1 = _station_batch(spark, fetch=1, extracted="2025-12-04T14:00:07.250000+00:00")
    b2 = _station_batch(spark, fetch=2, extracted="2025-12-04T15:00:07.250000+00:00", name="Renamed")
    one = _wh(spark, tmp_path / "a")
    jobs.station_etl(one, b1, networks(spark), AS_OF)
    jobs.station_etl(one, b2, networks(spark), AS_OF)
    replay = _wh(spark, tmp_path / "b")
    jobs.station_etl(replay, b1.unionByName(b2), networks(spark), AS_OF)
    for t in ("status_fact", "station_dim", "raw_payload"):
        assert sorted(map(tuple, one.read(t).collect())) == \
            sorted(map(tuple, replay.read(t).collect()))
    names = {r["station_name"] for r in replay.read("station_dim").collect()}
    assert names == {"Renamed"}


def test_merge_writes_only_touched_partitions(spark, tmp_path):
    wh = _wh(spark, tmp_path)
    p1 = forecast_payload(["2026-08-14T08:00"], [20.0], [0.0], [1])
    p2 = forecast_payload(["2026-09-14T08:00"], [21.0], [0.0], [1])
    jobs.weather_etl(wh, forecast_rows(spark, [
        (1, "Ghent", "2026-08-14T06:00:00+00:00", "2026-08-14T06:01:00+00:00", p1),
        (2, "Ghent", "2026-09-14T06:00:00+00:00", "2026-09-14T06:01:00+00:00", p2)]))
    aug = [f for f in (tmp_path / "wh" / "weather_fact").glob("observed_month=2026-08-01/*")]
    stamp = {f.name: f.stat().st_mtime_ns for f in aug}
    p3 = forecast_payload(["2026-09-14T08:00"], [25.0], [0.0], [1])
    jobs.weather_etl(wh, forecast_rows(spark, [(3, "Ghent", "2026-09-14T07:00:00+00:00",
                                                "2026-09-14T07:01:00+00:00", p3)]))
    aug2 = {f.name: f.stat().st_mtime_ns
            for f in (tmp_path / "wh" / "weather_fact").glob("observed_month=2026-08-01/*")}
    assert stamp == aug2
    temps = {str(r["observed_at"]): r["temperature_c"] for r in wh.read("weather_fact").collect()}
    assert temps == {"2026-08-14 08:00:00": 20.0, "2026-09-14 08:00:00": 25.0}


def test_empty_station_batch_stops_only_the_station_load(spark, tmp_path):
    import pytest
    from dockwatch.operators import checks
    wh = _wh(spark, tmp_path)
    # Truncated JSON, made up for the test.
    unreadable = station_payload_rows(spark, [(1, "dockfeed_ringcity", "ringcity",
                                               "2025-12-04T14:00:07.250000+00:00",
                                               "2025-12-04T14:01:07.250000+00:00", "{not json")])
    with pytest.raises(checks.QualityGateError, match="No bike-share station records"):
        jobs.station_etl(wh, unreadable, networks(spark), AS_OF)
    assert wh.read("run_audit").count() == 1
    (q,) = wh.read("station_feed_quarantine").collect()
    assert q["fetch_id"] == 1 and q["reason"] == "Unreadable station payload."
    p = forecast_payload(["2026-08-14T08:00"], [20.0], [0.0], [1])
    w, s = jobs.hourly_etl(wh, forecast_rows(spark, [(1, "Ghent", "2026-08-14T06:00:00+00:00",
                                                      "2026-08-14T06:01:00+00:00", p)]),
                           unreadable, networks(spark), AS_OF)
    assert w.submitted == 1 and s is None
    assert wh.read("weather_fact").count() == 1


def test_run_audit_rerun_adds_no_second_row(spark, tmp_path):
    from dockwatch.operators import feeds
    wh = _wh(spark, tmp_path)
    batch = _station_batch(spark)
    for _ in range(2):
        report = feeds.fetch_gate(batch, networks(spark), with_required=True)
        wh.insert_absent("run_audit", jobs.run_audit(report, "hourly"))
    (row,) = wh.read("run_audit").collect()
    assert row["status"] == "succeeded" and row["rows_loaded"] == 100
    assert len(row["run_id"]) == 36 and row["run_id"].count("-") == 4
    assert '"stations":100' in row["details"]


def test_load_that_breaks_leaves_no_succeeded_run(spark, tmp_path, monkeypatch):
    wh = _wh(spark, tmp_path)
    insert = wh.insert_absent

    def breaks_at_facts(table, *args, **kwargs):
        if table == "status_fact":
            raise OSError("disk full")
        return insert(table, *args, **kwargs)

    monkeypatch.setattr(wh, "insert_absent", breaks_at_facts)
    with pytest.raises(OSError):
        jobs.station_etl(wh, _station_batch(spark), networks(spark), AS_OF)
    assert wh.read("run_audit").count() == 0
    monkeypatch.undo()
    jobs.station_etl(wh, _station_batch(spark), networks(spark), AS_OF)
    assert [r["status"] for r in wh.read("run_audit").collect()] == ["succeeded"]


def test_failed_mart_leaves_both_previous_marts(spark, tmp_path, monkeypatch):
    wh = _wh(spark, tmp_path)
    stored = [spark.createDataFrame([], schemas.TABLES[t])
              for t in ("weather_store", "status_store", "station_store")]
    monkeypatch.setattr(jobs.marts, "city_daily_demand", lambda *_: spark.range(3))
    monkeypatch.setattr(jobs.marts, "station_latest_status", lambda *_: spark.range(4))
    jobs.marts_build(wh, *stored, "first")
    monkeypatch.setattr(jobs.marts, "city_daily_demand", lambda *_: spark.range(5))
    monkeypatch.setattr(jobs.marts, "station_latest_status",
                        lambda *_: spark.range(1).select(F.raise_error(F.lit("broken")).alias("id")))
    with pytest.raises(Exception, match="broken"):
        jobs.marts_build(wh, *stored, "second")
    assert spark.table("mart_city_daily_demand").count() == 3
    assert spark.table("mart_station_latest_status").count() == 4
    assert jobs.read_mart(wh, "mart_city_daily_demand").count() == 3
    assert jobs.read_mart(wh, "mart_station_latest_status").count() == 4


def _files(folder):
    return sorted(str(p) for p in folder.rglob("*.parquet"))


def test_equal_rows_are_reported_as_updated_but_not_written_again(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    rows = [(i, "Ath", f"2026-{m:02d}-11T06:00:00+00:00", f"2026-{m:02d}-11T06:01:00+00:00",
             forecast_payload([f"2026-{m:02d}-11T08:00"], [float(m)], [0.0], [1])) for i, m in enumerate((1, 2))]
    jobs.weather_etl(wh, forecast_rows(spark, rows))
    before = _files(tmp_path / "wh" / "weather_fact")
    again = jobs.weather_etl(wh, forecast_rows(spark, rows))
    assert _files(tmp_path / "wh" / "weather_fact") == before
    assert [r.change for r in again.changes.collect()] == ["updated"] * 2
    rows[1] = (*rows[1][:4], rows[1][4].replace("2.0", "2.5"))
    jobs.weather_etl(wh, forecast_rows(spark, rows))
    kept = {*before} & {*_files(tmp_path / "wh" / "weather_fact")}
    assert [("2026-01" in f, "2026-02" in f) for f in kept] == [(True, False)]


def test_only_rows_that_may_be_stored_reach_the_join(spark):
    stored = spark.range(5000).selectExpr("id AS k", "id % 7 AS t")
    incoming = spark.range(4000, 9000).selectExpr("id AS k", "id % 7 AS t", "'x' AS v")
    marked = merge.possibly_stored(stored, incoming, ["k", "t"])
    assert marked.where("k < 5000 AND NOT _seen").isEmpty() and marked.where("_seen").count() < 1010
    assert sorted(r.k for r in merge.new_rows(stored, incoming, ["k", "t"]).collect()) == list(range(5000, 9000))


def test_live_view_skips_days_of_unknown_stations(spark, tmp_path):
    """The newest day only has a station that is not in the dimension."""
    wh = Warehouse(spark, str(tmp_path / "wh"))
    def snapshot(station, day, hour):
        return (station, "n", ts(f"2026-03-{day:02d}T{hour:02d}:00:00+00:00"), None, 1, 0, 1, True, True, 50.0, "healthy")
    wh.replace_partitions("status_fact", spark.createDataFrame(
        [snapshot("a", 1, 5), snapshot("a", 2, 5), snapshot("b", 2, 6), snapshot("ghost", 2, 7), snapshot("ghost", 3, 1)],
        schemas.STATUS_FACT))
    wh.replace_partitions("station_dim", spark.createDataFrame(
        [(s, "n", "Ath", s.upper(), 50.0, 4.0, 2, ts("2026-03-01T00:00:00+00:00")) for s in "ab"], schemas.STATION_DIM))
    live = jobs.live_snapshot(wh)
    assert [(r.station_id, r.station_name) for r in live.collect()] == [("b", "B")]
    assert re.search(r"PartitionFilters: \[.*snapshot_date#\d+ = 2026-03-02", plan_text(live))


def test_init_creates_every_table_once_and_keeps_rows(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.init()
    assert {r.row_count for r in wh.table_report().collect()} == {0}
    wh.replace_partitions("station_dim", spark.createDataFrame(
        [("a", "n", "Ath", "A", 50.0, 4.0, 2, ts("2026-03-01T00:00:00+00:00"))], schemas.STATION_DIM))
    wh.init()
    report = {r.table_name: (r.key_columns, r.partition_column, r.row_count) for r in wh.table_report().collect()}
    assert report.pop("station_dim") == ("station_id", "station_bucket", 1)
    assert {*report} == {*SPECS} - {"station_dim"} and {r[2] for r in report.values()} == {0}


def test_catch_up_loads_only_what_landed_since(spark, tmp_path):
    """Two invented evenings; the second run of the first evening lands with the later one."""
    wh = Warehouse(spark, str(tmp_path / "wh"))

    def run(i, day, hour, landed, count=100):
        return (i, "dockfeed_ringcity", "ringcity", f"2026-04-{day:02d}T{hour:02d}:00:03+00:00",
                f"2026-04-{landed:02d}T23:00:00+00:00", station_payload([feed_station(k) for k in range(count)]))
    stations = station_payload_rows(spark, [run(1, 1, 18, 1), run(2, 1, 19, 2), run(3, 2, 18, 2, 101),
                                            run(3, 2, 18, 2, 101), run(4, 2, 19, 2, 99)])
    forecasts = forecast_rows(spark, [
        (i, "Ath", f"2026-04-{i:02d}T20:00:00+00:00", f"2026-04-{i:02d}T23:00:00+00:00",
         forecast_payload([f"2026-04-{d:02d}T07:00" for d in (i + 1, i + 2)], [5.0, 6.0], [0.0, 1.0], [1, 61]))
        for i in (1, 2)])

    def load(**kw):
        return {r.table_name: (r.rows_before, r.inserted, r.updated, r.rows_after)
                for r in jobs.catch_up(wh, forecasts, stations, networks(spark), **kw).collect()}
    assert load(until=ts("2026-04-02T00:00:00+00:00")) == {
        "weather": (0, 2, 0, 2), "stations": (0, 100, 0, 100), "snapshots": (0, 100, 0, 100), "archive": (0, 1, 0, 1)}
    assert load() == {"weather": (2, 1, 1, 3), "stations": (100, 1, 100, 101),
                      "snapshots": (100, 201, 0, 301), "archive": (1, 2, 0, 3)}
    assert load() == {"weather": (3, 0, 0, 3), "stations": (101, 0, 0, 101),
                      "snapshots": (301, 0, 0, 301), "archive": (3, 0, 0, 3)}


def test_rejected_runs_are_won_back_without_their_faulty_readings(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    later = "2025-12-04T15:00:07.250000+00:00"
    faulty = [reading(200, "s0001", bikes="2", docks="8"), reading(201, "neg", bikes="-1", docks="1"),
              reading(202, "noname", name=None, bikes="1", docks="1")]
    snaps = readings.derive(records(spark, run_of(101) + faulty + run_of(99, later, start=300)))
    report = checks.quality_gate(snaps)
    assert jobs.repair_runs(wh, snaps, report).count() == 100
    assert wh.read("station_dim").count() == 100
    reasons = wh.read("repair_quarantine").groupBy("reason").count().collect()
    assert {r[0]: r[1] for r in reasons} == {"listed_more_than_once": 2, "negative": 1, "missing_required": 1,
                                             "too_few_readings": 99}
    assert jobs.repair_runs(wh, snaps, report).isEmpty()


def test_only_rows_with_copies_are_set_apart(spark):
    """Invented keys, one of them null: every row is on one side, and few without a copy are moved."""
    rows = spark.createDataFrame([(i, i) for i in range(500)] + [(7, 7), (None, 1), (None, 2)], "k long, v long")
    single, copied = merge.copies_apart(rows, ["k"])
    single, copied = [tuple(r) for r in single.collect()], [tuple(r) for r in copied.collect()]
    assert sorted(map(str, single + copied)) == sorted(str(tuple(r)) for r in rows.collect())
    assert {(7, 7), (None, 1), (None, 2)} <= set(copied) and len(copied) < 10
