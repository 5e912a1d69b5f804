"""Streaming jobs equal their batch counterparts however the rows are split into files,
and a restart on the same checkpoint reads nothing twice."""

from __future__ import annotations


from dockwatch import schemas
from dockwatch.operators import checks, readings, weather
from dockwatch.plans import jobs, warehouse
from dockwatch.plans.warehouse import Warehouse
from dockwatch.sources import forecast
from dockwatch.streaming import jobs as sjobs
from tests.builders import (feed_station, forecast_payload, forecast_rows, networks, reading,
                            records, run_of, station_payload, station_payload_rows)


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _landing(spark, tmp_path):
    """Readings landed in three files: a run split over two files, a re-delivered row,
    and an older run (with a repeated station) landing after a newer one."""
    late = "2025-12-04T13:00:07.250000+00:00"
    new = "2025-12-04T14:00:07.250000+00:00"
    f1 = run_of(60, snapshot=new)
    f2 = run_of(40, snapshot=new, start=60) + [f1[0]]
    f3 = run_of(100, snapshot=late, start=1000) + [
        reading(2000, "s0001", snapshot=late, bikes="0", docks="9"),
        reading(2001, "s1000", snapshot=late, bikes="1", docks="9")]
    land = tmp_path / "landing"
    for i, rows in enumerate((f1, f2, f3)):
        _land(records(spark, rows), land, f"part-{i}")
    return str(land) + "/*", records(spark, f1 + f2 + f3)


def test_gate_stream_equals_batch_gate_and_restart_reads_nothing(spark, tmp_path):
    src, everything = _landing(spark, tmp_path)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    ck = str(tmp_path / "ck")
    got = sjobs.gate_report_stream(spark, src, wh, ck, max_files=1)
    want = checks.quality_gate(readings.derive(everything.dropDuplicates(["ingest_seq"])))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    passed = {r["snapshot_at"].hour: r["passed"] for r in got.collect()}
    assert passed == {14: True, 13: False}
    again = sjobs.gate_report_stream(spark, src, wh, ck, max_files=1)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, want.collect()))


def test_live_status_keeps_newest_run_despite_late_landing(spark, tmp_path):
    src, everything = _landing(spark, tmp_path)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    got = {r["station_id"]: r for r in
           sjobs.live_status_stream(spark, src, wh, str(tmp_path / "ck"), max_files=1).collect()}
    assert got["s0001"]["snapshot_at"].hour == 14
    assert got["s0001"]["ingest_seq"] == 1
    assert len(got) == 100 + 100


def test_empty_counts_stream_equals_batch_counts(spark, tmp_path):
    src, everything = _landing(spark, tmp_path)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    got = sjobs.empty_counts_stream(spark, src, wh, str(tmp_path / "ck"), max_files=1)
    want = sjobs.hourly_counts(readings.derive(everything.dropDuplicates(["ingest_seq"])))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_forecast_stream_equals_weather_fact(spark, tmp_path):
    a = forecast_payload(["2026-08-14T08:00", "2026-08-14T09:00"], [1.0, 2.0], [0.0, 0.5], [1, 61])
    b = forecast_payload(["2026-08-14T09:00", "2026-08-14T10:00"], [3.0, 4.0], [1.0, 0.0], [61, 1])
    rows = [(1, "Ghent", "2026-08-14T06:00:00+00:00", "2026-08-14T08:00:00+00:00", a),
            (2, "Ghent", "2026-08-14T07:00:00+00:00", "2026-08-14T07:30:00+00:00", b)]
    land = tmp_path / "landing"
    for i, r in enumerate(rows):
        _land(forecast_rows(spark, [r]), land, f"part-{i}")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    got = sjobs.forecast_stream_latest(spark, str(land) + "/*", wh, str(tmp_path / "ck"),
                                       max_files=1)
    want = weather.weather_fact(forecast.forecast_decode(forecast_rows(spark, rows)))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    nine = [r for r in got.collect() if r["observed_at"].hour == 9][0]
    assert nine["temperature_c"] == 2.0     # fetch 1 landed last


def test_incremental_ingest_equals_batch_station_job(spark, tmp_path):
    b1 = [feed_station(i) for i in range(100)]
    b2 = [feed_station(i, free_bikes=0) for i in range(100)]
    rows = [(1, "dockfeed_ringcity", "ringcity", "2025-12-04T14:00:07.250000+00:00",
             "2025-12-04T14:01:07.250000+00:00", station_payload(b1)),
            (2, "dockfeed_ringcity", "ringcity", "2025-12-04T15:00:07.250000+00:00",
             "2025-12-04T15:01:07.250000+00:00", station_payload(b2[:50])),
            (3, "dockfeed_ringcity", "ringcity", "2025-12-04T16:00:07.250000+00:00",
             "2025-12-04T16:01:07.250000+00:00", station_payload(b2))]
    land_s, land_f = tmp_path / "stations", tmp_path / "forecasts"
    for i, r in enumerate(rows):
        _land(station_payload_rows(spark, [r]), land_s, f"part-{i}")
    p = forecast_payload(["2026-08-14T08:00"], [1.0], [0.0], [1])
    _land(forecast_rows(spark, [(1, "Ghent", "2026-08-14T06:00:00+00:00",
                                 "2026-08-14T06:01:00+00:00", p)]), land_f, "part-0")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    got = sjobs.incremental_ingest(spark, str(land_f) + "/*", str(land_s) + "/*",
                                   networks(spark), wh, str(tmp_path / "ck"), max_files=1)
    batch = Warehouse(spark, str(tmp_path / "batch"))
    jobs.station_etl(batch, station_payload_rows(spark, rows), networks(spark))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.read("status_fact")
                                                           .collect()))
    assert got.count() == 200
    audit = {r["status"] for r in wh.read("run_audit").collect()}
    assert audit == {"succeeded", "rejected"}
    assert wh.read("weather_fact").count() == 1
    assert schemas.STATUS_FACT.fieldNames() == got.columns


def test_late_landings_do_not_replace_newer_rows(spark, tmp_path):
    # Made-up feeds: the newer forecast and run arrive in the first file, older ones later.
    land_s, land_f = tmp_path / "stations", tmp_path / "forecasts"
    for i, (hour, name, temperature) in enumerate([("09", "New Quay", 9.0), ("07", "Old Quay", 7.0)]):
        at = f"2025-12-04T{hour}:00:00+00:00"
        stations = [feed_station(k, name=name) for k in range(100)]
        _land(station_payload_rows(spark, [(i, "dockfeed_ringcity", "ringcity", at, at,
                                            station_payload(stations))]), land_s, f"part-{i}")
        _land(forecast_rows(spark, [(i, "Ghent", at, at, forecast_payload(
            ["2025-12-04T12:00"], [temperature], [0.0], [1]))]), land_f, f"part-{i}")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    got = sjobs.incremental_ingest(spark, str(land_f) + "/*", str(land_s) + "/*",
                                   networks(spark), wh, str(tmp_path / "ck"), max_files=1)
    assert got.count() == 200
    assert {r["station_name"] for r in wh.read("station_dim").collect()} == {"New Quay"}
    assert [r["temperature_c"] for r in wh.read("weather_fact").collect()] == [9.0]


def test_streams_save_a_batch_of_readings_once(spark, tmp_path, monkeypatch):
    src, everything = _landing(spark, tmp_path)
    saved, real = [], warehouse.saved
    monkeypatch.setattr(warehouse, "saved", lambda df, *a, **k: saved.append(df.columns) or real(df, *a, **k))
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for i in range(2):
        sjobs.empty_counts_stream(spark, src, wh, str(tmp_path / f"ck{i}"))
    assert wh.read("reading_ledger").count() == everything.select("ingest_seq").distinct().count()
    assert saved and not [c for c in saved if "ingest_seq" in c]
