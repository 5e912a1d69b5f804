"""What the station job moves and saves: each row as few times as it can."""

from __future__ import annotations

from dockwatch.operators import feeds
from dockwatch.plans import jobs, warehouse
from tests.builders import feed_station, networks, station_payload, station_payload_rows


def test_station_job_stores_payloads_compactly_and_only_in_the_archive(spark, tmp_path, monkeypatch):
    at, saved, real = "2025-12-04T14:00:00+00:00", [], warehouse.saved
    monkeypatch.setattr(warehouse, "saved", lambda df, *a, **k: saved.extend(df.columns) or real(df, *a, **k))
    wh = warehouse.Warehouse(spark, str(tmp_path / "wh"))
    body = station_payload([feed_station(k) for k in range(100)])
    rows = station_payload_rows(spark, [(i, "dock", "ringcity", at, at, body) for i in (1, 2)])
    for _ in range(2):
        jobs.station_etl(wh, rows, networks(spark))
    assert wh.read("raw_payload").count() == 1 and wh.read("status_fact").count() == 100
    assert "station_id" in saved and "payload" not in saved
    assert all(f.endswith(".zstd.parquet") for f in wh.read("raw_payload").inputFiles())


def test_newest_readings_of_stations_are_chosen_once(spark, tmp_path):
    at = "2025-12-04T14:00:00+00:00"
    rows = station_payload_rows(spark, [(1, "dock", "ringcity", at, at, station_payload([feed_station(1)]))])
    stations, runs = jobs.newer_stations(warehouse.Warehouse(spark, str(tmp_path)),
                                         feeds.decoded_snapshots(rows, networks(spark)), jobs.DEFAULT_AS_OF)
    assert stations.count() == runs.count() == 1
    assert stations.inputFiles() and stations.inputFiles() == runs.inputFiles()
