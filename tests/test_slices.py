"""Backlogs in bounded slices: ingestion and replay stop half-way and go on."""

from __future__ import annotations

import pytest

from dockwatch.plans import jobs
from dockwatch.plans.warehouse import Warehouse
from dockwatch.sources.slices import in_slices, time_slices
from dockwatch.streaming import jobs as sjobs
from tests.builders import (feed_station, forecast_payload, forecast_rows, networks, station_payload,
                            station_payload_rows)


@pytest.fixture(scope="module")
def backlog(spark):
    """Three invented runs that landed in one file, not in time order; the second is too small."""
    rows = []
    for hour in (8, 6, 7):
        at = f"2026-01-17T{hour:02d}:00:04+00:00"
        stations = [feed_station(i, free_bikes=hour, name=f"At {hour}") for i in range(60 if hour == 7 else 100)]
        rows.append((hour, "dockfeed_ringcity", "ringcity", at, at, station_payload(stations)))
    return station_payload_rows(spark, rows)


def stored(wh):
    return {name: sorted(map(str, wh.read(name).drop("completed_at", "updated_at", "pipeline_name", "run_id").collect()))
            for name in ("status_fact", "station_dim", "gate_report", "run_audit", "raw_payload")}


@pytest.fixture(scope="module")
def at_once(spark, backlog, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("once")))
    jobs.station_etl(wh, backlog, networks(spark))
    return stored(wh)


def test_slices_hold_every_row_once_and_stay_small(spark, backlog):
    one = backlog.where("fetch_id = 8").first().payload
    assert len(time_slices(backlog, "landed_at", 2 * len(one))) == 2
    assert len(time_slices(backlog, "landed_at")) == 1 and time_slices(backlog.limit(0), "landed_at") == []
    parts = [[r.fetch_id for r in part.collect()] for _, part in in_slices(backlog, "landed_at", 1)]
    assert parts == [[6], [7], [8]]


def stop_at(monkeypatch, count):
    """The station job fails on its ``count``-th slice, once it has gated that slice's runs."""
    real, calls = jobs.newer_stations, []

    def failing(*args):
        calls.append(1)
        if len(calls) == count:
            raise RuntimeError("stopped for the test")
        return real(*args)
    monkeypatch.setattr(jobs, "newer_stations", failing)
    return calls


def test_ingestion_stopped_within_a_batch_goes_on(spark, backlog, at_once, tmp_path, monkeypatch):
    backlog.coalesce(1).write.parquet(str(tmp_path / "stations"))
    at = "2026-01-17T05:00:00+00:00"
    forecast_rows(spark, [(1, "Ath", at, at, forecast_payload(["2026-01-17T06:00"], [1.0], [0.0], [1]))]) \
        .coalesce(1).write.parquet(str(tmp_path / "forecasts"))
    wh = Warehouse(spark, str(tmp_path / "wh"))

    def ingest():
        return sjobs.incremental_ingest(spark, str(tmp_path / "forecasts"), str(tmp_path / "stations"),
                                        networks(spark), wh, str(tmp_path / "ck"), slice_bytes=1)
    calls = stop_at(monkeypatch, 2)
    with pytest.raises(Exception, match="stopped for the test"):
        ingest()
    assert wh.read("status_fact").count() == 100
    ingest()
    assert len(calls) == 2 + 3 and stored(wh) == at_once


def test_replay_goes_on_where_it_stopped(spark, backlog, at_once, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    calls = stop_at(monkeypatch, 2)
    with pytest.raises(RuntimeError):
        jobs.payload_replay(wh, backlog, networks(spark), slice_bytes=1)
    jobs.payload_replay(wh, backlog, networks(spark), slice_bytes=1)
    assert len(calls) == 2 + 2 and stored(wh) == at_once
