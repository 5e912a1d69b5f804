"""Marts, live views and history queries against rows worked out by hand.

Three invented stations around midnight in winter, when Brussels is one hour ahead of UTC:
``lock`` runs empty, ``park`` is overfull, ``gone`` left the feed after the first run.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from dockwatch import schemas
from dockwatch.operators import history, marts
from tests.builders import ts

RUNS = ["2026-01-13T22:30:00+00:00", "2026-01-13T23:30:00+00:00", "2026-01-14T22:30:00+00:00"]


def snapshot(station, run, bikes, docks, state, *, ebikes=0, occupancy=50.0, network="canal"):
    return (station, network, ts(RUNS[run]), None, bikes, ebikes, docks, state != "unavailable", True, occupancy, state)


@pytest.fixture(scope="module")
def status(spark):
    return spark.createDataFrame([
        snapshot("lock", 0, 0, 10, "empty", occupancy=0.0), snapshot("lock", 1, 0, 10, "empty", occupancy=0.0),
        snapshot("lock", 2, 4, 6, "healthy", ebikes=1, occupancy=40.0),
        snapshot("park", 0, 12, 0, "full", ebikes=6, occupancy=120.0), snapshot("park", 1, 9, 1, "healthy", occupancy=90.0),
        snapshot("park", 2, 0, 0, "unavailable", occupancy=0.0),
        snapshot("gone", 0, 5, 5, "healthy", network="hill")], schemas.STATUS_FACT)


@pytest.fixture(scope="module")
def stations(spark):
    at = ts("2026-01-01T00:00:00+00:00")
    return spark.createDataFrame(
        [("lock", "canal", "Liège", "Lock", 50.6, 5.6, 10, at), ("park", "canal", "Liège", "Park", 50.7, 5.5, 10, at),
         ("gone", "hill", "Huy", "Gone", 50.5, 5.2, 10, at)], schemas.STATION_DIM)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_latest_status_keeps_stations_that_left(status, stations):
    found = marts.station_latest_status(status, stations)
    assert rows(found, "station_id", "city", "available_bikes", F.dayofmonth("snapshot_at")) \
        == [("gone", "Huy", 5, 13), ("lock", "Liège", 4, 14), ("park", "Liège", 0, 14)]


def test_live_view_and_its_figures(status, stations):
    live = marts.live_snapshot(status, stations)
    assert rows(live, "station_id", "station_name", "capacity") == [("lock", "Lock", 10), ("park", "Park", 10)]
    assert rows(marts.live_kpis(live), "live_stations", "bikes_available", "empty_stations") == [(2, 4, 1)]
    assert rows(marts.lowest_availability(live, 1), "rank", "station_id", "availability_state") == [(1, "park", "unavailable")]
    by_network = marts.live_snapshot_by_network(status, stations)
    assert rows(by_network, "network", "station_id") == [("canal", "lock"), ("canal", "park"), ("hill", "gone")]
    assert rows(marts.live_bikes_rollup(by_network, stations), "city", "network", "stations", "bikes", "docks", "empty_stations") \
        == [("Huy", "hill", 1, 5, 5, 0), ("Huy", None, 1, 5, 5, 0), ("Liège", "canal", 2, 4, 6, 1),
            ("Liège", None, 2, 4, 6, 1), (None, None, 3, 9, 11, 1)]


def test_city_daily_demand_rounds_as_stated(spark):
    hours = [(7, 119.0, 0.05), (8, 120.0, 0.1), (23, 100.0, 0.0)]
    weather = spark.createDataFrame(
        [("Huy", datetime(2026, 1, 13, h), 1.0, mm, 1, mm > 0, "Tuesday", h, demand, ts(RUNS[0])) for h, demand, mm in hours[:2]]
        + [("Huy", datetime(2026, 1, 14, h), 1.0, mm, 1, mm > 0, "Wednesday", h, demand, ts(RUNS[0])) for h, demand, mm in hours[2:]],
        schemas.WEATHER_FACT)
    assert rows(marts.city_daily_demand(weather), "forecast_date", "avg_demand_signal", "precipitation_mm", "rainy_hours") \
        == [(date(2026, 1, 13), 120.0, 0.2, 2), (date(2026, 1, 14), 100.0, 0.0, 0)]


def test_sequences_of_a_station(status):
    hour = F.hour("snapshot_at")
    assert rows(history.station_state_transitions(status), "station_id", "from_state", "to_state", "minutes_since") \
        == [("lock", "empty", "healthy", 1380.0), ("park", "full", "healthy", 60.0), ("park", "healthy", "unavailable", 1380.0)]
    assert rows(history.station_empty_streaks(status), "station_id", F.hour("started_at"), F.hour("ended_at"), "snapshots") \
        == [("lock", 22, 23, 2), ("park", 22, 22, 1)]
    assert rows(history.station_turnover(status), "station_id", F.dayofmonth("day"), "pairs", "bikes_taken", "bikes_returned") \
        == [("lock", 13, 1, 0, 0), ("lock", 14, 1, 0, 4), ("park", 13, 1, 3, 0), ("park", 14, 1, 9, 0)]
    assert rows(status.where("station_id = 'lock'"), hour) == [(22,), (22,), (23,)]


def test_local_hours_and_days(status):
    """23:30 UTC is half past midnight of the next day in Brussels."""
    assert rows(history.repeatedly_empty(status, min_days=1), "station_id", "slot", "days_observed", "empty_days", "empty_ratio") \
        == [("lock", 0, 1, 1, 1.0), ("lock", 1380, 2, 1, 0.5), ("park", 1380, 2, 1, 0.5)]
    profile = history.station_hourly_profile(status.where("station_id = 'park'"))
    assert rows(profile, "local_hour", "snapshots", "avg_bikes", "avg_docks", "empty_share", "unavailable_share") \
        == [(0, 1, 9.0, 1.0, 0.0, 0.0), (23, 2, 6.0, 0.0, 0.5, 0.5)]


def test_daily_figures_of_a_network(status, stations):
    canal = status.where("network = 'canal'")
    assert rows(history.network_daily_availability(canal), F.dayofmonth("day"), "runs", "snapshots", "healthy", "empty", "full",
                "unavailable", "avg_occupancy_pct", "bikes_per_run") \
        == [(13, 2, 4, 1, 2, 1, 0, 52.5, 10.5), (14, 1, 2, 1, 0, 0, 1, 20.0, 4.0)]
    assert rows(history.ebike_share_daily(canal), F.dayofmonth("day"), "bikes", "ebikes", "ebike_share") \
        == [(13, 21, 6, 6 / 21), (14, 4, 1, 0.25)]
    assert rows(history.capacity_drift(status, stations), "station_id", "capacity", "over_snapshots", "max_total") \
        == [("park", 10, 1, 12)]
