"""Catchments, rebalancing, attribute history and collection gaps on small invented networks."""

from __future__ import annotations

import itertools
import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockwatch.functions.geo import EARTH_RADIUS_M
from dockwatch.operators import attributes, catchment, history, rebalancing
from dockwatch.plans import attribute_history
from dockwatch.plans.warehouse import Warehouse
from tests.builders import ts


def metres(a, b):
    """Haversine distance between two (latitude, longitude) pairs."""
    (p, l), (q, m) = (map(math.radians, x) for x in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((m - l) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(h))


# ------------------------------------------------------------------------- catchment
def test_catchments_match_a_fine_grid_of_points(spark):
    rng = random.Random(11)
    spots = {f"s{i}": (51.0 + rng.uniform(0, .012), 4.0 + rng.uniform(0, .018)) for i in range(14)}
    spots |= {"twin": spots["s3"], "close": (spots["s5"][0] + 2e-6, spots["s5"][1]), "far": (51.2, 4.0)}
    rows = [(i, "Mechelen", lat, lon) for i, (lat, lon) in spots.items()] + [("lost", "Mechelen", None, None)]
    status = spark.createDataFrame([("s0", 3), ("s0", 6), ("far", 0)], "station_id string, available_bikes int")
    got = {r.station_id: r for r in catchment.station_catchment(
        spark.createDataFrame(rows, "station_id string, city string, latitude double, longitude double"),
        status).collect()}
    step = 4.0
    north, east = math.degrees(step / EARTH_RADIUS_M), math.degrees(step / EARTH_RADIUS_M / math.cos(math.radians(51.006)))
    lat, lon = np.meshgrid(np.arange(50.994, 51.018, north), np.arange(3.99, 4.028, east), indexing="ij")
    near = [i for i in spots if i != "far"]
    p, q = np.radians(lat), np.radians(lon)
    away = np.array([2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(
        np.sin((p - math.radians(a)) / 2) ** 2
        + np.cos(p) * math.cos(math.radians(a)) * np.sin((q - math.radians(b)) / 2) ** 2))
        for a, b in (spots[i] for i in near)])
    owner = np.where(away.min(0) <= 500, away.argmin(0), -1)
    for k, i in enumerate(near):
        area = (owner == k).sum() * step * step / 1e6
        if i in ("s3", "twin"):  # the grid gives all of their shared ground to the first one
            area = (owner == near.index("s3")).sum() * step * step / 2e6
        assert abs(got[i].catchment_km2 - area) <= max(0.02 * area, 0.0005), i
    assert abs(got["far"].catchment_km2 - math.pi * .25) < 1e-4
    assert got["lost"].catchment_km2 is None and got["s1"].avg_bikes is None
    assert got["s0"].avg_bikes == 4.5 and got["far"].avg_bikes == 0


# ----------------------------------------------------------------------- rebalancing
def greedy(stations):
    """The closest pair that can move bikes, again and again, per network."""
    give = {(n, i): b // 2 for n, i, _, _, b, _, s in stations if s == "full"}
    take = {(n, i): d // 2 for n, i, _, _, _, d, s in stations if s == "empty"}
    at = {(n, i): (lat, lon) for n, i, lat, lon, *_ in stations}
    pairs = sorted((metres(at[g], at[t]), g, t) for g, t in itertools.product(give, take) if g[0] == t[0])
    moves = {}
    for _, g, t in pairs:
        bikes = min(give[g], take[t])
        if bikes > 0:
            moves[g[0], g[1], t[1]] = bikes
            give[g] -= bikes
            take[t] -= bikes
    return moves


@pytest.mark.parametrize("seed", [1, 2])
def test_rebalancing_equals_a_plain_loop(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.choice("ab"), f"s{i}", 50 + rng.randrange(8) / 400, 4 + rng.randrange(8) / 400,
             rng.randrange(12), rng.randrange(12), rng.choice(["full", "empty", "healthy"])) for i in range(60)]
    rows += [("c", "x", 50.0, 4.0, 9, 0, "full"), ("c", "y", 52.0, 9.0, 0, 3, "empty"),
             ("d", "only", 50.0, 4.0, 9, 0, "full")]
    plan = rebalancing.rebalancing_plan(spark.createDataFrame(
        rows, "network string, station_id string, latitude double, longitude double,"
              " available_bikes int, available_docks int, availability_state string")).collect()
    assert {(r.network, r.from_station_id, r.to_station_id): r.bikes for r in plan} == greedy(rows)
    assert len(plan) == len(greedy(rows)) and ("c", "x", "y") in greedy(rows)


# ----------------------------------------------------------------- attribute history
START = ts("2026-01-30T22:00:00+00:00")
READING = ("ingest_seq long, station_id string, network string, city string, station_name string,"
           " latitude double, longitude double, capacity int, snapshot_at timestamp")


def reading(hour, name, station="st", seq=None, lat=50.5):
    return (hour * 10 if seq is None else seq, station, "net", "Namur", name, lat, 4.8, 20,
            START + timedelta(hours=hour))


RUNS = [[reading(0, "Quay"), reading(0, "Mill", "other")], [reading(1, "Quay")], [reading(2, "quay")],
        [reading(3, "Quay")], [reading(4, "Quay"), reading(4, "Mill ", "other")], [reading(5, "Quay", lat=None)],
        [reading(6, "Quay")], [reading(2, "later copy", seq=99)]]


@pytest.mark.parametrize("order", [range(8), [7, 6, 5, 4, 3, 2, 1, 0], [4, 0, 6, 2, 7, 1, 3, 5]])
def test_every_order_of_arrival_leaves_the_same_history(spark, tmp_path, order):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for i in order:
        attribute_history.record_attributes(wh, spark.createDataFrame(RUNS[i], READING))
    attribute_history.record_attributes(wh, spark.createDataFrame(RUNS[3], READING))  # sent again
    got = sorted((r.station_id, (r.valid_from - START.replace(tzinfo=None)).total_seconds() / 3600,
                  r.station_name, r.valid_to and (r.valid_to - r.valid_from).total_seconds() / 3600, r.snapshots)
                 for r in attribute_history.station_attribute_history(wh)
                 .withColumns({c: F.col(c).cast("timestamp_ntz") for c in ("valid_from", "valid_to")}).collect())
    assert got == [("other", 0, "Mill", 4, 1), ("other", 4, "Mill ", None, 1),
                   ("st", 0, "Quay", 2, 2), ("st", 2, "quay", 1, 1), ("st", 3, "Quay", None, 3)]


def test_a_stopped_load_can_be_run_again(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    for runs in RUNS[:2]:
        attribute_history.record_attributes(wh, spark.createDataFrame(runs, READING))
    monkeypatch.setattr(F, "current_timestamp", lambda: 1 / 0)  # stops before publishing
    with pytest.raises(ZeroDivisionError):
        attribute_history.record_attributes(wh, spark.createDataFrame(RUNS[3], READING))
    monkeypatch.undo()
    attribute_history.record_attributes(wh, spark.createDataFrame(RUNS[3], READING))
    assert [r.snapshots for r in attribute_history.station_attribute_history(wh)
            .where("station_id = 'st'").collect()] == [3]


def test_attribute_readings_need_name_and_place(spark):
    assert attributes.attribute_readings(spark.createDataFrame(RUNS[5], READING)).isEmpty()


# ---------------------------------------------------------------------------- trends
def test_weekly_changes_need_the_week_just_before(spark):
    rows = [("n", "2026-01-04T23:59:59+00:00", 10.0, 0), ("n", "2026-01-05T00:00:00+00:00", 40.0, 1),
            ("n", "2026-01-06T00:00:00+00:00", 20.0, 0), ("n", "2026-01-20T00:00:00+00:00", 90.0, 5)]
    got = sorted((str(r.week_start), r.snapshots, r.avg_occupancy_pct, r.empty_share, r.occupancy_change,
                  r.empty_share_change) for r in history.network_weekly_trend(spark.createDataFrame(
                      [(n, ts(t), o, b) for n, t, o, b in rows],
                      "network string, snapshot_at timestamp, occupancy_pct double, available_bikes int")).collect())
    assert got == [("2025-12-29", 1, 10.0, 1.0, None, None), ("2026-01-05", 2, 30.0, 0.5, 20.0, -0.5),
                   ("2026-01-19", 1, 90.0, 0.0, None, None)]


def test_demand_signal_counts_each_run_once(spark):
    status = spark.createDataFrame(
        [("n", ts(f"2026-01-10T{h:02d}:10:00+00:00"), b) for h, bikes in ((6, (9, 9, 9)), (7, (4,)), (8, (1, 3)), (20, (5,)))
         for b in bikes], "network string, snapshot_at timestamp, available_bikes int")
    networks = spark.createDataFrame([("n", "Liège")], "network_id string, city string")
    weather = spark.createDataFrame([("Liège", f"2026-01-10 {h:02d}:00:00", d, 0.0) for h, d in ((7, 80.), (8, 100.), (9, 120.))],
                                    "city string, t string, estimated_mobility_demand double, precipitation_mm double") \
        .withColumn("observed_at", F.to_timestamp_ntz("t"))
    row = history.demand_signal_check(status, networks, weather).first()
    want = np.corrcoef([9, 4, 2], [80, 100, 120])[0, 1]
    assert row.runs == 3 and abs(row.demand_correlation - want) < 1e-12 and row.rain_correlation is None
