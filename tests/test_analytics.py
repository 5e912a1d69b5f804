"""Spatial joins against brute force, approximate aggregates against exact values, and the
one-pass backfill against applying runs one at a time."""

from __future__ import annotations

import contextlib
import io
import math
import random
import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from dockwatch import schemas
from dockwatch.operators import approx, checks, merge, readings, spatial
from dockwatch.plans import backfill
from tests.builders import reading, records, run_of

R = 6_371_008.8


def _hav(a, b):
    p1, p2 = math.radians(a[1]), math.radians(b[1])
    dp, dl = p2 - p1, math.radians(b[2]) - math.radians(a[2])
    h = math.sin(dp / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * R * math.asin(min(1.0, math.sqrt(h)))


def _stations(spark, n=300, seed=7):
    rnd = random.Random(seed)
    pts = []
    for i in range(n):
        cx, cy = rnd.choice([(50.85, 4.35), (51.05, 3.72), (69.65, 18.95)])
        pts.append((f"st{i:04d}", cx + rnd.gauss(0, 0.01), cy + rnd.gauss(0, 0.02)))
    pts.append(("st_dup_a", 50.9, 4.4))
    pts.append(("st_dup_b", 50.9, 4.4))      # same spot: distance 0
    rows = [(s, "net", "City", s, la, lo, 10, datetime(2026, 1, 1, tzinfo=timezone.utc))
            for s, la, lo in pts]
    return pts, spark.createDataFrame(rows, schemas.STATION_DIM)


def test_neighbors_equal_brute_force(spark):
    pts, dim = _stations(spark)
    want = {(a[0], b[0]) for a in pts for b in pts if a[0] != b[0] and _hav(a, b) <= 500}
    got = {(r["station_id"], r["neighbor_id"]) for r in spatial.station_neighbors(dim).collect()}
    assert got == want and len(want) > 50


def test_clusters_equal_union_find(spark):
    pts, dim = _stations(spark, n=200, seed=3)
    parent = {p[0]: p[0] for p in pts}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a in pts:
        for b in pts:
            if a[0] < b[0] and _hav(a, b) <= 300:
                ra, rb = find(a[0]), find(b[0])
                parent[max(ra, rb)] = min(ra, rb)
    members: dict[str, list[str]] = {}
    for p in pts:
        members.setdefault(find(p[0]), []).append(p[0])
    want = {s: (min(m), len(m)) for m in members.values() for s in m}
    got = {r["station_id"]: (r["cluster_id"], r["cluster_size"])
           for r in spatial.station_clusters(spark, dim).collect()}
    assert got == want
    assert max(size for _, size in want.values()) > 3


def test_a_long_chain_is_one_component_of_known_size(spark):
    """Numbered at random, so it takes many rounds; the estimated size stays that of the labels."""
    ids = [f"{i:04d}" for i in random.Random(5).sample(range(10_000), 400)]
    links = [x for a, b in zip(ids, ids[1:]) for x in ((a, b), (b, a))]
    labels = spatial.connected_components(spark, spark.createDataFrame([(i,) for i in ids], "id string"),
                                          spark.createDataFrame(links, "src string, dst string"))
    assert {tuple(r) for r in labels.collect()} == {(i, min(ids)) for i in ids}
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        labels.explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ (B|KiB)\b", out.getvalue())


def test_distinct_approx_within_five_percent(spark):
    rows = []
    seq = 0
    for day, n in ((1, 50), (2, 400), (3, 1500)):
        for i in range(n):
            for rep in range(2):
                rows.append(reading(seq, f"st{i:05d}",
                                    snapshot=f"2026-08-{day:02d}T1{rep}:01:00+00:00"))
                seq += 1
    got = {r["day"].day: r["stations_approx"] for r in
           approx.distinct_stations_approx(readings.derive(records(spark, rows))).collect()}
    for day, n in ((1, 50), (2, 400), (3, 1500)):
        assert abs(got[day] - n) <= 0.05 * n


def test_quantiles_within_one_percent_of_rank(spark):
    vals = [float(v) for v in range(1000)] + [5.0] * 200
    rows = [(f"s{i}", "net", datetime(2026, 1, 1, tzinfo=timezone.utc), None, 1, 0, 1, True,
             True, v, "healthy") for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, schemas.STATUS_FACT)
    (r,) = approx.occupancy_quantiles_approx(df).collect()
    s = sorted(vals)
    n = len(s)
    for q, v in ((0.5, r["p50_occupancy"]), (0.9, r["p90_occupancy"])):
        lo, hi = s.index(v), n - 1 - s[::-1].index(v)
        assert v in vals
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_backfill_equals_applying_runs_one_at_a_time(spark):
    a = run_of(100, snapshot="2025-12-04T14:00:07.250000+00:00")
    b = run_of(100, snapshot="2025-12-04T15:00:07.250000+00:00", start=50)
    c = run_of(100, snapshot="2026-08-16T01:01:00+00:00", start=120)
    bad = run_of(10, snapshot="2025-12-04T16:00:07.250000+00:00", start=900)
    snaps = readings.derive(records(spark, a + b + c + bad))
    store_dim = spark.createDataFrame(
        [("s0000", "ringcity", "Brussels", "x", 1.0, 1.0, 1, datetime(2026, 1, 1, tzinfo=timezone.utc))],
        schemas.STATION_DIM)
    store_status = readings.derive(records(spark, run_of(5, snapshot="2025-12-04T15:00:07.250000+00:00",
                                                         start=50))) \
        .select(*readings.SNAPSHOT_COLUMNS)
    got = sorted((r["snapshot_at"].isoformat(), r["new_stations"], r["appended_snapshots"],
                  r["stations_total"])
                 for r in backfill.run_by_run_backfill(snaps, store_dim, store_status).collect())
    dim, status = store_dim, store_status
    want = []
    gate = checks.quality_gate(snaps).where("passed").orderBy("snapshot_at", "network").collect()
    for run in gate:
        acc = snaps.where((F.col("network") == run["network"])
                          & (F.col("snapshot_at") == run["snapshot_at"]))
        inc = merge.stamp(readings.latest_first_reading(acc), datetime(2026, 5, 1))
        merged = merge.upsert(dim, inc.select(*dim.columns), ["station_id"])
        new = merged.where("change = 'inserted'").count()
        dim = merged.drop("change")
        app = merge.new_rows(status, acc.select(*readings.SNAPSHOT_COLUMNS),
                             ["station_id", "snapshot_at"])
        n_app = app.count()
        status = status.unionByName(app)
        want.append((run["snapshot_at"].isoformat(), new, n_app, dim.count()))
    assert got == sorted(want)
    # One batch load of all accepted runs leaves the tables of the sequence.
    import tempfile
    from dockwatch.plans import jobs
    from dockwatch.plans.warehouse import Warehouse
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh")
    wh.replace_partitions("station_dim", store_dim)
    wh.replace_partitions("status_fact", store_status)
    jobs.load_accepted_runs(wh, snaps, checks.quality_gate(snaps), datetime(2026, 5, 1))
    assert sorted(map(tuple, wh.read("station_dim").collect())) == \
        sorted(map(tuple, dim.select(*wh.read("station_dim").columns).collect()))
    assert sorted(map(tuple, wh.read("status_fact").collect())) == \
        sorted(map(tuple, status.collect()))


def test_day_split_sequences_equal_plain_windows(spark):
    from pyspark.sql import Window
    from dockwatch.operators import sequences
    rnd = random.Random(5)
    base = datetime(2026, 3, 28, 20, tzinfo=timezone.utc)
    rows = []
    for st, n in (("hot", 400), ("a", 7), ("b", 1)):
        t = base
        for _ in range(n):
            t = t + timedelta(minutes=rnd.choice([7, 45, 300, 1500]))
            rows.append((st, t, rnd.choice([0, 0, 1, 5])))
    df = spark.createDataFrame(rows, "station_id string, snapshot_at timestamp, bikes int")
    w = Window.partitionBy("station_id").orderBy("snapshot_at")
    want = {(r[0], r[1]): (r[2], r[3]) for r in df.select(
        "station_id", "snapshot_at", F.lag("snapshot_at").over(w), F.lag("bikes").over(w)
    ).collect()}
    got = {(r["station_id"], r["snapshot_at"]): (r["prev_snapshot_at"], r["prev_bikes"])
           for r in sequences.with_previous(df, ["bikes"]).collect()}
    assert got == want
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want_c = {(r[0], r[1]): r[2] for r in df.select(
        "station_id", "snapshot_at", F.sum((F.col("bikes") > 0).cast("long")).over(run)).collect()}
    got_c = {(r["station_id"], r["snapshot_at"]): r["n"]
             for r in sequences.running_count(df, F.col("bikes") > 0, "n").collect()}
    assert got_c == want_c


def test_scale_conf_sizes_partitions_from_input():
    from dockwatch.session import scale_conf
    conf = scale_conf(100 * (1 << 40), cores=8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 409600
    assert scale_conf(1 << 20, cores=8)["spark.sql.shuffle.partitions"] == "16"


def test_backfill_counts_new_ids_but_grows_dimension_only_with_complete_rows(spark):
    a = run_of(99, snapshot="2025-12-04T14:00:07.250000+00:00") + [
        reading(99, "nameless", name=None, snapshot="2025-12-04T14:00:07.250000+00:00", bikes="5",
                docks="5")]
    b = run_of(99, snapshot="2025-12-04T15:00:07.250000+00:00") + [
        reading(199, "nameless", snapshot="2025-12-04T15:00:07.250000+00:00", bikes="5", docks="5")]
    snaps = readings.derive(records(spark, a + b))
    dim = spark.createDataFrame([], schemas.STATION_DIM)
    status = spark.createDataFrame([], schemas.STATUS_FACT)
    got = sorted((r["at"], r["new_stations"], r["stations_total"])
                 for r in backfill.run_by_run_backfill(snaps, dim, status)
                 .withColumn("at", F.hour("snapshot_at")).collect())
    assert got == [(14, 100, 99), (15, 0, 100)]
