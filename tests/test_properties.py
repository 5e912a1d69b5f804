"""Results do not depend on how the input is partitioned, and merges are idempotent."""

from __future__ import annotations

import pytest

from dockwatch.operators import checks, marts, merge, readings, weather
from dockwatch.sources import forecast
from dockwatch.sources.tables import distinct_readings, read_table
from tests.conftest import scale_dir


@pytest.mark.parametrize("parts", [1, 3, 11])
def test_gate_and_fact_do_not_depend_on_partitioning(spark, parts):
    d = scale_dir("sf0.001")
    recs = read_table(spark, d, "station_records")
    base = sorted(map(tuple, checks.quality_gate(readings.derive(distinct_readings(recs)))
                      .collect()))
    split = recs.repartition(parts)
    assert sorted(map(tuple, checks.quality_gate(readings.derive(distinct_readings(split)))
                      .collect())) == base
    fp = read_table(spark, d, "forecast_payloads")
    a = sorted(map(tuple, weather.weather_fact(forecast.forecast_decode(fp)).collect()))
    b = sorted(map(tuple, weather.weather_fact(forecast.forecast_decode(fp.repartition(parts)))
                   .collect()))
    assert a == b


def test_upsert_and_append_twice_equal_once(spark):
    d = scale_dir("sf0.001")
    cur = read_table(spark, d, "weather_store")
    inc = weather.complete_rows(weather.weather_fact(
        forecast.forecast_decode(read_table(spark, d, "forecast_payloads")), ordered=False))
    keys = ["city", "observed_at"]
    once = merge.upsert(cur, inc, keys).drop("change")
    twice = merge.upsert(once, inc, keys).drop("change")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    status = read_table(spark, d, "status_store")
    snaps = readings.derive(distinct_readings(read_table(spark, d, "station_records"))) \
        .where("station_id IS NOT NULL").select(*readings.SNAPSHOT_COLUMNS) \
        .dropDuplicates(["station_id", "snapshot_at"])
    k = ["station_id", "snapshot_at"]
    one = merge.append_absent(status, snaps, k).drop("origin")
    two = merge.append_absent(one, snaps, k).drop("origin")
    assert one.count() == two.count()
    assert marts.live_kpis(marts.live_snapshot(status, read_table(spark, d, "station_store"))) \
        .count() == 1
