"""Station reading transforms: coercion, occupancy ties, state precedence, times, dimension."""

from __future__ import annotations

import pytest

from dockwatch.operators import readings
from tests.builders import reading, records


def test_empty_station_gives_one_dimension_row_and_state_empty(spark):
    df = records(spark, [reading(1, bikes="0", docks="10")])
    assert readings.station_dimension(df).count() == 1
    (row,) = readings.station_state(df).collect()
    assert row["availability_state"] == "empty"


@pytest.mark.parametrize("cap,bikes,docks,rent,ret,occ,state", [
    ("10", "10", "0", "true", "true", 100.0, "full"),
    ("10", "0", "0", "true", "true", 0.0, "full"),
    ("10", "0", "0", "false", "true", 0.0, "unavailable"),
    ("10", "5", "5", "true", "false", 50.0, "unavailable"),
    (None, "5", "5", "true", "true", 0.0, "healthy"),
    ("16", "1", "15", "true", "true", 6.2, "healthy"),
    ("10", "12", "0", "true", "true", 120.0, "full"),
    ("10", "3.7", "6", "true", "true", 30.0, "healthy"),
    ("10", "junk", "10", "true", "true", 0.0, "empty"),
    ("10", "-1", "11", "true", "true", -10.0, "healthy"),
    ("10", "5", "5", " TRUE ", "1", 50.0, "healthy"),
    ("10", "5", "5", None, "true", 50.0, "unavailable"),
])
def test_station_table(spark, cap, bikes, docks, rent, ret, occ, state):
    df = records(spark, [reading(1, capacity=cap, bikes=bikes, docks=docks, renting=rent,
                                 returning=ret)])
    (row,) = readings.station_snapshots(df).collect()
    assert row["occupancy_pct"] == occ
    assert row["availability_state"] == state


def test_coercion_of_loose_counts(spark):
    vals = ["7.7", "24.0", "-1", "", None, "n/a", "3"]
    df = records(spark, [reading(i, bikes=v) for i, v in enumerate(vals)])
    got = [r["available_bikes"] for r in
           readings.station_coerce_counts(df).orderBy("ingest_seq").collect()]
    assert got == [7, 24, -1, 0, 0, 0, 3]


def test_lenient_source_times(spark):
    vals = ["2026-08-15T10:00:00.123456+00:00", "2026-08-15T10:00:00Z", "1786788000", "0", "",
            None, "junk", "2026-08-15T10:00:00"]
    df = records(spark, [reading(i, source=v) for i, v in enumerate(vals)])
    got = [r["source_updated_at"] for r in
           readings.station_parse_times(df).orderBy("ingest_seq").collect()]
    assert got[0].microsecond == 123456 and got[1] is not None
    assert got[2].year == 2026
    assert got[3:] == [None, None, None, None, None]


def test_dimension_keeps_first_reading_of_latest_run(spark):
    df = records(spark, [
        reading(5, name="Old", snapshot="2025-12-04T13:00:07.250000+00:00"),
        reading(7, name="Second", snapshot="2025-12-04T14:00:07.250000+00:00"),
        reading(6, name="First", snapshot="2025-12-04T14:00:07.250000+00:00"),
        reading(8, station=None, name="No id"),
    ])
    rows = readings.station_dimension(df).collect()
    assert [(r["station_id"], r["station_name"]) for r in rows] == [("q7", "First")]


def test_snapshot_time_of_another_form_is_an_error(spark):
    from py4j.protocol import Py4JJavaError
    from pyspark.errors import PySparkException
    df = records(spark, [reading(1, snapshot="2026-08-15 10:01")])
    with pytest.raises((PySparkException, Py4JJavaError)):
        readings.station_parse_times(df).collect()
