"""Reading stored tables with declared schemas, and strict decoding of landed payloads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dockwatch.plans import catalog
from dockwatch.functions.numeric import loose_int
from dockwatch.functions.timefmt import parse_instant_lenient
from dockwatch.sources import feed_profile, forecast
from dockwatch.sources.tables import SchemaMismatch, read_checked
from tests.builders import (forecast_payload, forecast_rows, plan_text,
                            station_payload_rows)
from tests.conftest import scale_dir


# Deliberately broken payloads, made up for the test, beside valid ones.
GOOD = forecast_payload(["2025-12-04T17:00"], [4.5], [0.5], [61])


@pytest.mark.parametrize("payload,reason", [
    (GOOD, None), (GOOD.replace("[61]", "[61.0]"), None), (GOOD.replace("4.5", '"cold"'), None),
    (GOOD + " trailing", "invalid_json"), (GOOD + GOOD, "invalid_json"), (GOOD + "," + GOOD, "invalid_json"),
    (GOOD.replace("4.5", "NaN"), "invalid_json"), (GOOD.replace('"', "'"), "invalid_json"),
    ("", "invalid_json"), ("[1]", "missing_hourly"), ('{"hourly": 3}', "missing_hourly"),
    (GOOD.replace("[61]", "[61, 3]"), "unequal_arrays")])
def test_only_valid_forecasts_are_decoded(spark, payload, reason):
    at = "2025-12-04T14:00:00+00:00"
    rows = forecast_rows(spark, [(1, "Aalst", at, at, payload)])
    assert [r["reason"] for r in forecast.forecast_quarantine(rows).collect()] == ([reason] if reason else [])
    decoded = forecast.forecast_decode(rows)
    assert [r["weather_code"] for r in decoded.collect()] == ([] if reason else [61])
    assert plan_text(decoded).count("from_json") <= 2  # once in the initial plan, once in the final


def test_loose_counts_and_times(spark):
    frame = spark.createDataFrame([("7d",), ("7.7",), ("1e1",), ("NaN",)], "v string")
    assert [r[0] for r in frame.select(loose_int(F.col("v"))).collect()] == [0, 7, 10, 0]
    odd = ["2025-12-04", "2025-12", "12:30:00Z", "20260815100000", "99999999999999999999"]
    frame = spark.createDataFrame([(v,) for v in [*odd, "1764856500"]], "v string")
    found = [r[0] for r in frame.select(parse_instant_lenient(F.col("v")).cast("string")).collect()]
    assert found == [None] * 5 + ["2025-12-04 13:55:00"]


def test_stored_schema_must_match_the_declared_one(spark, tmp_path):
    # A made-up store whose capacity column is text instead of an integer.
    bad = spark.createDataFrame([("s1", "net", "City", "S", 1.0, 2.0, "10", None)],
                                "station_id string, network string, city string, "
                                "station_name string, latitude double, longitude double, "
                                "capacity string, updated_at timestamp")
    bad.write.parquet(str(tmp_path / "station_store.parquet"))
    with pytest.raises(SchemaMismatch, match="station_store"):
        read_checked(spark, str(tmp_path), "station_store")


def test_warehouse_scan_counts_rows_and_keys(spark):
    rows = {r["table_name"]: (r["row_count"], r["key_count"])
            for r in catalog.warehouse_scan(spark, scale_dir("sf0.001")).collect()}
    assert set(rows) == {"weather_store", "station_store", "status_store"}
    assert all(k <= n for n, k in rows.values())


def test_feed_profile_counts_paths_and_types_per_fetch(spark):
    """Two invented fetches, one landed twice, and one that is no JSON."""
    early, late = "2026-02-01T05:00:00+00:00", "2026-02-02T05:00:00+00:00"
    bodies = [(1, early, '{"network": {"stations": [{"x.y": 1}, {"x.y": "1"}], "Stations": null, "a": 1, "a": true}}'),
              (2, late, '{"network": {"stations": [{"x.y": 2.5}]}, "": [[0]]}'), (3, late, "{'network': 1}")]
    rows = station_payload_rows(spark, [(i, "dock", "ringcity", at, at, b) for i, at, b in [*bodies, bodies[0]]])
    got = {(r.path, r.json_type): (r.occurrences, r.fetches, r.first_seen == r.last_seen)
           for r in feed_profile.feed_schema_profile(rows).collect()}
    assert got == {("network", "object"): (2, 2, False), ("network.stations", "array"): (2, 2, False),
                   ("network.stations[]", "object"): (3, 2, False), ("network.stations[].x.y", "number"): (2, 2, False),
                   ("network.stations[].x.y", "string"): (1, 1, True), ("network.Stations", "null"): (1, 1, True),
                   ("network.a", "boolean"): (1, 1, True), ("", "array"): (1, 1, True), ("[]", "array"): (1, 1, True),
                   ("[][]", "number"): (1, 1, True)}
