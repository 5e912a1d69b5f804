"""Weather transforms: dedup order, rain flag, calendar and the demand score."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from dockwatch.operators import weather
from dockwatch.sources import forecast
from tests.builders import decoded_rows, forecast_payload, forecast_rows


def test_fact_keeps_the_newest_landing_of_each_hour(spark):
    """A wet winter evening fetched three times, and a dry night hour fetched once."""
    evening, night = "2025-12-04T17:00", "2025-12-05T03:00"
    rows = decoded_rows(spark, [
        (31, 17, "Aalst", evening, 4.5, 0.0, 3, "2025-12-03T21:10:00+00:00", "2025-12-03T21:11:00+00:00"),
        (33, 17, "Aalst", evening, 3.25, 2.5, 63, "2025-12-04T09:10:00+00:00", "2025-12-04T09:12:00+00:00"),
        (32, 17, "Aalst", evening, 5.0, 0.5, 51, "2025-12-04T03:10:00+00:00", "2025-12-04T03:11:00+00:00"),
        (33, 27, "Aalst", night, -1.5, 0.0, 0, "2025-12-04T09:10:00+00:00", "2025-12-04T09:12:00+00:00")])
    found = {r["hour"]: (r["temperature_c"], r["is_rainy"], r["day_of_week"],
                         r["estimated_mobility_demand"]) for r in weather.weather_fact(rows).collect()}
    assert found == {17: (3.25, True, "Thursday", 90.0), 3: (-1.5, False, "Friday", 100.0)}


def test_clock_change_and_a_straggler_leave_one_row_per_hour(spark):
    """The hour that an autumn night repeats, a fetch that landed a day late, and a city in capitals."""
    repeated, morning = "2025-10-26T02:00", "2025-10-26T05:00"
    rows = decoded_rows(spark, [
        (70, 2, "Huy", repeated, 9.5, 0.0, 2, "2025-10-25T19:58:00+00:00", "2025-10-25T20:00:00+00:00"),
        (70, 3, "Huy", repeated, 8.75, 0.0, 2, "2025-10-25T19:58:00+00:00", "2025-10-25T20:00:00+00:00"),
        (71, 6, "Huy", morning, 7.0, 1.5, 61, "2025-10-26T01:58:00+00:00", "2025-10-26T02:00:00+00:00"),
        (64, 30, "Huy", morning, 11.25, 0.0, 0, "2025-10-24T22:58:00+00:00", "2025-10-27T11:30:00+00:00"),
        (71, 6, "HUY", morning, 6.0, 1.5, 61, "2025-10-26T01:58:00+00:00", "2025-10-26T02:00:00+00:00")])
    found = {(r["city"], r["observed_at"].hour): (r["fetch_id"], r["temperature_c"])
             for r in weather.weather_dedup_last(rows).collect()}
    assert found == {("Huy", 2): (70, 8.75), ("Huy", 5): (64, 11.25), ("HUY", 5): (71, 6.0)}


@pytest.mark.parametrize("hour,mm,rainy,demand", [
    (6, 0.0, False, 100.0), (7, 0.0, False, 120.0), (18, 0.0, False, 120.0),
    (19, 0.0, False, 100.0), (12, 0.125, True, 98.0), (12, 0.375, True, 96.0),
    (12, 10.0, True, 45.0), (17, 10.0, True, 65.0), (12, -1.0, False, 112.0),
    (12, None, False, None),
])
def test_demand_table(spark, hour, mm, rainy, demand):
    rows = decoded_rows(spark, [(1, 0, "Ghent", f"2026-08-14T{hour:02d}:00", 15.0, mm, 1,
                                 "2026-08-14T06:00:00+00:00", "2026-08-14T06:01:00+00:00")])
    (row,) = weather.weather_fact(rows).collect()
    assert row["is_rainy"] is rainy
    assert row["estimated_mobility_demand"] == demand


def test_repeated_autumn_hour_collapses_and_spring_is_not_shifted(spark):
    rows = decoded_rows(spark, [
        (1, 2, "Ghent", "2025-10-26T02:00", 1.0, 0.0, 1, "2025-10-25T06:00:00+00:00",
         "2025-10-25T06:01:00+00:00"),
        (1, 3, "Ghent", "2025-10-26T02:00", 2.0, 0.0, 1, "2025-10-25T06:00:00+00:00",
         "2025-10-25T06:01:00+00:00"),
        (1, 4, "Ghent", "2026-03-29T02:00", 3.0, 0.0, 1, "2025-10-25T06:00:00+00:00",
         "2025-10-25T06:01:00+00:00")])
    out = {str(r["observed_at"]): r for r in weather.weather_fact(rows).collect()}
    assert out["2025-10-26 02:00:00"]["temperature_c"] == 2.0
    assert out["2026-03-29 02:00:00"]["hour"] == 2
    assert out["2026-03-29 02:00:00"]["day_of_week"] == "Sunday"


def test_bad_hour_text_is_an_error(spark):
    rows = decoded_rows(spark, [(1, 0, "Ghent", "2026-08-14 08:00", 1.0, 0.0, 1,
                                 "2026-08-14T06:00:00+00:00", "2026-08-14T06:01:00+00:00")])
    with pytest.raises((PySparkException, Py4JJavaError)):
        weather.weather_parse_times(rows).collect()


def test_decode_quarantines_ragged_invalid_and_missing(spark):
    good = forecast_payload(["2026-08-14T00:00", "2026-08-14T01:00"], [1.0, None],
                            [0.0, 0.5], [1, 61])
    ragged = forecast_payload(["2026-08-14T00:00", "2026-08-14T01:00"], [1.0], [0.0, 0.5], [1, 61])
    rows = forecast_rows(spark, [
        (1, "Ghent", "2026-08-14T00:00:00+00:00", "2026-08-14T00:01:00+00:00", good),
        (1, "Ghent", "2026-08-14T00:00:00+00:00", "2026-08-14T00:01:00+00:00", good),
        (2, "Ghent", "2026-08-14T00:00:00+00:00", "2026-08-14T00:01:00+00:00", ragged),
        (3, "Ghent", "2026-08-14T00:00:00+00:00", "2026-08-14T00:01:00+00:00", good[:40]),
        (4, "Ghent", "2026-08-14T00:00:00+00:00", "2026-08-14T00:01:00+00:00",
         '{"error": true, "reason": "made up for the test"}'),
    ])
    dec = forecast.forecast_decode(rows).orderBy("position").collect()
    assert [(r["fetch_id"], r["position"], r["temperature_c"]) for r in dec] == \
        [(1, 0, 1.0), (1, 1, None)]
    q = {r["fetch_id"]: r["reason"] for r in forecast.forecast_quarantine(rows).collect()}
    assert q == {2: "unequal_arrays", 3: "invalid_json", 4: "missing_hourly"}
