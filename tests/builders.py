"""Small hand-built inputs for the unit tests."""

from __future__ import annotations

import contextlib
import io
import json
from datetime import datetime, timezone

from dockwatch import schemas

UTC = timezone.utc


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text).astimezone(UTC)


def forecast_payload(times, temps, precs, codes) -> str:
    return json.dumps({"latitude": 51.05, "longitude": 3.72, "timezone": "Europe/Brussels",
                       "hourly": {"time": times, "temperature_2m": temps,
                                  "precipitation": precs, "weather_code": codes}})


def forecast_rows(spark, rows):
    """rows: (fetch_id, city, extracted_at, landed_at, payload)."""
    return spark.createDataFrame(
        [(f, c, ts(e), ts(l), p) for f, c, e, l, p in rows], schemas.FORECAST_PAYLOADS)


def decoded_rows(spark, rows):
    """rows: (fetch_id, position, city, observed_at, temp, precip, code, extracted, landed)."""
    return spark.createDataFrame(
        [(f, p, c, o, t, pr, w, ts(e), ts(l)) for f, p, c, o, t, pr, w, e, l in rows],
        "fetch_id bigint, position int, city string, observed_at string, temperature_c double, "
        "precipitation_mm double, weather_code int, extracted_at timestamp, landed_at timestamp")


RUN = "2025-12-04T14:00:07.250000+00:00"


def reading(seq, station="q7", *, network="ringcity", city="Aalst", name="Wharf Lane", lat=51.31,
            lon=3.77, capacity="24", bikes="9", ebikes="4", docks="15", renting="1", returning="1",
            source="1764856500", snapshot=RUN):
    """An invented reading: 24 docks, 9 bikes, last updated 5.1 minutes before the run."""
    return (seq, network, city, station, name, lat, lon, capacity, bikes, ebikes, docks,
            renting, returning, source, snapshot)


def records(spark, rows):
    return spark.createDataFrame(rows, schemas.STATION_RECORDS)


def run_of(n, snapshot=RUN, network="ringcity", start=0, **kw):
    """``n`` readings of distinct stations in one run."""
    return [reading(start + i, f"s{start + i:04d}", network=network, snapshot=snapshot,
                    bikes="5", docks="5", **kw) for i in range(n)]


def station_payload(stations, name="Ring City", include_list=True) -> str:
    net = {"id": "ringcity", "name": name}
    if include_list:
        net["stations"] = stations
    return json.dumps({"network": net})


def feed_station(i, **over):
    s = {"id": f"s{i:04d}", "name": f"Station {i}", "latitude": 50.8 + i * 1e-4,
         "longitude": 4.3, "free_bikes": 5, "empty_slots": 5,
         "timestamp": "2026-08-15T10:00:00Z",
         "extra": {"slots": 10, "ebikes": 1, "renting": True, "returning": True,
                   "last_updated": "2026-08-15T10:00:00Z"}}
    s.update(over)
    return s


def station_payload_rows(spark, rows):
    """rows: (fetch_id, source, network_id, extracted_at, landed_at, payload)."""
    return spark.createDataFrame([(f, s, n, ts(e), ts(l), p) for f, s, n, e, l, p in rows],
                                 schemas.STATION_PAYLOADS)


def networks(spark):
    return spark.createDataFrame([("ringcity", "Ring City", "Brussels", "dockfeed_ringcity", "BE")],
                                 schemas.BIKE_NETWORKS)


def plan_text(df) -> str:
    """The formatted physical plan of ``df``, as ``explain`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()
