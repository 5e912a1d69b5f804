"""Declared schemas of the landed payload tables, the stored warehouse tables
and the JSON payloads themselves, plus the key of every table."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L, B = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.BooleanType()
TS, NTZ, DT = T.TimestampType(), T.TimestampNTZType(), T.DateType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# ---------------------------------------------------------------- landed tables
FORECAST_SITES = struct(("city", S), ("latitude", D), ("longitude", D), ("timezone", S))
BIKE_NETWORKS = struct(("network_id", S), ("network_name", S), ("city", S), ("source", S),
                       ("country_code", S))
FORECAST_PAYLOADS = struct(("fetch_id", L), ("city", S), ("extracted_at", TS),
                           ("landed_at", TS), ("payload", S))
STATION_PAYLOADS = struct(("fetch_id", L), ("source", S), ("network_id", S),
                          ("extracted_at", TS), ("landed_at", TS), ("payload", S))
STATION_RECORDS = struct(
    ("ingest_seq", L), ("network", S), ("city", S), ("station_id", S), ("station_name", S),
    ("latitude", D), ("longitude", D), ("capacity", S), ("available_bikes", S),
    ("available_ebikes", S), ("available_docks", S), ("is_renting", S), ("is_returning", S),
    ("source_updated_at", S), ("snapshot_at", S))

# ------------------------------------------------------------- warehouse tables
WEATHER_FACT = struct(
    ("city", S), ("observed_at", NTZ), ("temperature_c", D), ("precipitation_mm", D),
    ("weather_code", I), ("is_rainy", B), ("day_of_week", S), ("hour", I),
    ("estimated_mobility_demand", D), ("extracted_at", TS))
STATION_DIM = struct(
    ("station_id", S), ("network", S), ("city", S), ("station_name", S), ("latitude", D),
    ("longitude", D), ("capacity", I), ("updated_at", TS))
STATUS_FACT = struct(
    ("station_id", S), ("network", S), ("snapshot_at", TS), ("source_updated_at", TS),
    ("available_bikes", I), ("available_ebikes", I), ("available_docks", I),
    ("is_renting", B), ("is_returning", B), ("occupancy_pct", D), ("availability_state", S))
RUN_AUDIT = struct(
    ("run_id", S), ("pipeline_name", S), ("started_at", TS), ("completed_at", TS),
    ("status", S), ("rows_loaded", I), ("source_station_count", I), ("details", S),
    ("source", S))
RAW_PAYLOAD = struct(("source", S), ("extracted_at", TS), ("payload", S))

# Schemas of the tables as they are landed or stored, by table name.
TABLES: dict[str, T.StructType] = {
    "forecast_sites": FORECAST_SITES,
    "bike_networks": BIKE_NETWORKS,
    "forecast_payloads": FORECAST_PAYLOADS,
    "station_payloads": STATION_PAYLOADS,
    "station_records": STATION_RECORDS,
    "weather_store": WEATHER_FACT,
    "station_store": STATION_DIM,
    "status_store": STATUS_FACT,
}

KEYS: dict[str, tuple[str, ...]] = {
    "weather_store": ("city", "observed_at"),
    "station_store": ("station_id",),
    "status_store": ("station_id", "snapshot_at"),
    "run_audit": ("source", "started_at"),
    "raw_payload": ("source", "extracted_at"),
}

# Columns a station reading must carry before it may be loaded.
REQUIRED_READING_COLUMNS = ("network", "city", "station_id", "station_name", "latitude",
                            "longitude", "snapshot_at")

# ------------------------------------------------------------------ JSON bodies
# Forecast body: parallel hourly arrays.
FORECAST_BODY = "hourly struct<time: array<string>, temperature_2m: array<double>, " \
                "precipitation: array<double>, weather_code: array<int>>"

# Station-feed body.  Loose fields are text on purpose: a typed parse would turn
# "3.7", "4" or a flag written as 1 into NULL.
STATION_BODY = (
    "network struct<id: string, name: string, stations: array<struct<"
    "id: string, name: string, latitude: string, longitude: string, free_bikes: string, "
    "empty_slots: string, timestamp: string, extra: struct<slots: string, ebikes: string, "
    "renting: string, returning: string, last_updated: string>>>>")
