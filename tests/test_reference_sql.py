"""Every query with reference SQL returns the same rows as that SQL over the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from dockwatch.operators import feeds_sql, marts_sql, stations_sql, weather_sql
from dockwatch.plans import catalog
from tests.compare import assert_same_rows
from tests.conftest import scale_dir

CASES = {
    "forecast_decode": weather_sql.FORECAST_DECODE,
    "forecast_quarantine": weather_sql.FORECAST_QUARANTINE,
    "forecast_union_locations": weather_sql.FORECAST_UNION_LOCATIONS,
    "weather_parse_times": weather_sql.WEATHER_PARSE_TIMES,
    "weather_rain_flag": weather_sql.WEATHER_RAIN_FLAG,
    "weather_calendar": weather_sql.WEATHER_CALENDAR,
    "weather_demand_score": weather_sql.WEATHER_DEMAND_SCORE,
    "weather_dedup_last": weather_sql.WEATHER_DEDUP_LAST,
    "weather_fact": weather_sql.WEATHER_FACT,
    "weather_upsert": weather_sql.WEATHER_UPSERT,
    "weather_etl_run": weather_sql.WEATHER_ETL_RUN,
    "forecast_revisions": weather_sql.FORECAST_REVISIONS,
    "stg_weather": weather_sql.STG_WEATHER,
    "city_daily_demand": weather_sql.CITY_DAILY_DEMAND,
    "city_demand_series": weather_sql.CITY_DEMAND_SERIES,
    "station_parse_times": stations_sql.STATION_PARSE_TIMES,
    "station_coerce_counts": stations_sql.STATION_COERCE_COUNTS,
    "station_occupancy": stations_sql.STATION_OCCUPANCY,
    "station_state": stations_sql.STATION_STATE,
    "station_snapshots": stations_sql.STATION_SNAPSHOTS,
    "station_dimension": stations_sql.STATION_DIMENSION,
    "check_min_stations": stations_sql.CHECK_MIN_STATIONS,
    "check_non_negative": stations_sql.CHECK_NON_NEGATIVE,
    "check_duplicate_keys": stations_sql.CHECK_DUPLICATE_KEYS,
    "check_freshness": stations_sql.CHECK_FRESHNESS,
    "quality_summary": stations_sql.QUALITY_SUMMARY,
    "quality_gate": stations_sql.QUALITY_GATE,
    "gate_quarantine": stations_sql.GATE_QUARANTINE,
    "network_gate_pass_rate": stations_sql.NETWORK_GATE_PASS_RATE,
    "check_not_null": stations_sql.CHECK_NOT_NULL,
    "check_foreign_key": stations_sql.CHECK_FOREIGN_KEY,
    "stale_source_stations": stations_sql.STALE_SOURCE_STATIONS,
    "station_attribute_changes": stations_sql.STATION_ATTRIBUTE_CHANGES,
    "snapshot_append": stations_sql.SNAPSHOT_APPEND,
    "station_dim_upsert": stations_sql.STATION_DIM_UPSERT,
    "stg_station_status": marts_sql.STG_STATION_STATUS,
    "station_latest_status": marts_sql.STATION_LATEST_STATUS,
    "station_history": marts_sql.STATION_HISTORY,
    "live_snapshot": marts_sql.LIVE_SNAPSHOT,
    "live_kpis": marts_sql.LIVE_KPIS,
    "live_map_points": marts_sql.LIVE_MAP_POINTS,
    "lowest_availability": marts_sql.LOWEST_AVAILABILITY,
    "live_snapshot_by_network": marts_sql.LIVE_SNAPSHOT_BY_NETWORK,
    "live_bikes_rollup": marts_sql.LIVE_BIKES_ROLLUP,
    "repeatedly_empty": marts_sql.REPEATEDLY_EMPTY,
    "station_hourly_profile": marts_sql.STATION_HOURLY_PROFILE,
    "station_state_transitions": marts_sql.STATION_STATE_TRANSITIONS,
    "station_empty_streaks": marts_sql.STATION_EMPTY_STREAKS,
    "station_turnover": marts_sql.STATION_TURNOVER,
    "station_anomaly_alerts": marts_sql.STATION_ANOMALY_ALERTS,
    "network_daily_availability": marts_sql.NETWORK_DAILY_AVAILABILITY,
    "ebike_share_daily": marts_sql.EBIKE_SHARE_DAILY,
    "capacity_drift": marts_sql.CAPACITY_DRIFT,
    "rain_vs_availability": marts_sql.RAIN_VS_AVAILABILITY,
    "station_neighbors": marts_sql.STATION_NEIGHBORS,
    "late_landings": marts_sql.LATE_LANDINGS,
    "warehouse_scan": marts_sql.WAREHOUSE_SCAN,
    "station_decode": feeds_sql.STATION_DECODE,
    "feed_metadata": feeds_sql.FEED_METADATA,
    "feed_gate_report": feeds_sql.FEED_GATE_REPORT,
    "station_etl_run": feeds_sql.STATION_ETL_RUN,
    "incremental_ingest": feeds_sql.INCREMENTAL_INGEST,
    "payload_replay": feeds_sql.PAYLOAD_REPLAY,
    "payload_archive": feeds_sql.PAYLOAD_ARCHIVE,
    "hourly_etl_run": feeds_sql.HOURLY_ETL_RUN,
    "pipeline_run": feeds_sql.PIPELINE_RUN,
    "check_non_empty": feeds_sql.CHECK_NON_EMPTY,
    "marts_build": feeds_sql.MARTS_BUILD,
    "marts_materialize": feeds_sql.MARTS_MATERIALIZE,
    "gate_report_stream": feeds_sql.GATE_REPORT_STREAM,
    "forecast_stream_latest": feeds_sql.FORECAST_STREAM_LATEST,
    "live_status_stream": feeds_sql.LIVE_STATUS_STREAM,
    "empty_counts_stream": feeds_sql.EMPTY_COUNTS_STREAM,
    "station_attribute_history": stations_sql.STATION_ATTRIBUTE_HISTORY,
    "forecast_backtest": marts_sql.FORECAST_BACKTEST,
    "network_weekly_trend": marts_sql.NETWORK_WEEKLY_TREND,
    "station_payload_quarantine": feeds_sql.STATION_PAYLOAD_QUARANTINE,
    "collection_gaps": feeds_sql.COLLECTION_GAPS,
    "demand_signal_check": feeds_sql.DEMAND_SIGNAL_CHECK,
    "forecast_lead_accuracy": weather_sql.FORECAST_LEAD_ACCURACY,
    "quarantine_repair": stations_sql.QUARANTINE_REPAIR,
    "run_by_run_backfill": feeds_sql.RUN_BY_RUN_BACKFILL,
}

# Keys registered under a second name run the same catalog function.
ALIASES = {"pipeline_run": "hourly_etl_run", "marts_materialize": "marts_build"}

ORDERED = {"city_demand_series", "lowest_availability"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, duck_sf001, name):
    run = getattr(catalog, ALIASES.get(name, name))
    df = run(spark, scale_dir(os.environ.get("REFERENCE_SCALE", "sf0.01")))
    assert_same_rows(df, duck_sf001.sql(CASES[name]), ordered=name in ORDERED)
