"""Reference SQL (DuckDB dialect) stating what the station-feed queries, the station and
hourly jobs, replay, archive, marts build and the streaming jobs return."""

from dockwatch.operators import marts_sql, stations_sql, weather_sql

# Distinct fetches, whether each is readable, and one loose reading per listed station.
_DECODED = """
WITH fetches AS (
  SELECT * FROM station_payloads QUALIFY row_number() OVER (PARTITION BY fetch_id) = 1
), meta AS (
  SELECT *,
    CASE WHEN json_valid(payload) THEN coalesce(json_type(payload, '$.network.stations') = 'ARRAY',
                                                false) ELSE false END AS readable,
    CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.network.name') END AS nm
  FROM fetches
), lists AS (
  SELECT fetch_id, network_id, extracted_at, json_extract(payload, '$.network.stations[*]') AS lst
  FROM meta WHERE readable
), elems AS (
  SELECT fetch_id, network_id, extracted_at, unnest(lst) AS s,
         CAST(generate_subscripts(lst, 1) - 1 AS INTEGER) AS position
  FROM lists
), decoded AS (
  SELECT e.fetch_id, e.position, e.network_id AS network, n.city,
    json_extract_string(s, '$.id') AS station_id, json_extract_string(s, '$.name') AS station_name,
    CAST(json_extract_string(s, '$.latitude') AS DOUBLE) AS latitude,
    CAST(json_extract_string(s, '$.longitude') AS DOUBLE) AS longitude,
    json_extract_string(s, '$.extra.slots') AS capacity,
    json_extract_string(s, '$.free_bikes') AS available_bikes,
    json_extract_string(s, '$.extra.ebikes') AS available_ebikes,
    json_extract_string(s, '$.empty_slots') AS available_docks,
    json_extract_string(s, '$.extra.renting') AS is_renting,
    json_extract_string(s, '$.extra.returning') AS is_returning,
    CASE WHEN json_extract_string(s, '$.extra.last_updated') IS NULL
           OR trim(json_extract_string(s, '$.extra.last_updated')) IN ('', '0')
         THEN json_extract_string(s, '$.timestamp')
         ELSE json_extract_string(s, '$.extra.last_updated') END AS source_updated_at,
    e.extracted_at AS snapshot_at
  FROM elems e LEFT JOIN bike_networks n ON e.network_id = n.network_id
), typed AS (
  SELECT fetch_id, position, network, city, station_id, station_name, latitude, longitude,
    snapshot_at,
    CASE WHEN regexp_full_match(trim(source_updated_at), '[0-9]+')
           THEN CASE WHEN try_cast(trim(source_updated_at) AS BIGINT) > 0
                     THEN to_timestamp(try_cast(trim(source_updated_at) AS BIGINT)) END
         WHEN regexp_matches(trim(source_updated_at), '(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)$')
           THEN try_cast(trim(source_updated_at) AS TIMESTAMPTZ)
    END AS source_updated_at,
    coalesce(try_cast(trunc(try_cast(capacity AS DOUBLE)) AS INTEGER), 0) AS capacity,
    coalesce(try_cast(trunc(try_cast(available_bikes AS DOUBLE)) AS INTEGER), 0) AS available_bikes,
    coalesce(try_cast(trunc(try_cast(available_ebikes AS DOUBLE)) AS INTEGER), 0) AS available_ebikes,
    coalesce(try_cast(trunc(try_cast(available_docks AS DOUBLE)) AS INTEGER), 0) AS available_docks,
    coalesce(lower(trim(is_renting)) IN ('true', '1'), false) AS is_renting,
    coalesce(lower(trim(is_returning)) IN ('true', '1'), false) AS is_returning
  FROM decoded
), snaps AS (
  SELECT *,
    CASE WHEN capacity = 0 THEN 0.0 ELSE round_even(available_bikes / capacity * 100, 1) END
      AS occupancy_pct,
    CASE WHEN NOT (is_renting AND is_returning) THEN 'unavailable'
         WHEN available_docks = 0 THEN 'full'
         WHEN available_bikes = 0 THEN 'empty' ELSE 'healthy' END AS availability_state
  FROM typed
)"""

STATION_DECODE = _DECODED + "\nSELECT * FROM decoded"

FEED_METADATA = _DECODED + """
SELECT fetch_id, source, network_id, extracted_at, coalesce(nm, network_id) AS network_name,
       CASE WHEN readable THEN CAST(json_array_length(payload, '$.network.stations') AS INTEGER)
       END AS station_count, payload
FROM meta"""

# Gate per fetch; ``required`` adds the rejection of NULL ids, names or coordinates.
_GATE = """, stats AS (
  SELECT fetch_id, count(*) AS stations,
    count(*) FILTER (WHERE least(available_bikes, available_ebikes, available_docks,
                                 occupancy_pct) < 0) AS negative_readings,
    count(*) - count(DISTINCT station_id)
      - CASE WHEN count(*) FILTER (WHERE station_id IS NULL) > 0 THEN 1 ELSE 0 END
      AS duplicate_readings,
    count(*) FILTER (WHERE station_id IS NULL OR station_name IS NULL OR latitude IS NULL
                       OR longitude IS NULL) AS missing_required,
    count(*) FILTER (WHERE available_bikes = 0) AS empty_stations,
    count(*) FILTER (WHERE available_docks = 0) AS full_stations,
    round_even(sum(round(occupancy_pct * 10)) / count(*), 0) / 10 AS avg_occupancy_pct
  FROM snaps GROUP BY fetch_id
), gate AS (
  SELECT m.fetch_id, m.source, m.network_id, m.extracted_at, m.landed_at, m.payload,
    CASE WHEN m.readable THEN CAST(json_array_length(m.payload, '$.network.stations') AS INTEGER)
    END AS station_count,
    coalesce(s.stations, 0) AS stations, s.empty_stations, s.full_stations, s.avg_occupancy_pct,
    CASE WHEN NOT m.readable THEN 'Unreadable station payload.'
         WHEN coalesce(s.stations, 0) < 100
           THEN 'Expected at least 100 stations; received ' || coalesce(s.stations, 0) || '.'
         WHEN s.negative_readings > 0 THEN 'Station availability cannot be negative.'
         WHEN s.duplicate_readings > 0 THEN 'Duplicate station snapshots detected.'
         {required}
    END AS message
  FROM meta m LEFT JOIN stats s ON m.fetch_id = s.fetch_id
)"""
_REQUIRED = "WHEN s.missing_required > 0 THEN 'Station readings are missing required values.'"

FEED_GATE_REPORT = _DECODED + _GATE.format(required="") + """
SELECT fetch_id, network_id, extracted_at, station_count, message IS NULL AS passed, message
FROM gate"""

_LOAD = _DECODED + _GATE.format(required=_REQUIRED) + """, accepted AS (
  SELECT station_id, network, snapshot_at, source_updated_at, available_bikes, available_ebikes,
         available_docks, is_renting, is_returning, occupancy_pct, availability_state
  FROM snaps WHERE fetch_id IN (SELECT fetch_id FROM gate WHERE message IS NULL)
)"""

STATION_ETL_RUN = _LOAD + """
SELECT * FROM status_store
UNION ALL
SELECT * FROM accepted a
WHERE NOT EXISTS (SELECT 1 FROM status_store s WHERE s.station_id = a.station_id
                    AND s.snapshot_at = a.snapshot_at)"""

INCREMENTAL_INGEST = STATION_ETL_RUN

PAYLOAD_REPLAY = _LOAD + "\nSELECT * FROM accepted"

PAYLOAD_ARCHIVE = _LOAD + """
SELECT source, extracted_at, arg_min(payload, (landed_at, fetch_id)) AS payload
FROM gate WHERE message IS NULL GROUP BY source, extracted_at"""

HOURLY_ETL_RUN = f"""
WITH w AS (SELECT count(*) AS weather_rows FROM ({weather_sql.WEATHER_UPSERT}) u
           WHERE change <> 'kept'),
     s AS (SELECT count(*) AS snapshot_rows FROM ({_LOAD} SELECT * FROM accepted) a)
SELECT weather_rows, snapshot_rows, weather_rows + snapshot_rows AS total_rows FROM w, s"""

PIPELINE_RUN = HOURLY_ETL_RUN

CHECK_NON_EMPTY = f"""
WITH w AS (SELECT count(*) AS records FROM ({weather_sql.FORECAST_DECODE}) d),
     s AS (SELECT count(DISTINCT ingest_seq) AS records FROM station_records)
SELECT 'weather' AS feed, records, records > 0 AS passed,
       CASE WHEN records = 0 THEN 'No weather records were extracted.' END AS message FROM w
UNION ALL
SELECT 'stations', records, records > 0,
       CASE WHEN records = 0 THEN 'No bike-share station records were extracted.' END FROM s"""

MARTS_BUILD = f"""
SELECT 'mart_city_daily_demand' AS mart, count(*) AS row_count
FROM ({weather_sql.CITY_DAILY_DEMAND}) a
UNION ALL
SELECT 'mart_station_latest_status', count(*) FROM ({marts_sql.STATION_LATEST_STATUS}) b"""

MARTS_MATERIALIZE = MARTS_BUILD

GATE_REPORT_STREAM = stations_sql.QUALITY_GATE

FORECAST_STREAM_LATEST = weather_sql.WEATHER_FACT

LIVE_STATUS_STREAM = stations_sql._SNAPSHOTS + """
SELECT station_id, network, snapshot_at, available_bikes, available_docks, occupancy_pct,
       availability_state, ingest_seq
FROM snaps WHERE station_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY snapshot_at DESC, ingest_seq) = 1"""

EMPTY_COUNTS_STREAM = stations_sql._SNAPSHOTS + """
SELECT network, date_trunc('hour', snapshot_at) AS window_start, count(*) AS readings,
       count(*) FILTER (WHERE available_bikes = 0) AS empty_readings,
       count(*) FILTER (WHERE availability_state = 'unavailable') AS unavailable_readings
FROM snaps GROUP BY 1, 2"""

RUN_BY_RUN_BACKFILL = stations_sql._SNAPSHOTS + stations_sql._RUNS + """, runs_ok AS (
  SELECT network, snapshot_at FROM gate WHERE message IS NULL
), acc AS (
  SELECT s.* FROM snaps s JOIN runs_ok r ON s.network = r.network AND s.snapshot_at = r.snapshot_at
), first_station AS (
  SELECT station_id, arg_min(network, (snapshot_at, network)) AS network,
         min(snapshot_at) AS snapshot_at
  FROM acc WHERE station_id IS NOT NULL GROUP BY station_id
), new_st AS (
  SELECT network, snapshot_at, count(*) AS new_stations FROM first_station
  WHERE station_id NOT IN (SELECT station_id FROM station_store) GROUP BY 1, 2
), first_complete AS (
  SELECT station_id, arg_min(network, (snapshot_at, network)) AS network,
         min(snapshot_at) AS snapshot_at
  FROM acc WHERE station_id IS NOT NULL AND station_name IS NOT NULL AND latitude IS NOT NULL
             AND longitude IS NOT NULL
  GROUP BY station_id
), grown AS (
  SELECT network, snapshot_at, count(*) AS dim_growth FROM first_complete
  WHERE station_id NOT IN (SELECT station_id FROM station_store) GROUP BY 1, 2
), first_key AS (
  SELECT station_id, snapshot_at, min(network) AS network FROM acc
  WHERE station_id IS NOT NULL GROUP BY 1, 2
), app AS (
  SELECT network, snapshot_at, count(*) AS appended_snapshots FROM first_key k
  WHERE NOT EXISTS (SELECT 1 FROM status_store s WHERE s.station_id = k.station_id
                      AND s.snapshot_at = k.snapshot_at)
  GROUP BY 1, 2
), per_run AS (
  SELECT r.network, r.snapshot_at, coalesce(n.new_stations, 0) AS new_stations,
         coalesce(g.dim_growth, 0) AS dim_growth,
         coalesce(a.appended_snapshots, 0) AS appended_snapshots
  FROM runs_ok r LEFT JOIN new_st n ON r.network = n.network AND r.snapshot_at = n.snapshot_at
                 LEFT JOIN grown g ON r.network = g.network AND r.snapshot_at = g.snapshot_at
                 LEFT JOIN app a ON r.network = a.network AND r.snapshot_at = a.snapshot_at
)
SELECT network, snapshot_at, new_stations, appended_snapshots,
       CAST((SELECT count(*) FROM station_store)
         + sum(dim_growth) OVER (ORDER BY snapshot_at, network
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS BIGINT) AS stations_total
FROM per_run"""

STATION_PAYLOAD_QUARANTINE = _DECODED + """
SELECT fetch_id, source, network_id, extracted_at,
       CASE WHEN json_valid(payload) THEN 'missing_stations' ELSE 'invalid_json' END AS reason
FROM meta WHERE NOT readable"""

COLLECTION_GAPS = _DECODED + _GATE.format(required=_REQUIRED) + """, covered AS (
  SELECT DISTINCT network, date_trunc('hour', snapshot_at) AS hour FROM status_store
), following AS (
  SELECT network, hour + INTERVAL 1 HOUR AS gap_start,
         coalesce(lead(hour) OVER (PARTITION BY network ORDER BY hour),
                  (SELECT max(hour) + INTERVAL 1 HOUR FROM covered)) AS gap_end
  FROM covered
)
SELECT f.network, gap_start, gap_end, CAST(epoch(gap_end - gap_start) / 3600 AS BIGINT) AS missing_hours,
       count(g.fetch_id) AS landed_fetches,
       count(g.fetch_id) FILTER (WHERE g.message IS NULL) AS loadable_fetches
FROM following f LEFT JOIN gate g ON g.network_id = f.network AND g.extracted_at >= gap_start
                                 AND g.extracted_at < gap_end
WHERE gap_start < gap_end GROUP BY ALL"""

DEMAND_SIGNAL_CHECK = f"""
WITH runs AS (
  SELECT network, snapshot_at, avg(available_bikes) AS docked FROM status_store GROUP BY 1, 2
), matched AS (
  SELECT r.network, docked, estimated_mobility_demand AS demand, precipitation_mm AS rain
  FROM runs r JOIN bike_networks n ON n.network_id = r.network
  JOIN ({weather_sql.WEATHER_ETL_RUN}) w ON w.city = n.city
   AND w.observed_at = date_trunc('hour', r.snapshot_at AT TIME ZONE 'Europe/Brussels')
)
SELECT network, count(*) AS runs,
  CASE WHEN min(docked) < max(docked) AND min(demand) < max(demand) THEN corr(docked, demand) END
    AS demand_correlation,
  CASE WHEN min(docked) < max(docked) AND min(rain) < max(rain) THEN corr(docked, rain) END
    AS rain_correlation
FROM matched GROUP BY network"""
