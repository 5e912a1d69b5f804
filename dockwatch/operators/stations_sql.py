"""Reference SQL (DuckDB dialect) stating what the station-reading queries, checks and
merges return, over the tables registered as views under their own names."""

# Distinct readings and every derived column of a reading.
_SNAPSHOTS = """
WITH readings AS (
  SELECT * FROM station_records QUALIFY row_number() OVER (PARTITION BY ingest_seq) = 1
), typed AS (
  SELECT ingest_seq, network, city, station_id, station_name, latitude, longitude,
    CAST(snapshot_at AS TIMESTAMPTZ) AS snapshot_at,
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
  FROM readings
), snaps AS (
  SELECT *,
    CASE WHEN capacity = 0 THEN 0.0 ELSE round_even(available_bikes / capacity * 100, 1) END
      AS occupancy_pct,
    CASE WHEN NOT (is_renting AND is_returning) THEN 'unavailable'
         WHEN available_docks = 0 THEN 'full'
         WHEN available_bikes = 0 THEN 'empty' ELSE 'healthy' END AS availability_state
  FROM typed
)"""

STATION_PARSE_TIMES = _SNAPSHOTS + "\nSELECT ingest_seq, snapshot_at, source_updated_at FROM snaps"

STATION_COERCE_COUNTS = _SNAPSHOTS + """
SELECT ingest_seq, capacity, available_bikes, available_ebikes, available_docks FROM snaps"""

STATION_OCCUPANCY = _SNAPSHOTS + """
SELECT ingest_seq, available_bikes, capacity, occupancy_pct FROM snaps"""

STATION_STATE = _SNAPSHOTS + """
SELECT ingest_seq, is_renting, is_returning, available_bikes, available_docks, availability_state
FROM snaps"""

STATION_SNAPSHOTS = _SNAPSHOTS + """
SELECT ingest_seq, station_id, network, snapshot_at, source_updated_at, available_bikes,
       available_ebikes, available_docks, is_renting, is_returning, occupancy_pct, availability_state
FROM snaps"""

_DIMENSION = """, dim AS (
  SELECT station_id, network, city, station_name, latitude, longitude, capacity FROM snaps
  WHERE station_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY snapshot_at DESC, ingest_seq) = 1
)"""

STATION_DIMENSION = _SNAPSHOTS + _DIMENSION + "\nSELECT * FROM dim"

# Per run: every count behind the checks.
_RUNS = """, runs AS (
  SELECT network, snapshot_at, count(*) AS stations,
    count(*) FILTER (WHERE least(available_bikes, available_ebikes, available_docks,
                                 occupancy_pct) < 0) AS negative_readings,
    count(*) - count(DISTINCT station_id)
      - CASE WHEN count(*) FILTER (WHERE station_id IS NULL) > 0 THEN 1 ELSE 0 END
      AS duplicate_readings,
    count(*) FILTER (WHERE available_bikes = 0) AS empty_stations,
    count(*) FILTER (WHERE available_docks = 0) AS full_stations,
    round_even(sum(round(occupancy_pct * 10)) / count(*), 0) / 10 AS avg_occupancy_pct,
    max(source_updated_at) AS newest_source_at
  FROM snaps GROUP BY network, snapshot_at
), gate AS (
  SELECT *, CASE
      WHEN stations < 100 THEN 'Expected at least 100 stations; received ' || stations || '.'
      WHEN negative_readings > 0 THEN 'Station availability cannot be negative.'
      WHEN duplicate_readings > 0 THEN 'Duplicate station snapshots detected.'
    END AS message
  FROM runs
)"""

CHECK_MIN_STATIONS = _SNAPSHOTS + _RUNS + """
SELECT network, snapshot_at, stations, stations >= 100 AS passed,
       CASE WHEN stations < 100
            THEN 'Expected at least 100 stations; received ' || stations || '.' END AS message
FROM runs"""

CHECK_NON_NEGATIVE = _SNAPSHOTS + _RUNS + """
SELECT network, snapshot_at, negative_readings, negative_readings = 0 AS passed,
       CASE WHEN negative_readings > 0 THEN 'Station availability cannot be negative.' END AS message
FROM runs"""

CHECK_DUPLICATE_KEYS = _SNAPSHOTS + _RUNS + """
SELECT network, snapshot_at, duplicate_readings, duplicate_readings = 0 AS passed,
       CASE WHEN duplicate_readings > 0 THEN 'Duplicate station snapshots detected.' END AS message
FROM runs"""

CHECK_FRESHNESS = _SNAPSHOTS + _RUNS + """, aged AS (
  SELECT network, snapshot_at, newest_source_at,
         (epoch_us(snapshot_at) - epoch_us(newest_source_at)) / 60000000.0 AS age_minutes
  FROM runs
)
SELECT network, snapshot_at, newest_source_at, age_minutes,
       coalesce(NOT age_minutes > 180, true) AS passed,
       CASE WHEN age_minutes > 180 THEN 'Bike-share source is stale ('
            || CAST(round_even(age_minutes, 0) AS BIGINT) || ' minutes old).' END AS message
FROM aged"""

QUALITY_SUMMARY = _SNAPSHOTS + _RUNS + """
SELECT network, snapshot_at, stations, empty_stations, full_stations, avg_occupancy_pct FROM runs"""

QUALITY_GATE = _SNAPSHOTS + _RUNS + """
SELECT network, snapshot_at, stations, message IS NULL AS passed, message,
       CASE WHEN message IS NULL THEN empty_stations END AS empty_stations,
       CASE WHEN message IS NULL THEN full_stations END AS full_stations,
       CASE WHEN message IS NULL THEN avg_occupancy_pct END AS avg_occupancy_pct
FROM gate"""

GATE_QUARANTINE = _SNAPSHOTS + _RUNS + """
SELECT s.ingest_seq, s.network, s.snapshot_at, s.station_id, g.message AS reason
FROM snaps s JOIN gate g ON s.network = g.network AND s.snapshot_at = g.snapshot_at
WHERE g.message IS NOT NULL"""

NETWORK_GATE_PASS_RATE = _SNAPSHOTS + _RUNS + """
SELECT network, count(*) AS runs, count(*) FILTER (WHERE message IS NULL) AS accepted,
       count(*) FILTER (WHERE message LIKE 'Expected at least%') AS rejected_min_stations,
       count(*) FILTER (WHERE message = 'Station availability cannot be negative.') AS rejected_negative,
       count(*) FILTER (WHERE message = 'Duplicate station snapshots detected.') AS rejected_duplicates,
       count(*) FILTER (WHERE message IS NULL) / count(*) AS pass_rate
FROM gate GROUP BY network"""

CHECK_NOT_NULL = _SNAPSHOTS + """
SELECT column_name, null_readings, null_readings = 0 AS passed FROM (
  SELECT count(*) FILTER (WHERE network IS NULL) AS network,
         count(*) FILTER (WHERE city IS NULL) AS city,
         count(*) FILTER (WHERE station_id IS NULL) AS station_id,
         count(*) FILTER (WHERE station_name IS NULL) AS station_name,
         count(*) FILTER (WHERE latitude IS NULL) AS latitude,
         count(*) FILTER (WHERE longitude IS NULL) AS longitude,
         count(*) FILTER (WHERE snapshot_at IS NULL) AS snapshot_at
  FROM readings
) UNPIVOT (null_readings FOR column_name IN (network, city, station_id, station_name, latitude,
                                             longitude, snapshot_at))"""

CHECK_FOREIGN_KEY = _SNAPSHOTS + """
SELECT station_id, count(*) AS readings, min(snapshot_at) AS first_snapshot_at FROM snaps
WHERE station_id IS NOT NULL AND station_id NOT IN (SELECT station_id FROM station_store)
GROUP BY station_id"""

STALE_SOURCE_STATIONS = _SNAPSHOTS + """, lagged AS (
  SELECT station_id, (epoch_us(snapshot_at) - epoch_us(source_updated_at)) / 60000000.0 AS lag
  FROM snaps WHERE station_id IS NOT NULL AND source_updated_at IS NOT NULL
)
SELECT station_id, count(*) FILTER (WHERE lag > 180) AS stale_readings, count(*) AS readings,
       max(lag) AS max_lag_minutes
FROM lagged GROUP BY station_id HAVING count(*) FILTER (WHERE lag > 180) > 0"""

STATION_ATTRIBUTE_CHANGES = _SNAPSHOTS + _DIMENSION + """, f AS (
  SELECT station_id, field, value FROM (
    SELECT station_id, network, city, station_name, CAST(latitude AS VARCHAR) AS latitude,
           CAST(longitude AS VARCHAR) AS longitude, CAST(capacity AS VARCHAR) AS capacity FROM dim
  ) UNPIVOT INCLUDE NULLS (value FOR field IN (network, city, station_name, latitude, longitude,
                                               capacity))
), s AS (
  SELECT station_id, field, value FROM (
    SELECT station_id, network, city, station_name, CAST(latitude AS VARCHAR) AS latitude,
           CAST(longitude AS VARCHAR) AS longitude, CAST(capacity AS VARCHAR) AS capacity
    FROM station_store
  ) UNPIVOT INCLUDE NULLS (value FOR field IN (network, city, station_name, latitude, longitude,
                                               capacity))
)
SELECT s.station_id, s.field, s.value AS stored_value, f.value AS feed_value
FROM s JOIN f ON s.station_id = f.station_id AND s.field = f.field
WHERE s.value IS DISTINCT FROM f.value"""

# Accepted runs of the gate, as the merges use them.
_ACCEPTED = _SNAPSHOTS + _RUNS + """, accepted AS (
  SELECT s.* FROM snaps s JOIN gate g ON s.network = g.network AND s.snapshot_at = g.snapshot_at
  WHERE g.message IS NULL
)"""

SNAPSHOT_APPEND = _ACCEPTED + """, incoming AS (
  SELECT station_id, network, snapshot_at, source_updated_at, available_bikes, available_ebikes,
         available_docks, is_renting, is_returning, occupancy_pct, availability_state
  FROM accepted WHERE station_id IS NOT NULL
)
SELECT *, 'stored' AS origin FROM status_store
UNION ALL
SELECT i.*, 'appended' FROM incoming i
WHERE NOT EXISTS (SELECT 1 FROM status_store s WHERE s.station_id = i.station_id
                    AND s.snapshot_at = i.snapshot_at)"""

STATION_DIM_UPSERT = _ACCEPTED + """, picked AS (
  SELECT station_id, network, city, station_name, latitude, longitude, capacity,
         TIMESTAMPTZ '2026-05-01 00:00:00+00' AS updated_at
  FROM accepted WHERE station_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY snapshot_at DESC, ingest_seq) = 1
), incoming AS (
  SELECT * FROM picked
  WHERE station_name IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT i.*, CASE WHEN i.station_id IN (SELECT station_id FROM station_store) THEN 'updated'
                 ELSE 'inserted' END AS change
FROM incoming i
UNION ALL
SELECT s.*, 'kept' FROM station_store s
WHERE s.station_id NOT IN (SELECT station_id FROM incoming)"""

DISTINCT_STATIONS_EXACT = _SNAPSHOTS + """
SELECT network, CAST(timezone('UTC', snapshot_at) AS DATE) AS day,
       count(DISTINCT station_id) AS stations_approx
FROM snaps WHERE station_id IS NOT NULL GROUP BY 1, 2"""

STATION_ATTRIBUTE_HISTORY = _ACCEPTED + """, known AS (
  SELECT station_id, network, city, station_name, latitude, longitude, capacity, snapshot_at
  FROM accepted WHERE station_id IS NOT NULL AND station_name IS NOT NULL
                  AND latitude IS NOT NULL AND longitude IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id, snapshot_at ORDER BY ingest_seq) = 1
), marked AS (
  SELECT *, row(network, city, station_name, latitude, longitude, capacity) IS DISTINCT FROM
    lag(row(network, city, station_name, latitude, longitude, capacity)) OVER w AS is_new
  FROM known WINDOW w AS (PARTITION BY station_id ORDER BY snapshot_at)
), numbered AS (
  SELECT *, count(*) FILTER (WHERE is_new) OVER (PARTITION BY station_id ORDER BY snapshot_at) AS version
  FROM marked
)
SELECT station_id, any_value(network) AS network, any_value(city) AS city,
       any_value(station_name) AS station_name, any_value(latitude) AS latitude,
       any_value(longitude) AS longitude, any_value(capacity) AS capacity,
       min(snapshot_at) AS valid_from,
       lead(min(snapshot_at)) OVER (PARTITION BY station_id ORDER BY version) AS valid_to,
       count(*) AS snapshots
FROM numbered GROUP BY station_id, version"""

QUARANTINE_REPAIR = _ACCEPTED + """, rejected AS (
  SELECT s.*, count(*) OVER (PARTITION BY s.network, s.snapshot_at, s.station_id) AS listed
  FROM snaps s JOIN gate g ON s.network = g.network AND s.snapshot_at = g.snapshot_at
  WHERE g.message IS NOT NULL
), sound AS (
  SELECT *, count(*) OVER (PARTITION BY network, snapshot_at) AS kept FROM rejected
  WHERE listed = 1 AND station_id IS NOT NULL AND station_name IS NOT NULL AND latitude IS NOT NULL
    AND longitude IS NOT NULL
    AND least(available_bikes, available_ebikes, available_docks, occupancy_pct) >= 0
)
SELECT station_id, network, snapshot_at, source_updated_at, available_bikes, available_ebikes,
       available_docks, is_renting, is_returning, occupancy_pct, availability_state
FROM sound s WHERE kept >= 100
  AND NOT EXISTS (SELECT 1 FROM status_store t WHERE t.station_id = s.station_id
                    AND t.snapshot_at = s.snapshot_at)
  AND NOT EXISTS (SELECT 1 FROM accepted a WHERE a.station_id = s.station_id
                    AND a.snapshot_at = s.snapshot_at)
QUALIFY row_number() OVER (PARTITION BY station_id, snapshot_at ORDER BY network) = 1"""
