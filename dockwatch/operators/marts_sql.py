"""Reference SQL (DuckDB dialect) stating what the staging, mart, live-view and history
queries return, over the stored tables registered as views under their own names."""

STG_STATION_STATUS = """
SELECT s.station_id, d.station_name, d.city, s.snapshot_at, s.available_bikes,
       s.available_ebikes, s.available_docks, s.occupancy_pct, s.availability_state
FROM status_store s JOIN station_store d ON s.station_id = d.station_id"""

STATION_LATEST_STATUS = f"""
SELECT * FROM ({STG_STATION_STATUS})
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY snapshot_at DESC) = 1"""

STATION_HISTORY = """
SELECT s.*, d.station_name, d.latitude, d.longitude, d.capacity
FROM status_store s JOIN station_store d ON s.station_id = d.station_id
ORDER BY s.snapshot_at DESC"""

_LIVE = f"""WITH h AS ({STATION_HISTORY}),
live AS (SELECT * FROM h WHERE snapshot_at = (SELECT max(snapshot_at) FROM h))"""

LIVE_SNAPSHOT = _LIVE + "\nSELECT * FROM live"

LIVE_KPIS = _LIVE + """
SELECT max(snapshot_at) AS latest_at, count(*) AS live_stations,
       CAST(coalesce(sum(available_bikes), 0) AS BIGINT) AS bikes_available,
       count(*) FILTER (WHERE available_bikes = 0) AS empty_stations
FROM live"""

LIVE_MAP_POINTS = _LIVE + """
SELECT station_id, latitude, longitude, station_name, available_bikes, available_docks,
       occupancy_pct, availability_state
FROM live"""

LOWEST_AVAILABILITY = _LIVE + """
SELECT CAST(row_number() OVER (ORDER BY available_bikes, station_id) AS INTEGER) AS rank,
       station_id, station_name, available_bikes, availability_state
FROM live ORDER BY available_bikes, station_id LIMIT 15"""

LIVE_SNAPSHOT_BY_NETWORK = f"""WITH h AS ({STATION_HISTORY})
SELECT network, station_id, snapshot_at, station_name, available_bikes, available_docks,
       occupancy_pct, availability_state
FROM h WHERE snapshot_at = (SELECT max(snapshot_at) FROM h h2 WHERE h2.network = h.network)"""

LIVE_BIKES_ROLLUP = f"""WITH l AS ({LIVE_SNAPSHOT_BY_NETWORK})
SELECT d.city, l.network, count(*) AS stations, CAST(sum(l.available_bikes) AS BIGINT) AS bikes,
       CAST(sum(l.available_docks) AS BIGINT) AS docks, count(*) FILTER (WHERE l.available_bikes = 0) AS empty_stations
FROM l JOIN station_store d ON l.station_id = d.station_id
GROUP BY ROLLUP (d.city, l.network)"""

REPEATEDLY_EMPTY = """
WITH l AS (
  SELECT station_id, available_bikes, timezone('Europe/Brussels', snapshot_at) AS local_ts
  FROM status_store
), s AS (
  SELECT station_id, CAST((hour(local_ts) * 60 + minute(local_ts)) // 60 * 60 AS INTEGER) AS slot,
         CAST(local_ts AS DATE) AS local_date, available_bikes
  FROM l
)
SELECT station_id, slot, count(DISTINCT local_date) AS days_observed,
       count(DISTINCT local_date) FILTER (WHERE available_bikes = 0) AS empty_days,
       count(DISTINCT local_date) FILTER (WHERE available_bikes = 0) / count(DISTINCT local_date)
         AS empty_ratio
FROM s GROUP BY station_id, slot
HAVING count(DISTINCT local_date) FILTER (WHERE available_bikes = 0) >= 2"""

STATION_HOURLY_PROFILE = """
SELECT station_id, CAST(hour(timezone('Europe/Brussels', snapshot_at)) AS INTEGER) AS local_hour,
       count(*) AS snapshots, avg(available_bikes) AS avg_bikes, avg(available_docks) AS avg_docks,
       avg(CASE WHEN available_bikes = 0 THEN 1.0 ELSE 0.0 END) AS empty_share,
       avg(CASE WHEN availability_state = 'unavailable' THEN 1.0 ELSE 0.0 END) AS unavailable_share
FROM status_store GROUP BY 1, 2"""

STATION_STATE_TRANSITIONS = """
WITH p AS (
  SELECT station_id, snapshot_at, availability_state,
         lag(snapshot_at) OVER w AS previous_at, lag(availability_state) OVER w AS from_state
  FROM status_store WINDOW w AS (PARTITION BY station_id ORDER BY snapshot_at)
)
SELECT station_id, snapshot_at, previous_at, from_state, availability_state AS to_state,
       (epoch_us(snapshot_at) - epoch_us(previous_at)) / 60000000.0 AS minutes_since
FROM p WHERE previous_at IS NOT NULL AND from_state IS DISTINCT FROM availability_state"""

STATION_EMPTY_STREAKS = """
WITH m AS (
  SELECT station_id, snapshot_at, available_bikes = 0 AS empty,
         sum(CASE WHEN available_bikes <> 0 THEN 1 ELSE 0 END)
           OVER (PARTITION BY station_id ORDER BY snapshot_at) AS island
  FROM status_store
)
SELECT station_id, min(snapshot_at) AS started_at, max(snapshot_at) AS ended_at,
       count(*) AS snapshots
FROM m WHERE empty GROUP BY station_id, island"""

STATION_TURNOVER = """
WITH d AS (
  SELECT station_id, CAST(timezone('UTC', snapshot_at) AS DATE) AS day,
         available_bikes - lag(available_bikes) OVER (PARTITION BY station_id ORDER BY snapshot_at)
           AS delta
  FROM status_store
)
SELECT station_id, day, count(*) AS pairs,
       CAST(coalesce(sum(-delta) FILTER (WHERE delta < 0), 0) AS BIGINT) AS bikes_taken,
       CAST(coalesce(sum(delta) FILTER (WHERE delta > 0), 0) AS BIGINT) AS bikes_returned,
       CAST(coalesce(sum(abs(delta)), 0) AS BIGINT) AS turnover
FROM d WHERE delta IS NOT NULL GROUP BY station_id, day"""

STATION_ANOMALY_ALERTS = """
WITH s AS (
  SELECT station_id, snapshot_at, available_bikes,
         CAST(hour(timezone('Europe/Brussels', snapshot_at)) AS INTEGER) AS local_hour
  FROM status_store
), g AS (
  SELECT *, count(*) OVER w AS n, avg(available_bikes) OVER w AS mean_bikes,
         stddev_pop(available_bikes) OVER w AS sd
  FROM s WINDOW w AS (PARTITION BY station_id, local_hour)
)
SELECT station_id, snapshot_at, local_hour, available_bikes, mean_bikes,
       (available_bikes - mean_bikes) / sd AS z_score
FROM g WHERE n >= 5 AND sd > 0 AND abs(available_bikes - mean_bikes) > 3 * sd"""

NETWORK_DAILY_AVAILABILITY = """
SELECT network, CAST(timezone('UTC', snapshot_at) AS DATE) AS day,
       count(DISTINCT snapshot_at) AS runs, count(*) AS snapshots,
       count(*) FILTER (WHERE availability_state = 'healthy') AS healthy,
       count(*) FILTER (WHERE availability_state = 'empty') AS empty,
       count(*) FILTER (WHERE availability_state = 'full') AS full,
       count(*) FILTER (WHERE availability_state = 'unavailable') AS unavailable,
       avg(occupancy_pct) AS avg_occupancy_pct,
       sum(available_bikes) / count(DISTINCT snapshot_at) AS bikes_per_run
FROM status_store GROUP BY 1, 2"""

EBIKE_SHARE_DAILY = """
SELECT network, CAST(timezone('UTC', snapshot_at) AS DATE) AS day,
       CAST(sum(available_bikes) AS BIGINT) AS bikes,
       CAST(sum(available_ebikes) AS BIGINT) AS ebikes,
       CASE WHEN sum(available_bikes) = 0 THEN NULL
            ELSE sum(available_ebikes) / sum(available_bikes) END AS ebike_share
FROM status_store GROUP BY 1, 2"""

CAPACITY_DRIFT = """
SELECT s.station_id, d.capacity,
       count(*) FILTER (WHERE s.available_bikes + s.available_docks > d.capacity) AS over_snapshots,
       max(s.available_bikes + s.available_docks) AS max_total,
       count(*) FILTER (WHERE s.occupancy_pct IS DISTINCT FROM
         CASE WHEN d.capacity = 0 THEN 0.0
              ELSE round_even(s.available_bikes / d.capacity * 100, 1) END) AS recomputed_mismatches
FROM status_store s JOIN station_store d ON s.station_id = d.station_id
GROUP BY s.station_id, d.capacity
HAVING count(*) FILTER (WHERE s.available_bikes + s.available_docks > d.capacity) > 0"""

RAIN_VS_AVAILABILITY = """
WITH s AS (
  SELECT d.city, date_trunc('hour', timezone('Europe/Brussels', s.snapshot_at)) AS observed_at,
         s.occupancy_pct, s.available_bikes
  FROM status_store s JOIN station_store d ON s.station_id = d.station_id
)
SELECT s.city, w.is_rainy, count(*) AS snapshots, avg(s.occupancy_pct) AS avg_occupancy_pct,
       avg(CASE WHEN s.available_bikes = 0 THEN 1.0 ELSE 0.0 END) AS empty_share,
       avg(w.estimated_mobility_demand) AS avg_demand
FROM s JOIN weather_store w ON s.city = w.city AND s.observed_at = w.observed_at
GROUP BY s.city, w.is_rainy"""

STATION_NEIGHBORS = """
WITH p AS (
  SELECT a.station_id, b.station_id AS neighbor_id,
         2 * 6371008.8 * asin(least(1.0, sqrt(
           pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))) AS distance_m
  FROM station_store a JOIN station_store b
    ON a.station_id <> b.station_id AND abs(a.latitude - b.latitude) < 0.01
)
SELECT * FROM p WHERE distance_m <= 500"""


LATE_LANDINGS = """
WITH f AS (SELECT * FROM forecast_payloads QUALIFY row_number() OVER (PARTITION BY fetch_id) = 1),
s AS (SELECT * FROM station_payloads QUALIFY row_number() OVER (PARTITION BY fetch_id) = 1),
u AS (
  SELECT 'forecast' AS feed, fetch_id, city AS subject, extracted_at, landed_at FROM f
  UNION ALL
  SELECT 'station', fetch_id, network_id, extracted_at, landed_at FROM s
)
SELECT *, (epoch_us(landed_at) - epoch_us(extracted_at)) / 60000000.0 AS delay_minutes FROM u
WHERE (epoch_us(landed_at) - epoch_us(extracted_at)) / 60000000.0 > 60"""

WAREHOUSE_SCAN = """
SELECT 'weather_store' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT city, observed_at FROM weather_store)) AS key_count
FROM weather_store
UNION ALL
SELECT 'station_store', count(*), count(DISTINCT station_id) FROM station_store
UNION ALL
SELECT 'status_store', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT station_id, snapshot_at FROM status_store))
FROM status_store"""

NETWORK_WEEKLY_TREND = """
WITH weekly AS (
  SELECT network, CAST(date_trunc('week', snapshot_at AT TIME ZONE 'UTC') AS DATE) AS week_start,
         count(*) AS snapshots, avg(occupancy_pct) AS avg_occupancy_pct,
         avg(CASE WHEN available_bikes = 0 THEN 1.0::DOUBLE ELSE 0 END) AS empty_share
  FROM status_store GROUP BY 1, 2
)
SELECT w.*, w.avg_occupancy_pct - b.avg_occupancy_pct AS occupancy_change,
       w.empty_share - b.empty_share AS empty_share_change
FROM weekly w LEFT JOIN weekly b ON b.network = w.network AND b.week_start = w.week_start - 7"""

FORECAST_BACKTEST = """
WITH rows AS (
  SELECT network, station_id, available_bikes,
         CAST(date_trunc('week', snapshot_at AT TIME ZONE 'UTC') AS DATE) AS week_start,
         hour(snapshot_at AT TIME ZONE 'Europe/Brussels') AS local_hour
  FROM status_store
), told AS (
  SELECT r.*, s.usual, h.n, h.bikes
  FROM rows r
  JOIN (SELECT a.station_id, a.week_start, avg(b.available_bikes) AS usual
        FROM (SELECT DISTINCT station_id, week_start FROM rows) a
        JOIN rows b ON b.station_id = a.station_id AND b.week_start < a.week_start GROUP BY 1, 2) s
    ON s.station_id = r.station_id AND s.week_start = r.week_start
  JOIN (SELECT a.station_id, a.local_hour, a.week_start, count(b.available_bikes) AS n,
               coalesce(sum(b.available_bikes), 0) AS bikes
        FROM (SELECT DISTINCT station_id, local_hour, week_start FROM rows) a
        LEFT JOIN rows b ON b.station_id = a.station_id AND b.local_hour = a.local_hour
                        AND b.week_start < a.week_start GROUP BY 1, 2, 3) h
    ON h.station_id = r.station_id AND h.local_hour = r.local_hour AND h.week_start = r.week_start
)
SELECT network, week_start, count(*) AS snapshots, avg(abs(available_bikes - usual)) AS baseline_mae,
       avg(abs(available_bikes - (bikes + 5 * usual) / (n + 5))) AS model_mae
FROM told GROUP BY 1, 2"""
