"""Reference SQL (DuckDB dialect) stating what the forecast and weather queries return.

Each constant is a complete query over the tables registered as views under their
own names; the tests compare the Spark operators with it at small scale.
"""

# Distinct fetches, the reason a fetch cannot be decoded, and the decoded hourly rows.
_DECODED = """
WITH fetches AS (
  SELECT * FROM forecast_payloads QUALIFY row_number() OVER (PARTITION BY fetch_id) = 1
), checked AS (
  SELECT *, CASE
      WHEN NOT json_valid(payload) THEN 'invalid_json'
      WHEN coalesce(json_type(payload, '$.hourly') <> 'OBJECT', true)
        OR coalesce(json_type(payload, '$.hourly.time') <> 'ARRAY', true)
        OR coalesce(json_type(payload, '$.hourly.temperature_2m') <> 'ARRAY', true)
        OR coalesce(json_type(payload, '$.hourly.precipitation') <> 'ARRAY', true)
        OR coalesce(json_type(payload, '$.hourly.weather_code') <> 'ARRAY', true)
        THEN 'missing_hourly'
      WHEN json_array_length(payload, '$.hourly.time') <> json_array_length(payload, '$.hourly.temperature_2m')
        OR json_array_length(payload, '$.hourly.time') <> json_array_length(payload, '$.hourly.precipitation')
        OR json_array_length(payload, '$.hourly.time') <> json_array_length(payload, '$.hourly.weather_code')
        THEN 'unequal_arrays'
    END AS reason
  FROM fetches
), lists AS (
  SELECT fetch_id, city, extracted_at, landed_at,
         json_extract_string(payload, '$.hourly.time[*]') AS t,
         json_extract_string(payload, '$.hourly.temperature_2m[*]') AS te,
         json_extract_string(payload, '$.hourly.precipitation[*]') AS pr,
         json_extract_string(payload, '$.hourly.weather_code[*]') AS wc
  FROM checked WHERE reason IS NULL
), decoded AS (
  SELECT fetch_id, CAST(i AS INTEGER) AS position, city, t[i + 1] AS observed_at,
         CAST(te[i + 1] AS DOUBLE) AS temperature_c, CAST(pr[i + 1] AS DOUBLE) AS precipitation_mm,
         CAST(wc[i + 1] AS INTEGER) AS weather_code, extracted_at, landed_at
  FROM lists, range(len(t)) r(i)
)"""

FORECAST_DECODE = _DECODED + "\nSELECT * FROM decoded"

FORECAST_QUARANTINE = _DECODED + """
SELECT fetch_id, city, extracted_at, reason FROM checked WHERE reason IS NOT NULL"""

FORECAST_UNION_LOCATIONS = _DECODED + """
SELECT d.*, s.latitude, s.longitude FROM decoded d JOIN forecast_sites s ON d.city = s.city"""

_PARSED = _DECODED + """, parsed AS (
  SELECT * REPLACE (strptime(observed_at, '%Y-%m-%dT%H:%M') AS observed_at) FROM decoded
)"""

WEATHER_PARSE_TIMES = _PARSED + """
SELECT fetch_id, position, city, observed_at, extracted_at FROM parsed"""

WEATHER_RAIN_FLAG = _DECODED + """
SELECT fetch_id, position, precipitation_mm, coalesce(precipitation_mm > 0, false) AS is_rainy
FROM decoded"""

WEATHER_CALENDAR = _PARSED + """
SELECT fetch_id, position, observed_at, dayname(observed_at) AS day_of_week,
       CAST(hour(observed_at) AS INTEGER) AS hour
FROM parsed"""

# Demand: max(20, round-half-even(100 + 20 in commute hours - min(12 * mm, 55))); NULL mm gives NULL.
_DEMAND = """CASE WHEN precipitation_mm IS NULL THEN NULL ELSE greatest(20.0, round_even(
    100 + CASE WHEN hour(observed_at) IN (7, 8, 9, 16, 17, 18) THEN 20 ELSE 0 END
        - least(12 * precipitation_mm, 55.0), 0)) END"""

WEATHER_DEMAND_SCORE = _PARSED + f"""
SELECT fetch_id, position, CAST(hour(observed_at) AS INTEGER) AS hour, precipitation_mm,
       {_DEMAND} AS estimated_mobility_demand
FROM parsed"""

_LAST = _PARSED + """, last AS (
  SELECT * FROM parsed
  QUALIFY row_number() OVER (PARTITION BY city, observed_at
                             ORDER BY landed_at DESC, fetch_id DESC, position DESC) = 1
), fact AS (
  SELECT city, observed_at, temperature_c, precipitation_mm, weather_code,
         coalesce(precipitation_mm > 0, false) AS is_rainy, dayname(observed_at) AS day_of_week,
         CAST(hour(observed_at) AS INTEGER) AS hour, """ + _DEMAND + """ AS estimated_mobility_demand,
         extracted_at
  FROM last
)"""

WEATHER_DEDUP_LAST = _LAST + """
SELECT city, observed_at, temperature_c, precipitation_mm, weather_code, extracted_at, fetch_id
FROM last"""

WEATHER_FACT = _LAST + "\nSELECT * FROM fact ORDER BY city, observed_at"

# Upsert of the complete fact rows into the stored fact; incoming always wins.
WEATHER_UPSERT = _LAST + """, incoming AS (
  SELECT * FROM fact
  WHERE city IS NOT NULL AND observed_at IS NOT NULL AND temperature_c IS NOT NULL
    AND precipitation_mm IS NOT NULL AND weather_code IS NOT NULL
    AND estimated_mobility_demand IS NOT NULL AND extracted_at IS NOT NULL
)
SELECT i.*, CASE WHEN EXISTS (SELECT 1 FROM weather_store w WHERE w.city = i.city
                                AND w.observed_at = i.observed_at)
                 THEN 'updated' ELSE 'inserted' END AS change
FROM incoming i
UNION ALL
SELECT w.*, 'kept' FROM weather_store w
WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.city = w.city AND i.observed_at = w.observed_at)"""

# The weather job stores exactly the upserted fact, without the change column.
WEATHER_ETL_RUN = f"SELECT * EXCLUDE (change) FROM ({WEATHER_UPSERT})"

FORECAST_REVISIONS = _PARSED + """
SELECT city, observed_at, count(DISTINCT fetch_id) AS fetches,
       min(precipitation_mm) AS min_precipitation, max(precipitation_mm) AS max_precipitation,
       max(temperature_c) - min(temperature_c) AS temperature_spread,
       arg_min(temperature_c, (extracted_at, fetch_id, position)) AS first_temperature,
       arg_max(temperature_c, (extracted_at, fetch_id, position)) AS last_temperature
FROM parsed GROUP BY city, observed_at"""

STG_WEATHER = """
SELECT city, observed_at, temperature_c, precipitation_mm, is_rainy, estimated_mobility_demand
FROM weather_store"""

CITY_DAILY_DEMAND = """
SELECT city, CAST(observed_at AS DATE) AS forecast_date,
       round_even(avg(estimated_mobility_demand), 0) AS avg_demand_signal,
       CAST(round(sum(CAST(precipitation_mm AS DECIMAL(18, 6))), 1) AS DOUBLE) AS precipitation_mm,
       count(*) FILTER (WHERE is_rainy) AS rainy_hours
FROM weather_store GROUP BY 1, 2"""

CITY_DEMAND_SERIES = """
SELECT observed_at, estimated_mobility_demand FROM weather_store
WHERE city = (SELECT city FROM bike_networks WHERE network_id = 'velonor')
ORDER BY observed_at"""

FORECAST_LEAD_ACCURACY = _PARSED + f""", hours AS (
  SELECT fetch_id, city, observed_at, extracted_at, precipitation_mm AS rain,
         {_DEMAND} AS demand,
         CAST(floor(epoch(observed_at - (extracted_at AT TIME ZONE 'Europe/Brussels')) / 3600) AS INTEGER)
           AS lead_hours
  FROM parsed WHERE precipitation_mm IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY fetch_id, observed_at ORDER BY position DESC) = 1
), actual AS (
  SELECT * FROM hours WHERE lead_hours < 0
  QUALIFY row_number() OVER (PARTITION BY city, observed_at ORDER BY extracted_at DESC, fetch_id DESC) = 1
)
SELECT h.lead_hours, count(*) AS forecasts, avg(abs(h.demand - a.demand)) AS demand_error,
       avg(CASE WHEN (h.rain > 0) = (a.rain > 0) THEN 1.0::DOUBLE ELSE 0 END) AS rain_hit_share
FROM hours h JOIN actual a ON a.city = h.city AND a.observed_at = h.observed_at
WHERE h.lead_hours >= 0 GROUP BY 1"""
