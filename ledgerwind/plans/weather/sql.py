"""DuckDB SQL equivalents of the weather queries."""

from ledgerwind.plans.locations.sql import LOCATION_CTES
from ledgerwind.plans.sql_terms import (
    round_to_cents,
    json_field,
    json_object,
    null_if_missing_sql,
    to_utc_date,
)

# ``doc`` is null unless the request succeeded and the response body is a JSON object.
RESPONSE_CTES = f"""answers AS (
    SELECT *, json_type(doc, '$.main') = 'OBJECT' AS has_main,
           {json_field("doc", "name", "VARCHAR")} AS answer_name,
           {json_field("doc", "main.temp", "DOUBLE")} AS temperature,
           {json_field("doc", "main.humidity", "INTEGER")} AS humidity,
           {json_field("doc", "coord.lon", "DOUBLE")} AS lon, {json_field("doc", "coord.lat", "DOUBLE")} AS lat,
           {json_field("doc", "weather[0].description", "VARCHAR")} AS description,
           CASE WHEN json_type(doc, '$.weather') = 'ARRAY'
                THEN CAST(json_array_length(doc, '$.weather') AS INTEGER) END AS weather_count
    FROM (SELECT *, CASE WHEN http_status = 200 THEN {json_object("body")} END AS doc FROM weather_responses))"""

NEWEST_FIRST = "ORDER BY fetched_at DESC, response_id DESC"

DAILY_WEATHER_CTES = f"""{RESPONSE_CTES}, daily_weather AS (
    SELECT {to_utc_date("fetched_at")} AS weather_date, city, temperature AS temp_c, humidity, description, fetched_at
    FROM answers
    WHERE lookup_by = 'name' AND city IS NOT NULL
      AND temperature IS NOT NULL AND humidity IS NOT NULL AND description IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY weather_date, city {NEWEST_FIRST}) = 1)"""

OBSERVATION_CTES = f"""{RESPONSE_CTES}, polled AS (
    SELECT * REPLACE ({json_field("doc", "id", "BIGINT")} AS city_id), {json_field("doc", "dt", "BIGINT")} AS dt,
           CASE WHEN abs(dt) <= 9223372036854 THEN to_timestamp(dt) END AS obs_time,
           answer_name AS city_name, round(temperature - 273.15, 2) AS temp_c
    FROM answers WHERE lookup_by = 'id'),
deliveries AS (SELECT * FROM polled WHERE obs_time IS NOT NULL AND has_main),
observations AS (
    SELECT * FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY city_id, dt ORDER BY fetched_at, response_id) = 1),
daily_stats AS (
    SELECT city_id, city_name, {to_utc_date("obs_time")} AS day, min(temp_c) AS min_temp, max(temp_c) AS max_temp,
           avg(temp_c) AS avg_temp, count(*) AS samples
    FROM observations GROUP BY ALL)"""

_REPORT_CTES = f"""{RESPONSE_CTES}, calls AS (SELECT * FROM answers WHERE lookup_by = 'coord'),
reports AS (SELECT * FROM calls WHERE doc IS NOT NULL)"""

APPENDED_WEATHER = f"""
WITH {RESPONSE_CTES}
SELECT {to_utc_date("fetched_at")} AS weather_date, city, {round_to_cents("temperature", 5)} AS temp_c, humidity, description
FROM answers
WHERE lookup_by = 'name' AND has_main AND weather_count > 0 AND length(city) <= 100
  AND coalesce(length(description), 0) <= 255 AND (temperature IS NULL OR temp_c IS NOT NULL)
"""

DAILY_WEATHER_DOCUMENTS = f"""
WITH {DAILY_WEATHER_CTES}
SELECT * REPLACE (to_timestamp(epoch(weather_date)) AS weather_date), 'openweather' AS source FROM daily_weather
"""

STORED_OBSERVATIONS = f"""
WITH {OBSERVATION_CTES}
SELECT city_id, obs_time, city_name, {json_field("doc", "sys.country", "VARCHAR")} AS country, lon, lat, temp_c,
       round({json_field("doc", "main.feels_like", "DOUBLE")} - 273.15, 2) AS feels_like_c,
       {json_field("doc", "main.pressure", "INTEGER")} AS pressure_hpa, humidity AS humidity_pct,
       {json_field("doc", "wind.speed", "DOUBLE")} AS wind_speed,
       {json_field("doc", "wind.deg", "INTEGER")} AS wind_deg,
       {json_field("doc", "clouds.all", "INTEGER")} AS clouds_pct,
       {json_field("doc", "visibility", "INTEGER")} AS visibility_m,
       weather_count, description AS first_description, fetched_at AS ingest_time
FROM observations
"""

REJECTED_POLLS = f"""
WITH {OBSERVATION_CTES}
SELECT response_id, fetched_at, city, http_status,
       CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status <> 200 THEN 'http_error'
            WHEN doc IS NULL THEN 'bad_body' WHEN obs_time IS NULL THEN 'no_time' ELSE 'no_main' END AS reason
FROM polled ANTI JOIN deliveries USING (response_id)
"""

DAILY_TEMPERATURE_STATS = f"""
WITH {OBSERVATION_CTES}
SELECT * REPLACE (strftime(day, '%Y-%m-%d') AS day) FROM daily_stats
ORDER BY city_id NULLS FIRST, day DESC, city_name NULLS FIRST
"""

DUPLICATE_OBSERVATIONS = f"""
WITH {OBSERVATION_CTES}
SELECT city_id, obs_time, count(*) AS deliveries, count(DISTINCT temperature) AS distinct_temps,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM deliveries GROUP BY ALL HAVING count(*) > 1
"""

EXPORTED_OBSERVATIONS = f"""
WITH {OBSERVATION_CTES}
SELECT lpad(lower(hex(response_id)), 24, '0') AS object_id, city_id, city_name, obs_time,
       date_trunc('milliseconds', fetched_at) AS ingest_time, humidity AS humidity_pct
FROM deliveries
"""

TAGGED_REPORTS = f"""
WITH {LOCATION_CTES}, {_REPORT_CTES}
SELECT city_name AS city_name_clean, response_id, fetched_at AS fetch_timestamp, answer_name AS response_name,
       temperature, CASE WHEN json_type(doc, '$.coord') = 'OBJECT' THEN 'Point' END AS geo_type,
       lon AS geo_x, lat AS geo_y
FROM locations JOIN reports USING (latitude, longitude)
"""

CALLS_PER_LOCATION = f"""
WITH {LOCATION_CTES}, {_REPORT_CTES}
SELECT city_name, count(response_id) AS calls, count(doc) AS loaded, count(response_id) - count(doc) AS failed
FROM locations LEFT JOIN calls USING (latitude, longitude) GROUP BY city_name
"""

WEATHER_MAP = f"""
WITH {LOCATION_CTES}, {_REPORT_CTES}
SELECT city_name, latitude, longitude, count(response_id) OVER (PARTITION BY city_name) AS reports,
       fetched_at AS fetch_timestamp, temperature, coalesce(description, 'N/A') AS condition
FROM locations LEFT JOIN reports USING (latitude, longitude)
QUALIFY row_number() OVER (PARTITION BY city_name {NEWEST_FIRST}) = 1
"""

CURRENT_CONDITIONS = f"""
WITH {_REPORT_CTES}
SELECT response_id, coalesce(city, 'Unknown') AS city_name, temperature,
       coalesce(description, 'N/A') AS condition, lat, lon, fetched_at AS fetch_timestamp
FROM reports QUALIFY row_number() OVER (PARTITION BY city {NEWEST_FIRST}) = 1
"""

TRACKED_CITIES = f"""
WITH {_REPORT_CTES}
SELECT city AS city_name, row_number() OVER (ORDER BY city) AS position
FROM reports WHERE city IS NOT NULL GROUP BY city
"""

TEMPERATURE_HISTORY = f"""
WITH {_REPORT_CTES}
SELECT city AS city_name, row_number() OVER (PARTITION BY city ORDER BY fetched_at, response_id) AS position,
       fetched_at AS fetch_timestamp, temperature
FROM reports WHERE city IS NOT NULL
"""

WEATHER_BY_PLACE_NAME = f"""
WITH {RESPONSE_CTES}, last_answers AS (
    SELECT * FROM answers WHERE lookup_by = 'name'
    QUALIFY row_number() OVER (PARTITION BY city {NEWEST_FIRST}) = 1)
SELECT city,
       CASE WHEN response_id IS NULL OR http_status <> 200 THEN 'http_error'
            WHEN http_status IS NULL THEN 'no_answer' WHEN has_main THEN 'ok' ELSE 'bad_body' END AS outcome,
       CASE WHEN response_id IS NULL THEN 404 ELSE http_status END AS http_status, temperature, humidity
FROM (SELECT DISTINCT {null_if_missing_sql("accent_city")} AS city FROM city_file) LEFT JOIN last_answers USING (city)
WHERE city IS NOT NULL
"""
