"""DuckDB SQL equivalents of the location queries."""

from ledgerwind.plans.sql_terms import try_parse_finite, null_if_missing_sql

LOCATION_CTES = f"""place_lines AS (
    SELECT line_id, source_file, accent_city AS city_name,
           {null_if_missing_sql("accent_city")} || {null_if_missing_sql("latitude")} || {null_if_missing_sql("longitude")} IS NOT NULL AS complete,
           {try_parse_finite("latitude")} AS latitude, {try_parse_finite("longitude")} AS longitude
    FROM city_file),
place_files AS (
    SELECT source_file, count(*) AS rows_read, count(*) FILTER (complete) AS rows_complete,
           count(*) FILTER (complete AND (latitude IS NULL OR longitude IS NULL)) AS rows_invalid,
           rows_invalid = 0 AS accepted
    FROM place_lines GROUP BY source_file),
locations AS (
    SELECT line_id, source_file, city_name, latitude, longitude
    FROM place_lines JOIN place_files USING (source_file) WHERE complete AND accepted
    QUALIFY row_number() OVER (PARTITION BY city_name ORDER BY line_id) = 1)"""

LOCATIONS = f"WITH {LOCATION_CTES} SELECT city_name, latitude, longitude FROM locations"

PLACE_FILE_AUDIT = f"""
WITH {LOCATION_CTES}
SELECT *, (SELECT count(*) FROM locations WHERE source_file = place_files.source_file) AS rows_loaded
FROM place_files
"""

FETCH_BATCH = f"""
WITH {LOCATION_CTES}
SELECT CAST(row_number() OVER (ORDER BY line_id) AS INTEGER) AS place, city_name, latitude, longitude
FROM locations QUALIFY place <= 100
"""
