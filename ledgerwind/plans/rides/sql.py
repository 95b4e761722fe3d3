"""DuckDB SQL equivalents of the ride queries."""

from ledgerwind.plans.sql_terms import trim_initcap

_RAW_CTE = """raw AS (
    SELECT nullif(trip_id, '') AS trip_id, pickup_time, drop_time,
           nullif(pickup_location, '') AS pickup_location, nullif(drop_location, '') AS drop_location,
           nullif(city, '') AS city, CASE WHEN isfinite(fare_amount) THEN fare_amount END AS fare_amount,
           nullif(payment_type, '') AS payment_type
    FROM ride_trips)"""

_TRIPS_CTES = f"""{_RAW_CTE}, trips AS (
    SELECT * REPLACE (trim(city, ' ') AS city, {trim_initcap("payment_type")} AS payment_type),
           (floor(epoch(drop_time)) - floor(epoch(pickup_time))) / 60 AS duration_min
    FROM raw
    WHERE trip_id IS NOT NULL AND pickup_time IS NOT NULL AND (drop_time IS NULL OR fare_amount >= 0))"""

_TOP_FARES_SELECT = """
SELECT CAST(row_number() OVER (
           ORDER BY fare_amount DESC, trip_id, city, payment_type, pickup_location, drop_location
       ) AS INTEGER) AS place,
       trip_id, fare_amount, city, payment_type, pickup_location, drop_location"""

CLEANED_TRIPS = f"WITH {_TRIPS_CTES} SELECT * FROM trips"
TOP_FARES = f"WITH {_TRIPS_CTES} {_TOP_FARES_SELECT} FROM trips QUALIFY place <= 10"
RAW_TOP_FARES = f"WITH {_RAW_CTE} {_TOP_FARES_SELECT} FROM raw QUALIFY place <= 10"

CITY_SUMMARY = f"""
WITH {_TRIPS_CTES}
SELECT city, count(*) AS num_trips, sum(fare_amount) AS total_fare, avg(fare_amount) AS avg_fare
FROM trips GROUP BY city ORDER BY num_trips DESC, city
"""

PAYMENT_SUMMARY = f"""
WITH {_TRIPS_CTES}
SELECT payment_type, count(*) AS trip_count, count(*) / (SELECT count(*) FROM trips) AS trip_share,
       sum(fare_amount) AS total_fare, avg(fare_amount) AS avg_fare,
       avg(fare_amount) FILTER (drop_time IS NOT NULL) AS avg_fare_finished
FROM trips GROUP BY payment_type
"""

TOP_LOCATIONS = f"""
WITH {_TRIPS_CTES}
SELECT side, CAST(row_number() OVER (PARTITION BY side ORDER BY count(*) DESC, location) AS INTEGER) AS place,
       location, count(*) AS num_trips
FROM (SELECT 'pickup' AS side, pickup_location AS location FROM trips
      UNION ALL SELECT 'drop', drop_location FROM trips)
GROUP BY side, location QUALIFY place <= 10
"""

RAW_BREAKDOWNS = f"""
WITH {_RAW_CTE}, counts AS (
    SELECT 'city' AS breakdown, city AS label, count(*) AS num_trips, sum(fare_amount) AS total_fare
    FROM raw GROUP BY 2
    UNION ALL SELECT 'payment_type', payment_type, count(*), NULL FROM raw GROUP BY 2
    UNION ALL SELECT 'pickup_location', pickup_location, count(*), NULL FROM raw GROUP BY 2
    UNION ALL SELECT 'drop_location', drop_location, count(*), NULL FROM raw GROUP BY 2)
SELECT breakdown,
       CAST(row_number() OVER (PARTITION BY breakdown ORDER BY num_trips DESC, label) AS INTEGER) AS place,
       label, num_trips, total_fare
FROM counts QUALIFY place <= 10 OR breakdown IN ('city', 'payment_type')
"""

TRIP_INSIGHTS = f"""
WITH {_TRIPS_CTES},
top_city AS (SELECT city, count(*) AS n FROM trips GROUP BY city ORDER BY n DESC, city LIMIT 1)
SELECT count(*) AS total_trips, sum(fare_amount) AS total_fare,
       count(*) FILTER (payment_type = 'Cash') / greatest(count(*), 1) AS cash_share,
       count(*) FILTER (payment_type = 'Online') / greatest(count(*), 1) AS online_share,
       avg(fare_amount) FILTER (payment_type = 'Cash') AS avg_fare_cash,
       avg(fare_amount) FILTER (payment_type = 'Online') AS avg_fare_online,
       (SELECT coalesce(city, 'Unknown') FROM top_city) AS top_city, (SELECT n FROM top_city) AS top_city_trips,
       first(trip_id ORDER BY fare_amount DESC, trip_id) AS top_trip_id, max(fare_amount) AS top_fare,
       CASE WHEN count(drop_time) >= 3 AND isfinite(corr(fare_amount, duration_min))
            THEN corr(fare_amount, duration_min) END AS corr_fare_duration
FROM trips
"""

RAW_HEADLINES = f"""
WITH {_RAW_CTE}, totals AS (
    SELECT count(*) AS trips, greatest(count(*), 1) AS whole, coalesce(sum(fare_amount), 0) AS total_fare,
           count(*) FILTER (payment_type = 'Cash') AS cash, count(*) FILTER (payment_type = 'Online') AS online
    FROM raw),
top_city AS (SELECT city, count(*) AS n FROM raw GROUP BY city ORDER BY n DESC, city LIMIT 1),
top_trip AS (SELECT * FROM raw ORDER BY fare_amount DESC, trip_id, pickup_location, drop_location, city LIMIT 1)
SELECT trips AS total_trips, format('{{:,}}', trips) AS total_trips_text, total_fare,
       cash / whole AS cash_share, online / whole AS online_share,
       printf('%.1f%%', (2000 * cash + whole) // (2 * whole) / 10) AS cash_share_text,
       printf('%.1f%%', (2000 * online + whole) // (2 * whole) / 10) AS online_share_text,
       top_city.city AS top_city, n AS top_city_trips, trip_id AS top_trip_id, fare_amount AS top_trip_fare,
       pickup_location AS top_trip_pickup, drop_location AS top_trip_drop, top_trip.city AS top_trip_city
FROM totals POSITIONAL JOIN top_city POSITIONAL JOIN top_trip
"""
