"""DuckDB SQL for the final tables of the streaming jobs, where they differ from the batch results."""

from ledgerwind.plans.sales.sql import LINE_CTES
from ledgerwind.plans.staff.sql import UPDATES_AND_DELETES_APPLIED
from ledgerwind.plans.weather.sql import DAILY_WEATHER_CTES, OBSERVATION_CTES

INGESTED_OBSERVATIONS = f"""
WITH {OBSERVATION_CTES}
SELECT city_id, obs_time, city_name, temp_c, humidity AS humidity_pct, fetched_at AS ingest_time
FROM observations
"""

DAILY_STATS = f"WITH {OBSERVATION_CTES} SELECT * FROM daily_stats"

DAILY_WEATHER = f"WITH {DAILY_WEATHER_CTES} SELECT * FROM daily_weather"

FIRST_VALID_LINES = f"""
WITH {LINE_CTES}
SELECT sale_id, customer_id, product_id, city, coalesce(quantity, 1) AS quantity, price, sale_time AS sold_at
FROM lines WHERE sale_id IS NOT NULL AND price > 0 AND coalesce(quantity, 1) > 0 AND sale_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY line_id) = 1
"""

UPDATED_STAFF = f"WITH employed AS (SELECT * FROM staff), {UPDATES_AND_DELETES_APPLIED}"
