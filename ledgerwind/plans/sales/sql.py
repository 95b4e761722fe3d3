"""DuckDB SQL equivalents of the sales queries."""

from ledgerwind.plans.sql_terms import (
    round_to_cents,
    try_parse_timestamp,
    json_field,
    null_if_nan,
    truncate_to_int,
)
from ledgerwind.plans.weather.sql import RESPONSE_CTES, DAILY_WEATHER_CTES, NEWEST_FIRST

LINE_CTES = f"""lines AS (
    SELECT * REPLACE ({null_if_nan("quantity")} AS quantity, {null_if_nan("price")} AS price),
           {try_parse_timestamp("sold_at")} AS sale_time,
           CASE store_code WHEN 2 THEN 'Taldrith' WHEN 3 THEN 'Quessary' WHEN 4 THEN 'Brimmolt'
                ELSE 'Orvenna' END AS city
    FROM store_sales)"""

_IMPUTATION_CTES = f"""{LINE_CTES}, filled AS (
    SELECT * REPLACE (coalesce(quantity, 1) AS quantity,
                      coalesce(price, (SELECT median(price) FROM lines)) AS price)
    FROM lines),
repaired AS (
    SELECT *, CASE WHEN sale_id IS NULL THEN 'no_sale_id' WHEN customer_id IS NULL THEN 'no_customer_id'
                   WHEN product_id IS NULL THEN 'no_product_id' WHEN store_code IS NULL THEN 'no_store_code'
                   WHEN {truncate_to_int("quantity")} IS NULL THEN 'quantity_too_large'
                   WHEN sale_time IS NULL THEN 'bad_time' END AS reason
    FROM filled WHERE price > 0 AND quantity > 0)"""

_TRANSACTIONS_CTE = f"""transactions AS (
    SELECT *, CAST(quantity * CAST(price AS DECIMAL(21,2)) AS DECIMAL(21,2)) AS total_amount
    FROM (SELECT line_id AS transaction_id, product_id, customer_id, {truncate_to_int("quantity")} AS quantity,
                 {round_to_cents("price", 10)} AS price, {try_parse_timestamp("sold_at")} AS sold_at
          FROM store_sales))"""

CLEANED_SALES = f"""
WITH {_IMPUTATION_CTES}
SELECT DISTINCT sale_id, customer_id, product_id, store_code, quantity, price, sold_at FROM repaired
"""

QUARANTINED_LINES = f"""
WITH {_IMPUTATION_CTES} SELECT line_id, sale_id, reason FROM repaired WHERE reason IS NOT NULL
"""

SALES_WITH_CURRENT_WEATHER = f"""
WITH {_IMPUTATION_CTES}, {RESPONSE_CTES}, weather AS (
    SELECT city, temperature, {json_field("doc", "main.humidity", "DOUBLE")} AS humidity
    FROM answers WHERE lookup_by = 'name' QUALIFY row_number() OVER (PARTITION BY city {NEWEST_FIRST}) = 1)
SELECT sale_id, customer_id, product_id, store_code, {truncate_to_int("quantity")} AS quantity, price,
       sale_time AS sold_at, temperature, humidity
FROM repaired LEFT JOIN weather USING (city) WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY line_id) = 1
"""

DAILY_SALES_WITH_WEATHER = f"""
WITH {LINE_CTES}, {DAILY_WEATHER_CTES}, sales AS (
    SELECT * FROM lines
    WHERE sale_id IS NOT NULL AND sale_time IS NOT NULL
      AND isfinite(price) AND price > 0 AND isfinite(quantity) AND quantity > 0
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY line_id) = 1),
days AS (
    SELECT CAST(sale_time AS DATE) AS sale_date, city, count(*) AS sale_count, sum(quantity * price) AS revenue
    FROM sales GROUP BY ALL)
SELECT days.*, temp_c, humidity, description
FROM days LEFT JOIN daily_weather ON weather_date = sale_date AND daily_weather.city = days.city
"""

CHECK_VIOLATIONS = f"""
WITH {LINE_CTES}
SELECT line_id, 'quantity_positive' AS rule FROM lines WHERE quantity <= 0
UNION ALL SELECT line_id, 'price_not_negative' FROM lines WHERE price < 0
UNION ALL SELECT line_id, 'quantity_bounds' FROM lines
          WHERE quantity IS NOT NULL AND {truncate_to_int("quantity")} IS NULL
UNION ALL SELECT line_id, 'price_bounds' FROM lines WHERE price IS NOT NULL AND {round_to_cents("price", 10)} IS NULL
"""

ORPHANED_LINES = """
SELECT line_id, sale_id, customer_id FROM store_sales ANTI JOIN customer_file USING (customer_id)
WHERE customer_id IS NOT NULL
"""

TRANSACTIONS_WITH_AMOUNTS = f"WITH {_TRANSACTIONS_CTE} SELECT * FROM transactions"

SALES_BY_PRODUCT = f"""
WITH {_TRANSACTIONS_CTE} SELECT product_id, sum(total_amount) AS total_sales FROM transactions GROUP BY product_id
"""

TOP_CUSTOMERS = f"""
WITH {_TRANSACTIONS_CTE}
SELECT CAST(row_number() OVER (ORDER BY sum(total_amount) DESC, customer_id) AS INTEGER) AS place,
       customer_id, sum(total_amount) AS total_spent
FROM transactions GROUP BY customer_id QUALIFY place <= 5
"""
