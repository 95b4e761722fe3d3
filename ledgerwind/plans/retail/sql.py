"""DuckDB SQL equivalents of the retail queries that do not use a trained model."""

from ledgerwind.plans.sql_terms import null_if_nan

SILVER_SALES = f"""
SELECT * REPLACE ({null_if_nan("unit_price")} AS unit_price), qty * {null_if_nan("unit_price")} AS revenue
FROM retail_sales WHERE qty >= 0
"""

DAILY_SALES = f"""
SELECT sale_date, store_id, sku, CAST(sum(qty) AS BIGINT) AS qty,
       coalesce(sum({null_if_nan("revenue")}), 0) AS revenue, CAST(coalesce(sum(promo), 0) AS BIGINT) AS promo_count
FROM ({SILVER_SALES})
WHERE sale_date IS NOT NULL AND store_id IS NOT NULL AND sku IS NOT NULL GROUP BY sale_date, store_id, sku
"""

_GOLD_CTES = f"""stocked AS (
    SELECT daily.*, CAST(max(on_hand) AS DOUBLE) AS on_hand
    FROM ({DAILY_SALES}) AS daily LEFT JOIN retail_inventory AS stock
      ON snapshot_date = sale_date AND stock.store_id = daily.store_id AND stock.sku = daily.sku
    GROUP BY ALL),
gold AS (SELECT * REPLACE (coalesce(on_hand, (SELECT median(on_hand) FROM stocked)) AS on_hand) FROM stocked)"""

_SERIES_WINDOW = "WINDOW series AS (PARTITION BY store_id, sku ORDER BY sale_date)"

GOLD_SALES = f"WITH {_GOLD_CTES} SELECT * FROM gold"

DEMAND_FEATURES = f"""
WITH {_GOLD_CTES}, features AS (
    SELECT sale_date, store_id, sku, qty,
           {", ".join(f"lag(qty, {n}) OVER series AS lag_{n}" for n in range(1, 8))},
           CAST(isodow(sale_date) - 1 AS INTEGER) AS weekday, CAST(month(sale_date) AS INTEGER) AS month,
           on_hand, promo_count
    FROM gold {_SERIES_WINDOW} QUALIFY lag_7 IS NOT NULL AND on_hand IS NOT NULL)
SELECT *, CASE WHEN sale_date <= max(sale_date) OVER () - 28 THEN 'train' ELSE 'test' END AS split
FROM features
"""

MOVING_AVERAGE_ERRORS = f"""
WITH predicted AS (
    SELECT *, avg(qty) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS prediction
    FROM ({DAILY_SALES}) {_SERIES_WINDOW} QUALIFY row_number() OVER series > 7)
SELECT store_id, sku, count(*) AS test_rows,
       avg(abs(qty - prediction) / greatest(qty, pow(2, -52))) AS mape,
       sqrt(avg(pow(qty - prediction, 2))) AS rmse
FROM predicted WHERE sale_date > (SELECT max(sale_date) - 28 FROM predicted) GROUP BY store_id, sku
"""

MOVING_AVERAGE_FORECAST = f"""
WITH RECURSIVE {_GOLD_CTES}, steps AS (
    SELECT store_id, sku, 0 AS step, CAST(NULL AS BIGINT) AS forecast_qty,
           list(qty ORDER BY sale_date DESC)[1:7] AS lags, arg_max(on_hand, sale_date) AS stock
    FROM gold GROUP BY store_id, sku HAVING count(on_hand) >= 7
    UNION ALL
    SELECT store_id, sku, step + 1, sold, list_prepend(sold, lags[1:6]), greatest(stock - sold, 0)
    FROM (SELECT *, CAST(greatest(round_even(least(list_sum(lags) / 7, stock), 0), 0) AS BIGINT) AS sold
          FROM steps WHERE step < 7))
SELECT store_id, sku, step, (SELECT max(sale_date) FROM gold) + step AS forecast_date, forecast_qty,
       stock AS stock_after
FROM steps WHERE step > 0
"""
