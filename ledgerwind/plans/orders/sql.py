"""DuckDB SQL equivalents of the order jobs."""

from ledgerwind.plans.sql_terms import round_to_cents, truncate_to_int

_TOTAL = round_to_cents("o_totalprice", 12)

MONTHLY_REVENUE = f"""
SELECT strftime(o_orderdate, '%Y-%m') AS month, sum({_TOTAL}) AS total_revenue
FROM orders GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

MONTHLY_AVG_ORDER_VALUE = f"""
WITH months AS (
    SELECT strftime(o_orderdate, '%Y-%m') AS month, nullif(count({_TOTAL}), 0) AS n,
           CAST(sum({_TOTAL}) * 1000000 AS HUGEINT) AS millionths
    FROM orders GROUP BY 1)
SELECT month,
       CAST(CAST(sign(millionths) * ((2 * abs(millionths) + n) // (2 * n)) AS DECIMAL(22,0)) * 0.000001
            AS DECIMAL(16,6)) AS avg_order_value
FROM months ORDER BY 1 NULLS FIRST
"""

REVENUE_BY_CHANNEL = f"""
SELECT channel_name, sum({_TOTAL}) AS revenue
FROM orders JOIN (VALUES ('1-URGENT', 'Online Store'), ('2-HIGH', 'Retail Outlet'), ('3-MEDIUM', 'Mobile App'),
                         ('4-NOT SPECIFIED', 'Wholesale'), ('5-LOW', 'Partner Store'), ('6-NONE', 'Mail Order')
                 ) AS channels(o_orderpriority, channel_name) USING (o_orderpriority)
GROUP BY 1
"""

REVENUE_BY_PAYMENT_METHOD = f"""
SELECT method_name, sum({_TOTAL}) AS revenue
FROM orders JOIN (VALUES ('F', 'Credit Card'), ('O', 'Debit Card'), ('P', 'UPI'), ('C', 'Cash'),
                         ('N', 'Net Banking')) AS methods(o_orderstatus, method_name) USING (o_orderstatus)
GROUP BY 1
"""

PRICE_DEVIATION = f"""
SELECT l_orderkey AS order_id, p_partkey AS product_id, p_name AS product_name,
       {round_to_cents("l_extendedprice", 10)} AS unit_price, {round_to_cents("p_retailprice", 10)} AS base_price,
       unit_price - base_price AS deviation
FROM lineitem JOIN part ON l_partkey = p_partkey
"""

ORDER_LOAD_OUTCOMES = f"""
WITH customers AS (
    SELECT c_custkey AS id,
           CASE WHEN c_name IS NULL THEN 'not_null' WHEN length(c_name) > 100 THEN 'bounds'
                ELSE 'loaded' END AS outcome
    FROM customer),
products AS (
    SELECT p_partkey AS id, {round_to_cents("p_retailprice", 10)} AS price,
           CASE WHEN p_name IS NULL THEN 'not_null'
                WHEN length(p_name) > 100 OR (p_retailprice IS NOT NULL AND price IS NULL) THEN 'bounds'
                WHEN price <= 0 THEN 'check' ELSE 'loaded' END AS outcome
    FROM part),
sales AS (
    SELECT o_orderkey AS id, {_TOTAL} AS amount,
           CASE WHEN o_custkey IS NULL THEN 'not_null'
                WHEN o_totalprice IS NOT NULL AND amount IS NULL THEN 'bounds'
                WHEN o_custkey NOT IN (SELECT id FROM customers WHERE customers.outcome = 'loaded')
                THEN 'foreign_key' ELSE 'loaded' END AS outcome
    FROM orders),
typed_lines AS (
    SELECT *, {truncate_to_int("l_quantity")} AS quantity, {round_to_cents("l_extendedprice", 10)} AS price,
           TRY_CAST(quantity * CAST(price AS DECIMAL(21,2)) AS DECIMAL(12,2)) AS amount
    FROM lineitem),
lines AS (
    SELECT amount,
           CASE WHEN l_orderkey IS NULL OR l_partkey IS NULL THEN 'not_null'
                WHEN (l_quantity IS NOT NULL AND quantity IS NULL)
                  OR (l_extendedprice IS NOT NULL AND price IS NULL)
                  OR (quantity IS NOT NULL AND price IS NOT NULL AND amount IS NULL) THEN 'bounds'
                WHEN quantity <= 0 OR price < 0 THEN 'check'
                WHEN l_orderkey NOT IN (SELECT id FROM sales WHERE sales.outcome = 'loaded')
                  OR l_partkey NOT IN (SELECT id FROM products WHERE products.outcome = 'loaded')
                THEN 'foreign_key' ELSE 'loaded' END AS outcome
    FROM typed_lines)
SELECT table_name, outcome, count(*) AS row_count, sum(amount) FILTER (outcome = 'loaded') AS amount
FROM (SELECT 'orders' AS table_name, outcome, amount FROM sales
      UNION ALL SELECT 'order_lines', outcome, amount FROM lines
      UNION ALL SELECT 'customers', outcome, NULL FROM customers
      UNION ALL SELECT 'products', outcome, NULL FROM products)
GROUP BY ALL
"""
