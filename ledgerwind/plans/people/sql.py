"""DuckDB SQL equivalents of the customer and employee jobs."""

from ledgerwind.plans.sql_terms import null_if_nan, null_if_missing_sql

_IS_VALID_EMAIL = r"coalesce(regexp_matches(email, '^[^@]+@[^@]+\.[^@]'), false)"
_CLEANED_EMAIL = f"CASE WHEN {_IS_VALID_EMAIL} THEN email ELSE 'abc@mail.example' END"

_CUSTOMERS_CTES = f"""customers AS (
    SELECT DISTINCT customer_id, {null_if_missing_sql("name")} AS name, {null_if_missing_sql("email")} AS email,
           {null_if_nan("age")} AS age, {null_if_missing_sql("city")} AS city
    FROM customer_file)"""

CLEANED_CUSTOMERS = f"""
WITH {_CUSTOMERS_CTES}
SELECT customer_id, coalesce(name, 'Unknown') AS name, {_CLEANED_EMAIL} AS email,
       CASE WHEN age > 0 THEN age ELSE (SELECT median(age) FROM customers WHERE age > 0) END AS age,
       coalesce(city, 'Pune') AS city
FROM customers
"""

CUSTOMER_REPAIR_COUNTS = f"""
WITH {_CUSTOMERS_CTES}
SELECT (SELECT count(*) FROM customer_file) AS rows_read, count(*) AS rows_kept,
       count(*) FILTER (NOT {_IS_VALID_EMAIL}) AS emails_replaced,
       count(*) FILTER (age IS NULL OR age <= 0) AS ages_repaired,
       count(*) - count(name) AS names_filled, count(*) - count(city) AS cities_filled,
       median(age) FILTER (age > 0) AS median_age
FROM customers
"""

REPEATED_CUSTOMER_KEYS = """
SELECT column_name, key_value, count(*) AS row_count
FROM (SELECT 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS key_value FROM customer_file
      UNION ALL SELECT 'email', email FROM customer_file)
WHERE key_value IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

CLEANED_EMPLOYEES = rf"""
WITH employees AS (
    SELECT DISTINCT emp_id, {null_if_missing_sql("name")} AS name, {null_if_missing_sql("email")} AS email,
           {null_if_missing_sql("joining_date")} AS joining_date, {null_if_missing_sql("department")} AS department,
           {null_if_nan("salary")} AS salary
    FROM employee_file),
stripped AS (
    SELECT *, regexp_replace(department, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS label FROM employees)
SELECT emp_id, coalesce(name, 'Unknown') AS name, {_CLEANED_EMAIL} AS email,
       coalesce(joining_date, 'Unknown') AS joining_date,
       CASE lower(label) WHEN 'hr' THEN 'Human Resources' WHEN 'it' THEN 'Information Technology' WHEN '' THEN ''
            ELSE array_to_string([
                CASE WHEN i > 1 AND regexp_matches(substr(label, i - 1, 1), '\pL')
                     THEN lower(substr(label, i, 1)) ELSE upper(substr(label, i, 1)) END
                FOR i IN generate_series(1, length(label))], '')
       END AS department,
       CASE WHEN salary > 0 THEN salary ELSE (SELECT median(salary) FROM employees WHERE salary > 0) END AS salary
FROM stripped
"""
