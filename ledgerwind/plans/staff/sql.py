"""DuckDB SQL equivalents of the staff queries."""

_ORGANISATION_CTES = """roles AS (
    SELECT role_code, title, CAST(salary AS DECIMAL(10,2)) AS salary
    FROM (VALUES (1, 'Junior Associate', 45000), (2, 'Analyst', 60000), (3, 'Senior Analyst', 75000),
                 (4, 'Manager', 90000), (5, 'Director', 120000)) AS listed(role_code, title, salary)),
departments(department_code, department_name) AS (
    VALUES (1, 'Sales'), (2, 'Marketing'), (3, 'Engineering'), (4, 'Human Resources'), (5, 'Finance'))"""

_VALID_CODES = "(coalesce(role_code, 1) BETWEEN 1 AND 5 AND coalesce(department_code, 1) BETWEEN 1 AND 5)"

_HIRES_CTES = f"""checked AS (
    SELECT * EXCLUDE (employee_id),
           CASE WHEN first_name IS NULL OR last_name IS NULL OR email IS NULL OR hire_date IS NULL
                THEN 'not_null'
                WHEN length(first_name) > 50 OR length(last_name) > 50 OR length(email) > 100 THEN 'too_long'
                WHEN NOT {_VALID_CODES} THEN 'foreign_key' END AS broken
    FROM staff_changes WHERE change_type = 'create'),
judged AS (
    SELECT *, CASE WHEN broken IS NOT NULL THEN broken
                   WHEN email IN (SELECT email FROM staff)
                     OR row_number() OVER (PARTITION BY email, broken ORDER BY change_id) > 1
                   THEN 'duplicate_email' ELSE 'accepted' END AS outcome
    FROM checked),
hires AS (
    SELECT *, CASE WHEN outcome = 'accepted'
                   THEN (SELECT coalesce(max(staff.employee_id), 0) FROM staff)
                        + row_number() OVER (PARTITION BY outcome ORDER BY change_id) END AS employee_id
    FROM judged)"""

_NET_UPDATES_CTE = f"""net AS (
    SELECT employee_id, count(*) AS updates,
           last(role_code ORDER BY change_id) FILTER (role_code IS NOT NULL) AS new_role,
           last(department_code ORDER BY change_id) FILTER (department_code IS NOT NULL) AS new_department
    FROM staff_changes
    WHERE change_type = 'update' AND {_VALID_CODES} AND coalesce(role_code, department_code) IS NOT NULL
    GROUP BY employee_id)"""

# Must be appended to a WITH clause that defines the ``employed`` CTE.
UPDATES_AND_DELETES_APPLIED = f"""{_NET_UPDATES_CTE}
SELECT employed.* REPLACE (coalesce(new_role, role_code) AS role_code,
                           coalesce(new_department, department_code) AS department_code)
FROM employed LEFT JOIN net USING (employee_id)
ANTI JOIN (SELECT employee_id FROM staff_changes WHERE change_type = 'delete') USING (employee_id)
"""

STAFF_AFTER_CHANGES = f"""
WITH {_HIRES_CTES}, employed AS (
    SELECT * FROM staff
    UNION ALL SELECT employee_id, first_name, last_name, email, hire_date, role_code, department_code
    FROM hires WHERE outcome = 'accepted'),
{UPDATES_AND_DELETES_APPLIED}
"""

HIRE_OUTCOMES = f"WITH {_HIRES_CTES} SELECT change_id, outcome, employee_id FROM hires"

HIRE_VIOLATIONS = """
UNPIVOT (
    SELECT change_id,
           CASE WHEN c.first_name IS NULL THEN 'not_null'
                WHEN length(c.first_name) > 50 THEN 'too_long' END AS first_name,
           CASE WHEN c.last_name IS NULL THEN 'not_null'
                WHEN length(c.last_name) > 50 THEN 'too_long' END AS last_name,
           CASE WHEN c.email IS NULL THEN 'not_null' WHEN length(c.email) > 100 THEN 'too_long' END AS email,
           CASE WHEN c.hire_date IS NULL THEN 'not_null' END AS hire_date,
           CASE WHEN c.role_code NOT BETWEEN 1 AND 5 THEN 'foreign_key' END AS role_code,
           CASE WHEN c.department_code NOT BETWEEN 1 AND 5 THEN 'foreign_key' END AS department_code
    FROM staff_changes c WHERE change_type = 'create')
ON COLUMNS(* EXCLUDE (change_id)) INTO NAME column_name VALUE rule
"""

UPDATE_PREVIEW = f"""
WITH {_NET_UPDATES_CTE}
SELECT employee_id, staff.role_code AS old_role_code, coalesce(new_role, staff.role_code) AS role_code,
       staff.department_code AS old_department_code,
       coalesce(new_department, staff.department_code) AS department_code, updates AS updates_applied
FROM staff JOIN net USING (employee_id)
"""

CHANGE_OUTCOME_COUNTS = f"""
WITH judged AS (
    SELECT change_type, employee_id,
           CASE WHEN change_type = 'update' AND role_code IS NULL AND department_code IS NULL THEN 'no_fields'
                WHEN employee_id IS NULL OR employee_id NOT IN (SELECT employee_id FROM staff) THEN 'no_match'
                WHEN change_type = 'update' AND NOT {_VALID_CODES} THEN 'refused'
                WHEN change_type = 'delete'
                 AND row_number() OVER (PARTITION BY change_type, employee_id ORDER BY change_id) > 1
                THEN 'no_match' ELSE 'applied' END AS outcome
    FROM staff_changes WHERE change_type IN ('update', 'delete'))
SELECT change_type, outcome, count(*) AS requests, count(DISTINCT employee_id) AS employees
FROM judged GROUP BY ALL
"""

DIRECTORY = f"""
WITH {_ORGANISATION_CTES}
SELECT employee_id, first_name, last_name, email, hire_date, title AS role_title, department_name, salary
FROM staff JOIN roles USING (role_code) JOIN departments USING (department_code) ORDER BY employee_id
"""

TOP_EARNERS = f"""
SELECT CAST(row_number() OVER (ORDER BY salary DESC, employee_id) AS INTEGER) AS place,
       employee_id, first_name, last_name, role_title AS title, department_name, salary
FROM ({DIRECTORY}) QUALIFY place <= 10
"""

SALARY_BY_ROLE = f"""
WITH {_ORGANISATION_CTES}
SELECT title, avg(salary) AS avg_salary, count(*) AS total_employees
FROM staff JOIN roles USING (role_code) GROUP BY title ORDER BY avg_salary DESC
"""

BLOCKED_DELETIONS = """
SELECT parent, CAST(code AS INTEGER) AS code, referring_employees, referring_employees > 0 AS blocked
FROM (SELECT 'role' AS parent, code, count(role_code) AS referring_employees
      FROM generate_series(1, 5) AS codes(code) LEFT JOIN staff ON role_code = code GROUP BY code
      UNION ALL SELECT 'department', code, count(department_code)
      FROM generate_series(1, 5) AS codes(code) LEFT JOIN staff ON department_code = code GROUP BY code)
"""
