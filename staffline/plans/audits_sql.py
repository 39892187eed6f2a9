"""Reference SQL (DuckDB dialect) for the audit jobs; see ``workforce_sql``."""

from __future__ import annotations

from staffline.plans.workforce_sql import (
    AGE_AT_HIRE_SQL, ALL_EMPLOYEES_SQL, CURRENT_DEPARTMENT_SQL, CURRENT_MANAGER_SQL,
    CURRENT_SALARY_SQL, stats_sql)

OPEN_END = "DATE '9999-01-01'"


def _key(table: str, cols: list[str]) -> str:
    parts = []
    for c in cols:
        if c.endswith("date"):
            parts.append(f"coalesce(strftime({c}, '%Y-%m-%d'), 'NULL')")
        else:
            parts.append(f"coalesce(CAST({c} AS VARCHAR), 'NULL')")
    key = " || '|' || ".join(parts)
    nulls = " OR ".join(f"{c} IS NULL" for c in cols)
    return f"""SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS row_count,
       CASE WHEN bool_or({nulls}) THEN 'null' ELSE 'duplicate' END AS reason
FROM {table} GROUP BY {', '.join(cols)} HAVING count(*) > 1 OR bool_or({nulls})"""


KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join([
    _key("employees", ["emp_no"]), _key("departments", ["dept_no"]),
    _key("dept_emp", ["emp_no", "dept_no"]), _key("dept_manager", ["emp_no", "dept_no"]),
    _key("salaries", ["emp_no", "from_date"])])


def _emp_key(name: str) -> str:
    return f"""SELECT '{name}' AS table_name, coalesce(CAST(emp_no AS VARCHAR), 'NULL') AS key_value,
       count(*) AS row_count, CASE WHEN emp_no IS NULL THEN 'null' ELSE 'duplicate' END AS reason
FROM {name} GROUP BY emp_no HAVING count(*) > 1 OR emp_no IS NULL"""


SNAPSHOT_KEY_VIOLATIONS_SQL = f"""
WITH current_department AS ({CURRENT_DEPARTMENT_SQL}),
current_manager AS ({CURRENT_MANAGER_SQL}),
current_salary AS ({CURRENT_SALARY_SQL}),
all_employees AS ({ALL_EMPLOYEES_SQL})
{_emp_key('current_department')}
UNION ALL {_emp_key('current_manager')}
UNION ALL {_emp_key('current_salary')}
UNION ALL {_emp_key('all_employees')}"""

DEPARTMENTS_WITHOUT_MANAGER_SQL = f"""
WITH cm AS ({CURRENT_MANAGER_SQL}),
per AS (SELECT cm.dept_no, count(*) AS n, count(e.emp_no) AS known
        FROM cm LEFT JOIN employees e ON e.emp_no = cm.emp_no GROUP BY cm.dept_no)
SELECT d.dept_no, d.dept_name,
       CASE WHEN per.n IS NULL THEN 'no_manager' ELSE 'unknown_employee' END AS cause
FROM departments d LEFT JOIN per ON per.dept_no = d.dept_no
WHERE per.n IS NULL OR per.known = 0"""

MANAGER_TERMS_SQL = f"""
WITH r AS (SELECT DISTINCT emp_no, dept_no, from_date, to_date FROM dept_manager),
cm AS ({CURRENT_MANAGER_SQL})
SELECT r.dept_no, d.dept_name, r.emp_no, e.first_name || ' ' || e.last_name AS mgr_name,
       r.from_date, r.to_date,
       CASE WHEN r.to_date IS NULL OR r.to_date = {OPEN_END} THEN NULL
            ELSE CAST(datediff('day', r.from_date, r.to_date) AS INTEGER) END AS term_days,
       EXISTS (SELECT 1 FROM cm WHERE cm.emp_no = r.emp_no AND cm.dept_no = r.dept_no
               AND cm.from_date = r.from_date AND cm.to_date = r.to_date) AS is_current
FROM r LEFT JOIN employees e ON e.emp_no = r.emp_no
LEFT JOIN departments d ON d.dept_no = r.dept_no"""

MANAGER_TENURE_STATS_SQL = "SELECT * FROM " + stats_sql(
    f"SELECT dept_no, CAST(datediff('day', from_date, to_date) AS INTEGER) AS term_days "
    f"FROM (SELECT DISTINCT * FROM dept_manager) WHERE to_date IS NOT NULL AND to_date <> {OPEN_END} "
    f"AND to_date >= from_date", "term_days", ["dept_no"])

DEPARTMENT_TENURE_STATS_SQL = f"""
WITH cd AS ({CURRENT_DEPARTMENT_SQL})
SELECT * FROM {stats_sql(
    "SELECT dept_no, CAST(datediff('day', from_date, DATE '2026-06-30') AS INTEGER) AS tenure_days "
    f"FROM cd WHERE to_date = {OPEN_END} AND from_date <= DATE '2026-06-30'", "tenure_days", ["dept_no"])}"""

SALARY_CONFLICTS_SQL = """
SELECT emp_no, from_date, count(DISTINCT (salary, to_date)) AS versions,
       min(salary) AS min_salary, max(salary) AS max_salary
FROM salaries GROUP BY emp_no, from_date
HAVING count(DISTINCT salary) + max(CASE WHEN salary IS NULL THEN 1 ELSE 0 END) >= 2"""

IMPLAUSIBLE_AGES_SQL = f"""
SELECT emp_no, birth_date, hire_date, age_years_365,
       CASE WHEN age_days IS NULL THEN 'missing_date'
            WHEN age_years_365 < 16 THEN 'too_young' ELSE 'too_old' END AS problem
FROM ({AGE_AT_HIRE_SQL})
WHERE age_days IS NULL OR age_years_365 < 16 OR age_years_365 > 70"""

GENDER_VALUE_PROFILE_SQL = """
SELECT gender, count(*) AS row_count, coalesce(gender IN ('F', 'M'), false) AS in_cohort
FROM employees GROUP BY gender"""

EMPLOYEES_WITHOUT_DEPARTMENT_SQL = f"""
SELECT emp_no, first_name, last_name, hire_date FROM employees
WHERE emp_no NOT IN (SELECT emp_no FROM ({CURRENT_DEPARTMENT_SQL}))"""

EMPLOYEES_WITHOUT_SALARY_SQL = f"""
SELECT emp_no, CASE WHEN emp_no IN (SELECT emp_no FROM salaries) THEN 'split_latest'
                    ELSE 'no_history' END AS cause
FROM employees WHERE emp_no NOT IN (SELECT emp_no FROM ({CURRENT_SALARY_SQL}))"""


def _orphans(table: str, dept: bool) -> str:
    sql = f"""SELECT '{table}' AS table_name, 'emp_no' AS "column", CAST(emp_no AS VARCHAR) AS missing_value,
       count(*) AS row_count FROM {table} WHERE emp_no NOT IN (SELECT emp_no FROM employees) GROUP BY emp_no"""
    if dept:
        sql += f"""
UNION ALL SELECT '{table}', 'dept_no', dept_no, count(*) FROM {table}
WHERE dept_no NOT IN (SELECT dept_no FROM departments) GROUP BY dept_no"""
    return sql


ORPHAN_HISTORY_ROWS_SQL = "\nUNION ALL\n".join([
    _orphans("dept_emp", True), _orphans("dept_manager", True), _orphans("salaries", False)])


def _invalid(table: str) -> str:
    dept = "dept_no" if table != "salaries" else "CAST(NULL AS VARCHAR)"
    pay = "salary" if table == "salaries" else "CAST(NULL AS INTEGER)"
    return f"""SELECT '{table}' AS table_name, r.emp_no, r.dept_no, r.salary, r.from_date, r.to_date,
       CASE WHEN r.to_date IS NULL THEN 'null_end' WHEN r.to_date < r.from_date THEN 'ends_before_start'
            WHEN r.from_date < e.hire_date THEN 'before_hire' END AS problem
FROM (SELECT DISTINCT emp_no, {dept} AS dept_no, {pay} AS salary, from_date, to_date FROM {table}) r
LEFT JOIN employees e ON e.emp_no = r.emp_no
WHERE r.to_date IS NULL OR r.to_date < r.from_date OR r.from_date < e.hire_date"""


INVALID_HISTORY_PERIODS_SQL = "\nUNION ALL\n".join(_invalid(t) for t in ("dept_emp", "dept_manager", "salaries"))

DEPARTMENT_TIES_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM dept_emp WHERE to_date IS NOT NULL),
mx AS (SELECT emp_no, max(to_date) AS to_date FROM r GROUP BY emp_no),
t AS (SELECT r.emp_no, r.to_date, count(*) AS tied_rows FROM r JOIN mx USING (emp_no, to_date)
      GROUP BY r.emp_no, r.to_date HAVING count(*) >= 2)
SELECT t.emp_no, t.to_date, t.tied_rows, cd.dept_no AS chosen_dept_no
FROM t LEFT JOIN ({CURRENT_DEPARTMENT_SQL}) cd ON cd.emp_no = t.emp_no"""

# Pairwise on purpose: an independent statement of the rule, fine at test sizes.
OVERLAPPING_SALARY_PERIODS_SQL = """
WITH r AS (SELECT DISTINCT emp_no, salary, from_date, to_date FROM salaries WHERE from_date < to_date),
rn AS (SELECT *, row_number() OVER (PARTITION BY emp_no ORDER BY from_date, to_date, salary) AS id FROM r),
pairs AS (SELECT a.emp_no, greatest(a.from_date, b.from_date) AS d
          FROM rn a JOIN rn b ON a.emp_no = b.emp_no AND a.id < b.id
           AND a.from_date < b.to_date AND b.from_date < a.to_date),
pc AS (SELECT emp_no, count(*) AS overlap_pairs, min(d) AS first_overlap_day FROM pairs GROUP BY emp_no),
conc AS (SELECT a.emp_no, a.id, count(*) AS c FROM rn a JOIN rn b ON a.emp_no = b.emp_no
           AND b.from_date <= a.from_date AND a.from_date < b.to_date GROUP BY a.emp_no, a.id),
mc AS (SELECT emp_no, max(c) AS max_concurrent FROM conc GROUP BY emp_no)
SELECT pc.emp_no, pc.overlap_pairs, pc.first_overlap_day, mc.max_concurrent FROM pc JOIN mc USING (emp_no)"""

# Brute force on purpose: every month end joined to every assignment covering it.
DEPARTMENT_HEADCOUNT_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT emp_no, dept_no, from_date, to_date FROM dept_emp
           WHERE to_date IS NOT NULL AND from_date < to_date),
firsts AS (SELECT dept_no, min(last_day(from_date)) AS m0 FROM r
           WHERE last_day(from_date) < last_day(to_date) AND last_day(from_date) <= DATE '2026-06-30'
           GROUP BY dept_no),
months AS (SELECT f.dept_no, last_day(CAST(g AS DATE)) AS month_end
           FROM firsts f, generate_series(f.m0, DATE '2026-06-30', INTERVAL 1 MONTH) AS t(g))
SELECT m.dept_no, m.month_end,
       (SELECT count(*) FROM r WHERE r.dept_no = m.dept_no
          AND r.from_date <= m.month_end AND m.month_end < r.to_date) AS headcount,
       (SELECT count(*) FROM r WHERE r.dept_no = m.dept_no AND last_day(r.from_date) = m.month_end
          AND last_day(r.from_date) < last_day(r.to_date)) AS joiners,
       (SELECT count(*) FROM r WHERE r.dept_no = m.dept_no AND last_day(r.to_date) = m.month_end
          AND last_day(r.from_date) < last_day(r.to_date)) AS leavers
FROM months m"""

CLEAN_HISTORY_TABLES_SQL = """
WITH r AS (
  SELECT 'dept_emp' AS table_name, emp_no, dept_no, CAST(NULL AS INT) AS salary, from_date, to_date FROM dept_emp
  UNION ALL SELECT 'dept_manager', emp_no, dept_no, NULL, from_date, to_date FROM dept_manager
  UNION ALL SELECT 'salaries', emp_no, NULL, salary, from_date, to_date FROM salaries),
d AS (SELECT *, count(*) AS copies FROM r GROUP BY ALL),
f AS (SELECT *, CASE
    WHEN NOT EXISTS (SELECT 1 FROM employees e WHERE e.emp_no = d.emp_no) THEN 'unknown_employee'
    WHEN table_name <> 'salaries' AND NOT EXISTS (SELECT 1 FROM departments u WHERE u.dept_no = d.dept_no) THEN 'unknown_department'
    WHEN to_date IS NULL THEN 'no_end'
    WHEN to_date < from_date THEN 'ends_before_start' END AS fault FROM d),
k AS (SELECT *, row_number() OVER (
    PARTITION BY table_name, emp_no, CASE WHEN table_name = 'salaries' THEN CAST(from_date AS VARCHAR) ELSE dept_no END
    ORDER BY to_date DESC NULLS LAST, from_date DESC NULLS LAST, salary DESC NULLS LAST) AS place FROM f WHERE fault IS NULL)
SELECT table_name, emp_no, dept_no, salary, from_date, to_date, CASE WHEN place = 1 THEN 'kept' ELSE 'repeated_key' END AS outcome, copies FROM k
UNION ALL SELECT table_name, emp_no, dept_no, salary, from_date, to_date, fault, copies FROM f WHERE fault IS NOT NULL"""
