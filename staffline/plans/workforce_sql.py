"""Reference SQL (DuckDB dialect) for the workforce jobs.

Each constant states, in plain SQL over the source tables (``employees``,
``departments``, ``dept_emp``, ``dept_manager``, ``salaries``), what the
matching job returns.  The tests run them in DuckDB and compare the results
with the Spark jobs.  They are deliberately written the direct way - windows,
``row_number`` medians - as an independent statement of the rules, not as a
copy of the Spark plans.
"""

from __future__ import annotations


def _keys(keys: list[str], suffix: str = ", ") -> str:
    return (", ".join(keys) + suffix) if keys else ""


def stats_sql(src: str, value: str, keys: list[str]) -> str:
    """n, mean, positional median and sample stddev of ``value`` per ``keys`` over ``src``."""
    part = f"PARTITION BY {', '.join(keys)}" if keys else ""
    group = f"GROUP BY {', '.join(keys)}" if keys else ""
    on = " AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in keys) or "TRUE"
    sel = ", ".join(f"a.{c}" for c in keys)
    return f"""(
WITH src AS ({src}),
mom AS (SELECT {_keys(keys)}count({value}) AS n, avg(CAST({value} AS DOUBLE)) AS mean,
               stddev_samp(CAST({value} AS DOUBLE)) AS stddev FROM src {group}),
ranked AS (SELECT {_keys(keys)}{value} AS x,
                  row_number() OVER ({part} ORDER BY {value}) AS rn,
                  count(*) OVER ({part}) AS cnt
           FROM src WHERE {value} IS NOT NULL),
med AS (SELECT {_keys(keys)}avg(CAST(x AS DOUBLE)) AS median FROM ranked
        WHERE rn = (cnt + 1) // 2 OR rn = cnt // 2 + 1 {group})
SELECT {_keys([sel] if keys else [])}a.n, a.mean, b.median, a.stddev
FROM mom a LEFT JOIN med b ON {on})"""


CURRENT_DEPARTMENT_SQL = """
SELECT emp_no, dept_no, from_date, to_date FROM (
  SELECT *, row_number() OVER (PARTITION BY emp_no
                               ORDER BY to_date DESC, from_date DESC NULLS LAST, dept_no) AS rn
  FROM dept_emp WHERE to_date IS NOT NULL) WHERE rn = 1"""

CURRENT_MANAGER_SQL = """
SELECT DISTINCT m.emp_no, m.dept_no, m.from_date, m.to_date
FROM dept_manager m
JOIN (SELECT dept_no, max(to_date) AS t FROM dept_manager GROUP BY dept_no) x
  ON m.dept_no = x.dept_no AND m.to_date = x.t"""

CURRENT_SALARY_SQL = """
SELECT emp_no, salary, from_date, to_date FROM (
  SELECT s.*, row_number() OVER (PARTITION BY s.emp_no ORDER BY s.salary DESC NULLS LAST) AS rn
  FROM salaries s
  JOIN (SELECT emp_no, max(from_date) AS f, max(to_date) AS t FROM salaries GROUP BY emp_no) x
    ON s.emp_no = x.emp_no AND s.from_date = x.f AND s.to_date = x.t) WHERE rn = 1"""


def _years(days: str, num: int, den: int) -> str:
    q = f"((abs({days}) * {2000 * den} + {num}) // {2 * num}) * sign({days})"
    return f"CAST(CAST({q} AS DECIMAL(18,0)) * CAST(0.001 AS DECIMAL(4,3)) AS DECIMAL(9,3))"


AGE_AT_HIRE_SQL = f"""
SELECT emp_no, birth_date, first_name, last_name, gender, hire_date,
       CAST(datediff('day', birth_date, hire_date) AS INTEGER) AS age_days,
       {_years("datediff('day', birth_date, hire_date)", 365, 1)} AS age_years_365,
       {_years("datediff('day', birth_date, hire_date)", 1461, 4)} AS age_years_365_25
FROM employees"""

ALL_EMPLOYEES_SQL = f"""
WITH ages AS ({AGE_AT_HIRE_SQL}),
cd AS ({CURRENT_DEPARTMENT_SQL}),
cs AS ({CURRENT_SALARY_SQL}),
cm AS ({CURRENT_MANAGER_SQL}),
role AS (SELECT emp_no, dept_no AS mgr_dept, from_date AS mgr_dept_from_date,
                to_date AS mgr_dept_to_date
         FROM (SELECT *, row_number() OVER (PARTITION BY emp_no ORDER BY dept_no, from_date) AS rn
               FROM cm) WHERE rn = 1)
SELECT e.emp_no, e.birth_date, e.first_name, e.last_name, e.gender, e.hire_date,
       e.age_years_365 AS age_at_hire_years,
       cd.dept_no, d.dept_name, cd.from_date AS dept_from_date, cd.to_date AS dept_to_date,
       cs.salary, cs.from_date AS salary_from_date, cs.to_date AS salary_to_date,
       r.mgr_dept, r.mgr_dept_from_date, r.mgr_dept_to_date
FROM ages e
LEFT JOIN cd ON cd.emp_no = e.emp_no
LEFT JOIN departments d ON d.dept_no = cd.dept_no
LEFT JOIN cs ON cs.emp_no = e.emp_no
LEFT JOIN role r ON r.emp_no = e.emp_no"""


def _over_wide(body: str) -> str:
    return f"WITH all_employees AS ({ALL_EMPLOYEES_SQL})\n{body}"


def _currency(x: str) -> str:
    """'$' + x rounded half away from zero to 3 places with thousands separators."""
    r = f"CAST(round(CAST({x} AS DECIMAL(38,10)), 3) AS DOUBLE)"
    return f"CASE WHEN {x} IS NULL THEN NULL ELSE '$' || format('{{:,.3f}}', {r} + 0.0) END"


def _grouped(x: str) -> str:
    r = f"CAST(round(CAST({x} AS DECIMAL(38,10)), 3) AS DOUBLE)"
    return f"CASE WHEN {x} IS NULL THEN NULL ELSE format('{{:,.3f}}', {r} + 0.0) END"


AGE_STATS_SQL = f"""
WITH ages AS ({AGE_AT_HIRE_SQL})
SELECT '365' AS basis, * FROM {stats_sql("SELECT age_years_365 AS v FROM ages", "v", [])}
UNION ALL
SELECT '365.25' AS basis, * FROM {stats_sql("SELECT age_years_365_25 AS v FROM ages", "v", [])}"""

AGE_STATS_BY_GENDER_SQL = f"""
WITH ages AS ({AGE_AT_HIRE_SQL}),
cohorts AS (SELECT * FROM (VALUES ('F'), ('M')) AS c(gender)),
s365 AS {stats_sql("SELECT gender, age_years_365 AS v FROM ages WHERE gender IN ('F', 'M')", "v", ["gender"])},
s36525 AS {stats_sql("SELECT gender, age_years_365_25 AS v FROM ages WHERE gender IN ('F', 'M')", "v", ["gender"])}
SELECT c.gender, '365' AS basis, coalesce(s.n, 0) AS n, s.mean, s.median, s.stddev
FROM cohorts c LEFT JOIN s365 s ON s.gender = c.gender
UNION ALL
SELECT c.gender, '365.25' AS basis, coalesce(s.n, 0) AS n, s.mean, s.median, s.stddev
FROM cohorts c LEFT JOIN s36525 s ON s.gender = c.gender"""

AGE_STATS_BY_DEPARTMENT_SQL = _over_wide(
    f"SELECT * FROM {stats_sql('SELECT dept_no, age_at_hire_years FROM all_employees', 'age_at_hire_years', ['dept_no'])}")

SALARY_STATS_SQL = f"""
WITH cs AS ({CURRENT_SALARY_SQL})
SELECT * FROM {stats_sql("SELECT salary FROM cs", "salary", [])}"""

SALARY_BY_GENDER_SQL = _over_wide(f"""
, s AS {stats_sql("SELECT gender, salary FROM all_employees WHERE gender IN ('F', 'M')", "salary", ["gender"])}
SELECT c.gender, coalesce(s.n, 0) AS n, s.mean, s.median, s.stddev
FROM (VALUES ('F'), ('M')) AS c(gender) LEFT JOIN s ON s.gender = c.gender""".replace("\n, s AS", "SELECT * FROM (WITH s AS", 1) + ")")

SALARY_BY_DEPARTMENT_SQL = _over_wide(f"""
SELECT dept_no, dept_name, {_currency('mean')} AS avg_salary, {_currency('median')} AS median_salary,
       {_currency('stddev')} AS stddev_salary
FROM {stats_sql("SELECT dept_no, dept_name, salary FROM all_employees", "salary", ["dept_no", "dept_name"])}
ORDER BY dept_no NULLS FIRST""")

SALARY_BY_DEPARTMENT_GENDER_SQL = _over_wide(
    f"SELECT * FROM {stats_sql('SELECT dept_no, gender, salary FROM all_employees', 'salary', ['dept_no', 'gender'])}")

SALARY_BY_HIRE_YEAR_SQL = _over_wide(
    f"SELECT * FROM {stats_sql('SELECT CAST(year(hire_date) AS INTEGER) AS hire_year, salary FROM all_employees', 'salary', ['hire_year'])}")

HIRE_COHORT_BY_GENDER_SQL = _over_wide(
    "SELECT * FROM " + stats_sql(
        "SELECT CAST(year(hire_date) AS INTEGER) AS hire_year, gender, salary FROM all_employees "
        "WHERE gender IN ('F', 'M') AND hire_date IS NOT NULL", "salary", ["hire_year", "gender"]))

SALARY_HISTORY_BY_YEAR_SQL = (
    "SELECT * FROM " + stats_sql(
        "SELECT CAST(year(from_date) AS INTEGER) AS start_year, salary "
        "FROM (SELECT DISTINCT emp_no, salary, from_date, to_date FROM salaries)", "salary", ["start_year"]))

DEPARTMENT_POSITIONAL_MEDIAN_SQL = _over_wide("""
, ranked AS (SELECT dept_no, salary, row_number() OVER (PARTITION BY dept_no ORDER BY salary) AS rn,
                    count(*) OVER (PARTITION BY dept_no) AS cnt
             FROM all_employees WHERE salary IS NOT NULL),
mid AS (SELECT dept_no, max(CASE WHEN rn = (cnt + 1) // 2 THEN salary END) AS lower_middle,
               max(CASE WHEN rn = cnt // 2 + 1 THEN salary END) AS upper_middle
        FROM ranked GROUP BY dept_no)
SELECT g.dept_no, g.n, m.lower_middle, m.upper_middle,
       (CAST(m.lower_middle AS DOUBLE) + m.upper_middle) / 2 AS median
FROM (SELECT dept_no, count(salary) AS n FROM all_employees GROUP BY dept_no) g
LEFT JOIN mid m ON m.dept_no IS NOT DISTINCT FROM g.dept_no""".replace("\n, ranked AS", "SELECT * FROM (WITH ranked AS", 1) + ")")

SUMMARY_REPORT_SQL = _over_wide(f"""
SELECT * FROM (
WITH ages AS ({AGE_AT_HIRE_SQL}),
cs AS ({CURRENT_SALARY_SQL}),
a1 AS {stats_sql("SELECT age_years_365 AS v FROM ages", "v", [])},
a2 AS {stats_sql("SELECT age_years_365_25 AS v FROM ages", "v", [])},
s0 AS {stats_sql("SELECT salary FROM cs", "salary", [])},
sf AS {stats_sql("SELECT salary FROM all_employees WHERE gender = 'F'", "salary", [])},
sm AS {stats_sql("SELECT salary FROM all_employees WHERE gender = 'M'", "salary", [])}
SELECT '2.4.a.i' AS exercise, 'Age at Hire Date using 365' AS description,
       {_grouped('mean')} AS avg_value, {_grouped('median')} AS median_value, {_grouped('stddev')} AS stddev_value FROM a1
UNION ALL SELECT '2.4.a.i', 'Age at Hire Date using 365.25', {_grouped('mean')}, {_grouped('median')}, {_grouped('stddev')} FROM a2
UNION ALL SELECT '2.4.a.ii', 'Salaries', {_currency('mean')}, {_currency('median')}, {_currency('stddev')} FROM s0
UNION ALL SELECT '2.4.a.iii', 'Salaries:  Female', {_currency('mean')}, {_currency('median')}, {_currency('stddev')} FROM sf
UNION ALL SELECT '2.4.a.iii', 'Salaries:  Male', {_currency('mean')}, {_currency('median')}, {_currency('stddev')} FROM sm)""")


def _pct(x: str) -> str:
    r = f"CAST(round(CAST({x} AS DECIMAL(38,10)), 3) AS DOUBLE)"
    return f"CASE WHEN {x} IS NULL THEN NULL ELSE format('{{:,.3f}}', {r} + 0.0) || '%' END"


MANAGER_VS_DEPARTMENT_SQL = _over_wide(f"""
SELECT * FROM (
WITH cm AS ({CURRENT_MANAGER_SQL}),
st AS {stats_sql("SELECT dept_no, salary FROM all_employees WHERE mgr_dept IS NULL AND dept_no IS NOT NULL", "salary", ["dept_no"])},
heads AS (SELECT dept_no, min(emp_no) AS mgr_emp_no FROM cm GROUP BY dept_no),
j AS (SELECT st.dept_no, st.mean AS a, st.median AS m, CAST(w.salary AS DOUBLE) AS s,
             w.first_name, w.last_name, h.mgr_emp_no
      FROM st JOIN heads h ON h.dept_no = st.dept_no
      JOIN all_employees w ON w.emp_no = h.mgr_emp_no)
SELECT j.dept_no, d.dept_name, {_currency('a')} AS dept_avg, {_currency('m')} AS dept_median,
       {_currency('s')} AS mgr_salary, j.first_name || ' ' || j.last_name AS mgr_name, j.mgr_emp_no,
       {_pct('abs(a - s) / nullif((a + s) / 2, 0) * 100')} AS avg_pct_diff,
       {_pct('abs(m - s) / nullif((m + s) / 2, 0) * 100')} AS median_pct_diff,
       {_pct('(s - a) / nullif(abs(a), 0) * 100')} AS avg_pct_change_by_mgr,
       {_pct('(a - s) / nullif(abs(s), 0) * 100')} AS avg_pct_change_by_dept,
       {_pct('(s - m) / nullif(abs(m), 0) * 100')} AS median_pct_change_by_mgr,
       {_pct('(m - s) / nullif(abs(s), 0) * 100')} AS median_pct_change_by_dept
FROM j LEFT JOIN departments d ON d.dept_no = j.dept_no
ORDER BY j.dept_no)""")

MANAGER_ROSTER_SQL = _over_wide("""
SELECT emp_no, first_name, last_name, gender, hire_date, dept_no, dept_name, dept_from_date,
       dept_to_date, salary, salary_from_date, salary_to_date, mgr_dept, mgr_dept_from_date,
       mgr_dept_to_date
FROM all_employees WHERE mgr_dept IS NOT NULL ORDER BY mgr_dept, emp_no""")

MANAGER_SALARIES_SQL = _over_wide(f"""
SELECT dept_no, dept_name, {_grouped('salary')} AS mgr_salary, emp_no,
       first_name || ' ' || last_name AS mgr_name
FROM all_employees WHERE mgr_dept IS NOT NULL""")

EMPLOYEES_SQL = "SELECT emp_no, birth_date, first_name, last_name, gender, hire_date FROM employees"
