"""Reference SQL (DuckDB dialect) for the comparison jobs; see ``workforce_sql``."""

from __future__ import annotations

from staffline.plans.workforce_sql import (
    ALL_EMPLOYEES_SQL, CURRENT_DEPARTMENT_SQL, CURRENT_SALARY_SQL, stats_sql)

AS_OF = "DATE '2015-01-01'"


def _wide(body: str) -> str:
    return f"WITH all_employees AS ({ALL_EMPLOYEES_SQL})\nSELECT * FROM ({body})"


def _pct_change(new: str, base: str) -> str:
    return f"(CAST({new} AS DOUBLE) - {base}) / nullif(abs(CAST({base} AS DOUBLE)), 0) * 100"


def _pct_diff(a: str, b: str) -> str:
    return f"abs(CAST({a} AS DOUBLE) - {b}) / nullif((CAST({a} AS DOUBLE) + {b}) / 2, 0) * 100"


SALARY_GROWTH_SQL = f"""
WITH cs AS ({CURRENT_SALARY_SQL}),
first AS (SELECT emp_no, salary FROM (
  SELECT *, row_number() OVER (PARTITION BY emp_no
           ORDER BY from_date, to_date NULLS LAST, salary NULLS LAST) AS rn FROM salaries) WHERE rn = 1)
SELECT cs.emp_no, f.salary AS first_salary, cs.salary AS current_salary,
       {_pct_change('cs.salary', 'f.salary')} AS pct_change
FROM cs LEFT JOIN first f ON f.emp_no = cs.emp_no"""

SALARY_GROWTH_BY_DEPARTMENT_SQL = _wide(f"""
WITH g AS ({SALARY_GROWTH_SQL})
SELECT * FROM {stats_sql("SELECT w.dept_no, g.pct_change FROM g JOIN all_employees w ON w.emp_no = g.emp_no", "pct_change", ["dept_no"])}""")

DEPARTMENT_VS_COMPANY_SQL = _wide(f"""
WITH c AS {stats_sql("SELECT salary FROM all_employees", "salary", [])},
d AS {stats_sql("SELECT dept_no, salary FROM all_employees", "salary", ["dept_no"])}
SELECT d.dept_no, d.mean AS dept_mean, d.median AS dept_median, c.mean AS company_mean,
       c.median AS company_median, {_pct_change('d.mean', 'c.mean')} AS avg_pct_change,
       {_pct_change('d.median', 'c.median')} AS median_pct_change
FROM d, c""")

GENDER_GAP_BY_DEPARTMENT_SQL = _wide(f"""
WITH s AS {stats_sql("SELECT dept_no, gender, salary FROM all_employees WHERE gender IN ('F', 'M')", "salary", ["dept_no", "gender"])},
g AS (SELECT DISTINCT dept_no FROM all_employees),
p AS (SELECT g.dept_no,
             max(CASE WHEN s.gender = 'F' THEN s.mean END) AS f_mean,
             max(CASE WHEN s.gender = 'F' THEN s.median END) AS f_median,
             max(CASE WHEN s.gender = 'M' THEN s.mean END) AS m_mean,
             max(CASE WHEN s.gender = 'M' THEN s.median END) AS m_median
      FROM g LEFT JOIN s ON s.dept_no IS NOT DISTINCT FROM g.dept_no GROUP BY g.dept_no)
SELECT dept_no, f_mean, f_median, m_mean, m_median, {_pct_diff('f_mean', 'm_mean')} AS avg_pct_diff,
       {_pct_diff('f_median', 'm_median')} AS median_pct_diff FROM p""")

EMPLOYEE_VS_DEPARTMENT_SQL = _wide(f"""
WITH d AS {stats_sql("SELECT dept_no, salary FROM all_employees WHERE dept_no IS NOT NULL", "salary", ["dept_no"])}
SELECT w.emp_no, w.dept_no, w.salary, d.mean AS dept_mean, d.median AS dept_median,
       {_pct_change('w.salary', 'd.mean')} AS pct_change_vs_mean,
       {_pct_change('w.salary', 'd.median')} AS pct_change_vs_median
FROM all_employees w JOIN d ON d.dept_no = w.dept_no""")

TOP_EARNER_VS_DEPARTMENT_SQL = _wide(f"""
WITH staff AS (SELECT dept_no, emp_no, salary FROM all_employees
               WHERE mgr_dept IS NULL AND dept_no IS NOT NULL AND salary IS NOT NULL),
lead AS (SELECT dept_no, emp_no, salary FROM (SELECT *, row_number() OVER (
           PARTITION BY dept_no ORDER BY salary DESC, emp_no) AS rn FROM staff) WHERE rn = 1),
o AS {stats_sql("SELECT s.dept_no, s.salary FROM staff s WHERE s.emp_no NOT IN (SELECT emp_no FROM lead)", "salary", ["dept_no"])}
SELECT l.dept_no, l.emp_no AS leader_emp_no, l.salary AS leader_salary, o.mean AS others_mean,
       o.median AS others_median, {_pct_diff('o.mean', 'l.salary')} AS avg_pct_diff,
       {_pct_diff('o.median', 'l.salary')} AS median_pct_diff
FROM lead l JOIN o ON o.dept_no = l.dept_no WHERE o.n > 0""")

TOP_PAID_PER_DEPARTMENT_SQL = _wide("""
SELECT dept_no, salary_rank, emp_no, salary FROM (
  SELECT dept_no, emp_no, salary, CAST(row_number() OVER (PARTITION BY dept_no
         ORDER BY salary DESC, emp_no) AS INTEGER) AS salary_rank
  FROM all_employees WHERE dept_no IS NOT NULL AND salary IS NOT NULL) WHERE salary_rank <= 10""")

SALARY_AS_OF_DATE_SQL = f"""
SELECT emp_no, salary, from_date, to_date FROM (
  SELECT *, row_number() OVER (PARTITION BY emp_no ORDER BY from_date DESC, salary DESC NULLS LAST) AS rn
  FROM salaries WHERE from_date <= {AS_OF} AND {AS_OF} < to_date) WHERE rn = 1"""

DEPARTMENT_AS_OF_DATE_SQL = f"""
SELECT emp_no, dept_no, from_date, to_date FROM (
  SELECT *, row_number() OVER (PARTITION BY emp_no ORDER BY from_date DESC, dept_no) AS rn
  FROM dept_emp WHERE from_date <= {AS_OF} AND {AS_OF} < to_date) WHERE rn = 1"""

MANAGER_VS_DEPARTMENT_AS_OF_SQL = f"""
WITH pay AS ({SALARY_AS_OF_DATE_SQL}),
dept AS ({DEPARTMENT_AS_OF_DATE_SQL}),
mg AS (SELECT * FROM dept_manager WHERE from_date <= {AS_OF} AND {AS_OF} < to_date),
heads AS (SELECT dept_no, min(emp_no) AS mgr_emp_no FROM mg GROUP BY dept_no),
staff AS (SELECT d.dept_no, p.salary FROM employees e JOIN dept d ON d.emp_no = e.emp_no
          JOIN pay p ON p.emp_no = e.emp_no WHERE e.emp_no NOT IN (SELECT emp_no FROM mg)),
st AS {stats_sql("SELECT * FROM staff", "salary", ["dept_no"])}
SELECT st.dept_no, h.mgr_emp_no, p.salary AS mgr_salary, st.mean AS dept_mean, st.median AS dept_median,
       {_pct_change('p.salary', 'st.mean')} AS avg_pct_change_by_mgr,
       {_pct_change('p.salary', 'st.median')} AS median_pct_change_by_mgr
FROM st JOIN heads h ON h.dept_no = st.dept_no
JOIN employees e ON e.emp_no = h.mgr_emp_no
JOIN pay p ON p.emp_no = h.mgr_emp_no
WHERE st.n > 0 AND p.salary IS NOT NULL"""

SALARY_RANK_SLICE_SQL = f"""
WITH cs AS ({CURRENT_SALARY_SQL})
SELECT position, emp_no, salary FROM (
  SELECT row_number() OVER (ORDER BY salary, emp_no) AS position, emp_no, salary
  FROM cs WHERE salary IS NOT NULL) WHERE position BETWEEN 1001 AND 1100"""

FORMATTED_CURRENT_SALARIES_SQL = f"""
WITH cs AS ({CURRENT_SALARY_SQL})
SELECT emp_no, salary,
       CASE WHEN salary IS NULL THEN NULL ELSE '$' || format('{{:,.3f}}', CAST(salary AS DOUBLE)) END AS salary_text,
       CASE WHEN salary IS NULL THEN NULL ELSE '$' || format('{{:,}}', salary) END AS salary_text_0
FROM cs"""


def _fmt(x: str, places: int, prefix: str = "", suffix: str = "") -> str:
    r = f"CAST(round(CAST({x} AS DECIMAL(38,10)), {places}) AS DOUBLE)"
    return (f"CASE WHEN {x} IS NULL THEN NULL ELSE '{prefix}' || format('{{:,.{places}f}}', {r} + 0.0)"
            f" || '{suffix}' END")


SQL_FORMATTED_DEPARTMENT_PAY_SQL = _wide(f"""
SELECT dept_no, count(salary) AS n,
       {_fmt('avg(salary)', 2, '$')} AS avg_salary,
       {_fmt('max(salary)', 0, '$')} AS max_salary,
       {_fmt('avg(salary) / nullif(max(salary), 0) * 100', 1, '', '%')} AS avg_of_max
FROM all_employees WHERE dept_no IS NOT NULL GROUP BY dept_no""")

SALARY_BAND_REPORT_SQL = _wide("""
WITH b AS (SELECT dept_no, CAST(floor(salary / 10000) * 10000 AS BIGINT) AS band_start, count(*) AS employees
           FROM all_employees WHERE salary IS NOT NULL GROUP BY 1, 2)
SELECT dept_no, band_start, employees,
       employees / sum(employees) OVER (PARTITION BY dept_no) AS share,
       sum(employees) OVER (PARTITION BY dept_no ORDER BY band_start)
         / sum(employees) OVER (PARTITION BY dept_no) AS cumulative_share
FROM b""")

CASELESS_SALARY_COHORTS_SQL = _wide(f"""
SELECT * FROM {stats_sql("SELECT rtrim(lower(dept_no), ' ') AS dept_no, upper(rtrim(gender, ' ')) AS gender, salary "
                         "FROM all_employees WHERE upper(rtrim(gender, ' ')) IN ('F', 'M')", "salary", ["dept_no", "gender"])}""")

PROMOTION_INTERVALS_SQL = f"""
WITH pay AS (SELECT emp_no, from_date, max(salary) AS salary FROM salaries WHERE salary IS NOT NULL GROUP BY ALL),
steps AS (SELECT *, lag(salary) OVER (PARTITION BY emp_no ORDER BY from_date) AS before FROM pay),
pairs AS (SELECT emp_no, from_date AS increase_date,
                 lead(from_date) OVER (PARTITION BY emp_no ORDER BY from_date) AS next_increase_date
          FROM steps WHERE salary > before),
days AS (SELECT p.*, next_increase_date - increase_date AS days, d.dept_no
         FROM pairs p LEFT JOIN ({CURRENT_DEPARTMENT_SQL}) d ON d.emp_no = p.emp_no WHERE next_increase_date IS NOT NULL)
SELECT days.*, s.n, s.mean, s.median, s.stddev
FROM days JOIN {stats_sql("SELECT dept_no, days FROM days", "days", ["dept_no"])} s ON s.dept_no IS NOT DISTINCT FROM days.dept_no"""
