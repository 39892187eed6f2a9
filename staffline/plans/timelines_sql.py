"""Plain SQL (DuckDB dialect) for the reports of ``timelines``."""

# Each day on which any period starts or ends, with the row in force of either history.
EMPLOYMENT_TIMELINE_SQL = """
WITH d AS (SELECT * FROM dept_emp WHERE from_date < to_date),
s AS (SELECT * FROM salaries WHERE from_date < to_date),
days AS (SELECT emp_no, from_date AS day FROM d UNION SELECT emp_no, to_date FROM d
         UNION SELECT emp_no, from_date FROM s UNION SELECT emp_no, to_date FROM s),
steps AS (SELECT emp_no, day, lead(day) OVER (PARTITION BY emp_no ORDER BY day) AS past FROM days),
dept AS (SELECT steps.emp_no, day, dept_no FROM steps JOIN d ON steps.emp_no = d.emp_no AND from_date <= day AND day < to_date
         QUALIFY row_number() OVER (PARTITION BY steps.emp_no, day ORDER BY from_date DESC, dept_no) = 1),
pay AS (SELECT steps.emp_no, day, salary FROM steps JOIN s ON steps.emp_no = s.emp_no AND from_date <= day AND day < to_date
        QUALIFY row_number() OVER (PARTITION BY steps.emp_no, day ORDER BY from_date DESC, salary DESC NULLS LAST) = 1),
known AS (SELECT emp_no, day, past, dept_no, salary FROM steps LEFT JOIN dept USING (emp_no, day) LEFT JOIN pay USING (emp_no, day)
          WHERE past IS NOT NULL AND (dept_no IS NOT NULL OR salary IS NOT NULL)),
marked AS (SELECT *, (lag(past) OVER w = day AND lag(dept_no) OVER w IS NOT DISTINCT FROM dept_no
                      AND lag(salary) OVER w IS NOT DISTINCT FROM salary) IS TRUE AS same
           FROM known WINDOW w AS (PARTITION BY emp_no ORDER BY day)),
runs AS (SELECT *, count(*) FILTER (NOT same) OVER (PARTITION BY emp_no ORDER BY day) AS run FROM marked)
SELECT emp_no, min(day) AS from_date, max(past) AS to_date, dept_no, salary FROM runs GROUP BY emp_no, run, dept_no, salary
"""

DEPARTMENT_PAYROLL_HISTORY_SQL = f"""
WITH timeline AS ({EMPLOYMENT_TIMELINE_SQL}),
months AS (SELECT unnest(generate_series(DATE '1980-01-01', DATE '2026-06-01', INTERVAL 1 MONTH))::DATE AS month),
paid AS (SELECT dept_no, month, emp_no, salary,
                least(to_date, (month + INTERVAL 1 MONTH)::DATE) - greatest(from_date, month) AS days
         FROM timeline JOIN months ON from_date < month + INTERVAL 1 MONTH AND month < to_date WHERE salary IS NOT NULL)
SELECT dept_no, month, count(DISTINCT emp_no), sum(days)::BIGINT, sum(days * salary::BIGINT)::DOUBLE / 365 FROM paid GROUP BY dept_no, month
"""

STAFF_SURVIVAL_CURVES_SQL = """
WITH rows AS (SELECT DISTINCT emp_no, dept_no, from_date, to_date FROM dept_emp WHERE from_date < to_date),
marked AS (SELECT *, coalesce(from_date > max(to_date) OVER (PARTITION BY emp_no, dept_no ORDER BY from_date, to_date
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS new FROM rows),
numbered AS (SELECT *, count(*) FILTER (new) OVER (PARTITION BY emp_no, dept_no ORDER BY from_date, to_date ROWS UNBOUNDED PRECEDING) AS stay FROM marked),
stays AS (SELECT dept_no, max(to_date) <= DATE '2026-06-30' AS gone, least(max(to_date), DATE '2026-06-30') - min(from_date) AS days
          FROM numbered GROUP BY emp_no, dept_no, stay),
ends AS (SELECT dept_no, days, count(*) AS leavers FROM stays WHERE gone GROUP BY dept_no, days),
risk AS (SELECT e.dept_no, e.days, count(*) AS at_risk, any_value(leavers) AS leavers
         FROM ends e JOIN stays s ON e.dept_no = s.dept_no AND s.days >= e.days GROUP BY e.dept_no, e.days),
curve AS (SELECT *, product(1 - leavers / at_risk) OVER w AS survival,
                 sum(CASE WHEN at_risk > leavers THEN leavers / (at_risk * (at_risk - leavers)) END) OVER w AS spread
          FROM risk WINDOW w AS (PARTITION BY dept_no ORDER BY days))
SELECT dept_no, days::INT, at_risk, leavers, survival, CASE WHEN survival > 0 THEN survival * sqrt(spread) END FROM curve
"""

PAY_RISES_BY_MANAGER_SQL = """
WITH pay AS (SELECT emp_no, from_date AS day, max(salary) AS salary FROM salaries WHERE salary IS NOT NULL GROUP BY ALL),
steps AS (SELECT *, lag(salary) OVER (PARTITION BY emp_no ORDER BY day) AS previous FROM pay),
rises AS (SELECT emp_no, day, 100.0::DOUBLE * (salary - previous) / nullif(abs(previous), 0) AS pct FROM steps WHERE salary > previous),
staff AS (SELECT r.*, d.dept_no FROM rises r LEFT JOIN dept_emp d ON r.emp_no = d.emp_no AND d.from_date <= day AND day < d.to_date
          WHERE NOT EXISTS (SELECT 1 FROM dept_manager m WHERE m.emp_no = r.emp_no AND m.from_date <= day AND day < m.to_date)
          QUALIFY row_number() OVER (PARTITION BY r.emp_no, day ORDER BY d.from_date DESC, d.dept_no) = 1),
led AS (SELECT s.*, m.emp_no AS mgr_emp_no FROM staff s LEFT JOIN dept_manager m ON s.dept_no = m.dept_no AND m.from_date <= day AND day < m.to_date
        QUALIFY row_number() OVER (PARTITION BY s.emp_no, day ORDER BY m.from_date DESC, m.emp_no) = 1)
SELECT dept_no, mgr_emp_no, count(*), count(DISTINCT emp_no), avg(pct), median(pct) FROM led GROUP BY dept_no, mgr_emp_no
"""
