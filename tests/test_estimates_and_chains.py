"""Queries without an exact SQL statement: rank bounds of the estimates,
manager chains against a brute-force walk, and the lenient load."""

from __future__ import annotations

import math

from staffline.operators.chain import walk_chains
from staffline.plans import jobs
from staffline.plans import workforce_sql as wsql
from tests.conftest import duck_for


def _positions(sorted_vals, v):
    return [i + 1 for i, x in enumerate(sorted_vals) if x == v]


def test_approx_median_salary_rank_bound(spark, odd):
    vals = sorted(r[0] for r in duck_for(odd).execute(
        f"SELECT salary FROM ({wsql.CURRENT_SALARY_SQL}) WHERE salary IS NOT NULL").fetchall())
    row = jobs.approx_median_salary(spark, odd).first()
    n = len(vals)
    assert row.n == n
    target = (n + 1) // 2
    assert any(abs(r - target) <= 0.001 * n for r in _positions(vals, row.approx_median))


def test_approx_quantiles_by_department_rank_bound(spark, sf001):
    rows = duck_for(sf001).execute(
        f"SELECT dept_no, salary FROM ({wsql.ALL_EMPLOYEES_SQL}) WHERE salary IS NOT NULL").fetchall()
    groups = {}
    for d, s in rows:
        groups.setdefault(d, []).append(s)
    got = jobs.approx_salary_quantiles_by_department(spark, sf001).collect()
    assert len(got) == 9 * len(groups)
    for r in got:
        vals = sorted(groups[r.dept_no])
        n = len(vals)
        assert r.n == n
        target = math.ceil(r.q * n)
        assert any(abs(p - target) <= 0.01 * n + 1 for p in _positions(vals, r.value))


def test_approx_age_median_rank_bound(spark, odd):
    rows = duck_for(odd).execute(
        f"SELECT dept_no, age_at_hire_years FROM ({wsql.ALL_EMPLOYEES_SQL}) "
        "WHERE age_at_hire_years IS NOT NULL").fetchall()
    groups = {}
    for d, a in rows:
        groups.setdefault(d, []).append(a)
    got = jobs.approx_age_median_by_department(spark, odd).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[r.dept_no])
        n = len(vals)
        assert any(abs(p - (n + 1) // 2) <= 0.01 * n + 1 for p in _positions(vals, r.approx_median))


def _brute_chain(boss, e):
    path = [e]
    while True:
        nxt = boss.get(path[-1])
        if nxt is None or nxt == path[-1]:
            return len(path) - 1, path[-1], False
        if nxt in path:
            return len(path) - 1, path[-1], True
        path.append(nxt)


def test_walk_chains_against_brute_force(spark):
    # Made-up boss map with a self-loop, a cycle, a long chain and missing bosses.
    boss = {1: 1, 2: 1, 3: 4, 4: 5, 5: 3, 6: 3, 7: None, 8: 9, 9: 10, 10: 11, 11: 1, 12: 8, 13: 14}
    df = spark.createDataFrame([(k, v) for k, v in boss.items()], "emp_no long, boss long")
    got = {r.emp_no: (r.depth, r.top_emp_no, r.in_cycle) for r in walk_chains(df).collect()}
    assert got == {e: _brute_chain(boss, e) for e in boss}


def test_management_chain_against_brute_force(spark, odd):
    con = duck_for(odd)
    wide = con.execute(f"SELECT emp_no, dept_no FROM ({wsql.ALL_EMPLOYEES_SQL})").fetchall()
    heads = dict(con.execute(
        f"SELECT dept_no, min(emp_no) FROM ({wsql.CURRENT_MANAGER_SQL}) GROUP BY dept_no").fetchall())
    known = {r[0] for r in con.execute("SELECT emp_no FROM employees").fetchall()}
    dept = dict(wide)
    boss = {e: (heads.get(d) if heads.get(d) in known else None) for e, d in wide}
    want = {e: _brute_chain(boss, e) for e in dept}
    got = {r.emp_no: (r.depth, r.top_emp_no, r.in_cycle) for r in jobs.management_chain(spark, odd).collect()}
    assert got == want


def test_compatible_load_keeps_every_key_once_and_warns(spark, sf001):
    got = jobs.load_statements_compatible(spark, sf001)
    rows = got.collect()
    keys = [r.key_primary for r in rows]
    seqs = [r.xls_row_seq for r in rows]
    assert len(keys) == len(set(keys)) and len(seqs) == len(set(seqs))
    strict = {r.key_primary for r in jobs.load_statements(spark, sf001).collect()}
    assert len(rows) >= len(strict)
    assert all(len(r.sql_statement) <= 320 and len(r.sql_statement_root) <= 57 for r in rows)
    assert any(r.warnings for r in rows)
    # A record split over two lines is joined back into one statement.
    assert any("record continued over several lines" in r.warnings for r in rows)


def test_ordered_slice_pages_match_a_full_sort(spark):
    from staffline.operators.stats import ordered_slice
    # Made-up rows for the test: one value held by most rows, NULL values, wide ties.
    rows = [(i, 5 if i % 3 else (i * 7919) % 200_000) for i in range(1, 3001)] + [(9001, None), (9002, None)]
    rows += [(70_000 + i * 65_537, 5) for i in range(40)]
    df = spark.createDataFrame(rows, "emp_no long, salary int")
    full = sorted((s, e) for e, s in rows if s is not None)
    for offset, count in [(0, 10), (995, 100), (1500, 700), (3030, 100), (5000, 5)]:
        got = [(r.position, r.emp_no, r.salary) for r in
               ordered_slice(df, "salary", "emp_no", offset, count).orderBy("position").collect()]
        want = [(i + 1, e, s) for i, (s, e) in enumerate(full)][offset:offset + count]
        assert got == want
