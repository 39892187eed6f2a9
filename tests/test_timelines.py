"""Timelines and the reports built on them, against SQL and against a look at every single day."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from staffline.operators.timeline import History, in_force_on, merged_timeline
from staffline.plans import jobs
from staffline.plans import timelines_sql as tsql
from staffline.plans.timelines import MONTH_BITS, month_blocks
from tests.compare import assert_same
from tests.conftest import duck_for

CASES = {
    "employment_timeline": tsql.EMPLOYMENT_TIMELINE_SQL,
    "department_payroll_history": tsql.DEPARTMENT_PAYROLL_HISTORY_SQL,
    "staff_survival_curves": tsql.STAFF_SURVIVAL_CURVES_SQL,
    "pay_rises_by_manager": tsql.PAY_RISES_BY_MANAGER_SQL,
}
DAY = dt.date(2001, 1, 1)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, folder), duck_for(folder).execute(CASES[name]).fetchall())


def _periods(pick, values, n):
    at = lambda k: None if k is None else DAY + dt.timedelta(days=k)
    rows = []
    for _ in range(n):
        start = pick.randrange(400)
        stop = pick.choice((None, start - 1, start, *[start + pick.randrange(90) for _ in range(9)]))
        rows.append((pick.choice((1, 1, 1, 2, 3)), pick.choice(values), at(start), at(stop)))
    return rows


@pytest.mark.parametrize("busy", [0, 1000])
def test_timeline_equals_a_look_at_every_day(spark, busy):
    """Also when every employee's rows are cut into eras."""
    pick = random.Random(4)
    depts, pays = _periods(pick, ["a", "b"], 60), _periods(pick, [1, 2, 3, None], 90)
    d = spark.createDataFrame(depts, "emp_no long, dept_no string, from_date date, to_date date")
    s = spark.createDataFrame(pays, "emp_no long, salary int, from_date date, to_date date")
    found = merged_timeline([History(d, "dept_no"), History(s, "salary", greatest=True)], "emp_no", busy)
    by_day, runs = {}, [tuple(r) for r in found.collect()]
    for e, start, stop, dept, pay in runs:
        for k in range((stop - start).days):
            assert by_day.setdefault((e, start + dt.timedelta(days=k)), (dept, pay)) == (dept, pay)
    for e in (1, 2, 3):
        for day in (DAY + dt.timedelta(days=k) for k in range(500)):
            covers = lambda r: r[0] == e and r[3] and r[2] <= day < r[3]
            dept = min(filter(covers, depts), key=lambda r: (-r[2].toordinal(), r[1]), default=(0, None))[1]
            pay = min(filter(covers, pays), key=lambda r: (-r[2].toordinal(), -(r[1] or 0)), default=(0, None))[1]
            assert by_day.get((e, day), (None, None)) == (dept, pay)
    ends = {(e, stop): (dept, pay) for e, _, stop, dept, pay in runs}
    assert all(ends.get((e, start)) != (dept, pay) for e, start, _, dept, pay in runs)
    events = spark.createDataFrame([(e, DAY + dt.timedelta(days=k), k) for e in (1, 2, 4) for k in range(0, 500, 7)], "emp_no long, day date, k int")
    for e, day, _, dept, pay in in_force_on(events, found, "emp_no", "day", ["dept_no", "salary"]).collect():
        assert by_day.get((e, day), (None, None)) == (dept, pay)


def test_paid_days_add_up_to_the_timeline(spark, sf001):
    months = jobs.department_payroll_history(spark, sf001).selectExpr("sum(paid_days)").first()[0]
    days = jobs.employment_timeline(spark, sf001).where("salary is not null").selectExpr(
        "sum(greatest(date_diff(least(to_date, date '2026-07-01'), from_date), 0))").first()[0]
    assert months == days


def test_blocks_cover_each_month_of_a_period_once(spark):
    """And they are few, however long the period is."""
    pick = random.Random(7)
    spans = [(first, first + pick.choice((1, 2, 11, 12, 13, 40, 400))) for first in (pick.randrange(24_000) for _ in range(300))]
    df = spark.createDataFrame(spans, "first int, past int")
    for first, past, blocks in df.select("first", "past", month_blocks(F.col("first"), F.col("past"))).collect():
        covered = []
        for number in blocks:
            length, at = 1 << (number >> MONTH_BITS), number & (1 << MONTH_BITS) - 1
            covered += range(at * length, (at + 1) * length)
        assert sorted(covered) == list(range(first, past))
        assert len(blocks) <= 8 + (past - first) // 16
