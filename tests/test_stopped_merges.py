"""A merge that stops before any of its writes changes nothing, and its repetition gives the batch job's result."""

from __future__ import annotations

import tempfile
from datetime import date

import pytest

from staffline.operators.stats import describe
from staffline.plans.loading import StatementStore
from staffline.plans.workforce import all_employees
from staffline.sources.statements import COLUMNS, load_statements
from staffline.sources.tables import DEPARTMENTS, DEPT_EMP, DEPT_MANAGER, EMPLOYEES, SALARIES, HistoryTables
from staffline.streaming.snapshots import DepartmentSalaryStats
from staffline.sources.versions import TableVersions
from staffline.streaming.stores import SALARY, Snapshot
from staffline.streaming.upserts import EmployeeTableStore
from tests.compare import assert_same

OPEN = date(9999, 1, 1)


class Stopped(Exception):
    pass


def day(year: int) -> date:
    return date(year, 1, 1)


def person(number: int) -> tuple:
    return number, day(1970), "Ann", "Lee", "F", day(2000)


# Made-up rows.  The second batch replaces the manager of d1, empties d2, and adds employee 4.
FIRST = ([person(1), person(2), person(3)], [(1, "d1", day(2000), OPEN), (2, "d1", day(2000), OPEN), (3, "d2", day(2000), OPEN)],
         [(1, "d1", day(2000), day(2010))], [(1, 100, day(2000), OPEN), (2, 200, day(2000), OPEN), (3, 300, day(2000), OPEN)])
SECOND = ([person(4)], [(3, "d1", day(2012), OPEN), (4, "d1", day(2012), OPEN)],
          [(2, "d1", day(2010), OPEN)], [(2, 250, day(2012), OPEN), (4, None, day(2012), OPEN)])


@pytest.fixture()
def batches(spark):
    schemas = (EMPLOYEES, DEPT_EMP, DEPT_MANAGER, SALARIES)
    return [[spark.createDataFrame(rows, s) for s, rows in zip(schemas, b)] for b in (FIRST, SECOND)]


def stop_everywhere(monkeypatch, merge) -> None:
    """Run ``merge`` with a stop before its first write, its second, and so on, then to its end."""
    write = TableVersions.write
    left = 0

    def counted(action):
        def run(*args, **more):
            nonlocal left
            if not left:
                raise Stopped
            left -= 1
            return action(*args, **more)
        return run

    monkeypatch.setattr(TableVersions, "write", counted(write))
    for writes in range(20):
        left = writes
        try:
            merge()
        except Stopped:
            continue
        break
    assert writes > 1
    monkeypatch.undo()


def test_wide_table(spark, batches, monkeypatch):
    departments = spark.createDataFrame([("d1", "One"), ("d2", "Two")], DEPARTMENTS)
    store = EmployeeTableStore(spark, tempfile.mkdtemp(prefix="stopped-"), departments)
    store.merge(*batches[0])
    stop_everywhere(monkeypatch, lambda: store.merge(*batches[1]))
    people, dept_emp, dept_manager, salaries = (a.unionByName(b) for a, b in zip(*batches))
    whole = all_employees(HistoryTables(employees=people, departments=departments, dept_emp=dept_emp,
                                        dept_manager=dept_manager, salaries=salaries))
    assert_same(store.table(), whole.collect())
    store.merge(*batches[1])
    assert_same(store.table(), whole.collect())


def test_department_statistics(spark, batches, monkeypatch):
    people, dept_emp, dept_manager, salaries = (a.unionByName(b) for a, b in zip(*batches))
    stats = DepartmentSalaryStats(spark, tempfile.mkdtemp(prefix="stopped-"), people)
    for _, moves, _, pay in batches:
        stop_everywhere(monkeypatch, lambda: stats.merge(pay, moves))
    departments = spark.createDataFrame([("d1", "One"), ("d2", "Two")], DEPARTMENTS)
    wide = all_employees(HistoryTables(employees=people, departments=departments, dept_emp=dept_emp,
                                       dept_manager=dept_manager, salaries=salaries))
    want = describe(wide, "salary", ["dept_no"]).select("dept_no", "n", "mean", "median", "stddev").collect()
    assert_same(stats.table(), want)


def test_snapshot_is_a_plain_table(spark, batches):
    root = tempfile.mkdtemp(prefix="versions-")
    snapshot = Snapshot(spark, root, SALARY)
    for batch in (*batches, batches[1]):
        snapshot.merge(batch[3])
    stored = spark.read.parquet(f"{root}/{snapshot.tables.newest()}/current_salary")
    assert sorted(stored.select("emp_no", "salary").collect()) == [(1, 100), (2, 250), (3, 300), (4, None)]


def test_late_statement_frees_a_number(spark):
    """Made-up lines: an earlier record of key 1 arrives late, so its old record gives number 5 to key 2."""
    def lines(name, *rows):
        text = "{}\ta\tb\t{}\ts\tf\t1\tr\ti\t2020-01-02 03:04:05"
        return spark.createDataFrame([(ord(name) * 100 + i, name, i + 2, text.format(*r)) for i, r in enumerate(rows)],
                                     "line_id long, file_name string, line_no int, line string")

    late, early = lines("a", (1, 9)), lines("b", (1, 5), (2, 5), (3, 7), (4, 9), (5, None))
    store = StatementStore(spark, tempfile.mkdtemp(prefix="versions-"))
    assert store.apply(early) and store.apply(late) and not store.apply(early)
    whole = load_statements(early.unionByName(late))
    assert_same(store.table(), whole.accepted.select(*COLUMNS).collect())
    assert_same(store.rejects(), whole.rejects.collect())
    assert sorted(r["key_primary"] for r in store.table().collect()) == [1, 2, 3]
