"""The statement catalogue, the keyed snapshots and the formatted growth against plain Python."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest

from staffline.functions.formatting import register_sql_functions
from staffline.operators import snapshot
from staffline.plans import jobs
from staffline.session import dataset_dir
from staffline.sources.tables import read_table


def _text(value: Decimal, places: int, factor: int = 1) -> str:
    wide = Context(prec=60, rounding=ROUND_HALF_UP)
    ten = value.quantize(Decimal(1).scaleb(-10), context=wide)
    shown = (ten * factor).quantize(Decimal(1).scaleb(-places), context=wide)
    return f"{shown if shown else abs(shown):,.{places}f}"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_formatted_growth(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r["emp_no"]: r for r in jobs.formatted_pay_and_growth(spark, folder).collect()}
    rows = jobs.salary_growth(spark, folder).collect()
    assert len(got) == len(rows) > 0
    exact = Context(prec=50)
    for r in rows:
        now, first, places = r["current_salary"], r["first_salary"], r["emp_no"] % 16
        monthly = None if now is None else "$" + _text(exact.divide(Decimal(now), Decimal(12)), places)
        growth = None if now is None or not first else _text(exact.divide(Decimal(now - first), Decimal(abs(first))), places, 100) + "%"
        assert tuple(got[r["emp_no"]]) == (r["emp_no"], places, monthly, growth)


def test_percent_keeps_all_decimals(spark):
    register_sql_functions(spark)
    row = spark.sql("SELECT num_to_pct(1.2345678912, 10, 1) a, num_to_pct(12345678901234567890.5, 1, 1) b").first()
    assert tuple(row) == ("1.2345678912%", "12,345,678,901,234,567,890.5%")


def test_statement_catalog(spark, sf001):
    uses = defaultdict(list)
    for r in jobs.load_statements(spark, sf001).collect():
        uses[r["sql_statement"]].append(r)
    want = {(text, len(rows), min(r["key_primary"] for r in rows), len({r["chapter"] for r in rows}), len({r["sql_source"] for r in rows}),
             min(r["input_src_dttm"] for r in rows), max(r["input_src_dttm"] for r in rows)) for text, rows in uses.items()}
    assert {tuple(r) for r in jobs.statement_catalog(spark, sf001).collect()} == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_keyed_snapshots_hold_all_rows_and_join_in_place(spark, request, which):
    folder = request.getfixturevalue(which)
    before = sorted(map(str, jobs.keyed_snapshots(spark, folder).collect()))
    got = jobs.keyed_snapshots(spark, folder)  # a rerun replaces the files that the first result reads
    assert sorted(map(str, got.collect())) == before
    pay = snapshot.current_salary(read_table(spark, folder, "salaries"))
    stored = got.where("table_name = 'current_salary'").select("emp_no", "salary", "from_date", "to_date")
    assert stored.exceptAll(pay.select(*stored.columns)).isEmpty() and stored.count() == pay.count()
    area = dataset_dir(spark, folder, "x").rstrip("/").split("/")[-2]
    joined = spark.table(f"current_salary_keyed_{area}").hint("merge").join(spark.table(f"current_department_keyed_{area}"), "emp_no")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
