"""Plan checks: the jobs stay on the JVM and scans read only the columns they need."""

from __future__ import annotations

import pytest

from staffline.plans import jobs

JOBS = ["all_employees", "salary_by_department", "manager_vs_department", "summary_report",
        "department_positional_median", "salary_rank_slice", "overlapping_salary_periods",
        "key_violations", "load_statements", "salary_growth_by_department", "top_paid_per_department",
        "approx_salary_quantiles_by_department", "formatted_current_salaries"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_scans_are_pruned(spark, sf001):
    from staffline.operators.snapshot import current_salary
    from staffline.sources.tables import read_table
    df = current_salary(read_table(spark, sf001, "salaries")).select("emp_no", "salary")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<emp_no:bigint,salary:int,from_date:date,to_date:date>" in plan
    ages = jobs.age_stats(spark, sf001)
    assert "first_name" not in _plan(ages)


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.top_paid_per_department(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_a_ranking_page_shuffles_counts_and_not_rows(spark, sf001):
    """Every exchange of rows above the scan comes after a partial count or a broadcast list of values."""
    from staffline.operators.stats import ordered_slice
    from staffline.sources.tables import read_table
    page = ordered_slice(read_table(spark, sf001, "salaries"), "salary", "emp_no", 5000, 100)
    lines = [line.lstrip(" :+-*") for line in _plan(page).splitlines()]
    for i, line in enumerate(lines):
        if line.startswith("Exchange"):
            below = [x.split("(")[0].split(" ")[0] for x in lines[i + 1:]]
            source = next(x for x in below if x in ("HashAggregate", "BroadcastHashJoin", "FileScan"))
            assert source != "FileScan", line
    assert "SortMergeJoin" not in _plan(page)


def test_orphans_are_looked_up_by_value_and_not_by_row(spark, sf001):
    """No history is read straight into a join: its rows are counted per value before."""
    from staffline.plans.audits import orphan_history_rows
    from staffline.sources.tables import HistoryTables
    plan = orphan_history_rows(HistoryTables.load(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    lines = [line.lstrip(" :+-") for line in plan.splitlines()]
    joins = [i for i, line in enumerate(lines) if line.startswith("Join")]
    assert len(joins) == 5 and all(lines[i + 1].startswith("Aggregate") for i in joins)


def test_wide_table_is_checked_apart_from_the_histories(spark, sf001):
    """The stages that join it read the finished snapshots, not the histories again."""
    plan = _plan(jobs.snapshot_key_violations(spark, sf001))
    assert "employees.parquet" in plan
    assert "salaries.parquet" not in plan and "dept_emp.parquet" not in plan
