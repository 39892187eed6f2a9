"""Writers: the export tree, the keyed layout and the refresh job read back
as the tables they were given, and reruns replace rather than add."""

from __future__ import annotations

from pyspark.sql import functions as F

from staffline.plans import jobs
from staffline.plans import workforce_sql as wsql
from tests.compare import assert_same
from tests.conftest import duck_for


def test_export_reads_back_as_the_wide_table(spark, odd):
    want = duck_for(odd).execute(wsql.ALL_EMPLOYEES_SQL).fetchall()
    for _ in range(2):
        got = jobs.export_employees_by_department(spark, odd)
        assert_same(got, want)


def test_export_keeps_folders_apart(spark):
    from staffline.sources.sinks import export_by_value
    import tempfile
    # Made-up values for the test: codes that differ only by case, spaces or NULL.
    rows = [(1, "d005"), (2, "d005 "), (3, "D005"), (4, None), (5, "d005")]
    df = spark.createDataFrame(rows, "id long, code string")
    out = tempfile.mkdtemp(prefix="export-")
    back = export_by_value(df, out, "code")
    assert sorted(back.collect(), key=lambda r: r.id) == [tuple(r) for r in rows]
    folders = back.select(F.input_file_name().alias("f"), "code").distinct().collect()
    by_code = {}
    for r in folders:
        by_code.setdefault(r.code, set()).add(r.f.rsplit("/", 2)[-2])
    assert len({next(iter(v)) for v in by_code.values()}) == 4


def test_keyed_layout_reads_back_and_is_bucketed(spark, sf001):
    want = duck_for(sf001).execute(wsql.ALL_EMPLOYEES_SQL).fetchall()
    got = jobs.keyed_employee_layout(spark, sf001)
    assert_same(got, want)
    # Two reads of the bucketed table join on emp_no without a shuffle
    # (broadcasting is switched off so the sort-merge plan is the one checked).
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = got.alias("a").join(got.alias("b"), "emp_no")
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange hashpartitioning" not in plan


def test_refresh_counts_and_rerun(spark, sf001):
    first = {r.table_name: r.row_count for r in jobs.refresh_employee_tables(spark, sf001).collect()}
    again = {r.table_name: r.row_count for r in jobs.refresh_employee_tables(spark, sf001).collect()}
    assert first == again
    con = duck_for(sf001)
    assert first["all_employees"] == con.execute("SELECT count(*) FROM employees").fetchall()[0][0]
    assert first["current_salary"] == con.execute(
        f"SELECT count(*) FROM ({wsql.CURRENT_SALARY_SQL})").fetchall()[0][0]
    assert first["summary_report"] == 5


def test_appended_summary_equals_summary(spark, sf001):
    want = [tuple(r) for r in jobs.summary_report(spark, sf001).collect()]
    for _ in range(2):
        assert_same(jobs.append_summary(spark, sf001), want)
