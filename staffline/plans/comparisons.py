"""Comparison reports over the wide employee table and the pay history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions.ratios import pct_change, pct_difference
from staffline.operators.compare import leader_vs_rest, with_scalars
from staffline.operators.snapshot import (
    current_salary, department_as_of, in_force_on, latest_per_key, salary_as_of)
from staffline.operators.regression import Term, least_squares
from staffline.operators.stats import describe


def salary_growth(salaries: DataFrame) -> DataFrame:
    """Per current-salary row: first recorded salary, current salary and the signed change."""
    first = latest_per_key(salaries.select("emp_no", "salary", "from_date", "to_date"), ["emp_no"],
                           [("from_date", "asc", "last"), ("to_date", "asc", "last"),
                            ("salary", "asc", "last")])
    first = first.select("emp_no", F.col("salary").alias("first_salary"))
    cur = current_salary(salaries).select("emp_no", F.col("salary").alias("current_salary"))
    out = cur.join(first, "emp_no", "left")
    return out.select("emp_no", "first_salary", "current_salary",
                      pct_change("current_salary", "first_salary").alias("pct_change"))


def salary_growth_by_department(growth: DataFrame, wide: DataFrame) -> DataFrame:
    rows = growth.join(wide.select("emp_no", "dept_no"), "emp_no", "inner")
    return describe(rows, "pct_change", ["dept_no"])


def department_vs_company(wide: DataFrame) -> DataFrame:
    company = describe(wide, "salary").select(F.col("mean").alias("company_mean"),
                                              F.col("median").alias("company_median"))
    dept = describe(wide, "salary", ["dept_no"]).select(
        "dept_no", F.col("mean").alias("dept_mean"), F.col("median").alias("dept_median"))
    out = with_scalars(dept, company)
    return out.select("dept_no", "dept_mean", "dept_median", "company_mean", "company_median",
                      pct_change("dept_mean", "company_mean").alias("avg_pct_change"),
                      pct_change("dept_median", "company_median").alias("median_pct_change"))


def gender_gap_by_department(wide: DataFrame) -> DataFrame:
    groups = wide.select("dept_no").distinct()
    cohort = wide.where(F.col("gender").isin("F", "M"))
    stats = describe(cohort, "salary", ["dept_no", "gender"])
    pivot = stats.groupBy("dept_no").agg(
        F.max(F.when(F.col("gender") == "F", F.col("mean"))).alias("f_mean"),
        F.max(F.when(F.col("gender") == "F", F.col("median"))).alias("f_median"),
        F.max(F.when(F.col("gender") == "M", F.col("mean"))).alias("m_mean"),
        F.max(F.when(F.col("gender") == "M", F.col("median"))).alias("m_median"))
    out = groups.join(pivot, groups["dept_no"].eqNullSafe(pivot["dept_no"]), "left")
    return out.select(groups["dept_no"], "f_mean", "f_median", "m_mean", "m_median",
                      pct_difference("f_mean", "m_mean").alias("avg_pct_diff"),
                      pct_difference("f_median", "m_median").alias("median_pct_diff"))


def employee_vs_department(wide: DataFrame) -> DataFrame:
    staff = wide.where(F.col("dept_no").isNotNull()).select("emp_no", "dept_no", "salary")
    stats = describe(staff, "salary", ["dept_no"]).select(
        "dept_no", F.col("mean").alias("dept_mean"), F.col("median").alias("dept_median"))
    out = staff.join(stats, "dept_no", "left")
    return out.select("emp_no", "dept_no", "salary", "dept_mean", "dept_median",
                      pct_change("salary", "dept_mean").alias("pct_change_vs_mean"),
                      pct_change("salary", "dept_median").alias("pct_change_vs_median"))


def top_earner_vs_department(wide: DataFrame) -> DataFrame:
    staff = wide.where(F.col("mgr_dept").isNull() & F.col("dept_no").isNotNull()
                       & F.col("salary").isNotNull()).select("dept_no", "emp_no", "salary")
    cmp = leader_vs_rest(staff, ["dept_no"], "salary", "emp_no")
    return cmp.select("dept_no", F.col("leader_id").alias("leader_emp_no"),
                      F.col("leader_value").alias("leader_salary"), "others_mean", "others_median",
                      pct_difference("others_mean", "leader_value").alias("avg_pct_diff"),
                      pct_difference("others_median", "leader_value").alias("median_pct_diff"))


def top_paid_per_department(wide: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-paid rows per department.

    ``row_number() <= k`` is planned as a window group limit: every task keeps
    at most ``k`` rows per department before the shuffle, so a large department
    costs no more than a small one.
    """
    rows = wide.where(F.col("dept_no").isNotNull() & F.col("salary").isNotNull())
    w = Window.partitionBy("dept_no").orderBy(F.col("salary").desc(), F.col("emp_no").asc())
    ranked = rows.select("dept_no", "emp_no", "salary", F.row_number().over(w).alias("salary_rank"))
    return ranked.where(F.col("salary_rank") <= k).select("dept_no", "salary_rank", "emp_no", "salary")


def manager_vs_department_as_of(employees: DataFrame, dept_emp: DataFrame, dept_manager: DataFrame,
                                salaries: DataFrame, as_of: str) -> DataFrame:
    """Managers' pay against their staff as both stood on ``as_of``."""
    pay = salary_as_of(salaries, as_of).select("emp_no", "salary")
    dept = department_as_of(dept_emp, as_of).select("emp_no", "dept_no")
    managing = in_force_on(dept_manager.select("emp_no", "dept_no", "from_date", "to_date"), as_of)
    heads = managing.groupBy("dept_no").agg(F.min("emp_no").alias("mgr_emp_no"))
    known = employees.select("emp_no")
    staff = (known.join(dept, "emp_no", "inner")
                  .join(managing.select("emp_no").distinct(), "emp_no", "left_anti")
                  .join(pay, "emp_no", "inner"))
    stats = describe(staff, "salary", ["dept_no"]).where(F.col("n") > 0).select(
        "dept_no", F.col("mean").alias("dept_mean"), F.col("median").alias("dept_median"))
    mgr_pay = (heads.join(known.withColumnRenamed("emp_no", "mgr_emp_no"), "mgr_emp_no", "inner")
                    .join(pay.withColumnRenamed("emp_no", "mgr_emp_no")
                             .withColumnRenamed("salary", "mgr_salary"), "mgr_emp_no", "inner")
                    .where(F.col("mgr_salary").isNotNull()))
    out = stats.join(mgr_pay, "dept_no", "inner")
    return out.select("dept_no", "mgr_emp_no", "mgr_salary", "dept_mean", "dept_median",
                      pct_change("mgr_salary", "dept_mean").alias("avg_pct_change_by_mgr"),
                      pct_change("mgr_salary", "dept_median").alias("median_pct_change_by_mgr"))


def salary_band_report(wide: DataFrame, width: int = 10_000) -> DataFrame:
    """Current salaries per department in bands of ``width``: count, share and cumulative share.

    A band starts at a multiple of ``width`` (``band_start``, inclusive).
    Rows are counted per (department, band) with a partial aggregate; shares
    come from a window per department over its bands, whose size is bounded
    by the salary range, not by the department's head count.  NULL salaries
    are left out; NULL dept_no is a group.
    """
    rows = wide.where(F.col("salary").isNotNull()).select(
        "dept_no", (F.floor(F.col("salary") / F.lit(width)) * F.lit(width)).cast("long").alias("band_start"))
    bands = rows.groupBy("dept_no", "band_start").agg(F.count(F.lit(1)).alias("employees"))
    dept = Window.partitionBy("dept_no")
    upto = dept.orderBy("band_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("employees").over(dept)
    return bands.select(
        "dept_no", "band_start", "employees",
        (F.col("employees") / total).alias("share"),
        (F.sum("employees").over(upto) / total).alias("cumulative_share"))


def caseless_salary_cohorts(wide: DataFrame) -> DataFrame:
    """Salary statistics per department and gender ('F' and 'M'), ignoring case and trailing spaces."""
    plain = lambda c: F.rtrim(F.lower(c))
    rows = wide.select(plain("dept_no").alias("dept_no"), F.upper(plain("gender")).alias("gender"), "salary")
    return describe(rows.where(F.col("gender").isin("F", "M")), "salary", ["dept_no", "gender"])


def formatted_pay_and_growth(growth: DataFrame) -> DataFrame:
    """Monthly pay and growth since the first salary as text, by the registered SQL functions.

    ``places`` is the remainder of ``emp_no`` divided by 16, so that each row asks for its own
    precision.  Quotients carry 21 decimals before they are rounded to the functions' ten.
    """
    exact = lambda c: f"CAST({c} AS DECIMAL(20,10))"
    rows = growth.select(
        "emp_no", F.expr("CAST(pmod(emp_no, 16) AS INT)").alias("places"),
        F.expr(f"CAST({exact('current_salary')} / 12BD AS DECIMAL(30,10))").alias("monthly"),
        F.expr(f"CAST(try_divide({exact('CAST(current_salary AS BIGINT) - first_salary')},"
               " CAST(abs(CAST(first_salary AS BIGINT)) AS DECIMAL(10,0))) AS DECIMAL(30,10))").alias("growth"))
    return rows.select("emp_no", "places", F.expr("num_to_currency(monthly, places)").alias("monthly_text"),
                       F.expr("num_to_pct(growth, places, 100)").alias("growth_text"))


def pay_equity_model(wide: DataFrame) -> DataFrame:
    """How far the logarithm of salary differs by gender at equal age at hire, service, manager role and department.

    Least squares over employees of the two gender cohorts whose salary is positive and whose other
    details are all known.  ``service`` is the years of 365 days from hiring to the current salary.
    """
    known = wide.where(F.col("gender").isin("F", "M") & (F.col("salary") > 0)).dropna(
        subset=["dept_no", "age_at_hire_years", "hire_date", "salary_from_date"])
    terms = [Term("female", (F.col("gender") == "F").cast("int")), Term("age_at_hire", F.col("age_at_hire_years") * 1000, 1000),
             Term("service", F.date_diff("salary_from_date", "hire_date"), 365), Term("manager", F.col("mgr_dept").isNotNull().cast("int"))]
    return least_squares(known, F.log("salary"), terms, "dept_no", "dept:")
