"""The employee reporting set: age at hire, the wide employee table and its reports.

Every function takes DataFrames and returns a DataFrame plan; nothing runs
until an action.  The wide table is built from three snapshots that are each
one partial aggregate keyed on ``emp_no``; Spark keeps that hash partitioning
through the ``emp_no`` joins, and the 30-row department dimension is joined
last, broadcast by size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.functions.dates import days_between, year_of, years_from_days
from staffline.functions.formatting import (
    format_currency, format_grouped, format_percent, full_name)
from staffline.functions.ratios import pct_change, pct_difference
from staffline.operators.snapshot import (
    current_department, current_manager, current_salary, manager_role)
from staffline.operators.stats import complete_rows, describe, describe_filtered, positional_median, stack_values
from staffline.sources.tables import HistoryTables

PERSON = ["emp_no", "birth_date", "first_name", "last_name", "gender", "hire_date"]

WIDE_COLUMNS = PERSON + [
    "age_at_hire_years", "dept_no", "dept_name", "dept_from_date", "dept_to_date",
    "salary", "salary_from_date", "salary_to_date",
    "mgr_dept", "mgr_dept_from_date", "mgr_dept_to_date"]

# The two cohorts of the gender reports, matched by exact binary equality.
COHORT_VALUES = ("F", "M")


def gender_cohorts() -> dict:
    return {g: F.col("gender") == g for g in COHORT_VALUES}


def age_at_hire(employees: DataFrame) -> DataFrame:
    """Employees plus age at hire in days and in years of 365 and 365.25 days.

    Ages are signed (negative when the two dates are swapped) and NULL when a
    date is missing; years are rounded half away from zero to 3 places.
    """
    days = days_between("hire_date", "birth_date")
    return employees.select(
        *PERSON,
        days.alias("age_days"),
        years_from_days(days, "365").alias("age_years_365"),
        years_from_days(days, "365.25").alias("age_years_365_25"))


def all_employees(t: HistoryTables) -> DataFrame:
    """One wide row per employee: person, age, current department, salary and manager role."""
    return wide_from_snapshots(t.employees, current_department(t.dept_emp), current_salary(t.salaries),
                               current_manager(t.dept_manager), t.departments)


def wide_from_snapshots(employees: DataFrame, departments_now: DataFrame, salaries_now: DataFrame,
                        managers_now: DataFrame, departments: DataFrame) -> DataFrame:
    """The wide table from the three snapshots (however they were maintained)."""
    people = age_at_hire(employees).select(
        *PERSON, F.col("age_years_365").alias("age_at_hire_years"))
    dept = departments_now.select(
        "emp_no", "dept_no",
        F.col("from_date").alias("dept_from_date"), F.col("to_date").alias("dept_to_date"))
    pay = salaries_now.select(
        "emp_no", "salary",
        F.col("from_date").alias("salary_from_date"), F.col("to_date").alias("salary_to_date"))
    role = manager_role(managers_now)
    names = departments.select("dept_no", "dept_name")
    wide = (people.join(dept, "emp_no", "left")
                  .join(pay, "emp_no", "left")
                  .join(role, "emp_no", "left")
                  .join(names, "dept_no", "left"))
    return wide.select(*WIDE_COLUMNS)


def _stats_columns(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(*keys, "n", "mean", "median", "stddev")


AGE_BASES = {"365": "age_years_365", "365.25": "age_years_365_25"}


def age_stats(employees: DataFrame) -> DataFrame:
    """Age-at-hire statistics on the 365-day and the 365.25-day basis, one row each.

    Both bases are stacked into one column so one pass computes both rows.
    """
    stacked = stack_values(age_at_hire(employees), AGE_BASES, "basis")
    return complete_rows(describe(stacked, "value", ["basis"]), "basis", list(AGE_BASES))


def age_stats_by_gender(employees: DataFrame) -> DataFrame:
    """Age-at-hire statistics for the 'F' and 'M' cohorts on both bases (four rows).

    Every (gender, basis) pair appears, with NULL statistics when it is empty.
    """
    ages = age_at_hire(employees).where(F.col("gender").isin(*COHORT_VALUES))
    stacked = stack_values(ages, AGE_BASES, "basis", keep=["gender"])
    stats = describe(stacked, "value", ["gender", "basis"])
    spark = employees.sparkSession
    pairs = spark.createDataFrame([(g, b) for g in COHORT_VALUES for b in AGE_BASES],
                                  "gender string, basis string")
    # The pair list is four literal rows: a bounded broadcast.
    out = F.broadcast(pairs).join(stats, ["gender", "basis"], "left")
    return out.select("gender", "basis", F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n"),
                      "mean", "median", "stddev")


def age_stats_by_department(wide: DataFrame) -> DataFrame:
    """Age-at-hire (365-day) statistics per current department; NULL is a group."""
    return _stats_columns(describe(wide, "age_at_hire_years", ["dept_no"]), ["dept_no"])


def salary_stats(snapshot: DataFrame) -> DataFrame:
    """Statistics of every current salary, read from the salary snapshot."""
    return describe(snapshot, "salary")


def salary_by_gender(wide: DataFrame) -> DataFrame:
    """Current-salary statistics for the 'F' and the 'M' cohort (binary equality)."""
    return describe_filtered(wide, "salary", gender_cohorts(), "gender")


def salary_by_department(wide: DataFrame) -> DataFrame:
    """Currency-formatted salary statistics per current department, managers included."""
    stats = describe(wide, "salary", ["dept_no", "dept_name"])
    return (stats.select("dept_no", "dept_name",
                         format_currency("mean").alias("avg_salary"),
                         format_currency("median").alias("median_salary"),
                         format_currency("stddev").alias("stddev_salary"))
                 .orderBy(F.col("dept_no").asc_nulls_first()))


def salary_by_department_gender(wide: DataFrame) -> DataFrame:
    return _stats_columns(describe(wide, "salary", ["dept_no", "gender"]), ["dept_no", "gender"])


def salary_by_hire_year(wide: DataFrame) -> DataFrame:
    years = wide.select(year_of("hire_date").alias("hire_year"), "salary")
    return _stats_columns(describe(years, "salary", ["hire_year"]), ["hire_year"])


def hire_cohort_by_gender(wide: DataFrame) -> DataFrame:
    rows = wide.where(F.col("gender").isin("F", "M") & F.col("hire_date").isNotNull())
    rows = rows.select(year_of("hire_date").alias("hire_year"), "gender", "salary")
    return _stats_columns(describe(rows, "salary", ["hire_year", "gender"]), ["hire_year", "gender"])


def pay_periods_by_start_year(salaries: DataFrame) -> DataFrame:
    """Distinct pay rows as (start_year, salary): identical repeats count once."""
    rows = salaries.select("emp_no", "salary", "from_date", "to_date").distinct()
    return rows.select(year_of("from_date").alias("start_year"), "salary")


def salary_history_by_year(salaries: DataFrame) -> DataFrame:
    """Statistics of all distinct pay rows by the year each period started."""
    return salary_history_stats(pay_periods_by_start_year(salaries))


def salary_history_stats(periods: DataFrame) -> DataFrame:
    return _stats_columns(describe(periods, "salary", ["start_year"]), ["start_year"])


def department_positional_median(wide: DataFrame) -> DataFrame:
    """Per department, the two middle salaries by position and their mean."""
    return positional_median(wide, "salary", ["dept_no"])


def salary_cohorts(snapshot: DataFrame, wide: DataFrame) -> DataFrame:
    """Salary statistics of every current salary ('all', from the snapshot) and of
    the 'F' and 'M' rows of the wide table, computed in one pass."""
    rows = snapshot.select(F.lit("all").alias("cohort"), "salary").unionByName(
        wide.where(F.col("gender").isin(*COHORT_VALUES)).select(F.col("gender").alias("cohort"), "salary"))
    return complete_rows(describe(rows, "salary", ["cohort"]), "cohort", ["all", *COHORT_VALUES])


SUMMARY_AGE_ROWS = {"365": "Age at Hire Date using 365", "365.25": "Age at Hire Date using 365.25"}
SUMMARY_PAY_ROWS = {"all": ("2.4.a.ii", "Salaries"), "F": ("2.4.a.iii", "Salaries:  Female"),
                    "M": ("2.4.a.iii", "Salaries:  Male")}


def _label(col: str, mapping: dict) -> F.Column:
    out = None
    for key, text in mapping.items():
        cond = F.col(col) == key
        out = F.when(cond, F.lit(text)) if out is None else out.when(cond, F.lit(text))
    return out


def summary_report(age: DataFrame, salaries: DataFrame) -> DataFrame:
    """Five labelled text rows: age on each basis, then all, female and male salaries.

    ``age`` is the output of ``age_stats``; ``salaries`` that of ``salary_cohorts``.
    Each statistics table is read once and labelled in one projection.
    """
    ages = age.select(
        F.lit("2.4.a.i").alias("exercise"), _label("basis", SUMMARY_AGE_ROWS).alias("description"),
        format_grouped("mean").alias("avg_value"),
        format_grouped("median").alias("median_value"),
        format_grouped("stddev").alias("stddev_value"))
    pay = salaries.select(
        _label("cohort", {k: v[0] for k, v in SUMMARY_PAY_ROWS.items()}).alias("exercise"),
        _label("cohort", {k: v[1] for k, v in SUMMARY_PAY_ROWS.items()}).alias("description"),
        format_currency("mean").alias("avg_value"),
        format_currency("median").alias("median_value"),
        format_currency("stddev").alias("stddev_value"))
    return ages.unionByName(pay)


def manager_roster(wide: DataFrame) -> DataFrame:
    """Current managers with their department, salary and manager-term details."""
    cols = ["emp_no", "first_name", "last_name", "gender", "hire_date", "dept_no", "dept_name",
            "dept_from_date", "dept_to_date", "salary", "salary_from_date", "salary_to_date",
            "mgr_dept", "mgr_dept_from_date", "mgr_dept_to_date"]
    return wide.where(F.col("mgr_dept").isNotNull()).select(*cols).orderBy("mgr_dept", "emp_no")


def manager_salaries(wide: DataFrame) -> DataFrame:
    """Current managers with their own department, grouped salary text and full name."""
    return wide.where(F.col("mgr_dept").isNotNull()).select(
        "dept_no", "dept_name", format_grouped("salary").alias("mgr_salary"), "emp_no",
        full_name("first_name", "last_name").alias("mgr_name"))


def _department_managers(managers: DataFrame, wide: DataFrame) -> DataFrame:
    """Per department, its current manager with the smallest emp_no, joined to the wide row."""
    heads = managers.groupBy("dept_no").agg(F.min("emp_no").alias("mgr_emp_no"))
    people = wide.select(F.col("emp_no").alias("mgr_emp_no"), F.col("salary").alias("mgr_salary"),
                         "first_name", "last_name")
    return heads.join(people, "mgr_emp_no", "inner")


def manager_vs_department(wide: DataFrame, managers: DataFrame, departments: DataFrame) -> DataFrame:
    """Each department's current manager's pay against its non-manager staff.

    Staff statistics are aggregated first, so the join only meets one row per
    department.  Departments with no staff rows, no manager or a manager who
    is not an employee are left out.
    """
    staff = wide.where(F.col("mgr_dept").isNull() & F.col("dept_no").isNotNull())
    stats = describe(staff, "salary", ["dept_no"]).select("dept_no", F.col("mean").alias("a"),
                                                          F.col("median").alias("m"))
    heads = _department_managers(managers, wide)
    joined = (stats.join(heads, "dept_no", "inner")
                   .join(departments.select("dept_no", "dept_name"), "dept_no", "left"))
    s = F.col("mgr_salary")
    return joined.select(
        "dept_no", "dept_name",
        format_currency("a").alias("dept_avg"),
        format_currency("m").alias("dept_median"),
        format_currency(s).alias("mgr_salary"),
        full_name("first_name", "last_name").alias("mgr_name"),
        "mgr_emp_no",
        format_percent(pct_difference("a", s)).alias("avg_pct_diff"),
        format_percent(pct_difference("m", s)).alias("median_pct_diff"),
        format_percent(pct_change(s, "a")).alias("avg_pct_change_by_mgr"),
        format_percent(pct_change("a", s)).alias("avg_pct_change_by_dept"),
        format_percent(pct_change(s, "m")).alias("median_pct_change_by_mgr"),
        format_percent(pct_change("m", s)).alias("median_pct_change_by_dept"),
    ).orderBy("dept_no")
