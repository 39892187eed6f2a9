"""Data-quality audits of the history tables and their snapshots.

Each audit returns the offending rows or keys as a DataFrame so that it can
be scheduled, stored and trended like any other job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions.dates import days_between
from staffline.functions.formatting import full_name
from staffline.operators.quality import key_violations
from staffline.operators.snapshot import current_department, current_manager, current_salary
from staffline.operators.stats import describe
from staffline.operators.periods import overlap_profile
from staffline.plans.workforce import age_at_hire
from staffline.sources.tables import KEYS, OPEN_END, HistoryTables

HISTORY_TABLES = ("dept_emp", "dept_manager", "salaries")
# An employee with more rows than this in one history is looked up in ``PARTS`` places.
BUSY, PARTS = 100_000, 64


def source_key_violations(t: HistoryTables) -> DataFrame:
    """Declared keys of the five source tables that repeat or have a NULL part."""
    out = None
    for name, key in KEYS.items():
        part = key_violations(getattr(t, name), name, key)
        out = part if out is None else out.unionByName(part)
    return out


def snapshot_key_violations(snapshots: dict[str, DataFrame]) -> DataFrame:
    """``emp_no`` values held more than once (or NULL) in each named snapshot."""
    out = None
    for name, df in snapshots.items():
        part = key_violations(df.select("emp_no"), name, ["emp_no"])
        out = part if out is None else out.unionByName(part)
    return out


def departments_without_manager(departments: DataFrame, dept_manager: DataFrame,
                                employees: DataFrame) -> DataFrame:
    cm = current_manager(dept_manager)
    known = employees.select("emp_no").distinct().withColumn("_known", F.lit(1))
    flagged = cm.join(known, "emp_no", "left")
    per_dept = flagged.groupBy("dept_no").agg(F.count(F.lit(1)).alias("_rows"),
                                              F.count("_known").alias("_known_rows"))
    out = departments.select("dept_no", "dept_name").join(per_dept, "dept_no", "left")
    cause = (F.when(F.col("_rows").isNull(), F.lit("no_manager"))
              .when(F.col("_known_rows") == 0, F.lit("unknown_employee")))
    return out.select("dept_no", "dept_name", cause.alias("cause")).where(F.col("cause").isNotNull())


def manager_terms(dept_manager: DataFrame, employees: DataFrame, departments: DataFrame) -> DataFrame:
    rows = dept_manager.select("emp_no", "dept_no", "from_date", "to_date").distinct()
    cm = current_manager(dept_manager).withColumn("_current", F.lit(True))
    names = employees.select("emp_no", full_name("first_name", "last_name").alias("mgr_name"))
    open_end = F.lit(OPEN_END).cast("date")
    term = F.when(F.col("to_date").isNull() | (F.col("to_date") == open_end), F.lit(None)) \
            .otherwise(days_between("to_date", "from_date"))
    out = (rows.join(cm, ["emp_no", "dept_no", "from_date", "to_date"], "left")
               .join(names, "emp_no", "left")
               .join(departments.select("dept_no", "dept_name"), "dept_no", "left"))
    return out.select("dept_no", "dept_name", "emp_no", "mgr_name", "from_date", "to_date",
                      term.cast("int").alias("term_days"),
                      F.coalesce(F.col("_current"), F.lit(False)).alias("is_current"))


def manager_tenure_stats(dept_manager: DataFrame) -> DataFrame:
    rows = dept_manager.select("emp_no", "dept_no", "from_date", "to_date").distinct()
    done = rows.where(F.col("to_date").isNotNull() & (F.col("to_date") != F.lit(OPEN_END).cast("date"))
                      & (F.col("to_date") >= F.col("from_date")))
    done = done.select("dept_no", days_between("to_date", "from_date").alias("term_days"))
    return describe(done, "term_days", ["dept_no"])


def department_tenure_stats(dept_emp: DataFrame, as_of: str) -> DataFrame:
    day = F.lit(as_of).cast("date")
    cur = current_department(dept_emp)
    rows = cur.where((F.col("to_date") == F.lit(OPEN_END).cast("date")) & (F.col("from_date") <= day))
    rows = rows.select("dept_no", days_between(day, "from_date").alias("tenure_days"))
    return describe(rows, "tenure_days", ["dept_no"])


def salary_conflicts(salaries: DataFrame) -> DataFrame:
    """(emp_no, from_date) keys recorded with at least two distinct amounts (NULL counts)."""
    versions = salaries.select("emp_no", "from_date", "salary", "to_date").distinct()
    amounts = versions.select("emp_no", "from_date", "salary").distinct()
    n_amounts = amounts.groupBy("emp_no", "from_date").agg(F.count(F.lit(1)).alias("_amounts"))
    per_key = versions.groupBy("emp_no", "from_date").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("salary").alias("min_salary"), F.max("salary").alias("max_salary"))
    out = per_key.join(n_amounts, ["emp_no", "from_date"], "inner").where(F.col("_amounts") >= 2)
    return out.select("emp_no", "from_date", "versions", "min_salary", "max_salary")


def implausible_ages(employees: DataFrame, youngest: int = 16, oldest: int = 70) -> DataFrame:
    ages = age_at_hire(employees)
    problem = (F.when(F.col("age_days").isNull(), F.lit("missing_date"))
                .when(F.col("age_years_365") < youngest, F.lit("too_young"))
                .when(F.col("age_years_365") > oldest, F.lit("too_old")))
    out = ages.select("emp_no", "birth_date", "hire_date", "age_years_365", problem.alias("problem"))
    return out.where(F.col("problem").isNotNull())


def gender_value_profile(employees: DataFrame) -> DataFrame:
    counts = employees.groupBy("gender").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.select("gender", "row_count",
                         F.coalesce(F.col("gender").isin("F", "M"), F.lit(False)).alias("in_cohort"))


def employees_without_department(employees: DataFrame, dept_emp: DataFrame) -> DataFrame:
    cur = current_department(dept_emp).select("emp_no")
    return employees.join(cur, "emp_no", "left_anti").select("emp_no", "first_name", "last_name", "hire_date")


def employees_without_salary(employees: DataFrame, salaries: DataFrame) -> DataFrame:
    cur = current_salary(salaries).select("emp_no")
    has_history = salaries.select("emp_no").distinct().withColumn("_hist", F.lit(True))
    missing = employees.select("emp_no").join(cur, "emp_no", "left_anti").join(has_history, "emp_no", "left")
    cause = F.when(F.col("_hist"), F.lit("split_latest")).otherwise(F.lit("no_history"))
    return missing.select("emp_no", cause.alias("cause"))


def orphan_history_rows(t: HistoryTables) -> DataFrame:
    """Per history table, the emp_no and dept_no values that point nowhere, with their row counts.

    Rows are counted per value first (a partial aggregate), so the join
    with the employee and department lists meets one row per value, however
    many history rows share it.
    """
    known = {"emp_no": t.employees.select("emp_no").distinct().withColumn("_known", F.lit(True)),
             "dept_no": t.departments.select("dept_no").distinct().withColumn("_known", F.lit(True))}
    out = None
    for name in HISTORY_TABLES:
        df = getattr(t, name)
        for column in ("emp_no", "dept_no"):
            if column not in df.columns:
                continue
            counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
            # Spark would move an anti-join below the count, where it sorts every history row.
            part = (counts.join(known[column], column, "left").where("_known is null")
                    .select(F.lit(name).alias("table_name"), F.lit(column).alias("column"),
                            F.col(column).cast("string").alias("missing_value"), "row_count"))
            out = part if out is None else out.unionByName(part)
    return out


def invalid_history_periods(t: HistoryTables) -> DataFrame:
    hires = t.employees.select("emp_no", "hire_date")
    out = None
    for name in HISTORY_TABLES:
        df = getattr(t, name)
        dept = F.col("dept_no") if "dept_no" in df.columns else F.lit(None).cast("string")
        pay = F.col("salary") if "salary" in df.columns else F.lit(None).cast("int")
        rows = df.select("emp_no", dept.alias("dept_no"), pay.alias("salary"), "from_date", "to_date").distinct()
        rows = rows.join(hires, "emp_no", "left")
        problem = (F.when(F.col("to_date").isNull(), F.lit("null_end"))
                    .when(F.col("to_date") < F.col("from_date"), F.lit("ends_before_start"))
                    .when(F.col("from_date") < F.col("hire_date"), F.lit("before_hire")))
        part = rows.select(F.lit(name).alias("table_name"), "emp_no", "dept_no", "salary",
                           "from_date", "to_date", problem.alias("problem")).where(F.col("problem").isNotNull())
        out = part if out is None else out.unionByName(part)
    return out


def department_ties(dept_emp: DataFrame) -> DataFrame:
    """Employees whose greatest ``to_date`` is held by several distinct rows.

    Rows per (emp_no, to_date) are counted first, then the count at the
    greatest date is taken with one more aggregate: no join back to the rows.
    """
    rows = dept_emp.select("emp_no", "dept_no", "from_date", "to_date").where(
        F.col("to_date").isNotNull()).distinct()
    per_date = rows.groupBy("emp_no", "to_date").agg(F.count(F.lit(1)).alias("tied_rows"))
    latest = per_date.groupBy("emp_no").agg(F.max(F.struct("to_date", "tied_rows")).alias("_m"))
    ties = latest.select("emp_no", F.col("_m.to_date").alias("to_date"),
                         F.col("_m.tied_rows").alias("tied_rows")).where(F.col("tied_rows") >= 2)
    chosen = current_department(dept_emp).select("emp_no", F.col("dept_no").alias("chosen_dept_no"))
    return ties.join(chosen, "emp_no", "left").select("emp_no", "to_date", "tied_rows", "chosen_dept_no")


def overlapping_salary_periods(salaries: DataFrame) -> DataFrame:
    rows = salaries.select("emp_no", "salary", "from_date", "to_date").distinct()
    rows = rows.where(F.col("from_date") < F.col("to_date"))
    return overlap_profile(rows, "emp_no").select("emp_no", "overlap_pairs", "first_overlap_day", "max_concurrent")


def _with_person(rows: DataFrame, people: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``_person`` from ``people`` to the ``rows`` of a history, NULL for an unknown emp_no.

    The rows of a busy employee are dealt over ``PARTS`` parts by their start, and each part meets its own
    copy of the person, so they never gather in one task.  At most one in ``BUSY`` rows names a busy
    employee, which keeps the broadcast small.
    """
    busy = F.broadcast(history.groupBy("emp_no").agg(F.count("*").alias("n")).where(F.col("n") > BUSY)
                       .select("emp_no", F.lit(True).alias("_busy")))
    own = F.when(F.col("_busy"), F.pmod(F.xxhash64("from_date"), F.lit(PARTS)).cast("int")).otherwise(0)
    every = F.when(F.col("_busy"), F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    copies = people.join(busy, "emp_no", "left").withColumn("_part", F.explode(every)).drop("_busy")
    return rows.join(busy, "emp_no", "left").withColumn("_part", own).drop("_busy").join(copies, ["emp_no", "_part"], "left").drop("_part")


def clean_history(t: HistoryTables) -> DataFrame:
    """Every distinct history row with its number of ``copies`` and its ``outcome``: 'kept', or why it is held back.

    Rows are held back for an unknown employee or department, a missing end, an end before the start,
    or because another row has the same key.  Of those the one with the latest end is kept, then the
    latest start, then the greatest salary.
    """
    people = t.employees.select("emp_no").distinct().withColumn("_person", F.lit(True))
    units = t.departments.select("dept_no").distinct().withColumn("_unit", F.lit(True))
    columns = ("emp_no", "dept_no", "salary", "from_date", "to_date")
    parts = []
    for name in ("dept_emp", "dept_manager", "salaries"):
        history = getattr(t, name)
        rows = _with_person(history.groupBy(*history.columns).agg(F.count("*").alias("copies")), people, history)
        if "dept_no" in rows.columns:
            rows = rows.withColumn("salary", F.lit(None).cast("int")).join(units, "dept_no", "left")
        else:
            rows = rows.withColumn("dept_no", F.lit(None).cast("string")).withColumn("_unit", F.lit(True))
        fault = (F.when(F.col("_person").isNull(), "unknown_employee").when(F.col("_unit").isNull(), "unknown_department")
                 .when(F.col("to_date").isNull(), "no_end").when(F.col("to_date") < F.col("from_date"), "ends_before_start"))
        rows = rows.select(*columns, "copies", fault.alias("_fault"))
        # A row with a fault is in a key group of its own kind, so it never displaces a sound one.
        key = Window.partitionBy("_fault", *KEYS[name]).orderBy(F.desc("to_date"), F.desc("from_date"), F.desc_nulls_last("salary"))
        outcome = F.coalesce("_fault", F.when(F.row_number().over(key) > 1, "repeated_key").otherwise("kept"))
        parts.append(rows.select(F.lit(name).alias("table_name"), *columns, outcome.alias("outcome"), "copies"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
