"""Runnable jobs: each function takes a SparkSession and the folder holding the
input tables (``<folder>/<table>.parquet``) and returns the job's result.

Jobs that store tables write them below ``spark.checkpoint.dir`` (see
``staffline.session.dataset_dir``), replacing the previous run's version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.formatting import register_sql_functions
from staffline.operators import snapshot
from staffline.operators.chain import walk_chains
from staffline.operators.compare import with_scalars
from staffline.operators.keys import keys_of_tables
from staffline.operators.linkage import same_people
from staffline.operators.stats import approx_quantiles, describe, ordered_slice, stack_values
from staffline.plans import audits
from staffline.plans import comparisons as cmp
from staffline.plans import history
from staffline.plans import timelines
from staffline.plans.loading import load_and_store
from staffline.plans import workforce as wf
from staffline.operators.quality import assert_unique
from staffline.session import dataset_dir, shared_dir
from staffline.sources.sinks import append_rows, export_by_value, keyed_layout, materialize
from staffline.sources.statements import classify_lines, load_compatible, read_statement_files, split_fields
from staffline.sources.tables import SCHEMAS, HistoryTables, read_table


def _tables(spark: SparkSession, folder: str) -> HistoryTables:
    return HistoryTables.load(spark, folder)


def _wide(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The wide table's ``columns`` (all if none are named), checkpointed in the shared folder.

    The statistics read their input twice (bucket counts, then the chosen
    buckets); reading a checkpoint is cheaper than rebuilding three snapshot
    aggregates and their joins for every pass.  Columns are chosen first, so
    that histories which only others need are not read.
    """
    shared_dir(spark)
    wide = wf.all_employees(_tables(spark, folder))
    return wide.select(*columns or wide.columns).checkpoint(eager=True)


def _wide_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table as a lazy plan, for jobs that read it once."""
    return wf.all_employees(_tables(spark, folder))


def _store(spark: SparkSession, folder: str, name: str, df: DataFrame) -> DataFrame:
    return materialize(df, dataset_dir(spark, folder, name))


# -- snapshots and the wide table -------------------------------------------

def current_department(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the latest department assignment per employee."""
    snap = snapshot.current_department(read_table(spark, folder, "dept_emp"))
    return _store(spark, folder, "current_department", snap)


def current_manager(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each department's current manager rows, ties kept."""
    snap = snapshot.current_manager(read_table(spark, folder, "dept_manager"))
    return _store(spark, folder, "current_manager", snap)


def current_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the current pay row per employee."""
    snap = snapshot.current_salary(read_table(spark, folder, "salaries"))
    return _store(spark, folder, "current_salary", snap)


def age_at_hire(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return employees with age at hire in days and years."""
    return _store(spark, folder, "age_at_hire", wf.age_at_hire(read_table(spark, folder, "employees")))


def all_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the wide employee table, after checking emp_no is unique."""
    stored = _store(spark, folder, "all_employees", _wide_plan(spark, folder))
    assert_unique(stored, ["emp_no"], "all_employees")
    return stored


# -- statistics reports ------------------------------------------------------

def age_stats(spark: SparkSession, folder: str) -> DataFrame:
    return wf.age_stats(read_table(spark, folder, "employees"))


def age_stats_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return wf.age_stats_by_gender(read_table(spark, folder, "employees"))


def age_stats_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return wf.age_stats_by_department(_wide(spark, folder, "age_at_hire_years", "dept_no"))


def salary_stats(spark: SparkSession, folder: str) -> DataFrame:
    return wf.salary_stats(snapshot.current_salary(read_table(spark, folder, "salaries")))


def salary_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return wf.salary_by_gender(_wide(spark, folder, "gender", "salary"))


def salary_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return wf.salary_by_department(_wide(spark, folder, "dept_no", "dept_name", "salary"))


def salary_by_department_gender(spark: SparkSession, folder: str) -> DataFrame:
    return wf.salary_by_department_gender(_wide(spark, folder, "dept_no", "gender", "salary"))


def salary_by_hire_year(spark: SparkSession, folder: str) -> DataFrame:
    return wf.salary_by_hire_year(_wide(spark, folder, "hire_date", "salary"))


def hire_cohort_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return wf.hire_cohort_by_gender(_wide(spark, folder, "hire_date", "gender", "salary"))


def salary_history_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every distinct pay row by start year."""
    return wf.salary_history_by_year(read_table(spark, folder, "salaries"))


def department_positional_median(spark: SparkSession, folder: str) -> DataFrame:
    return wf.department_positional_median(_wide(spark, folder, "dept_no", "salary"))


def summary_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the five-row text summary."""
    t = _tables(spark, folder)
    wide = _wide(spark, folder, "gender", "salary")
    report = wf.summary_report(wf.age_stats(t.employees),
                               wf.salary_cohorts(snapshot.current_salary(t.salaries), wide))
    return _store(spark, folder, "summary_report", report)


def manager_vs_department(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    wide = _wide(spark, folder, "emp_no", "first_name", "last_name", "dept_no", "salary", "mgr_dept")
    return wf.manager_vs_department(wide, snapshot.current_manager(t.dept_manager), t.departments)


def manager_roster(spark: SparkSession, folder: str) -> DataFrame:
    return wf.manager_roster(_wide_plan(spark, folder))


def manager_salaries(spark: SparkSession, folder: str) -> DataFrame:
    return wf.manager_salaries(_wide_plan(spark, folder))


# -- comparisons -------------------------------------------------------------


# Reference date of the point-in-time reports.
AS_OF = "2015-01-01"
# Reference date of the tenure report.
TENURE_AS_OF = "2026-06-30"


def salary_growth(spark: SparkSession, folder: str) -> DataFrame:
    return cmp.salary_growth(read_table(spark, folder, "salaries"))


def salary_growth_by_department(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return cmp.salary_growth_by_department(cmp.salary_growth(t.salaries), _wide(spark, folder, "emp_no", "dept_no"))


def department_vs_company(spark: SparkSession, folder: str) -> DataFrame:
    return cmp.department_vs_company(_wide(spark, folder, "dept_no", "salary"))


def gender_gap_by_department(spark: SparkSession, folder: str) -> DataFrame:
    return cmp.gender_gap_by_department(_wide(spark, folder, "dept_no", "gender", "salary"))


def caseless_salary_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return cmp.caseless_salary_cohorts(_wide(spark, folder, "dept_no", "gender", "salary"))


def formatted_pay_and_growth(spark: SparkSession, folder: str) -> DataFrame:
    register_sql_functions(spark)
    return cmp.formatted_pay_and_growth(cmp.salary_growth(read_table(spark, folder, "salaries")))


def promotion_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Days between salary increases, with the statistics of the employee's current department."""
    t = _tables(spark, folder)
    shared_dir(spark)
    departments = snapshot.current_department(t.dept_emp).select("emp_no", "dept_no")
    intervals = history.salary_increase_intervals(t.salaries).join(departments, "emp_no", "left")
    return history.with_department_statistics(intervals.checkpoint(eager=True))


def employee_vs_department(spark: SparkSession, folder: str) -> DataFrame:
    return cmp.employee_vs_department(_wide(spark, folder, "emp_no", "dept_no", "salary"))


def top_earner_vs_department(spark: SparkSession, folder: str) -> DataFrame:
    return cmp.top_earner_vs_department(_wide(spark, folder, "emp_no", "dept_no", "salary", "mgr_dept"))


def top_paid_per_department(spark: SparkSession, folder: str) -> DataFrame:
    return cmp.top_paid_per_department(_wide_plan(spark, folder), k=10)


def manager_vs_department_as_of(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return cmp.manager_vs_department_as_of(t.employees, t.dept_emp, t.dept_manager, t.salaries, AS_OF)


def salary_as_of_date(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot.salary_as_of(read_table(spark, folder, "salaries"), AS_OF)


def department_as_of_date(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot.department_as_of(read_table(spark, folder, "dept_emp"), AS_OF)


def management_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Depth, top person and cycle flag of every employee's chain of department heads."""
    t = _tables(spark, folder)
    wide = _wide(spark, folder, "emp_no", "dept_no")
    known = t.employees.select(F.col("emp_no").alias("boss"))
    heads = (snapshot.current_manager(t.dept_manager).groupBy("dept_no")
             .agg(F.min("emp_no").alias("boss")).join(known, "boss", "left_semi"))
    bosses = wide.select("emp_no", "dept_no").join(heads, "dept_no", "left").select("emp_no", "boss")
    return walk_chains(bosses)


def salary_rank_slice(spark: SparkSession, folder: str, offset: int = 1000, count: int = 100) -> DataFrame:
    snap = snapshot.current_salary(read_table(spark, folder, "salaries"))
    return ordered_slice(snap, "salary", "emp_no", offset, count).select("position", "emp_no", "salary")


def approx_median_salary(spark: SparkSession, folder: str) -> DataFrame:
    snap = snapshot.current_salary(read_table(spark, folder, "salaries"))
    est = approx_quantiles(snap, "salary", [0.5]).select(F.col("value").alias("approx_median"))
    counts = snap.agg(F.count("salary").alias("n"))
    return with_scalars(counts, est).select("n", "approx_median")


def approx_salary_quantiles_by_department(spark: SparkSession, folder: str) -> DataFrame:
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    return approx_quantiles(_wide_plan(spark, folder), "salary", qs, ["dept_no"], accuracy=10_000) \
        .select("dept_no", "q", "n", "value")


def approx_age_median_by_department(spark: SparkSession, folder: str) -> DataFrame:
    est = approx_quantiles(_wide_plan(spark, folder), "age_at_hire_years", [0.5], ["dept_no"], accuracy=10_000)
    return est.select("dept_no", "n", F.col("value").alias("approx_median"))


def formatted_current_salaries(spark: SparkSession, folder: str) -> DataFrame:
    """Current salaries as currency text, through the SQL-callable formatters."""
    register_sql_functions(spark)
    snap = snapshot.current_salary(read_table(spark, folder, "salaries"))
    return snap.selectExpr("emp_no", "salary",
                           "num_to_currency(salary, 3) AS salary_text",
                           "num_to_currency(salary, 0) AS salary_text_0")


# -- audits ------------------------------------------------------------------

def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return audits.source_key_violations(_tables(spark, folder))


def snapshot_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated or missing emp_no values of the snapshots and of the wide table.

    The snapshots are checkpointed, so that the tasks which join the wide table do not also hold the
    histories' rows.
    """
    t = _tables(spark, folder)
    shared_dir(spark)
    found = {"current_department": snapshot.current_department(t.dept_emp).checkpoint(),
             "current_manager": snapshot.current_manager(t.dept_manager).checkpoint(),
             "current_salary": snapshot.current_salary(t.salaries).checkpoint()}
    wide = wf.wide_from_snapshots(t.employees, found["current_department"], found["current_salary"],
                                  found["current_manager"], t.departments)
    return audits.snapshot_key_violations(found | {"all_employees": wide})


def departments_without_manager(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return audits.departments_without_manager(t.departments, t.dept_manager, t.employees)


def manager_terms(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return audits.manager_terms(t.dept_manager, t.employees, t.departments)


def manager_tenure_stats(spark: SparkSession, folder: str) -> DataFrame:
    return audits.manager_tenure_stats(read_table(spark, folder, "dept_manager"))


def department_tenure_stats(spark: SparkSession, folder: str) -> DataFrame:
    return audits.department_tenure_stats(read_table(spark, folder, "dept_emp"), TENURE_AS_OF)


def salary_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.salary_conflicts(read_table(spark, folder, "salaries"))


def implausible_ages(spark: SparkSession, folder: str) -> DataFrame:
    return audits.implausible_ages(read_table(spark, folder, "employees"))


def gender_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    return audits.gender_value_profile(read_table(spark, folder, "employees"))


def employees_without_department(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return audits.employees_without_department(t.employees, t.dept_emp)


def employees_without_salary(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return audits.employees_without_salary(t.employees, t.salaries)


def orphan_history_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audits.orphan_history_rows(_tables(spark, folder))


def clean_history_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store the three histories with sound rows and unique keys, and all other rows in a quarantine table.

    Returns every distinct row with its outcome.
    """
    rows = _store(spark, folder, "history_outcomes", audits.clean_history(_tables(spark, folder)))
    for name in audits.HISTORY_TABLES:
        kept = rows.where((F.col("table_name") == name) & (F.col("outcome") == "kept"))
        _store(spark, folder, f"clean_{name}", kept.select(*SCHEMAS[name].fieldNames()))
    _store(spark, folder, "history_quarantine", rows.where(F.col("outcome") != "kept"))
    return rows


def invalid_history_periods(spark: SparkSession, folder: str) -> DataFrame:
    return audits.invalid_history_periods(_tables(spark, folder))


def department_ties(spark: SparkSession, folder: str) -> DataFrame:
    return audits.department_ties(read_table(spark, folder, "dept_emp"))


def overlapping_salary_periods(spark: SparkSession, folder: str) -> DataFrame:
    return audits.overlapping_salary_periods(read_table(spark, folder, "salaries"))


# -- statement files ---------------------------------------------------------

def _load_statements(spark: SparkSession, folder: str):
    root = dataset_dir(spark, folder, "statements")
    return load_and_store(read_table(spark, folder, "statement_lines"),
                          f"{root}/table", f"{root}/rejects")


def load_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the statement table (and its rejects) from the statement lines; return the table."""
    return _load_statements(spark, folder).accepted


def statement_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the catalogue of loaded statement texts, sorted for lookups by text."""
    catalog = history.statement_catalog(load_statements(spark, folder))
    return _store(spark, folder, "statement_catalog", catalog.orderBy("sql_statement"))


def load_statement_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Run the statement load and return the rejected lines with their first failing reason."""
    return _load_statements(spark, folder).rejects


def load_statement_files(spark: SparkSession, texts: str, store: str) -> DataFrame:
    """Load the text files in the folder ``texts`` into the statement table below ``store``.

    Replaces the table and ``store/rejects``, which names every rejected line's file and number.
    """
    return load_and_store(read_statement_files(spark, texts), f"{store}/table", f"{store}/rejects").accepted


def load_statements_compatible(spark: SparkSession, folder: str) -> DataFrame:
    """The lenient load: coerced, truncated and joined records, each with its warnings."""
    root = dataset_dir(spark, folder, "statements_compatible")
    return materialize(load_compatible(read_table(spark, folder, "statement_lines")), root)


# -- writing the reporting set -----------------------------------------------

REFRESHED = ("current_department", "current_manager", "current_salary", "age_at_hire",
             "all_employees", "summary_report")


def refresh_employee_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and replace the snapshots, the age table, the wide table and the summary.

    Each table is written (overwrite) and read back before the next one uses
    it, so the wide table and the summary are built from the stored
    snapshots.  Repeated emp_no values in the snapshots and the wide table are
    written beside them as a violations report.  Rerunning, also after a stop
    part way, rewrites the same tables with the same rows.
    """
    t = _tables(spark, folder)
    out = {}
    out["current_department"] = _store(spark, folder, "current_department",
                                       snapshot.current_department(t.dept_emp))
    out["current_manager"] = _store(spark, folder, "current_manager", snapshot.current_manager(t.dept_manager))
    out["current_salary"] = _store(spark, folder, "current_salary", snapshot.current_salary(t.salaries))
    out["age_at_hire"] = _store(spark, folder, "age_at_hire", wf.age_at_hire(t.employees))
    out["all_employees"] = _store(spark, folder, "all_employees", wf.wide_from_snapshots(
        t.employees, out["current_department"], out["current_salary"], out["current_manager"],
        t.departments))
    ages = out["age_at_hire"]
    age = describe(stack_values(ages, wf.AGE_BASES, "basis"), "value", ["basis"])
    out["summary_report"] = _store(spark, folder, "summary_report", wf.summary_report(
        age, wf.salary_cohorts(out["current_salary"], out["all_employees"])))
    _store(spark, folder, "snapshot_key_violations", audits.snapshot_key_violations(
        {name: out[name] for name in ("current_department", "current_manager", "current_salary",
                                      "all_employees")}))
    counts = None
    for name in REFRESHED:
        part = out[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def export_employees_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Write the wide table as one folder per exact dept_no value; return the tree read back."""
    return export_by_value(_wide_plan(spark, folder), dataset_dir(spark, folder, "export_by_department"),
                           "dept_no")


def keyed_employee_layout(spark: SparkSession, folder: str, buckets: int | None = None) -> DataFrame:
    """Save the wide table bucketed on emp_no, sorted and bloom-filtered for lookups; read it back."""
    path = dataset_dir(spark, folder, "all_employees_keyed")
    name = "all_employees_keyed_" + path.rstrip("/").split("/")[-2]
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return keyed_layout(_wide_plan(spark, folder), name, ["emp_no"], ["dept_no", "last_name", "first_name"],
                        n, path, lookup=["dept_no", "last_name", "first_name"])


def keyed_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Store the age table and the three snapshots bucketed on emp_no; return all their rows.

    All four have the same number of buckets, so they join on emp_no without a shuffle.  The
    repeated emp_no values of each are written beside them.
    """
    t = _tables(spark, folder)
    snapshots = {"age_at_hire": wf.age_at_hire(t.employees), "current_department": snapshot.current_department(t.dept_emp),
                 "current_manager": snapshot.current_manager(t.dept_manager), "current_salary": snapshot.current_salary(t.salaries)}
    buckets, stored = int(spark.conf.get("spark.sql.shuffle.partitions")), {}
    for name, df in snapshots.items():
        path = dataset_dir(spark, folder, f"{name}_keyed")
        lookup = [c for c in ("dept_no",) if c in df.columns]
        stored[name] = keyed_layout(df, f"{name}_keyed_" + path.rstrip("/").split("/")[-2], ["emp_no"], ["emp_no"],
                                    buckets, path, lookup=lookup)
    _store(spark, folder, "keyed_snapshot_violations", audits.snapshot_key_violations(stored))
    shared = {"emp_no": "bigint", "dept_no": "string", "salary": "int", "from_date": "date", "to_date": "date", "age_days": "int"}
    parts = [df.select(F.lit(name).alias("table_name"), *[
        (F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c) for c, kind in shared.items()])
        for name, df in stored.items()]
    return reduce(DataFrame.unionByName, parts)


# -- building blocks run on their own ----------------------------------------

def statement_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The statement lines loaded by position into ten decoded text fields (a staging table)."""
    return split_fields(read_table(spark, folder, "statement_lines"))


def conform_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line typed to the statement schema, with the first rule it breaks (NULL if none)."""
    return classify_lines(read_table(spark, folder, "statement_lines"))


def append_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Build the summary table the way rows are inserted: write the age rows, then append the
    salary rows to the same table, and return it.  A rerun starts from the write, so it
    produces the same table again."""
    t = _tables(spark, folder)
    report = wf.summary_report(wf.age_stats(t.employees),
                               wf.salary_cohorts(snapshot.current_salary(t.salaries), _wide(spark, folder, "gender", "salary")))
    path = dataset_dir(spark, folder, "summary_appended")
    materialize(report.where(F.col("exercise") == "2.4.a.i"), path)
    return append_rows(report.where(F.col("exercise") != "2.4.a.i"), path)


def sql_formatted_department_pay(spark: SparkSession, folder: str) -> DataFrame:
    """Per-department pay formatted in SQL by the registered formatters, applied to aggregates:
    mean and top salary as currency, and the mean as a percentage of the top salary."""
    register_sql_functions(spark)
    _wide_plan(spark, folder).createOrReplaceTempView("staffline_wide")
    return spark.sql("""
        SELECT dept_no,
               count(salary) AS n,
               num_to_currency(avg(salary), 2) AS avg_salary,
               num_to_currency(max(salary), 0) AS max_salary,
               num_to_pct(try_divide(avg(salary), max(salary)), 1, 100) AS avg_of_max
        FROM staffline_wide
        WHERE dept_no IS NOT NULL
        GROUP BY dept_no""")


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The employees table as stored, read with its declared schema."""
    return read_table(spark, folder, "employees")


# Last month end of the head-count history.
HEADCOUNT_UNTIL = "2026-06-30"


def department_headcount_history(spark: SparkSession, folder: str) -> DataFrame:
    """Month-end head count per department, with joiners and leavers, from the assignment history."""
    return history.department_headcount_history(read_table(spark, folder, "dept_emp"), HEADCOUNT_UNTIL)


def salary_band_report(spark: SparkSession, folder: str, width: int = 10_000) -> DataFrame:
    """Per department, current salaries in bands of ``width`` with count, share and cumulative share."""
    return cmp.salary_band_report(_wide_plan(spark, folder), width)


# -- reports through time -----------------------------------------------------

# Last day of the histories' reports.
REPORTED_UNTIL = "2026-06-30"


def employment_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each employee's runs of days with one department and one salary."""
    t = _tables(spark, folder)
    return _store(spark, folder, "employment_timeline", timelines.employment_timeline(t.dept_emp, t.salaries))


def department_payroll_history(spark: SparkSession, folder: str) -> DataFrame:
    """What each department's pay cost per calendar month."""
    t = _tables(spark, folder)
    return timelines.department_payroll_history(timelines.employment_timeline(t.dept_emp, t.salaries), REPORTED_UNTIL)


def staff_survival_curves(spark: SparkSession, folder: str) -> DataFrame:
    """How long people stay in each department, those still there counting as unfinished stays."""
    return timelines.staff_survival_curves(read_table(spark, folder, "dept_emp"), REPORTED_UNTIL)


def pay_rises_by_manager(spark: SparkSession, folder: str) -> DataFrame:
    """Write every pay rise with its day, department and manager; return the managers' statistics."""
    t = _tables(spark, folder)
    rises = _store(spark, folder, "pay_rises", timelines.pay_rises(t.salaries, t.dept_emp, t.dept_manager))
    return timelines.pay_rises_by_manager(rises)


def pay_equity_model(spark: SparkSession, folder: str) -> DataFrame:
    """How far salary differs by gender once department, age, service and manager role are accounted for."""
    return cmp.pay_equity_model(_wide_plan(spark, folder))


def matched_records(register: DataFrame) -> DataFrame:
    """Pairs of records in a register of people that are probably one person entered twice."""
    shared_dir(register.sparkSession)
    return same_people(register)


def pay_quantiles_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Store a salary sketch per department and month; answer the deciles of each year and of all months from them."""
    t = _tables(spark, folder)
    sketches = _store(spark, folder, "monthly_pay_sketches", timelines.monthly_pay_sketches(
        timelines.employment_timeline(t.dept_emp, t.salaries), REPORTED_UNTIL))
    deciles = [q / 10 for q in range(1, 10)]
    return timelines.pay_quantiles(sketches, F.year("month").cast("string"), deciles).unionByName(
        timelines.pay_quantiles(sketches, F.lit("all"), deciles))


def candidate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The minimal sets of columns that identify a row in each source table and in the loaded statements."""
    names = ("employees", "departments", "dept_emp", "dept_manager", "salaries")
    tables = {name: read_table(spark, folder, name) for name in names} | {"load_statements": load_statements(spark, folder)}
    return keys_of_tables({name: _store(spark, folder, f"distinct_{name}", df.distinct()) for name, df in tables.items()})


def statement_templates(spark: SparkSession, folder: str) -> DataFrame:
    """The forms of the loaded statements that differ only in their literal values."""
    return history.statement_templates(load_statements(spark, folder))
