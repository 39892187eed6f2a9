"""Reports over the whole history rather than the current snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.operators.stats import describe


def department_headcount_history(dept_emp: DataFrame, until: str) -> DataFrame:
    """Head count per department at every month end up to ``until``, with joiners and leavers.

    An assignment counts at month end ``M`` when ``from_date <= M < to_date``.
    Each distinct assignment becomes a +1 event at the first month end it
    covers and a -1 event at the first month end it no longer covers; events
    are summed per (department, month) with a partial aggregate and a running
    sum per department gives the head count.  Window partitions hold one row
    per month of a department, bounded by the calendar however many rows the
    department has.  Months without events repeat the previous count.
    """
    end = F.lit(until).cast("date")
    rows = (dept_emp.select("emp_no", "dept_no", "from_date", "to_date").distinct()
            .where(F.col("to_date").isNotNull() & (F.col("from_date") < F.col("to_date"))))
    first = F.last_day("from_date")
    stop = F.last_day("to_date")
    events = (rows.where(first < stop)
              .select("dept_no", F.explode(F.array(
                  F.struct(first.alias("month_end"), F.lit(1).alias("joiners"), F.lit(0).alias("leavers")),
                  F.struct(stop.alias("month_end"), F.lit(0).alias("joiners"), F.lit(1).alias("leavers")))
              ).alias("e"))
              .select("dept_no", "e.*")
              .where(F.col("month_end") <= F.last_day(end)))
    per_month = events.groupBy("dept_no", "month_end").agg(
        F.sum("joiners").cast("long").alias("joiners"), F.sum("leavers").cast("long").alias("leavers"))
    # Every month end from a department's first event to ``until``.
    span = per_month.groupBy("dept_no").agg(F.min("month_end").alias("_first"))
    months = span.select("dept_no", F.explode(F.sequence(
        F.col("_first"), F.last_day(end), F.expr("INTERVAL 1 MONTH"))).alias("_m"))
    months = months.select("dept_no", F.last_day("_m").alias("month_end"))
    full = months.join(per_month, ["dept_no", "month_end"], "left").na.fill(0, ["joiners", "leavers"])
    running = Window.partitionBy("dept_no").orderBy("month_end").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    out = full.withColumn("headcount", F.sum(F.col("joiners") - F.col("leavers")).over(running))
    return out.select("dept_no", "month_end", "headcount", "joiners", "leavers")


def salary_increases(salaries: DataFrame) -> DataFrame:
    """Per employee, the start dates whose pay exceeds that of the start date before, with both amounts.

    The pay at a start date is the greatest salary that starts there.  Window partitions hold one
    row per start date of an employee, so the calendar bounds them.
    """
    pay = (salaries.where(F.col("salary").isNotNull()).groupBy("emp_no", "from_date")
           .agg(F.max("salary").alias("salary")))
    order = Window.partitionBy("emp_no").orderBy("from_date")
    return pay.withColumn("previous", F.lag("salary").over(order)).where(F.col("salary") > F.col("previous"))


def salary_increase_intervals(salaries: DataFrame) -> DataFrame:
    """Per employee, the days from each salary increase to the next one."""
    order = Window.partitionBy("emp_no").orderBy("from_date")
    return (salary_increases(salaries).select("emp_no", F.col("from_date").alias("increase_date"),
                                              F.lead("from_date").over(order).alias("next_increase_date"))
            .where(F.col("next_increase_date").isNotNull())
            .withColumn("days", F.date_diff("next_increase_date", "increase_date")))


def with_department_statistics(intervals: DataFrame) -> DataFrame:
    """``intervals`` (``dept_no``, ``days``) with the statistics of ``days`` over each ``dept_no``, NULL being one."""
    stats = describe(intervals, "days", ["dept_no"]).select(
        F.col("dept_no").alias("_dept"), *[F.col(c).alias(f"dept_{c}") for c in ("n", "mean", "median", "stddev")])
    return intervals.join(stats, F.col("dept_no").eqNullSafe(F.col("_dept")), "left").drop("_dept")


def statement_catalog(statements: DataFrame) -> DataFrame:
    """One row per exact statement text: how often, where and when it occurs."""
    return statements.groupBy("sql_statement").agg(
        F.count(F.lit(1)).alias("uses"), F.min("key_primary").alias("first_key"),
        F.count_distinct("chapter").alias("chapters"), F.count_distinct("sql_source").alias("sources"),
        F.min("input_src_dttm").alias("first_dttm"), F.max("input_src_dttm").alias("last_dttm"))


# Word characters of a statement: ASCII letters and digits, '_', '$', '.' and everything beyond ASCII.
_WORD = r"[A-Za-z0-9_$.\x{80}-\x{10FFFF}]"
# Quoted text up to the same quote or the end; a backslash escapes, and a doubled quote is part of the text.
_QUOTED = r"{q}[^{q}\\]*+(?:(?:\\[\s\S]|{q}{q})[^{q}\\]*+)*+(?:{q}|\\?\z)"
LITERAL = "|".join([_QUOTED.format(q="'"), _QUOTED.format(q='"'), rf"(?<!{_WORD})[0-9]++(?:\.[0-9]++)?(?!{_WORD})"])


def statement_templates(statements: DataFrame) -> DataFrame:
    """One row per form of statement, its literals replaced by '?', with how often it occurs and an example."""
    return (statements.select("key_primary", "sql_statement", F.regexp_replace("sql_statement", F.lit(LITERAL), F.lit("?")).alias("template"))
            .groupBy("template").agg(
                F.count(F.lit(1)).alias("uses"), F.count_distinct("sql_statement").alias("statements"),
                F.min(F.struct("key_primary", "sql_statement")).alias("_first"))
            .select("template", "uses", "statements", F.col("_first.key_primary").alias("example_key"), F.col("_first.sql_statement").alias("example")))
