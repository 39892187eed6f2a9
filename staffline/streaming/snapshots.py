"""Structured Streaming jobs that keep snapshots and statistics current.

Each job reads a folder of history files as a stream and hands every
micro-batch to the batch merge of ``staffline.streaming.stores`` through
``foreachBatch``.  The merges are idempotent, and the stream's checkpoint
(in the shared folder) records which files each micro-batch covered, so a
restart resumes where it stopped: a batch that was interrupted is replayed
and merged again with the same result, and no file is read twice into the
state.  Late and back-dated rows are simply merged; nothing is dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffline.session import shared_dir
from staffline.sources.tables import DEPT_EMP, SALARIES
from staffline.sources.versions import TableVersions, replace_keys, with_keys
from staffline.streaming.stores import DEPARTMENT, SALARY, Snapshot


def run_stream(spark: SparkSession, source: DataFrame, on_batch: Callable[[DataFrame, int], None],
               checkpoint: str) -> None:
    """Drive ``on_batch`` over everything available in ``source``, then stop."""
    query = (source.writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def salary_snapshot_stream(spark: SparkSession, landing: str, store_path: str, checkpoint: str,
                           files_per_batch: int = 1) -> DataFrame:
    """Keep the current-salary snapshot at ``store_path`` current from pay rows landing in a folder."""
    snap = Snapshot(spark, store_path, SALARY)
    run_stream(spark, file_stream(spark, landing, SALARIES, files_per_batch),
               lambda batch, _id: snap.merge(batch), checkpoint)
    return snap.snapshot()


def department_snapshot_stream(spark: SparkSession, landing: str, store_path: str, checkpoint: str,
                               files_per_batch: int = 1) -> DataFrame:
    """Keep the current-department snapshot current from assignment rows landing in a folder."""
    snap = Snapshot(spark, store_path, DEPARTMENT)
    run_stream(spark, file_stream(spark, landing, DEPT_EMP, files_per_batch),
               lambda batch, _id: snap.merge(batch), checkpoint)
    return snap.snapshot()


STATS_SCHEMA = T.StructType([
    T.StructField("dept_no", T.StringType()), T.StructField("n", T.LongType()),
    T.StructField("mean", T.DoubleType()), T.StructField("median", T.DoubleType()),
    T.StructField("stddev", T.DoubleType())])


VALUE_COUNT_SCHEMA = T.StructType([
    T.StructField("dept_no", T.StringType()), T.StructField("salary", T.IntegerType()),
    T.StructField("rows", T.LongType())])


def stats_from_value_counts(counts: DataFrame) -> DataFrame:
    """Exact n, mean, positional median and sample stddev per department from
    (dept_no, salary, rows) counts.  Each window partition holds one row per
    distinct salary of a department, bounded by the salary range."""
    # The department packed in a struct: joins on it are plain equi-joins and
    # a NULL department is a group of its own.
    keyed = counts.select(F.struct("dept_no").alias("_g"), "salary", "rows")
    live = keyed.where(F.col("salary").isNotNull())
    dept = Window.partitionBy("_g")
    upto = dept.orderBy("salary").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    s = F.col("salary").cast("decimal(38,0)")
    ranked = live.select(
        "_g", "salary", "rows",
        F.sum("rows").over(upto).alias("_cum"),
        F.sum("rows").over(dept).alias("_n"))
    lower = F.floor((F.col("_n") + 1) / 2)
    upper = F.floor(F.col("_n") / 2) + 1
    before = F.col("_cum") - F.col("rows")
    mids = ranked.groupBy("_g").agg(
        F.max(F.when((before < lower) & (lower <= F.col("_cum")), F.col("salary"))).alias("_lo"),
        F.max(F.when((before < upper) & (upper <= F.col("_cum")), F.col("salary"))).alias("_hi"))
    sums = live.groupBy("_g").agg(
        F.sum("rows").alias("n"),
        F.sum(s * F.col("rows")).alias("_s1"),
        F.sum(s * s * F.col("rows")).alias("_s2"))
    groups = keyed.select("_g").distinct()
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    var = (F.col("n") * F.col("_s2") - F.col("_s1") * F.col("_s1")).cast("double") / \
        (F.col("n") * (F.col("n") - 1)).cast("double")
    out = groups.join(sums, "_g", "left").join(mids, "_g", "left")
    return out.select(
        F.col("_g.dept_no").alias("dept_no"), n.alias("n"),
        F.when(n > 0, F.col("_s1").cast("double") / F.col("n").cast("double")).alias("mean"),
        ((F.col("_lo").cast("long") + F.col("_hi").cast("long")) / F.lit(2.0)).alias("median"),
        F.when(n >= 2, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("stddev"))


class DepartmentSalaryStats:
    """Per-department salary statistics kept current as pay and assignments change.

    Stored with them are both snapshots and, per department, the count of
    employees at each salary value.  When an employee changes department or pay,
    one is taken off the old pair's count and added to the new pair's; the
    statistics of the touched departments are then computed exactly from their counts.
    """

    def __init__(self, spark: SparkSession, root: str, employees: DataFrame):
        self.employees = employees.select("emp_no")
        self.tables = TableVersions(spark, root, {
            SALARY.state: SALARY.state_schema, DEPARTMENT.state: DEPARTMENT.state_schema,
            "value_counts": VALUE_COUNT_SCHEMA, "salary_by_department": STATS_SCHEMA})

    def merge(self, pay: DataFrame, assignments: DataFrame) -> None:
        tables = self.tables
        shared_dir(tables.spark)
        version, before = tables.begin(), {name: tables.read(name) for name in tables.tables}
        changed = self.employees.join(pay.select("emp_no").unionByName(assignments.select("emp_no")), "emp_no", "left_semi").checkpoint()
        after = {h.state: tables.write(version, h.state, h.merged(before[h.state], rows))
                 for h, rows in ((SALARY, pay), (DEPARTMENT, assignments))}

        def pairs(people: DataFrame, states: dict[str, DataFrame], count: int) -> DataFrame:
            """(dept_no, salary) of each of the ``people``, counting ``count``."""
            keys = people.distinct()
            salary, department = (h.current(with_keys(states[h.state], keys)) for h in (SALARY, DEPARTMENT))
            return (people.join(department.select("emp_no", "dept_no"), "emp_no", "left")
                          .join(salary.select("emp_no", "salary"), "emp_no", "left")
                          .select("dept_no", "salary", F.lit(count).cast("long").alias("rows")))

        if tables.newest() is None:  # nobody is counted yet
            delta = pairs(self.employees, after, 1)
        else:
            delta = pairs(changed, after, 1).unionByName(pairs(changed, before, -1))
        delta = delta.groupBy("dept_no", "salary").agg(F.sum("rows").alias("rows")).where("rows <> 0").checkpoint()
        values = delta.select("dept_no", "salary")
        counts = with_keys(before["value_counts"], values).unionByName(delta).groupBy("dept_no", "salary").agg(F.sum("rows").alias("rows"))
        counts = tables.write(version, "value_counts", replace_keys(before["value_counts"], values, counts.where("rows <> 0")))
        departments = delta.select("dept_no").distinct()
        tables.write(version, "salary_by_department", replace_keys(
            before["salary_by_department"], departments, stats_from_value_counts(with_keys(counts, departments))))

    def table(self) -> DataFrame:
        return self.tables.read("salary_by_department")


def department_stats_stream(spark: SparkSession, pay_landing: str, assignment_landing: str,
                            stats: DepartmentSalaryStats, checkpoint: str,
                            files_per_batch: int = 1) -> DataFrame:
    """One stream over both landing folders, tagged by source, merged batch by batch."""
    pay = file_stream(spark, pay_landing, SALARIES, files_per_batch).select(
        "emp_no", "salary", F.lit(None).cast("string").alias("dept_no"), "from_date", "to_date",
        F.lit("pay").alias("_kind"))
    moves = file_stream(spark, assignment_landing, DEPT_EMP, files_per_batch).select(
        "emp_no", F.lit(None).cast("int").alias("salary"), "dept_no", "from_date", "to_date",
        F.lit("assignment").alias("_kind"))

    def on_batch(batch: DataFrame, _id: int) -> None:
        batch = batch.checkpoint(eager=True)
        stats.merge(batch.where(F.col("_kind") == "pay").drop("_kind", "dept_no"),
                    batch.where(F.col("_kind") == "assignment").drop("_kind", "salary"))

    run_stream(spark, pay.unionByName(moves), on_batch, checkpoint)
    return stats.table()
