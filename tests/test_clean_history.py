"""Cleaned histories against SQL, and cleaned once more."""

from __future__ import annotations

from dataclasses import replace

import pytest

from pyspark.sql import functions as F

from staffline.plans import audits, jobs
from staffline.plans.audits import HISTORY_TABLES, clean_history
from staffline.plans.audits_sql import CLEAN_HISTORY_TABLES_SQL
from staffline.session import dataset_dir
from staffline.sources.tables import SCHEMAS, HistoryTables
from tests.compare import assert_same
from tests.conftest import duck_for


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_outcomes_and_stored_tables(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = jobs.clean_history_tables(spark, folder)
    assert_same(rows, duck_for(folder).execute(CLEAN_HISTORY_TABLES_SQL).fetchall())
    stored = {name: spark.read.parquet(dataset_dir(spark, folder, f"clean_{name}")) for name in HISTORY_TABLES}
    again = clean_history(replace(HistoryTables.load(spark, folder), **stored))
    assert again.where("outcome <> 'kept' OR copies > 1").isEmpty()
    held_back = spark.read.parquet(dataset_dir(spark, folder, "history_quarantine")).count()
    assert held_back + sum(t.count() for t in stored.values()) == rows.count()


def test_rows_of_a_busy_employee_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(audits, "BUSY", 50)
    tables = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items() if name != "statement_lines"}
    tables["employees"] = spark.range(1, 3).select(*[(F.col("id") if f.name == "emp_no" else F.lit(None)).cast(f.dataType).alias(f.name)
                                                     for f in SCHEMAS["employees"]])
    # Employees 1 (busy) and 2 are known; 3 (busy) is not.
    tables["salaries"] = spark.range(450).select(
        F.when(F.col("id") < 200, 1).when(F.col("id") < 400, 3).otherwise(2).cast("long").alias("emp_no"), F.lit(100).alias("salary"),
        F.date_add(F.lit("2020-01-01").cast("date"), F.col("id").cast("int")).alias("from_date"), F.lit("9999-01-01").cast("date").alias("to_date"))
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rows = clean_history(HistoryTables(**tables)).withColumn("task", F.spark_partition_id())
        found = rows.groupBy("emp_no", "outcome").agg(F.count("*").alias("n"), F.count_distinct("task").alias("tasks")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {(r["emp_no"], r["outcome"], r["n"]) for r in found} == {(1, "kept", 200), (2, "kept", 50), (3, "unknown_employee", 200)}
    assert all(r["tasks"] > 1 for r in found if r["emp_no"] != 2)
