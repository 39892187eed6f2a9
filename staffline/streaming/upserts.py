"""The wide employee table kept current by batch merges.

A batch may carry new employees and new rows of the three histories.  Each
component snapshot takes in its rows; then only the employees touched by the
batch - their own rows, or a change of manager in a department - have their
wide row rebuilt; all others are copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from staffline.plans.workforce import WIDE_COLUMNS, wide_from_snapshots
from staffline.session import shared_dir
from staffline.sources.tables import EMPLOYEES
from staffline.sources.versions import TableVersions, replace_keys, with_keys
from staffline.streaming.stores import DEPARTMENT, MANAGER, SALARY


def _wide_schema() -> T.StructType:
    types = {"emp_no": T.LongType(), "age_at_hire_years": T.DecimalType(9, 3), "salary": T.IntegerType()}
    fields = []
    for c in WIDE_COLUMNS:
        if c in types:
            dtype = types[c]
        elif c.endswith("date"):
            dtype = T.DateType()
        else:
            dtype = T.StringType()
        fields.append(T.StructField(c, dtype))
    return T.StructType(fields)


WIDE_SCHEMA = _wide_schema()


class EmployeeTableStore:
    """The wide table and all snapshots behind it, under ``root``."""

    def __init__(self, spark: SparkSession, root: str, departments: DataFrame):
        self.departments = departments
        self.tables = TableVersions(spark, root, {
            "employees": EMPLOYEES, **{h.state: h.state_schema for h in (DEPARTMENT, SALARY, MANAGER)}, "all_employees": WIDE_SCHEMA})

    def merge(self, employees: DataFrame, dept_emp: DataFrame, dept_manager: DataFrame,
              salaries: DataFrame) -> None:
        tables = self.tables
        shared_dir(tables.spark)
        version, before = tables.begin(), {name: tables.read(name) for name in tables.tables}
        after = {h.state: tables.write(version, h.state, h.merged(before[h.state], rows))
                 for h, rows in ((DEPARTMENT, dept_emp), (SALARY, salaries), (MANAGER, dept_manager))}
        people = tables.write(version, "employees", replace_keys(
            before["employees"], employees.select("emp_no").distinct(), employees))
        # Managers that came or went: a row or so for each department.
        was, now = before[MANAGER.state], after[MANAGER.state]
        managers = was.exceptAll(now).unionByName(now.exceptAll(was))
        affected = (employees.select("emp_no").unionByName(dept_emp.select("emp_no"))
                    .unionByName(salaries.select("emp_no")).unionByName(managers.select("emp_no"))
                    .distinct().checkpoint())
        department, salary, manager = (h.current(with_keys(after[h.state], affected)) for h in (DEPARTMENT, SALARY, MANAGER))
        rows = wide_from_snapshots(with_keys(people, affected), department, salary, manager, self.departments)
        tables.write(version, "all_employees", replace_keys(before["all_employees"], affected, rows))

    def table(self) -> DataFrame:
        return self.tables.read("all_employees")
