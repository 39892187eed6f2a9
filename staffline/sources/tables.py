"""Reading the history tables.

Each table is read with its declared schema, so a file with drifting column
types fails loudly instead of changing the results.  Parquet scans keep
predicate pushdown and column pruning: the operators only ever select the
columns they need.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EMPLOYEES = T.StructType([
    T.StructField("emp_no", T.LongType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("hire_date", T.DateType()),
])

DEPARTMENTS = T.StructType([
    T.StructField("dept_no", T.StringType()),
    T.StructField("dept_name", T.StringType()),
])

DEPT_EMP = T.StructType([
    T.StructField("emp_no", T.LongType()),
    T.StructField("dept_no", T.StringType()),
    T.StructField("from_date", T.DateType()),
    T.StructField("to_date", T.DateType()),
])

DEPT_MANAGER = DEPT_EMP

SALARIES = T.StructType([
    T.StructField("emp_no", T.LongType()),
    T.StructField("salary", T.IntegerType()),
    T.StructField("from_date", T.DateType()),
    T.StructField("to_date", T.DateType()),
])

STATEMENT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS = {
    "employees": EMPLOYEES,
    "departments": DEPARTMENTS,
    "dept_emp": DEPT_EMP,
    "dept_manager": DEPT_MANAGER,
    "salaries": SALARIES,
    "statement_lines": STATEMENT_LINES,
}

# Declared keys of the source tables, in key order.
KEYS = {
    "employees": ("emp_no",),
    "departments": ("dept_no",),
    "dept_emp": ("emp_no", "dept_no"),
    "dept_manager": ("emp_no", "dept_no"),
    "salaries": ("emp_no", "from_date"),
}

# Marker for an open-ended history period.
OPEN_END = "9999-01-01"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table ``<base_dir>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class HistoryTables:
    """The five workforce tables that the reports read."""

    employees: DataFrame
    departments: DataFrame
    dept_emp: DataFrame
    dept_manager: DataFrame
    salaries: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, base_dir: str) -> "HistoryTables":
        return cls(**{name: read_table(spark, base_dir, name)
                      for name in ("employees", "departments", "dept_emp",
                                   "dept_manager", "salaries")})
