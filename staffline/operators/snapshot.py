"""Reducing history tables to snapshots.

A history table holds several dated rows per key.  The snapshot keeps, per
key, the row that is greatest under a total order.  Rather than a window
partitioned by the key, which buffers every row of a key in one task, each
reduction here is a single aggregate of ``min(struct(sort keys..., payload))``.
Spark computes it as a partial aggregate on the map side and a final one after
the shuffle, so a key holding a third of all rows costs no more than any other:
each task sends at most one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An ordering term: (column, "asc" | "desc", nulls "first" | "last").
OrderTerm = tuple[str, str, str]


def _ascending_key(df: DataFrame, name: str, direction: str) -> Column:
    """A Column whose ascending order is ``name`` in ``direction``."""
    col = F.col(name)
    if direction == "asc":
        return col
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.DateType):
        return -F.unix_date(col)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return -F.unix_micros(col)
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType)):
        return -col.cast("long")
    if isinstance(dtype, T.LongType):
        return -col.cast("decimal(20,0)")
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return -col
    raise TypeError(f"descending order on {dtype.simpleString()} is not supported")


def _order_fields(df: DataFrame, order: Sequence[OrderTerm]) -> list[Column]:
    fields = []
    for i, (name, direction, nulls) in enumerate(order):
        # A leading NULL flag puts NULLs last (False < True) or first.
        flag = F.col(name).isNull() if nulls == "last" else F.col(name).isNotNull()
        fields.append(flag.alias(f"_o{i}n"))
        fields.append(_ascending_key(df, name, direction).alias(f"_o{i}"))
    return fields


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[OrderTerm]) -> DataFrame:
    """One row per ``key``: the first row under ``order``, with all columns of ``df``.

    Ties under ``order`` are broken by the remaining columns, so the result is
    deterministic and identical repeated rows change nothing.
    """
    key = list(key)
    payload = [c for c in df.columns if c not in key]
    best = F.min(F.struct(*_order_fields(df, order), *[F.col(c) for c in payload])).alias("_best")
    return (df.groupBy(*key).agg(best)
              .select(*key, *[F.col(f"_best.{c}").alias(c) for c in payload]))


def row_at_maxima(df: DataFrame, key: Sequence[str], maxima: Sequence[str],
                  prefer: Sequence[str] = ()) -> DataFrame:
    """Per ``key``, the row holding the greatest value of every column in ``maxima`` at once.

    The maxima are taken independently; a key whose maxima sit on different
    rows has no output row.  Among several such rows the greatest ``prefer``
    values win, a non-NULL value beating NULL.  One aggregate computes both the
    lexicographic maximum and the independent maxima, so this is skew-safe.
    """
    key, maxima, prefer = list(key), list(maxima), list(prefer)
    rest = [c for c in df.columns if c not in key + maxima + prefer]
    best = F.max(F.struct(*[F.col(c) for c in maxima + prefer + rest])).alias("_best")
    tops = [F.max(c).alias(f"_max_{c}") for c in maxima[1:]]
    agg = df.groupBy(*key).agg(best, *tops)
    cond = F.lit(True)
    for c in maxima[1:]:
        cond = cond & (F.col(f"_best.{c}") == F.col(f"_max_{c}"))
    return agg.where(cond).select(*key, *[F.col(f"_best.{c}").alias(c) for c in df.columns if c not in key])


def rows_at_group_max(df: DataFrame, group: Sequence[str], column: str) -> DataFrame:
    """Every distinct row whose ``column`` equals the greatest value of its group.

    Ties are kept.  The per-group maxima form a table with one row per group,
    which AQE broadcasts to the join once it has measured it; rows with a NULL
    ``column`` never qualify.
    """
    group = list(group)
    tops = df.where(F.col(column).isNotNull()).groupBy(*group).agg(F.max(column).alias("_top"))
    cond = [df[g].eqNullSafe(tops[g]) for g in group] + [df[column] == tops["_top"]]
    return df.join(tops, cond, "left_semi").distinct()


def current_department(dept_emp: DataFrame) -> DataFrame:
    """One latest assignment per employee.

    Rows with a NULL ``to_date`` are ignored.  The greatest ``to_date`` wins,
    then the greatest ``from_date``, then the smallest ``dept_no`` in binary
    order.  Values are copied unchanged and no "still employed" filter applies.
    """
    rows = dept_emp.select("emp_no", "dept_no", "from_date", "to_date").where(F.col("to_date").isNotNull())
    snap = latest_per_key(rows, ["emp_no"], [("to_date", "desc", "last"),
                                               ("from_date", "desc", "last"),
                                               ("dept_no", "asc", "last")])
    return snap.select("emp_no", "dept_no", "from_date", "to_date")


def current_manager(dept_manager: DataFrame) -> DataFrame:
    """Every distinct manager row ending on its department's latest ``to_date``; ties stay."""
    rows = dept_manager.select("emp_no", "dept_no", "from_date", "to_date")
    return rows_at_group_max(rows, ["dept_no"], "to_date")


def current_salary(salaries: DataFrame) -> DataFrame:
    """The current pay row per employee.

    The row must hold both the employee's greatest ``from_date`` and greatest
    ``to_date``; otherwise the employee has no current salary.  Among several
    such rows the greatest salary wins, non-NULL first.
    """
    rows = salaries.select("emp_no", "salary", "from_date", "to_date")
    snap = row_at_maxima(rows, ["emp_no"], ["from_date", "to_date"], prefer=["salary"])
    return snap.select("emp_no", "salary", "from_date", "to_date")


def manager_role(current_managers: DataFrame) -> DataFrame:
    """One current-manager row per employee: the smallest ``dept_no``, then ``from_date``."""
    snap = latest_per_key(current_managers.select("emp_no", "dept_no", "from_date", "to_date"),
                          ["emp_no"], [("dept_no", "asc", "last"), ("from_date", "asc", "last")])
    return snap.select("emp_no", F.col("dept_no").alias("mgr_dept"),
                       F.col("from_date").alias("mgr_dept_from_date"),
                       F.col("to_date").alias("mgr_dept_to_date"))


def in_force_on(history: DataFrame, as_of: str) -> DataFrame:
    """History rows whose period covers ``as_of``: ``from_date <= as_of < to_date``."""
    day = F.lit(as_of).cast("date")
    return history.where((F.col("from_date") <= day) & (day < F.col("to_date")))


def salary_as_of(salaries: DataFrame, as_of: str) -> DataFrame:
    """Each employee's pay row in force on ``as_of``: latest start, then greatest salary."""
    rows = in_force_on(salaries.select("emp_no", "salary", "from_date", "to_date"), as_of)
    snap = latest_per_key(rows, ["emp_no"], [("from_date", "desc", "last"), ("salary", "desc", "last")])
    return snap.select("emp_no", "salary", "from_date", "to_date")


def department_as_of(dept_emp: DataFrame, as_of: str) -> DataFrame:
    """Each employee's department on ``as_of``: latest start, then smallest ``dept_no``."""
    rows = in_force_on(dept_emp.select("emp_no", "dept_no", "from_date", "to_date"), as_of)
    snap = latest_per_key(rows, ["emp_no"], [("from_date", "desc", "last"), ("dept_no", "asc", "last")])
    return snap.select("emp_no", "dept_no", "from_date", "to_date")
