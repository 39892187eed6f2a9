"""Snapshots kept current by merging batches instead of rebuilding.

A snapshot reduces all rows of a key to the latest, so reducing it again together with the rows
of a batch gives the snapshot over both.  A merge does that for the keys of its batch only and
copies the other rows; merging a batch twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffline.operators.snapshot import current_department, current_manager
from staffline.sources.tables import DEPT_EMP, DEPT_MANAGER, SALARIES
from staffline.sources.versions import TableVersions, replace_keys, with_keys


@dataclass(frozen=True)
class History:
    """A history's snapshot ``name`` and the table ``state`` that it is kept current from.

    ``reduce`` turns history rows, earlier state or both into the state of their keys.
    """

    name: str
    schema: T.StructType
    state: str
    state_schema: T.StructType
    key: str
    reduce: Callable[[DataFrame], DataFrame]
    current: Callable[[DataFrame], DataFrame] = lambda state: state

    def merged(self, state: DataFrame, batch: DataFrame) -> DataFrame:
        """``state`` after the rows of ``batch``."""
        keys = batch.select(self.key).distinct()
        rows = with_keys(state, keys).unionByName(batch.select(*self.schema.fieldNames()), allowMissingColumns=True)
        return replace_keys(state, keys, self.reduce(rows))


def _latest_pay(rows: DataFrame) -> DataFrame:
    """Each employee's last row by start, end and amount, with the latest end of all their rows."""
    best = F.max(F.struct("from_date", "to_date", "salary")).alias("best")
    return (rows.groupBy("emp_no").agg(best, F.max(F.greatest("to_date", "last_end")).alias("last_end"))
            .select("emp_no", "best.salary", "best.from_date", "best.to_date", "last_end"))


# An employee whose latest start and latest end are on different rows has no current salary, but still a state.
SALARY = History("current_salary", SALARIES, "latest_pay", T.StructType([*SALARIES.fields, T.StructField("last_end", T.DateType())]),
                 "emp_no", _latest_pay, lambda state: state.where("to_date = last_end").select("emp_no", "salary", "from_date", "to_date"))
DEPARTMENT = History("current_department", DEPT_EMP, "current_department", DEPT_EMP, "emp_no", current_department)
MANAGER = History("current_manager", DEPT_MANAGER, "current_manager", DEPT_MANAGER, "dept_no", current_manager)


class Snapshot:
    """The snapshot of one history, kept current below ``path``."""

    def __init__(self, spark: SparkSession, path: str, history: History):
        self.history = history
        self.tables = TableVersions(spark, path, {history.state: history.state_schema, history.name: history.schema})

    def merge(self, batch: DataFrame) -> None:
        history, tables = self.history, self.tables
        version = tables.begin()
        state = tables.write(version, history.state, history.merged(tables.read(history.state), batch))
        if history.name != history.state:
            tables.write(version, history.name, history.current(state))

    def snapshot(self) -> DataFrame:
        return self.tables.read(self.history.name)
