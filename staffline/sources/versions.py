"""Parquet tables that are replaced together, one version at a time.

Every change writes whole new tables into a folder of their own and leaves the older ones as they
are, so a reader always sees one complete version, and a change that is stopped part way is not
seen at all and can simply be repeated.  Nothing is deleted: older folders can go once no
job reads them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class TableVersions:
    """The named tables below ``root``; a version is complete once the last of them is written."""

    def __init__(self, spark: SparkSession, root: str, tables: Mapping[str, T.StructType]):
        self.spark, self.root, self.tables = spark, root.rstrip("/"), dict(tables)

    def newest(self) -> str | None:
        """The folder of the newest complete version, or None."""
        last = list(self.tables)[-1]
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/v*/{last}/_SUCCESS")
        files = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern)
        return max((f.getPath().getParent().getParent().getName() for f in files or []), default=None)

    def read(self, name: str) -> DataFrame:
        """A table of the newest complete version; empty before the first one."""
        version = self.newest()
        if version is None:
            return self.spark.createDataFrame([], self.tables[name])
        return self.spark.read.schema(self.tables[name]).parquet(f"{self.root}/{version}/{name}")

    def begin(self) -> str:
        """A name for the next version, never used before."""
        last = self.newest()
        return f"v{int(last[1:10]) + 1 if last else 1:09d}-{uuid.uuid4().hex}"

    def write(self, version: str, name: str, rows: DataFrame) -> DataFrame:
        """Write one table of a new version and return it read back."""
        schema, path = self.tables[name], f"{self.root}/{version}/{name}"
        rows.select(*schema.fieldNames()).write.parquet(path)
        return self.spark.read.schema(schema).parquet(path)


def with_keys(table: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``table`` whose values are in ``keys``, or with "left_anti" all others; NULL matches NULL."""
    wanted = keys.toDF(*[f"_key_{c}" for c in keys.columns])
    return table.join(wanted, [F.col(c).eqNullSafe(F.col(f"_key_{c}")) for c in keys.columns], how)


def replace_keys(table: DataFrame, keys: DataFrame, rows: DataFrame) -> DataFrame:
    """``table`` with ``rows`` in place of those that have one of the ``keys``; all others are copied."""
    return with_keys(table, keys, "left_anti").unionByName(rows.select(*table.columns))
