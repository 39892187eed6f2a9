"""Writing tables: replace, append, keyed layout and a folder per value.

Every writer returns the written table read back, so callers continue from
the stored data instead of recomputing the plan, and the lineage is cut at
the write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it read back.

    The previous table's files go before the new ones are committed: readers
    find no complete table meanwhile, and after a stop the job must be rerun.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_rows(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to the table at ``path`` and return the whole table."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path)


def export_by_value(df: DataFrame, path: str, column: str) -> DataFrame:
    """Write ``df`` as one folder per exact value of ``column`` and read it back.

    Values that would collide or change as folder names (case, trailing
    spaces, NULL) are kept apart: a folder is named by a readable form of the
    value followed by the hex of its exact UTF-8 bytes, and the value itself
    stays in the files, so the tree reads back as the same table.
    """
    value = F.col(column).cast("string")
    readable = F.regexp_replace(value, "[^A-Za-z0-9_-]", "_")
    folder = F.when(value.isNull(), F.lit("null")).otherwise(
        F.concat(readable, F.lit("-"), F.lower(F.hex(F.encode(value, "UTF-8")))))
    # Rebalancing gathers each folder's rows, and splits those of a large folder over several tasks.
    (df.withColumn("_folder", folder)
       .hint("rebalance", "_folder")
       .write.mode("overwrite").option("partitionOverwriteMode", "static")
       .partitionBy("_folder").parquet(path))
    schema = T.StructType(list(df.schema.fields) + [T.StructField("_folder", T.StringType())])
    back = df.sparkSession.read.schema(schema).parquet(path)
    return back.select(*df.columns)


def keyed_layout(df: DataFrame, table: str, key: Sequence[str], sort: Sequence[str],
                 buckets: int, path: str, lookup: Sequence[str] = ()) -> DataFrame:
    """Save ``df`` as a bucketed, sorted table for joins and lookups, and read it back.

    Tables bucketed the same way on the same key join without a shuffle.
    Inside each bucket rows are sorted on ``sort``, so Parquet min/max
    statistics skip row groups for range and equality lookups on the leading
    sort column; ``lookup`` columns also get Parquet bloom filters, which skip
    row groups on equality lookups by any of them.
    """
    spark = df.sparkSession
    writer = (df.repartition(buckets, *key)
                .write.mode("overwrite")
                .format("parquet")
                .bucketBy(buckets, *key)
                .sortBy(*sort)
                .option("path", path))
    for col in lookup:
        writer = writer.option(f"parquet.bloom.filter.enabled#{col}", "true")
    writer.saveAsTable(table)
    return spark.table(table)
