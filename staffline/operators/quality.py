"""Key and integrity audits.

Constraints of a relational store become audit jobs: each check is a grouped
count (a partial aggregate, so skewed keys are cheap) that returns the
offending key values instead of failing a write half way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def key_text(df: DataFrame, key: Sequence[str]) -> Column:
    """The key parts joined with '|': integers in decimal, dates as YYYY-MM-DD,
    text unchanged, NULL as the word NULL."""
    parts = []
    for c in key:
        dtype = df.schema[c].dataType
        if isinstance(dtype, T.DateType):
            text = F.date_format(F.col(c), "yyyy-MM-dd")
        else:
            text = F.col(c).cast("string")
        parts.append(F.coalesce(text, F.lit("NULL")))
    return F.concat_ws("|", *parts)


def key_violations(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Key values held by several rows ('duplicate') or with a NULL part ('null')."""
    key = list(key)
    any_null = F.lit(False)
    for c in key:
        any_null = any_null | F.col(c).isNull()
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("row_count"))
    bad = counts.withColumn("_null", any_null).where(F.col("_null") | (F.col("row_count") > 1))
    return bad.select(
        F.lit(table).alias("table_name"),
        key_text(bad, key).alias("key_value"),
        "row_count",
        F.when(F.col("_null"), F.lit("null")).otherwise(F.lit("duplicate")).alias("reason"))


def assert_unique(df: DataFrame, key: Sequence[str], table: str) -> None:
    """Raise if ``key`` repeats or has a NULL part in ``df`` (one aggregate, no collect of rows)."""
    bad = key_violations(df, table, key).limit(1).collect()
    if bad:
        raise ValueError(f"{table}: key {tuple(key)} violated: {bad[0].asDict()}")


def assert_keys_unique(df: DataFrame, keys: Sequence[str], table: str) -> None:
    """Raise unless each column in ``keys`` is non-NULL and unique in ``df`` (one job for all)."""
    stats = df.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count_distinct(F.col(k)).alias(f"_d{i}") for i, k in enumerate(keys)],
                   *[F.count(F.col(k)).alias(f"_n{i}") for i, k in enumerate(keys)]).first()
    for i, k in enumerate(keys):
        if not stats[f"_d{i}"] == stats[f"_n{i}"] == stats["_rows"]:
            raise ValueError(f"{table}: column {k} is not a unique non-NULL key")
