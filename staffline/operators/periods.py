"""Interval measures over history periods, computed by a sweep over dates.

A period covers the days ``from_date <= day < to_date``.  Instead of pairing
rows (quadratic in the rows of one key), rows become +1/-1 events that are
counted per (key, date) with a partial aggregate; a running sum over the
distinct dates of each key then gives, per date, how many periods cover it.
A window partition therefore holds one row per distinct date of a key, which
is bounded by the calendar, not by the number of rows of that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def overlap_profile(periods: DataFrame, key: str = "emp_no") -> DataFrame:
    """Per key with overlapping periods: pair count, first doubly covered day, peak coverage.

    ``periods`` holds ``key``, ``from_date`` and ``to_date``; each row is one
    period (deduplicate first if repeats must count once).  Rows with
    ``from_date >= to_date`` cover no day and must be filtered out before.
    """
    starts = periods.select(key, F.col("from_date").alias("day"), F.lit(1).alias("s"), F.lit(0).alias("e"))
    ends = periods.select(key, F.col("to_date").alias("day"), F.lit(0).alias("s"), F.lit(1).alias("e"))
    per_day = (starts.unionByName(ends).groupBy(key, "day")
               .agg(F.sum("s").cast("long").alias("s"), F.sum("e").cast("long").alias("e")))
    before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.withColumn("_prev", F.coalesce(F.sum(F.col("s") - F.col("e")).over(before), F.lit(0)))
    # Periods ending on a day do not cover it; starts on the same day all overlap.
    active = F.col("_prev") - F.col("e")
    covering = active + F.col("s")
    per_day = per_day.select(
        key, "day", covering.alias("covering"),
        (active * F.col("s") + F.col("s") * (F.col("s") - 1) / 2).cast("long").alias("pairs"))
    out = per_day.groupBy(key).agg(
        F.sum("pairs").alias("overlap_pairs"),
        F.min(F.when(F.col("covering") >= 2, F.col("day"))).alias("first_overlap_day"),
        F.max("covering").alias("max_concurrent"))
    return out.where(F.col("max_concurrent") >= 2)
