"""Comparing a group's leader, or each member, with the group's statistics.

The group statistics are aggregated first (one row per group) and only then
joined to the leader or member rows, so the join never meets more than one
statistics row per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.operators.snapshot import latest_per_key
from staffline.operators.stats import describe


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row DataFrame to every row of ``df``.

    The right side holds exactly one row (a global aggregate), so it is
    broadcast on a constant key rather than joined as a cross product.
    """
    left = df.withColumn("_one", F.lit(1))
    right = one_row.withColumn("_one", F.lit(1))
    return left.join(F.broadcast(right), "_one", "left").drop("_one")


def top_member(df: DataFrame, group: Sequence[str], value: str, tie: str) -> DataFrame:
    """Per group, the row with the greatest ``value``, ties to the smallest ``tie``."""
    return latest_per_key(df, group, [(value, "desc", "last"), (tie, "asc", "last")])


def leader_vs_rest(members: DataFrame, group: Sequence[str], value: str, id_col: str) -> DataFrame:
    """Per group, the top member by ``value`` and the mean and median of the others.

    Groups with no other member are omitted.  Output: ``group``, ``leader_id``,
    ``leader_value``, ``others_mean``, ``others_median``.
    """
    group = list(group)
    lead = top_member(members.select(*group, id_col, value), group, value, id_col)
    lead = lead.select(*group, F.col(id_col).alias("leader_id"), F.col(value).alias("leader_value"))
    others = members.join(lead.select(F.col("leader_id").alias(id_col)), id_col, "left_anti")
    stats = describe(others, value, group).where(F.col("n") > 0)
    stats = stats.select(*group, F.col("mean").alias("others_mean"), F.col("median").alias("others_median"))
    return lead.join(stats, group, "inner")
