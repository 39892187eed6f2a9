"""Connected components of a table of links, and the checkpoint that cuts a plan's history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.session import shared_dir


def cut(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder and continue from there."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def cut_to_merge(df: DataFrame) -> DataFrame:
    """``cut`` for the steps of a loop: joins with the result sort both sides, whatever their size.

    Spark would otherwise collect each small side in the driver to broadcast it, and dozens of such
    joins in a row fill the driver's memory.
    """
    return cut(df).hint("merge")


def _jumped(parent: DataFrame) -> DataFrame:
    """Point every node at the root above it, halving the distance with each pass."""
    while True:
        above = parent.select(F.col("id").alias("up"), F.col("parent").alias("top"))
        moved = cut_to_merge(parent.join(above, parent["parent"] == above["up"], "left")
                    .select("id", F.coalesce("top", "parent").alias("parent"),
                            (F.col("top") != F.col("parent")).alias("moved")))
        parent = moved.select("id", "parent")
        if moved.filter("moved").isEmpty():
            return parent


def components(links: DataFrame) -> DataFrame:
    """The component of every node that occurs in ``links`` (columns ``a``, ``b``).

    Returns ``id`` and ``component``, the smallest id that can be reached.  Each pass hangs
    every node under its smallest neighbour, flattens these trees and keeps only the links
    between different trees, so the passes grow with the logarithm of the longest path.
    Links that are null on a side or lead to themselves are ignored.
    """
    edges = cut_to_merge(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                .filter("a < b").distinct())
    found = None
    while found is None or not edges.isEmpty():
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = _jumped(cut_to_merge(ends.groupBy(F.col("a").alias("id"))
                             .agg(F.min("b").alias("b")).select("id", F.least("id", "b").alias("parent"))))
        if found is None:
            found = parent.withColumnRenamed("parent", "component")
        else:
            found = cut_to_merge(found.join(parent.withColumnRenamed("id", "component"), "component", "left")
                        .select("id", F.coalesce("parent", "component").alias("component")))
        a = parent.select(F.col("id").alias("a"), F.col("parent").alias("pa"))
        b = parent.select(F.col("id").alias("b"), F.col("parent").alias("pb"))
        edges = cut_to_merge(edges.join(a, "a").join(b, "b")
                    .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
                    .filter("a < b").distinct())
    return found
