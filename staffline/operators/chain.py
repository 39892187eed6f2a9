"""Following manager chains upward.

``boss(p)`` maps a person to the head of their department.  Only heads can
appear after the first step of any chain, so the walk runs on the set of
heads alone (one row per head, at most one per department) and every other
employee takes its answer from its boss with a single join:
``depth = 1 + depth(boss)``, same top, same cycle flag.  Each step of the
walk is a join of that small state with the boss map; the loop ends when no
chain is still moving, after at most one step per head.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.session import shared_dir


def walk_chains(bosses: DataFrame) -> DataFrame:
    """Chains of the boss map ``bosses(emp_no, boss)``, where ``boss`` may be NULL.

    Returns ``emp_no, depth, top_emp_no, in_cycle`` for every ``emp_no`` of
    ``bosses``.  A chain stops at the first person whose boss is missing, is
    the person themself, or was already visited (then ``in_cycle`` is true).
    """
    shared_dir(bosses.sparkSession)  # each step cuts its lineage with checkpoint()
    # The boss map is computed once; every step then reads only the heads' part of it.
    bosses = bosses.select("emp_no", "boss").checkpoint(eager=True)
    heads = bosses.where(F.col("boss").isNotNull()).select(F.col("boss").alias("emp_no")).distinct()
    head_boss = bosses.join(heads, "emp_no", "left_semi").select(
        F.col("emp_no").alias("cur"), F.col("boss").alias("nxt")).checkpoint(eager=True)
    state = heads.select(F.col("emp_no").alias("start"), F.col("emp_no").alias("cur"),
                         F.lit(0).alias("depth"), F.array(F.col("emp_no")).alias("path"),
                         F.lit(None).cast("boolean").alias("in_cycle"))
    done = None
    while True:
        # One checkpoint per step: both the finished and the moving chains
        # are read from it, and the lineage stays one step long.
        step = state.join(head_boss, "cur", "left").checkpoint(eager=True)
        stop_plain = F.col("nxt").isNull() | (F.col("nxt") == F.col("cur"))
        stop_cycle = F.array_contains(F.col("path"), F.col("nxt"))
        finished = step.where(stop_plain | stop_cycle).select(
            "start", F.col("cur").alias("top_emp_no"), "depth",
            F.when(stop_plain, F.lit(False)).otherwise(F.lit(True)).alias("in_cycle"))
        done = finished if done is None else done.unionByName(finished)
        state = step.where(~(stop_plain | stop_cycle)).select(
            "start", F.col("nxt").alias("cur"), (F.col("depth") + 1).alias("depth"),
            F.concat(F.col("path"), F.array(F.col("nxt"))).alias("path"),
            F.lit(None).cast("boolean").alias("in_cycle"))
        if state.isEmpty():
            break
    head_chain = done.select(F.col("start").alias("emp_no"), "depth", "top_emp_no", "in_cycle")
    rest = bosses.join(head_chain.select("emp_no"), "emp_no", "left_anti")
    via = head_chain.select(F.col("emp_no").alias("boss"), F.col("depth").alias("_d"),
                            F.col("top_emp_no").alias("_top"), F.col("in_cycle").alias("_cyc"))
    rest = rest.join(via, "boss", "left")
    rest = rest.select(
        "emp_no",
        F.when(F.col("boss").isNull(), F.lit(0)).otherwise(F.col("_d") + 1).alias("depth"),
        F.when(F.col("boss").isNull(), F.col("emp_no")).otherwise(F.col("_top")).alias("top_emp_no"),
        F.when(F.col("boss").isNull(), F.lit(False)).otherwise(F.col("_cyc")).alias("in_cycle"))
    return head_chain.join(bosses.select("emp_no"), "emp_no", "left_semi").unionByName(rest)
