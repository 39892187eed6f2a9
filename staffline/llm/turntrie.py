"""The trie of conversation prefixes, built with ROLLUP over columns of turns.

A conversation is cut into blocks of ``WIDTH`` turns, one row a block with a column a turn.  Every
block also carries the node at which it begins, so that blocks of any depth are aggregated in the
same query: grouping by that node and by a ROLLUP of the turn columns gives one row for each prefix,
and ``grouping_id`` tells its length.  Partial aggregation sends one row per task for a prefix that a
large share of all conversations begin with.

A turn is known by two 64-bit hashes of its position, role and text, and a node by the exclusive or
of its turns' hashes, so a row can tell its node without the rows before it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.llm.components import cut

WIDTH = 8
TURNS = [f"t{i}" for i in range(WIDTH)]
# Ids of a node's conversations are joined to texts by ranges of so many ids before they meet.
IDS_AT_ONCE = 10_000


def _joined(side: str, turns: list[str] = TURNS) -> Column:
    """The hash of the node that lies at the end of the given turns."""
    return reduce(Column.bitwiseXOR, [F.coalesce(F.col(f"{t}.{side}"), F.lit(0)) for t in turns], F.col(f"from_{side}"))


def _blocks(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """One row for each ``WIDTH`` turns, and one for each conversation without turns."""
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    numbered = (turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
                .withColumn("at", F.row_number().over(order) - 1)
                .select("conv_id", "at", F.struct(F.xxhash64("at", "role", "text").alias("a"), F.xxhash64("text", "at", "role").alias("b"),
                                                  F.octet_length("text").cast("long").alias("bytes")).alias("t0")))
    by_place = Window.partitionBy("conv_id").orderBy("at")
    before = by_place.rowsBetween(Window.unboundedPreceding, -1)
    blocks = numbered.select(
        "conv_id", F.col("at").cast("long").alias("above"),
        *[F.coalesce(F.bit_xor(f"t0.{s}").over(before), F.lit(0).cast("long")).alias(f"from_{s}") for s in "ab"],
        "t0", *[F.lead("t0", i).over(by_place).alias(t) for i, t in enumerate(TURNS) if i],
        F.lead("at", WIDTH).over(by_place).isNull().alias("ends")).filter(f"above % {WIDTH} = 0")
    silent = ids.join(turns.select("conv_id").distinct(), "conv_id", "left_anti").select(
        "conv_id", *[F.lit(0).cast("long").alias(c) for c in ("above", "from_a", "from_b")],
        *[F.lit(None).cast(blocks.schema["t0"].dataType).alias(t) for t in TURNS], F.lit(True).alias("ends"))
    return blocks.unionByName(silent)


def _prefixes(blocks: DataFrame, measures: str) -> DataFrame:
    """``measures`` over the conversations below every node.

    A block's first node is reported by the block above, where it is the last; only the root has none.
    """
    turns = ", ".join(TURNS)
    found = blocks.sparkSession.sql(
        f"SELECT above, from_a, from_b, {turns}, {WIDTH} - bit_count(grouping_id()) AS level, {measures} "
        f"FROM {{blocks}} GROUP BY above, from_a, from_b, ROLLUP({turns})", blocks=blocks)
    last = F.when(F.col("level") > 0, F.try_element_at(F.array(*TURNS), F.col("level")))
    return (found.withColumn("last", last).filter("last is not null or (level = 0 and above = 0)")
            .withColumns({"a": _joined("a"), "b": _joined("b")}))


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's ids, which come in order and may span batches."""
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(batch["a"].tolist(), batch["b"].tolist(), batch["ids"]):
            if (a, b) == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (a, b), hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["a", "b", "ends_sha256"])


def _ends(blocks: DataFrame) -> DataFrame:
    """A digest of the ids of the conversations that end at each node."""
    parts = (blocks.filter("ends").select(_joined("a").alias("a"), _joined("b").alias("b"), "conv_id")
             .groupBy("a", "b", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("part"))
             .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return (parts.repartition("a", "b").sortWithinPartitions("a", "b", "part")
            .mapInPandas(_digests, "a long, b long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one up to whole conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered by ``turn``, null
    first, then by role and text.  A null role or text counts as empty.  ``ids`` (``conv_id``) may name
    conversations without turns, which belong to the root alone.  Rows with a null id are left out.

    Returns ``conv_id`` (the smallest one below the node), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` and ``saved_tokens`` (the bytes of repeated turns in the node's
    subtree), and ``ends_sha256`` of the ids that end here.  Without conversations there is no row.
    """
    turns = turns.filter("conv_id is not null").withColumn("conv_id", F.col("conv_id").cast("long"))
    ids = (turns if ids is None else ids.filter("conv_id is not null")).select(F.col("conv_id").cast("long")).distinct()
    blocks = cut(_blocks(turns, ids))
    nodes = cut(_prefixes(blocks, "count(*) AS n_convs, min(conv_id) AS conv_id").select(
        "a", "b", "conv_id", "n_convs", (F.col("above") + F.col("level")).alias("depth"),
        *[F.when(F.col("last").isNotNull(), F.col(s).bitwiseXOR(F.col(f"last.{s}"))).alias(f"up_{s}") for s in "ab"],
        ((F.col("n_convs") - 1) * F.coalesce("last.bytes", F.lit(0))).alias("saved")))
    children = nodes.filter("up_a is not null").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"))
    # The nodes whose smallest conversation is c are the last ones on c's path.  A subtree's sum is
    # therefore that of its conversations' own nodes, less those of the top's own c above the top.
    own = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    tree = cut(nodes.join(children, ["a", "b"], "left").na.fill(0, ["n_children"])
               .withColumn("saved_above", F.coalesce(F.sum("saved").over(own), F.lit(0))))
    owned = tree.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    below = _prefixes(blocks.join(owned, "conv_id"), "sum(saved) AS saved_below, sum(leaves) AS n_leaves").select("a", "b", "saved_below", "n_leaves")
    parents = tree.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    return (tree.join(below, ["a", "b"]).join(_ends(blocks), ["a", "b"], "left").join(parents, ["up_a", "up_b"], "left")
            .select("conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                    (F.col("saved_below") - F.col("saved_above")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
