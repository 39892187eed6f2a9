"""Exact top-k inner-product search by no-random-access aggregation (NRA) of sorted lists.

For a query, every dimension is a list of the candidates sorted by their contribution to
the score.  The lists are read from the top in step.  What has been read of a candidate,
with the best and the worst that its unread lists can still add, bounds its score on both
sides.  Reading stops when few candidates have an upper bound that reaches the k-th best
lower bound; the scores of these are then completed.

Queries and candidates meet in blocks, so no task holds all of either.  All queries of a block
read their lists to the same depth, so the bounds of a block are a few matrix products.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.llm.components import cut

CANDIDATES, QUERIES = 4096, 512
# Shares of the lists that are read before each look at the bounds.
DEPTHS = (7 / 8, 1)
# Reading ends at this many candidates for each of the k results, or at the lists' end.
OPEN_FOR_EACH = 16


def nra(queries: np.ndarray, x: np.ndarray, k: int, banned: np.ndarray) -> np.ndarray:
    """For each query (row) and row of ``x`` whether it may be among the k best, ``banned`` ones left out.

    Lists are read from the largest value on for positive components of a query, and from the
    smallest on for negative ones.  Sums of integers stay exact in doubles up to 2 ** 53.
    """
    if len(x) <= k:
        return ~banned
    up, down, ordered = np.maximum(queries, 0), np.minimum(queries, 0), np.sort(x, axis=0)
    open_, reading = np.empty(banned.shape, bool), np.arange(len(queries))
    for depth in DEPTHS:
        read = int(np.ceil(depth * len(x)))
        top, bottom = ordered[-read], ordered[read - 1]
        # A list that has not shown a row yet adds at most its last value read, and at least its worst.
        high = up[reading] @ np.maximum(x, top).T + down[reading] @ np.minimum(x, bottom).T
        low = up[reading] @ np.where(x >= top, x, ordered[0]).T + down[reading] @ np.where(x <= bottom, x, ordered[-1]).T
        low[banned[reading]] = -np.inf
        least = np.partition(low, len(x) - k, axis=1)[:, len(x) - k]
        open_[reading] = (high >= least[:, None]) & ~banned[reading]
        reading = reading[open_[reading].sum(1) > OPEN_FOR_EACH * k]
        if not len(reading):
            break
    return open_


def _search(k: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        mine, rest = rows[rows["asks"]], rows[~rows["asks"]].sort_values("id")
        if not len(mine) or not len(rest):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        x, ids = np.stack(rest["v"].to_numpy()), rest["id"].to_numpy()
        queries, asking, out = np.stack(mine["v"].to_numpy()), mine["id"].to_numpy(), []
        open_ = nra(queries.astype(np.float64), x.astype(np.float64), k, asking[:, None] == ids)
        for query_id, query, mask in zip(asking, queries, open_):
            open_rows = np.flatnonzero(mask)
            score = x[open_rows] @ query
            best = np.lexsort((ids[open_rows], -score))[:k]
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[open_rows[best]], "score": score[best]}))
        return pd.concat(out)

    return run


def top_k(df: DataFrame, is_query: Column, k: int, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The k rows with the highest inner product for each row where ``is_query`` holds.

    ``vector_col`` holds integers.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id, and a row is no result of its own.  Rows whose vector
    is null, empty or holds a null take no part, nor do null ids; only vectors of equal length meet.
    Of rows that ask under one id only the one with the smallest vector does; all of them can be found.
    """
    rows = cut(df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<long>").alias("v"),
                         F.coalesce(is_query, F.lit(False)).alias("asks"))
               .filter("id is not null and size(v) > 0 and not exists(v, x -> x is null)").withColumn("d", F.size("v")))
    sizes = rows.groupBy("d").agg(F.ceil(F.count("*") / CANDIDATES).alias("columns"),
                                  F.ceil(F.count_if("asks") / QUERIES).alias("lines"))
    sized = rows.join(F.broadcast(sizes), "d").filter("lines > 0")  # a row for each length of vector
    own = lambda n: F.array(F.pmod(F.xxhash64("id"), F.col(n)))
    all_of = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    asking = sized.filter("asks").groupBy("id").agg(F.min(F.struct("v", "d", "lines", "columns", "asks")).alias("row")).select("id", "row.*")
    asked = asking.select("d", "id", "v", "asks", own("lines").alias("i"), all_of("columns").alias("j"))
    offered = sized.select("d", "id", "v", F.lit(False).alias("asks"), all_of("lines").alias("i"), own("columns").alias("j"))
    cells = (asked.unionByName(offered).withColumn("i", F.explode("i")).withColumn("j", F.explode("j"))
             .groupBy("d", "i", "j").applyInPandas(_search(k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return cells.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_top_k(df: DataFrame, every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """The nearest embeddings of every row whose id is divisible by ``every``, on floor(scale * x)."""
    whole = "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('inf'))"
    vector = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale))
    return top_k(df.filter(whole).withColumn("vector", vector), F.col("vec_id") % every == 0, k)
