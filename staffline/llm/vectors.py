"""Near-duplicate vectors by Euclidean locality-sensitive hashing, with exact cosines.

Vectors are scaled to length 1, where a cosine of c is a distance of sqrt(2 - 2c).  Each of
``TABLES`` tables hashes a vector by ``HASHES`` quantised projections on normally distributed
directions (which are 2-stable), floor((a.x + b) / WIDTH).  Two vectors at distance 0.447
(cosine 0.9) fall into one bucket of at least one table in over 99 of 100 cases, closer ones
more often.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.components import components, cut
from staffline.llm.neardup import mixed

TABLES, HASHES, WIDTH = 32, 10, 2.0
# Rows of one bucket that a task compares at once with as many others.
BLOCK = 2000
ROWS_IN_LOT = 5000


@lru_cache(8)
def projections(dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Directions and offsets for vectors of so many dimensions, the same in every task."""
    random = np.random.default_rng(dimensions)
    return random.standard_normal((dimensions, TABLES * HASHES)), random.uniform(0, WIDTH, TABLES * HASHES)


def usable(values) -> np.ndarray | None:
    """The vector scaled to length 1, or None if it is null, empty, zero or has a component that is no number."""
    if values is None or not len(values):
        return None
    x = np.array(values, dtype=np.float64)
    top = np.abs(x).max()
    if not np.isfinite(top) or not top:
        return None
    x = x / top
    return x / np.sqrt(x @ x)


def bucket_keys(x: np.ndarray) -> np.ndarray:
    """A 64-bit key for each row and table."""
    directions, offsets = projections(x.shape[1])
    cells = np.floor((x @ directions + offsets) / WIDTH).astype(np.int64).view(np.uint64).reshape(len(x), TABLES, HASHES)
    key = np.tile(mixed(np.arange(TABLES, dtype=np.uint64) + np.uint64(x.shape[1] << 32)), (len(x), 1))
    for i in range(HASHES):
        key = mixed(key + cells[:, :, i])
    return key.view(np.int64)


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        vectors = [usable(v) for v in batch["embedding"]]
        keys: list = [None] * len(vectors)
        for size in {len(v) for v in vectors if v is not None}:
            rows = [i for i, v in enumerate(vectors) if v is not None and len(v) == size]
            for i, k in zip(rows, bucket_keys(np.stack([vectors[i] for i in rows]))):
                keys[i] = k
        yield pd.DataFrame({"id": batch["id"], "keys": keys, "vector": [None if v is None else v.tobytes() for v in vectors]})


def _smallest_reached(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of n nodes, the smallest node of its component under the links a-b."""
    label, before = np.arange(n), None
    while before is None or (label != before).any():
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
    return label


def _links_of(x: np.ndarray, keys: np.ndarray, part: np.ndarray, copies: np.ndarray, ids: np.ndarray,
              key: int, two_parts: bool, least: float) -> list[np.ndarray]:
    """Links of one cell as rows of (id, other id, vectors linked).

    A pair counts in the first table where it meets.  Rows with two different ids link these,
    as many as connect the cell's vectors; the others count links.
    """
    table, count, linked = int(np.flatnonzero(keys[0] == key)[0]), np.zeros(len(x), np.int64), []
    for at in range(0, len(x), 500):
        a, b = np.nonzero(x[at:at + 500] @ x.T >= least)
        a += at
        own = (a < b) & (ids[a] != ids[b]) & ((part[a] != part[b]) | (not two_parts))
        a, b = a[own], b[own]
        for begin in range(0, len(a), 100_000):
            p, q = a[begin:begin + 100_000], b[begin:begin + 100_000]
            new = ~(keys[p, :table] == keys[q, :table]).any(1)
            p, q = p[new], q[new]
            np.add.at(count, p, copies[q])
            np.add.at(count, q, copies[p])
            low = _smallest_reached(p, q, len(x))
            moved = np.flatnonzero(low != np.arange(len(x)))
            linked.append(np.stack([ids[moved], ids[low[moved]], np.zeros(len(moved), np.int64)], 1))
    seen = np.flatnonzero(count)
    return [*linked, np.stack([ids[seen], ids[seen], count[seen]], 1)]


def _compare(least: float):
    """Compare the vectors of each cell in a lot of cells."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["key", "i", "j", "id"])
        cell = rows[["key", "i", "j"]].to_numpy()
        bounds = [0, *(np.flatnonzero((cell[1:] != cell[:-1]).any(1)) + 1).tolist(), len(rows)]
        keys, vectors = np.stack(rows["keys"].to_numpy()), rows["vector"].tolist()
        part, copies, ids = (rows[c].to_numpy() for c in ("part", "copies", "id"))
        found = [np.zeros((0, 3), np.int64)]
        for a, b in zip(bounds, bounds[1:]):
            x = np.frombuffer(b"".join(vectors[a:b]), np.float64).reshape(b - a, -1)
            found += _links_of(x, keys[a:b], part[a:b], copies[a:b], ids[a:b], cell[a, 0], cell[a, 1] != cell[a, 2], least)
        return pd.DataFrame(np.concatenate(found), columns=["id", "b", "n"])

    return run


def near_duplicate_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.9) -> DataFrame:
    """Link vectors whose cosine is at least ``least``.

    Returns one row per vector: the id column, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id reachable, its own included) and ``kept`` (whether it is
    that id).  Equal vectors are compared once and counted as often as they occur.  Vectors
    that are null, empty, zero or hold a null or non-finite component link with nothing, nor do
    vectors of different length.  Rows that share an id are one node.
    """
    named = df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("embedding"))
    hashed = cut(named.mapInPandas(_hashed, "id long, keys array<long>, vector binary"))
    classes = cut(hashed.filter("vector is not null and id is not null").groupBy("vector")
                  .agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.first("keys").alias("keys"))
                  .withColumn("mark", F.xxhash64("vector")))
    member = classes.select(F.col("first").alias("id"), "mark", F.explode("keys").alias("key"))
    parts = cut(member.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
                .select("key", "n", F.ceil(F.col("n") / BLOCK).alias("parts")))
    # A bucket of several parts is compared part by part: every two of them meet in one cell.
    dealt = (member.join(parts, "key").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("key", "id", "mark", "part", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")))
    # Most cells are small, so a task takes lots of them.
    size = parts.agg(F.sum(F.col("n") * F.col("parts")).alias("rows")).first()["rows"] or 0
    lot = F.pmod(F.xxhash64("key", "i", "j"), F.lit(size // ROWS_IN_LOT + 1))
    vectors = classes.select(F.col("first").alias("id"), "mark", "copies", "vector", "keys")
    found = cut(dealt.join(vectors, ["id", "mark"]).groupBy(lot).applyInPandas(_compare(least), "id long, b long, n long"))
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    labels = components(found.filter("id <> b").select(F.col("id").alias("a"), "b"))
    result = (classes.select("vector", "copies", F.col("first").alias("id")).join(counts, "id", "left").join(labels, "id", "left")
              .select("vector", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component")))
    return (hashed.join(result, "vector", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
