"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A sketch has ``SIZE`` coordinates.  In round i every shingle is hashed to one coordinate
and a value that begins with i, and each coordinate keeps its smallest value; after
``SIZE`` such rounds, round SIZE + j sends all shingles to coordinate j.  So each coordinate
is filled, however small the set, and most texts are done after two or three rounds.  Two
sets agree in a coordinate with the probability of their Jaccard similarity, with
Chernoff-type bounds on the number of agreements.

``ROWS`` coordinates make a band.  At similarity 0.8 a pair shares none of the 24 bands with
probability (1 - 0.8 ** 5) ** 24, under 1 in 10,000.

Texts with equal shingle sets are one class.  Classes that share a band's bucket are
compared with one member of it first, which links a bucket of n alike texts by n - 1
comparisons; only classes that stay in different components are compared further.
Every comparison is made on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.llm.components import components, cut_to_merge

ROWS, BANDS = 5, 24
SIZE = ROWS * BANDS
VALUE_BITS = 40
# Rounds in which a bucket's members meet one of its members, before all that are still apart meet.
ROUNDS = 2
BLOCK = 1000
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * MIX[0]
    x = (x ^ (x >> np.uint64(27))) * MIX[1]
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``width``-word shingles of a text.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A text of
    fewer words has one shingle, all of its words; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    word = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    shingle = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        shingle = mixed(shingle + word[i:len(word) - width + 1 + i])
    return np.unique(shingle)


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """The sketches (rows of SIZE values) of non-empty sets."""
    out = np.full((len(sets), SIZE), np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    item = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    for i in range(2 * SIZE):
        if not len(item):
            break
        hashed = mixed(item + np.uint64((i + 1) * 0x9E3779B97F4A7C15 % 2**64))
        if i < SIZE:
            coordinate = ((hashed >> np.uint64(VALUE_BITS)) * np.uint64(SIZE) >> np.uint64(64 - VALUE_BITS)).astype(np.int64)
        else:
            coordinate = i - SIZE
        value = np.uint64(i << VALUE_BITS) | hashed & np.uint64((1 << VALUE_BITS) - 1)
        np.minimum.at(out.reshape(-1), owner * SIZE + coordinate, value)
        open_sets = (out == np.iinfo(np.uint64).max).any(1)
        left = open_sets[owner]
        owner, item = owner[left], item[left]
    return out


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band, different between bands."""
    parts = sketches.reshape(len(sketches), BANDS, ROWS)
    key = np.tile(mixed(np.arange(1, BANDS + 1, dtype=np.uint64)), (len(sketches), 1))
    for i in range(ROWS):
        key = mixed(key + parts[:, :, i])
    return key.view(np.int64)


def signatures(texts: DataFrame, width: int) -> DataFrame:
    """``id``, set size ``n``, ``digest`` of the set and ``bands`` (null for an empty set)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                sets = [shingle_set(t, width) for t in part["text"]]
                bands: list = [None] * len(sets)
                full = [i for i, s in enumerate(sets) if len(s)]
                for i, keys in zip(full, band_keys(sketch([sets[i] for i in full]))):
                    bands[i] = keys
                yield pd.DataFrame({"id": part["id"], "n": [len(s) for s in sets], "bands": bands,
                                    "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]})

    return texts.mapInPandas(run, "id long, n long, bands array<long>, digest binary")


def shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """``id`` and ``shingles``, the whole set as sorted 64-bit integers."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "shingles": [shingle_set(t, width).tobytes() for t in batch["text"]]})

    return texts.mapInPandas(run, "id long, shingles binary")


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets overlap by ``percent`` of their union."""
    def alike(one: bytes, two: bytes) -> bool:
        x, y = np.frombuffer(one, np.uint64), np.frombuffer(two, np.uint64)
        both = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * both >= percent * (len(x) + len(y) - both)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.loc[[alike(x, y) for x, y in zip(batch["set_a"], batch["set_b"])], ["a", "b"]]

    first = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
    both = first.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")
    return both.select("a", "b", "set_a", "set_b").mapInPandas(run, "a long, b long")


def _apart(shared: DataFrame, labels: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Members of buckets that hold several components: those of the largest one, and the others."""
    member = shared.withColumn("component", F.col("id")) if labels is None else (
        shared.join(labels, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component")))
    sizes = member.groupBy("key", "component").agg(F.count("*").alias("n"))
    largest = (sizes.groupBy("key").agg(F.max(F.struct("n", -F.col("component"))).alias("top"), F.count("*").alias("parts"))
               .filter("parts > 1").select("key", (-F.col("top.col2")).alias("most")).hint("merge"))
    rest = cut_to_merge(member.join(largest, "key"))
    return rest.filter("component = most"), rest.filter("component <> most")


def _compared(most: DataFrame, others: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between different components of a bucket, at least one for each two that are similar.

    All of ``others`` meet all members of their bucket in blocks of ``BLOCK`` by ``BLOCK`` rows
    or so, each in a task's memory; only links leave it.
    """
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = rows[rows["other"]], rows[~rows["other"]].sort_values("component")
        links = []
        if len(left) and len(right):
            items = [np.frombuffer(x, np.uint64) for x in right["shingles"]]
            size = np.array([len(x) for x in items])
            known, code = np.unique(np.concatenate(items), return_inverse=True)
            begins = np.cumsum(size) - size
            ids, component = right["id"].to_numpy(), right["component"].to_numpy()
            for a, own, shingles in zip(left["id"], left["component"], left["shingles"]):
                mine = np.frombuffer(shingles, np.uint64)
                at = np.minimum(np.searchsorted(known, mine), len(known) - 1)
                held = np.zeros(len(known), bool)
                held[at[known[at] == mine]] = True
                both = np.add.reduceat(held[code], begins, dtype=np.int64)
                near = np.flatnonzero((100 * both >= percent * (size + len(mine) - both)) & (component != own))
                links += [(a, ids[i]) for i in near[np.unique(component[near], return_index=True)[1]]]
        return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)

    every = most.select("key", "id", "component", F.lit(False).alias("other")).unionByName(
        others.select("key", "id", "component", F.explode(F.array(F.lit(False), F.lit(True))).alias("other")))
    blocks = cut_to_merge(every.groupBy("key").agg(F.ceil(F.count_if("other") / BLOCK).alias("rows"),
                                          F.ceil(F.count_if(~F.col("other")) / BLOCK).alias("columns")))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    all_of = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    dealt = (every.join(blocks, "key")
             .withColumn("row", F.explode(F.when(F.col("other"), F.array(own("rows"))).otherwise(all_of("rows"))))
             .withColumn("column", F.explode(F.when(F.col("other"), all_of("columns")).otherwise(F.array(own("columns"))))))
    return (dealt.join(sets, "id").select("key", "row", "column", "id", "component", "other", "shingles")
            .groupBy("key", "row", "column").applyInPandas(run, "a long, b long"))


def linked(shared: DataFrame, sets: DataFrame, percent: int) -> DataFrame | None:
    """Components over all similar pairs that share a bucket (``key``, ``id``); None if there are none.

    Each of ``ROUNDS`` rounds compares the members outside a bucket's largest component with
    one member of it, which joins large groups of alike texts by a link for each.  What is
    then still apart is compared with all other components of its buckets.
    """
    links = labels = tested = None

    def joined(found: DataFrame) -> None:
        nonlocal links, labels
        if not found.isEmpty():
            links = found if links is None else links.unionByName(found)
            labels = components(links)

    for turn in range(ROUNDS):
        most, others = _apart(shared, labels)
        centre = most.groupBy("key").agg(F.min(F.struct(F.xxhash64("id", F.lit(turn)), "id")).alias("c"))
        pairs = (others.join(centre, "key").groupBy(F.col("id").alias("a"), F.col("c.id").alias("b"))
                 .agg(F.count("*").alias("n")))
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        # The one with which it shares most buckets.
        tested = cut_to_merge(pairs.groupBy("a").agg(F.max(F.struct("n", -F.col("b"))).alias("top"))
                     .select("a", (-F.col("top.col2")).alias("b")))
        joined(cut_to_merge(verified(tested, sets, percent)))
    joined(cut_to_merge(_compared(*_apart(shared, labels), sets, percent)))
    return labels


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents whose shingle sets overlap by ``percent`` of their union.

    Returns one row per document: the id column, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links, its own included) and ``kept`` (whether it is that
    smallest id).  Null texts and texts without words link with nothing; rows with a null
    id or an id that repeats keep their rows, the latter sharing a component if alike.
    """
    texts = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = cut_to_merge(signatures(texts, width))
    classes = cut_to_merge(signed.filter("n > 0 and id is not null").groupBy("digest")
                  .agg(F.min("id").alias("first"), F.first("bands").alias("bands")))
    member = classes.select(F.col("first").alias("id"), F.explode("bands").alias("key"))
    buckets = member.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    shared = cut_to_merge(member.join(buckets, "key").select("key", "id"))
    sets = cut_to_merge(shingle_sets(texts.join(shared.select("id").distinct(), "id", "left_semi"), width))
    labels = linked(shared, sets, percent)
    if labels is None:
        labels = classes.select(F.col("first").alias("id"), F.col("first").alias("component"))

    named = (classes.join(labels, classes["first"] == labels["id"], "left")
             .select("digest", F.coalesce("component", "first").alias("component")))
    return (signed.join(named, "digest", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
