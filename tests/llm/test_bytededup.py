"""Repeated byte strings against brute force."""

from __future__ import annotations

import random
import zlib

import pandas as pd

from staffline.llm import bytededup
from staffline.llm.bytededup import LOT, drop_repeated_bytes


def brute_kept(texts: dict[int, str]) -> dict[int, tuple[bytes, int]]:
    first, found = {}, {}
    raw = {i: (t or "").encode() for i, t in texts.items()}
    for i in sorted(raw):
        for k in range(len(raw[i]) - 49):
            first.setdefault(raw[i][k:k + 50], i)
    for i, x in raw.items():
        gone = {b for k in range(len(x) - 49) if first[x[k:k + 50]] < i for b in range(k, k + 50)}
        found[i] = bytes(c for k, c in enumerate(x) if k not in gone), sum(k - 1 not in gone for k in gone)
    return found


def test_kept_bytes_equal_brute_force(spark):
    pick = random.Random(8)
    passage = ["".join(pick.choice("abcdé \n") for _ in range(pick.choice((30, 45, 60, 400)))) for _ in range(12)]
    texts = {1: None, 2: "", 3: "x" * 49, 4: "x" * 50, 5: "x" * 500, 6: "ab" * 300, -7: "ab" * 40}
    for i in range(10, 90):
        texts[i] = "".join(pick.choice(passage) + str(pick.randrange(99)) * pick.randrange(3) for _ in range(pick.randrange(8)))
    texts[90] = texts[91] = texts[50]
    df = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, kept string")
    expected = brute_kept(texts)
    for lot in (LOT, 700):  # also with texts cut into several lots
        rows = {r["doc_id"]: r for r in drop_repeated_bytes(df, lot=lot).collect()}
        assert {i: (bytes(r["kept"]), r["n_spans"]) for i, r in rows.items()} == expected
        assert all(r["n_removed"] == len((texts[i] or "").encode()) - len(r["kept"]) for i, r in rows.items())


def test_rows_without_an_id_of_their_own_stay_whole(spark):
    long = "some words that are repeated in every one of these rows, more than fifty bytes"
    df = spark.createDataFrame([(None, long), (None, long), (1, long), (1, long), (2, long), (3, long)], "doc_id long, text string")
    rows = sorted((str(r["doc_id"]), r["n_removed"]) for r in drop_repeated_bytes(df).collect())
    assert rows == [("1", 0), ("1", 0), ("2", 0), ("3", len(long)), ("None", 0), ("None", 0)]
    assert drop_repeated_bytes(df.limit(0)).count() == 0


def test_texts_are_shuffled_smaller_than_each_compresses_alone():
    # Invented texts with words in common.
    pick = random.Random(3)
    words = ["".join(pick.choice("abcdefghij") for _ in range(9)) for _ in range(300)]
    texts = [" ".join(pick.choices(words, k=60)) for _ in range(200)]
    dictionary = "".join(texts[:100]).encode()
    small = next(bytededup._small(iter([pd.DataFrame({"id": range(100), "text": texts[100:]})]), dictionary))
    assert sum(map(len, small["text"])) < 0.6 * sum(len(zlib.compress(t.encode())) for t in texts[100:])
    back = next(bytededup._without(iter([small.assign(stretches=None)]), dictionary))
    assert list(back["kept"]) == [t.encode() for t in texts[100:]]
