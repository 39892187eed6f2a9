"""Periodic runs against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from staffline.llm.runs import SquareCatcher, collapse_runs, run_digests


def brute_runs(words) -> list[tuple[int, int, int]]:
    found = {}
    for p in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - p + 1):
            if i == len(words) - p or words[i] != words[i + p]:
                if i - start + p >= max(6, 4 * p):
                    found.setdefault((start, i - start + p), p)
                start = i + 1
    return sorted((*k, p) for k, p in found.items())


def periodic(pick: random.Random) -> list[int]:
    words = []
    while len(words) < pick.choice((5, 40, 200)):
        root = [pick.randrange(pick.choice((2, 30))) for _ in range(pick.randrange(1, 12))]
        words += (root * pick.randrange(1, 9))[:pick.randrange(1, 80)]
    return words


@pytest.mark.parametrize("pieces", [1, 7])
def test_runs_equal_brute_force_however_words_are_appended(pieces):
    pick = random.Random(pieces)
    for _ in range(300):
        words = periodic(pick)
        catcher = SquareCatcher()
        for part in np.array_split(np.array(words), pieces):
            catcher.append(part)
        assert [tuple(r) for r in catcher.runs().tolist()] == brute_runs(words)


def test_texts_keep_one_period_of_each_run(spark):
    pick = random.Random(5)
    # Made-up texts; the third holds white space that is not ASCII, which belongs to words.
    texts = [None, "", " \t\n ", "a b a b  x", "la " * 5000, "so " * 5, "so\t" * 6, "é à " * 4 + "é"]
    texts += [" ".join(f"w{w}" for w in periodic(pick)) for _ in range(60)]
    df = spark.createDataFrame([(i // 2 if i > 5 else None, t, i) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    rows = collapse_runs(df.coalesce(1)).collect()
    for text, row in zip(texts, rows):
        words = (text or "").encode().split()
        runs = brute_runs(words) if len(words) < 1000 else [(0, 5000, 1)]
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert [tuple(r) for r in row["runs"]] == runs
        assert row["text"].encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)
    digests = run_digests(df).collect()
    assert len(digests) == len(texts)
    assert {(r["n_runs"], r["start"], r["length"], r["period"], r["exponent_milli"]) for r in digests} >= {
        (0, None, None, None, None), (1, 0, 5000, 1, 5000000), (1, 0, 9, 2, 4500)}
    assert collapse_runs(df.limit(0)).count() == 0
