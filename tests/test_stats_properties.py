"""The exact statistics against a brute-force computation on random inputs:
integers, longs, decimals and doubles, negatives, NULL values, NULL groups and
one group holding most rows."""

from __future__ import annotations

import math
import random
import statistics
from decimal import Decimal

import pytest

from staffline.operators.stats import describe, positional_median

TYPES = {
    "int": lambda r: r.randint(-300_000, 300_000),
    "bigint": lambda r: r.randint(-2**40, 2**40),
    "decimal(9,3)": lambda r: Decimal(r.randint(-999_999, 999_999)) / 1000,
    "double": lambda r: r.uniform(-1e6, 1e6) if r.random() < 0.9 else r.choice([0.0, -1.5, 2.5]),
}


def _rows(seed: int, make, n: int):
    r = random.Random(seed)
    rows = []
    for _ in range(n):
        g = r.choice(["hot"] * 6 + ["a", "b", None])
        v = None if r.random() < 0.1 else make(r)
        if r.random() < 0.3 and rows:
            v = rows[r.randrange(len(rows))][1]  # repeated values
        rows.append((g, v))
    rows.append(("only_nulls", None))
    return rows


def _brute(rows):
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    out = {}
    for g, vals in groups.items():
        xs = sorted(x for x in vals if x is not None)
        n = len(xs)
        if n == 0:
            out[g] = (0, None, None, None)
            continue
        lo, hi = xs[(n + 1) // 2 - 1], xs[n // 2]
        fx = [float(x) for x in xs]
        out[g] = (n, sum(fx) / n, (float(lo) + float(hi)) / 2, statistics.stdev(fx) if n > 1 else None)
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


@pytest.mark.parametrize("kind", sorted(TYPES))
@pytest.mark.parametrize("seed", [1, 2])
def test_describe_matches_brute_force(spark, kind, seed):
    rows = _rows(seed, TYPES[kind], 400)
    df = spark.createDataFrame(rows, f"g string, v {kind}")
    got = {r.g: (r.n, r.mean, r.median, r.stddev) for r in describe(df, "v", ["g"]).collect()}
    want = _brute(rows)
    assert set(got) == set(want)
    for g, (n, mean, median, sd) in want.items():
        gn, gmean, gmedian, gsd = got[g]
        assert gn == n
        assert _close(gmean, mean) and _close(gmedian, median) and _close(gsd, sd), g


@pytest.mark.parametrize("kind", ["int", "decimal(9,3)"])
def test_global_median_and_middles(spark, kind):
    rows = _rows(7, TYPES[kind], 301)
    df = spark.createDataFrame(rows, f"g string, v {kind}")
    row = positional_median(df, "v").first()
    xs = sorted(v for _, v in rows if v is not None)
    n = len(xs)
    assert row.n == n
    assert row.lower_middle == xs[(n + 1) // 2 - 1] and row.upper_middle == xs[n // 2]


def test_empty_input_gives_one_row_of_nulls(spark):
    df = spark.createDataFrame([], "g string, v int")
    rows = describe(df, "v").collect()
    assert [tuple(r) for r in rows] == [(0, None, None, None)]
