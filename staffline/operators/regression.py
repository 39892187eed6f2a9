"""Ordinary least squares over a distributed table.

One pass adds up the products of every two terms, partially in each task, so the rows themselves
never move.  What reaches the driver is one row of sums for each category, as many as the model has
terms.  Terms are whole numbers and their sums exact, so whether a term depends on earlier ones is
decided exactly and not by a tolerance.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations_with_replacement
from math import sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Term:
    """A term whose value is ``number`` / ``unit``; ``number`` is a whole number."""

    name: str
    number: Column
    unit: int = 1


def _gram(df: DataFrame, target: Column, terms: list[Term], category: str) -> tuple[list[str], list[list[Fraction]], list[Fraction], Fraction]:
    """The categories, the sums of products of all terms, those with the target, and the target's squares."""
    columns = [f"x{i}" for i in range(len(terms))]
    rows = df.select(F.col(category).alias("category"), target.cast("double").alias("y"),
                     *[t.number.cast("long").alias(c) for t, c in zip(terms, columns)])
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    whole = lambda c: F.sum(c.cast("decimal(20,0)"))
    sums = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), F.sum("y").alias("y"), F.sum(F.col("y") * F.col("y")).alias("yy"),
        *[whole(F.col(c)).alias(c) for c in columns], *[F.sum(F.col("y") * F.col(c)).alias(f"y{c}") for c in columns],
        *[whole(F.col(columns[i]) * F.col(columns[j])).alias(f"p{i}_{j}") for i, j in pairs]).collect()
    sums.sort(key=lambda r: r["category"].encode())
    total = lambda name: sum((Fraction(r[name]) for r in sums), Fraction(0))
    size = 1 + len(terms) + max(len(sums) - 1, 0)
    gram = [[Fraction(0)] * size for _ in range(size)]

    def put(i: int, j: int, value) -> None:
        gram[i][j] = gram[j][i] = Fraction(value)

    put(0, 0, total("n"))
    for i, c in enumerate(columns, 1):
        put(0, i, total(c))
    for i, j in pairs:
        put(i + 1, j + 1, total(f"p{i}_{j}"))
    for k, r in enumerate(sums[1:], 1 + len(terms)):  # the first category is the base of comparison
        put(k, k, r["n"])
        put(0, k, r["n"])
        for i, c in enumerate(columns, 1):
            put(i, k, r[c])
    with_target = [total("y"), *[total(f"y{c}") for c in columns], *[Fraction(r["y"]) for r in sums[1:]]]
    return [r["category"] for r in sums], gram, with_target, total("yy")


def _solve(gram: list[list[Fraction]], right: list[Fraction]) -> tuple[list[int], list[Fraction], list[Fraction]]:
    """The independent terms, their coefficients, and the diagonal of their inverse matrix.

    Gauss-Jordan elimination in the terms' order: a pivot of 0 means that earlier terms make up this one.
    """
    size = len(gram)
    rows = [[*line, value, *(Fraction(i == j) for j in range(size))] for i, (line, value) in enumerate(zip(gram, right))]
    used = []
    for i in range(size):
        if not rows[i][i]:
            continue
        used.append(i)
        pivot = rows[i][i]
        rows[i] = [x / pivot for x in rows[i]]
        for j in range(size):
            factor = rows[j][i]
            if j != i and factor:
                rows[j] = [x - factor * y if y else x for x, y in zip(rows[j], rows[i])]
    return used, [rows[i][size] for i in used], [rows[i][size + 1 + i] for i in used]


def least_squares(df: DataFrame, target: Column, terms: list[Term], category: str, prefix: str) -> DataFrame:
    """Fit ``target`` on an intercept, ``terms`` and a term for each value of ``category`` but the smallest.

    Returns one row per term: ``term`` (a category's is named by ``prefix`` and its value),
    ``coefficient``, ``std_error`` (classical) and ``n``, the number of rows.  Terms that earlier ones
    make up get NULL for both estimates, and ``std_error`` is NULL if no degree of freedom is left.
    Without rows the result is empty.  ``target`` and ``category`` must not be NULL.
    """
    categories, gram, with_target, squares = _gram(df, target, terms, category)
    names = ["intercept", *[t.name for t in terms], *[f"{prefix}{c}" for c in categories[1:]]]
    units = [1, *[t.unit for t in terms], *[1] * (len(names) - 1 - len(terms))]
    n = int(gram[0][0])
    used, coefficients, inverse = _solve(gram, with_target) if n else ([], [], [])
    free = n - len(used)
    residual = squares - sum((c * with_target[i] for i, c in zip(used, coefficients)), Fraction(0))
    variance = max(residual / free, Fraction(0)) if free else None
    found = {i: (float(c * units[i]), None if variance is None else sqrt(variance * v) * units[i])
             for i, c, v in zip(used, coefficients, inverse)}
    return df.sparkSession.createDataFrame([(name, *found.get(i, (None, None)), n) for i, name in enumerate(names) if n],
                                           "term string, coefficient double, std_error double, n long")
