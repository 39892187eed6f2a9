"""Least squares over sums of products against NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from staffline.operators.regression import Term, least_squares
from staffline.plans import jobs


def numpy_fit(columns: dict[str, np.ndarray], y: np.ndarray) -> dict[str, tuple]:
    """Each term's coefficient and standard error; NULLs for terms that earlier ones make up."""
    kept = []
    for name in columns:
        if np.linalg.matrix_rank(np.column_stack([columns[c] for c in [*kept, name]]).astype(float)) > len(kept):
            kept.append(name)
    x = np.column_stack([columns[c] for c in kept]).astype(float)
    q, r = np.linalg.qr(x)
    beta, inverse = np.linalg.solve(r, q.T @ y), np.linalg.inv(r)
    free = len(y) - len(kept)
    error = np.sqrt(((y - x @ beta) ** 2).sum() / free * (inverse ** 2).sum(1)) if free else [None] * len(kept)
    return {name: (None, None) for name in columns} | {c: (b, e) for c, b, e in zip(kept, beta, error)}


def assert_close(found, expected, n):
    assert [r["term"] for r in found] == list(expected)
    for r in found:
        for a, b in zip((r["coefficient"], r["std_error"]), expected[r["term"]]):
            assert (a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)), r
        assert r["n"] == n


def test_dependent_terms_are_left_out_in_order(spark):
    random = np.random.default_rng(3)
    n = 200
    a, b, group = random.integers(0, 90, n), random.integers(-5, 5, n), random.integers(0, 4, n)
    only_last = (group == 3).astype(int)  # makes up the last category's own term
    y = 1 + a / 10 - b + group + random.standard_normal(n)
    df = spark.createDataFrame([(int(i), int(j), int(k), "pqrs"[g], float(v)) for i, j, k, g, v in zip(a, b, only_last, group, y)],
                               "a int, b int, last int, place string, y double")
    terms = [Term("a", F.col("a"), 10), Term("b", F.col("b")), Term("sum", F.col("a") + F.col("b")), Term("last", F.col("last"))]
    columns = {"intercept": np.ones(n), "a": a / 10, "b": b, "sum": a + b, "last": only_last, **{f"at {c}": group == i for i, c in enumerate("pqrs") if i}}
    assert_close(least_squares(df, F.col("y"), terms, "place", "at ").collect(), numpy_fit(columns, y), n)
    assert least_squares(df.limit(0), F.col("y"), terms, "place", "at ").count() == 0
    single = least_squares(df.limit(1), F.col("y"), terms[:1], "place", "at ").collect()
    assert [(r["coefficient"] is None, r["std_error"]) for r in single] == [(False, None), (True, None)]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_pay_equity_equals_a_numpy_fit(spark, request, which):
    folder = request.getfixturevalue(which)
    p = jobs.all_employees(spark, folder).toPandas()
    p = p[p.gender.isin(["F", "M"]) & (p.salary > 0)].dropna(subset=["dept_no", "age_at_hire_years", "hire_date", "salary_from_date"])
    days = [(a - b).days for a, b in zip(p.salary_from_date, p.hire_date)]
    columns = {"intercept": np.ones(len(p)), "female": p.gender == "F", "age_at_hire": p.age_at_hire_years.astype(float),
               "service": np.array(days) / 365, "manager": p.mgr_dept.notna(),
               **{f"dept:{d}": p.dept_no == d for d in sorted(set(p.dept_no), key=str.encode)[1:]}}
    assert_close(jobs.pay_equity_model(spark, folder).collect(), numpy_fit(columns, np.log(p.salary.astype(float).to_numpy())), len(p))
