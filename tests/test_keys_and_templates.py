"""Key discovery, statement templates and pay quantiles against plain versions."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations
from math import ceil

import pytest

from staffline.operators import keys
from staffline.operators.keys import minimal_keys
from staffline.plans import jobs
from staffline.plans.history import statement_templates
from staffline.plans.timelines_sql import EMPLOYMENT_TIMELINE_SQL
from tests.conftest import duck_for


def exhaustive(columns, rows) -> set[tuple[str, int, bool]]:
    found = []
    for size in range(1, len(columns) + 1):
        for s in combinations(range(len(columns)), size):
            if not any(set(k) <= set(s) for k in found) and len({tuple(r[i] for i in s) for r in rows}) == len(rows):
                found.append(s)
    return {(",".join(columns[i] for i in s), len(s), any(r[i] is None for r in rows for i in s)) for s in found}


def test_keys_equal_an_exhaustive_search(spark):
    pick = random.Random(9)
    for n, values in ((0, 3), (1, 3), (40, 4), (300, 9)):
        rows = list({tuple(pick.choice([None, *map(str, range(values))]) for _ in range(5)) for _ in range(n)})
        df = spark.createDataFrame(rows, "a string, b string, c string, d string, count string")
        assert {tuple(r) for r in minimal_keys(df).collect()} == exhaustive(df.columns, rows)
    # NULLs in different places are different values, and so are texts that differ in case or spaces.
    df = spark.createDataFrame([("a", None), (None, "a"), ("A", None), ("a ", None)], "a string, b string")
    assert {tuple(r) for r in minimal_keys(df).collect()} == {("a", 1, True)}


def test_sets_that_repeat_often_are_not_compared_over_all_rows(spark, monkeypatch):
    """Both columns have nearly as many values as rows, but only the two together are a key."""
    compared = []
    whole = keys._repeating
    monkeypatch.setattr(keys, "_repeating", lambda rows, sets, hashes, parts: compared.append((parts, list(sets))) or whole(rows, sets, hashes, parts))
    monkeypatch.setattr(keys, "FEW_ROWS", 10_000)
    rows = spark.range(20_000).selectExpr("id - id % 10 div 9 AS a", "id - (id + 5) % 10 div 9 AS b")
    assert {tuple(r) for r in minimal_keys(rows).collect()} == {("a,b", 2, False)}
    assert compared == [(keys.PARTS, [("a",), ("b",)])]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_keys_of_the_tables_are_minimal_and_unique(spark, request, which):
    folder = request.getfixturevalue(which)
    found = jobs.candidate_keys(spark, folder).collect()
    con = duck_for(folder)
    for table in ("employees", "departments", "dept_emp", "dept_manager", "salaries"):
        con.execute(f"CREATE TABLE d AS SELECT DISTINCT * FROM {table}")
        rows = con.execute("SELECT * FROM d").fetchall()
        con.execute("DROP TABLE d")
        columns = [c[0] for c in con.execute(f"DESCRIBE {table}").fetchall()]
        assert {tuple(r[1:]) for r in found if r["table_name"] == table} == exhaustive(columns, rows)
    assert {r["key_columns"] for r in found if r["table_name"] == "load_statements"} >= {"key_primary", "xls_row_seq"}


def plain_template(text: str) -> str:
    word = lambda c: c.isascii() and c.isalnum() or c in "_$." or ord(c) > 127
    out, i = "", 0
    while i < len(text):
        if text[i] in "'\"":
            quote, i = text[i], i + 1
            while i < len(text):
                if text[i] == "\\" or text[i:i + 2] == quote * 2:
                    i += 2
                elif text[i] == quote:
                    i += 1
                    break
                else:
                    i += 1
            out += "?"
        elif word(text[i]):
            end = next((k for k in range(i, len(text)) if not word(text[k])), len(text))
            parts = text[i:end].split(".")
            number = len(parts) <= 2 and all(p.isascii() and p.isdigit() for p in parts)
            out, i = out + ("?" if number else text[i:end]), end
        else:
            out, i = out + text[i], i + 1
    return out


def test_templates_equal_a_plain_reader(spark):
    pick = random.Random(6)
    bits = ["'", '"', "\\", "''", "1", "23", ".", "a", "_", "$", "é", " ", "-", "\n", "=", "0x1", "4.5", "/*", "𝒳"]
    texts = ["", "'" + "x" * 9000 + "\\'" * 3000, *("".join(pick.choice(bits) for _ in range(pick.randrange(1, 14))) for _ in range(3000))]
    df = spark.createDataFrame(list(enumerate(texts)) + [(-1, texts[5])], "key_primary int, sql_statement string")
    expected = defaultdict(list)
    for key, text in [*enumerate(texts), (-1, texts[5])]:
        expected[plain_template(text)].append((key, text))
    assert {tuple(r) for r in statement_templates(df).collect()} == {
        (t, len(rows), len({text for _, text in rows}), *min(rows)) for t, rows in expected.items()}


def test_quantiles_stay_within_their_rank_error(spark, sf001):
    held = defaultdict(list)
    for dept, year, salary in duck_for(sf001).execute(f"""
            WITH timeline AS ({EMPLOYMENT_TIMELINE_SQL}),
            ends AS (SELECT last_day(unnest(generate_series(DATE '1980-01-01', DATE '2026-06-01', INTERVAL 1 MONTH))::DATE) AS day)
            SELECT dept_no, year(day), salary FROM timeline JOIN ends ON from_date <= day AND day < to_date WHERE salary IS NOT NULL""").fetchall():
        held[dept, str(year)].append(salary)
        held[dept, "all"].append(salary)
    found = jobs.pay_quantiles_by_period(spark, sf001).collect()
    assert Counter((r["dept_no"], r["period"]) for r in found) == Counter({key: 9 for key in held})
    for values in held.values():
        values.sort()
    last = {}
    for r in sorted(found, key=lambda r: r["q"]):
        values, target = held[r["dept_no"], r["period"]], ceil(r["q"] * r["n"])
        low, high = bisect_left(values, r["value"]) + 1, bisect_right(values, r["value"])
        assert r["n"] == len(values) and low <= high
        assert max(low - target, target - high, 0) <= 0.01 * r["n"] + 1
        assert last.get((r["dept_no"], r["period"]), r["value"]) <= r["value"]
        last[r["dept_no"], r["period"]] = r["value"]
