"""Report rows that must always be there, formatters of any precision, and statement deliveries."""

from __future__ import annotations

import datetime as dt

from staffline.functions.formatting import register_sql_functions
from staffline.functions.ratios import pct_difference
from staffline.operators.stats import describe
from staffline.plans import workforce as wf
from staffline.plans.jobs import load_statement_files
from staffline.plans.loading import StatementStore
from staffline.sources.statements import COLUMNS, classify_lines, load_statements

EMPLOYEES = "emp_no long, birth_date date, first_name string, last_name string, gender string, hire_date date"


def test_age_rows_of_an_empty_table(spark):
    rows = wf.age_stats(spark.createDataFrame([], EMPLOYEES)).collect()
    assert {(r["basis"], r["n"], r["mean"]) for r in rows} == {("365", 0, None), ("365.25", 0, None)}


def test_empty_cohorts_keep_their_rows(spark):
    pay = spark.createDataFrame([(10, "M")], "salary int, gender string")
    rows = wf.salary_cohorts(pay.select("salary"), pay).collect()
    assert {(r["cohort"], r["n"]) for r in rows} == {("all", 1), ("F", 0), ("M", 1)}


def test_difference_keeps_the_sign_of_the_mean(spark):
    row = spark.createDataFrame([(-3.0, -1.0)], "a double, b double").select(pct_difference("a", "b").alias("d")).first()
    assert row["d"] == -100.0


def test_formatters_take_any_number_of_places(spark):
    register_sql_functions(spark)
    row = spark.sql("SELECT num_to_currency(1.5, 11) a, num_to_pct(0.123456, 2, 100) b, num_to_currency(1.5, 0) c, "
                    "num_to_currency(-1.5, -2) d, num_to_currency(NULL, 12) e, num_to_pct(0.5, 13, 100) f").first()
    assert tuple(row) == ("$1.50000000000", "12.35%", "$2", "$-2", None, "50.0000000000000%")


def test_equal_values_are_counted_before_the_shuffle(spark):
    df = spark.range(100).selectExpr("id % 3 AS g", "cast(id % 5 AS int) AS v")
    plan = describe(df, "v", ["g"])._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" not in plan


# Statement lines made up for the test; the fourth repeats the second's key.
LINES = ["header", "1\ta\tb\t1\ts\tf\t1\tr\ti\t2020-01-02 03:04:05", "2\ta\tb\t2\ts\tf\t1\tr\ti\t2020-01-02 03:04:05",
         "1\tz\tb\t3\ts\tf\t1\tr\ti\t2020-01-02 03:04:05", "3\\n\ta\tb\t4\ts\tf\t1\tr\ti\t2020-01-02 03:04:05",
         "4\ta\tb\t5\ts\tf\t1\tr\ti\t2020-01-02 03:04:05\r\r"]


def _lines(spark, name="a.txt", first_id=0):
    return spark.createDataFrame([(first_id + i, name, i + 1, line) for i, line in enumerate(LINES)],
                                 "line_id long, file_name string, line_no int, line string")


def test_fields_that_end_in_a_line_break_are_no_numbers_or_dates(spark):
    reasons = {r["line_no"]: r["reason"] for r in classify_lines(_lines(spark)).collect()}
    assert reasons == {2: None, 3: None, 4: None, 5: "bad_number", 6: "bad_datetime"}


def test_split_and_late_files_lose_no_line(spark, tmp_path):
    lines = _lines(spark, "b.txt").unionByName(_lines(spark, "a.txt", 100))
    store = StatementStore(spark, str(tmp_path / "store"))
    for part in ("file_name = 'b.txt' AND line_no > 3", "file_name = 'b.txt'", "file_name = 'b.txt'", "file_name = 'a.txt'"):
        store.apply(lines.where(part))
    whole = load_statements(lines)
    assert sorted(store.table().collect()) == sorted(whole.accepted.select(*COLUMNS).collect())
    assert sorted(store.rejects().collect()) == sorted(whole.rejects.collect())


def test_text_files_load_like_their_lines(spark, tmp_path):
    folder = tmp_path / "texts"
    folder.mkdir()
    for name in ("a.txt", "b.txt"):
        (folder / name).write_text("".join(line + "\n" for line in LINES), newline="")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100")  # several blocks for each file
    try:
        found = load_statement_files(spark, str(folder), str(tmp_path / "store")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    lines = _lines(spark, "a.txt").unionByName(_lines(spark, "b.txt", 100))
    assert sorted(found) == sorted(load_statements(lines).accepted.select(*COLUMNS).collect())
    assert found[0]["input_src_dttm"] == dt.datetime(2020, 1, 2, 3, 4, 5)
