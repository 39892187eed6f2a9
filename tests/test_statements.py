"""The statement loader against a line-by-line reference, plus decoder cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from staffline.plans import jobs
from staffline.sources.statements import decode_escapes, load_statements
from tests import statement_reference as ref
from tests.compare import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_load_matches_line_by_line_reference(spark, request, which):
    folder = request.getfixturevalue(which)
    accepted, rejects = ref.load_file(os.path.join(folder, "statement_lines.parquet"))
    assert_same(jobs.load_statements(spark, folder), accepted)
    assert_same(jobs.load_statement_rejects(spark, folder), rejects)


def test_decoder_is_single_pass(spark):
    raw = ["a\\tb", "a\\\\nb", "x\\qy", "\\\\", "end\\", "", "plain", "\\0"]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    got = [r[0] for r in df.select(decode_escapes(F.col("raw"))).collect()]
    assert got == ["a\tb", "a\\nb", "xqy", "\\", "end\\", "", "plain", "\0"]


def test_odd_lines(spark):
    # Made-up lines for the test: one of each kind of fault, plus valid records.
    good = "1\tg\t\\N\t1\tSELECT 1\tsrc\t3\tSELECT\tbook\t2019-01-07 20:02:43"
    lines = [
        (1, "f1", 1, "header"),
        (2, "f1", 2, good),
        (3, "f1", 3, good.replace("\t1\tSELECT 1", "\t2\tSELECT 1")),           # same key
        (4, "f1", 4, "2" + good[1:].replace("\t1\tSELECT", "\t1\tSELECT")),      # same seq
        (5, "f1", 5, good + "\r"),                                               # CRLF, duplicate key
        (6, "f1", 6, "3\tg\t\\N\t3\tSELECT\\"),                                  # continued
        (7, "f1", 7, ""),                                                        # blank
        (8, "f1", 8, " 4" + good[1:]),                                           # leading space
        (9, "f1", 9, good.replace("2019-01-07", "2019-02-29").replace("1\tg", "5\tg", 1)),
        (10, "f1", 10, good.replace("SELECT 1", "S" * 321).replace("1\tg", "6\tg", 1)),
        (11, "f1", 11, good.replace("\tsrc\t", "\t\\N\t").replace("1\tg", "7\tg", 1)),
        (12, "f1", 12, good.replace("1\tg", "8\tg", 1).replace("\t1\tSELECT", "\t8\tSELECT")
         .replace("SELECT 1", "a\\tb\\\\c")),
    ]
    df = spark.createDataFrame(lines, "line_id long, file_name string, line_no int, line string")
    res = load_statements(df)
    want_acc, want_rej = ref.load(lines)
    assert_same(res.accepted.select(*ref.NAMES), want_acc)
    assert_same(res.rejects, want_rej)
    reasons = dict((r.line_id, r.reason) for r in res.rejects.collect())
    assert reasons[6] == "continued" and reasons[7] == "field_count" and reasons[8] == "bad_number"
    assert reasons[9] == "bad_datetime" and reasons[10] == "too_long" and reasons[11] == "null_required"
    row = res.accepted.where("key_primary = 8").first()
    assert row.sql_statement == "a\tb\\c"
    assert row.input_src_dttm == dt.datetime(2019, 1, 7, 20, 2, 43)


def test_fields_and_conformance_match_reference(spark, sf001):
    import pyarrow.parquet as pq
    lines = pq.read_table(os.path.join(sf001, "statement_lines.parquet")).to_pylist()
    want_fields, want_reasons = [], []
    for r in lines:
        if r["line_no"] <= 1:
            continue
        body = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        parts = body.split("\t")
        vals = [None if i >= len(parts) or parts[i] == "\\N" else ref.decode(parts[i]) for i in range(10)]
        want_fields.append((r["line_id"], r["file_name"], r["line_no"], len(parts), *vals))
        rec, reason = ref.classify(r["line"])
        want_reasons.append((r["line_id"], reason))
    assert_same(jobs.statement_fields(spark, sf001), want_fields)
    assert_same(jobs.conform_statements(spark, sf001).select("line_id", "reason"), want_reasons)


def test_lenient_load_joins_continued_lines(spark):
    from staffline.sources.statements import load_compatible
    # Made-up lines for the test: a record continued over three lines, a short
    # row, a non-numeric key and an over-long root.
    lines = [
        (1, "f", 1, "header"),
        (2, "f", 2, "7\tg\t\\N\t7\tSELECT a,\\"),
        (3, "f", 3, "  b,\\"),
        (4, "f", 4, "  c\tsrc\t3\tSELECT\tbook\t2019-01-07 20:02:43"),
        (5, "f", 5, "8\tg"),
        (6, "f", 6, "x9\tg\t\\N\t9\tS\tsrc\t3\t" + "R" * 60 + "\tbook\t2019-01-07 20:02:43"),
    ]
    df = spark.createDataFrame(lines, "line_id long, file_name string, line_no int, line string")
    rows = {r.key_primary: r for r in load_compatible(df).collect()}
    assert rows[7].sql_statement == "SELECT a,\n  b,\n  c"
    assert "record continued over several lines" in rows[7].warnings
    assert rows[8].xls_row_seq == 0 and rows[8].sql_source == ""
    assert rows[0].sql_statement_root == "R" * 57
    assert any("not a valid integer" in w for w in rows[0].warnings)
