"""A plain-Python statement loader, line by line, as an independent reference
for the Spark loader in the tests."""

from __future__ import annotations

import datetime as dt
import re

import pyarrow.parquet as pq

LIMITS = {"key_second_01": 50, "key_second_02": 50, "sql_statement": 320, "sql_source": 50,
          "sql_statement_root": 57, "input_src": 50}
NAMES = ["key_primary", "key_second_01", "key_second_02", "xls_row_seq", "sql_statement",
         "sql_source", "chapter", "sql_statement_root", "input_src", "input_src_dttm"]
INTS = {"key_primary", "xls_row_seq", "chapter"}
NULLABLE = {"key_second_01", "key_second_02"}


def decode(raw: str) -> str:
    out, i = [], 0
    while i < len(raw):
        c = raw[i]
        if c == "\\" and i + 1 < len(raw):
            n = raw[i + 1]
            out.append({"t": "\t", "n": "\n", "r": "\r", "0": "\0"}.get(n, n))
            i += 2
        else:
            out.append(c)
            i += 1
    return "".join(out)


def parse_int(s: str):
    if not re.fullmatch(r"-?[0-9]+", s):
        return None
    v = int(s)
    return v if -2**31 <= v < 2**31 else None


def parse_dttm(s: str):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", s):
        return None
    try:
        return dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def classify(line: str):
    """(record, None) for a valid line, else (None, reason)."""
    if line.endswith("\r"):
        line = line[:-1]
    trailing = len(line) - len(line.rstrip("\\"))
    if trailing % 2 == 1:
        return None, "continued"
    parts = line.split("\t")
    if len(parts) != 10:
        return None, "field_count"
    raw = dict(zip(NAMES, parts))
    if any(raw[n] == "\\N" for n in NAMES if n not in NULLABLE):
        return None, "null_required"
    val = {n: (None if raw[n] == "\\N" else decode(raw[n])) for n in NAMES}
    for n in INTS:
        val[n] = parse_int(val[n])
        if val[n] is None:
            return None, "bad_number"
    val["input_src_dttm"] = parse_dttm(val["input_src_dttm"])
    if val["input_src_dttm"] is None:
        return None, "bad_datetime"
    if any(val[n] is not None and len(val[n]) > lim for n, lim in LIMITS.items()):
        return None, "too_long"
    return val, None


def load(lines):
    """``lines`` are (line_id, file_name, line_no, line); returns (accepted, rejects)."""
    accepted, rejects, keys, seqs = [], [], set(), set()
    for line_id, file_name, line_no, line in sorted(lines, key=lambda r: (r[1], r[2])):
        if line_no <= 1:
            continue
        rec, reason = classify(line)
        if rec is not None:
            if rec["key_primary"] in keys:
                reason = "duplicate_key"
            else:
                keys.add(rec["key_primary"])
                if rec["xls_row_seq"] in seqs:
                    reason = "duplicate_seq"
                else:
                    seqs.add(rec["xls_row_seq"])
                    accepted.append(tuple(rec[n] for n in NAMES))
        if reason is not None:
            rejects.append((line_id, file_name, line_no, reason))
    return accepted, rejects


def load_file(path: str):
    t = pq.read_table(path).to_pylist()
    return load([(r["line_id"], r["file_name"], r["line_no"], r["line"]) for r in t])
