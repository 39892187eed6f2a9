"""Discovering the minimal sets of columns that identify a row.

Sets are tried by size, so a set is only confirmed if no part of it is unique.  One pass over the rows
estimates the distinct values of many sets by sketches, and sets far below the number of rows are
ruled out.  The others of one size are confirmed together: rows are counted by set and value, and a
set is unique if no value occurs twice.  That is tried on a small part of all values first, which
rules out most sets before all rows are shuffled for them.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Standard error of the sketches.  A set is ruled out at ten times that below the number of rows.
SKETCH_ERROR = 0.02
ENOUGH = 1 - 10 * SKETCH_ERROR
# Sets of several sizes share a pass if they are no more than this.
SETS_AT_ONCE = 300
# In tables of more rows than this, one in ``PARTS`` values is compared first.
FEW_ROWS, PARTS = 1_000_000, 16


def _value_of(columns: tuple[str, ...]) -> Column:
    """128 bits that tell the values of ``columns`` apart, NULLs and their places included."""
    parts = [part for c in columns for part in (F.col(c).isNull(), F.col(c))]
    return F.struct(F.xxhash64(*parts), F.xxhash64(F.lit(len(columns)), *reversed(parts)))


def _likely(rows: DataFrame, sets: list[tuple[str, ...]], n: int) -> set[tuple[str, ...]]:
    """The sets whose estimated number of distinct values comes near ``n``."""
    place = {c: i for i, c in enumerate(rows.columns)}
    hashes = F.array(*[F.xxhash64(F.col(c).isNull(), F.col(c)) for c in rows.columns])
    tried = F.array(*[F.array(*[F.lit(place[c]) for c in s]) for s in sets])
    by_set = rows.select(hashes.alias("h"), F.posexplode(tried).alias("i", "places"))
    value = F.xxhash64(F.transform("places", lambda i: F.get("h", i)))
    counts = by_set.groupBy("i").agg(F.approx_count_distinct(value, SKETCH_ERROR).alias("count")).collect()
    return {sets[r["i"]] for r in counts if r["count"] >= ENOUGH * n}


def _repeating(rows: DataFrame, sets: list[tuple[str, ...]], hashes: int, parts: int) -> set[tuple[str, ...]]:
    """The sets with a value that occurs twice, among one in ``parts`` of their values."""
    value = lambda s: _value_of(s).alias("v")
    by_set = rows.select(F.explode(F.array(*[F.struct(F.lit(i).alias("i"), value(s)) for i, s in enumerate(sets)])).alias("s"))
    values = by_set.select("s.i", "s.v.*").where(F.pmod("col1", F.lit(parts)) == 0)
    twice = values.groupBy("i", *["col1", "col2"][:hashes]).count().where("count > 1").select("i").distinct().collect()
    return {sets[r["i"]] for r in twice}


def _unique(rows: DataFrame, sets: list[tuple[str, ...]], n: int) -> list[tuple[str, ...]]:
    """The sets on which no two of the ``n`` distinct ``rows`` agree.

    In a large table most others repeat among a few of their values already, so only few sets are
    compared over all rows.  If no 64-bit hash repeats there, no value does; else 128 bits decide.
    """
    doubtful = [s for s in sets if len(s) < len(rows.columns)]  # whole rows are distinct
    if doubtful and n > FEW_ROWS:
        repeating = _repeating(rows, doubtful, 2, PARTS)
        sets, doubtful = ([s for s in x if s not in repeating] for x in (sets, doubtful))
        if doubtful:
            repeating = _repeating(rows, doubtful, 1, 1)
            doubtful = [s for s in doubtful if s in repeating]
    repeating = _repeating(rows, doubtful, 2, 1) if doubtful else set()
    return [s for s in sets if s not in repeating]


def minimal_keys(rows: DataFrame) -> DataFrame:
    """One row per minimal unique set of columns of ``rows``, whose rows must be distinct.

    NULL equals NULL, and text is compared exactly.  Returns ``key_columns`` (joined by ',' in the
    table's order), ``column_count`` and ``has_null`` (whether any of them holds a NULL).  A table
    of at most one row is identified by each of its columns.
    """
    columns = rows.columns
    n, *nulls = rows.agg(F.count(F.lit(1)), *[F.coalesce(F.bool_or(F.col(c).isNull()), F.lit(False)) for c in columns]).first()
    has_null, found, likely, estimated = dict(zip(columns, nulls)), [], set(), 0
    if n <= 1:
        found = [(c,) for c in columns]
    for size in range(1, len(columns) + 1):
        is_open = lambda s: not any(set(key) <= set(s) for key in found)
        if size > estimated:
            sets = list(filter(is_open, combinations(columns, size)))
            if not sets:
                break
            # The single columns go first, as most tables have a key among them.
            while 1 < (estimated := max(estimated + 1, size)) < len(columns):
                more = list(filter(is_open, combinations(columns, estimated + 1)))
                if len(sets) + len(more) > SETS_AT_ONCE:
                    break
                sets += more
            likely |= _likely(rows, sets, n)
        if sure := [s for s in combinations(columns, size) if s in likely and is_open(s)]:
            found += _unique(rows, sure, n)
    return rows.sparkSession.createDataFrame([(",".join(s), len(s), any(has_null[c] for c in s)) for s in found],
                                             "key_columns string, column_count int, has_null boolean")


def keys_of_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """``minimal_keys`` of several tables, under ``table_name``."""
    return reduce(DataFrame.unionByName, [minimal_keys(df).select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()])
