"""Removing multi-line passages that repeat anywhere in a corpus.

A rolling hash over each run of ``least_lines`` lines stands for the passage that begins there,
and a line that is long enough to be a passage by itself has one of its own.  These hashes are
grouped over the whole corpus, and every passage stays only where it stands first: in the document
with the smallest id.  All lines of a longer passage are covered by the runs inside it, so it
goes completely, wherever it stands and whatever surrounds it.  No line goes that its document is the
first to hold together with a neighbour if another document repeats the two, so every
repeated run of ``least_lines`` lines stays whole somewhere.

Neighbouring lines with few letters, such as closing braces or short imports, are alike in texts
that have nothing else in common.  They only go as part of a stretch with ``least_letters`` letters.

Everything here is a DataFrame expression; a text never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# So many of the most frequent passages are looked up without a shuffle; any other has at most this fraction of all rows.
COMMON = 1000


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _passages(text: Column, least_lines: int, least_chars: int) -> Column:
    """The passages of a text: two hashes, the first line ``at``, the number of ``lines``, and two flags.

    ``leading`` marks a passage's first occurrence in the text, ``again`` one that an earlier occurrence does not overlap.
    """
    def of(lines: Column) -> Column:
        def passage(at: Column, n: int) -> Column:
            return let(F.slice(lines, at + 1, n), lambda run: F.when(F.length(F.array_join(run, "")) > 0, F.struct(
                F.xxhash64(run).alias("hash"), F.xxhash64(F.lit(1), run).alias("check"), at.alias("at"), F.lit(n).alias("lines"))))

        places = F.sequence(F.lit(0), F.size(lines) - 1)
        runs = F.transform(F.filter(places, lambda at: at <= F.size(lines) - least_lines), lambda at: passage(at, least_lines))
        long = F.transform(F.filter(places, lambda at: F.length(F.get(lines, at)) >= least_chars), lambda at: passage(at, 1))
        return F.sort_array(F.array_compact(F.concat(runs, long)))

    def marked(found: Column) -> Column:
        def flags(p: Column, i: Column) -> list[Column]:
            # Equal passages are neighbours, in the order of their places.
            same = [F.when((e["hash"] == p["hash"]) & (e["check"] == p["check"]), p["at"] - e["at"])
                    for e in (F.get(found, i - k) for k in range(1, least_lines + 1))]
            return [same[0].isNull().alias("leading"), F.coalesce(F.greatest(*same, F.lit(0)) >= p["lines"], F.lit(False)).alias("again")]

        return F.transform(found, lambda p, i: F.struct(*[p[c].alias(c) for c in ("hash", "check", "at", "lines")], *flags(p, i)))

    return let(let(F.split(text, "\n", -1), of), marked)


def _first_holders(passages: DataFrame, repeated: DataFrame) -> DataFrame:
    """``passages`` with the ``first`` document that holds each, null unless it repeats.

    The rows of a very common passage are spread over all tasks of the second join by their ids.
    """
    common = repeated.orderBy(F.desc("n"), "hash").limit(COMMON).select("hash", F.col("first").alias("_common"))
    marked = passages.join(F.broadcast(common), "hash", "left")
    dealt = marked.withColumn("_at", F.when(F.col("_common").isNull(), F.col("hash")).otherwise(F.xxhash64("id", "hash")))
    found = dealt.join(repeated.select(F.col("hash").alias("_at"), "first"), "_at", "left")
    return found.select(*passages.columns, F.coalesce("_common", "first").alias("first"))


def drop_repeated_passages(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_lines: int = 2,
                           least_chars: int = 250, least_letters: int = 100, count_col: str = "removed_chunks") -> DataFrame:
    """Remove passages that occur in a document of smaller id, or earlier in the same one.

    A passage is any run of ``least_lines`` lines or more, or a single line of ``least_chars``
    characters; stretches of removed lines have ``least_letters`` letters and digits or more.
    Returns all columns of ``df`` with the shortened text, and ``count_col``, the number of
    places where lines were taken out (it replaces a column of that name).  Null texts stay null, a
    text without lasting lines becomes empty, and ids must be unique: rows with a null id are left
    as they are, and rows that share one keep what they have in common.
    """
    # Rows that share an id are told apart by their text.
    own = F.xxhash64(text_col)
    texts = df.select(F.col(id_col).alias("id"), own.alias("own"), F.col(text_col).alias("text")).filter("id is not null and text is not null")
    passages = texts.select("id", "own", F.inline(_passages(F.col("text"), least_lines, least_chars)))
    # A hash that two different passages share removes neither.
    repeated = (passages.groupBy("hash", "check").agg(F.min("id").alias("first"), F.count("*").alias("n"))
                .groupBy("hash").agg(F.count("*").alias("passages"), F.min("first").alias("first"), F.sum("n").alias("n"))
                .filter("passages = 1 and n > 1").select("hash", "first", "n"))
    place = F.struct("at", "lines")
    found = _first_holders(passages.drop("check"), repeated).withColumn("gone", F.expr("again or id <> first"))
    gone = (found.filter("gone or leading and id = first").groupBy(F.col("id").alias("_id"), F.col("own").alias("_own"))
            .agg(F.collect_set(F.when(F.col("gone"), place)).alias("_gone"), F.collect_set(F.when(~F.col("gone"), place)).alias("_first"))
            .filter(F.size("_gone") > 0))

    def lines_of(places: str) -> Column:
        return F.flatten(F.transform(places, lambda p: F.sequence(p["at"], p["at"] + p["lines"] - 1)))

    def result(lines: Column) -> Column:
        def letters(start: Column, end: Column) -> Column:
            return F.length(F.regexp_replace(F.array_join(F.slice(lines, start + 1, end - start + 1), ""), r"[^\p{L}\p{N}]", ""))

        def stretches(r: Column) -> Column:
            ends = F.arrays_zip(F.array_except(r, F.transform(r, lambda i: i + 1)).alias("start"), F.array_except(r, F.transform(r, lambda i: i - 1)).alias("end"))
            return F.filter(ends, lambda s: letters(s["start"], s["end"]) >= least_letters)

        def without(taken: Column) -> Column:
            out = F.flatten(F.transform(taken, lambda s: F.sequence(s["start"], s["end"])))
            left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), out)
            return F.struct(F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n").alias("text"), F.size(taken).alias("removed"))

        return let(let(F.array_sort(F.array_except(lines_of("_gone"), lines_of("_first"))), stretches), without)

    joined = df.join(gone, (df[id_col] == gone["_id"]) & (own == gone["_own"]), "left")
    done = joined.withColumn("_done", F.when(F.col("_gone").isNotNull(), let(F.split(F.col(text_col), "\n", -1), result)))
    text = F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(F.col("_done.text"))
    return done.select(*[text.alias(c) if c == text_col else F.col(c) for c in df.columns if c != count_col],
                       F.coalesce("_done.removed", F.lit(0)).alias(count_col))


def deduplicated_documents(df: DataFrame) -> DataFrame:
    """``doc_id``, the remaining ``text`` and the number of places where passages were removed, for every document."""
    return drop_repeated_passages(df).select("doc_id", "text", "removed_chunks")
