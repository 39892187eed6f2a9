"""Parsing and validating tab-delimited statement files.

The files follow the classic bulk-load text format: one record per line,
fields separated by tabs, backslash escapes (``\\t``, ``\\n``, ``\\r``,
``\\0``, ``\\\\``, and a backslash before any other character standing for
that character), ``\\N`` alone meaning NULL, and one header line per file.
The input is the table of physical lines (``line_id``, ``file_name``,
``line_no``, ``line``), so the work is spread over executors by line; no file
ever has to be read by one task.

Everything is built from Spark's built-in functions: splitting, a single-pass
escape decoder (``regexp_extract_all`` into escape tokens, ``transform``,
``array_join``), ``try_cast`` and ``try_make_timestamp_ntz`` for typing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffline.session import shared_dir

# The statement table: (name, type, nullable, text limit in characters).
FIELDS = (
    ("key_primary", "int", False, None),
    ("key_second_01", "string", True, 50),
    ("key_second_02", "string", True, 50),
    ("xls_row_seq", "int", False, None),
    ("sql_statement", "string", False, 320),
    ("sql_source", "string", False, 50),
    ("chapter", "int", False, None),
    ("sql_statement_root", "string", False, 57),
    ("input_src", "string", False, 50),
    ("input_src_dttm", "timestamp_ntz", False, None),
)

COLUMNS = [f[0] for f in FIELDS]

STATEMENT_SCHEMA = T.StructType([
    T.StructField(name, {"int": T.IntegerType(), "string": T.StringType(),
                         "timestamp_ntz": T.TimestampNTZType()}[kind], nullable)
    for name, kind, nullable, _ in FIELDS])

# Reasons a data line is not loaded, in the order they are checked.
REASONS = ("continued", "field_count", "null_required", "bad_number", "bad_datetime",
           "too_long", "duplicate_key", "duplicate_seq")

_NULL_MARK = "\\N"
_INT_PATTERN = r"^-?[0-9]+\z"
_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Escape tokens: a backslash with the character after it, a lone trailing
# backslash, or a run of ordinary characters.
_TOKEN_PATTERN = r"(?s)(\\.|\\\z|[^\\]+)"
_ESCAPES = {"\\t": "\t", "\\n": "\n", "\\r": "\r", "\\0": "\u0000"}


def decode_escapes(raw: Column) -> Column:
    """Decode backslash escapes in one left-to-right pass.

    ``\\\\n`` therefore stays a backslash followed by 'n'.  Fields without a
    backslash skip the decoder.
    """
    def one(token: Column) -> Column:
        out = None
        for esc, char in _ESCAPES.items():
            cond = token == F.lit(esc)
            out = F.when(cond, F.lit(char)) if out is None else out.when(cond, F.lit(char))
        escaped = (F.length(token) == 2) & (F.substring(token, 1, 1) == F.lit("\\"))
        return out.when(escaped, F.substring(token, 2, 1)).otherwise(token)

    tokens = F.regexp_extract_all(raw, F.lit(_TOKEN_PATTERN), 1)
    decoded = F.array_join(F.transform(tokens, one), "")
    return F.when(F.instr(raw, "\\") == 0, raw).otherwise(decoded)


def _datetime(text: Column) -> Column:
    def part(start: int, width: int) -> Column:
        return F.substring(text, start, width).cast("int")

    return F.when(text.rlike(_DATETIME_PATTERN) & (part(18, 2) < 60),
                  F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2),
                                           part(12, 2), part(15, 2), part(18, 2)))


def read_statement_files(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all text files in ``folder`` with their file name and line number.

    Only a newline ends a line.  Large files are read in several blocks, each by a task of
    its own; a line's number is its place in its block plus the lines of the blocks before.
    ``line_id`` is unique within one read.
    """
    lines = (spark.read.option("lineSep", "\n").text(folder)
             .select(F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("_start"),
                     F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line")))
    blocks = lines.groupBy("file_name", "_start").agg(F.min("line_id").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    return lines.join(blocks, ["file_name", "_start"]).select(
        "line_id", "file_name", (F.col("_before") + F.col("line_id") - F.col("_first") + 1).cast("int").alias("line_no"), "line")


def split_fields(lines: DataFrame) -> DataFrame:
    """Every data line split by position into the ten fields, decoded, as text.

    The header (line 1 of each file) is skipped and one trailing carriage
    return dropped.  ``\\N`` gives NULL; missing fields are NULL and extra
    fields are ignored; ``field_count`` tells how many there were.
    """
    body = F.regexp_replace(F.col("line"), "\r\\z", "")
    parts = F.split(body, "\t", -1)
    df = lines.where(F.col("line_no") > 1).select("line_id", "file_name", "line_no", parts.alias("_p"))
    fields = []
    for i, name in enumerate(COLUMNS):
        raw = F.get(F.col("_p"), i)
        fields.append(F.when(raw != F.lit(_NULL_MARK), decode_escapes(raw)).alias(name))
    return df.select("line_id", "file_name", "line_no", F.size("_p").alias("field_count"), *fields)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every data line (``line_no > 1``) with its typed fields and the first
    format reason it fails (NULL when the record is valid).

    Output: ``line_id``, ``file_name``, ``line_no``, the ten typed columns and
    ``reason``.  Key uniqueness is judged separately (``first_per_key``).
    """
    body = F.regexp_replace(F.col("line"), "\r\\z", "")
    trailing = F.length(F.regexp_extract(body, r"(\\*)\z", 1))
    parts = F.split(body, "\t", -1)
    df = lines.where(F.col("line_no") > 1).select(
        "line_id", "file_name", "line_no",
        (trailing % 2 == 1).alias("_continued"),
        parts.alias("_parts"))
    # Stage 1: decode every field once into its own column; the checks below
    # read those columns instead of repeating the decoder.
    raw = {name: F.get(F.col("_parts"), i) for i, name in enumerate(COLUMNS)}
    df = df.select("line_id", "file_name", "line_no", "_continued",
                   F.size("_parts").alias("_nparts"),
                   *[(raw[name] == F.lit(_NULL_MARK)).alias(f"_null_{name}") for name in COLUMNS],
                   *[F.when(raw[name] != F.lit(_NULL_MARK), decode_escapes(raw[name])).alias(f"_text_{name}")
                     for name in COLUMNS])
    is_null = {name: F.col(f"_null_{name}") for name in COLUMNS}
    text = {name: F.col(f"_text_{name}") for name in COLUMNS}

    typed = {}
    for name, kind, _, _ in FIELDS:
        if kind == "int":
            typed[name] = F.when(text[name].rlike(_INT_PATTERN), text[name].try_cast("int"))
        elif kind == "timestamp_ntz":
            typed[name] = _datetime(text[name])
        else:
            typed[name] = text[name]

    required_null = F.lit(False)
    for name, _, nullable, _ in FIELDS:
        if not nullable:
            required_null = required_null | is_null[name]
    bad_number = F.lit(False)
    for name, kind, _, _ in FIELDS:
        if kind == "int":
            bad_number = bad_number | typed[name].isNull()
    too_long = F.lit(False)
    for name, _, _, limit in FIELDS:
        if limit is not None:
            too_long = too_long | F.coalesce(F.char_length(text[name]) > limit, F.lit(False))

    reason = (F.when(F.col("_continued"), F.lit("continued"))
               .when(F.col("_nparts") != len(FIELDS), F.lit("field_count"))
               .when(required_null, F.lit("null_required"))
               .when(bad_number, F.lit("bad_number"))
               .when(typed["input_src_dttm"].isNull(), F.lit("bad_datetime"))
               .when(too_long, F.lit("too_long")))
    return df.select("line_id", "file_name", "line_no",
                     *[typed[name].cast(kind).alias(name) for name, kind, _, _ in FIELDS],
                     reason.alias("reason"))


def first_record(df: DataFrame, key: str) -> DataFrame:
    """The earliest row per ``key`` in (file_name, line_no) order, as one aggregate."""
    cols = [c for c in df.columns if c not in ("file_name", "line_no")]
    best = F.min(F.struct("file_name", "line_no", *cols)).alias("_b")
    return df.groupBy(key).agg(best).select(*[F.col(f"_b.{c}").alias(c) for c in df.columns])


@dataclass(frozen=True)
class StatementLoad:
    """Result of a load: the accepted records and the rejected lines."""

    accepted: DataFrame
    rejects: DataFrame


def first_per_key(valid: DataFrame) -> StatementLoad:
    """Keep the first valid record per ``key_primary``, then the first per ``xls_row_seq``.

    Both steps are partial aggregates of ``min(struct(file_name, line_no, ...))``,
    so a key repeated on a third of all lines costs no more than a unique one.
    The rejects keep their values, with the reason.
    """
    by_key = first_record(valid, "key_primary")
    by_seq = first_record(by_key, "xls_row_seq")
    dup_key = valid.join(by_key.select("line_id"), "line_id", "left_anti").withColumn(
        "reason", F.lit("duplicate_key"))
    dup_seq = by_key.join(by_seq.select("line_id"), "line_id", "left_anti").withColumn(
        "reason", F.lit("duplicate_seq"))
    return StatementLoad(by_seq, dup_key.unionByName(dup_seq))


def load_statements(lines: DataFrame) -> StatementLoad:
    """Parse, type and validate statement lines; keep the first record per key.

    Accepted records plus rejected lines number exactly the non-header lines.
    """
    return keyed_load(classify_lines(lines))


def keyed_load(classified: DataFrame) -> StatementLoad:
    """Accepted records and all rejected lines of ``classify_lines``' result."""
    valid = classified.where(F.col("reason").isNull()).drop("reason")
    keyed = first_per_key(valid)
    format_rejects = classified.where(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "reason")
    return StatementLoad(keyed.accepted, format_rejects.unionByName(keyed.rejects.select(format_rejects.columns)))


# -- the source database's lenient load -------------------------------------------

_INT_MIN, _INT_MAX = -2**31, 2**31 - 1


def _join_continued(lines: DataFrame) -> DataFrame:
    """One row per record: lines ending in an odd number of backslashes continue
    on the next line of the same file, joined by the newline they escape.

    Each line learns whether its predecessor continues from a join on
    (file_name, line_no - 1), which spreads any file over all tasks.  Only the
    continuation lines then look for the first line of their record, by
    pointer jumping (each step follows a pointer twice as far), so a chain of
    L lines takes about log2(L) small steps.  The pieces of a record are then
    gathered per record.
    """
    shared_dir(lines.sparkSession)
    body = F.regexp_replace(F.col("line"), "\r\\z", "")
    continued = F.length(F.regexp_extract(body, r"(\\*)\z", 1)) % 2 == 1
    df = lines.where(F.col("line_no") > 1).select(
        "line_id", "file_name", "line_no", body.alias("body"), continued.alias("_cont"))
    prev = df.select("file_name", (F.col("line_no") + 1).alias("line_no"), F.col("_cont").alias("_prev"))
    tagged = df.join(prev, ["file_name", "line_no"], "left").withColumn(
        "_prev", F.coalesce(F.col("_prev"), F.lit(False)))

    # Continuation lines point at their predecessor, then jump until the
    # pointer reaches a line that is not itself a continuation.
    ptr = tagged.where(F.col("_prev")).select(
        "file_name", "line_no", (F.col("line_no") - 1).alias("_ptr")).checkpoint(eager=True)
    while True:
        nxt = ptr.select("file_name", F.col("line_no").alias("_ptr"), F.col("_ptr").alias("_next"))
        step = ptr.join(nxt, ["file_name", "_ptr"], "left")
        moved = step.where(F.col("_next").isNotNull()).limit(1).count()
        ptr = step.select("file_name", "line_no",
                          F.coalesce(F.col("_next"), F.col("_ptr")).alias("_ptr")).checkpoint(eager=True)
        if not moved:
            break
    starts = tagged.join(ptr, ["file_name", "line_no"], "left").withColumn(
        "_record", F.coalesce(F.col("_ptr"), F.col("line_no")))
    pieces = starts.groupBy("file_name", "_record").agg(
        F.min("line_id").alias("line_id"),
        F.count(F.lit(1)).alias("lines"),
        F.array_sort(F.collect_list(F.struct("line_no", "body"))).alias("_parts"))
    text = F.array_join(F.transform("_parts", lambda p: p["body"]), "\n")
    return pieces.select("line_id", "file_name", F.col("_record").alias("line_no"), "lines",
                         text.alias("record"))


def _lenient_int(text: Column) -> tuple[Column, Column]:
    digits = F.regexp_extract(F.coalesce(text, F.lit("")), r"^\s*([-+]?[0-9]+)", 1)
    wide = F.when(digits != "", digits.try_cast("decimal(38,0)"))
    sign_neg = F.startswith(digits, F.lit("-"))
    clamped = (F.when(digits == "", F.lit(0))
                .when(wide.isNull(), F.when(sign_neg, F.lit(_INT_MIN)).otherwise(F.lit(_INT_MAX)))
                .when(wide < _INT_MIN, F.lit(_INT_MIN))
                .when(wide > _INT_MAX, F.lit(_INT_MAX))
                .otherwise(wide).cast("int"))
    clean = F.coalesce(text.rlike(r"^-?[0-9]+\z") & wide.between(_INT_MIN, _INT_MAX), F.lit(False))
    return clamped, clean


def load_compatible(lines: DataFrame) -> DataFrame:
    """Load statement lines the way the source database's bulk loader does by default.

    Instead of rejecting records it coerces them and says so: continued lines
    are joined; missing fields take the column default and extra fields are
    dropped; ``\\N`` in a required column becomes its default; numbers take
    their leading digits (0 if none) clamped to 32 bits; an invalid datetime
    becomes NULL (the loader's zero date); text is cut to its limit.  The
    first record per ``key_primary`` and then per ``xls_row_seq`` is kept, as
    with the strict load.  Each row lists its ``warnings``.
    """
    records = _join_continued(lines)
    parts = F.split(F.col("record"), "\t", -1)
    df = records.select("line_id", "file_name", "line_no", "lines", parts.alias("_parts"))
    out, warnings = {}, [
        F.when(F.size("_parts") < len(FIELDS), F.lit("fewer fields than columns; missing ones set to default")),
        F.when(F.size("_parts") > len(FIELDS), F.lit("more fields than columns; extra ones ignored")),
        F.when(F.col("lines") > 1, F.lit("record continued over several lines")),
    ]
    for i, (name, kind, nullable, limit) in enumerate(FIELDS):
        raw = F.get(F.col("_parts"), i)
        is_null = raw == F.lit(_NULL_MARK)
        text = F.when(raw.isNotNull() & ~is_null, decode_escapes(raw))
        if not nullable:
            warnings.append(F.when(is_null, F.lit(f"{name}: NULL in a required column, set to default")))
        if kind == "int":
            value, clean = _lenient_int(text)
            value = F.when(is_null & F.lit(nullable), F.lit(None)).otherwise(value)
            warnings.append(F.when(raw.isNotNull() & ~is_null & ~clean, F.lit(f"{name}: not a valid integer, coerced")))
        elif kind == "timestamp_ntz":
            value = _datetime(F.coalesce(text, F.lit("")))
            warnings.append(F.when(raw.isNotNull() & ~is_null & value.isNull(),
                                   F.lit(f"{name}: invalid datetime, set to NULL")))
        else:
            full = text if nullable else F.coalesce(text, F.lit(""))
            value = F.substring(full, 1, limit) if limit else full
            warnings.append(F.when(F.char_length(full) > limit, F.lit(f"{name}: text cut to {limit} characters")))
        out[name] = value.cast(kind)
    typed = df.select("line_id", "file_name", "line_no",
                      *[out[name].alias(name) for name in COLUMNS],
                      F.filter(F.array(*warnings), lambda w: w.isNotNull()).alias("warnings"))
    kept = first_record(first_record(typed, "key_primary"), "xls_row_seq")
    return kept.select(*COLUMNS, "warnings")
