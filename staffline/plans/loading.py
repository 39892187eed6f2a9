"""Statement-file loading jobs: batch, incremental deliveries and the
source database's lenient mode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffline.operators.quality import assert_keys_unique
from staffline.session import shared_dir
from staffline.sources.sinks import materialize
from staffline.sources.statements import (
    COLUMNS, STATEMENT_SCHEMA, StatementLoad, classify_lines, first_per_key, keyed_load)
from staffline.sources.versions import TableVersions, replace_keys, with_keys


def load_and_store(lines: DataFrame, table_path: str, rejects_path: str) -> StatementLoad:
    """Load statement lines, replace the statement and rejects tables, return both read back.

    The classified lines are checkpointed once, so the two tables are written
    from the same parse without reading and parsing the lines twice.
    """
    shared_dir(lines.sparkSession)
    classified = classify_lines(lines).checkpoint(eager=True)
    keyed = keyed_load(classified)
    accepted = materialize(keyed.accepted.select(*COLUMNS), table_path)
    rejects = materialize(keyed.rejects, rejects_path)
    assert_keys_unique(accepted, ["key_primary", "xls_row_seq"], "statements")
    return StatementLoad(accepted, rejects)


REJECTS = T.StructType().add("line_id", "long").add("file_name", "string").add("line_no", "integer").add("reason", "string")
LINES = T.StructType([*REJECTS.fields, *[T.StructField(f.name, f.dataType) for f in STATEMENT_SCHEMA.fields]])


class StatementStore:
    """A statement table and its rejects, fed by successive deliveries of statement lines.

    Lines are known by file name and line number, so a file may come in several deliveries, late
    or repeatedly.  Of a repeated key, the first record in (file_name, line_no) order is kept, as if
    all lines had been loaded at once.  ``lines`` holds every line's values for that, with the reason
    why it is no record of the table; a delivery decides again only on lines that share a key with it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.tables = TableVersions(spark, root, {
            "lines": LINES, "statements": STATEMENT_SCHEMA, "rejects": REJECTS})

    def table(self) -> DataFrame:
        return self.tables.read("statements")

    def rejects(self) -> DataFrame:
        return self.tables.read("rejects")

    def apply(self, lines: DataFrame) -> bool:
        """Load one delivery of statement lines; return whether it held any new one."""
        tables = self.tables
        shared_dir(tables.spark)
        stored = tables.read("lines")
        new = with_keys(classify_lines(lines), stored.select("file_name", "line_no"), "left_anti").checkpoint()
        if new.isEmpty():
            return False
        valid = new.where("reason IS NULL")
        keys = valid.select("key_primary").distinct()
        known = stored.where("reason IS NULL OR reason IN ('duplicate_key', 'duplicate_seq')")
        same_key = with_keys(known, keys).unionByName(valid)
        # A record that loses its key gives way to the next one with its sequence number.
        numbers = same_key.select("xls_row_seq").distinct()
        first = with_keys(known.where("reason IS NULL OR reason = 'duplicate_seq'"), keys, "left_anti")
        open_again = same_key.unionByName(with_keys(first, numbers)).drop("reason").checkpoint()
        decided = first_per_key(open_again)
        rows = (decided.accepted.withColumn("reason", F.lit(None).cast("string")).unionByName(decided.rejects)
                .unionByName(new.where("reason IS NOT NULL")))
        version = tables.begin()
        done = tables.write(version, "lines", replace_keys(stored, open_again.select("line_id"), rows))
        tables.write(version, "statements", done.where("reason IS NULL"))
        tables.write(version, "rejects", done.where("reason IS NOT NULL"))
        return True
