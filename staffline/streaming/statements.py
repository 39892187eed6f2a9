"""Loading statement files continuously as they land in a folder.

Each micro-batch of lines is one delivery of ``StatementStore.apply``: typed
and validated like the batch load, with first-wins keys judged against all
lines loaded before.  The stream's checkpoint names the files of each batch and
the store knows its lines, so a restart loses and repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffline.plans.loading import StatementStore
from staffline.sources.tables import STATEMENT_LINES
from staffline.streaming.snapshots import file_stream, run_stream


def statement_stream(spark: SparkSession, landing: str, store_root: str, checkpoint: str,
                     files_per_batch: int = 1) -> StatementStore:
    """Load every statement-line file in ``landing`` (oldest first) into the store at ``store_root``."""
    store = StatementStore(spark, store_root)
    run_stream(spark, file_stream(spark, landing, STATEMENT_LINES, files_per_batch),
               lambda batch, _id: store.apply(batch), checkpoint)
    return store
