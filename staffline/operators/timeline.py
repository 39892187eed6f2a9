"""Merging period histories into one timeline per key.

A period covers the days ``from_date <= day < to_date``.  Histories may overlap, so on each day
one row of each history is in force: the one that started last.  Rows are gathered per key, and the
row in force is looked up once at each day where any period starts or ends.

A key with very many rows is cut into eras of ``ERA_DAYS`` days, so that its rows spread over tasks
and a lookup only sees the rows of its era.  Runs that an era's border cuts are joined again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffline.session import shared_dir

ERA_DAYS = 128
# Keys with more distinct periods than this are cut into eras.
BUSY = 1000
# As many busy keys are broadcast at most, some megabytes; more are joined by a shuffle.
BROADCAST_KEYS = 100_000


@dataclass(frozen=True)
class History:
    """A table of periods with the value that they set.

    Of rows that start on one day the smallest value counts, or the greatest if ``greatest``; NULL
    comes last.
    """

    rows: DataFrame
    value: str
    greatest: bool = False


def _distinct_periods(history: History, key: str) -> DataFrame:
    """One row per key and period with its value, aggregated before any shuffle."""
    best = (F.max if history.greatest else F.min)(history.value)
    return (history.rows.where(F.col("from_date") < F.col("to_date"))
            .groupBy(key, F.unix_date("from_date").alias("start"), F.unix_date("to_date").alias("stop"))
            .agg(best.alias(history.value)))


def _in_force(periods: str, value: str, day: Column) -> Column:
    """The value of the first of the sorted ``periods`` that covers ``day``."""
    covering = F.filter(periods, lambda p: (-p["since"] <= day) & (p["stop"] > day))
    return F.get(covering, F.lit(0))[value]


def merged_timeline(histories: list[History], key: str, busy: int = BUSY) -> DataFrame:
    """Per key, the longest runs of days on which every history's value stays the same.

    Returns ``key``, ``from_date``, ``to_date`` (the day after the run) and the histories' values.
    Days on which no history has a value belong to no run; NULL counts as a value next to another
    history's.  Rows without an end, or that end before they start, cover nothing.
    """
    values = [h.value for h in histories]
    periods = None
    for i, h in enumerate(histories):
        part = _distinct_periods(h, key).select(
            key, "start", "stop", F.lit(i).alias("history"),
            *[(F.col(v) if v == h.value else F.lit(None).cast(o.rows.schema[v].dataType)).alias(v)
              for v, o in zip(values, histories)])
        periods = part if periods is None else periods.unionByName(part)
    # The last start bounds a busy key's eras.
    shared_dir(periods.sparkSession)
    eras = (periods.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.max("start").alias("last_start"))
            .where(F.col("n") > busy).select(key, F.floor(F.col("last_start") / ERA_DAYS).alias("last_era"))).checkpoint()
    if eras.count() <= BROADCAST_KEYS:
        eras = F.broadcast(eras)  # so the rows of a busy key stay where they are until they have their eras
    era = lambda day: F.least(F.floor(day / ERA_DAYS), F.col("last_era"))
    placed = periods.join(eras, key, "left").withColumn("era", F.explode(
        F.when(F.col("last_era").isNull(), F.array(F.lit(0).cast("long")))
         .otherwise(F.sequence(era(F.col("start")), era(F.col("stop") - 1)))))
    whole = F.col("last_era").isNull()
    low = F.when(whole, F.col("start")).otherwise(F.greatest("start", F.col("era") * ERA_DAYS)).cast("int")
    high = F.when(whole | (F.col("era") == F.col("last_era")), F.col("stop")).otherwise(
        F.least("stop", (F.col("era") + 1) * ERA_DAYS)).cast("int")

    def latest_first(i: int, h: History) -> Column:
        v = F.col(h.value)
        order = [(-F.col("start")).alias("since"), v.isNull().alias("none"), *([(-v).alias("down")] if h.greatest else [])]
        return F.sort_array(F.collect_list(F.when(F.col("history") == i, F.struct(*order, v.alias(h.value), "stop"))))

    gathered = placed.groupBy(key, "era").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.array(low, high))))).alias("days"),
        *[latest_first(i, h).alias(f"_{h.value}") for i, h in enumerate(histories)])
    steps = gathered.select(key, F.explode(F.transform("days", lambda day, i: F.struct(
        day.alias("start"), F.get(F.col("days"), i + 1).alias("stop"),
        *[_in_force(f"_{v}", v, day).alias(v) for v in values]))).alias("s")).select(key, "s.*")
    some = F.coalesce(*[F.col(v).cast("string") for v in values]).isNotNull()
    steps = steps.where(some & F.col("stop").isNotNull())
    # A run begins where the step before ends earlier or has other values.
    in_order = Window.partitionBy(key).orderBy("start")
    same = F.lag("stop").over(in_order) == F.col("start")
    for v in values:
        same = same & F.lag(v).over(in_order).eqNullSafe(F.col(v))
    marked = steps.withColumn("_new", ~F.coalesce(same, F.lit(False))).withColumn("_before", F.lag("stop").over(in_order)).withColumn(
        "_last", F.max("stop").over(Window.partitionBy(key)))
    runs = marked.where("_new").withColumn("_end", F.coalesce(F.lead("_before").over(in_order), F.col("_last")))
    return runs.select(key, F.date_from_unix_date("start").alias("from_date"),
                       F.date_from_unix_date("_end").alias("to_date"), *values)


def in_force_on(events: DataFrame, timeline: DataFrame, key: str, day: str, values: list[str]) -> DataFrame:
    """Add to each event the ``values`` of its key's timeline on its ``day``, NULL outside of all periods.

    ``timeline`` holds at most one period per key and day, as ``merged_timeline`` returns it.  Periods
    and events are put in order of time and each event takes the last period that has begun, so no
    event meets the other periods of its key.  The events' other columns must not be named like
    ``values``.
    """
    others = [c for c in events.columns if c not in (key, day)]
    begun = timeline.select(key, F.col("from_date").alias(day), F.lit(0).alias("_event"),
                            F.struct(*values, "to_date").alias("_period"), F.lit(None).cast(_struct_of(events, others)).alias("_rest"))
    asked = events.select(key, day, F.lit(1).alias("_event"), F.lit(None).cast(begun.schema["_period"].dataType).alias("_period"),
                          F.struct(*others).alias("_rest"))
    so_far = Window.partitionBy(key).orderBy(day, "_event").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = begun.unionByName(asked).withColumn("_period", F.last("_period", ignorenulls=True).over(so_far)).where("_event = 1")
    return found.select(key, day, "_rest.*", *[F.when(F.col("_period.to_date") > F.col(day), F.col(f"_period.{v}")).alias(v) for v in values])


def _struct_of(df: DataFrame, columns: list[str]) -> T.StructType:
    return T.StructType([df.schema[c] for c in columns])
