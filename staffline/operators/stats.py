"""Exact statistics for any grouping: count, mean, positional median, sample stddev.

The median is the mean of the values at 1-based positions ``floor((n+1)/2)``
and ``floor(n/2)+1`` among the ``n`` non-NULL values in ascending order.

``F.median`` would hold every value of a group in one task.  The exact median
here needs no such buffer, and no task ever sees more than a bounded slice of
one group, however skewed the grouping:

1. Each value gets a coarse bucket, a monotone function of the value
   (the high bits of an integer, a log-scale step for a double).  Counting rows
   per (group, bucket) is a partial aggregate, so a hot group collapses on the
   map side.  Running totals over that small table locate, per group, the
   bucket holding each middle position and the rank inside it.
2. The rows are read again and counted per distinct value before any shuffle;
   of these counts only the chosen buckets' (at most two per group) are kept, and
   running totals inside each bucket give the exact value at each position.

Both window steps run over tables whose partitions are bounded by the number
of buckets (65,536 for 32-bit integers) or of distinct values inside one
bucket, not by the size of a group.

The same first pass yields the count, the exact mean (from exact integer or
decimal sums) and the sample standard deviation, merged over the buckets
with the pairwise update of Chan, Golub and LeVeque, so ``describe`` reads its
input twice in all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BUCKET_BITS = 16


def _bucket(value: Column, dtype: T.DataType) -> Column:
    """A coarse, monotone non-decreasing key of ``value``."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.shiftright(value.cast("long"), _BUCKET_BITS)
    if isinstance(dtype, T.DecimalType) and dtype.precision <= 18:
        unscaled = (value * F.lit(10 ** dtype.scale)).cast("long")
        return F.shiftright(unscaled, _BUCKET_BITS)
    if isinstance(dtype, T.DateType):
        return F.shiftright(F.unix_date(value).cast("long"), _BUCKET_BITS)
    # Doubles, wide decimals: 1/1024 steps of log1p(|x|), mirrored for negatives.
    x = value.cast("double")
    step = F.floor(F.log1p(F.abs(x)) * F.lit(1024.0))
    return F.when(x >= 0, step).otherwise(-step - F.lit(1))


def _middle(lower: Column, upper: Column, dtype: T.DataType) -> Column:
    """The mean of the two middle values, computed exactly where the type allows."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType)):
        return (lower.cast("long") + upper.cast("long")) / F.lit(2.0)
    if isinstance(dtype, T.LongType):
        return ((lower.cast("decimal(20,0)") + upper.cast("decimal(20,0)")) / F.lit(2)).cast("double")
    if isinstance(dtype, T.DecimalType):
        return ((lower + upper) / F.lit(2)).cast("double")
    return lower.cast("double") / F.lit(2.0) + upper.cast("double") / F.lit(2.0)


def _exact_sum(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType)):
        return F.sum(value.cast("long"))
    if isinstance(dtype, T.LongType):
        return F.sum(value.cast("decimal(38,0)"))
    if isinstance(dtype, T.DecimalType):
        return F.sum(value)
    return F.sum(value.cast("double"))


def _grouped(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """``_g`` (the group key packed in one struct, never NULL) and ``_v``.

    Struct equality treats NULL fields as equal, so NULL group keys form
    their own groups and every join below is a plain equi-join on one hash key.
    """
    key = F.struct(*[F.col(c) for c in by]) if by else F.struct(F.lit(0).alias("_all"))
    return df.select(key.alias("_g"), F.col(value).alias("_v"))


def _summary(df: DataFrame, value: str, by: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Pass 1 of the exact statistics: per (group, bucket) counts and moments.

    Returns the per-group moments (``_g``, ``n``, ``mean``, ``stddev``) and the
    middle positions' buckets with their in-bucket ranks.  Rows with a NULL
    value count in no bucket but keep their group present.
    """
    dtype = df.schema[value].dataType
    base = _grouped(df, value, by)
    base = base.withColumn("_k", F.when(F.col("_v").isNotNull(), _bucket(F.col("_v"), dtype)))
    per_bucket = base.groupBy("_g", "_k").agg(
        F.count("_v").alias("_c"),
        _exact_sum(F.col("_v"), dtype).alias("_s"),
        F.var_pop(F.col("_v").cast("double")).alias("_vp"))
    in_group = Window.partitionBy("_g")
    running = in_group.orderBy("_k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_bucket = (per_bucket.withColumn("_n", F.sum("_c").over(in_group))
                            .withColumn("_tot", F.sum("_s").over(in_group))
                            .withColumn("_cum", F.sum("_c").over(running)))
    # Exact mean from the exact total; variance merged over buckets (Chan et al.):
    # M2 = sum(M2_b) + sum(c_b * (mean_b - mean)^2).
    mean_g = F.try_divide(F.col("_tot").cast("double"), F.col("_n").cast("double"))
    mean_b = F.try_divide(F.col("_s").cast("double"), F.col("_c").cast("double"))
    dev = F.coalesce(F.col("_vp") * F.col("_c"), F.lit(0.0)) + \
        F.coalesce(F.col("_c") * F.pow(mean_b - mean_g, 2), F.lit(0.0))
    per_bucket = per_bucket.withColumn("_mean", mean_g).withColumn("_m2", F.sum(dev).over(in_group))

    moments = per_bucket.groupBy("_g").agg(
        F.max("_n").alias("n"), F.max("_mean").alias("mean"), F.max("_m2").alias("_m2"))
    moments = moments.select(
        "_g", "n", F.when(F.col("n") > 0, F.col("mean")).alias("mean"),
        F.when(F.col("n") >= 2, F.sqrt(F.greatest(F.col("_m2"), F.lit(0.0)) / (F.col("n") - 1)))
         .alias("stddev"))

    live = per_bucket.where(F.col("_k").isNotNull())
    lower = F.floor((F.col("_n") + 1) / 2)
    upper = F.floor(F.col("_n") / 2) + 1
    before = F.col("_cum") - F.col("_c")
    has_lower = (before < lower) & (lower <= F.col("_cum"))
    has_upper = (before < upper) & (upper <= F.col("_cum"))
    targets = live.where(has_lower | has_upper).select(
        "_g", "_k",
        F.when(has_lower, lower - before).alias("_r_lower"),
        F.when(has_upper, upper - before).alias("_r_upper"))
    return moments, targets


def _middles(df: DataFrame, value: str, by: Sequence[str], targets: DataFrame) -> DataFrame:
    """Pass 2: the exact values at the middle positions, read from the chosen buckets only."""
    dtype = df.schema[value].dataType
    vals = _grouped(df, value, by).where(F.col("_v").isNotNull())
    vals = vals.withColumn("_k", _bucket(F.col("_v"), dtype))
    # Equal values are counted before the first shuffle, so a hot bucket arrives
    # as one row per distinct value and task.  (A semi-join would be moved below
    # the count and shuffle the rows themselves.)
    per_value = vals.groupBy("_g", "_k", "_v").agg(F.count(F.lit(1)).alias("_c2"))
    in_bucket = (Window.partitionBy("_g", "_k").orderBy("_v")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = per_value.join(targets, ["_g", "_k"], "inner").withColumn("_cum2", F.sum("_c2").over(in_bucket))
    before = F.col("_cum2") - F.col("_c2")

    def at(rank: str) -> Column:
        return F.when((before < F.col(rank)) & (F.col(rank) <= F.col("_cum2")), F.col("_v"))

    out = found.groupBy("_g").agg(F.max(at("_r_lower")).alias("lower_middle"),
                                  F.max(at("_r_upper")).alias("upper_middle"))
    return out.withColumn("median", _middle(F.col("lower_middle"), F.col("upper_middle"), dtype))


def _statistics(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    moments, targets = _summary(df, value, by)
    mids = _middles(df, value, by, targets)
    out = moments.join(mids, "_g", "left")
    keys = [F.col(f"_g.{c}").alias(c) for c in by] if by else [F.lit(0).alias("_all")]
    return out.select(*keys, "n", "mean", "stddev", "lower_middle", "upper_middle", "median")


def positional_median(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact median by position, per group of ``by``.

    Returns ``by`` + ``n`` (non-NULL count), ``lower_middle``, ``upper_middle``
    (the values at positions floor((n+1)/2) and floor(n/2)+1, in the input
    type) and ``median`` (their mean, as DOUBLE).  Every group present in
    ``df`` appears; its middles are NULL when ``n`` is 0.  NULL group keys
    form groups of their own.
    """
    by = list(by)
    return _statistics(df, value, by).select(*by, "n", "lower_middle", "upper_middle", "median")


def describe(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Per group of ``by``: ``n``, ``mean``, ``median`` and ``stddev`` of ``value``.

    ``n`` counts non-NULL values; ``stddev`` is the sample standard deviation
    (NULL under two values); all statistics are NULL when ``n`` is 0.  Every
    group present in ``df`` appears, including groups with only NULL values and
    groups whose key is NULL.  Without ``by`` there is exactly one row, also
    for an empty input.  Two passes over ``df``: bucket counts and moments,
    then the chosen buckets.
    """
    by = list(by)
    stats = _statistics(df, value, by)
    if by:
        return stats.select(*by, "n", "mean", "median", "stddev")
    # A global result always has one row, even over an empty input.
    one = df.sparkSession.range(1).select(F.lit(0).alias("_all"))
    out = F.broadcast(one).join(stats, "_all", "left")
    return out.select(F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n"), "mean", "median", "stddev")


def stack_values(df: DataFrame, values: dict[str, str], label: str, keep: Sequence[str] = ()) -> DataFrame:
    """Turn several value columns into (``label``, ``value``) rows, one per column.

    Statistics of several columns then need one scan and one shuffle: a
    single ``describe`` grouped by ``label``.
    """
    pairs = [F.struct(F.lit(name).alias(label), F.col(col).alias("value")) for name, col in values.items()]
    return df.select(*keep, F.explode(F.array(*pairs)).alias("_p")).select(
        *keep, F.col(f"_p.{label}").alias(label), F.col("_p.value").alias("value"))


def complete_rows(stats: DataFrame, label: str, names: Sequence[str]) -> DataFrame:
    """One row of ``stats`` for each of ``names``; an absent one has ``n`` 0 and NULL statistics."""
    # The names are a fixed handful of literals: a bounded broadcast.
    every = stats.sparkSession.createDataFrame([(n,) for n in names], f"{label} string")
    return F.broadcast(every).join(stats, label, "left").select(
        label, F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n"), "mean", "median", "stddev")


def describe_filtered(df: DataFrame, value: str, cohorts: dict[str, Column],
                      label: str) -> DataFrame:
    """``describe`` for named cohorts given by predicates, one row per cohort.

    Every cohort gets its row, with NULL statistics when it is empty.  A row
    belongs to the first cohort whose predicate holds.
    """
    tag = None
    for name, pred in cohorts.items():
        tag = F.when(pred, F.lit(name)) if tag is None else tag.when(pred, F.lit(name))
    tagged = df.select(tag.alias(label), F.col(value)).where(F.col(label).isNotNull())
    return complete_rows(describe(tagged, value, [label]), label, list(cohorts))


def ordered_slice(df: DataFrame, value: str, tie: str, offset: int, count: int) -> DataFrame:
    """Rows at 1-based positions ``offset+1 .. offset+count`` of the order (value, tie).

    Rows with a NULL ``value`` are not ranked.  ``orderBy().offset().limit()`` would funnel
    ``offset + count`` rows through one task; here only counts are shuffled until the page is
    found.  Rows are counted per distinct value, which a task does for its own rows first, and
    running totals over these counts give the values on the page.  A value that many rows share is
    counted per coarse bucket of ``tie`` too, so every window partition is bounded.  No page holds more
    values or buckets than positions, so both lists are broadcast.  Output: ``position``, ``tie``,
    ``value``.
    """
    lo, hi = offset + 1, offset + count
    rows = df.select(F.col(value).alias("_v"), F.col(tie).alias("_t")).where(F.col("_v").isNotNull())
    up_to_here = (Window.unboundedPreceding, Window.currentRow)

    def on_page(table: DataFrame) -> DataFrame:
        """The rows of ``table`` whose positions ``_before + 1 .. _before + _c`` overlap the page."""
        return table.where((F.col("_before") < hi) & (F.col("_before") + F.col("_c") >= lo))

    values = rows.groupBy("_v").agg(F.count(F.lit(1)).alias("_c")).withColumn("_k", _bucket(F.col("_v"), df.schema[value].dataType))
    buckets = values.groupBy("_k").agg(F.sum("_c").alias("_c"))
    buckets = on_page(buckets.withColumn("_before", F.sum("_c").over(Window.orderBy("_k").rowsBetween(*up_to_here)) - F.col("_c")))
    within = Window.partitionBy("_k").orderBy("_v").rowsBetween(*up_to_here)
    values = values.join(F.broadcast(buckets.select("_k", F.col("_before").alias("_before_k"))), "_k").withColumn(
        "_before", F.col("_before_k") + F.sum("_c").over(within) - F.col("_c"))
    page = rows.join(F.broadcast(on_page(values).select("_v", F.col("_before").alias("_before_v"))), "_v").withColumn(
        "_tb", _bucket(F.col("_t"), df.schema[tie].dataType))
    ties = page.groupBy("_v", "_before_v", "_tb").agg(F.count(F.lit(1)).alias("_c"))
    in_value = Window.partitionBy("_v").orderBy("_tb").rowsBetween(*up_to_here)
    ties = on_page(ties.withColumn("_before", F.col("_before_v") + F.sum("_c").over(in_value) - F.col("_c")))
    # A NULL tie has a NULL bucket, which comes first like the tie itself.
    same_bucket = (F.col("p._v") == F.col("b._v")) & F.col("p._tb").eqNullSafe(F.col("b._tb"))
    chosen = page.alias("p").join(F.broadcast(ties.select("_v", "_tb", "_before")).alias("b"), same_bucket).select("p._v", "p._t", "p._tb", "b._before")
    position = F.col("_before") + F.row_number().over(Window.partitionBy("_v", "_tb").orderBy("_t"))
    return (chosen.withColumn("position", position.cast("long")).where(F.col("position").between(lo, hi))
            .select("position", F.col("_t").alias(tie), F.col("_v").alias(value)))


# Sketch accuracy of the approximate quantiles: the rank error is at most
# n / accuracy, comfortably inside the bounds the reports promise.
APPROX_ACCURACY = 100_000


def approx_quantiles(df: DataFrame, value: str, qs: Sequence[float], by: Sequence[str] = (),
                     accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """One-pass quantile estimates per group with a bounded rank error.

    ``percentile_approx`` merges fixed-size sketches on the map side, so its
    cost does not depend on how the rows are spread over the groups.  Each
    estimate is one of the input values.  Output: ``by``, ``n``, ``q``, ``value``.
    """
    by = list(by)
    v = F.col(value)
    agg = df.where(v.isNotNull()).groupBy(*by).agg(
        F.count(v).alias("n"),
        F.percentile_approx(v, list(qs), accuracy).alias("_qs"))
    exploded = agg.select(*by, "n", F.posexplode("_qs").alias("_i", "value"))
    q_of = F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1)
    return exploded.select(*by, q_of.alias("q"), "n", "value")
