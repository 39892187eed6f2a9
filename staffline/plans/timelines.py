"""Reports that follow people through time: where they worked, at what pay and under whom."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.operators.stats import describe
from staffline.operators.timeline import History, in_force_on, merged_timeline
from staffline.plans.history import salary_increases


def employment_timeline(dept_emp: DataFrame, salaries: DataFrame) -> DataFrame:
    """Per employee, the runs of days with one department and one salary."""
    return merged_timeline([History(dept_emp, "dept_no"), History(salaries, "salary", greatest=True)], "emp_no")


def department_payroll_history(timeline: DataFrame, until: str) -> DataFrame:
    """What each department's pay cost per calendar month, up to and including the day ``until``.

    A period adds its first and last month's days on their own.  The full months between are one
    event where they begin and one where they end, and a running sum over each department's months
    spreads them, so no period is repeated for every month that it covers.  Window partitions hold a
    row per month of a department.
    """
    past = F.date_add(F.lit(until).cast("date"), 1)
    month = lambda day: F.trunc(day, "month")
    paid = (timeline.where(F.col("salary").isNotNull() & (F.col("from_date") < past))
            .select("emp_no", "dept_no", F.col("salary").cast("long").alias("salary"), "from_date",
                    F.least("to_date", past).alias("to_date"))
            .withColumn("first", month(F.col("from_date"))).withColumn("last", month(F.date_sub("to_date", 1))))
    # Someone with two periods in one month of a department is there once.
    own = Window.partitionBy("emp_no", "dept_no").orderBy("from_date")
    again = F.when(F.lag("last").over(own) == F.col("first"), -1).otherwise(0)
    zero = F.lit(0).cast("long")

    def event(at, days=zero, people=zero, full=0):
        """Days of pay in the month ``at``; changes from that month on of who is present and who stays all month."""
        return F.struct(at.alias("month"), days.alias("days"), (days * F.col("salary")).alias("pay"), people.alias("once"),
                        F.lit(full).alias("full"), (F.lit(full) * F.col("salary")).alias("full_pay"))

    next_month = F.add_months("first", 1)
    days_in = lambda a, b: F.date_diff(b, a).cast("long")
    parts = F.when(F.col("first") == F.col("last"), F.array(
        event(F.col("first"), days_in(F.col("from_date"), F.col("to_date")), F.col("again") + 1))).otherwise(F.array(
            event(F.col("first"), days_in(F.col("from_date"), next_month), F.col("again") + 1),
            event(F.col("last"), days_in(F.col("last"), F.col("to_date")), zero + 1),
            event(next_month, full=1), event(F.col("last"), full=-1)))
    sums = ["days", "pay", "once", "full", "full_pay"]
    per_month = (paid.withColumn("again", again.cast("long")).select("dept_no", "salary", F.explode(parts).alias("e"))
                 .select("dept_no", "e.*").groupBy("dept_no", "month").agg(*[F.sum(c).alias(c) for c in sums]))
    running = Window.partitionBy("dept_no").orderBy("month")
    for c in ("full", "full_pay"):
        per_month = per_month.withColumn(c, F.sum(c).over(running.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # Months without an event repeat the full months before them.
    following = F.coalesce(F.lead("month").over(running), F.add_months("month", 1))
    months = per_month.withColumn("following", following).withColumn(
        "at", F.explode(F.sequence("month", F.add_months("following", -1), F.expr("interval 1 month"))))
    own_days = lambda c: F.when(F.col("at") == F.col("month"), F.col(c)).otherwise(0)
    length = F.dayofmonth(F.last_day("at"))
    return (months.select("dept_no", F.col("at").alias("month"), (own_days("once") + F.col("full")).alias("employees"),
                          (own_days("days") + F.col("full") * length).alias("paid_days"),
                          ((own_days("pay") + F.col("full_pay") * length) / F.lit(365.0)).alias("cost"))
            .where("paid_days > 0"))


def staff_survival_curves(dept_emp: DataFrame, until: str) -> DataFrame:
    """Kaplan-Meier estimate of how long people stay in each department, with Greenwood's standard error.

    Repeated, touching and overlapping assignments of one person to one department are one stay.
    Stays that last beyond ``until`` are unfinished: they count as watched up to that day.
    """
    end = F.lit(until).cast("date")
    rows = (dept_emp.where(F.col("from_date") < F.col("to_date"))
            .groupBy("emp_no", "dept_no", "from_date").agg(F.max("to_date").alias("to_date")))
    order = Window.partitionBy("emp_no", "dept_no").orderBy("from_date")
    reached = F.max("to_date").over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = rows.withColumn("_new", F.coalesce(F.col("from_date") > reached, F.lit(True)))
    stays = (marked.withColumn("_stay", F.count_if("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .groupBy("emp_no", "dept_no", "_stay").agg(F.min("from_date").alias("first"), F.max("to_date").alias("past")))
    per_day = (stays.select("dept_no", F.date_diff(F.least("past", end), "first").alias("days"), (F.col("past") <= end).alias("left"))
               .groupBy("dept_no", "days").agg(F.count_if("left").alias("leavers"), F.count(F.lit(1)).alias("stays")))
    # One row per department and number of days, so the calendar bounds these windows.
    longer = Window.partitionBy("dept_no").orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    up_to = Window.partitionBy("dept_no").orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    risk = per_day.withColumn("at_risk", F.sum("stays").over(longer)).where("leavers > 0")
    staying = F.col("at_risk") - F.col("leavers")
    # With everyone gone no later row follows, so a product of 0 needs no logarithm.
    survival = F.when(staying == 0, 0.0).otherwise(F.exp(F.sum(F.when(staying > 0, F.log(staying / F.col("at_risk")))).over(up_to)))
    spread = F.sum(F.when(staying > 0, F.col("leavers") / (F.col("at_risk").cast("double") * staying))).over(up_to)
    return (risk.withColumn("survival", survival).withColumn("_spread", spread)
            .select("dept_no", "days", "at_risk", "leavers", "survival",
                    F.when(F.col("survival") > 0, F.col("survival") * F.sqrt("_spread")).alias("std_error")))


def pay_rises(salaries: DataFrame, dept_emp: DataFrame, dept_manager: DataFrame) -> DataFrame:
    """Every pay rise of people who manage nothing that day, with their department and its manager.

    Managers are looked up once per department and day with a rise, not once per rise, so a large
    department's rises never gather in one task.
    """
    places = merged_timeline([History(dept_emp, "dept_no"),
                              History(dept_manager.withColumnRenamed("dept_no", "managed"), "managed")], "emp_no")
    rises = salary_increases(salaries).select("emp_no", F.col("from_date").alias("day"), "salary", "previous")
    rises = in_force_on(rises, places, "emp_no", "day", ["dept_no", "managed"]).where("managed is null").drop("managed")
    managers = merged_timeline([History(dept_manager.withColumnRenamed("emp_no", "mgr_emp_no"), "mgr_emp_no")], "dept_no")
    led = in_force_on(rises.where("dept_no is not null").select("dept_no", "day", F.lit(1).alias("_one")).distinct(),
                      managers, "dept_no", "day", ["mgr_emp_no"]).drop("_one")
    pct = F.try_divide(F.lit(100.0) * (F.col("salary").cast("long") - F.col("previous")), F.abs(F.col("previous").cast("long")))
    return rises.join(led, ["dept_no", "day"], "left").select("emp_no", "day", "dept_no", "mgr_emp_no", "previous", "salary", pct.alias("pct"))


def pay_rises_by_manager(rises: DataFrame) -> DataFrame:
    """Number, people, mean and median of the rises under each department's managers, NULL being a group."""
    by = ["dept_no", "mgr_emp_no"]
    people = (rises.groupBy(*by, "emp_no").agg(F.count(F.lit(1)).alias("n"))
              .groupBy(*by).agg(F.sum("n").alias("rises"), F.count(F.lit(1)).alias("employees")))
    stats = describe(rises, "pct", by).select(*[F.col(c).alias(f"_{c}") for c in by], F.col("mean").alias("mean_pct"), F.col("median").alias("median_pct"))
    same = F.col("dept_no").eqNullSafe(F.col("_dept_no")) & F.col("mgr_emp_no").eqNullSafe(F.col("_mgr_emp_no"))
    return people.join(stats, same, "left").select(*by, "rises", "employees", "mean_pct", "median_pct")


# Size of the sketches: any quantile's rank is off by well under 1 % of the values.
SKETCH_SIZE = 1000


# Months are counted from year 0.  They are put together in blocks of up to 2 ** LEVELS months.
LEVELS = 4
MONTH_BITS = 17


def month_blocks(first: Column, past: Column) -> Column:
    """The months ``first <= month < past`` as few blocks, each of which begins at a multiple of its length.

    The number of a block of 2 ** k months is k in the bits from ``MONTH_BITS`` on and its start / 2 ** k below.
    """
    single = []
    for k in range(LEVELS + 1):
        low, high = F.shiftright(first + (2 ** k - 1), k), F.shiftright(past, k)
        if k < LEVELS:  # what does not fill a longer block at either end
            single += [F.when((low < high) & (low % 2 == 1), low + (k << MONTH_BITS)),
                       F.when((low < high) & (high % 2 == 1), high - 1 + (k << MONTH_BITS))]
    longest = F.when(low < high, F.sequence(low + (LEVELS << MONTH_BITS), high - 1 + (LEVELS << MONTH_BITS)))
    return F.array_compact(F.concat(F.array(*single), F.coalesce(longest, F.array().cast("array<int>"))))


def monthly_pay_sketches(timeline: DataFrame, until: str) -> DataFrame:
    """A mergeable sketch of the salaries held on each month's last day up to ``until``, per department.

    A period adds its salary to the sketches of a few blocks of months, not of every month in it.  A month's
    sketch is merged from those of the blocks around it, whose number the calendar bounds.
    """
    past = F.date_add(F.lit(until).cast("date"), 1)
    number = lambda day: F.year(day) * 12 + F.month(day) - 1
    # A period holds the ends of the months from its first day's on that end before its last.
    held = (timeline.where(F.col("salary").isNotNull())
            .select("dept_no", "salary", number(F.col("from_date")).alias("first"), number(F.least("to_date", past)).alias("past"))
            .where("first < past").select("dept_no", "salary", F.explode(month_blocks(F.col("first"), F.col("past"))).alias("block")))
    blocks = held.groupBy("dept_no", "block").agg(F.kll_sketch_agg_bigint(F.col("salary").cast("long"), SKETCH_SIZE).alias("sketch"))
    length = F.pow(F.lit(2), F.shiftright("block", MONTH_BITS)).cast("int")
    start = F.col("block").bitwiseAND(2 ** MONTH_BITS - 1) * length
    months = blocks.select("dept_no", F.explode(F.sequence(start, start + length - 1)).alias("n"), "sketch")
    return (months.groupBy("dept_no", F.make_date(F.floor(F.col("n") / 12).cast("int"), F.col("n") % 12 + 1, F.lit(1)).alias("month"))
            .agg(F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch")))


def pay_quantiles(sketches: DataFrame, period: Column, qs: list[float]) -> DataFrame:
    """Salary quantiles per department and ``period`` of months, answered from the sketches alone.

    Months whose ``period`` is NULL are left out.  ``n`` is exact; each value is one of the salaries.
    """
    merged = (sketches.withColumn("period", period).where("period is not null").groupBy("dept_no", "period")
              .agg(F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch")))
    ranks = F.array(*[F.lit(q) for q in qs])
    return (merged.select("dept_no", "period", F.kll_sketch_get_n_bigint("sketch").alias("n"),
                          F.explode(F.arrays_zip(ranks.alias("q"), F.kll_sketch_get_quantile_bigint("sketch", ranks).alias("value"))).alias("v"))
            .select("dept_no", "period", F.col("v.q").alias("q"), "n", F.col("v.value").cast("int").alias("value")))
