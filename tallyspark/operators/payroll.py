"""Payroll from time-clock snapshots: shifts, weekly overtime and tip pools.

Pay periods are a small parameter table (one row per period) joined to the
punch snapshots by date, so every step below is a join, aggregate or window
keyed by period plus employee or store.  Windows always carry a partition
key; running totals are per employee and week, so no window grows with the
whole table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions import parse as P
from tallyspark.functions.parse import HOURS, MONEY
from tallyspark.operators.attribution import store_id_mapping

WEEKLY_CAP = 40
PERIOD_DAYS = 14
WEEK_DAYS = 7


def periods(spark: SparkSession, starts, days: int = PERIOD_DAYS) -> DataFrame:
    """Pay periods: start date, last date and the end timestamp 23:59:59."""
    rows = []
    for s in starts:
        start = s if isinstance(s, dt.date) else dt.date.fromisoformat(str(s))
        rows.append((start, start + dt.timedelta(days=days - 1)))
    schema = T.StructType([T.StructField("period_start", T.DateType()), T.StructField("period_last", T.DateType())])
    df = spark.createDataFrame(rows, schema)
    return df.select(
        "period_start",
        "period_last",
        F.col("period_start").cast("timestamp_ntz").alias("period_begin_ts"),
        (F.date_add("period_last", 1).cast("timestamp_ntz") - F.expr("INTERVAL 1 SECOND")).alias("period_end_ts"),
    )


def hours_between(start: Column, end: Column) -> Column:
    """Elapsed hours rounded half-up to two places."""
    seconds = F.timestamp_diff("SECOND", start, end).cast("decimal(20,0)")
    return F.round(seconds / F.lit(3600), 2).cast(HOURS)


def latest_punches(punches: DataFrame, pay_periods: DataFrame) -> DataFrame:
    """Current version of each punch per period from the period's source snapshots.

    Sources, lowest priority first: rows of the period-start snapshot that
    began before the period, then every row of the snapshot after the last
    day.  The last version wins by source priority, then file position.
    """
    sources = pay_periods.select(
        "period_start", F.col("period_start").alias("snapshot_date"), F.lit(0).alias("source_rank")
    ).unionByName(
        pay_periods.select("period_start", F.date_add("period_last", 1).alias("snapshot_date"), F.lit(1).alias("source_rank"))
    )
    start_ts = P.parse_time("start_text")
    rows = punches.join(sources, "snapshot_date").where(
        (F.col("source_rank") == 1) | F.coalesce(start_ts < F.col("period_start").cast("timestamp_ntz"), F.lit(False))
    )
    blank = F.coalesce(F.col("creation_time"), F.lit("")) == ""
    keyed = rows.select(
        "*",
        blank.alias("_blank"),
        F.when(~blank, F.col("creation_time")).alias("_k1"),
        F.when(blank, F.col("start_text")).alias("_k2"),
        F.when(blank, F.col("end_text")).alias("_k3"),
    )
    winner = F.max_by(
        F.struct("store_id", "employee_id", "creation_time", "start_text", "end_text", "snapshot_date", "line_no"),
        F.struct("source_rank", "line_no"),
    )
    return (
        keyed.groupBy("period_start", "store_id", "employee_id", "_blank", "_k1", "_k2", "_k3")
        .agg(winner.alias("w"))
        .select("period_start", "w.*")
    )


def clip_shifts(latest: DataFrame, pay_periods: DataFrame) -> DataFrame:
    """Closed shifts overlapping their period, clipped to its edges."""
    start, end = P.parse_time("start_text"), P.parse_time("end_text")
    p = pay_periods.select("period_start", "period_begin_ts", "period_end_ts")
    rows = latest.join(p, "period_start").select("*", start.alias("_in"), end.alias("_out"))
    rows = rows.where(
        F.col("_in").isNotNull()
        & F.col("_out").isNotNull()
        & (F.col("_out") > F.col("_in"))
        & (F.col("_out") > F.col("period_begin_ts"))
        & (F.col("_in") <= F.col("period_end_ts"))
    )
    clock_in = F.greatest("_in", "period_begin_ts")
    clock_out = F.least("_out", "period_end_ts")
    return rows.select(
        "period_start",
        "store_id",
        "employee_id",
        clock_in.alias("clock_in"),
        clock_out.alias("clock_out"),
        (F.col("_in") < F.col("period_begin_ts")).alias("clipped_in"),
        (F.col("_out") > F.col("period_end_ts")).alias("clipped_out"),
        hours_between(clock_in, clock_out).alias("hours"),
        "snapshot_date",
        "line_no",
    )


def period_store_numbers(stores: DataFrame, pay_periods: DataFrame) -> DataFrame:
    """(period_start, store_id) -> store number from the earliest snapshot listing it.

    Snapshots from the period start to the day after its last day count.
    """
    rows = stores.join(
        pay_periods.select("period_start", "period_last"),
        (stores.snapshot_date >= F.col("period_start")) & (stores.snapshot_date <= F.date_add("period_last", 1)),
    ).where(F.col("store_id").isNotNull() & (F.col("store_id") != ""))
    return rows.groupBy("period_start", "store_id").agg(
        F.min_by("store_number", F.struct("snapshot_date", "line_no")).alias("mapped_number")
    )


def with_store_numbers(shifts: DataFrame, numbers: DataFrame) -> DataFrame:
    """Attach store_number (falling back to the id); drop ids that are not all digits."""
    return (
        shifts.where(F.col("store_id").rlike(r"^\d+$"))
        .join(numbers, ["period_start", "store_id"], "left")
        .withColumn("store_number", F.coalesce(F.col("mapped_number"), F.col("store_id")))
        .drop("mapped_number")
    )


def attendance(shifts_numbered: DataFrame) -> DataFrame:
    """Hours per (period, store, employee) and store totals (employee null).

    Shifts without an employee id count in the store total only.
    """
    per_employee = shifts_numbered.where(F.col("employee_id") != "").groupBy("period_start", "store_number", "employee_id").agg(
        F.sum("hours").cast(HOURS).alias("hours"), F.count("*").alias("shifts")
    )
    per_store = shifts_numbered.groupBy("period_start", "store_number").agg(
        F.lit(None).cast("string").alias("employee_id"),
        F.sum("hours").cast(HOURS).alias("hours"),
        F.count("*").alias("shifts"),
    )
    return per_employee.unionByName(per_store)


def split_weeks(shifts: DataFrame) -> DataFrame:
    """One segment per week; a shift crossing into week 2 is split at midnight.

    Week 1 gets the rounded hours up to 23:59:59 of day 7; week 2 gets the
    shift's rounded hours minus that.  Both segments keep the shift's clock-in.
    """
    week1_end = F.date_add("period_start", WEEK_DAYS).cast("timestamp_ntz") - F.expr("INTERVAL 1 SECOND")
    week2_start = F.date_add("period_start", WEEK_DAYS).cast("timestamp_ntz")
    in_week1 = F.col("clock_in") <= week1_end
    crosses = in_week1 & (F.col("clock_out") >= week2_start)
    w1_hours = hours_between(F.col("clock_in"), week1_end)
    seg = F.when(
        crosses,
        F.array(
            F.struct(F.lit(1).alias("week"), w1_hours.alias("seg_hours")),
            F.struct(F.lit(2).alias("week"), (F.col("hours") - w1_hours).cast(HOURS).alias("seg_hours")),
        ),
    ).otherwise(
        F.array(F.struct(F.when(in_week1, 1).otherwise(2).alias("week"), F.col("hours").alias("seg_hours")))
    )
    return shifts.select("*", F.inline(seg)).drop("hours").withColumnRenamed("seg_hours", "hours")


def store_spread(attendance_rows: DataFrame) -> DataFrame:
    """Single- or multi-store class of each employee per period."""
    emp = attendance_rows.where(F.col("employee_id").isNotNull())
    stores = F.array_distinct(F.collect_list("store_number"))
    # Sort store numbers as numbers, then as text for non-numeric labels.
    keyed = F.transform(stores, lambda s: F.struct(s.try_cast("bigint").alias("n"), s.alias("s")))
    return emp.groupBy("period_start", "employee_id").agg(
        F.transform(F.array_sort(keyed), lambda x: x["s"]).alias("stores")
    ).select("period_start", "employee_id", "stores", F.size("stores").alias("store_count"), (F.size("stores") > 1).alias("multi_store"))


def weekly_overtime(segments: DataFrame, spread: DataFrame, cap: int = WEEKLY_CAP) -> DataFrame:
    """Regular and overtime hours per employee, store and week, capped across stores."""
    seg = segments.join(spread.select("period_start", "employee_id", "multi_store"), ["period_start", "employee_id"])
    capd = F.lit(cap).cast(HOURS)
    # Single-store employees: cap the plain weekly sum.
    single = (
        seg.where(~F.col("multi_store"))
        .groupBy("period_start", "employee_id", "store_number", "week")
        .agg(F.sum("hours").cast(HOURS).alias("h"))
        .select(
            "period_start", "employee_id", "store_number", "week",
            F.least("h", capd).cast(HOURS).alias("regular_hours"),
            (F.col("h") - F.least("h", capd)).cast(HOURS).alias("overtime_hours"),
        )
    )
    # Multi-store employees: positive segments in clock-in order draw on one cap.
    order = Window.partitionBy("period_start", "employee_id", "week").orderBy(
        "clock_in", F.col("store_number").try_cast("bigint"), "store_number", "snapshot_date", "line_no"
    )
    earlier = F.coalesce(F.sum("hours").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast(HOURS))
    multi_rows = seg.where(F.col("multi_store") & (F.col("hours") > 0)).withColumn("earlier", earlier)
    regular = F.least(F.col("hours"), F.greatest(F.lit(0).cast(HOURS), capd - F.col("earlier")))
    multi = (
        multi_rows.select("*", regular.cast(HOURS).alias("reg"))
        .groupBy("period_start", "employee_id", "store_number", "week")
        .agg(
            F.sum("reg").cast(HOURS).alias("regular_hours"),
            F.sum(F.col("hours") - F.col("reg")).cast(HOURS).alias("overtime_hours"),
        )
    )
    return single.unionByName(multi)


def store_hours(weekly: DataFrame) -> DataFrame:
    by_week = weekly.groupBy("period_start", "store_number", "week").agg(
        F.sum("regular_hours").cast(HOURS).alias("regular_hours"),
        F.sum("overtime_hours").cast(HOURS).alias("overtime_hours"),
    )
    whole = weekly.groupBy("period_start", "store_number").agg(
        F.lit(None).cast("int").alias("week"),
        F.sum("regular_hours").cast(HOURS).alias("regular_hours"),
        F.sum("overtime_hours").cast(HOURS).alias("overtime_hours"),
    )
    return by_week.unionByName(whole).withColumn(
        "total_hours", (F.col("regular_hours") + F.col("overtime_hours")).cast(HOURS)
    )


def tip_pool(tickets: DataFrame, payments: DataFrame, drawer: DataFrame, stores: DataFrame, pay_periods: DataFrame) -> DataFrame:
    """Daily and per-period tip pools per store: paid tips plus inserted pay-ins."""
    ticket_keys = tickets.where(F.col("ticket_number").isNotNull()).select("snapshot_date", "store_id", "ticket_number").distinct()
    tips = (
        payments.where(F.col("tip_paid"))
        .join(ticket_keys, ["snapshot_date", "ticket_number"])
        .groupBy("snapshot_date", "store_id")
        .agg(F.sum("tip").cast(MONEY).alias("card_tips"))
    )
    payins = (
        drawer.where((F.col("type_name") == "Payins") & (F.col("status") == "Inserted"))
        .groupBy("snapshot_date", "store_id")
        .agg(F.sum("amount").cast(MONEY).alias("payins"))
    )
    by_id = tips.join(payins, ["snapshot_date", "store_id"], "full")
    numbers = store_id_mapping(stores, by_id.select("snapshot_date", "store_id"))
    daily = (
        by_id.join(numbers, ["snapshot_date", "store_id"])
        .join(pay_periods, (F.col("snapshot_date") >= F.col("period_start")) & (F.col("snapshot_date") <= F.col("period_last")))
        .groupBy("period_start", "snapshot_date", F.col("carried_number").alias("store_number"))
        .agg(
            F.coalesce(F.sum("card_tips"), F.lit(0)).cast(MONEY).alias("card_tips"),
            F.coalesce(F.sum("payins"), F.lit(0)).cast(MONEY).alias("payins"),
        )
    )
    per_period = daily.groupBy("period_start", "store_number").agg(
        F.lit(None).cast("date").alias("snapshot_date"),
        F.sum("card_tips").cast(MONEY).alias("card_tips"),
        F.sum("payins").cast(MONEY).alias("payins"),
    )
    return daily.unionByName(per_period).withColumn("pool", (F.col("card_tips") + F.col("payins")).cast(MONEY))


def employee_directory(employees: DataFrame, latest: DataFrame, pay_periods: DataFrame) -> DataFrame:
    """Employee number and display name per pay period."""
    emp = employees.where(F.col("employee_id").isNotNull() & (F.col("employee_id") != ""))
    in_span = (F.col("snapshot_date") >= F.col("period_start")) & (F.col("snapshot_date") <= F.date_add("period_last", 1))
    up_to = F.col("snapshot_date") <= F.date_add("period_last", 1)
    p = pay_periods.select("period_start", "period_last")
    number = P.employee_number("employee_number_text")
    listed_ids = emp.join(p, in_span).select("period_start", "employee_id")
    shift_ids = latest.where(F.col("employee_id").isNotNull() & (F.col("employee_id") != "")).select("period_start", "employee_id")
    ids = listed_ids.unionByName(shift_ids).distinct()
    numbers = (
        emp.join(p, in_span)
        .where(number.isNotNull())
        .groupBy("period_start", "employee_id")
        .agg(F.min_by(number, F.struct("snapshot_date", "line_no")).alias("number"))
    )
    parts = [F.when(F.col(c) != "", F.col(c)) for c in ("first_name", "middle_name", "last_name")]
    full = F.concat_ws(" ", *parts)
    names = (
        emp.join(p, up_to)
        .groupBy("period_start", "employee_id")
        .agg(F.max_by(full, F.struct("snapshot_date", -F.col("line_no"))).alias("name"))
    )
    return (
        ids.join(numbers, ["period_start", "employee_id"], "left")
        .join(names, ["period_start", "employee_id"], "left")
        .select(
            "period_start",
            "employee_id",
            F.coalesce("number", "employee_id").alias("employee_number"),
            F.when(F.coalesce(F.col("name"), F.lit("")) == "", F.lit("Unknown")).otherwise(F.col("name")).alias("employee_name"),
        )
    )


def allocate_tips(hours: DataFrame, pools: DataFrame) -> DataFrame:
    """Largest-remainder split of each store's period pool by hours, to the cent.

    ``hours``: period_start, store_number, employee_id, employee_number, hours.
    ``pools``: period_start, store_number, pool.  Shares are floored in
    cents, then the leftover cents go one each by descending remainder, ties
    by employee number as text, descending.
    """
    big = "decimal(38,0)"
    h = hours.join(pools, ["period_start", "store_number"], "left")
    store = Window.partitionBy("period_start", "store_number")
    pool_cents = F.coalesce((F.col("pool") * 100).cast(big), F.lit(0).cast(big))
    h_cents = (F.col("hours") * 100).cast(big)
    total = F.sum(h_cents).over(store)
    h = h.select("*", pool_cents.alias("p"), h_cents.alias("hc"), total.alias("H"))
    usable = (F.col("H") > 0) & (F.col("p") != 0)
    num = F.col("p") * F.col("hc")
    rem = F.when(usable, F.pmod(num, F.col("H")))
    base = F.when(usable, ((num - rem) / F.col("H")).cast(big)).otherwise(F.lit(0).cast(big))
    h = h.select("*", base.alias("base"), rem.alias("rem"))
    leftover = F.col("p") - F.sum("base").over(store)
    rank = F.row_number().over(store.orderBy(F.desc_nulls_last("rem"), F.desc("employee_number"), "employee_id"))
    extra = F.when(rank <= leftover, 1).otherwise(0)
    h = h.select("*", leftover.alias("left"), extra.alias("extra"))
    return h.select(
        "period_start",
        "store_number",
        "employee_id",
        F.col("hours").cast(HOURS).alias("hours"),
        ((F.col("base") + F.when(usable, F.col("extra")).otherwise(0)) / 100).cast(MONEY).alias("tip_amount"),
    )


def their_payroll(export: DataFrame) -> DataFrame:
    """The other system's payroll rows, typed."""
    return export.select(
        P.parse_us_date("period_start").alias("period_start"),
        "file_name",
        "line_no",
        P.store_key("exception_department").alias("store_number"),
        P.employee_number("employee_number").alias("employee_number"),
        P.parse_money("regular_hours").cast(HOURS).alias("regular"),
        P.parse_money("overtime_hours").cast(HOURS).alias("overtime"),
        F.coalesce(P.parse_dollars("coded_amount"), F.lit(0).cast(MONEY)).alias("tips"),
    )


def our_payroll(run: DataFrame) -> DataFrame:
    num = F.col("employee_number")
    return run.select(
        "period_start",
        "store_number",
        "employee_id",
        F.when((num == "0") | (num == ""), None).otherwise(num).alias("employee_number"),
        F.col("regular_hours").alias("regular"),
        F.col("overtime_hours").alias("overtime"),
        F.col("tip_amount").alias("tips"),
    )


def match_by_id(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Pass 1: pair rows on store and employee number."""
    o = ours.where(F.col("employee_number").isNotNull())
    o = o.groupBy("period_start", "store_number", "employee_number").agg(
        F.max_by(F.struct("employee_id", "regular", "overtime"), "employee_id").alias("o")
    )
    compared = ours.select("period_start", "store_number").distinct()
    t = theirs.where(F.col("employee_number").isNotNull()).join(compared, ["period_start", "store_number"], "left_semi")
    t = t.groupBy("period_start", "store_number", "employee_number").agg(
        F.max_by(F.struct("file_name", "line_no", "regular", "overtime"), F.struct("file_name", "line_no")).alias("t")
    )
    m = o.join(t, ["period_start", "store_number", "employee_number"])
    differ = (F.round("o.regular", 2) != F.round("t.regular", 2)) | (F.round("o.overtime", 2) != F.round("t.overtime", 2))
    return m.select(
        "period_start",
        "store_number",
        "employee_number",
        F.col("o.employee_id").alias("our_employee_id"),
        F.col("t.file_name").alias("their_file_name"),
        F.col("t.line_no").alias("their_line_no"),
        F.col("o.regular").alias("our_regular"),
        F.col("o.overtime").alias("our_overtime"),
        F.col("t.regular").alias("their_regular"),
        F.col("t.overtime").alias("their_overtime"),
        differ.alias("hours_differ"),
    )


def leftovers(ours: DataFrame, theirs: DataFrame, pass1: DataFrame):
    compared = ours.select("period_start", "store_number").distinct()
    o = ours.join(
        pass1.select("period_start", "store_number", F.col("our_employee_id").alias("employee_id")),
        ["period_start", "store_number", "employee_id"],
        "left_anti",
    )
    t = theirs.join(compared, ["period_start", "store_number"], "left_semi").join(
        pass1.select("period_start", "store_number", F.col("their_file_name").alias("file_name"), F.col("their_line_no").alias("line_no")),
        ["period_start", "store_number", "file_name", "line_no"],
        "left_anti",
    )
    return o, t


def num_order(c: str) -> list:
    """Order by a number held as text: numerically, missing last."""
    return [F.col(c).try_cast("decimal(38,0)").asc_nulls_last(), F.col(c).asc_nulls_last()]


_PAIR_COLUMNS = [
    "period_start", "store_number", "pass", "our_employee_id", "their_file_name", "their_line_no",
    "our_regular", "our_overtime", "their_regular", "their_overtime",
]


def match_leftovers(o: DataFrame, t: DataFrame) -> DataFrame:
    """Passes 2 and 3 over rows left unpaired by employee number."""
    grp = ["period_start", "store_number", "r2", "o2"]
    o2 = o.withColumn("r2", F.round("regular", 2)).withColumn("o2", F.round("overtime", 2))
    t2 = t.withColumn("r2", F.round("regular", 2)).withColumn("o2", F.round("overtime", 2))
    o2 = o2.withColumn("rank", F.row_number().over(Window.partitionBy(*grp).orderBy(*num_order("employee_number"), "employee_id")))
    t2 = t2.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*grp).orderBy(*num_order("employee_number"), "file_name", "line_no"))
    )
    p2 = o2.alias("o").join(t2.alias("t"), grp + ["rank"])
    pass2 = p2.select(
        "period_start", "store_number", F.lit(2).alias("pass"),
        F.col("o.employee_id").alias("our_employee_id"), F.col("t.file_name").alias("their_file_name"),
        F.col("t.line_no").alias("their_line_no"), F.col("o.regular").alias("our_regular"),
        F.col("o.overtime").alias("our_overtime"), F.col("t.regular").alias("their_regular"),
        F.col("t.overtime").alias("their_overtime"),
        F.col("o.employee_number").alias("our_number"), F.col("t.employee_number").alias("their_number"),
    )
    o3 = o.join(pass2.select("period_start", "store_number", F.col("our_employee_id").alias("employee_id")),
                ["period_start", "store_number", "employee_id"], "left_anti")
    t3 = t.join(pass2.select("period_start", "store_number", F.col("their_file_name").alias("file_name"), F.col("their_line_no").alias("line_no")),
                ["period_start", "store_number", "file_name", "line_no"], "left_anti")
    store = Window.partitionBy("period_start", "store_number")
    o3 = o3.where(F.col("employee_number").isNotNull()).withColumn("n", F.count("*").over(store)).where(F.col("n") == 1)
    t3 = t3.where(F.col("employee_number").isNull()).withColumn("n", F.count("*").over(store)).where(F.col("n") == 1)
    p3 = o3.alias("o").join(t3.alias("t"), ["period_start", "store_number"])
    pass3 = p3.select(
        "period_start", "store_number", F.lit(3).alias("pass"),
        F.col("o.employee_id").alias("our_employee_id"), F.col("t.file_name").alias("their_file_name"),
        F.col("t.line_no").alias("their_line_no"), F.col("o.regular").alias("our_regular"),
        F.col("o.overtime").alias("our_overtime"), F.col("t.regular").alias("their_regular"),
        F.col("t.overtime").alias("their_overtime"),
        F.col("o.employee_number").alias("our_number"), F.col("t.employee_number").alias("their_number"),
    )
    return pass2.unionByName(pass3)


def discrepancies(ours: DataFrame, theirs: DataFrame, pass1: DataFrame, rest: DataFrame) -> DataFrame:
    """Missing employee numbers and wrong hours, one row per issue."""
    o_num = ours.select("period_start", "store_number", F.col("employee_id").alias("our_employee_id"), F.col("employee_number").alias("our_number"))
    p1 = pass1.join(o_num, ["period_start", "store_number", "our_employee_id"]).select(
        "period_start", "store_number", F.lit(1).alias("pass"), "our_employee_id", "their_file_name", "their_line_no",
        "our_regular", "our_overtime", "their_regular", "their_overtime",
        "our_number", F.col("employee_number").alias("their_number"), "hours_differ",
    )
    pairs = p1.unionByName(rest.withColumn("hours_differ", F.lit(None).cast("boolean")))
    issues = F.filter(
        F.array(
            F.when(F.col("our_number").isNotNull() & F.col("their_number").isNull(), F.lit("missing_number")),
            F.when(((F.col("pass") == 1) & F.col("hours_differ")) | (F.col("pass") == 3), F.lit("wrong_hours")),
        ),
        lambda x: x.isNotNull(),
    )
    paired = pairs.select("*", F.explode(issues).alias("issue"))
    o_left = ours.join(
        pairs.select("period_start", "store_number", F.col("our_employee_id").alias("employee_id")),
        ["period_start", "store_number", "employee_id"], "left_anti",
    ).where((F.col("regular") != 0) | (F.col("overtime") != 0))
    compared = ours.select("period_start", "store_number").distinct()
    t_left = theirs.join(compared, ["period_start", "store_number"], "left_semi").join(
        pairs.select("period_start", "store_number", F.col("their_file_name").alias("file_name"), F.col("their_line_no").alias("line_no")),
        ["period_start", "store_number", "file_name", "line_no"], "left_anti",
    ).where((F.col("regular") != 0) | (F.col("overtime") != 0))
    null_s, null_l, null_h = F.lit(None).cast("string"), F.lit(None).cast("bigint"), F.lit(None).cast(HOURS)
    cols = [
        "period_start", "store_number", "issue", "our_employee_id", "our_employee_number", "their_file_name",
        "their_line_no", "their_employee_number", "our_regular", "our_overtime", "their_regular", "their_overtime",
    ]
    a = paired.select(
        "period_start", "store_number", "issue", "our_employee_id", F.col("our_number").alias("our_employee_number"),
        "their_file_name", "their_line_no", F.col("their_number").alias("their_employee_number"),
        "our_regular", "our_overtime", "their_regular", "their_overtime",
    )
    b = o_left.select(
        "period_start", "store_number", F.lit("wrong_hours").alias("issue"), F.col("employee_id").alias("our_employee_id"),
        F.col("employee_number").alias("our_employee_number"), null_s.alias("their_file_name"), null_l.alias("their_line_no"),
        null_s.alias("their_employee_number"), F.col("regular").alias("our_regular"), F.col("overtime").alias("our_overtime"),
        null_h.alias("their_regular"), null_h.alias("their_overtime"),
    )
    c = t_left.select(
        "period_start", "store_number", F.lit("wrong_hours").alias("issue"), null_s.alias("our_employee_id"),
        null_s.alias("our_employee_number"), F.col("file_name").alias("their_file_name"), F.col("line_no").alias("their_line_no"),
        F.col("employee_number").alias("their_employee_number"), null_h.alias("our_regular"), null_h.alias("our_overtime"),
        F.col("regular").alias("their_regular"), F.col("overtime").alias("their_overtime"),
    )
    return a.unionByName(b).unionByName(c).select(*cols)


def store_totals(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Per-store hours, tips and tips per hour on both sides, with the worst problem."""
    def side(df, prefix):
        return df.groupBy("period_start", "store_number").agg(
            F.sum(F.col("regular") + F.col("overtime")).cast(HOURS).alias(f"{prefix}_hours"),
            F.sum("tips").cast(MONEY).alias(f"{prefix}_tips"),
        )

    j = side(ours, "our").join(side(theirs.where(F.col("period_start").isNotNull()), "their"), ["period_start", "store_number"], "full")
    zero_h, zero_m = F.lit(0).cast(HOURS), F.lit(0).cast(MONEY)
    j = j.select(
        "period_start", "store_number",
        F.coalesce("our_hours", zero_h).alias("our_hours"), F.coalesce("their_hours", zero_h).alias("their_hours"),
        F.coalesce("our_tips", zero_m).alias("our_tips"), F.coalesce("their_tips", zero_m).alias("their_tips"),
    )

    def per_hour(tips, hours):
        return F.when(F.col(hours) == 0, zero_m).otherwise(F.round(F.col(tips) / F.col(hours), 2)).cast(MONEY)

    status = (
        F.when(F.round("our_hours", 2) != F.round("their_hours", 2), "hours")
        .when(F.round("our_tips", 2) != F.round("their_tips", 2), "tips")
        .otherwise("ok")
    )
    return j.select(
        "*", per_hour("our_tips", "our_hours").alias("our_tips_per_hour"),
        per_hour("their_tips", "their_hours").alias("their_tips_per_hour"), status.alias("status"),
    )
