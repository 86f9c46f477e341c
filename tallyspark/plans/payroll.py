"""Payroll jobs: punches to shifts, weekly overtime, tip pools and the payroll run,
and the comparison with another payroll system's export.

Each function takes a SparkSession and the folder holding the delivered
tables.  Only the snapshots a pay period needs are read: the filters on the
snapshot date reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.parse import HOURS, MONEY
from tallyspark.operators import payroll as W
from tallyspark.session import materialize, scratch_path
from tallyspark.sources import exports, pos
from tallyspark.sources.tables import read_table

DEFAULT_PERIODS = ("2026-03-01", "2026-03-15", "2026-03-29")


class Payroll:
    """Payroll pieces for a set of 14-day pay periods."""

    def __init__(self, spark: SparkSession, root: str, starts=DEFAULT_PERIODS):
        self.spark = spark
        self.root = root
        self.starts = [dt.date.fromisoformat(str(s)) for s in starts]
        self.lasts = [s + dt.timedelta(days=W.PERIOD_DAYS - 1) for s in self.starts]
        self.periods = W.periods(spark, self.starts)

    def _raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def _span(self, df: DataFrame, extra_days: int = 1) -> DataFrame:
        lo, hi = min(self.starts), max(self.lasts) + dt.timedelta(days=extra_days)
        return df.where(F.col("snapshot_date").between(F.lit(lo), F.lit(hi)))

    def punches(self) -> DataFrame:
        wanted = sorted(set(self.starts) | {last + dt.timedelta(days=1) for last in self.lasts})
        raw = self._raw("pos_punches").where(F.col("snapshot_date").isin(*wanted))
        return pos.clean_punches(raw)

    def stores(self) -> DataFrame:
        return pos.clean_stores(self._span(self._raw("pos_stores")))

    def latest(self) -> DataFrame:
        return W.latest_punches(self.punches(), self.periods)

    def shifts(self) -> DataFrame:
        return W.clip_shifts(self.latest(), self.periods)

    def numbered_shifts(self) -> DataFrame:
        return W.with_store_numbers(self.shifts(), W.period_store_numbers(self.stores(), self.periods))

    def attendance(self) -> DataFrame:
        return W.attendance(self.numbered_shifts())

    def segments(self) -> DataFrame:
        return W.split_weeks(self.numbered_shifts())

    def spread(self) -> DataFrame:
        return W.store_spread(self.attendance())

    def weekly(self) -> DataFrame:
        return W.weekly_overtime(self.segments(), self.spread())

    def tip_pool(self) -> DataFrame:
        tickets = pos.clean_tickets(self._span(self._raw("pos_tickets"), 0))
        payments = pos.clean_payments(self._span(self._raw("pos_payments"), 0))
        drawer = pos.clean_drawer_events(self._span(self._raw("pos_drawer"), 0))
        stores = pos.clean_stores(self._raw("pos_stores").where(F.col("snapshot_date") <= F.lit(max(self.lasts))))
        return W.tip_pool(tickets, payments, drawer, stores, self.periods)

    def directory(self) -> DataFrame:
        hi = max(self.lasts) + dt.timedelta(days=1)
        employees = pos.clean_employees(self._raw("pos_employees").where(F.col("snapshot_date") <= F.lit(hi)))
        return W.employee_directory(employees, self.latest(), self.periods)

    def employee_hours(self) -> DataFrame:
        return self.weekly().groupBy("period_start", "store_number", "employee_id").agg(
            F.sum("regular_hours").cast(HOURS).alias("regular_hours"),
            F.sum("overtime_hours").cast(HOURS).alias("overtime_hours"),
        )

    def tip_allocation(self, directory: DataFrame | None = None) -> DataFrame:
        directory = self.directory() if directory is None else directory
        hours = (
            self.employee_hours()
            .select("period_start", "store_number", "employee_id", (F.col("regular_hours") + F.col("overtime_hours")).alias("hours"))
            .join(directory.select("period_start", "employee_id", "employee_number"), ["period_start", "employee_id"], "left")
        )
        pools = self.tip_pool().where(F.col("snapshot_date").isNull()).select("period_start", "store_number", "pool")
        return W.allocate_tips(hours, pools)

    def run(self) -> DataFrame:
        directory = self.directory()
        tips = self.tip_allocation(directory).select("period_start", "store_number", "employee_id", "tip_amount")
        number = F.col("employee_number")
        return (
            self.employee_hours()
            .join(directory, ["period_start", "employee_id"], "left")
            .join(tips, ["period_start", "store_number", "employee_id"], "left")
            .select(
                "period_start",
                "store_number",
                "employee_id",
                F.when(F.coalesce(number, F.lit("")).rlike(r"^\d+$"), number).otherwise(F.lit("0")).alias("employee_number"),
                F.coalesce("employee_name", F.lit("Unknown")).alias("employee_name"),
                "regular_hours",
                "overtime_hours",
                F.lit("Tips").alias("pay_code"),
                F.coalesce("tip_amount", F.lit(0).cast(MONEY)).alias("tip_amount"),
            )
        )

    def theirs(self) -> DataFrame:
        return W.their_payroll(self._raw("payroll_export")).where(F.col("period_start").isin(*self.starts))

    def ours(self) -> DataFrame:
        return W.our_payroll(self.run())


def latest_punches(spark: SparkSession, root: str) -> DataFrame:
    """Current version of each time-clock punch per pay period."""
    return Payroll(spark, root).latest()


def clipped_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Closed shifts clipped to the pay period with hours rounded per shift."""
    return Payroll(spark, root).shifts()


def attendance_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours per pay period, store and employee with store subtotals."""
    return Payroll(spark, root).attendance()


def weekly_shift_segments(spark: SparkSession, root: str) -> DataFrame:
    """Shifts split into the pay period's two weeks."""
    return W.split_weeks(Payroll(spark, root).shifts()).select(
        "period_start", "store_id", "employee_id", "week", "clock_in", "hours", "snapshot_date", "line_no"
    )


def employee_store_spread(spark: SparkSession, root: str) -> DataFrame:
    """Single- or multi-store class of each employee per pay period."""
    return Payroll(spark, root).spread()


def weekly_overtime(spark: SparkSession, root: str) -> DataFrame:
    """Regular and overtime hours with the weekly cap applied across stores."""
    return Payroll(spark, root).weekly()


def store_hours(spark: SparkSession, root: str) -> DataFrame:
    """Regular and overtime hours per store, by week and for the period."""
    return W.store_hours(Payroll(spark, root).weekly())


def tip_pool(spark: SparkSession, root: str) -> DataFrame:
    """Tip pool per store and day and per pay period."""
    return Payroll(spark, root).tip_pool()


def employee_directory(spark: SparkSession, root: str) -> DataFrame:
    """Employee number and display name per pay period."""
    return Payroll(spark, root).directory()


def tip_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Cent-exact split of each store's period tip pool by hours worked."""
    return Payroll(spark, root).tip_allocation()


def payroll_run(spark: SparkSession, root: str) -> DataFrame:
    """Payroll per pay period: hours, overtime and allocated tips."""
    return Payroll(spark, root).run()


def payroll_csv_export(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The payroll run written as the CSV files that the payroll provider loads, as those files hold it."""
    path = path or scratch_path(spark, "payroll-export")
    exports.write_payroll(payroll_run(spark, root), path)
    return exports.read_payroll(spark, path)


def attendance_json_export(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The attendance summary written as JSON, one record per store and pay period, and read back."""
    path = path or scratch_path(spark, "attendance")
    summary = attendance_summary_json(spark, root)
    summary.write.mode("overwrite").json(path)
    return spark.read.schema(summary.schema).json(path)


def _matching(spark, root):
    p = Payroll(spark, root)
    ours = materialize(p.ours())
    theirs = p.theirs()
    pass1 = W.match_by_id(ours, theirs)
    return p, ours, theirs, pass1


def payroll_match_by_id(spark: SparkSession, root: str) -> DataFrame:
    """First matching pass on store and employee number."""
    return _matching(spark, root)[3]


def payroll_leftover_matches(spark: SparkSession, root: str) -> DataFrame:
    """Second and third matching passes for rows left unmatched."""
    _, ours, theirs, pass1 = _matching(spark, root)
    o, t = W.leftovers(ours, theirs, pass1)
    return W.match_leftovers(o, t).drop("our_number", "their_number")


def payroll_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Missing employee numbers and wrong hours between the two payrolls."""
    _, ours, theirs, pass1 = _matching(spark, root)
    o, t = W.leftovers(ours, theirs, pass1)
    rest = W.match_leftovers(o, t)
    return W.discrepancies(ours, theirs, pass1, rest)


def payroll_store_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-store hours, tips and tips per hour on both sides."""
    p = Payroll(spark, root)
    return W.store_totals(materialize(p.ours()), p.theirs())


def attendance_summary_json(spark: SparkSession, root: str) -> DataFrame:
    """Nested attendance record per store and pay period."""
    p = Payroll(spark, root)
    shifts = p.numbered_shifts()
    directory = p.directory()
    per_emp = (
        shifts.groupBy("period_start", "store_number", "employee_id")
        .agg(
            F.sum("hours").cast(HOURS).alias("total_hours"),
            F.array_sort(F.collect_list(F.struct("clock_in", "clock_out", "hours"))).alias("shifts"),
        )
        .join(directory, ["period_start", "employee_id"], "left")
    )
    emp = F.struct(
        F.col("employee_number").try_cast("decimal(38,0)").alias("_n"),
        F.col("employee_id").alias("_id"),
        F.struct(
            "employee_id",
            F.coalesce("employee_number", "employee_id").alias("employee_number"),
            F.coalesce("employee_name", F.lit("Unknown")).alias("employee_name"),
            "total_hours",
            "shifts",
        ).alias("e"),
    )
    return (
        per_emp.groupBy("period_start", "store_number")
        .agg(F.array_sort(F.collect_list(emp)).alias("_emps"), F.sum("total_hours").cast(HOURS).alias("store_hours"))
        .select("period_start", "store_number", F.transform("_emps", lambda x: x["e"]).alias("employees"), "store_hours")
    )
