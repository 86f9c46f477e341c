"""Saved payroll, time-clock and royalty report pages, turned into records.

Each page is parsed once: its report table is the first one that has the headers
of its kind.  Whether the page shows what was requested, and what its rows say,
is decided with column expressions.  A bad page gives one row with an error.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions import parse as P
from tallyspark.functions.parse import HOURS, MONEY
from tallyspark.operators.reports import parse_tables
from tallyspark.operators.royalty import parse_date_range

# Executors need only pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Headers that a page's report table must have.
HEADERS = {
    "payroll": ["Employee Name", "Employee Number", "Regular Hours", "Overtime Hours", "Pay Rate", "Wages", "Incomplete"],
    "timeclock": ["Date", "Start Time", "Adjusted Start Time", "End Time", "Adjusted End Time", "Worked Time"],
    "royalty": ["Store", "Royalty Sales", "Royalty", "Advertising", "Media"],
}
# The store and the period that a page names in its text.
_STORES = {"payroll": r"(?i)Store\s+(\S+)\s+payroll", "royalty": r"Store:?\s+(\d+)\b"}
_PERIOD = r"(\d{1,2}/\d{1,2}/\d{4}\s*-\s*\d{1,2}/\d{1,2}/\d{4})"
ROYALTY_CELLS = 10


_CELLS = T.ArrayType(T.StringType())


@F.pandas_udf(T.StructType([T.StructField("headers", _CELLS), T.StructField("rows", T.ArrayType(_CELLS))]))
def report_table(kind: pd.Series, html: pd.Series) -> pd.DataFrame:
    """The headers and body rows of each page's report table; null without one."""
    found = []
    for k, page in zip(kind, html):
        tables = [t for t in parse_tables(page) if k in HEADERS and set(HEADERS[k]) <= set(t["headers"])]
        found.append((tables[0]["headers"], tables[0]["rows"]) if tables else (None, None))
    return pd.DataFrame(found, columns=["headers", "rows"])


def read_pages(pages: DataFrame) -> DataFrame:
    """Every page with its request, its report table (``headers``, ``rows``) and an ``error`` if it is unusable."""
    text = F.regexp_replace(F.regexp_replace("html", "<[^>]*>", " "), r"\s+", " ")
    kind = F.col("kind")
    shown_store = F.coalesce(*[F.when(kind == k, F.regexp_extract("_text", pattern, 1)) for k, pattern in _STORES.items()])
    start, end = parse_date_range(F.regexp_extract("_text", _PERIOD, 1))
    # The table is asked for once; a generator keeps its parser from running for each use.
    parsed = pages.withColumn("_text", text).select("*", F.explode(F.array(report_table("kind", "html"))).alias("_table"))
    asked = parsed.select(
        "page_id", "kind", "saved_at", F.trim("requested_store").alias("store_number"), P.parse_us_date("requested_start").alias("period_start"),
        P.parse_us_date("requested_end").alias("period_end"), F.col("requested_employee").alias("employee_number"),
        F.col("_table.headers").alias("headers"), F.col("_table.rows").alias("rows"),
        shown_store.alias("_store"), start.alias("_start"), end.alias("_end"),
    )
    error = (
        F.when(F.col("headers").isNull(), "no report")
        .when(F.col("_store") != F.col("store_number"), "wrong store")
        .when(~(F.col("_start").eqNullSafe(F.col("period_start")) & F.col("_end").eqNullSafe(F.col("period_end"))), "wrong period")
    )
    return asked.withColumn("error", error).drop("_store", "_start", "_end")


def _cell(name: str) -> Column:
    """The cell under a header of the current ``cells``."""
    at = F.array_position("headers", name)
    return F.when(at > 0, F.try_element_at("cells", at.cast("int")))


def _rows(read: DataFrame, kind: str) -> DataFrame:
    """One row per table row of good pages of a kind."""
    good = read.where((F.col("kind") == kind) & F.col("error").isNull())
    return good.select(*[c for c in good.columns if c != "rows"], F.posexplode("rows").alias("row_no", "cells"))


def payroll_rows(read: DataFrame) -> DataFrame:
    """Employee rows and the total row of payroll pages (``row_type``).

    Rows with fewer cells than the report has columns, and the average below the
    total, are left out.
    """
    total = F.lower(F.coalesce(_cell("Employee Name"), F.lit(""))) == "total"
    rows = _rows(read, "payroll").where(total | (F.size("cells") >= len(HEADERS["payroll"])))
    return rows.select(
        "page_id", "saved_at", "store_number", "period_start", "row_no", F.when(total, "total").otherwise("employee").alias("row_type"),
        F.when(~total, _cell("Employee Name")).alias("employee_name"), F.when(~total, P.employee_number(_cell("Employee Number"))).alias("employee_number"),
        _cell("Regular Hours").try_cast(HOURS).alias("regular_hours"), _cell("Overtime Hours").try_cast(HOURS).alias("overtime_hours"),
        F.when(~total, P.parse_dollars(_cell("Pay Rate"))).alias("pay_rate"), P.parse_dollars(_cell("Wages")).alias("wages"), _cell("Incomplete").alias("incomplete"),
    )


def timeclock_rows(read: DataFrame) -> DataFrame:
    """Dated rows of time-clock pages, each one shift, with the times as they stand there."""
    rows = _rows(read, "timeclock").withColumn("work_date", P.parse_us_date(_cell("Date"))).where(F.col("work_date").isNotNull())
    times = {"start_time": "Start Time", "adjusted_start": "Adjusted Start Time", "end_time": "End Time", "adjusted_end": "Adjusted End Time", "worked_time": "Worked Time"}
    return rows.select(
        "page_id", "saved_at", "store_number", "period_start", "row_no", "employee_number", "work_date",
        *[_cell(header).alias(name) for name, header in times.items()],
    )


def page_rows(read: DataFrame) -> DataFrame:
    """Payroll and time-clock rows of all pages in one table, and a row with the error of each bad page."""
    keys = ["page_id", "store_number", "period_start"]
    pay = payroll_rows(read).drop("saved_at").withColumn("kind", F.lit("payroll"))
    clock = timeclock_rows(read).drop("saved_at").withColumns({"kind": F.lit("timeclock"), "row_type": F.lit("shift")})
    bad = read.where(F.col("kind").isin("payroll", "timeclock") & F.col("error").isNotNull()).select(*keys, "kind", "employee_number", "error")
    out = pay.unionByName(clock, allowMissingColumns=True).unionByName(bad, allowMissingColumns=True)
    return out.select(*keys, "kind", "error", *[c for c in out.columns if c not in (*keys, "kind", "error")])


def royalty_records(read: DataFrame) -> DataFrame:
    """Royalty sales, fees and rates that each royalty page states for its store, or its error."""
    pages = read.where(F.col("kind") == "royalty")
    row = F.get(F.filter("rows", lambda r: F.get(r, F.lit(0)) == F.col("store_number")), F.lit(0))
    pages = pages.withColumn("cells", row)
    error = F.coalesce("error", F.when(F.col("cells").isNull(), "no row for the store").when(F.size("cells") < ROYALTY_CELLS, "cells missing"))
    pages = pages.withColumn("error", error)

    def ok(value: Column) -> Column:
        return F.when(F.col("error").isNull(), value)

    amounts = {"royalty_sales": "Royalty Sales", "royalty": "Royalty", "advertising": "Advertising", "media": "Media"}
    rates = {"royalty_pct": "Royalty %", "advertising_pct": "Advertising %", "media_pct": "Media %"}
    return pages.select(
        "page_id", "saved_at", "store_number", "period_start", "period_end", "error",
        *[ok(P.parse_dollars(_cell(h))).cast(MONEY).alias(n) for n, h in amounts.items()],
        *[ok(F.trim(_cell(h)).try_cast("decimal(9,4)")).alias(n) for n, h in rates.items()],
        ok(_cell("Days").try_cast("int")).alias("days"), ok(_cell("State")).alias("state_id"),
    )


def page_completeness(read: DataFrame, expected: DataFrame) -> DataFrame:
    """Per expected (period_start, store_number), whether its saved pages are complete.

    They are if the newest good payroll page lists employees, as many employees
    have a good time-clock page, and none has only bad ones.
    """
    keys = ["period_start", "store_number"]
    last = expected.select(*keys, F.date_add("period_start", 13).alias("period_end"))
    asked = read.join(last, [*keys, "period_end"], "left_semi")
    counts = payroll_rows(asked).where(F.col("row_type") == "employee").groupBy("page_id").agg(F.count("*").alias("employees"))
    newest = asked.where((F.col("kind") == "payroll") & F.col("error").isNull()).groupBy(*keys).agg(
        F.max_by("page_id", F.struct("saved_at", "page_id")).alias("page_id")
    ).join(counts, "page_id", "left")
    clocks = asked.where((F.col("kind") == "timeclock") & (F.trim("employee_number") != "")).groupBy(*keys, "employee_number").agg(
        F.bool_or(F.col("error").isNull()).alias("good")
    ).groupBy(*keys).agg(F.count_if("good").alias("details"), F.count_if(~F.col("good")).alias("failed"))
    n = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("employees", "details", "failed")}
    complete = (n["employees"] > 0) & (n["details"] == n["employees"]) & (n["failed"] == 0)
    return expected.join(newest, keys, "left").join(clocks, keys, "left").select(*keys, *[v.alias(k) for k, v in n.items()], complete.alias("complete"))


_CLOCK_RE = r"(?i)^(\d{1,2}):(\d{2})\s*(AM|PM)$"


def _minute(c: str) -> Column:
    """Minute of the day of a time such as 9:05 PM; null if unreadable."""
    t = F.trim(c)
    hour, minute = (F.regexp_extract(t, _CLOCK_RE, i).try_cast("int") for i in (1, 2))
    afternoon = F.upper(F.regexp_extract(t, _CLOCK_RE, 3)) == "PM"
    return F.when(hour.between(1, 12) & (minute < 60), hour % 12 * 60 + minute + F.when(afternoon, 720).otherwise(0))


def adjustment_impact(shifts: DataFrame) -> DataFrame:
    """Minutes that managers' adjustments add to or take from each employee's shifts per period.

    Of several pages for one store, period and employee the newest counts.  An end
    before its start is on the next day; a shift with an unreadable time has 0 minutes.
    """
    keys = ["store_number", "period_start", "employee_number"]
    shifts = shifts.where(F.trim("employee_number") != "")
    newest = shifts.groupBy(*keys).agg(F.max_by("page_id", F.struct("saved_at", "page_id")).alias("page_id"))
    blank = {c: F.coalesce(F.trim(c), F.lit("")) == "" for c in ("adjusted_start", "adjusted_end")}
    start, end = _minute("start_time"), _minute("end_time")
    new_start = F.when(blank["adjusted_start"], start).otherwise(_minute("adjusted_start"))
    new_end = F.when(blank["adjusted_end"], end).otherwise(_minute("adjusted_end"))

    def minutes(a: Column, b: Column) -> Column:
        return F.coalesce(F.pmod(b - a, F.lit(1440)), F.lit(0)).cast("bigint")

    def moved(adjusted: str, original: str) -> Column:
        same = F.coalesce(_minute(adjusted) == _minute(original), F.trim(adjusted) == F.trim(original), F.lit(False))
        return ~blank[adjusted] & ~same

    sums = shifts.join(newest, [*keys, "page_id"], "left_semi").groupBy(*keys).agg(
        F.count("*").alias("shifts"), F.count_if(moved("adjusted_start", "start_time") | moved("adjusted_end", "end_time")).alias("adjusted_shifts"),
        F.sum(minutes(start, end)).alias("worked_minutes"), F.sum(minutes(new_start, new_end)).alias("adjusted_minutes"),
    )
    return sums.withColumn("change_minutes", F.col("adjusted_minutes") - F.col("worked_minutes"))
