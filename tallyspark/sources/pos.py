"""Typed views of the POS snapshot tables and the scan window.

Each ``clean_*`` function is one projection over a raw snapshot table:
codes are trimmed text, amounts are exact decimals (unparsable text counts
as 0), booleans are read exactly, and times are parsed without any time
zone.  ``snapshot_date`` and ``line_no`` are kept from delivery, so source
order survives every later shuffle.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions import parse as P
from tallyspark.sources.tables import read_table


@dataclass(frozen=True)
class ScanWindow:
    """Business-date range plus the snapshot folders scanned around it.

    A row delivered ``back`` days before the range or up to ``ahead`` days
    after it can still count for a date inside the range (late payouts,
    payments after midnight, restated tickets).
    """

    start: dt.date
    end: dt.date
    back: int = 3
    ahead: int = 30
    # Business dates that were delivered in another date's snapshot: (business date, snapshot date).
    routes: tuple[tuple[dt.date, dt.date], ...] = ()

    @property
    def first_snapshot(self) -> dt.date:
        return self.start - dt.timedelta(days=self.back)

    @property
    def last_snapshot(self) -> dt.date:
        return self.end + dt.timedelta(days=self.ahead)

    def snapshots(self, c="snapshot_date"):
        """Predicate on the snapshot date; prunes folders at the scan."""
        return F.col(c).between(F.lit(self.first_snapshot), F.lit(self.last_snapshot))

    def dates(self, c="business_date"):
        return F.col(c).between(F.lit(self.start), F.lit(self.end))

    def own_rows(self, rows: DataFrame) -> DataFrame:
        """``rows`` of the snapshots that belong to dates of the range, with that ``business_date``.

        A date's own snapshot is the one of the same date, or the one it is
        routed to; a snapshot that serves several dates gives its rows to each.
        """
        if not self.routes:
            return rows.where(self.dates("snapshot_date")).withColumn("business_date", F.col("snapshot_date"))
        own = {self.start + dt.timedelta(days=i): None for i in range((self.end - self.start).days + 1)}
        own = {date: date for date in own} | {date: snapshot for date, snapshot in self.routes if date in own}
        served = F.array(*[F.struct(F.lit(d).alias("date"), F.lit(s).alias("snapshot")) for d, s in own.items()])
        mine = F.filter(served, lambda x: x["snapshot"] == F.col("snapshot_date"))
        dates = F.explode(F.transform(mine, lambda x: x["date"])).alias("business_date")
        return rows.where(F.col("snapshot_date").isin(sorted(set(own.values())))).select("*", dates)


def as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def ledger_window(start="2026-03-01", end="2026-04-11", back=3, ahead=30, routes=None) -> ScanWindow:
    """``routes`` maps business dates to the snapshot that delivered them, where that is another date's."""
    pairs = tuple(sorted((as_date(d), as_date(s)) for d, s in (routes or {}).items()))
    return ScanWindow(as_date(start), as_date(end), back, ahead, pairs)


def _source(df: DataFrame) -> list:
    return [F.col("snapshot_date"), F.col("line_no")]


def clean_payments(raw: DataFrame) -> DataFrame:
    """Typed payment rows; business_date is the date of the payment time."""
    t = P.trim_text
    payment_time = P.parse_time("Payment_Date", (P.ISO_SECONDS, P.US_24_MINUTES, P.US_12_SECONDS))
    processed_time = P.parse_time("Processed_Date", (P.ISO_SECONDS, P.US_24_MINUTES, P.US_12_SECONDS))
    txn = t("Transaction_ID")
    return raw.select(
        *_source(raw),
        t("Ticket_Number").alias("ticket_number"),
        payment_time.alias("payment_time"),
        processed_time.alias("processed_time"),
        txn.alias("transaction_id"),
        F.coalesce(F.length(txn), F.lit(0)).cast("int").alias("tlen"),
        t("Payment_Type_ID").alias("payment_type_id"),
        t("Payment_Name_ID").alias("payment_name_id"),
        t("Processing_Status_ID").alias("processing_status_id"),
        t("Name").alias("name"),
        P.parse_money("Tendered_Amount").alias("tendered"),
        P.parse_money("Change").alias("change"),
        P.parse_money("Tip_Amount").alias("tip"),
        P.parse_exact_true("Tip_Paid").alias("tip_paid"),
        payment_time.cast("date").alias("business_date"),
    )


def clean_tickets(raw: DataFrame) -> DataFrame:
    """Typed ticket copies with exemption, refund and creation time."""
    t = P.trim_text
    return raw.select(
        *_source(raw),
        t("Store_ID").alias("store_id"),
        t("Ticket_Number").alias("ticket_number"),
        P.parse_exact_true("Tax_Exempt").alias("exempt"),
        P.parse_exact_false("Tax_Exempt").alias("non_exempt"),
        t("Ticket_Type_ID").alias("ticket_type_id"),
        t("Status_ID").alias("status_id"),
        P.parse_exact_true("Refund").alias("refund"),
        P.parse_time("Creation_Date", (P.ISO_SECONDS, P.US_12_SECONDS)).alias("creation_time"),
    )


def clean_ticket_lines(raw: DataFrame) -> DataFrame:
    """Typed summary lines: one row per ticket and amount category."""
    t = P.trim_text
    return raw.select(
        *_source(raw),
        t("Store_ID").alias("store_id"),
        t("Ticket_Number").alias("ticket_number"),
        t("Category_ID").alias("category_id"),
        P.parse_money("Taxable_Amount").alias("taxable"),
        P.parse_money("Non_Taxable_Amount").alias("non_taxable"),
        P.parse_money("Total").alias("total"),
    )


def clean_drawer_events(raw: DataFrame) -> DataFrame:
    """Typed cash-drawer events dated by their transaction time."""
    t = P.trim_text
    transaction_time = P.parse_time("Transaction_Date")
    return raw.select(
        *_source(raw),
        t("Store_ID").alias("store_id"),
        t("Transaction_ID").alias("transaction_id"),
        transaction_time.alias("transaction_time"),
        P.parse_time("Create_Date").alias("create_time"),
        t("Transaction_Type_Name").alias("type_name"),
        t("Status").alias("status"),
        P.parse_money("Amount").alias("amount"),
        transaction_time.cast("date").alias("business_date"),
    )


def clean_stores(raw: DataFrame) -> DataFrame:
    t = P.trim_text
    return raw.select(
        *_source(raw),
        t("Store_ID").alias("store_id"),
        t("Store_Number").alias("store_number"),
        t("State").alias("state"),
    )


def clean_journal(raw: DataFrame) -> DataFrame:
    t = P.trim_text
    return raw.select(
        *_source(raw),
        t("Store_Number").alias("store_number"),
        t("Action").alias("action"),
        P.parse_money_or_null("Amount").alias("amount"),
        F.col("Comments").alias("comments"),
    )


def clean_employees(raw: DataFrame) -> DataFrame:
    t = P.trim_text
    return raw.select(
        *_source(raw),
        t("Employee_ID").alias("employee_id"),
        t("Employee_Number").alias("employee_number_text"),
        t("First_Name").alias("first_name"),
        t("Middle_Name").alias("middle_name"),
        t("Last_Name").alias("last_name"),
    )


def clean_punches(raw: DataFrame) -> DataFrame:
    t = P.trim_text
    return raw.select(
        *_source(raw),
        t("Store_ID").alias("store_id"),
        t("Employee_ID").alias("employee_id"),
        t("Start").alias("start_text"),
        t("End").alias("end_text"),
        t("Creation_Time").alias("creation_time"),
    )


_CLEANERS = {
    "pos_payments": clean_payments,
    "pos_tickets": clean_tickets,
    "pos_ticket_lines": clean_ticket_lines,
    "pos_drawer": clean_drawer_events,
    "pos_stores": clean_stores,
    "pos_journal": clean_journal,
    "pos_employees": clean_employees,
    "pos_punches": clean_punches,
}


class PosTables:
    """Cleaned POS tables under one root, optionally limited to a scan window.

    The snapshot filter is applied to the raw scan so that it reaches the
    Parquet reader (partition pruning, or row-group skipping on one file).
    """

    def __init__(self, spark: SparkSession, root: str, window: ScanWindow | None = None):
        self.spark = spark
        self.root = root
        self.window = window

    def raw(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.root, name)
        if self.window is not None:
            df = df.where(self.window.snapshots())
        return df

    def clean(self, name: str) -> DataFrame:
        return _CLEANERS[name](self.raw(name))

    def payments(self) -> DataFrame:
        return self.clean("pos_payments")

    def tickets(self) -> DataFrame:
        return self.clean("pos_tickets")

    def lines(self) -> DataFrame:
        return self.clean("pos_ticket_lines")

    def drawer(self) -> DataFrame:
        return self.clean("pos_drawer")

    def stores(self) -> DataFrame:
        return self.clean("pos_stores")

    def journal(self) -> DataFrame:
        return self.clean("pos_journal")


def scan_window_rows(rows: DataFrame, window: ScanWindow, date_col: str = "business_date") -> DataFrame:
    """Rows delivered inside the scan window and dated inside the range."""
    return rows.where(window.snapshots() & window.dates(date_col))
