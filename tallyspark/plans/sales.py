"""Sales-ledger jobs: typed views, attribution and the daily ledger.

Each function takes a SparkSession and the folder holding the delivered
tables and returns a lazy DataFrame; nothing runs until the caller writes
or collects it.  Ranges default to the period the ledger is reconciled
over and can be passed explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import attribution as A
from tallyspark.operators import ledger as L
from tallyspark.session import scratch_path
from tallyspark.sources import exports, ingest, pos
from tallyspark.sources.pos import PosTables, ledger_window
from tallyspark.sources.tables import read_table

DEFAULT_START = "2026-03-01"
DEFAULT_END = "2026-04-11"


def _ledger(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END, routes=None) -> L.Ledger:
    window = ledger_window(start, end, routes=routes)
    return L.Ledger(PosTables(spark, root, window), window)


# Typed views ---------------------------------------------------------------


def clean_payments(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered payment row, trimmed and typed."""
    return PosTables(spark, root).payments()


def clean_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered ticket copy, trimmed and typed."""
    return PosTables(spark, root).tickets()


def clean_ticket_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every ticket summary line with decimal amounts."""
    return PosTables(spark, root).lines().select(
        "snapshot_date", "line_no", "store_id", "ticket_number", "category_id", "taxable", "non_taxable", "total"
    )


def clean_drawer_events(spark: SparkSession, root: str) -> DataFrame:
    """Every cash-drawer event, dated by its transaction time."""
    return PosTables(spark, root).drawer()


def scan_window_payments(spark: SparkSession, root: str, start="2026-03-08", end="2026-03-14", back=3, ahead=30) -> DataFrame:
    """Payments a ledger run over [start, end] reads."""
    window = ledger_window(start, end, back, ahead)
    return pos.scan_window_rows(PosTables(spark, root, window).payments(), window)


# Attribution ---------------------------------------------------------------


def store_id_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Store id to store number per snapshot, listed and carried forward."""
    tables = PosTables(spark, root)
    return A.store_id_mapping(tables.stores(), tables.tickets())


def sales_attribution(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Summary lines attributed to the payment dates of their own snapshot."""
    led = _ledger(spark, root, start, end)
    return led.attr.sales_attribution().select(
        "business_date", "snapshot_date", "line_no", "ticket_number", "category_id", "taxable", "non_taxable", "total"
    )


def stale_refund_copies(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Copies dropped because the date's own snapshot shows the ticket refunded."""
    led = _ledger(spark, root, start, end)
    a = led.attr
    return A.stale_refund_copies(a.tickets, a.lines_raw, a.payments, led.window)


def ticket_flags(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """One row per paid ticket, store and date with nine any-copy flags."""
    return _ledger(spark, root, start, end).flags()


_TENDER_COLUMNS = [
    "business_date", "store_id", "snapshot_date", "line_no", "ticket_number", "payment_type_id", "payment_name_id",
    "processing_status_id", "name", "tlen", "tendered", "change", "tip", "tip_paid", "online", "in_store",
    "gift_sale", "cancelled", "refund",
]


def paid_tenders(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Every payment row dated on a paid ticket's date, with the ticket's store and flags."""
    led = _ledger(spark, root, start, end)
    return led.attr.paid_tenders().select(*_TENDER_COLUMNS)


def online_refund_tickets(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Refunded online tickets paid with a tokenized card."""
    return A.online_refund_keys(_ledger(spark, root, start, end).attr.paid_tenders())


def eligible_card_payments(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Type-14 card rows marked eligible or not by processing status."""
    return (
        _ledger(spark, root, start, end)
        .tenders()
        .where(F.col("card_row"))
        .select(
            "business_date", "store_id", "snapshot_date", "line_no", "ticket_number", "processing_status_id",
            F.col("card_rows").cast("bigint").alias("card_rows"), "eligible",
        )
    )


# Ledger categories ---------------------------------------------------------


def _lines(spark, root, categories, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return L.non_zero(_ledger(spark, root, start, end).line_part(categories))


def _tenders(spark, root, categories, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return L.non_zero(_ledger(spark, root, start, end).tender_part(categories))


def taxable_sales_and_tax(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Subject to Tax and Sales Tax per store-day, attributed to the payment date."""
    return _lines(spark, root, ["Subject to Tax", "Sales Tax"], start, end)


def non_taxable_sales(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Non-Taxable Sales net of discounts and donations, posted by sign."""
    return _lines(spark, root, ["Non-Taxable Sales"], start, end)


def exempt_sales(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Third-party and in-store tax-exempt sales."""
    return _lines(spark, root, ["3rd Party Tax Exempt", "Tax Exempt"], start, end)


def donations(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Donation credit from summary lines of paid tickets."""
    return _lines(spark, root, ["Donation"], start, end)


def instore_card_categories(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """In-store card deposits, in-store card tips and discarded card payments."""
    return _tenders(spark, root, ["In-Store Credit Card", "In-Store Credit Card Tips", "Discarded CC"], start, end)


def online_card_categories(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Online card sales with tips, and online card tips."""
    return _tenders(spark, root, ["Online Credit card", "Online Credit Card Tips"], start, end)


def gift_card_categories(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Gift card redemptions, online gift card payments and tips, gift cards sold."""
    return _tenders(
        spark, root, ["Gift Card", "Online Gift Card", "Online Gift Card Tips", "Gift Card Sold"], start, end
    )


def house_and_delivery(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """House account and delivery-provider receivables."""
    return _tenders(spark, root, ["House Account", *sorted(set(L.DELIVERY_PROVIDERS.values()))], start, end)


def drawer_categories(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Pay-ins, payouts and the register count, late entries on their own date."""
    return L.non_zero(_ledger(spark, root, start, end).drawer_part())


def cash_over_short(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Cash over/short from the journal's last real register count."""
    return L.non_zero(_ledger(spark, root, start, end).journal_part())


def daily_sales_ledger(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END, routes=None) -> DataFrame:
    """All 24 ledger categories of every store-day in long form.

    When the point-of-sale system delivers several business dates late, in one
    consolidated snapshot, ``routes`` maps each such date to that snapshot: its
    store list and journal then stand for all of them.  Journal lines carry no
    date, so those dates share one cash over/short.
    """
    return _ledger(spark, root, start, end, routes).daily()


def ledger_csv_export(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The daily ledger written as the CSV files that other systems load, as those files hold it."""
    path = path or scratch_path(spark, "ledger-export")
    exports.write_ledger(daily_sales_ledger(spark, root), path)
    return exports.read_ledger(spark, path)


def snapshot_ingest(
    spark: SparkSession, root: str, target: str | None = None, start="2026-03-01", end="2026-03-14", force: bool = False
) -> DataFrame:
    """Payments of a pay period and the day after it, loaded into a table by snapshot date.

    Returns the target's rows of those dates.  Dates that an earlier run loaded
    completely are kept unless ``force`` is set.
    """
    target = target or scratch_path(spark, "payments")
    first, last = pos.as_date(start), pos.as_date(end) + dt.timedelta(days=1)
    dates = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    ingest.load_snapshots(read_table(spark, root, "pos_payments"), target, dates, force)
    return ingest.read_snapshots(spark, target, "pos_payments").where(F.col("snapshot_date").between(first, last))


# Trails, controls and the trial balance ---------------------------------------


def audit_evidence_export(spark: SparkSession, root: str) -> DataFrame:
    """Every source row behind every ledger cell, with its signed contribution."""
    return L.LedgerTrail(_ledger(spark, root)).rows()


def write_evidence(trail: DataFrame, path: str) -> None:
    """Store the trail by category and business date, sorted by store within files."""
    (
        trail.repartition("category", "business_date")
        .sortWithinPartitions("store_number", "source", "snapshot_date", "line_no")
        .write.mode("overwrite").partitionBy("category", "business_date").parquet(path)
    )


def ledger_trail_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Control that the audit trail adds up to the ledger for every cell."""
    led = _ledger(spark, root)
    return L.trail_consistency(led.daily(), L.LedgerTrail(led).rows())


def trial_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per store-day ledger with an online subtotal, bank deposits and totals."""
    led = _ledger(spark, root)
    return L.trial_balance(led.daily(), led.drawer_events(), led.days)


def coverage_gaps(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Expected store-days that produced no ledger, with the reason."""
    led = _ledger(spark, root, start, end)
    stores = PosTables(spark, root).stores()
    numbers = stores.where(F.coalesce(F.col("store_number"), F.lit("")) != "").select("store_number").distinct()
    # Expected pairs: every listed number on every date of the range.  The
    # numbers are expanded with a sequence of the range's dates, so no join
    # is needed and the result grows with stores times days only.
    expected = numbers.select(
        "store_number", F.explode(F.sequence(F.lit(led.window.start), F.lit(led.window.end))).alias("business_date")
    )
    have = led.daily().select("business_date", "store_number").distinct()
    gaps = expected.join(have, ["business_date", "store_number"], "left_anti")
    snap = stores.select(F.col("snapshot_date").alias("business_date")).distinct().withColumn("has_snapshot", F.lit(True))
    listed = led.days.withColumn("listed", F.lit(True))
    flags = led.flags().select("business_date", "store_id").distinct().withColumn("has_sales", F.lit(True))
    drawer = led.drawer_events().select("business_date", "store_id").distinct().withColumn("has_drawer", F.lit(True))
    j = gaps.join(snap, "business_date", "left").join(listed, ["business_date", "store_number"], "left")
    j = j.join(flags, ["business_date", "store_id"], "left").join(drawer, ["business_date", "store_id"], "left")
    reason = (
        F.when(F.col("has_snapshot").isNull(), "no snapshot")
        .when(F.col("listed").isNull(), "store not listed")
        .when(F.col("has_sales").isNull() & F.col("has_drawer").isNull(), "no sales context")
        .otherwise("all zero")
    )
    return j.select("business_date", "store_number", reason.alias("reason"))


def late_delivery_impact(spark: SparkSession, root: str, start="2026-03-01", end="2026-03-21", cutoff="2026-03-22") -> DataFrame:
    """Ledger cells that later snapshots changed: as of a cut-off against all snapshots."""
    from tallyspark.sources.pos import as_date

    window = ledger_window(start, end)
    early_tables = PosTables(spark, root, window)
    cut = as_date(cutoff)

    class _Cut(PosTables):
        def raw(self, name):
            return super().raw(name).where(F.col("snapshot_date") <= F.lit(cut))

    early = L.Ledger(_Cut(spark, root, window), window).daily()
    final = L.Ledger(early_tables, window).daily()
    keys = ["business_date", "store_number", "category"]
    zero = F.lit(0).cast("decimal(18,2)")
    j = early.select(*keys, F.col("debit").alias("early_debit"), F.col("credit").alias("early_credit")).join(
        final.select(*keys, F.col("debit").alias("final_debit"), F.col("credit").alias("final_credit")), keys, "full"
    )
    v = {k: F.coalesce(F.col(k), zero) for k in ("early_debit", "early_credit", "final_debit", "final_credit")}
    return j.select(
        *keys, *[x.alias(k) for k, x in v.items()],
        (v["final_debit"] + v["final_credit"] - v["early_debit"] - v["early_credit"]).cast("decimal(18,2)").alias("change"),
    ).where((F.col("early_debit") != F.col("final_debit")) | (F.col("early_credit") != F.col("final_credit")))
