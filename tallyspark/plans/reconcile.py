"""Reconciliation jobs: parse other systems' ledger exports, sum them into
cells and compare them with the recomputed ledger, plus export checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import audit as X
from tallyspark.operators import ledger as L
from tallyspark.operators import reconcile as C
from tallyspark.plans import sales
from tallyspark.sources import pos
from tallyspark.sources.tables import read_table

DEFAULT_START = dt.date(2026, 3, 1)
DEFAULT_END = dt.date(2026, 4, 11)
TEXT_COLUMNS = ["date_text", "class_text", "category", "debit", "credit", "account_number", "account_name", "memo"]


class Exports:
    """Parsed ledger exports under one root, scoped to a date range."""

    def __init__(self, spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END):
        self.spark, self.root, self.start, self.end = spark, root, start, end
        self.raw = read_table(spark, root, "ledger_export")
        self.rows = C.export_rows(self.raw)
        self.mapped = C.mapped_rows(self.rows)

    def listed_numbers(self) -> DataFrame:
        stores = pos.clean_stores(read_table(self.spark, self.root, "pos_stores"))
        return stores.where(F.coalesce(F.col("store_number"), F.lit("")) != "").select("store_number").distinct()

    def scoped(self) -> DataFrame:
        return C.in_scope(self.mapped, self.listed_numbers(), self.start, self.end)

    def cells(self) -> DataFrame:
        return C.ledger_cells(self.scoped())

    def detection(self) -> DataFrame:
        return C.combined_online(self.mapped)


def export_ledger_rows(spark: SparkSession, root: str) -> DataFrame:
    """Export rows parsed to dates, store numbers and signed decimal amounts."""
    return Exports(spark, root).rows


def merge_continuation_rows(spark: SparkSession, root: str) -> DataFrame:
    """Export rows with their continuation rows folded back in."""
    raw = read_table(spark, root, "ledger_export")
    return C.merge_continuations(raw, TEXT_COLUMNS).select(
        "file_name", "line_no", "source", *TEXT_COLUMNS, "continued"
    )


def export_category_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Export category labels mapped onto the ledger's category names."""
    return C.category_mapping(Exports(spark, root).rows)


def export_ledger_cells(spark: SparkSession, root: str) -> DataFrame:
    """Exports summed into cells by source, date, store and category."""
    return Exports(spark, root).cells()


def combined_online_detection(spark: SparkSession, root: str) -> DataFrame:
    """Exports that report online sales as one combined deposit line."""
    return Exports(spark, root).detection()


def sales_export_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The recomputed ledger against the vendor's export, cell by cell."""
    ex = Exports(spark, root)
    right = ex.cells().where(F.col("source") == "vendor").drop("source", "rows")
    left = sales.daily_sales_ledger(spark, root)
    vendor_mapped = ex.mapped.where(F.col("source") == "vendor")
    ignored = C.ignored_cells(vendor_mapped, ex.detection().where(F.col("source") == "vendor"))
    return C.compare(left, right, ignored)


def category_match_rates(spark: SparkSession, root: str) -> DataFrame:
    """Share of stores whose vendor value the ledger matches, per category and date."""
    return C.match_rates(sales_export_comparison(spark, root))


def discrepancy_report(spark: SparkSession, root: str) -> DataFrame:
    """Mismatch lines and counted lists of one-sided categories per store-day."""
    return C.discrepancy_report(sales_export_comparison(spark, root))


def unbalanced_export_days(spark: SparkSession, root: str) -> DataFrame:
    """Store-days of a raw export whose debits and credits differ."""
    return C.unbalanced_days(Exports(spark, root).rows)


def missing_account_fields(spark: SparkSession, root: str) -> DataFrame:
    """Export rows lacking an account number, account name or memo."""
    return C.missing_account_fields(Exports(spark, root).rows)


def account_mapping_check(spark: SparkSession, root: str) -> DataFrame:
    """Vendor account numbers and names against the books' mapping."""
    return C.check_accounts(Exports(spark, root).scoped())


def account_mapping_diff(spark: SparkSession, root: str) -> DataFrame:
    """Vendor and books category-to-account mappings compared."""
    scoped = Exports(spark, root).scoped()
    return C.diff_account_mappings(scoped.where(F.col("source") == "vendor"), scoped.where(F.col("source") == "books"))


def export_validation(spark: SparkSession, root: str) -> DataFrame:
    """Reject exports that are empty after filtering or hold no expected category."""
    ex = Exports(spark, root)
    return C.validate_exports(ex.mapped, ex.scoped())


def _checked_adjustments(spark: SparkSession, root: str) -> DataFrame:
    ex = Exports(spark, root)
    expected = C.expected_adjustments(read_table(spark, root, "expected_adjustments"), ex.start, ex.end)
    return C.check_adjustments(expected, ex.cells().where(F.col("source") == "vendor"), ex.listed_numbers())


def adjustment_check(spark: SparkSession, root: str) -> DataFrame:
    """Register adjustments that finance expects, looked up in the vendor's export and graded."""
    return _checked_adjustments(spark, root)


def adjustment_check_totals(spark: SparkSession, root: str) -> DataFrame:
    """Counts and amounts of the expected adjustments per grade and overall."""
    return C.adjustment_totals(_checked_adjustments(spark, root))


def online_memo_routing(spark: SparkSession, root: str) -> DataFrame:
    """Online card lines of both exports, and the other deposits booked under their category."""
    return C.route_by_memo(Exports(spark, root).scoped())


def retroactive_drawer_check(spark: SparkSession, root: str) -> DataFrame:
    """Drawer entries made after their business date against the vendor's export."""
    window = pos.ledger_window(DEFAULT_START, DEFAULT_END)
    led = L.Ledger(pos.PosTables(spark, root, window), window)
    return C.late_entries_in_export(X.drawer_audit(led.drawer_events(), led.days), export_ledger_cells(spark, root))


def comparison_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Tables and exported stores that each business date still lacks."""
    days = (DEFAULT_END - DEFAULT_START).days + 1
    dates = spark.range(days).select(F.date_add(F.lit(DEFAULT_START), F.col("id").cast("int")).alias("business_date"))
    required = ["pos_stores", "pos_tickets", "pos_ticket_lines", "pos_payments", "pos_drawer"]
    present = None
    for name in [*required, "pos_journal"]:
        rows = read_table(spark, root, name).where(F.col("snapshot_date").between(DEFAULT_START, DEFAULT_END))
        found = rows.select(F.col("snapshot_date").alias("business_date"), F.lit(name).alias("name")).distinct()
        present = found if present is None else present.unionByName(found)
    stores = pos.clean_stores(read_table(spark, root, "pos_stores")).where(F.coalesce("store_number", F.lit("")) != "")
    stores = stores.select(F.col("snapshot_date").alias("business_date"), "store_number").distinct()
    return C.comparison_readiness(dates, present, required, stores, export_ledger_cells(spark, root))
