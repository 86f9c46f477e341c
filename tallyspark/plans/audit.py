"""Audit jobs: trails behind ledger categories and checks that explain
differences, each over the whole delivered tables or the ledger's window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import attribution as A
from tallyspark.operators import audit as X
from tallyspark.operators import ledger as L
from tallyspark.operators import reconcile, variance
from tallyspark.plans import reconcile as plan_reconcile
from tallyspark.plans import sales
from tallyspark.sources.pos import PosTables, ledger_window


def _ledger(spark, root) -> L.Ledger:
    window = ledger_window(sales.DEFAULT_START, sales.DEFAULT_END)
    return L.Ledger(PosTables(spark, root, window), window)


def settlement_date_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Payments on the ticket's creation day whose processed date differs or is missing."""
    t = PosTables(spark, root)
    return X.settlement_date_mismatches(t.tickets(), t.payments())


def restated_tickets(spark: SparkSession, root: str) -> DataFrame:
    """All payment rows of tickets whose payments arrived in several snapshots."""
    return X.restated_tickets(PosTables(spark, root).payments())


def late_register_audits(spark: SparkSession, root: str) -> DataFrame:
    """Register counts found in later snapshots for store-days lacking their own."""
    t = PosTables(spark, root)
    return X.late_register_audits(t.drawer(), t.stores())


def ticket_history(spark: SparkSession, root: str, wanted: DataFrame | None = None, suffix: str = "00") -> DataFrame:
    """Every delivered version of the wanted tickets and their payments.

    ``wanted`` is a DataFrame of ticket numbers; by default, the tickets
    whose number ends in ``suffix`` (a sample used for spot checks).
    """
    t = PosTables(spark, root)
    tickets, payments = t.tickets(), t.payments()
    if wanted is None:
        wanted = (
            tickets.select("ticket_number").unionByName(payments.select("ticket_number"))
            .where(F.col("ticket_number").endswith(suffix)).distinct()
        )
    return X.ticket_history(tickets, payments, wanted)


def store_activity(spark: SparkSession, root: str) -> DataFrame:
    """Ticket counts per snapshot and store id, unmapped ids set aside."""
    t = PosTables(spark, root)
    return X.store_activity(t.tickets(), A.store_id_mapping(t.stores(), t.tickets()))


def token_card_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Tokenized card payments split by tip-paid flag per store-day."""
    return X.token_card_patterns(_ledger(spark, root).attr.paid_tenders())


def _gift_inputs(spark, root):
    led = _ledger(spark, root)
    flags = led.flags()
    return flags, led.attr.paid_tenders(flags), led.attr.flagged_lines(flags), led.days


def gift_sale_audit(spark: SparkSession, root: str) -> DataFrame:
    """Gift-card sales per store-day from tenders and from summary lines."""
    return X.gift_sale_audit(*_gift_inputs(spark, root))


def join_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Per gift-sale ticket, how much a lines-to-payments join would overstate it."""
    return X.join_fanout(*_gift_inputs(spark, root))


def join_fanout_totals(spark: SparkSession, root: str) -> DataFrame:
    """Overstatement totals by payment row count and by tender mix."""
    return X.fanout_totals(join_fanout(spark, root))


def sales_line_audit(spark: SparkSession, root: str) -> DataFrame:
    """Trail of every summary line for the taxable, tax and exempt categories."""
    led = _ledger(spark, root)
    a = led.attr
    attributed = a.attributed_lines()
    every = a.lines_raw
    seen = a.sales_attribution().select("snapshot_date", "line_no").distinct()
    unattributed = every.join(seen, ["snapshot_date", "line_no"], "left_anti")
    return X.sales_line_audit(attributed, unattributed, led.flags(), led.days)


def online_card_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every paid tender bucketed for the online card categories."""
    return X.online_card_audit(_ledger(spark, root).tenders())


def instore_card_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every paid tender bucketed for the in-store card categories."""
    return X.instore_card_audit(_ledger(spark, root).tenders())


def three_way_card_check(spark: SparkSession, root: str) -> DataFrame:
    """Recomputed card totals and tips against both external exports."""
    return X.three_way_card_check(sales.daily_sales_ledger(spark, root), plan_reconcile.export_ledger_cells(spark, root))


def variance_explanations(spark: SparkSession, root: str) -> DataFrame:
    """Each in-store card or tip variance against the vendor's export, with the payments that explain it."""
    led = _ledger(spark, root)
    categories = [variance.CARD, variance.CARD_TIPS]
    ours = L.non_zero(led.tender_part(categories))
    theirs = plan_reconcile.Exports(spark, root).cells().where((F.col("source") == "vendor") & F.col("category").isin(categories))
    return variance.explain_card_variances(reconcile.compare(ours, theirs), led.attr.paid_tenders(), led.days)


def drawer_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every pay-in and payout row with whether and how it counts."""
    led = _ledger(spark, root)
    return X.drawer_audit(led.drawer_events(), led.days).drop("create_time")


def register_recount_audit(spark: SparkSession, root: str) -> DataFrame:
    """Register count with cancelled recounts removed, beside the ledger's count."""
    led = _ledger(spark, root)
    journal = led.tables.journal().where(led.window.dates("snapshot_date"))
    counts = L.register_counts(led.drawer_events())
    ledger_counts = L.name_stores(counts, led.days)
    return X.register_recount_audit(led.drawer_events(), journal, led.days, ledger_counts)
