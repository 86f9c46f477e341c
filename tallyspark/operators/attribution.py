"""Attribute snapshot copies of tickets, summary lines and payments to business dates.

A ticket counts on every date it was paid.  Within one snapshot, a ticket
copy or summary line is attributed to each distinct payment date found in
that same snapshot; identical rows inside one snapshot collapse, while
copies delivered by different snapshots all count.  When the business
date's own snapshot marks a ticket refunded, copies of it from other
snapshots are stale and dropped.

All steps are joins and aggregates keyed by ticket number and date, so they
shuffle on high-cardinality keys and stay balanced even when one store
carries a large share of the sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.sources.pos import ScanWindow

LINE_VALUES = ["store_id", "ticket_number", "category_id", "taxable", "non_taxable", "total"]
TICKET_VALUES = [
    "store_id", "ticket_number", "exempt", "non_exempt", "ticket_type_id", "status_id", "refund", "creation_time",
]

# Ticket type and status codes that classify a ticket.
IN_STORE_TYPES = ["1", "2", "3", "4", "6", "7"]
ONLINE_TYPE = "5"
THIRD_PARTY_TYPE = "8"
TYPE_1_7 = ["1", "7"]
GIFT_SALE_STATUS = "8"
CANCELLED_STATUS = "2"

FLAG_COLUMNS = [
    "exempt", "non_exempt", "third_party", "type_1_7", "in_store", "online", "gift_sale", "cancelled", "refund",
]


def store_days(stores: DataFrame, window: ScanWindow) -> DataFrame:
    """(business_date, store_number) -> store_id for every listed store-day.

    A store-day exists when the business date's own snapshot lists the store
    number; its store id is the first such row's id in file order.
    """
    listed = window.own_rows(stores.where(F.coalesce("store_number", F.lit("")) != ""))
    return listed.groupBy("business_date", "store_number").agg(
        F.min_by("store_id", "line_no").alias("store_id"), F.min_by("state", "line_no").alias("state")
    )


def store_id_mapping(stores: DataFrame, tickets: DataFrame) -> DataFrame:
    """Store id to number per snapshot, as listed that day and carried forward.

    The carried number fills a snapshot that does not list an id with the
    number from the latest earlier snapshot that did, else ``Unknown-<id>``.
    """
    listed = (
        stores.where(F.col("store_id").isNotNull() & (F.col("store_id") != ""))
        .groupBy("snapshot_date", "store_id")
        .agg(F.min_by("store_number", "line_no").alias("day_number"))
        .withColumn("listed", F.lit(True))
    )
    ids = (
        stores.select("snapshot_date", "store_id")
        .unionByName(tickets.select("snapshot_date", "store_id"))
        .where(F.col("store_id").isNotNull() & (F.col("store_id") != ""))
        .distinct()
    )
    by_id = Window.partitionBy("store_id").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)
    out = ids.join(listed, ["snapshot_date", "store_id"], "left")
    # The latest listing counts even if its number is null.
    latest = F.last(F.when(F.col("listed"), F.struct("day_number")), ignorenulls=True).over(by_id)
    return out.select(
        "snapshot_date",
        "store_id",
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        "day_number",
        F.when(latest.isNotNull(), latest["day_number"])
        .otherwise(F.concat(F.lit("Unknown-"), F.col("store_id")))
        .alias("carried_number"),
    )


def first_rows(rows: DataFrame, keys: list, order: str) -> DataFrame:
    """The first row (by ``order``) of each set of rows equal in ``keys``, dealt out by ticket and snapshot.

    One sort finds equal rows and also serves the joins by ticket and snapshot,
    so a task holds its rows once, and no table of groups beside them.
    """
    by_ticket = ["ticket_number", "snapshot_date"]
    equal = Window.partitionBy(*by_ticket, *[c for c in keys if c not in by_ticket]).orderBy(order)
    return rows.repartition(*by_ticket).withColumn("_at", F.row_number().over(equal)).where(F.col("_at") == 1).drop("_at")


def payment_pairs(payments: DataFrame, window: ScanWindow) -> DataFrame:
    """Distinct (snapshot, ticket, business_date) with a payment dated in range."""
    dated = payments.where(window.snapshots() & window.dates()).select("snapshot_date", "ticket_number", "business_date")
    return first_rows(dated, ["business_date"], "business_date")


def attribute(rows: DataFrame, pairs: DataFrame, value_cols: list) -> DataFrame:
    """One copy of each row per payment date of its own snapshot.

    Rows equal in every column but line_no collapse within a snapshot.
    """
    kept = first_rows(rows.select("snapshot_date", *value_cols, "line_no"), value_cols, "line_no")
    return kept.join(pairs, ["ticket_number", "snapshot_date"]).select("snapshot_date", *value_cols, "business_date", "line_no")


def refunded_on_own_date(tickets: DataFrame) -> DataFrame:
    """(business_date, store_id, ticket_number) whose own snapshot shows a refund."""
    return (
        tickets.where(F.col("refund"))
        .select(F.col("snapshot_date").alias("business_date"), "store_id", "ticket_number")
        .distinct()
    )


def drop_stale_tickets(copies: DataFrame, refunded: DataFrame) -> DataFrame:
    c, r = copies.alias("c"), refunded.alias("r")
    cond = [
        F.col("c.business_date") == F.col("r.business_date"),
        F.col("c.store_id") == F.col("r.store_id"),
        F.col("c.ticket_number") == F.col("r.ticket_number"),
        F.col("c.snapshot_date") != F.col("c.business_date"),
    ]
    return c.join(r, cond, "left_anti")


def drop_stale_lines(lines: DataFrame, refunded: DataFrame) -> DataFrame:
    keys = refunded.select("business_date", "ticket_number").distinct()
    c, r = lines.alias("c"), keys.alias("r")
    cond = [
        F.col("c.business_date") == F.col("r.business_date"),
        F.col("c.ticket_number") == F.col("r.ticket_number"),
        F.col("c.snapshot_date") != F.col("c.business_date"),
    ]
    return c.join(r, cond, "left_anti")


def stale_refund_copies(tickets: DataFrame, lines: DataFrame, payments: DataFrame, window: ScanWindow) -> DataFrame:
    """Ticket and line copies removed because the date's own snapshot shows a refund."""
    pairs = payment_pairs(payments, window)
    refunded = refunded_on_own_date(tickets)
    t_copies = attribute(tickets, pairs, TICKET_VALUES)
    l_copies = attribute(lines, pairs, LINE_VALUES)
    stale_t = t_copies.join(refunded, ["business_date", "store_id", "ticket_number"], "left_semi").where(
        F.col("snapshot_date") != F.col("business_date")
    )
    stale_l = l_copies.join(
        refunded.select("business_date", "ticket_number").distinct(), ["business_date", "ticket_number"], "left_semi"
    ).where(F.col("snapshot_date") != F.col("business_date"))
    cols = ["business_date", "ticket_number", "kind", "snapshot_date", "line_no"]
    return stale_t.withColumn("kind", F.lit("ticket")).select(cols).unionByName(
        stale_l.withColumn("kind", F.lit("line")).select(cols)
    )


def _any(cond) -> F.Column:
    return F.bool_or(F.coalesce(cond, F.lit(False)))


def flags_from_copies(copies: DataFrame) -> DataFrame:
    """One row per (business_date, store_id, ticket) with any-copy flags."""
    tt, st = F.col("ticket_type_id"), F.col("status_id")
    return copies.groupBy("business_date", "store_id", "ticket_number").agg(
        _any(F.col("exempt")).alias("exempt"),
        _any(F.col("non_exempt")).alias("non_exempt"),
        _any(tt == THIRD_PARTY_TYPE).alias("third_party"),
        _any(tt.isin(TYPE_1_7)).alias("type_1_7"),
        _any(tt.isin(IN_STORE_TYPES)).alias("in_store"),
        _any(tt == ONLINE_TYPE).alias("online"),
        _any(st == GIFT_SALE_STATUS).alias("gift_sale"),
        _any(st == CANCELLED_STATUS).alias("cancelled"),
        _any(F.col("refund")).alias("refund"),
    )


class Attribution:
    """Shared attribution of one scan window, built lazily from cleaned tables.

    The ledger, its categories and the audit trails all read the same ticket
    flags, attributed lines and paid tenders from here.
    """

    def __init__(
        self, tickets: DataFrame, lines: DataFrame, payments: DataFrame, window: ScanWindow, drop_stale: bool = True
    ):
        self.window = window
        self.drop_stale = drop_stale
        self.payments = payments.where(window.snapshots())
        self.tickets = tickets.where(window.snapshots())
        self.lines_raw = lines.where(window.snapshots())
        self.pairs = payment_pairs(self.payments, window)
        self.refunded = refunded_on_own_date(self.tickets)

    def ticket_copies(self) -> DataFrame:
        copies = attribute(self.tickets, self.pairs, TICKET_VALUES)
        return drop_stale_tickets(copies, self.refunded) if self.drop_stale else copies

    def flags(self) -> DataFrame:
        return flags_from_copies(self.ticket_copies())

    def attributed_lines(self) -> DataFrame:
        """Attributed summary lines, stale refund copies removed unless kept."""
        lines = attribute(self.lines_raw, self.pairs, LINE_VALUES)
        return drop_stale_lines(lines, self.refunded) if self.drop_stale else lines

    def sales_attribution(self) -> DataFrame:
        """Attributed lines before stale copies are removed."""
        return attribute(self.lines_raw, self.pairs, LINE_VALUES)

    def flagged_lines(self, flags: DataFrame | None = None) -> DataFrame:
        """Attributed lines joined to the flags of their ticket and date."""
        flags = self.flags() if flags is None else flags
        return self.attributed_lines().drop("store_id").join(flags, ["business_date", "ticket_number"])

    def paid_tenders(self, flags: DataFrame | None = None) -> DataFrame:
        """Every payment row dated on a paid ticket's date, with store and flags."""
        flags = self.flags() if flags is None else flags
        pays = self.payments.where(self.window.dates())
        return pays.join(
            flags.select("business_date", "ticket_number", "store_id", "online", "in_store", "gift_sale", "cancelled", "refund"),
            ["business_date", "ticket_number"],
        )


def online_refund_keys(tenders: DataFrame) -> DataFrame:
    """Refunded online tickets with a tokenized (tlen 32) payment that date."""
    tokenized = tenders.where((F.col("tlen") == 32) & F.col("refund") & F.col("online") & F.col("store_id").isNotNull())
    return tokenized.select("business_date", "store_id", "ticket_number").distinct()


def mark_cards(tenders: DataFrame) -> DataFrame:
    """Add online_refund, card_row, card_rows and eligible to paid tenders.

    A type-14 row is eligible when settled (status 4), or open (status 2)
    and the only card row of its ticket and payment date across snapshots.
    """
    per_ticket = Window.partitionBy("store_id", "ticket_number", "business_date")
    refunded = F.col("refund") & F.col("online") & F.col("store_id").isNotNull()
    t = tenders.withColumn("online_refund", refunded & F.bool_or(F.col("tlen") == 32).over(per_ticket))
    card_row = (F.col("payment_type_id") == "14") & ~F.col("gift_sale") & ~F.col("online_refund")
    t = t.withColumn("card_row", F.coalesce(card_row, F.lit(False)))
    t = t.withColumn("card_rows", F.count_if(F.col("card_row")).over(per_ticket))
    status = F.col("processing_status_id")
    eligible = (status == "4") | ((status == "2") & (F.col("card_rows") == 1))
    return t.withColumn("eligible", F.col("card_row") & F.coalesce(eligible, F.lit(False)))
