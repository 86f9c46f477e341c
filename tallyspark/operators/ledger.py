"""The daily sales ledger: 24 debit and credit totals per store-day.

Each category is declared once, as a rule of (category, side, predicate,
amount) over one source: flagged summary lines, paid tenders, drawer events
or the journal.  The ledger sums every rule with one conditional aggregate
per source (partial aggregation before the shuffle), and the audit trail
explodes the same rules per row, so the two cannot drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.parse import MONEY
from tallyspark.operators import attribution as A
from tallyspark.sources.pos import ScanWindow

DEBIT, CREDIT, SIGNED = "debit", "credit", "signed"

LEDGER_COLUMNS = ["business_date", "store_number", "category", "debit", "credit"]


@dataclass(frozen=True)
class Rule:
    """One ledger category: rows matching ``when`` add ``amount`` to ``side``.

    A category may have several rules (for example sales minus discounts);
    their amounts add up.  ``signed`` posts a negative total as a debit of
    its absolute value and anything else as a credit.
    """

    category: str
    side: str
    when: Column
    amount: Column


def _c(name: str) -> Column:
    return F.col(name)


def _cat(code: str) -> Column:
    return _c("category_id") == code


# Summary line categories: 1 sale, 2 discount, 5 tax, 7 donation.
def line_rules() -> list:
    taxable, non_taxable, total = _c("taxable"), _c("non_taxable"), _c("total")
    taxed = _c("non_exempt") & ~_c("cancelled")
    exempt = _c("exempt")
    return [
        Rule("Subject to Tax", CREDIT, taxed & _cat("1"), taxable),
        Rule("Subject to Tax", CREDIT, taxed & _cat("2"), -taxable),
        Rule("Sales Tax", CREDIT, taxed & _cat("5"), total),
        Rule("Non-Taxable Sales", SIGNED, ~_c("gift_sale") & _cat("1"), non_taxable),
        Rule("Non-Taxable Sales", SIGNED, ~_c("gift_sale") & _cat("2"), -non_taxable),
        Rule("Non-Taxable Sales", SIGNED, ~_c("gift_sale") & _cat("7"), -total),
        Rule("3rd Party Tax Exempt", CREDIT, exempt & _c("third_party") & _cat("1"), taxable),
        Rule("3rd Party Tax Exempt", CREDIT, exempt & _c("third_party") & _cat("2"), -taxable),
        Rule("Tax Exempt", CREDIT, exempt & _c("type_1_7") & _cat("1"), taxable),
        Rule("Tax Exempt", CREDIT, exempt & _c("type_1_7") & _cat("2"), -taxable),
        Rule("Donation", CREDIT, _cat("7"), total),
    ]


# Delivery-provider codes in the payment Name column and the receivable
# category each posts to; other provider names post nowhere.
DELIVERY_PROVIDERS = {
    "4001": "3rd Party - UberEats",
    "4004": "3rd Party - DoorDash",
    "4003": "3rd Party - GrubHub",
    "74": "3rd Party - EZ Cater",
    "4022": "3rd Party - EZ Cater",
}


def tender_rules() -> list:
    """Rules over paid tenders after ``attribution.mark_cards``."""
    T, Ch, Tip = _c("tendered"), _c("change"), _c("tip")
    ptype, tlen, status = _c("payment_type_id"), _c("tlen"), _c("processing_status_id")
    card = _c("card_row")
    shaped = (tlen == 4) | ((tlen == 6) & _c("tip_paid")) | ((tlen == 32) & _c("in_store"))
    tip_shape = (tlen == 4) | (tlen == 6) | ((tlen == 32) & _c("in_store"))
    online32 = (tlen == 32) & _c("online")
    rules = [
        Rule("In-Store Credit Card", DEBIT, card & _c("eligible") & shaped & ~_c("cancelled"), T - Ch + Tip),
        Rule("In-Store Credit Card", DEBIT, (ptype == "14") & _c("gift_sale"), T - Ch),
        Rule("In-Store Credit Card Tips", CREDIT, card & _c("eligible") & tip_shape, Tip),
        Rule("Discarded CC", DEBIT, card & shaped & (status == "9"), T - Ch + Tip),
        Rule("Online Credit card", DEBIT, online32 & (ptype == "14") & (_c("tip_paid") | _c("online_refund")), T + Tip),
        Rule("Online Credit Card Tips", CREDIT, online32 & ptype.isin("14", "3") & _c("tip_paid"), Tip),
        Rule("Gift Card", DEBIT, (ptype == "5") & (tlen == 6), T),
        Rule("Online Gift Card", DEBIT, (ptype == "5") & (tlen == 32), T + Tip),
        Rule("Online Gift Card Tips", CREDIT, (ptype == "5") & (_c("payment_name_id") == "8") & _c("online"), Tip),
        Rule("Gift Card Sold", CREDIT, _c("gift_sale"), T - Ch),
        Rule("House Account", DEBIT, ptype == "7", T),
    ]
    for code, category in DELIVERY_PROVIDERS.items():
        rules.append(Rule(category, DEBIT, (ptype == "13") & (_c("name") == code), T))
    return rules


def drawer_rules() -> list:
    """Rules over drawer events after ``mark_drawer``."""
    typ, st, amt = _c("type_name"), _c("status"), _c("amount")
    return [
        Rule("Payin", CREDIT, (typ == "Payins") & (st == "Inserted"), amt),
        Rule("Payin", CREDIT, (typ == "Payins") & (st == "Void") & _c("matches_inserted"), -amt),
        Rule("Payout", DEBIT, (typ == "Store Payout") & (st == "Inserted") & ~_c("has_void"), F.abs(amt)),
    ]


def _hit(rule: Rule) -> Column:
    return F.coalesce(rule.when, F.lit(False))


def sum_rules(rows: DataFrame, rules: list, keys: list) -> DataFrame:
    """Long (keys, category, debit, credit) from one conditional aggregate."""
    categories = list(dict.fromkeys(r.category for r in rules))
    aggs = []
    for i, cat in enumerate(categories):
        # A row may match several rules of one category; their amounts add.
        parts = [F.when(_hit(r), r.amount).otherwise(F.lit(0)) for r in rules if r.category == cat]
        total = parts[0]
        for p in parts[1:]:
            total = total + p
        aggs.append(F.sum(total.cast(MONEY)).cast(MONEY).alias(f"v{i}"))
    wide = rows.groupBy(*keys).agg(*aggs)
    sides = {r.category: r.side for r in rules}
    entries = []
    for i, cat in enumerate(categories):
        v = F.coalesce(F.col(f"v{i}"), F.lit(0).cast(MONEY))
        entries.append(F.struct(F.lit(cat).alias("category"), *post(v, sides[cat])))
    return wide.select(*keys, F.inline(F.array(*entries)))


def post(value: Column, side: str) -> list:
    """Debit and credit columns for a value posted on a side."""
    zero = F.lit(0).cast(MONEY)
    if side == DEBIT:
        return [value.cast(MONEY).alias("debit"), zero.alias("credit")]
    if side == CREDIT:
        return [zero.alias("debit"), value.cast(MONEY).alias("credit")]
    return [
        F.when(value < 0, -value).otherwise(zero).cast(MONEY).alias("debit"),
        F.when(value < 0, zero).otherwise(value).cast(MONEY).alias("credit"),
    ]


def explode_rules(rows: DataFrame, rules: list) -> DataFrame:
    """Per source row, one (category, contribution) for each matching rule."""
    entries = [
        F.struct(F.lit(r.category).alias("category"), F.lit(r.side).alias("side"), r.amount.cast(MONEY).alias("contribution"))
        for r in rules
    ]
    hits = [_hit(r) for r in rules]
    arr = F.array(*[F.when(h, e) for h, e in zip(hits, entries)])
    return rows.select("*", F.inline(F.filter(arr, lambda x: x.isNotNull())))


def mark_drawer(drawer: DataFrame) -> DataFrame:
    """Flag pay-in voids that match an inserted pay-in and payouts with a void."""
    key = Window.partitionBy("store_id", "business_date", "type_name", "transaction_id")
    typ, st = _c("type_name"), _c("status")
    return drawer.withColumn(
        "matches_inserted",
        F.coalesce(F.bool_or(F.coalesce((typ == "Payins") & (st == "Inserted"), F.lit(False))).over(key), F.lit(False))
        & _c("transaction_id").isNotNull(),
    ).withColumn(
        "has_void",
        F.coalesce(F.bool_or(F.coalesce((typ == "Store Payout") & (st == "Void"), F.lit(False))).over(key), F.lit(False))
        & _c("transaction_id").isNotNull(),
    )


def register_counts(drawer: DataFrame) -> DataFrame:
    """Register Audit debit: the last non-void audit row in source order."""
    audits = drawer.where((_c("type_name") == "Register Audit") & ~F.coalesce(_c("status") == "Void", F.lit(False)))
    return (
        audits.groupBy("business_date", "store_id")
        .agg(F.max_by("amount", F.struct("snapshot_date", "line_no")).alias("v"))
        .select("business_date", "store_id", F.lit("Register Audit").alias("category"), *post(_c("v"), DEBIT))
    )


OVER_SHORT_RE = r"Over/Short:\s*(-?\d+(?:\.\d+)?)"


def journal_over_short(journal: DataFrame) -> DataFrame:
    """Journal register counts with the over/short number and whether it was cancelled."""
    x = F.regexp_extract(_c("comments"), OVER_SHORT_RE, 1)
    rows = journal.where(_c("action") == "Register Audit").withColumn(
        "over_short", F.when(x != "", x.try_cast(MONEY))
    ).where(_c("over_short").isNotNull())
    # An unparsable amount never equals the number, so the row is real.
    cancelled = F.coalesce(_c("amount") == _c("over_short"), F.lit(False))
    return rows.withColumn("cancelled", cancelled)


def cash_over_short_by_number(journal: DataFrame, window: ScanWindow) -> DataFrame:
    """Over/short of the last real journal count, per (business_date, store_number)."""
    rows = window.own_rows(journal_over_short(journal).where(~_c("cancelled")))
    return (
        rows.groupBy("business_date", "store_number")
        .agg(F.max_by("over_short", "line_no").alias("v"))
        .select("business_date", "store_number", F.lit("Cash Over/Short Adjustment").alias("category"), *post(_c("v"), SIGNED))
    )


def name_stores(by_id: DataFrame, days: DataFrame) -> DataFrame:
    """Replace store_id by the store number of each listed store-day."""
    return by_id.join(days, ["business_date", "store_id"]).select(*LEDGER_COLUMNS)


def non_zero(ledger: DataFrame) -> DataFrame:
    return ledger.where((_c("debit") != 0) | (_c("credit") != 0))


class Ledger:
    """Ledger pieces for one scan window over cleaned POS tables."""

    def __init__(self, tables, window: ScanWindow, drop_stale: bool = True):
        self.window = window
        self.tables = tables
        self.attr = A.Attribution(tables.tickets(), tables.lines(), tables.payments(), window, drop_stale)
        self.days_with_state = A.store_days(tables.stores(), window)
        self.days = self.days_with_state.drop("state")

    def flags(self) -> DataFrame:
        return self.attr.flags()

    def tenders(self) -> DataFrame:
        return A.mark_cards(self.attr.paid_tenders())

    def line_part(self, categories=None) -> DataFrame:
        rules = _pick(line_rules(), categories)
        lines = self.attr.flagged_lines()
        return name_stores(sum_rules(lines, rules, ["business_date", "store_id"]), self.days)

    def tender_part(self, categories=None) -> DataFrame:
        rules = _pick(tender_rules(), categories)
        return name_stores(sum_rules(self.tenders(), rules, ["business_date", "store_id"]), self.days)

    def drawer_events(self) -> DataFrame:
        return self.tables.drawer().where(self.window.snapshots() & self.window.dates())

    def drawer_part(self) -> DataFrame:
        drawer = self.drawer_events()
        sums = sum_rules(mark_drawer(drawer), drawer_rules(), ["business_date", "store_id"])
        return name_stores(sums.unionByName(register_counts(drawer)), self.days)

    def journal_part(self) -> DataFrame:
        over_short = cash_over_short_by_number(self.tables.journal(), self.window)
        return over_short.join(self.days.select("business_date", "store_number"), ["business_date", "store_number"]).select(
            *LEDGER_COLUMNS
        )

    def daily(self) -> DataFrame:
        parts = [self.line_part(), self.tender_part(), self.drawer_part(), self.journal_part()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return non_zero(out)


def _pick(rules: list, categories) -> list:
    if categories is None:
        return rules
    wanted = set(categories)
    return [r for r in rules if r.category in wanted]


# The ledger's categories in the order the ledger lists them for a store-day.
LEDGER_CATEGORIES = [
    "Subject to Tax",
    "Non-Taxable Sales",
    "3rd Party Tax Exempt",
    "Tax Exempt",
    "Register Audit",
    "Sales Tax",
    "In-Store Credit Card",
    "Payout",
    "Online Credit card",
    "Online Gift Card",
    "Online Credit Card Tips",
    "In-Store Credit Card Tips",
    "Online Gift Card Tips",
    "Gift Card",
    "Gift Card Sold",
    "3rd Party - UberEats",
    "3rd Party - DoorDash",
    "3rd Party - GrubHub",
    "3rd Party - EZ Cater",
    "House Account",
    "Donation",
    "Payin",
    "Cash Over/Short Adjustment",
    "Discarded CC",
]

# Category that vendor reports carry for the register adjustment; it has no
# ledger rule of its own and is listed after the ledger's categories.
REGISTER_ADJUSTMENT = "Register Audit Adjustment"
CANONICAL_CATEGORIES = LEDGER_CATEGORIES + [REGISTER_ADJUSTMENT]


TRAIL_COLUMNS = ["source", "snapshot_date", "line_no", "business_date", "store_number", "category", "side", "contribution"]


class LedgerTrail:
    """The audit trail: every source row behind every ledger cell, from the same rules."""

    def __init__(self, ledger: "Ledger"):
        self.led = ledger

    def _trail(self, rows: DataFrame, rules: list, source: str) -> DataFrame:
        ex = explode_rules(rows, rules)
        return ex.join(self.led.days, ["business_date", "store_id"]).select(
            F.lit(source).alias("source"), "snapshot_date", "line_no", "business_date", "store_number", "category", "side",
            "contribution",
        )

    def rows(self) -> DataFrame:
        led = self.led
        lines = self._trail(led.attr.flagged_lines(), line_rules(), "pos_ticket_lines")
        tenders = self._trail(led.tenders(), tender_rules(), "pos_payments")
        drawer = self._trail(mark_drawer(led.drawer_events()), drawer_rules(), "pos_drawer")
        audits = led.drawer_events().where((_c("type_name") == "Register Audit") & ~F.coalesce(_c("status") == "Void", F.lit(False)))
        chosen = audits.groupBy("business_date", "store_id").agg(
            F.max_by(F.struct("snapshot_date", "line_no", "amount"), F.struct("snapshot_date", "line_no")).alias("c")
        ).join(led.days, ["business_date", "store_id"]).select(
            F.lit("pos_drawer").alias("source"), "c.snapshot_date", "c.line_no", "business_date", "store_number",
            F.lit("Register Audit").alias("category"), F.lit(DEBIT).alias("side"), F.col("c.amount").alias("contribution"),
        )
        journal = led.window.own_rows(journal_over_short(led.tables.journal()).where(~_c("cancelled")))
        last = journal.groupBy("business_date", "store_number").agg(
            F.max_by(F.struct("snapshot_date", "line_no", "over_short"), "line_no").alias("c")
        ).join(led.days.select("business_date", "store_number"), ["business_date", "store_number"]).select(
            F.lit("pos_journal").alias("source"), "c.snapshot_date", "c.line_no", "business_date", "store_number",
            F.lit("Cash Over/Short Adjustment").alias("category"), F.lit(SIGNED).alias("side"),
            F.col("c.over_short").cast(MONEY).alias("contribution"),
        )
        trail = lines.unionByName(tenders).unionByName(drawer).unionByName(chosen).unionByName(last)
        return resolve_signed_sides(trail)


def resolve_signed_sides(trail: DataFrame) -> DataFrame:
    """Give rows of signed categories the side where their store-day total posts."""
    cell = Window.partitionBy("business_date", "store_number", "category")
    total = F.sum("contribution").over(cell)
    side = F.when(_c("side") == SIGNED, F.when(total < 0, F.lit(DEBIT)).otherwise(F.lit(CREDIT))).otherwise(_c("side"))
    # A signed category posting as a debit shows the absolute value, so each row flips sign.
    contribution = F.when((_c("side") == SIGNED) & (total < 0), -_c("contribution")).otherwise(_c("contribution"))
    return trail.select(
        "source", "snapshot_date", "line_no", "business_date", "store_number", "category",
        side.alias("side"), contribution.cast(MONEY).alias("contribution"),
    )


def trail_consistency(ledger: DataFrame, trail: DataFrame) -> DataFrame:
    """Per store-day and category, ledger amounts against the trail's sums."""
    keys = ["business_date", "store_number", "category"]
    t = trail.groupBy(*keys).agg(
        F.sum(F.when(_c("side") == DEBIT, _c("contribution"))).alias("trail_debit"),
        F.sum(F.when(_c("side") == CREDIT, _c("contribution"))).alias("trail_credit"),
    )
    j = ledger.select(*keys, _c("debit").alias("ledger_debit"), _c("credit").alias("ledger_credit")).join(t, keys, "full")
    zero = F.lit(0).cast(MONEY)
    v = {k: F.coalesce(_c(k), zero).cast(MONEY) for k in ("ledger_debit", "ledger_credit", "trail_debit", "trail_credit")}
    return j.select(
        *keys, *[x.alias(k) for k, x in v.items()],
        (v["ledger_debit"] + v["ledger_credit"] - v["trail_debit"] - v["trail_credit"]).cast(MONEY).alias("difference"),
    )


def trial_balance(ledger: DataFrame, drawer: DataFrame, days: DataFrame) -> DataFrame:
    """Posted ledger rows, an online subtotal, unposted bank deposits and balancing totals."""
    keys = ["business_date", "store_number"]
    zero = F.lit(0).cast(MONEY)
    posted = ledger.select(*keys, _c("category").alias("line"), "debit", "credit", F.lit(True).alias("posted"))
    online = ledger.where(_c("category").isin("Online Credit card", "Online Gift Card")).groupBy(*keys).agg(
        F.sum("debit").cast(MONEY).alias("debit")
    ).select(*keys, F.lit("Online Credit Card").alias("line"), "debit", zero.alias("credit"), F.lit(False).alias("posted"))
    deposits = drawer.where((_c("type_name") == "Bank Deposit") & (_c("status") == "Inserted")).groupBy("business_date", "store_id").agg(
        F.sum("amount").cast(MONEY).alias("debit")
    ).join(days, ["business_date", "store_id"]).select(
        *keys, F.lit("Bank Deposit").alias("line"), "debit", zero.alias("credit"), F.lit(False).alias("posted")
    )
    extra = online.unionByName(deposits).where(_c("debit") != 0)
    sums = ledger.groupBy(*keys).agg(F.sum("debit").alias("d"), F.sum("credit").alias("c"))
    totals = days.select(*keys).distinct().join(sums, keys, "left").select(
        *keys, F.lit("Total").alias("line"), F.coalesce("d", zero).cast(MONEY).alias("debit"),
        F.coalesce("c", zero).cast(MONEY).alias("credit"), F.lit(False).alias("posted"),
    )
    out = posted.withColumn("difference", F.lit(None).cast(MONEY)).unionByName(
        extra.withColumn("difference", F.lit(None).cast(MONEY))
    ).unionByName(totals.withColumn("difference", (_c("debit") - _c("credit")).cast(MONEY)))
    return out
