"""Explain in-store card variances by the payments whose amount equals them.

Every card payment of a store-day is listed under each amount by which it could
make two ledgers differ: its tip, its value with the tip and its value without.
A variance finds its candidates with an equality join on store, date, category
and amount; the first reason in a fixed order is chosen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.parse import MONEY

CARD = "In-Store Credit Card"
CARD_TIPS = "In-Store Credit Card Tips"

SETTLED, OPEN, PROVISIONAL = "4", "2", "8"

# Reasons in the order in which they are chosen.
GIFT_TICKET = "gift card sale"
GIFT_TICKETS = "all gift card sales"
PROVISIONAL_ROWS = "all provisional payments"
SEVERAL_SNAPSHOTS = "ticket delivered in several snapshots"
PROVISIONAL_ROW = "provisional payment"
OTHER_STATUS = "payment neither settled nor open"
EQUAL_ROW = "payment of the same amount"
TIP_TICKET = "ticket that explains the tip variance"
UNEXPLAINED = "unexplained"
NO_CARDS = "no card payments"

_DAY = ["business_date", "store_id"]


def _cards(tenders: DataFrame) -> DataFrame:
    """Card payments with their values and what their ticket shows on that date."""
    ticket = Window.partitionBy("store_id", "ticket_number", "business_date")
    base = F.col("tendered") - F.col("change")
    status = F.coalesce("processing_status_id", F.lit(""))
    return (
        tenders.where(F.col("payment_type_id") == "14")
        .select(
            *_DAY, "ticket_number", "snapshot_date", "gift_sale", "tip", status.alias("status"),
            base.alias("base"), (base + F.col("tip")).alias("value"),
        )
        .withColumns(
            {
                "first_snapshot": F.min("snapshot_date").over(ticket),
                "last_snapshot": F.max("snapshot_date").over(ticket),
                "provisional": F.bool_or(F.col("status") == PROVISIONAL).over(ticket),
                "unsettled": F.bool_or(~F.col("status").isin(SETTLED, OPEN)).over(ticket),
                "ticket_base": F.sum("base").over(ticket),
            }
        )
    )


def _candidates(cards: DataFrame) -> DataFrame:
    """One row per payment and amount that it could explain, with its place in the order."""
    cause = (
        F.when(F.col("first_snapshot") < F.col("last_snapshot"), SEVERAL_SNAPSHOTS)
        .when(F.col("provisional"), PROVISIONAL_ROW)
        .when(F.col("unsettled"), OTHER_STATUS)
    )

    def entry(category: str, amount: str, level: int, reason: Column) -> Column:
        # Known causes go before a mere equal amount, then the smallest ticket number.
        order = F.struct(
            F.lit(level).alias("level"), cause.isNull().alias("no_cause"), F.col("ticket_number").alias("ticket_number"),
            reason.alias("reason"), F.col("first_snapshot").alias("first_snapshot"), F.col("last_snapshot").alias("last_snapshot"),
        )
        return F.struct(F.lit(category).alias("category"), F.abs(F.col(amount)).cast(MONEY).alias("amount"), order.alias("match"))

    by_row = F.coalesce(cause, F.lit(EQUAL_ROW))
    entries = F.array(
        F.when(F.col("gift_sale"), entry(CARD, "ticket_base", 1, F.lit(GIFT_TICKET))),
        entry(CARD, "value", 4, by_row),
        entry(CARD, "base", 5, by_row),
        entry(CARD_TIPS, "tip", 4, by_row),
    )
    return cards.select(*_DAY, F.inline(F.array_compact(entries))).where(F.col("amount") != 0)


def explain_card_variances(cells: DataFrame, tenders: DataFrame, days: DataFrame) -> DataFrame:
    """One row per in-store card or tip variance, with one reason.

    ``cells`` are compared ledger cells (``reconcile.compare``), ``tenders`` the
    paid tenders with their ticket's flags, ``days`` the listed store-days.
    ``net_variance`` is ours less theirs.  A reason that rests on one ticket names
    it and the snapshots that delivered its card payments.  A card variance that no
    amount explains takes the ticket that explains the store-day's tip variance.
    """
    variances = cells.where(F.col("category").isin(CARD, CARD_TIPS) & (F.col("net_variance") != 0)).select(
        "business_date", "store_number", "category", "net_variance", F.abs("net_variance").cast(MONEY).alias("amount")
    )
    wanted = variances.join(days.select(*_DAY, "store_number"), ["business_date", "store_number"], "left")
    cards = _cards(tenders)

    key = [*_DAY, "category", "amount"]
    matches = _candidates(cards).join(wanted.select(*key).distinct(), key).groupBy(*key).agg(F.min("match").alias("match"))
    provisional = F.col("status") == PROVISIONAL
    totals = cards.groupBy(*_DAY).agg(
        F.sum(F.when(F.col("gift_sale"), F.col("base"))).alias("gifts"),
        F.sum(F.when(provisional, F.col("value"))).alias("provisional_value"),
        F.sum(F.when(provisional, F.col("tip"))).alias("provisional_tip"),
        F.lit(True).alias("has_cards"),
    )
    found = wanted.join(matches, key, "left").join(totals, _DAY, "left")

    sale = F.col("category") == CARD
    pending = F.when(sale, F.col("provisional_value")).otherwise(F.col("provisional_tip"))
    total = (
        F.when(F.col("match.level") == 1, F.lit(None))
        .when(sale & (F.abs("gifts") == F.col("amount")), GIFT_TICKETS)
        .when(F.abs(pending) == F.col("amount"), PROVISIONAL_ROWS)
    )
    ticket = F.when(F.col("total").isNull(), F.col("match"))
    found = found.withColumn("total", total).withColumn("match", ticket)
    # At most one variance of a store-day is a tip variance, so this window holds two rows.
    tip_match = F.max(F.when(~sale, F.col("match"))).over(Window.partitionBy("business_date", "store_number"))
    borrowed = F.when(F.col("total").isNull() & F.col("match").isNull() & sale, tip_match)
    found = found.withColumn("borrowed", borrowed)
    shown = F.coalesce("match", "borrowed")
    reason = F.coalesce(
        "total", "match.reason", F.when(F.col("borrowed").isNotNull(), TIP_TICKET), F.when(F.col("has_cards"), UNEXPLAINED), F.lit(NO_CARDS)
    )
    return found.select(
        "business_date", "store_number", "category", "net_variance",
        F.when(F.col("net_variance") > 0, "ledger").otherwise("export").alias("higher_side"), reason.alias("reason"),
        *[shown[c].alias(c) for c in ("ticket_number", "first_snapshot", "last_snapshot")],
    )
