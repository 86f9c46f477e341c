"""Audit trails and root-cause checks over the POS snapshots.

Trails reuse the ledger's own predicates, so each row's contribution adds up
to the ledger.  Checks are joins and aggregates keyed by ticket or store-day;
none of them collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.parse import MONEY
from tallyspark.operators import ledger as L


def _zero() -> Column:
    return F.lit(0).cast(MONEY)


def settlement_date_mismatches(tickets: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments on the ticket's creation day whose processed date differs or is missing."""
    created = tickets.where(F.col("creation_time").isNotNull()).select(
        "snapshot_date", "ticket_number", "store_id", F.to_date("creation_time").alias("created")
    )
    p = payments.where(F.col("business_date").isNotNull())
    j = p.join(created, (p.snapshot_date == created.snapshot_date) & (p.ticket_number == created.ticket_number) & (p.business_date == created.created))
    processed = F.to_date(p.processed_time)
    j = j.where(~processed.eqNullSafe(p.business_date))
    # One row per payment row; a ticket copied twice in a snapshot names its first store.
    return j.groupBy(p.snapshot_date, p.line_no).agg(
        F.first(p.ticket_number).alias("ticket_number"),
        F.min(created.store_id).alias("store_id"),
        F.first(p.business_date).alias("payment_date"),
        F.first(processed).alias("processed_date"),
    )


def restated_tickets(payments: DataFrame) -> DataFrame:
    """Every payment row of tickets whose payments span several snapshots."""
    spans = (
        payments.where(F.col("ticket_number").isNotNull())
        .groupBy("ticket_number")
        .agg(F.count_distinct("snapshot_date").cast("int").alias("snapshots"))
        .where(F.col("snapshots") > 1)
    )
    return payments.join(spans, "ticket_number").select(
        "ticket_number", "snapshot_date", "line_no", "business_date", "payment_type_id", "processing_status_id",
        "tendered", "tip", "snapshots",
    )


def late_register_audits(drawer: DataFrame, stores: DataFrame) -> DataFrame:
    """Register counts of store-days whose own snapshot has none, found later."""
    listed = stores.where(F.coalesce(F.col("store_id"), F.lit("")) != "").select(
        F.col("snapshot_date").alias("business_date"), "store_id"
    ).distinct()
    audits = drawer.where(F.col("type_name") == "Register Audit")
    own = audits.select(F.col("snapshot_date").alias("business_date"), "store_id").distinct()
    missing = listed.join(own, ["business_date", "store_id"], "left_anti")
    by = F.explode(
        F.filter(
            F.array(
                F.struct(F.lit("transaction_date").alias("matched_by"), F.to_date("transaction_time").alias("d")),
                F.struct(F.lit("create_date").alias("matched_by"), F.to_date("create_time").alias("d")),
            ),
            lambda x: x["d"].isNotNull(),
        )
    )
    candidates = audits.select("snapshot_date", "line_no", "store_id", "amount", "status", by.alias("m")).select(
        "snapshot_date", "line_no", "store_id", "amount", "status", F.col("m.matched_by").alias("matched_by"),
        F.col("m.d").alias("business_date"),
    ).where(F.col("snapshot_date") > F.col("business_date"))
    return candidates.join(missing, ["business_date", "store_id"]).select(
        "business_date", "store_id", "matched_by", "snapshot_date", "line_no", "amount", "status"
    )


def ticket_history(tickets: DataFrame, payments: DataFrame, wanted: DataFrame) -> DataFrame:
    """Every delivered version of the wanted tickets and of their payments.

    ``wanted`` holds one column, ticket_number.
    """
    null_s, null_d, null_b, null_m = (F.lit(None).cast(t) for t in ("string", "date", "boolean", MONEY))
    t = tickets.join(wanted, "ticket_number", "left_semi").select(
        F.lit("ticket").alias("source"), "snapshot_date", "line_no", "ticket_number", "store_id", "status_id", "refund",
        null_d.alias("payment_date"), null_s.alias("processing_status_id"), null_m.alias("tendered"),
    )
    p = payments.join(wanted, "ticket_number", "left_semi").select(
        F.lit("payment").alias("source"), "snapshot_date", "line_no", "ticket_number", null_s.alias("store_id"),
        null_s.alias("status_id"), null_b.alias("refund"), F.col("business_date").alias("payment_date"),
        "processing_status_id", "tendered",
    )
    return t.unionByName(p)


def store_activity(tickets: DataFrame, mapping: DataFrame) -> DataFrame:
    """Ticket counts per snapshot and store id, unmapped ids set aside."""
    counts = tickets.groupBy("snapshot_date", "store_id").agg(
        F.count_distinct("ticket_number").alias("tickets"), F.count("*").alias("rows")
    )
    m = mapping.select("snapshot_date", "store_id", F.col("day_number").alias("store_number"))
    return counts.join(m, ["snapshot_date", "store_id"], "left").select(
        "snapshot_date", "store_id", "store_number", "tickets", "rows", F.col("store_number").isNull().alias("unmapped")
    )


def token_card_patterns(tenders: DataFrame) -> DataFrame:
    """Tokenized card rows split by tip-paid flag, with settled unflagged ones."""
    t = tenders.where((F.col("payment_type_id") == "14") & (F.col("tlen") == 32))
    suspicious = (F.col("processing_status_id") == "4") & ~F.col("tip_paid") & ~F.col("refund") & ~F.col("gift_sale")
    return t.groupBy("business_date", "store_id").agg(
        F.count("*").alias("token_rows"),
        F.count_if(F.col("tip_paid")).alias("tip_paid_rows"),
        F.count_if(~F.col("tip_paid")).alias("tip_unpaid_rows"),
        F.count_if(F.coalesce(suspicious, F.lit(False))).alias("suspicious_rows"),
    )


def _gift_ticket_sums(flags: DataFrame, tenders: DataFrame, flagged_lines: DataFrame) -> DataFrame:
    keys = ["business_date", "store_id", "ticket_number"]
    gift = flags.where(F.col("gift_sale")).select(*keys)
    pay = tenders.join(gift, keys, "left_semi").groupBy(*keys).agg(
        F.sum(F.col("tendered") - F.col("change")).cast(MONEY).alias("tender_total"),
        F.sum(F.when(F.col("payment_type_id") == "14", F.col("tendered") - F.col("change"))).cast(MONEY).alias("card_paid"),
        F.count("*").alias("payment_rows"),
        F.array_join(F.array_sort(F.collect_set("payment_type_id")), "+").alias("tender_mix"),
    )
    lines = flagged_lines.where(F.col("gift_sale") & (F.col("category_id") == "1")).groupBy(*keys).agg(
        F.sum("non_taxable").cast(MONEY).alias("summary")
    )
    return gift.join(pay, keys, "left").join(lines, keys, "left")


def gift_sale_audit(flags, tenders, flagged_lines, days) -> DataFrame:
    """Gift-card sales per store-day from tenders and from summary lines."""
    per = _gift_ticket_sums(flags, tenders, flagged_lines).join(days, ["business_date", "store_id"])
    g = per.groupBy("business_date", "store_number").agg(
        F.count_distinct("ticket_number").alias("gift_tickets"),
        F.coalesce(F.sum("tender_total"), _zero()).cast(MONEY).alias("tender_total"),
        F.coalesce(F.sum("summary"), _zero()).cast(MONEY).alias("line_total"),
        F.coalesce(F.sum("card_paid"), _zero()).cast(MONEY).alias("card_paid"),
    )
    return g.withColumn("difference", (F.col("tender_total") - F.col("line_total")).cast(MONEY))


def join_fanout(flags, tenders, flagged_lines, days) -> DataFrame:
    """Per gift-sale ticket, the overstatement of joining lines to payment rows."""
    per = _gift_ticket_sums(flags, tenders, flagged_lines).join(days, ["business_date", "store_id"])
    summary = F.coalesce(F.col("summary"), _zero())
    rows = F.coalesce(F.col("payment_rows"), F.lit(0)).cast("bigint")
    return per.select(
        "business_date", "store_number", "ticket_number", summary.alias("summary"), rows.alias("payment_rows"),
        F.coalesce(F.col("tender_mix"), F.lit("")).alias("tender_mix"),
        (summary * rows - summary).cast(MONEY).alias("overstatement"),
    )


def fanout_totals(fanout: DataFrame) -> DataFrame:
    """Overstatement totals by payment row count and by tender mix."""
    by_rows = fanout.groupBy(F.lit("payment_rows").alias("grouping"), F.col("payment_rows").cast("string").alias("value")).agg(
        F.count("*").alias("tickets"), F.sum("overstatement").cast(MONEY).alias("overstatement")
    )
    by_mix = fanout.groupBy(F.lit("tender_mix").alias("grouping"), F.col("tender_mix").alias("value")).agg(
        F.count("*").alias("tickets"), F.sum("overstatement").cast(MONEY).alias("overstatement")
    )
    return by_rows.unionByName(by_mix)


SALES_TARGETS = ["Subject to Tax", "Sales Tax", "Tax Exempt", "3rd Party Tax Exempt"]


def sales_line_audit(attributed: DataFrame, unattributed: DataFrame, flags: DataFrame, days: DataFrame) -> DataFrame:
    """Four trail rows per line copy, with the first reason it is excluded."""
    marks = ["exempt", "non_exempt", "third_party", "type_1_7", "cancelled"]
    # A ticket can be delivered under two store ids; the one that the store list of the date names counts.
    named = flags.join(days, ["business_date", "store_id"], "left")
    fl = named.groupBy("business_date", "ticket_number").agg(
        F.min_by(F.struct("store_number", *marks), F.struct(F.col("store_number").isNull(), "store_id")).alias("f")
    ).select("business_date", "ticket_number", "f.*")
    a = attributed.drop("store_id").join(fl, ["business_date", "ticket_number"], "left").withColumn("paid", F.lit(True))
    u = unattributed.select(
        "snapshot_date", "line_no", "ticket_number", "category_id", "taxable", "non_taxable", "total",
        F.lit(None).cast("date").alias("business_date"), F.lit(None).cast("string").alias("store_number"),
        *[F.lit(None).cast("boolean").alias(c) for c in marks],
        F.lit(False).alias("paid"),
    )
    rows = a.unionByName(u, allowMissingColumns=True)
    target = F.explode(F.array(*[F.lit(t) for t in SALES_TARGETS])).alias("target")
    rows = rows.select("*", target)
    t, cat = F.col("target"), F.col("category_id")
    is_tax_side = t.isin("Subject to Tax", "Sales Tax")

    def yes(c):
        return F.coalesce(F.col(c), F.lit(False))

    reason = (
        F.when(~F.col("paid"), "not paid")
        .when(is_tax_side & ~yes("non_exempt"), "wrong exemption")
        .when(~is_tax_side & ~yes("exempt"), "wrong exemption")
        .when((t == "3rd Party Tax Exempt") & ~yes("third_party"), "wrong ticket type")
        .when((t == "Tax Exempt") & ~yes("type_1_7"), "wrong ticket type")
        .when(is_tax_side & yes("cancelled"), "cancelled")
        .when((t == "Sales Tax") & ~F.coalesce(cat == "5", F.lit(False)), "wrong category")
        .when((t != "Sales Tax") & ~F.coalesce(cat.isin("1", "2"), F.lit(False)), "wrong category")
    )
    amount = F.when(cat == "1", F.col("taxable")).when(cat == "2", -F.col("taxable")).when(cat == "5", F.col("total"))
    return rows.select(
        "target", "snapshot_date", "line_no", "business_date", "store_number", "ticket_number", "category_id",
        reason.isNull().alias("included"), reason.alias("reason"),
        F.when(reason.isNull(), amount).otherwise(_zero()).cast(MONEY).alias("contribution"),
    )


def online_card_audit(marked: DataFrame) -> DataFrame:
    """Bucket each paid tender for the online card categories with its contributions."""
    ptype, tlen = F.col("payment_type_id"), F.col("tlen")
    bucket = (
        F.when(~F.coalesce(ptype == "14", F.lit(False)), "wrong_type")
        .when(tlen != 32, "tlen_not_32")
        .when(~F.col("online"), "not_online")
        .when(F.col("online_refund"), "refund")
        .when(F.col("tip_paid"), "included")
        .otherwise("tip_not_paid")
    )
    rules = {r.category: r for r in L.tender_rules()}
    sale, tip = rules["Online Credit card"], rules["Online Credit Card Tips"]
    return marked.select(
        "business_date", "store_id", "snapshot_date", "line_no", "ticket_number", bucket.alias("bucket"),
        F.when(F.coalesce(sale.when, F.lit(False)), sale.amount).otherwise(_zero()).cast(MONEY).alias("sale_contribution"),
        F.when(F.coalesce(tip.when, F.lit(False)), tip.amount).otherwise(_zero()).cast(MONEY).alias("tip_contribution"),
    )


def instore_card_audit(marked: DataFrame) -> DataFrame:
    """Bucket each paid tender for the in-store card categories.

    Buckets, first that applies: not_card, online_refund, cancelled,
    sale_and_tip, sale_only, online_token, other.  sale_reason and
    tip_reason give the first rule each part fails; the contributions are
    those of In-Store Credit Card (including the gift-sale add-back) and
    In-Store Credit Card Tips.
    """
    c = F.col
    ptype, tlen = c("payment_type_id"), c("tlen")
    is14 = F.coalesce(ptype == "14", F.lit(False))
    shaped = (tlen == 4) | ((tlen == 6) & c("tip_paid")) | ((tlen == 32) & c("in_store"))
    tip_shape = (tlen == 4) | (tlen == 6) | ((tlen == 32) & c("in_store"))
    sale_ok = c("card_row") & c("eligible") & shaped & ~c("cancelled")
    tip_ok = c("card_row") & c("eligible") & tip_shape
    bucket = (
        F.when(~is14, "not_card")
        .when(c("online_refund"), "online_refund")
        .when(c("cancelled") & ~c("gift_sale"), "cancelled")
        .when(sale_ok & tip_ok, "sale_and_tip")
        .when(sale_ok, "sale_only")
        .when((tlen == 32) & ~c("in_store"), "online_token")
        .otherwise("other")
    )

    def reason(shape_ok: Column, check_cancelled: bool) -> Column:
        r = (
            F.when(~is14, "not type 14")
            .when(c("gift_sale"), "gift sale")
            .when(c("online_refund"), "online refund")
            .when(~c("eligible"), "not eligible by status")
            .when(~shape_ok, "transaction shape")
        )
        if check_cancelled:
            r = r.when(c("cancelled"), "cancelled")
        return r

    rules = [r for r in L.tender_rules() if r.category in ("In-Store Credit Card", "In-Store Credit Card Tips")]
    sale_amount = _zero()
    for r in rules:
        if r.category == "In-Store Credit Card":
            sale_amount = sale_amount + F.when(F.coalesce(r.when, F.lit(False)), r.amount).otherwise(_zero())
    tip_rule = [r for r in rules if r.category == "In-Store Credit Card Tips"][0]
    gift_add = F.coalesce(is14 & c("gift_sale"), F.lit(False))
    return marked.select(
        "business_date", "store_id", "snapshot_date", "line_no", "ticket_number", "payment_type_id",
        "processing_status_id", "tlen", bucket.alias("bucket"),
        F.when(F.coalesce(sale_ok, F.lit(False)) | gift_add, F.lit(None)).otherwise(reason(shaped, True)).alias("sale_reason"),
        F.when(F.coalesce(tip_ok, F.lit(False)), F.lit(None)).otherwise(reason(tip_shape, False)).alias("tip_reason"),
        gift_add.alias("gift_sale_add_back"),
        sale_amount.cast(MONEY).alias("sale_contribution"),
        F.when(F.coalesce(tip_rule.when, F.lit(False)), tip_rule.amount).otherwise(_zero()).cast(MONEY).alias("tip_contribution"),
    )


CARD_MEASURES = ["In-Store Credit Card", "In-Store Credit Card Tips", "Online Credit card", "Online Credit Card Tips"]


def three_way_card_check(ledger: DataFrame, cells: DataFrame) -> DataFrame:
    """Recomputed card totals and tips against the vendor and books exports."""
    keys = ["business_date", "store_number", "category"]
    led = ledger.where(F.col("category").isin(*CARD_MEASURES)).select(*keys, (F.col("debit") + F.col("credit")).alias("ledger"))
    cell = cells.where(F.col("category").isin(*CARD_MEASURES))
    vendor = cell.where(F.col("source") == "vendor").select(*keys, (F.col("debit") + F.col("credit")).alias("vendor"))
    books = cell.where(F.col("source") == "books").select(*keys, (F.col("debit") + F.col("credit")).alias("books"))
    j = led.join(vendor, keys, "full").join(books, keys, "full")
    v = {k: F.coalesce(F.col(k), _zero()).cast(MONEY) for k in ("ledger", "vendor", "books")}
    return j.select(
        "business_date", "store_number", F.col("category").alias("measure"), *[x.alias(k) for k, x in v.items()],
        (v["ledger"] - v["vendor"]).cast(MONEY).alias("ledger_minus_vendor"),
        (v["ledger"] - v["books"]).cast(MONEY).alias("ledger_minus_books"),
    ).where((F.col("ledger") != 0) | (F.col("vendor") != 0) | (F.col("books") != 0))


def drawer_audit(drawer: DataFrame, days: DataFrame) -> DataFrame:
    """Every pay-in and payout row of a ledger store-day and how it counts."""
    rows = L.mark_drawer(drawer.where(F.col("type_name").isin("Payins", "Store Payout"))).join(days, ["business_date", "store_id"])
    typ, st = F.col("type_name"), F.col("status")
    payin, payout = typ == "Payins", typ == "Store Payout"
    inserted, void = F.coalesce(st == "Inserted", F.lit(False)), F.coalesce(st == "Void", F.lit(False))
    status = (
        F.when(payin & inserted, "counted")
        .when(payout & inserted & ~F.col("has_void"), "counted")
        .when(payin & void & F.col("matches_inserted"), "void_netted")
        .when(payout & inserted & F.col("has_void"), "voided")
        .when(payout & void, F.when(F.col("has_void_target"), "voided").otherwise("void_unmatched"))
        .when(void, "void_unmatched")
        .otherwise("not_inserted")
    )
    key = Window.partitionBy("store_id", "business_date", "type_name", "transaction_id")
    rows = rows.withColumn(
        "has_void_target",
        F.coalesce(F.bool_or(F.coalesce(payout & inserted, F.lit(False))).over(key), F.lit(False)) & F.col("transaction_id").isNotNull(),
    )
    contribution = (
        F.when(status == "counted", F.when(payout, F.abs("amount")).otherwise(F.col("amount")))
        .when(status == "void_netted", -F.col("amount"))
        .otherwise(_zero())
    )
    return rows.select(
        "business_date", "store_number", "snapshot_date", "line_no", "type_name", "transaction_id",
        status.alias("status"), contribution.cast(MONEY).alias("contribution"), "create_time",
    )


def register_recount_audit(drawer: DataFrame, journal: DataFrame, days: DataFrame, ledger_counts: DataFrame) -> DataFrame:
    """Register count with cancelled journal recounts removed, beside the ledger's count.

    Each cancelled recount of amount a removes the newest remaining non-void
    drawer audit of amount a; the newest survivor is the audited count.
    """
    cand = drawer.where((F.col("type_name") == "Register Audit") & ~F.coalesce(F.col("status") == "Void", F.lit(False))).join(
        days, ["business_date", "store_id"]
    )
    jr = L.journal_over_short(journal).select(
        F.col("snapshot_date").alias("business_date"), "store_number", "amount", "cancelled"
    ).join(days.select("business_date", "store_number"), ["business_date", "store_number"])
    cancel_counts = jr.where(F.col("cancelled")).groupBy("business_date", "store_number", "amount").agg(F.count("*").alias("n_cancel"))
    per_day = jr.groupBy("business_date", "store_number").agg(
        F.count_if(F.col("cancelled")).cast("int").alias("cancelled_recounts"),
        F.count_if(~F.col("cancelled")).alias("real_recounts"),
    )
    newest_first = Window.partitionBy("business_date", "store_number", "amount").orderBy(F.desc("snapshot_date"), F.desc("line_no"))
    ranked = cand.withColumn("rank", F.row_number().over(newest_first)).join(
        cancel_counts, ["business_date", "store_number", "amount"], "left"
    )
    survivors = ranked.where(F.col("rank") > F.coalesce(F.col("n_cancel"), F.lit(0)))
    audited = survivors.groupBy("business_date", "store_number").agg(
        F.max_by("amount", F.struct("snapshot_date", "line_no")).alias("survivor")
    )
    base = days.select("business_date", "store_number")
    ledger_count = ledger_counts.where(F.col("category") == "Register Audit").select(
        "business_date", "store_number", F.col("debit").alias("ledger_count")
    )
    j = base.join(ledger_count, ["business_date", "store_number"], "left").join(
        audited, ["business_date", "store_number"], "left"
    ).join(per_day, ["business_date", "store_number"], "left")
    cancelled_only = (F.coalesce(F.col("cancelled_recounts"), F.lit(0)) > 0) & (F.coalesce(F.col("real_recounts"), F.lit(0)) == 0)
    audited_count = F.when(cancelled_only, _zero()).otherwise(F.coalesce(F.col("survivor"), _zero())).cast(MONEY)
    ledger_c = F.coalesce(F.col("ledger_count"), _zero()).cast(MONEY)
    return j.select(
        "business_date", "store_number", ledger_c.alias("ledger_count"), audited_count.alias("audited_count"),
        F.coalesce(F.col("cancelled_recounts"), F.lit(0)).cast("int").alias("cancelled_recounts"),
        (ledger_c - audited_count).cast(MONEY).alias("difference"),
    )
