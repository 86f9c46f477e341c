"""Franchise royalties and delivery-provider reports from recomputed sales.

Daily royalty sales come from the same attributed summary lines and ticket
flags as the sales ledger (with refund copies kept, as royalties count
them).  Fees are exact decimal products rounded half-up to cents; the
period fee rounds the summed sales once, the statement sums daily fees.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions import parse as P
from tallyspark.functions.parse import MONEY

RATE = "decimal(9,6)"

# Franchise fee rates, as fractions of royalty sales.
ROYALTY_RATE = Decimal("0.065")
ADVERTISING_RATE = Decimal("0.010")
MEDIA_RATE = Decimal("0.040")

# Journal postings of the three fees: (fee column, expense category, expense
# account number, expense account name, accrual category, accrual account
# number, accrual account name).
FEE_POSTINGS = [
    ("royalty_fee", "Royalty Fee", "651000", "Royalties", "Royalties Bank Acct Entry", "217000", "Accrued Royalties"),
    ("media_fee", "National Media Fee", "560000", "Advertising-National", "National Media Bank Entry", "217000", "Accrued Royalties"),
    ("advertising_fee", "Corporate Advertising Fee", "560001", "Advertising-Production Fund", "Corp Advertising Bank Acct Entry", "217000", "Accrued Royalties"),
]


def fee(amount: Column, rate: Decimal) -> Column:
    return F.round(amount * F.lit(rate).cast(RATE), 2).cast(MONEY)


def _sum_when(cond: Column, value: Column) -> Column:
    return F.coalesce(F.sum(F.when(F.coalesce(cond, F.lit(False)), value)), F.lit(0)).cast(MONEY)


def royalty_daily(flagged_lines: DataFrame, flags: DataFrame, days: DataFrame) -> DataFrame:
    """Royalty sales, fees and ticket counts per existing store-day.

    ``flagged_lines``: attributed lines joined to ticket flags (with store_id).
    ``flags``: one row per (business_date, store_id, ticket_number).
    ``days``: (business_date, store_number, store_id, state).
    """
    c = F.col
    cat = c("category_id")
    taxed = c("non_exempt") & ~c("cancelled")
    sales = flagged_lines.groupBy("business_date", "store_id").agg(
        (_sum_when(taxed & (cat == "1"), c("taxable")) - _sum_when(taxed & (cat == "2"), c("taxable"))).alias("taxable_sales"),
        (
            _sum_when(~c("gift_sale") & (cat == "1"), c("non_taxable"))
            - _sum_when(~c("gift_sale") & (cat == "2"), c("non_taxable"))
            - _sum_when(~c("gift_sale") & (cat == "7"), c("total"))
        ).alias("non_taxable_sales"),
        (_sum_when(c("exempt") & c("type_1_7") & (cat == "1"), c("taxable")) - _sum_when(c("exempt") & c("type_1_7") & (cat == "2"), c("taxable"))).alias("tax_exempt_sales"),
        (_sum_when(c("exempt") & c("third_party") & (cat == "1"), c("taxable")) - _sum_when(c("exempt") & c("third_party") & (cat == "2"), c("taxable"))).alias("third_party_tax_exempt_sales"),
        _sum_when(c("third_party") & (cat == "11"), c("total")).alias("surcharge_sales"),
        _sum_when(~c("third_party") & (cat == "11"), c("total")).alias("other_surcharge_sales"),
    )
    counts = flags.groupBy("business_date", "store_id").agg(
        F.count_distinct("ticket_number").alias("paid_tickets"),
        F.count_distinct(F.when(c("non_exempt") & ~c("cancelled"), c("ticket_number"))).alias("non_exempt_tickets"),
        F.count_distinct(F.when(c("exempt") & c("type_1_7"), c("ticket_number"))).alias("exempt_tickets"),
        F.count_distinct(F.when(c("exempt") & c("third_party"), c("ticket_number"))).alias("third_party_exempt_tickets"),
        F.count_distinct(F.when(c("third_party"), c("ticket_number"))).alias("third_party_tickets"),
    )
    zero = F.lit(0).cast(MONEY)
    out = days.join(counts, ["business_date", "store_id"], "left").join(sales, ["business_date", "store_id"], "left")
    money = ["taxable_sales", "non_taxable_sales", "tax_exempt_sales", "third_party_tax_exempt_sales", "surcharge_sales", "other_surcharge_sales"]
    out = out.select(
        "business_date", "store_number", "state",
        *[F.coalesce(c(k), F.lit(0)).cast("bigint").alias(k) for k in
          ["paid_tickets", "non_exempt_tickets", "exempt_tickets", "third_party_exempt_tickets", "third_party_tickets"]],
        *[F.coalesce(c(k), zero).cast(MONEY).alias(k) for k in money],
    )
    total = (c("taxable_sales") + c("non_taxable_sales") + c("tax_exempt_sales") + c("third_party_tax_exempt_sales")).cast(MONEY)
    out = out.withColumn("total_sales", total).withColumn("royalty_sales", (c("total_sales") - c("surcharge_sales")).cast(MONEY))
    return out.select(
        "business_date", "store_number", "state", "paid_tickets", "non_exempt_tickets", "exempt_tickets",
        "third_party_exempt_tickets", "third_party_tickets", "taxable_sales", "non_taxable_sales", "tax_exempt_sales",
        "third_party_tax_exempt_sales", "total_sales", "surcharge_sales", "other_surcharge_sales", "royalty_sales",
        fee(c("royalty_sales"), ROYALTY_RATE).alias("royalty_fee"),
        fee(c("royalty_sales"), ADVERTISING_RATE).alias("advertising_fee"),
        fee(c("royalty_sales"), MEDIA_RATE).alias("media_fee"),
    )


def weeks(spark: SparkSession, first: dt.date, last: dt.date, days: int = 7) -> DataFrame:
    """Consecutive periods of ``days`` days from ``first`` through ``last``."""
    rows = []
    s = first
    while s <= last:
        rows.append((s, min(s + dt.timedelta(days=days - 1), last)))
        s += dt.timedelta(days=days)
    schema = T.StructType([T.StructField("period_start", T.DateType()), T.StructField("period_end", T.DateType())])
    return spark.createDataFrame(rows, schema)


def period_fees(daily: DataFrame, periods: DataFrame) -> DataFrame:
    """Per store and period: sales summed, rounded once, then each fee rounded once."""
    j = daily.join(periods, (daily.business_date >= periods.period_start) & (daily.business_date <= periods.period_end))
    agg = j.groupBy("period_start", "period_end", "store_number").agg(
        F.round(F.sum("royalty_sales"), 2).cast(MONEY).alias("royalty_sales"), F.count("*").cast("int").alias("days")
    )
    s = F.col("royalty_sales")
    return agg.select(
        "period_start", "period_end", "store_number", "royalty_sales",
        fee(s, ROYALTY_RATE).alias("royalty_fee"), fee(s, ADVERTISING_RATE).alias("advertising_fee"),
        fee(s, MEDIA_RATE).alias("media_fee"), "days",
    )


def fee_journal(fees: DataFrame, keep_zero: bool) -> DataFrame:
    """Six balanced journal lines per store-period from the three fees."""
    entries = []
    for column, exp_cat, exp_no, exp_name, acc_cat, acc_no, acc_name in FEE_POSTINGS:
        amount = F.col(column).cast(MONEY)
        zero = F.lit(0).cast(MONEY)
        entries.append(F.struct(F.lit(exp_cat).alias("category"), F.lit(exp_no).alias("account_number"), F.lit(exp_name).alias("account_name"), amount.alias("debit"), zero.alias("credit")))
        entries.append(F.struct(F.lit(acc_cat).alias("category"), F.lit(acc_no).alias("account_number"), F.lit(acc_name).alias("account_name"), zero.alias("debit"), amount.alias("credit")))
    out = fees.select("period_start", "period_end", "store_number", F.col("royalty_sales").alias("net_sales"), F.inline(F.array(*entries)))
    if not keep_zero:
        out = out.where((F.col("debit") != 0) | (F.col("credit") != 0))
    return out


def royalty_records(log: DataFrame) -> DataFrame:
    """Royalty records of the report log, latest per store and exact period."""
    a, b = P.parse_us_date("startDate"), P.parse_us_date("endDate")
    rows = log.where((F.col("kind") == "royalties") & (F.col("schemaVersion") == 1)).select(
        "*", F.least(a, b).alias("period_start"), F.greatest(a, b).alias("period_end"),
        P.trim_text("store").alias("store_number"),
    ).where(F.col("period_start").isNotNull())
    latest = rows.groupBy("store_number", "period_start", "period_end").agg(
        F.max_by(F.struct("royaltySales", "royalty", "advertising", "media", "path", "line_no"), F.struct("path", "line_no")).alias("r")
    )
    return latest.select("period_start", "period_end", "store_number", "r.*")


def reported_journal(records: DataFrame) -> DataFrame:
    fees = records.select(
        "period_start", "period_end", "store_number",
        F.round(F.col("royaltySales").cast("decimal(20,6)"), 2).cast(MONEY).alias("royalty_sales"),
        F.round(F.col("royalty").cast("decimal(20,6)"), 2).cast(MONEY).alias("royalty_fee"),
        F.round(F.col("advertising").cast("decimal(20,6)"), 2).cast(MONEY).alias("advertising_fee"),
        F.round(F.col("media").cast("decimal(20,6)"), 2).cast(MONEY).alias("media_fee"),
    )
    return fee_journal(fees, keep_zero=True)


def reconcile_journals(left: DataFrame, right: DataFrame, keys: list, tolerance: Decimal = Decimal("0")) -> DataFrame:
    """Compare two journals cell by cell with a tolerance (0 means exact)."""
    l = left.select(*keys, F.col("debit").alias("left_debit"), F.col("credit").alias("left_credit"))
    r = right.select(*keys, F.col("debit").alias("right_debit"), F.col("credit").alias("right_credit"))
    j = l.join(r, keys, "full")
    zero = F.lit(0).cast(MONEY)
    cols = {k: F.coalesce(F.col(k), zero) for k in ["left_debit", "left_credit", "right_debit", "right_credit"]}
    tol = F.lit(tolerance).cast(MONEY)
    present = {k: F.abs(v) > tol for k, v in cols.items()}
    left_any = present["left_debit"] | present["left_credit"]
    right_any = present["right_debit"] | present["right_credit"]
    same_d = F.abs(cols["left_debit"] - cols["right_debit"]) <= tol
    same_c = F.abs(cols["left_credit"] - cols["right_credit"]) <= tol
    match = (
        (~present["right_debit"] | same_d) & (~present["right_credit"] | same_c)
        & ~(present["left_debit"] & ~present["right_debit"]) & ~(present["left_credit"] & ~present["right_credit"])
    )
    status = (
        F.when(left_any & ~right_any, "left_only").when(right_any & ~left_any, "right_only")
        .when(match, "match").otherwise("mismatch")
    )
    return j.where(left_any | right_any).select(
        *keys, *[v.alias(k) for k, v in cols.items()], status.alias("status"),
        ((cols["left_debit"] + cols["left_credit"]) - (cols["right_debit"] + cols["right_credit"])).cast(MONEY).alias("variance"),
    )


_RANGE_RE = r"^\s*(\d{1,2}/\d{1,2}/\d{4})\s*(?:-\s*(\d{1,2}/\d{1,2}/\d{4}))?\s*$"


def parse_date_range(text: Column):
    """(start, end) of 'A - B' or a single date; reversed ends swapped."""
    a = P.parse_us_date(F.regexp_extract(text, _RANGE_RE, 1))
    b_text = F.regexp_extract(text, _RANGE_RE, 2)
    b = F.when(b_text == "", a).otherwise(P.parse_us_date(b_text))
    ok = F.coalesce(text.rlike(_RANGE_RE), F.lit(False)) & a.isNotNull() & b.isNotNull()
    return F.when(ok, F.least(a, b)), F.when(ok, F.greatest(a, b))


def filter_periods(log: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Reported royalty periods overlapping [start, end], without prorating."""
    s, e = parse_date_range(F.col("dateRange"))
    store = P.trim_text("store")
    rows = log.where(F.col("kind") == "royalties").select(
        "path", "line_no", store.alias("store_number"), s.alias("period_start"), e.alias("period_end"),
        F.col("royaltySales").alias("royalty_sales"), "royalty", "advertising", "media",
    )
    return rows.where(
        F.col("period_start").isNotNull()
        & (F.col("period_start") <= F.lit(end)) & (F.col("period_end") >= F.lit(start))
        & (F.coalesce(F.col("store_number"), F.lit("")) != "") & (F.col("store_number") != "Total")
    )


# Delivery-provider buckets by payment Name for type-13 tenders.
PROVIDER_BUCKETS = {"4001": "UberEats", "4004": "DoorDash", "4003": "GrubHub", "74": "EZ Cater", "4022": "EZ Cater"}


def provider_bucket() -> Column:
    name = F.col("name")
    b = F.lit("Other")
    for code, bucket in PROVIDER_BUCKETS.items():
        b = F.when(name == code, bucket).otherwise(b)
    b = F.when(F.lower(name) == "amazon", "amazon").otherwise(b)
    return F.when(F.col("payment_type_id") == "13", b).when(F.col("payment_type_id") == "7", "House Account")


def provider_report(tenders: DataFrame, flagged_lines: DataFrame, days: DataFrame) -> DataFrame:
    """Tickets, net sales, surcharge and tax per provider, per day and for the range."""
    buckets = (
        tenders.select("business_date", "store_id", "ticket_number", provider_bucket().alias("bucket"))
        .where(F.col("bucket").isNotNull())
        .distinct()
    )
    cat = F.col("category_id")
    per_ticket = flagged_lines.groupBy("business_date", "store_id", "ticket_number").agg(
        _sum_when(cat == "4", F.col("total")).alias("net"),
        _sum_when(cat == "11", F.col("total")).alias("surcharge"),
        _sum_when(cat == "5", F.col("total")).alias("tax"),
    )
    tickets = buckets.unionByName(
        buckets.select("business_date", "store_id", "ticket_number").distinct().withColumn("bucket", F.lit("Total"))
    )
    zero = F.lit(0).cast(MONEY)
    j = tickets.join(per_ticket, ["business_date", "store_id", "ticket_number"], "left").join(days, ["business_date", "store_id"])
    j = j.select(
        "business_date", "store_number", "bucket", "ticket_number",
        F.coalesce("net", zero).alias("net"),
        F.when(F.col("bucket") == "House Account", zero).otherwise(F.coalesce("surcharge", zero)).alias("surcharge"),
        F.coalesce("tax", zero).alias("tax"),
    )

    def agg(df, keys):
        return df.groupBy(*keys).agg(
            F.count_distinct("ticket_number").alias("tickets"),
            F.sum("net").cast(MONEY).alias("net"), F.sum("surcharge").cast(MONEY).alias("surcharge"),
            F.sum("tax").cast(MONEY).alias("tax"),
        )

    daily = agg(j, ["business_date", "store_number", "bucket"])
    whole = agg(j, ["store_number", "bucket"]).withColumn("business_date", F.lit(None).cast("date"))
    return daily.unionByName(whole).withColumn("amount", (F.col("net") + F.col("surcharge") + F.col("tax")).cast(MONEY))
