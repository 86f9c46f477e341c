"""Explanations of card variances.  All rows are made up for these tests."""

import datetime as dt
from decimal import Decimal

from tallyspark.operators import audit, variance

DAY, LATER = dt.date(2026, 3, 5), dt.date(2026, 3, 9)
TENDERS = (
    "business_date date, store_id string, ticket_number string, snapshot_date date, payment_type_id string, "
    "processing_status_id string, gift_sale boolean, tendered decimal(18,2), change decimal(18,2), tip decimal(18,2)"
)


def explain(spark, variances: dict, payments: list) -> dict:
    """(reason, ticket) of each (store, category); payments are (store, ticket, snapshot, type, status, gift, tendered, tip)."""
    cells = [(DAY, s, c, Decimal(v)) for (s, c), v in variances.items()]
    rows = [(DAY, f"id{s}", t, snap, kind, st, gift, Decimal(a), Decimal(0), Decimal(tip)) for s, t, snap, kind, st, gift, a, tip in payments]
    days = [(DAY, s, f"id{s}") for s in {s for s, _ in variances}]
    found = variance.explain_card_variances(
        spark.createDataFrame(cells, "business_date date, store_number string, category string, net_variance decimal(18,2)"),
        spark.createDataFrame(rows, TENDERS),
        spark.createDataFrame(days, "business_date date, store_number string, store_id string"),
    ).collect()
    assert len(found) == len([v for v in variances.values() if Decimal(v)])
    return {(r.store_number, r.category): (r.reason, r.ticket_number) for r in found}


def test_every_variance_gets_the_first_reason_that_fits(spark):
    sale, tip = variance.CARD, variance.CARD_TIPS
    payments = [
        # Store 1: the gift card ticket wins over an equal payment with a smaller number.
        ("1", "t2", DAY, "14", "4", True, "20", "0"), ("1", "t2", DAY, "14", "4", True, "5", "0"), ("1", "t1", DAY, "14", "4", False, "25", "0"),
        # Store 2: two gift card tickets together.
        ("2", "t1", DAY, "14", "4", True, "10", "0"), ("2", "t2", DAY, "14", "4", True, "7", "0"),
        # Store 3: two provisional payments together, and the tip of one of them.
        ("3", "t1", DAY, "14", "8", False, "30", "3"), ("3", "t2", DAY, "14", "8", False, "12", "2"),
        # Store 4: a ticket delivered twice goes before a settled one of the same amount; cash never counts.
        ("4", "t1", DAY, "14", "4", False, "9", "1"), ("4", "t5", DAY, "14", "4", False, "8", "2"), ("4", "t5", LATER, "14", "4", False, "8", "0"), ("4", "t0", DAY, "1", "4", False, "10", "0"),
        # Store 5: only the value without the tip fits.
        ("5", "t1", DAY, "14", "9", False, "40", "6"),
        # Store 6: the sale variance takes the ticket of the tip variance.
        ("6", "t1", DAY, "14", "2", False, "50", "4"),
        # Store 7: nothing fits. Store 8 has cash only.
        ("7", "t1", DAY, "14", "4", False, "50", "4"), ("8", "t1", DAY, "1", "4", False, "11", "0"),
    ]
    variances = {
        ("1", sale): "25", ("2", sale): "-17", ("3", sale): "47", ("3", tip): "-2", ("4", sale): "10", ("5", sale): "40", ("6", sale): "99",
        ("6", tip): "4", ("7", sale): "1", ("7", tip): "0", ("8", sale): "11", ("1", "Donation"): "0",
    }
    assert explain(spark, variances, payments) == {
        ("1", sale): (variance.GIFT_TICKET, "t2"),
        ("2", sale): (variance.GIFT_TICKETS, None),
        ("3", sale): (variance.PROVISIONAL_ROWS, None),
        ("3", tip): (variance.PROVISIONAL_ROW, "t2"),
        ("4", sale): (variance.SEVERAL_SNAPSHOTS, "t5"),
        ("5", sale): (variance.OTHER_STATUS, "t1"),
        ("6", sale): (variance.TIP_TICKET, "t1"),
        ("6", tip): (variance.EQUAL_ROW, "t1"),
        ("7", sale): (variance.UNEXPLAINED, None),
        ("8", sale): (variance.NO_CARDS, None),
    }


def test_a_ticket_under_two_store_ids_gives_each_line_once(spark):
    line = (DAY, 4, DAY, "t1", "1", Decimal(6), Decimal(0), Decimal(6), "a")
    lines = spark.createDataFrame([line], "snapshot_date date, line_no long, business_date date, ticket_number string, category_id string, taxable decimal(18,2), non_taxable decimal(18,2), total decimal(18,2), store_id string")
    flags = spark.createDataFrame(
        [(DAY, "t1", i, False, True, False, True, False) for i in ("", "a", None)],
        "business_date date, ticket_number string, store_id string, exempt boolean, non_exempt boolean, third_party boolean, type_1_7 boolean, cancelled boolean",
    )
    days = spark.createDataFrame([(DAY, "a", "7001")], "business_date date, store_id string, store_number string")
    rows = audit.sales_line_audit(lines, lines.where("false"), flags, days).collect()
    assert {r.target: (r.store_number, r.reason, r.contribution) for r in rows} == {
        "Subject to Tax": ("7001", None, Decimal(6)), "Sales Tax": ("7001", "wrong category", Decimal(0)),
        "Tax Exempt": ("7001", "wrong exemption", Decimal(0)), "3rd Party Tax Exempt": ("7001", "wrong exemption", Decimal(0)),
    }
    assert len(rows) == 4
