"""Checks of other systems' ledger exports.  All rows are made up for these tests."""

import datetime as dt
from decimal import Decimal

from tallyspark.operators import reconcile

D = [dt.date(2026, 3, 1) + dt.timedelta(days=i) for i in range(4)]
CELLS = "source string, business_date date, store_number string, category string, debit decimal(18,2), credit decimal(18,2)"


def cells(spark, rows: list):
    return spark.createDataFrame([(s, d, n, c, Decimal(a), Decimal(b)) for s, d, n, c, a, b in rows], CELLS)


def test_expected_adjustments_are_graded(spark):
    raw = [
        ("Store 12", "03/01/2026", " DEBIT", "$50.00"), ("12", "2026-03-01", "Credit", "50"), ("13", "03/01/2026", "credit", "19.25"), ("13", "03/02/2026", "Credit", "10"),
        ("99", "03/01/2026", "Debit", "5"), ("12", "03/01/2026", "", "7"), ("12", "03/01/2026", "Debit", "0.00"), ("12", "03/01/2026", "Debit", "n/a"), ("12", "04/01/2026", "Debit", "1"),
    ]
    table = spark.createDataFrame([("f", i, *r) for i, r in enumerate(raw)], "file_name string, line_no long, store_text string, date_text string, side string, amount string")
    adjustment = reconcile.REGISTER_ADJUSTMENT
    theirs = cells(spark, [("v", D[0], "12", adjustment, "50", "0"), ("v", D[0], "13", adjustment, "0", "20.25"), ("v", D[1], "13", adjustment, "0", "11.01"), ("v", D[1], "12", "Donation", "3", "0")])
    listed = spark.createDataFrame([("12",), ("13",)], "store_number string")
    checked = reconcile.check_adjustments(reconcile.expected_adjustments(table, D[0], D[3]), theirs, listed)
    assert {r.line_no: (r.grade, r.exact, r.found) for r in checked.collect()} == {
        0: ("close", True, Decimal(50)), 1: ("no value", False, Decimal(0)), 2: ("close", False, Decimal("20.25")), 3: ("not close", False, Decimal("11.01")),
        4: ("store-day not found", False, None),
    }
    totals = {r.grade: (r.adjustments, r.exact, r.store_days, r.expected) for r in reconcile.adjustment_totals(checked).collect()}
    assert totals["close"] == (2, 1, 2, Decimal("69.25")) and totals[None] == (5, 1, 4, Decimal("134.25")) and len(totals) == 5


def test_online_lines_are_told_apart_by_their_memo(spark):
    memos = ["Online Credit card", "Daily Sales: Online Credit card", "online credit card", "Deposit", None, "Deposit"]
    rows = [("books", D[0], "12", reconcile.ONLINE_CARD, m, Decimal(10 ** i), Decimal(1)) for i, m in enumerate(memos)] + [("books", D[0], "12", "Donation", "x", Decimal(7), Decimal(0))]
    table = spark.createDataFrame(rows, "source string, business_date date, store_number string, category string, memo string, debit decimal(18,2), credit decimal(18,2)")
    assert [tuple(r)[3:] for r in reconcile.route_by_memo(table).collect()] == [(Decimal(11), Decimal(2), Decimal(111100), Decimal(4), 4)]


def test_late_drawer_entries_in_an_export(spark):
    late, day = dt.datetime(2026, 3, 3, 9), dt.datetime(2026, 3, 1, 9)
    rows = [
        # Store 1: one entry in time, a late one delivered twice.
        ("1", D[0], 1, "Store Payout", "a", "counted", 20, day), ("1", D[2], 1, "Store Payout", "b", "counted", 30, late), ("1", D[3], 1, "Store Payout", "b", "counted", 30, late),
        # Store 2: two late entries without an id.  Store 3: the late pay-in is netted.
        ("2", D[2], 2, "Payins", "", "counted", 5, late), ("2", D[2], 3, "Payins", "", "counted", 6, late),
        ("3", D[2], 4, "Payins", "c", "counted", 8, late), ("3", D[2], 5, "Payins", "c", "void_netted", -8, late), ("3", D[0], 6, "Payins", "d", "counted", 9, day),
    ]
    audited = spark.createDataFrame(
        [(D[0], s, snap, n, t, i, st, Decimal(c), made) for s, snap, n, t, i, st, c, made in rows],
        "business_date date, store_number string, snapshot_date date, line_no long, type_name string, transaction_id string, status string, contribution decimal(18,2), create_time timestamp_ntz",
    )

    def status(paid_out: str, paid_in: str) -> list:
        theirs = cells(spark, [("vendor", D[0], "1", "Payout", paid_out, "0"), ("vendor", D[0], "2", "Payin", "0", paid_in), ("books", D[0], "1", "Payout", "1", "0")])
        found = reconcile.late_entries_in_export(audited, theirs).orderBy("store_number").collect()
        assert [tuple(r)[1:6] for r in found] == [("1", "Payout", 1, Decimal(30), Decimal(50)), ("2", "Payin", 2, Decimal(11), Decimal(11))]
        return [r.status for r in found]

    assert status("50", "0") == ["included", "missing"]
    assert status("80", "22") == ["duplicated", "duplicated"]
    assert status("20", "5") == ["missing", "other"]


def test_dates_are_ready_when_nothing_is_missing(spark):
    dates = spark.createDataFrame([(d,) for d in D[:3]], "business_date date")
    present = spark.createDataFrame([(D[0], "a"), (D[0], "b"), (D[0], "pos_journal"), (D[1], "b")], "business_date date, name string")
    stores = spark.createDataFrame([(D[0], "1"), (D[1], "2"), (D[1], "10")], "business_date date, store_number string")
    have = cells(spark, [("vendor", D[0], "1", "x", "1", "0"), ("books", D[0], "1", "x", "1", "0"), ("books", D[1], "2", "x", "1", "0")])
    got = [tuple(r)[1:] for r in reconcile.comparison_readiness(dates, present, ["b", "a"], stores, have).orderBy("business_date").collect()]
    assert got == [([], True, [], [], True), (["a"], False, ["10", "2"], ["10"], False), (["a", "b"], False, [], [], False)]
