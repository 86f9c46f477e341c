"""Hand-worked cases on small DataFrames built here, including odd rows.

All rows are made up for these tests.
"""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyspark.functions import parse as P
from tallyspark.operators import attribution as A
from tallyspark.operators import ledger as L
from tallyspark.operators import payroll as W
from tallyspark.operators import reconcile as C
from tallyspark.operators import royalty as R
from tallyspark.operators import diff as D
from tallyspark.sources import pos

D0 = dt.date(2026, 3, 1)


def _drawer(spark, rows):
    schema = "snapshot_date date, line_no long, Store_ID string, Transaction_ID string, Transaction_Date string, Create_Date string, Transaction_Type_Name string, Status string, Amount string"
    return pos.clean_drawer_events(spark.createDataFrame(rows, schema))


def test_register_count_is_the_last_one_delivered(spark):
    # Store 3 counts twice at closing time and once more in a late delivery that is voided; store 4 has a void only.
    late = dt.date(2026, 3, 4)
    rows = [
        (D0, 31, "3", "c-1", "2026-03-01 22:00:00", None, "Register Audit", "Inserted", "61.25"),
        (D0, 30, "3", "c-2", "2026-03-01 22:00:00", None, "Register Audit", None, "59"),
        (late, 2, "3", "c-3", "2026-03-01 22:10:00", None, "Register Audit", " Void", "70"),
        (D0, 40, "4", "c-1", "2026-03-01 20:30:00", None, "Register Audit", "Void", "15"),
    ]
    out = L.register_counts(_drawer(spark, rows)).collect()
    assert [(r.store_id, r.category, r.debit) for r in out] == [("3", "Register Audit", Decimal("61.25"))]


def test_pay_ins_are_cancelled_by_their_own_void_only(spark):
    # Store 5: a pay-in voided a day later, one left alone, and a void that cancels nothing.
    # Store 6 uses the same transaction id, which is unique within a store only.
    late = dt.date(2026, 3, 2)
    rows = [
        (D0, 10, "5", "t-1", "2026-03-01 09:15:00", None, "Payins", "Inserted", "12.50"),
        (D0, 11, "5", "t-2", "2026-03-01 11:40:00", None, "Payins", "Inserted", "80"),
        (late, 4, "5", "t-1", "2026-03-01 09:15:00", None, "Payins", "Void", "12.50"),
        (late, 5, "5", "t-9", "2026-03-01 18:00:00", None, "Payins", "Void", "33.10"),
        (D0, 12, "6", "t-1", "2026-03-01 08:05:00", None, "Payins", "Inserted", "7.25"),
    ]
    marked = L.mark_drawer(_drawer(spark, rows))
    sums = L.sum_rules(marked, L.drawer_rules(), ["business_date", "store_id"]).where(F.col("category") == "Payin")
    assert {r.store_id: r.credit for r in sums.collect()} == {"5": Decimal("80.00"), "6": Decimal("7.25")}


def test_journal_over_short_of_the_last_real_count(spark):
    # Store 12 is 2.40 short at noon and 1.15 short at closing, then a recount is cancelled.
    # Store 13 has one cancelled recount only; store 14's amount can't be read, so its count is real.
    schema = "snapshot_date date, line_no long, Store_Number string, Action string, Amount string, Comments string"
    raw = spark.createDataFrame(
        [
            (D0, 7, "12", "Register Audit", "120", "Register #4: Over/Short: -2.40"),
            (D0, 8, "12", "Drawer Opened", "0", "Register #4: Over/Short: 99"),
            (D0, 9, " 12", "Register Audit", "205.5", "Register #1: Over/Short: -1.15"),
            (D0, 15, "12", "Register Audit ", "206", "Register #1: Over/Short: 206.00"),
            (D0, 16, "13", "Register Audit", "44", "Register #1: Over/Short: 44"),
            (D0, 17, "14", "Register Audit", "N/A", "Register #1: Over/Short: 3"),
            (D0, 18, "14", "Register Audit", "80", "counted again"),
        ],
        schema,
    )
    out = L.cash_over_short_by_number(pos.clean_journal(raw), pos.ledger_window()).collect()
    assert {r.store_number: (r.debit, r.credit) for r in out} == {"12": (Decimal("1.15"), Decimal(0)), "14": (Decimal(0), Decimal(3))}


def test_money_and_time_parsing(spark):
    df = spark.createDataFrame(
        [(" 12.50 ", " 3/1/2026 2:05:09 PM", "True"), ("N/A", "2026-03-01 00:05:00", " true"), (None, "bad", None)],
        "a string, t string, b string",
    )
    out = df.select(
        P.parse_money("a").alias("m"),
        P.parse_time("t", (P.ISO_SECONDS, P.US_24_MINUTES, P.US_12_SECONDS)).alias("ts"),
        P.parse_exact_true("b").alias("b"),
    ).collect()
    assert [r.m for r in out] == [Decimal("12.50"), Decimal("0.00"), Decimal("0.00")]
    assert out[0].ts == dt.datetime(2026, 3, 1, 14, 5, 9)
    assert out[1].ts == dt.datetime(2026, 3, 1, 0, 5, 0)
    assert out[2].ts is None
    assert [r.b for r in out] == [True, False, False]


def test_weekly_overtime_cap_across_stores(spark):
    # 36 hours at A, then 8 at B, then 3 at A in one week.
    schema = "period_start date, employee_id string, store_number string, week int, clock_in timestamp_ntz, hours decimal(12,2), snapshot_date date, line_no long"
    segs = spark.createDataFrame(
        [
            (D0, "e", "1", 1, dt.datetime(2026, 3, 1, 8), Decimal("36"), D0, 1),
            (D0, "e", "2", 1, dt.datetime(2026, 3, 3, 8), Decimal("8"), D0, 2),
            (D0, "e", "1", 1, dt.datetime(2026, 3, 4, 8), Decimal("3"), D0, 3),
        ],
        schema,
    )
    spread = spark.createDataFrame([(D0, "e", True)], "period_start date, employee_id string, multi_store boolean")
    out = {r.store_number: (r.regular_hours, r.overtime_hours) for r in W.weekly_overtime(segs, spread).collect()}
    assert out == {"1": (Decimal("36.00"), Decimal("3.00")), "2": (Decimal("4.00"), Decimal("4.00"))}


def test_week_split_at_midnight(spark):
    periods = W.periods(spark, [D0])
    shifts = spark.createDataFrame(
        [(D0, "1", "e", dt.datetime(2026, 3, 7, 22), dt.datetime(2026, 3, 8, 2), Decimal("4.00"), D0, 1)],
        "period_start date, store_id string, employee_id string, clock_in timestamp_ntz, clock_out timestamp_ntz, hours decimal(12,2), snapshot_date date, line_no long",
    )
    del periods
    out = sorted((r.week, r.hours) for r in W.split_weeks(shifts).collect())
    assert out == [(1, Decimal("2.00")), (2, Decimal("2.00"))]


def test_tip_allocation_largest_remainder(spark):
    hours = spark.createDataFrame(
        [(D0, "1", f"e{n}", str(n), Decimal("10")) for n in (9, 10, 11)],
        "period_start date, store_number string, employee_id string, employee_number string, hours decimal(12,2)",
    )
    pools = spark.createDataFrame([(D0, "1", Decimal("100.00"))], "period_start date, store_number string, pool decimal(18,2)")
    out = {r.employee_id: r.tip_amount for r in W.allocate_tips(hours, pools).collect()}
    assert out == {"e9": Decimal("33.34"), "e10": Decimal("33.33"), "e11": Decimal("33.33")}
    assert sum(out.values()) == Decimal("100.00")


def test_royalty_rounding(spark):
    daily = spark.createDataFrame(
        [(D0 + dt.timedelta(days=i), "1", Decimal("100.10")) for i in range(3)],
        "business_date date, store_number string, royalty_sales decimal(18,2)",
    )
    periods = R.weeks(spark, D0, D0 + dt.timedelta(days=6))
    fees = R.period_fees(daily, periods).collect()[0]
    assert fees.royalty_fee == Decimal("19.52")
    # 1 % of 250.50 lies between two cents and is rounded up.
    sales = spark.createDataFrame([(Decimal("8412.30"), Decimal("250.50"))], "a decimal(18,2), b decimal(18,2)")
    r = sales.select(R.fee(F.col("a"), R.ROYALTY_RATE).alias("r"), R.fee(F.col("a"), R.ADVERTISING_RATE).alias("ad"),
                     R.fee(F.col("a"), R.MEDIA_RATE).alias("m"), R.fee(F.col("b"), R.ADVERTISING_RATE).alias("tie")).collect()[0]
    assert (r.r, r.ad, r.m, r.tie) == (Decimal("546.80"), Decimal("84.12"), Decimal("336.49"), Decimal("2.51"))


def test_fee_journal_balances(spark):
    fees = spark.createDataFrame(
        [(D0, D0, "1", Decimal("100"), Decimal("6.5"), Decimal("1"), Decimal("0"))],
        "period_start date, period_end date, store_number string, royalty_sales decimal(18,2), royalty_fee decimal(18,2), advertising_fee decimal(18,2), media_fee decimal(18,2)",
    )
    rows = R.fee_journal(fees, keep_zero=False).collect()
    assert len(rows) == 4
    assert sum(r.debit for r in rows) == sum(r.credit for r in rows)
    assert len(R.fee_journal(fees, keep_zero=True).collect()) == 6


def _register_page(rows: str) -> str:
    head = "<tr><th>Type</th><th>Amount</th><th>Comment</th></tr>"
    return (
        "<table id='salesBreakdown'><tr><td>Net</td><td>1</td></tr></table>"
        f"<table id='registerAudit'><thead>{head}</thead><tbody>{rows}</tbody></table>"
    )


def test_bag_difference(spark):
    first = spark.createDataFrame([("t", "a"), ("t", "a"), ("t", "b")], "g string, v string")
    last = spark.createDataFrame([("t", "a"), ("t", "c")], "g string, v string")
    out = sorted((r.direction, r.v, r.copies) for r in D.bag_difference(first, last, ["g"], ["v"]).collect())
    assert out == [("added", "c", 1), ("removed", "a", 1), ("removed", "b", 1)]


def test_mapping_carries_the_latest_listing_even_without_a_number(spark):
    days = [dt.date(2026, 3, d) for d in (1, 2, 3)]
    stores = spark.createDataFrame(
        [(days[0], 1, "a", "11"), (days[1], 1, "a", None)], "snapshot_date date, line_no long, store_id string, store_number string"
    )
    tickets = spark.createDataFrame([(days[2], "a"), (days[2], "b"), (days[2], "")], "snapshot_date date, store_id string")
    got = {(r.snapshot_date.day, r.store_id): r.carried_number for r in A.store_id_mapping(stores, tickets).collect()}
    assert got == {(1, "a"): "11", (2, "a"): None, (3, "a"): None, (3, "b"): "Unknown-b"}


def test_blank_employees_count_in_the_store_total_only(spark):
    shifts = spark.createDataFrame(
        [(D0, "1", "e", 2.0), (D0, "1", None, 3.0), (D0, "1", "", 1.0)],
        "period_start date, store_number string, employee_id string, hours double",
    )
    got = {r.employee_id: (float(r.hours), r.shifts) for r in W.attendance(shifts).collect()}
    assert got == {"e": (2.0, 1), None: (6.0, 3)}


def test_keys_with_nulls_match_across_deliveries(spark):
    schema = "pair int, k string, v string, _json string"
    left = spark.createDataFrame([(1, None, "x", "l1"), (1, "b", "x", "l2")], schema)
    right = spark.createDataFrame([(1, None, "y", "r1"), (1, "c", "x", "r3")], schema)
    got = sorted((r.change, r.k or "", r.field) for r in D.keyed_diff(left, right, ["k"], ["v"], ["pair"]).collect())
    assert got == [("added", "c", None), ("changed", "", "v"), ("removed", "b", None)]


def test_long_prefixed_labels_stay_whole(spark):
    label = "pos: " + "long " * 3 + "label"
    row = C.with_mapping(spark.createDataFrame([(label,)], "raw string"), "raw").first()
    assert (row.label, row.mapped) == ("long long long label", False)


def test_every_store_day_has_a_total(spark):
    ledger = spark.createDataFrame([], "business_date date, store_number string, category string, debit decimal(18,2), credit decimal(18,2)")
    days = spark.createDataFrame([(D0, "7", "s")], "business_date date, store_number string, store_id string")
    drawer = _drawer(spark, [(D0, 1, "s", "a", "2026-03-01 22:00:00", None, "Bank Deposit", "Inserted", "41")])
    got = {r.line: (float(r.debit), float(r.credit)) for r in L.trial_balance(ledger, drawer, days).collect()}
    assert got == {"Bank Deposit": (41.0, 0.0), "Total": (0.0, 0.0)}
