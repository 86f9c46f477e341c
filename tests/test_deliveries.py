"""Loading, routing and exporting deliveries.  All rows are made up for these tests."""

import datetime as dt
import glob
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import attribution, ledger
from tallyspark.sources import exports, ingest, pos
from tallyspark.sources.tables import POS_SCHEMAS

D = [dt.date(2026, 3, 1) + dt.timedelta(days=i) for i in range(6)]


def payments(spark, amounts: dict):
    """Payments of some dates: one row per amount."""
    schema = POS_SCHEMAS["pos_payments"]
    rows = [
        {"snapshot_date": date, "line_no": i, "Tendered_Amount": a, "Name": " a|b ", "Tip_Paid": None}
        for date, values in amounts.items() for i, a in enumerate(values)
    ]
    return spark.createDataFrame([tuple(r.get(n) for n in schema.names) for r in rows], schema)


def held(spark, target: str) -> dict:
    out = {}
    for r in ingest.read_snapshots(spark, target, "pos_payments").orderBy("snapshot_date", "line_no").collect():
        assert r.Name == " a|b " and r.Tip_Paid is None
        out.setdefault(r.snapshot_date, []).append(r.Tendered_Amount)
    return out


def test_a_stopped_load_is_finished_by_the_next_run(spark, scratch_dir, monkeypatch):
    target = f"{scratch_dir}/payments"
    old = payments(spark, {D[0]: ["1", "2"], D[1]: ["3"], D[5]: ["9"]})
    assert ingest.load_snapshots(old, target, [D[0], D[5]]) == [D[0], D[5]]

    # The second run stops after its files landed and before it was done.
    write_log = ingest._write_log

    def stop(spark, target, run, dates, done):
        if done:
            raise InterruptedError
        write_log(spark, target, run, dates, done)

    monkeypatch.setattr(ingest, "_write_log", stop)
    with pytest.raises(InterruptedError):
        ingest.load_snapshots(old, target, D[:3])
    monkeypatch.setattr(ingest, "_write_log", write_log)
    assert held(spark, target) == {D[0]: ["1", "2"], D[1]: ["3"], D[5]: ["9"]}

    new = payments(spark, {D[0]: ["10"], D[1]: ["30", "N/A"], D[2]: ["4"], D[5]: ["90"]})
    assert ingest.load_snapshots(new, target, D[:3]) == D[1:3]
    assert held(spark, target) == {D[0]: ["1", "2"], D[1]: ["30", "N/A"], D[2]: ["4"], D[5]: ["9"]}
    assert ingest.load_snapshots(new, target, D[:3]) == []

    # A forced run that stops leaves its dates to be loaded again.
    monkeypatch.setattr(ingest, "_write_log", stop)
    with pytest.raises(InterruptedError):
        ingest.load_snapshots(new, target, D[:1], force=True)
    monkeypatch.setattr(ingest, "_write_log", write_log)
    assert ingest.load_snapshots(new, target, D[:3]) == D[:1]
    assert held(spark, target) == {D[0]: ["10"], D[1]: ["30", "N/A"], D[2]: ["4"], D[5]: ["9"]}


def test_a_ledger_export_replaces_the_earlier_one(spark, scratch_dir):
    path = f"{scratch_dir}/ledger"
    schema = "business_date date, store_number string, category string, debit decimal(18,2), credit decimal(18,2)"
    first = [(D[i % 6], str(i), "Donation", Decimal(i), Decimal(0)) for i in range(1, 200)]
    exports.write_ledger(spark.createDataFrame(first, schema), path)
    rows = [
        (D[0], "007", 'Name, "quoted"', Decimal("1234567.80"), Decimal("0.00")),
        (D[1], "7001", " Online Credit card", Decimal("0.00"), Decimal("-0.05")),
    ]
    exports.write_ledger(spark.createDataFrame(rows, schema), path)
    assert sorted(tuple(r) for r in exports.read_ledger(spark, path).collect()) == [
        ("03/01/2026", "007", 'Name, "quoted"', Decimal("1234567.80"), None),
        ("03/02/2026", "7001", " Online Credit card", None, Decimal("-0.05")),
    ]
    lines = {line for file in glob.glob(f"{path}/*.csv") for line in open(file).read().splitlines()}
    assert lines == {
        "Date,Class,Transaction Category,Debit,Credit", '03/01/2026,007,"Name, ""quoted""",1234567.80,',
        "03/02/2026,7001, Online Credit card,,-0.05",
    }


def test_one_snapshot_serves_the_dates_routed_to_it(spark):
    window = pos.ledger_window(D[1], D[4], routes={D[2]: D[3], D[3]: D[3], D[5]: D[3]})
    stores = spark.createDataFrame(
        [(date, 1, "id", f"store {i}", "TX") for i, date in enumerate(D)], "snapshot_date date, line_no long, store_id string, store_number string, state string"
    )
    # The third date's own store list is not read, and dates outside the range get none.
    days = {r.business_date: r.store_number for r in attribution.store_days(stores, window).collect()}
    assert days == {D[1]: "store 1", D[2]: "store 3", D[3]: "store 3", D[4]: "store 4"}

    journal = spark.createDataFrame(
        [(date, line, "5", "Register Audit", "80.00", f"Register #2: Over/Short: {x}") for date, line, x in ((D[2], 9, "4.00"), (D[3], 3, "-1.50"), (D[3], 4, "80.00"))],
        "snapshot_date date, line_no long, Store_Number string, Action string, Amount string, Comments string",
    )
    counts = ledger.cash_over_short_by_number(pos.clean_journal(journal), window)
    assert {r.business_date: (r.debit, r.credit) for r in counts.collect()} == dict.fromkeys(D[2:4], (Decimal("1.50"), Decimal(0)))
    assert window.own_rows(stores).where(F.col("snapshot_date") == D[2]).count() == 0


def test_a_payroll_export_has_one_folder_per_period(spark, scratch_dir):
    path = f"{scratch_dir}/payroll"
    rows = [(D[i], str(i), "0", "Zoë, A", Decimal("8.50"), Decimal(0), "Tips", Decimal("1234.5")) for i in (0, 1)]
    payroll = spark.createDataFrame(rows, "period_start date, store_number string, employee_number string, employee_name string, regular_hours decimal(12,2), overtime_hours decimal(12,2), pay_code string, tip_amount decimal(18,2)")
    exports.write_payroll(payroll, path)
    exports.write_payroll(payroll.where("store_number = '0'"), path)
    assert [tuple(r) for r in exports.read_payroll(spark, path).collect()] == [(D[0], "0", "0", "Zoë, A", "8.50", "0.00", "Tips", "$1234.50")]
    (file,) = glob.glob(f"{path}/period_start=2026-03-01/*.csv")
    assert open(file).read() == 'Store Number,Employee Number,Employee Name,Regular Hours,Overtime Hours,Amount Code,Coded Amount\n0,0,"Zoë, A",8.50,0.00,Tips,$1234.50\n'
