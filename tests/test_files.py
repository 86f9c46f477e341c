"""CSV files and report pages as delivered.  All contents are made up for these tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tallyspark.operators import files, period_pages

START = dt.date(2026, 3, 1)


def records(spark, contents: dict):
    return files.csv_records(spark.createDataFrame([(p, c if c is None else bytearray(c)) for p, c in contents.items()], "path string, content binary"))


def test_manifest_errors_survive_with_their_batch(spark):
    rows = records(spark, {
        "a/one/m.csv": 'Date,Store,Status,Error\r\n03/02/2026,12,failed,"He said ""no"", twice\r\nthen left"\r\n\r\n3/3/2026,12,success,\r\n02/28/2026,12,success,'.encode(),
        "a/two/m.csv": "﻿Status, Store ,Date\nskipped,Ü7,03/02/2026\n".encode(),
        "a/three/m.csv": b"Day,Store,Status\n03/02/2026,1,success\n", "a/four/m.csv": b"Date,Store,Status,Error\n", "a/five/m.csv": b"", "a/six/m.csv": None,
    })
    got = sorted((r.batch, str(r.business_date), r.store_number, r.status, r.error) for r in files.manifest_rows(rows, START, dt.date(2026, 3, 9)).collect())
    assert got == [
        ("a/one", "2026-03-02", "12", "failed", 'He said "no", twice\r\nthen left'), ("a/one", "2026-03-03", "12", "success", ""),
        ("a/two", "2026-03-02", "Ü7", "skipped", ""),
    ]


def test_royalty_rows_are_placed_by_their_header(spark):
    head = "DateRange,Class,Transaction Category,Account Number,Account Name,Debit,Credit"
    rows = records(spark, {
        "ok.csv": f"﻿{head}\n03/07/2026 - 03/01/2026,12,Fee,9.0,\"Dues, own\",\"$1,200.50\",\n03/01/2026,13,Fee,9,Dues,,3,, \n03/01/2026,14,Fee,9,Dues,,3,,x\n03/01/2026,15\n".encode(),
        "moved.csv": b"Credit, Debit ,Class,Date,Account Name,Transaction Category,Account Number,Memo\n4,,16,03/02/2026,A,B,7,note\n",
        "short.csv": b"DateRange,Class,Debit\n03/01/2026,12,5\n03/01/2026,12,6\n",
    })
    got = {(r.path, r.line_no): r for r in files.royalty_journal(rows).collect()}
    good = {k: (str(r.period_start), str(r.period_end), r.store_number, r.account_number, r.account_name, r.debit, r.credit, r.memo) for k, r in got.items() if not r.reject_reason}
    assert good == {
        ("ok.csv", 2): ("2026-03-01", "2026-03-07", "12", "9", "Dues, own", Decimal("1200.50"), Decimal(0), None),
        ("ok.csv", 3): ("2026-03-01", "2026-03-01", "13", "9", "Dues", Decimal(0), Decimal(3), None),
        ("ok.csv", 5): ("2026-03-01", "2026-03-01", "15", None, None, Decimal(0), Decimal(0), None),
        ("moved.csv", 2): ("2026-03-02", "2026-03-02", "16", "7", "A", Decimal(0), Decimal(4), "note"),
    }
    assert {k: r.reject_reason for k, r in got.items() if r.reject_reason} == {
        ("ok.csv", 4): "more fields than the header: 9",
        ("short.csv", 1): "missing columns: Transaction Category, Account Number, Account Name, Credit",
    }


def page(text: str, headers: list, rows: list) -> str:
    cells = "".join("<tr>" + "".join(f"<td>\n {c}</td>" for c in r) + "</tr>" for r in rows)
    table = f"<table><thead><tr>{''.join(f'<th>{h}</th>' for h in headers)}</tr></thead><tbody>{cells}</tbody></table>" if headers else ""
    return f"<html><table><tr><td>Menu</td></tr></table><p>{text}</p>{table}</html>"


PAY, CLOCK = period_pages.HEADERS["payroll"], period_pages.HEADERS["timeclock"]
ROYALTY = ["Store", "Royalty Sales", "Royalty", "Royalty %", "Advertising", "Advertising %", "Media", "Media %", "Days", "State"]
PERIOD = "03/01/2026 - 03/14/2026"


def read(spark, pages: list):
    """Pages are (kind, employee, html), saved one minute after the other, for store 12."""
    rows = [
        (i, kind, dt.datetime(2026, 3, 15, 8, i), "12", "03/01/2026", "03/14/2026", employee, html) for i, (kind, employee, html) in enumerate(pages)
    ]
    return period_pages.read_pages(spark.createDataFrame(
        rows, "page_id long, kind string, saved_at timestamp_ntz, requested_store string, requested_start string, requested_end string, requested_employee string, html string"
    ))


def test_payroll_pages_are_complete_only_if_both_kinds_agree(spark):
    staff = [["Ann", "5", "70.5", "0.00", "$10.00", "$705.00", ""], ["Bo", "0", "1", "2", "$9", "$27", "yes"], ["half", "6"], ["Total", "", "71.5", "2", "", "$732.00"], ["Average Wages: $366"]]
    payroll = page(f"Store 12 payroll {PERIOD}", PAY, staff)
    shift = [["03/02/2026", "10:00 PM", "9:50 PM", "1:30 AM", "", "3:30"], ["03/03/2026", "9:00 AM", "09:00 AM", "5:00 PM", "5:10 PM", "8:00"], ["03/04/2026", "9:00 AM", "8:00 AM", "", "", ""], ["Total"]]
    clock = page(f"Pay period: {PERIOD}", CLOCK, shift)
    pages = [
        ("payroll", None, payroll), ("payroll", None, page("Store 13 payroll " + PERIOD, PAY, staff[:1])), ("payroll", None, page("Store 12 payroll 03/01/2026 - 03/13/2026", PAY, staff)),
        ("timeclock", "5", page("Session expired", [], [])), ("timeclock", "5", clock), ("timeclock", "0", page(f"Pay period: {PERIOD}", CLOCK, [])), ("timeclock", " ", clock),
    ]
    pages_read = read(spark, pages)
    assert {r.page_id: r.error for r in pages_read.collect()} == {0: None, 1: "wrong store", 2: "wrong period", 3: "no report", 4: None, 5: None, 6: None}
    rows = period_pages.page_rows(pages_read)
    assert [(r.row_type, r.employee_name, r.employee_number, r.wages) for r in rows.where("kind = 'payroll' and error is null").orderBy("row_no").collect()] == [
        ("employee", "Ann", "5", Decimal(705)), ("employee", "Bo", None, Decimal(27)), ("total", None, None, Decimal(732)),
    ]
    assert {r.page_id for r in rows.where("error is not null").collect()} == {1, 2, 3}

    expected = spark.createDataFrame([(START, "12"), (START, "99")], "period_start date, store_number string")
    done = {r.store_number: tuple(r)[2:] for r in period_pages.page_completeness(pages_read, expected).collect()}
    assert done == {"12": (2, 2, 0, True), "99": (0, 0, 0, False)}
    worse = read(spark, [*pages, ("timeclock", "8", page("Session expired", [], []))])
    assert period_pages.page_completeness(worse, expected.limit(1)).first()[2:] == (2, 2, 1, False)

    # 210 + 480 minutes as clocked; the first shift starts ten minutes earlier, the second ends ten later; the third has no end.
    impact = period_pages.adjustment_impact(period_pages.timeclock_rows(pages_read)).collect()
    assert [(r.employee_number, r.shifts, r.adjusted_shifts, r.worked_minutes, r.adjusted_minutes, r.change_minutes) for r in impact] == [("5", 3, 3, 690, 710, 20)]


def test_royalty_pages_give_the_row_of_their_store(spark):
    row = ["12", "$1,000.00", "$65.00", "6.5", "$10.00", "1.0", "($40.00)", "4.0", "7", "48"]
    text = f"Store: 12 {PERIOD}"
    pages = [page(text, ROYALTY, [["1"], row, ["Total", "$9"]]), page(text, ROYALTY, [row[:9]]), page(text, ROYALTY, [["Total"]]), page(f"Store: 120 {PERIOD}", ROYALTY, [row])]
    got = {r.page_id: r for r in period_pages.royalty_records(read(spark, [("royalty", None, p) for p in pages])).collect()}
    assert {i: r.error for i, r in got.items()} == {0: None, 1: "cells missing", 2: "no row for the store", 3: "wrong store"}
    assert (got[0].royalty_sales, got[0].royalty, got[0].media, got[0].media_pct, got[0].days, got[0].state_id) == (Decimal(1000), Decimal(65), Decimal(-40), Decimal(4), 7, "48")
    assert got[1].royalty_sales is None


def test_no_pages_and_no_files_give_no_rows(spark):
    assert period_pages.page_rows(read(spark, [("payroll", None, "")]).where(F.lit(False))).count() == 0
    assert files.royalty_journal(records(spark, {"x": b""})).count() == 0


def test_two_deliveries_of_a_folder_are_told_apart(spark):
    from tallyspark.operators import diff

    base = "A|B\n1|x\n2|y\n2|y\n"
    pairs = {
        "same": (base, base), "gone": (base, None), "came": (None, base), "head": (base, base.replace("B", "C", 1)), "copy": (base, base.replace("2|y\n", "", 1)),
        "rows": (base, base.replace("1|x", "1|z") + "3|"), "form": (base, "﻿A|B|\r\n2|y|\r\n1|x| \r\n2|y"),
    }
    rows = [(f"{side}/day/{name}.txt", bytearray(text.encode())) for name, both in pairs.items() for side, text in zip(("old", "new"), both) if text is not None]
    files_in = spark.createDataFrame([*rows, ("other/x.txt", bytearray(b""))], "path string, content binary")
    assert {r.file[4:-4]: tuple(r)[1:] for r in diff.diff_files(files_in, "old", "new").collect()} == {
        "same": ("identical", 0, 0), "gone": ("only_left", 0, 0), "came": ("only_right", 0, 0), "head": ("headers_changed", 0, 0),
        "copy": ("rows_changed", 1, 0), "rows": ("rows_changed", 1, 2), "form": ("formatting_changed", 0, 0),
    }
