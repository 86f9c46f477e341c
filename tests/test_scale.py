"""Jobs whose work and memory must not grow faster than their tables; all rows are made up for the tests."""

import datetime as dt
import os
from itertools import combinations

from tallyspark.operators import attribution as A
from tallyspark.operators import diff as D
from tallyspark.sources.pos import ledger_window
from tallyspark.sources.tables import POS_SCHEMAS
from tallyspark.streaming import incremental

DAY = dt.date(2026, 3, 1)


def test_a_stream_run_restates_each_date_once_however_many_files_arrived(spark, scratch_dir):
    rows = [
        (DAY, i, "1", str(i), "2026-03-01 10:00:00", "2026-03-01 10:00:00", "Payins", "Inserted", "1.50") for i in range(70)
    ]
    folder = f"{scratch_dir}/in/pos_drawer"
    table = spark.createDataFrame(rows, POS_SCHEMAS["pos_drawer"]).repartition(70, "line_no")
    table.write.option("maxRecordsPerFile", 1).partitionBy("snapshot_date").parquet(folder)
    incremental.run_drawer_totals(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
    assert [f for f in os.listdir(f"{scratch_dir}/checkpoint/commits") if f.isdigit()] == ["0"]
    assert [str(r.payin) for r in spark.read.parquet(f"{scratch_dir}/out").collect()] == ["105.00"]


def test_equal_lines_collapse_in_the_sort_that_the_join_needs(spark):
    lines = spark.createDataFrame(
        [(DAY, 5, "1", "7", "1", 2), (DAY, 3, "1", "7", "1", 2), (DAY, 4, "1", "7", None, 2), (DAY, 6, "1", "7", None, 2)],
        "snapshot_date date, line_no long, store_id string, ticket_number string, category_id string, total int",
    )
    later = DAY + dt.timedelta(days=1)
    payments = spark.createDataFrame([(DAY, "7", DAY), (DAY, "7", DAY), (DAY, "7", later)], "snapshot_date date, ticket_number string, business_date date")
    copies = A.attribute(lines, A.payment_pairs(payments, ledger_window()), ["store_id", "ticket_number", "category_id", "total"])
    assert sorted((r.business_date, r.line_no) for r in copies.collect()) == [(DAY, 3), (DAY, 4), (later, 3), (later, 4)]
    # A table of groups would hold every row a second time.
    assert "Aggregate" not in copies._jdf.queryExecution().executedPlan().toString()


def test_key_inference_counts_copies_without_a_text_per_combination(spark):
    rows = [
        (1, "a", "x", "p"), (1, "b", "x", "p"), (1, "b", "y", "p"), (1, "c", None, "q"), (1, "d", "", "q"),
        (2, "a", "x", "p"), (2, " ", None, ""), (2, "b", "x", "p"), (2, "c", "x", "p"), (None, "a", "x", "p"), (None, "a", "y", "p"),
    ]
    names = ["k", "m", "n"]
    found = D.infer_key(spark.createDataFrame(rows, "side int, k string, m string, n string"), "side", names)
    expected = {}
    for size in (1, 2, 3):
        for combo in combinations(range(3), size):
            values = [(r[0], *[r[1 + i] for i in combo]) for r in rows]
            most = max(values.count(v) for v in values)
            blank = any(all((x or "").strip() == "" for x in v[1:]) for v in values)
            expected[tuple(names[i] for i in combo)] = (most == 1 and not blank, most)
    assert {tuple(r["columns"]): (r.keys_every_side, r.max_copies) for r in found.collect()} == expected
    assert [tuple(r["columns"]) for r in found.where("chosen").collect()] == [c for c, v in expected.items() if v[0]][:1]
    assert "to_json" not in found._jdf.queryExecution().optimizedPlan().toString()
