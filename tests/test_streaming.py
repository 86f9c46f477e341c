"""The daily ledger kept current by a stream that is stopped and resumed."""

import os

from pyspark.sql import functions as F

from tallyspark.plans import sales
from tallyspark.sources.tables import read_table
from tallyspark.streaming import incremental

START, END = "2026-03-01", "2026-03-04"


def deliver(spark, root: str, folder: str, table: str, rows) -> None:
    read_table(spark, root, table).where(rows).write.mode("append").partitionBy("snapshot_date").parquet(f"{folder}/{table}")


def test_payments_that_land_late_restate_their_dates(spark, sf0001, scratch_dir):
    folder, target = f"{scratch_dir}/in", f"{scratch_dir}/out"
    early, late = F.col("snapshot_date") <= "2026-03-02", F.col("snapshot_date").between("2026-03-03", "2026-03-06")
    first_payments = F.col("snapshot_date") <= "2026-03-01"

    def run() -> dict:
        incremental.run_daily_ledger(spark, folder, target, f"{scratch_dir}/checkpoint", START, END)
        rows = spark.read.parquet(target).select("business_date", "store_number", "category", "debit", "credit").collect()
        return {tuple(r)[:3]: tuple(r)[3:] for r in rows}

    for table in incremental.LEDGER_TABLES:
        deliver(spark, sf0001, folder, table, first_payments if table == "pos_payments" else early)
    before = run()
    # The stream has stopped.  The payments of the second snapshot follow, then whole later snapshots.
    deliver(spark, sf0001, folder, "pos_payments", early & ~first_payments)
    after = run()
    assert {k: v for k, v in after.items() if before.get(k) != v}
    for table in incremental.LEDGER_TABLES:
        deliver(spark, sf0001, folder, table, late)
    final = run()

    os.mkdir(f"{scratch_dir}/all")
    for table in incremental.LEDGER_TABLES:
        read_table(spark, sf0001, table).where(early | late).write.parquet(f"{scratch_dir}/all/{table}.parquet")
    batch = sales.daily_sales_ledger(spark, f"{scratch_dir}/all", START, END).collect()
    assert final == {tuple(r)[:3]: tuple(r)[3:] for r in batch}
    assert len(final) == len(batch) > 0
