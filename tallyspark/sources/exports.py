"""Ledger and payroll exports as files, in the layouts that other systems load.

Files are written by all executors, CSV files each with a header, and replace an
earlier export whole.  Ledger amounts are plain decimal numbers, and zero is an
empty field; payroll amounts read ``$0.00``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.parse import MONEY

LEDGER_HEADER = ["Date", "Class", "Transaction Category", "Debit", "Credit"]
PAYROLL_HEADER = ["Store Number", "Employee Number", "Employee Name", "Regular Hours", "Overtime Hours", "Amount Code", "Coded Amount"]


def amount_text(c: str) -> Column:
    """An amount as export text; null, an empty field, for zero."""
    return F.when(F.col(c) != 0, F.col(c).cast(MONEY).cast("string"))


def write_csv(rows: DataFrame, path: str, order: list[str], folders: tuple[str, ...] = ()) -> None:
    """Write ``rows`` as CSV with a header, sorted by ``order`` within and across files.

    Each value of the ``folders`` columns gets a folder of its own; these columns aren't in the files.
    """
    # Values are written as they are, blanks at their ends included.
    blanks = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    rows.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("overwrite").partitionBy(*folders).csv(
        path, header=True, quote='"', escape='"', emptyValue="", **blanks
    )


def write_ledger(ledger: DataFrame, path: str) -> None:
    """Write (business_date, store_number, category, debit, credit) rows as a ledger export."""
    values = [
        F.date_format("business_date", "MM/dd/yyyy"), F.col("store_number"), F.col("category"), amount_text("debit"), amount_text("credit"),
    ]
    write_csv(ledger.select(*[v.alias(h) for v, h in zip(values, LEDGER_HEADER)]), path, LEDGER_HEADER[:3])


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a written ledger export; empty amounts are null."""
    schema = ", ".join(f"`{h}` string" for h in LEDGER_HEADER)
    rows = spark.read.schema(schema).csv(path, header=True, quote='"', escape='"', enforceSchema=False)
    return rows.select(
        F.col("Date").alias("date_text"), F.col("Class").alias("class_text"), F.col("Transaction Category").alias("category"),
        F.col("Debit").cast(MONEY).alias("debit"), F.col("Credit").cast(MONEY).alias("credit"),
    )


def write_payroll(payroll: DataFrame, path: str) -> None:
    """Write a payroll run as one export per pay period, in the folder ``period_start=...``."""
    values = ["store_number", "employee_number", "employee_name", "regular_hours", "overtime_hours", "pay_code"]
    amount = F.concat(F.lit("$"), F.col("tip_amount").cast(MONEY).cast("string"))
    rows = payroll.select("period_start", *[F.col(v).cast("string").alias(h) for v, h in zip(values, PAYROLL_HEADER)], amount.alias(PAYROLL_HEADER[-1]))
    write_csv(rows, path, ["period_start", *PAYROLL_HEADER[:3]], ("period_start",))


def read_payroll(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a written payroll export as text, with their ``period_start``."""
    schema = ", ".join(f"`{h}` string" for h in PAYROLL_HEADER)
    rows = spark.read.schema(f"{schema}, period_start date").csv(path, header=True, quote='"', escape='"')
    return rows.select("period_start", *[F.col(h).alias(h.lower().replace(" ", "_")) for h in PAYROLL_HEADER])
