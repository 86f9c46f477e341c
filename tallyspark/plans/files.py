"""Jobs over files and report pages that are kept as delivered."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import files as R
from tallyspark.operators import period_pages as H
from tallyspark.plans.payroll import DEFAULT_PERIODS
from tallyspark.sources import pos
from tallyspark.sources.tables import read_table

DEFAULT_START = dt.date(2026, 3, 1)
DEFAULT_END = dt.date(2026, 4, 11)


def _records(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return R.csv_records(read_table(spark, root, "raw_files").where(F.col("kind") == kind))


def read_royalty_export(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the royalty journal files, placed by each file's own header."""
    return R.royalty_journal(_records(spark, root, "royalty")).where(F.col("reject_reason").isNull()).drop("reject_reason", "cells")


def rejected_royalty_rows(spark: SparkSession, root: str) -> DataFrame:
    """Files and rows of the royalty journals that can't be read, with the reason."""
    rows = R.royalty_journal(_records(spark, root, "royalty"))
    return rows.where(F.col("reject_reason").isNotNull()).select("path", "line_no", "reject_reason", "cells")


def merged_manifests(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Scrape status of every store-day in a range, over all batches."""
    return R.manifest_rows(_records(spark, root, "manifest"), start, end)


def _pages(spark: SparkSession, root: str, *kinds: str) -> DataFrame:
    return H.read_pages(read_table(spark, root, "period_pages").where(F.col("kind").isin(*kinds)))


def royalty_report_records(spark: SparkSession, root: str) -> DataFrame:
    """Royalty sales and fees that the vendor's royalty pages state, or the page's error."""
    return H.royalty_records(_pages(spark, root, "royalty"))


def payroll_report_pages(spark: SparkSession, root: str) -> DataFrame:
    """Employee, total and shift rows of the vendor's payroll and time-clock pages, or the page's error."""
    return H.page_rows(_pages(spark, root, "payroll", "timeclock"))


def payroll_report_completeness(spark: SparkSession, root: str, starts=DEFAULT_PERIODS) -> DataFrame:
    """Pay periods and stores whose payroll pages are complete; the others are to be fetched again."""
    periods = F.explode(F.array(*[F.lit(dt.date.fromisoformat(s)) for s in starts])).alias("period_start")
    stores = pos.clean_stores(read_table(spark, root, "pos_stores")).where(F.coalesce("store_number", F.lit("")) != "")
    expected = stores.select("snapshot_date", "store_number", periods).where(
        F.col("snapshot_date").between(F.col("period_start"), F.date_add("period_start", 13))
    ).select("period_start", "store_number").distinct()
    return H.page_completeness(_pages(spark, root, "payroll", "timeclock"), expected)


def timeclock_adjustment_impact(spark: SparkSession, root: str) -> DataFrame:
    """Minutes that adjusted times add to or take from each employee's hours."""
    return H.adjustment_impact(H.timeclock_rows(_pages(spark, root, "timeclock"))).select(
        "period_start", "store_number", "employee_number", "shifts", "adjusted_shifts", "worked_minutes", "adjusted_minutes", "change_minutes"
    )
