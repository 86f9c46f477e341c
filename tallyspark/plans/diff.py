"""Delivery diff jobs: what changed between snapshots of the same export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions import parse as P
from tallyspark.operators import diff as D
from tallyspark.sources import pos
from tallyspark.sources.tables import POS_SCHEMAS, read_table

PUNCH_COVER_DAYS = 19


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Row-by-row changes between consecutive deliveries of the time-clock export."""
    raw = read_table(spark, root, "pos_punches")
    p = pos.clean_punches(raw).select(
        "*", F.to_date(P.parse_time("start_text")).alias("start_day"),
        F.to_json(F.struct(
            F.col("store_id").alias("Store_ID"), F.col("employee_id").alias("Employee_ID"), F.col("start_text").alias("Start"),
            F.col("end_text").alias("End"), F.col("creation_time").alias("Creation_Time"))).alias("_json"),
    )
    key = ["store_id", "employee_id", "start_text"]
    rows = D.latest_per_key(p.select(*key, "snapshot_date", "line_no", "start_day", "end_text", "creation_time", "_json"), ["snapshot_date", *key])
    dates = p.select("snapshot_date").distinct()
    pairs = dates.select(F.col("snapshot_date").alias("left_snapshot")).join(
        dates.select(F.date_sub("snapshot_date", 1).alias("left_snapshot")), "left_snapshot"
    ).withColumn("right_snapshot", F.date_add("left_snapshot", 1))

    def covered(d):
        return F.col("start_day").between(F.date_sub(d, PUNCH_COVER_DAYS), d)

    left = rows.join(pairs, rows.snapshot_date == pairs.left_snapshot).where(covered(F.col("left_snapshot")))
    right = rows.join(pairs, rows.snapshot_date == pairs.right_snapshot).where(covered(F.col("left_snapshot")))
    out = D.keyed_diff(left, right, key, ["end_text", "creation_time"], ["left_snapshot", "right_snapshot"])
    return out.select(
        "left_snapshot", "right_snapshot", *key, "change",
        F.when(F.col("field") == "end_text", "End").when(F.col("field") == "creation_time", "Creation_Time").alias("field"),
        "left_value", "right_value",
    )


def multiset_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Bag difference between each restated ticket's first and last delivered lines."""
    raw = read_table(spark, root, "pos_ticket_lines")
    t = P.trim_text
    lines = raw.select(
        "snapshot_date", t("Ticket_Number").alias("ticket_number"), t("Store_ID").alias("store_id"),
        t("Category_ID").alias("category_id"), t("Taxable_Amount").alias("taxable_text"),
        t("Non_Taxable_Amount").alias("non_taxable_text"), t("Total").alias("total_text"),
    ).where(F.col("ticket_number").isNotNull())
    span = lines.groupBy("ticket_number").agg(
        F.min("snapshot_date").alias("first_snapshot"), F.max("snapshot_date").alias("last_snapshot")
    ).where(F.col("first_snapshot") < F.col("last_snapshot"))
    j = lines.join(span, "ticket_number")
    first = j.where(F.col("snapshot_date") == F.col("first_snapshot"))
    last = j.where(F.col("snapshot_date") == F.col("last_snapshot"))
    content = ["store_id", "category_id", "taxable_text", "non_taxable_text", "total_text"]
    group = ["ticket_number", "first_snapshot", "last_snapshot"]
    return D.bag_difference(first, last, group, content)


TICKET_KEY_CANDIDATES = ["Ticket_Number", "Store_ID", "Creation_Date", "Ticket_Type_ID", "Status_ID", "Tax_Exempt", "Refund"]


def key_inference(spark: SparkSession, root: str, left_date=None, right_date=None) -> DataFrame:
    """Smallest column combination keying both compared deliveries of the ticket table.

    By default every delivery is a side, so the chosen key holds for all of them.
    """
    raw = read_table(spark, root, "pos_tickets")
    if left_date is not None and right_date is not None:
        raw = raw.where(F.col("snapshot_date").isin(left_date, right_date))
    return D.infer_key(raw, "snapshot_date", TICKET_KEY_CANDIDATES)


def file_diff_summary(spark: SparkSession, root: str) -> DataFrame:
    """Verdict per snapshot file that was delivered twice, as original and as updated folder."""
    files = read_table(spark, root, "raw_files").where(F.col("kind") == "snapshot")
    return D.diff_files(files, "original", "updated")


def ticket_delivery_verdicts(spark: SparkSession, root: str, table: str = "pos_tickets") -> DataFrame:
    """Verdict per pair of consecutive deliveries of one table."""
    raw = read_table(spark, root, table)
    cols = [f.name for f in POS_SCHEMAS[table].fields if f.name not in ("snapshot_date", "line_no")]
    return D.delivery_verdicts(raw, cols).withColumn("table", F.lit(table))
