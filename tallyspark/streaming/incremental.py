"""Incremental runs as snapshots arrive, with Structured Streaming checkpoints.

Snapshots land as folders partitioned by ``snapshot_date`` under one root
per table (``<root>/<table>/snapshot_date=YYYY-MM-DD/``).  File streams over the
tables track which snapshots have arrived; the checkpoint makes a rerun after a
stop skip files already applied.

Totals can go down when a later snapshot voids, refunds or settles earlier
rows, so the ledger and drawer jobs restate whole business dates: each
micro-batch finds the dates its snapshots touch and recomputes them from all
snapshots arrived so far, overwriting exactly those date partitions of the
target (and emptying partitions whose result has no rows left).

A micro-batch takes every file that has arrived unless ``files_per_trigger``
limits it: a date is then restated once per run, however many files hold it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions import parse as P
from tallyspark.operators import ledger as L
from tallyspark.sources import pos
from tallyspark.sources.pos import ScanWindow, ledger_window
from tallyspark.sources.tables import POS_SCHEMAS

LEDGER_TABLES = ["pos_stores", "pos_tickets", "pos_ticket_lines", "pos_payments", "pos_drawer", "pos_journal"]


class ArrivedTables:
    """POS tables of a snapshot folder root: every snapshot that has landed so far.

    Snapshots the stream has not processed yet may already be visible; their
    own micro-batch restates their dates again, so reading them early is harmless.
    """

    def __init__(self, spark: SparkSession, root: str, window: ScanWindow | None = None):
        self.spark, self.root, self.window = spark, root, window

    def raw(self, name: str) -> DataFrame:
        df = self.spark.read.schema(POS_SCHEMAS[name]).parquet(f"{self.root.rstrip('/')}/{name}")
        if self.window is not None:
            df = df.where(self.window.snapshots())
        return df

    def clean(self, name: str) -> DataFrame:
        return pos._CLEANERS[name](self.raw(name))

    def payments(self):
        return self.clean("pos_payments")

    def tickets(self):
        return self.clean("pos_tickets")

    def lines(self):
        return self.clean("pos_ticket_lines")

    def drawer(self):
        return self.clean("pos_drawer")

    def stores(self):
        return self.clean("pos_stores")

    def journal(self):
        return self.clean("pos_journal")


def snapshot_stream(spark: SparkSession, root: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one table's snapshot folders."""
    reader = spark.readStream.schema(POS_SCHEMAS[table])
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{table}")


def _dates(df: DataFrame, col: str) -> list:
    """The distinct dates of a micro-batch column (a handful per snapshot)."""
    return [r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect()]


def restate_dates(result: DataFrame, target: str, column: str, dates) -> None:
    """Overwrite the target's partitions of ``dates`` with ``result``; those without rows become empty."""
    # Totals per store-day are few; kept, they are computed once for both uses.
    result = result.persist()
    written = set(_dates(result.select(column), column)) if dates else set()
    (
        result.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(target)
    )
    result.unpersist()
    # A dynamic overwrite leaves partitions alone that have no new rows.
    for date in dates:
        if date not in written:
            empty = result.where(F.lit(False)).drop(column).coalesce(1)
            empty.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{column}={date.isoformat()}")


def change_feed(spark: SparkSession, root: str, tables: list[str], files_per_trigger: int | None = None) -> DataFrame:
    """The snapshot dates for which rows of any of ``tables`` arrive; the tables may arrive apart."""
    feed = None
    for table in tables:
        dates = snapshot_stream(spark, root, table, files_per_trigger).select("snapshot_date")
        feed = dates if feed is None else feed.unionByName(dates)
    return feed


def touched_business_dates(root: str, spark: SparkSession, snapshots) -> set:
    """Business dates a set of arrived snapshots can change: their own dates,
    and the payment and drawer dates of rows they deliver."""
    pays = pos.clean_payments(
        spark.read.schema(POS_SCHEMAS["pos_payments"]).parquet(f"{root.rstrip('/')}/pos_payments")
        .where(F.col("snapshot_date").isin(*snapshots))
    )
    drawer = pos.clean_drawer_events(
        spark.read.schema(POS_SCHEMAS["pos_drawer"]).parquet(f"{root.rstrip('/')}/pos_drawer")
        .where(F.col("snapshot_date").isin(*snapshots))
    )
    dates = set(snapshots)
    dates |= set(_dates(pays.select("business_date"), "business_date"))
    dates |= set(_dates(drawer.select("business_date"), "business_date"))
    return dates


def run_daily_ledger(
    spark: SparkSession, root: str, target: str, checkpoint: str, start="2026-03-01", end="2026-04-11",
    files_per_trigger: int | None = None,
) -> None:
    """Keep the daily ledger at ``target`` current as snapshot folders arrive under ``root``.

    All six tables are streamed, so a table that lands after the others restates
    the dates it touches.
    """
    window = ledger_window(start, end)

    def apply(batch: DataFrame, batch_id: int) -> None:
        snapshots = _dates(batch, "snapshot_date")
        if not snapshots:
            return
        dates = sorted(d for d in touched_business_dates(root, spark, snapshots) if window.start <= d <= window.end)
        if not dates:
            return
        ledger = L.Ledger(ArrivedTables(spark, root, window), window).daily()
        restate_dates(ledger.where(F.col("business_date").isin(*dates)), target, "business_date", dates)

    query = (
        change_feed(spark, root, LEDGER_TABLES, files_per_trigger)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def drawer_totals(drawer: DataFrame, accept_days: int = 30) -> DataFrame:
    """Pay-ins and payouts per (business_date, store_id) by the ledger's drawer rules."""
    rows = drawer.where(
        F.col("business_date").isNotNull() & (F.col("snapshot_date") <= F.date_add("business_date", accept_days))
    )
    sums = L.sum_rules(L.mark_drawer(rows), L.drawer_rules(), ["business_date", "store_id"])
    out = sums.groupBy("business_date", "store_id").agg(
        F.sum(F.when(F.col("category") == "Payin", F.col("credit"))).cast(P.MONEY).alias("payin"),
        F.sum(F.when(F.col("category") == "Payout", F.col("debit"))).cast(P.MONEY).alias("payout"),
    )
    return out.where((F.col("payin") != 0) | (F.col("payout") != 0))


def run_drawer_totals(spark: SparkSession, root: str, target: str, checkpoint: str, accept_days: int = 30, files_per_trigger: int | None = None) -> None:
    """Keep running pay-in and payout totals per store id and transaction date."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        events = pos.clean_drawer_events(batch)
        dates = sorted(_dates(events.where(
            F.col("snapshot_date") <= F.date_add("business_date", accept_days)), "business_date"))
        if not dates:
            return
        # Later snapshots can't count for these dates, so their folders aren't read.
        arrived = pos.clean_drawer_events(
            ArrivedTables(spark, root).raw("pos_drawer").where(F.col("snapshot_date") <= dates[-1] + dt.timedelta(days=accept_days))
        ).where(F.col("business_date").isin(*dates))
        restate_dates(drawer_totals(arrived, accept_days), target, "business_date", dates)

    query = (
        snapshot_stream(spark, root, "pos_drawer", files_per_trigger)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_latest_punches(spark: SparkSession, root: str, target: str, checkpoint: str, files_per_trigger: int | None = None) -> None:
    """Keep the current version of every punch in a stateful streaming aggregate.

    State is one row per punch key in the checkpoint; each micro-batch
    rewrites the target from the complete aggregate.
    """
    punches = pos.clean_punches(snapshot_stream(spark, root, "pos_punches", files_per_trigger))
    blank = F.coalesce(F.col("creation_time"), F.lit("")) == ""
    keyed = punches.select(
        "*", blank.alias("_blank"), F.when(~blank, F.col("creation_time")).alias("_k1"),
        F.when(blank, F.col("start_text")).alias("_k2"), F.when(blank, F.col("end_text")).alias("_k3"),
    )
    latest = keyed.groupBy("store_id", "employee_id", "_blank", "_k1", "_k2", "_k3").agg(
        F.max_by(
            F.struct("store_id", "employee_id", "creation_time", "start_text", "end_text", "snapshot_date", "line_no"),
            F.struct("snapshot_date", "line_no"),
        ).alias("v")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.select("v.*").write.mode("overwrite").parquet(target)

    query = (
        latest.writeStream.outputMode("complete").foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
