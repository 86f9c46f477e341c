"""Load snapshot deliveries into a table partitioned by snapshot date, in runs that can be repeated.

A run replaces whole dates only.  It logs the dates it is about to write, writes
them, and logs them again as done; a date counts as loaded only if its latest
run got that far.  After a stop, the next run writes what is missing and leaves
the rest alone.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources.tables import POS_SCHEMAS

_LOG = "run string, at timestamp_ntz, snapshot_date date, done boolean"


def _log_path(target: str) -> str:
    # Readers of the table skip folders whose name starts with an underscore.
    return f"{target.rstrip('/')}/_loads"


def _write_log(spark: SparkSession, target: str, run: str, dates: list[dt.date], done: bool) -> None:
    at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = spark.createDataFrame([(run, at, date, done) for date in dates], _LOG)
    rows.coalesce(1).write.mode("append").parquet(_log_path(target))


def loaded_dates(spark: SparkSession, target: str) -> set[dt.date]:
    """The dates whose latest run wrote them completely."""
    try:
        log = spark.read.schema(_LOG).parquet(_log_path(target))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()
    runs = log.groupBy("snapshot_date", "run").agg(F.min("at").alias("at"), F.bool_or("done").alias("done"))
    latest = runs.groupBy("snapshot_date").agg(F.max_by("done", "at").alias("done"))
    return {r.snapshot_date for r in latest.where("done").collect()}


def load_snapshots(rows: DataFrame, target: str, dates: list[dt.date], force: bool = False) -> list[dt.date]:
    """Write the rows of ``dates`` into ``target`` and return the dates that were written.

    Dates already loaded are skipped, or replaced whole with ``force``.  Other
    dates of the target stay as they are.  A date without rows is loaded too:
    what an earlier, stopped run left of it is not removed.
    """
    spark = rows.sparkSession
    have = set() if force else loaded_dates(spark, target)
    wanted = sorted(set(dates) - have)
    if wanted:
        run = uuid.uuid4().hex
        _write_log(spark, target, run, wanted, False)
        # Rebalancing keeps a date's rows in few files and still splits a large date over several tasks.
        (
            rows.where(F.col("snapshot_date").isin(wanted)).hint("rebalance", "snapshot_date")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date").parquet(target)
        )
        _write_log(spark, target, run, wanted, True)
    return wanted


def read_snapshots(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The loaded rows of POS table ``name``, all text, columns in delivered order."""
    schema = POS_SCHEMAS[name]
    return spark.read.schema(schema).parquet(target).select(schema.names)
