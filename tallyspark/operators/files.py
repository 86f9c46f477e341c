"""Records of CSV files that are kept as delivered, one file per row.

Quoted fields may hold commas, quotes and line breaks, so files are split into
records by the standard library's ``csv`` reader on the executors.  Which column
is which, and whether a file or a row is usable, is decided with column
expressions over each file's own header.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions import parse as P
from tallyspark.operators.royalty import parse_date_range

# Executors need only pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_COLUMNS = ["path", "line_no", "is_header", "headers", "cells"]
_RECORDS = "path string, line_no long, is_header boolean, headers array<string>, cells array<string>"
_RECORDS_PER_FRAME = 50_000

ROYALTY_COLUMNS = ["DateRange", "Class", "Transaction Category", "Account Number", "Account Name", "Debit", "Credit"]
MANIFEST_COLUMNS = ["Date", "Store", "Status"]


def _records(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    # A field may be as long as its file.
    csv.field_size_limit(sys.maxsize)
    for frame in frames:
        for path, content in zip(frame["path"], frame["content"]):
            reader = csv.reader(io.StringIO(bytes(content or b"").decode("utf-8-sig", "replace"), newline=""))
            headers, rows = None, []
            for cells in filter(None, reader):
                is_header = headers is None
                if is_header:
                    headers = [c.strip() for c in cells]
                rows.append((path, reader.line_num, is_header, headers, cells))
                if len(rows) == _RECORDS_PER_FRAME:
                    yield pd.DataFrame(rows, columns=_COLUMNS)
                    rows = []
            yield pd.DataFrame(rows, columns=_COLUMNS)


def csv_records(files: DataFrame) -> DataFrame:
    """All records of CSV ``files`` (``path``, ``content``), the header of each among them.

    ``line_no`` is the line on which a record ends, ``headers`` the file's trimmed
    header cells.  Blank lines and empty files have no record.  A byte-order mark
    is dropped; undecodable bytes become replacement characters.
    """
    return files.select("path", "content").mapInPandas(_records, _RECORDS)


def _cell(name: str) -> Column:
    """The trimmed cell under a header; null without that header or in a shorter row."""
    at = F.array_position("headers", name)
    return F.when(at > 0, F.trim(F.try_element_at("cells", at.cast("int"))))


def _missing(required: list[str]) -> Column:
    return F.array_except(F.array(*[F.lit(c) for c in required]), "headers")


def royalty_journal(records: DataFrame) -> DataFrame:
    """Rows of royalty journal files by their own header, with ``reject_reason`` where unusable.

    ``Date`` stands for ``DateRange``.  A file that lacks a required column gives
    one rejected row, its header.  A row with more fields than the header is
    rejected unless the extra ones are blank.
    """
    renamed = F.when(F.array_contains("headers", "DateRange"), F.col("headers")).otherwise(
        F.transform("headers", lambda h: F.when(h == "Date", "DateRange").otherwise(h))
    )
    records = records.withColumn("headers", renamed)
    missing = _missing(ROYALTY_COLUMNS)
    extra = F.slice("cells", F.size("headers") + 1, F.size("cells"))
    wider = F.exists(extra, lambda x: F.trim(x) != "")
    reason = F.when(F.size(missing) > 0, F.concat(F.lit("missing columns: "), F.array_join(missing, ", "))).when(
        wider, F.concat(F.lit("more fields than the header: "), F.size("cells").cast("string"))
    )
    start, end = parse_date_range(_cell("DateRange"))
    return records.where(F.col("is_header") == (F.size(missing) > 0)).select(
        "path", "line_no", start.alias("period_start"), end.alias("period_end"), P.store_key(_cell("Class")).alias("store_number"),
        _cell("Transaction Category").alias("category"), P.clean_number_key(_cell("Account Number")).alias("account_number"),
        _cell("Account Name").alias("account_name"), P.parse_dollars(_cell("Debit")).alias("debit"),
        P.parse_dollars(_cell("Credit")).alias("credit"), _cell("Memo").alias("memo"), reason.alias("reject_reason"), "cells",
    )


def manifest_rows(records: DataFrame, start, end) -> DataFrame:
    """Scrape status rows of all batches dated in a range, each with its batch: the folder of its file.

    Files without date, store and status columns are left out.  Rows are not deduplicated.
    """
    rows = records.where(~F.col("is_header") & (F.size(_missing(MANIFEST_COLUMNS)) == 0)).select(
        F.regexp_replace("path", "/[^/]*$", "").alias("batch"), "line_no", P.parse_us_date(_cell("Date")).alias("business_date"),
        _cell("Store").alias("store_number"), _cell("Status").alias("status"), F.coalesce(_cell("Error"), F.lit("")).alias("error"),
    )
    return rows.where(F.col("business_date").between(F.lit(start), F.lit(end)))
