"""Explicit schemas and readers for the delivered tables.

POS snapshot tables are read as text with an explicit schema, never
inferred: cleaning decides how each value is typed.  Every POS row carries
``snapshot_date`` (the delivery folder) and ``line_no`` (its position in the
delivered file), which together give source order.

Tables live under one root folder as ``<root>/<name>.parquet``; that path may
be a single file or a folder partitioned by ``snapshot_date``, so filters on
the snapshot date prune partitions at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()


def _text_table(*columns: str) -> T.StructType:
    fields = [T.StructField("snapshot_date", T.DateType()), T.StructField("line_no", T.LongType())]
    fields += [T.StructField(c, _S) for c in columns]
    return T.StructType(fields)


POS_SCHEMAS = {
    "pos_stores": _text_table("Store_ID", "Store_Number", "State"),
    "pos_tickets": _text_table(
        "Store_ID", "Ticket_Number", "Tax_Exempt", "Ticket_Type_ID", "Status_ID", "Refund", "Creation_Date"
    ),
    "pos_ticket_lines": _text_table(
        "Store_ID", "Ticket_Number", "Category_ID", "Taxable_Amount", "Non_Taxable_Amount", "Total"
    ),
    "pos_payments": _text_table(
        "Ticket_Number", "Payment_Date", "Processed_Date", "Transaction_ID", "Payment_Type_ID",
        "Payment_Name_ID", "Processing_Status_ID", "Name", "Tendered_Amount", "Change", "Tip_Amount", "Tip_Paid",
    ),
    "pos_drawer": _text_table(
        "Store_ID", "Transaction_ID", "Transaction_Date", "Create_Date", "Transaction_Type_Name", "Status", "Amount"
    ),
    "pos_journal": _text_table("Store_Number", "Action", "Amount", "Comments"),
    "pos_employees": _text_table("Employee_ID", "Employee_Number", "First_Name", "Middle_Name", "Last_Name"),
    "pos_punches": _text_table("Store_ID", "Employee_ID", "Start", "End", "Creation_Time"),
}

LEDGER_EXPORT_SCHEMA = T.StructType(
    [T.StructField("source", _S), T.StructField("file_name", _S), T.StructField("line_no", T.LongType())]
    + [
        T.StructField(c, _S)
        for c in ("date_text", "class_text", "category", "debit", "credit", "account_number", "account_name", "memo")
    ]
)

PAYROLL_EXPORT_SCHEMA = T.StructType(
    [T.StructField("file_name", _S), T.StructField("line_no", T.LongType())]
    + [
        T.StructField(c, _S)
        for c in (
            "period_start", "period_end", "exception_department", "employee_number",
            "regular_hours", "overtime_hours", "coded_amount",
        )
    ]
)

REPORT_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("path", _S),
        T.StructField("saved_at", T.TimestampNTZType()),
        T.StructField("requested_store", _S),
        T.StructField("requested_date", _S),
        T.StructField("html", _S),
    ]
)

PERIOD_PAGES_SCHEMA = T.StructType(
    [T.StructField("page_id", T.LongType()), T.StructField("kind", _S), T.StructField("path", _S), T.StructField("saved_at", T.TimestampNTZType())]
    + [T.StructField(c, _S) for c in ("requested_store", "requested_start", "requested_end", "requested_employee", "html")]
)

RAW_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("kind", _S),
        T.StructField("path", _S),
        T.StructField("content", T.BinaryType()),
    ]
)

EXPECTED_ADJUSTMENTS_SCHEMA = T.StructType(
    [T.StructField("file_name", _S), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, _S) for c in ("store_text", "date_text", "side", "amount")]
)

_D = T.DoubleType()
_CARD = T.StructType([T.StructField(n, _D) for n in ("saleAmount", "tipAmount", "depositAmount")])
_ONLINE = T.StructType([T.StructField(n, _D) for n in ("saleAmount", "tipAmount", "wldTipAmount", "depositAmount")])

REPORT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("path", _S),
        T.StructField("line_no", T.LongType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("schemaVersion", T.IntegerType()),
        T.StructField("kind", _S),
        T.StructField("store", _S),
        T.StructField("date", _S),
        T.StructField("startDate", _S),
        T.StructField("endDate", _S),
        T.StructField("dateRange", _S),
        T.StructField("sales", T.MapType(_S, _D)),
        T.StructField("giftCards", T.MapType(_S, _D)),
        T.StructField("registerAuditCid", _D),
        T.StructField("registerAudit", _D),
        T.StructField("cashOverShort", _D),
        T.StructField("registerAuditAdjustment", _D),
        T.StructField("payout", _D),
        T.StructField("payin", _D),
        T.StructField("totalCreditCardTips", _D),
        T.StructField("cards", _CARD),
        T.StructField("onlineCreditCard", _ONLINE),
        T.StructField("onlineGiftCard", _ONLINE),
        T.StructField(
            "thirdParty",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("paymentName", _S),
                        T.StructField("ticketCount", T.IntegerType()),
                        T.StructField("netSales", _D),
                        T.StructField("salesTax", _D),
                        T.StructField("total", _D),
                    ]
                )
            ),
        ),
        T.StructField(
            "houseAccounts", T.ArrayType(T.StructType([T.StructField("name", _S), T.StructField("amount", _D)]))
        ),
        T.StructField(
            "donations",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("donationType", _S),
                        T.StructField("quantity", T.IntegerType()),
                        T.StructField("total", _D),
                    ]
                )
            ),
        ),
        T.StructField("royaltySales", _D),
        T.StructField("royalty", _D),
        T.StructField("advertising", _D),
        T.StructField("media", _D),
        T.StructField("royaltyPct", _D),
        T.StructField("advertisingPct", _D),
        T.StructField("mediaPct", _D),
        T.StructField("days", T.IntegerType()),
        T.StructField("stateId", _S),
    ]
)

SCHEMAS = dict(POS_SCHEMAS)
SCHEMAS["ledger_export"] = LEDGER_EXPORT_SCHEMA
SCHEMAS["payroll_export"] = PAYROLL_EXPORT_SCHEMA
SCHEMAS["report_pages"] = REPORT_PAGES_SCHEMA
SCHEMAS["period_pages"] = PERIOD_PAGES_SCHEMA
SCHEMAS["raw_files"] = RAW_FILES_SCHEMA
SCHEMAS["expected_adjustments"] = EXPECTED_ADJUSTMENTS_SCHEMA


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one delivered table with its explicit schema.

    The report log's schema is taken from the file (its nested record layout
    is versioned) and then projected onto the known columns.
    """
    path = table_path(root, name)
    if name == "report_log":
        df = spark.read.parquet(path)
        present = set(df.columns)
        from pyspark.sql import functions as F

        return df.select(
            *[
                (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in REPORT_LOG_SCHEMA.fields
            ]
        )
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
