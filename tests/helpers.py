"""Shared helpers: compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb

TABLES = [
    "pos_stores", "pos_tickets", "pos_ticket_lines", "pos_payments", "pos_drawer", "pos_journal",
    "pos_employees", "pos_punches", "ledger_export", "payroll_export", "report_log", "report_pages",
]


def duck(root: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows_of(records) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def assert_same(spark_df, con, sql: str):
    cols = spark_df.columns
    got = rows_of(spark_df.select(*cols).collect())
    exp = rows_of(con.sql(f"SELECT {', '.join(cols)} FROM ({sql}) AS q").fetchall())
    assert len(got) == len(exp), (len(got), len(exp))
    assert got == exp
