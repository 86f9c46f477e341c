"""SQL statements that restate some jobs directly, used to check them.

They are written for DuckDB over the delivered tables registered as views
under their own names, independently of the Spark code.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def ledger_slice(categories) -> str:
    """The daily ledger restricted to some categories."""
    names = ", ".join("'" + c.replace("'", "''") + "'" for c in categories)
    return f"SELECT * FROM ({load('daily_sales_ledger')}) AS ledger WHERE category IN ({names})"
