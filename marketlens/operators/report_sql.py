"""Plain-SQL statements of what the reports compute, for checking the Spark plans.

Each ``<query>.sql`` file beside this module states one report in SQL (DuckDB
dialect) over the raw tables registered as views under their own names. The
common staging and fact steps live in ``fact_orders.sql`` and are prepended.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent
_COMMON = "fact_orders"


def sql_reports() -> list[str]:
    """Names of the reports that have a SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != _COMMON)


def report_sql(name: str) -> str:
    """The full SQL for report ``name``: staging and fact steps, then the report."""
    common = (_HERE / f"{_COMMON}.sql").read_text()
    body = (_HERE / f"{name}.sql").read_text()
    return f"{common}\nSELECT * FROM (\n{body}\n) AS report\n"
