"""Ready-made reports: each takes a SparkSession and a folder of feed tables.

Reference SQL for reports with a fixed answer lives in ``sql/<report>.sql``; it is written for
DuckDB over the same tables registered as views under their names, and the tests compare each
report with it.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The reference SQL of report ``name``."""
    return (_SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Reports that have reference SQL."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
