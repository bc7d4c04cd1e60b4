"""Independent SQL statements of what some reports return, for checking the Spark jobs.

Each ``<report>.sql`` file beside this module states one report in plain
SQL over the raw tables (as views named after them); the tests run it in
DuckDB and compare the rows with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Report name -> SQL text, for every statement shipped with the package."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
