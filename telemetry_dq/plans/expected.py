"""SQL statements (DuckDB dialect) that state what some jobs return, over the input tables
registered as views under their own names. They serve as independent checks of the Spark
jobs: ``expected_sql()`` maps a job name to its statement."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def expected_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
