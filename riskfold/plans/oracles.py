"""Reference SQL kept beside the queries, for checking them against DuckDB.

Each ``sql/<query>.sql`` file states in plain SQL what the query of that name returns, over the
raw tables registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
