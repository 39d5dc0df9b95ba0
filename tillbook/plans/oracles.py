"""Equivalent SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file computes the query's result from the input
tables, registered as views under their table names. The tests compare the
Spark jobs with them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
