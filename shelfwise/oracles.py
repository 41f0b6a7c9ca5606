"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``plans/sql/<query>.sql`` file reads views named after the input tables
and states, independently of the Spark code, what the query of the same name
returns.  The tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"


def load_oracle_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL: dict[str, str] = load_oracle_sql()
