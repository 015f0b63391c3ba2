"""Reference SQL (DuckDB dialect) stating what several catalog queries return.

Each ``sql/<name>.sql`` file computes the result of the job of the same name
over views named after the source tables; the tests compare the Spark jobs
with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
