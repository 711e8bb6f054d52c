"""Expected-result SQL of the batch jobs, for DuckDB over the same landed tables.

Each ``sql/<job>.sql`` file states in plain SQL what the job of that name
returns; tests run it in DuckDB with the landed tables registered as views
and compare the rows with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def expected_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
