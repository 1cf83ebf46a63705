"""SQL statements that state what some jobs return, for checking them with
an independent engine (DuckDB) over the same tables registered as views."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statement(name: str) -> str:
    """The SQL of job ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
