"""Reference SQL (DuckDB dialect) stating what each query returns, kept
beside the queries as an independent check of them. Tables are referred to
by their names."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
