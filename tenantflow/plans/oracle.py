"""Reference SQL (DuckDB dialect) stating what a query returns.

Each ``sql/<query>.sql`` reads the input tables as views of the same names
and computes the query's expected rows the plain way (windows, self-joins,
correlated subqueries). Tests run it next to the Spark plan and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def oracle_queries() -> dict[str, str]:
    """Every query that has reference SQL, by name."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
