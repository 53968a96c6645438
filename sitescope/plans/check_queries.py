"""DuckDB check queries: independent SQL statements of what several jobs return.

Each ``sql/<name>.sql`` file holds the final statement of one job; ``sql/audit_chain.sql``
holds the shared definitions (targets, plan, parsed reports, metrics) it builds on.  They
are written against views named after the input tables and are used to test the Spark jobs
with a second engine.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def checked_queries() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "audit_chain")


def check_query(name: str) -> str:
    chain = (SQL_DIR / "audit_chain.sql").read_text()
    return chain + "\n" + (SQL_DIR / f"{name}.sql").read_text()
