"""Reference SQL for DuckDB: a plain statement of what the table jobs compute.

Each ``sql/<query>.sql`` holds the final part of one statement; the shared
building blocks in ``sql/_shared.sql`` (clean lines, orders, order features,
daily series, budgets) are prepended as common table expressions.  The
statements read the raw tables as views named after them and are used by
the tests to check the Spark jobs on small inputs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def shared() -> str:
    return (SQL_DIR / "_shared.sql").read_text()


def statement(name: str) -> str:
    """Full DuckDB statement for the named query."""
    body = (SQL_DIR / f"{name}.sql").read_text().strip()
    lines = [ln for ln in shared().splitlines() if not ln.startswith("--")]
    return "WITH " + "\n".join(lines) + ("\n" if body.startswith(",") else "\n") + body


def available() -> dict[str, str]:
    """Every reference statement by query name."""
    return {p.stem: statement(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
