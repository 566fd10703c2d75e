"""Helpers that compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = ("order_lines", "budget_history", "budget_plan", "public_holidays", "observances",
          "category_terms", "category_synonyms", "training_runs")


def duckdb_result(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def normalised(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(spark_cols, spark_rows, ref_cols, ref_rows, digits: int = 9) -> str | None:
    """None when equal; otherwise a short description of the first differences."""
    if list(spark_cols) != list(ref_cols):
        return f"columns differ: {list(spark_cols)} vs {list(ref_cols)}"
    a, b = normalised(spark_rows, digits), normalised(ref_rows, digits)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_a, only_b = [r for r in a if r not in sb][:3], [r for r in b if r not in sa][:3]
    return f"rows {len(a)} vs {len(b)}; only spark: {only_a}; only reference: {only_b}"
