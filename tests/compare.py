"""Run reference SQL in DuckDB over the same Parquet tables and compare rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = ("ledger_rows", "ledger_files", "export_trailers", "alert_tiers", "scorecard_floors")


def duck_rows(sql: str, data_dir: Path) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(row):
    return tuple(
        (0, "") if v is None else (1, f"{v:.6f}") if isinstance(v, float) else (1, str(v))
        for v in row
    )


def same_value(a, b) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def diff_rows(got: list[tuple], want: list[tuple], limit: int = 5) -> list[str]:
    """Multiset difference with float tolerance; empty when equal."""
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    problems = []
    if len(g) != len(w):
        problems.append(f"row count {len(g)} != {len(w)}")
    for a, b in zip(g, w):
        if len(a) != len(b) or not all(same_value(x, y) for x, y in zip(a, b)):
            problems.append(f"got {a}\n want {b}")
            if len(problems) >= limit:
                break
    return problems
