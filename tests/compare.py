"""Helpers for comparing Spark results with DuckDB reference statements."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ("coin_markets", "global_stats", "price_history", "rank_versions", "landed_payloads")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", v.normalize() if v == v else v)
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", Decimal(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if v is None:
        return ("0", None)
    return ("s", v)


def _key(row):
    out = []
    for tag, v in row:
        if v is None:
            out.append((0, ""))
        elif tag == "f":
            out.append((1, f"{v:.6e}"))
        else:
            out.append((1, str(v)))
    return tuple(out)


def _same(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    (ta, va), (tb, vb) = a, b
    if va is None or vb is None:
        return va is None and vb is None
    if ta == "f" or tb == "f":
        return math.isclose(float(va), float(vb), rel_tol=rel, abs_tol=abs_tol)
    return va == vb


def diff(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    """Differences between two results compared as multisets; empty when they agree."""
    a = sorted(([_norm(v) for v in r] for r in spark_rows), key=_key)
    b = sorted(([_norm(v) for v in r] for r in duck_rows), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
        return problems
    for ra, rb in zip(a, b):
        if len(ra) != len(rb) or not all(_same(x, y) for x, y in zip(ra, rb)):
            problems.append(f"spark {[v for _, v in ra]} != duckdb {[v for _, v in rb]}")
            if len(problems) >= limit:
                break
    return problems
