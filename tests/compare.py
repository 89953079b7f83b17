"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb


def duck_rows(root: str, sql: str, tables: list[str]) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, float):
        return ("f", round(v, 9) if math.isfinite(v) else v)
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def same_rows(a: list[tuple], b: list[tuple]) -> tuple[bool, list, list]:
    ca = sorted((tuple(_norm(x) for x in r) for r in a), key=repr)
    cb = sorted((tuple(_norm(x) for x in r) for r in b), key=repr)
    only_a = [r for r in ca if r not in cb][:5]
    only_b = [r for r in cb if r not in ca][:5]
    return ca == cb, only_a, only_b
