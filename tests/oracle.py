"""Run a DuckDB statement over a tables folder and compare it with a DataFrame."""

from __future__ import annotations

import datetime
import glob
import math
import os
from collections import Counter

import duckdb


def run_sql(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    return value


def same_rows(df, root: str, sql: str) -> tuple[bool, str]:
    cols, rows = run_sql(root, sql)
    if cols != df.columns:
        return False, f"columns {cols} != {df.columns}"
    want = Counter(tuple(_norm(v) for v in r) for r in rows)
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    if want == got:
        return True, ""
    missing = list((want - got).elements())[:3]
    extra = list((got - want).elements())[:3]
    return False, f"{len(want)} vs {len(got)} rows; only in SQL {missing}; only in Spark {extra}"
