"""Comparing Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = (
    "flow_lines", "word_lines", "pair_lines", "draw_lines", "bill_cells", "bill_deletes", "node_log",
    "fs_files", "dir_quotas", "path_manifest", "subscribers", "orders", "customer",
)


def norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(map(norm, v))
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def same_rows(df, con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got, want = bag(df.collect()), bag(res.fetchall())
    extra, missing = got - want, want - got
    assert not extra and not missing, f"extra {list(extra.items())[:3]} missing {list(missing.items())[:3]}"
