"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("field_tests", "collection_sets", "carriers", "comp_overrides", "test_revisions")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duckdb_rows(base_dir: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    missing = [c for c in columns if c not in names]
    assert not missing, f"SQL lacks columns {missing}"
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def assert_same(df, base_dir: str, sql: str) -> None:
    columns = df.columns
    got = bag(df.collect())
    want = bag(duckdb_rows(base_dir, sql, columns))
    extra = got - want
    missing = want - got
    assert not extra and not missing, (
        f"{sum(extra.values())} rows only in Spark, e.g. {list(extra)[:3]}; "
        f"{sum(missing.values())} only in SQL, e.g. {list(missing)[:3]}"
    )
