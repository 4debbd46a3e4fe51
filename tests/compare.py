"""Order-insensitive comparison of a Spark result with a DuckDB result over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

RETAIL = (
    "categories",
    "brands",
    "stores",
    "products",
    "customers",
    "staffs",
    "customer_orders",
    "order_items",
    "stocks",
    "restock_requests",
    "order_requests",
    "discontinue_requests",
)


def duck_rows(folder: Path, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in (*RETAIL, "restock_history"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def assert_same(df, folder: Path, sql: str) -> None:
    cols, expected = duck_rows(folder, sql)
    got = [tuple(r) for r in df.collect()]
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    a, b = normalised(got), normalised(expected)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, f"{len(diff)} differing rows, first: {diff[:3]}"
