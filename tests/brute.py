"""Plain-Python versions of the table-changing jobs, row by row, for checking the Spark jobs."""

from __future__ import annotations

import math
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq


def rows(folder: Path, name: str) -> list[dict]:
    return pq.read_table(folder / f"{name}.parquet").to_pylist()


def unique_lines(folder: Path) -> list[dict]:
    seen, out = set(), []
    for r in rows(folder, "order_items"):
        key = tuple(r.values())
        if key not in seen:
            seen.add(key)
            out.append(r)
    return out


def order_intake(folder: Path) -> tuple[dict, dict]:
    """request_id -> (code, order_id, staff_id, unit_price); and the stock after the batch."""
    active = defaultdict(list)
    for s in rows(folder, "staffs"):
        if s["active"] == 1:
            active[s["store_id"]].append(s["staff_id"])
    price = {p["product_id"]: p["list_price"] for p in rows(folder, "products")}
    stock = {(s["store_id"], s["product_id"]): s["quantity"] for s in rows(folder, "stocks")}
    next_id = max([o["order_id"] for o in rows(folder, "customer_orders")] or [0])
    out = {}
    after = dict(stock)
    for r in sorted(rows(folder, "order_requests"), key=lambda r: r["request_id"]):
        if not active.get(r["store_id"]):
            out[r["request_id"]] = (50001, None, None, None)
        elif price.get(r["product_id"]) is None:
            out[r["request_id"]] = (50002, None, None, None)
        elif (r["store_id"], r["product_id"]) not in stock:
            out[r["request_id"]] = (50003, None, None, None)
        else:
            next_id += 1
            out[r["request_id"]] = (0, next_id, min(active[r["store_id"]]), price[r["product_id"]])
            key = (r["store_id"], r["product_id"])
            q = r["quantity"]
            after[key] = None if after[key] is None or q is None else after[key] - q
    return out, after


def restock(folder: Path) -> tuple[dict, dict]:
    stock = {(s["store_id"], s["product_id"]): s["quantity"] for s in rows(folder, "stocks")}
    current = dict(stock)
    out = {}
    for r in sorted(rows(folder, "restock_requests"), key=lambda r: r["request_id"]):
        key = (r["store_id"], r["product_id"])
        if key not in stock:
            out[r["request_id"]] = (None, None, "Failed")
            continue
        old = current[key]
        new = None if old is None or r["quantity"] is None else old + r["quantity"]
        current[key] = new
        out[r["request_id"]] = (old, new, "Updated")
    return out, current


def consumption(folder: Path) -> dict:
    store_of = {o["order_id"]: o["store_id"] for o in rows(folder, "customer_orders")}
    used = defaultdict(int)
    for line in unique_lines(folder):
        if line["order_id"] in store_of and line["product_id"] is not None and line["quantity"] is not None:
            used[(store_of[line["order_id"]], line["product_id"])] += line["quantity"]
    out = {}
    for s in rows(folder, "stocks"):
        key = (s["store_id"], s["product_id"])
        before = s["quantity"]
        out[key] = (before, used[key], None if before is None else before - used[key])
    return out


def replenish(folder: Path, floor: int = 5, step: int = 10) -> dict:
    out = {}
    for s in rows(folder, "stocks"):
        q = s["quantity"]
        if q is None or q >= floor:
            continue
        n, new = 0, q
        while new < floor:
            new += step
            n += 1
        out[(s["store_id"], s["product_id"])] = (q, new, n)
    return out


def discontinue(folder: Path) -> dict:
    products = {p["product_id"] for p in rows(folder, "products")}
    pending_orders = {o["order_id"] for o in rows(folder, "customer_orders") if o["order_status"] == 1}
    pending = defaultdict(set)
    for line in unique_lines(folder):
        if line["order_id"] in pending_orders:
            pending[line["product_id"]].add(line["order_id"])
    out = {}
    for r in rows(folder, "discontinue_requests"):
        pid, repl = r["product_id"], r["replacement_product_id"]
        n = len(pending.get(pid, ()))
        if pid not in products:
            msg = "Product not found."
        elif n and repl is not None and repl not in products:
            msg = "Replacement product not found."
        elif n and repl is not None:
            msg = "Product replaced in pending orders. Product discontinued and inventory cleared."
        elif n:
            msg = "Pending orders exist. No replacement provided. Product discontinued and inventory cleared."
        else:
            msg = "No pending orders. Product discontinued and inventory cleared."
        out[r["request_id"]] = msg
    return out


def primary_key_findings(folder: Path, name: str, key: tuple[str, ...]) -> set:
    counts = defaultdict(int)
    nulls = 0
    for r in rows(folder, name):
        k = tuple(r[c] for c in key)
        if any(v is None for v in k):
            nulls += 1
        else:
            counts[k] += 1
    found = {(name, ",".join(map(str, k)), "duplicate", n) for k, n in counts.items() if n > 1}
    if nulls:
        found.add((name, None, "null key", nulls))
    return found


def orphan_findings(folder: Path, child: str, col: str, parent: str, pcol: str) -> set:
    parents = {r[pcol] for r in rows(folder, parent)}
    counts = defaultdict(int)
    for r in rows(folder, child):
        v = r[col]
        if v is not None and v not in parents:
            counts[v] += 1
    rel = f"{child}.{col} -> {parent}.{pcol}"
    return {(rel, v, n) for v, n in counts.items()}


def load_counts(folder: Path, name: str, key: tuple[str, ...]) -> tuple[int, int, int, int]:
    raw = rows(folder, name)
    distinct = {tuple(r.values()) for r in raw}
    cols = list(raw[0].keys()) if raw else []
    per_key = defaultdict(int)
    null_rows = 0
    for t in distinct:
        r = dict(zip(cols, t))
        k = tuple(r[c] for c in key)
        if any(v is None for v in k):
            null_rows += 1
        else:
            per_key[k] += 1
    conflicting = sum(n for n in per_key.values() if n > 1)
    quarantined = null_rows + conflicting
    dropped = len(raw) - len(distinct)
    return len(raw), dropped, quarantined, len(raw) - dropped - quarantined


def close(a, b) -> bool:
    if a is None or b is None:
        return a is b
    return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)


def daily(folder: Path) -> tuple[dict, dict, dict, dict]:
    """The day's requests one by one: products, stock, orders and lines afterwards."""
    tables = {n: rows(folder, n) for n in ("products", "staffs", "customer_orders")}
    products = {p["product_id"]: p for p in tables["products"]}
    stock = restock(folder)[1]
    orders = {o["order_id"]: (o["order_status"], o["store_id"]) for o in tables["customer_orders"]}
    lines = {(r["order_id"], r["item_id"]): [r["product_id"], r["quantity"]] for r in unique_lines(folder)}
    open_stores = {s["store_id"] for s in tables["staffs"] if s["active"] == 1}
    next_id = max([*orders, *(order for order, _ in lines)])
    for r in sorted(rows(folder, "order_requests"), key=lambda r: r["request_id"]):
        pair, quantity = (r["store_id"], r["product_id"]), r["quantity"]
        priced = products.get(r["product_id"], {}).get("list_price") is not None
        if r["store_id"] in open_stores and priced and pair in stock:
            next_id += 1
            orders[next_id], lines[next_id, 1] = (1, r["store_id"]), [r["product_id"], quantity]
            stock[pair] = None if None in (stock[pair], quantity) else stock[pair] - quantity
    pending = defaultdict(list)
    for (order, _), line in lines.items():
        if orders.get(order, (0,))[0] == 1:
            pending[line[0]].append(line)
    gone, new = set(), {}
    for r in sorted(rows(folder, "discontinue_requests"), key=lambda r: r["request_id"]):
        old, replacement = r["product_id"], r["replacement_product_id"]
        if old in products and not (pending.get(old) and replacement is not None and replacement not in products):
            gone.add(old)
            if replacement is not None:
                new.setdefault(old, replacement)
    for old, replacement in new.items():
        for line in pending.get(old, ()):
            line[0] = replacement
    return (
        {p: products[p] for p in products if p not in gone},
        {pair: q for pair, q in stock.items() if pair[1] not in gone},
        orders,
        lines,
    )
