"""Linked customers and transfers against step-by-step versions, the stock ledger against SQL."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict

import brute
import pytest
from compare import assert_same
from pyspark.sql import functions as F

from shopfloor.operators.groups import linked_groups
from shopfloor.plans import links, movements
from shopfloor.sources.tables import RetailData

FOLDERS = ["sf0.001", "odd"]


def slow_groups(keys: dict[int, list]) -> dict[int, int]:
    """Smallest linked id per id, by merging sets."""
    parent = {i: i for i in keys}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    first = {}
    for i in sorted(keys):
        for key in keys[i]:
            a, b = sorted((top(i), top(first.setdefault(key, i))))
            parent[b] = a
    return {i: top(i) for i in keys}


@pytest.mark.parametrize("folder", FOLDERS)
def test_linked_customers(spark, data_root, folder):
    keys = {}
    for r in brute.rows(data_root / folder, "customers"):
        email = unicodedata.normalize("NFC", (r["email"] or "").strip().lower())
        digits = re.sub("[^0-9]", "", r["phone"] or "")
        keys[r["customer_id"]] = ([("email", email)] if email else []) + ([("phone", digits[-10:])] if len(digits) >= 10 else [])
    groups = slow_groups(keys)
    sizes = defaultdict(int)
    for group in groups.values():
        sizes[group] += 1
    found = links.run_linked_customers(spark, str(data_root / folder))
    assert found.dtypes == [("customer_id", "bigint"), ("group_id", "bigint"), ("group_size", "bigint")]
    assert {r.customer_id: (r.group_id, r.group_size) for r in found.collect()} == {i: (g, sizes[g]) for i, g in groups.items()}


def test_long_chains_and_large_keys(spark):
    # Made-up links: a chain of 300 records, a key that 500 others share, and a ring.
    rows = [(i, f"c{i + d}") for i in range(300) for d in (0, 1)] + [(1000 + i, "all") for i in range(500)] + [(3000 - i, f"r{(i + d) % 9}") for i in range(9) for d in (0, 1)]
    keys = defaultdict(list)
    for i, key in rows:
        keys[i].append(key)
    found = linked_groups(spark.createDataFrame(rows, "id bigint, key string"))
    assert {r.id: r.group for r in found.collect()} == slow_groups(keys)


@pytest.mark.parametrize("folder", FOLDERS)
def test_stock_ledger_matches_sql(spark, data_root, folder):
    assert_same(movements.run_stock_ledger(spark, str(data_root / folder)), data_root / folder, movements.STOCK_LEDGER_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_transfers_move_units_one_by_one(spark, data_root, folder):
    data = RetailData.from_folder(spark, str(data_root / folder))
    # Ten times the requests, so that many stores run short.
    data = data.with_tables(order_requests=data.order_requests.withColumn("quantity", F.col("quantity") * 10))
    stores = {r["store_id"] for r in brute.rows(data_root / folder, "stores")}
    left = defaultdict(lambda: defaultdict(int))
    for table, factor in (("stocks", 1), ("order_requests", -10)):
        for r in brute.rows(data_root / folder, table):
            if r["store_id"] in stores:
                left[r["product_id"]][r["store_id"]] += factor * max(r["quantity"] or 0, 0)
    expected = defaultdict(int)
    for product, by_store in left.items():
        spare = [s for s in sorted(by_store) for _ in range(by_store[s])]
        lacking = [s for s in sorted(by_store) for _ in range(-by_store[s])]
        for pair in zip(spare, lacking):
            expected[product, *pair] += 1
    found = movements.plan_stock_transfers(data)
    assert {(r.product_id, r.from_store_id, r.to_store_id): r.quantity for r in found.collect()} == expected and expected
    assert dict(found.dtypes)["quantity"] == "bigint"
