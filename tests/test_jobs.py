"""Table-changing jobs checked against plain-Python versions on the small and the odd tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import brute
import pytest
from pyspark.sql import functions as F

from shopfloor.jobs import catalogue, changes, intake, integrity, layout, stock
from shopfloor.sources.schemas import FOREIGN_KEYS, KEYS, RETAIL_TABLES, SCHEMAS
from shopfloor.sources.store import TableFolder
from shopfloor.sources.tables import RetailData

# Folders of test tables to run on; a larger size can be added with SHOPFLOOR_TEST_FOLDERS.
FOLDERS = os.environ.get("SHOPFLOOR_TEST_FOLDERS", "sf0.001,odd").split(",")


def _data(spark, data_root, folder):
    return RetailData.from_folder(spark, str(data_root / folder))


@pytest.mark.parametrize("folder", FOLDERS)
def test_process_orders(spark, data_root, folder, scratch):
    target = TableFolder(spark, scratch)
    got = intake.process_orders(_data(spark, data_root, folder), target)
    expected, stock_after = brute.order_intake(data_root / folder)
    rows = {r["request_id"]: r for r in got.collect()}
    assert rows.keys() == expected.keys()
    for rid, (code, oid, sid, price) in expected.items():
        r = rows[rid]
        assert (r["outcome_code"], r["order_id"], r["staff_id"]) == (code, oid, sid)
        assert brute.close(r["unit_price"], price)
    written = {(r["store_id"], r["product_id"]): r["quantity"] for r in target.read("stocks").collect()}
    assert written == stock_after
    accepted = sum(1 for v in expected.values() if v[0] == 0)
    assert target.read("customer_orders").count() == accepted
    assert target.read("order_items").count() == accepted
    assert target.read("order_audit").count() == accepted


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_intake_guard_rejects_negative_stock(spark, data_root, folder, scratch):
    target = TableFolder(spark, scratch)
    _, stock_after = brute.order_intake(data_root / folder)
    negative = any(q is not None and q < 0 for q in stock_after.values())
    data = _data(spark, data_root, folder)
    if negative:
        with pytest.raises(intake.StockGuardError):
            intake.order_intake_with_triggers(data, target)
        outcomes = spark.read.parquet(target.path("intake_outcomes"))
        assert outcomes.where(F.col("batch_accepted")).count() == 0
        assert outcomes.where(F.col("audit_timestamp").isNotNull()).count() == 0
        # Nothing but the outcome report was written.
        assert not (target.root and _exists(spark, target.path("stocks")))
    else:
        outcomes = intake.order_intake_with_triggers(data, target)
        assert outcomes.where(~F.col("batch_accepted")).count() == 0


def _exists(spark, path):
    try:
        spark.read.parquet(path).limit(1).collect()
        return True
    except Exception:
        return False


def test_order_intake_accepts_a_clean_batch(spark, scratch):
    # Made-up tables for the test: two stores, one active clerk, ample stock.
    data = RetailData.of(
        spark,
        staffs=spark.createDataFrame(
            [(1, "A", "B", None, 1, 1, None), (2, "C", "D", None, 0, 2, 1)],
            "staff_id bigint, first_name string, last_name string, phone string, active int, store_id bigint, manager_id bigint",
        ),
        products=spark.createDataFrame(
            [(10, "P", 1, 1, 2019, "9.99"), (11, "Q", 1, 1, 2019, None)],
            "product_id bigint, product_name string, brand_id bigint, category_id bigint, model_year int, list_price string",
        ).withColumn("list_price", F.col("list_price").cast("decimal(10,2)")),
        stocks=spark.createDataFrame(
            [(1, 10, 5), (2, 10, 5)], "store_id bigint, product_id bigint, quantity int"
        ),
        customer_orders=spark.createDataFrame(
            [(100, 1, 4, None, None, None, 1, 1)],
            "order_id bigint, customer_id bigint, order_status int, order_date date, required_date date, shipped_date date, store_id bigint, staff_id bigint",
        ),
        order_requests=spark.createDataFrame(
            [(1, 7, 10, 2, 1), (2, 7, 10, 1, 2), (3, 7, 11, 1, 1), (4, 8, 10, 3, 1), (5, 7, 12, 1, 1)],
            "request_id bigint, customer_id bigint, product_id bigint, quantity int, store_id bigint",
        ),
    )
    target = TableFolder(spark, scratch)
    out = {r["request_id"]: r for r in intake.order_intake_with_triggers(data, target).collect()}
    assert [out[i]["outcome_code"] for i in range(1, 6)] == [0, 50001, 50002, 0, 50002]
    assert (out[1]["order_id"], out[4]["order_id"]) == (101, 102)
    assert all(r["batch_accepted"] for r in out.values())
    assert out[1]["audit_timestamp"] is not None and out[2]["audit_timestamp"] is None
    stocks = {(r["store_id"], r["product_id"]): r["quantity"] for r in target.read("stocks").collect()}
    assert stocks == {(1, 10): 0, (2, 10): 5}
    lines = target.read("order_items").collect()
    assert sorted((r["order_id"], r["item_id"], r["quantity"]) for r in lines) == [(101, 1, 2), (102, 1, 3)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_restock_products(spark, data_root, folder, scratch):
    target = TableFolder(spark, scratch)
    got = stock.restock_products(_data(spark, data_root, folder), target)
    expected, final = brute.restock(data_root / folder)
    rows = {r["request_id"]: (r["old_quantity"], r["new_quantity"], r["status"]) for r in got.collect()}
    assert rows == expected
    written = {(r["store_id"], r["product_id"]): r["quantity"] for r in target.read("stocks").collect()}
    assert written == final


def _small_chain(spark, stock, lines):
    """Made-up tables: ``stock`` per product in store 1, and one order with ``lines``."""
    return RetailData.of(
        spark,
        stocks=spark.createDataFrame([(1, p, q) for p, q in stock], SCHEMAS["stocks"]),
        customer_orders=spark.createDataFrame([(1, None, 1, dt.date(2020, 1, 1), None, None, 1, None)], SCHEMAS["customer_orders"]),
        order_items=spark.createDataFrame([(1, i, p, q, Decimal(1), Decimal(0)) for i, (p, q) in enumerate(lines, 1)], SCHEMAS["order_items"]),
    )


def test_accepted_consumption_writes_the_lowered_stock(spark, scratch):
    target = TableFolder(spark, scratch)
    stock.consume_stock(_small_chain(spark, [(1, 5), (2, 7), (3, None)], [(1, 5), (2, 3)]), target)
    assert sorted((r["product_id"], r["quantity"]) for r in target.read("stocks").collect()) == [(1, 0), (2, 4), (3, None)]


def test_rejected_consumption_lists_every_negative_row(spark, scratch):
    target = TableFolder(spark, scratch)
    with pytest.raises(intake.StockGuardError, match="25 stock rows") as error:
        stock.consume_stock(_small_chain(spark, [(p, 1) for p in range(25)], [(p, 2) for p in range(25)]), target)
    assert {r["product_id"] for r in spark.read.parquet(error.value.table).collect()} == set(range(25))
    assert not _exists(spark, target.path("stocks"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_consume_stock(spark, data_root, folder, scratch):
    target = TableFolder(spark, scratch)
    expected = brute.consumption(data_root / folder)
    accepted = all(a is None or a >= 0 for _, _, a in expected.values())
    data = _data(spark, data_root, folder)
    if accepted:
        report = stock.consume_stock(data, target)
    else:
        with pytest.raises(intake.StockGuardError):
            stock.consume_stock(data, target)
        report = spark.read.parquet(target.path("consumption_report"))
    got = {
        (r["store_id"], r["product_id"]): (r["quantity_before"], r["quantity_consumed"], r["quantity_after"])
        for r in report.collect()
    }
    assert got == expected
    assert {r["batch_accepted"] for r in report.collect()} == {accepted}


@pytest.mark.parametrize("folder", FOLDERS)
def test_replenish_low_stock(spark, data_root, folder, scratch):
    target = TableFolder(spark, scratch)
    result = stock.replenish_low_stock(_data(spark, data_root, folder), target)
    expected = brute.replenish(data_root / folder)
    got = {
        (r["store_id"], r["product_id"]): (r["old_quantity"], r["new_quantity"], r["updates"])
        for r in result.raised.collect()
    }
    assert got == expected
    assert result.total_updates() == sum(n for _, _, n in expected.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_discontinue_products(spark, data_root, folder, scratch):
    target = TableFolder(spark, scratch)
    got = catalogue.discontinue_products(_data(spark, data_root, folder), target)
    assert {r["request_id"]: r["message"] for r in got.collect()} == brute.discontinue(data_root / folder)
    dropped = {
        r["product_id"]
        for r in brute.rows(data_root / folder, "discontinue_requests")
        if brute.discontinue(data_root / folder)[r["request_id"]] not in
        ("Product not found.", "Replacement product not found.")
    }
    left = {r["product_id"] for r in target.read("products").collect()}
    assert not (left & dropped)
    assert not ({r["product_id"] for r in target.read("stocks").collect()} & dropped)
    messages = brute.discontinue(data_root / folder)
    replaced = {}
    for r in sorted(brute.rows(data_root / folder, "discontinue_requests"), key=lambda r: r["request_id"]):
        if messages[r["request_id"]].startswith("Product replaced"):
            replaced.setdefault(r["product_id"], r["replacement_product_id"])
    pending = {o["order_id"] for o in brute.rows(data_root / folder, "customer_orders") if o["order_status"] == 1}
    expected = sorted(
        (
            line["order_id"],
            line["item_id"],
            replaced[line["product_id"]]
            if line["product_id"] in replaced and line["order_id"] in pending
            else line["product_id"],
        )
        for line in brute.rows(data_root / folder, "order_items")
    )
    got_lines = sorted(
        (r["order_id"], r["item_id"], r["product_id"]) for r in target.read("order_items").collect()
    )
    assert got_lines == expected


def test_guard_category_delete_refuses_categories_in_use(spark, data_root, scratch):
    data = _data(spark, data_root, "sf0.001")
    target = TableFolder(spark, scratch)
    with pytest.raises(catalogue.CategoryInUseError) as err:
        catalogue.guard_category_delete(data, target, (6, 7))
    assert err.value.in_use == [6]
    check = {r["category_id"]: (r["product_count"], r["deleted"]) for r in spark.read.parquet(target.path("category_delete_check")).collect()}
    assert check[7] == (0, False) and check[6][0] > 0 and not check[6][1]


def test_guard_category_delete_removes_unused_categories(spark, data_root, scratch):
    data = _data(spark, data_root, "sf0.001")
    target = TableFolder(spark, scratch)
    check = catalogue.guard_category_delete(data, target, (7, 42))
    assert {r["category_id"]: (r["product_count"], r["deleted"]) for r in check.collect()} == {
        7: (0, True),
        42: (0, True),
    }
    assert 7 not in {r["category_id"] for r in target.read("categories").collect()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_track_price_changes(spark, data_root, folder, scratch):
    target = TableFolder(spark, scratch)
    log = catalogue.track_price_changes(_data(spark, data_root, folder), target)
    products = brute.rows(data_root / folder, "products")
    expected = {
        p["product_id"]: (p["list_price"], p["list_price"] + Decimal("50.00"))
        for p in products
        if p["category_id"] == 1 and p["list_price"] is not None
    }
    got = {r["product_id"]: (r["old_price"], r["new_price"]) for r in log.collect()}
    assert got == expected
    assert {r["changed_by"] for r in log.collect()} <= {"price_admin"}
    assert target.read("products").count() == len(products)


@pytest.mark.parametrize("folder", FOLDERS)
def test_change_logs(spark, data_root, folder):
    data = _data(spark, data_root, folder)
    log = changes.log_new_customers(data.customers).collect()
    assert len(log) == len(brute.rows(data_root / folder, "customers"))
    assert {r["action"] for r in log} == {"Welcome New Customer"}
    import datetime as dt

    audit = changes.audit_new_orders(data.customer_orders, dt.datetime(2021, 8, 2)).collect()
    assert len(audit) == len(brute.rows(data_root / folder, "customer_orders"))
    assert {r["audit_timestamp"] for r in audit} == {dt.datetime(2021, 8, 2)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_check_primary_keys(spark, data_root, folder):
    got = {tuple(r) for r in integrity.check_primary_keys(_data(spark, data_root, folder)).collect()}
    expected = set()
    for name in RETAIL_TABLES:
        expected |= brute.primary_key_findings(data_root / folder, name, KEYS[name])
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_check_foreign_keys(spark, data_root, folder):
    got = {tuple(r) for r in integrity.check_foreign_keys(_data(spark, data_root, folder)).collect()}
    expected = set()
    for rel in FOREIGN_KEYS:
        expected |= brute.orphan_findings(data_root / folder, *rel)
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_retail_tables(spark, data_root, folder, scratch):
    target = TableFolder(spark, scratch)
    summary = integrity.load_retail_tables(spark, str(data_root / folder), target)
    got = {r["table_name"]: tuple(r)[1:] for r in summary.collect()}
    for name in RETAIL_TABLES:
        assert got[name] == brute.load_counts(data_root / folder, name, KEYS[name]), name
        assert target.read(name).count() == got[name][3]
    # A rerun replaces the output with the same tables.
    again = integrity.load_retail_tables(spark, str(data_root / folder), target)
    assert {r["table_name"]: tuple(r)[1:] for r in again.collect()} == got
    assert target.read("order_items").count() == got["order_items"][3]


def test_load_writes_clean_rows_and_quarantine_reasons(spark, scratch):
    # Made up: an exact repeat, a key with two different rows that differ only in where a NULL stands,
    # and two rows without a key.
    rows = [(1, 1, 5), (1, 1, 5), (2, 7, 1), (2, 7, None), (None, 3, 4), (None, 3, 4), (3, None, 4), (4, 4, None)]
    spark.createDataFrame(rows, SCHEMAS["stocks"]).write.parquet(f"{scratch}/raw/stocks.parquet")
    target = TableFolder(spark, f"{scratch}/out")
    summary = integrity.load_retail_tables(spark, f"{scratch}/raw", target, ("stocks",)).collect()
    assert [tuple(row) for row in summary] == [("stocks", 8, 2, 4, 2)]
    assert {tuple(row) for row in target.read("stocks").collect()} == {(1, 1, 5), (4, 4, None)}
    assert {tuple(row) for row in spark.read.parquet(target.path("quarantine/stocks")).collect()} == {
        (2, 7, 1, "conflicting key"),
        (2, 7, None, "conflicting key"),
        (None, 3, 4, "null key"),
        (3, None, 4, "null key"),
    }


def test_load_refuses_a_file_with_other_types(spark, scratch):
    # Made-up file for the test: category ids stored as text.
    path = f"{scratch}/in"
    spark.createDataFrame([("1", "x")], "category_id string, category_name string").write.parquet(
        f"{path}/categories.parquet"
    )
    with pytest.raises(integrity.SchemaMismatchError):
        integrity.load_retail_tables(spark, path, TableFolder(spark, f"{scratch}/out"), ("categories",))


@pytest.mark.parametrize("folder", FOLDERS)
def test_layouts_answer_like_the_source(spark, data_root, folder, scratch):
    data = _data(spark, data_root, folder)
    target = TableFolder(spark, scratch)
    emails = layout.default_emails(data.customers) + ["  padded@example.com"]
    got = layout.layout_point_lookup(data, target, emails)
    folded = [e.rstrip(" ").lower() for e in emails]
    direct = data.customers.where(F.lower(F.rtrim("email")).isin(folded))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, direct.collect()), key=str)

    got = layout.layout_composite(data, target, 3, 2)
    direct = data.products.where((F.col("category_id") == 3) & (F.col("brand_id") == 2))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, direct.collect()))

    got = layout.layout_covering(data, target, 2020)
    direct = data.customer_orders.where(F.year("order_date") == 2020).select(*layout.COVERING_COLUMNS)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, direct.collect()))


def test_layout_lookups_prune_the_scan(spark, data_root, scratch):
    data = _data(spark, data_root, "sf0.001")
    target = TableFolder(spark, scratch)
    plan = layout.layout_composite(data, target)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(category_id" in plan
    plan = layout.layout_point_lookup(data, target)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(email_key" in plan


def test_loaded_tables_feed_the_reports(spark, data_root, scratch):
    from compare import normalised

    from shopfloor.plans import customers

    source = data_root / "odd"
    target = TableFolder(spark, scratch)
    integrity.load_retail_tables(spark, str(source), target)
    loaded = RetailData.from_folder(spark, target.root)
    # The loaded folder reads like any source folder, and its tables hold no key problems.
    got = customers.customer_order_counts(loaded)
    assert got.count() == loaded.customers.count()
    assert normalised(map(tuple, integrity.check_primary_keys(loaded).collect())) == []


@pytest.mark.parametrize("folder", FOLDERS)
def test_stock_removed_equals_quantity_accepted(spark, data_root, folder, scratch):
    data = _data(spark, data_root, folder)
    target = TableFolder(spark, scratch)
    outcomes = intake.process_orders(data, target)
    accepted = outcomes.where(F.col("outcome_code") == 0).select("request_id")
    asked = data.order_requests.join(accepted, "request_id", "left_semi")
    before = data.stocks.select("store_id", "product_id", F.col("quantity").alias("q0"))
    after = target.read("stocks").select("store_id", "product_id", F.col("quantity").alias("q1"))
    # Pairs whose stock and requests are all known: the drop equals the accepted quantity.
    known = (
        asked.groupBy("store_id", "product_id")
        .agg(F.sum("quantity").alias("taken"), F.count("quantity").alias("n"), F.count(F.lit(1)).alias("m"))
        .where(F.col("n") == F.col("m"))
        .join(before.join(after, ["store_id", "product_id"]), ["store_id", "product_id"])
        .where(F.col("q0").isNotNull())
    )
    assert known.where(F.col("q0") - F.col("q1") != F.col("taken")).count() == 0
    untouched = before.join(asked.select("store_id", "product_id").distinct(), ["store_id", "product_id"], "left_anti")
    assert untouched.join(after, ["store_id", "product_id"]).where(~F.col("q0").eqNullSafe(F.col("q1"))).count() == 0
