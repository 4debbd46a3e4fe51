"""The day's requests against applying them one by one, and reports on the published tables."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import brute
import pytest
from pyspark.sql import functions as F

from shopfloor.jobs import catalogue, daily
from shopfloor.plans import customers, inventory, products, requests, sales, staff
from shopfloor.sources.schemas import SCHEMAS
from shopfloor.sources.tables import RetailData


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_day_equals_requests_one_by_one(spark, data_root, folder, scratch):
    source = data_root / folder
    data = daily.publish_day(RetailData.from_folder(spark, str(source)), scratch)
    left, stock, orders, lines = brute.daily(source)
    assert {r.product_id for r in data.products.collect()} == set(left)
    assert {(r.store_id, r.product_id): r.quantity for r in data.stocks.collect()} == stock
    assert {r.order_id: (r.order_status, r.store_id) for r in data.customer_orders.collect()} == orders
    written = data.order_items.collect()
    assert {(r.order_id, r.item_id): [r.product_id, r.quantity] for r in written} == lines
    units = defaultdict(int)
    for (order, _), (product, quantity) in lines.items():
        if orders.get(order, (0, None))[0] == 1:
            units[orders[order][1], product] += quantity or 0
    report = {(r.store_id, r.product_id): (r.quantity, r.pending_quantity) for r in daily.stock_on_hand(data).collect()}
    assert report == {pair: (quantity, units[pair]) for pair, quantity in stock.items()}
    new_orders = len(orders) - len(brute.rows(source, "customer_orders"))
    assert spark.read.parquet(f"{data.folder}/order_audit.parquet").count() == new_orders > 0
    for outcomes, asked in (("restock_outcomes", "restock_requests"), ("intake_outcomes", "order_requests"), ("discontinue_messages", "discontinue_requests")):
        assert spark.read.parquet(f"{data.folder}/{outcomes}.parquet").count() == len(brute.rows(source, asked))


def test_every_report_runs_on_the_published_tables(spark, data_root, scratch):
    published = daily.publish_day(RetailData.from_folder(spark, str(data_root / "sf0.001")), scratch)
    reports = [getattr(m, name) for m in (customers, products, sales, staff, inventory, requests) for name in dir(m) if name.startswith("run_")]
    assert len(reports) > 70
    for report in reports:
        report(spark, published.folder).write.format("noop").mode("overwrite").save()


def test_next_day_works_on_the_tables_of_the_last(spark, data_root, scratch):
    first = daily.publish_day(RetailData.from_folder(spark, str(data_root / "sf0.001")), scratch)
    assert daily.current_tables(spark, scratch).folder == first.folder
    nothing = {name: spark.createDataFrame([], SCHEMAS[name]) for name in ("order_requests", "discontinue_requests")}
    pair = first.stocks.where("quantity > 0").orderBy("store_id", "product_id").first()
    more = spark.createDataFrame([(1, pair.store_id, pair.product_id, 4)], SCHEMAS["restock_requests"])
    today = daily.current_tables(spark, scratch).with_tables(restock_requests=more, **nothing)
    second = daily.publish_day(today, scratch, dt.date(2021, 8, 3))
    assert daily.current_tables(spark, scratch).folder == second.folder != first.folder
    changed = second.stocks.exceptAll(first.stocks).collect()
    assert [tuple(r) for r in changed] == [(pair.store_id, pair.product_id, pair.quantity + 4)]
    assert second.order_items.exceptAll(first.order_items).count() == 0


def test_a_failed_day_publishes_nothing(spark, data_root, scratch):
    data = RetailData.from_folder(spark, str(data_root / "sf0.001"))
    first = daily.publish_day(data, scratch)
    broken = data.with_tables(staffs=data.staffs.withColumn("active", F.raise_error(F.lit("made up for the test")).cast("int")))
    with pytest.raises(Exception, match="made up for the test"):
        daily.publish_day(broken, scratch)
    assert daily.current_tables(spark, scratch).folder == first.folder


def test_repeated_discontinue_requests_take_the_first_replacement_that_exists(spark):
    # Made-up tables: product 1 is asked for four times and is in one pending and one finished order.
    frames = {
        "products": [(p, "P", 1, 1, 2020, None) for p in (1, 2, 3)],
        "stocks": [(1, 1, 5), (1, 2, 5)],
        "customer_orders": [(10, 1, 1, dt.date(2020, 1, 1), None, None, 1, 1), (11, 1, 4, dt.date(2020, 1, 1), None, None, 1, 1)],
        "order_items": [(10, 1, 1, 2, None, None), (11, 1, 1, 2, None, None)],
        "discontinue_requests": [(1, 1, None), (2, 1, 99), (3, 1, 3), (4, 1, 2)],
    }
    data = RetailData.of(spark, **{name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in frames.items()})
    result = catalogue.discontinue(data)
    assert [r.message for r in result.messages.orderBy("request_id").collect()] == [
        catalogue.PENDING_NO_REPLACEMENT,
        catalogue.REPLACEMENT_NOT_FOUND,
        catalogue.REPLACED,
        catalogue.REPLACED,
    ]
    assert sorted((r.order_id, r.product_id) for r in result.order_items.collect()) == [(10, 3), (11, 1)]
    assert [r.product_id for r in result.stocks.collect()] == [2]


def test_discontinuing_does_not_shuffle_the_order_lines(spark, data_root):
    result = catalogue.discontinue(RetailData.from_folder(spark, str(data_root / "sf0.001")))
    plan = result.order_items._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_registered_job(spark, data_root):
    found = daily.run_daily_requests(spark, str(data_root / "sf0.001"))
    assert found.dtypes == [("store_id", "bigint"), ("product_id", "bigint"), ("quantity", "int"), ("pending_quantity", "bigint")]
