"""Band edges, rounding and NULLs of the business rules, on made-up single values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopfloor.functions.expressions import contains_ci, ends_with_ci
from shopfloor.functions import rules
from shopfloor.jobs.stock import replenish
from shopfloor.plans import customers, inventory, products
from shopfloor.plans.staff import teams
from shopfloor.sources.tables import RetailData


def _apply(spark, rule, values, dtype):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(rule(F.col("v"))).collect()]


def _d(*values):
    return [None if v is None else Decimal(v) for v in values]


def test_price_tiers(spark):
    got = _apply(spark, rules.price_tier, _d("299.99", "300", "999", "999.99", "1000", "2499.99", "2500", None), "decimal(10,2)")
    assert got == ["Economy", "Standard", "Standard", None, "Premium", None, "Luxury", None]


def test_price_segments(spark):
    got = _apply(spark, rules.price_segment, _d("800", "800.50", "801", "2000", "2000.01"), "decimal(10,2)")
    assert got == ["Mid-Range", None, "Premium", "Premium", "Luxury"]


def test_shipping_cost_rounds_the_total_first(spark):
    got = _apply(
        spark,
        rules.shipping_cost,
        _d("49.99", "49.995", "99.99", "99.995", "100.00", None, "100.005"),
        "decimal(20,4)",
    )
    assert got == _d("12.99", "5.99", "5.99", "12.99", "12.99", "12.99", "0.00")


def test_bulk_discount(spark):
    got = _apply(spark, rules.bulk_discount, [None, 0, 2, 3, 5, 6, 9, 10, -1], "int")
    assert got == _d("0.00", "0.00", "0.00", "0.05", "0.05", "0.10", "0.10", "0.15", "0.00")


def test_bonus_rate(spark):
    got = _apply(
        spark,
        rules.bonus_rate,
        _d("9999.99", "10000", "20000", "20000.50", "20001", "50000", "50000.01"),
        "decimal(20,4)",
    )
    assert got == _d("0.00", "0.05", "0.05", "0.15", "0.10", "0.10", "0.15")


def test_loyalty_tier(spark):
    got = _apply(
        spark, rules.loyalty_tier, _d(None, "0", "1000", "4999.995", "5000", "10000"), "decimal(20,4)"
    )
    assert got == ["No Orders", "Bronze", "Silver", "No Orders", "Gold", "Platinum"]


def test_performance_rating(spark):
    got = _apply(spark, rules.performance_rating, _d("20000", "50000", "50000.01"), "decimal(20,4)")
    assert got == ["Needs Improvement", "Good", "Excellent"]


def test_stock_level(spark):
    got = _apply(spark, rules.stock_level, [9, 10, 20, 21, -3, None], "int")
    assert got == [
        "Low stock - reorder needed",
        "Moderate stock",
        "Moderate stock",
        "Well stocked",
        "Low stock - reorder needed",
        None,
    ]


@pytest.mark.parametrize(
    "status,age,expected",
    [(1, 5, "NORMAL"), (1, 6, "URGENT"), (2, 3, "NORMAL"), (2, 4, "HIGH"), (None, 9, "NORMAL")],
)
def test_order_priority(spark, status, age, expected):
    df = spark.createDataFrame([(status, age)], "s int, a int")
    assert df.select(rules.order_priority("s", "a")).first()[0] == expected


def test_replenish_closed_form(spark):
    stocks = spark.createDataFrame(
        [(1, 1, 4), (1, 2, -5), (1, 3, -6), (1, 4, 5), (1, 5, None)],
        "store_id bigint, product_id bigint, quantity int",
    )
    got = {r["product_id"]: (r["new_quantity"], r["updates"]) for r in replenish(stocks).raised.collect()}
    assert got == {1: (14, 1), 2: (5, 1), 3: (14, 2)}


def test_formatted_address_of_all_null_parts(spark):
    # A made-up customer with no address parts at all.
    c = spark.createDataFrame(
        [(1, "A", "B", None, None, None, None, None, None)],
        "customer_id bigint, first_name string, last_name string, phone string, email string, "
        "street string, city string, state string, zip_code string",
    )
    row = customers.formatted_addresses(RetailData.of(spark, customers=c)).first()
    assert row["formatted_address"] == ", No ZIP"


def test_top_products_ranks_with_ties(spark):
    p = spark.createDataFrame(
        [(1, "a", 1, 1, 2019, Decimal("9")), (2, "b", 1, 1, 2019, Decimal("9")),
         (3, "c", 1, 1, 2019, Decimal("7")), (4, "d", 1, 1, 2019, Decimal("7"))],
        "product_id bigint, product_name string, brand_id bigint, category_id bigint, "
        "model_year int, list_price decimal(10,2)",
    )
    cats = spark.createDataFrame([(1, "X")], "category_id bigint, category_name string")
    got = products.top_products_per_category(RetailData.of(spark, products=p, categories=cats))
    rows = sorted((r["row_num"], r["price_rank"], r["dense_price_rank"]) for r in got.collect())
    assert rows == [(1, 1, 1), (2, 1, 1), (3, 3, 2)]


def test_product_availability_edges(spark):
    p = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, "c")], "product_id bigint, product_name string"
    )
    s = spark.createDataFrame(
        [(1, 1, 4), (2, 1, 0), (1, 2, -1)], "store_id bigint, product_id bigint, quantity int"
    )
    got = inventory.product_availability(RetailData.of(spark, products=p, stocks=s))
    assert sorted((r[0], r[2]) for r in got.collect()) == [
        (1, "In Stock"),
        (1, "Out of Stock"),
        (3, "Discontinued"),
    ]


def test_customer_retention_null_customer_empties_lost(spark):
    # Made-up orders: customer 1 only in 2016, a guest order (NULL customer) in 2017.
    o = spark.createDataFrame(
        [(1, 1, dt.date(2016, 5, 1)), (2, None, dt.date(2017, 5, 1)), (3, 2, dt.date(2017, 6, 1))],
        "order_id bigint, customer_id bigint, order_date date",
    )
    c = spark.createDataFrame(
        [(1, "A", "B"), (2, "C", "D")], "customer_id bigint, first_name string, last_name string"
    )
    got = customers.customer_retention(RetailData.of(spark, customer_orders=o, customers=c))
    assert sorted((r[0], r[2]) for r in got.collect()) == [(2, "New")]


def test_scale_settings_grow_with_the_input():
    from shopfloor.session import scale_conf

    small, big = scale_conf(10 << 30), scale_conf(100 << 40)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)


def test_search_text_is_taken_as_text(spark):
    """Made-up names: a backslash is text in searches; view suffixes hold no wildcards."""
    names = spark.createDataFrame([("a\\b",), ("ab",), ("x , AA",), ("x , _A",)], "n string")
    def found(condition):
        return [r["n"] for r in names.where(condition).collect()]

    assert found(contains_ci("n", "A\\b")) == ["a\\b"]
    assert found(contains_ci("n", "a_b")) == ["a\\b"]
    assert found(ends_with_ci("n", " , _a")) == ["x , _A"]


def test_teams_follow_chains_and_circles(spark):
    # 1 leads 2 leads 3 ... leads 9; 20, 21 and 22 manage each other in a circle, 23 is below them.
    chain = [(i, i - 1 if i > 1 else None) for i in range(1, 10)]
    staff = spark.createDataFrame([*chain, (20, 22), (21, 20), (22, 21), (23, 20), (30, 99)], "staff_id bigint, manager_id bigint")
    sizes = {r.lead: r["count"] for r in teams(RetailData.of(spark, staffs=staff)).groupBy("lead").count().collect()}
    assert sizes == {**{i: 10 - i for i in range(1, 10)}, 20: 4, 21: 4, 22: 4, 23: 1, 30: 1}
