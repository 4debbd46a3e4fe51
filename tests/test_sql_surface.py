"""The SQL functions and views give the same answers as the DataFrame reports."""

from __future__ import annotations

from compare import normalised
from pyspark.sql import functions as F

from shopfloor.functions.sql import register_sql_functions, register_views
from shopfloor.plans import customers, products, sales
from shopfloor.sources.tables import RetailData


def _same(a, b):
    assert normalised([tuple(r) for r in a.collect()]) == normalised([tuple(r) for r in b.collect()])


def test_sql_functions_match_reports(spark, data_root):
    data = RetailData.from_folder(spark, str(data_root / "odd"))
    register_views(data)
    register_sql_functions(spark)
    via_sql = spark.sql(
        """
        SELECT order_id, CAST(total AS DOUBLE) AS total_price,
               calculate_shipping(CAST(round(total, 2) AS DECIMAL(10,2))) AS shipping_cost
        FROM (SELECT order_id, SUM(quantity * list_price * (1 - discount)) AS total
              FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id)
        """
    )
    _same(via_sql, sales.shipping_cost(data))
    via_sql = spark.sql(
        "SELECT DISTINCT order_id, item_id, quantity, calculate_bulk_discount(quantity) AS DiscountPercent "
        "FROM (SELECT DISTINCT * FROM order_items)"
    )
    _same(via_sql, sales.bulk_discount(data).distinct())
    via_sql = spark.sql("SELECT * FROM products_by_price_range(500, 1500)")
    _same(via_sql, products.products_by_price_range(data, 500, 1500))


def test_views_match_reports(spark, data_root):
    data = RetailData.from_folder(spark, str(data_root / "odd"))
    register_views(data)
    _same(
        spark.sql("SELECT * FROM product_list WHERE list_price > 100"),
        products.product_list_view(data),
    )
    _same(
        spark.sql("SELECT * FROM customer_info WHERE location ILIKE '% , CA'"),
        customers.customer_info_view(data),
    )
    assert spark.table("customers").where(F.col("customer_id").isNull()).count() == 0
