"""The business rules and views for Spark SQL callers.

``register_sql_functions`` defines SQL functions whose bodies are plain SQL expressions, so
Catalyst inlines them like any built-in expression (no Python runs per row).
``register_views`` names the retail tables and the two report views for ``spark.sql``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from shopfloor.plans.customers import customer_info, customer_yearly_summary
from shopfloor.plans.products import product_list
from shopfloor.sources.schemas import RETAIL_TABLES
from shopfloor.sources.tables import RetailData

# Shipping charge of an order total (rounded to cents first); bulk discount of a line quantity.
SQL_FUNCTIONS = (
    """
    CREATE OR REPLACE TEMPORARY FUNCTION calculate_shipping(total DECIMAL(10,2))
    RETURNS DECIMAL(10,2)
    RETURN CASE WHEN total > 100 THEN CAST(0.00 AS DECIMAL(10,2))
                WHEN total BETWEEN 50 AND 99.99 THEN CAST(5.99 AS DECIMAL(10,2))
                ELSE CAST(12.99 AS DECIMAL(10,2)) END
    """,
    """
    CREATE OR REPLACE TEMPORARY FUNCTION calculate_bulk_discount(quantity INT)
    RETURNS DECIMAL(4,2)
    RETURN CASE WHEN quantity BETWEEN 3 AND 5 THEN CAST(0.05 AS DECIMAL(4,2))
                WHEN quantity BETWEEN 6 AND 9 THEN CAST(0.10 AS DECIMAL(4,2))
                WHEN quantity >= 10 THEN CAST(0.15 AS DECIMAL(4,2))
                ELSE CAST(0.00 AS DECIMAL(4,2)) END
    """,
    """
    CREATE OR REPLACE TEMPORARY FUNCTION products_by_price_range(low DECIMAL(10,2), high DECIMAL(10,2))
    RETURNS TABLE (product_id BIGINT, product_name STRING, list_price DECIMAL(10,2),
                   brand_name STRING, category_name STRING)
    RETURN SELECT p.product_id, p.product_name, p.list_price, b.brand_name, c.category_name
           FROM products p
           JOIN brands b ON p.brand_id = b.brand_id
           JOIN categories c ON p.category_id = c.category_id
           WHERE p.list_price BETWEEN low AND high
    """,
    """
    CREATE OR REPLACE TEMPORARY FUNCTION customer_yearly_summary(customer BIGINT)
    RETURNS TABLE (OrderYear INT, TotalOrders INT, TotalSpent DECIMAL(18,2), AvgOrderValue DECIMAL(18,2))
    RETURN SELECT OrderYear, TotalOrders, TotalSpent, AvgOrderValue
           FROM customer_years WHERE customer_id = customer
    """,
)


def register_views(data: RetailData) -> None:
    """Temp views: every retail table under its name, plus ``product_list``,
    ``customer_info`` and ``customer_years`` (orders and spend per customer and year)."""
    for name in RETAIL_TABLES:
        data[name].createOrReplaceTempView(name)
    product_list(data).createOrReplaceTempView("product_list")
    customer_info(data).createOrReplaceTempView("customer_info")
    customer_yearly_summary(data).createOrReplaceTempView("customer_years")


def register_sql_functions(spark: SparkSession) -> None:
    """Define ``calculate_shipping``, ``calculate_bulk_discount`` and the table functions
    ``products_by_price_range`` and ``customer_yearly_summary`` for this session. The table functions
    read the views that :func:`register_views` makes, so call that first."""
    for statement in SQL_FUNCTIONS:
        spark.sql(statement)
