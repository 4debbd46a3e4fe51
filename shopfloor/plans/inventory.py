"""Stock reports: unit prices, availability, assortment across stores, levels and reorders.

Stock rows are reduced to one row of flags per product (a product has at most one row per
store) and joined to products once, in place of several set operations over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions import rules
from shopfloor.sources.tables import RetailData, at_folder


def price_per_stock_unit(data: RetailData, store_id: int = 1) -> DataFrame:
    """For one store: price per unit of stock (0 without stock or price) and stock status."""
    q = F.col("quantity")
    per_unit = (
        F.when(q.isNull() | (q == 0) | F.col("list_price").isNull(), F.lit(0.0))
        .otherwise(F.col("list_price").cast("double") / q.cast("double"))
    )
    return (
        data.stocks.where(F.col("store_id") == store_id)
        .join(data.products, "product_id", "inner")
        .select(
            "product_id",
            "product_name",
            "quantity",
            per_unit.alias("price_per_unit"),
            F.when(q > 0, "In Stock").otherwise("Out of Stock").alias("stock_status"),
        )
    )


def product_availability(data: RetailData) -> DataFrame:
    """In Stock, Out of Stock (both possible) or Discontinued, per product, from its stock rows."""
    q = F.col("quantity")
    flags = data.stocks.groupBy("product_id").agg(
        F.max(q > 0).alias("_pos"),
        F.max(q.isNull() | (q == 0)).alias("_empty"),
    )
    joined = data.products.select("product_id", "product_name").join(flags, "product_id", "left")
    statuses = F.when(F.col("_pos").isNull() & F.col("_empty").isNull(), F.array(F.lit("Discontinued"))).otherwise(
        F.filter(
            F.array(
                F.when(F.col("_pos"), F.lit("In Stock")),
                F.when(F.col("_empty"), F.lit("Out of Stock")),
            ),
            lambda s: s.isNotNull(),
        )
    )
    return joined.select(
        "product_id", "product_name", F.explode(statuses).alias("availability_status")
    ).distinct()


def store_assortment(data: RetailData) -> DataFrame:
    """Products listed in stores 1, 2 and 3, and products listed in store 1 but not store 2."""
    s = F.col("store_id")
    flags = (
        data.stocks.where(s.isin(1, 2, 3))
        .groupBy("product_id")
        .agg(
            F.max(s == 1).alias("_in1"),
            F.max(s == 2).alias("_in2"),
            F.max(s == 3).alias("_in3"),
        )
    )
    status = F.when(F.col("_in1") & F.col("_in2") & F.col("_in3"), "Available in All Stores").when(
        F.col("_in1") & ~F.col("_in2"), "Only in Store 1 (not in Store 2)"
    )
    return (
        data.products.select("product_id", "product_name")
        .join(flags, "product_id", "inner")
        .select("product_id", "product_name", status.alias("status"))
        .where(F.col("status").isNotNull())
        .distinct()
    )


def stock_level_status(data: RetailData) -> DataFrame:
    """Each stock row labelled well stocked, moderate or low."""
    return data.stocks.select(
        "store_id", "product_id", "quantity", rules.stock_level("quantity").alias("inventory_level")
    )


def reorder_plan(data: RetailData) -> DataFrame:
    """Stock rows below their category's reorder point, with quantity and message."""
    reorder_qty, message = rules.reorder_rule("category_id", "quantity")
    return (
        data.stocks.join(data.products, "product_id", "inner")
        .join(data.categories, "category_id", "inner")
        .select(
            "product_id",
            "product_name",
            "category_id",
            "category_name",
            "quantity",
            reorder_qty.cast("int").alias("reorder_quantity"),
            message.alias("status_message"),
            "store_id",
        )
        .where(F.col("reorder_quantity").isNotNull())
        .orderBy(F.col("reorder_quantity").desc(), "product_id", "store_id")
        .drop("store_id")
    )


def stock_value_per_store(data: RetailData) -> DataFrame:
    """Per store: products in stock, units in stock and their value at list price.

    Only rows with a positive quantity count; units without a price add no value. Stock rows
    are summed per store_id before the store names are joined; stores sharing a name stay apart.
    """
    q = F.col("quantity")
    per_store = (
        data.stocks.where(q > 0)
        .join(data.products.select("product_id", "list_price"), "product_id", "left")
        .groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("products_in_stock"),
            F.sum(q).cast("bigint").alias("units_in_stock"),
            F.sum(q.cast("decimal(10,0)") * F.col("list_price")).alias("_value"),
        )
    )
    return data.stores.join(per_store, "store_id", "inner").select(
        "store_id",
        "store_name",
        "products_in_stock",
        "units_in_stock",
        F.coalesce(F.col("_value"), F.lit(0)).cast("decimal(18,2)").alias("stock_value"),
    )


run_price_per_stock_unit = at_folder(price_per_stock_unit)
run_stock_value_per_store = at_folder(stock_value_per_store)
run_product_availability = at_folder(product_availability)
run_store_assortment = at_folder(store_assortment)
run_stock_level_status = at_folder(stock_level_status)
run_reorder_plan = at_folder(reorder_plan)


# Reference SQL (DuckDB dialect) stating what each stock report returns.
PRICE_PER_STOCK_UNIT_SQL = """
SELECT s.product_id, p.product_name, s.quantity,
       CASE WHEN s.quantity IS NULL OR s.quantity = 0 OR p.list_price IS NULL THEN 0.0
            ELSE CAST(p.list_price AS DOUBLE) / s.quantity END AS price_per_unit,
       CASE WHEN s.quantity > 0 THEN 'In Stock' ELSE 'Out of Stock' END AS stock_status
FROM stocks s JOIN products p ON p.product_id = s.product_id WHERE s.store_id = 1
"""
PRODUCT_AVAILABILITY_SQL = """
SELECT p.product_id, p.product_name, 'In Stock' AS availability_status FROM products p
WHERE p.product_id IN (SELECT product_id FROM stocks WHERE quantity > 0)
UNION
SELECT p.product_id, p.product_name, 'Out of Stock' FROM products p
WHERE p.product_id IN (SELECT product_id FROM stocks WHERE quantity = 0 OR quantity IS NULL)
UNION
SELECT p.product_id, p.product_name, 'Discontinued' FROM products p
WHERE NOT EXISTS (SELECT 1 FROM stocks s WHERE s.product_id = p.product_id)
"""
STORE_ASSORTMENT_SQL = """
WITH listed AS (SELECT DISTINCT p.product_id, p.product_name, s.store_id
                FROM products p JOIN stocks s ON s.product_id = p.product_id)
(SELECT product_id, product_name, 'Available in All Stores' AS status FROM listed WHERE store_id = 1
 INTERSECT SELECT product_id, product_name, 'Available in All Stores' FROM listed WHERE store_id = 2
 INTERSECT SELECT product_id, product_name, 'Available in All Stores' FROM listed WHERE store_id = 3)
UNION
(SELECT product_id, product_name, 'Only in Store 1 (not in Store 2)' FROM listed WHERE store_id = 1
 AND product_id NOT IN (SELECT product_id FROM listed WHERE store_id = 2))
"""
STOCK_LEVEL_STATUS_SQL = """
SELECT store_id, product_id, quantity,
       CASE WHEN quantity > 20 THEN 'Well stocked'
            WHEN quantity BETWEEN 10 AND 20 THEN 'Moderate stock'
            WHEN quantity < 10 THEN 'Low stock - reorder needed' END AS inventory_level
FROM stocks
"""
REORDER_PLAN_SQL = """
SELECT * FROM (
  SELECT p.product_id, p.product_name, p.category_id, c.category_name, s.quantity,
         CASE WHEN p.category_id = 1 AND s.quantity < 10 THEN 50
              WHEN p.category_id = 2 AND s.quantity < 20 THEN 100
              WHEN p.category_id = 3 AND s.quantity < 15 THEN 0
              WHEN p.category_id NOT IN (1, 2, 3) AND s.quantity < 5 THEN 30 END AS reorder_quantity,
         CASE WHEN p.category_id = 1 AND s.quantity < 10 THEN 'Restock Electronics'
              WHEN p.category_id = 2 AND s.quantity < 20 THEN 'Restock Clothing'
              WHEN p.category_id = 3 AND s.quantity < 15 THEN 'Restock Accessories'
              WHEN p.category_id NOT IN (1, 2, 3) AND s.quantity < 5 THEN 'Restock Other Category'
         END AS status_message
  FROM stocks s JOIN products p ON p.product_id = s.product_id
  JOIN categories c ON c.category_id = p.category_id) t
WHERE reorder_quantity IS NOT NULL
"""
STOCK_VALUE_PER_STORE_SQL = """
SELECT st.store_id, st.store_name, COUNT(*) AS products_in_stock,
       CAST(SUM(s.quantity) AS BIGINT) AS units_in_stock,
       CAST(coalesce(SUM(s.quantity * p.list_price), 0) AS DECIMAL(18,2)) AS stock_value
FROM stocks s JOIN stores st ON st.store_id = s.store_id
LEFT JOIN products p ON p.product_id = s.product_id
WHERE s.quantity > 0
GROUP BY st.store_id, st.store_name
"""
