"""Sales lines and per-order totals shared by the revenue reports.

Order lines arrive with exact repeats; every report counts a repeated line once. The lines are
hash-partitioned by ``order_id`` once, and that single shuffle serves three steps: dropping the
repeats, summing lines per order, and joining the order headers (a sort-merge join that needs no
further exchange on the lines side). Reports then aggregate the much smaller per-order rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.expressions import gross_amount, net_amount
from shopfloor.sources.tables import RetailData


#: Dropping repeats and summing takes a task up to about 1 KB of memory for each of its lines.
LINES_PER_TASK = 1_000_000


def spread(lines: DataFrame, count: int | None, *keys: str, most: int | None = None) -> DataFrame:
    """``lines``, about ``count`` of them, hash-partitioned by ``keys`` with at most ``most`` (``LINES_PER_TASK``) to a task.

    Few or uncounted lines get the session's number of partitions, which adaptive execution may merge.
    """
    spark = lines.sparkSession
    parts = -(-(count or 0) // (most or LINES_PER_TASK))
    if parts <= min(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))):
        return lines.repartition(*keys)
    return lines.repartition(parts, *keys)


def unique_items(data: RetailData) -> DataFrame:
    """Order lines with exact repeated rows kept once, hash-partitioned by order_id.

    Lines stored in buckets of order_id are partitioned already.
    """
    lines = data.order_items
    if "order_items" not in data.by_order:
        lines = spread(lines, data.stored_rows("order_items"), "order_id")
    return lines.dropDuplicates()


def lines_of(data: RetailData, orders: DataFrame) -> RetailData:
    """``data`` with only ``orders`` and their lines, for reports on part of the orders.

    The semi-join drops the other lines before anything is computed from them; with few orders
    Spark sends these, or a filter made of them, to the scan of the lines.
    """
    lines = data.order_items.join(orders.select("order_id"), "order_id", "left_semi")
    return data.with_tables(customer_orders=orders, order_items=lines.select(*data.order_items.columns))


def item_values(data: RetailData) -> DataFrame:
    """Unique order lines with their ``net`` and ``gross`` values."""
    return unique_items(data).withColumn("net", net_amount()).withColumn("gross", gross_amount())


def order_totals(data: RetailData) -> DataFrame:
    """One row per order_id that has lines: sums and counts of its line values.

    ``net_total`` skips NULL line values (NULL if all are), ``net_lines`` counts non-NULL ones.
    """
    return item_values(data).groupBy("order_id").agg(
        F.sum("net").alias("net_total"),
        F.count("net").alias("net_lines"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("gross").alias("gross_total"),
    )


def order_sales(data: RetailData) -> DataFrame:
    """Orders that have lines, with their header columns and line totals (inner join)."""
    return data.customer_orders.join(order_totals(data), "order_id", "inner")


# Reference SQL (DuckDB dialect) for the shared sales lines: unique order lines joined to their
# orders, with the exact net value of each line. Report SQL elsewhere starts from this.
SALES_LINES_SQL = """
WITH items AS (SELECT DISTINCT * FROM order_items),
lines AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.order_date, o.store_id, o.staff_id,
         i.item_id, i.product_id, i.quantity, i.list_price, i.discount,
         i.quantity * i.list_price * (1 - i.discount) AS net,
         i.quantity * i.list_price AS gross
  FROM customer_orders o JOIN items i ON o.order_id = i.order_id
)
"""
