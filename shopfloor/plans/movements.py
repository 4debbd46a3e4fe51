"""Stock over time and between stores: a daily ledger, and transfers that fill requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.plans.lines import unique_items
from shopfloor.sources.tables import RetailData, at_folder

PAIR = ["store_id", "product_id"]


def stock_ledger(data: RetailData) -> DataFrame:
    """Per stock row and day with a movement: units in, units out and the quantity at the day's end.

    Past restock requests come in and order lines go out. Today's stock is known, so earlier days are
    worked out backwards from it. Movements are summed per day first; a store's product then has one
    row per day, however often it is sold.
    """
    lines = unique_items(data).join(data.customer_orders.select("order_id", "store_id", "order_date"), "order_id")
    moved = [
        (data.restock_history, "requested_on", F.col("quantity"), F.lit(0)),
        (lines, "order_date", F.lit(0), F.col("quantity")),
    ]
    days = None
    for rows, day, units_in, units_out in moved:
        part = rows.where("quantity is not null").groupBy(*PAIR, F.col(day).alias("day")).agg(F.sum(units_in).alias("units_in"), F.sum(units_out).alias("units_out"))
        days = part if days is None else days.unionByName(part)
    days = days.groupBy(*PAIR, "day").agg(F.sum("units_in").cast("bigint").alias("units_in"), F.sum("units_out").cast("bigint").alias("units_out"))
    later = Window.partitionBy(*PAIR).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    change = F.coalesce(F.sum(F.col("units_in") - F.col("units_out")).over(later), F.lit(0))
    return days.join(data.stocks.where("quantity is not null"), PAIR).select(*PAIR, "day", "units_in", "units_out", (F.col("quantity") - change).cast("bigint").alias("closing_quantity"))


def _stretches(rows: DataFrame, units: Column, prefix: str) -> DataFrame:
    """Stores with ``units``, each with its stretch of a line on which a product's units lie in store order."""
    until = F.sum("units").over(Window.partitionBy("product_id").orderBy("store_id").rowsBetween(Window.unboundedPreceding, 0))
    found = rows.select("product_id", "store_id", units.alias("units")).where("units > 0").withColumn("until", until)
    return found.select("product_id", F.col("store_id").alias(f"{prefix}_store_id"), (F.col("until") - F.col("units")).alias(f"{prefix}_start"), F.col("until").alias(f"{prefix}_until"))


def plan_stock_transfers(data: RetailData) -> DataFrame:
    """Which store sends how many units of a product to which other store, so that requests are served.

    Spare units and lacking units of a product are each laid end to end in store order. A pair of stores
    moves as many units as their stretches overlap. Negative and unknown quantities count as 0.
    """
    def known(rows: DataFrame, name: str) -> DataFrame:
        amount = F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0)).cast("bigint")
        return rows.join(data.stores.select("store_id"), "store_id", "left_semi").groupBy(*PAIR).agg(F.sum(amount).alias(name))

    both = known(data.stocks, "available").join(known(data.order_requests, "requested"), PAIR, "full")
    left = F.coalesce("available", F.lit(0)) - F.coalesce("requested", F.lit(0))
    giving, taking = _stretches(both, left, "from"), _stretches(both, -left, "to")
    units = F.least("from_until", "to_until") - F.greatest("from_start", "to_start")
    return giving.join(taking, "product_id").select("product_id", "from_store_id", "to_store_id", units.alias("quantity")).where("quantity > 0")


run_stock_ledger = at_folder(stock_ledger)
run_plan_stock_transfers = at_folder(plan_stock_transfers)


# Reference SQL (DuckDB dialect).
STOCK_LEDGER_SQL = """
WITH moves AS (
  SELECT store_id, product_id, requested_on AS day, quantity AS units_in, 0 AS units_out FROM restock_history WHERE quantity IS NOT NULL
  UNION ALL
  SELECT o.store_id, i.product_id, o.order_date, 0, i.quantity
  FROM (SELECT DISTINCT * FROM order_items) i JOIN customer_orders o ON o.order_id = i.order_id WHERE i.quantity IS NOT NULL
), days AS (SELECT store_id, product_id, day, SUM(units_in) AS units_in, SUM(units_out) AS units_out FROM moves GROUP BY ALL)
SELECT d.store_id, d.product_id, d.day, d.units_in, d.units_out,
       s.quantity - COALESCE((SELECT SUM(l.units_in - l.units_out) FROM days l
                              WHERE l.store_id = d.store_id AND l.product_id = d.product_id AND l.day > d.day), 0) AS closing_quantity
FROM days d JOIN stocks s ON s.store_id = d.store_id AND s.product_id = d.product_id WHERE s.quantity IS NOT NULL
"""
