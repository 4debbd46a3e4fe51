"""Reports on requests for stock: what was asked for over time, and who gets what there is.

Both follow an order within each store and product. The order is kept by distributed running totals,
so a product that everyone asks for does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.running import running_totals
from shopfloor.plans.lines import spread
from shopfloor.sources.tables import RetailData, at_folder

PAIR = ["store_id", "product_id"]
#: A task holds its order lines twice and, beside them, all their pairs, of which there may be several to a line.
PAIRED_LINES_PER_TASK = 250_000


def restock_running_totals(data: RetailData) -> DataFrame:
    """Every past restock request with the quantity its store and product asked for so far.

    Requests count by date, then request_id. NULL quantities add nothing, negative ones lower the
    total.
    """
    order = [F.col("requested_on"), F.col("request_id")]
    return running_totals(data.restock_history, PAIR, order, "quantity").select(
        "request_id",
        *PAIR,
        "requested_on",
        "quantity",
        (F.col("prior_sum") + F.coalesce("quantity", F.lit(0))).cast("bigint").alias("running_quantity"),
    )


def allocate_stock(data: RetailData) -> DataFrame:
    """Share each store's stock among order requests, lowest request_id first.

    A request gets what it asks for or, if less is left, what is left; the rest is back-ordered.
    Missing, NULL and negative quantities count as none, in stock as in requests.
    """
    asked = data.order_requests.select(
        "request_id", *PAIR, F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0)).alias("requested")
    )
    stock = data.stocks.groupBy(*PAIR).agg(F.max("quantity").alias("_stock"))
    left = F.greatest(F.coalesce("_stock", F.lit(0)), F.lit(0)) - F.col("prior_sum")
    allocated = F.greatest(F.least(F.col("requested"), left), F.lit(0)).cast("int")
    return (
        running_totals(asked, PAIR, "request_id", "requested")
        .join(stock, PAIR, "left")
        .select("request_id", *PAIR, "requested", allocated.alias("allocated"))
        .withColumn("backordered", F.col("requested") - F.col("allocated"))
    )


def products_bought_together(data: RetailData) -> DataFrame:
    """Pairs of products that share an order: in how many, and how far above chance (lift).

    Baskets are hash-partitioned by ``order_id`` once, for pairing and for counting, into parts
    of bounded size. Lines that name no order form one basket, which counts for its products but makes
    no pairs.
    """
    lines = data.order_items.where(F.col("product_id").isNotNull()).select("order_id", "product_id")
    ordered = lines.where(F.col("order_id").isNotNull())
    baskets = spread(ordered.distinct(), data.stored_rows("order_items"), "order_id", most=PAIRED_LINES_PER_TASK)
    other = baskets.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        baskets.withColumnRenamed("product_id", "product_a")
        .join(other, "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    unordered = lines.where(F.col("order_id").isNull()).distinct()
    holding = baskets.unionByName(unordered).groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    orders = lines.agg(F.count_distinct("order_id")).scalar()
    return (
        pairs.join(holding.select(F.col("product_id").alias("product_a"), F.col("n").alias("_a")), "product_a")
        .join(holding.select(F.col("product_id").alias("product_b"), F.col("n").alias("_b")), "product_b")
        .select(
            "product_a",
            "product_b",
            "orders_together",
            (F.col("orders_together").cast("double") * orders / (F.col("_a").cast("double") * F.col("_b"))).alias("lift"),
        )
    )


run_restock_running_totals = at_folder(restock_running_totals)
run_allocate_stock = at_folder(allocate_stock)
run_products_bought_together = at_folder(products_bought_together)

# Reference SQL (DuckDB dialect) of the reports above.
RESTOCK_RUNNING_TOTALS_SQL = """
SELECT request_id, store_id, product_id, requested_on, quantity,
       CAST(COALESCE(SUM(quantity) OVER (PARTITION BY store_id, product_id
         ORDER BY requested_on, request_id ROWS UNBOUNDED PRECEDING), 0) AS BIGINT) AS running_quantity
FROM restock_history
"""

ALLOCATE_STOCK_SQL = """
WITH asked AS (
  SELECT request_id, store_id, product_id, GREATEST(COALESCE(quantity, 0), 0) AS requested
  FROM order_requests),
running AS (
  SELECT *, SUM(requested) OVER (PARTITION BY store_id, product_id ORDER BY request_id
    ROWS UNBOUNDED PRECEDING) - requested AS before FROM asked),
stock AS (
  SELECT store_id, product_id, GREATEST(COALESCE(MAX(quantity), 0), 0) AS available
  FROM stocks GROUP BY ALL),
served AS (
  SELECT r.*, CAST(GREATEST(LEAST(requested, COALESCE(available, 0) - before), 0) AS INT) AS allocated
  FROM running r LEFT JOIN stock s ON r.store_id = s.store_id AND r.product_id = s.product_id)
SELECT request_id, store_id, product_id, requested, allocated, requested - allocated AS backordered
FROM served
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL),
holding AS (SELECT product_id, COUNT(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_together,
       orders_together::DOUBLE * (SELECT COUNT(DISTINCT order_id) FROM baskets)
         / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN holding a ON product_a = a.product_id JOIN holding b ON product_b = b.product_id
"""
