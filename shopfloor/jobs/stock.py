"""Stock maintenance jobs: restock requests, stock consumed by sales, and low-stock top-ups.

Quantities are summed per (store_id, product_id) before they meet the stock table, so a pair
requested or sold very often costs one joined row, and the stock table is rewritten once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.jobs.intake import StockGuardError, list_negative_stock
from shopfloor.operators.running import running_totals
from shopfloor.plans.lines import unique_items
from shopfloor.session import new_output_dir
from shopfloor.sources.store import TableFolder
from shopfloor.sources.tables import RetailData

PAIR = ["store_id", "product_id"]


def restock_outcomes(data: RetailData) -> tuple[DataFrame, DataFrame]:
    """Per restock request: old and new quantity and status; and the restocked stock table.

    Requests for one pair apply in request_id order. A NULL stock or request quantity makes
    that and every later new quantity of the pair NULL. Requests without a stock row fail and
    create no row.
    """
    stocks = data.stocks.select(
        *PAIR, F.col("quantity").alias("_stock"), F.lit(True).alias("_has_row")
    )
    req = data.restock_requests.join(stocks, PAIR, "left")
    has_row = F.col("_has_row")
    # Running totals per pair without a per-pair window: a pair requested very often is spread
    # over several partitions.
    matched = running_totals(
        req.where(has_row.isNotNull()), PAIR, "request_id", "quantity"
    )
    matched = matched.withColumn(
        "old_quantity",
        F.when(F.col("prior_nulls") > 0, F.lit(None))
        .otherwise(F.col("_stock") + F.col("prior_sum"))
        .cast("int"),
    ).withColumn("new_quantity", (F.col("old_quantity") + F.col("quantity")).cast("int"))
    updated = matched.select(
        "request_id", "old_quantity", "new_quantity", F.lit("Updated").alias("status")
    )
    failed = req.where(has_row.isNull()).select(
        "request_id",
        F.lit(None).cast("int").alias("old_quantity"),
        F.lit(None).cast("int").alias("new_quantity"),
        F.lit("Failed").alias("status"),
    )
    added = data.restock_requests.groupBy(*PAIR).agg(
        F.sum("quantity").alias("_added"), F.max(F.col("quantity").isNull()).alias("_unknown")
    )
    new_stocks = data.stocks.join(added, PAIR, "left").select(
        *PAIR,
        F.when(F.coalesce(F.col("_unknown"), F.lit(False)), F.lit(None))
        .otherwise(F.col("quantity") + F.coalesce(F.col("_added"), F.lit(0)))
        .cast("int")
        .alias("quantity"),
    )
    return updated.unionByName(failed), new_stocks


def restock_products(data: RetailData, target: TableFolder) -> DataFrame:
    """Apply restock requests: write the restocked stock table and return one row per request."""
    outcomes, new_stocks = restock_outcomes(data)
    target.replace("stocks", new_stocks)
    target.replace("restock_outcomes", outcomes)
    return target.spark.read.parquet(target.path("restock_outcomes"))


def consumption_report(data: RetailData, lines: DataFrame | None = None) -> DataFrame:
    """Per stock row: quantity before, quantity consumed by the lines, quantity after.

    ``lines`` defaults to every unique order line. A line's store is its order's store; lines
    without an order, product or quantity consume nothing. ``batch_accepted`` is true in every
    row when no quantity_after is negative.
    """
    lines = unique_items(data) if lines is None else lines
    orders = data.customer_orders.select("order_id", "store_id")
    consumed = (
        lines.where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
        .join(orders, "order_id", "inner")
        .groupBy(*PAIR)
        .agg(F.sum("quantity").cast("bigint").alias("_consumed"))
    )
    report = data.stocks.join(consumed, PAIR, "left").select(
        *PAIR,
        F.col("quantity").alias("quantity_before"),
        F.coalesce("_consumed", F.lit(0)).cast("bigint").alias("quantity_consumed"),
    )
    report = report.withColumn(
        "quantity_after", (F.col("quantity_before") - F.col("quantity_consumed")).cast("bigint")
    )
    accepted = report.agg(F.coalesce(F.min(F.col("quantity_after") >= 0), F.lit(True))).scalar()
    return report.withColumn("batch_accepted", accepted)


def consume_stock(data: RetailData, target: TableFolder) -> DataFrame:
    """Lower stock by the lines sold, all or nothing.

    The report is always written. The new stock table is written only when no stock row would
    be negative; otherwise :class:`StockGuardError` names the table that lists them.
    """
    target.replace("consumption_report", consumption_report(data))
    report = target.spark.read.parquet(target.path("consumption_report"))
    after = report.select(*PAIR, F.col("quantity_after").alias("quantity"))
    negative = list_negative_stock(after, target)
    if negative:
        raise StockGuardError(target.path("negative_stock"), negative)
    target.replace("stocks", after.select(*PAIR, F.col("quantity").cast("int")))
    return report


@dataclass
class Replenishment:
    raised: DataFrame
    new_stocks: DataFrame

    def total_updates(self) -> int:
        return int(self.raised.agg(F.coalesce(F.sum("updates"), F.lit(0))).first()[0])


def replenish(stocks: DataFrame, floor: int = 5, step: int = 10) -> Replenishment:
    """Top up every stock row below ``floor`` in steps of ``step`` until it reaches the floor.

    Closed form of the repeated update: ``n = ceil((floor - q) / step)`` additions, new value
    ``q + n * step``. NULL quantities are left alone.
    """
    q = F.col("quantity")
    n = F.ceil((F.lit(floor) - q) / F.lit(step)).cast("int")
    low = q < floor
    raised = stocks.where(low).select(
        *PAIR,
        q.alias("old_quantity"),
        (q + n * step).cast("int").alias("new_quantity"),
        n.alias("updates"),
    )
    new_stocks = stocks.select(
        *PAIR, F.when(low, q + n * step).otherwise(q).cast("int").alias("quantity")
    )
    return Replenishment(raised, new_stocks)


def replenish_low_stock(
    data: RetailData, target: TableFolder, floor: int = 5, step: int = 10
) -> Replenishment:
    """Write the topped-up stock table; the result lists raised rows and counts the updates."""
    result = replenish(data.stocks, floor, step)
    target.replace("stocks", result.new_stocks)
    target.replace("replenished", result.raised)
    raised = target.spark.read.parquet(target.path("replenished"))
    return Replenishment(raised, target.read("stocks"))


def run_restock_products(spark, folder: str) -> DataFrame:
    target = TableFolder(spark, new_output_dir(spark, "restock"))
    return restock_products(RetailData.from_folder(spark, folder), target)


def run_consume_stock(spark, folder: str) -> DataFrame:
    """Consume stock for every order line of ``folder``; a rejected batch returns its report."""
    target = TableFolder(spark, new_output_dir(spark, "consume_stock"))
    try:
        return consume_stock(RetailData.from_folder(spark, folder), target)
    except StockGuardError:
        return spark.read.parquet(target.path("consumption_report"))


def run_replenish_low_stock(spark, folder: str) -> DataFrame:
    target = TableFolder(spark, new_output_dir(spark, "replenish"))
    return replenish_low_stock(RetailData.from_folder(spark, folder), target).raised
