"""The day's requests, applied in one run that publishes a complete set of tables.

Restock, order and discontinue requests apply in turn, each batch to the tables that the one before
left. The day's tables are written to a folder of their own. A row in the table ``published`` makes
them current, and is written only when all of them are complete: readers see either the old set or the
new one, and a run that fails is simply repeated.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.jobs.catalogue import PENDING_STATUS, discontinue
from shopfloor.jobs.intake import AS_OF, judge_requests
from shopfloor.jobs.stock import PAIR, restock_outcomes
from shopfloor.session import new_output_dir
from shopfloor.sources.schemas import RETAIL_TABLES
from shopfloor.sources.store import TableFolder
from shopfloor.sources.tables import RetailData

#: Tables that a day's requests change; the others are carried over.
CHANGED = ("products", "stocks", "customer_orders", "order_items")
CARRIED = tuple(name for name in (*RETAIL_TABLES, "restock_history") if name not in CHANGED)

_PUBLISHED = "published_at timestamp, folder string"


def apply_requests(data: RetailData, target: TableFolder, as_of: dt.date = AS_OF) -> None:
    """Write the tables after the day's requests, an outcome for every request and audit rows.

    - ``restock_requests`` add to existing stock rows (``restock_outcomes``).
    - ``order_requests`` become pending orders of one line each and lower the stock
      (``intake_outcomes``, ``order_audit``); order ids follow the largest in orders and lines.
    - ``discontinue_requests`` delete products with their stock and repoint pending lines, those of
      today's orders included (``discontinue_messages``).

    An unknown (NULL) quantity leaves the stock row unknown.
    """
    restocked, stocks = restock_outcomes(data)
    target.replace("restock_outcomes", restocked)
    data = data.with_tables(stocks=stocks)

    taken = data.customer_orders.select("order_id").union(data.order_items.select("order_id"))
    intake = judge_requests(data, as_of, taken)
    target.replace("intake_outcomes", intake.outcomes)
    target.append("order_audit", intake.audit_rows())
    data = data.with_tables(
        stocks=intake.new_stocks,
        customer_orders=data.customer_orders.unionByName(intake.new_orders),
        order_items=data.order_items.unionByName(intake.new_lines),
    )
    target.replace("customer_orders", data.customer_orders)

    result = discontinue(data)
    target.replace("discontinue_messages", result.messages)
    target.replace("products", result.products)
    target.replace("stocks", result.stocks)
    target.replace("order_items", result.order_items)


def stock_on_hand(data: RetailData) -> DataFrame:
    """Per stock row its quantity and ``pending_quantity``, the units in the store's pending orders.

    Repeated lines count once and unknown quantities not at all.
    """
    pending = data.customer_orders.where(F.col("order_status") == PENDING_STATUS).select("order_id", "store_id")
    units = (
        data.order_items.join(pending, "order_id")
        .dropDuplicates()
        .groupBy(*PAIR)
        .agg(F.sum("quantity").alias("_units"))
    )
    return data.stocks.join(units, PAIR, "left").select(
        *PAIR, "quantity", F.coalesce("_units", F.lit(0)).cast("bigint").alias("pending_quantity")
    )


def publish_day(data: RetailData, root: str, as_of: dt.date = AS_OF) -> RetailData:
    """Apply the day's requests and make the resulting tables the current set below ``root``."""
    spark = data.spark
    day = TableFolder(spark, f"{root.rstrip('/')}/day-{as_of:%Y%m%d}-{uuid.uuid4().hex[:12]}")
    apply_requests(data, day, as_of)
    for name in CARRIED:
        day.replace(name, data[name])
    row = spark.range(1).select(F.current_timestamp().alias("published_at"), F.lit(day.root).alias("folder"))
    TableFolder(spark, root).append("published", row.coalesce(1))
    return RetailData.from_folder(spark, day.root)


def current_tables(spark: SparkSession, root: str) -> RetailData:
    """The set of tables below ``root`` that was published last."""
    log = spark.read.schema(_PUBLISHED).parquet(TableFolder(spark, root).path("published"))
    return RetailData.from_folder(spark, log.agg(F.max_by("folder", "published_at")).first()[0])


def run_daily_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the tables after the requests in ``folder``; stock and pending units as written."""
    return stock_on_hand(publish_day(RetailData.from_folder(spark, folder), new_output_dir(spark, "daily_requests")))
