"""Order intake: turn a batch of order requests into pending orders, lines and lower stock.

Every request is judged against the tables as they stood before the batch. A request fails with
50001 when its store has no active staff, 50002 when the product is unknown or has no price,
and 50003 when the store holds no stock row for the product; otherwise it is accepted. Accepted
requests get consecutive new order ids in request_id order, the store's lowest active staff
member, and the product's current price.

Everything is computed from unchanged inputs first; writes happen only after validation, to a
folder other than the one read.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.jobs.changes import audit_new_orders, wall_clock
from shopfloor.operators.mutations import assign_identity
from shopfloor.session import new_output_dir
from shopfloor.sources.schemas import SCHEMAS
from shopfloor.sources.store import TableFolder, stored
from shopfloor.sources.tables import RetailData

AS_OF = dt.date(2021, 8, 2)

# Failure codes of order intake, in the order they are checked.
NO_ACTIVE_STAFF = 50001
NO_PRICE = 50002
NO_STOCK_ROW = 50003


class StockGuardError(RuntimeError):
    """A batch would leave stock rows negative; nothing was written."""

    def __init__(self, table: str, rows: int):
        self.table = table
        self.rows = rows
        super().__init__(f"batch rejected: {rows} stock rows would be negative, listed in {table}")


@dataclass
class Intake:
    """The outcome of judging a batch, and the rows it would add or change."""

    outcomes: DataFrame
    new_orders: DataFrame
    new_lines: DataFrame
    new_stocks: DataFrame
    as_of: dt.date

    def audit_rows(self) -> DataFrame:
        return audit_new_orders(self.new_orders, dt.datetime.combine(self.as_of, dt.time()))


def judge_requests(data: RetailData, as_of: dt.date = AS_OF, taken_ids: DataFrame | None = None) -> Intake:
    """Judge every order request and build the orders, lines and stock the batch would write.

    New order ids follow the largest in ``taken_ids`` (default: those of the orders).
    """
    staff = (
        data.staffs.where(F.col("active") == 1)
        .groupBy("store_id")
        .agg(F.min("staff_id").alias("staff_id"))
    )
    price = data.products.select("product_id", F.col("list_price").alias("unit_price"))
    stock_rows = data.stocks.select("store_id", "product_id").distinct().withColumn(
        "_stocked", F.lit(True)
    )
    judged = (
        data.order_requests.join(staff, "store_id", "left")
        .join(price, "product_id", "left")
        .join(stock_rows, ["store_id", "product_id"], "left")
    )
    code = (
        F.when(F.col("staff_id").isNull(), NO_ACTIVE_STAFF)
        .when(F.col("unit_price").isNull(), NO_PRICE)
        .when(F.col("_stocked").isNull(), NO_STOCK_ROW)
        .otherwise(0)
    )
    judged = judged.withColumn("outcome_code", code.cast("int"))
    accepted = stored(
        assign_identity(
            judged.where(F.col("outcome_code") == 0).drop("_stocked"),
            data.customer_orders if taken_ids is None else taken_ids,
            "order_id",
            ["request_id"],
        ),
        "accepted_requests",
    )
    outcomes = judged.select("request_id", "outcome_code").join(
        accepted.select("request_id", "order_id", "staff_id", "unit_price"), "request_id", "left"
    )
    orders_schema = SCHEMAS["customer_orders"]
    new_orders = accepted.select(
        "order_id",
        "customer_id",
        F.lit(1).alias("order_status"),
        F.lit(as_of).alias("order_date"),
        F.date_add(F.lit(as_of), 7).alias("required_date"),
        F.lit(None).cast("date").alias("shipped_date"),
        "store_id",
        "staff_id",
    )
    new_orders = new_orders.select(
        *[F.col(f.name).cast(f.dataType) for f in orders_schema.fields]
    )
    new_lines = accepted.select(
        "order_id",
        F.lit(1).alias("item_id"),
        "product_id",
        "quantity",
        F.col("unit_price").alias("list_price"),
        F.lit(0).cast("decimal(4,2)").alias("discount"),
    ).select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS["order_items"].fields])
    new_stocks = lower_stock(
        data.stocks, accepted.select("store_id", "product_id", "quantity")
    )
    return Intake(outcomes, new_orders, new_lines, new_stocks, as_of)


def lower_stock(stocks: DataFrame, taken: DataFrame) -> DataFrame:
    """Subtract the summed quantities of ``taken`` (store_id, product_id, quantity) from stock.

    Pairs are summed before the join, so many requests for one product cost one row each way.
    A NULL quantity among a pair's requests leaves that stock row NULL.
    """
    per_pair = taken.groupBy("store_id", "product_id").agg(
        F.sum("quantity").alias("_taken"),
        F.max(F.col("quantity").isNull()).alias("_unknown"),
    )
    joined = stocks.join(per_pair, ["store_id", "product_id"], "left")
    after = F.when(F.coalesce(F.col("_unknown"), F.lit(False)), F.lit(None)).otherwise(
        F.col("quantity") - F.coalesce(F.col("_taken"), F.lit(0))
    )
    return joined.select("store_id", "product_id", after.cast("int").alias("quantity"))


def list_negative_stock(stocks: DataFrame, target: TableFolder) -> int:
    """Write every stock row below zero to the table ``negative_stock``; return their number."""
    target.replace("negative_stock", stocks.where(F.col("quantity") < 0))
    return target.read("negative_stock").count()


def process_orders(data: RetailData, target: TableFolder, as_of: dt.date = AS_OF) -> DataFrame:
    """Apply a batch of order requests; stock may go negative. Returns one outcome per request.

    Appends accepted orders, their lines and audit rows to ``target`` and writes the lowered
    stock table there. Rejected requests change nothing.
    """
    intake = judge_requests(data, as_of)
    target.append("customer_orders", intake.new_orders)
    target.append("order_items", intake.new_lines)
    target.append("order_audit", intake.audit_rows())
    target.replace("stocks", intake.new_stocks)
    target.replace("intake_outcomes", intake.outcomes)
    return target.spark.read.parquet(target.path("intake_outcomes"))


def order_intake_with_triggers(
    data: RetailData, target: TableFolder, as_of: dt.date = AS_OF
) -> DataFrame:
    """Order intake with the stock guard and order audit applied to the whole batch.

    The batch is accepted only if no stock row, touched or not, would end negative; then the
    orders, lines, audit rows and lowered stock are written. Otherwise nothing is written and
    :class:`StockGuardError` names the table that lists the negative rows. The outcome rows carry
    ``batch_accepted`` and the audit time of accepted requests.
    """
    intake = judge_requests(data, as_of)
    negative = list_negative_stock(intake.new_stocks, target)
    accepted = not negative
    stamp = dt.datetime.combine(as_of, dt.time())
    outcomes = intake.outcomes.select(
        "*",
        F.lit(accepted).alias("batch_accepted"),
        F.when(F.lit(accepted) & (F.col("outcome_code") == 0), wall_clock(stamp))
        .alias("audit_timestamp"),
    )
    target.replace("intake_outcomes", outcomes)
    if not accepted:
        raise StockGuardError(target.path("negative_stock"), negative)
    target.append("customer_orders", intake.new_orders)
    target.append("order_items", intake.new_lines)
    target.append("order_audit", intake.audit_rows())
    target.replace("stocks", intake.new_stocks)
    return target.spark.read.parquet(target.path("intake_outcomes"))


def run_process_orders(spark, folder: str) -> DataFrame:
    """Process the order requests in ``folder``, writing to a fresh output folder."""
    target = TableFolder(spark, new_output_dir(spark, "process_orders"))
    return process_orders(RetailData.from_folder(spark, folder), target)


def run_order_intake_with_triggers(spark, folder: str) -> DataFrame:
    """Guarded order intake over ``folder``; a rejected batch still reports its outcome rows."""
    target = TableFolder(spark, new_output_dir(spark, "order_intake"))
    try:
        return order_intake_with_triggers(RetailData.from_folder(spark, folder), target)
    except StockGuardError:
        return spark.read.parquet(target.path("intake_outcomes"))
