"""Catalogue maintenance: discontinue products, guarded category deletes, logged price changes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.jobs.changes import price_changes
from shopfloor.operators.mutations import Mutation, delete_matching, update_join, update_where
from shopfloor.session import new_output_dir
from shopfloor.sources.store import TableFolder, stored
from shopfloor.sources.tables import RetailData

# Messages of product discontinuation, one per outcome.
NOT_FOUND = "Product not found."
REPLACEMENT_NOT_FOUND = "Replacement product not found."
REPLACED = "Product replaced in pending orders. Product discontinued and inventory cleared."
PENDING_NO_REPLACEMENT = (
    "Pending orders exist. No replacement provided. Product discontinued and inventory cleared."
)
NO_PENDING = "No pending orders. Product discontinued and inventory cleared."

PENDING_STATUS = 1
LINE = ["order_id", "item_id", "product_id"]


@dataclass
class Discontinuation:
    """Messages, the tables after the batch, and the lines that got another product."""

    messages: DataFrame
    products: DataFrame
    stocks: DataFrame
    order_items: DataFrame
    repointed: DataFrame


def discontinue(data: RetailData) -> Discontinuation:
    """Judge discontinue requests against the tables before the batch and build the new tables.

    A product's lines in pending (status 1) orders are repointed to its replacement, with their prices
    kept. Of several requests for a product, the lowest request_id with a replacement that exists
    decides which. A replacement may itself be discontinued by the same batch.
    """
    req = data.discontinue_requests
    product_ids = data.products.select("product_id").distinct()
    pending_orders = data.customer_orders.where(F.col("order_status") == PENDING_STATUS).select("order_id")
    # The few lines that can change are written first: joins with them then know their size, and
    # need not shuffle the order lines.
    held = stored(
        data.order_items.select(*LINE)
        .join(req.select("product_id").distinct(), "product_id", "left_semi")
        .join(pending_orders, "order_id", "left_semi")
        .select(*LINE)
        .distinct(),
        "held_lines",
    )
    pending = held.select("product_id", F.lit(True).alias("_pending")).distinct()
    judged = (
        req.join(product_ids.withColumn("_known", F.lit(True)), "product_id", "left")
        .join(pending, "product_id", "left")
        .join(
            product_ids.select(
                F.col("product_id").alias("replacement_product_id"),
                F.lit(True).alias("_repl_known"),
            ),
            "replacement_product_id",
            "left",
        )
    )
    has_pending = F.col("_pending").isNotNull()
    has_repl = F.col("replacement_product_id").isNotNull()
    message = (
        F.when(F.col("_known").isNull(), NOT_FOUND)
        .when(has_pending & has_repl & F.col("_repl_known").isNull(), REPLACEMENT_NOT_FOUND)
        .when(has_pending & has_repl, REPLACED)
        .when(has_pending, PENDING_NO_REPLACEMENT)
        .otherwise(NO_PENDING)
    )
    judged = stored(judged.select(*req.columns, message.alias("message")), "discontinue_judged")
    dropped = judged.where(~F.col("message").isin(NOT_FOUND, REPLACEMENT_NOT_FOUND)).select("product_id").distinct()
    replacement = (
        judged.where(F.col("message") == REPLACED)
        .groupBy("product_id")
        .agg(F.min_by("replacement_product_id", "request_id").alias("_new_product"))
    )
    repointed = stored(held.join(replacement, "product_id"), "repointed_lines")
    new_items = update_join(data.order_items, repointed, LINE, {"product_id": F.col("_new_product")}).table
    new_products = delete_matching(data.products, dropped, ["product_id"]).table
    new_stocks = delete_matching(data.stocks, dropped, ["product_id"]).table
    return Discontinuation(judged.select("request_id", "message"), new_products, new_stocks, new_items, repointed)


def discontinue_products(data: RetailData, target: TableFolder) -> DataFrame:
    """Write products, stocks and order lines after the discontinuations; one message each."""
    result = discontinue(data)
    target.replace("discontinue_messages", result.messages)
    target.replace("products", result.products)
    target.replace("stocks", result.stocks)
    target.replace("order_items", result.order_items)
    return target.spark.read.parquet(target.path("discontinue_messages"))


class CategoryInUseError(RuntimeError):
    """Categories requested for deletion still hold products; nothing was deleted."""

    def __init__(self, in_use: list[int]):
        self.in_use = in_use
        super().__init__(f"categories still have products: {', '.join(map(str, in_use))}")


def category_delete_check(data: RetailData, to_delete: tuple[int, ...]) -> DataFrame:
    """Per requested category id: products holding it, and whether the whole set may go."""
    ids = data.spark.createDataFrame([(int(i),) for i in to_delete], "category_id bigint")
    counts = (
        data.products.where(F.col("category_id").isin(list(to_delete)))
        .groupBy("category_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    per_id = ids.join(counts, "category_id", "left").select(
        "category_id", F.coalesce("_n", F.lit(0)).cast("bigint").alias("product_count")
    )
    deleted = per_id.agg(F.coalesce(F.min(F.col("product_count") == 0), F.lit(True))).scalar()
    return per_id.withColumn("deleted", deleted)


def guard_category_delete(
    data: RetailData, target: TableFolder, to_delete: tuple[int, ...] = (6, 7)
) -> DataFrame:
    """Delete the categories only if none still has products; otherwise refuse the whole set."""
    target.replace("category_delete_check", category_delete_check(data, to_delete))
    check = target.spark.read.parquet(target.path("category_delete_check"))
    in_use = [r["category_id"] for r in check.where(F.col("product_count") > 0).collect()]
    if in_use:
        raise CategoryInUseError(sorted(in_use))
    target.replace(
        "categories", data.categories.where(~F.col("category_id").isin(list(to_delete)))
    )
    return check


def raise_prices(products: DataFrame, category_id: int = 1, amount: str = "50.00") -> Mutation:
    """Raise list_price by ``amount`` for one category; NULL prices stay NULL."""
    return update_where(
        products,
        F.col("category_id") == category_id,
        {"list_price": (F.col("list_price") + F.lit(amount).cast("decimal(10,2)")).cast("decimal(10,2)")},
    )


def track_price_changes(
    data: RetailData,
    target: TableFolder,
    category_id: int = 1,
    amount: str = "50.00",
    actor: str = "price_admin",
) -> DataFrame:
    """Raise prices, write the updated products, and append real changes to the price history."""
    change = raise_prices(data.products, category_id, amount)
    log = price_changes(change.before, change.after, actor)
    target.replace("products", change.table)
    target.append("price_history", log)
    return target.read("price_history")


def run_discontinue_products(spark, folder: str) -> DataFrame:
    target = TableFolder(spark, new_output_dir(spark, "discontinue"))
    return discontinue_products(RetailData.from_folder(spark, folder), target)


def run_guard_category_delete(spark, folder: str) -> DataFrame:
    """Guarded delete of categories 6 and 7; a refused set still reports its check rows."""
    target = TableFolder(spark, new_output_dir(spark, "category_delete"))
    try:
        return guard_category_delete(RetailData.from_folder(spark, folder), target)
    except CategoryInUseError:
        return spark.read.parquet(target.path("category_delete_check"))


def run_track_price_changes(spark, folder: str) -> DataFrame:
    target = TableFolder(spark, new_output_dir(spark, "price_changes"))
    return track_price_changes(RetailData.from_folder(spark, folder), target)
