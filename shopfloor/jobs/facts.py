"""A clean sales table, kept month by month, and order lines kept in ranges of orders.

Reports on revenue join orders, lines and products each time. The table ``sales_facts`` holds that
join once, partitioned by month of order. Publishing again compares each month with what was
written before and rewrites only those that a correction, a late order or a new line has changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions.expressions import net_amount
from shopfloor.jobs.catalogue import LINE, discontinue
from shopfloor.operators.mutations import update_join
from shopfloor.plans.lines import unique_items
from shopfloor.session import new_output_dir
from shopfloor.sources.partitioned import PartitionedTable
from shopfloor.sources.schemas import SCHEMAS
from shopfloor.sources.store import TableFolder, stored
from shopfloor.sources.tables import RetailData

ORDERS_PER_RANGE = 10_000_000
MONTH = "order_month"
RANGE = "order_range"

_types = {f.name: f.dataType for name in ("products", "customer_orders", "order_items") for f in SCHEMAS[name].fields}
FACT_COLUMNS = T.StructType(
    [
        T.StructField(name, _types.get(name, T.DecimalType(28, 4)))
        for name in (
            "order_id",
            "item_id",
            "order_date",
            "order_status",
            "customer_id",
            "store_id",
            "staff_id",
            "product_id",
            "brand_id",
            "category_id",
            "quantity",
            "net_amount",
        )
    ]
)


def facts_table(target: TableFolder) -> PartitionedTable:
    """The sales table below ``target``; a month is read alone by filtering on ``order_month``."""
    return PartitionedTable(target, "sales_facts", FACT_COLUMNS, MONTH)


def lines_table(target: TableFolder, name: str = "order_lines") -> PartitionedTable:
    """A table of order lines below ``target``, partitioned by ranges of order ids."""
    return PartitionedTable(target, name, SCHEMAS["order_items"], RANGE)


def with_range(lines: DataFrame) -> DataFrame:
    """``lines`` with the range of orders that each belongs to, named by its first order."""
    first = F.col("order_id") - F.pmod("order_id", F.lit(ORDERS_PER_RANGE))
    return lines.withColumn(RANGE, first.cast("string"))


def sales_facts(data: RetailData) -> DataFrame:
    """One row per unique order line whose order exists, with its order's and product's columns."""
    products = data.products.select("product_id", "brand_id", "category_id")
    facts = unique_items(data).join(data.customer_orders, "order_id").join(products, "product_id", "left")
    facts = facts.withColumn("net_amount", net_amount().cast("decimal(28,4)"))
    month = F.coalesce(F.date_format("order_date", "yyyy-MM"), F.lit("unknown"))
    return facts.select(*FACT_COLUMNS.fieldNames(), month.alias(MONTH))


def lines_without_order(data: RetailData) -> DataFrame:
    """Unique order lines whose order does not exist or is unknown.

    The missing orders are found from ids alone. They are few as a rule, so only their lines are moved.
    """
    ids = data.order_items.select("order_id").distinct()
    missing = stored(ids.join(data.customer_orders, "order_id", "left_anti").select(F.col("order_id").alias("_missing")), "missing_orders")
    lines = data.order_items.join(missing, F.col("order_id").eqNullSafe(F.col("_missing")), "left_semi")
    return unique_items(data.with_tables(order_items=lines))


def publish_sales_facts(data: RetailData, target: TableFolder) -> list[str]:
    """Bring the sales table up to date; returns the months written anew or dropped.

    Lines without an order are set aside in a table of their own, ``lines_without_order``.
    """
    lines_table(target, "lines_without_order").refresh(with_range(lines_without_order(data)))
    return facts_table(target).refresh(sales_facts(data))


def discontinue_in_place(data: RetailData, lines: PartitionedTable, target: TableFolder) -> list[str]:
    """Discontinue products when order lines are kept in ranges of orders, as by :func:`lines_table`.

    Only ranges that hold a line to be repointed are rewritten; their names are returned. Products, stock
    and messages are written to ``target``.
    """
    result = discontinue(data.with_tables(order_items=lines.read().drop(RANGE)))

    def repoint(rows: DataFrame) -> DataFrame:
        return update_join(rows, result.repointed, LINE, {"product_id": F.col("_new_product")}).table

    target.replace("discontinue_messages", result.messages)
    target.replace("products", result.products)
    target.replace("stocks", result.stocks)
    return lines.update(with_range(result.repointed), repoint)


def run_publish_sales_facts(spark, folder: str) -> DataFrame:
    target = TableFolder(spark, new_output_dir(spark, "sales_facts"))
    publish_sales_facts(RetailData.from_folder(spark, folder), target)
    return facts_table(target).read().drop(MONTH)


# Reference SQL (DuckDB dialect) for the published sales table.
SALES_FACTS_SQL = """
SELECT i.order_id, i.item_id, o.order_date, o.order_status, o.customer_id, o.store_id, o.staff_id,
       i.product_id, p.brand_id, p.category_id, i.quantity,
       (i.quantity * i.list_price * (1 - i.discount))::DECIMAL(28,4) AS net_amount
FROM (SELECT DISTINCT * FROM order_items) i
JOIN customer_orders o ON o.order_id = i.order_id
LEFT JOIN products p ON p.product_id = i.product_id
"""
