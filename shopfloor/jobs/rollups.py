"""Sales dashboard figures that are kept up to date instead of being summed anew.

The table ``dashboard_changes`` holds what every batch of changed orders adds to the totals per month,
staff member and product. A batch looks at the changed orders alone: their old lines are taken off and
their new ones put on. The dashboard then adds up changes, not order lines, and equals a full run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.expressions import joined_name_lenient, money18, month_label
from shopfloor.plans.lines import item_values, lines_of
from shopfloor.session import new_output_dir
from shopfloor.sources.store import TableFolder, stored
from shopfloor.sources.tables import RetailData

COMPLETED = 4
MEASURES = ("orders", "lines", "units", "counted", "net", "valued")
_CHANGES = "section string, label string, id bigint, orders bigint, lines bigint, units bigint, counted bigint, net decimal(38,4), valued bigint"


def totals(data: RetailData, sign: int = 1) -> DataFrame:
    """What the completed orders of ``data`` add to the totals, times ``sign``.

    One row per month (``label``), staff member and product (``id``): orders, lines, units and the lines
    that have a quantity, net value and the lines that have one. The last of each pair tells a sum of 0
    from one of unknown values only.
    """
    done = data.customer_orders.where(F.col("order_status") == COMPLETED).select("order_id", "order_date", "staff_id")
    sold = stored(
        item_values(data)
        .groupBy("order_id", "product_id")
        .agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"), F.count("quantity").alias("counted"), F.sum("net").alias("net"), F.count("net").alias("valued"))
        .join(done, "order_id")
        # An order counts once per month and staff member, with the first of its products.
        .withColumn("orders", (F.row_number().over(Window.partitionBy("order_id", "order_date", "staff_id").orderBy("product_id")) == 1).cast("int")),
        "dashboard_lines",
    )

    def part(section: str, rows: DataFrame, label: Column, number: Column) -> DataFrame:
        sums = [(F.coalesce(F.sum(m), F.lit(0)) * sign).alias(m) for m in MEASURES]
        return rows.groupBy(F.lit(section).alias("section"), label.cast("string").alias("label"), number.cast("bigint").alias("id")).agg(*sums)

    none = F.lit(None)
    months = part("months", sold, month_label("order_date"), none)
    staff = part("staff", sold, none, F.col("staff_id"))
    products = part("products", sold.withColumn("orders", F.lit(1)), none, F.col("product_id"))
    return months.unionByName(staff).unionByName(products)


def start_dashboard(data: RetailData, target: TableFolder) -> None:
    """Sum up all orders of ``data`` once, as the first batch."""
    _append(totals(data), target)


def update_dashboard(before: RetailData, after: RetailData, changed: DataFrame, target: TableFolder) -> None:
    """Account for a batch of changes to orders or lines.

    ``before`` and ``after`` hold the tables on either side of the batch, and ``changed`` the ``order_id`` of
    every order that it added, deleted or altered, or whose lines it did. Naming more orders than
    necessary does no harm.
    """
    ids = stored(changed.select("order_id").distinct(), "changed_orders")

    def of(data: RetailData) -> RetailData:
        return lines_of(data, data.customer_orders.join(ids, "order_id", "left_semi"))

    _append(totals(of(before), -1).unionByName(totals(of(after))), target)


def _append(rows: DataFrame, target: TableFolder) -> None:
    sums = [F.sum(m).alias(m) for m in MEASURES]
    columns = [part.strip().split(" ") for part in _CHANGES.split(", ")]
    changes = rows.groupBy("section", "label", "id").agg(*sums).where(" or ".join(f"{m} <> 0" for m in MEASURES))
    target.append("dashboard_changes", changes.select(*(F.col(name).cast(kind) for name, kind in columns)))


def current_dashboard(data: RetailData, target: TableFolder) -> DataFrame:
    """The sales dashboard from the totals below ``target``; names come from ``data``."""
    changes = target.spark.read.schema(_CHANGES).parquet(target.path("dashboard_changes"))
    now = changes.groupBy("section", "label", "id").agg(*(F.sum(m).alias(m) for m in MEASURES)).where("lines > 0")
    net, units = F.when(F.col("valued") > 0, F.col("net")), F.when(F.col("counted") > 0, F.col("units"))

    def section(name: str, rows: DataFrame, label: Column, first: Column, second: Column) -> DataFrame:
        return rows.select(F.lit(name).alias("Section"), label.alias("Info1"), money18(first).alias("Info2"), money18(second).alias("Info3"))

    months = section("Monthly Trends", now.where("section = 'months'"), F.col("label"), net, F.lit(None))
    people = now.where("section = 'staff'").join(data.staffs, F.col("id") == F.col("staff_id"))
    staff = section("Staff Performance", people, joined_name_lenient(), F.col("orders"), net)
    sold = now.where("section = 'products'").select(F.col("id").alias("product_id"), units.alias("units"), net.alias("net"))
    categories = (
        sold.join(data.products.select("product_id", "category_id"), "product_id")
        .join(data.categories, "category_id")
        .groupBy("category_name")
        .agg(F.sum("units").alias("units"), F.sum("net").alias("net"))
    )
    return months.unionByName(staff).unionByName(section("Category Analysis", categories, F.col("category_name"), F.col("units"), F.col("net")))


def run_sales_dashboard_updates(spark, folder: str, since: dt.date = dt.date(2021, 1, 1)) -> DataFrame:
    """The dashboard after orders since a day arrive as a batch on top of all earlier ones."""
    data = RetailData.from_folder(spark, folder)
    target = TableFolder(spark, new_output_dir(spark, "dashboard"))
    new = F.col("order_date") >= F.lit(since)
    earlier = data.with_tables(customer_orders=data.customer_orders.where(~new))
    start_dashboard(earlier, target)
    update_dashboard(earlier, data, data.customer_orders.where(new), target)
    return current_dashboard(data, target)
