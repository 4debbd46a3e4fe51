"""Change jobs: rows derived from a batch of inserted or updated rows and appended to a log.

Each takes the change batch as a DataFrame, so it runs the same from a batch job or from a
streaming ``foreachBatch``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.session import new_output_dir
from shopfloor.sources.store import TableFolder
from shopfloor.sources.tables import RetailData

WELCOME = "Welcome New Customer"
AUDIT_AS_OF = dt.datetime(2021, 8, 2)


def log_new_customers(inserted: DataFrame) -> DataFrame:
    """One welcome row per inserted customer."""
    return inserted.select("customer_id", F.lit(WELCOME).alias("action"))


def wall_clock(moment: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal of ``moment``'s wall-clock time, whatever the session zone."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def audit_new_orders(inserted: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """One audit row per inserted order, stamped with ``as_of`` (default: the current time)."""
    stamp = wall_clock(as_of) if as_of is not None else F.localtimestamp()
    return inserted.select(
        "order_id",
        "customer_id",
        "store_id",
        "staff_id",
        "order_date",
        stamp.alias("audit_timestamp"),
    )


def price_changes(before: DataFrame, after: DataFrame, actor: str) -> DataFrame:
    """Products whose price really changed between two images: old, new and who changed it.

    A change to or from NULL is not logged (``!=`` is NULL there), nor is an unchanged price.
    """
    b = before.select("product_id", F.col("list_price").alias("old_price"))
    a = after.select("product_id", F.col("list_price").alias("new_price"))
    return (
        b.join(a, "product_id", "inner")
        .where(F.col("old_price") != F.col("new_price"))
        .select("product_id", "old_price", "new_price", F.lit(actor).alias("changed_by"))
    )


def run_log_new_customers(spark, folder: str) -> DataFrame:
    """Log every customer of ``folder`` as newly inserted; returns the log as written."""
    target = TableFolder(spark, new_output_dir(spark, "customer_log"))
    target.append("customer_log", log_new_customers(RetailData.from_folder(spark, folder).customers))
    return target.read("customer_log")


def run_audit_new_orders(spark, folder: str) -> DataFrame:
    """Audit every order of ``folder`` as newly inserted; returns the trail, newest first."""
    target = TableFolder(spark, new_output_dir(spark, "order_audit"))
    orders = RetailData.from_folder(spark, folder).customer_orders
    target.append("order_audit", audit_new_orders(orders, AUDIT_AS_OF))
    return target.read("order_audit").orderBy(F.col("audit_timestamp").desc(), "order_id")
