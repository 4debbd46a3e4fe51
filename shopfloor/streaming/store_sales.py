"""Daily sales per store from two streams, orders and order lines, in whatever order they arrive.

A line may come long before its order or long after it, so neither stream can forget what it has seen.
Arrivals are kept in tables, in folders per range of orders, and not in stream state. A batch reads only
the ranges that it holds orders or lines of, and adds what they newly bring to a ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopfloor.functions.expressions import net_amount
from shopfloor.session import new_output_dir
from shopfloor.sources.schemas import SCHEMAS
from shopfloor.sources.store import TableFolder
from shopfloor.streaming.jobs import file_stream, single_file_source, start

DAY = ["store_id", "order_date"]
ORDER = ["order_id", *DAY]
LINE = SCHEMAS["order_items"].fieldNames()
#: Arrivals are kept in folders of so many orders each.
RANGE_ORDERS = 10_000_000
_LEDGER = "store_id bigint, order_date date, order_count bigint, units bigint, revenue decimal(38,4)"


def start_store_sales(
    spark: SparkSession,
    orders: str,
    lines: str,
    target: TableFolder,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the table ``store_sales`` below ``target`` up to date from the files in ``orders`` and ``lines``.

    Both are read by one query with one checkpoint, so a restart resumes both where they stopped. Each
    batch writes its arrivals and its part of the ledger under its number. A batch that is repeated
    after a restart replaces what it wrote before, so nothing is lost or counted twice.
    """
    heads = file_stream(spark, "customer_orders", orders, files_per_batch).select(*ORDER, F.lit(True).alias("is_order"))
    items = file_stream(spark, "order_items", lines, files_per_batch).withColumn("is_order", F.lit(False))
    arriving = heads.unionByName(items, allowMissingColumns=True)

    def record(batch: DataFrame, batch_id: int) -> None:
        in_range = F.col("order_id") - F.pmod("order_id", F.lit(RANGE_ORDERS))
        rows = batch.withColumn("order_range", in_range).withColumn("batch_id", F.lit(batch_id))
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("order_range", "batch_id").parquet(target.folder("arrivals"))
        new = _new_sales(spark, target, rows.schema, batch_id)
        new.write.mode("overwrite").parquet(target.folder(f"sales_ledger/batch_id={batch_id}"))
        target.replace("store_sales", store_sales(spark, target))

    return start(arriving.writeStream.foreachBatch(record).option("checkpointLocation", checkpoint), available_now)


def _new_sales(spark: SparkSession, target: TableFolder, columns: T.StructType, batch_id: int) -> DataFrame:
    """What batch ``batch_id`` adds to each store's days.

    A line counts from the batch in which both it and its order have arrived, an order from that of its
    first such line. Copies of a line count from the first copy.
    """
    arrivals = spark.read.schema(columns).parquet(target.folder("arrivals")).where(F.col("batch_id") <= batch_id)
    current = arrivals.where(F.col("batch_id") == batch_id)
    ranges = [r[0] for r in current.select("order_range").distinct().collect()]
    touched = arrivals.where(F.col("order_range").isin(ranges)).join(current.select("order_id").distinct(), "order_id", "left_semi")
    heads = touched.where("is_order").groupBy(*ORDER).agg(F.min("batch_id").alias("order_since"))
    items = touched.where("not is_order").groupBy(*LINE).agg(F.min("batch_id").alias("line_since"))
    both = items.join(heads, "order_id").withColumn("since", F.greatest("order_since", "line_since"))
    is_new = F.col("since") == batch_id
    per_order = both.groupBy(*ORDER).agg(
        F.min("since").alias("since"),
        F.sum(F.when(is_new, F.col("quantity"))).alias("units"),
        F.sum(F.when(is_new, net_amount())).alias("revenue"),
    )
    return per_order.groupBy(*DAY).agg(F.count_if(is_new).alias("order_count"), F.sum("units").alias("units"), F.sum("revenue").cast("decimal(38,4)").alias("revenue"))


def store_sales(spark: SparkSession, target: TableFolder) -> DataFrame:
    """Each store's sales per day after every recorded batch."""
    ledger = spark.read.schema(_LEDGER).parquet(target.folder("sales_ledger"))
    return ledger.groupBy(*DAY).agg(
        F.sum("order_count").alias("order_count"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
        F.round(F.coalesce(F.sum("revenue"), F.lit(0)), 2).cast("decimal(18,2)").alias("revenue"),
    )


def run_stream_store_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the orders and lines of ``folder`` into daily store sales until all are read."""
    out = new_output_dir(spark, "store_sales_stream")
    target = TableFolder(spark, out)
    sources = (single_file_source(folder, name) for name in ("customer_orders", "order_items"))
    start_store_sales(spark, *sources, target, f"{out}/_checkpoint").awaitTermination()
    return target.read("store_sales")


# Reference SQL (DuckDB dialect).
STORE_SALES_SQL = """
SELECT o.store_id, o.order_date, COUNT(DISTINCT o.order_id) AS order_count, COALESCE(SUM(i.quantity), 0)::BIGINT AS units,
       ROUND(COALESCE(SUM(i.quantity * i.list_price * (1 - i.discount)), 0), 2)::DECIMAL(18, 2) AS revenue
FROM (SELECT DISTINCT * FROM order_items) i JOIN customer_orders o ON o.order_id = i.order_id GROUP BY ALL
"""
