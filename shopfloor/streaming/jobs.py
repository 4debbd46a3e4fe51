"""Structured Streaming versions of the change jobs.

New rows arrive as parquet files. Each stream keeps its progress in a checkpoint folder, so a
stopped job restarts where it left off: the file source remembers which files it has read, the
file sink commits each batch's files once, and the stock ledger writes each batch under its
batch id, so a replayed batch overwrites its own output instead of counting twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopfloor.jobs.changes import audit_new_orders, log_new_customers
from shopfloor.plans.lines import LINES_PER_TASK, spread
from shopfloor.session import new_output_dir
from shopfloor.sources.schemas import SCHEMAS
from shopfloor.sources.store import TableFolder, stored

PAIR = ["store_id", "product_id"]
LINE_KEY = ["order_id", "item_id"]
#: Lines already seen are kept in folders of so many orders each.
SEEN_RANGE = "order_range"
SEEN_RANGE_ORDERS = 10_000_000


def file_stream(spark: SparkSession, name: str, source: str, files_per_batch: int | None):
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_order_audit(
    spark: SparkSession,
    source: str,
    target: TableFolder,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append an audit row, stamped with the batch's processing time, per arriving order."""
    orders = file_stream(spark, "customer_orders", source, files_per_batch)
    writer = (
        audit_new_orders(orders)
        .writeStream.format("parquet")
        .option("path", target.path("order_audit"))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return start(writer, available_now)


def start_customer_log(
    spark: SparkSession,
    source: str,
    target: TableFolder,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append a welcome row per arriving customer."""
    customers = file_stream(spark, "customers", source, files_per_batch)
    writer = (
        log_new_customers(customers)
        .writeStream.format("parquet")
        .option("path", target.path("customer_log"))
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return start(writer, available_now)


def start_stock_consumption(
    spark: SparkSession,
    source: str,
    orders: DataFrame,
    target: TableFolder,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    stocks: DataFrame | None = None,
) -> StreamingQuery:
    """Record the stock each batch of arriving order lines consumes, per store and product.

    Repeats of a line are consumed once, however far apart they arrive. The keys of lines already seen
    are kept in the table ``seen_lines`` below ``target``, in folders per range of orders, so a batch reads
    only the ranges that it holds and the stream itself carries no state. Each batch's consumption is
    written to ``stock_ledger/batch_id=<id>``. A batch that is repeated after a restart ignores what it
    wrote before and replaces it.

    Readers fold the ledger with :func:`current_stock`. When ``stocks`` (the stored quantities) is given,
    the table ``stocks`` below ``target`` is rewritten after every batch as well.
    """
    lines = file_stream(spark, "order_items", source, files_per_batch)
    heads = orders.select("order_id", "store_id")

    def record(batch: DataFrame, batch_id: int) -> None:
        new = stored(_unseen(batch, target, batch_id), "new_lines")
        # Order ids mostly follow the date, so these bounds let the scan of the orders skip old files.
        first, last, count = new.agg(F.min("order_id"), F.max("order_id"), F.count("*")).first()
        # Neighbouring orders share a task, so each sorts few lines and writes to few folders.
        keys = new.select(*LINE_KEY, SEEN_RANGE, F.lit(batch_id).alias("batch_id"))
        keys.repartitionByRange(count // LINES_PER_TASK + 1, "order_id").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(SEEN_RANGE, "batch_id").parquet(target.folder("seen_lines"))
        consumed = (
            spread(new.where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull()), count, "order_id")
            .join(heads.where(F.col("order_id").between(first, last)), "order_id", "inner")
            .groupBy(*PAIR)
            .agg(F.sum("quantity").cast("bigint").alias("consumed"))
        )
        consumed.write.mode("overwrite").parquet(target.folder(f"stock_ledger/batch_id={batch_id}"))
        if stocks is not None:
            target.replace("stocks", current_stock(stocks, target))

    return start(lines.writeStream.foreachBatch(record).option("checkpointLocation", checkpoint), available_now)


def _unseen(batch: DataFrame, target: TableFolder, batch_id: int) -> DataFrame:
    """One row per line of ``batch`` that no earlier batch held, with its range of orders."""
    in_range = (F.col("order_id") - F.pmod("order_id", F.lit(SEEN_RANGE_ORDERS))).alias(SEEN_RANGE)
    # Spread out first: a task that reads a large file would otherwise look for repeats in all of it.
    new = spread(batch.select("*", in_range), batch.count(), *LINE_KEY).dropDuplicates(LINE_KEY)
    if batch_id == 0:
        return new
    ranges = [r[0] for r in batch.select(in_range).distinct().collect()]
    seen = batch.sparkSession.read.schema(f"order_id bigint, item_id int, {SEEN_RANGE} bigint, batch_id bigint").parquet(target.folder("seen_lines"))
    seen = seen.where(F.col(SEEN_RANGE).isin(ranges) & (F.col("batch_id") < batch_id))
    return new.join(seen.select(*LINE_KEY), LINE_KEY, "left_anti")


def current_stock(stocks: DataFrame, target: TableFolder) -> DataFrame:
    """Stock after every recorded batch: stored quantity minus the ledger's total per pair."""
    spark = stocks.sparkSession
    ledger = spark.read.schema("store_id bigint, product_id bigint, consumed bigint").parquet(
        target.folder("stock_ledger")
    )
    used = ledger.groupBy(*PAIR).agg(F.sum("consumed").alias("_used"))
    return stocks.join(used, PAIR, "left").select(
        *PAIR,
        (F.col("quantity").cast("bigint") - F.coalesce(F.col("_used"), F.lit(0)))
        .cast("bigint")
        .alias("quantity"),
    )


def start_restocking(
    spark: SparkSession,
    source: str,
    stocks: DataFrame,
    target: TableFolder,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Raise stock by arriving restock requests and report each request's outcome.

    ``stocks`` is the stock before the first request. Each batch writes its outcomes to
    ``restock_outcomes/batch_id=<id>`` ('Updated', or 'Failed' if the store does not stock the
    product) and what it adds per store and product to ``restock_ledger/batch_id=<id>``. A batch that
    is repeated after a restart replaces both, so every request counts once. The table ``stocks``
    below ``target`` is rewritten after each batch.
    """
    requests = file_stream(spark, "restock_requests", source, files_per_batch)
    stocked = stocks.select(*PAIR, F.lit("Updated").alias("status")).distinct()

    def record(batch: DataFrame, batch_id: int) -> None:
        outcomes = target.folder(f"restock_outcomes/batch_id={batch_id}")
        status = F.coalesce("status", F.lit("Failed")).alias("status")
        batch.join(stocked, PAIR, "left").select(*batch.columns, status).write.mode("overwrite").parquet(outcomes)
        added = spark.read.parquet(outcomes).where("status = 'Updated'").groupBy(*PAIR).agg(
            F.sum("quantity").alias("added"), F.count_if(F.col("quantity").isNull()).alias("unknown")
        )
        added.write.mode("overwrite").parquet(target.folder(f"restock_ledger/batch_id={batch_id}"))
        target.replace("stocks", restocked(stocks, target))

    return start(requests.writeStream.foreachBatch(record).option("checkpointLocation", checkpoint), available_now)


def restocked(stocks: DataFrame, target: TableFolder) -> DataFrame:
    """Stock after every recorded restock batch; NULL if it or any requested quantity is NULL."""
    ledger = stocks.sparkSession.read.schema("store_id bigint, product_id bigint, added bigint, unknown bigint")
    added = ledger.parquet(target.folder("restock_ledger")).groupBy(*PAIR).agg(F.sum("added").alias("added"), F.sum("unknown").alias("unknown"))
    total = F.col("quantity").cast("bigint") + F.coalesce("added", F.lit(0))
    known = F.coalesce("unknown", F.lit(0)) == 0
    return stocks.join(added, PAIR, "left").select(*PAIR, F.when(known, total).alias("quantity"))


def single_file_source(folder: str, name: str) -> str:
    """A path pattern that matches exactly the file ``<folder>/<name>.parquet``.

    The file source watches folders or patterns, not single files.
    """
    return f"{folder.rstrip('/')}/{name}[.]parquet"


def run_stream_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the orders of ``folder`` through the audit job until all are read."""
    out = new_output_dir(spark, "order_audit_stream")
    target = TableFolder(spark, out)
    start_order_audit(
        spark, single_file_source(folder, "customer_orders"), target, f"{out}/_checkpoint"
    ).awaitTermination()
    return target.read("order_audit")


def run_stream_customer_log(spark: SparkSession, folder: str) -> DataFrame:
    out = new_output_dir(spark, "customer_log_stream")
    target = TableFolder(spark, out)
    start_customer_log(
        spark, single_file_source(folder, "customers"), target, f"{out}/_checkpoint"
    ).awaitTermination()
    return target.read("customer_log")


def run_stream_stock_consumption(spark: SparkSession, folder: str) -> DataFrame:
    out = new_output_dir(spark, "stock_stream")
    target = TableFolder(spark, out)
    tables = f"{folder.rstrip('/')}"
    orders = spark.read.schema(SCHEMAS["customer_orders"]).parquet(f"{tables}/customer_orders.parquet")
    stocks = spark.read.schema(SCHEMAS["stocks"]).parquet(f"{tables}/stocks.parquet")
    start_stock_consumption(
        spark,
        single_file_source(folder, "order_items"),
        orders,
        target,
        f"{out}/_checkpoint",
        stocks=stocks,
    ).awaitTermination()
    # Quantities after consumption are bigint, wider than the stored stock column.
    return spark.read.parquet(target.path("stocks"))


def run_stream_restock(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the restock requests of ``folder`` into its stock until all are read."""
    out = new_output_dir(spark, "restock_stream")
    target = TableFolder(spark, out)
    stocks = spark.read.schema(SCHEMAS["stocks"]).parquet(f"{folder.rstrip('/')}/stocks.parquet")
    source = single_file_source(folder, "restock_requests")
    start_restocking(spark, source, stocks, target, f"{out}/_checkpoint").awaitTermination()
    return spark.read.parquet(target.path("stocks"))
