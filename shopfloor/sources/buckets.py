"""Orders and their lines stored in matching buckets, so that reports join them without a shuffle.

Both tables are hashed by ``order_id`` into the same number of buckets when they are written. Spark reads
that from the session's catalog; :func:`bucketed_data` enters the tables there, under names made from
their folder, so any later session can use them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from shopfloor.sources.schemas import SCHEMAS
from shopfloor.sources.store import TableFolder
from shopfloor.sources.tables import RetailData

KEY = "order_id"
BUCKETED = ("customer_orders", "order_items")


def _entry(path: str) -> str:
    """Name in the catalog of the table at ``path``."""
    return f"bucketed_{hashlib.sha256(path.encode()).hexdigest()[:24]}"


def write_buckets(data: RetailData, target: TableFolder, buckets: int | None = None) -> RetailData:
    """Write orders and unique order lines in buckets below ``target``, a new folder.

    One task reads a bucket later, so a bucket should hold what a task can sort in memory; the default
    is the session's number of shuffle partitions. Returns ``data`` with the two tables read from there.
    """
    buckets = buckets or int(target.spark.conf.get("spark.sql.shuffle.partitions"))
    for name in BUCKETED:
        rows = data[name].repartition(buckets, KEY).dropDuplicates()
        writer = rows.write.bucketBy(buckets, KEY).sortBy(KEY).option("path", target.path(name))
        writer.saveAsTable(_entry(target.path(name)))
    target.append("buckets", target.spark.createDataFrame([(buckets,)], "buckets int").coalesce(1))
    return bucketed_data(data, target.root)


def bucketed_data(data: RetailData, folder: str) -> RetailData:
    """``data`` with the orders and lines that :func:`write_buckets` wrote below ``folder``."""
    spark: SparkSession = data.spark
    target = TableFolder(spark, folder)
    buckets = target.read("buckets").first().buckets
    frames = {}
    for name in BUCKETED:
        path = target.path(name)
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[name].fields)
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_entry(path)} ({columns}) USING parquet "
            f"CLUSTERED BY ({KEY}) SORTED BY ({KEY}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        frames[name] = spark.table(_entry(path))
    return data.with_tables(**frames).stored_by_order(*BUCKETED)
