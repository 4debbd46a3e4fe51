"""Copies of tables laid out for one access path, and the lookups answered from them.

Parquet has no secondary indexes; the equivalent is file layout. Sorting rows by the lookup key
gives tight min/max statistics per row group, partition folders let Spark skip whole
directories, and a bloom filter rules out row groups for point lookups. The answers equal the
same filter on the source table; only the amount of data read changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.functions.expressions import fold_key, in_year
from shopfloor.plans.sales import monthly_sales_growth
from shopfloor.session import new_output_dir
from shopfloor.sources.buckets import write_buckets
from shopfloor.sources.schemas import SCHEMAS
from shopfloor.sources.store import TableFolder
from shopfloor.sources.tables import RetailData

EMAIL_KEY = "email_key"


def _fold(value: str) -> str:
    return value.rstrip(" ").lower()


def write_email_layout(customers: DataFrame, target: TableFolder, partitions: int | None = None):
    """Customers range-partitioned and sorted by folded email, with a bloom filter on it.

    The folded key (lower case, no trailing spaces) is stored as a column, because a filter on
    ``lower(email)`` cannot be pushed into the scan while one on a stored column can.
    """
    spark = customers.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # customer_id completes the range key, so the many customers without an email (or sharing
    # one) are split over several partitions instead of filling one.
    laid_out = (
        customers.withColumn(EMAIL_KEY, fold_key("email"))
        .repartitionByRange(n, EMAIL_KEY, "customer_id")
        .sortWithinPartitions(EMAIL_KEY, "customer_id")
    )
    target.replace(
        "customers_by_email",
        laid_out,
        **{f"parquet.bloom.filter.enabled#{EMAIL_KEY}": "true"},
    )


def lookup_emails(target: TableFolder, emails: list[str]) -> DataFrame:
    """Customers whose email equals one of ``emails``, ignoring case and trailing spaces."""
    schema = T.StructType([*SCHEMAS["customers"].fields, T.StructField(EMAIL_KEY, T.StringType())])
    copy = target.spark.read.schema(schema).parquet(target.path("customers_by_email"))
    return copy.where(F.col(EMAIL_KEY).isin([_fold(e) for e in emails])).drop(EMAIL_KEY)


def default_emails(customers: DataFrame) -> list[str]:
    """The stored emails of customers 2, 3 and 4, and an address nobody has."""
    found = (
        customers.where(F.col("customer_id").isin(2, 3, 4) & F.col("email").isNotNull())
        .select("email")
        .collect()
    )
    return [r["email"] for r in found] + ["nobody@example.com"]


def layout_point_lookup(
    data: RetailData, target: TableFolder, emails: list[str] | None = None
) -> DataFrame:
    write_email_layout(data.customers, target)
    return lookup_emails(target, emails if emails is not None else default_emails(data.customers))


def write_category_brand_layout(products: DataFrame, target: TableFolder) -> None:
    """Products in one folder per category_id, sorted by brand_id inside each.

    Rows are range-partitioned on the full sort key, so a category holding most products is
    written by many tasks (several files in its folder) instead of one.
    """
    n = int(products.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        products.repartitionByRange(n, "category_id", "brand_id", "product_id")
        .sortWithinPartitions("category_id", "brand_id", "product_id")
        .write.mode("overwrite")
        .partitionBy("category_id")
        .parquet(target.path("products_by_category"))
    )


def lookup_category_brand(target: TableFolder, category_id: int, brand_id: int) -> DataFrame:
    """Products of one category and brand, read from the partitioned copy (folder pruning)."""
    copy = target.spark.read.schema(SCHEMAS["products"]).parquet(
        target.path("products_by_category")
    )
    return copy.where(
        (F.col("category_id") == category_id) & (F.col("brand_id") == brand_id)
    ).select(*SCHEMAS["products"].fieldNames())


def layout_composite(
    data: RetailData, target: TableFolder, category_id: int = 3, brand_id: int = 2
) -> DataFrame:
    write_category_brand_layout(data.products, target)
    return lookup_category_brand(target, category_id, brand_id)


COVERING_COLUMNS = ["order_id", "order_date", "customer_id", "store_id", "order_status"]


def write_date_layout(orders: DataFrame, target: TableFolder) -> None:
    """The five covering columns of orders, one folder per order year, sorted by date.

    Range partitioning on (order_date, order_id) spreads a busy year over many writers.
    """
    n = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        orders.select(*COVERING_COLUMNS, F.year("order_date").alias("order_year"))
        .repartitionByRange(n, "order_date", "order_id")
        .sortWithinPartitions("order_date", "order_id")
        .write.mode("overwrite")
        .partitionBy("order_year")
        .parquet(target.path("orders_by_date"))
    )


def read_order_year(target: TableFolder, year: int) -> DataFrame:
    """Orders of one year from the date copy: folder pruning on the year, row-group pruning on
    the date range."""
    copy = target.spark.read.parquet(target.path("orders_by_date"))
    return copy.where(
        (F.col("order_year") == year) & in_year("order_date", year)
    ).select(*COVERING_COLUMNS)


def layout_covering(data: RetailData, target: TableFolder, year: int = 2020) -> DataFrame:
    write_date_layout(data.customer_orders, target)
    return read_order_year(target, year)


def run_layout_point_lookup(spark: SparkSession, folder: str) -> DataFrame:
    target = TableFolder(spark, new_output_dir(spark, "email_layout"))
    return layout_point_lookup(RetailData.from_folder(spark, folder), target)


def run_layout_composite(spark: SparkSession, folder: str) -> DataFrame:
    target = TableFolder(spark, new_output_dir(spark, "category_layout"))
    return layout_composite(RetailData.from_folder(spark, folder), target)


def run_layout_covering(spark: SparkSession, folder: str) -> DataFrame:
    target = TableFolder(spark, new_output_dir(spark, "date_layout"))
    return layout_covering(RetailData.from_folder(spark, folder), target)



def interleaved(first: str, second: str, bits: int = 16) -> Column:
    """The lowest ``bits`` bits of two whole numbers in turn, as one number; NULL counts as 0.

    Rows that are close in this order are close in both columns, so that sorting by it narrows the
    range of either column in every file.
    """
    parts = []
    for place, name in ((1, first), (0, second)):
        value = F.coalesce(F.col(name).cast("bigint"), F.lit(0))
        parts += [F.shiftleft(F.shiftright(value, i).bitwiseAND(F.lit(1).cast("bigint")), 2 * i + place) for i in range(bits)]
    return reduce(Column.bitwiseOR, parts)


def write_either_key_layout(products: DataFrame, target: TableFolder, files: int | None = None) -> None:
    """Products sorted along a curve over category and brand, for lookups by either one alone.

    Sorting by category and then brand helps only lookups that name the category. Brand ids are few
    and so are categories; their common curve is cut into ``files`` ranges (default: the session's
    shuffle partitions), with product_id splitting any pair that is larger than a range.
    """
    files = files or int(products.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = products.withColumn("_curve", interleaved("category_id", "brand_id"))
    ordered = keyed.repartitionByRange(files, "_curve", "product_id").sortWithinPartitions("_curve", "product_id")
    target.replace("products_by_either_key", ordered.drop("_curve"))


def lookup_either_key(target: TableFolder, category_id: int | None = None, brand_id: int | None = None) -> DataFrame:
    """Products of a category, a brand, or both; other files are skipped by their column ranges."""
    found = target.read("products_by_either_key")
    for name, value in (("category_id", category_id), ("brand_id", brand_id)):
        if value is not None:
            found = found.where(F.col(name) == value)
    return found


def run_layout_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Store orders and lines in matching buckets; monthly sales from there, without shuffling lines."""
    target = TableFolder(spark, new_output_dir(spark, "order_buckets"))
    return monthly_sales_growth(write_buckets(RetailData.from_folder(spark, folder), target))


def run_layout_either_key(spark: SparkSession, folder: str, brand_id: int = 2) -> DataFrame:
    """Lay products out along the curve and list one brand's from there."""
    target = TableFolder(spark, new_output_dir(spark, "either_key_layout"))
    write_either_key_layout(RetailData.from_folder(spark, folder).products, target)
    return lookup_either_key(target, brand_id=brand_id)


# Reference SQL (DuckDB dialect) for the products of one brand.
EITHER_KEY_SQL = "SELECT * FROM products WHERE brand_id = 2"
