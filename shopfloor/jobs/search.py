"""Product search by name fragment through an index of three-letter sequences.

A ``LIKE '%fragment%'`` filter reads every product. The index lists, for each sequence of three characters
in a folded name, the products that have it. A search looks up the sequences of its fragment, keeps the
products that have all of them, and reads only the blocks of the catalogue where those are stored. The
usual search then runs on these few, so its rows are the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.plans.products import search_products
from shopfloor.session import new_output_dir
from shopfloor.sources.schemas import SCHEMAS
from shopfloor.sources.store import TableFolder
from shopfloor.sources.tables import RetailData

LETTERS = 3
#: Products per folder of the catalogue copy.
BLOCK_PRODUCTS = 100_000
BLOCK = "product_block"


def _sequences(text: Column) -> Column:
    """Different runs of LETTERS characters in the lower-case text; NULL and short texts have none."""
    folded = F.lower(text)
    starts = F.sequence(F.lit(1), F.greatest(F.length(folded) - LETTERS + 1, F.lit(1)))
    runs = F.transform(starts, lambda i: F.substring(folded, i, F.lit(LETTERS)))
    return F.array_distinct(F.filter(runs, lambda run: F.length(run) == LETTERS))


def write_name_index(products: DataFrame, target: TableFolder) -> None:
    """Write the catalogue in blocks of product ids, and the index of its names."""
    block = (F.col("product_id") - F.pmod("product_id", F.lit(BLOCK_PRODUCTS))).alias(BLOCK)
    blocks = products.select("*", block).hint("rebalance", BLOCK)
    blocks.write.mode("overwrite").partitionBy(BLOCK).parquet(target.path("products_by_block"))
    entries = products.select(F.explode(_sequences(F.col("product_name"))).alias("letters"), "product_id", block)
    # Sorted, so that a lookup reads only the parts of files where its sequences stand.
    entries = entries.repartitionByRange("letters", "product_id").sortWithinPartitions("letters", "product_id")
    target.replace("product_names", entries)


def candidates(target: TableFolder, fragment: str) -> DataFrame | None:
    """Products whose names have all sequences of ``fragment``, or None if it has none to look up.

    ``%`` and ``_`` in the fragment stand for other characters, so sequences end there.
    """
    parts = fragment.replace("_", "%").split("%")
    wanted = F.array_distinct(F.flatten(F.array(*(_sequences(F.lit(part)) for part in parts))))
    letters = target.spark.range(1).select(wanted).first()[0]
    if not letters:
        return None
    index = target.spark.read.schema(f"letters string, product_id bigint, {BLOCK} bigint").parquet(target.path("product_names"))
    found = index.where(F.col("letters").isin(letters)).groupBy("product_id", BLOCK)
    return found.agg(F.count_distinct("letters").alias("n")).where(F.col("n") == len(letters)).select("product_id", BLOCK)


def search_indexed(data: RetailData, target: TableFolder, name: str, **filters) -> DataFrame:
    """:func:`~shopfloor.plans.products.search_products` for a ``name``, through the index in ``target``."""
    schema = T.StructType([*SCHEMAS["products"].fields, T.StructField(BLOCK, T.LongType())])
    products = target.spark.read.schema(schema).parquet(target.path("products_by_block"))
    found = candidates(target, name)
    if found is not None:
        products = products.join(found, ["product_id", BLOCK], "left_semi")
    return search_products(data.with_tables(products=products.select(*SCHEMAS["products"].fieldNames())), name, **filters)


def run_search_indexed_products(spark: SparkSession, folder: str, name: str = "widget") -> DataFrame:
    """Index the products in ``folder`` and search them by name, with the usual price bounds."""
    data, target = RetailData.from_folder(spark, folder), TableFolder(spark, new_output_dir(spark, "name_index"))
    write_name_index(data.products, target)
    return search_indexed(data, target, name)
