"""Indexed product search and the layout for either key: same rows, fewer files."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from compare import assert_same, normalised
from pyspark.sql import functions as F

from shopfloor.jobs import layout, search
from shopfloor.plans import products
from shopfloor.sources.schemas import SCHEMAS
from shopfloor.sources.store import TableFolder
from shopfloor.sources.tables import RetailData

FRAGMENTS = ["widget", "WID", "wi", "", "%", "w_dget", "widget%a", "é", "no such product", "  ", "a\\", "İst"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_indexed_search_finds_the_same_rows(spark, data_root, folder, scratch, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_PRODUCTS", 40)
    data, target = RetailData.from_folder(spark, str(data_root / folder)), TableFolder(spark, scratch)
    search.write_name_index(data.products, target)
    for fragment in FRAGMENTS:
        everything = {"min_price": None, "max_price": None}
        plain = products.search_products(data, fragment, **everything).collect()
        assert search.search_indexed(data, target, fragment, **everything).collect() == plain, fragment


def test_search_reads_only_blocks_with_candidates(spark, scratch, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_PRODUCTS", 10)
    # Made-up catalogue: one lamp among 200 tables.
    rows = [(i, "Desk LAMP" if i == 57 else f"Table {i}", 1, 1, 2019, None) for i in range(200)]
    data = RetailData.of(
        spark,
        products=spark.createDataFrame(rows, SCHEMAS["products"]),
        brands=spark.createDataFrame([(1, "B")], SCHEMAS["brands"]),
        categories=spark.createDataFrame([(1, "C")], SCHEMAS["categories"]),
    )
    target = TableFolder(spark, scratch)
    search.write_name_index(data.products, target)
    found = search.search_indexed(data, target, "lamp", min_price=None, max_price=None)
    assert [r.product_id for r in found.collect()] == [57]
    assert [tuple(r) for r in search.candidates(target, "lamp").collect()] == [(57, 50)]
    assert "dynamicpruning" in found._jdf.queryExecution().executedPlan().toString().lower()


def test_search_job_matches_sql(spark, data_root):
    assert_same(search.run_search_indexed_products(spark, str(data_root / "odd")), data_root / "odd", products.SEARCH_PRODUCTS_SQL)


def test_either_key_alone_skips_most_files(spark, scratch):
    rows = spark.range(4000).select(
        F.col("id").alias("product_id"), F.lit("p").alias("product_name"), (F.col("id") * 7 % 32).alias("brand_id"), (F.col("id") * 11 % 31).alias("category_id"),
        F.lit(2019).alias("model_year"), F.lit(None).cast("decimal(10,2)").alias("list_price"),
    )
    target = TableFolder(spark, scratch)
    layout.write_either_key_layout(rows, target, files=64)
    parts = list(Path(scratch, "products_by_either_key.parquet").glob("*.parquet"))
    assert len(parts) > 50
    for key in ("brand_id", "category_id"):
        held = 0
        for part in parts:
            values = pq.read_table(part, columns=[key])[key].to_pylist()
            held += min(values) <= 5 <= max(values)
        assert held <= len(parts) / 3, key
        assert normalised(map(tuple, layout.lookup_either_key(target, **{key: 5}).collect())) == normalised(map(tuple, rows.where(F.col(key) == 5).select(*SCHEMAS["products"].fieldNames()).collect()))


def test_either_key_job_matches_sql(spark, data_root):
    assert_same(layout.run_layout_either_key(spark, str(data_root / "odd")), data_root / "odd", layout.EITHER_KEY_SQL)
