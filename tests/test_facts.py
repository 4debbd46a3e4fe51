"""The published sales table: its rows, and which files a rerun or a correction touches."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from compare import assert_same
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.jobs import catalogue, facts
from shopfloor.sources.partitioned import PartitionedTable
from shopfloor.sources.schemas import SCHEMAS
from shopfloor.sources.store import TableFolder
from shopfloor.sources.tables import RetailData


def files(folder: str, table: str) -> dict[str, set[str]]:
    """Data files of each partition."""
    return {part.name.split("=")[1]: {f.name for f in part.glob("part-*")} for part in Path(folder, f"{table}.parquet").glob("*=*")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_facts_match_sql(spark, data_root, folder):
    assert_same(facts.run_publish_sales_facts(spark, str(data_root / folder)), data_root / folder, facts.SALES_FACTS_SQL)


def test_only_changed_months_are_rewritten(spark, data_root, scratch):
    data = RetailData.from_folder(spark, str(data_root / "odd"))
    target = TableFolder(spark, scratch)
    months = facts.publish_sales_facts(data, target)
    assert len(months) > 50
    before = files(scratch, "sales_facts")
    assert facts.publish_sales_facts(data, target) == []
    assert files(scratch, "sales_facts") == before

    # A corrected quantity, a late order with a line, and a month that loses all its orders.
    late = spark.createDataFrame([(10**9, None, 1, dt.date(2016, 5, 9), None, None, 1, None)], SCHEMAS["customer_orders"])
    line = data.order_items.limit(1).select(F.lit(10**9).cast("bigint").alias("order_id"), *data.order_items.columns[1:])
    june = F.date_format("order_date", "yyyy-MM") == "2018-06"
    wrong = facts.facts_table(target).read().where("order_month = '2019-03'").first().order_id
    quantity = F.when(F.col("order_id") == wrong, 77).otherwise(F.col("quantity")).cast("int")
    corrected = data.with_tables(
        customer_orders=data.customer_orders.where(~june).unionByName(late),
        order_items=data.order_items.withColumn("quantity", quantity).unionByName(line),
    )
    assert facts.publish_sales_facts(corrected, target) == ["2016-05", "2018-06", "2019-03"]
    after = files(scratch, "sales_facts")
    assert {month for month in after if after[month] != before[month]} == {"2016-05", "2019-03"}
    table = facts.facts_table(target).read()
    assert table.exceptAll(facts.sales_facts(corrected)).count() == 0 == facts.sales_facts(corrected).exceptAll(table).count()
    lines = corrected.order_items.distinct().count()
    assert table.count() + facts.lines_table(target, "lines_without_order").read().count() == lines


def test_a_refresh_computes_its_rows_once(spark, scratch):
    table = PartitionedTable(TableFolder(spark, scratch), "numbers", T.StructType().add("id", "long"), "part")
    computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def part(number):
        computed.add(1)
        return str(number % 5)

    def rows(count):
        return spark.range(count).withColumn("part", part.asNondeterministic()("id"))

    assert table.refresh(rows(1000)) == list("01234") and computed.value == 1000
    assert table.refresh(rows(1001)) == ["0"] and computed.value == 2001
    assert table.read().count() == 1001


def test_lines_without_order_are_set_aside(spark, data_root, scratch):
    data = RetailData.from_folder(spark, str(data_root / "odd"))
    # Made up: every third order is missing, and some lines name no order.
    lines = data.order_items.withColumn("order_id", F.when(F.col("order_id") % 7 != 0, F.col("order_id")))
    data = data.with_tables(customer_orders=data.customer_orders.where("order_id % 3 <> 0"), order_items=lines)
    found = facts.lines_without_order(data)
    expected = lines.distinct().join(data.customer_orders, "order_id", "left_anti")
    assert found.where("order_id is null").count() > 0 < found.where("order_id % 3 = 0").count()
    assert found.exceptAll(expected).count() == 0 == expected.exceptAll(found).count()


def test_a_month_is_read_alone(spark, data_root, scratch):
    target = TableFolder(spark, scratch)
    facts.publish_sales_facts(RetailData.from_folder(spark, str(data_root / "sf0.001")), target)
    month = facts.facts_table(target).read().where("order_month = '2019-03'")
    assert 'order_month#' in (plan := month._jdf.queryExecution().executedPlan().toString()) and "PartitionFilters: [" in plan
    assert {Path(f).parent.name for f in month.select(F.input_file_name()).distinct().toPandas().iloc[:, 0]} == {"order_month=2019-03"}


def test_an_empty_table_can_be_published_and_filled(spark, data_root, scratch):
    data = RetailData.from_folder(spark, str(data_root / "sf0.001"))
    target = TableFolder(spark, scratch)
    nothing = data.with_tables(order_items=spark.createDataFrame([], SCHEMAS["order_items"]))
    assert facts.publish_sales_facts(nothing, target) == [] and facts.facts_table(target).read().count() == 0
    facts.publish_sales_facts(data, target)
    assert facts.facts_table(target).read().count() == facts.sales_facts(data).count() > 0


def test_discontinuing_rewrites_only_touched_ranges(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(facts, "ORDERS_PER_RANGE", 100)
    data = RetailData.from_folder(spark, str(data_root / "sf0.001"))
    target = TableFolder(spark, scratch)
    lines = facts.lines_table(target)
    lines.refresh(facts.with_range(data.order_items.distinct()))
    before = files(scratch, "order_lines")
    # One product of a pending order, to be replaced by another.
    pending = data.order_items.join(data.customer_orders.where("order_status = 1"), "order_id", "left_semi").join(data.products, "product_id", "left_semi")
    old = pending.groupBy("product_id").count().orderBy("count", "product_id").first().product_id
    new = data.products.where(F.col("product_id") != old).first().product_id
    asked = data.with_tables(discontinue_requests=spark.createDataFrame([(1, old, new)], SCHEMAS["discontinue_requests"]))
    touched = facts.discontinue_in_place(asked, lines, target)
    after = files(scratch, "order_lines")
    assert 0 < len(touched) < len(before) and {r for r in after if after[r] != before[r]} == set(touched)
    whole = catalogue.discontinue(asked.with_tables(order_items=data.order_items.distinct())).order_items
    assert lines.read().drop("order_range").exceptAll(whole).count() == 0 == whole.exceptAll(lines.read().drop("order_range")).count()
    assert lines.refresh(facts.with_range(whole)) == []
