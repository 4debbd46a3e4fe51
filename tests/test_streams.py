"""Streams resume after a stop without losing or repeating rows."""

from __future__ import annotations

import os

import brute
import pyarrow.parquet as pq
import pytest
from compare import assert_same
from pyspark.sql import functions as F

from shopfloor.plans import lines
from shopfloor.sources.schemas import SCHEMAS
from shopfloor.sources.store import TableFolder
from shopfloor.streaming import jobs, store_sales


def _split(data_root, name, into, parts):
    """Write the rows of one table as ``parts`` files, one per slice of rows, into ``into``."""
    table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{into}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return table


def _stage(paths_dir, source_dir, names):
    import shutil

    for n in names:
        shutil.copy(f"{paths_dir}/{n}", f"{source_dir}/{n}")


def test_customer_log_resumes(spark, data_root, scratch):
    staged, source = f"{scratch}/staged", f"{scratch}/source"
    os.makedirs(staged)
    os.makedirs(source)
    table = _split(data_root, "customers", staged, 4)
    target = TableFolder(spark, f"{scratch}/out")
    checkpoint = f"{scratch}/checkpoint"
    names = sorted(os.listdir(staged))
    _stage(staged, source, names[:2])
    jobs.start_customer_log(spark, source, target, checkpoint, files_per_batch=1).awaitTermination()
    first = target.read("customer_log").count()
    _stage(staged, source, names[2:])
    jobs.start_customer_log(spark, source, target, checkpoint, files_per_batch=1).awaitTermination()
    log = target.read("customer_log")
    assert first < table.num_rows
    assert log.count() == table.num_rows
    assert log.select("customer_id").distinct().count() == table.num_rows
    assert {r[0] for r in log.select("action").distinct().collect()} == {"Welcome New Customer"}


def test_order_audit_resumes(spark, data_root, scratch):
    staged, source = f"{scratch}/staged", f"{scratch}/source"
    os.makedirs(staged)
    os.makedirs(source)
    table = _split(data_root, "customer_orders", staged, 3)
    target = TableFolder(spark, f"{scratch}/out")
    checkpoint = f"{scratch}/checkpoint"
    names = sorted(os.listdir(staged))
    _stage(staged, source, names[:1])
    jobs.start_order_audit(spark, source, target, checkpoint).awaitTermination()
    _stage(staged, source, names[1:])
    jobs.start_order_audit(spark, source, target, checkpoint).awaitTermination()
    audit = target.read("order_audit")
    assert audit.count() == table.num_rows
    assert audit.select("order_id").distinct().count() == table.num_rows
    assert audit.where(F.col("audit_timestamp").isNull()).count() == 0


def test_stock_consumption_resumes_and_counts_repeats_once(spark, data_root, scratch):
    staged, source = f"{scratch}/staged", f"{scratch}/source"
    os.makedirs(staged)
    os.makedirs(source)
    _split(data_root, "order_items", staged, 3)
    # A later file repeating lines already sent, as a resent batch would.
    table = pq.read_table(data_root / "sf0.001" / "order_items.parquet")
    pq.write_table(table.slice(0, 50), f"{staged}/part-999.parquet")
    folder = data_root / "sf0.001"
    orders = spark.read.schema(SCHEMAS["customer_orders"]).parquet(f"{folder}/customer_orders.parquet")
    stocks = spark.read.schema(SCHEMAS["stocks"]).parquet(f"{folder}/stocks.parquet")
    target = TableFolder(spark, f"{scratch}/out")
    checkpoint = f"{scratch}/checkpoint"
    names = sorted(os.listdir(staged))
    _stage(staged, source, names[:2])
    jobs.start_stock_consumption(
        spark, source, orders, target, checkpoint, files_per_batch=1, stocks=stocks
    ).awaitTermination()
    _stage(staged, source, names[2:])
    jobs.start_stock_consumption(
        spark, source, orders, target, checkpoint, files_per_batch=1, stocks=stocks
    ).awaitTermination()
    got = {
        (r["store_id"], r["product_id"]): r["quantity"]
        for r in jobs.current_stock(stocks, target).collect()
    }
    expected = {k: after for k, (_, _, after) in brute.consumption(folder).items()}
    assert got == expected
    # The stock table rewritten after the last batch holds the same quantities.
    table = {(r["store_id"], r["product_id"]): r["quantity"] for r in spark.read.parquet(target.path("stocks")).collect()}
    assert table == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restocking_resumes_and_counts_each_request_once(spark, data_root, scratch, folder):
    requests = pq.read_table(data_root / folder / "restock_requests.parquet")
    os.makedirs(f"{scratch}/source")
    stocks = spark.read.schema(SCHEMAS["stocks"]).parquet(f"{data_root}/{folder}/stocks.parquet")
    target, third = TableFolder(spark, f"{scratch}/out"), requests.num_rows // 3 + 1
    for part in range(3):  # the job stops after each file and starts again
        pq.write_table(requests.slice(part * third, third), f"{scratch}/source/part-{part}.parquet")
        jobs.start_restocking(spark, f"{scratch}/source", stocks, target, f"{scratch}/checkpoint").awaitTermination()
    asked = {}
    for row in requests.to_pylist():
        asked.setdefault((row["store_id"], row["product_id"]), []).append(row["quantity"])
    expected = []
    for row in stocks.collect():
        parts = [row.quantity, *asked.get((row.store_id, row.product_id), [])]
        if None in (row.store_id, row.product_id):
            parts = [row.quantity]
        expected.append((row.store_id, row.product_id, None if None in parts else sum(parts)))
    got = [tuple(row) for row in spark.read.parquet(target.path("stocks")).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    outcomes = spark.read.parquet(target.folder("restock_outcomes"))
    assert outcomes.count() == requests.num_rows
    assert {row.status for row in outcomes.select("status").distinct().collect()} == {"Updated", "Failed"}


def test_a_repeated_batch_of_lines_counts_once_and_leaves_no_state(spark, data_root, scratch):
    os.makedirs(f"{scratch}/source")
    folder = data_root / "odd"
    table = pq.read_table(folder / "order_items.parquet")
    orders = spark.read.schema(SCHEMAS["customer_orders"]).parquet(f"{folder}/customer_orders.parquet")
    stocks = spark.read.schema(SCHEMAS["stocks"]).parquet(f"{folder}/stocks.parquet")
    target, half = TableFolder(spark, f"{scratch}/out"), table.num_rows // 2
    # An empty file first, then the lines, with the second half overlapping the first.
    for part, rows in enumerate((table.slice(0, 0), table.slice(0, half), table.slice(half - 40))):
        pq.write_table(rows, f"{scratch}/source/part-{part}.parquet")
        jobs.start_stock_consumption(spark, f"{scratch}/source", orders, target, f"{scratch}/checkpoint").awaitTermination()
    before = sorted(map(tuple, jobs.current_stock(stocks, target).collect()), key=str)
    # Without its commit, the last batch counts as interrupted and is run again.
    for name in ("2", ".2.crc"):
        if os.path.exists(f"{scratch}/checkpoint/commits/{name}"):
            os.remove(f"{scratch}/checkpoint/commits/{name}")
    jobs.start_stock_consumption(spark, f"{scratch}/source", orders, target, f"{scratch}/checkpoint").awaitTermination()
    assert os.path.exists(f"{scratch}/checkpoint/commits/2")
    assert sorted(map(tuple, jobs.current_stock(stocks, target).collect()), key=str) == before
    expected = {pair: after for pair, (_, _, after) in brute.consumption(folder).items()}
    assert {(store, product): quantity for store, product, quantity in before} == expected
    assert not os.path.exists(f"{scratch}/checkpoint/state")
    seen = spark.read.parquet(target.folder("seen_lines"))
    assert seen.count() == len({(r["order_id"], r["item_id"]) for r in table.to_pylist()})


def test_a_large_batch_of_lines_is_spread_over_more_tasks(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(lines, "LINES_PER_TASK", 200)
    batch = spark.read.schema(SCHEMAS["order_items"]).parquet(f"{data_root}/sf0.001/order_items.parquet")
    new = jobs._unseen(batch, TableFolder(spark, scratch), 0)
    assert new.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 400
    assert new.count() == batch.select("order_id", "item_id").distinct().count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_store_sales_do_not_depend_on_the_order_of_arrival(spark, data_root, scratch, folder):
    orders, lines = (pq.read_table(data_root / folder / f"{name}.parquet") for name in ("customer_orders", "order_items"))
    third, half = orders.num_rows // 3 + 1, lines.num_rows // 2
    # The last orders come first and their lines last; some lines are sent again.
    arriving = [
        (orders.slice(2 * third), lines.slice(0, half)),
        (orders.slice(0, third), lines.slice(half // 2, 90)),
        (orders.slice(third, third), lines.slice(half)),
    ]
    target = TableFolder(spark, f"{scratch}/out")

    def run():
        store_sales.start_store_sales(spark, f"{scratch}/orders", f"{scratch}/lines", target, f"{scratch}/checkpoint").awaitTermination()

    for name in ("orders", "lines"):
        os.makedirs(f"{scratch}/{name}")
    for part, tables in enumerate(arriving):  # the job stops after each pair of files and starts again
        for name, rows in zip(("orders", "lines"), tables):
            pq.write_table(rows, f"{scratch}/{name}/part-{part}.parquet")
        run()
    assert_same(target.read("store_sales"), data_root / folder, store_sales.STORE_SALES_SQL)
    # Without its commit, the last batch counts as interrupted and is run again.
    for name in ("2", ".2.crc"):
        if os.path.exists(f"{scratch}/checkpoint/commits/{name}"):
            os.remove(f"{scratch}/checkpoint/commits/{name}")
    run()
    assert os.path.exists(f"{scratch}/checkpoint/commits/2")
    assert_same(target.read("store_sales"), data_root / folder, store_sales.STORE_SALES_SQL)


def test_store_sales_of_whole_tables(spark, data_root):
    found = store_sales.run_stream_store_sales(spark, str(data_root / "odd"))
    assert found.dtypes == [("store_id", "bigint"), ("order_date", "date"), ("order_count", "bigint"), ("units", "bigint"), ("revenue", "decimal(18,2)")]
    assert_same(found, data_root / "odd", store_sales.STORE_SALES_SQL)
