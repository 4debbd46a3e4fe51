"""The demand forecast against SQL and later sales, table profiles against exact counts."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta

import brute
import pytest
from compare import assert_same
from pyspark.sql import functions as F

from shopfloor.plans import demand, profile
from shopfloor.sources.schemas import RETAIL_TABLES
from shopfloor.sources.tables import RetailData

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_forecast_matches_sql(spark, data_root, folder):
    assert_same(demand.run_forecast_demand(spark, str(data_root / folder)), data_root / folder, demand.FORECAST_DEMAND_SQL)


@pytest.mark.parametrize("start", [date(2019, 7, 1), date(2020, 1, 1), date(2020, 8, 1)])
def test_forecast_beats_recent_sales_and_ignores_later_orders(spark, data_root, start):
    data = RetailData.from_folder(spark, str(data_root / "sf0.01"))
    found = {(r.store_id, r.product_id): r for r in demand.forecast_demand(data, start).collect()}
    past = data.with_tables(customer_orders=data.customer_orders.where(F.col("order_date") < F.lit(start)))
    assert found == {(r.store_id, r.product_id): r for r in demand.forecast_demand(past, start).collect()}
    coming = data.customer_orders.where(F.col("order_date").between(start, start + timedelta(days=27)))
    sold = Counter()
    for r in data.order_items.distinct().join(coming, "order_id").select("store_id", "product_id", "quantity").collect():
        sold[r.store_id, r.product_id] += r.quantity or 0
    errors = [sum((r[column] - sold[pair]) ** 2 for pair, r in found.items()) for column in ("forecast_units", "recent_units")]
    assert errors[0] <= 0.75 * errors[1]


def test_forecast_without_recent_or_any_sales(spark, data_root):
    data = RetailData.from_folder(spark, str(data_root / "sf0.001"))
    assert demand.forecast_demand(data, date(2010, 1, 1)).collect() == []
    late = demand.forecast_demand(data, date(2040, 1, 1)).collect()
    assert late and {(r.recent_units, r.forecast_units) for r in late} == {(0, 0.0)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_profile_is_close_to_exact_counts(spark, data_root, folder):
    found = {(r.table_name, r.column_name): tuple(r)[2:] for r in profile.run_profile_tables(spark, str(data_root / folder)).collect()}
    exact = {}
    for name in (*RETAIL_TABLES, "restock_history"):
        rows = brute.rows(data_root / folder, name)
        for column in rows[0]:
            exact[name, column] = len(rows), Counter(r[column] for r in rows)
    assert list(found) == list(exact)
    for at, (size, values) in exact.items():
        nulls = values.pop(None, 0)
        row_count, null_count, distinct_count, top_count = found[at]
        assert (row_count, null_count) == (size, nulls)
        assert abs(distinct_count - len(values)) <= 0.05 * len(values)
        assert abs(top_count - max(values.values(), default=0)) <= 0.01 * size


def test_profile_of_empty_tables_and_columns(spark):
    rows = [(None, "", i) for i in range(5000)] + [(None, "a", 7), (None, None, None)]
    table = spark.createDataFrame(rows, "`a b` date, t string, n int").repartition(7)
    got = [tuple(r)[1:] for r in profile.profile_table(table, "t").collect()]
    assert got[:2] == [("a b", 5002, 5002, 0, 0), ("t", 5002, 1, 2, 5000)]
    assert got[2][:3] == ("n", 5002, 1) and 4750 <= got[2][3] <= 5250 and 1 <= got[2][4] <= 50
    assert [tuple(r)[2:] for r in profile.profile_table(table.limit(0), "t").collect()] == [(0, 0, 0, 0)] * 3
