"""Plan properties: reports stay in the JVM, avoid single-partition windows over growing data,
and push filters into the parquet scans."""

from __future__ import annotations

import re

import pytest
from test_reports_match_sql import CASES

from shopfloor.plans import requests, sales
from shopfloor.sources.tables import RetailData

# Reports whose only single-partition step works on per-month or per-store aggregates, or that
# end in a global sort or limit.
BOUNDED_SINGLE_PARTITION = {
    "monthly_sales_growth",
    "store_rankings",
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(spark, data_root):
    return RetailData.from_folder(spark, str(data_root / "sf0.001"))


@pytest.mark.parametrize("report", [fn for fn, _ in CASES], ids=[fn.__name__ for fn, _ in CASES])
def test_reports_run_without_python_rows(small, report):
    plan = _plan(report(small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    if report.__name__ not in ("customer_spending_tiers", "customer_rfm"):
        assert "MapInPandas" not in plan


@pytest.mark.parametrize("report", [fn for fn, _ in CASES], ids=[fn.__name__ for fn, _ in CASES])
def test_windows_over_growing_data_are_partitioned(small, report):
    plan = _plan(report(small))
    if "Window" in plan and report.__name__ not in BOUNDED_SINGLE_PARTITION:
        # What meets in one task may only be the table with one row per sorted range.
        lines = plan.splitlines()
        below = [lines[i + 1] for i, line in enumerate(lines) if "SinglePartition" in line]
        assert all(re.search(r"Aggregate\(keys?=\[_range#\d+L?\]", line) for line in below), below


def test_year_filter_reaches_the_scan(spark, small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = _plan(sales.orders_in_year(small, 2019))
    assert "GreaterThanOrEqual(order_date,2019-01-01)" in plan
    assert "LessThanOrEqual(order_date,2019-12-31)" in plan


def test_reports_read_only_the_columns_they_use(small):
    plan = _plan(sales.order_priority(small))
    assert "ReadSchema: struct<order_id:bigint,order_status:int,order_date:date>" in plan


def test_products_are_paired_in_tasks_of_bounded_size(spark, data_root, monkeypatch):
    data = RetailData.from_folder(spark, str(data_root / "sf0.001"))
    monkeypatch.setattr(requests, "PAIRED_LINES_PER_TASK", 50)
    tasks = -(-data.stored_rows("order_items") // 50)
    assert re.search(rf"hashpartitioning\(order_id#\d+L, {tasks}\)", _plan(requests.products_bought_together(data)))


def test_lines_without_order_count_for_their_products_but_make_no_pairs(spark):
    rows = [(1, 10), (1, 20), (1, 20), (2, 10), (2, None), (None, 10), (None, 10), (None, 30)]
    lines = spark.createDataFrame(rows, "order_id bigint, product_id bigint")
    found = requests.products_bought_together(RetailData.of(spark, order_items=lines)).collect()
    assert [tuple(r) for r in found] == [(10, 20, 1, 1 * 2 / (3 * 1))]
