"""Reports on bucketed orders and lines: same figures, no shuffle of the lines."""

from __future__ import annotations

import re

import pytest
from compare import assert_same, normalised

from shopfloor.jobs import layout
from shopfloor.plans import customers, sales
from shopfloor.sources.buckets import bucketed_data, write_buckets
from shopfloor.sources.store import TableFolder
from shopfloor.sources.tables import RetailData

REPORTS = [sales.monthly_sales_growth, sales.category_performance, sales.shipping_cost, customers.loyalty_tiers]


@pytest.fixture(scope="module")
def stored(spark, data_root, tmp_path_factory):
    data = RetailData.from_folder(spark, str(data_root / "odd"))
    root = str(tmp_path_factory.mktemp("buckets"))
    write_buckets(data, TableFolder(spark, root), buckets=6)
    return data, bucketed_data(data, root)


@pytest.mark.parametrize("report", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_reports_are_the_same_without_shuffling_lines(stored, report):
    plain, bucketed = stored
    assert normalised(map(tuple, report(bucketed).collect())) == normalised(map(tuple, report(plain).collect()))
    shuffles = re.compile(r"Exchange hashpartitioning\(order_id")
    assert shuffles.search(report(plain)._jdf.queryExecution().executedPlan().toString())
    assert not shuffles.search(report(bucketed)._jdf.queryExecution().executedPlan().toString())


def test_another_session_reads_the_buckets(spark, stored):
    plain, bucketed = stored
    folder = bucketed.order_items.inputFiles()[0].split("/order_items")[0]
    again = bucketed_data(RetailData(spark.newSession(), plain.folder), folder)
    assert again.order_items.count() == plain.order_items.distinct().count()
    assert again.with_tables(order_items=plain.order_items).by_order == {"customer_orders"}


def test_registered_job(spark, data_root):
    assert_same(layout.run_layout_buckets(spark, str(data_root / "sf0.001")), data_root / "sf0.001", sales.MONTHLY_SALES_GROWTH_SQL)
