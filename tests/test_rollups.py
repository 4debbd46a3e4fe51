"""Dashboard figures kept up to date equal those of a full run, whatever a batch changes."""

from __future__ import annotations

import pytest
from compare import assert_same, normalised
from pyspark.sql import functions as F

from shopfloor.jobs import rollups
from shopfloor.plans import lines, sales
from shopfloor.sources.store import TableFolder
from shopfloor.sources.tables import RetailData


def same(left, right) -> bool:
    return normalised(map(tuple, left.collect())) == normalised(map(tuple, right.collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_batch_of_new_orders_matches_sql(spark, data_root, folder):
    assert_same(rollups.run_sales_dashboard_updates(spark, str(data_root / folder)), data_root / folder, sales.SALES_DASHBOARD_SQL)


def test_more_lines_are_spread_over_more_tasks(spark, data_root, monkeypatch):
    monkeypatch.setattr(lines, "LINES_PER_TASK", 200)
    data = RetailData.from_folder(spark, str(data_root / "sf0.001"))
    per_task = lines.unique_items(data).groupBy(F.spark_partition_id()).count()
    assert per_task.agg(F.max("count")).first()[0] < 400
    assert lines.unique_items(data).count() == data.order_items.distinct().count()


def test_corrections_deletions_and_status_changes(spark, data_root, scratch):
    before = RetailData.from_folder(spark, str(data_root / "odd"))
    target = TableFolder(spark, scratch)
    rollups.start_dashboard(before, target)
    assert same(rollups.current_dashboard(before, target), sales.sales_dashboard(before))

    # Made-up changes: every 7th order is completed, every 11th goes, every 5th gets other quantities
    # and staff, and every 13th only unknown discounts.
    def nth(n):
        return F.col("order_id") % n == 0

    orders = before.customer_orders.where(~nth(11)).withColumns(
        {"order_status": F.when(nth(7), 4).otherwise(F.col("order_status")), "staff_id": F.when(nth(5), 1).otherwise(F.col("staff_id"))}
    )
    lines = before.order_items.withColumns(
        {"quantity": F.when(nth(5), F.col("quantity") + 3).otherwise(F.col("quantity")), "discount": F.when(nth(13), None).otherwise(F.col("discount"))}
    )
    after = before.with_tables(customer_orders=orders, order_items=lines)
    changed = before.customer_orders.where(nth(5) | nth(7) | nth(11) | nth(13))
    rollups.update_dashboard(before, after, changed, target)
    full = sales.sales_dashboard(after)
    assert same(rollups.current_dashboard(after, target), full) and not same(full, sales.sales_dashboard(before))

    # The same batch the other way round restores the old figures; an empty one changes nothing.
    rollups.update_dashboard(after, before, changed, target)
    rollups.update_dashboard(before, before, changed.limit(0), target)
    assert same(rollups.current_dashboard(before, target), sales.sales_dashboard(before))
