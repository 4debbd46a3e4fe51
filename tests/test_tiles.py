"""Groups found by counting equal Spark's NTILE."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopfloor.operators import tiles
from shopfloor.plans import customers
from shopfloor.sources.tables import RetailData


@pytest.mark.parametrize("rows,groups,bins", [(0, 5, 4), (1, 5, 4), (3, 5, 1024), (7, 3, 4), (1003, 5, 8), (1000, 4, 1024), (500, 1, 4)])
def test_groups_equal_ntile(spark, monkeypatch, rows, groups, bins):
    monkeypatch.setattr(tiles, "BINS", bins)
    rng = random.Random(rows)
    ids = rng.sample(range(-(10**12), 10**12), rows)
    # Few values with many ties, a wide range with NULLs, and a column without any value.
    made_up = [(i, rng.randint(0, 3), rng.choice([None, rng.randint(-(10**17), 10**17), 5]), None) for i in ids]
    df = spark.createDataFrame(made_up, "id bigint, few int, wide bigint, none bigint")
    got = tiles.with_tiles(df, {"a": "few", "b": "wide", "c": "none"}, "id", groups)
    order = {name: Window.orderBy(F.col(column).asc_nulls_last(), "id") for name, column in {"a": "few", "b": "wide", "c": "none"}.items()}
    expected = df.select("*", *(F.ntile(groups).over(window).alias(name) for name, window in order.items()))
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_customer_scores_sort_nothing(spark, data_root):
    plan = customers.customer_rfm(RetailData.from_folder(spark, str(data_root / "sf0.001")))._jdf.queryExecution().executedPlan().toString()
    assert "Sort [" not in plan and "rangepartitioning" not in plan and "Window" not in plan
