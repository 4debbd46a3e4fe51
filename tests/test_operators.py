"""Distributed ranking, key assignment and row mutations against direct computation."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopfloor.operators.joins import not_in
from shopfloor.operators.mutations import assign_identity, delete_where, update_where
from shopfloor.operators.ranking import global_rank
from shopfloor.operators.running import running_totals


def _ranked(spark, values, tiles):
    df = spark.createDataFrame(list(enumerate(values)), "id bigint, v bigint")
    return global_rank(
        df,
        order_by=[F.col("v").desc_nulls_last()],
        tie_breakers=[F.col("id")],
        value_cols=["v"],
        tiles=tiles,
        partitions=4,
    )


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(0, 6)), min_size=1, max_size=60), st.integers(1, 7))
def test_global_rank_equals_window_functions(spark, values, tiles):
    got = {r["id"]: r for r in _ranked(spark, values, tiles).collect()}
    w = Window.orderBy(F.col("v").desc_nulls_last())
    wt = Window.orderBy(F.col("v").desc_nulls_last(), F.col("id"))
    df = spark.createDataFrame(list(enumerate(values)), "id bigint, v bigint")
    want = df.select(
        "id",
        F.row_number().over(wt).alias("rn"),
        F.rank().over(w).alias("rk"),
        F.dense_rank().over(w).alias("dr"),
        F.percent_rank().over(w).alias("pr"),
        F.ntile(tiles).over(wt).alias("nt"),
    ).collect()
    for r in want:
        g = got[r["id"]]
        assert (g["row_number"], g["rank"], g["dense_rank"], g["tile"]) == (r["rn"], r["rk"], r["dr"], r["nt"])
        assert abs(g["percent_rank"] - r["pr"]) < 1e-12


@pytest.fixture
def fixed_partitions(spark):
    """Keep the partitions as planned: the tables here are so small that Spark would merge them."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    yield
    spark.conf.unset(setting)


def test_ranks_do_not_depend_on_later_partitioning(spark):
    big = 2**53
    rows = [(big + i, i % 7 if i % 5 else None) for i in range(1, 400)] + [(None, 3)]
    df = spark.createDataFrame(rows, "id bigint, v bigint")
    def ranked():
        return global_rank(df, [F.col("v").asc_nulls_last()], [F.col("id").asc_nulls_last()], ["v"], tiles=4, partitions=5)

    want = sorted(map(repr, ranked().collect()))
    assert sorted(map(repr, ranked().coalesce(1).collect())) == want
    second = df.limit(0).select("*", *[F.lit(0).alias(c) for c in ("row_number", "rank", "dense_rank", "percent_rank", "tile")]).union(ranked())
    assert sorted(r["row_number"] for r in second.collect()) == list(range(1, 401))
    assert {r["id"] for r in second.collect()} == {r[0] for r in rows}


def test_running_totals_do_not_depend_on_later_partitioning(spark):
    df = spark.createDataFrame([(i, i % 3 or None, 1) for i in range(300)], "request_id bigint, pair bigint, quantity int")
    want = {r["request_id"]: r["request_id"] // 3 for r in df.collect()}
    for change in (lambda d: d, lambda d: d.coalesce(1), lambda d: d.limit(0).union(d)):
        got = change(running_totals(df, ["pair"], "request_id", "quantity", partitions=6))
        assert {r["request_id"]: r["prior_sum"] for r in got.collect()} == want


def test_new_keys_do_not_depend_on_later_partitioning(spark):
    rows = spark.createDataFrame([(i,) for i in range(200)], "request_id bigint").repartition(7)
    existing = spark.createDataFrame([(1000,)], "order_id bigint")
    got = assign_identity(rows, existing, "order_id", ["request_id"]).coalesce(1).collect()
    assert sorted((r["request_id"], r["order_id"]) for r in got) == [(i, 1001 + i) for i in range(200)]


def test_global_rank_splits_a_hot_value(spark, fixed_partitions):
    # A third of the rows share one value; ranks stay exact across partitions.
    values = [5] * 400 + [random.Random(1).randint(0, 100) for _ in range(800)]
    got = _ranked(spark, values, 5)
    counts = got.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in counts) < len(values)
    tiles = {r["tile"]: r["count"] for r in got.groupBy("tile").count().collect()}
    assert tiles == {t: 240 for t in range(1, 6)}


def test_assign_identity_is_dense_and_ordered(spark):
    rows = spark.createDataFrame([(30,), (10,), (20,)], "request_id bigint")
    existing = spark.createDataFrame([(7,), (41,)], "order_id bigint")
    got = sorted((r["request_id"], r["order_id"]) for r in assign_identity(rows, existing, "order_id", ["request_id"]).collect())
    assert got == [(10, 42), (20, 43), (30, 44)]


def test_update_where_reads_old_values_and_keeps_null_condition_rows(spark):
    df = spark.createDataFrame([(1, 100), (2, 101), (None, 102)], "Ssn int, DNUM int")
    change = update_where(df, F.col("Ssn") == 1, {"DNUM": F.lit(102)})
    assert sorted(map(tuple, change.table.collect()), key=str) == sorted([(1, 102), (2, 101), (None, 102)], key=str)
    assert [tuple(r) for r in change.before.collect()] == [(1, 100)]
    assert [tuple(r) for r in change.after.collect()] == [(1, 102)]


def test_delete_where_keeps_rows_where_condition_is_null(spark):
    df = spark.createDataFrame([("a",), (None,), ("b",)], "Name string")
    change = delete_where(df, F.col("Name") == "a")
    assert sorted(map(tuple, change.table.collect()), key=str) == sorted([(None,), ("b",)], key=str)


@pytest.mark.parametrize("right", [[1, 2], [1, None], [], [None], [3, 4]])
def test_not_in_follows_sql(spark, right):
    left = spark.createDataFrame([(1,), (2,), (3,), (None,)], "k bigint")
    r = spark.createDataFrame([(v,) for v in right], "k bigint")
    left.createOrReplaceTempView("not_in_left")
    r.createOrReplaceTempView("not_in_right")
    want = spark.sql(
        "SELECT k FROM not_in_left WHERE k NOT IN (SELECT k FROM not_in_right)"
    ).collect()
    got = not_in(left, "k", r, "k").collect()
    assert _ordered(got) == _ordered(want)


def _ordered(rows):
    return sorted((x[0] for x in rows), key=lambda v: (v is None, v))


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(-5, 9))),
        min_size=1,
        max_size=80,
    ),
    st.integers(1, 6),
)
def test_running_totals_equal_an_ordered_window(spark, items, partitions):
    df = spark.createDataFrame(
        [(i, k, q) for i, (k, q) in enumerate(items)], "request_id bigint, pair bigint, quantity int"
    )
    got = {
        r["request_id"]: (r["prior_sum"], r["prior_nulls"])
        for r in running_totals(df, ["pair"], "request_id", "quantity", partitions).collect()
    }
    w = Window.partitionBy("pair").orderBy("request_id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select(
        "request_id",
        F.coalesce(F.sum("quantity").over(w), F.lit(0)).alias("s"),
        F.coalesce(F.sum(F.col("quantity").isNull().cast("int")).over(w), F.lit(0)).alias("n"),
    ).collect()
    assert got == {r["request_id"]: (r["s"], r["n"]) for r in want}


def test_running_totals_spread_a_hot_key(spark, fixed_partitions):
    # Made-up requests: one key holds half of them.
    rows = [(i, 1 if i % 2 else i % 50, 1) for i in range(2000)]
    df = spark.createDataFrame(rows, "request_id bigint, pair bigint, quantity int")
    got = running_totals(df, ["pair"], "request_id", "quantity", partitions=8)
    sizes = [r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 1000
    hot = [r["prior_sum"] for r in got.where(F.col("pair") == 1).orderBy("request_id").collect()]
    assert hot == list(range(1000))
