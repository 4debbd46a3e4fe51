"""Exact global ranking without a single-partition window.

Rows are numbered within sorted ranges (see :mod:`shopfloor.operators.ranges`), so even a value
held by a third of all rows is spread over several tasks. One row per range then says how many rows
and different values come before it, and whether its first value continues the last one.

Results equal ROW_NUMBER, RANK, DENSE_RANK, PERCENT_RANK and NTILE over the whole input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.operators.ranges import PLACE, RANGE, sorted_ranges


def _before_each_range(local: DataFrame, value_cols: list[str]) -> DataFrame:
    """One row per range: what to add to the numbers counted within it."""
    values = F.struct(*value_cols)
    ranges = local.groupBy(RANGE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("_rank").alias("last_rank"),
        F.max("_dense").alias("distinct"),
        F.min_by(values, PLACE).alias("first_values"),
        F.max_by(values, PLACE).alias("last_values"),
    )
    # These windows see one row per range, not the table.
    order = Window.orderBy(RANGE)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranges = ranges.select(
        "*",
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("rows").over(everything).alias("total"),
        (
            (F.row_number().over(order) > 1)
            & F.col("first_values").eqNullSafe(F.lag("last_values").over(order))
        ).alias("continues"),
    )
    # The rank at which the range's last value started, if it started in this range.
    started = F.when(
        (F.col("last_rank") > 1) | ~F.col("continues"), F.col("rows_before") + F.col("last_rank")
    )
    merged = F.sum(F.col("continues").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return ranges.select(
        RANGE,
        "rows_before",
        "total",
        F.when(F.col("continues"), F.last(started, ignorenulls=True).over(earlier))
        .otherwise(F.col("rows_before") + 1)
        .alias("first_rank"),
        (F.coalesce(F.sum("distinct").over(earlier), F.lit(0)) - merged).alias("dense_before"),
    )


def _tile(row_number: Column, total: Column, tiles: int) -> Column:
    """NTILE: the first ``total mod tiles`` tiles hold one row more than the others."""
    small = F.floor(total / tiles).cast("bigint")
    larger = total - small * tiles
    in_larger = larger * (small + 1)
    return F.when(
        row_number <= in_larger, F.floor((row_number - 1) / (small + 1)) + 1
    ).otherwise(larger + F.floor((row_number - in_larger - 1) / F.greatest(small, F.lit(1))) + 1)


def global_rank(
    df: DataFrame,
    order_by: list[Column],
    tie_breakers: list[Column],
    value_cols: list[str],
    tiles: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add row_number, rank, dense_rank, percent_rank (and tile) over all rows of ``df``.

    ``order_by`` gives the ranking order over ``value_cols``; rows equal in ``value_cols`` are
    peers for rank, dense_rank and percent_rank. ``tie_breakers`` must make the order total;
    they fix row_number and tile. ``tiles`` adds NTILE(tiles).
    """
    within = Window.partitionBy(RANGE).orderBy(*order_by)
    local = sorted_ranges(df, [*order_by, *tie_breakers], partitions).select(
        "*", F.rank().over(within).alias("_rank"), F.dense_rank().over(within).alias("_dense")
    )
    row_number = (F.col("rows_before") + F.col(PLACE) + 1).cast("bigint")
    rank = F.when(F.col("_rank") == 1, F.col("first_rank")).otherwise(
        F.col("rows_before") + F.col("_rank")
    )
    columns = [
        row_number.alias("row_number"),
        rank.cast("bigint").alias("rank"),
        (F.col("dense_before") + F.col("_dense")).cast("bigint").alias("dense_rank"),
        F.when(F.col("total") > 1, (rank - 1) / (F.col("total") - 1)).otherwise(0.0)
        .cast("double").alias("percent_rank"),
    ]
    if tiles:
        columns.append(_tile(row_number, F.col("total"), tiles).cast("int").alias("tile"))
    return local.join(_before_each_range(local, value_cols), RANGE).select(*df.columns, *columns)
