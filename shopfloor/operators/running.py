"""Exact running totals per key without sending a key's rows to one task.

``Window.partitionBy(key).orderBy(o)`` processes all rows of a key in one task. Here totals run
within sorted ranges (see :mod:`shopfloor.operators.ranges`), so a key holding a large share of the
rows is spread over several tasks, and each range adds what earlier ranges hold of the same key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.operators.ranges import PLACE, RANGE, sorted_ranges


def running_totals(
    df: DataFrame,
    keys: list[str],
    order_by: str | list[Column],
    value: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``prior_sum`` and ``prior_nulls``: over earlier rows of the same key in ``order_by``
    order, the sum of the non-NULL ``value``s and the number of NULL ones.

    ``order_by`` must be unique within a key. ``value`` is a whole number. NULL is a key like any
    other.
    """
    order = [F.col(order_by)] if isinstance(order_by, str) else order_by
    rows = sorted_ranges(df, [*(F.col(k) for k in keys), *order], partitions)
    amount, missing = F.col(value).cast("bigint"), F.col(value).isNull().cast("bigint")

    by_range = rows.groupBy(RANGE, *keys).agg(F.sum(amount).alias("_sum"), F.sum(missing).alias("_nulls"))
    earlier = Window.partitionBy(*keys).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    carried = by_range.select(
        F.col(RANGE).alias("_r"),
        *(F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)),
        F.sum("_sum").over(earlier).alias("_carried_sum"),
        F.sum("_nulls").over(earlier).alias("_carried_nulls"),
    ).where("_carried_nulls is not null")  # only keys that an earlier range holds too

    before = Window.partitionBy(RANGE, *keys).orderBy(PLACE).rowsBetween(Window.unboundedPreceding, -1)
    local = rows.select("*", F.sum(amount).over(before).alias("_before_sum"), F.sum(missing).over(before).alias("_before_nulls"))
    same = F.col(RANGE) == F.col("_r")
    for i, k in enumerate(keys):
        same &= F.col(k).eqNullSafe(F.col(f"_k{i}"))

    def total(*parts: str) -> Column:
        return sum((F.coalesce(F.col(p), F.lit(0)) for p in parts), F.lit(0)).cast("bigint")

    return local.join(carried, same, "left").select(
        *df.columns,
        total("_before_sum", "_carried_sum").alias("prior_sum"),
        total("_before_nulls", "_carried_nulls").alias("prior_nulls"),
    )
