"""Rows cut into sorted ranges whose numbers are stored with the rows.

``Window.orderBy(...)`` without a partition key sends every row to one task, and one partitioned by
a hot key sends that key's rows to one task. Ranking and running totals therefore work on ranges of
about equal size: rows are range-partitioned on the full sort key, sorted, numbered and
checkpointed to the shared folder. Built-in windows then work within each range, and a table with
one row per range carries what earlier ranges add. As the range number is a column, results do not
depend on how Spark partitions the rows later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGE = "_range"
PLACE = "_place"

# monotonically_increasing_id() holds the partition's number above 33 bits for the row's place.
_PLACE_BITS = 33


def sorted_ranges(df: DataFrame, keys: list[Column], partitions: int | None = None) -> DataFrame:
    """``df`` with the number of each row's range and its place there (from 0), in ``keys`` order."""
    # Without a count, adaptive execution may merge neighbouring small ranges (order is kept).
    ranged = df.repartitionByRange(*keys) if partitions is None else df.repartitionByRange(
        partitions, *keys
    )
    stored = (
        ranged.sortWithinPartitions(*keys)
        .withColumn(PLACE, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    return stored.withColumn(RANGE, F.shiftright(PLACE, _PLACE_BITS)).withColumn(
        PLACE, F.col(PLACE).bitwiseAND((1 << _PLACE_BITS) - 1)
    )
