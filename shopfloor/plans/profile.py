"""Profile of the retail tables: gaps and uneven keys, seen before anything is joined."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.sources.schemas import RETAIL_TABLES
from shopfloor.sources.tables import RetailData, at_folder

#: Binary logarithm of a sketch's registers: 2 ** 14 of them count different values with a standard error under 1%.
DISTINCT_SIZE = 14
#: Values that a task counts per column; the heaviest value's count is then off by under 0.2% of the rows.
COUNTED_VALUES = 1000


def profile_table(rows: DataFrame, name: str) -> DataFrame:
    """One row per column of ``rows``: rows, NULLs, different values and rows with the heaviest value.

    The table is read once. Sketches of fixed size stand for the values, so a task hands on the same
    few kilobytes per column however many rows and values it has read. Rows and NULLs are exact.
    """
    figures, found = [F.count(F.lit(1)).alias("row_count")], []
    for i, column in enumerate(rows.columns):
        value = F.col(f"`{column}`")
        figures += [
            F.count(value).alias(f"known_{i}"),
            # Hashed, as the sketch would pass over empty texts.
            F.hll_sketch_estimate(F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), DISTINCT_SIZE)).alias(f"distinct_{i}"),
            F.expr(f"approx_top_k(`{column}`, 1, {COUNTED_VALUES}) FILTER (WHERE `{column}` IS NOT NULL)").alias(f"top_{i}"),
        ]
        known = F.col(f"known_{i}")
        # Where no value stands out, the sketch names none; the heaviest then holds one row or little more.
        top = F.coalesce(F.get(f"top_{i}", F.lit(0))["count"], F.least(known, F.lit(1)))
        found.append(
            F.struct(
                F.lit(column).alias("column_name"),
                "row_count",
                (F.col("row_count") - known).alias("null_count"),
                F.col(f"distinct_{i}").alias("distinct_count"),
                F.least(top, known).alias("top_count"),
            )
        )
    return rows.agg(*figures).select(F.lit(name).alias("table_name"), F.inline(F.array(*found)))


def profile_tables(data: RetailData, tables: tuple[str, ...] = (*RETAIL_TABLES, "restock_history")) -> DataFrame:
    """:func:`profile_table` for each of ``tables``."""
    return reduce(DataFrame.unionByName, (profile_table(data[name], name) for name in tables))


run_profile_tables = at_folder(profile_tables)
