"""Row updates, deletes and key assignment over immutable DataFrames.

Parquet tables have no UPDATE or DELETE, so each mutation returns the new table together with
the before and after images of the rows it changed; change jobs (audit, price history) consume
those images.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.ranking import global_rank


@dataclass
class Mutation:
    """A changed table and the images of the rows the change touched."""

    table: DataFrame
    before: DataFrame
    after: DataFrame


def update_where(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> Mutation:
    """``UPDATE df SET col = expr ... WHERE condition``.

    Expressions and the condition read the old values; rows where the condition is false or NULL
    stay as they are.
    """
    hit = F.coalesce(condition, F.lit(False))
    marked = df.withColumn("__hit", hit)
    table = marked.select(
        *[
            F.when(F.col("__hit"), assignments[c]).otherwise(F.col(c)).alias(c)
            if c in assignments
            else F.col(c)
            for c in df.columns
        ]
    )
    before = marked.where(F.col("__hit")).drop("__hit")
    after = (
        marked.where(F.col("__hit"))
        .select(*[assignments[c].alias(c) if c in assignments else F.col(c) for c in df.columns])
    )
    return Mutation(table, before, after)


def update_join(
    df: DataFrame, source: DataFrame, keys: list[str], assignments: dict[str, Column]
) -> Mutation:
    """``UPDATE df SET ... FROM df JOIN source ON keys``; ``source`` must be unique per key.

    ``assignments`` may read columns of both sides; rows without a match are unchanged.
    """
    src = source.withColumn("__matched", F.lit(True))
    joined = df.join(src, keys, "left")
    hit = F.coalesce(F.col("__matched"), F.lit(False))
    table = joined.select(
        *[
            F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
            for c in df.columns
        ]
    )
    before = joined.where(hit).select(*df.columns)
    after = joined.where(hit).select(
        *[assignments[c].alias(c) if c in assignments else F.col(c) for c in df.columns]
    )
    return Mutation(table, before, after)


def delete_where(df: DataFrame, condition: Column) -> Mutation:
    """``DELETE FROM df WHERE condition``; rows where it is NULL stay."""
    hit = F.coalesce(condition, F.lit(False))
    return Mutation(df.where(~hit), df.where(hit), df.limit(0))


def delete_matching(df: DataFrame, keys: DataFrame, cols: list[str]) -> Mutation:
    """``DELETE FROM df WHERE (cols) IN (SELECT cols FROM keys)``; NULL keys never match."""
    k = keys.select(*cols).dropna(how="any")
    k = k.distinct()
    return Mutation(df.join(k, cols, "left_anti"), df.join(k, cols, "left_semi"), df.limit(0))


def assign_identity(
    rows: DataFrame,
    existing: DataFrame,
    id_col: str,
    order_by: list[str],
) -> DataFrame:
    """Give ``rows`` new keys ``max(existing id_col) + 1, + 2, ...`` in ``order_by`` order.

    The position is an exact distributed row number (no single-partition window), so the keys
    are dense and the same on every run over the same input.
    """
    base = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint")).scalar()
    ranked = global_rank(
        rows,
        order_by=[F.col(c) for c in order_by],
        tie_breakers=[],
        value_cols=list(order_by),
    )
    return ranked.withColumn(id_col, base + F.col("row_number")).drop(
        "row_number", "rank", "dense_rank", "percent_rank"
    )
