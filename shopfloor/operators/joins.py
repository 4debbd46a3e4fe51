"""Join helpers: a NULL-aware anti join that does not broadcast its subquery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_in(left: DataFrame, left_col: str, right: DataFrame, right_col: str) -> DataFrame:
    """Rows of ``left`` where ``left_col NOT IN (SELECT right_col FROM right)``, SQL semantics.

    If ``right`` yields a NULL, no row survives; a NULL ``left_col`` survives only when
    ``right`` is empty. Planned as a shuffled ``left_anti`` join plus two scalar subqueries
    (does ``right`` hold a NULL, is it empty) instead of Spark's NULL-aware anti join, which
    must broadcast the whole subquery.
    """
    keys = right.select(F.col(right_col).alias("__k"))
    has_null = keys.agg(F.coalesce(F.max(F.col("__k").isNull()), F.lit(False))).scalar()
    size = keys.agg(F.count(F.lit(1))).scalar()
    survivors = left.join(
        keys.where(F.col("__k").isNotNull()).distinct(),
        F.col(left_col) == F.col("__k"),
        "left_anti",
    )
    return survivors.where((size == 0) | (~has_null & F.col(left_col).isNotNull()))
