"""Connected components of a graph held as a table of edges, at any size.

Alternates two star steps: every node first hands its larger neighbours to its smallest
neighbour, then its smaller ones. Chains shrink by a constant factor or more per round, so even
long ones need few rounds. No step gathers a component, and nothing is sent to the driver but the
edge count and a checksum that show when a round changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.common import store


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` run from the larger node ``a`` to the smaller ``b``."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` to the smallest node it is connected with.

    ``edges`` holds two bigint columns; direction, repeats and loops do not matter, and edges with
    a NULL end connect nothing. Returns ``node`` and ``component``, one row per node that is not
    itself the smallest of its component; an empty table of edges gives an empty table.
    """
    first, second = (F.col(c).cast("bigint") for c in edges.columns[:2])
    current = store(
        edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"), first.isNull().alias("x"), second.isNull().alias("y"))
        .where("a > b and not x and not y")
        .select("a", "b")
        .distinct(),
        "components",
    )
    checksum = [F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))]
    before = current.agg(*checksum).first()
    while before[0]:
        current = store(_small_star(_large_star(current).distinct()).distinct(), "components")
        after = current.agg(*checksum).first()
        if after == before:
            break
        before = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
