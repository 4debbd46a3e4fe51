"""Groups of records that share keys, directly or through others.

Every record starts in a group of its own. In each round the records of a key take the smallest group
among them, and groups that were joined are followed to the one that they ended up in, which doubles how
far a number travels per round. Keys and groups are aggregated before they are joined, so no group is
ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.sources.store import stored


def _followed(moves: DataFrame) -> DataFrame:
    """``moves`` from group to smaller group, each taken to where its chain ends."""
    while True:
        onward = moves.select(F.col("group").alias("to"), F.col("to").alias("further"))
        moves = stored(moves.join(onward, "to", "left").select("group", F.coalesce("further", "to").alias("to"), F.col("further").isNotNull().alias("moved")), "group_moves")
        if not moves.where("moved").limit(1).count():
            return moves.select("group", "to")
        moves = moves.select("group", "to")


def linked_groups(links: DataFrame) -> DataFrame:
    """The smallest ``id`` that each ``id`` is linked with through equal ``key``s.

    ``links`` has a bigint ``id`` and a ``key``, without NULLs. Returns ``id`` and ``group``, one row per id.
    """
    links = stored(links.select("id", "key").distinct(), "links")
    # A key stands for all its records from here on: only its group matters to the other keys.
    groups = stored(links.groupBy("id").agg(F.min("id").alias("group")), "groups")
    while True:
        current = links.join(groups, "id")
        least = current.groupBy("key").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most")
        moves = current.select("key", "group").distinct().join(least, "key").where("group > least").groupBy("group").agg(F.min("least").alias("to"))
        moves = stored(moves, "group_moves")
        if not moves.limit(1).count():
            return groups
        groups = stored(groups.join(_followed(moves), "group", "left").select("id", F.coalesce("to", "group").alias("group")), "groups")
