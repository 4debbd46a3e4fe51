"""Equal groups (NTILE) over all rows without sorting them.

A row's group depends only on where the few limits between groups lie. Each limit is the row at a known
position, and counting finds it: the range of values is cut into bins, one aggregate counts the rows per
bin, and the search goes on within the bin that holds the position. All limits of all columns are narrowed
by the same pass, and a pass moves only counts. Rows equal to a limit are told apart by a unique id in the
same way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 1024


@dataclass
class _Search:
    """The row at place ``rank`` (from 1) by ``key`` among rows with ``among``; it lies in low..high."""

    key: Column
    among: Column
    rank: int
    low: int
    high: int


def _narrow(df: DataFrame, searches: list[_Search]) -> None:
    """Narrow every search to one value; ``rank`` becomes the place among the rows that share it."""
    while open_ := [s for s in searches if s.low < s.high]:
        widths = [(s.high - s.low) // BINS + 1 for s in open_]
        bins = []
        for i, (s, width) in enumerate(zip(open_, widths)):
            place = F.call_function("div", s.key - s.low, F.lit(width))
            bins.append(F.when(s.among & s.key.between(s.low, s.high), F.struct(F.lit(i).alias("search"), place.alias("bin"))))
        found = df.select(F.explode(F.array(*bins)).alias("at")).where("at is not null").groupBy("at.search", "at.bin").count()
        counts = sorted(tuple(r) for r in found.collect())
        for i, (s, width) in enumerate(zip(open_, widths)):
            for _, place, count in (c for c in counts if c[0] == i):
                if s.rank <= count:
                    s.low += place * width
                    s.high = min(s.high, s.low + width - 1)
                    break
                s.rank -= count
            else:
                raise ValueError("rows changed between passes; store them first")


def with_tiles(df: DataFrame, scores: dict[str, str], unique: str, tiles: int) -> DataFrame:
    """``df`` with a column per entry of ``scores``: the row's group from 1 to ``tiles`` in the ascending
    order of another column, NULL last, then of ``unique``.

    The ordering columns and ``unique`` are whole numbers; ``unique`` has no NULL and no value twice. The
    first groups hold one row more where the rows do not divide evenly, as with NTILE. ``df`` is read once
    per pass, so it should be stored.
    """
    names = [*scores.values(), unique]
    bounds = df.agg(F.count("*"), *(f(c) for c in names for f in (F.min, F.max))).first()
    rows, limits = bounds[0], {c: (bounds[1 + 2 * i] or 0, bounds[2 + 2 * i] or 0) for i, c in enumerate(names)}
    keys = {c: F.coalesce(F.col(c).cast("bigint"), F.lit(limits[c][1] + 1).cast("bigint")) for c in scores.values()}
    small, larger = divmod(rows, tiles)
    ends = [k * small + min(k, larger) for k in range(1, tiles)]
    searches = {c: [_Search(keys[c], F.lit(True), end, limits[c][0], limits[c][1] + 1) for end in ends if 0 < end < rows] for c in scores.values()}
    _narrow(df, [s for found in searches.values() for s in found])
    ties = {c: [_Search(F.col(unique).cast("bigint"), keys[c] == s.low, s.rank, *limits[unique]) for s in found] for c, found in searches.items()}
    _narrow(df, [s for found in ties.values() for s in found])

    def tile(column: str) -> Column:
        after = F.lit(1)
        for value, tie in zip(searches[column], ties[column]):
            beyond = (keys[column] > value.low) | ((keys[column] == value.low) & (F.col(unique) > tie.low))
            after += beyond.cast("int")
        return after

    return df.withColumns({score: tile(column) for score, column in scores.items()})
