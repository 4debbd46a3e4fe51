"""Mixing sources to target weights by systematic sampling.

Each source gets a share of the corpus's words by weight, up to a limit of repeats. Within a source
every document has the same expected number of copies: its source's target over its source's size.
These expectations are summed up in order of document size, one random offset per source is added,
and a document is emitted once for every whole number that its stretch of the sum crosses. So each
document appears the expected number of times, rounded down or up, and as long and short documents
alternate evenly between the two, the words taken stay within about one document of the target.

The prefix sums run over sorted ranges, so a source with a third of all rows is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.llm.common import read_table, unused_name, word_count
from shopfloor.operators.running import running_totals

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEED = 20

#: Expected copies are counted in units of 2^-24, so that sums are exact and reruns agree.
_UNIT = 1 << 24


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source for a table of ``source`` and ``size``, one row per source.

    Sources in code-point order, NULL last, weigh ``weights``, repeating, and share the sum of all
    sizes. No target exceeds ``max_repeats`` times its source's size; what is cut off goes to the
    others by weight. All of that is one level: a source gets its weight times the level, or its
    limit if that is lower. Returns ``source``, ``source_size`` and ``target``.
    """
    # These windows see one row per source, not the documents.
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights) + 1
    limit = F.col("source_size") * max_repeats
    sources = sizes.select("source", F.col("size").alias("source_size")).withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), place))
    # Sources reach their limits in order of limit over weight; before each one, this is the level
    # at which the rest would share what is left.
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spent = F.coalesce(F.sum(limit).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sharing = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    levels = sources.withColumn("level", (F.sum("source_size").over(everything) - spent) / sharing)
    reached = F.min(F.when(F.col("level") * F.col("weight") <= limit, F.struct(limit / F.col("weight"), "level"))).over(everything)
    level = F.coalesce(reached["level"], F.lit(0.0))
    return levels.select("source", "source_size", F.least(limit.cast("double"), F.col("weight") * level).alias("target"))


def sampled_copies(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """How often the mix takes each document.

    Reads ``doc_id``, ``source`` and ``text``. Returns one row per input row: ``doc_id``, ``source``,
    ``size`` (words; 0 for NULL), ``source_size``, ``target`` and ``copies``, at most
    ``max_repeats``. NULL is a source of its own. The same input and seed give the same result.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"))
    targets = source_targets(totals, weights, max_repeats).select(F.col("source").alias("of"), "source_size", "target")
    expected = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    wanted = sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).withColumn("expected", F.least(F.round(expected * _UNIT), F.lit(max_repeats * _UNIT)).cast("bigint"))
    summed = running_totals(wanted, ["source"], [F.col("size").desc(), F.col("doc_id")], "expected")
    begin = F.col("prior_sum") + F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(_UNIT))
    copies = F.shiftright(begin + F.col("expected"), 24) - F.shiftright(begin, 24)
    return summed.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, in the same columns.

    Rows that repeat a ``doc_id`` (or have none) and agree in source and size share their copies.
    """
    size, n, total, place = (unused_name(docs, c) for c in ("mix_size", "mix_rows", "mix_copies", "mix_place"))
    keys = [F.col("doc_id").alias("k_id"), F.col("source").alias("k_source"), F.col("size").alias("k_size")]
    taken = sampled_copies(docs, weights, max_repeats, seed).groupBy(*keys).agg(F.sum("copies").alias(total), F.count("*").alias(n)).where(F.col(total) > 0)
    counted = docs.withColumn(size, word_count(F.col("text"))).alias("d")
    same = F.col("d.doc_id").eqNullSafe(F.col("t.k_id")) & F.col("d.source").eqNullSafe(F.col("t.k_source")) & (F.col(f"d.{size}") == F.col("t.k_size"))
    rows = counted.join(taken.alias("t"), same).select("d.*", f"t.{n}", f"t.{total}")
    alike = Window.partitionBy("doc_id", "source", size).orderBy("doc_id")
    rows = rows.withColumn(place, F.when(F.col(n) > 1, F.row_number().over(alike)).otherwise(1))
    share = F.floor(F.col(total) * F.col(place) / F.col(n)) - F.floor(F.col(total) * (F.col(place) - 1) / F.col(n))
    return rows.withColumn(place, F.explode(F.array_repeat(F.lit(1), share.cast("int")))).select(*docs.columns)


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its source's size and target and the words the mix takes of it."""
    copies = sampled_copies(read_table(spark, folder, "documents"))
    return copies.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
