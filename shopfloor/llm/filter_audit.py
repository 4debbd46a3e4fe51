"""How filters of a text corpus overlap, for every order in which they could be applied.

What a filter seems to remove depends on the filters before it. The audit therefore covers all
orders. Documents are summed up by the set of filters that they fail, their mask. In the
lexicographic list of orders, those in which a mask is removed at a given step, by a given filter,
form ranges: a range's start is the Lehmer rank of the filters applied up to that step. Each mask adds
its documents where such a range starts and takes them off where it ends; a running sum over the
list then gives what every step of every order removes. The work on the corpus is one count per mask,
whatever the number of orders.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.llm.common import encoded_array, read_table, store

CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"
_LAST_ID = (1 << 63) - 1


def lehmer_rank(prefix: Sequence[int], size: int) -> int:
    """Place, from 0, of the first permutation of ``range(size)`` that starts with ``prefix``."""
    left, rank = list(range(size)), 0
    for place, item in enumerate(prefix, 1):
        rank += left.index(item) * factorial(size - place)
        left.remove(item)
    return rank


def rank_changes(size: int) -> list[tuple[int, int, int, int]]:
    """``(mask, step, rank, change)``: where ranges of orders that remove a mask start and end.

    Summed up to a rank, the changes of a mask and step are 1 if that order removes documents with
    this mask at this step, else 0.
    """
    changes: Counter = Counter()
    for step in range(1, size + 1):
        for prefix in permutations(range(size), step):
            first = lehmer_rank(prefix, size)
            passed = sum(1 << f for f in prefix[:-1])
            for mask in range(1 << size):
                if mask >> prefix[-1] & 1 and not mask & passed:
                    changes[mask, step, first] += 1
                    changes[mask, step, first + factorial(size - step)] -= 1
    return [(*key, change) for key, change in sorted(changes.items()) if change]


def audit_orders(judged: DataFrame, filters: Sequence[str], part: str, losses: Mapping[str, str]) -> DataFrame:
    """One row per value of ``part``, order of ``filters`` and step.

    ``judged`` has a boolean column per filter, true where a row fails it (NULL: it passes), and
    ``losses`` maps names of output columns to boolean columns that mark rows whose removal is to be
    counted. Columns of the result, counted within the part:

    - ``part``, ``filter_order`` (the filters' names in a row) and ``step`` (from 1)
    - ``kept``: rows left after the step; ``removed``: rows that it removes
    - ``redundant``: rows that fail its filter but went earlier
    - ``unique_fails``: rows that fail no other filter
    - each of ``losses``: marked rows among the removed
    - ``shapley``: rows that its filter removes, summed over all orders

    An empty table gives no rows. The number of orders is the factorial of the number of filters,
    so up to seven filters are sensible.
    """
    size, names = len(filters), list(losses)
    mask = sum((F.when(F.col(f), 1 << i).otherwise(0) for i, f in enumerate(filters)), F.lit(0))
    marked = [F.count_if(F.col(column)).alias(name) for name, column in losses.items()]
    masks = store(judged.groupBy(F.col(part).alias("part"), mask.alias("mask")).agg(F.count("*").alias("removed"), *marked), "filter-masks")
    spark, counts = judged.sparkSession, ["removed", *names]

    changes = spark.createDataFrame(rank_changes(size), "mask int, step int, rank int, change int")
    edges = masks.join(F.broadcast(changes), "mask").groupBy("part", "step", "rank").agg(*(F.sum(F.col(c) * F.col("change")).alias(c) for c in counts))

    orders = [(rank, step, "".join(filters[f] for f in order), order[step - 1]) for rank, order in enumerate(permutations(range(size))) for step in range(1, size + 1)]
    table = spark.createDataFrame(orders, "rank int, step int, filter_order string, filter int")
    fails = F.array(*(F.sum(F.when(F.col("mask").bitwiseAND(1 << i) > 0, F.col("removed")).otherwise(0)) for i in range(size)))
    alone = F.array(*(F.sum(F.when(F.col("mask") == 1 << i, F.col("removed")).otherwise(0)) for i in range(size)))
    totals = masks.groupBy("part").agg(F.sum("removed").alias("rows"), fails.alias("fails"), alone.alias("alone"))
    cells = (
        totals.withColumn("rank", F.explode(F.sequence(F.lit(0), F.lit(factorial(size) - 1))))
        .join(F.broadcast(table), "rank")
        .join(edges, ["part", "step", "rank"], "left")
    )
    along = Window.partitionBy("part", "step").orderBy("rank")
    summed = cells.withColumns({c: F.coalesce(F.sum(c).over(along), F.lit(0)).cast("bigint") for c in counts})
    return summed.select(
        "part",
        "filter_order",
        "step",
        (F.col("rows") - F.sum("removed").over(Window.partitionBy("part", "rank").orderBy("step"))).alias("kept"),
        "removed",
        (F.col("fails")[F.col("filter")] - F.col("removed")).alias("redundant"),
        F.col("alone")[F.col("filter")].alias("unique_fails"),
        *names,
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )


_MEASURED = T.StructType().add("words", "long").add("different", "long").add("capitals", "long").add("chars", "long").add("symbols", "long").add("digest", "binary")


@F.arrow_udf(_MEASURED)
def _measure(text: pa.Array) -> pa.Array:
    """Counts of words and characters, and a digest that equal texts share."""
    rows = []
    for value in encoded_array(text):
        words = value.split()
        without = [len(value.translate(None, found)) for found in (CAPITALS, SYMBOLS, bytes(range(128, 192)))]
        capitals, symbols = len(value) - without[0], len(value) - without[1]
        rows.append((len(words), len(set(words)), capitals, without[2], symbols, hashlib.blake2b(value, digest_size=16).digest()))
    columns = list(zip(*rows)) or [()] * 6
    return pa.StructArray.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:5]), pa.array(columns[5], pa.binary())], _MEASURED.fieldNames())


def judge_texts(docs: DataFrame, min_words: int = 100, min_different: int = 80, max_capitals: int = 10) -> DataFrame:
    """Per row of ``docs`` its ``doc_id``, ``part`` and which of five filters it fails.

    - ``A``: fewer than ``min_words`` words
    - ``B``: under ``min_different`` percent of its words are different ones
    - ``C``: over ``max_capitals`` percent of its characters are capitals from A to Z
    - ``D``: it holds one of ``#$%&*|``
    - ``E``: a row with a smaller ``doc_id`` has the same text

    ``part`` is the row's ``lang``. NULL texts and languages count as empty ones; a NULL ``doc_id``
    counts as the largest. Rows that repeat a ``doc_id`` and text are not copies of each other.
    """
    of = F.col("of")
    measured = store(
        docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), _measure(F.col("text").cast("string")).alias("of")).select(
            "doc_id",
            "part",
            (of.words < min_words).alias("A"),
            (100 * of.different < min_different * of.words).alias("B"),
            (100 * of.capitals > max_capitals * of.chars).alias("C"),
            (of.symbols > 0).alias("D"),
            of.digest.alias("digest"),
            F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LAST_ID)).alias("place"),
        ),
        "filter-verdicts",
    )
    # Joined by document as well as text, so that thousands of copies do not meet in one task.
    first = measured.groupBy("digest").agg(F.min("place").alias("place")).withColumn("first", F.lit(True))
    return measured.join(first, ["digest", "place"], "left").select("doc_id", "part", *"ABCD", F.col("first").isNull().alias("E"))


def run_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The five filters over all documents, by language, with good and toxic documents lost."""
    judged = judge_texts(read_table(spark, folder, "documents"))
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return audit_orders(judged.join(labels, "doc_id", "left"), "ABCDE", "part", {"good_lost": "good", "toxic_lost": "toxic"})
