"""Packing documents into as few training sequences of fixed length as possible.

Documents become token ids, and only those longer than a sequence are cut. The number of pieces of
each length, a histogram no larger than a sequence is long, is all that the driver needs to plan the
sequences (see :mod:`shopfloor.llm.packing_plan`). The plan says where the first, second, ... piece
of each length goes. Pieces are numbered per length within their task, and per task by how many
earlier tasks hold, so no length, however frequent, is gathered anywhere.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.llm.common import read_table, store
from shopfloor.llm.packing_plan import plan_bins
from shopfloor.llm.tokens import REMEMBERED, encoder, share_tokenizer, tokenizer_path

SEQUENCE_TOKENS = 2048
#: Token that ends every document.
END_ID = 0

#: Documents that are encoded at a time: more share more words, and take more memory.
_TEXTS = 300

_PIECE_FIELDS = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_NUMBER_FIELDS = [T.StructField("task", T.LongType()), T.StructField("number", T.LongType())]

Batches = Iterator[pa.RecordBatch]


def _cutter(spark: SparkSession, tokenizer: str | None, sequence_tokens: int, remembered: int = REMEMBERED) -> Callable[[Batches], Batches]:
    """A function from batches of documents to batches of their pieces."""
    shared = share_tokenizer(spark.sparkContext, tokenizer or tokenizer_path())
    end, width = np.array([END_ID], dtype="<u4").tobytes(), 4 * sequence_tokens

    def run(batches: Batches) -> Batches:
        encode = encoder(shared.value, remembered)
        names = ["doc_id", "piece", "start", "length", "ids"]
        for whole in batches:
            for at in range(0, whole.num_rows, _TEXTS):
                batch = whole.slice(at, _TEXTS)
                pieces = []
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text")).to_pylist()):
                    ids += end
                    for number, begin in enumerate(range(0, len(ids), width)):
                        part = ids[begin : begin + width]
                        pieces.append((doc_id, number, begin // 4, len(part) // 4, part))
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pieces), types)], names)

    return run


def _counter(capacity: int) -> Callable[[Batches], Batches]:
    """Adds to pieces their task and their number among the task's pieces of equal length."""

    def run(batches: Batches) -> Batches:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False)
            order = np.argsort(length, kind="stable")
            ordered = length[order]
            first = np.searchsorted(ordered, ordered)
            number = np.empty(len(length), dtype=np.int64)
            number[order] = seen[ordered] + np.arange(len(length)) - first
            seen += np.bincount(length, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(length), task)), pa.array(number)], [*batch.schema.names, "task", "number"])

    return run


def _ids_and_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def token_pieces(docs: DataFrame, tokenizer: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """The token ids of every document, cut into pieces of at most ``sequence_tokens``.

    Reads ``doc_id`` and ``text`` (NULL: empty); ``tokenizer`` is the tokenizer's file. Returns
    ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before it), ``length`` and ``ids``
    (little-endian unsigned 32-bit numbers). Each document ends with one end token, so every row of
    ``docs`` gives at least one piece.
    """
    return _ids_and_texts(docs).mapInArrow(_cutter(docs.sparkSession, tokenizer, sequence_tokens), _PIECE_FIELDS)


def _numbered_pieces(docs: DataFrame, tokenizer: str | None, sequence_tokens: int, remembered: int = REMEMBERED) -> DataFrame:
    """:func:`token_pieces`, numbered by the same Python worker that cuts them."""
    cut, count = _cutter(docs.sparkSession, tokenizer, sequence_tokens, remembered), _counter(sequence_tokens)
    return _ids_and_texts(docs).mapInArrow(lambda batches: count(cut(batches)), f"{_PIECE_FIELDS}, task bigint, number bigint")


def _places(histogram: dict[int, int], capacity: int):
    """A column function from length and number to sequence and offset, by the plan."""
    base = max(histogram.values(), default=0) + 1
    seen, first = dict.fromkeys(histogram, 0), 0
    runs = []  # from which piece on; first sequence; offset of the first copy; copies per sequence
    for counts, times in plan_bins(histogram, capacity):
        offset = 0
        for length, copies in counts.items():
            runs.append((length * base + seen[length], first, offset, copies))
            seen[length] += copies * times
            offset += length * copies
        first += times
    begin, sequence, offset, copies = np.array(sorted(runs), dtype=np.int64).reshape(-1, 4).T

    @F.arrow_udf(T.StructType().add("sequence_id", "long").add("offset", "long"))
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        size = length.to_numpy(zero_copy_only=False)
        key = size * base + number.to_numpy(zero_copy_only=False)
        run = np.searchsorted(begin, key, side="right") - 1
        bin_, copy = np.divmod(key - begin[run], copies[run])
        return pa.StructArray.from_arrays([pa.array(sequence[run] + bin_), pa.array(offset[run] + copy * size)], ["sequence_id", "offset"])

    return place


def _placed(numbered: DataFrame, capacity: int) -> DataFrame:
    """Stores numbered pieces, plans their sequences, and puts places where the numbers were."""
    numbered = store(numbered, "pieces")
    counts = numbered.groupBy("task", "length").agg(F.count("*").alias("n"))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    place = _places(histogram, capacity)(F.col("length"), F.col("number") + F.col("before"))
    kept = [c for c in numbered.columns if c not in ("task", "number")]
    return numbered.join(before, ["task", "length"]).withColumn("place", place).select(*kept, "place.*")


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece a place in a sequence: adds ``sequence_id`` and ``offset``.

    ``pieces`` needs a ``length`` from 1 to ``sequence_tokens`` and no column named ``task``,
    ``number`` or like the two added ones. The pieces of a sequence follow each other from offset 0
    without gaps. An empty table gives an empty table.
    """
    fields = T.StructType([*pieces.schema.fields, *_NUMBER_FIELDS])
    return _placed(pieces.mapInArrow(_counter(sequence_tokens), fields), sequence_tokens)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS, remembered: int = REMEMBERED) -> DataFrame:
    """Tokenise ``docs`` and pack them; see :func:`token_pieces` and :func:`pack` for the columns.

    ``remembered`` is how many encoded words a worker keeps: fewer take less memory and more time.
    """
    return _placed(_numbered_pieces(docs, tokenizer, sequence_tokens, remembered), sequence_tokens)


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with a checksum of its ids and its place in a sequence."""
    pieces = _numbered_pieces(read_table(spark, folder, "documents"), None, SEQUENCE_TOKENS)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "task", "number")
    return _placed(digests, SEQUENCE_TOKENS)
