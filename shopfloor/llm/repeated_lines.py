"""Removal of lines that many documents share, kept up to date as documents come and go.

A :class:`LineIndex` is a folder that says in how many documents each line occurs. Every batch of
added or removed documents appends its changes to the table of counts, so counts are exact and a
batch can be taken back. Lines that reach the limit also enter the cuckoo filter of their shard, and
those that fall below it are deleted from there; neither needs the other lines.

To clean documents, their lines go to the filters of their shards. Nearly all are turned away there,
and only the rest is looked up in the table of counts, so false alarms of a filter have no effect.
The few lines that make up a large share of all are looked up before anything is shuffled.
"""

from __future__ import annotations

import hashlib
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.llm.common import encoded, encoded_array, read_table, store, unused_name
from shopfloor.session import new_output_dir

#: A line's shard is the number in the first two bytes of its digest.
SHARDS = 1 << 16
#: Lines with more than one in this many of all occurrences are looked up first; there are fewer of
#: them than this.
FREQUENT = 1 << 16
_LAST_ID = (1 << 63) - 1


def line_keys(text: bytes) -> list[bytes]:
    """The lines of a text as they are compared: without white space around, A-Z in lower case."""
    return [line.strip().lower() for line in text.split(b"\n")]


def _digest(key: bytes) -> bytes:
    """16 bytes that stand for a line; no two lines with the same ones are known or expected."""
    return hashlib.blake2b(key, digest_size=16).digest()


def _shard(line: str) -> Column:
    return F.conv(F.hex(F.substring(line, 1, 2)), 16, 10).cast("int")


class CuckooFilter:
    """A set of digests that answers "no" or "maybe" and allows deletion.

    A digest leaves a 16-bit print in one of two buckets. If both are full, prints are moved to their
    other bucket; if that fails as well, all buckets get one place more.
    """

    MOVES = 64

    def __init__(self, places: np.ndarray):
        self.places = places  # buckets, a power of two, by prints; 0 is empty

    @classmethod
    def of_size(cls, digests: int) -> CuckooFilter:
        """An empty filter with room for about as many digests."""
        return cls(np.zeros((1 << max(0, digests // 3).bit_length(), 4), dtype=np.uint16))

    @classmethod
    def unpack(cls, packed: bytes, buckets: int) -> CuckooFilter:
        return cls(np.frombuffer(packed, dtype=np.uint16).reshape(buckets, -1).copy())

    def _find(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prints of digests, given as rows of two numbers, and their two buckets."""
        prints = (digests[:, 1] >> np.uint64(48)).astype(np.int64)
        prints[prints == 0] = 1
        first = (digests[:, 1] & np.uint64(len(self.places) - 1)).astype(np.int64)
        return prints, first, self._other(first, prints)

    def _other(self, bucket, prints):
        return bucket ^ (prints * 0x5BD1E995 & len(self.places) - 1)

    def may_hold(self, digests: np.ndarray) -> np.ndarray:
        prints, first, second = self._find(digests)
        return (self.places[first] == prints[:, None]).any(axis=1) | (self.places[second] == prints[:, None]).any(axis=1)

    def insert(self, digests: np.ndarray) -> None:
        for mark, *buckets in zip(*(x.tolist() for x in self._find(digests))):
            self._place(mark, buckets)

    def _place(self, mark: int, buckets: list[int]) -> None:
        for bucket in buckets:
            free = np.flatnonzero(self.places[bucket] == 0)
            if len(free):
                self.places[bucket, free[0]] = mark
                return
        bucket = buckets[0]
        for move in range(self.MOVES):
            place = move % self.places.shape[1]
            mark, self.places[bucket, place] = int(self.places[bucket, place]), mark
            bucket = int(self._other(bucket, mark))
            free = np.flatnonzero(self.places[bucket] == 0)
            if len(free):
                self.places[bucket, free[0]] = mark
                return
        self.places = np.pad(self.places, ((0, 0), (0, 1)))
        self.places[bucket, -1] = mark

    def delete(self, digests: np.ndarray) -> None:
        """Take out digests that were inserted before."""
        for mark, *buckets in zip(*(x.tolist() for x in self._find(digests))):
            for bucket in buckets:
                held = np.flatnonzero(self.places[bucket] == mark)
                if len(held):
                    self.places[bucket, held[0]] = 0
                    break


def _numbers(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), dtype=np.uint64).reshape(-1, 2)


def _count_lines(min_chars: int):
    """Documents per line, summed within a batch; repeats within a document count once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for text in encoded(batch, "text"):
                found.update({key for key in line_keys(text) if len(key) >= min_chars})
            # Bytes bound characters from above; only short lines need a closer look.
            found = {key: n for key, n in found.items() if len(key) >= 4 * min_chars or len(key.decode()) >= min_chars}
            yield pa.RecordBatch.from_arrays([pa.array(map(_digest, found), pa.binary()), pa.array(found.values(), pa.int64())], ["line", "n"])

    return run


def _update_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Filters after changes. Rows come by shard: its filter, if there is one, then lines to insert
    (``n`` = 1) or delete (-1)."""

    def settle(shard: int, packed: bytes | None, buckets: int | None, changes: dict[int, list[bytes]]) -> tuple:
        held = CuckooFilter.unpack(packed, buckets) if packed else CuckooFilter.of_size(len(changes[1]))
        for sign, apply in ((-1, held.delete), (1, held.insert)):
            if changes[sign]:
                apply(_numbers(changes[sign]))
        return shard, held.places.tobytes(), len(held.places)

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.binary(), pa.int32()))], ["shard", "filter", "buckets"])

    now, done = None, []
    for batch in batches:
        for shard, packed, buckets, line, n in zip(*(batch.column(c).to_pylist() for c in ("shard", "filter", "buckets", "line", "n"))):
            if now is None or shard != now[0]:
                if now:
                    done.append(settle(*now))
                now = (shard, packed, buckets, {1: [], -1: []})
            if line is not None:
                now[3][n].append(line)
        if done:
            yield pack(done)
            done = []
    if now:
        yield pack([settle(*now)])


def _look_up(frequent: dict[bytes, bool]):
    """Lines that may be common: those of ``frequent`` are settled here, with no ``line`` left to check."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, key, text in zip(batch.column("id").to_pylist(), batch.column("key").to_pylist(), encoded(batch, "text")):
                for place, line in enumerate(line_keys(text)):
                    digest = _digest(line) if line else None
                    common = frequent.get(digest)
                    if line and common is not False:
                        rows.append((None if common else digest, doc, key, place))
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int64(), pa.int64(), pa.int32()))], ["line", "id", "key", "place"])

    return run


def _screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose line the filter of their shard may hold. Rows come by shard, its filter first."""
    shard, held = None, None
    for batch in batches:
        shards = np.asarray(batch.column("shard"))
        keep = np.zeros(len(shards), dtype=bool)
        edges = np.flatnonzero(np.append(True, shards[1:] != shards[:-1])[: len(shards)]).tolist()
        for start, stop in zip(edges, [*edges[1:], len(shards)]):
            if shards[start] != shard:
                shard, packed = int(shards[start]), batch.column("filter")[start].as_py()
                held = CuckooFilter.unpack(packed, batch.column("buckets")[start].as_py()) if packed else None
                start += held is not None
            rows = batch.column("line").slice(start, stop - start)
            known = np.asarray(rows.is_null())
            keep[start:stop] = known
            if held and not known.all():
                keep[start + np.flatnonzero(~known)] = held.may_hold(_numbers(rows.drop_null().to_pylist()))
        yield batch.select(["id", "key", "place", "line"]).filter(pa.array(keep))


@F.arrow_udf(T.StructType().add("n_lines", "long").add("n_dropped", "long").add("kept", "string"))
def _drop(text: pa.Array, places: pa.Array) -> pa.Array:
    """Lines, lines dropped, and the lines left."""
    total, dropped, kept = [], [], []
    for value, gone in zip(encoded_array(text), places.to_pylist()):
        total.append(value.count(b"\n") + 1)
        if gone:
            without = set(gone)
            value = b"\n".join(line for i, line in enumerate(value.split(b"\n")) if i not in without)
        dropped.append(len(set(gone or ())))
        kept.append(value.decode())
    return pa.StructArray.from_arrays([pa.array(total, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.string())], ["n_lines", "n_dropped", "kept"])


class LineIndex:
    """In how many documents each line occurs, as a folder of tables.

    ``log`` has a row per batch with the folders of its changes and of the filters after it. The row
    is written last, as one file: a batch that fails halfway leaves the index as it was and can be
    repeated. One batch may run at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        """Open the index in ``folder``, see :meth:`create`."""
        self.spark, self.folder = spark, folder.rstrip("/")
        settings = spark.read.parquet(f"{self.folder}/settings").first()
        self.min_documents, self.min_chars = settings.min_documents, settings.min_chars

    @classmethod
    def create(cls, spark: SparkSession, folder: str, min_documents: int = 10, min_chars: int = 1) -> LineIndex:
        """An empty index in a new ``folder``. Lines of at least ``min_chars`` characters that at least
        ``min_documents`` documents hold are common."""
        if min_documents < 1 or min_chars < 1:
            raise ValueError("min_documents and min_chars must be at least 1")
        folder = folder.rstrip("/")
        spark.createDataFrame([], "batch int, changes string, filters string").coalesce(1).write.parquet(f"{folder}/log")
        spark.createDataFrame([(min_documents, min_chars)], "min_documents int, min_chars int").coalesce(1).write.parquet(f"{folder}/settings")
        return cls(spark, folder)

    def _batches(self) -> list:
        return self.spark.read.schema("batch int, changes string, filters string").parquet(f"{self.folder}/log").orderBy("batch").collect()

    def _changes(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema("line binary, n bigint")
        return reader.parquet(*folders) if folders else self.spark.createDataFrame([], "line binary, n bigint")

    def counts(self) -> DataFrame:
        """Every line's digest, ``line``, and the documents that hold it, ``n``."""
        return self._changes([b.changes for b in self._batches()]).groupBy("line").agg(F.sum("n").alias("n")).where("n <> 0")

    def add(self, docs: DataFrame) -> None:
        """Count the lines of ``docs``. Each row is a document of its own; NULL is an empty text."""
        self._apply(docs, 1)

    def remove(self, docs: DataFrame) -> None:
        """Take documents out again that were added, with the texts that they had then."""
        self._apply(docs, -1)

    def _apply(self, docs: DataFrame, sign: int) -> None:
        batches, name = self._batches(), uuid.uuid4().hex
        changes, filters = f"{self.folder}/changes-{name}", f"{self.folder}/filters-{name}"
        texts = docs.select(F.col("text").cast("string").alias("text"))
        counted = texts.mapInArrow(_count_lines(self.min_chars), "line binary, n bigint")
        counted.groupBy("line").agg((F.sum("n") * sign).alias("n")).write.parquet(changes)

        now, before = self._changes([changes]), F.lit(0)
        if batches:
            # Only lines of this batch can cross the limit.
            earlier = self._changes([b.changes for b in batches]).join(now.select("line"), "line", "left_semi")
            now, before = now.join(earlier.groupBy("line").agg(F.sum("n").alias("before")), "line", "left"), F.coalesce("before", F.lit(0))
        limit = F.lit(self.min_documents)
        crossed = (before + F.col("n") >= limit).cast("int") - (before >= limit).cast("int")
        moved = now.select(_shard("line").alias("shard"), F.lit(None).cast("binary").alias("filter"), F.lit(None).cast("int").alias("buckets"), "line", crossed.alias("n")).where("n <> 0")
        if batches:
            moved = moved.unionByName(self._filters(batches[-1].filters), allowMissingColumns=True)
        columns = ["shard", "filter", "buckets", "line", "n"]
        by_shard = moved.select(*columns).repartition("shard").sortWithinPartitions("shard", F.col("filter").isNull(), "line")
        by_shard.mapInArrow(_update_filters, "shard int, filter binary, buckets int").write.parquet(filters)
        row = [(len(batches), changes, filters)]
        self.spark.createDataFrame(row, "batch int, changes string, filters string").coalesce(1).write.mode("append").parquet(f"{self.folder}/log")

    def _filters(self, folder: str) -> DataFrame:
        return self.spark.read.schema("shard int, filter binary, buckets int").parquet(folder)

    def drop_common(self, docs: DataFrame, into: str) -> DataFrame:
        """``docs`` with a struct column ``into``: ``n_lines``, ``n_dropped`` and ``kept``, the text
        without its common lines.

        Lines are compared without white space around them and with A-Z in lower case. NULL and empty
        texts have one line, which is empty; empty lines are never common. Documents need not be part of
        the index; rows that repeat a ``doc_id`` and text get equal results.
        """
        id_, key, places = (unused_name(docs, n) for n in ("line_id", "line_key", "line_places"))
        keyed = docs.withColumns({id_: F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LAST_ID)), key: F.xxhash64("text")})
        found = self._common_places(keyed.select(F.col(id_).alias("id"), F.col(key).alias("key"), F.col("text").cast("string").alias("text")))
        found = found.select(F.col("id").alias(id_), F.col("key").alias(key), F.col("places").alias(places))
        return keyed.join(found, [id_, key], "left").withColumn(into, _drop(F.col("text").cast("string"), places)).select(*docs.columns, into)

    def _common_places(self, docs: DataFrame) -> DataFrame:
        """Per document with common lines: ``id``, ``key`` and the lines' places."""
        batches, counts = self._batches(), store(self.counts(), "line-counts")
        total = counts.agg(F.sum("n")).first()[0] or 0
        frequent = {bytes(r.line): r.n >= self.min_documents for r in counts.where(F.col("n") * FREQUENT > total).collect()}
        lines = docs.mapInArrow(_look_up(frequent), "line binary, id bigint, key bigint, place int")
        lines = lines.withColumn("shard", F.coalesce(_shard("line"), F.pmod(F.col("id") + F.col("place"), F.lit(SHARDS)).cast("int")))
        if batches:
            lines = lines.unionByName(self._filters(batches[-1].filters), allowMissingColumns=True)
        else:
            lines = lines.withColumns({"filter": F.lit(None).cast("binary"), "buckets": F.lit(None).cast("int")})
        by_shard = lines.repartition("shard").sortWithinPartitions("shard", F.col("filter").isNull())
        maybe = store(by_shard.mapInArrow(_screen, "id bigint, key bigint, place int, line binary"), "line-places")
        common = counts.where(F.col("n") >= self.min_documents).select("line")
        sure = maybe.where("line is null").unionByName(maybe.join(common, "line", "left_semi").select(*maybe.columns))
        return sure.groupBy("id", "key").agg(F.collect_list("place").alias("places"))


def run_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its lines, the lines dropped as common, and a digest of what is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    index = LineIndex.create(spark, new_output_dir(spark, "line-index"))
    index.add(docs)
    return index.drop_common(docs, "cut").select("doc_id", "cut.n_lines", "cut.n_dropped", F.sha2("cut.kept", 256).alias("kept_sha256"))
