"""Removal of passages that repeat across a corpus, by super-k-mer partitioning.

A window is 20 consecutive words. A window's minimiser is the smallest hash among its runs of three
words, so it depends on the window's words alone, and equal windows have equal minimisers wherever
they stand. Neighbouring windows mostly share their minimiser; such a stretch travels as one packed
string to the minimiser's bucket. There all windows are sorted, and each one that has an equal,
earlier window is marked. Words that a marked window covers are cut.

Keeping the load even: runs of three words that are common in the corpus rank behind all others, so
a stock phrase decides the bucket of a window only if the window holds nothing rarer. Stretches that
repeat within a batch are settled there, and only the first goes to the bucket, so a passage with
thousands of copies sends one row per batch. The number of buckets follows the number of words; a task
takes many buckets and settles one at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.llm.common import encoded, read_table, store, unused_name

WINDOW_WORDS = 20
GRAM_WORDS = 3
#: Words of the corpus per bucket; a bucket's task holds about three times as many.
BUCKET_WORDS = 300_000
#: Text that a task works on at a time while cutting stretches.
CHUNK_BYTES = 2 << 20

_SLOTS = 1 << 16
#: A slot of the count table is common if it holds this many times the mean.
_COMMON = 16
_LAST_ID = (1 << 63) - 1


#: A random number per byte, and a factor with its inverse, all modulo 2^64, for hashing words.
_BYTES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def _one_line(text: bytes) -> tuple[bytes, int]:
    """The words of a text, joined by one space, and their number."""
    words = text.split()
    return b" ".join(words), len(words)


class _Words:
    """Hashes, begins and ends of the words in texts whose words single spaces or newlines part."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.zeros(0, dtype=np.uint64)

    def __call__(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        codes = np.frombuffer(text, dtype=np.uint8)
        if len(codes) > len(self.powers):
            self.powers, self.inverses = (np.multiply.accumulate(np.full(len(codes) * 5 // 4, x, dtype=np.uint64)) for x in (_FACTOR, _INVERSE))
        # A word's hash is the part of a running sum over all bytes that lies between its ends,
        # scaled so that it does not depend on where the word stands.
        sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(_BYTES[codes] * self.powers[: len(codes)], out=sums[1:])
        ends = np.append(np.flatnonzero((codes == 32) | (codes == 10)), len(codes)) if len(codes) else np.zeros(0, dtype=np.int64)
        begins = np.append(0, ends[:-1] + 1) if len(codes) else ends
        hashes = (sums[ends] - sums[begins]) * self.inverses[begins] if len(codes) else sums[:0]
        return hashes ^ (hashes >> np.uint64(32)), begins, ends


def _grams(hashes: np.ndarray) -> np.ndarray:
    """Hash of the run of words that starts at each word."""
    n = max(0, len(hashes) - GRAM_WORDS + 1)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(GRAM_WORDS):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of words by slot, summed over the task; slot -1 holds the number of words."""
    counts, total, hashed = np.zeros(_SLOTS, dtype=np.int64), 0, _Words()
    for batch in batches:
        for texts in _chunks(zip(encoded(batch, "text"))):
            hashes = hashed(b" ".join(line for line, size in (_one_line(text) for (text,) in texts) if size))[0]
            total += len(hashes)
            counts += np.bincount((_grams(hashes) >> np.uint64(48)).astype(np.int64), minlength=_SLOTS)
    slots = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(slots, -1)), pa.array(np.append(counts[slots], total))], ["slot", "n"])


def _chunks(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Rows, whose last field is a text, in lists of about CHUNK_BYTES."""
    part, size = [], 0
    for row in rows:
        part.append(row)
        size += len(row[-1])
        if size > CHUNK_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def _stretches(hashes: np.ndarray, sizes: np.ndarray, common: np.ndarray):
    """Stretches of windows that share a minimiser, over documents laid end to end.

    Returns the stretches' minimisers, first windows and ends, all as word positions.
    """
    grams = _grams(hashes)
    least = (grams >> np.uint64(1)) | (common[(grams >> np.uint64(48)).astype(np.int64)].astype(np.uint64) << np.uint64(63))
    span, width = 1, WINDOW_WORDS - GRAM_WORDS + 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    inside = np.ones(len(hashes) + 1, dtype=bool)
    ends, sizes = np.cumsum(sizes)[sizes > 0], sizes[sizes > 0]
    for back in range(1, WINDOW_WORDS):
        inside[np.maximum(ends - back, ends - sizes)] = False  # too few words left in the document
    inside = inside[: len(least)]
    change = np.ones(len(least), dtype=bool)
    change[1:] = (least[1:] != least[:-1]) | ~inside[:-1]
    change[ends[ends < len(least)]] = True
    first = np.flatnonzero(inside & change)
    stop = np.flatnonzero(inside & np.append(change[1:] | ~inside[1:], True)) + 1
    return least[first], first, stop


def _thin(numbers: np.ndarray, press: zstandard.ZstdCompressor) -> bytes:
    """Rows of whole numbers, compressed; the first row grows as a rule, so its steps are stored."""
    numbers[0, 1:] = np.diff(numbers[0])
    # The first bytes of all numbers together, then the second, and so on: most of these are alike.
    return press.compress(np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8).T))


def _full(packed: bytes, unpack: zstandard.ZstdDecompressor) -> np.ndarray:
    """The four rows given to :func:`_thin`."""
    planes = np.frombuffer(unpack.decompress(packed), dtype=np.uint8).reshape(8, -1)
    numbers = np.ascontiguousarray(planes.T).view(np.int64).reshape(4, -1)
    np.cumsum(numbers[0], out=numbers[0])
    return numbers


def _pack(common: np.ndarray, buckets: int):
    """Send each stretch to its bucket; mark those that repeat an earlier one of the same chunk."""

    def chunk(docs: list[tuple[int, int, bytes]], hashed: _Words, press) -> Iterator[tuple]:
        docs.sort(key=lambda d: d[0])
        lines = [_one_line(text) for _, _, text in docs]
        sizes = np.array([size for _, size in lines], dtype=np.int64)
        if sizes.sum() < WINDOW_WORDS:
            return
        joined = b" ".join(line for line, size in lines if size)
        hashes, begins, ends = hashed(joined)
        least, first, stop = _stretches(hashes, sizes, common)
        owner = np.searchsorted(np.cumsum(sizes), first, side="right")
        start = first - (np.cumsum(sizes) - sizes)[owner]
        ids = np.array([d[0] for d in docs], dtype=np.int64)[owner]
        keys = np.array([d[1] for d in docs], dtype=np.int64)[owner]
        cut = [joined[a:b] for a, b in zip(begins[first].tolist(), ends[stop + WINDOW_WORDS - 2].tolist())]
        seen: dict[bytes, tuple[int, int]] = {}
        repeats = np.array([seen.setdefault(s, at) < at for s, at in zip(cut, zip(ids.tolist(), start.tolist()))], dtype=bool)
        bucket = np.where(repeats, ids % buckets, (least % np.uint64(buckets)).astype(np.int64))
        order = np.lexsort((repeats, bucket))
        edges = np.flatnonzero(np.append(True, (np.diff(bucket[order]) != 0) | (np.diff(repeats[order].astype(int)) != 0)))
        for rows in np.split(order, edges[1:]):
            if len(rows):
                packed = None if repeats[rows[0]] else press.compress(b"\n".join([cut[r] for r in rows]))
                yield int(bucket[rows[0]]), _thin(np.stack([x[rows] for x in (ids, keys, start, stop - first)]), press), packed

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed, press = _Words(), zstandard.ZstdCompressor(level=3)
        schema = pa.schema([("bucket", pa.int32()), ("numbers", pa.binary()), ("packed", pa.binary())])
        for batch in batches:
            for docs in _chunks(zip(batch.column("id").to_pylist(), batch.column("key").to_pylist(), encoded(batch, "text"))):
                if rows := list(chunk(docs, hashed, press)):
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return run


def _later_windows(text: bytes, hashes: np.ndarray, begins: np.ndarray, ends: np.ndarray, at: np.ndarray, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Positions in ``at`` of windows that have an equal one with a smaller (id, start).

    Windows are sorted by a hash, and neighbours with equal hashes are compared as text. Should two
    different windows share a hash, words are numbered instead of hashed and the sort is repeated
    until none do, so the outcome is exact.
    """
    factor = np.uint64(_FACTOR)

    def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        value = (left[: len(right)] ^ (right >> np.uint64(31))) * factor + right
        return value ^ (value >> np.uint64(29))

    while True:
        # Hashes of 2, 4, 8 and 16 words from each position on, and of 16 and the 4 after them.
        length, runs = 1, {1: hashes * factor}
        while length * 2 <= WINDOW_WORDS:
            runs[length * 2] = joined(runs[length], runs[length][length:])
            length *= 2
        value = runs[length]
        while length < WINDOW_WORDS:
            step = max(n for n in runs if length + n <= WINDOW_WORDS)
            value = joined(value, runs[step][length:])
            length += step
        value = value[at]
        order = np.argsort(value)
        same = np.append(value[order][1:] == value[order][:-1], False)
        pairs = (at[order[np.flatnonzero(same) + i]] for i in (0, 1))
        spans = (x.tolist() for pair in pairs for x in (begins[pair], ends[pair + WINDOW_WORDS - 1]))
        if all(text[a:b] == text[c:d] for a, b, c, d in zip(*spans)):
            break
        numbers: dict[bytes, int] = {}
        hashes = np.array([numbers.setdefault(word, len(numbers)) for word in text.split()], dtype=np.uint64)
        factor += np.uint64(2)
    shared = order[same | np.append(False, same[:-1])]
    shared = shared[np.lexsort((starts[shared], ids[shared], value[shared]))]
    if not len(shared):
        return shared
    lead = np.append(True, value[shared][1:] != value[shared][:-1])
    first = shared[np.maximum.accumulate(np.where(lead, np.arange(len(shared)), 0))]
    return shared[(ids[first] != ids[shared]) | (starts[first] != starts[shared])]


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Marked stretches of windows of each bucket; rows come sorted by bucket."""
    names = ["id", "key", "start", "count"]
    unpack, hashed = zstandard.ZstdDecompressor(), _Words()

    def settle(rows: list[tuple]) -> pa.RecordBatch:
        texts, words, at, ids, keys, starts = [], [], [], [], [], []
        size = place = 0
        for numbers, packed in rows:
            row_ids, row_keys, row_starts, counts = _full(numbers, unpack)
            texts.append(unpack.decompress(packed))
            hashes, begins, ends = hashed(texts[-1])
            words.append((hashes, begins + place, ends + place))
            begin = np.cumsum(counts + WINDOW_WORDS - 1) - counts - WINDOW_WORDS + 1
            within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            at.append(size + np.repeat(begin, counts) + within)
            ids.append(np.repeat(row_ids, counts))
            keys.append(np.repeat(row_keys, counts))
            starts.append(np.repeat(row_starts, counts) + within)
            size += len(hashes)
            place += len(texts[-1]) + 1
        at, ids, keys, starts = (np.concatenate(x) for x in (at, ids, keys, starts))
        found = _later_windows(b"\n".join(texts), *(np.concatenate(x) for x in zip(*words)), at, ids, starts)
        found = found[np.lexsort((starts[found], keys[found], ids[found]))]
        i, k, s = ids[found], keys[found], starts[found]
        lead = np.flatnonzero(np.append(True, (np.diff(i) != 0) | (np.diff(k) != 0) | (np.diff(s) > 1))[: len(i)])
        last = np.append(lead[1:], len(i))[: len(lead)] - 1
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (i[lead], k[lead], s[lead], s[last] - s[lead] + 1)], names)

    waiting, bucket = [], None
    for batch in batches:
        for now, *row in zip(*(batch.column(c).to_pylist() for c in ("bucket", "numbers", "packed"))):
            if now != bucket and waiting:
                yield settle(waiting)
                waiting = []
            bucket = now
            if row[-1] is None:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in _full(row[0], unpack)], names)
            else:
                waiting.append(row)
    if waiting:
        yield settle(waiting)


@F.arrow_udf(T.StructType().add("n_words", "long").add("n_removed", "long").add("kept", "string"))
def _cut(text: pa.Array, spans: pa.Array) -> pa.Array:
    """Words, words removed, and the words left, joined by one space."""
    total, removed, kept = [], [], []
    for value, marked in zip(text, spans):
        words = (value.as_py() or "").encode().split()
        total.append(len(words))
        if marked.is_valid and len(marked):
            keep = np.ones(len(words), dtype=bool)
            for span in marked.as_py():
                keep[span["start"] : span["start"] + span["count"] + WINDOW_WORDS - 1] = False
            words = list(compress(words, keep.tolist()))
        removed.append(total[-1] - len(words))
        kept.append(b" ".join(words).decode())
    return pa.StructArray.from_arrays([pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["n_words", "n_removed", "kept"])


def _marked(docs: DataFrame) -> DataFrame:
    """Per document with repeated windows: ``id``, ``key`` and its marked stretches."""
    counts = {r.slot: r.n for r in docs.select("text").mapInArrow(_count_grams, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).collect()}
    words = counts.pop(-1, 0)
    common = np.zeros(_SLOTS, dtype=bool)
    common[[slot for slot, n in counts.items() if n > _COMMON * words / _SLOTS]] = True
    buckets = words // BUCKET_WORDS + 1
    packed = docs.mapInArrow(_pack(common, buckets), "bucket int, numbers binary, packed binary")
    found = packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_mark, "id bigint, key bigint, start bigint, count bigint")
    return store(found, "repeats").groupBy("id", "key").agg(F.collect_list(F.struct("start", "count")).alias("spans"))


def cut_repeats(docs: DataFrame, into: str) -> DataFrame:
    """``docs`` with a struct column ``into``: ``n_words``, ``n_removed`` and ``kept``, the text's
    remaining words joined by one space.

    A word goes if a window that covers it also starts earlier: in a document with a smaller
    ``doc_id``, or earlier in the same one. Windows are judged on the input, whatever else is cut.
    NULL texts have no words. Documents without a ``doc_id`` count as the last ones. Rows that
    repeat a ``doc_id`` and text are one document and get equal results.
    """
    id_, key, spans = (unused_name(docs, n) for n in ("repeat_id", "repeat_key", "repeat_spans"))
    keyed = docs.withColumns({id_: F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_LAST_ID)), key: F.xxhash64("text")})
    marked = _marked(keyed.select(F.col(id_).alias("id"), F.col(key).alias("key"), F.col("text").cast("string").alias("text")))
    marked = marked.select(F.col("id").alias(id_), F.col("key").alias(key), F.col("spans").alias(spans))
    return keyed.join(marked, [id_, key], "left").withColumn(into, _cut(F.col("text").cast("string"), spans)).select(*docs.columns, into)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages, in the same columns.

    Untouched texts stay as they are; in others the words left are joined by one space and
    ``n_chars``, where there is such a column, follows. A document whose words all go, goes.
    """
    cut = unused_name(docs, "cut")
    changed = F.col(f"{cut}.n_removed") > 0
    out = cut_repeats(docs, cut).where(~changed | (F.col(f"{cut}.kept") != ""))
    columns = {"text": F.when(changed, F.col(f"{cut}.kept")).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.when(changed, F.char_length(f"{cut}.kept")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return out.withColumns(columns).select(*docs.columns)


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its words, the words cut as repeats, and a digest of what is left."""
    found = cut_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), "cut")
    return found.select("doc_id", "cut.n_words", "cut.n_removed", F.sha2("cut.kept", 256).alias("kept_sha256"))
