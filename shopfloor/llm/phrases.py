"""Phrases whose words belong together, mined from suffix trees that are built apart.

Every place in the texts starts a suffix: the words from there on, up to the longest phrase. The
suffixes are dealt out by their first words, so that each group fits a memory budget. A first word
with more places than a group can hold is split by the next word, and so on; counting such prefixes
takes one pass over the texts per level, and there are only as many of them as groups. Each group
then builds its own subtree, level by level. A phrase's count is the number of suffixes below its
node, and a node below the least count ends its branch.

Scores compare a phrase's count with what its parts would give by chance, in exact whole numbers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.llm.common import encoded, read_table, store

MAX_WORDS = 5
#: Suffixes per group; a task holds one group at a time, at about 100 bytes a suffix.
GROUP_SUFFIXES = 1_000_000
#: Text that a task works on at a time.
CHUNK_BYTES = 4 << 20
#: Size of a table of word hashes. A word in a slot without any frequent word can't be in a phrase.
SLOTS = 1 << 20
#: Candidates that are ranked together before the best of each such share are.
RANKED_TOGETHER = 1_000_000

_ENDS = b".,;:!?\n\x0b\x0c\r"
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + _ENDS, b"abcdefghijklmnopqrstuvwxyz " + b"\n" * len(_ENDS))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _join(value: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hash of a phrase that goes on with a word, from the hashes of both."""
    value = (value ^ (value >> np.uint64(29)) ^ word) * _FACTOR
    return value ^ (value >> np.uint64(32))


class _Chunk:
    """Texts of one language as numbers of words; 0 stands between pieces and after the last."""

    def __init__(self, lang: str, texts: list[bytes]):
        numbers = _Numbers({b"\n": 0, b"": 1})
        tokens = b"\n".join(texts).translate(_FOLD).replace(b"\n", b" \n ").split(b" ")
        places = np.fromiter(map(numbers.__getitem__, tokens), dtype=np.int64, count=len(tokens))
        self.lang, self.words = lang, np.array(list(numbers), dtype=object)
        self.numbers = np.append(places[places != 1], [0] * MAX_WORDS)
        seed = xxhash.xxh3_64_intdigest(lang.encode())
        self.hashes = np.array([xxhash.xxh3_64_intdigest(word, seed) for word in numbers], dtype=np.uint64)

    def starts(self) -> tuple[np.ndarray, np.ndarray]:
        """Places of all words and their hashes."""
        at = np.flatnonzero(self.numbers)
        return at, self.hashes[self.numbers[at]]

    def longer(self, at: np.ndarray, value: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Of phrases of ``words`` words that start ``at``, those that go on, with one word more."""
        on = self.numbers[at + words] > 0
        return at[on], _join(value[on], self.hashes[self.numbers[at[on] + words]])

    def mark(self, crowded: list[np.ndarray]) -> np.ndarray:
        """For each number of a word, whether the word alone is too frequent for one group."""
        marked = np.isin(self.hashes, crowded[0]) if crowded else np.zeros(len(self.words), dtype=bool)
        marked[0] = False
        return marked


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Chunk]:
    waiting, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), encoded(batch, "text")):
            waiting[lang].append(text)
            size += len(text)
            if size > CHUNK_BYTES:
                yield from map(_Chunk, waiting.keys(), waiting.values())
                waiting, size = defaultdict(list), 0
    yield from map(_Chunk, waiting.keys(), waiting.values())


def _count_prefixes(crowded: list[np.ndarray]):
    """Counts of prefixes one word longer than the last of ``crowded``, which holds, per number of
    words, the hashes of prefixes that are too frequent for one group.

    A longer prefix can only be too frequent if each of its words is, so no others are counted.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            at, value = chunk.starts()
            node, marked = chunk.numbers[at], chunk.mark(crowded)
            for words, hashes in enumerate(crowded, 1):
                inside = np.flatnonzero(marked[chunk.numbers[at + words - 1]] & marked[chunk.numbers[at + words]])
                inside = inside[np.isin(value[inside], hashes)]
                at, value, node = at[inside], value[inside], node[inside]
                at, value = chunk.longer(at, value, words)
                node = np.unique(node * len(chunk.words) + chunk.numbers[at + words], return_inverse=True)[1]
            _, first, counts = np.unique(node, return_index=True, return_counts=True)
            size = len(crowded) + 1
            phrases = [b" ".join(chunk.words[chunk.numbers[a : a + size]]).decode() for a in at[first].tolist()]
            columns = [pa.array([chunk.lang] * len(phrases), pa.string()), pa.array(phrases, pa.string()), pa.array(value[first].view(np.int64)), pa.array(counts)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "hash", "n"])

    return run


def _deal(crowded: list[np.ndarray], frequent: np.ndarray, groups: dict[str, int]):
    """Suffixes of two words and more, packed by group. Words outside the slots of ``frequent`` end a
    suffix like the end of a piece does. ``groups`` has each large language's number of groups; others
    have one group each, so that their few suffixes don't travel in many small parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=1)
        for chunk in _chunks(batches):
            usable = frequent[(chunk.hashes & np.uint64(SLOTS - 1)).astype(np.int64)]
            usable[0] = False
            chunk.numbers = np.where(usable[chunk.numbers], chunk.numbers, 0)
            at, value = chunk.starts()
            go_on = chunk.numbers[at + 1] > 0
            at, value = at[go_on], value[go_on]
            settled, marked = [], chunk.mark(crowded)
            for words in range(1, MAX_WORDS + 1):
                split = marked[chunk.numbers[at + words - 1]]
                split[split] = np.isin(value[split], crowded[words - 1]) if words <= len(crowded) else False
                settled.append((at[~split], value[~split]))
                if words == MAX_WORDS or not split.any():
                    break
                at, value = chunk.longer(at[split], value[split], words)
            at, value = (np.concatenate(x) for x in zip(*settled))
            group = (value % np.uint64(groups.get(chunk.lang, 1))).astype(np.int64)
            order = np.argsort(group * len(chunk.words) + chunk.numbers[at])
            at, group = at[order], group[order]
            edges = np.flatnonzero(np.append(True, group[1:] != group[:-1])[: len(group)])
            rows = []
            for start, part in zip(edges.tolist(), np.split(at, edges[1:])):
                if len(part):
                    suffixes = np.stack([chunk.numbers[part + k] for k in range(MAX_WORDS)])
                    for k in range(2, MAX_WORDS):
                        suffixes[k][suffixes[k - 1] == 0] = 0
                    used, suffixes = np.unique(np.append(0, suffixes), return_inverse=True)
                    packed = suffixes[1:].astype(np.min_scalar_type(len(used))).tobytes()
                    rows.append((int(group[start]), chunk.lang, len(part), press.compress(b" ".join(chunk.words[used[1:]])), press.compress(packed)))
            if rows:
                kinds = (pa.int64(), pa.string(), pa.int64(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], ["bucket", "lang", "size", "words", "suffixes"])

    return run


def _subtree(suffixes: np.ndarray, words: int, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Level by level, the nodes of a subtree that at least ``least`` suffixes pass.

    ``suffixes`` has a row per level and 0 below the end of a suffix. Yields each level's phrases,
    a column each, and their counts.
    """
    node, left = np.zeros(suffixes.shape[1], dtype=np.int64), np.arange(suffixes.shape[1])
    for level, row in enumerate(suffixes):
        inside = row[left] > 0
        node, left = node[inside], left[inside]
        _, first, node, counts = np.unique(node * words + row[left], return_index=True, return_inverse=True, return_counts=True)
        frequent = counts >= least
        yield suffixes[: level + 1, left[first[frequent]]], counts[frequent]
        inside = frequent[node]
        node, left = node[inside], left[inside]


def _count_phrases(least: int):
    """Phrases of two words and more with their counts; rows come by language and group."""

    def settle(lang: str, rows: list[tuple]) -> pa.RecordBatch:
        numbers, unpack, parts = _Numbers({b"": 0}), zstandard.ZstdDecompressor(), []
        for size, words, packed in rows:
            known = np.array([0, *map(numbers.__getitem__, unpack.decompress(words).split(b" "))], dtype=np.int32)
            packed = unpack.decompress(packed)
            kind = np.dtype(f"u{len(packed) // (size * MAX_WORDS)}")
            parts.append(known[np.frombuffer(packed, dtype=kind).reshape(MAX_WORDS, size)])
        names, phrases, counts = list(numbers), [], []
        for columns, found in _subtree(np.concatenate(parts, axis=1), len(numbers), least):
            if len(columns) > 1:
                phrases += [b" ".join([names[w] for w in phrase]).decode() for phrase in columns.T.tolist()]
                counts += found.tolist()
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.string()), pa.array(counts, pa.int64())], ["lang", "phrase", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, waiting = None, []
        for batch in batches:
            for bucket, lang, *row in zip(*(batch.column(c).to_pylist() for c in ("bucket", "lang", "size", "words", "suffixes"))):
                if (bucket, lang) != now and waiting:
                    yield settle(now[1], waiting)
                    waiting = []
                now = bucket, lang
                waiting.append(row)
        if waiting:
            yield settle(now[1], waiting)

    return run


def _frequent_slots(words: DataFrame) -> np.ndarray:
    """The slots in which the hashes of ``words`` fall, as SLOTS truth values."""
    slot = F.col("hash").bitwiseAND(SLOTS - 1)
    bits = words.groupBy(F.shiftright(slot, 5).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(hash & 31 as int))")).alias("bits"))
    table = np.zeros(SLOTS // 32, dtype="<u4")
    for row in bits.collect():
        table[row["at"]] = row.bits
    return np.unpackbits(table.view(np.uint8), bitorder="little").astype(bool)


def cut_score(a: str, left: str, right: str, n: str) -> Column:
    """``floor(1000 * a * n / (left * right))`` of whole numbers, exact up to 38 digits."""
    return F.expr("1000 * cast({0} as decimal(18,0)) * cast({3} as decimal(18,0)) div (cast({1} as decimal(18,0)) * cast({2} as decimal(18,0)))".format(a, left, right, n))


def count_phrases(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to MAX_WORDS words with at least ``least`` occurrences, and all words per ``lang``.

    The first table has ``lang``, ``phrase`` and ``n``, the second ``lang`` and ``words``. Texts are cut into
    pieces at punctuation and line ends, into words at spaces and tabs, and A-Z is lower-cased; NULL
    texts are empty and documents without ``lang`` count as ``und``.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    crowded: list[np.ndarray] = []
    known, totals, frequent, groups = [], None, None, {}
    while len(crowded) < MAX_WORDS:
        counted = texts.mapInArrow(_count_prefixes(crowded), "lang string, phrase string, hash bigint, n bigint")
        counted = store(counted.groupBy("lang", "phrase", "hash").agg(F.sum("n").alias("n")), "phrase-prefixes")
        if totals is None:
            totals = store(counted.groupBy("lang").agg(F.sum("n").alias("words")), "phrase-words")
            # Half full on average, so that a prefix of the largest size allowed still fits.
            half = GROUP_SUFFIXES // 2
            groups = {r.lang: r.words // half + 1 for r in totals.where(F.col("words") > half).collect()}
            frequent = _frequent_slots(counted.where(F.col("n") >= least))
        known.append(counted.where(F.col("n") >= least).select("lang", "phrase", "n"))
        # At most twice as many as there are groups.
        heavy = counted.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") > GROUP_SUFFIXES // 2).collect()
        if not heavy:
            break
        crowded.append(np.array([r.hash for r in heavy], dtype=np.int64).view(np.uint64))
    dealt = texts.mapInArrow(_deal(crowded, frequent, groups), "bucket bigint, lang string, size bigint, words binary, suffixes binary")
    found = dealt.repartition("lang", "bucket").sortWithinPartitions("lang", "bucket").mapInArrow(_count_phrases(least), "lang string, phrase string, n bigint")
    for prefixes in known:
        found = found.unionByName(prefixes)
    # Groups below a split prefix see only some of its places; its own count is the largest.
    return store(found.groupBy("lang", "phrase").agg(F.max("n").alias("n")), "phrases"), totals


def collocations(docs: DataFrame, least: int = 100, absorb_percent: int = 100, top: int = 2000) -> DataFrame:
    """Per ``lang`` the ``top`` phrases of two words and more by score.

    With ``a`` occurrences of a phrase, ``l`` and ``r`` of its parts before and after a cut, and ``n`` words
    in the language, the cut scores ``floor(1000 * a * n / (l * r))``. A phrase's lowest-scoring cut counts,
    of equal ones the first. Phrases with under ``least`` occurrences are left out, and so are those
    within a longer phrase that has at least ``absorb_percent`` percent of their occurrences. Equal scores are
    ranked by ``a``, most first, then by phrase. An empty table gives no rows.
    """
    counts, totals = count_phrases(docs, least)
    words = F.split("phrase", " ")
    phrases = counts.where(F.instr("phrase", " ") > 0).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.size(words).alias("size"))

    inner = phrases.where("size > 2").select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    inner = inner.select("lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    longer = inner.groupBy("lang", F.array_join(F.slice("words", F.col("start"), F.col("length")), " ").alias("phrase")).agg(F.max("a").alias("longer"))
    absorbed = 100 * F.coalesce("longer", F.lit(0)) >= absorb_percent * F.col("a")
    left = phrases.join(longer, ["lang", "phrase"], "left").where(~absorbed)

    cuts = left.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"), F.array_join(F.slice("words", F.col("k") + 1, F.col("size")), " ").alias("rest"))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    cuts = cuts.join(totals.withColumnRenamed("words", "n"), "lang").withColumn("score", cut_score("a", "l", "r", "n"))
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    scored = store(best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"), "phrase-scores")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(scored.count() // RANKED_TOGETHER + 1))
    for within in ([F.col("lang"), share], [F.col("lang")]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*within).orderBy(*order)).cast("bigint")).where(F.col("rank") <= top)
    return scored.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best 2000 collocations of every language in the documents."""
    return collocations(read_table(spark, folder, "documents"))
