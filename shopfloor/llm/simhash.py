"""Near-duplicate documents by SimHash fingerprints, compared at the anchors of a covering code.

A document's 64-bit fingerprint holds, per bit, the majority over the hashes of its word shingles;
texts that share most shingles differ in few bits. To find all pairs within three bits without
comparing everything with everything, each fingerprint is cut into two halves. If two fingerprints
differ in at most three bits, they differ in at most one on one of the halves. On each half the
code words of the Hamming code of length 31 serve as anchors: every value lies within one bit of
exactly one of them (covering radius 1). Fingerprints are copied to every anchor within covering
radius plus that one bit, 2 in all, so both members of a pair meet at the anchor nearest to either.
There, and only there, whole fingerprints are compared.

Equal fingerprints are merged before anything is copied, so groups of exact copies of any size cost
one row. An anchor hands on a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.common import encoded, read_table, store, unused_name
from shopfloor.llm.components import connected_components

SHINGLE_WORDS = 3
HASH_SEED = 42
#: Largest distance that the two-halves argument covers.
MAX_DISTANCE = 3

_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as an unsigned 64-bit number; 0 if it has no words.

    Only A-Z are folded to lower case. A text shorter than one shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    spans = zip(starts, ends[shingle_words - 1 :]) if len(words) >= shingle_words else [(0, len(joined))]
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    hashes = np.array([digest(joined[a:b], seed) for a, b in spans], dtype=">u8")
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _BLOCK):
        part = hashes[at : at + _BLOCK]
        votes += np.unpackbits(part.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in encoded(batch, "text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return run


def _syndromes(half: np.ndarray) -> np.ndarray:
    """Number of the bit (1 to 31) whose flip gives the nearest code word; 0 for a code word."""
    out = np.zeros(len(half), dtype=np.int64)
    for bit in range(1, 32):
        out ^= np.where((half >> np.uint64(bit - 1)) & np.uint64(1), bit, 0)
    return out


def _anchors(half: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All code words within two bits of each 31-bit value: (row, code word, is the nearest)."""
    flip = np.concatenate([[0], 1 << np.arange(31)]).astype(np.uint64)
    error = _syndromes(half)
    rows, words, home = [np.arange(len(half))], [half ^ flip[error]], [np.ones(len(half), dtype=bool)]
    for bit in range(1, 32):
        other = bit ^ error
        far = np.flatnonzero((error > 0) & (other > bit))
        rows.append(far)
        words.append(half[far] ^ flip[bit] ^ flip[other[far]])
        home.append(np.zeros(len(far), dtype=bool))
    return np.concatenate(rows), np.concatenate(words), np.concatenate(home)


def _to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = batch.column("bits").to_numpy(zero_copy_only=False).view(np.uint64)
        node = batch.column("node").to_numpy(zero_copy_only=False)
        for side in (0, 1):
            half = (bits >> np.uint64(32 * side)) & np.uint64(0x7FFFFFFF)
            rows, words, home = _anchors(half)
            anchor = (words | np.uint64(side << 31)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(home), pa.array(bits[rows].view(np.int64)), pa.array(node[rows])], ["anchor", "home", "bits", "node"])


def _forest(bits: np.ndarray, node: np.ndarray, homes: int, distance: int) -> list[tuple[int, int]]:
    """Spanning forest of the links between one anchor's first ``homes`` rows and all its rows."""
    links, left = [], np.arange(len(bits))
    while len(left) and left[0] < homes:
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            row = queue.pop()
            rest = left if row < homes else left[: np.searchsorted(left, homes)]
            near = np.bitwise_count(bits[rest] ^ bits[row]) <= distance
            if near.any():
                met = rest[near]
                links.extend((int(node[row]), int(node[m])) for m in met)
                queue.extend(met.tolist())
                left = left[np.concatenate([~near, np.ones(len(left) - len(rest), dtype=bool)])]
    return links


def _links(distance: int):
    """Compare within each anchor; rows come sorted by anchor, nearest ones first."""

    def compare(anchor, home, bits, node):
        edges_a, edges_b = [], []
        starts = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        size = np.diff(np.concatenate([starts, [len(anchor)]]))
        small = np.repeat(size <= 32, size)
        for step in range(1, size[size <= 32].max(initial=1)):
            a = np.flatnonzero((anchor[step:] == anchor[:-step]) & home[:-step] & small[:-step])
            a = a[np.bitwise_count(bits[a] ^ bits[a + step]) <= distance]
            edges_a.append(node[a])
            edges_b.append(node[a + step])
        for start, count in zip(starts[size > 32], size[size > 32]):
            part = slice(start, start + count)
            if links := _forest(bits[part], node[part], int(home[part].sum()), distance):
                pairs = np.array(links, dtype=np.int64)
                edges_a.append(pairs[:, 0])
                edges_b.append(pairs[:, 1])
        a, b = (np.concatenate([np.zeros(0, dtype=np.int64), *e]) for e in (edges_a, edges_b))
        pairs = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            cols = tuple(batch.column(c).to_numpy(zero_copy_only=False) for c in ("anchor", "home", "bits", "node"))
            last = int(np.searchsorted(cols[0], cols[0][-1]))
            if last or (waiting and waiting[-1][0][-1] != cols[0][0]):
                whole = [*waiting, tuple(c[:last] for c in cols)]
                anchor, home, bits, node = (np.concatenate(c) for c in zip(*whole))
                yield compare(anchor, home, bits.view(np.uint64), node)
                waiting = []
            waiting.append(tuple(c[last:] for c in cols))
        if waiting:
            anchor, home, bits, node = (np.concatenate(c) for c in zip(*waiting))
            yield compare(anchor, home, bits.view(np.uint64), node)

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked at ``max_distance`` or fewer differing bits.

    Reads ``doc_id`` (bigint) and ``text``; other columns are ignored. Returns one row per input
    row: ``doc_id``, ``bits`` (the fingerprint as a signed bigint) and ``component_id``, the
    smallest ``doc_id`` reachable over links, itself included. NULL and wordless texts have
    fingerprint 0 and link like any other. Rows with a NULL ``doc_id`` get their fingerprint's
    component, NULL if no id is in reach through equal fingerprints.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 0 and {MAX_DISTANCE}")
    prints = store(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(_fingerprints(shingle_words), "doc_id bigint, bits bigint"), "fingerprints")
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("node"))
    links = (
        distinct.where("node is not null")
        .mapInArrow(_to_anchors, "anchor bigint, home boolean, bits bigint, node bigint")
        .repartition("anchor")
        .sortWithinPartitions("anchor", F.desc("home"))
        .mapInArrow(_links(max_distance), "a bigint, b bigint")
    )
    groups = distinct.join(connected_components(links), "node", "left")
    groups = groups.select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "bits", "left").select("doc_id", "bits", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest ``doc_id``.

    All columns stay. Rows that repeat a ``doc_id`` are one document and stay together; rows
    without a ``doc_id`` cannot be told apart and stay.
    """
    extra = unused_name(docs, "dropped_id")
    groups = near_duplicates(docs, shingle_words, max_distance)
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(extra))
    return docs.join(dropped, docs["doc_id"] == dropped[extra], "left_anti")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the group of near copies it is in."""
    groups = near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
