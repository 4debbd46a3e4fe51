"""Near-duplicate vectors by product quantisation, with exact cosines for the last word.

Vectors of length one are assigned to the nearest of a set of centroids, whose inverted lists hold
what is left after subtracting the centroid, in codes of one byte per group of dimensions. A query
reads the lists of all centroids that can own a vector within reach: reach and the distances between
centroids settle which these are, so no link is lost. In a list, distances from the query to all codes
are sums of table entries. The table is computed for the query itself (asymmetric), so a distance is
off by no more than the coded vector's own error, which the list holds too. What may lie within reach
is compared by exact cosine.

Where many vectors lie close together, few centroids are kept among them, and their long list is split:
its queries and its own vectors are dealt into blocks, and each pair of blocks is searched by itself, so
that no task holds more than two blocks.

Equal vectors are merged first. A search hands on link counts and a spanning forest, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.common import read_table, store
from shopfloor.llm.components import connected_components

MIN_COSINE = 0.98
#: Vectors that centroids and codes are fitted on; all are indexed.
SAMPLE = 20_000
#: Different vectors per inverted list, and the most lists there are.
LIST_SIZE = 500
MAX_LISTS = 2048
#: Queries, and vectors of a list, that are searched at a time, on average.
BLOCK_ROWS = 8192
#: Dimensions per code.
GROUP = 8
CODES = 256

_BLOCK = 256


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    out = np.empty(len(points), dtype=np.int64)
    half = (centres**2).sum(axis=1) / 2
    for at in range(0, len(points), 4096):
        out[at : at + 4096] = (half - points[at : at + 4096] @ centres.T).argmin(axis=1)
    return out


def _k_means(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    centres = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(rounds):
        near = _nearest(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, points)
        size = np.bincount(near, minlength=len(centres))
        centres[size > 0] = sums[size > 0] / size[size > 0, None]
    return centres


def _apart(centres: np.ndarray, least: float) -> np.ndarray:
    """The centres without those that lie within ``least`` of one kept before."""
    left, kept = np.arange(len(centres)), []
    while len(left):
        kept.append(left[0])
        left = left[1:][np.linalg.norm(centres[left[1:]] - centres[left[0]], axis=1) > least]
    return centres[kept]


class Quantiser:
    """Centroids of the inverted lists, more than ``apart`` from each other, and codebooks for what they leave over."""

    def __init__(self, sample: np.ndarray, lists: int, apart: float) -> None:
        self.centres = _apart(_k_means(sample, lists), apart)
        rest = sample - self.centres[_nearest(sample, self.centres)]
        self.books = [_k_means(rest[:, at : at + GROUP], CODES, 5) for at in range(0, sample.shape[1], GROUP)]

    def encode(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of vectors less their centroids, and the errors that the codes leave."""
        codes = np.stack([_nearest(rest[:, i * GROUP : (i + 1) * GROUP], book) for i, book in enumerate(self.books)], axis=1)
        decoded = np.concatenate([book[codes[:, i]] for i, book in enumerate(self.books)], axis=1)
        return codes.astype(np.uint8), np.linalg.norm(rest - decoded, axis=1)

    def lists_in_reach(self, points: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """(point, list) for every list that may own a vector within ``reach`` of the point.

        Such a vector is nearer to its own centroid than to the point's. How much farther the point
        itself may be from that centroid is bounded by reach and the centroids' distance.
        """
        norms = (self.centres**2).sum(axis=1)
        squares = norms - 2 * points @ self.centres.T
        home = squares.argmin(axis=1)
        apart = np.sqrt(np.maximum(norms[home][:, None] + norms - 2 * self.centres[home] @ self.centres.T, 0))
        return np.nonzero(squares - squares.min(axis=1)[:, None] <= 2 * apart * reach + 1e-9)

    def distances(self, queries: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """From each query, less the list's centroid, to each coded vector."""
        total = np.zeros((len(queries), len(codes)))
        for i, book in enumerate(self.books):
            part = queries[:, i * GROUP : (i + 1) * GROUP]
            table = (part**2).sum(axis=1)[:, None] + (book**2).sum(axis=1) - 2 * part @ book.T
            total += table[:, codes[:, i]]
        return np.sqrt(np.maximum(total, 0))


def _stars(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` points, the smallest one it is connected with by edges a-b."""
    least = np.arange(size)
    while True:
        low = np.minimum(least[a], least[b])
        new = least.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, least[a], low)
        np.minimum.at(new, least[b], low)
        new = new[new]
        if (new == least).all():
            return least
        least = new


def _unit(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    values = values / np.abs(values).max(axis=1)[:, None]  # so that squares neither vanish nor overflow
    return values / np.linalg.norm(values, axis=1)[:, None]


def _to_lists(quantiser: Quantiser, size: int, reach: float, columns: list[str]):
    def run(batches):
        for whole in batches:
            for at in range(0, whole.num_rows, _BLOCK):
                batch = whole.slice(at, _BLOCK)
                points = _unit(batch.column("embedding"), size)
                row, list_ = quantiser.lists_in_reach(points, reach)
                owner = _nearest(points, quantiser.centres)
                taken = batch.select(columns).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(list_), pa.array(owner[row] == list_), *taken.columns], ["list", "own", *taken.schema.names])

    return run


def searches(vectors: DataFrame, quantiser: Quantiser, size: int, reach: float) -> DataFrame:
    """The vectors that each search compares: those that ask and those that are held.

    A search is told by ``label``, ``list``, ``asking`` and ``holding``, the numbers of its two blocks.
    Every query of a list meets each of the list's own vectors in exactly one search.
    """
    placed = vectors.mapInArrow(_to_lists(quantiser, size, reach, ["label"]), "list bigint, own boolean, label string")
    blocks = [F.ceil(n / BLOCK_ROWS).cast("int") for n in (F.count("*"), F.greatest(F.count_if("own"), F.lit(1)))]
    long = placed.groupBy("label", "list").agg(blocks[0].alias("askings"), blocks[1].alias("holdings")).where("askings > 1")
    rows = vectors.mapInArrow(
        _to_lists(quantiser, size, reach, ["label", "embedding", "node", "copies"]), "list bigint, own boolean, label string, embedding array<double>, node bigint, copies bigint"
    )
    askings, holdings = F.coalesce("askings", F.lit(1)), F.coalesce("holdings", F.lit(1))
    dealt = rows.join(F.broadcast(long), ["label", "list"], "left").select(
        *rows.columns, askings.alias("askings"), holdings.alias("holdings"), F.pmod(F.xxhash64("node"), askings).cast("int").alias("a"), F.pmod(F.xxhash64("node", F.lit(1)), holdings).cast("int").alias("h")
    )
    asks = F.transform(F.sequence(F.lit(0), F.col("holdings") - 1), lambda h: F.struct(F.col("a").alias("asking"), h.alias("holding")))
    others = F.filter(F.sequence(F.lit(0), F.col("askings") - 1), lambda a: F.col("own") & (a != F.col("a")))
    holds = F.transform(others, lambda a: F.struct(a.alias("asking"), F.col("h").alias("holding")))
    met = dealt.select("*", F.inline(F.concat(asks, holds)))
    return met.select(
        "label", "list", "asking", "holding", (F.col("asking") == F.col("a")).alias("asks"), (F.col("own") & (F.col("holding") == F.col("h"))).alias("held"), "embedding", "node", "copies"
    )


def _search(quantiser: Quantiser, size: int, min_cosine: float, reach: float):
    """Links of one search: per query how many vectors it is linked with there, and whom it joins."""

    def run(table: pa.Table) -> pa.Table:
        points = _unit(table["embedding"], size)
        node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
        asks, held = (np.flatnonzero(table[x].to_numpy(zero_copy_only=False)) for x in ("asks", "held"))
        centre = quantiser.centres[table["list"][0].as_py()]
        links, edges_a, edges_b = np.zeros(len(node), dtype=np.int64), [], []
        if len(held):
            codes, error = quantiser.encode(points[held] - centre)
            for at in range(0, len(asks), _BLOCK):
                asking = asks[at : at + _BLOCK]
                near = quantiser.distances(points[asking] - centre, codes) <= reach + error + 1e-6
                a, b = np.nonzero(near)
                a, b = asking[a], held[b]
                close = np.concatenate([np.einsum("ij,ij->i", points[a[i : i + 65536]], points[b[i : i + 65536]]) >= min_cosine for i in range(0, len(a), 65536)] or [np.zeros(0, dtype=bool)])
                a, b = a[close & (a != b)], b[close & (a != b)]
                np.add.at(links, a, copies[b])
                least = _stars(len(node), a, b)
                joined = np.flatnonzero(least != np.arange(len(node)))
                edges_a.append(joined)
                edges_b.append(least[joined])
        a, b = (np.concatenate([np.zeros(0, dtype=np.int64), *x]) for x in (edges_a, edges_b))
        least = _stars(len(node), a, b)
        linked = (links > 0) | (least != np.arange(len(node)))
        return pa.table({"node": node[linked], "links": links[linked], "joins": node[least][linked]})

    return run


def linked_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, sample: int = SAMPLE) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``min_cosine``.

    Reads ``vec_id``, ``embedding`` (array of numbers) and ``label``. Returns one row per input row:
    ``vec_id``, ``n_links`` (other rows linked with it directly) and ``component_id``, the smallest
    ``vec_id`` reachable over links, itself included. Rows whose label is NULL or whose vector is
    NULL, empty, zero or holds NULL or non-finite numbers link with nothing; neither do vectors of
    different lengths. Rows that repeat a vector are linked with each other.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>"), F.col("label").cast("string"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False)) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    distinct = store(rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    sizes = {r.size: r.n for r in distinct.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n")).collect()}
    reach = float(np.sqrt(2 - 2 * min_cosine)) + 1e-9
    found = None
    for size, count in sizes.items():
        of_size = distinct.where(F.size("embedding") == size)
        drawn = of_size.orderBy(F.xxhash64("embedding"), "node").limit(sample).select("embedding").toArrow()
        quantiser = Quantiser(_unit(drawn["embedding"], size), min(MAX_LISTS, count // LIST_SIZE + 1), reach)
        links = searches(of_size, quantiser, size, reach).groupBy("label", "list", "asking", "holding").applyInArrow(_search(quantiser, size, min_cosine, reach), "node bigint, links bigint, joins bigint")
        found = links if found is None else found.union(links)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = store(found, "links")
    groups = connected_components(found.where("node <> joins").select("node", "joins"))
    counted = found.groupBy("node").agg(F.sum("links").alias("links")).join(groups, "node", "left")
    merged = distinct.join(counted, "node", "left").select(F.col("label").alias("l"), F.col("embedding").alias("e"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component"))
    same = usable & (F.col("label") == F.col("l")) & (F.col("embedding") == F.col("e"))
    return rows.join(merged, same, "left").select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))


def run_linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector with its number of links, its group, and whether it stays for the group."""
    found = linked_vectors(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
