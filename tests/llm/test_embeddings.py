"""Near-duplicate vectors against all pairs."""

import math

import numpy as np
import pytest

from shopfloor.llm import embeddings

SCHEMA = "vec_id bigint, embedding array<float>, label int, links int, own string"


def slow_links(rows):
    usable = {i: (v, label) for i, v, label in rows if v and label is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    ids = sorted(usable)
    linked = {i: set() for i, _, _ in rows}
    for i in ids:
        for j in ids:
            (a, la), (b, lb) = usable[i], usable[j]
            if i < j and la == lb and len(a) == len(b):
                a, b = np.float64(np.float32(a)), np.float64(np.float32(b))
                if a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98:
                    linked[i].add(j)
                    linked[j].add(i)
    group = {i: i for i in linked}
    while any(group[j] > group[i] for i in linked for j in linked[i]):
        for i in linked:
            for j in linked[i]:
                group[j] = min(group[i], group[j])
    return {i: (len(linked[i]), group[i]) for i in linked}


def made_up_rows(seed=0, size=24):
    rng = np.random.default_rng(seed)
    rows = []
    for _ in range(60):
        centre = rng.normal(size=size)
        for _ in range(rng.choice([1, 2, 12])):
            vector = centre + rng.normal(size=size) * rng.choice([0, 0.05, 0.14, 0.2])
            rows.append((vector * rng.choice([1, 1, 30])).tolist())
    return [(i * 3 + 1, v, int(rng.integers(0, 2)) if i % 11 else None) for i, v in enumerate(rows)]


@pytest.mark.parametrize("list_size", [500, 15])
def test_links_equal_all_pairs(spark, monkeypatch, list_size):
    monkeypatch.setattr(embeddings, "LIST_SIZE", list_size)
    rows = made_up_rows()
    odd = [(9000, None, 1), (9001, [], 1), (9002, [0.0] * 24, 1), (9003, [float("nan")] + [1.0] * 23, 1), (9004, [None] + [1.0] * 23, 1), (9005, [float("inf")] * 24, 1), (9006, [1.0, 2.0], 1), (9007, [2.0, 4.0], 1), (9008, [1e-30, 2e-30], 1)]
    table = spark.createDataFrame([(*r, 0, "") for r in rows + odd], SCHEMA)
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.linked_vectors(table).collect()}
    assert got == slow_links(rows + odd)
    assert max(n for n, _ in got.values()) > 3


def test_many_close_vectors_are_searched_in_bounded_blocks(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 50)
    monkeypatch.setattr(embeddings, "LIST_SIZE", 15)
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.normal(size=24) + rng.normal(size=(400, 24)) * 0.12, rng.normal(size=(200, 24))])
    rows = [(i, v.tolist(), 1) for i, v in enumerate(points)]
    table = spark.createDataFrame([(*r, 0, "") for r in rows], SCHEMA)
    sizes, searches = [], embeddings.searches

    def watched(*args):
        found = searches(*args)
        sizes.extend(r["count"] for r in found.groupBy("label", "list", "asking", "holding").count().collect())
        return found

    monkeypatch.setattr(embeddings, "searches", watched)
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.linked_vectors(table).collect()}
    assert got == slow_links(rows)
    assert len(sizes) > 20 and max(sizes) < 200


def test_quantised_search_finds_all_that_brute_force_finds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.run_linked_vectors(spark, folder).collect()}
    assert got == slow_links(rows)


def test_empty_table_and_repeated_rows(spark):
    assert embeddings.linked_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    got = embeddings.linked_vectors(spark.createDataFrame([(5, [1.0, 2.0], 1, 0, ""), (4, [1.0, 2.0], 1, 0, "")] * 2, SCHEMA)).collect()
    assert {tuple(r) for r in got} == {(4, 3, 4), (5, 3, 4)}
