"""Mixing: targets against the sharing rule step by step, and what the sample takes."""

import random
from collections import defaultdict

import pytest

from shopfloor.llm import mixing

SCHEMA = "doc_id bigint, text string, source string, size int, mix_size string"


def slow_targets(sizes):
    """Share by weight, cut at the limit, share the rest again until nothing is above."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(names)}
    total, capped = sum(sizes.values()), set()
    while True:
        left = total - sum(3 * sizes[s] for s in capped)
        free = [s for s in names if s not in capped]
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s for s in free if share[s] > 3 * sizes[s]}
        if not above:
            return {s: share.get(s, 3.0 * sizes[s]) for s in names}
        capped |= above


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_repeated_sharing(spark, seed):
    rng = random.Random(seed)
    sizes = {s: rng.choice([0, 1, 10, 1000, 100000]) + rng.randint(0, 9) for s in rng.sample(["a", "B", "é", "src10", "src2", "", "z", "\U0001f600", "￮"], 7)} | {None: 40}
    got = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size bigint")).collect()
    assert {r.source: r.target for r in got} == pytest.approx(slow_targets(sizes))


def test_sample_meets_targets_and_repeats_at_most_three_times(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.choice([0, 1, 20, 90, 700]), rng.choice(["a", "a", "a", "b", "c", None]), 0, "") for i in range(3000)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(6)
    got = mixing.sampled_copies(docs).collect()
    assert len(got) == len(rows)
    taken, target = defaultdict(int), {}
    for r in got:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    for source, words in taken.items():
        assert abs(words - target[source]) <= 1400, source
    assert {r.doc_id: r.copies for r in mixing.sampled_copies(docs.repartition(3)).collect()} == {r.doc_id: r.copies for r in got}
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    count = defaultdict(int)
    for r in mixed.collect():
        count[r.doc_id] += 1
    assert count == {r.doc_id: r.copies for r in got if r.copies}


def test_odd_rows(spark):
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    assert mixing.sampled_copies(spark.createDataFrame([(1, None, None, 1, "")], SCHEMA)).first().copies == 0
    rows = [(1, "a b", "x", 1, "")] * 5 + [(None, "a b", "x", 1, ""), (None, "c d", "x", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert mixing.mix_sources(docs).count() == sum(r.copies for r in mixing.sampled_copies(docs).collect()) == 7
