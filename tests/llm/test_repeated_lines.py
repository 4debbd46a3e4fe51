"""Removal of common lines against a direct count, and batches that are taken back."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from shopfloor.llm import repeated_lines
from shopfloor.llm.repeated_lines import CuckooFilter, LineIndex

SCHEMA = "doc_id bigint, text string, cut string, line_id int, shard int"
SPACE = " \t\n\r\x0b\x0c"


def slow_keys(text):
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE)) for line in (text or "").split("\n")]


def slow_cut(counted, texts, limit, min_chars=1):
    seen = Counter(key for text in counted for key in set(slow_keys(text)))
    out = []
    for text in texts:
        lines = (text or "").split("\n")
        kept = [line for line, key in zip(lines, slow_keys(text)) if len(key) < min_chars or seen[key] < limit]
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def made_up_texts(seed, count=80):
    rng = random.Random(seed)
    lines = ["All rights reserved", " all RIGHTS reserved\t", "É", "é", "x", " x", "", "  ", "\x0bShare\r", "share", *(f"line {i}" for i in range(60))]
    return [None, "", "\n", *("\n".join(rng.choices(lines, k=rng.choice([1, 2, 9, 60]))) for _ in range(count))]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", 0, 0) for i, t in enumerate(texts)], SCHEMA).repartition(4)


def cut(index, docs):
    return [tuple(r.found) for r in index.drop_common(docs, "found").orderBy("doc_id").collect()]


@pytest.mark.parametrize("frequent,min_chars", [(1 << 16, 1), (4, 1), (4, 2)])
def test_cut_equals_direct_count(spark, scratch, monkeypatch, frequent, min_chars):
    monkeypatch.setattr(repeated_lines, "FREQUENT", frequent)
    texts = made_up_texts(1)
    index = LineIndex.create(spark, f"{scratch}/index", min_documents=10, min_chars=min_chars)
    index.add(table(spark, texts))
    expected = slow_cut(texts, texts, 10, min_chars)
    assert cut(index, table(spark, texts)) == expected
    assert 0 < sum(dropped for _, dropped, _ in expected) < sum(n for n, _, _ in expected)


def test_batches_add_up_and_can_be_taken_back(spark, scratch, monkeypatch):
    monkeypatch.setattr(repeated_lines, "FREQUENT", 4)
    first, second = made_up_texts(2, 40), made_up_texts(3, 50)
    index = LineIndex.create(spark, f"{scratch}/index", min_documents=12)
    probe = table(spark, first)
    assert cut(index, probe) == slow_cut([], first, 12)
    index.add(table(spark, first))
    alone, counts = cut(index, probe), sorted(map(tuple, index.counts().collect()))
    assert alone == slow_cut(first, first, 12)
    LineIndex(spark, f"{scratch}/index").add(table(spark, second))
    assert cut(index, probe) == slow_cut(first + second, first, 12) != alone
    index.remove(table(spark, second))
    assert cut(index, probe) == alone and sorted(map(tuple, index.counts().collect())) == counts
    index.remove(table(spark, first))
    assert index.counts().collect() == [] and cut(index, probe) == slow_cut([], first, 12)


def test_a_batch_that_fails_halfway_changes_nothing(spark, scratch, monkeypatch):
    texts = made_up_texts(4, 30)
    index = LineIndex.create(spark, f"{scratch}/index")
    index.add(table(spark, texts))
    before = cut(index, table(spark, texts))

    def lost(batches):
        raise OSError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(repeated_lines, "_update_filters", lost)
        with pytest.raises(Exception, match="made up for the test"):
            index.add(table(spark, texts))
    assert cut(index, table(spark, texts)) == before
    index.add(table(spark, texts))
    assert cut(index, table(spark, texts)) == slow_cut(texts * 2, texts, 10)


def test_filter_forgets_only_what_is_deleted():
    digests = np.random.default_rng(1).integers(0, 1 << 63, (3000, 2), dtype=np.uint64)
    held = CuckooFilter.of_size(100)  # far too small, so it has to grow
    held.insert(digests)
    held.insert(digests[:5])
    assert held.may_hold(digests).all()
    held.delete(digests[:2000])
    assert held.may_hold(digests[2000:]).all() and held.may_hold(digests[:5]).all()
    assert held.may_hold(digests[5:2000]).mean() < 0.1
    held.delete(digests[2000:])
    held.delete(digests[:5])
    assert not held.places.any()


def test_empty_table_and_odd_rows(spark, scratch):
    index = LineIndex.create(spark, f"{scratch}/index", min_documents=2)
    index.add(spark.createDataFrame([], SCHEMA))
    assert index.drop_common(spark.createDataFrame([], SCHEMA), "found").collect() == []
    rows = spark.createDataFrame([(None, "a\nb", None, None, None), (None, "a\nc", None, None, None), (1, "A\nA", None, None, None), (1, "A\nA", None, None, None)], SCHEMA)
    index.add(rows)
    found = index.drop_common(rows, "found")
    assert found.columns == ["doc_id", "text", "cut", "line_id", "shard", "found"]
    assert sorted(tuple(r.found) for r in found.collect()) == [(2, 1, "b"), (2, 1, "c"), (2, 2, ""), (2, 2, "")]


def test_registered_job(spark, data_root):
    folder = str(data_root / "odd")
    found = repeated_lines.run_common_lines(spark, folder)
    assert found.dtypes == [("doc_id", "bigint"), ("n_lines", "bigint"), ("n_dropped", "bigint"), ("kept_sha256", "string")]
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    texts = [text for _, text in docs]
    expected = [(i, n, dropped, hashlib.sha256(kept.encode()).hexdigest()) for (i, _), (n, dropped, kept) in zip(docs, slow_cut(texts, texts, 10))]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
