"""Removal of repeated passages against a direct count of all windows."""

import hashlib
import random
import re

import numpy as np

from shopfloor.llm import substring

SCHEMA = "doc_id bigint, text string, n_chars bigint, cut string, repeat_id int"


def slow_cut(rows):
    first, split = {}, {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        split[doc_id] = words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        for i in range(len(words) - 19):
            first.setdefault(tuple(words[i : i + 20]), (doc_id, i))
    out = {}
    for doc_id, words in split.items():
        gone = set()
        for i in range(len(words) - 19):
            if first[tuple(words[i : i + 20])] < (doc_id, i):
                gone.update(range(i, i + 20))
        out[doc_id] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return out


def made_up_rows():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdé ", k=rng.randint(1, 6))) for _ in range(200)]
    shared = [rng.choices(vocabulary, k=k) for k in (19, 20, 21, 35, 60, 400)]
    rows = []
    for i in range(150):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += rng.choices(vocabulary, k=rng.choice([0, 1, 7, 40, 200])) + (rng.choice(shared) if rng.random() < 0.6 else [])
        rows.append((i * 7 % 151, rng.choice([" ", "\n", " \t"]).join(words)))
    return [*rows, (500, None), (501, ""), (502, "a " * 400), (503, "a " * 19), (504, rows[0][1])]


def test_cut_equals_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, len(t or ""), "x", 0) for i, t in rows], SCHEMA).repartition(5)
    got = {r.doc_id: r.found for r in substring.cut_repeats(docs, "found").select("doc_id", "found").collect()}
    expected = slow_cut(rows)
    assert {i: tuple(r) for i, r in got.items()} == expected
    assert 0 < sum(r[1] for r in expected.values())


def test_several_buckets_and_common_phrases_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(substring, "BUCKET_WORDS", 3000)
    monkeypatch.setattr(substring, "CHUNK_BYTES", 3000)
    test_cut_equals_brute_force(spark)


def test_words_that_share_a_hash_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(substring, "_BYTES", np.ones(256, dtype=np.uint64))
    test_cut_equals_brute_force(spark)


def test_documents_keep_their_columns_and_untouched_texts(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    rows = [(1, f"one\ntwo {passage}", 9, "c", 1), (2, f"{passage} three", 9, None, 2), (3, passage, 9, "c", 3), (4, None, None, None, None), (None, passage, 1, "", 0)]
    got = substring.drop_repeated_passages(spark.createDataFrame(rows, SCHEMA))
    assert got.columns == ["doc_id", "text", "n_chars", "cut", "repeat_id"]
    assert sorted(tuple(r) for r in got.collect()) == [(1, f"one\ntwo {passage}", 9, "c", 1), (2, "three", 5, None, 2), (4, None, None, None, None)]


def test_empty_table_and_repeated_rows(spark):
    assert substring.cut_repeats(spark.createDataFrame([], SCHEMA), "found").collect() == []
    text = " ".join(f"w{i % 25}" for i in range(60))
    rows = substring.cut_repeats(spark.createDataFrame([(1, text, 1, "", 1)] * 3, SCHEMA), "found").collect()
    assert {(r.found.n_removed, hashlib.sha256(r.found.kept.encode()).hexdigest()) for r in rows} == {(35, hashlib.sha256(" ".join(f"w{i % 25}" for i in range(25)).encode()).hexdigest())}
