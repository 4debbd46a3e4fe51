"""Quality rules: exact counts, learned reliabilities, and which documents stay."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shopfloor.llm import quality

SCHEMA = "doc_id bigint, text string, measures string, good int"


def slow_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if often[window] > 1:
            covered.update(range(i, i + 3))
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered)


def test_measures_equal_a_direct_count():
    rng = random.Random(6)
    for _ in range(400):
        text = "".join(rng.choices(["a", "b", "é", "\U0001f600", " ", "\n", "\t", "\x0b", "\x1c", "\xa0", "#", "|", "a b\n"], k=rng.randint(0, 60)))
        assert quality._measure(text.encode())[:5] == slow_measures(text), repr(text)


def test_reliable_rules_outweigh_others():
    rng = np.random.default_rng(0)
    good = rng.random(20000) < 0.8
    right = np.array([0.99, 0.95, 0.9, 0.6])
    votes = np.where(rng.random((20000, 4)) < right, np.where(good, 1, -1)[:, None], 0)
    found, counts = np.unique(votes, axis=0, return_counts=True)
    prior, tell = quality.fit_votes(found, counts)
    odds = prior + sum(tell[rule, votes[:, rule] + 1] for rule in range(4))
    assert ((odds > 0) == good).mean() > 0.99


def made_up_rows():
    rng = random.Random(9)
    prose = [" ".join("".join(rng.choices("abcdefg", k=rng.randint(2, 9))) for _ in range(rng.randint(60, 300))) + "." for _ in range(200)]
    junk = [" ".join(w + rng.choice(["%%%", "***", "&&&"]) for w in p.split()) for p in prose[:12]] + [p.upper().replace(" ", "!! ") for p in prose[12:24]]
    return [(i, t, "x", 1) for i, t in enumerate([*prose, *junk, "too short", None, "again and " * 60])]


def test_prose_stays_and_junk_goes(spark):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(200))


def test_labelled_documents_are_told_apart(spark, data_root):
    folder = f"{data_root}/sf0.01"
    judged = quality.run_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where(~F.col("base_failed"))
    assert judged.where((F.col("quality") == 1) == F.col("kept")).count() >= 0.98 * judged.count() > 0


def test_empty_table_and_only_failing_documents(spark):
    assert quality.keep_good(spark.createDataFrame([], SCHEMA)).collect() == []
    assert quality.keep_good(spark.createDataFrame([(1, None, None, None), (1, "", "", 1)], SCHEMA)).collect() == []
