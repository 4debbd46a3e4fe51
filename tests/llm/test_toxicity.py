"""Toxicity on held-out labelled documents, and on odd rows made up for the test."""

import random

from pyspark.sql import functions as F

from shopfloor.llm import toxicity


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    english = docs.where("lang = 'en'").select("doc_id", "text", "source")
    judged = toxicity.flag_toxic(english, labels.where("doc_id % 3 > 0"), "flag").join(labels.where("doc_id % 3 = 0"), "doc_id")
    toxic = judged.where("toxic = 1")
    assert toxic.where("flag").count() >= 0.9 * toxic.count() > 0
    assert judged.where("toxic = 0 and flag").count() <= 0.01 * judged.count()


def test_later_categories_see_earlier_ones(spark):
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(600):
        first = rng.random() < 0.4
        rows.append((i, " ".join(rng.choices(["lorem", "ipsum", "dolor", "sit"], k=8) + ["vile"] * first), "x", 1))
        labels.append((i, int(first), int(first)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic string, flag_scores int")
    known, chain = toxicity.fit_chain(docs, spark.createDataFrame(labels, "doc_id bigint, rude int, severe int"), ["rude", "severe"])
    assert "vile" in known and chain[1].weights[len(known)] > 0
    scores = docs.select("doc_id", toxicity.predicted(F.col("text"), known, chain).alias("p")).collect()
    assert all((r.p.severe > 0.5) == bool(labels[r.doc_id][2]) for r in scores)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "bad words"), (4, "good words"), (4, "good words")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 1, 0), (2, None, 0), (4, 1, 0), (None, 0, 1)], "doc_id bigint, quality int, toxic int")
    got = toxicity.flag_toxic(docs, labels, "flag")
    assert [r.flag for r in got.collect()] == [False] * 5
    assert toxicity.flag_toxic(docs, labels, "flag").limit(0).collect() == []
    assert toxicity.flag_toxic(docs.limit(0), labels).collect() == []
    unknown = toxicity.flag_toxic(docs, labels.limit(0), "flag")
    assert unknown.dtypes == toxicity.flag_toxic(docs, labels, "flag").dtypes
    assert [r.flag for r in unknown.collect()] == [None] * 5
