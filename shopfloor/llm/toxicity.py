"""Toxicity of documents by a chain of classifiers.

Categories are predicted one after the other. Each has a linear model over the words that a document
holds and their beginnings, as insults come in many inflected forms, and sees what the models before
it said. While the chain is trained, earlier categories enter
as predictions for documents that their models were not trained on, so later models learn how far to
trust them. Training takes a bounded sample of labelled documents; every document is then judged on
its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.llm.common import encoded, encoded_array, read_table, store, unused_name

#: Labelled documents that the chain is trained on, drawn by a hash of their ids.
SAMPLE = 10_000
#: Words that the models know: those that tell most about some category.
VOCABULARY = 1000
#: Documents of the sample that a word must occur in.
LEAST_DOCUMENTS = 5
FOLDS = 4
PENALTY = 0.002

#: Letters of a word's beginning that are looked at besides the whole word.
BEGINNINGS = (4, 5)

_EDGES = ".,;:!?\"'()[]{}<>*&%$#|_-"


class Link(NamedTuple):
    """Model of one category: weight per known word and per earlier category, and a constant."""

    category: str
    weights: np.ndarray
    constant: float


def _words(text: bytes) -> set[str]:
    """Different words of a text and their beginnings, in lower case, without punctuation at the edges."""
    words = {word.strip(_EDGES) for word in set(text.decode().lower().split())}
    return words.union(*({word[:letters] for word in words} for letters in BEGINNINGS))


def _with_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [sorted(_words(text)) for text in encoded(batch, "text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("labels"), pa.array(words, pa.list_(pa.string()))], ["doc_id", "labels", "words"])


def _descend(features: np.ndarray, truth: np.ndarray, sparse: float, ridge: float, rounds: int = 300) -> np.ndarray:
    """Penalised logistic regression by accelerated gradient steps; the last column is constant."""
    guess = np.random.default_rng(0).random(features.shape[1]).astype(np.float32)
    for _ in range(15):
        guess = features.T @ (features @ guess)
        guess /= np.linalg.norm(guess)
    step = 1 / (0.275 * np.linalg.norm(features @ guess) ** 2 / len(features) + ridge)
    weights = ahead = np.zeros(features.shape[1], dtype=np.float32)
    for turn in range(rounds):
        wrong = 1 / (1 + np.exp(-np.clip(features @ ahead, -30, 30))) - truth
        new = ahead - step * (features.T @ wrong / len(features) + ridge * ahead)
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - step * sparse, 0)
        ahead = (new + turn / (turn + 3) * (new - weights)).astype(np.float32)
        weights = new.astype(np.float32)
    return weights


def _fit(features: np.ndarray, truth: np.ndarray) -> np.ndarray:
    """Weights of the few features that tell a category, found under a penalty and fitted without."""
    chosen = np.append(_descend(features, truth, PENALTY, 0.0)[:-1] != 0, True)
    weights = np.zeros(features.shape[1], dtype=np.float32)
    weights[chosen] = _descend(np.ascontiguousarray(features[:, chosen]), truth, 0.0, 0.0001)
    return weights


class NothingLabelled(ValueError):
    """There are no labelled documents to learn from."""


def fit_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], sample: int = SAMPLE) -> tuple[list[str], list[Link]]:
    """The known words and a model per category, in the order of ``categories``.

    ``labels`` holds ``doc_id`` and a 0/1 column per category; rows with a NULL among them are not
    used. Raises :class:`NothingLabelled` if no labelled document is found.
    """
    drawn = labels.dropna(subset=["doc_id", *categories]).select("doc_id", F.array(*(F.col(c).cast("int") for c in categories)).alias("labels")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    # The sample's size is a parameter, so it may be sent to every task.
    marked = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(drawn), "doc_id")
    seen = store(marked.select("doc_id", "labels", "text").mapInArrow(_with_words, "doc_id bigint, labels array<int>, words array<string>"), "labelled")
    sums = [F.sum(F.col("labels")[i]).alias(f"with_{i}") for i in range(len(categories))]
    total = seen.agg(F.count("*").alias("n"), *sums).first()
    if not total.n:
        raise NothingLabelled("no labelled document is among the documents")
    words = seen.select("labels", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("documents"), *sums)
    # How far a word's share of documents in a category is from what chance would give.
    surprise = [F.abs(F.col(f"with_{i}") - F.col("documents") * (total[i + 1] / total.n)) / F.sqrt("documents") for i in range(len(categories))]
    telling = words.where((F.col("documents") >= LEAST_DOCUMENTS) & (F.col("word") != "")).orderBy(F.desc(F.greatest(F.lit(0.0), *surprise)), "word").limit(VOCABULARY)
    known = sorted(r.word for r in telling.select("word").collect())
    place = {word: i for i, word in enumerate(known)}
    rows = seen.select("doc_id", "labels", F.array_intersect("words", F.array(*map(F.lit, known)) if known else F.array().cast("array<string>")).alias("words")).orderBy("doc_id").collect()

    features = np.zeros((len(rows), len(known) + len(categories) + 1), dtype=np.float32)
    for row, (_, _, held) in enumerate(rows):
        features[row, [place[word] for word in held]] = 1
    features[:, -1] = 1
    truth = np.array([r.labels for r in rows], dtype=np.float32)
    fold, chain = np.arange(len(rows)) % FOLDS, []
    for i, category in enumerate(categories):
        used = np.r_[0 : len(known) + i, features.shape[1] - 1]
        weights = _fit(features[:, used], truth[:, i])
        chain.append(Link(category, weights[:-1], float(weights[-1])))
        for k in range(FOLDS):
            others, own = fold != k, np.flatnonzero(fold == k)
            if others.any() and len(own) and i + 1 < len(categories):
                odds = features[own][:, used] @ _fit(features[others][:, used], truth[others, i])
                features[own, len(known) + i] = 1 / (1 + np.exp(-odds))
    return known, chain


def predicted(text: Column, known: list[str], chain: list[Link]) -> Column:
    """A struct with the probability of each category; NULL texts have no words."""
    place = {word: i for i, word in enumerate(known)}
    categories = [link.category for link in chain]

    @F.arrow_udf(T.StructType([T.StructField(c, T.DoubleType()) for c in categories]))
    def predict(texts: pa.Array) -> pa.Array:
        out = []
        for value in encoded_array(texts):
            held = [place[word] for word in _words(value) & place.keys()]
            said: list[float] = []
            for link in chain:
                odds = link.constant + float(link.weights[held].sum()) + float(link.weights[len(place) :] @ np.array(said))
                said.append(1 / (1 + float(np.exp(-odds))))
            out.append(said)
        return pa.StructArray.from_arrays([pa.array(c, pa.float64()) for c in np.array(out).reshape(-1, len(chain)).T.copy()], categories)

    return predict(text.cast("string"))


def flag_toxic(docs: DataFrame, labels: DataFrame, into: str = "toxic", threshold: float = 0.5) -> DataFrame:
    """``docs`` with the probability of poor quality and of toxicity, and the verdict ``into``.

    The chain goes from ``poor`` to ``toxic``, in the struct column ``<into>_scores``. Where no labelled
    document is among ``docs``, there is nothing to learn from, and both columns are NULL.
    """
    targets = labels.select("doc_id", (1 - F.col("quality")).alias("poor"), F.col("toxic"))
    scores = unused_name(docs, f"{into}_scores")
    try:
        chances = predicted(F.col("text"), *fit_chain(docs, targets, ["poor", "toxic"]))
    except NothingLabelled:
        chances = F.lit(None).cast("struct<poor: double, toxic: double>")
    scored = docs.withColumn(scores, chances)
    return scored.withColumn(into, F.col(f"{scores}.toxic") >= threshold)


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its probabilities and whether it is toxic."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    flagged = flag_toxic(docs, read_table(spark, folder, "labels"))
    return flagged.select("doc_id", F.col("toxic_scores.poor").alias("poor_probability"), F.col("toxic_scores.toxic").alias("toxic_probability"), "toxic")
