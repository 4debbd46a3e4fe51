"""Filtering documents by quality with rules that vote, weighed by how reliable they prove.

Each rule looks at one simple count and votes good, bad or not at all. No rule is trusted on its
own: expectation-maximisation over the votes of the whole corpus estimates how often good and bad
documents get each vote, and a document's votes then give the probability that it is good. The
corpus is summed up as the number of documents per combination of votes, a table whose size the
number of rules bounds.

A few documents are out whatever the rules say: those that are very short or mostly repetition.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.llm.common import encoded_array, read_table, store, unused_name

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\r\x0b\x0c"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: What a document is judged by: words; code points in words; characters of SYMBOLS; lines equal to
#: an earlier one; words in 3-word windows that the text holds twice or more; words in capitals (A-Z);
#: exclamation marks; different words; words with an odd end.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_exclamations", "n_different", "n_odd_ends")


#: Bytes that words of prose end with: letters and digits of any script, and common punctuation.
_ENDS = bytes(range(128, 256)) + b".,;:?!'\")]-" + bytes(c for c in range(128) if chr(c).isalnum())


class Rule(NamedTuple):
    """Votes good up to ``good`` and bad from ``bad`` of ``measure`` per 100 of ``per``."""

    measure: str
    per: str
    good: float
    bad: float


RULES = (
    Rule("n_symbols", "n_words", 5, 20),
    Rule("n_odd_ends", "n_words", 5, 20),
    Rule("n_exclamations", "n_words", 5, 25),
    Rule("n_capitals", "n_words", 15, 50),
    Rule("n_dup_lines", "n_words", 0.2, 2),
    Rule("n_repeat_words", "n_words", 10, 45),
    Rule("word_chars", "n_words", 800, 1200),
    Rule("n_words", "n_different", 500, 1000),
)


def _repeated_words(numbers: np.ndarray) -> int:
    """Words covered by runs of three numbers that occur more than once."""
    if len(numbers) < 4:
        return 0
    span = int(numbers.max()) + 1
    if span < 1 << 21:  # three numbers fit into one
        runs = (numbers[:-2] * span + numbers[1:-1]) * span + numbers[2:]
    else:
        runs = np.unique(numbers[:-2] * span + numbers[1:-1], return_inverse=True)[1] * span + numbers[2:]
    _, which, count = np.unique(runs, return_inverse=True, return_counts=True)
    covered, again = np.zeros(len(numbers), dtype=bool), count[which] > 1
    for shift in range(3):
        covered[shift : len(again) + shift] |= again
    return int(covered.sum())


def _measure(text: bytes) -> tuple[int, ...]:
    words, string = text.split(), text.decode()
    numbers = dict(zip(dict.fromkeys(words), range(len(words))))
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE.encode())]
    return (
        len(words),
        len(string) - sum(map(string.count, WHITE_SPACE)),
        sum(map(string.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_words(np.fromiter(map(numbers.__getitem__, words), dtype=np.int64, count=len(words))),
        sum(map(bytes.isupper, words)),
        string.count("!"),
        len(numbers),
        len(bytes([word[-1] for word in words]).translate(None, _ENDS)),
    )


def _measures() -> Column:
    kind = T.StructType([T.StructField(name, T.LongType()) for name in MEASURES])

    @F.arrow_udf(kind)
    def measure(text: pa.Array) -> pa.Array:
        rows = np.array([_measure(t) for t in encoded_array(text)], dtype=np.int64).reshape(-1, len(MEASURES))
        return pa.StructArray.from_arrays([pa.array(column) for column in rows.T.copy()], list(MEASURES))

    return measure(F.col("text").cast("string"))


def _vote(rule: Rule, of: str) -> Column:
    """1 for good, -1 for bad, 0 for neither."""
    rate = 100 * F.col(f"{of}.{rule.measure}") / F.greatest(F.col(f"{of}.{rule.per}"), F.lit(1))
    return F.when(rate >= rule.bad, -1).when(rate <= rule.good, 1).otherwise(0)


def fit_votes(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[float, np.ndarray]:
    """How votes speak for good documents, by expectation-maximisation.

    ``votes`` has a row per combination of votes, ``counts`` the documents with it. Returns the log
    odds of a good document before any vote, and per rule what the votes -1, 0 and 1 add to them.
    Starts from documents without a bad vote as the good ones: a vote against a document names a
    defect, while votes for it only say that other defects are absent.
    """
    weight = np.where((votes == -1).any(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        good, bad = counts * weight, counts * (1 - weight)
        tell = np.empty((votes.shape[1], 3))
        for vote in (-1, 0, 1):
            cast = votes == vote
            # One document of each class and vote is taken as seen, so that nothing is certain.
            tell[:, vote + 1] = np.log((good @ cast + 1) / (good.sum() + 3)) - np.log((bad @ cast + 1) / (bad.sum() + 3))
        prior = float(np.log((good.sum() + 1) / (bad.sum() + 1)))
        odds = prior + sum(tell[rule, votes[:, rule] + 1] for rule in range(votes.shape[1]))
        before, weight = weight, 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        if np.abs(weight - before).max() < 1e-6:
            break
    return prior, tell


def base_failed(of: str) -> Column:
    """Whether a document is too short or mostly repetition, by the measures in column ``of``."""
    words = F.col(f"{of}.n_words")
    return (words < MIN_WORDS) | (100 * F.col(f"{of}.n_repeat_words") > MAX_REPEATED_PERCENT * words)


def judge(docs: DataFrame, of: str, into: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with the probability ``into`` that each is good, by the measures in column ``of``.

    How reliable the rules are is learned from all documents that do not fail outright. The
    probability is NULL if there are none.
    """
    names = [f"rule_{i}" for i in range(len(rules))]
    patterns = docs.where(~base_failed(of)).groupBy(*(_vote(rule, of).alias(name) for rule, name in zip(rules, names))).agg(F.count("*").alias("documents")).collect()
    if not patterns:
        return docs.withColumn(into, F.lit(None).cast("double"))
    found = np.array(patterns, dtype=np.int64)
    prior, tell = fit_votes(found[:, :-1], found[:, -1])
    odds = F.lit(prior)
    for rule, (bad, none, good) in zip(rules, tell.tolist()):
        vote = _vote(rule, of)
        odds += F.when(vote == -1, bad).when(vote == 1, good).otherwise(none)
    return docs.withColumn(into, 1 / (1 + F.exp(-odds)))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are long enough, not mostly repetition, and more likely good than bad.

    Reads ``text`` (NULL: no words) and keeps all columns. Measures are taken twice, once to learn
    how reliable the rules are and once to filter, which costs less than moving all texts.
    """
    of, good = unused_name(docs, "measures"), unused_name(docs, "good")
    judged = judge(docs.withColumn(of, _measures()), of, good)
    return judged.where(~base_failed(of) & (F.col(good) >= 0.5)).select(*docs.columns)


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its counts, the probability that it is good, and whether it stays."""
    measured = store(read_table(spark, folder, "documents").select("doc_id", _measures().alias("of")), "measures")
    failed, good = base_failed("of"), F.col("good") >= 0.5
    return judge(measured, "of", "good").select("doc_id", *(f"of.{name}" for name in MEASURES[:5]), failed.alias("base_failed"), F.coalesce(~failed & good, F.lit(False)).alias("kept"), "good")
