"""Language of web pages from several kinds of evidence, combined by Bayes' rule.

The text speaks through the frequencies of its three-byte sequences, learned from documents of known
language. The page's declared markup language adds how often pages in each language declare it. The
prior comes from where the page lies: the languages found on its host, smoothed towards those found
under its address suffix, and these towards those of all pages. All of these tables are grouped sums
over the whole corpus; a page's own share is taken out of its host's before it is judged.
"""

from __future__ import annotations

from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.common import encoded, encoded_array, read_table, store

#: Documents per language that the text model is fitted on.
DOCUMENTS_PER_LANGUAGE = 1000
#: Sequences of a text overlap and depend on each other, so each counts for less than one.
TEXT_WEIGHT = 0.2
#: Pages that the next wider level counts for when a host's or suffix's languages are smoothed.
SMOOTHING = 5.0

#: Slots of sequences per language are 2 to the power of this: fewer for many languages, so that the
#: model keeps to about MODEL_SIZE numbers.
_MOST_BITS, _LEAST_BITS = 16, 10
MODEL_SIZE = 1 << 23


def _slots(text: bytes, bits: int) -> np.ndarray:
    """Slot of each three-byte sequence; ASCII letters in lower case."""
    codes = np.frombuffer(text.lower(), dtype=np.uint8).astype(np.uint32)
    return ((codes[:-2] * 65_599 + codes[1:-1]) * 65_599 + codes[2:]) * np.uint32(2_654_435_761) >> (32 - bits)


def _count(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, text in zip(batch.column("lang").to_pylist(), encoded(batch, "text")):
                counts.setdefault(language, np.zeros(1 << bits, dtype=np.int64))
                counts[language] += np.bincount(_slots(text, bits), minlength=1 << bits)
        for language, found in counts.items():
            slots = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(slots), pa.string()), pa.array(slots), pa.array(found[slots])], ["lang", "slot", "n"])

    return run


class NoLanguage(ValueError):
    """There are no documents with a language to learn from."""


def fit_text_model(docs: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages and the log probability of each slot in each, from documents with a ``lang``.

    Uses every language and about ``per_language`` documents of each, drawn by a hash of ``doc_id``;
    all where there are fewer.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = known.groupBy("lang").agg(F.count("*").alias("n")).toArrow()
    if not sizes.num_rows:
        raise NoLanguage("no document has a language")
    languages = sorted(sizes["lang"].to_pylist())
    bits = max(_LEAST_BITS, min(_MOST_BITS, (MODEL_SIZE // len(languages)).bit_length() - 1))
    drawn = known.join(F.broadcast(docs.sparkSession.createDataFrame(sizes)), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("n") < 1_000_000 * per_language)
    counts = drawn.select("lang", "text").mapInArrow(_count(bits), "lang string, slot bigint, n bigint").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    table = np.full((1 << bits, len(languages)), 0.5)
    place = {language: i for i, language in enumerate(languages)}
    which = np.array([place[x] for x in counts["lang"].to_pylist()], dtype=np.int64)
    table[counts["slot"].to_numpy(), which] += counts["n"].to_numpy()
    return languages, np.log(table / table.sum(axis=0)).astype(np.float32)


def _decoded(text: bytes) -> bytes:
    """``text`` with the characters that its references stand for."""
    return unescape(text.decode()).replace("\xa0", " ").encode() if b"&" in text else text


def _text_odds(text: Column, model: np.ndarray) -> Column:
    """Weighted log likelihood of the text in each language."""
    bits = len(model).bit_length() - 1

    @F.arrow_udf("array<double>")
    def score(texts: pa.Array) -> pa.Array:
        found = [model[_slots(text, bits)].sum(axis=0, dtype=np.float64) * TEXT_WEIGHT if len(text) > 2 else np.zeros(model.shape[1]) for text in map(_decoded, encoded_array(texts))]
        return pa.array([x.tolist() for x in found], pa.list_(pa.float64()))

    return score(text)


def _rows(arrays: pa.Array) -> np.ndarray:
    """Arrays of equal length as the rows of a matrix."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1) if len(arrays) else np.zeros((0, 1))


def _lists(rows: np.ndarray) -> pa.Array:
    return pa.array(list(rows), pa.list_(pa.float64()))


def _normal(logs: Column) -> Column:
    """Probabilities in proportion to the exponentials of an array."""

    @F.arrow_udf("array<double>")
    def normal(values: pa.Array) -> pa.Array:
        rows = _rows(values)
        powers = np.exp(rows - rows.max(axis=1, keepdims=True))
        return _lists(powers / powers.sum(axis=1, keepdims=True))

    return normal(logs)


def _plus(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: a + b)


def _sums(pages: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Expected number of pages per language for each value of ``keys``."""
    return pages.groupBy(*keys).agg(F.array(*(F.sum(F.col("by_text")[i]) for i in range(size))).alias("n"))


def _smoothed(counts: Column, wider: Column) -> Column:
    @F.arrow_udf("array<double>")
    def smooth(found: pa.Array, expected: pa.Array) -> pa.Array:
        rows = _rows(found)
        return _lists((rows + SMOOTHING * _rows(expected)) / (rows.sum(axis=1, keepdims=True) + SMOOTHING))

    return smooth(counts, wider)


def identify_languages(pages: DataFrame, languages: list[str], model: np.ndarray) -> DataFrame:
    """The most probable language of each page.

    Reads ``page_id``, ``url`` and ``html``. Returns one row per input row: ``page_id``, ``host``,
    ``declared`` (both NULL if missing), ``lang``, ``probability`` and ``text_lang``, the language
    by text alone. Pages without text are judged by the other evidence.
    """
    size = len(languages)
    html, url = F.coalesce(F.col("html"), F.lit("")), F.lower("url")
    # What has no end runs to the end of the page, and no tag past the next "<": each character is read once.
    plain = F.regexp_replace(html, r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>", " ")
    host = F.nullif(F.regexp_extract(url, r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1), F.lit(""))
    declared = F.nullif(F.lower(F.regexp_extract(html, r"""(?i)<html\b[^<>]*\blang\s*=\s*["']?([a-zA-Z]+)""", 1)), F.lit(""))
    scored = store(
        pages.select("page_id", host.alias("host"), F.regexp_extract(host, r"([^.]*)$", 1).alias("suffix"), declared.alias("declared"), _text_odds(plain, model).alias("odds")).withColumn("by_text", _normal(F.col("odds"))),
        "languages",
    )
    hosts = _sums(scored, ["host", "suffix"], size)
    add = [F.sum(F.col("n")[i]) for i in range(size)]
    everywhere = hosts.agg(*(F.coalesce(x, F.lit(0.0)) for x in add)).first()
    total = sum(everywhere) + size
    overall = F.array(*(F.lit((n + 1) / total) for n in everywhere))
    suffixes = hosts.groupBy("suffix").agg(F.array(*add).alias("n")).select(F.col("suffix").alias("s"), _smoothed(F.col("n"), overall).alias("wider"))
    priors = hosts.join(suffixes, F.col("suffix").eqNullSafe(F.col("s"))).select(F.col("host").alias("h"), "n", "wider")
    # How often pages in each language declare this one; pages that declare none say nothing.
    declares = _sums(scored.where("declared is not null"), ["declared"], size).select(
        F.col("declared").alias("d"), F.transform("n", lambda n, i: F.log((n + 0.1) / (F.element_at(F.array(*map(F.lit, everywhere)), i + 1) + 1))).alias("says")
    )
    joined = scored.join(priors, F.col("host").eqNullSafe(F.col("h")), "left").join(declares, F.col("declared") == F.col("d"), "left")
    others = F.zip_with("n", "by_text", lambda n, own: F.greatest(n - own, F.lit(0.0)))
    prior = F.transform(_smoothed(others, F.col("wider")), lambda p: F.log(p))
    evidence = _plus(_plus(F.col("odds"), prior), F.coalesce("says", F.array_repeat(F.lit(0.0), size)))
    names = F.array(*map(F.lit, languages))

    def top(values: Column) -> Column:
        return F.element_at(names, F.array_position(values, F.array_max(values)).cast("int"))

    fused = joined.withColumn("fused", _normal(evidence))
    return fused.select("page_id", "host", "declared", top(F.col("fused")).alias("lang"), F.array_max("fused").alias("probability"), top(F.col("by_text")).alias("text_lang"))


def run_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page, with a text model learned from the documents.

    Where no document has a language, all columns but ``page_id`` are NULL.
    """
    pages = read_table(spark, folder, "pages")
    try:
        languages, model = fit_text_model(read_table(spark, folder, "documents"))
    except NoLanguage:
        kinds = {"host": "string", "declared": "string", "lang": "string", "probability": "double", "text_lang": "string"}
        return pages.select("page_id", *(F.lit(None).cast(kind).alias(name) for name, kind in kinds.items()))
    return identify_languages(pages, languages, model)
